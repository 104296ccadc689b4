"""Booking-level operators: one row per booking per source, and the run window."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booking_analytics.functions.columns import as_date

BOOKING_KEY = ["source", "id"]


def distinct_bookings(bookings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (source, id): exact repeated rows count once.

    Rows equal in (source, id) are copies left by re-extraction. Each task
    keeps one per key before the shuffle, so a booking with very many copies
    fills no partition, and the result stays partitioned on the booking key,
    which the later joins on (source, id) reuse.

    With ``columns``, only the key and those columns are kept, before the
    shuffle, so the scan reads no other column.
    """
    if columns is not None:
        bookings = bookings.select(*BOOKING_KEY, *[c for c in columns if c not in BOOKING_KEY])
    return bookings.dropDuplicates(BOOKING_KEY)


def window_filter(as_of: datetime.date | str | Column, days: int = 1) -> Column:
    """booking_date from ``as_of`` to ``as_of + days``, both ends included.

    A NULL booking date never qualifies. With a literal ``as_of`` the bounds
    fold to constants and the predicate reaches the Parquet scan.
    """
    start = as_date(as_of)
    return F.col("booking_date").between(start, F.date_add(start, days))


def in_window(
    bookings: DataFrame,
    as_of: datetime.date | str | Column,
    days: int = 1,
    columns: list[str] | None = None,
) -> DataFrame:
    """Distinct bookings of both sources dated in the run window.

    The filter runs before the de-duplication so that it is pushed to the scan.
    """
    return distinct_bookings(bookings.where(window_filter(as_of, days)), columns)
