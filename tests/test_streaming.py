"""Streams: late, early and repeated rows, and a restart from saved progress."""

import os
import random

import pytest

from booking_analytics.plans import columns
from booking_analytics.sources import schemas
from booking_analytics.streaming import jobs


def write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))


def arrive(spark, root, bookings, lines):
    """Land one more file of bookings and one of lines, as a new arrival."""
    write(spark, root, "bookings", bookings, schemas.BOOKINGS)
    write(spark, root, "booking_tests", lines, schemas.BOOKING_TESTS)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_last_batch_of_each_key_counts(spark, scratch):
    path, schema = os.path.join(scratch, "result"), "k string, v long"
    rows = lambda *values: spark.createDataFrame(values, schema)
    current = lambda: {r.k: r.v for r in jobs.latest_rows(spark, path, ["k"], rows().schema).collect()}
    assert current() == {}
    jobs.append_batch(rows(("a", 1), ("b", 1), (None, 7)), path, 0)
    for _ in range(2):  # a batch that is written again after a failure
        jobs.append_batch(rows(("a", 2), ("c", None)), path, 1)
    assert current() == {"a": 2, "b": 1, "c": None, None: 7}
