"""One query per report column group, over every booking of both sources.

Each query keeps one row per (source, id), projecting only the booking
columns it needs before the de-duplication shuffle, and returns the key with
the column(s) as the full report computes them. They let a column's rule be
checked, and used, on the whole history rather than the two-day window.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booking_analytics.functions import columns as C
from booking_analytics.functions import labels
from booking_analytics.functions import text
from booking_analytics.operators import enrich as E
from booking_analytics.operators.bookings import distinct_bookings, in_window
from booking_analytics.operators.promos import promocode_resolution as resolve_promocodes
from booking_analytics.operators.test_lists import catalogue_names
from booking_analytics.plans.report import bookings_with_tests
from booking_analytics.settings import DEFAULT_BRAND, DEFAULT_RUN_DATE
from booking_analytics.sources.tables import BookingTables

KEY = ["source", "id"]


def _tables(spark: SparkSession, tables_dir: str) -> BookingTables:
    return BookingTables.from_parquet(spark, tables_dir)


def booking_window(
    spark: SparkSession, tables_dir: str, as_of: datetime.date | str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Bookings of both sources dated ``as_of`` or the next day: the report's only filter."""
    t = _tables(spark, tables_dir)
    return in_window(t.bookings, as_of, columns=["booking_date"]).select(*KEY, "booking_date")


def booking_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-hour slot label of every booking's time."""
    b = distinct_bookings(_tables(spark, tables_dir).bookings, ["booking_time"])
    return b.select(*KEY, "booking_time", C.slot(F.col("booking_time")).alias("slot"))


def _patients(t: BookingTables, as_of) -> DataFrame:
    b = distinct_bookings(t.bookings, ["customer_id", "family_member_id"])
    return E.with_patient(b, t.customers, t.customer_family_members, as_of)


def patient_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender of each booking's patient: the holder's for member id 0, else the relative's."""
    return _patients(_tables(spark, tables_dir), DEFAULT_RUN_DATE).select(*KEY, "customer_gender")


def patient_age(
    spark: SparkSession, tables_dir: str, as_of: datetime.date | str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Patient's age in completed years at the run date."""
    return _patients(_tables(spark, tables_dir), as_of).select(*KEY, "customer_age")


def patient_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full name of each booking's patient."""
    return _patients(_tables(spark, tables_dir), DEFAULT_RUN_DATE).select(*KEY, "customer_name")


def account_mobile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account holder's phone, whoever the patient is."""
    t = _tables(spark, tables_dir)
    b = distinct_bookings(t.bookings, ["customer_id"])
    return E.with_holder(b, t.customers).select(*KEY, "mobile_number")


def creator_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff user named by booking_by_id, whatever booking_by says."""
    t = _tables(spark, tables_dir)
    dims = {"manages": E.staff_names(t.manages, "created_by_name")}
    b = distinct_bookings(t.bookings, ["booking_by_id"])
    return E.lookup(b, dims["manages"], "booking_by_id").select(*KEY, "created_by_name")


def phlebo_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name of the sample collector assigned to each booking."""
    t = _tables(spark, tables_dir)
    dims = {"phlebos": E.staff_names(t.phlebos, "phlebo_name")}
    b = distinct_bookings(t.bookings, ["phlebo_id"])
    return E.lookup(b, dims["phlebos"], "phlebo_id").select(*KEY, "phlebo_name")


def customer_type_labels(spark: SparkSession, tables_dir: str, brand: str = DEFAULT_BRAND) -> DataFrame:
    """Lead label of each booking's customer-type code."""
    b = distinct_bookings(_tables(spark, tables_dir).bookings, ["booking_admin_type"])
    return b.select(
        *KEY,
        "booking_admin_type",
        labels.customer_type(F.col("booking_admin_type"), brand).alias("customer_type"),
    )


def booking_stage_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage label of each booking's tracking code."""
    b = distinct_bookings(_tables(spark, tables_dir).bookings, ["booking_tracking_id"])
    return b.select(
        *KEY,
        "booking_tracking_id",
        labels.booking_stage(F.col("booking_tracking_id")).alias("booking_stage"),
    )


def lab_mrp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net lab price: actual amount less the lab discount."""
    b = distinct_bookings(_tables(spark, tables_dir).bookings, ["total_actual_amount", "discount_amount"])
    return b.select(
        *KEY, C.net_lab_price(F.col("total_actual_amount"), F.col("discount_amount")).alias("lab_mrp")
    )


def promocode_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every case-folded promotion code with exactly one category and its name."""
    t = _tables(spark, tables_dir)
    return resolve_promocodes(t.promocodes, t.promocode_categories)


def channel_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketing channel of each booking."""
    t = _tables(spark, tables_dir)
    b = distinct_bookings(
        t.bookings, ["booking_by", "promocode", "total_admin_commission", "fixed_admin_commission"]
    )
    return E.with_channel(b, E.promo_lookup(t)).select(*KEY, "channel")


def booking_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lab, city and collection address of each booking."""
    t = _tables(spark, tables_dir)
    dims = {
        "labs": t.labs.select("id", F.col("name").alias("lab_name")),
        "cities": t.cities.select("id", F.col("name").alias("city_name")),
    }
    b = distinct_bookings(t.bookings, ["lab_id", "city_id", "address_id"])
    out = E.with_address(E.with_lab_and_city(b, dims), t.customer_addresses)
    return out.select(*KEY, "lab_name", "city_name", "pincode", "complete_address")


def booking_test_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each booking's distinct test names and types as sorted lists."""
    t = _tables(spark, tables_dir)
    b = distinct_bookings(t.bookings, [])
    return bookings_with_tests(t, b, restrict_lines=False).select(*KEY, "tests", "tests_type")


def test_name_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display name of each catalogue test."""
    return catalogue_names(_tables(spark, tables_dir).lab_tests).select("id", "test_name")


def test_type_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type of each catalogue test, the master's only when the title is missing."""
    return catalogue_names(_tables(spark, tables_dir).lab_tests).select("id", "test_type")


def duration_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking times as ``H:MM:SS`` text."""
    b = distinct_bookings(_tables(spark, tables_dir).bookings, ["booking_time"])
    return b.select(*KEY, text.duration_text(F.col("booking_time")).alias("time_text"))


def date_time_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking dates and creation times as text."""
    b = distinct_bookings(_tables(spark, tables_dir).bookings, ["booking_date", "created_at"])
    return b.select(
        *KEY,
        text.date_text(F.col("booking_date")).alias("date_text"),
        text.timestamp_text(F.col("created_at")).alias("created_text"),
    )


def null_blanks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nullable values as text, NULL shown as an empty cell."""
    b = distinct_bookings(
        _tables(spark, tables_dir).bookings, ["promocode", "booking_note", "discount_amount"]
    )
    schema = {f.name: f.dataType for f in b.schema.fields}
    return b.select(
        *KEY,
        text.plain_text(F.col("promocode"), schema["promocode"]).alias("promocode_text"),
        text.plain_text(F.col("booking_note"), schema["booking_note"]).alias("note_text"),
        text.plain_text(F.col("discount_amount"), schema["discount_amount"]).alias("discount_text"),
    )
