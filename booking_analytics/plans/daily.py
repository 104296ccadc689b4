"""Daily operational aggregates over the whole booking history.

Every aggregate is a single ``groupBy`` with partial aggregation before its
shuffle, so a hot group (one lab, one channel, one test) is combined inside
each task first. Distinct counts of booking ids are computed by grouping on
(group, id) first, which Spark splits across tasks, and never by collecting
ids into one set. Spark broadcasts the fixed lookup tables by their size.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from booking_analytics.functions import columns as C
from booking_analytics.functions import labels
from booking_analytics.operators import enrich as E
from booking_analytics.operators.bookings import distinct_bookings, in_window
from booking_analytics.operators.test_lists import catalogue_names
from booking_analytics.settings import DEFAULT_BRAND, DEFAULT_RUN_DATE
from booking_analytics.sources.tables import BookingTables, table_path

# Binary logarithm of the distinct-patient sketch's largest size: an error of about 0.8%.
PATIENT_SKETCH_LOG_SIZE = 14


def _tables(spark: SparkSession, tables_dir: str) -> BookingTables:
    return BookingTables.from_parquet(spark, tables_dir)


def _cities(t: BookingTables) -> DataFrame:
    return t.cities.select("id", F.col("name").alias("city_name"))


def slot_counts(bookings: DataFrame, cities: DataFrame) -> DataFrame:
    """Distinct booking ids per (booking_date, city_name, slot) over dated, timed rows."""
    rows = bookings.where(F.col("booking_date").isNotNull() & F.col("booking_time").isNotNull()).select(
        "id", "booking_date", "city_id", C.slot(F.col("booking_time")).alias("slot")
    )
    named = E.lookup(rows, cities, "city_id")
    per_id = named.select("booking_date", "city_name", "slot", "id").distinct()
    return per_id.groupBy("booking_date", "city_name", "slot").agg(
        F.count(F.lit(1)).cast("bigint").alias("bookings")
    )


def slot_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per day, city and half-hour slot, for planning collector capacity."""
    t = _tables(spark, tables_dir)
    return slot_counts(t.bookings, _cities(t))


def phlebo_day_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each collector's day: distinct bookings held and the slots covered."""
    t = _tables(spark, tables_dir)
    names = E.staff_names(t.phlebos, "phlebo_name")
    rows = t.bookings.where(F.col("booking_date").isNotNull()).select(
        "id", "phlebo_id", "booking_date", C.slot(F.col("booking_time")).alias("slot")
    )
    held = rows.join(names, rows["phlebo_id"] == names["id"], "inner").drop(names["id"])
    day = held.groupBy("phlebo_id", "booking_date", "phlebo_name").agg(
        F.countDistinct("id").cast("bigint").alias("bookings"),
        F.array_sort(F.collect_set("slot")).alias("slots"),
    )
    return day.select(
        "phlebo_id",
        "booking_date",
        "phlebo_name",
        "bookings",
        F.when(F.size("slots") > 0, F.array_join("slots", ", ")).alias("slots"),
    )


def _dated_bookings(t: BookingTables, columns: list[str]) -> DataFrame:
    return distinct_bookings(t.bookings.where(F.col("booking_date").isNotNull()), ["booking_date", *columns])


def channel_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings and stored revenue per day and marketing channel."""
    t = _tables(spark, tables_dir)
    promos = E.promo_lookup(t)
    b = _dated_bookings(
        t,
        ["booking_by", "promocode", "total_admin_commission", "fixed_admin_commission", "total_paid_amount"],
    )
    return (
        E.with_channel(b, promos)
        .groupBy("booking_date", "channel")
        .agg(F.count(F.lit(1)).cast("bigint").alias("bookings"), F.sum("total_paid_amount").alias("revenue"))
    )


def lab_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lab and day: bookings, billed amounts, net lab price and stored revenue."""
    t = _tables(spark, tables_dir)
    labs = t.labs.select("id", F.col("name").alias("lab_name"))
    b = _dated_bookings(t, ["lab_id", "total_actual_amount", "discount_amount", "total_paid_amount"])
    per_lab = b.groupBy("booking_date", "lab_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("bookings"),
        F.sum("total_actual_amount").alias("actual"),
        F.sum(C.net_lab_price(F.col("total_actual_amount"), F.col("discount_amount"))).alias("mrp"),
        F.sum("total_paid_amount").alias("revenue"),
    )
    return E.lookup(per_lab, labs, "lab_id").select(
        "booking_date", "lab_id", "lab_name", "bookings", "actual", "mrp", "revenue"
    )


def test_demand_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bookings order each catalogue test per day.

    Lines are first counted per (booking, test) with a map-side combine, so
    repeated lines and a booking id holding many lines shrink before the join
    with the booking dates.
    """
    t = _tables(spark, tables_dir)
    names = catalogue_names(t.lab_tests).select(F.col("id").alias("test_id"), "test_name")
    dates = _dated_bookings(t, []).select("source", F.col("id").alias("booking_id"), "booking_date")
    per_line = (
        t.booking_tests.join(names, "test_id", "inner")
        .groupBy("source", "booking_id", "test_id", "test_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    dated = per_line.join(dates, ["source", "booking_id"], "inner")
    return dated.groupBy("booking_date", "test_id", "test_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("bookings"), F.sum("n").cast("bigint").alias("lines")
    )


def promocode_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Use of each typed promotion code: bookings, whether it is known, category and discount."""
    t = _tables(spark, tables_dir)
    promos = E.promo_lookup(t)
    b = distinct_bookings(
        t.bookings.where(F.col("promocode").isNotNull() & (F.col("promocode") != "")),
        ["promocode", "promocode_discount_amount"],
    )
    used = b.groupBy(C.code_key(F.col("promocode")).alias("code_key")).agg(
        F.count(F.lit(1)).cast("bigint").alias("bookings"),
        F.sum("promocode_discount_amount").alias("discount"),
    )
    known = promos.select("code_key", "category_name", F.lit(True).alias("known"))
    return used.join(known, "code_key", "left").select(
        "code_key",
        "bookings",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        "category_name",
        "discount",
    )


def stage_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per day, source and booking stage."""
    b = _dated_bookings(_tables(spark, tables_dir), ["booking_tracking_id"])
    return b.groupBy(
        "booking_date", "source", labels.booking_stage(F.col("booking_tracking_id")).alias("booking_stage")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("bookings"))


def customer_type_mix_daily(spark: SparkSession, tables_dir: str, brand: str = DEFAULT_BRAND) -> DataFrame:
    """Bookings and stored revenue per day and customer type."""
    b = _dated_bookings(_tables(spark, tables_dir), ["booking_admin_type", "total_paid_amount"])
    return b.groupBy(
        "booking_date", labels.customer_type(F.col("booking_admin_type"), brand).alias("customer_type")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("bookings"), F.sum("total_paid_amount").alias("revenue"))


def unassigned_collections(
    spark: SparkSession, tables_dir: str, as_of: datetime.date | str = DEFAULT_RUN_DATE
) -> DataFrame:
    """In-window bookings with no known collector, with when and where they are due."""
    t = _tables(spark, tables_dir)
    known = t.phlebos.select(F.col("id").alias("phlebo_id"))
    b = in_window(t.bookings, as_of, columns=["booking_date", "booking_time", "phlebo_id", "city_id", "address_id", "status"])
    open_rows = b.join(known, "phlebo_id", "left_anti")
    placed = E.with_address(E.lookup(open_rows, _cities(t), "city_id"), t.customer_addresses)
    return placed.select(
        "source", "id", "booking_date", C.slot(F.col("booking_time")).alias("slot"), "city_name", "pincode", "status"
    )


def approx_distinct_patients_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct patients, (holder, member) pairs, per day and lab.

    A HyperLogLog sketch per group replaces an exact distinct count: it merges
    across tasks, starts small and has a largest size, so neither many small
    groups nor a lab with a large share of all bookings cost much. Repeats and cross-source copies add
    nothing because the sketch ignores duplicates.
    """
    b = _tables(spark, tables_dir).bookings.where(
        F.col("customer_id").isNotNull() & F.col("family_member_id").isNotNull() & F.col("booking_date").isNotNull()
    )
    patients = F.hll_sketch_agg(F.xxhash64("customer_id", "family_member_id"), F.lit(PATIENT_SKETCH_LOG_SIZE))
    return b.groupBy("booking_date", "lab_id").agg(
        F.hll_sketch_estimate(patients).cast("double").alias("patients_est")
    )


def is_cancelled() -> Column:
    """Whether a booking's status is cancelled, whatever its case and outer spaces; a NULL status is not."""
    return F.coalesce(F.lower(F.trim("status")) == "cancelled", F.lit(False))


def held_slots(t: BookingTables) -> DataFrame:
    """(id, phlebo_id, city_id, booking_date, slot) of the dated and timed bookings that are not cancelled."""
    return t.bookings.where(F.col("booking_date").isNotNull() & F.col("booking_time").isNotNull() & ~is_cancelled()).select(
        "id", "phlebo_id", "city_id", "booking_date", C.slot(F.col("booking_time")).alias("slot")
    )


def collector_double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known collectors holding two or more bookings in one half-hour slot of a day.

    Cancelled bookings hold no one. Both sources count and an id held by both
    counts once, so a booking and its history copy never look like a clash. For dispatch: each row is a
    collector who cannot be at every address of that slot.
    """
    t = _tables(spark, tables_dir)
    names = E.staff_names(t.phlebos, "phlebo_name")
    rows = held_slots(t)
    held = rows.join(names, rows["phlebo_id"] == names["id"], "inner").drop(names["id"])
    per_slot = held.groupBy("phlebo_id", "booking_date", "slot", "phlebo_name").agg(
        F.countDistinct("id").cast("bigint").alias("bookings")
    )
    return per_slot.where(F.col("bookings") >= 2).select(
        "phlebo_id", "booking_date", "slot", "phlebo_name", "bookings"
    )


def collector_overbooking(spark: SparkSession, tables_dir: str, default_limit: int = 1) -> DataFrame:
    """Collectors with more bookings in a half-hour slot than their limit, per day and city, for dispatch to relieve.

    ``load`` counts a collector's distinct bookings of the slot in all cities,
    ``city_load`` those in the row's city. Collectors without a limit have
    ``default_limit``; a limit of 0 stands.
    """
    t = _tables(spark, tables_dir)
    slot = ["phlebo_id", "booking_date", "slot"]
    limits = spark.read.schema("phlebo_id bigint, slot_limit int").parquet(table_path(tables_dir, "phlebo_limits"))
    names = E.staff_names(t.phlebos, "phlebo_name").withColumnRenamed("id", "phlebo_id")
    collectors = names.join(limits, "phlebo_id", "left").withColumn("slot_limit", F.coalesce("slot_limit", F.lit(default_limit)))
    held = held_slots(t).distinct()
    loads = held.groupBy(*slot).agg(F.countDistinct("id").alias("load"))
    over = loads.join(collectors, "phlebo_id").where("load > slot_limit")
    by_city = held.groupBy(*slot, "city_id").agg(F.count("*").alias("city_load"))
    return E.lookup(by_city.join(over, slot), _cities(t), "city_id").select(
        "booking_date", "city_id", "slot", "phlebo_id", "city_name", "phlebo_name", "city_load", "load", "slot_limit"
    )


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many account holders come back: by month of first booking, what they book in every month since.

    Bookings are summed by holder and month first, so an account with very many
    of them is one row a month from then on.
    """
    t = _tables(spark, tables_dir)
    b = _dated_bookings(t, ["customer_id", "total_paid_amount"]).where("customer_id is not null")
    monthly = b.groupBy("customer_id", F.trunc("booking_date", "month").alias("month")).agg(
        F.count("*").alias("n"), F.sum("total_paid_amount").alias("paid")
    )
    known = monthly.join(t.customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    cohorts = known.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    months = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return cohorts.groupBy("cohort_month", months.alias("months_after")).agg(
        F.count("*").alias("holders"),
        F.sum("n").alias("bookings"),
        F.sum("paid").cast("decimal(22,2)").alias("revenue"),
    )
