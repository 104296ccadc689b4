"""Revenue and customer analyses over the whole booking history.

A booking counts once per source, however often its row is repeated. Groups are
combined in every task before the shuffle, and what is sorted afterwards is
days, not bookings, so one busy lab or holder fills no task.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from booking_analytics.functions import columns as C
from booking_analytics.operators import enrich as E
from booking_analytics.operators.bookings import distinct_bookings
from booking_analytics.plans.publish import default_target
from booking_analytics.settings import DEFAULT_RUN_DATE
from booking_analytics.sources.tables import BookingTables

REVENUE = "decimal(22,2)"
#: Size of the quantile sketches: ranks are off by about 0.13 percentage points at most.
QUANTILE_SKETCH_SIZE = 4000
#: Binary logarithm of the patient sketches' size: shared patients are off by about 0.1% of both labs' patients.
PATIENT_SKETCH_LOG_SIZE = 18


def care_episodes(spark: SparkSession, tables_dir: str, gap: int = 14) -> DataFrame:
    """Bookings of one account holder that belong together, each at most ``gap`` days after the one before.

    Sorted per holder are the days with bookings, not the bookings, so an account
    with millions of bookings has as many rows to sort as the history has days.
    """
    t = BookingTables.from_parquet(spark, tables_dir)
    dated = distinct_bookings(t.bookings.where("booking_date is not null"), ["customer_id", "booking_date", "total_paid_amount"])
    known = dated.join(t.customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    days = known.groupBy("customer_id", "booking_date").agg(F.sum("total_paid_amount").alias("revenue"))
    in_order = Window.partitionBy("customer_id").orderBy("booking_date")
    starts = F.coalesce(F.datediff("booking_date", F.lag("booking_date").over(in_order)) > gap, F.lit(True))
    numbered = days.withColumn("starts", starts.cast("int")).withColumn("episode", F.sum("starts").over(in_order))
    dates = numbered.groupBy("customer_id", "episode").agg(
        F.min("booking_date").alias("first_date"), F.max("booking_date").alias("last_date"), F.sum("revenue").cast(REVENUE).alias("revenue")
    )
    ids = known.join(numbered.select("customer_id", "booking_date", "episode"), ["customer_id", "booking_date"])
    counts = ids.select("customer_id", "episode", "id").distinct().groupBy("customer_id", "episode").agg(F.count("*").alias("bookings"))
    return dates.join(counts, ["customer_id", "episode"]).select("customer_id", "first_date", "last_date", "bookings", "revenue")


def revenue_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings and revenue by lab, city and channel, with every subtotal and the grand total.

    The bookings are first summed by all three columns; the subtotals are made
    from these sums. ``by_lab``, ``by_city`` and ``by_channel`` tell a subtotal
    from a group whose value is NULL.
    """
    t = BookingTables.from_parquet(spark, tables_dir)
    needed = ["lab_id", "city_id", "booking_by", "promocode", "total_admin_commission", "fixed_admin_commission", "total_paid_amount"]
    by_all = (
        E.with_channel(distinct_bookings(t.bookings, needed), E.promo_lookup(t))
        .groupBy("lab_id", "city_id", "channel")
        .agg(F.count("*").alias("n"), F.sum("total_paid_amount").alias("paid"))
    )
    split = [(F.grouping(name) == 0).alias(flag) for name, flag in (("lab_id", "by_lab"), ("city_id", "by_city"), ("channel", "by_channel"))]
    totals = by_all.cube("lab_id", "city_id", "channel").agg(*split, F.sum("n").alias("bookings"), F.sum("paid").cast(REVENUE).alias("revenue"))
    # An empty table has no groups, not even a grand total.
    return totals.where("bookings > 0").select("by_lab", "by_city", "by_channel", "lab_id", "city_id", "channel", "bookings", "revenue")


def unusual_revenue_days(
    spark: SparkSession, tables_dir: str, as_of: datetime.date | str = DEFAULT_RUN_DATE, span: int = 28, factor: int = 3
) -> DataFrame:
    """Days before ``as_of`` on which a lab's revenue is more than ``factor`` standard deviations from its last ``span`` days.

    Every lab gets a row for each day since its first booking, so days without
    bookings count as days without revenue. The comparison is made in whole cents
    without rounding: ``n`` times a day's revenue less the span's sum, squared, against
    ``factor`` squared times ``n`` times the sum of squares less the squared sum.
    """
    t = BookingTables.from_parquet(spark, tables_dir)
    end = C.as_date(as_of)
    booked = distinct_bookings(t.bookings.where((F.col("booking_date") < end) & F.col("lab_id").isNotNull()), ["lab_id", "booking_date", "total_paid_amount"])
    sums = booked.groupBy("lab_id", "booking_date").agg(F.coalesce(F.sum("total_paid_amount"), F.lit(0)).cast(REVENUE).alias("revenue"))
    labs = sums.groupBy("lab_id").agg(F.min("booking_date").alias("first"))
    calendar = labs.select("lab_id", "first", F.explode(F.sequence("first", F.date_sub(end, 1))).alias("booking_date"))
    days = calendar.join(sums, ["lab_id", "booking_date"], "left").withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(REVENUE))
    before = Window.partitionBy("lab_id").orderBy("booking_date").rowsBetween(-span, -1)
    cents = (F.col("revenue") * 100).cast("decimal(18,0)")
    framed = days.withColumn("cents", cents).withColumn("total", F.sum("cents").over(before).cast("decimal(18,0)"))
    framed = framed.withColumn("squares", F.sum((F.col("cents") * F.col("cents")).cast("decimal(38,0)")).over(before))
    apart = (span * F.col("cents") - F.col("total")).cast("decimal(19,0)")
    variance = span * F.col("squares") - F.col("total") * F.col("total")
    judged = framed.where(F.datediff("booking_date", "first") >= span).where(apart * apart > factor * factor * variance)
    return judged.select(
        "lab_id",
        "booking_date",
        "revenue",
        (F.col("total").cast("double") / (100 * span)).alias("usual"),
        (F.sqrt(variance.cast("double")) / (100 * span)).alias("spread"),
    )


def lead_time_summaries(bookings: DataFrame) -> DataFrame:
    """``(city_id, booking_date, bookings, sketch)``: how many days ahead the collections of each city and date were booked."""
    timed = distinct_bookings(bookings.where("booking_date is not null and booking_time is not null"), ["city_id", "booking_date", "booking_time", "created_at"])
    created = F.hour("created_at") * 3600 + F.minute("created_at") * 60 + F.date_part(F.lit("SECOND"), "created_at").cast("double")
    days = F.datediff("booking_date", F.to_date("created_at")) + (F.col("booking_time") - created) / 86_400
    return timed.groupBy("city_id", "booking_date").agg(F.count("*").alias("bookings"), F.kll_sketch_agg_double(days, F.lit(QUANTILE_SKETCH_SIZE)).alias("sketch"))


def lead_time_quantiles(
    spark: SparkSession,
    tables_dir: str,
    first: datetime.date | str = "2023-07-01",
    last: datetime.date | str = "2024-06-14",
    summaries: str | None = None,
) -> DataFrame:
    """How many days ahead collections are booked: median, 90th and 99th percentile per city, for dates from ``first`` to ``last``.

    A sketch per city and date is written to ``summaries``. Sketches can be merged, so
    any other range is answered by :func:`lead_times_between` from the written
    table, without reading the bookings again.
    """
    path = summaries or default_target(spark, "lead_time_summaries")
    lead_time_summaries(BookingTables.from_parquet(spark, tables_dir).bookings).write.parquet(path)
    return lead_times_between(spark.read.parquet(path), first, last)


def lead_times_between(summaries: DataFrame, first: datetime.date | str, last: datetime.date | str) -> DataFrame:
    """Quantiles per city for a range of dates, from :func:`lead_time_summaries` alone."""
    chosen = summaries.where(F.col("booking_date").between(C.as_date(first), C.as_date(last)))
    merged = chosen.groupBy("city_id").agg(F.sum("bookings").alias("bookings"), F.kll_merge_agg_double("sketch", F.lit(QUANTILE_SKETCH_SIZE)).alias("sketch"))
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))]
    return merged.select("city_id", "bookings", *quantiles)


def patients_shared_by_labs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of patients that each two labs have in common, to see which compete for the same people.

    Each lab's patients are kept as a sketch of bounded size. A pair's sketches meet
    by its key and are intersected, so the bookings are read once.
    """
    t = BookingTables.from_parquet(spark, tables_dir)
    known = t.labs.select(F.col("id").alias("lab_id"))
    visits = t.bookings.where("customer_id is not null and family_member_id is not null").join(known, "lab_id", "left_semi")
    sketch = F.theta_sketch_agg(F.xxhash64("customer_id", "family_member_id"), F.lit(PATIENT_SKETCH_LOG_SIZE)).alias("patients")
    path = default_target(spark, "lab_patients")
    visits.groupBy("lab_id").agg(sketch).write.parquet(path)
    labs = spark.read.parquet(path)
    ids = sorted(r.lab_id for r in labs.select("lab_id").collect())  # a fixed table of a few dozen labs
    other = F.explode(F.array(*map(F.lit, ids)).cast("array<bigint>"))
    pairs = labs.withColumn("other", other).where("lab_id <> other")
    shared = pairs.groupBy(F.least("lab_id", "other").alias("lab_a"), F.greatest("lab_id", "other").alias("lab_b")).agg(F.theta_intersection_agg("patients").alias("both"))
    return shared.select("lab_a", "lab_b", F.theta_sketch_estimate("both").cast("double").alias("shared_est"))
