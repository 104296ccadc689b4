"""Planning ahead: expected demand, collectors for open bookings, and tests that sell together."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from booking_analytics.functions import columns as C
from booking_analytics.operators.bookings import distinct_bookings, in_window, window_filter
from booking_analytics.operators.ordering import with_positions
from booking_analytics.operators.test_lists import LINE_KEY, lines_of
from booking_analytics.plans.daily import held_slots, is_cancelled
from booking_analytics.plans.publish import default_target
from booking_analytics.session import shared_dir
from booking_analytics.settings import DEFAULT_RUN_DATE
from booking_analytics.sources.tables import BookingTables, table_path

#: Last day of the history that a forecast learns from, unless another is given.
DEFAULT_CUTOFF = datetime.date(2024, 5, 17)
#: Weeks of history behind a forecast.
HISTORY_WEEKS = 8
#: Days over which a holder's earlier bookings are counted to tell whether they will book again.
HABIT_SPANS = (30, 90, 170)


def collection_demand_forecast(
    spark: SparkSession, tables_dir: str, cutoff: datetime.date | str = DEFAULT_CUTOFF, days: int = 28
) -> DataFrame:
    """Expected bookings per city for each of the ``days`` after ``cutoff``, for planning how many collectors to have.

    A city's mean daily demand of the last weeks, times the weekday's share in
    all cities together: single weekdays of a small city are too noisy to repeat.
    Later bookings have no influence, and a city without bookings expects none.
    """
    t = BookingTables.from_parquet(spark, tables_dir)
    end = C.as_date(cutoff)
    recent = t.bookings.where(F.col("booking_date").between(F.date_sub(end, 7 * HISTORY_WEEKS - 1), end))
    booked = recent.select("city_id", "booking_date", "id").distinct()
    demand = booked.groupBy("city_id", F.dayofweek("booking_date").alias("weekday")).agg(F.count("*").alias("n"))
    level = demand.groupBy("city_id").agg((F.sum("n") / (7 * HISTORY_WEEKS)).alias("level"))
    weekdays = demand.groupBy("weekday").agg(F.sum("n").alias("n"))
    weekdays = weekdays.select("weekday", (7 * F.col("n") / F.sum("n").over(Window.partitionBy())).alias("factor"))  # seven rows
    ahead = F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, days)))
    dates = t.cities.select(F.col("id").alias("city_id")).distinct().withColumn("booking_date", ahead)
    return (
        dates.withColumn("weekday", F.dayofweek("booking_date"))
        .join(level, "city_id", "left")
        .join(weekdays, "weekday", "left")
        .select("city_id", "booking_date", F.coalesce(F.col("level") * F.col("factor"), F.lit(0.0)).alias("forecast"))
    )


def collector_assignment(
    spark: SparkSession, tables_dir: str, as_of: datetime.date | str = DEFAULT_RUN_DATE, default_limit: int = 1
) -> DataFrame:
    """A proposed collector for every open live booking of the run window that has none, for dispatch to confirm.

    Within a date, slot and city, both the bookings and the places that the
    city's collectors have left are numbered, and equal numbers meet. So as many
    bookings as possible get a collector; the others, and those without a time
    or city, get NULL.
    """
    t = BookingTables.from_parquet(spark, tables_dir)
    group = ["booking_date", "slot", "city_id"]
    known = t.phlebos.select(F.col("id").alias("phlebo_id"))
    live = t.bookings.where((F.col("source") == "live") & ~is_cancelled())
    waiting = in_window(live, as_of, columns=["booking_date", "booking_time", "city_id", "phlebo_id"]).join(known, "phlebo_id", "left_anti")
    waiting = waiting.select("id", "booking_date", C.slot(F.col("booking_time")).alias("slot"), "city_id")
    placed = with_positions(waiting, [F.col(c) for c in [*group, "id"]])
    groups = placed.groupBy(*group).agg(F.min("position").alias("first"), F.count("*").alias("waiting"))

    limits = spark.read.schema("phlebo_id bigint, city_id bigint, slot_limit int").parquet(table_path(tables_dir, "phlebo_limits"))
    collectors = limits.join(known, "phlebo_id", "left_semi").withColumn("slot_limit", F.coalesce("slot_limit", F.lit(default_limit)))
    loads = held_slots(t).where(window_filter(as_of)).groupBy("phlebo_id", "booking_date", "slot").agg(F.countDistinct("id").alias("load"))
    free = (
        groups.join(collectors, "city_id")
        .join(loads, ["phlebo_id", "booking_date", "slot"], "left")
        .withColumn("free", F.col("slot_limit") - F.coalesce("load", F.lit(0)))
        .where("free > 0")
    )
    earlier = Window.partitionBy(*group).orderBy("phlebo_id").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        free.withColumn("start", F.coalesce(F.sum("free").over(earlier), F.lit(0)))
        .where("start < waiting")
        .select(*group, "phlebo_id", F.explode(F.sequence("start", F.least(F.col("start") + F.col("free"), "waiting") - 1)).alias("place"))
    )
    numbered = placed.join(groups, group, "left").withColumn("place", F.col("position") - F.col("first"))
    return numbered.join(places, [*group, "place"], "left").select("id", "booking_date", "slot", "city_id", "phlebo_id")


def booking_habits(bookings: DataFrame, at: Column) -> DataFrame:
    """One row per holder with a booking dated up to ``at``: how lately and how often they booked before it."""
    days = F.datediff(at, F.col("booking_date"))
    counts = [F.log1p(F.count_if(days < span)).alias(f"last_{span}") for span in HABIT_SPANS]
    past = bookings.where(F.col("booking_date") <= at).groupBy("customer_id")
    return past.agg(F.log1p(F.least(F.min(days), F.lit(max(HABIT_SPANS)))).alias("latest"), *counts)


def return_forecast(
    spark: SparkSession, tables_dir: str, cutoff: datetime.date | str = "2024-03-17", horizon: int = 90, measured: str | None = None
) -> DataFrame:
    """Probability that each account holder books again within ``horizon`` days after ``cutoff``, for choosing whom to remind.

    A logistic regression learns from who came back in the ``horizon`` days up to
    ``cutoff``. How well such a model does on days it has not learned from is
    written to ``measured``: one fitted a horizon earlier is judged on the same days.
    """
    t = BookingTables.from_parquet(spark, tables_dir)
    end = C.as_date(cutoff)
    known = t.bookings.where(F.col("booking_date") <= end).join(t.customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    booked = distinct_bookings(known, ["customer_id", "booking_date"])
    inputs = VectorAssembler(inputCols=["latest", *(f"last_{span}" for span in HABIT_SPANS)], outputCol="features")

    def outcomes(back: int) -> DataFrame:
        """Habits up to ``back`` horizons before the cutoff, and who booked in the horizon after that."""
        at = F.date_sub(end, back * horizon)
        returned = booked.where((F.col("booking_date") > at) & (F.col("booking_date") <= F.date_add(at, horizon)))
        returned = returned.select("customer_id", F.lit(1.0).alias("returned")).distinct()
        return inputs.transform(booking_habits(booked, at).join(returned, "customer_id", "left").fillna(0.0, ["returned"]))

    def forecast(learned: DataFrame, judged: DataFrame) -> DataFrame:
        if learned.isEmpty():  # nothing is known about anyone's return
            return judged.withColumn("probability", F.lit(0.5))
        model = LogisticRegression(labelCol="returned", probabilityCol="chances", regParam=0.001).fit(learned)
        return model.transform(judged).withColumn("probability", vector_to_array("chances")[1])

    recent = outcomes(1).persist()
    test = forecast(outcomes(2), recent)
    share = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="returned").evaluate(test) if not recent.isEmpty() else None
    figures = test.agg(F.count("*").alias("holders"), F.avg("returned").alias("returned"), F.avg("probability").alias("expected"), F.lit(share).cast("double").alias("area_under_curve"))
    figures.write.parquet(measured or default_target(spark, "return_forecast"))
    result = forecast(recent, outcomes(0)).select("customer_id", "probability")
    recent.unpersist()
    return result


def often_paired(baskets: DataFrame, fewest: int) -> DataFrame:
    """``baskets`` with only those ``tests`` that can be in a set of two or more in ``fewest`` baskets; none without such a set.

    Such a test is in a pair with another one of its basket that ``fewest`` baskets contain.
    """
    firsts = baskets.select(*LINE_KEY, "tests", F.posexplode("tests").alias("at", "name"))
    pairs = firsts.select(*LINE_KEY, "name", F.explode(F.slice("tests", F.col("at") + 2, F.size("tests"))).alias("other"))
    often = pairs.groupBy("name", "other").count().where(F.col("count") >= fewest)
    # However many the baskets, no more pairs are that frequent than a mean basket has, divided by the least share.
    kept = pairs.join(F.broadcast(often), ["name", "other"], "left_semi")
    return kept.groupBy(*LINE_KEY).agg(F.array_union(F.collect_set("name"), F.collect_set("other")).alias("tests"))


def test_bundles(spark: SparkSession, tables_dir: str, min_share: float = 0.002) -> DataFrame:
    """Sets of two or more tests that at least ``min_share`` of the bookings with tests contain: candidates for packages.

    Tests go by their master's name in lower case. Bookings whose tests have no
    such name do not count.
    """
    t = BookingTables.from_parquet(spark, tables_dir)
    names = t.lab_tests.where("master_name is not null").select(F.col("id").alias("test_id"), F.lower("master_name").alias("name"))
    lines = lines_of(t.booking_tests, distinct_bookings(t.bookings, []))
    baskets = lines.join(names, "test_id").groupBy(*LINE_KEY).agg(F.array_sort(F.collect_set("name")).alias("tests")).persist()
    total = baskets.count()
    fewest = max(math.ceil(Decimal(str(min_share)) * total), 1)
    paired = often_paired(baskets, fewest).select("tests").persist()
    kept = paired.count()
    if kept:
        # Half a booking less, so that rounding cannot raise the least count.
        found = FPGrowth(itemsCol="tests", minSupport=(fewest - 0.5) / kept).fit(paired).freqItemsets.where(F.size("items") > 1)
        found = found.select(F.array_sort("items").alias("tests"), F.col("freq").alias("bookings"), (F.col("freq") / total).alias("share"))
        shared_dir(spark)
        found = found.checkpoint()  # the sets are few, and what they were found in is let go
    else:
        found = spark.createDataFrame([], "tests array<string>, bookings bigint, share double")
    paired.unpersist()
    baskets.unpersist()
    return found
