"""Gap-free positions in a global order across many partitions."""

from pyspark.sql import functions as F

from booking_analytics.operators.ordering import with_positions


def test_positions_follow_the_order(spark):
    df = spark.range(0, 5000, numPartitions=13).select(
        (F.col("id") % 7).alias("day"), (F.col("id") * 7919 % 5000).alias("key")
    )
    out = with_positions(df, [F.col("day"), F.col("key")]).orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(1, 5001))
    keys = [(r["day"], r["key"]) for r in out]
    assert keys == sorted(keys)


def test_positions_repeat_across_runs(spark):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") % 3).alias("d"), "id")
    first = {r["id"]: r["position"] for r in with_positions(df, [F.col("d"), F.col("id")]).collect()}
    second = {r["id"]: r["position"] for r in with_positions(df, [F.col("d"), F.col("id")]).collect()}
    assert first == second


def test_empty_frame(spark):
    df = spark.range(0).select("id")
    assert with_positions(df, [F.col("id")]).count() == 0
