"""A growing table of which few rows are needed is thinned out where it is read."""

from pyspark.sql import functions as F

from booking_analytics.operators.lookups import rows_needed


def test_other_rows_are_dropped_before_any_shuffle(spark):
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the keys were many
    try:
        dim = spark.range(0, 20000).select(F.lit("live").alias("source"), "id", F.col("id").alias("value"))
        facts = spark.range(0, 40).select(F.lit("live").alias("kind"), F.when(F.col("id") > 0, F.col("id") * 100).alias("holder"))
        needed = set(range(100, 4000, 100))
        for found in (rows_needed(dim, facts, "holder"), rows_needed(dim, facts, ["kind", "holder"], ["source", "id"])):
            assert found.columns == dim.columns
            ids = [r.id for r in found.collect()]
            assert needed <= set(ids) and len(ids) == len(set(ids)) < 100
            plan = found._jdf.queryExecution().sparkPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
