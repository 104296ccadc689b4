"""A sentinel key carried by most rows is spread over the join's partitions."""

from pyspark.sql import functions as F

from booking_analytics.functions.columns import is_holder_patient
from booking_analytics.operators.lookups import spread_lookup


def test_never_matching_rows_do_not_gather_in_one_partition(spark):
    keys = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    }
    saved = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        facts = spark.range(0, 20000).select(
            F.lit("live").alias("source"),
            F.col("id"),
            F.when(F.col("id") % 10 == 0, F.col("id") % 50 + 1).otherwise(F.lit(0)).alias("family_member_id"),
        )
        members = spark.range(1, 51).select(F.col("id"), (F.col("id") * 2).alias("owner"))
        fm = F.col("family_member_id")
        joined = spread_lookup(facts, members, fm, ["source", "id"], never_matches=is_holder_patient(fm))
        sizes = [r["n"] for r in joined.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n")).collect()]
        assert sum(sizes) == 20000
        assert max(sizes) < 0.3 * 20000
        matched = joined.where(F.col("owner").isNotNull()).count()
        assert matched == 2000
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
