"""The distinct-patient sketch stays within 5% of the exact count in every group."""

from pyspark.sql import functions as F

from booking_analytics.plans.daily import approx_distinct_patients_daily
from booking_analytics.sources.tables import read_table

from conftest import sf_dir


def test_estimates_within_five_percent(spark):
    path = sf_dir("sf0.01")
    est = approx_distinct_patients_daily(spark, path)
    b = read_table(spark, path, "bookings").where(
        F.col("customer_id").isNotNull() & F.col("family_member_id").isNotNull() & F.col("booking_date").isNotNull()
    )
    exact = b.groupBy("booking_date", "lab_id").agg(
        F.countDistinct("customer_id", "family_member_id").alias("exact")
    )
    joined = est.join(exact, [est.booking_date == exact.booking_date, est.lab_id.eqNullSafe(exact.lab_id)], "full")
    rows = joined.collect()
    assert rows and len(rows) == exact.count() == est.count()
    for r in rows:
        assert abs(r["patients_est"] - r["exact"]) <= 0.05 * r["exact"]
