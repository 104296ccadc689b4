"""The forecast of returning holders: its quality on later bookings, and that these have no influence."""

import datetime

import pytest
from pyspark.sql import functions as F

from booking_analytics.plans import planning, sharing
from booking_analytics.sources.tables import BookingTables

from conftest import sf_dir

CUTOFF = datetime.date(2024, 3, 17)


def test_forecast_ranks_holders_who_return_higher(spark, scratch):
    found = planning.return_forecast(spark, sf_dir("sf0.1"), measured=f"{scratch}/measured").toPandas()
    t = BookingTables.from_parquet(spark, sf_dir("sf0.1"))
    later = t.bookings.where(F.col("booking_date").between(F.lit(CUTOFF) + F.expr("interval 1 day"), F.date_add(F.lit(CUTOFF), 90)))
    came = found["customer_id"].isin({r.customer_id for r in later.select("customer_id").distinct().collect()})
    ranks = found["probability"].rank()
    area = (ranks[came].sum() - came.sum() * (came.sum() + 1) / 2) / (came.sum() * (~came).sum())
    assert len(found) > 1000 and found["customer_id"].is_unique and found["probability"].between(0, 1).all()
    assert area >= 0.54 and abs(found["probability"].mean() - came.mean()) < 0.1
    measured = spark.read.parquet(f"{scratch}/measured").first()
    assert measured.holders > 1000 and measured.area_under_curve > 0.5


def test_later_bookings_have_no_influence(spark, scratch):
    for name in ("customers", "bookings"):
        table = spark.read.parquet(f"{sf_dir('odd')}/{name}.parquet")
        (table if name == "customers" else table.where(F.col("booking_date") <= F.lit(CUTOFF))).write.parquet(f"{scratch}/{name}.parquet")
    whole, cut = (dict(map(tuple, planning.return_forecast(spark, path).collect())) for path in (sf_dir("odd"), scratch))
    assert whole.keys() == cut.keys() and all(whole[i] == pytest.approx(cut[i], abs=1e-6) for i in whole)


def test_second_expiry_clears_nothing_and_loses_no_row(spark, scratch):
    first = sharing.personal_data_expiry(spark, sf_dir("odd"), target=f"{scratch}/once")
    again = sharing.personal_data_expiry(spark, f"{scratch}/once", target=f"{scratch}/twice")
    assert first.where("cleared > 0").count() > 5 and again.where("cleared > 0").count() == 0 and again.count() == 12
    for name in sharing.PERSONAL_COLUMNS:
        sizes = {spark.read.parquet(f"{path}/{name}.parquet").count() for path in (sf_dir("odd"), f"{scratch}/once")}
        assert len(sizes) == 1
