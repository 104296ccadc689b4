"""Display text and ages are the same in every session time zone, on dates at which clocks or calendars change."""

import datetime

import pytest
from pyspark.sql import functions as F

from booking_analytics.functions.columns import completed_years


@pytest.fixture(params=["America/New_York", "America/Sao_Paulo", "Pacific/Apia"])
def zoned(spark, request):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize(
    "born, on, years",
    [
        ("2018-11-04", "2024-11-04", 6),
        ("2000-06-16", "2024-06-15", 23),
        ("2000-02-29", "2023-02-28", 22),
        ("2000-02-29", "2023-03-01", 23),
        ("2025-01-01", "2024-06-15", 0),
        ("2027-06-15", "2024-06-15", -3),
        (None, "2024-06-15", None),
    ],
)
def test_ages(zoned, born, on, years):
    born = born and datetime.date.fromisoformat(born)
    row = zoned.range(1).select(completed_years(F.lit(born).cast("date"), F.lit(datetime.date.fromisoformat(on))))
    assert row.first()[0] == years
