"""Typed reads, landing extracts, the backfill's snapshots and the JDBC query text."""

import collections
import datetime
import glob
import os

import pytest

from booking_analytics.plans.publish import booking_report_backfill, day_target, refresh
from booking_analytics.sources import jdbc, schemas
from booking_analytics.sources.extract import read_extract, source_extract
from booking_analytics.sources.snapshot import read_snapshot
from booking_analytics.sources.tables import BookingTables, SchemaMismatch, read_table

from conftest import sf_dir


def test_strict_read_fails_on_a_wrong_type(spark, scratch):
    wrong = spark.createDataFrame([("1", "x")], "id string, name string")
    wrong.write.parquet(os.path.join(scratch, "labs.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "labs", strict=True)


def test_strict_read_fails_on_a_missing_column(spark, scratch):
    spark.createDataFrame([(1,)], "id bigint").write.parquet(os.path.join(scratch, "cities.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "cities", strict=True)


def test_extract_keeps_every_row_and_partitions_by_source(spark, scratch):
    src = sf_dir("sf0.001")
    target = os.path.join(scratch, "extracts")
    counts = {r["table_name"]: r["row_count"] for r in source_extract(spark, src, target).collect()}
    assert set(counts) == set(schemas.TABLE_SCHEMAS)
    for name in schemas.TABLE_SCHEMAS:
        assert counts[name] == read_table(spark, src, name).count()
        back = read_extract(spark, target, name)
        assert back.schema == read_table(spark, src, name).schema
        assert collections.Counter(map(tuple, back.collect())) == collections.Counter(
            map(tuple, read_table(spark, src, name).collect())
        )
    assert {os.path.basename(p) for p in glob.glob(os.path.join(target, "bookings.parquet", "source=*"))} == {
        "source=live",
        "source=history",
    }


def test_backfill_publishes_one_snapshot_per_run_date(spark, scratch):
    target = os.path.join(scratch, "backfill")
    first, last = datetime.date(2024, 6, 13), datetime.date(2024, 6, 15)
    rows = booking_report_backfill(spark, sf_dir("sf0.01"), first, last, target=target)
    assert rows.select("run_date").distinct().count() == 3
    tables = BookingTables.from_parquet(spark, sf_dir("sf0.01"))
    refreshed = os.path.join(scratch, "refresh")
    refresh(tables, refreshed, last)
    # Row for row, a backfilled day is what that day's refresh publishes.
    assert read_snapshot(spark, day_target(target, last)).collect() == read_snapshot(spark, refreshed).collect()


def test_jdbc_query_converts_times_of_day_to_seconds():
    text = jdbc._select_list("jdbc:mysql://db/booking", "bookings")
    assert "TIME_TO_SEC(booking_time) AS booking_time" in text
    assert "source" not in text.split(", ")
    assert jdbc._select_list("jdbc:postgresql://db/booking", "bookings").count("EXTRACT(EPOCH FROM booking_time)") == 1
    assert jdbc._select_list("jdbc:mysql://db/booking", "labs") == "id, name"


def test_jdbc_layout_covers_every_table():
    assert {s.name for s in jdbc.DEFAULT_LAYOUT} == set(schemas.TABLE_SCHEMAS)
    sources = {(s.name, s.source) for s in jdbc.DEFAULT_LAYOUT if s.source}
    assert sources == {("bookings", "live"), ("bookings", "history"), ("booking_tests", "live"), ("booking_tests", "history")}


def test_jdbc_columns_widen_losslessly_or_fail(spark):
    from booking_analytics.sources.jdbc import conform_jdbc

    ok = spark.createDataFrame([(1, "Lab")], "ID int, NAME string")
    assert conform_jdbc("labs", ok).schema == schemas.ID_NAME
    bad = spark.createDataFrame([(1.5, "Lab")], "id double, name string")
    with pytest.raises(SchemaMismatch):
        conform_jdbc("labs", bad)
    money = spark.createDataFrame([(1, "x", 3)], "id bigint, promocode string, promocode_category int")
    assert conform_jdbc("promocodes", money).schema == schemas.PROMOCODES
