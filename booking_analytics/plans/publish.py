"""Rendering and publishing the booking report.

``render`` turns the typed report into the sheet's all-text form;
``refresh`` is the scheduled job: read the tables, build the report for the
run date, render it and publish it as the target's new snapshot.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from booking_analytics.functions import text
from booking_analytics.operators.bookings import distinct_bookings, in_window
from booking_analytics.operators.enrich import REPORT_COLUMNS, enrich, report_dimensions
from booking_analytics.operators.ordering import with_positions
from booking_analytics.plans.report import ORDER_KEYS, bookings_with_tests, build_booking_report, ordered
from booking_analytics.session import shared_dir
from booking_analytics.settings import DEFAULT_BRAND, DEFAULT_RUN_DATE
from booking_analytics.sources import snapshot
from booking_analytics.sources.tables import BookingTables

# Report columns holding a time of day in seconds, shown as H:MM:SS.
DURATION_COLUMNS = ("booking_time",)
# Tasks that share the rows of one run date when a backfill writes them.
DAY_PARTS = 16


def render(report: DataFrame) -> DataFrame:
    """All-text display form of a report, column names and order kept."""
    cells = []
    for f in report.schema.fields:
        col = F.col(f.name)
        if f.name in DURATION_COLUMNS:
            cells.append(text.duration_text(col).alias(f.name))
        else:
            cells.append(text.plain_text(col, f.dataType).alias(f.name))
    return report.select(*cells)


def report_display(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime.date | str = DEFAULT_RUN_DATE,
    brand: str = DEFAULT_BRAND,
) -> DataFrame:
    """The booking report as the published sheet shows it: 31 text columns."""
    return render(build_booking_report(BookingTables.from_parquet(spark, tables_dir), as_of, brand))


def refresh(
    tables: BookingTables,
    target: str,
    as_of: datetime.date | str = DEFAULT_RUN_DATE,
    brand: str = DEFAULT_BRAND,
) -> int:
    """Build, render and publish the report for ``as_of``; return the data rows written."""
    return snapshot.publish(render(build_booking_report(tables, as_of, brand)), target)


def default_target(spark: SparkSession, name: str) -> str:
    """A new folder for ``name`` under the session's shared folder."""
    return f"{shared_dir(spark)}/{name}/{snapshot.new_run_id()}"


def _rows_written(spark: SparkSession, rows: int) -> DataFrame:
    return spark.createDataFrame([(rows,)], "rows_written bigint")


def report_refresh(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    as_of: datetime.date | str = DEFAULT_RUN_DATE,
    brand: str = DEFAULT_BRAND,
) -> DataFrame:
    """Scheduled refresh: publish the report for ``as_of`` to ``target``; one row, rows_written."""
    target = target or default_target(spark, "report_refresh")
    tables = BookingTables.from_parquet(spark, tables_dir)
    return _rows_written(spark, refresh(tables, target, as_of, brand))


def exported_row_count(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    as_of: datetime.date | str = DEFAULT_RUN_DATE,
    brand: str = DEFAULT_BRAND,
) -> DataFrame:
    """Data rows a refresh wrote, as observed on the write (for the run log)."""
    target = target or default_target(spark, "exported_row_count")
    tables = BookingTables.from_parquet(spark, tables_dir)
    return _rows_written(spark, refresh(tables, target, as_of, brand))


def snapshot_roundtrip(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    as_of: datetime.date | str = DEFAULT_RUN_DATE,
    brand: str = DEFAULT_BRAND,
) -> DataFrame:
    """Publish the display report and read the snapshot back, cell for cell."""
    target = target or default_target(spark, "snapshot_roundtrip")
    refresh(BookingTables.from_parquet(spark, tables_dir), target, as_of, brand)
    return snapshot.read_snapshot(spark, target, columns=REPORT_COLUMNS)


def report_order(
    spark: SparkSession, tables_dir: str, as_of: datetime.date | str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Published position of each report row: booking date ascending, reruns identical."""
    rows = in_window(BookingTables.from_parquet(spark, tables_dir).bookings, as_of, columns=["booking_date"])
    shared_dir(spark)
    positioned = with_positions(rows, [F.col(c).asc_nulls_first() for c in ORDER_KEYS])
    return positioned.select("position", "source", "id", "booking_date")


def live_history_union(
    spark: SparkSession, tables_dir: str, as_of: datetime.date | str = DEFAULT_RUN_DATE
) -> DataFrame:
    """In-window bookings of both sources, an id in both kept once per source with its own tests."""
    t = BookingTables.from_parquet(spark, tables_dir)
    b = in_window(t.bookings, as_of, columns=["booking_date", "status"])
    return bookings_with_tests(t, b, restrict_lines=True).select(
        "source", "id", "booking_date", "status", "tests", "tests_type"
    )


def backfill_rows(
    tables: BookingTables,
    first: datetime.date,
    last: datetime.date,
    brand: str = DEFAULT_BRAND,
) -> DataFrame:
    """``run_date``, ``source`` and the 31 report columns for every run date from ``first`` to ``last``.

    A booking dated d belongs to run dates d - 1 and d (those within the
    range), so one pass over the bookings of the whole range serves every day:
    each booking is repeated at most twice, and ages are measured at each
    row's run date.
    """
    start, end = F.lit(first), F.lit(last)
    dated = tables.bookings.where(F.col("booking_date").between(start, F.date_add(end, 1)))
    run_dates = F.filter(
        F.array(F.date_sub(F.col("booking_date"), 1), F.col("booking_date")),
        lambda d: d.between(start, end),
    )
    bookings = distinct_bookings(dated).withColumn("run_date", F.explode(run_dates))
    dims = report_dimensions(tables)
    with_tests = bookings_with_tests(tables, bookings, restrict_lines=True, names=dims["catalogue"])
    rows = enrich(with_tests, tables, F.col("run_date"), brand, dims, keep=("run_date",), chosen=dated)
    return rows.select("run_date", "source", *REPORT_COLUMNS)


def day_target(target: str, run_date: datetime.date) -> str:
    """Where a backfill to ``target`` publishes the snapshot of ``run_date``."""
    return f"{target.rstrip('/')}/days/{run_date}"


def booking_report_backfill(
    spark: SparkSession,
    tables_dir: str,
    first: datetime.date | str | None = None,
    last: datetime.date | str | None = None,
    brand: str = DEFAULT_BRAND,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the daily report for every run date from ``first`` to ``last``.

    Writes the typed rows under ``<target>/rows`` (one ``run_date=<d>``
    folder per day) and, from them, publishes each day's snapshot to the target
    ``<target>/days/<d>`` as that day's refresh would. Returns the typed rows
    read back.
    """
    last = _date(last) if last is not None else DEFAULT_RUN_DATE
    first = _date(first) if first is not None else last - datetime.timedelta(days=6)
    target = (target or default_target(spark, "booking_report_backfill")).rstrip("/")
    tables = BookingTables.from_parquet(spark, tables_dir)
    rows = backfill_rows(tables, first, last, brand)
    # A day's rows go to a few tasks, so that it gets a few files and no task gets a whole large day.
    dealt = rows.repartition("run_date", F.pmod(F.xxhash64("source", "id"), F.lit(DAY_PARTS)))
    dealt.write.mode("errorifexists").partitionBy("run_date").parquet(f"{target}/rows")
    schema = T.StructType([T.StructField("run_date", T.DateType(), True)] + [
        f for f in rows.schema.fields if f.name != "run_date"
    ])
    typed = spark.read.schema(schema).parquet(f"{target}/rows").select(*schema.fieldNames())
    for day in range((last - first).days + 1):
        run_date = first + datetime.timedelta(days=day)
        report = ordered(typed.where(F.col("run_date") == F.lit(run_date))).select(*REPORT_COLUMNS)
        snapshot.publish(render(report), day_target(target, run_date))
    return typed.drop("source")


def _date(value: datetime.date | str) -> datetime.date:
    return value if isinstance(value, datetime.date) else datetime.date.fromisoformat(value)


def describe_snapshot(spark: SparkSession, target: str, rows_written: int) -> DataFrame:
    """One row describing the published snapshot of ``target``.

    ``data_rows`` is counted from the snapshot as read back, ``rows_written`` is
    what the refresh reported, and ``header_columns`` is the header line.
    """
    data_rows = snapshot.read_snapshot(spark, target).count()
    header = snapshot.read_header(spark, target)
    return spark.createDataFrame(
        [(data_rows, rows_written, header)],
        "data_rows bigint, rows_written bigint, header_columns array<string>",
    )
