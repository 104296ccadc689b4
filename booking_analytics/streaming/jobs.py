"""Streaming versions of the report, its enrichment, the test lists and slot load.

Bookings and test lines arrive as file streams, in any order, late and
repeated. One stateful aggregation keyed by (source, id) absorbs both for the
test lists: it keeps whether a booking arrived and the set of its tests' names
and types, so a line that arrives before or after its booking counts exactly
once, and a repeated row changes nothing. No watermark is set: no key ever
closes, so no late row is dropped.

The booking rows themselves never change, so the state does not hold them. A
second stream enriches each micro-batch's bookings with the static lookups (the
same code as the batch report).

Both append their rows to result tables with the number of their batch; the
result is the latest row of each key. A stream's progress and state live in its
checkpoint, so a restart resumes without loss. A batch that is written again
after a failure holds the same rows, which changes nothing.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from booking_analytics.functions import columns as C
from booking_analytics.operators import enrich as E
from booking_analytics.operators.bookings import window_filter
from booking_analytics.operators.enrich import REPORT_COLUMNS, enrich, report_dimensions
from booking_analytics.operators.test_lists import catalogue_names, folded_pair, with_joined_lists
from booking_analytics.plans.daily import is_cancelled
from booking_analytics.settings import DEFAULT_BRAND, DEFAULT_RUN_DATE
from booking_analytics.sources.schemas import BOOKINGS, TABLE_SCHEMAS
from booking_analytics.sources.tables import BookingTables, table_path

KEY = ["source", "id"]
# Rows are sorted by this order of the key: ids tell them apart at once, the few sources hardly ever.
SORT_KEY = ["id", "source"]
BATCH = "batch_id"
LISTS = ["tests", "tests_type"]
BOOKING_FIELDS = [f.name for f in BOOKINGS.fields if f.name not in KEY]
_TEST = T.StructType([T.StructField("name", T.StringType()), T.StructField("type", T.StringType())])
Step = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of one table, oldest first, with its declared schema.

    The table may be one Parquet file or a folder of them; the path is given
    as a one-name glob so that both are accepted.
    """
    path = table_path(root, name)
    pattern = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def one_row_each(bookings: DataFrame) -> DataFrame:
    """One row per (source, id); of rows that differ, the greatest."""
    return bookings.groupBy(*SORT_KEY).agg(F.max(F.struct(*BOOKING_FIELDS)).alias("booking")).select(*KEY, "booking.*")


def booking_events(bookings: DataFrame) -> DataFrame:
    return bookings.select(*KEY, F.lit(True).alias("is_booking"), F.lit(None).cast(_TEST).alias("test"))


def line_events(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    resolved = lines.join(catalogue, lines["test_id"] == catalogue["id"], "inner")
    return resolved.select(
        "source",
        F.col("booking_id").alias("id"),
        F.lit(False).alias("is_booking"),
        F.struct(F.col("test_name").alias("name"), F.col("test_type").alias("type")).alias("test"),
    )


def booking_state(bookings: DataFrame, lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per (source, id): whether a booking arrived, and the names and types of its tests."""
    events = booking_events(bookings).unionByName(line_events(lines, catalogue))
    return events.groupBy(*SORT_KEY).agg(F.max("is_booking").alias("has_booking"), F.collect_set("test").alias("seen"))


def with_lists(state: DataFrame) -> DataFrame:
    """Updated keys that have a booking, with their tests and tests_type lists."""

    def pairs(field: str) -> Column:
        return F.filter(F.transform("seen", lambda test: folded_pair(test[field])), lambda pair: pair.isNotNull())

    keyed = state.where(F.col("has_booking")).select(*KEY, pairs("name").alias("names"), pairs("type").alias("types"))
    return with_joined_lists(keyed, {"tests": "names", "tests_type": "types"})


def run_to_end(stream: DataFrame, work_dir: str, key: list[str], finish: Step = unchanged) -> DataFrame:
    """Process every file available now, in batches, then stop; return the latest row of each ``key``."""
    schema = append_to_end(stream, work_dir, finish)
    return latest_rows(stream.sparkSession, f"{work_dir}/result", key, schema)


def append_to_end(stream: DataFrame, work_dir: str, finish: Step = unchanged, look_up: Step = unchanged) -> T.StructType:
    """Process every file available now, in batches, then stop; return the schema of the result rows.

    ``finish`` turns a batch's rows into result rows, or into rows for ``look_up``, which may
    read them several times. They are appended to the table ``result`` in ``work_dir``.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = finish(batch)
        if look_up is not unchanged:
            rows.persist()
        try:
            append_batch(look_up(rows), f"{work_dir}/result", batch_id)
        finally:
            rows.unpersist()

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return look_up(finish(stream.sparkSession.createDataFrame([], stream.schema))).schema


def append_batch(rows: DataFrame, results: str, batch_id: int) -> None:
    """Append one batch's result rows to the table ``results``."""
    rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(results)


def stored_rows(spark: SparkSession, results: str, schema: T.StructType) -> DataFrame:
    """All rows of the table ``results`` with the number of their batch; none if no batch was written yet."""
    stored = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    spark.createDataFrame([], stored).write.mode("ignore").parquet(results)
    return spark.read.schema(stored).parquet(results)


def latest_rows(spark: SparkSession, results: str, key: list[str], schema: T.StructType) -> DataFrame:
    """The row of each ``key`` from the last batch that touched it; none if no batch was written yet."""
    values = [name for name in schema.fieldNames() if name not in key]
    latest = F.max_by(F.struct(*values), BATCH).alias("latest")
    rows = stored_rows(spark, results, schema).groupBy(*key).agg(latest)
    return rows.select(*key, "latest.*").select(*schema.fieldNames())


def latest_with_lists(bookings: DataFrame, lists: DataFrame) -> DataFrame:
    """Each booking's latest row with its latest test lists, from the stored rows of both."""
    values = [name for name in bookings.columns if name not in (*KEY, BATCH)]
    rows = bookings.select(*KEY, F.struct(*values).alias("booking"), F.col(BATCH).alias("booking_batch"))
    tests = lists.select(*KEY, F.struct(*LISTS).alias("lists"), F.col(BATCH).alias("lists_batch"))
    latest = rows.unionByName(tests, allowMissingColumns=True).groupBy(*SORT_KEY).agg(
        F.max_by("booking", "booking_batch").alias("booking"), F.max_by("lists", "lists_batch").alias("lists")
    )
    return latest.where(F.col("booking").isNotNull()).select(*KEY, "booking.*", "lists.*")


def _work_dir(spark: SparkSession, name: str, work_dir: str | None) -> str:
    from booking_analytics.plans.publish import default_target

    return (work_dir or default_target(spark, name)).rstrip("/")


def _catalogue(t: BookingTables) -> DataFrame:
    return catalogue_names(t.lab_tests)


def stream_report(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str,
    as_of: datetime.date | str,
    brand: str,
    windowed: bool,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the enrichment stream to the end of the available files; return source and the report columns."""
    t = BookingTables.from_parquet(spark, tables_dir)
    dims = report_dimensions(t)
    bookings = stream_table(spark, tables_dir, "bookings", files_per_batch)
    if windowed:
        bookings = bookings.where(window_filter(as_of))
    lines = stream_table(spark, tables_dir, "booking_tests", files_per_batch)
    state = booking_state(bookings, lines, dims["catalogue"])
    own_columns = [name for name in REPORT_COLUMNS if name not in LISTS]

    def look_up(rows: DataFrame) -> DataFrame:
        # Without the window a batch may name most people, who are then looked up in the whole tables.
        return enrich(rows, t, as_of, brand, dims, chosen=rows if windowed else None, columns=own_columns)

    lists_dir, rows_dir = f"{work_dir}/lists", f"{work_dir}/bookings"
    lists_schema = append_to_end(state, lists_dir, with_lists)
    rows_schema = append_to_end(bookings, rows_dir, one_row_each, look_up)
    rows = stored_rows(spark, f"{rows_dir}/result", rows_schema)
    lists = stored_rows(spark, f"{lists_dir}/result", lists_schema)
    return latest_with_lists(rows, lists).select("source", *REPORT_COLUMNS)


def booking_report_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    as_of: datetime.date | str = DEFAULT_RUN_DATE,
    brand: str = DEFAULT_BRAND,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The run-window report kept current as bookings and lines stream in."""
    work = _work_dir(spark, "booking_report_stream", work_dir)
    from booking_analytics.plans.report import ordered

    return ordered(stream_report(spark, tables_dir, work, as_of, brand, True, files_per_batch)).select(*REPORT_COLUMNS)


def booking_enrichment_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    as_of: datetime.date | str = DEFAULT_RUN_DATE,
    brand: str = DEFAULT_BRAND,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Every booking enriched with the report columns as it streams in, whole history."""
    work = _work_dir(spark, "booking_enrichment_stream", work_dir)
    return stream_report(spark, tables_dir, work, as_of, brand, False, files_per_batch)


def test_lists_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Each booking's test and type lists, maintained as bookings and lines stream in."""
    work = _work_dir(spark, "test_lists_stream", work_dir)
    t = BookingTables.from_parquet(spark, tables_dir)
    bookings = stream_table(spark, tables_dir, "bookings", files_per_batch)
    lines = stream_table(spark, tables_dir, "booking_tests", files_per_batch)
    return run_to_end(booking_state(bookings, lines, _catalogue(t)), work, SORT_KEY, with_lists)


def uncollected_alerts(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    as_of: datetime.datetime | str = "2024-06-15 12:00:00",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Open bookings that have no collector although their slot starts within an hour of ``as_of`` or has started.

    The stream keeps for each id when its alert is due and whether any of its rows
    names a known collector, so a collector who is assigned late withdraws the
    alert. What is due is decided when the result is read, so alerts come up as
    time passes, without new bookings.
    """
    work = _work_dir(spark, "uncollected_alerts", work_dir)
    known = BookingTables.from_parquet(spark, tables_dir).phlebos.select(F.col("id").alias("phlebo_id"), F.lit(True).alias("known")).distinct()
    rows = stream_table(spark, tables_dir, "bookings", files_per_batch).join(known, "phlebo_id", "left")
    start = F.floor(F.col("booking_time") / 1800) * 1800 - 3600
    alert_at = F.col("booking_date").cast("timestamp_ntz") + F.make_dt_interval(secs=start)
    is_open = (F.col("source") == "live") & F.col("booking_date").isNotNull() & F.col("booking_time").isNotNull() & ~is_cancelled()
    state = rows.groupBy("id").agg(
        F.max(F.when(is_open, F.struct(alert_at.alias("alert_at"), "booking_date", "city_id"))).alias("due"),
        F.coalesce(F.max("known"), F.lit(False)).alias("collected"),
    )
    latest = run_to_end(state, work, ["id"])
    waiting = latest.where(~F.col("collected") & (F.col("due.alert_at") <= F.lit(str(as_of)).cast("timestamp_ntz")))
    return waiting.select("id", "due.*")


def slot_load_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running distinct-booking count per day, city and slot as bookings stream in.

    Each (day, city, slot, id) is kept once in the de-duplication state, so
    repeats and an id under both sources count once; groups are keyed by the
    booking date, never closed, so late bookings still count.
    """
    work = _work_dir(spark, "slot_load_stream", work_dir)
    t = BookingTables.from_parquet(spark, tables_dir)
    cities = t.cities.select("id", F.col("name").alias("city_name"))
    bookings = stream_table(spark, tables_dir, "bookings", files_per_batch)
    rows = bookings.where(F.col("booking_date").isNotNull() & F.col("booking_time").isNotNull()).select(
        "id", "booking_date", "city_id", C.slot(F.col("booking_time")).alias("slot")
    )
    named = E.lookup(rows, cities, "city_id").select("booking_date", "city_name", "slot", "id")
    counts = (
        named.dropDuplicates(["booking_date", "city_name", "slot", "id"])
        .groupBy("booking_date", "city_name", "slot")
        .agg(F.count(F.lit(1)).cast("bigint").alias("bookings"))
    )
    return run_to_end(counts, work, ["booking_date", "city_name", "slot"])
