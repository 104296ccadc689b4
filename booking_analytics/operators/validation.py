"""Checks of the raw tables against their key and value promises.

Each check yields the failing rows of one table, tagged with the check's
name; rows that fail no check pass on unchanged. Checks:

* ``null_key``: the table's first column is NULL.
* ``repeated_key``: rows beyond the first that share the first column
  (dimension tables, whose first column is their id).
* ``conflicting_repeat``: bookings rows beyond the first sharing (source, id)
  while differing in some other column (NULLs compare equal). Exact copies
  are expected re-extraction leftovers and do not fail.
* ``bad_source``: ``source`` is not exactly ``live`` or ``history``.
* ``time_out_of_range``: ``booking_time`` set but outside 0..86399.

Repeated keys are found from the keys alone, so only rows that share one are
compared whole. That takes one aggregate per key (smallest and largest row),
partially combined in every task, so a key holding a large share of a table
never gathers in one task. Within a key, the row kept as "the first" is the
smallest row; a row tag tells exact copies of it apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booking_analytics.sources.schemas import SOURCES, TABLE_SCHEMAS
from booking_analytics.sources.work_tables import saved

NULL_KEY = "null_key"
REPEATED_KEY = "repeated_key"
CONFLICTING_REPEAT = "conflicting_repeat"
BAD_SOURCE = "bad_source"
TIME_OUT_OF_RANGE = "time_out_of_range"

SECONDS_PER_DAY = 86_400
UNKEYED_TABLES = ("bookings", "booking_tests")
_TAG = "__row_tag"
_ROW = "__row"


def applicable_checks(table: str) -> list[str]:
    checks = [NULL_KEY]
    if table not in UNKEYED_TABLES:
        checks.append(REPEATED_KEY)
    if table == "bookings":
        checks.append(CONFLICTING_REPEAT)
    if table in UNKEYED_TABLES:
        checks.append(BAD_SOURCE)
    if table == "bookings":
        checks.append(TIME_OUT_OF_RANGE)
    return checks


def _row(df: DataFrame, exclude: tuple[str, ...] = ()) -> Column:
    return F.struct(*[F.col(c) for c in df.columns if c not in exclude and c != _TAG])


def _with_repeated_key(tagged: DataFrame, key: list[str]) -> DataFrame:
    """Rows that share a ``key`` without NULLs with another row.

    The keys are written first: where they are few, the table is then not shuffled.
    """
    repeated = tagged.select(*key).dropna().groupBy(*key).count().where("count > 1").select(*key)
    return tagged.join(saved(repeated, "repeated-keys"), key, "left_semi")


def _beyond_first(tagged: DataFrame, key: list[str]) -> DataFrame:
    """Rows other than the first (smallest row, then smallest tag) of each repeated key."""
    data_cols = [c for c in tagged.columns if c != _TAG]
    tagged = _with_repeated_key(tagged, key)
    stats = (
        tagged.groupBy(*key)
        .agg(F.min(F.struct(_row(tagged).alias("r"), F.col(_TAG).alias("t"))).alias("__first"))
        .select(*key, F.col("__first.t").alias("__first_tag"))
    )
    repeated = tagged.join(stats, key, "inner")
    return repeated.where(F.col(_TAG) != F.col("__first_tag")).select(*data_cols, _TAG)


def _conflicting(tagged: DataFrame, key: list[str]) -> DataFrame:
    """Rows sharing ``key`` with a different row, except those equal to the key's smallest row."""
    data_cols = [c for c in tagged.columns if c != _TAG]
    tagged = _with_repeated_key(tagged, key)
    rest = _row(tagged, tuple(key))
    stats = (
        tagged.groupBy(*key)
        .agg(F.min(rest).alias("__lo"), F.max(rest).alias("__hi"))
        .where(~F.col("__lo").eqNullSafe(F.col("__hi")))
        .select(*key, "__lo")
    )
    keyed = tagged.join(stats, key, "inner")
    return keyed.where(~rest.eqNullSafe(F.col("__lo"))).select(*data_cols, _TAG)


def tag_rows(df: DataFrame) -> DataFrame:
    """Add a tag that stays with its row however often ``df`` is evaluated.

    Rows read from files are known by file and place in it. Other rows are
    numbered once and kept in a checkpoint.
    """
    try:
        return df.withColumn(_TAG, F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:  # not read from Parquet files
        return df.withColumn(_TAG, F.monotonically_increasing_id()).checkpoint()


def failing_rows(table: str, tagged: DataFrame) -> DataFrame:
    """Every failing row of a tagged table, ``table_name`` and ``check_name`` in front.

    A row failing two checks appears once per check.
    """
    df = tagged.drop(_TAG)
    first = df.columns[0]
    parts = [tagged.where(F.col(first).isNull()).withColumn("check_name", F.lit(NULL_KEY))]
    if table not in UNKEYED_TABLES:
        parts.append(_beyond_first(tagged, [first]).withColumn("check_name", F.lit(REPEATED_KEY)))
    if table == "bookings":
        parts.append(_conflicting(tagged, ["source", "id"]).withColumn("check_name", F.lit(CONFLICTING_REPEAT)))
    if table in UNKEYED_TABLES:
        bad = ~F.coalesce(F.col("source").isin(*SOURCES), F.lit(False))
        parts.append(tagged.where(bad).withColumn("check_name", F.lit(BAD_SOURCE)))
    if table == "bookings":
        t = F.col("booking_time")
        out = t.isNotNull() & ((t < 0) | (t >= SECONDS_PER_DAY))
        parts.append(tagged.where(out).withColumn("check_name", F.lit(TIME_OUT_OF_RANGE)))
    failed = parts[0]
    for part in parts[1:]:
        failed = failed.unionByName(part)
    return failed.select(F.lit(table).alias("table_name"), "check_name", *df.columns, _TAG)


@dataclass
class Validation:
    """Outcome of validating one table: its failing rows and its clean rows."""

    table: str
    failed: DataFrame
    clean: DataFrame


def validate(table: str, df: DataFrame) -> Validation:
    """Split ``table`` into failing rows (with check names) and clean rows, unchanged."""
    if df.columns != TABLE_SCHEMAS[table].fieldNames():
        raise ValueError(f"table {table} does not have its declared columns")
    tagged = tag_rows(df)
    failed = saved(failing_rows(table, tagged), "failing-rows")
    clean = tagged.join(failed.select(_TAG).distinct(), _TAG, "left_anti").drop(_TAG)
    return Validation(table=table, failed=failed.drop(_TAG), clean=clean)


def check_counts(table: str, failed: DataFrame) -> DataFrame:
    """(table_name, check_name, failed_rows) for every applicable check, zeros included."""
    counts = failed.groupBy("check_name").agg(F.count(F.lit(1)).alias("failed_rows"))
    # At most five check names: small by construction.
    listed = F.broadcast(
        failed.sparkSession.createDataFrame([(c,) for c in applicable_checks(table)], "check_name string")
    )
    return listed.join(counts, "check_name", "left").select(
        F.lit(table).alias("table_name"),
        "check_name",
        F.coalesce(F.col("failed_rows"), F.lit(0)).cast("bigint").alias("failed_rows"),
    )
