"""Published report snapshots: CSV under display headers, switched in atomically.

Layout of a target folder::

    <target>/snapshots/<run_id>/00-header/part-*.csv   the header line
    <target>/snapshots/<run_id>/rows/part-*.csv        the rows of one refresh
    <target>/_published/<run_id>/part-*.json           commit marker, written last

A refresh writes its rows under a new ``run_id`` and only then writes the
marker, so a reader that follows the newest marker sees either the complete
earlier snapshot or the complete new one, never a partial write. A stopped
refresh leaves a snapshot folder without a marker, which no reader follows.
The published snapshot holds nothing from earlier refreshes. Their folders are no
longer published and stay until an operator removes them, so that a reader who
began before the switch can finish.

The header and the rows are written apart, so neither depends on how the rows
are partitioned. Joined in path order, the parts are one CSV file in publication
order.
Fields are quoted as needed, so any CSV reader sees each cell exactly: spaces,
commas, quotes, newlines and empty strings survive. Readers follow the snapshot
that was committed last, whichever refresh started first.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Display headers of the 31 report columns, in report column order.
DISPLAY_HEADERS = [
    "Booking Id",
    "Booking Date",
    "Booking Time",
    "Created Date",
    "Booking Slot",
    "Mobile Number",
    "Gender",
    "Age",
    "Booking By",
    "Created by Name",
    "Customer Type",
    "Booking Stage",
    "Status",
    "Booking Status",
    "Promocode",
    "Channel",
    "Lab",
    "City",
    "Tests",
    "Tests Type",
    "Phlebo Name",
    "Pincode",
    "Complete Address",
    "Customer Name",
    "Booking Note",
    "Actual Amount",
    "Lab Discount",
    "Lab MRP",
    "Promocode Discount",
    "Coins Discount",
    "Revenue",
]

CSV_WRITE_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "false",
    "multiLine": "true",
    # Stated, since a reader that guesses it from the data may alter line ends within cells.
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

#: Folders of a snapshot; the header's comes first.
HEADER_FOLDER, ROWS_FOLDER = "00-header", "rows"

_MARKER_SCHEMA = "run_id string, rows_written bigint, published_at string"


class NoSnapshot(LookupError):
    """The target holds no published snapshot yet."""


def new_run_id() -> str:
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:12]}"


def snapshot_path(target: str, run_id: str) -> str:
    return f"{target.rstrip('/')}/snapshots/{run_id}"


def marker_path(target: str, run_id: str | None = None) -> str:
    base = f"{target.rstrip('/')}/_published"
    return base if run_id is None else f"{base}/{run_id}"


def write_snapshot(display: DataFrame, target: str, run_id: str, headers: list[str]) -> int:
    """Write ``display`` (all-string columns) as CSV parts under ``headers``; return its row count.

    The count is observed on the write itself, so the rows are produced once.
    """
    if len(headers) != len(display.columns):
        raise ValueError(f"{len(headers)} headers for {len(display.columns)} columns")
    observation = Observation("snapshot_rows")
    observed = display.toDF(*headers).observe(observation, F.count(F.lit(1)).alias("rows"))
    header = display.sparkSession.range(0, 1, 1, 1).select(*[F.lit(h).alias(h) for h in headers])
    for part, folder in ((header, HEADER_FOLDER), (observed, ROWS_FOLDER)):
        part.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(f"{snapshot_path(target, run_id)}/{folder}")
    return int(observation.get.get("rows", 0))


def commit_snapshot(spark: SparkSession, target: str, run_id: str, rows: int) -> None:
    """Publish a fully written snapshot by writing its commit marker."""
    published = datetime.datetime.now(datetime.timezone.utc).isoformat(timespec="microseconds")
    marker = spark.createDataFrame([(run_id, rows, published)], _MARKER_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").json(marker_path(target, run_id))


def publish(display: DataFrame, target: str, headers: list[str] = DISPLAY_HEADERS) -> int:
    """Write ``display`` as a new snapshot of ``target`` and switch readers to it.

    Returns the number of data rows written (the header is not counted). If
    the write fails, the error propagates and the previous snapshot stays
    published.
    """
    run_id = new_run_id()
    rows = write_snapshot(display, target, run_id, headers)
    commit_snapshot(display.sparkSession, target, run_id, rows)
    return rows


def latest_marker(spark: SparkSession, target: str) -> dict:
    """The newest commit marker of ``target`` as a dict."""
    try:
        markers = spark.read.schema(_MARKER_SCHEMA).json(marker_path(target) + "/*")
        newest = markers.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).limit(1).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise NoSnapshot(target) from exc
        raise
    if not newest:
        raise NoSnapshot(target)
    return newest[0].asDict()


def read_snapshot(
    spark: SparkSession,
    target: str,
    columns: list[str] | None = None,
    headers: list[str] = DISPLAY_HEADERS,
) -> DataFrame:
    """The currently published snapshot, every cell as text.

    ``columns`` renames the header columns (by position) on the way out. CSV
    cannot tell an empty cell from a missing one, and a published snapshot
    holds no NULLs, so every empty cell reads back as the empty string.
    """
    marker = latest_marker(spark, target)
    schema = T.StructType([T.StructField(h, T.StringType(), True) for h in headers])
    rows = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(f"{snapshot_path(target, marker['run_id'])}/{ROWS_FOLDER}")
    names = columns or headers
    return rows.select(*[F.coalesce(F.col(f"`{h}`"), F.lit("")).alias(n) for h, n in zip(headers, names)])


def read_header(spark: SparkSession, target: str) -> list[str]:
    """Header line of the published snapshot, as the CSV reader parses it."""
    marker = latest_marker(spark, target)
    return list(spark.read.options(**CSV_READ_OPTIONS).csv(f"{snapshot_path(target, marker['run_id'])}/{HEADER_FOLDER}").first())
