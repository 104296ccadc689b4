"""Reading the booking tables from the relational booking database.

Large tables are read in parallel key ranges: Spark splits ``[lower, upper]``
of a numeric key into ``partitions`` strides; the first range also takes
NULL keys and keys below ``lower`` and the last takes keys above ``upper``,
so the union covers the table exactly once. The bounds come from one
``MIN``/``MAX`` query per table, run by the database.

The live and history booking tables (and their line tables) are separate in
the database; they are tagged with ``source`` on landing. Times of day arrive
as durations and are converted to whole seconds since midnight inside the
database query, so no client-side time-zone rule can shift them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from booking_analytics.sources.schemas import TABLE_SCHEMAS
from booking_analytics.sources.tables import SchemaMismatch

# Reader options for every table: date-times arrive without a zone shift.
READ_OPTIONS = {"preferTimestampNTZ": "true"}

_INTEGERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

# Database expression giving a TIME column as seconds since midnight, by URL scheme.
SECONDS_OF_TIME = {
    "mysql": "TIME_TO_SEC({col})",
    "mariadb": "TIME_TO_SEC({col})",
    "postgresql": "CAST(EXTRACT(EPOCH FROM {col}) AS BIGINT)",
    "derby": "(HOUR({col}) * 3600 + MINUTE({col}) * 60 + SECOND({col}))",
}


@dataclass(frozen=True)
class SourceTable:
    """Where one landed table comes from in the database."""

    name: str
    db_table: str
    key: str | None = None
    source: str | None = None


# Default layout of the booking database: live and history tables per fact.
DEFAULT_LAYOUT = [
    SourceTable("bookings", "bookings", "id", "live"),
    SourceTable("bookings", "history_bookings", "id", "history"),
    SourceTable("booking_tests", "booking_tests", "booking_id", "live"),
    SourceTable("booking_tests", "history_booking_tests", "booking_id", "history"),
    SourceTable("customers", "customers", "id"),
    SourceTable("customer_family_members", "customer_family_members", "id"),
    SourceTable("customer_addresses", "customer_addresses", "id"),
    SourceTable("promocodes", "promocodes", "id"),
    SourceTable("promocode_categories", "promocode_categories"),
    SourceTable("lab_tests", "lab_tests", "id"),
    SourceTable("phlebos", "phlebos"),
    SourceTable("manages", "manages"),
    SourceTable("labs", "labs"),
    SourceTable("cities", "cities"),
]


def _scheme(url: str) -> str:
    return url.split(":")[1] if url.startswith("jdbc:") else ""


def _select_list(url: str, name: str) -> str:
    """Column list of the database query, converting times of day to seconds."""
    columns = []
    for f in TABLE_SCHEMAS[name].fields:
        if f.name == "source":
            continue
        if name == "bookings" and f.name == "booking_time":
            expr = SECONDS_OF_TIME.get(_scheme(url), "{col}").format(col=f.name)
            columns.append(f"{expr} AS {f.name}")
        else:
            columns.append(f.name)
    return ", ".join(columns)


def _lossless(found: T.DataType, declared: T.DataType) -> bool:
    """True when ``found`` converts to ``declared`` without losing or changing a value."""
    if found == declared:
        return True
    if isinstance(declared, T.LongType) and isinstance(found, _INTEGERS):
        return True
    if isinstance(declared, T.IntegerType) and isinstance(found, (T.ByteType, T.ShortType)):
        return True
    if isinstance(declared, T.DecimalType) and isinstance(found, T.DecimalType):
        return found.scale == declared.scale and found.precision <= declared.precision
    if isinstance(declared, T.DecimalType) and isinstance(found, _INTEGERS):
        return declared.scale == 2
    return False


def conform_jdbc(name: str, df: DataFrame) -> DataFrame:
    """Type ``df`` as the declared schema of ``name``, widening losslessly or failing."""
    found = {f.name.lower(): f for f in df.schema.fields}
    columns, problems = [], []
    for f in TABLE_SCHEMAS[name].fields:
        got = found.get(f.name.lower())
        if got is None:
            problems.append(f"missing column {f.name}")
        elif not _lossless(got.dataType, f.dataType):
            problems.append(f"column {f.name} is {got.dataType.simpleString()}, declared {f.dataType.simpleString()}")
        else:
            columns.append(F.col(got.name).cast(f.dataType).alias(f.name))
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*columns)


def key_bounds(spark: SparkSession, url: str, db_table: str, key: str, options: dict[str, str]) -> tuple[int, int] | None:
    """(min, max) of ``key``, computed by the database; None for an empty table."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {db_table}) bounds"
    row = spark.read.jdbc(url, query, properties={**READ_OPTIONS, **options}).collect()[0]
    if row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_source_table(
    spark: SparkSession, url: str, spec: SourceTable, options: dict[str, str], partitions: int = 64
) -> DataFrame:
    """One database table, typed as its declared schema and tagged with its source."""
    query = f"(SELECT {_select_list(url, spec.name)} FROM {spec.db_table}) t"
    options = {**READ_OPTIONS, **options}
    bounds = key_bounds(spark, url, spec.db_table, spec.key, options) if spec.key else None
    if bounds is not None and bounds[1] > bounds[0]:
        df = spark.read.jdbc(
            url,
            query,
            column=spec.key,
            lowerBound=bounds[0],
            upperBound=bounds[1] + 1,
            numPartitions=partitions,
            properties=options,
        )
    else:
        df = spark.read.jdbc(url, query, properties=options)
    if "source" in TABLE_SCHEMAS[spec.name].fieldNames():
        df = df.withColumn("source", F.lit(spec.source))
    return conform_jdbc(spec.name, df)


def read_database(
    spark: SparkSession,
    url: str,
    options: dict[str, str],
    layout: list[SourceTable] = DEFAULT_LAYOUT,
    partitions: int = 64,
) -> dict[str, DataFrame]:
    """All twelve tables from the database, live and history united per table."""
    frames: dict[str, DataFrame] = {}
    for spec in layout:
        df = read_source_table(spark, url, spec, options, partitions)
        frames[spec.name] = frames[spec.name].unionByName(df) if spec.name in frames else df
    return frames
