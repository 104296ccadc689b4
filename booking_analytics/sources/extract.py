"""Landing the source tables as typed Parquet extracts.

Each table is read with its stored schema checked against the declared one
(a column of the wrong type fails the job), written unchanged to
``<target>/<table>.parquet`` and counted on the write itself, so the count
reported is the number of rows written. Bookings and their lines are
partitioned by ``source`` so that readers of one source skip the other, and
range-clustered (bookings by date, lines by booking id) so that Parquet
row-group statistics let a pushed filter skip the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from booking_analytics.sources.schemas import TABLE_SCHEMAS
from booking_analytics.sources.tables import conform, read_table, table_path

PARTITION_COLUMNS = {"bookings": ["source"], "booking_tests": ["source"]}

# Columns each extract's files are clustered by: bookings by date, so the
# report's window predicate skips row groups of other days; lines by booking.
CLUSTER_COLUMNS = {"bookings": ["source", "booking_date", "id"], "booking_tests": ["source", "booking_id"]}


def land_table(name: str, df: DataFrame, target: str) -> int:
    """Write one typed extract; return the rows written."""
    typed = conform(name, df)
    if name in CLUSTER_COLUMNS:
        keys = CLUSTER_COLUMNS[name]
        typed = typed.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # Observed after the range exchange, whose sampling pass would count rows twice.
    observation = Observation(f"land_{name}")
    observed = typed.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("errorifexists")
    if name in PARTITION_COLUMNS:
        writer = writer.partitionBy(*PARTITION_COLUMNS[name])
    writer.parquet(table_path(target, name))
    return int(observation.get.get("rows", 0))


def land_tables(frames: dict[str, DataFrame], target: str) -> DataFrame:
    """Land every frame; one row per table with ``table_name`` and ``row_count``."""
    spark = next(iter(frames.values())).sparkSession
    counts = [(name, land_table(name, df, target)) for name, df in frames.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_extract(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read a landed extract back with its declared schema and column order."""
    return read_table(spark, target, name).select(*TABLE_SCHEMAS[name].fieldNames())


def source_extract(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Land the twelve tables from ``tables_dir`` as typed extracts under ``target``."""
    from booking_analytics.plans.publish import default_target

    target = target or default_target(spark, "extracts")
    frames = {name: read_table(spark, tables_dir, name, strict=True) for name in TABLE_SCHEMAS}
    return land_tables(frames, target)


def source_extract_jdbc(
    spark: SparkSession, url: str, options: dict[str, str], target: str, partitions: int = 64
) -> DataFrame:
    """Land the twelve tables read from the booking database as the same typed extracts.

    Live and history tables are read in key ranges and tagged with ``source``
    (see ``sources.jdbc``); one row per table with ``table_name`` and ``row_count``.
    """
    from booking_analytics.sources.jdbc import read_database

    return land_tables(read_database(spark, url, options, partitions=partitions), target)
