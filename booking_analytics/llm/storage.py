"""Input tables and work tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from booking_analytics.sources.work_tables import saved, work_path

__all__ = ["corpus_table", "saved", "work_path"]


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder that holds one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
