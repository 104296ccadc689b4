"""Work tables that jobs write between their steps, in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from booking_analytics.session import shared_dir


def work_path(spark: SparkSession, name: str) -> str:
    """A new path in the folder that driver and executors share."""
    return f"{shared_dir(spark)}/work-{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """``df`` written to a new work table and read back.

    The rows are computed once and outlive the executors that made them, so
    whatever reads them later neither repeats the work nor depends on shuffle
    files of a lost machine.

    A task holds a group of rows in memory while it writes or reads them. Where
    single rows take megabytes, ``rows_at_once`` keeps the groups small.
    """
    path = work_path(df.sparkSession, name)
    writer = df.write if rows_at_once is None else df.write.option("parquet.block.row.count.limit", rows_at_once)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
