"""Typed reads of the booking-system tables from Parquet extracts.

A table is read from ``<root>/<name>.parquet`` (a file or a folder of parts).
Its stored schema must match the declared one column for column; the read
then selects the columns in declared order, so later code never sees an
unexpected type or a stray column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from booking_analytics.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless every declared column is present with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {found[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def conform(name: str, df: DataFrame) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and order its columns."""
    declared = TABLE_SCHEMAS[name]
    check_schema(name, df.schema, declared)
    return df.select(*declared.fieldNames())


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read one table with its declared schema.

    With ``strict`` the stored schema is read first and any type mismatch
    fails before the job starts; the landing job does this. Otherwise the
    declared schema is handed to the reader, which skips the schema-inference
    pass and still fails on a column that cannot be read as its declared type.
    """
    path = table_path(root, name)
    if strict:
        return conform(name, spark.read.parquet(path))
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


@dataclass
class BookingTables:
    """The twelve input tables, read lazily from one folder of Parquet extracts.

    Tests and callers may also build one from DataFrames already in hand with
    :meth:`from_frames`; every frame is still checked against its schema.
    """

    spark: SparkSession
    root: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)
    strict: bool = False
    dated_lines: str | None = None

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, root: str, strict: bool = False, dated_lines: str | None = None
    ) -> "BookingTables":
        """Tables under ``root``; ``dated_lines`` names a date-clustered copy of the lines, if built."""
        return cls(spark=spark, root=root, strict=strict, dated_lines=dated_lines)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "BookingTables":
        return cls(spark=spark, frames={k: conform(k, v) for k, v in frames.items()})

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.root is None:
                raise KeyError(f"table {name} was not given")
            self.frames[name] = read_table(self.spark, self.root, name, self.strict)
        return self.frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
