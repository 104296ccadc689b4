"""Repeated lines of documents, found against sorted runs of line hashes.

Documents come in batches of ascending ids. A batch's line hashes are joined
with the runs of earlier batches; the hashes that no run holds are written as a
new sorted run, each with the document that has it first. Once a level holds
``FAN`` runs they are merged into one run of the next level, so the number of
runs stays small however many batches there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from booking_analytics.llm.storage import corpus_table, saved

#: Lines whose key is shorter are never dropped.
MIN_LENGTH = 10
BATCHES, FAN = 4, 3
_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """``line`` without white space at its ends and with A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _LOWER)


def line_hashes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, position, h1, h2)`` of every line long enough to count: a 128-bit hash of its key."""
    lines = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(text_col, "\n")).alias("position", "line"))
    keyed = lines.select("doc_id", "position", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= MIN_LENGTH)
    return keyed.select("doc_id", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


class LineRuns:
    """Levels of sorted runs ``(h1, h2, first)``: the smallest document that holds a line."""

    def __init__(self):
        self.levels: list[list[DataFrame]] = [[]]

    def _write(self, rows: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(saved(rows.repartitionByRange(*_HASH).sortWithinPartitions(*_HASH), f"run-{level}"))
        if len(self.levels[level]) == FAN:
            runs, self.levels[level] = self.levels[level], []
            self._write(reduce(DataFrame.unionByName, runs), level + 1)

    def add(self, lines: DataFrame) -> DataFrame:
        """Those of ``lines`` that an earlier document holds. Later calls must bring larger ids."""
        found = lines.groupBy(*_HASH).agg(F.min("doc_id").alias("own"))
        runs = [run for level in self.levels for run in level]
        if runs:
            known = reduce(DataFrame.unionByName, runs)
            found = found.join(known, _HASH, "left")
        else:
            found = found.withColumn("first", F.lit(None).cast(found.schema["own"].dataType))
        owners = saved(found, "line-owners")
        self._write(owners.where("first is null").select(*_HASH, F.col("own").alias("first")), 0)
        first = owners.select(*_HASH, F.coalesce("first", "own").alias("first"))
        return saved(lines.join(first, _HASH).where("doc_id > first").select("doc_id", "position"), "repeated-lines")


def repeated_lines(lines: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``(doc_id, position)`` of the ``lines`` that a document with a smaller id holds too."""
    bounds = lines.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    bounds = [None, *sorted(set(bounds)), None]
    runs, found = LineRuns(), []
    for low, high in zip(bounds, bounds[1:]):
        batch = lines if low is None else lines.where(F.col("doc_id") > low)
        found.append(runs.add(batch if high is None else batch.where(F.col("doc_id") <= high)))
    return reduce(DataFrame.unionByName, found)


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_lines, n_dropped, kept)`` of every row of ``docs``.

    A line found in several documents stays only in the one with the smallest
    id, there as often as it occurs. A NULL or empty text is one empty line.
    Rows with equal ids count as the same document. ``kept`` is the remaining
    text, empty if no line remains.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    dropped = repeated_lines(saved(line_hashes(docs), "line-hashes")).groupBy("doc_id").agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    rows = docs.join(dropped, "doc_id", "left").withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>")))
    rows = rows.withColumn("lines", F.split("text", "\n")).withColumn("n_lines", F.size("lines"))
    # What stays are the stretches between the dropped lines.
    before = F.concat(F.array(F.lit(-1)), "dropped")
    after = F.concat("dropped", F.array("n_lines"))
    stretches = F.transform(F.arrays_zip(before.alias("a"), after.alias("b")), lambda x: F.slice("lines", x["a"] + 2, x["b"] - x["a"] - 1))
    kept = F.when(F.size("dropped") == 0, F.col("text")).otherwise(F.array_join(F.flatten(stretches), "\n"))
    return rows.select("doc_id", F.col("n_lines").cast("bigint"), F.size("dropped").cast("bigint").alias("n_dropped"), kept.alias("kept"))


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document before and after repeated ones are dropped, with a digest of what is kept."""
    found = without_repeated_lines(corpus_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
