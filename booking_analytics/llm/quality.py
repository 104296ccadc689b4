"""Text quality by perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model of character sequences.
It holds every sequence of the texts, whatever their script, so it grows with
them and stays distributed: each order's counts are joined, by sequence, with
the totals of their contexts and the probabilities of the next shorter order.

The documents are dealt into blocks. Each block names its distinct sequences
once, and gets back the probabilities of just these to score its documents.

A document is kept if its perplexity is not above that of nearly all trusted
documents in its language that the model has not learned from: it finds its own
texts far more likely than equally good new ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from booking_analytics.llm.storage import corpus_table, saved
from booking_analytics.llm.words import code_points, gram_keys, slices, text_sums

ORDER = 4
#: Text bytes in a block of documents, and the least number of blocks.
BLOCK_BYTES, LEAST_BLOCKS = 16 << 20, 64
#: The share of trusted documents in a language that its threshold keeps.
KEPT_SHARE = 0.995
#: One in so many trusted documents sets the thresholds instead of being learned from.
HELD_OUT = 10
#: Tasks that share the documents of one language when they meet its threshold.
LANGUAGE_PARTS = 64


@F.arrow_udf(BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    codec = pa.Codec("zstd", compression_level=9)
    return pa.array([None if x is None else codec.compress(x, asbytes=True) for x in texts.cast(pa.binary()).to_pylist()], pa.binary())


def _unpacked(packed: pa.ChunkedArray, size: pa.ChunkedArray) -> pa.Array:
    codec = pa.Codec("zstd")
    texts = [b"" if x is None else codec.decompress(x, n, asbytes=True) for x, n in zip(packed.to_pylist(), size.to_pylist())]
    return pa.array(texts, pa.binary()).cast(pa.string())


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A key for the ``ORDER`` characters that end at each character, where each text's keys start, and all code points read.

    A text (no NULLs) is read as if line ends stood before it.
    """
    points, starts = code_points(pc.binary_join_element_wise("\n" * (ORDER - 1), texts, ""))
    keys, _ = gram_keys(points, starts, ORDER)
    return keys, starts - np.arange(len(starts)) * (ORDER - 1), points


def count_sequences(blocks: DataFrame, trusted: DataFrame) -> DataFrame:
    """``(block, g, n)``: each block's distinct sequences, and how often its trusted documents hold them (0 if only others do)."""

    def counted(docs: pa.Table, ids: pa.Table) -> pa.Table:
        is_trusted = pc.is_in(docs["doc_id"], value_set=ids["doc_id"].combine_chunks(), skip_nulls=True)
        keys, counts, grams = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty((0, ORDER), np.uint32)]
        for flag in (True, False):
            part = docs.filter(is_trusted if flag else pc.invert(is_trusted))
            for texts in slices(_unpacked(part["packed"], part["size"])):
                key, starts, points = _sequences(texts)
                key, at, n = np.unique(key, return_index=True, return_counts=True)
                first = at + (np.searchsorted(starts, at, side="right") - 1) * (ORDER - 1)
                keys.append(key)
                counts.append(n * flag)
                grams.append(points[first[:, None] + np.arange(ORDER)])
        key, at, back = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        n = np.bincount(back, np.concatenate(counts), minlength=len(key)).astype(np.int64)
        joined = np.concatenate(grams)[at].astype("<u4").tobytes().decode("utf-32-le")
        found = pa.array([joined[i : i + ORDER] for i in range(0, len(joined), ORDER)], pa.string())
        block = pa.array(np.full(len(key), docs["block"][0].as_py() if len(docs) else 0, np.int32))
        return pa.table({"block": block, "g": found, "n": n})

    return blocks.groupBy("block").cogroup(trusted.groupBy("block")).applyInArrow(counted, "block int, g string, n bigint")


def _discounts(counts: DataFrame) -> list[float]:
    """How much is taken off counts of one, two, and three or more, from how many counts there are of each."""
    n = counts.agg(*(F.count_if(F.col("n") == i) for i in (1, 2, 3, 4))).first()
    if not all(n):
        return [0.5, 0.75, 0.9]  # too few counts to tell
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.0), float(i)) for i in (1, 2, 3)]


def chances(sequences: DataFrame) -> DataFrame:
    """``(g, p)``: the probability of the last character of each sequence in ``sequences`` (``g``, ``n``) after the others.

    Sequences with a count of 0 are not learned from. If all counts are 0, all
    characters are equally likely.
    """
    counts = {ORDER: saved(sequences.groupBy("g").agg(F.sum("n").alias("n")), "sequences")}
    for order in range(ORDER - 1, 0, -1):  # shorter sequences count by how many different characters precede them
        counts[order] = saved(counts[order + 1].groupBy(F.substring("g", 2, order).alias("g")).agg(F.count_if(F.col("n") > 0).alias("n")), "sequences")
    found = sequences.sparkSession.createDataFrame([("", 1 / max(counts[1].count(), 1))], "g string, p double")
    for order in range(1, ORDER + 1):
        discounts = _discounts(counts[order])
        off = F.when(F.col("n") == 0, 0.0).otherwise(F.element_at(F.array(*map(F.lit, discounts)), F.greatest(F.least("n", F.lit(3)), F.lit(1)).cast("int")))
        rows = counts[order].select("g", "n", off.alias("off"), F.substring("g", 1, order - 1).alias("context"), F.substring("g", 2, order - 1).alias("tail"))
        contexts = rows.where("n > 0").groupBy("context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("backoff"))
        chance = F.coalesce((F.col("n") - F.col("off")) / F.col("total") + F.col("backoff") * F.col("shorter"), F.col("shorter"))
        shorter = found.select(F.col("g").alias("tail"), F.col("p").alias("shorter"))
        found = saved(rows.join(contexts, "context", "left").join(shorter, "tail").select("g", chance.alias("p")), "chances")
    return found


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``(doc_id, lang, perplexity)`` of every row of ``docs``: by character, NULL for NULL and empty texts."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id"), F.lit(max(LEAST_BLOCKS, -(-size // BLOCK_BYTES)))).cast("int").alias("block")
    blocks = docs.select(block, "doc_id", "lang", F.octet_length("text").alias("size"), _packed("text").alias("packed"))
    sequences = saved(count_sequences(blocks, trusted.select(block, "doc_id")), "block-sequences")
    known = sequences.join(chances(sequences).hint("merge"), "g").select("block", "g", F.log("p").cast("float").alias("log"))

    def scored(docs: pa.Table, known: pa.Table) -> pa.Table:
        points, _ = code_points(known["g"].combine_chunks())
        keys, _ = gram_keys(points, np.arange(len(known) + 1) * ORDER, ORDER)
        order = np.argsort(keys)
        keys, logs, found = keys[order], known["log"].to_numpy()[order].astype(np.float64), [np.empty(0)]
        for texts in slices(_unpacked(docs["packed"], docs["size"])):
            key, starts, _ = _sequences(texts)
            length = np.diff(starts)
            distinct, back = np.unique(key, return_inverse=True)
            mean = text_sums(logs[np.searchsorted(keys, distinct)][back], starts) / np.maximum(length, 1)
            found.append(np.where(length > 0, np.exp(-mean), np.nan))
        return docs.select(["doc_id", "lang"]).append_column("perplexity", pa.array(np.concatenate(found), pa.float64(), from_pandas=True))

    schema = StructType([docs.schema["doc_id"], docs.schema["lang"], StructField("perplexity", DoubleType())])
    return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(scored, schema)


def judge(docs: DataFrame, trusted: DataFrame, kept_share: float = KEPT_SHARE) -> DataFrame:
    """``(doc_id, lang, perplexity, threshold, kept)`` of every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``trusted`` holds the ids of trusted documents. By a hash of the id, one in
    ``HELD_OUT`` sets the thresholds and the others are learned from. A language
    without any of the former, NULL included, has the threshold of all of them.
    If there are so few that none is held out, all of them set it. Empty texts are
    not kept; if nothing is trusted, all other texts are.
    """
    held_out = F.pmod(F.xxhash64(F.lit("threshold"), "doc_id"), F.lit(HELD_OUT)) == 0
    # The ids grow with the documents, so they are never broadcast: both sides are dealt by id at every size.
    trusted = trusted.select("doc_id").hint("merge")
    scored = saved(perplexities(docs, trusted.where(~held_out)), "perplexities")
    for judging in (held_out, ~held_out):
        known = scored.join(trusted.where(judging), "doc_id", "left_semi")
        common = known.agg(F.percentile_approx("perplexity", kept_share, F.lit(10_000))).first()[0]
        if common is not None:
            break
    limits = known.where("lang is not null").groupBy("lang").agg(F.percentile_approx("perplexity", kept_share, F.lit(10_000)).alias("own"))
    threshold = F.coalesce("own", F.lit(common).cast("double"), F.lit(float("inf")))
    limits = limits.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(LANGUAGE_PARTS - 1))))
    parted = scored.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(LANGUAGE_PARTS)).cast("int"))
    judged = parted.join(limits, ["lang", "part"], "left").select("doc_id", "lang", "perplexity", threshold.alias("threshold"))
    return judged.withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled as good, and whether it is kept."""
    return judge(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "labels").where("quality = 1"))
