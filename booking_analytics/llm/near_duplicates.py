"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's 64-bit fingerprint is the bitwise majority of its word shingles'
hashes. Documents whose fingerprints differ in few bits are linked, and linked
documents form groups.

Finding the links must not compare every fingerprint with every other. The 64
bits are cut into ``radius + 2`` fields. Two fingerprints within ``radius`` bits
of one another agree on at least two whole fields, so it is enough to search
among the fingerprints that share the values of two fields. Each such shard is
held as a BK-tree: a node's children are keyed by their distance to it, and a
search follows only the edges that its radius allows. Shards larger than
``SHARD`` are cut into pieces, and every pair of pieces is searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booking_analytics.llm.storage import corpus_table, saved
from booking_analytics.operators.components import connected_components

#: Fingerprints in one piece of a shard; a tree holds two pieces at most.
SHARD = 2_000
#: Fingerprints that a task searches at once, and pairs of them that it looks at.
BATCH, FRONTIER = 50_000, 500_000


def fingerprint(text: bytes, size: int = 4) -> int:
    """Bitwise majority of the XXH64 hashes (seed 42) of ``text``'s word shingles, as a signed integer.

    A-Z are lower-cased and words are split at ASCII white space. A text of
    fewer than ``size`` words is one shingle; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    total, ones = 0, np.zeros(64, np.int64)
    while digests := b"".join(map(xxhash.xxh64_digest, islice(shingles, 50_000), repeat(42))):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(0, dtype=np.int64)
        total += len(bits)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 4) -> DataFrame:
    """``(doc_id, fp)`` of every row of ``docs``; a NULL text counts as empty."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", size) for t in texts], pa.int64())

    return docs.select(F.col(id_col).alias("doc_id"), prints(F.col(text_col)).alias("fp"))


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def plant(shard: np.ndarray, fp: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """BK-trees of all shards at once: the first row of a shard is its root.

    Returns the edges ``(key, child)`` sorted by ``key = parent * 65 + distance``,
    and each row's root. All rows start at their root and go down together: of
    those that reach the same parent at the same distance the first becomes the
    child there, and the others go on from it.
    """
    _, first, inverse = np.unique(shard, return_index=True, return_inverse=True)
    roots = first[inverse]
    at, rows = roots.copy(), np.flatnonzero(roots != np.arange(len(fp)))
    keys, children = [], []
    while len(rows):
        edge = at[rows] * 65 + _distance(fp[at[rows]], fp[rows])
        key, lead, inverse = np.unique(edge, return_index=True, return_inverse=True)
        keys.append(key)
        children.append(rows[lead])
        at[rows] = rows[lead][inverse]
        rows = rows[at[rows] != rows]
    if not keys:
        return np.empty(0, np.int64), np.empty(0, np.int64), roots
    key, child = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(key)
    return key[order], child[order], roots


def search(key: np.ndarray, child: np.ndarray, fp: np.ndarray, queries: np.ndarray, nodes: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows within ``radius`` bits, following only edges that can lead to one."""
    while len(queries):
        distance = _distance(fp[queries], fp[nodes])
        near = distance <= radius
        yield queries[near], nodes[near]
        low = np.searchsorted(key, nodes * 65 + np.maximum(distance - radius, 0))
        high = np.searchsorted(key, nodes * 65 + np.minimum(distance + radius, 64), side="right")
        n = high - low
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        queries, nodes = np.repeat(queries, n), child[np.repeat(low, n) + step]


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each row's smallest linked row so far) after the links ``a``-``b`` too."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != labels[labels]).any():
            labels = labels[labels]


def shard_links(shard: np.ndarray, fp: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints of each shard as all their near pairs do, fewer than rows."""
    key, child, roots = plant(shard, fp)
    labels = np.arange(len(fp))
    _, inverse, size = np.unique(shard, return_inverse=True, return_counts=True)
    rows = np.flatnonzero(size[inverse] > 1)
    looks = np.cumsum(size[inverse][rows])
    for part in np.split(rows, np.flatnonzero(np.diff(looks // FRONTIER)) + 1):
        for a, b in search(key, child, fp, part, roots[part], radius):
            labels = _merge(labels, a, b)
    linked = labels != np.arange(len(fp))
    return fp[linked], fp[labels[linked]]


def near_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints ``fp`` within ``radius`` bits of one another.

    Within a group of near fingerprints only as many links are returned as are
    needed to hold it together.
    """
    fields = radius + 2
    cuts = [64 * i // fields for i in range(fields + 1)]
    field = [F.shiftrightunsigned("fp", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) for lo, hi in zip(cuts, cuts[1:])]
    keys = [F.xxhash64(F.lit(i), field[a], field[b]) for i, (a, b) in enumerate(combinations(range(fields), 2))]
    keyed = prints.select("fp", F.explode(F.array(*keys)).alias("key"))
    large = keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > SHARD)
    pieces = F.coalesce(F.ceil(F.col("n") / SHARD), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("pieces")).cast("int")
    shards = (
        keyed.join(large, "key", "left")
        .withColumn("pieces", pieces)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("shard"), "fp")
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def found(shard, fp):
            a, b = shard_links(shard, fp, radius)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        def columns():
            return (np.concatenate([b.column(i).to_numpy(zero_copy_only=False) for b in held]) for i in (0, 1))

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BATCH:
                shard, fp = columns()
                whole = int(np.searchsorted(shard, shard[-1]))  # the last shard may go on in the next batch
                if whole:
                    yield found(shard[:whole], fp[:whole])
                held = [pa.RecordBatch.from_arrays([pa.array(shard[whole:]), pa.array(fp[whole:])], ["shard", "fp"])]
        if held:
            yield found(*columns())

    return shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(links, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 4, radius: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over fingerprints at
    most ``radius`` bits apart, the row's own included. NULL and blank texts
    have fingerprint zero and are linked like any other; repeated rows stay
    repeated; an empty table gives an empty result. Other columns are ignored.
    """
    prints = saved(fingerprints(docs, id_col, text_col, size), "fingerprints")
    distinct = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    members = connected_components(near_links(distinct, radius)).withColumnRenamed("node", "fp")
    grouped = distinct.join(members, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = grouped.join(smallest, "component").select("fp", "component_id")
    return prints.join(groups, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id, once if it is repeated.

    Rows without id cannot be named as copies and all stay. Columns stay as they were.
    """
    first = near_duplicate_groups(docs.where("doc_id is not null")).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null")).select(docs.columns)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(corpus_table(spark, tables_dir, "documents"))
