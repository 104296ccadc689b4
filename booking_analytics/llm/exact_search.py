"""Exact top-k search by inner product, as tiled matrix products.

Vectors are packed into shards of bounded size, queries into blocks. Every block
meets every shard, a tile of both at a time: one matrix product gives the tile's
scores, of which each query keeps its best. The shards' lists are then merged in
a tree, so no task ever holds more than ``FAN_IN`` lists of a block.

Components are rounded down to whole numbers after scaling, so scores are exact
and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booking_analytics.llm.storage import corpus_table, saved

#: Components in a shard (8 MB), queries in a block, scores in a tile, and lists that are merged at once.
SHARD_VALUES, QUERY_BLOCK, TILE_SCORES, FAN_IN = 1 << 20, 1_000, 1 << 22, 16
#: Stands where a list has fewer than ``k`` entries; below every score.
MISSING = -(2**63) + 1
_PACKED = "length bigint, number bigint, ids binary, vectors binary"
_LISTS = "length bigint, block bigint, shard bigint, queries binary, ids binary, scores binary"


def _row(columns: str, *values: pa.Scalar | np.ndarray) -> pa.RecordBatch:
    """One row of ``columns``, with arrays as bytes."""
    plain = (x.tobytes() if isinstance(x, np.ndarray) else x.as_py() for x in values)
    return pa.RecordBatch.from_arrays([pa.array([x]) for x in plain], [column.split()[0] for column in columns.split(", ")])


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered rows as 64-bit integers; beyond 64 bits they wrap around."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < 2**53:  # every partial sum is exact in double precision
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def best_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of each row's ``k`` highest scores, highest first, ties to the first column."""
    n, width = scores.shape
    if width > k:
        least = np.partition(scores, width - k, axis=1)[:, width - k, None]
        above, equal = scores > least, scores == least
        chosen = above | (equal & (np.cumsum(equal, axis=1) <= k - above.sum(1, keepdims=True)))
        columns = np.nonzero(chosen)[1].reshape(n, k)
    else:
        columns = np.tile(np.arange(width), (n, 1))
    order = np.argsort(-np.take_along_axis(scores, columns, 1), axis=1, kind="stable")
    return np.take_along_axis(columns, order, 1)


def _packed(rows: DataFrame, numbers: int, scale: float) -> DataFrame:
    """``rows`` (``id``, ``vector``) dealt into ``numbers`` matrices for each length, ids ascending."""

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        order = np.argsort(ids)
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        values = np.floor(scale * flat.astype(np.float64)).reshape(len(ids), key[0].as_py())
        return pa.Table.from_batches([_row(_PACKED, *key, ids[order], values[order])])

    dealt = rows.select("id", "vector", F.size("vector").cast("bigint").alias("length"), F.pmod(F.xxhash64("id"), F.lit(numbers)).alias("number"))
    return dealt.groupBy("length", "number").applyInArrow(pack, _PACKED)


def _array(value: pa.Scalar, kind: str = "<i8") -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best of a shard for each query of a block, a tile at a time."""
    for batch in batches:
        for length, block, shard, query_ids, queries, ids, vectors in zip(*batch.columns):
            query_ids, ids = _array(query_ids), _array(ids)
            queries, vectors = (_array(x, "<f8").reshape(-1, length.as_py()) if length.as_py() else np.zeros((n, 0)) for x, n in ((queries, len(query_ids)), (vectors, len(ids))))
            found, best = np.zeros((len(query_ids), k), np.int64), np.full((len(query_ids), k), MISSING)
            step = max(1, TILE_SCORES // len(ids))
            for at in range(0, len(query_ids), step):
                scores = products(queries[at : at + step], vectors)
                own = np.minimum(np.searchsorted(ids, query_ids[at : at + step]), len(ids) - 1)
                row = np.flatnonzero(ids[own] == query_ids[at : at + step])
                scores[row, own[row]] = MISSING
                columns = best_columns(scores, k)
                found[at : at + step, : columns.shape[1]] = ids[columns]
                best[at : at + step, : columns.shape[1]] = np.take_along_axis(scores, columns, 1)
            yield _row(_LISTS, length, block, shard, query_ids, found, best)


def _merged(lists: DataFrame, k: int) -> DataFrame:
    """``lists`` with those of up to ``FAN_IN`` neighbouring shards merged into one."""

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        queries = _array(table["queries"][0])
        ids, scores = (np.concatenate([_array(x).reshape(len(queries), k) for x in table[name]], axis=1) for name in ("ids", "scores"))
        best = np.lexsort((ids, -scores), axis=1)[:, :k]
        ids, scores = np.take_along_axis(ids, best, 1), np.take_along_axis(scores, best, 1)
        return pa.Table.from_batches([_row(_LISTS, *key, queries, ids, scores)])

    return lists.withColumn("shard", F.floor(F.col("shard") / FAN_IN)).groupBy("length", "block", "shard").applyInArrow(merge, _LISTS)


def best_matches(vectors: DataFrame, is_query: str, k: int = 10, scale: float = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the highest inner product with each row for which ``is_query`` holds.

    Each component counts as the whole number ``floor(scale * component)``.
    Highest score first, ties to the smaller id, never the row itself; all rows
    if there are fewer than ``k``. Rows without id take no part, nor do vectors
    that are NULL or hold a NULL or non-finite component. Vectors are compared
    with those of their own length only. Of rows with equal ids only the one with
    the smallest vector counts. An empty table gives an empty result.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), F.expr(is_query).alias("wanted"))
    rows = rows.where("id is not null and vector is not null").where(finite)
    rows = saved(rows.groupBy("id").agg(F.min("vector").alias("vector"), F.coalesce(F.max("wanted"), F.lit(False)).alias("wanted")), "vectors")
    n = rows.agg(F.count("*").alias("rows"), F.count_if("wanted").alias("queries"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("length")).first()
    shards, blocks = max(1, -(-n["rows"] * n["length"] // SHARD_VALUES)), max(1, -(-n["queries"] // QUERY_BLOCK))

    candidates = _packed(rows, shards, scale).withColumnRenamed("number", "shard")
    queries = _packed(rows.where("wanted"), blocks, scale).select("length", F.col("number").alias("block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    # Every block goes to every shard by the shard's number. The hint keeps the copies from being broadcast.
    sent = queries.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))))
    pairs = saved(candidates, "shards").join(sent.hint("merge"), ["length", "shard"])
    lists = pairs.select("length", "block", "shard", "query_ids", "queries", "ids", "vectors").mapInArrow(lambda batches: _search(batches, k), _LISTS)
    while shards > 1:
        lists, shards = _merged(lists, k), -(-shards // FAN_IN)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, ids, scores in zip(*batch.columns):
                queries, ids, scores = _array(queries), _array(ids).reshape(-1, k), _array(scores).reshape(-1, k)
                query, place = np.nonzero(scores != MISSING)
                columns = queries[query], (place + 1).astype(np.int32), ids[query, place], scores[query, place]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query_id", "rank", "vec_id", "score"])

    return lists.select("queries", "ids", "scores").mapInArrow(rows_of, "query_id bigint, rank int, vec_id bigint, score bigint")


def embedding_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product with every hundredth one."""
    return best_matches(corpus_table(spark, tables_dir, "embeddings"), "vec_id % 100 = 0")
