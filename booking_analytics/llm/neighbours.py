"""Approximate nearest neighbours with one navigable small-world graph per shard.

Vectors are dealt to shards of bounded size. Each shard's graph has levels: all
vectors are in the lowest, and every level above holds about one in ``LINKS`` of
those below. A search walks greedily down the upper levels and then widens in
the lowest. A graph is stored as flat arrays of neighbour numbers, a row for
each vector. Every query searches all shards, and the shards' results are merged.

Equal vectors are indexed once, with the smallest of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from booking_analytics.llm.storage import corpus_table, saved

SHARD_VECTORS, QUERY_BLOCK = 4_000, 500
#: Links of a vector in an upper level; it has twice as many in the lowest.
LINKS = 16
#: How many of the nearest found so far a search keeps, and how many it goes on from at a time.
BEAM, AT_ONCE = 64, 4
_GRAPH = "shard bigint, ids array<bigint>, vectors binary, links array<binary>, entry int"


def _distances(vectors: np.ndarray, norms: np.ndarray, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Squared distances, up to the query's own norm, from each query to its ``rows``; infinite where a row is -1."""
    near = norms[rows] - 2 * np.einsum("qd,qrd->qr", queries, vectors[rows])
    return np.where(rows < 0, np.inf, near)


def search_level(vectors: np.ndarray, norms: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> np.ndarray:
    """The nearest rows found for each query, nearest first, -1 where there are fewer than ``beam``."""
    n = np.arange(len(queries))[:, None]
    rows = np.full((len(queries), beam), -1)
    rows[:, : start.shape[1]] = start
    near = _distances(vectors, norms, queries, rows)
    seen = np.zeros((len(queries), len(vectors) + 1), bool)  # the last column is for row -1
    seen[n, rows] = True
    done = rows < 0
    while not done.all():
        ahead = np.argsort(np.where(done, np.inf, near), axis=1)[:, :AT_ONCE]
        go = np.where(done[n, ahead], -1, rows[n, ahead])
        done[n, ahead] = True
        found = np.where(go[:, :, None] < 0, -1, links[go]).reshape(len(queries), -1)
        found = np.sort(np.where(seen[n, found], -1, found), axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        seen[n, found] = True
        every = np.concatenate([near, _distances(vectors, norms, queries, found)], axis=1)
        best = np.argsort(every, axis=1, kind="stable")[:, :beam]
        near = every[n, best]
        rows = np.concatenate([rows, found], axis=1)[n, best]
        done = np.concatenate([done, found < 0], axis=1)[n, best]
    return np.where(np.isinf(near), -1, rows)


class Graph:
    """A navigable small-world graph over ``vectors``; ``links[level]`` has a row of neighbours for each vector."""

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray], entry: int):
        self.vectors, self.links, self.entry = vectors, links, entry
        self.norms = (vectors**2).sum(1)

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 1) -> Graph:
        """Add all vectors in order, in batches that grow with the graph."""
        draw = np.random.default_rng(seed)
        level = (-np.log(1 - draw.random(len(vectors))) / np.log(LINKS)).astype(int)
        entry = int(level.argmax())
        links = [np.full((len(vectors), LINKS * (1 if i else 2)), -1, np.int32) for i in range(level[entry] + 1)]
        graph, order = cls(vectors, links, entry), np.append(entry, np.delete(np.arange(len(vectors)), entry))
        at = 1
        while at < len(order):
            batch = order[at : at + min(at, QUERY_BLOCK)]
            start = np.full((len(batch), 1), entry)
            for i in range(len(links) - 1, -1, -1):
                own = level[batch] >= i
                found = search_level(vectors, graph.norms, links[i], vectors[batch], start, BEAM if own.any() else 1)
                graph.connect(i, batch[own], found[own])
                start = found[:, :1]
            at += len(batch)
        return graph

    def connect(self, level: int, rows: np.ndarray, found: np.ndarray) -> None:
        """Link new ``rows`` with the best spread of those ``found`` near them, both ways."""
        if not len(rows):
            return
        links, n = self.links[level], np.arange(len(rows))
        to = self.vectors[found]
        apart = self.norms[found][:, :, None] + self.norms[found][:, None, :] - 2 * to @ to.transpose(0, 2, 1)
        near = self.norms[rows][:, None] + _distances(self.vectors, self.norms, self.vectors[rows], found)
        # A candidate closer to a chosen neighbour than to the row itself is reached through that neighbour.
        chosen, hidden = np.zeros(found.shape, bool), found < 0
        for i in range(found.shape[1]):
            pick = ~hidden[:, i] & (chosen.sum(1) < LINKS)
            chosen[:, i] = pick
            hidden |= pick[:, None] & (apart[n, i] < near)
        a, b = np.repeat(rows, chosen.sum(1)), found[chosen]
        touched = np.unique(np.concatenate([a, b]))
        old = links[touched]
        a, b = np.concatenate([a, b, np.repeat(touched, (old >= 0).sum(1))]), np.concatenate([b, a, old[old >= 0]])
        near = ((self.vectors[a] - self.vectors[b]) ** 2).sum(1)
        order = np.lexsort((b, near, a))
        a, b = a[order], b[order]
        place = np.arange(len(a)) - np.searchsorted(a, a)
        kept = place < links.shape[1]
        links[touched] = -1
        links[a[kept], place[kept]] = b[kept]

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` nearest rows found for each query, nearest first; -1 where there are fewer."""
        start = np.full((len(queries), 1), self.entry)
        for links in self.links[:0:-1]:
            start = search_level(self.vectors, self.norms, links, queries, start, 1)
        return search_level(self.vectors, self.norms, self.links[0], queries, start, max(BEAM, k))[:, :k]


def _matrix(flat, n: int, kind: str = "<f4") -> np.ndarray:
    return np.frombuffer(flat.as_buffer(), kind).reshape(n, -1)


def build_index(vectors: DataFrame) -> DataFrame:
    """A graph for each shard of ``vectors`` (unique ``id``, ``vector`` of equal lengths), as a written table."""
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))

    def build(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        order = np.argsort(ids)
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype("<f4")
        graph = Graph.build(flat.reshape(len(ids), -1)[order])
        row = {"shard": table["shard"][0].as_py(), "ids": ids[order].tolist(), "vectors": graph.vectors.tobytes(), "links": [x.tobytes() for x in graph.links], "entry": graph.entry}
        return pa.Table.from_pylist([row], pa.schema([("shard", pa.int64()), ("ids", pa.list_(pa.int64())), ("vectors", pa.binary()), ("links", pa.list_(pa.binary())), ("entry", pa.int32())]))

    dealt = vectors.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"))
    return saved(dealt.groupBy("shard").applyInArrow(build, _GRAPH), "graphs", rows_at_once=8)


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, id, score)``: the ``k`` nearest of each shard to each of ``queries`` (``query_id``, ``vector``).

    ``score`` is the Euclidean distance in double precision.
    """
    n = max(1, -(-queries.count() // QUERY_BLOCK))
    blocks = queries.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(n)).alias("block")).agg(F.collect_list(F.struct("query_id", "vector")).alias("queries"))
    shards = index.agg(F.max("shard")).first()[0]
    # Every block goes to every shard by the shard's number. The hint keeps the copies from being broadcast.
    sent = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards or 0).cast("bigint"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors, links, entry, block in zip(*batch.columns):
                ids = ids.values.to_numpy()
                graph = Graph(_matrix(vectors, len(ids)), [_matrix(x, len(ids), "<i4") for x in links], entry.as_py())
                query_ids, flat = block.values.flatten()
                wanted = flat.flatten().to_numpy(zero_copy_only=False).reshape(len(query_ids), -1)
                found = graph.search(wanted.astype(np.float32), k)
                query, place = np.nonzero(found >= 0)
                rows = found[query, place]
                score = np.sqrt(((wanted[query].astype(float) - graph.vectors[rows].astype(float)) ** 2).sum(1))
                yield pa.RecordBatch.from_arrays([query_ids.take(pa.array(query)), pa.array(ids[rows]), pa.array(score)], ["query_id", "id", "score"])

    pairs = index.join(sent.hint("merge"), "shard").select("ids", "vectors", "links", "entry", "queries")
    return pairs.mapInArrow(search, "query_id bigint, id bigint, score double")


def nearest(vectors: DataFrame, is_query: str, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows found for each row for which ``is_query`` holds.

    Nearest first, ties to the smaller id, never the row itself. Vectors that are
    NULL, all zero, or hold a NULL or non-finite component take no part, nor do
    vectors whose length is not the most frequent one.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<float>").alias("vector"))
    rows = rows.where("vec_id is not null and vector is not null").where(finite & F.exists("vector", lambda x: x != 0))
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    rows = saved(rows.where(F.size("vector") == F.lit(length)), "vectors")
    # Of equal vectors, no result can hold more than the k + 1 smallest ids.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    members = rows.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("members"))
    members = saved(members.withColumn("id", F.col("members")[0]), "distinct-vectors")
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "vector")
    found = search_index(build_index(members.select("id", "vector")), queries, k + 1)
    by_query = Window.partitionBy("query_id")
    best = found.withColumn("place", F.row_number().over(by_query.orderBy("score", "id"))).where(F.col("place") <= k + 1)
    each = best.join(members.select("id", "members"), "id").select("query_id", "score", F.explode("members").alias("vec_id")).where("vec_id <> query_id")
    ranked = each.withColumn("rank", F.row_number().over(by_query.orderBy("score", "vec_id"))).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest(corpus_table(spark, tables_dir, "embeddings"), "vec_id % 100 = 0")
