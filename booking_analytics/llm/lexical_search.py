"""Ranked lexical search over an inverted index: short lists are added up first, long ones are skipped through.

The index is cut into shards of neighbouring documents, built where their texts
are read. A shard lists for each term the documents that hold it and how often.
A query's rare terms have short lists, whose scores are summed into accumulators.
The sums then count as one more list beside the long ones. Documents are visited
in order, a few blocks at a time. Each list's highest score in a block bounds
what its documents can reach, and blocks that cannot reach the best found so far
are skipped.

A document's score for a term is ``weight * ((10**9 * tf) div (1000 * tf + 12 * m))``
with ``m = 75 + (25 * n * N) div L``: ``tf`` is how often the document holds the
term, ``n`` its number of terms, ``N`` the number of documents with terms and
``L`` that of all their terms. The weight is ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``,
where ``df`` documents hold the term. All but the logarithm is whole-numbered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from booking_analytics.llm.storage import corpus_table, saved
from booking_analytics.llm.words import slices, split
from booking_analytics.operators.ordering import with_positions

#: A term is a run of ASCII letters and digits and of any characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = (bytes(range(first, first + 26)) for first in b"Aa")
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).translate(bytes.maketrans(_UPPER, _LOWER))
#: Text bytes in a shard; one longer text comes alone.
SHARD_TEXT = 16 << 20
#: Terms of a block of queries, whole queries only: the block is sent to all tasks.
QUERY_TERMS = 1 << 17
#: Documents in a block, blocks visited at once, and the part of a shard's documents that the short lists hold together.
BLOCK, AT_ONCE, SHORT = 64, 8, 0.25
_SHARDS = "documents bigint, n_terms bigint, doc_ids binary, sizes binary, terms array<string>, df array<bigint>, rows binary, tf binary"


def index_shard(doc_ids: pa.Array, texts: pa.Array) -> dict:
    """The index of some ``texts``, already lower-cased and with nothing but spaces between terms."""
    found, ids = split(texts, ascii_only=True), doc_ids.to_numpy()
    order = np.argsort(ids, kind="stable")
    row = np.empty(len(ids), np.int64)
    row[order] = np.arange(len(ids))
    sizes = np.diff(found.starts)
    holds, tf = np.unique(found.codes * np.int64(len(ids)) + np.repeat(row, sizes), return_counts=True)
    df = np.bincount(holds // max(len(ids), 1), minlength=len(found.types))
    return {
        "documents": int((sizes > 0).sum()),
        "n_terms": int(sizes.sum()),
        "doc_ids": ids[order].tobytes(),
        "sizes": sizes[order].tobytes(),
        "terms": found.types,
        "df": df,
        "rows": (holds % max(len(ids), 1)).astype("<i4").tobytes(),
        "tf": tf.astype("<i4").tobytes(),
    }


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Inverted index of ``docs``, one row for each shard, as a written table."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), pc.fill_null(batch.column(1), "")
            _, offsets, data = texts.buffers()
            if data:
                texts = pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(data.to_pybytes().translate(_TERM_BYTES)), offset=texts.offset)
            at = 0
            for part in slices(texts, SHARD_TEXT):
                shard = index_shard(ids.slice(at, len(part)), part)
                at += len(part)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(x)], x) if isinstance(x, (pa.Array, np.ndarray)) else pa.array([x]) for x in shard.values()], list(shard))

    return saved(docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(index, _SHARDS), "index", rows_at_once=1)


class Lists:
    """The lists of a shard's terms that some queries need, with each term's score in each document."""

    def __init__(self, terms: np.ndarray, df: np.ndarray, rows: np.ndarray, tf: np.ndarray, m: np.ndarray):
        self.n_rows, blocks = len(m), -(-len(m) // BLOCK)
        self.length = df[terms]
        ends = np.cumsum(self.length)
        at = np.arange(ends[-1]) + np.repeat((np.cumsum(df) - df)[terms] - ends + self.length, self.length)
        tf = tf[at].astype(np.int64)
        self.rows, self.scores = rows[at], 10**9 * tf // (1000 * tf + 12 * m[rows[at]])
        block = np.repeat(np.arange(len(terms)) * blocks, self.length) + self.rows // BLOCK
        #: Where each term's entries of each block start, and the highest score among them.
        self.first = np.searchsorted(block, np.arange(len(terms) * blocks + 1))
        self.highest = np.zeros(len(terms) * blocks, np.int64)
        used = np.flatnonzero(np.diff(self.first))
        self.highest[used] = np.maximum.reduceat(self.scores, self.first[used])
        self.highest, self.blocks = self.highest.reshape(len(terms), blocks), blocks

    def add(self, totals: np.ndarray, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> None:
        """Add the weighted scores of ``terms`` in ``blocks`` to the documents' ``totals``."""
        cell = (terms[:, None] * self.blocks + blocks).ravel()
        size = self.first[cell + 1] - self.first[cell]
        at = np.arange(size.sum()) + np.repeat(self.first[cell] - np.cumsum(size) + size, size)
        np.add.at(totals, self.rows[at], self.scores[at] * np.repeat(np.repeat(weights, len(blocks)), size))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest totals above 0, and these, highest first, ties to the first document."""
        order = np.argsort(self.length[terms], kind="stable")
        terms, weights = terms[order], weights[order]
        short = int((np.cumsum(self.length[terms]) <= SHORT * self.n_rows).sum())
        totals = np.zeros(self.blocks * BLOCK, np.int64)
        self.add(totals, terms[:short], weights[:short], np.arange(self.blocks))
        # Long lists can only add to the sums, so the k-th highest of these is surely reached.
        reached = max(1, int(np.partition(totals, -k)[-k])) if len(totals) >= k else 1
        terms, weights = terms[short:], weights[short:]
        bound = totals.reshape(-1, BLOCK).max(1) + weights @ self.highest[terms]
        best, ahead = np.empty(0, np.int64), np.flatnonzero(bound >= reached)
        while len(ahead):
            blocks, ahead = ahead[:AT_ONCE], ahead[AT_ONCE:]
            self.add(totals, terms, weights, blocks)
            rows = np.concatenate([best, (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()])
            rows = rows[totals[rows] >= reached]
            best = rows[np.argsort(-totals[rows], kind="stable")[:k]]
            if len(best) == k:  # later documents lose ties
                reached = max(reached, int(totals[best[-1]]) + 1)
                ahead = ahead[bound[ahead] >= reached]
        return best, totals[best]


def _weighed(queries: DataFrame, index: DataFrame, n_docs: int, id_col: str, text_col: str) -> DataFrame:
    """``(block, item_id, term, weight)`` for the terms of all queries that the index holds; a repeated term weighs more."""
    lower = F.translate(text_col, _UPPER.decode(), _LOWER.decode())
    texts = queries.groupBy(F.col(id_col).alias("item_id")).agg(F.min(lower).alias("text"))
    terms = texts.select("item_id", F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("term")).groupBy("item_id", "term").agg(F.count("*").alias("n"))
    held = index.select(F.explode(F.arrays_zip("terms", "df")).alias("x")).groupBy(F.col("x.terms").alias("term")).agg(F.sum("x.df").alias("df"))
    weight = F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("df") + 1)))
    placed = saved(with_positions(terms.join(held, "term").select("item_id", "term", (F.col("n") * weight).alias("weight")), ["item_id", "term"]), "query-terms")
    blocks = placed.groupBy("item_id").agg(F.floor((F.min("position") - 1) / QUERY_TERMS).alias("block"))
    return placed.join(blocks.withColumnRenamed("item_id", "id"), F.col("item_id").eqNullSafe(F.col("id"))).select("block", "item_id", "term", "weight")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` rows of ``docs`` that score highest for each query.

    Highest score first, ties to the smaller ``doc_id``; only scores above 0
    count, so a query may have fewer rows, or none. A repeated row of ``docs`` is a
    document of its own; rows without id and texts without terms are never
    found. Of queries with equal ids the one with the smallest text counts; those
    whose text is NULL or empty find nothing, as does any query in an empty table.
    """
    index = build_index(docs, id_col, text_col)
    n_docs, n_terms = index.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weighed = saved(_weighed(queries, index, n_docs, query_id_col, query_text_col), "queries")
    last = weighed.agg(F.max("block")).first()[0]

    def found(batches: Iterator[pa.RecordBatch], wanted: pa.Table) -> Iterator[pa.RecordBatch]:
        item, term, weight = (wanted[name].combine_chunks() for name in ("item_id", "term", "weight"))
        for batch in batches:
            for doc_ids, sizes, terms, df, rows, tf in zip(*batch.columns):
                doc_ids, sizes = (np.frombuffer(x.as_buffer(), "<i8") for x in (doc_ids, sizes))
                rows, tf = (np.frombuffer(x.as_buffer(), "<i4") for x in (rows, tf))
                place = pc.index_in(term, value_set=terms.values)
                held = pc.and_(pc.is_valid(place), pc.greater(weight, 0))
                if not pc.any(held).as_py():
                    continue
                used, own = np.unique(place.filter(held).to_numpy(), return_inverse=True)
                lists = Lists(used, df.values.to_numpy(), rows, tf, 75 + 25 * sizes * n_docs // n_terms)
                codes, weights = item.filter(held).dictionary_encode(null_encoding="encode"), weight.filter(held).to_numpy()
                order = np.argsort(codes.indices.to_numpy(), kind="stable")
                cuts = np.flatnonzero(np.diff(codes.indices.to_numpy()[order])) + 1
                for i, part in enumerate(np.split(order, cuts)):
                    best, scores = lists.search(own[part], weights[part], k)
                    yield pa.RecordBatch.from_arrays([pa.repeat(codes.dictionary[i], len(best)), pa.array(doc_ids[best]), pa.array(scores)], ["item_id", "doc_id", "score"])

    shards = index.select("doc_ids", "sizes", "terms", "df", "rows", "tf")
    columns = f"item_id {weighed.schema['item_id'].dataType.simpleString()}, doc_id bigint, score bigint"
    parts = []
    for i in range((last or 0) + 1):  # a block of queries has a bounded size and goes to every shard; the index stays where it is
        block = weighed.where(F.col("block") == i).toArrow()
        parts.append(saved(shards.mapInArrow(partial(found, wanted=block), columns), "matches"))
    ranked = reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))
