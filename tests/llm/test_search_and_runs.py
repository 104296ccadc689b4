"""Exact search, lexical search and periodic runs against plain versions, on small rows made up for the test."""

import hashlib
import math
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from booking_analytics.llm import exact_search, lexical_search, periodic_runs

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_matches(rows, k=10):
    """Whole-numbered vectors by id, all pairs."""
    vectors = {i: [math.floor(1024 * x) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    for query in (i for i in vectors if i % 100 == 0):
        scores = [(-sum(a * b for a, b in zip(v, vectors[query])), i) for i, v in vectors.items() if i != query and len(v) == len(vectors[query])]
        yield from ((query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("small", [False, True])
def test_exact_search_equals_all_pairs(spark, monkeypatch, small):
    if small:  # many shards and blocks, merged over several levels
        for name, value in {"SHARD_VALUES": 150, "QUERY_BLOCK": 3, "TILE_SCORES": 40, "FAN_IN": 2}.items():
            monkeypatch.setattr(exact_search, name, value)
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((700, 5)).round(1).astype(np.float32)
    vectors[150:400] = vectors[0]  # a frequent vector, so most of the best are ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(800, None), (900, [1.0, None, 0.0, 0.0, 0.0]), (1000, [float("nan")] * 5), (1100, [0.0] * 5), (1200, [1.0, 2.0]), (1201, [3.0, 2.0]), (1300, []), (None, [1.0] * 5)]
    rows += [(1400, [1e7] * 5), rows[100]]
    table = spark.createDataFrame([(i, v, 1, 1) for i, v in rows], "vec_id long, embedding array<float>, id int, length int")
    found = exact_search.best_matches(table, "vec_id % 100 = 0").collect()
    assert sorted(map(tuple, found)) == sorted(plain_matches(rows))
    assert exact_search.best_matches(table.where("false"), "true").count() == 0


def test_exact_search_with_fewer_rows_than_asked(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [2.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, exact_search.best_matches(table, "vec_id = 0").collect())) == [(0, 1, 1, 2 << 20), (0, 2, 2, 2 << 20)]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(UPPER, LOWER)))


def plain_ranking(docs, queries, k):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    df = Counter(t for _, c in counts for t in c)
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    for item, text in queries:
        scores = []
        for i, c in counts:
            m = 75 + 25 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            scores += [(-score, i)] if score > 0 else []
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("shard_text", [1 << 12, 16 << 20])
def test_lexical_search_equals_scoring_every_document(spark, monkeypatch, shard_text):
    monkeypatch.setattr(lexical_search, "SHARD_TEXT", shard_text)
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 20)
    draw = np.random.default_rng(2)
    words = [f"w{i}" for i in range(60)]
    often = 1 / np.arange(1, 61)
    texts = [" ".join(draw.choice(words, draw.integers(1, 80), p=often / often.sum())) for _ in range(900)]
    texts += [None, "", " \t.,!", "É é ß x W1-w2_W3", texts[5], texts[5], "w59 " * 3000]
    docs = list(enumerate(texts))[::-1]
    queries = [(1, "W0 w1, w2 w59 w59"), (2, None), (3, ""), (4, "unseen"), (5, "É"), (None, " ".join(words)), (6, "w0"), (7, texts[7])]
    table = spark.createDataFrame([(*row, "x", 1) for row in docs], "doc_id long, text string, terms string, df int")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = sorted(map(tuple, lexical_search.search(table, asked, 20).collect()), key=str)
    assert found == sorted(plain_ranking(docs, queries, 20), key=str)
    assert lexical_search.search(table.where("false"), asked).count() == lexical_search.search(table, asked.where("false")).count() == 0


def test_shards_of_the_index_are_written_and_read_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_TEXT", 100)
    docs = spark.range(200).selectExpr("id as doc_id", "concat('word ', id) as text").coalesce(1)
    files = [pq.ParquetFile(path.removeprefix("file://")).metadata for path in lexical_search.build_index(docs).inputFiles()]
    groups = [file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)]
    assert len(groups) > 10 and set(groups) == {1}


def plain_runs(words):
    """Every maximal stretch, by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)  # a multiple of the period gives the same stretch
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_trying_every_period(spark):
    draw = np.random.default_rng(3)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "    " * 9, "ab " * 5000]
    for _ in range(300):
        parts = [list(draw.choice(list("abc"), draw.integers(1, 12))) * int(draw.integers(1, 9)) for _ in range(draw.integers(1, 6))]
        texts.append(" ".join(x for part in parts for x in part))
    table = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, best string")
    whole = {r.doc_id: r.periodic for r in periodic_runs.with_runs(table).collect()}
    short = {r.doc_id: r for r in periodic_runs.run_digests(table).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        repeated = {place for start, length, period in runs for place in range(start + period, start + length)}
        left = " ".join(word for place, word in enumerate(words) if place not in repeated)
        assert [tuple(run) for run in whole[i].runs] == runs and whole[i].collapsed == left
        best = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=(None,) * 3)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        digests = hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(left.encode()).hexdigest()
        assert tuple(short[i]) == (i, len(runs), *best, best[0] is not None and 1000 * best[1] // best[2] or None, *digests)
    assert periodic_runs.with_runs(table.where("false")).count() == 0
