"""Each corpus operator against a plain version of its rule, on small rows made up for the test."""

import itertools
import os
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash

from booking_analytics.llm import (
    decontamination,
    language,
    line_dedup,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    token_counts,
    token_files,
    toxicity,
)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
WORDS = "the cat sat on a mat while seven grey birds sang their old songs above the quiet river and nobody came".split()
SCHEMA = "doc_id long, text string, lang string, source string, fp string"


def made_up_docs(spark, texts):
    """Documents with a column ``fp`` that the operators use by the same name inside."""
    return spark.createDataFrame([(i, text, "en", f"s{i % 3}" if i % 4 else None, "x") for i, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    draw = np.random.default_rng(5)
    sentence = [" ".join(draw.choice(WORDS, 60)) for _ in range(12)]
    texts = [None, "", " \t\n", "one", "one", "é ü", *sentence, sentence[0], sentence[1] + " end", sentence[2].upper(), " ".join(WORDS * 500)]
    return made_up_docs(spark, texts)


def test_near_duplicates_match_all_pairs(spark, odd):
    def fingerprint(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {r.doc_id: fingerprint(r.text) for r in odd.collect()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    found = near_duplicates.near_duplicate_groups(odd).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found} == {i: (prints[i], group[i]) for i in prints}
    assert near_duplicates.near_duplicate_groups(odd.where("false")).count() == 0


def test_large_shards_lose_no_link():
    draw = np.random.default_rng(1)
    centre = draw.integers(-(2**62), 2**62, 12)
    fp = np.unique(np.concatenate([c ^ (1 << draw.integers(0, 62, 90)) ^ (1 << draw.integers(0, 62, 90)) for c in centre]))
    a, b = near_duplicates.shard_links(np.zeros(len(fp), np.int64), fp, 4)
    group = {x: x for x in fp.tolist()}
    for x, y in zip(a.tolist(), b.tolist()):
        old, new = group[x], group[y]
        group = {k: new if v == old else v for k, v in group.items()}
    near = np.bitwise_count((fp[:, None] ^ fp).view(np.uint64)) <= 4
    assert all(group[fp[i]] == group[fp[j]] for i, j in zip(*map(np.ndarray.tolist, np.nonzero(near))))
    assert len(a) < len(fp)


def test_simple8b_round_trip():
    draw = np.random.default_rng(2)
    for n in (0, 1, 60, 61, 3000):
        for bits in (0, 1, 16, 59, 60, 63):
            ids = draw.integers(0, 2**bits, n).astype(np.uint64) * np.uint64(2) ** np.uint64(bits == 63)
            assert (token_files.unpack(token_files.pack(ids), n) == ids).all()


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
def test_token_files_hold_the_library_ids(spark, odd):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    odd = odd.unionByName(spark.createDataFrame([(900, "A<|endoftext|>b İ ΣΑΣ it's", None, None, None)], SCHEMA))
    found, start = {r.doc_id: tuple(r)[1:] for r in token_files.token_file_index(odd).collect()}, 0
    for row in sorted(odd.collect()):
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert found[row.doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
def test_transducer_counts_as_the_library():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    parts = ["a", "th", "e", " ", "  ", "   ", "\n", "é", "日本", "🙂", "▁", "▁ ", "<s>", "12", "...", "ing", "\x00", " the", "==="]
    draw = np.random.default_rng(3)
    texts = ["".join(draw.choice(parts, draw.integers(0, 12))) for _ in range(2000)]
    counts = token_counts.transducer(path).count_texts(pa.array(texts))
    assert counts.tolist() == [len(ids) for ids in SentencePieceProcessor(model_file=path).encode(texts)]


def test_repeated_lines_stay_in_the_first_document(spark):
    texts = ["Hello there world\nshort\nHello there world", None, "", " hello THERE world\t\nshort\n\nonly here 123", "hello there world", "x\n" * 50 + "only here 123"]
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in line_dedup.without_repeated_lines(made_up_docs(spark, texts)).collect()}
    assert found == {0: (3, 0, texts[0]), 1: (1, 0, ""), 2: (1, 0, ""), 3: (4, 1, "short\n\nonly here 123"), 4: (1, 1, ""), 5: (51, 1, "x\n" * 49 + "x")}


def test_quotas_follow_the_highest_quotients(spark):
    claims = [13.0, 1.4, 1.4, 0.3, 77.7, 5.5]
    table = spark.createDataFrame(list(enumerate(claims)), "key long, claim double")
    for seats in (0, 1, 7, 99):
        won = [0] * len(claims)
        for _ in range(seats):
            best = max(range(len(claims)), key=lambda i: (claims[i] / (2 * won[i] + 1), -i))
            won[best] += 1
        assert [r.quota for r in mixing.quotas(table, seats, sum(claims)).orderBy("key").collect()] == won


def test_mix_keeps_to_targets_and_repeats(spark, odd):
    rows = mixing.mix(odd).toPandas()
    assert sorted(rows["doc_id"]) == sorted(r.doc_id for r in odd.collect()) and (rows["taken"] <= 2 * rows["size"]).all()
    source = pd.Series({r.doc_id: r.source or "" for r in odd.collect()})
    by_source = rows.groupby(rows["doc_id"].map(source)).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by_source["taken"] - by_source["target"]) <= mixing.BLOCK_WORDS).all()
    assert set(map(tuple, rows.values)) == set(map(tuple, mixing.mix(odd).toPandas().values))
    kept = mixing.mixed(odd)
    assert kept.columns == odd.columns and sum(len((r.text or "").split()) for r in kept.collect()) == rows["taken"].sum()


def test_leaks_need_consistent_slots(spark):
    item = "Tom has 5 apples and Mary gives Tom 7 more apples, how many km does Tom walk with Mary after 12 hours?"
    other = "Ann has 9 apples and Bob gives {} 3 more apples, how many km does {} walk with {} after 4 hours? More text."
    docs = made_up_docs(spark, ["So it goes. " + item, "Well. " + other.format("Ann", "Ann", "Bob"), "Well. " + other.format("Cid", "Dan", "Eve"), None, "", " ".join(WORDS)])
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "two words")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.reparameterised for r in decontamination.leaks(docs, items).collect()}
    assert found == {(0, 1): False, (1, 1): True}
    assert decontamination.without_leaks(docs, items).count() == 4


def test_each_copy_of_an_item_counts_on_its_own(spark):
    item = "Tom has 5 apples and Mary gives Tom 7 more apples, how many km does Tom walk with Mary after 12 hours?"
    other = "Ann has 9 apples and Bob gives Ann 3 more apples, how many km does Ann walk with Bob after 4 hours?"
    third = "Zoe has 1 apples and Abe gives Zoe 8 more apples, how many km does Zoe walk with Abe after 2 hours?"
    docs = made_up_docs(spark, [f"So. {item} {other}", f"So. {other} {third} {other} {third}", f"So. {other} {' '.join(WORDS)}. {third} {item}"])
    found = decontamination.leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    # A name that starts a sentence is read as a word, so the first of the 18 windows needs the same name.
    assert {r.doc_id: (r.share, r.reparameterised) for r in found} == {0: (1.0, False), 1: (17 / 18, True), 2: (1.0, False)}


def test_items_that_share_a_phrase(spark):
    shared = "please answer the following question about the story below in one short sentence"
    draw = np.random.default_rng(9)
    items = [f"{shared} {' '.join(draw.choice(WORDS, 14))}" for _ in range(60)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = made_up_docs(spark, [f"so {items[3]} then {items[40]}", shared, f"{shared} {' '.join(WORDS)}", items[7]])
    assert {(r.doc_id, r.item_id, r.share) for r in decontamination.leaks(docs, table).collect()} == {(0, 3, 1.0), (0, 40, 1.0), (3, 7, 1.0)}


def test_language_of_unseen_words(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("der hund und die katze spielen", "de"), ("the dog and the cat were playing", "en")] * 5)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    names, scores = model.predict(pa.array(["DIE hunde", "the dogs", "12 !!", "", "playings"]))
    assert names.tolist() == ["de", "en", "und", "und", "en"] and (scores[2:4] == 0).all() and (scores <= 1).all()
    assert language.learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string")) is None


def test_rare_languages_are_learned(spark):
    texts = [("the dog and the cat were playing", "en")] * 2000 + [("koira ja kissa leikkivät pihalla", "fi")] * 2
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, text string, lang string")
    names, _ = language.learn_languages(docs, max_docs=20).predict(pa.array(["kissa ja koira", "the cat"]))
    assert names.tolist() == ["fi", "en"]


def test_languages_without_spaces_are_learned(spark):
    draw = np.random.default_rng(8)
    letters = {"ja": list("のはをにがでとしたるいこれあり"), "zh": list("的是不了在人有我他这中大来上国")}
    # Unbroken texts made up for the test from frequent letters.
    rows = [(i, "".join(draw.choice(letters[lang], 400)), lang) for i, lang in enumerate(["ja", "zh"] * 10)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    names, scores = model.predict(pa.array(["".join(draw.choice(letters[lang], 150)) for lang in ("zh", "ja", "zh")]))
    assert names.tolist() == ["zh", "ja", "zh"] and (scores > 0.5).all()


def test_words_of_several_languages_stay(spark):
    rows = [(i, "taxi", lang) for i, lang in enumerate(["de", "en", "fr"])] + [(3, "12 !!", "en"), (4, None, "en")]
    kept = language.in_known_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]


def test_language_model_sums_to_one(spark, odd):
    draw = np.random.default_rng(6)
    every = ["".join(x) for x in itertools.product("aжb", repeat=quality.ORDER)]
    rows = [(g, int(n)) for g, n in zip(every, draw.integers(0, 6, len(every)) * draw.integers(0, 2, len(every)))]
    for counts in (rows, [(g, 0) for g in every]):
        found = quality.chances(spark.createDataFrame(counts, "g string, n long")).toPandas()
        assert len(found) == len(every) and np.allclose(found.groupby(found["g"].str[:-1])["p"].sum(), 1)
    judged = quality.judge(odd, odd.where("doc_id > 5").select("doc_id")).toPandas().set_index("doc_id")
    assert len(judged) == odd.count() and not judged.loc[[0, 1], "kept"].any()


def test_perplexities_equal_a_plain_model(spark):
    draw = np.random.default_rng(11)
    texts = [" ".join(draw.choice(WORDS, 25)) for _ in range(12)] + ["", "новое слово"]
    docs = made_up_docs(spark, texts)
    grams = [["\n\n\n"[i:] * (i < 3) + text[max(0, i - 3) : i + 1] for i in range(len(text))] for text in texts]
    counts = {4: {g: 0 for own in grams for g in own}}
    for g in itertools.chain(*grams[:8]):
        counts[4][g] += 1
    for order in (3, 2, 1):
        counts[order] = {g[1:]: 0 for g in counts[order + 1]}
        for g, n in counts[order + 1].items():
            counts[order][g[1:]] += n > 0
    discounts = {}
    for order, found in counts.items():
        n = [list(found.values()).count(i) for i in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1]) if all(n) else 0
        discounts[order] = [0, *(min(max(i - (i + 1) * y * n[i] / n[i - 1], 0), i) for i in (1, 2, 3))] if all(n) else [0, 0.5, 0.75, 0.9]

    def chance(g):
        if not g:
            return 1 / len(counts[1])
        after = [n for other, n in counts[len(g)].items() if other[:-1] == g[:-1]]
        off = [discounts[len(g)][min(n, 3)] for n in (counts[len(g)][g], *after)]
        return (counts[len(g)][g] - off[0] + sum(off[1:]) * chance(g[1:])) / sum(after) if sum(after) else chance(g[1:])

    rows = quality.perplexities(docs, docs.where("doc_id < 8").select("doc_id")).collect()
    for row in rows:
        own = grams[row.doc_id]
        assert row.perplexity == (pytest.approx(np.exp(-np.mean([np.log(chance(g)) for g in own])), rel=1e-4) if own else None)


def test_quality_tells_letters_of_every_script_apart(spark):
    draw = np.random.default_rng(7)
    words = "кот сидел на окне пока семь серых птиц пели свои старые песни над тихой рекой".split()
    good = [" ".join(draw.choice(words, 60)) for _ in range(40)]
    # Junk made up for the test: every letter is replaced by the one six places on.
    junk = ["".join(chr(ord(x) + 6) if x > "z" else x for x in text) for text in good[:5]]
    docs = made_up_docs(spark, good + junk)
    judged = quality.judge(docs, docs.where("doc_id < 40").select("doc_id")).toPandas().set_index("doc_id").sort_index()
    assert judged.loc[:39, "kept"].mean() > 0.9 and not judged.loc[40:, "kept"].any()


def test_copies_of_neighbour_queries_are_not_broadcast(spark):
    vectors = spark.range(50).selectExpr("id", "id as query_id", "array(float(id), float(1)) as vector")
    found = neighbours.search_index(neighbours.build_index(vectors.select("id", "vector")), vectors.select("query_id", "vector"), 1)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert all(r.query_id == r.id and r.score == 0 for r in found.collect())


def test_neighbours_find_nearly_all(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((1500, 12)).astype(np.float32)
    vectors[300:600] = vectors[300]  # a frequent vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2100, [0.0] * 12), (2200, [float("nan")] * 12)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 100 = 0").toPandas()
    hits = []
    for query in range(0, 1500, 100):
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(1500), distance)) if i != query][:10]
        own = found[found["query_id"] == query].sort_values("rank")
        assert np.allclose(own["score"], distance[own["vec_id"]]) and len(own) == 10
        hits.append(len(set(best) & set(own["vec_id"])) / 10)
    assert np.mean(hits) >= 0.9 and found["query_id"].max() < 2000


def test_network_gradients_and_held_out_texts():
    draw = np.random.default_rng(0)
    network, vectors = toxicity.Network(3), draw.standard_normal((7, 16)).astype(np.float32)
    codes, mask, labels = draw.integers(0, 7, (5, 4)), np.ones((5, 4), np.float32), np.array([0, 1, 1, 0])
    mask[3:, 1] = 0
    found, _ = network.gradients(vectors, codes, mask, labels)

    def loss():
        score = network.pool(network.read(network.project(vectors), codes, mask)[0], mask)[0].astype(float)
        return -np.mean(np.where(labels == 1, np.log(score), np.log(1 - score)))

    for name, weights in network.weights.items():
        at = tuple(draw.integers(0, n) for n in weights.shape)
        old, ends = weights[at], []
        for step in (0.01, -0.01):
            weights[at] = old + step
            ends.append(loss())
        weights[at] = old
        assert (ends[0] - ends[1]) / 0.02 == pytest.approx(found[name][at], abs=2e-3)
    # Insults made up for the test: a stem with changing endings.
    clean = [" ".join(draw.choice(WORDS, 80)) for _ in range(600)]
    toxic = [text.replace(" a ", f" zorgle{draw.choice(WORDS)} ") + " zorgleman" for text in clean[:300]]
    model = toxicity.train(toxic[:250] + clean[300:550], np.repeat([1, 0], 250))
    scores = model.scores(toxicity.split(pa.array([*toxic[250:], *clean[550:], ""])))
    assert (scores[:50] >= 0.7).mean() > 0.9 and (scores[50:] < 0.7).mean() > 0.9 and scores[-1] == 0
