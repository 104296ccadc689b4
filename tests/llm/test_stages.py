"""The corpus pipeline and its stages on odd rows, and queries that must not learn from held-out rows. All texts are made up for the test."""

import os
import zlib

import numpy as np
import pytest

import corpus_pipeline
from booking_analytics.llm import language, mixing, near_duplicates, toxicity

WORDS = "the cat sat on a mat while seven grey birds sang their old songs above the quiet river and nobody came".split()
#: Columns by names that the stages use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, language string, size int, words string, row int, key int"


def document(i, text, source="s"):
    return i, text, "en", source, len(text or ""), "kept", 1, "kept", 2, 3


@pytest.fixture(scope="module")
def docs(spark):
    draw = np.random.default_rng(3)
    texts = [" ".join(draw.choice(WORDS, draw.integers(20, 200))) for _ in range(40)]
    rows = [document(i, text, f"s{i % 3}" if i % 4 else None) for i, text in enumerate(texts)]
    rows += [document(40, texts[7]), document(41, None), document(42, ""), document(43, " \n12"), document(None, texts[8] + " more"), document(None, "lone words here")]
    return spark.createDataFrame([*rows, rows[5], rows[9]], SCHEMA)


def test_language_stage_keeps_rows_as_they_were(docs):
    kept = language.in_known_language(docs)
    assert kept.schema == docs.schema
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.collect() if r.doc_id not in (41, 42, 43))


def test_one_row_of_each_group_stays(docs):
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs.where("doc_id is not null")).collect()}
    kept = near_duplicates.one_per_group(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and ids.count(None) == 2 and groups[40] == 7
    assert sorted(i for i in ids if i is not None) == sorted(set(groups.values()))


def test_mix_takes_what_it_says_from_every_row(docs):
    taken = sum(r.taken for r in mixing.mix(docs).collect())
    mixed = mixing.mixed(docs)
    rows = mixed.collect()
    assert mixed.columns == docs.columns and sum(len(r.text.split()) for r in rows) == taken > 0
    assert {(r.language, r.size, r.words, r.row, r.key) for r in rows} == {("kept", 1, "kept", 2, 3)} and all(r.n_chars == len(r.text) for r in rows)


def test_words_parted_by_any_white_space_are_learned(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("chat noir ici", "fr"), ("black cat here", "en")] * 3)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(model.words.to_pylist()) == ["black", "cat", "chat", "here", "ici", "noir"]


def write(spark, path, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_held_out_labels_change_nothing(spark, scratch):
    draw = np.random.default_rng(4)
    texts = [" ".join(draw.choice(WORDS, 30)) + (" zorgleman" if i % 2 else "") for i in range(240)]
    rows = [(i, text, "en" if i % 2 else "xx") for i, text in enumerate(texts)]
    crc = [zlib.crc32(str(i).encode()) for i in range(240)]
    for query, remainder, label in ((toxicity.document_toxicity, 3, 1), (language.document_languages, 4, 2)):
        found = []
        for flip in (False, True):
            turned = [flip and c % remainder == label for c in crc]
            labels = [(i, int(i % 2 != t)) for i, t in enumerate(turned)]
            changed = [(i, text, "qq" if t else lang) for (i, text, lang), t in zip(rows, turned)]
            path = write(spark, f"{scratch}/{remainder}{flip}", documents=(changed, "doc_id long, text string, lang string"), labels=(labels, "doc_id long, toxic int"))
            found.append(sorted(map(tuple, query(spark, path).collect())))
        assert found[0] == found[1] and [r[1] for r in found[0]] == [c % remainder == label for c in crc]


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no tokenizers")
def test_whole_pipeline(spark, scratch, docs):
    item = "how many grey birds sang above the river when the old cat sat on the mat at noon"
    leaked = spark.createDataFrame([document(50, f"We ask {item} and wait")], SCHEMA)
    docs.unionByName(leaked).write.parquet(f"{scratch}/documents.parquet")
    write(spark, scratch, benchmark=([(1, item)], "item_id long, text string"))
    found = corpus_pipeline.run(spark, scratch).orderBy("start").collect()
    ids = {r.doc_id for r in found}
    assert not ids & {40, 41, 42, 43, 50} and len(ids) > 20
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    named = [r.doc_id for r in found if r.doc_id is not None]
    assert named == sorted(named)
