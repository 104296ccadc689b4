"""Language identification by known words, backing off to character n-grams.

Every word votes with its log frequency in each language. A word that the
training texts do not hold is scored by its 4-letter sequences; if none of
those is known either, by shorter ones, down to single letters. The language
with the highest sum wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from booking_analytics.llm.storage import corpus_table
from booking_analytics.llm.words import code_points, gram_keys, slices, split

#: Documents of each language, at most about so many, whose words the model learns from.
TRAINING_DOCS = 20_000
#: The model's size: each language's most frequent words and n-grams, about so many.
KNOWN_WORDS, KNOWN_GRAMS = 100_000, 50_000
LONGEST_GRAM = 4
#: Letters whose n-grams are listed at once; words of scripts without spaces can be as long as a paragraph.
PIECE = 100
UNDETERMINED = "und"
_NO_LETTERS = r"[^\p{L}]+"
#: White space of any script, as prediction splits at it.
_SPACE = r"(?U)[\s\x1C-\x1F]+"


@dataclass
class Logs:
    """Log frequencies of entries in the languages that know them: those of entry ``i`` are at ``starts[i]:starts[i + 1]``.

    All other languages have ``least``, so that none gains by knowing little.
    """

    starts: np.ndarray
    columns: np.ndarray
    logs: np.ndarray
    least: float

    def sums(self, entries: np.ndarray, owner: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        """Sums of the entries' log frequencies by owner (rows) and language (columns)."""
        size = self.starts[entries + 1] - self.starts[entries]
        at = np.repeat(self.starts[entries] - np.cumsum(size) + size, size) + np.arange(size.sum())
        cell = np.repeat(owner, size) * shape[1] + self.columns[at]
        more = np.bincount(cell, self.logs[at] - self.least, minlength=shape[0] * shape[1]).reshape(shape)
        return more + self.least * np.bincount(owner, minlength=shape[0])[:, None]


@dataclass
class LanguageModel:
    """Log frequencies by language, of words and of n-grams (by sorted key)."""

    languages: list[str]
    words: pa.Array
    word_logs: Logs
    gram_keys: dict[int, np.ndarray]
    gram_logs: dict[int, Logs]

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """A row of log frequencies for each of ``words``: lower-case letters only, not empty."""
        known = pc.index_in(words, value_set=self.words)
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        seen = pc.is_valid(known).to_numpy(zero_copy_only=False)
        scores[seen] = self.word_logs.sums(known.drop_null().to_numpy(), np.arange(seen.sum()), (seen.sum(), len(self.languages)))
        rest = np.flatnonzero(~seen)
        for n in range(LONGEST_GRAM, 0, -1):
            if not len(rest):
                break
            points, starts = code_points(pc.binary_join_element_wise("<", words.take(pa.array(rest)), ">", ""))
            keys, owner = gram_keys(points, starts, n)
            at = np.minimum(np.searchsorted(self.gram_keys[n], keys), max(len(self.gram_keys[n]) - 1, 0))
            hit = self.gram_keys[n][at] == keys if len(self.gram_keys[n]) else np.zeros(len(keys), bool)
            count = np.bincount(owner[hit], minlength=len(rest))
            total = self.gram_logs[n].sums(at[hit], owner[hit], (len(rest), len(self.languages)))
            scores[rest] = total / np.maximum(count, 1)[:, None]
            rest = rest[count == 0]
        return scores

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The language of each text and its probability, 0 for texts without letters."""
        found = split(pc.utf8_lower(texts))
        letters = pc.replace_substring_regex(found.types, _NO_LETTERS, "")
        is_word = pc.not_equal(letters, "").to_numpy(zero_copy_only=False)
        scores = np.zeros((len(found.types), len(self.languages)))
        scores[is_word] = self.word_scores(letters.filter(pa.array(is_word)))
        total = np.stack([found.sums(scores[:, i]) for i in range(len(self.languages))], axis=1)
        odds = np.exp(total - total.max(1, keepdims=True))
        some = found.sums(is_word.astype(np.int64)) > 0
        names = np.where(some, np.array(self.languages, object)[total.argmax(1)], UNDETERMINED)
        return names, np.where(some, (odds / odds.sum(1, keepdims=True)).max(1), 0.0)


def _logs(keys: np.ndarray, columns: np.ndarray, n: np.ndarray, width: int) -> tuple[np.ndarray, Logs]:
    """The distinct ``keys``, sorted, and their log frequencies from counts ``n`` by key and language."""
    order = np.argsort(keys, kind="stable")
    distinct, starts = np.unique(keys[order], return_index=True)
    total = np.bincount(columns, n, minlength=width) + 0.5 * len(distinct)
    logs = np.log((n + 0.5) / total[columns])[order].astype(np.float32)
    return distinct, Logs(np.append(starts, len(keys)), columns[order].astype(np.int32), logs, float(np.log(0.5 / max(total.max(), 1))))


def _most_frequent(counts: DataFrame, entry: str, limit: int) -> DataFrame:
    """About ``limit`` rows of each language with the highest ``n``; a hash decides between equal counts."""
    sizes = counts.groupBy("lang", "n").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy("lang").orderBy(F.desc("n"))) - F.col("size")
    shares = sizes.select("lang", "n", ((limit - before) / F.col("size")).alias("share")).where("share > 0")
    return counts.join(F.broadcast(shares), ["lang", "n"]).where(F.pmod(F.xxhash64(entry), F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("lang", entry, "n")


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_docs: int = TRAINING_DOCS) -> LanguageModel | None:
    """A model of the languages in ``docs``, or None if no row has both a text and a language.

    Learns from about ``max_docs`` rows of each language, chosen by a hash of
    their id, and from all rows of a language that has no more. The word and
    n-gram counts are made by Spark; only each language's most frequent come back.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    rates = labelled.groupBy("lang").agg((max_docs / F.count("*")).alias("rate"))
    sample = labelled.join(F.broadcast(rates), "lang").where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.col("rate") * (1 << 20))
    raw = sample.select("lang", F.explode(F.split(F.lower("text"), _SPACE)).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    words = (
        raw.select("lang", F.regexp_replace("word", _NO_LETTERS, "").alias("word"), "n")
        .where("word <> ''")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .cache()
    )
    marked = F.concat(F.lit("<"), "word", F.lit(">"))
    # A piece holds the n-grams that begin in its first PIECE letters, so each is counted once.
    pieces = F.transform(F.sequence(F.lit(1), F.length(marked), F.lit(PIECE)), lambda i: F.substring(marked, i, F.lit(PIECE + LONGEST_GRAM - 1)))
    size = F.length("piece")
    runs = [
        F.when(size >= n, F.transform(F.sequence(F.lit(1), F.least(size - n + 1, F.lit(PIECE))), lambda i, n=n: F.substring("piece", i, F.lit(n)))).otherwise(F.array())
        for n in range(1, LONGEST_GRAM + 1)
    ]
    grams = (
        words.select("lang", "n", F.explode(pieces).alias("piece"))
        .select("lang", "n", F.explode(F.concat(*runs)).alias("gram"))
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .cache()
    )
    # Arrow columns: as Python strings the model would take many times the memory.
    top_words = _most_frequent(words, "word", KNOWN_WORDS).toArrow()
    top_grams = _most_frequent(grams, "gram", KNOWN_GRAMS).toArrow()
    grams.unpersist()
    words.unpersist()
    if not len(top_words):
        return None
    languages = sorted(pc.unique(top_words["lang"]).to_pylist())

    def logs(table: pa.Table, keys: np.ndarray) -> tuple[np.ndarray, Logs]:
        column = pc.index_in(table["lang"], value_set=pa.array(languages)).to_numpy()
        return _logs(keys, column, table["n"].to_numpy().astype(np.float64), len(languages))

    known = top_words["word"].combine_chunks().dictionary_encode()
    _, word_logs = logs(top_words, known.indices.to_numpy())
    keys, gram_logs = {}, {}
    for n in range(1, LONGEST_GRAM + 1):
        table = top_grams.filter(pc.equal(pc.utf8_length(top_grams["gram"]), n))
        keys[n], gram_logs[n] = logs(table, gram_keys(*code_points(table["gram"].combine_chunks()), n)[0])
    return LanguageModel(languages, known.dictionary, word_logs, keys, gram_logs)


def language_of(text: str | Column, model: LanguageModel | None) -> Column:
    """Language of a text column: a struct of ``lang_pred`` and ``score`` (0 to 1).

    Texts that are NULL or hold no letter get ``und`` and 0, as do all texts
    if there is no model.
    """
    if model is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        parts = [model.predict(part) for part in slices(texts)] or [(np.empty(0, object), np.empty(0))]
        names, scores = (np.concatenate(x) for x in zip(*parts))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return predicted(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; those with crc32(doc_id) mod 4 = 2 are held out of training."""
    docs = corpus_table(spark, tables_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = learn_languages(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", language_of("text", model).alias("language")).select("doc_id", "held_out", "language.*")


def in_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language can be told, however close the next one comes.

    All their columns stay as they were, and repeated rows stay repeated. Texts
    that are NULL or without letters go, and all rows if none has a language.
    """
    return docs.where(language_of("text", learn_languages(docs))["lang_pred"] != UNDETERMINED)
