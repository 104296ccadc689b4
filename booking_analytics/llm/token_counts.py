"""Token counts by a finite-state transducer compiled from a BPE vocabulary.

The tokenizer merges neighbouring pieces, the best-ranked first. What it makes
of a text's beginning is settled but for the last few characters, so reading a
text is a walk through states: the characters that may still join a longer
piece, with the last piece and the number of pieces at each of them. Every
transition carries the change in the number of tokens.

No piece goes on over a space into the next word. A chunk that begins with a
space therefore maps every state to the same one, and the maps of a text's
chunks compose by adding up their counts, which is done for all texts at once
with a prefix sum. States and transitions are compiled when first needed.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from booking_analytics.llm.storage import corpus_table
from booking_analytics.llm.words import slices, split

SPACE = "▁"
#: Compiled states that a worker keeps; beyond them it starts anew.
MAX_STATES = 120_000
TEXT_SLICE = 4 << 20
LONG_TEXT = 4096


class Transducer:
    """Counts tokens as a BPE vocabulary ``ranks`` (piece: rank, best first) with byte fallback does.

    Characters without a piece of their own count as their UTF-8 bytes.
    """

    def __init__(self, ranks: dict[str, float]):
        self.single = {piece for piece in ranks if len(piece) == 1}
        self.ranks = {piece: rank for piece, rank in ranks.items() if len(piece) > 1}
        self.begun = {piece[:n] for piece in self.ranks for n in range(1, len(piece))}
        self.halves = {piece: halves for piece in self.ranks if (halves := self._last_merge(piece))}
        self.fitting: dict[tuple[str, str], bool] = {}
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.edges: dict[tuple[int, str], tuple[int, int]] = {}
        self.fitting.clear()
        self.start, self.start_count = self._follow(self._number(("", ("",), (0,))), SPACE)

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        parts = list(piece)
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == np.inf:
                return None  # the merges never make this piece
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _fits(self, left: str, right: str) -> bool:
        """Whether the tokenizer leaves ``left`` and ``right`` side by side.

        It does unless their inner edges could have merged before they were
        whole. The merges at the edges are taken back, the latest first.
        """
        undone = np.inf
        while left:
            if self.ranks.get(left + right, np.inf) < undone:
                return False
            a, b = (self.ranks[x] if x in self.halves else -1 for x in (left, right))
            if a < 0 and b < 0:
                break
            if a > b:
                undone, left = a, self.halves[left][1]
            else:  # of two equal merges the left one comes first
                undone, right = np.nextafter(b, np.inf), self.halves[right][0]
        return True

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def _follow(self, number: int, char: str) -> tuple[int, int]:
        """Compile the transition from a state over ``char``: the next state, and the change in tokens."""
        pending, pieces, counts = self.states[number]
        text = pending + char
        for at in range(len(text)):  # the longest piece that can end here
            piece = text[at:]
            if at == len(text) - 1:
                break
            if piece in self.halves:
                pair = pieces[at], piece
                if pair not in self.fitting:
                    self.fitting[pair] = self._fits(*pair)
                if self.fitting[pair]:
                    break
        total = counts[at] + (1 if len(piece) > 1 or char in self.single else len(char.encode()))
        pieces, counts = (*pieces, piece), (*counts, total)
        keep = next((i for i in range(len(text)) if text[i:] in self.begun), len(text))
        state = text[keep:], pieces[keep:], tuple(n - total for n in counts[keep:])
        edge = self.edges[number, char] = self._number(state), total
        return edge

    def count(self, word: str) -> int:
        """Tokens of ``word`` with a space before it."""
        state, total, edges = self.start, self.start_count, self.edges
        for char in word:
            edge = edges.get((state, char)) or self._follow(state, char)
            state = edge[0]
            total += edge[1]
        return total

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each of ``texts`` (no NULLs); a text that is not empty gets a space before it."""
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
        # Of several spaces in a row the first parts two words; the others belong to the next word.
        for found, put in ((SPACE, " "), ("  ", " " + SPACE), (SPACE + " ", SPACE * 2)):
            texts = pc.replace_substring(texts, found, put)
        words = split(texts, " ")
        counts = np.fromiter(map(self.count, words.types.to_pylist()), np.int64, len(words.types))
        if len(self.states) > MAX_STATES:
            self.forget()
        return words.sums(counts) - self.start_count  # what stands before the first space is empty


@lru_cache(maxsize=4)
def transducer(model_path: str) -> Transducer:
    """The transducer of a sentencepiece BPE model that leaves its input's characters as they are."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
    return Transducer({model.id_to_piece(i): -model.get_score(i) for i in range(len(model)) if not any(is_special(i) for is_special in special)})


def token_count(text: str | Column, model_path: str) -> Column:
    """Number of tokens of a text column, 0 for NULL; no begin or end tokens."""

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        parts = [transducer(model_path).count_texts(part) for part in slices(texts, TEXT_SLICE)]
        return pa.array(np.concatenate(parts or [np.empty(0, np.int64)]), pa.int64())

    return counted(text)


def document_token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's context of 4096 tokens."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = corpus_table(spark, tables_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), token_count("text", path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LONG_TEXT)
