"""Splitting of Arrow text columns into distinct words and character n-grams.

Most words of a corpus repeat. What an operator does with a word is therefore
worked out once for each distinct word of a slice of texts, and the texts are
handled as arrays of word numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that a worker splits at once; one longer text comes alone.
SLICE = 2 << 20
_PRIME = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The words of some texts: ``types[codes[starts[i]:starts[i + 1]]]`` are those of text ``i``."""

    types: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text of ``values``, which has one entry for each distinct word."""
        return text_sums(values[self.codes], self.starts)


def text_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the stretches of ``values`` that begin at ``starts`` (one more than stretches)."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]


def slices(texts: pa.Array, limit: int = SLICE) -> Iterator[pa.Array]:
    """``texts`` without NULLs (they become empty), in slices of about ``limit`` bytes."""
    texts = pc.fill_null(texts, "")
    size = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)])
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(size, size[at] + limit, side="right")) - 1)
        yield texts.slice(at, end - at)
        at = end


def split(texts: pa.Array, pattern: str | None = None, ascii_only: bool = False) -> Words:
    """Words of ``texts`` (no NULLs) between white space (of ASCII, if ``ascii_only``), or between copies of ``pattern``."""
    at_space = pc.ascii_split_whitespace if ascii_only else pc.utf8_split_whitespace
    lists = pc.split_pattern(texts, pattern) if pattern else at_space(texts)
    flat = lists.flatten().dictionary_encode()
    starts, codes = lists.offsets.to_numpy().astype(np.int64), flat.indices.to_numpy()
    starts = starts - starts[0]
    if pattern is None and (empty := pc.index(flat.dictionary, "").as_py()) >= 0:  # found at the ends of texts
        is_word = codes != empty
        starts, codes = np.concatenate([[0], np.cumsum(is_word)])[starts], codes[is_word]
    return Words(flat.dictionary, codes, starts)


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all ``words`` in a row, and where each word starts (and the last ends)."""
    starts = np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)])
    joined = "".join(words.to_pylist())
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), starts


def gram_keys(points: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key for each run of ``n`` code points inside a word, and the number of its word."""
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    if len(points) < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    key = np.zeros(len(points) - n + 1, np.uint64)
    for i in range(n):
        key = (key + points[i : len(key) + i] + np.uint64(1)) * _PRIME
        key ^= key >> np.uint64(29)
    inside = owner[: len(key)] == owner[n - 1 :]
    return key[inside], owner[: len(key)][inside]
