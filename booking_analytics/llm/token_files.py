"""Token ids of documents in compact files, packed with Simple-8b.

Each 64-bit word holds a 4-bit selector and as many ids as fit: 60 of one bit,
30 of two bits, down to a single one of 60 bits. An id that needs more than 60
bits follows an escape selector in a word of its own.

A token file is a Parquet file whose rows are blocks of whole documents in id
order. A block holds its documents' ids, the offsets at which each document's
ids start and end, and the packed words, which are decoded all at once. Parquet
carries the words to any store that Spark can write to.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from booking_analytics.llm.storage import corpus_table, work_path
from booking_analytics.llm.words import slices

#: How many ids of how many bits a word holds, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS
ESCAPE = 15
#: A block is closed once it holds so many ids.
BLOCK_IDS = 1 << 17
#: Distinct words whose ids a worker remembers, the first that it meets; how many it encodes at once, and how many of these as one text.
MEMORY, WORD_BATCH, JOINED = 400_000, 6_400, 64
#: Marks that follow a word as tokens of their own. An apostrophe may belong to the word.
_MARKS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
#: Bytes of text that a worker encodes at once.
TEXT_SLICE = 1 << 20
_BLOCKS = "part int, block int, doc_ids array<bigint>, offsets array<bigint>, words binary"


def pack(ids: np.ndarray) -> np.ndarray:
    """``ids`` (unsigned 64-bit) as Simple-8b words. Their number must be kept to unpack them."""
    n = len(ids)
    if not n:
        return np.empty(0, np.uint64)
    ids = np.concatenate([ids.astype(np.uint64), np.zeros(COUNTS[0], np.uint64)])
    length = np.frexp(ids.astype(np.float64))[1]  # in bits
    narrowest = np.searchsorted(BITS, np.arange(66)).astype(np.uint8)[length]
    selector = np.full(n, ESCAPE, np.uint8)
    widest, span = {1: narrowest}, 1
    while 2 * span <= COUNTS[0]:
        widest[2 * span] = np.maximum(widest[span][:-span], widest[span][span:])
        span *= 2
    for code in range(len(COUNTS) - 1, -1, -1):
        count = int(COUNTS[code])
        span = 1 << (count.bit_length() - 1)
        run = np.maximum(widest[span][:n], widest[span][count - span : count - span + n])
        np.copyto(selector, np.uint8(code), where=run <= code)
    step = np.append(COUNTS, [1, 1]).astype(np.uint8)[selector].tobytes()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts)
    chosen = selector[starts].astype(np.uint64)
    place = np.arange(len(starts)) + np.cumsum(chosen == ESCAPE) - (chosen == ESCAPE)
    words = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), np.uint64)
    words[place] = chosen << np.uint64(60)
    for code in np.unique(chosen):
        own = chosen == code
        to, first = place[own], starts[own]
        if code == ESCAPE:
            words[to + 1] = ids[first]
            continue
        packed = words[to]
        for i in range(int(COUNTS[code])):
            packed |= ids[first + i] << np.uint64(i * int(BITS[code]))
        words[to] = packed
    return words


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids in ``words``."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    if (chosen == ESCAPE).any():  # what follows an escape is an id, whatever its first bits say
        raw = np.zeros(len(words), bool)
        for at in np.flatnonzero(chosen == ESCAPE):
            if not raw[at]:
                raw[at + 1] = True
        chosen[raw] = -1
    count = np.where(chosen < 0, 0, np.append(COUNTS, [1, 1])[chosen])
    starts = np.cumsum(count) - count
    ids = np.zeros(int(count.sum()), np.uint64)
    for code in np.unique(chosen[chosen >= 0]):
        own = np.flatnonzero(chosen == code)
        if code == ESCAPE:
            ids[starts[own]] = words[own + 1]
            continue
        mask = np.uint64((1 << int(BITS[code])) - 1)
        for i in range(int(COUNTS[code])):
            ids[starts[own] + i] = words[own] >> np.uint64(i * int(BITS[code])) & mask
    return ids[:n]


def stems_and_marks(words: pa.Array) -> pa.Array:
    """Each of ``words`` as two: the word, and the marks behind its last letter or digit (often none)."""
    stems = pc.utf8_rtrim(words, _MARKS)
    stem, whole = (pc.binary_length(x).to_numpy(zero_copy_only=False) for x in (stems, words))
    last = pc.utf8_slice_codeunits(stems, -1)
    # A few letters are taken apart into a letter and a sign that belongs to the marks.
    parted = pc.and_(pc.utf8_is_alnum(last), pc.equal(last, pc.utf8_normalize(last, "NFC"))).to_numpy(zero_copy_only=False)
    _, offsets, data = words.buffers()
    starts = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1] if len(words) else np.zeros(1, np.int32)
    cuts = np.empty(2 * len(words) + 1, np.int32)
    cuts[::2], cuts[1::2] = starts, starts[:-1] + np.where(parted, stem, whole)
    return pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(cuts), data)


def gathered(values: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``values[starts[i]:starts[i + 1]]`` of all ``rows`` in a row, and where each starts (and the last ends)."""
    size = np.diff(starts)[rows]
    ends = np.concatenate([[0], np.cumsum(size)])
    return values[np.repeat(starts[rows] - ends[:-1], size) + np.arange(ends[-1])], ends


class Tokenizer:
    """The ``tokenizers`` library applied to distinct words, for vocabularies that drop white space.

    With such a vocabulary no token reaches over a space, nor from a letter to the
    marks behind it, so a text's ids are those of its words and their marks in a
    row. ``lower`` says that the vocabulary ignores case.
    """

    def __init__(self, path: str, lower: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer as Library

        self.library, self.lower = Library.from_file(path), lower
        self.special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.memory = pa.array([], pa.string()), np.empty(0, np.int32), np.zeros(1, np.int64)
        vocabulary = self.library.get_vocab()
        suffix = getattr(self.library.model, "end_of_word_suffix", None)
        #: Ids that end a word, if the vocabulary marks them.
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _library_ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [encoding.ids for encoding in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` in a row, and how many each has."""
        plain = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        texts = words.to_pylist()
        if plain.all() and len(texts) > 1 and self.ends.any():
            # Many words as one text are encoded faster. Each must have ended once, or they are encoded one by one.
            ids, _ = self._library_ids([" ".join(texts[i : i + JOINED]) for i in range(0, len(texts), JOINED)])
            last = np.flatnonzero(self.ends[ids])
            if len(last) == len(texts):
                return ids, np.diff(last, prepend=-1)
        return self._library_ids(texts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` (no NULLs) in a row, and the offsets at which each text's start and end."""
        special = any(pc.any(pc.match_substring(texts, token, ignore_case=True)).as_py() for token in self.special)
        lists = pc.ascii_split_whitespace(texts if special or not self.lower else pc.ascii_lower(texts))
        flat = lists.flatten().dictionary_encode()
        parts = stems_and_marks(flat.dictionary).dictionary_encode()
        words, known, starts = self.memory
        place = pc.index_in(parts.dictionary, value_set=words)
        is_new = pc.is_null(place).to_numpy(zero_copy_only=False)
        place = pc.fill_null(place, 0).to_numpy().astype(np.int64)
        place[is_new] = len(words) + np.arange(is_new.sum())
        new = parts.dictionary.filter(pa.array(is_new))
        plain = pc.utf8_is_alpha(new)
        order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")  # plain words first
        place[is_new] = len(words) + np.argsort(order)
        new, cut = new.take(pa.array(order)), pc.sum(plain).as_py() or 0
        found = [self.word_ids(group.slice(at, WORD_BATCH)) for group in (new.slice(0, cut), new.slice(cut)) for at in range(0, len(group), WORD_BATCH)]
        words, known = pa.concat_arrays([words, new]), np.concatenate([known, *(ids for ids, _ in found)])
        starts = np.concatenate([starts, starts[-1] + np.cumsum(np.concatenate([np.empty(0, np.int64), *(n for _, n in found)]))])
        if len(self.memory[0]) < MEMORY:
            self.memory = words, known, starts
        ids, ends = gathered(known, starts, place[parts.indices.to_numpy()])
        ids, ends = gathered(ids, ends[::2], flat.indices.to_numpy())
        offsets = lists.offsets.to_numpy()
        return ids, ends[offsets - offsets[0]]


@lru_cache(maxsize=4)
def tokenizer(path: str) -> Tokenizer:
    """One tokenizer for each worker process, with what it remembers."""
    return Tokenizer(path)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of ``docs`` in ascending id order to token files under ``path``.

    ``end_id`` closes each document. A NULL text counts as empty; rows with
    equal ids follow one another in the order of their texts.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block = tokenizer(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1), TEXT_SLICE):
                doc_ids = batch.column(0).slice(at, len(texts))
                at += len(texts)
                ids, ends = encoder.encode(texts)
                ids = np.insert(ids, ends[1:], end_id)
                ends = ends + np.arange(len(ends))
                cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1], BLOCK_IDS)), len(texts)))
                for first, last in zip(cuts, cuts[1:]):
                    words = pack(ids[ends[first] : ends[last]])
                    row = {"part": part, "block": block, "doc_ids": doc_ids.slice(first, last - first).to_pylist(), "offsets": ends[first : last + 1] - ends[first], "words": words.astype("<u8").tobytes()}
                    yield pa.RecordBatch.from_pylist([row], schema=schema)
                    block += 1
                pa.default_memory_pool().release_unused()  # what one slice leaves behind would add up with other workers'

    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("words", pa.binary())])
    ordered = docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    ordered.mapInArrow(blocks, _BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the token files under ``path``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block, doc_ids, offsets, words in zip(*batch.columns):
                ends = offsets.values.to_numpy()
                ids = unpack(np.frombuffer(words.as_buffer(), "<u8"), int(ends[-1])).astype("<u4")
                checks = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
                n = len(checks)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(part, n), pa.repeat(block, n), doc_ids.values, pa.array(ends[:-1]), pa.array(np.diff(ends)), pa.array(checks, pa.int64())],
                    ["part", "block", "doc_id", "inner", "n_tokens", "ids_crc32"],
                )

    files = spark.read.schema(_BLOCKS).parquet(path)
    sizes = files.select("part", "block", F.element_at("offsets", -1).alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.sum("n").over(before.orderBy("part")).alias("part_start"))
    in_part = F.sum("n").over(before.partitionBy("part").orderBy("block"))
    starts = sizes.select("part", "block", in_part.alias("block_start")).join(parts, "part")
    found = files.mapInArrow(documents, "part int, block int, doc_id bigint, inner bigint, n_tokens bigint, ids_crc32 bigint")
    start = F.coalesce("part_start", F.lit(0)) + F.coalesce("block_start", F.lit(0)) + F.col("inner")
    return found.join(starts, ["part", "block"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def token_file_index(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write ``docs`` to new token files in the shared folder and return what they hold of each document."""
    path = work_path(docs.sparkSession, "tokens")
    write_token_files(docs, path, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(docs.sparkSession, path)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from its token file."""
    return token_file_index(corpus_table(spark, tables_dir, "documents"))
