"""Benchmark decontamination by templates, which also finds re-parameterised questions.

Numbers, names and units are replaced with typed placeholders. An item leaks
into a document if at least ``MIN_SHARE`` of the item's five-word template
windows occur there and the placeholders were filled consistently: wherever the
item repeats a value, the document repeats whatever it put in that value's
place. A document may hold an item several times with different values, so each
stretch of the document is judged on its own, besides the document as a whole.

A filter of fixed size, made of the items' windows, is sent to all tasks and
rejects most windows of the documents. The rest are joined by hash, at first only
with each item's rarest windows: an item that leaked lacks few windows, so one
of slightly more than those must be there. Phrases that many items share thus
bring no document together with all of these items.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from booking_analytics.llm.storage import corpus_table, saved
from booking_analytics.llm.words import slices, split

WINDOW, MIN_SHARE = 5, 0.8
#: The filter has one bit for each value of a hash's first 24 bits: 2 MB, however many items there are.
FILTER_BITS = 24
UNITS = """
% mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg t lb lbs oz gram grams kilogram kilograms pound pounds ton tons
ml cl l litre litres liter liters gallon gallons cup cups s sec second seconds min minute minutes h hr hour hours day days week weeks
month months year years cent cents dollar dollars euro euros usd eur gbp km/h mph m/s degree degrees percent watt watts kw kwh volt volts
""".split()
_EDGE = r"^[^\p{L}\p{N}%]+|[^\p{L}\p{N}%]+$"
_NUMBER = r"^\p{Nd}[\p{Nd}.,:/]*%?$"
_NAME = r"^\p{Lu}\p{Ll}"
_SENTENCE_END = r"[.!?:][\"'”»)\]]*$"
_NUMBER_KEY, _NAME_KEY, _UNIT_KEY = (np.uint64(xxhash.xxh64_intdigest(x)) for x in ("<number>", "<name>", "<unit>"))
#: The stretch that stands for the whole document; others are numbered from about zero.
_WHOLE = -1 << 40
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS = "array<struct<position: int, window: bigint, slots: array<string>>>"


def _true(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def template_windows(texts: pa.Array, known: np.ndarray | None = None, inside: bool = False) -> pa.Array:
    """Template windows of each text: position, hash, and the values that placeholders stand for.

    A capitalised word is a name unless it starts a sentence; a unit counts as
    one after a number only. ``inside`` tells that the texts begin in the middle
    of a sentence. Windows of placeholders alone are left out, and so are those
    whose hash ``known`` (packed bits) rejects.
    """
    found = split(texts)
    core = pc.replace_substring_regex(found.types, _EDGE, "")
    lower = pc.utf8_lower(core)
    keys = np.frombuffer(b"".join(map(xxhash.xxh64_digest, lower.to_pylist())), ">u8").astype(np.uint64)
    codes, starts = found.codes, found.starts
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    begins = np.ones(len(codes), bool)
    begins[1:] = _true(pc.match_substring_regex(found.types, _SENTENCE_END))[codes[:-1]]
    begins[starts[:-1][np.diff(starts) > 0]] = not inside
    number = _true(pc.match_substring_regex(core, _NUMBER))[codes]
    name = _true(pc.match_substring_regex(core, _NAME))[codes] & ~begins
    unit = _true(pc.is_in(lower, value_set=pa.array(UNITS)))[codes]
    unit[1:] &= number[:-1] & (owner[1:] == owner[:-1])
    unit[:1] = False
    word_keys = keys[codes]
    for is_slot, key in ((name, _NAME_KEY), (unit, _UNIT_KEY), (number, _NUMBER_KEY)):
        word_keys[is_slot] = key
    slot = number | name | unit
    kept = _true(pc.not_equal(core, ""))[codes]
    codes, owner, slot, word_keys = codes[kept], owner[kept], slot[kept], word_keys[kept]

    n = max(len(codes) - WINDOW + 1, 0)
    window, fixed = np.zeros(n, np.uint64), np.zeros(n, bool)
    for i in range(WINDOW):
        window = (window + word_keys[i : n + i]) * _PRIME
        window ^= window >> np.uint64(31)
        fixed |= ~slot[i : n + i]
    wanted = fixed & (owner[:n] == owner[len(owner) - n :])
    if known is not None:
        bit = window >> np.uint64(64 - FILTER_BITS)
        wanted &= (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    at = np.flatnonzero(wanted)
    inner = at[:, None] + np.arange(WINDOW)
    is_slot = slot[inner] if len(at) else np.zeros((0, WINDOW), bool)
    values = lower.take(pa.array(codes[inner[is_slot]] if len(at) else np.empty(0, np.int32)))
    slots = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(is_slot.sum(1))]), pa.int32()), values)
    first = np.searchsorted(owner, np.arange(len(texts)))
    rows = pa.StructArray.from_arrays(
        [pa.array(at - first[owner[at]], pa.int32()), pa.array(window[at].view(np.int64)), slots], ["position", "window", "slots"]
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[at], np.arange(len(texts) + 1)), pa.int32()), rows)


def _exploded(table: DataFrame, id_col: str, text_col: str, known: np.ndarray | None, inside: bool, prefix: str) -> DataFrame:
    @F.arrow_udf(_WINDOWS)
    def windows(texts: pa.Array) -> pa.Array:
        parts = [template_windows(part, known, inside) for part in slices(texts)]
        return pa.concat_arrays(parts or [template_windows(pa.array([], pa.string()))])

    found = table.select(F.col(id_col).alias(f"{prefix}_id"), F.explode(windows(F.col(text_col))).alias("w"))
    return found.select(f"{prefix}_id", "w.window", F.col("w.position").alias(f"{prefix}_position"), F.col("w.slots").alias(f"{prefix}_slots"))


def _stretches() -> Column:
    """The stretches of a document that a match belongs to.

    Matches of one copy of an item lie equally far ahead of their places in the
    item, but for words put in or left out. A stretch takes the distances of
    one item length at most, so that it never holds two copies in full, and
    overlaps the next by half, so that a copy may shift by half its length.
    """
    half = F.greatest(F.floor(F.col("words") / 2), F.lit(1))
    at = F.floor((F.col("doc_position") - F.col("item_position")) / half)
    return F.array(F.lit(_WHOLE), at - 1, at)


def _rarest(items: DataFrame, sizes: DataFrame, min_share: float) -> DataFrame:
    """``(item_id, window)``: as many places of each item, those that fewest items share, as cannot all be missing."""
    shared = items.groupBy("window").agg(F.count_distinct("item_id").alias("n"))
    places = items.join(shared, "window").groupBy("item_id", "item_position").agg(F.max("n").alias("n"), F.collect_set("window").alias("own"))
    order = F.row_number().over(Window.partitionBy("item_id").orderBy("n", "item_position"))
    spare = F.col("windows") - F.ceil(F.lit(min_share) * F.col("windows")) + 1
    return places.withColumn("order", order).join(sizes, "item_id").where(F.col("order") <= spare).select("item_id", F.explode("own").alias("window")).distinct()


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", min_share: float = MIN_SHARE) -> DataFrame:
    """``(doc_id, item_id, share, reparameterised)`` for every item that leaked into a document.

    ``share`` is the part of the item's windows found with consistent values;
    ``reparameterised`` tells that some value differs from the item's. Both
    describe the fullest copy, an unchanged one if there are several. NULL and
    empty texts leak nothing, nor do items of fewer than five words. Repeated
    rows count once, and rows with equal ids count as one text.
    """
    items = saved(
        _exploded(benchmark, item_col, text_col, None, False, "item")
        .unionByName(_exploded(benchmark, item_col, text_col, None, True, "item"))
        .distinct(),
        "item-windows",
    )
    bits = items.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).alias("bit")).distinct().toPandas()["bit"].to_numpy()
    known = np.zeros(1 << FILTER_BITS, np.uint8)
    known[bits] = 1
    known = np.packbits(known, bitorder="little")
    pair = ["doc_id", "item_id"]
    sizes = items.groupBy("item_id").agg(F.count_distinct("item_position").alias("windows"), (F.max("item_position") + WINDOW).alias("words"))
    held = saved(_exploded(docs, id_col, text_col, known, False, "doc"), "document-windows")
    candidates = held.select("doc_id", "window").distinct().join(_rarest(items, sizes, min_share), "window").select(*pair).distinct()
    found = held.join(candidates, "doc_id").join(items, ["item_id", "window"])
    matches = saved(found.select(*pair, "doc_position", "item_position", "doc_slots", "item_slots"), "window-matches")

    enough = matches.groupBy(*pair).agg(F.count_distinct("item_position").alias("n")).join(sizes, "item_id").where(F.col("n") >= min_share * F.col("windows"))
    matches = matches.join(enough.select(*pair, "windows", "words"), pair).withColumn("stretch", F.explode(_stretches()))
    # What the stretch most often puts in the place of each of the item's values.
    copy = [*pair, "stretch"]
    filled = matches.select(*copy, F.explode(F.arrays_zip("item_slots", "doc_slots")).alias("v")).select(*copy, "v.item_slots", "v.doc_slots")
    usual = (
        filled.groupBy(*copy, "item_slots", "doc_slots")
        .agg(F.count("*").alias("n"))
        .groupBy(*copy, "item_slots")
        .agg(F.max_by("doc_slots", F.struct("n", "doc_slots")).alias("value"))
        .groupBy(*copy)
        .agg(F.map_from_entries(F.collect_list(F.struct("item_slots", "value"))).alias("usual"))
    )
    expected = F.transform("item_slots", lambda value: F.element_at("usual", value))
    return (
        matches.join(usual, copy, "left")
        .where((F.size("item_slots") == 0) | (expected == F.col("doc_slots")))
        .groupBy(*copy, "windows")
        .agg(F.count_distinct("item_position").alias("n"), F.min(F.col("item_slots") == F.col("doc_slots")).alias("same"))
        .where(F.col("n") >= min_share * F.col("windows"))
        .groupBy(*pair, "windows")
        .agg(F.max(F.struct("n", "same")).alias("best"))
        .select(*pair, (F.col("best.n") / F.col("windows")).alias("share"), (~F.col("best.same")).alias("reparameterised"))
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` into which no item of ``benchmark`` leaked."""
    leaked = saved(leaks(docs, benchmark).select("doc_id").distinct(), "leaked-documents")
    return docs.join(leaked, "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that leaked into documents."""
    return leaks(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))
