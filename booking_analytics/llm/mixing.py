"""Mixing sources to target weights by Sainte-Laguë apportionment.

Every source has a target number of words. The mix is made of blocks of equal
length, and the blocks are allotted one after the other to whoever has the
highest quotient ``claim / (2 * blocks so far + 1)``. Sources are cut into
shards of bounded size with claims in proportion, so the quotas are whole
blocks for each shard. A shard's documents stand in a seeded random order, and
the mix takes the first blocks of that order, going round again if the quota
exceeds the shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from booking_analytics.llm.storage import corpus_table, saved
from booking_analytics.operators.ordering import with_positions

WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
WEIGHTS = (5, 2, 1)
#: The mix's size as a share of all words, and how often it takes a source at most.
SHARE, MAX_REPEATS = 1.5, 2
BLOCK_WORDS, SHARD_WORDS = 16, 1_000_000


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``number`` and ``target``.

    In code-point order, NULL last, the sources weigh ``weights``, repeating. No
    target exceeds ``repeats`` times its source; what is cut off there is shared
    among the others by weight until none is above.
    """
    numbered = with_positions(sources, [F.asc_nulls_last("source")], "number")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = saved(numbered.withColumn("weight", weight).withColumn("most", (repeats * F.col("source_size")).cast("double")), "sources")
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    rate, full = 0.0, -1
    while True:  # each round finds the sources that are full at the last round's rate
        is_full = F.col("most") <= F.col("weight") * rate
        now = weighed.agg(
            F.count_if(is_full).alias("full"),
            F.coalesce(F.sum(F.when(is_full, F.col("most"))), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0)).alias("weight"),
        ).first()
        if now["full"] == full or not now["weight"]:
            break
        full, rate = now["full"], (share * total - now["taken"]) / now["weight"]
    return weighed.select("source", "source_size", "number", F.least("most", F.col("weight") * rate).alias("target"))


def quotas(claims: DataFrame, seats: int, total: float) -> DataFrame:
    """``claims`` (any columns, ``claim`` and a unique ``key``) with ``quota``: its part of ``seats`` by Sainte-Laguë.

    ``total`` is the sum of all claims. A claim's part of the seats cannot be
    further from its exact share than half the number of claims would move it,
    so only the seats between those bounds are put in order.
    """
    n = claims.count()
    if not n or total <= 0:
        return claims.withColumn("quota", F.lit(0).cast("bigint"))
    share = F.col("claim") / total
    low = F.greatest(F.lit(0), F.ceil(share * max(seats - n / 2, 0) - 0.5) - 1)
    high = F.floor(share * (seats + n / 2) + 0.5) + 1
    bounded = saved(claims.withColumn("low", low.cast("bigint")).withColumn("high", high.cast("bigint")), "claims")
    left = seats - bounded.agg(F.sum("low")).first()[0]
    seat = bounded.where("high > low").select("key", "claim", F.explode(F.sequence(F.col("low") + 1, F.col("high"))).alias("seat"))
    ranked = with_positions(seat.withColumn("quotient", F.col("claim") / (2 * F.col("seat") - 1)), [F.desc("quotient"), F.col("key")])
    won = ranked.where(F.col("position") <= left).groupBy("key").agg(F.count("*").alias("won"))
    return bounded.join(won, "key", "left").withColumn("quota", F.col("low") + F.coalesce("won", F.lit(0))).drop("low", "high", "won")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 7) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, row)`` of every row of ``docs``.

    ``size`` is the number of words, 0 for NULL, and ``taken`` the words that the
    mix takes, repeats counted: a shard's last document may be taken in part. ``row``
    is a hash of id and text. A NULL source is a source of its own, repeated rows
    are taken one by one, and an empty table gives an empty mix. The same rows
    give the same mix.
    """
    sizes = saved(
        docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("row"), F.col(source_col).alias("source"), F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")),
        "sizes",
    )
    targets = saved(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    shards = F.ceil(F.col("source_size") / SHARD_WORDS)
    order = F.xxhash64(F.lit(seed), "doc_id")
    placed = (
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
        .select("doc_id", "row", "size", "source_size", "target", "number", order.alias("order"))
        .withColumn("shard", F.pmod("order", F.greatest(shards, F.lit(1))))
    )
    shard = ["number", "shard"]
    claims = placed.groupBy(*shard, "source_size", "target").agg(F.sum("size").alias("shard_size")).where("shard_size > 0")
    claims = claims.select(*shard, "shard_size", F.struct(*shard).alias("key"), (F.col("target") * F.col("shard_size") / F.col("source_size")).alias("claim"))
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    allotted = quotas(claims, round(total / BLOCK_WORDS), total)
    words = F.least(F.col("quota") * BLOCK_WORDS, MAX_REPEATS * F.col("shard_size"))
    in_order = Window.partitionBy(*shard).orderBy("order", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(in_order), F.lit(0))
    again = F.floor(F.col("words") / F.col("shard_size"))
    part = F.least(F.col("size"), F.greatest(F.lit(0), F.col("words") - again * F.col("shard_size") - F.col("start")))
    return (
        placed.withColumn("start", start)
        .join(allotted.select(*shard, "shard_size", words.alias("words")), shard, "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce(again * F.col("size") + part, F.lit(0)).cast("bigint").alias("taken"), "row")
    )


def first_words(text: Column, words: Column) -> Column:
    """``text`` up to the end of its word number ``words``, white space kept."""
    return F.array_join(F.slice(F.split(text, _WORD_END), F.lit(1), words.cast("int")), "")


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix: a document taken twice is there twice, one taken in part is cut.

    Only ``text`` changes, and ``n_chars`` with it. Repeated rows and rows without
    id are taken like any other; texts without words are never taken.
    """
    # Equal rows are numbered on both sides, so that each meets its own share.
    place = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("taken")))
    taken = mix(docs).select("row", "size", "taken").withColumn("place", place).where("taken > 0")
    every = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("doc"))
    every = every.withColumn("doc_place", F.row_number().over(Window.partitionBy("key").orderBy("key")))
    # The places are compared by their difference, or the texts would be shuffled again by row and place.
    chosen = every.join(taken, (F.col("key") == F.col("row")) & (F.col("place") - F.col("doc_place") == 0))
    copies = F.transform(F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size"))), lambda i: F.least("size", F.col("taken") - i * F.col("size")))
    whole = F.col("doc.text")
    text = F.when(F.col("words") == F.col("size"), whole).otherwise(first_words(whole, F.col("words")))
    rows = chosen.withColumn("words", F.explode(copies)).withColumn("cut", text)
    changed = {"text": F.col("cut")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("cut").cast(docs.schema["n_chars"].dataType)
    return rows.select([changed.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix of all sources takes from every document."""
    return mix(corpus_table(spark, tables_dir, "documents"))
