"""Join helpers for dimension lookups.

Spark broadcasts a dimension if its size in bytes allows, and shuffles it
otherwise. Of a growing dimension only the rows that are looked up take part. In a shuffle, fact rows whose key can never match (NULL, or a
sentinel such as the "patient is the holder" member id 0) would all hash to one
partition. Their join key is replaced by a near-unique negative hash, so they
spread over every partition, and a flag in the join condition stops them from
matching.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Range of the negative keys that spread never-matching fact rows over the shuffle.
_SPREAD_RANGE = 1 << 62
# Slots that needed keys are hashed to: with 600,000 keys, one in eight of the other rows shares a slot with one.
_SLOTS = 1 << 22


def spread_lookup(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: Column,
    spread_key: Iterable[str],
    never_matches: Column | None = None,
    dim_key: str = "id",
) -> DataFrame:
    """Left-join ``dim`` (unique on ``dim_key``) to ``facts`` on ``fact_key``.

    Rows whose key is NULL, or for which ``never_matches`` holds, get no match.
    Left as they are they would all hash to one shuffle partition, so their
    join key is replaced by a negative hash of the ``spread_key`` columns,
    near-unique per row, and a flag in the join condition keeps them from
    matching any dimension row, whatever its id. Every ``dim`` column other
    than ``dim_key`` is added to the facts; no fact row is lost.
    """
    key_col, ok_col, dim_col = "__lookup_key", "__lookup_ok", "__lookup_dim_key"
    no_match = fact_key.isNull()
    if never_matches is not None:
        no_match = no_match | F.coalesce(never_matches, F.lit(False))
    spread = F.lit(-1) - F.pmod(F.xxhash64(*[F.col(c) for c in spread_key]), F.lit(_SPREAD_RANGE))
    left = facts.withColumns({key_col: F.when(no_match, spread).otherwise(fact_key), ok_col: ~no_match})
    right = dim.withColumnRenamed(dim_key, dim_col)
    condition = (left[key_col] == right[dim_col]) & left[ok_col]
    return left.join(right, condition, "left").drop(key_col, ok_col, dim_col)


def rows_needed(dim: DataFrame, facts: DataFrame, fact_key: str | list[str], dim_key: str | list[str] = "id") -> DataFrame:
    """The rows of ``dim`` whose key some row of ``facts`` holds, and a few others, for a growing table of which few rows are needed.

    The keys are hashed to a fixed number of slots, and the taken slots are
    broadcast, so the others' rows are dropped where they are read. However many
    keys there are, the broadcast stays small; a join on the key itself must follow.
    """

    def slot(key: str | list[str]) -> Column:
        return F.pmod(F.xxhash64(*([key] if isinstance(key, str) else key)), F.lit(_SLOTS)).alias("__slot")

    taken = facts.dropna(subset=fact_key).select(slot(fact_key)).distinct()
    return dim.withColumn("__slot", slot(dim_key)).join(F.broadcast(taken), "__slot", "left_semi").drop("__slot")


def lookup(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str = "id") -> DataFrame:
    """Left-join a dimension unique on ``dim_key``; the key column of ``dim`` is dropped."""
    return spread_lookup(facts, dim, F.col(fact_key), facts.columns, dim_key=dim_key)
