"""Promotion codes: resolve each case-folded code to exactly one channel category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booking_analytics.functions.columns import code_key


def promocode_resolution(promocodes: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per ``code_key = lower(promocode)``.

    A code typed twice, in another case or with another category, resolves to
    the smallest non-NULL category, so a lookup never yields two rows. The
    category's name is NULL when the id is NULL or matches no category.
    """
    resolved = promocodes.groupBy(code_key(F.col("promocode")).alias("code_key")).agg(
        F.min("promocode_category").alias("promocode_category")
    )
    names = categories.select(F.col("id").alias("promocode_category"), F.col("name").alias("category_name"))
    return resolved.join(names, "promocode_category", "left").select(
        "code_key", "promocode_category", "category_name"
    )
