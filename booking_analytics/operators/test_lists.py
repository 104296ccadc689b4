"""Roll ordered tests up into each booking's distinct test and type lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booking_analytics.functions.columns import test_name, test_type

LIST_SEPARATOR = ", "
LINE_KEY = ["source", "booking_id"]


def catalogue_names(lab_tests: DataFrame) -> DataFrame:
    """Display name and type of every catalogue test (title, else the master's)."""
    return lab_tests.select(
        "id",
        test_name(F.col("title"), F.col("master_name")).alias("test_name"),
        test_type(F.col("title"), F.col("type"), F.col("master_type")).alias("test_type"),
    )


def resolve_lines(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Attach name and type to each line whose test id the catalogue knows.

    Lines with a NULL or unknown test id drop out here: they contribute
    nothing to either list. ``catalogue`` is the output of
    :func:`catalogue_names`.
    """
    return lines.join(catalogue, lines["test_id"] == catalogue["id"], "inner").select(
        "source", "booking_id", "test_id", "test_name", "test_type"
    )


def folded_pair(value: Column) -> Column:
    """(lower-cased key, value) of a non-NULL value; NULL for NULL."""
    return F.when(value.isNotNull(), F.struct(F.lower(value).alias("k"), value.alias("v")))


def _case_folded_set(value: Column) -> Column:
    """Aggregate: distinct non-NULL values as (lower-cased key, value) pairs."""
    return F.collect_set(folded_pair(value))


def _joined_list(ordered: Column) -> Column:
    """Join an array of (key, value) pairs, already sorted, into one list.

    One value per key is kept, the first of its run (the binary-smallest
    spelling); the kept values are sorted in binary order and joined with
    ``", "``. No values gives NULL. ``ordered`` must be a column reference, so
    the neighbour lookup inside the lambda does not re-sort the array.
    """
    firsts = F.filter(
        ordered,
        lambda x, i: F.coalesce(F.get(ordered, i - 1)["k"] != x["k"], F.lit(True)),
    )
    values = F.array_sort(F.transform(firsts, lambda x: x["v"]))
    return F.when(F.size(values) > 0, F.array_join(values, LIST_SEPARATOR))


def with_joined_lists(df: DataFrame, lists: dict[str, str]) -> DataFrame:
    """Replace each pair-set column (value of ``lists``) by its joined list (key).

    The sets are sorted in one projection and joined in the next, so each
    array is sorted once.
    """
    sorted_cols = {f"__sorted_{out}": F.array_sort(F.col(src)) for out, src in lists.items()}
    staged = df.withColumns(sorted_cols)
    joined = {out: _joined_list(F.col(f"__sorted_{out}")) for out in lists}
    return staged.withColumns(joined).drop(*sorted_cols, *[src for src in lists.values() if src not in lists])


def test_lists(resolved_lines: DataFrame) -> DataFrame:
    """One row per (source, booking_id) with its ``tests`` and ``tests_type`` lists.

    Both lists come from one aggregation (one shuffle, partially aggregated
    before it); the sets are bounded by the catalogue size, so even a key
    holding a large share of all lines stays small after the map-side combine.
    """
    sets = resolved_lines.groupBy(*LINE_KEY).agg(
        _case_folded_set(F.col("test_name")).alias("_names"),
        _case_folded_set(F.col("test_type")).alias("_types"),
    )
    return with_joined_lists(sets, {"tests": "_names", "tests_type": "_types"}).select(
        *LINE_KEY, "tests", "tests_type"
    )


def attach_test_lists(bookings: DataFrame, lists: DataFrame) -> DataFrame:
    """Left-join the lists to bookings on (source, id); bookings with none get NULLs."""
    renamed = lists.withColumnRenamed("booking_id", "id")
    return bookings.join(renamed, ["source", "id"], "left")


def lines_of(lines: DataFrame, bookings: DataFrame) -> DataFrame:
    """Distinct lines whose (source, booking_id) is a booking in ``bookings``.

    Repeated lines are combined in every task before the join's shuffle, so a
    booking brings no more lines to it than the catalogue has tests.
    """
    keys = bookings.select("source", F.col("id").alias("booking_id"))
    return lines.select(*LINE_KEY, "test_id").distinct().join(keys, LINE_KEY, "left_semi")
