"""Gap-free positions 1..n in a global order, computed without a single-task window.

The frame is sorted (range-partitioned) and checkpointed to the shared
checkpoint folder, which fixes its partitions and their order. Each row's
position is then the number of rows in earlier partitions plus its index in
its own partition; both come from ``monotonically_increasing_id``, which
packs the partition index in its upper bits and the row index in the lower
33 bits. Only one count per partition travels to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


_ROW_BITS = 33


def with_positions(sorted_df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order for positions to repeat across runs.
    Needs a checkpoint folder on the session (see ``session.shared_dir``).
    """
    stable = sorted_df.orderBy(*order).checkpoint(eager=True)
    rid = F.monotonically_increasing_id()
    tagged = stable.withColumn("__part", F.shiftright(rid, _ROW_BITS)).withColumn(
        "__idx", rid.bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__offset", F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("__part", F.coalesce("__offset", F.lit(0)).alias("__offset"))
    # One row per partition of the sorted frame: small by construction.
    offsets = F.broadcast(offsets)
    return (
        tagged.join(offsets, "__part", "left")
        .withColumn(name, (F.col("__offset") + F.col("__idx") + 1).cast("bigint"))
        .drop("__part", "__idx", "__offset")
    )
