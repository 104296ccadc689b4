"""Connected components of a graph given as a table of links.

Each round points every node at its first neighbour (or at itself) and redraws
the links between the nodes pointed at. What comes first is decided by a hash
that changes with each round: in the nodes' own order a chain of rising numbers
would lose one link a round, in a random one it shrinks by a constant part. When
no links are left, one node remains of each component, and its members' smallest
gives the component its name. Nodes with very many links cost no more than
others: the first neighbour is combined in every task before the shuffle, and the
joins may be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booking_analytics.sources.work_tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that a link of ``(a, b)`` names.

    ``component`` is the smallest node that can be reached. Links may repeat,
    run either way, or join a node to itself; links with a NULL end are ignored.
    """
    pointers: list[DataFrame] = []
    links = saved(
        links.select("a", "b").where("a is not null and b is not null").distinct(), "links"
    )
    while True:
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = [F.struct(F.xxhash64(F.lit(len(pointers)), name), F.col(name).alias("node")) for name in ("b", "node")]
        first = ends.groupBy(F.col("a").alias("node")).agg(F.min(order[0]).alias("first"))
        pointer = saved(first.select("node", F.least("first", order[1])["node"].alias("parent")), "pointers")
        pointers.append(pointer)
        redrawn = (
            links.join(pointer.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a")
            .join(pointer.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b")
            .where("pa <> pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .distinct()
        )
        links = saved(redrawn, "links")
        if links.isEmpty():
            break
    found = pointers.pop().withColumnRenamed("parent", "component")
    while pointers:
        later = found.select(F.col("node").alias("parent"), "component")
        found = pointers.pop().join(later, "parent", "left").select("node", F.coalesce("component", "parent").alias("component"))
    names = found.groupBy("component").agg(F.min("node").alias("smallest"))
    return found.join(names, "component").select("node", F.col("smallest").alias("component"))
