"""Connected components of a link table, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallykit.llm.storage import saved


def _hang_on_lowest(edges: DataFrame) -> DataFrame:
    """Link the higher neighbours of every node to its lowest neighbour (or to itself)."""
    both = edges.union(edges.select("parent", "node"))
    lowest = both.groupBy("node").agg(F.min("parent").alias("low")).withColumn("low", F.least("node", "low"))
    return (
        both.where("parent > node").join(lowest, "node").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
    ).distinct()


def _hang_parents_on_lowest(edges: DataFrame) -> DataFrame:
    """Link every node and its parents to the lowest of these parents."""
    lowest = edges.groupBy("node").agg(F.min("parent").alias("low"))
    moved = edges.join(lowest, "node").where("parent > low").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
    return moved.union(lowest.select("node", F.col("low").alias("parent"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node but the roots; ``root`` is the lowest node of its component.

    ``edges`` has two columns of one comparable type; nulls and self-links are
    ignored.  Alternating the two steps above turns every component into a
    star in a number of rounds that grows with the logarithm of its size.
    Each round is written to shared storage, and only a count and a checksum
    reach the driver.
    """
    a, b = edges.columns
    state = saved(
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct(),
        "component-links",
    )
    mark = None
    while True:
        sums = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "parent"))).first()
        if tuple(sums) == mark or sums[0] == 0:
            return state.select("node", F.col("parent").alias("root"))
        mark = tuple(sums)
        state = saved(_hang_parents_on_lowest(_hang_on_lowest(state)), "component-links")
