"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.tables import staged


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of every node on its smallest neighbour.

    A large star moves the neighbours above the node, a small star those below it. The
    smallest neighbours are written first, so that a node with very many links joins as
    a plain shuffle that adaptive execution can split.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not large:
        both = both.where("b < a")
    least = staged(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "component-lows")
    near = both.where("b > a") if large else both
    moved = near.join(least, "a").select(F.col("b").alias("x"), "low")
    if not large:
        moved = moved.unionByName(least.select(F.col("a").alias("x"), "low"))
    return moved.where("x <> low").select(F.col("low").alias("a"), F.col("x").alias("b")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component``, the smallest node reachable, for all linked nodes.

    ``links`` has two integer columns. Null ends and links of a node to itself are left out;
    nodes without links are not in the result. Each round contracts all trees at once, so the
    number of rounds grows with the logarithm of the longest chain.
    """
    first, second = links.columns[:2]
    links = staged(
        links.select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b"))
        .where(f"{first} is not null and {second} is not null and {first} <> {second}")
        .distinct(),
        "component-links",
    )
    mark = None
    while True:
        links = staged(_star(staged(_star(links, large=True), "component-links"), large=False), "component-links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark or now[0] == 0:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
            )
        mark = now
