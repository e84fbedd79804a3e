"""Connected components of a graph given as links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.tables import stored


def _to_least(links: DataFrame, upward: bool) -> DataFrame:
    """Point the neighbours of each node a at the least of them and a.

    links go from a to a smaller b. Upward, neighbours are looked up in both
    directions and only the larger ones are moved; downward, only the smaller.
    """
    if upward:
        links = links.union(links.select("b", "a"))
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = links.join(least, "a").select("a", "b", "m")
    if upward:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
    return moved.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node it is connected with, for all linked nodes.

    links has two long columns. Larger and smaller neighbours are pointed at the
    least one in turn until nothing changes, which takes a number of steps that
    grows with the logarithm of the longest path.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct())
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = None
    while (now := links.select(state).first()[0]) != before:
        before = now
        links = stored(_to_least(_to_least(links, upward=True), upward=False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
