"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``edges`` (columns a, b): the least node it is connected with.

    Each round hangs the neighbours of a node under the least of them, from above and from below in turn,
    until nothing moves; chains shrink by half or more, so a few rounds do.  Neighbours are never gathered, only
    their minimum, so a node may have any number.  Rounds end with a reliable checkpoint.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        under = edges.join(least, "a")
        edges = under.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").unionAll(under.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(edges.select("b", "b").distinct())
        state = now
