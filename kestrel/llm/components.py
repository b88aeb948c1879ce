"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.frames import staged


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hangs neighbours on the least id around each node.

    With ``larger_only`` a node's larger neighbours move to the least id among the node and its
    neighbours; otherwise the node and its smaller neighbours move to the least of them.  A node with
    very many links is a skewed join key, which adaptive execution splits.
    """
    if larger_only:
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("node"), F.least("a", "m").alias("m"))
    joined = around.join(least, around.a == least.node)
    moved = joined.where(F.col("b") > F.col("a")) if larger_only else joined
    pairs = moved.select(F.col("m").alias("a"), "b")
    if not larger_only:
        pairs = pairs.union(least.select(F.col("m").alias("a"), F.col("node").alias("b")))
    return pairs.where(F.col("a") < F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every id in ``links`` (columns a, b): the least id reachable from it.

    Alternates the two moves above until nothing changes; every component is then a star around its
    least id.  The number of rounds grows with the logarithm of the longest path.  Each round is
    written to the shared folder, so plans stay short and lost executors cost one round at most.
    Links to itself and repeated links are allowed; no links give no rows.
    """
    links = staged(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .where("a < b").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        links = staged(_towards_least(_towards_least(links, True), False), "links")
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        links.select("a", "a").distinct())
