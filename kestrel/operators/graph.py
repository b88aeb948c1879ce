"""Ranks of the nodes of a weighted graph.

A node's score is 1 plus the damped scores of the nodes that lead to it, each split by the weights of its
edges.  Scores divided by their sum are the PageRank in which nodes without outgoing edges lead everywhere
alike.  So no step needs a sum over all nodes, and scores only grow: each step adds what the last addition
passes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.partitions import stored

DAMPING = 0.85
#: Largest relative error of a rank.
TOLERANCE = 5e-5
#: Steps of a block; ranks may swing from step to step, but hardly from block to block.
STEPS = 8


def page_rank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(node, rank) for every distinct node; ranks add up to 1.

    ``nodes``: (node); ``edges``: (source, target, weight) with one row per pair, positive weights and only
    listed nodes.  Stops on proof: if a block of steps adds between a and b times what the block before added
    to every node, so do all later ones, which bounds what is still to come.  Also, what is to come is never
    more than a node's score times the largest last addition.
    """
    nodes = nodes.distinct()
    share = damping * F.col("weight") / F.sum("weight").over(Window.partitionBy("source"))
    # An edge without a share takes a node's own numbers along to the next step.
    ways = stored(edges.select("source", "target", share.alias("share")).union(
        nodes.select("node", "node", F.lit(None).cast("double"))), "graph-edges")
    state = nodes.select("node", *(F.lit(x).alias(c) for c, x in (("score", 1.0), ("added", 1.0), ("block", 0.0), ("before", 0.0))))
    own = F.col("share").isNull()
    passed = F.when(own, 0.0).otherwise(F.col("added") * F.col("share"))
    kept = lambda c: F.when(own, F.col(c)).otherwise(0.0)
    while True:
        state = state.withColumns({"before": F.col("block"), "block": F.lit(0.0)})
        for _ in range(STEPS):
            state = state.join(ways, F.col("node") == F.col("source")).groupBy(F.col("target").alias("node")).agg(
                F.sum(kept("score") + passed).alias("score"), F.sum(passed).alias("added"),
                F.sum(kept("block") + passed).alias("block"), F.sum(kept("before")).alias("before"))
        state = stored(state, "graph-ranks")
        # A node that got nothing in one step gets nothing later: additions start from 1 everywhere.  The first
        # block has none before it and so no ratio.
        ratio = F.when(F.col("before") > 0, F.col("block") / F.col("before"))
        low, high, share_added, added = state.agg(
            F.min(ratio), F.max(ratio), F.max(F.col("block") / F.col("score")), F.max("added")).first()
        rest = 0.0
        if (added or 0) <= tolerance:
            break
        if high is not None and high < 1:
            least, most = low / (1 - low), high / (1 - high)
            rest = (least + most) / 2
            if share_added * (most - least) <= tolerance:
                break
    total = F.col("score") + F.col("block") * rest
    everything = state.agg(F.sum(total)).first()[0]
    return state.select("node", (total / F.lit(everything)).alias("rank"))
