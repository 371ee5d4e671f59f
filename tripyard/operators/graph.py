"""PageRank over a weighted directed graph held as DataFrames.

Edges are normalised once to transition probabilities and checkpointed to the
shared checkpoint folder.  Each power step is one join of ranks with the
out-edges on the source and one partial aggregation of contributions per
destination; the mass of nodes without out-edges is spread evenly through a
window over the node rows, never by emitting all node pairs.  Steps run in
blocks that are checkpointed (cutting lineage so plans stay small), and each
state row carries its previous rank so the convergence test is one small
aggregation per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _step(state: DataFrame, edges: DataFrame, n: int, damping: float) -> DataFrame:
    """One power step that reads the previous state exactly once.

    Every node emits its rank along each out-edge, a zero towards itself (so
    nodes without in-edges keep a row) and, if it has no out-edges, its whole
    rank under a NULL key.  After one aggregation the NULL key holds the
    dangling mass, which a window over the node rows (one per zone id, at most
    65,536) hands to every node.
    """
    s = state.join(edges, state["id"] == edges["src"], "left")
    emitted = F.array(
        F.struct(
            F.col("dst").alias("key"),
            F.when(F.col("dst").isNull(), F.col("rank")).otherwise(F.col("p") * F.col("rank")).alias("mass"),
            F.lit(None).cast("double").alias("prev"),
        ),
        F.struct(F.col("id").alias("key"), F.lit(0.0).alias("mass"), F.col("rank").alias("prev")),
    )
    grouped = s.select(F.inline(emitted)).groupBy("key").agg(F.sum("mass").alias("mass"), F.max("prev").alias("prev"))
    dangling = F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("mass"))).over(Window.partitionBy()), F.lit(0.0))
    base = (1.0 - damping) / n
    return grouped.select(
        F.col("key").alias("id"),
        F.col("prev").alias("prev_rank"),
        (F.lit(base) + F.lit(damping) * (F.col("mass") + dangling / F.lit(n))).alias("rank"),
    ).where(F.col("id").isNotNull())


def pagerank(
    nodes: DataFrame,
    weighted_edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    block: int = 10,
) -> DataFrame:
    """PageRank of ``nodes`` (column ``id``) over ``weighted_edges`` (``src``, ``dst``, ``weight``).

    Each node passes its rank along its out-edges in proportion to their
    weights; nodes without out-edges spread theirs evenly over all nodes.
    Iterates until no rank changes by more than ``tolerance`` between two
    consecutive steps.  Returns ``id``, ``rank``; ranks sum to 1.
    """
    nodes = nodes.select("id").distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    out_weight = weighted_edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    edges = (
        weighted_edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
        .checkpoint()
    )
    state = nodes.select("id", F.lit(None).cast("double").alias("prev_rank"), F.lit(1.0 / n).alias("rank"))
    while True:
        for _ in range(block):
            state = _step(state, edges, n, damping)
        state = state.checkpoint()
        change = state.select(F.max(F.abs(F.col("rank") - F.col("prev_rank")))).first()[0]
        if change is not None and change <= tolerance:
            return state.select("id", "rank")
