"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.storage import saved


def _ordered(edges: DataFrame) -> DataFrame:
    """Every edge once, without loops, its smaller end first."""
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _renamed(edges: DataFrame, names: DataFrame) -> DataFrame:
    """The edges between what ``names`` (from, to) calls their ends; other ends keep their names."""
    for end in ("a", "b"):
        named = edges.join(names, edges[end] == names["from"], "left").withColumn(end, F.coalesce("to", end))
        edges = named.select("a", "b")
    return _ordered(edges)


def connected_components(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by one of its nodes.

    ``known`` holds components (node, component) found from earlier links; its nodes
    are returned too, and only what ``links`` adds is worked on.

    In each round every node joins the neighbour that comes first, if that comes before
    itself, and links inside one group go.  At first the neighbour with most links comes
    first, so that all copies of one text join it at once.  Later a hash decides, anew
    each round, so long chains shrink by a constant factor as well.  Nothing but the end
    of the loop reaches the driver.
    """
    edges = _ordered(links)
    if known is not None:
        edges = _renamed(edges, known.select(F.col("node").alias("from"), F.col("component").alias("to")))
    edges = saved(edges, "edges")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = F.lit(0)
        if turn == 0:
            degrees = both.groupBy(F.col("a").alias("b")).agg((-F.count(F.lit(1))).alias("rank"))
            both, rank = both.join(degrees, "b"), F.col("rank")

        def place(node: str, rank: Column) -> Column:
            return F.struct(rank.cast("bigint").alias("rank"), F.xxhash64(F.lit(turn), F.col(node)).alias("hash"), F.col(node).alias("to"))

        own = -F.count(F.lit(1)) if turn == 0 else F.lit(0)
        joined = both.groupBy("a").agg(F.min(place("b", rank)).alias("best"), own.alias("own"))
        joined = saved(joined.select(F.col("a").alias("from"), F.least("best", place("a", F.col("own")))["to"].alias("to")), "joined")
        labels = labels.join(joined, labels["component"] == joined["from"], "left")
        labels = saved(labels.select("node", F.coalesce("to", "component").alias("component")), "labels")
        edges = saved(_renamed(edges, joined), "edges")
        turn += 1
    if known is None:
        return labels
    later = labels.select(F.col("node").alias("component"), F.col("component").alias("later"))
    merged = known.join(later, "component", "left").select("node", F.coalesce("later", "component").alias("component"))
    return saved(merged.unionByName(labels.join(known, "node", "left_anti")), "components")
