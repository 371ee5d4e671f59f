"""Near-duplicate vectors, found with a forest of random-projection trees.

Every tree splits the vectors again and again at the middle of a random direction.
Vectors close to the middle go to both sides, so that few neighbours part, and many
trees with other directions give each pair more chances.  Vectors are compared
only within leaves.  A leaf reports its groups of linked vectors as a few links,
never as all pairs, and the links of all leaves unite into components.

Vectors with equal components count as one from the start.  The upper levels of
the trees are fitted on a bounded sample; every vector is dealt by them to cells,
and each cell is split further where it lies.

How many vectors each one links with is counted within its component.  Where all
members lie so close to their centre that any two must be near enough, the count is
the size of the component; only looser components are compared vector by vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.components import connected_components
from tripyard.llm.storage import saved
from tripyard.llm.vector_search import usable

TREES = 10
# Share of a node's vectors, on each side of its middle, that go both ways.
SPILL = 0.04
LEAF_ROWS = 256
CELL_ROWS = 8192
SAMPLE_ROWS = 32_768
# Fewest sampled vectors that place a split.
SPLIT_SAMPLE = 16
BLOCK_ROWS = 4096
SEED = 11


@dataclass
class Tree:
    """Upper levels of one tree: a direction per level, and for each node the bounds of the strip that goes both ways."""

    directions: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, units: np.ndarray, levels: int, seed: int) -> Tree:
        directions = np.random.default_rng((SEED, seed)).normal(size=(units.shape[1], levels))
        low, high = np.zeros((2, (1 << levels) - 1))
        nodes, places = np.zeros(len(units), dtype=np.int64), units @ directions
        for level in range(levels):
            middle = np.zeros(len(low))
            for node in np.unique(nodes):
                bounds = np.quantile(places[nodes == node, level], [0.5 - SPILL, 0.5, 0.5 + SPILL])
                low[node], middle[node], high[node] = bounds
            nodes = 2 * nodes + 1 + (places[:, level] >= middle[nodes])
        return cls(directions, low, high)

    def cells(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, cell) for every cell a row goes to."""
        places = units @ self.directions
        rows, nodes = np.arange(len(units)), np.zeros(len(units), dtype=np.int64)
        for level in range(self.directions.shape[1]):
            at = places[rows, level]
            right = at >= self.low[nodes]
            # Where the strip has no width, the row still goes one way.
            left = (at < self.high[nodes]) | ~right
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate([2 * nodes[left] + 1, 2 * nodes[right] + 2])
        return rows, nodes


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    data = np.stack(vectors.to_list()).astype(np.float64)
    data /= np.abs(data).max(axis=1, keepdims=True)
    return data / np.linalg.norm(data, axis=1, keepdims=True)


def leaves(units: np.ndarray, seed: tuple[int, ...]) -> Iterator[np.ndarray]:
    """Rows of every leaf below one cell."""
    rng, waiting = np.random.default_rng(seed), [np.arange(len(units))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= LEAF_ROWS:
            yield rows
            continue
        # By rank, so that even vectors of one direction are split.
        order = rows[np.argsort(units[rows] @ rng.normal(size=units.shape[1]), kind="stable")]
        waiting.append(order[: int(len(rows) * (0.5 + SPILL))])
        waiting.append(order[int(len(rows) * (0.5 - SPILL)) :])


def linked_to(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the smallest row it can reach."""
    reached = np.arange(len(near))
    while True:
        smallest = np.where(near, reached, len(near)).min(axis=1, initial=len(near))
        if (smallest == reached).all():
            return reached
        reached = smallest[smallest]


def _distinct_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vec_id, node) of every vector and (node, embedding, copies, first_id) of every different usable one."""
    takes_part = usable(F.col("embedding")) & F.col("vec_id").isNotNull()
    named = vectors.select("vec_id", "embedding", F.when(takes_part, F.xxhash64("embedding")).alias("node"))
    rows = named.select("vec_id", "node").distinct()
    copies = rows.where("node IS NOT NULL").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")
    )
    different = named.where("node IS NOT NULL").groupBy("node").agg(F.first("embedding").alias("embedding"))
    return rows, saved(different.join(copies, "node"), "distinct-vectors")


def _forest_links(points: DataFrame, cosine: float, trees: int) -> DataFrame:
    """Links (a, b) between nodes that join all near vectors found in some leaf."""
    spark = points.sparkSession
    sample = points.orderBy(F.xxhash64("node"), "node").limit(SAMPLE_ROWS).select("embedding").toPandas()["embedding"]
    if sample.empty:
        return spark.createDataFrame([], "a bigint, b bigint")
    width = int(sample.str.len().mode().iloc[0])
    units = unit_vectors(sample[sample.str.len() == width])
    most = min(points.count() / CELL_ROWS, len(units) / SPLIT_SAMPLE)
    levels = max(0, int(np.ceil(np.log2(most)))) if most > 1 else 0
    forest = spark.sparkContext.broadcast([Tree.fit(units, levels, tree) for tree in range(trees)])

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                units = unit_vectors(batch["embedding"])
                for number, tree in enumerate(forest.value):
                    rows, cells = tree.cells(units)
                    yield batch.iloc[rows].assign(tree=number, cell=cells)

    def compare(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
        # The order of arrival must not decide where a leaf ends.
        cell = cell.sort_values("node", ignore_index=True)
        nodes, units, found = cell["node"].to_numpy(), unit_vectors(cell["embedding"]), []
        for rows in leaves(units, (SEED, *map(int, key))):
            near = units[rows] @ units[rows].T >= cosine
            np.fill_diagonal(near, True)
            some = np.flatnonzero(near.sum(axis=1) > 1)
            reached = linked_to(near[np.ix_(some, some)])
            pairs = np.stack([nodes[rows[some]], nodes[rows[some[reached]]]], axis=1)
            found.append(pairs[pairs[:, 0] != pairs[:, 1]])
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    kind = points.schema["embedding"].dataType.simpleString()
    dealt = points.where(F.size("embedding") == width).select("node", "embedding").mapInPandas(
        deal, f"node bigint, embedding {kind}, tree int, cell bigint"
    )
    return dealt.groupBy("tree", "cell").applyInPandas(compare, "a bigint, b bigint")


def _reach(members: DataFrame, cosine: float) -> DataFrame:
    """(node, reach): how many vectors of its component each node links with, itself and its copies included."""
    centres = members.groupBy("component").agg(Summarizer.mean(array_to_vector("embedding")).alias("centre"))
    centres = centres.select("component", vector_to_array("centre").alias("centre"))

    def angle(vectors: pd.Series, centres: pd.Series) -> pd.Series:
        centre = np.stack(centres.to_list())
        length = np.linalg.norm(centre, axis=1)
        along = (unit_vectors(vectors) * centre).sum(axis=1) / np.where(length > 0, length, 1)
        return pd.Series(np.arccos(np.clip(along, -1, 1)))

    placed = members.join(centres, "component").select("component", "copies", F.pandas_udf(angle, "double")("embedding", "centre").alias("angle"))
    spread = saved(
        placed.groupBy("component").agg(
            F.max("angle").alias("angle"), F.sum("copies").alias("held"), F.count(F.lit(1)).alias("nodes")
        ),
        "vector-groups",
    )
    # Two members are at most as far apart as both are from the centre; the margin covers rounding.
    tight = 2 * F.col("angle") + 1e-6 <= float(np.arccos(cosine))
    whole = members.select("node", "component").join(spread.where(tight), "component").select("node", F.col("held").alias("reach"))

    loose = members.join(spread.where(~tight).select("component", "nodes"), "component")
    blocks = F.ceil(F.col("nodes") / BLOCK_ROWS).cast("int")
    loose = loose.withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))
    )
    left = loose.select("component", F.col("own").alias("i"), F.col("other").alias("j"), "node", "embedding")
    # New names tell Spark that these are other rows than those on the left.
    right = loose.select("component", "other", "own", "copies", "embedding").toDF("of", "i", "j", "copies", "vector")

    def count(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"node": [], "reach": []})
        near = unit_vectors(left["embedding"]) @ unit_vectors(right["vector"]).T >= cosine
        return pd.DataFrame({"node": left["node"], "reach": near @ right["copies"].to_numpy()})

    counted = left.groupBy("component", "i", "j").cogroup(right.groupBy("of", "i", "j")).applyInPandas(count, "node bigint, reach bigint")
    return whole.unionByName(counted.groupBy("node").agg(F.sum("reach").alias("reach")))


def near_vectors(vectors: DataFrame, cosine: float = 0.95, trees: int = TREES) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector of ``vectors`` (vec_id, embedding).

    Two vectors link when their cosine is at least ``cosine``, which must be above 0.
    ``component_id`` is the smallest vec_id reachable by links, and ``kept`` marks the
    one vector of each component that has it.  Links are those within the components
    that the forest found.

    Vectors that are NULL or zero, hold a NULL or non-finite component, or have
    another length than most of the sample link with nothing, and neither do rows
    without a vec_id, which are all kept.  Repeated rows count once; a vec_id with
    several vectors has a row for each.  Other columns are ignored.  Vectors are told
    apart by 64-bit hashes.
    """
    rows, points = _distinct_vectors(vectors)
    labels = saved(connected_components(_forest_links(points, cosine, trees)), "vector-labels")
    members = points.join(labels, "node")
    first = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = labels.join(first, "component").join(_reach(members, cosine), "node").select("node", "component_id", "reach")
    alone = points.join(labels, "node", "left_anti").select("node", F.col("first_id").alias("component_id"), F.col("copies").alias("reach"))
    component_id = F.coalesce("component_id", "vec_id")
    return rows.join(saved(found.unionByName(alone), "linked-vectors"), "node", "left").select(
        "vec_id",
        F.coalesce(F.col("reach") - 1, F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(True)).alias("kept"),
    )


def near_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.95 or more."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding"))
