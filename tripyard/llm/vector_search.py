"""Approximate nearest neighbours with an inverted multi-index.

Each half of a vector is quantised on its own, so a few centroids per half make a
fine grid of cells.  A query goes through the cells in the order of its summed
distance to both centroids, taken from a heap, until the cells hold the wanted
share of all vectors.  The vectors in those cells are then ranked by their exact
distance.

The index is fitted on a bounded sample and holds every vector.  Searching is a
join of blocks: vectors by their first centroid, in blocks of bounded size, with
the queries that visit them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CENTROIDS = 16
SAMPLE_ROWS = 20_000
# Share of all vectors whose cells a query visits; vectors without clear clusters need a large one.
VISITED_SHARE = 0.7
BLOCK_ROWS = 8192
SEED = 17

NEIGHBOURS = "query_id bigint, vec_id bigint, score double"


@dataclass
class MultiIndex:
    """Centroids of both halves and the number of vectors in every pair of cells."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of each vector's halves to their centroids."""
        cut = self.first.shape[1]
        return _squared(vectors[:, :cut], self.first), _squared(vectors[:, cut:], self.second)

    def visit(self, first: np.ndarray, second: np.ndarray, wanted: float) -> list[tuple[int, int]]:
        """Cells by summed distance until they hold ``wanted`` vectors."""
        by_first, by_second = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        heap, cells, held = [(first[by_first[0]] + second[by_second[0]], 0, 0)], [], 0
        while heap and held < wanted:
            _, i, j = heapq.heappop(heap)
            cells.append((int(by_first[i]), int(by_second[j])))
            held += self.sizes[cells[-1]]
            if j + 1 < len(second):
                heapq.heappush(heap, (first[by_first[i]] + second[by_second[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (first[by_first[i + 1]] + second[by_second[0]], i + 1, 0))
        return cells


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T


def _centroids(vectors: np.ndarray, count: int) -> np.ndarray:
    """Lloyd's k-means from distinct starting vectors."""
    distinct = np.unique(vectors, axis=0)
    centres = distinct[np.random.default_rng(SEED).permutation(len(distinct))[:count]]
    for _ in range(15):
        nearest = _squared(vectors, centres).argmin(axis=1)
        for k in np.unique(nearest):
            centres[k] = vectors[nearest == k].mean(axis=0)
    return centres


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not NULL or zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def _block_search(vectors: pd.DataFrame, queries: pd.DataFrame, neighbours: int) -> pd.DataFrame:
    """The nearest vectors of one block for each of its queries."""
    rows = []
    if len(vectors) and len(queries):
        ids, codes, data = vectors["vec_id"].to_numpy(), vectors["second"].to_numpy(), _matrix(vectors["embedding"])
        for at in range(0, len(queries), 256):
            part = queries.iloc[at : at + 256]
            near = _squared(_matrix(part["embedding"]), data)
            for distance, query, query_id, visited in zip(near, part["embedding"], part["query_id"], part["visited"]):
                asked = np.isin(codes, visited) & (ids != query_id)
                found = np.flatnonzero(asked)
                if len(found) > neighbours:
                    # All that may tie with the last one, as the fast distances are rounded.
                    last = np.partition(distance[found], neighbours - 1)[neighbours - 1]
                    found = found[distance[found] <= last + 1e-9 * (1 + abs(last))]
                exact = np.sqrt(((data[found] - np.asarray(query, dtype=np.float64)) ** 2).sum(axis=1))
                best = np.lexsort((ids[found], exact))[:neighbours]
                rows.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[found][best], "score": exact[best]}))
    return pd.concat(rows) if rows else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, neighbours: int = 10, visited_share: float = VISITED_SHARE
) -> DataFrame:
    """(query_id, rank, vec_id, score) of the nearest vectors by Euclidean distance, ties to the smaller id.

    Both inputs have vec_id and embedding.  Vectors that are NULL, zero or hold a
    NULL or non-finite component take no part, nor do those of another length than
    most of the sample.  A vector is no neighbour of a query with its own id, and
    repeated rows count once.
    """
    spark = vectors.sparkSession
    part = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    sample = part.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()["embedding"]
    if sample.empty:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    width = int(sample.str.len().mode().iloc[0])
    data, cut = _matrix(sample[sample.str.len() == width]), width // 2
    index = MultiIndex(_centroids(data[:, :cut], CENTROIDS), _centroids(data[:, cut:], CENTROIDS), np.zeros(0))
    fitted = spark.sparkContext.broadcast(index)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                first, second = fitted.value.halves(_matrix(batch["embedding"]))
                yield batch.assign(first=first.argmin(axis=1), second=second.argmin(axis=1))

    same_width = F.size("embedding") == width
    indexed = part.where(same_width).mapInPandas(
        place, "vec_id bigint, embedding array<float>, first int, second int"
    ).checkpoint()
    sizes = indexed.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")).toPandas()
    index.sizes = np.zeros((len(index.first), len(index.second)), dtype=np.int64)
    index.sizes[sizes["first"], sizes["second"]] = sizes["n"]
    asked = queries.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull() & same_width)
    asked = asked.select(F.col("vec_id").alias("query_id"), "embedding")
    # A query may itself be among the vectors it visits, and is no neighbour of its own.
    wanted = max(visited_share * index.sizes.sum(), neighbours + 1)
    blocks = -(-index.sizes.sum(axis=1) // BLOCK_ROWS)
    query_blocks = -(-max(1, asked.count()) // BLOCK_ROWS)
    ready = spark.sparkContext.broadcast(index)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for query_id, vector, query_block in zip(batch["query_id"], batch["embedding"], batch["query_block"]):
                first, second = ready.value.halves(np.asarray(vector, dtype=np.float64)[None])
                visited: dict[int, list[int]] = {}
                for i, j in ready.value.visit(first[0], second[0], wanted):
                    visited.setdefault(i, []).append(j)
                rows += [
                    (query_id, vector, i, block, query_block, js)
                    for i, js in visited.items() for block in range(int(blocks[i]))
                ]
            yield pd.DataFrame(rows, columns=["query_id", "embedding", "first", "block", "query_block", "visited"])

    query_block = F.pmod(F.xxhash64("query_id"), F.lit(int(query_blocks))).cast("int")
    routed = asked.withColumn("query_block", query_block).mapInPandas(
        route, "query_id bigint, embedding array<float>, first int, block int, query_block int, visited array<int>"
    )
    block = F.pmod(F.xxhash64("vec_id"), F.array(*[F.lit(max(1, int(b))) for b in blocks])[F.col("first")]).cast("int")
    dealt = indexed.withColumn("block", block).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    )
    keys = ["first", "block", "query_block"]
    found = dealt.groupBy(*keys).cogroup(routed.groupBy(*keys)).applyInPandas(
        lambda v, q: _block_search(v, q, neighbours), NEIGHBOURS
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.distinct()
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
