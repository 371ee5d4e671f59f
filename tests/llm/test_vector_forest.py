"""Near-duplicate vectors against a comparison of all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tripyard.llm import vector_forest

VECTORS = "vec_id bigint, embedding array<float>, node string"


def plain_links(vectors: dict[int, list[float]], cosine: float) -> dict[int, tuple[int, int]]:
    """(number of links, smallest id reachable) of each vector."""
    ids = sorted(vectors)
    data = np.array([vectors[i] for i in ids], dtype=np.float32).astype(np.float64)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    near = data @ data.T >= cosine
    reached = np.array(ids)
    while True:
        best = np.where(near, reached, max(ids) + 1).min(axis=1)
        if (best == reached).all():
            return {i: (int(n) - 1, int(r)) for i, n, r in zip(ids, near.sum(axis=1), reached)}
        reached = best


@pytest.fixture
def clustered() -> dict[int, list[float]]:
    """600 vectors: one tight group, chains of loosely linked vectors, copies, scaled copies and loners."""
    rng = np.random.default_rng(5)
    centre = rng.normal(size=24)
    data = [centre + 0.08 * rng.normal(size=24) for _ in range(200)]
    for _ in range(20):
        step = rng.normal(size=24)
        for _ in range(10):
            data.append(step)
            step = step + 0.22 * rng.normal(size=24)
    data += [data[3]] * 20 + [data[210]] * 5 + [3 * data[220]] * 5
    data += list(rng.normal(size=(600 - len(data), 24)))
    order = rng.permutation(len(data))
    return {7 * int(i): data[i].tolist() for i in order}


def test_components_and_counts_equal_those_of_all_pairs(spark, clustered, monkeypatch):
    # Small cells, leaves and blocks, so that every part of the forest takes part.
    for name, rows in {"CELL_ROWS": 100, "LEAF_ROWS": 40, "BLOCK_ROWS": 16}.items():
        monkeypatch.setattr(vector_forest, name, rows)
    vectors = spark.createDataFrame([(i, v, "mine") for i, v in clustered.items()], VECTORS).repartition(5)
    expected = plain_links(clustered, 0.95)
    found = {r.vec_id: r for r in vector_forest.near_vectors(vectors, trees=30).collect()}
    assert found.keys() == expected.keys()
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == expected
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_vectors_that_take_no_part(spark):
    nan = float("nan")
    rows = [
        (1, None), (2, []), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [None, 1.0]), (6, [float("inf"), 1.0]), (7, [1.0, 1.0, 1.0]),
        (None, [1.0, 2.0]), (8, [1.0, 2.0]), (9, [2.0, 4.0]), (9, [2.0, 4.0]), (10, [-1.0, -2.0]), (11, [5.0, -1.0]),
    ]
    vectors = spark.createDataFrame([(*row, None) for row in rows], VECTORS)
    found = {r.vec_id: tuple(r)[1:] for r in vector_forest.near_vectors(vectors).collect()}
    assert len(found) == 12
    assert found.pop(8) == (1, 8, True) and found.pop(9) == (1, 8, False) and found.pop(None) == (0, None, True)
    assert found == {i: (0, i, True) for i in (1, 2, 3, 4, 5, 6, 7, 10, 11)}
    assert vector_forest.near_vectors(vectors.limit(0)).collect() == []
