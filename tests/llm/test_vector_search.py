"""Small tables still give as many neighbours as are asked for."""

from __future__ import annotations

import numpy as np

from tripyard.llm import vector_search


def test_few_vectors_give_all_neighbours_in_any_number_of_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 3)
    data = np.random.default_rng(4).normal(size=(11, 8)).astype(np.float32)
    rows = [(100 * i, v.tolist()) for i, v in enumerate(data)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = vector_search.nearest_neighbours(vectors, vectors, 10).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == {100 * i: 10 for i in range(11)}
