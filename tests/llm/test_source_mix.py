"""Budgets that whole documents can meet are met, however long the documents are."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from tripyard.llm import source_mix


def _nearest(lengths, counts, budget):
    takes = itertools.product(*(range(c + 1) for c in counts))
    return min(abs(sum(n * k for n, k in zip(lengths, take)) - budget) for take in takes)


def test_few_long_documents_meet_the_budget():
    cases = [
        ([98_000, 99_500, 100_000, 100_500, 102_000], [1] * 5, 300_000),
        ([90_000, 100_000], [2, 2], 200_000),
        ([70_001, 90_000, 3_000_000], [3, 2, 1], 3_140_002),
        ([3, 5, 11], [4, 2, 3], 37),
    ]
    for lengths, counts, budget in cases:
        taken = source_mix.fit_budget(lengths, counts, budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        assert abs(sum(n * t for n, t in zip(lengths, taken)) - budget) == _nearest(lengths, counts, budget)


def test_a_remainder_wider_than_the_table_is_fitted_in_steps():
    lengths, counts = [*range(1, 50), 30_000_000, 41_000_000], [*[9] * 49, 2, 1]
    taken = source_mix.fit_budget(lengths, counts, 71_004_321)
    assert sum(n * t for n, t in zip(lengths, taken)) == 71_004_321


def test_documents_without_ids_are_chosen_one_by_one(spark):
    # Made-up texts of ten words each, none with an id.
    rows = [(None, source, f"{source}{i} " + "word " * 9) for source, n in (("a", 60), ("b", 200)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    mixed = source_mix.mix_sources(docs).groupBy("source").agg(
        F.sum(F.col("mix.size") * F.col("mix.copies")).alias("taken"), F.first("mix.target").alias("target")
    )
    for row in mixed.collect():
        assert abs(row["taken"] - row["target"]) <= 10
