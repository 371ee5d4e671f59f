"""Periodic runs against a plain search over every period, on made-up word sequences."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tripyard.llm import periodic_runs


def every_run(words: list) -> list[tuple[int, int, int]]:
    """All runs, found by trying each period at each place."""
    found = set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            stretch = words[start : start + length]
            shorter = any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if length >= max(24, 3 * period) and not shorter:
                found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("seed", range(5))
def test_runs_equal_those_of_a_plain_search(seed):
    rng, total = random.Random(seed), 0
    for _ in range(200):
        kinds, words, size = rng.choice([1, 2, 3, 5, 40]), [], rng.randint(1, 250)
        while len(words) < size:
            passage = [b"%d" % rng.randrange(kinds) for _ in range(rng.randint(1, 30))]
            words += (passage * 7)[: rng.randint(1, 6 * len(passage))]
        runs = periodic_runs.find_runs(words)
        assert runs == every_run(words)
        total += len(runs)
    assert total > 50


def test_long_periods_are_found():
    rng = np.random.default_rng(3)
    passage = [b"%d" % i for i in rng.integers(0, 400, 5000)]
    words = [b"x", b"y", *(passage * 3)[:-1], b"end"]
    assert periodic_runs.find_runs(words) == []
    words = [b"x", b"y", *(passage * 3), b"end"]
    assert periodic_runs.find_runs(words) == [(2, 15000, 5000)]


def test_transform_multiplies_polynomials():
    a, b = np.zeros((2, 1, 8), dtype=np.uint64)
    a[0, :3], b[0, :2] = [1, 2, 3], [5, 7]
    product = periodic_runs.transform(periodic_runs.transform(a) * periodic_runs.transform(b) % periodic_runs.PRIME, True)
    assert product[0, :5].tolist() == [5, 17, 29, 21, 0]


def test_report_and_collapsed_texts(spark):
    # Made-up texts: NULL, empty, one repeated sentence, a repeated row, and a non-breaking space that ends no word.
    repeated = "start " + "to be or not " * 10 + "end"
    rows = [(1, None), (2, ""), (3, repeated), (3, repeated), (4, "a b " * 30), (None, "one two")]
    docs = spark.createDataFrame([(*row, "mine") for row in rows], "doc_id bigint, text string, n_runs string")
    report = sorted(map(tuple, periodic_runs.run_report(docs).collect()), key=str)
    nothing = hashlib.sha256(b"").hexdigest()
    assert [row[0] for row in report] == [1, 2, 3, 3, 4, None]
    assert report[0][1:] == report[1][1:] == (0, None, None, None, None, nothing, nothing)
    kept = hashlib.sha256(b"start to be or not end").hexdigest()
    assert report[2] == report[3] == (3, 1, 1, 40, 4, 10000, hashlib.sha256(b"1,40,4\n").hexdigest(), kept)
    assert report[4][2:6] == (0, 30, 1, 30000)
    texts = {(r.doc_id, r.text) for r in periodic_runs.collapse_runs(docs).collect()}
    assert texts == {(1, None), (2, ""), (3, "start to be or not end"), (4, "a b"), (None, "one two")}
    assert periodic_runs.run_report(docs.limit(0)).collect() == []
