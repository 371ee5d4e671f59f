"""Near-duplicates leave the corpus; every other row stays, whatever its doc_id."""

from __future__ import annotations

import random

import numpy as np

from tripyard.llm import ngram_join


def test_rows_without_an_own_doc_id_stay(spark):
    # Made-up texts: NULL ids, one id for two texts, and one text under three ids.
    rows = [
        (None, "a mill by the slow river"), (None, "boats drift under grey bridges"), (None, None),
        (7, "children watch the rain fall"), (7, "old songs fill the market hall"),
        (9, "one text that was copied"), (8, "one text that was copied"), (None, "one text that was copied"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*rows[:5], rows[6]], key=str)


def test_matching_prefixes_keeps_every_similar_pair(spark):
    # Sets of numbers, ordered by value; every third one is a changed copy of the one before.
    rng = random.Random(5)
    sets: list[set[int]] = []
    for i in range(60):
        copy = set(sets[-1]) - {min(sets[-1])} | {rng.randrange(400)} if i % 3 == 2 else None
        sets.append(copy or set(rng.sample(range(400), rng.randint(5, 60))))
    rows = {}
    for i, members in enumerate(sets):
        overlap = -(-80 * len(members) // 100)
        matches = min(overlap, 1 + i % 4)
        prefix = sorted(members)[: len(members) - overlap + matches]
        rows[i] = (i, len(members), matches, list(range(len(prefix))), prefix)
    pairs = [(a, b, rows[a], rows[b]) for a in rows for b in rows if a < b]
    side = "struct<set_id: bigint, size: int, matches: int, place: array<int>, shingle: array<bigint>>"
    table = spark.createDataFrame(pairs, f"a_id bigint, b_id bigint, a {side}, b {side}")
    found = {(r.a, r.b) for r in ngram_join._matching(table, 80).collect()}
    similar = {(a, b) for a, b, *_ in pairs if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert len(similar) >= 10 and similar <= found
    assert len(found) < len(pairs) / 4


def test_compared_sets_take_less_room_than_their_hashes(spark):
    # Made-up texts of common words in random order.
    rng = np.random.default_rng(3)
    words = "the river ran past an old mill and over stones into wide green water meadows".split()
    docs = spark.createDataFrame([(i, " ".join(rng.choice(words, 400))) for i in range(4)], "doc_id bigint, text string")
    documents, _ = ngram_join._shingle_frequency(docs, 3)
    named = {r.doc_id: r.set_id for r in documents.collect()}
    pairs = spark.createDataFrame([(named[0], named[1]), (named[1], named[2])], "a bigint, b bigint")
    sets = ngram_join._sets(docs, documents, pairs, 3).collect()
    assert {r.set_id for r in sets} == {named[0], named[1], named[2]}
    assert all(sum(len(v) for v in r if isinstance(v, (bytes, bytearray))) < 4 * 350 for r in sets)
