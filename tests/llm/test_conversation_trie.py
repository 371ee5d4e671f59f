"""The tree of conversation starts against one built turn by turn, with containers of any size."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tripyard.llm.conversation_trie import prefix_tree

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        rows.append((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize("container_turns", [1, 12, 100_000])
def test_tree_equals_a_plain_one(spark, container_turns):
    # Made-up chats: many shared starts, equal chats, chats without turns, NULL roles and texts.
    rng = random.Random(7)
    texts = ["hello there", "", "what now", None]
    conversations = {c: [(rng.choice(["user", None]), rng.choice(texts)) for _ in range(rng.randint(0, 5))] for c in range(60)}
    opening = [("user", f"line {i} of a long opening") for i in range(12)]
    for c in range(60, 90):
        conversations[c] = opening[: rng.choice([9, 12])] + [("user", str(rng.randrange(3)))] * rng.randint(0, 2)
    rows = [(c, None if i == 0 else i, role, text, "mine") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", None)], TURNS)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    tree = prefix_tree(turns, ids, container_turns)
    expected = plain_tree({c: [(r or "", t or "") for r, t in turns] for c, turns in conversations.items()})
    assert sorted(map(tuple, tree.collect()), key=str) == expected


def test_no_conversation_gives_no_node(spark):
    turns = spark.createDataFrame([], TURNS)
    assert prefix_tree(turns).collect() == []
    assert prefix_tree(turns, spark.createDataFrame([(5,)], "conv_id bigint")).collect() == [
        (5, 0, None, 1, 0, 1, 0, hashlib.sha256(b"5").hexdigest())
    ]
