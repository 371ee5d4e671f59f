"""The tree of shared beginnings of many conversations, built as a burst trie.

Each turn becomes a code of 16 bytes, and a conversation the string of its turns'
codes.  Equal conversations count as one from then on.  At first all strings lie
in one container.  A container that holds too many turns bursts: what its strings
share becomes the path to a head of the trie, and below the head the next turn
decides into which new container a string goes.  As the whole shared path is taken
at once, even very long common beginnings burst in one step.

Containers that are small enough are dealt to shards, where one sweep over their
sorted strings makes all their nodes.  The few nodes on the way to the heads get
their figures from the containers below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.storage import saved

# Turns that one container may hold before it bursts.
CONTAINER_TURNS = 100_000
CODE_BYTES = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODES = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string"
)
SWEPT = f"{NODES}, head binary"


def turn_code(role: Column, text: Column) -> Column:
    """Hexadecimal code of a turn: 12 bytes of its digest, then its number of words, which the tree needs."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return F.concat(F.substring(digest, 1, 24), F.lpad(F.lower(F.hex(words)), 8, "0"))


def _distinct_sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(turns, conv_id, n_convs, ends): each distinct conversation with its smallest id and the digest of all ids."""
    coded = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.struct("turn", turn_code(F.col("role"), F.col("text")).alias("code")).alias("at")
    )
    sequences = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("at"))
    ids = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
    joined = ids.join(sequences, "conv_id", "left").select(
        "conv_id", F.unhex(F.coalesce(F.array_join("at.code", ""), F.lit(""))).alias("turns")
    )

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Ids of equal conversations come in order, so none of them has to be kept.
        held, first, count, ids = None, None, 0, hashlib.sha256()
        for batch in batches:
            done = []
            for turns, same in groupby(zip(batch["turns"], batch["conv_id"].tolist()), key=lambda row: row[0]):
                some = [conv_id for _, conv_id in same]
                if turns != held:
                    if held is not None:
                        done.append((held, first, count, ids.hexdigest()))
                    held, first, count, ids = turns, some[0], 0, hashlib.sha256()
                ids.update(("," * (count > 0) + ",".join(map(str, some))).encode())
                count += len(some)
            yield pd.DataFrame(done, columns=["turns", "conv_id", "n_convs", "ends"])
        if held is not None:
            yield pd.DataFrame([(held, first, count, ids.hexdigest())], columns=["turns", "conv_id", "n_convs", "ends"])

    ordered = joined.repartition("turns").sortWithinPartitions("turns", "conv_id")
    return ordered.mapInPandas(digest, "turns binary, conv_id bigint, n_convs bigint, ends string")


def _length(turns: str) -> Column:
    return (F.length(turns) / CODE_BYTES).cast("int")


def _prefix(turns: str, depth: Column) -> Column:
    return F.substring(F.col(turns), F.lit(1), (depth * CODE_BYTES).cast("int"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two conversations have in common at their start."""
    low, high = 0, min(len(a), len(b)) // CODE_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * CODE_BYTES] == b[: middle * CODE_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


def _burst(sequences: DataFrame, container_turns: int) -> DataFrame:
    """``sequences`` with the ``container`` of each and ``head_depth``, -1 in a container that never burst."""

    def shared(first: pd.Series, last: pd.Series) -> pd.Series:
        # Between the smallest and the largest string, all share what these two share.
        return pd.Series(map(shared_turns, first, last), dtype="int32")

    waiting = sequences.withColumns({"container": F.unhex(F.lit("")), "head_depth": F.lit(-1)})
    small: list[DataFrame] = []
    while True:
        sizes = waiting.groupBy("container").agg(
            F.sum(_length("turns") + 1).alias("held"), F.min("turns").alias("first"), F.max("turns").alias("last")
        )
        large = sizes.where((F.col("held") > container_turns) & (F.col("first") != F.col("last")))
        large = saved(
            large.select("container", F.pandas_udf(shared, "int")("first", "last").alias("shared")), "large-containers"
        )
        if large.isEmpty():
            break
        marked = saved(waiting.join(large, "container", "left"), "burst-containers")
        small.append(marked.where("shared IS NULL").drop("shared"))
        waiting = marked.where("shared IS NOT NULL").select(
            # A string that ends at the head has no next turn, and so a container of its own.
            F.unhex(F.md5(_prefix("turns", F.col("shared") + 1))).alias("container"),
            *sequences.columns,
            F.col("shared").alias("head_depth"),
        )
    for part in small:
        waiting = waiting.unionByName(part)
    return waiting


def sweep(rows: Iterator[tuple], top: int) -> list[tuple]:
    """Nodes from depth ``top`` on of one container, whose rows (turns, conv_id, n_convs, ends) come sorted."""
    nodes: list[list] = []
    path: list[list] = []
    before = b""

    def close(kept: int) -> None:
        while len(path) > kept:
            node = path.pop()
            node[5] = node[5] or 1
            node[6] += (node[3] - 1) * node[8]
            if path:
                above = path[-1]
                above[0] = min(above[0], node[0])
                above[4] += 1
                for figure in (3, 5, 6):
                    above[figure] += node[figure]

    for turns, conv_id, n_convs, ends in rows:
        close(max(0, shared_turns(before, turns) + 1 - top))
        for depth in range(top + len(path), len(turns) // CODE_BYTES + 1):
            words = int.from_bytes(turns[depth * CODE_BYTES - 4 : depth * CODE_BYTES], "big") if depth else 0
            path.append([conv_id, depth, path[-1] if path else None, 0, 0, 0, 0, NO_ENDS, words])
            nodes.append(path[-1])
        last = path[-1]
        last[0], last[3], last[7] = min(last[0], conv_id), last[3] + n_convs, ends
        before = turns
    close(0)
    return [(node[0], node[1], node[2] and node[2][0], *node[3:8]) for node in nodes]


def _sweep_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All nodes of a shard's containers, one container in memory at a time.

    The top node of a container below a head has the head's path in ``head``; so has
    a conversation that ends at the head, as a row without own figures.
    """
    columns = [part.split()[0] for part in SWEPT.split(", ")]
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    done: list[tuple] = []
    for _, same in groupby(rows, key=lambda row: row[0]):
        first = next(same)
        depth, turns = first[1], first[2]
        head = turns[: depth * CODE_BYTES] if depth >= 0 else None
        if depth * CODE_BYTES == len(turns):
            done.append((first[3], depth, None, first[4], 0, 0, 0, first[5], head))
        else:
            top, *others = sweep((row[2:] for row in chain([first], same)), depth + 1)
            done.append((*top, head))
            done += [(*node, None) for node in others]
        if len(done) > 10_000:
            yield pd.DataFrame(done, columns=columns).astype({"parent_conv_id": "Int64"})
            done = []
    yield pd.DataFrame(done, columns=columns).astype({"parent_conv_id": "Int64"})


def _head_nodes(tops: DataFrame) -> DataFrame:
    """The nodes on the paths to the heads, from what lies right below each head: NODES, with ``node``, their name."""
    own = F.col("depth") > _length("head")
    heads = tops.groupBy("head").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_leaves", "saved_tokens")],
        F.count(F.when(own, 1)).alias("n_children"),
        F.max(F.when(~own, F.col("ends_sha256"))).alias("ends"),
    )
    # One row per head and node on its path.
    steps = heads.withColumn("depth", F.explode(F.sequence(F.lit(0), _length("head"))))
    at_head = F.col("depth") == _length("head")
    steps = steps.select(
        F.md5("head").alias("below"),
        "depth",
        F.md5(_prefix("head", F.col("depth"))).alias("node"),
        F.when(F.col("depth") > 0, F.md5(_prefix("head", F.col("depth") - 1))).alias("parent"),
        F.conv(F.hex(F.substring(F.col("head"), F.col("depth") * CODE_BYTES - 3, F.lit(4))), 16, 10).cast("bigint").alias("words"),
        "conv_id", "n_convs", "n_leaves", "saved_tokens",
        F.when(at_head, F.col("n_children")).otherwise(0).alias("n_children"),
        F.when(at_head, F.col("ends")).alias("ends"),
    )
    steps = saved(steps, "head-paths")
    nodes = steps.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_leaves", "saved_tokens", "n_children")],
        F.coalesce(F.max("ends"), F.lit(NO_ENDS)).alias("ends_sha256"),
        F.max("words").alias("words"),
        F.min("below").alias("counted_by"),
    )
    nodes = saved(nodes, "head-nodes")
    # Each node's own savings count once, on one of the paths through it, for all nodes above it on that path.
    savings = F.when((F.col("below") == F.col("counted_by")) & (F.col("depth") > 0), (F.col("n_convs") - 1) * F.col("words"))
    below = Window.partitionBy("below").orderBy(F.desc("depth"))
    shared = (
        steps.select("below", "node")
        .join(nodes.select("node", "depth", "n_convs", "words", "counted_by"), "node")
        .withColumn("more", F.sum(F.coalesce(savings, F.lit(0))).over(below))
        .groupBy("node")
        .agg(F.sum("more").alias("more"))
    )
    inner = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("inner"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(shared, "node").join(inner, "node", "left").join(above, "parent", "left").select(
        "conv_id",
        F.col("depth").cast("bigint").alias("depth"),
        "parent_conv_id",
        "n_convs",
        (F.col("n_children") + F.coalesce("inner", F.lit(0))).alias("n_children"),
        "n_leaves",
        (F.col("saved_tokens") + F.col("more")).alias("saved_tokens"),
        "ends_sha256",
        "node",
    )


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER_TURNS
) -> DataFrame:
    """One row per distinct beginning of the conversations: a node of their tree.

    ``turns`` has conv_id, turn (their order, NULL first), role and text; NULL roles
    and texts count as empty, and other columns are ignored.  Every row is a turn:
    rows with equal conv_id and turn follow one another in an order of their own that
    never changes.  ``conversations`` (conv_id) may name conversations without turns.
    Rows without a conv_id take no part; no conversation at all gives no node.

    A node stands for the conversations that start with its ``depth`` turns: their
    number is ``n_convs`` and their smallest id ``conv_id``, which with the depth names
    the node.  ``n_leaves`` counts the nodes without children in its subtree, and
    ``saved_tokens`` sums, over the subtree, the words of each node's last text that
    sharing it saves.  ``ends_sha256`` digests the ids, in order, of the conversations
    that end here.
    """
    sequences = _distinct_sequences(turns, turns if conversations is None else conversations)
    placed = _burst(saved(sequences, "distinct-conversations"), container_turns)
    dealt = placed.select("container", "head_depth", "turns", "conv_id", "n_convs", "ends").repartition("container")
    swept = saved(dealt.sortWithinPartitions("container", "turns").mapInPandas(_sweep_shard, SWEPT), "swept-nodes")
    columns = [part.split()[0] for part in NODES.split(", ")]
    heads = saved(_head_nodes(swept.where("head IS NOT NULL")), "heads")
    tops = swept.where((F.col("head").isNotNull()) & (F.col("depth") > _length("head"))).drop("parent_conv_id")
    parents = heads.select("node", F.col("conv_id").alias("parent_conv_id"))
    tops = tops.join(parents, F.md5("head") == F.col("node"))
    return swept.where("head IS NULL").select(columns).unionByName(tops.select(columns)).unionByName(heads.select(columns))
