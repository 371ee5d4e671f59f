"""Mix sources to target weights by fitting whole documents to a word budget.

Each source gets a share of the budget by its weight, up to a number of repeats
of its own size; what a small source cannot take goes to the others by weight.
A source's share is filled with full passes over its documents plus a partial
pass.  For the partial pass the documents are only counted by exact length: every
length gives its proportional part, and a bounded knapsack fits the words that
remain.  Which documents of a length are taken follows from a seeded hash, so
reruns agree and no sort of a whole source is needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 17
# Documents of one source and length are spread over 2 ** SLICE_BITS hash slices.
SLICE_BITS = 8
# Remainder, in words, that short documents fit exactly.
NARROW_ROOM = 1 << 15
# Cells of the knapsack table; a wider remainder gets several words per cell.
TABLE_CELLS = 1 << 21


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def source_key(source: Column) -> Column:
    """A join key that keeps NULL apart from every name."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to rows of (source, source_size): their whole size, shared out by weight.

    Sources take the weights in turn, by code point with NULL last.  Filling up to
    the caps is one level for all: a source gets level x weight or its cap, and the
    caps are reached in the order of cap / weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1
    )
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.lit(float(max_repeats)) * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) - F.col("cap_before")) / F.col("weight_left")
    filled = (
        capped.withColumn("cap_before", F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)))
        .fillna(0.0, ["cap_before"])
        .withColumn("weight_left", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.when(level * F.col("weight") <= F.col("cap"), level))
        .withColumn("level", F.max_by("level", F.when(F.col("level").isNotNull(), -F.col("cap_before"))).over(whole))
    )
    target = F.least("cap", F.col("level") * F.col("weight"))
    return filled.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def fit_remainder(lengths: list[int], spare: list[int], remainder: int) -> list[int]:
    """Bounded knapsack: how many spare documents of each length sum nearest to ``remainder``.

    The table spans the whole remainder.  Where one cell per word is too much, a cell
    stands for several, and what the longer documents leave is fitted once more.
    """
    taken = [0] * len(lengths)
    # Sums from twice the remainder on are no nearer than nothing at all.
    usable = [i for i in range(len(lengths)) if 0 < lengths[i] < 2 * remainder and spare[i] > 0]
    if not usable:
        return taken
    widest = min(2 * remainder, remainder + max(lengths[i] for i in usable))
    step = -(-widest // TABLE_CELLS)
    usable = [i for i in usable if step == 1 or lengths[i] >= 16 * step] or usable
    width, goal = widest // step, remainder // step
    # Powers of two cover every count up to the bound with few items.
    items = []
    for i in usable:
        cells = -(-lengths[i] // step)
        left, count = min(spare[i], width // cells), 1
        while left > 0:
            items.append((i, min(count, left), cells * min(count, left)))
            left, count = left - min(count, left), 2 * count
    reached_by = np.full(width + 1, -1, dtype=np.int32)
    reached = np.zeros(width + 1, dtype=bool)
    reached[0] = True
    for n, (_, _, cells) in enumerate(items):
        new = reached[:-cells] & ~reached[cells:]
        reached_by[cells:][new] = n
        reached[cells:] |= new
        if reached[goal]:
            break
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - goal))])
    while at:
        i, count, cells = items[reached_by[at]]
        taken[i] += count
        at -= cells
    left = remainder - sum(n * t for n, t in zip(lengths, taken))
    if step > 1 and 0 < left < remainder:
        more = fit_remainder(lengths, [s - t for s, t in zip(spare, taken)], left)
        taken = [t + m for t, m in zip(taken, more)]
    return taken


def fit_budget(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each length to take so that their words come nearest to ``budget``.

    Every length gives its proportional part.  Where the documents left over cannot
    make up the rest exactly, as with a few long ones, the knapsack gets a wider
    remainder and in the end all documents.
    """
    total = sum(n * c for n, c in zip(lengths, counts))
    if budget <= 0 or not total:
        return [0] * len(lengths)
    if budget >= total:
        return list(counts)
    share = [c * budget // total for c in counts]
    longest_first = sorted(range(len(lengths)), key=lambda i: -lengths[i])

    def miss(taken: list[int]) -> int:
        return abs(budget - sum(n * t for n, t in zip(lengths, taken)))

    def fit(given_back: int, room: int) -> list[int]:
        taken = [max(0, s - given_back) for s in share]
        remainder = budget - sum(n * t for n, t in zip(lengths, taken))
        # One more document of the longest lengths, while a remainder wide enough to fit exactly stays.
        for i in longest_first:
            if lengths[i] and taken[i] < counts[i] and remainder - lengths[i] >= room:
                taken[i] += 1
                remainder -= lengths[i]
        fitted = fit_remainder(lengths, [c - t for c, t in zip(counts, taken)], remainder)
        return [t + f for t, f in zip(taken, fitted)]

    longest, divisor = max(lengths), math.gcd(*lengths)
    least_miss = min(budget % divisor, -budget % divisor)
    back = [0, *((1 << k) - 1 for k in range(1, max(share).bit_length() + 1))]
    best = None
    for given_back, room in [(0, min(NARROW_ROOM, longest)), (0, 4 * longest), (0, 16 * longest), *((b, budget) for b in back)]:
        found = fit(given_back, room)
        best = found if best is None else min(best, found, key=miss)
        if miss(best) <= least_miss:
            break
    return best


def _passes(rows: pd.DataFrame) -> pd.DataFrame:
    """Full passes and the partial pass of one source, from its counts by length."""
    rows = rows.sort_values("size")
    size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    full = int(target // size) if size else 0
    lengths, counts = rows["size"].astype(int).tolist(), rows["n"].astype(int).tolist()
    extra = fit_budget(lengths, counts, round(target - full * size))
    return rows[["source_key", "size", "source_size", "target"]].assign(full=full, extra=extra)


def mixing_plan(sized: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """For each source and length: full passes, and the highest hash that the partial pass takes."""
    counts = sized.groupBy("source", "source_key", "size", "slice").agg(F.count(F.lit(1)).alias("n"))
    targets = source_targets(
        counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, max_repeats
    ).select(source_key(F.col("source")).alias("source_key"), "source_size", "target")
    by_length = counts.groupBy("source_key", "size").agg(F.sum("n").alias("n")).join(targets, "source_key")
    passes = by_length.groupBy("source_key").applyInPandas(
        _passes, "source_key string, size bigint, source_size bigint, target double, full bigint, extra bigint"
    ).checkpoint()
    # The slice in which the partial pass ends, then the last document it takes there.
    before = Window.partitionBy("source_key", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .join(passes.where("extra > 0").select("source_key", "size", "extra"), ["source_key", "size"])
        .where("before < extra AND extra <= before + n")
        .select("source_key", "size", "slice", (F.col("extra") - F.col("before")).alias("place"))
    )
    in_slice = Window.partitionBy("source_key", "size", "slice").orderBy("hash")
    cuts = (
        sized.join(ends, ["source_key", "size", "slice"])
        .withColumn("row", F.row_number().over(in_slice))
        .where("row = place")
        .select("source_key", "size", F.col("hash").alias("last_hash"))
    )
    return passes.join(cuts, ["source_key", "size"], "left").drop("extra")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED
) -> DataFrame:
    """Add ``mix`` to every document: (size, source_size, target, copies).

    ``docs`` needs doc_id, source and text.  A NULL text has no words and a NULL
    source is a source of its own.  Documents without words are copied as often as
    the full passes of their source.  Rows that repeat a doc_id are taken together,
    and so are equal texts without one.
    An existing column ``mix`` is replaced.
    """
    names = [c for c in docs.columns if c != "mix"]
    hashed = F.xxhash64(F.lit(seed), F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text")))
    keys = F.struct(
        source_key(F.col("source")).alias("source_key"),
        word_count(F.col("text")).alias("size"),
        hashed.alias("hash"),
        F.shiftrightunsigned(hashed.bitwiseXOR(F.lit(-(1 << 63))), 64 - SLICE_BITS).alias("slice"),
    )
    sized = docs.select("source", keys.alias("k")).select("source", "k.*").checkpoint()
    plan = mixing_plan(sized, weights, max_repeats)
    rows = docs.select(F.struct(*names).alias("doc"), keys.alias("k")).select("doc", "k.source_key", "k.size", "k.hash")
    copies = F.col("full") + F.coalesce((F.col("hash") <= F.col("last_hash")).cast("bigint"), F.lit(0))
    mix = F.struct("size", "source_size", "target", copies.alias("copies"))
    return rows.join(plan, ["source_key", "size"]).select("doc.*", mix.alias("mix"))


def take_copies(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it."""
    mixed = mix_sources(docs).where("mix.copies > 0")
    return mixed.withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).drop("mix")


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    )
