"""Near-duplicate texts: an exact Jaccard join of word shingles with adaptive prefixes.

All shingles are ordered by how often they occur, rarest first.  If two sets are
similar enough, the first ``size - least overlap + k`` shingles of each share at
least ``k``.  Every document chooses its own ``k``: where its rarest shingles are
still common, a longer prefix and more required matches cost less than comparing
with all who share one of them.  A pair is a candidate when it shares as many
prefix shingles as the smaller ``k`` of the two asks for.

Texts with equal sets are one node throughout.  What is asked for is which
documents hang together, so pairs already known to do so are never compared:
first each node meets two others of each shingle it shares, and only nodes that
still lie in different components are then paired and compared.

Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.components import connected_components
from tripyard.llm.labelled import keep_possible
from tripyard.llm.storage import saved

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
FREQUENCY_BITS = 18
MOST_MATCHES = 8
# Cost of one more prefix shingle, in candidates to compare.
SHINGLE_COST = 4.0
CACHED_WORDS = 400_000

MEMBER = ("set_id", "size", "matches", "place")


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word) - (1 << 63)
        return value


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, width: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run, an empty one has none.

    Bytes split at exactly the six ASCII white-space characters.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    if len(known) > CACHED_WORDS:
        known.clear()
    hashes = np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words)).view(np.uint64)
    run = min(width, len(words))
    mixed = np.full(len(words) - run + 1, run, dtype=np.uint64)
    for k in range(run):
        mixed = _mix(mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : len(words) - run + 1 + k])
    return np.unique(mixed)


def set_id(shingles: np.ndarray) -> int:
    return int(_mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64).view(np.int64))


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def choose_prefix(shingles: np.ndarray, frequency: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The prefix of a set, and how many of its shingles a candidate must share."""
    at = _slots(shingles)
    order = np.lexsort((shingles, frequency[at]))
    overlap = -(-percent * len(shingles) // 100)
    matches = np.arange(1, min(overlap, MOST_MATCHES) + 1)
    lengths = len(shingles) - overlap + matches
    # Those who share k shingles of a prefix are at most the k-th part of all who share one.
    sharing = np.cumsum(frequency[at[order[: lengths[-1]]]])[lengths - 1] / matches
    best = int(np.argmin(sharing + SHINGLE_COST * lengths))
    return shingles[order[: lengths[best]]], int(matches[best])


def _shingle_frequency(docs: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """Each document's set (doc_id, set_id, n_shingles), and how often shingles of each hash range occur."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = WordHashes(), np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)

        def rows(doc_id, own, size, slot, n) -> pa.RecordBatch:
            columns = {"doc_id": doc_id, "set_id": own, "n_shingles": size, "slot": slot, "n": n}
            length = max(len(c) for c in columns.values() if c is not None)
            return pa.RecordBatch.from_pydict(
                {k: pa.nulls(length, pa.int64()) if c is None else pa.array(c, pa.int64()) for k, c in columns.items()}
            )

        for batch in batches:
            own, sizes = [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text, width, known)
                own.append(set_id(shingles) if len(shingles) else None)
                sizes.append(len(shingles))
                np.add.at(counts, _slots(shingles), 1)
            yield rows(batch.column(0), own, sizes, None, None)
        used = np.flatnonzero(counts)
        if len(used):
            yield rows(None, None, None, used, counts[used])

    schema = "doc_id bigint, set_id bigint, n_shingles bigint, slot bigint, n bigint"
    found = saved(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(summarise, schema), "shingle-sets")
    counted = found.where("slot IS NOT NULL").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(1 << FREQUENCY_BITS)
    frequency[counted["slot"].to_numpy(dtype=np.int64)] = counted["n"].to_numpy()
    # Rare shingles fill all slots evenly; what stands out above that belongs to common ones.
    frequency = np.maximum(frequency - np.median(frequency), 0) + 1
    return found.where("slot IS NULL").select("doc_id", "set_id", "n_shingles"), frequency


def _shared_prefixes(docs: DataFrame, frequency: np.ndarray, width: int, percent: int) -> DataFrame:
    """Prefix shingles that several texts have: (shingle, common, member), once per set.

    A member is a set with its size, the matches it asks for and the shingle's place
    in its order; ``common`` tells how common its shingles are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequency)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            parts, own, sizes, needed, common, seen = [], [], [], [], [], set()
            for text in batch.column(0).to_pylist():
                shingles = shingle_set(text, width, known)
                if not len(shingles) or (name := set_id(shingles)) in seen:
                    continue
                seen.add(name)
                prefix, matches = choose_prefix(shingles, shared.value, percent)
                parts.append(prefix.view(np.int64))
                own.append(name)
                sizes.append(len(shingles))
                needed.append(matches)
                common.append(np.log(shared.value[_slots(shingles)]).mean())
            if parts:
                times = [len(p) for p in parts]
                columns = {
                    "shingle": np.concatenate(parts),
                    "place": np.concatenate([np.arange(n, dtype=np.int32) for n in times]),
                    "set_id": np.repeat(np.array(own, dtype=np.int64), times),
                    "size": np.repeat(np.array(sizes, dtype=np.int32), times),
                    "matches": np.repeat(np.array(needed, dtype=np.int32), times),
                    "common": np.repeat(np.array(common, dtype=np.float32), times),
                }
                yield pa.RecordBatch.from_pydict(columns)

    schema = "shingle bigint, place int, set_id bigint, size int, matches int, common float"
    rows = saved(docs.select("text").mapInArrow(prefixes, schema), "prefixes")
    repeated = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("shingle")
    repeated = saved(repeated, "repeated-shingles")
    # Most shingles occur once; their rows need not be shuffled to find that out.
    possible = keep_possible(rows, repeated, "shingle")
    shared_rows = possible.join(repeated, "shingle", "left_semi").dropDuplicates(["shingle", "set_id"])
    return saved(shared_rows.select("shingle", "common", F.struct(*MEMBER).alias("member")), "shared-prefixes")


NEEDED = "least(a.matches, b.matches)"


def _least(percent: int) -> str:
    return f"(({percent} * (a.size + b.size) + {99 + percent}) div {100 + percent})"


def _plausible(met: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of set ids that may be similar enough, from members ``a`` and ``b`` met at shingles they share.

    ``least`` is the overlap that two sets of these sizes need.  The shared shingles
    must come early enough in both to leave room for it, there must be as many as the
    pair asks for, and what follows the last of them must be long enough to make it up.
    """
    least = _least(percent)
    return (
        met.where(f"a.place < a.size - {least} + {NEEDED} AND b.place < b.size - {least} + {NEEDED}")
        .groupBy(F.least("a.set_id", "b.set_id").alias("a_id"), F.greatest("a.set_id", "b.set_id").alias("b_id"))
        .agg(
            F.count(F.lit(1)).alias("shared"),
            F.first(F.expr(NEEDED)).alias("needed"),
            F.first(F.expr(least)).alias("least"),
            F.min(F.expr("if(a.set_id < b.set_id, a.size - a.place, b.size - b.place) - 1")).alias("after_a"),
            F.min(F.expr("if(a.set_id < b.set_id, b.size - b.place, a.size - a.place) - 1")).alias("after_b"),
        )
        .where("shared >= needed AND shared + least(after_a, after_b) >= least")
        .select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    )


def _star_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Each set with two others of every shingle it shares.

    One is the set made most of common shingles, as a text is that others were copied
    from.  Some plausible pairs are missed here; they come up among the open ones.
    """
    centres = prefixes.groupBy("shingle").agg(
        F.max(F.struct("common", "member"))["member"].alias("hub"), F.min("member").alias("low")
    )
    met = prefixes.join(centres, "shingle").select(F.col("member").alias("a"), F.explode(F.array("hub", "low")).alias("b"))
    return _plausible(met.where("a.set_id <> b.set_id"), percent)


def _sets(docs: DataFrame, documents: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """(set_id, size, text) of the sets in ``pairs``, each once; only documents that have them are read.

    The text is compressed: it takes far less room than the hashes of its shingles, which do not compress.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, compressor = WordHashes(), zstandard.ZstdCompressor(level=3)
        for batch in batches:
            own, sizes, packed = [], [], []
            for text in batch.column(0).to_pylist():
                if len(shingles := shingle_set(text, width, known)):
                    own.append(set_id(shingles))
                    sizes.append(len(shingles))
                    packed.append(compressor.compress(text.encode("utf-8", "replace")))
            columns = [pa.array(own, pa.int64()), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["set_id", "size", "text"])

    ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    owners = documents.join(ids, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    owners = owners.select(F.col("doc_id").alias("owner")).distinct()
    texts = keep_possible(docs.select("doc_id", "text"), owners.select(F.col("owner").alias("doc_id")), "doc_id")
    texts = texts.join(owners, F.col("doc_id").eqNullSafe(F.col("owner")), "left_semi")
    built = texts.select("text").mapInArrow(build, "set_id bigint, size bigint, text binary")
    return saved(built.join(ids, "set_id", "left_semi").dropDuplicates(["set_id"]), "compared-sets")


def _links(pairs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, decompressor = WordHashes(), zstandard.ZstdDecompressor()

        # Pairs arrive in the order of one side, so its sets repeat.
        @lru_cache(maxsize=64)
        def unpack(packed: bytes) -> np.ndarray:
            return shingle_set(decompressor.decompress(packed).decode(), width, known)

        for batch in batches:
            left, right = (batch.column(i).to_pylist() for i in (2, 3))
            linked = []
            for x, y in zip(left, right):
                both = np.concatenate([unpack(x), unpack(y)])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    linked = (
        pairs.join(sets.select(F.col("set_id").alias("a"), F.struct("size", "text").alias("left")), "a")
        .join(sets.select(F.col("set_id").alias("b"), F.struct("size", "text").alias("right")), "b")
        .where(f"100 * left.size >= {percent} * right.size AND 100 * right.size >= {percent} * left.size")
        .select("a", "b", F.col("left.text").alias("left"), F.col("right.text").alias("right"))
        .mapInArrow(compare, "a bigint, b bigint")
    )
    return saved(linked, "links")


def _open_pairs(prefixes: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Plausible pairs that lie in different components.

    For each shingle, only sets outside its largest component look for partners.
    """
    placed = (
        prefixes.withColumn("node", F.col("member.set_id"))
        .join(components, "node", "left")
        .select("shingle", "member", F.coalesce("component", "node").alias("component"))
    )
    largest = (
        placed.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("shingle")
        .agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("kinds"))
        .where("kinds > 1")
        .drop("kinds")
    )
    mixed = saved(placed.join(largest, "shingle").withColumn("minor", F.expr("component <> largest")), "open-shingles")
    a, b = (mixed.withColumnRenamed("member", name).alias(f"of_{name}") for name in ("a", "b"))
    near = a.where("minor").join(
        b,
        F.expr(
            "of_a.shingle = of_b.shingle AND of_a.component <> of_b.component AND (NOT of_b.minor OR a.set_id < b.set_id)"
            f" AND 100 * a.size >= {percent} * b.size AND 100 * b.size >= {percent} * a.size"
            f" AND a.place <= a.size - {_least(percent)} AND b.place <= b.size - {_least(percent)}"
        ),
    )
    # The first shingle that a similar pair shares lies this early; only pairs that have one are matched in full.
    pairs = saved(near.select(F.col("a.set_id").alias("a_id"), F.col("b.set_id").alias("b_id")).distinct(), "near-pairs")
    wanted = pairs.select(F.explode(F.array("a_id", "b_id")).alias("set_id")).distinct()
    whole = (
        mixed.select("member.*", "shingle").join(wanted, "set_id", "left_semi")
        .groupBy("set_id", "size", "matches")
        .agg(F.sort_array(F.collect_list(F.struct("place", "shingle"))).alias("prefix"))
        .select("set_id", "size", "matches", "prefix.place", "prefix.shingle")
    )
    whole = saved(whole, "open-prefixes")
    a, b = (whole.select(F.col("set_id").alias(f"{name}_id"), F.struct("*").alias(name)) for name in ("a", "b"))
    return _matching(pairs.join(a, "a_id").join(b, "b_id"), percent)


def _matching(pairs: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` of whole prefixes (a, b) that may be similar enough, as `_plausible` tells from single shingles."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least, needed = (batch.column(i).to_numpy() for i in (2, 3))
            sides = [[batch.column(i).to_numpy(zero_copy_only=False) for i in at] for at in ((4, 5, 6), (7, 8, 9))]
            plausible = np.zeros(len(batch), dtype=bool)
            for row, (overlap, matches) in enumerate(zip(least, needed)):
                early, places, sizes = [], [], []
                for size, place, shingle in sides:
                    # Places ascend, so the early ones come first.
                    end = np.searchsorted(place[row], size[row] - overlap + matches)
                    early.append(shingle[row][:end])
                    places.append(place[row])
                    sizes.append(size[row])
                shared, *found = np.intersect1d(*early, assume_unique=True, return_indices=True)
                if len(shared) >= matches:
                    after = min(size - 1 - place[at.max()] for size, place, at in zip(sizes, places, found))
                    plausible[row] = len(shared) + after >= overlap
            yield batch.select([0, 1]).filter(pa.array(plausible))

    sides = [F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in ("a", "b") for name in ("size", "place", "shingle")]
    needed = [F.expr(_least(percent)).cast("int").alias("least"), F.expr(NEEDED).alias("needed")]
    return pairs.select(F.col("a_id").alias("a"), F.col("b_id").alias("b"), *needed, *sides).mapInArrow(match, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents are linked when their sets of ``width``-word shingles have at
    least ``percent`` hundredths of their union in common; the component is the
    smallest doc_id reachable by links.  Letters A to Z count as lower case.  A NULL
    text or one without words has an empty set and no links.  Rows without a doc_id
    link others, and have no component id of their own when alone.
    """
    documents, frequency = _shingle_frequency(docs, width)
    prefixes = _shared_prefixes(docs, frequency, width, percent)

    def links(pairs: DataFrame) -> DataFrame:
        pairs = saved(pairs, "pairs")
        return _links(pairs, _sets(docs, documents, pairs, width), width, percent)

    first = connected_components(links(_star_pairs(prefixes, percent)))
    rest = links(_open_pairs(prefixes, first, percent))
    components = connected_components(rest, first).withColumnRenamed("node", "set_id")
    placed = documents.join(components, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = placed.where("set_id IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every group of near-duplicates, the one with the smallest doc_id; texts without words stay.

    Every row is a document of its own, also where doc_id is NULL or repeated.
    """
    # Keys depend on how the rows are read, so they are written down with them.
    keyed = saved(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("doc")), "keyed-documents")
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "doc.text"))
    ids = keyed.select("key", F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id")
    firsts = (
        groups.select(F.col("doc_id").alias("key"), "component_id")
        .join(ids, "key")
        .groupBy("component_id")
        .agg(F.min(F.struct("unnamed", "doc_id", "key"))["key"].alias("key"))
    )
    return keyed.join(firsts, "key", "left_semi").select("doc.*")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, by component."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, width=3, percent=90)
