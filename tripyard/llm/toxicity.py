"""Toxicity from class-conditional Kneser-Ney models of letters within words.

One model learns how toxic documents spell their words, the other how ordinary
ones do.  Both discount what they have seen and back off to the same shorter
contexts, whose counts (in how many longer contexts a sequence occurs) come from
both classes together.  A rare word is therefore about as likely under either
model, and only spellings that one class clearly prefers tell them apart, new
endings of a known stem included.

The log-likelihoods are compared per word, so that length does not matter: by the
most telling word and by the mean over the document.  A logistic curve, fitted on
documents that the counts leave out, turns both into a probability.

Sequences are counted over all labelled documents, each under a key that spells it
out, in tables that grow with the corpus.  Tasks score words where they read them, by
the most common sequences; only words that have others are looked up by a join.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.labelled import keep_possible, one_label, sample_of
from tripyard.llm.storage import saved

ORDERS = 5
DISCOUNT = 0.75
# Weight, in observations, of the shared counts in each class's model.
SHARED_WEIGHT = 2.0
# Every fourth labelled document, but no more than this many, is left to fit the curve.
CALIBRATION_ROWS = 4000
# What tasks hold in memory; the rest is joined.
COMMON_GRAMS = 2_000_000
WORDS_AT_ONCE = 50_000
TEXTS_AT_ONCE = 1_000

WORD = re.compile(r"[^\W\d_]+")
START, END = b" ", b"\n"
CLASSES = {"toxic": SHARED_WEIGHT, "ordinary": SHARED_WEIGHT, "types": 0.0}


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def letter_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter sequences of the words: for each byte and order its key, its depth and its word.

    Row k of the keys has the byte with the k bytes before it, as a number that starts
    with a 1; the depth is how many bytes precede it in its word.  Without the last
    byte a key is that of its context.
    """
    coded = [START + w.encode("utf-8", "replace") + END for w in words]
    letters = np.frombuffer(b"".join(coded), dtype=np.uint8).astype(np.int64)
    lengths = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded))
    word = np.repeat(np.arange(len(coded)), lengths)
    depth = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keys = np.empty((ORDERS, len(letters)), dtype=np.int64)
    run = np.zeros(len(letters), dtype=np.int64)
    for k in range(ORDERS):
        run[k:] |= letters[: len(letters) - k] << 8 * k
        keys[k] = run | 1 << 8 * (k + 1)
    return keys, depth, word


def count_grams(counts: dict[str, list[int]]) -> pd.DataFrame:
    """How often each class writes each letter sequence, from {word: [ordinary, toxic]}."""
    weights = np.array(list(counts.values()), dtype=np.float64)
    keys, depth, word = letter_grams(list(counts))
    parts = []
    for k in range(ORDERS):
        here = np.flatnonzero((depth >= k) & (depth > 0))
        grams, at = np.unique(keys[k, here], return_inverse=True)
        ordinary, toxic = (np.bincount(at, weights=weights[word[here], label], minlength=len(grams)) for label in (0, 1))
        parts.append(pd.DataFrame({"gram": grams, "letters": k + 1, "toxic": toxic, "ordinary": ordinary}))
    return pd.concat(parts)


def kneser_ney(grams: DataFrame) -> DataFrame:
    """(key, n, ratio): log-likelihood ratio of every sequence, and under its negative key that of an unseen one after a context.

    Only what words are looked up by is returned: sequences of full length and those
    that start a word.
    """
    shorter = F.expr("(gram & (shiftleft(1L, 8 * (letters - 1)) - 1)) | shiftleft(1L, 8 * (letters - 1))")
    grams = saved(grams.withColumn("context", F.shiftright("gram", 8)).withColumn("suffix", shorter), "letter-grams")
    # In how many longer sequences each one occurs; those that start a word count as often as they occur.
    longer = grams.where("letters > 1").groupBy(F.col("suffix").alias("gram")).agg(F.count(F.lit(1)).alias("longer"))
    typed = grams.join(longer, "gram", "left").withColumn("types", F.coalesce("longer", F.col("toxic") + F.col("ordinary")))
    totals = [F.sum(c).alias(f"{c}_total") for c in CLASSES]
    kinds = [F.sum((F.col(c) > 0).cast("int")).alias(f"{c}_kinds") for c in CLASSES]
    contexts = typed.groupBy("context").agg(*totals, *kinds).select(
        "context",
        (F.col("toxic_total") + F.col("ordinary_total")).alias("context_n"),
        *[(F.col(f"{c}_total") + w).alias(f"{c}_all") for c, w in CLASSES.items()],
        *[((w + DISCOUNT * F.col(f"{c}_kinds")) / (F.col(f"{c}_total") + w)).alias(f"{c}_left") for c, w in CLASSES.items()],
    )
    contexts = saved(contexts, "letter-contexts")
    rows = saved(typed.join(contexts, "context"), "letter-counts")

    def smoothed(name: str) -> Column:
        return F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) / F.col(f"{name}_all") + F.col(f"{name}_left") * F.col("backoff")

    level = rows.where("letters = 1").withColumn("backoff", F.lit(1 / 256))
    found = []
    for letters in range(1, ORDERS + 1):
        ratio = F.log(smoothed("toxic")) - F.log(smoothed("ordinary"))
        n = F.col("toxic") + F.col("ordinary")
        done = saved(level.select("gram", n.alias("n"), ratio.alias("ratio"), smoothed("types").alias("shared")), "letter-level")
        found.append(done.select(F.col("gram").alias("key"), "n", "ratio"))
        level = rows.where(F.col("letters") == letters + 1).join(
            done.select(F.col("gram").alias("suffix"), F.col("shared").alias("backoff")), "suffix"
        )

    def starts_word(key: str) -> Column:
        return F.hex(key).startswith(f"1{START.hex()}")

    seen = found[-1]
    for part in found[1:-1]:
        seen = seen.unionByName(part.where(starts_word("key")))
    unseen = contexts.where(starts_word("context") | (F.col("context") >= 1 << 8 * (ORDERS - 1))).select(
        (-F.col("context")).alias("key"), F.col("context_n").alias("n"),
        (F.log("toxic_left") - F.log("ordinary_left")).alias("ratio"),
    )
    return saved(seen.unionByName(unseen), "letter-ratios")


def most_common(rows: DataFrame, most: int) -> tuple[DataFrame, bool]:
    """At most ``most`` rows with the largest ``n``, and whether these are all."""
    size = F.floor(F.log2("n"))
    sizes = rows.groupBy(size.alias("size")).count().toPandas().sort_values("size", ascending=False)
    fit = sizes["size"][(sizes["count"].cumsum() <= most).to_numpy()]
    least = int(fit.min()) if len(fit) else 64
    return rows.where(size >= least), len(fit) == len(sizes)


@dataclass
class CommonRatios:
    """The ratios of the most common keys, sorted; ``whole`` says that there are no others."""

    keys: np.ndarray
    ratios: np.ndarray
    whole: bool

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The ratio of each key, NaN where it is not held."""
        if not len(self.keys):
            return np.full(len(keys), np.nan)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ratios[at], np.nan)


@dataclass
class ToxicityModel:
    """The table of ratios and the logistic curve."""

    ratios: DataFrame
    curve: np.ndarray


def pack_words(text: str | None) -> bytes:
    """Distinct words of a text with their counts, in a fraction of its size."""
    return zlib.compress(" ".join(f"{w} {n}" for w, n in Counter(words_of(text)).items()).encode("utf-8", "replace"))


def unpack_words(packed: bytes) -> Iterator[tuple[str, int]]:
    fields = zlib.decompress(packed).decode("utf-8").split(" ")
    return zip(fields[::2], map(int, fields[1::2]))


def held_ratios(ratios: DataFrame) -> CommonRatios:
    common, whole = most_common(ratios, COMMON_GRAMS)
    held = common.select("key", "ratio").toPandas().sort_values("key")
    return CommonRatios(held["key"].to_numpy(dtype=np.int64), held["ratio"].to_numpy(dtype=np.float64), whole)


def ratios_of(words: list[str], held: CommonRatios) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Toxic less ordinary log-likelihood of each word, without the sequences that are not held; these, and the words they are in."""
    keys, depth, word = letter_grams(words)
    here = np.flatnonzero(depth > 0)
    grams, word = keys[np.minimum(depth[here], ORDERS - 1), here], word[here]
    found = held.find(grams)
    missing = np.flatnonzero(np.isnan(found))
    if held.whole:
        found[missing] = held.find(-(grams[missing] >> 8))
        missing = missing[:0]
    return np.bincount(word, weights=np.nan_to_num(found), minlength=len(words)), grams[missing], word[missing]


def score_open_words(words: DataFrame, ratios: DataFrame, shared: Broadcast) -> DataFrame:
    """(word, ratio) of distinct words with sequences that tasks do not hold; a join looks these up."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            ratio, grams, word = ratios_of(batch["word"].tolist(), shared.value)
            yield pd.DataFrame({"word": batch["word"], "ratio": ratio, "gram": 0})
            yield pd.DataFrame({"word": batch["word"].to_numpy()[word], "ratio": 0.0, "gram": grams})

    scored = saved(words.mapInPandas(score, "word string, ratio double, gram bigint"), "open-words")
    seen = ratios.select(F.col("key").alias("gram"), F.col("ratio").alias("seen"))
    unseen = ratios.select((-F.col("key")).alias("context"), F.col("ratio").alias("unseen"))
    looked_up = (
        scored.where("gram > 0").join(seen, "gram", "left")
        .withColumn("context", F.shiftright("gram", 8)).join(unseen, "context", "left")
        .select("word", F.coalesce("seen", "unseen", F.lit(0.0)).alias("ratio"))
    )
    both = scored.where("gram = 0").drop("gram").unionByName(looked_up)
    return saved(both.groupBy("word").agg(F.sum("ratio").alias("ratio")), "word-ratios")


def evidence_of(texts: Iterable[str | None], held: CommonRatios) -> Iterator[tuple]:
    """For each text its largest ratio, their sum, its number of words, and its open words with their counts.

    Texts are taken together until they have WORDS_AT_ONCE distinct words or are TEXTS_AT_ONCE, so that each word is
    scored once for them all.
    """

    def score(waiting: list[Counter[str]], at: dict[str, int]) -> Iterator[tuple]:
        ratio, _, unfinished = ratios_of(list(at), held) if at else (np.zeros(0), None, np.zeros(0, dtype=np.int64))
        ratio[unfinished] = np.nan
        for words in waiting:
            found = ratio[np.fromiter(map(at.__getitem__, words), dtype=np.int64, count=len(words))]
            times = np.fromiter(words.values(), dtype=np.int64, count=len(words))
            is_open = np.isnan(found)
            rare = [w for w, missing in zip(words, is_open) if missing] if is_open.any() else []
            known = found[~is_open]
            top = float(known.max()) if len(known) else None
            yield top, float(known @ times[~is_open]), int(times.sum()), rare, times[is_open].tolist()

    waiting: list[Counter[str]] = []
    at: dict[str, int] = {}
    for text in texts:
        waiting.append(Counter(words_of(text)))
        for word in waiting[-1]:
            at.setdefault(word, len(at))
        if len(at) > WORDS_AT_ONCE or len(waiting) == TEXTS_AT_ONCE:
            yield from score(waiting, at)
            waiting, at = [], {}
    yield from score(waiting, at)


def document_evidence(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """Replace ``text`` by the ratio of its most telling word (``top``) and the mean ratio per word (``mean``)."""
    held = held_ratios(ratios)
    shared = docs.sparkSession.sparkContext.broadcast(held)

    def look_up(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(evidence_of(texts, shared.value), columns=["top", "sum", "n_words", "rare", "times"])

    partial = F.pandas_udf(look_up, "top double, sum double, n_words bigint, rare array<string>, times array<int>")
    others = [c for c in docs.columns if c != "text"]
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), *others, partial("text").alias("e")), "evidence")
    top, total = F.col("e.top"), F.col("e.sum")
    if not held.whole:
        rare = rows.select("row", F.explode(F.arrays_zip("e.rare", "e.times")).alias("w")).select(
            "row", F.col("w.rare").alias("word"), F.col("w.times").alias("times")
        )
        scored = score_open_words(rare.select("word").distinct(), ratios, shared)
        found = rare.join(scored, "word").groupBy("row").agg(
            F.max("ratio").alias("rare_top"), F.sum(F.col("ratio") * F.col("times")).alias("rare_sum")
        )
        rows = rows.join(found, "row", "left")
        top, total = F.greatest(top, "rare_top"), total + F.coalesce("rare_sum", F.lit(0.0))
    mean = total / F.greatest("e.n_words", F.lit(1))
    return rows.select(*others, F.coalesce(top, F.lit(0.0)).alias("top"), mean.alias("mean"))


def fit_curve(evidence: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small penalty."""
    x = np.column_stack([np.ones(len(evidence)), evidence])
    curve, penalty = np.zeros(3), np.diag([1e-6, 1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (labels - p) - penalty @ curve)
        curve += step
        if np.abs(step).max() < 1e-6:
            break
    return curve


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    All labelled documents count, but for at most CALIBRATION_ROWS of them, on which
    the curve is fitted.  Without labels every document scores 0.5.
    """
    marked = one_label(labels, "toxic").checkpoint()
    left_out = F.broadcast(sample_of(marked.where(F.xxhash64("doc_id") % 4 == 0), CALIBRATION_ROWS))
    counted = marked.join(left_out, "doc_id", "left_anti")

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, list[int]] = {}
        for batch in batches:
            for packed, label in zip(batch["words"], batch["label"]):
                for word, n in unpack_words(packed):
                    counts.setdefault(word, [0, 0])[label] += n
                if len(counts) > WORDS_AT_ONCE:
                    yield count_grams(counts)
                    counts = {}
        if counts:
            yield count_grams(counts)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "words": batch["text"].map(pack_words)})

    texts = docs.select("doc_id", "text")
    packed = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, words binary"
    table = (
        keep_possible(texts.where("doc_id IS NOT NULL"), counted, "doc_id")
        .mapInPandas(pack, packed)
        .join(counted, "doc_id")
        .select("words", "label")
        .mapInPandas(grams, "gram bigint, letters int, toxic double, ordinary double")
        .groupBy("gram", "letters")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    )
    model = ToxicityModel(kneser_ney(table), np.zeros(3))
    sample = saved(texts.join(left_out, "doc_id").select("text", "label"), "calibration")
    seen = document_evidence(sample, model.ratios).toPandas()
    if len(seen):
        seen = seen.sort_values(["top", "mean", "label"])
        model.curve = fit_curve(seen[["top", "mean"]].to_numpy(), seen["label"].to_numpy(dtype=float))
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` by ``score``, the probability that it is toxic; NULL and empty texts score as texts without evidence."""
    start, by_top, by_mean = map(float, model.curve)
    x = F.lit(start) + by_top * F.col("top") + by_mean * F.col("mean")
    score = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), x))))
    return document_evidence(docs, model.ratios).withColumn("score", score).drop("top", "mean")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt without the fifth of the ids that is held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = toxicity_scores(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
