"""Quality classifier: gated-attention multiple-instance learning over passages.

Labels belong to whole documents, while junk often fills only a part.  A document
is a bag of fixed-size passages.  Each passage is encoded, a gated attention
weight says how much it tells about the document, and the weighted mean of the
encodings is scored.  The attention is learnt from document labels alone.

A passage is described by how kinds of characters follow one another and by how
well it compresses, which needs no vocabulary and fits any language with letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.labelled import one_label, sample_of

PASSAGE_BYTES = 768
# Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 12_000
HIDDEN = 24
EPOCHS = 40
BATCH_BYTES = 4 << 20
SEED = 17

# Kind of each byte: lower, upper, digit, space, line break, letters beyond ASCII, common
# punctuation, other; then the marks that junk is full of.
N_KINDS = 16
KINDS = bytearray([7] * 256)
for _kind, _bytes in enumerate(
    (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", bytes(range(128, 256)),
     b".,;:'\"()-", b"", b"!?", b"#", b"*", b"$%", b"&", b"|", b"<>=/", b"\\{}[]_@~^+")
):
    for _byte in _bytes:
        KINDS[_byte] = _kind
FEATURES = N_KINDS * N_KINDS + 3


def passages(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the number of passages of each text (one for an empty text).

    A passage has the shares of all pairs of neighbouring kinds, its compression
    ratio, its length and the length of its document.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    rows, sizes, counts = [], [], []
    for text in texts:
        raw = (text or "").encode("utf-8", "replace") or b" "
        kinds = np.frombuffer(raw.translate(KINDS), dtype=np.uint8)
        pairs = np.concatenate([kinds[:1], kinds[:-1] * N_KINDS + kinds[1:]])
        starts = range(0, len(raw), PASSAGE_BYTES)
        for at in starts:
            part = pairs[at : at + PASSAGE_BYTES]
            rows.append(np.bincount(part, minlength=N_KINDS * N_KINDS))
            sizes.append((len(part), len(compressor.compress(raw[at : at + PASSAGE_BYTES])), len(starts)))
        counts.append(len(starts))
    length, packed, total = np.array(sizes, dtype=np.float32).reshape(-1, 3).T
    shares = np.sqrt(np.array(rows, dtype=np.float32).reshape(-1, N_KINDS * N_KINDS) / length[:, None])
    features = np.column_stack([shares, packed / (length + 20), length / PASSAGE_BYTES, np.log1p(total)])
    return features.astype(np.float32), np.array(counts, dtype=np.int64)


@dataclass
class AttentionModel:
    """Weights of the encoder, the two attention gates and the score; ``mean`` and ``scale`` standardise features."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray

    def forward(self, features: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = (features - self.mean) / self.scale
        starts = np.cumsum(counts) - counts
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        tanh, gate = np.tanh(h @ w["attend"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        raw = (tanh * gate) @ w["attention"]
        raised = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), counts))
        share = raised / np.repeat(np.add.reduceat(raised, starts), counts)
        bag = np.add.reduceat(share[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(bag @ w["score"] + w["score_bias"], -30, 30)))
        return {"x": x, "h": h, "tanh": tanh, "gate": gate, "share": share, "bag": bag, "score": score}

    def gradients(self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(features, counts)
        error = (f["score"] - labels) / len(labels)
        to_bag = np.repeat(error[:, None] * w["score"], counts, axis=0)
        own = (to_bag * f["h"]).sum(axis=1)
        starts = np.cumsum(counts) - counts
        to_raw = f["share"] * (own - np.repeat(np.add.reduceat(f["share"] * own, starts), counts))
        to_tanh = to_raw[:, None] * w["attention"] * f["gate"] * (1 - f["tanh"] ** 2)
        to_gate = to_raw[:, None] * w["attention"] * f["tanh"] * f["gate"] * (1 - f["gate"])
        to_h = f["share"][:, None] * to_bag + to_tanh @ w["attend"].T + to_gate @ w["gate"].T
        to_code = to_h * (1 - f["h"] ** 2)
        return {
            "encode": f["x"].T @ to_code, "encode_bias": to_code.sum(axis=0), "attend": f["h"].T @ to_tanh,
            "gate": f["h"].T @ to_gate, "attention": (f["tanh"] * f["gate"]).T @ to_raw,
            "score": f["bag"].T @ error, "score_bias": error.sum(),
        }


def train(features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> AttentionModel:
    """Fit by Adam on batches of documents; the same input gives the same model."""
    rng = np.random.default_rng(SEED)

    def matrix(*shape: int) -> np.ndarray:
        return rng.normal(0, 1 / np.sqrt(shape[0]), shape)

    weights = {
        "encode": matrix(features.shape[1], HIDDEN), "encode_bias": np.zeros(HIDDEN), "attend": matrix(HIDDEN, HIDDEN),
        "gate": matrix(HIDDEN, HIDDEN), "attention": matrix(HIDDEN), "score": np.zeros(HIDDEN), "score_bias": np.zeros(()),
    }
    model = AttentionModel(weights, features.mean(axis=0), features.std(axis=0) + 0.02)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    starts, step = np.cumsum(counts) - counts, 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(counts))
        for at in range(0, len(order), 128):
            docs = order[at : at + 128]
            rows = np.concatenate([np.arange(starts[d], starts[d] + counts[d]) for d in docs])
            step += 1
            for name, g in model.gradients(features[rows], counts[docs], labels[docs]).items():
                first, second = moments[name]
                first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
                moments[name] = first, second
                size = first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
                weights[name] = weights[name] - 0.003 * size - 0.00001 * weights[name]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame) -> AttentionModel | None:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1); None without labelled documents."""
    sample = F.broadcast(sample_of(one_label(labels, "quality"), TRAINING_ROWS))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [passages([t]) for t in batch["text"]]
            coded = [f.astype(np.float16).tobytes() for f, _ in rows]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "passages": coded, "label": batch["label"]})

    found = (
        docs.select("doc_id", "text").join(sample, "doc_id")
        .mapInPandas(encode, "doc_id bigint, passages binary, label int")
        .toPandas()
        .sort_values(["doc_id", "passages"])
    )
    if found.empty:
        return None
    features = np.frombuffer(b"".join(found["passages"]), dtype=np.float16).reshape(-1, FEATURES).astype(np.float32)
    counts = (found["passages"].str.len() // (2 * FEATURES)).to_numpy()
    return train(features, counts, found["label"].to_numpy(dtype=float))


def quality_score(text: Column, model: AttentionModel | None) -> Column:
    """Probability that a whole text is of good quality; a NULL text counts as empty, no model gives 0.5."""

    def scored(texts: pd.Series) -> pd.Series:
        scores, part, held = [], [], 0

        def score() -> None:
            if part:
                scores.extend(model.forward(*passages(part))["score"] if model else [0.5] * len(part))
                part.clear()

        for text in texts:
            part.append(text)
            held += len(text or "")
            if held > BATCH_BYTES:
                score()
                held = 0
        score()
        return pd.Series(scores, dtype="float64")

    return F.pandas_udf(scored, "double")(text)


GOOD = 0.7


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with their own columns unchanged."""
    return docs.where(quality_score(F.col("text"), fit_quality(docs, labels)) >= GOOD)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt without the quarter of the ids that is held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
