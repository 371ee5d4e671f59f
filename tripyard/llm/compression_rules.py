"""Quality rules: repetition counts and zstandard compression bands.

Text that repeats itself compresses far better than prose, and encoded blobs or
random characters hardly compress at all.  A document passes when the ratio of
compressed to raw bytes lies in the band for its length, both as a whole and in
nearly all of its fixed-size chunks, so clean text cannot hide a long run of
junk.  Short texts carry the frame's overhead and get wider bands.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

CHUNK_BYTES = 4096
MAX_ODD_CHUNK_SHARE = 0.1
# Raw length in bytes from which a band holds, lowest and highest accepted ratio.
# The highest lie between prose and base64, which tends to 6/8 from above; below 128 bytes neither compresses.
RATIO_BANDS = (
    (0, 0.0, float("inf")),
    (128, 0.25, 0.96),
    (160, 0.25, 0.94),
    (192, 0.25, 0.90),
    (256, 0.25, 0.86),
    (384, 0.25, 0.82),
    (512, 0.20, 0.77),
    (1024, 0.20, 0.74),
    (2048, 0.16, 0.72),
    (16384, 0.12, 0.70),
)

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "compression_ratio double, odd_chunk_share double, base_failed boolean, kept boolean"
)


def repeated_words(words: list[str]) -> int:
    """Words that lie in a five-word window found at least twice, the first occurrence included."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if seen[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def repeated_lines(text: str) -> int:
    """Lines with at least one word that equal an earlier line."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def in_band(ratio: float, n_bytes: int) -> bool:
    low, high = next((low, high) for at, low, high in reversed(RATIO_BANDS) if n_bytes >= at)
    return low <= ratio <= high


def compression(raw: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of chunks outside their band, and the verdict."""
    if not raw:
        return 1.0, 0.0, True
    whole = len(compressor.compress(raw)) / len(raw)
    odd = total = 0
    for at in range(0, len(raw), CHUNK_BYTES) if len(raw) > CHUNK_BYTES else ():
        chunk = raw[at : at + CHUNK_BYTES]
        total += len(chunk)
        if not in_band(len(compressor.compress(chunk)) / len(chunk), len(chunk)):
            odd += len(chunk)
    share = odd / total if total else 0.0
    return whole, share, in_band(whole, len(raw)) and share <= MAX_ODD_CHUNK_SHARE


def measure(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    ratio, odd_share, fits = compression(text.encode("utf-8", "replace"), compressor)
    return (
        len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), repeated_lines(text), repeated,
        ratio, odd_share, failed, fits and not failed,
    )


def quality_measures(text: Column) -> Column:
    """A struct of all measures of a text; NULL counts as an empty text, which fails for having no words."""
    columns = [part.split()[0] for part in MEASURES.split(", ")]

    def measured(texts: pd.Series) -> pd.DataFrame:
        compressor = zstandard.ZstdCompressor(level=3)
        return pd.DataFrame([measure(t, compressor) for t in texts], columns=columns)

    return F.pandas_udf(measured, MEASURES)(text)


def keep_well_formed(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass every rule, with their own columns unchanged."""
    return docs.where(quality_measures(F.col(text))["kept"])


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select("doc_id", quality_measures(F.col("text")).alias("m")).select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        "m.base_failed", "m.kept", "m.compression_ratio", "m.odd_chunk_share",
    )
