"""Passages that repeat themselves over and over, found by exact convolution.

A run is a stretch of words with smallest period q that holds at least three
periods and 24 words and that no neighbouring word extends.  A run with a period
between B and 2B holds a whole aligned block of B words, and that block comes
again q words later.  So for B = 8, 16, 32, ... every aligned block is slid over
the words that follow it.  The sums of squared differences come from one exact
integer transform (NTT) per scale; where a sum is zero, the distance is a
possible period, and comparing words on both sides gives the run.

Each word of a run occurs three times or more.  Stretches of fewer than 24 such
words hold no run and are passed over, and so are blocks with a word that does not
come again within two blocks.  This spares most prose the transform.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALLEST_RUN = 24
PERIODS = 3
SMALLEST_BLOCK = 8

# A prime that is one more than 3 * 2^30, and a generator: products stay below 2^64.
PRIME = 3221225473
GENERATOR = 5
# Most numbers that one batch of blocks brings to the transform.
BATCH_NUMBERS = 1 << 20

RUNS = (
    "doc_id bigint, n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, "
    "runs_sha256 string, collapsed_sha256 string"
)


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of every row; the length is a power of two."""
    count, size = rows.shape
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    turns = np.ones(max(1, size // 2), dtype=np.uint64)
    for done in range(size.bit_length() - 2):
        step = 1 << done
        turns[step : 2 * step] = turns[:step] * np.uint64(pow(root, step, PRIME)) % PRIME
    out, width = rows.astype(np.uint64) % PRIME, 1
    # Each step joins the transforms of the even and the odd places.
    out = out.reshape(count, size, 1)
    while width < size:
        even, odd = out[:, : size // (2 * width)], out[:, size // (2 * width) :]
        odd = odd * turns[:: size // (2 * width)][:width] % PRIME
        out = np.concatenate([(even + odd) % PRIME, (even + (PRIME - odd)) % PRIME], axis=2)
        width *= 2
    out = out.reshape(count, size)
    return out * np.uint64(pow(size, -1, PRIME)) % PRIME if inverse else out


def block_matches(codes: np.ndarray, starts: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) wherever the block at ``start`` comes again less than two blocks further on.

    A sum that only looks like zero modulo the prime gives a false match; no true one is missed.
    """
    size = 4 * block
    padded = np.concatenate([codes, np.full(size, codes.max() + 1, dtype=np.int64)])
    found_starts, found_distances = [], []
    for at in range(0, len(starts), max(1, BATCH_NUMBERS // size)):
        some = starts[at : at + max(1, BATCH_NUMBERS // size)]
        windows = padded[some[:, None] + np.arange(3 * block)]
        blocks = windows[:, :block]
        spread = np.zeros((2, len(some), size), dtype=np.uint64)
        spread[0, :, : 3 * block] = windows
        # A block read backwards turns the convolution into a sum over aligned words.
        spread[1, :, :block] = blocks[:, ::-1]
        both = transform(spread.reshape(-1, size)).reshape(spread.shape)
        products = transform(both[0] * both[1] % PRIME, inverse=True)[:, block - 1 : 3 * block - 1]
        squares = np.cumsum(np.pad(windows.astype(np.uint64) ** 2 % PRIME, ((0, 0), (1, 0))), axis=1)
        sums = (squares[:, block:] - squares[:, :-block]) % PRIME
        apart = (sums[:, : 2 * block] + sums[:, :1] + 2 * (PRIME - products)) % PRIME
        rows, distances = np.nonzero(apart == 0)
        found_starts.append(some[rows])
        found_distances.append(distances)
    return np.concatenate(found_starts), np.concatenate(found_distances)


def _same_ahead(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading entries of both arrays are equal."""
    at, step, most = 0, 32, min(len(left), len(right))
    while at < most:
        apart = left[at : min(at + step, most)] != right[at : min(at + step, most)]
        if apart.any():
            return at + int(apart.argmax())
        at, step = at + step, 2 * step
    return most


def stretch_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``codes``, by start, then period."""
    runs: list[tuple[int, int, int]] = []
    order = np.argsort(codes, kind="stable")
    again = np.full(len(codes), len(codes))
    same = codes[order[1:]] == codes[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    block = SMALLEST_BLOCK
    while len(codes) >= max(SMALLEST_RUN, PERIODS * (block if block > SMALLEST_BLOCK else 1)):
        starts = np.arange(0, len(codes) - block, block)
        starts = starts[again[: len(starts) * block].reshape(-1, block).max(axis=1) < 2 * block]
        # A block well inside a run of a short period can only find that run again.
        for start, length, period in runs:
            if length >= 4 * block and period <= block:
                starts = starts[(starts < start) | (starts + 3 * block > start + length)]
        if len(starts):
            near: list[tuple[int, int, int]] = []
            known = iter(sorted(runs))
            upcoming = next(known, None)
            places, distances = block_matches(codes, starts, block)
            for start, distance in zip(places.tolist(), distances.tolist()):
                if distance < (block if block > SMALLEST_BLOCK else 1):
                    continue
                while upcoming and upcoming[0] <= start:
                    near.append(upcoming)
                    upcoming = next(known, None)
                near = [run for run in near if run[0] + run[1] > start]
                end = start + block + distance
                if any(
                    s <= start and end <= s + n and (period <= block or period == distance) for s, n, period in near
                ):
                    continue
                after = _same_ahead(codes[start:], codes[start + distance :])
                before = _same_ahead(codes[:start][::-1], codes[: start + distance][::-1])
                length = before + after + distance
                if after >= block and length >= max(SMALLEST_RUN, PERIODS * distance):
                    runs.append((start - before, length, distance))
                    near.append(runs[-1])
        block *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a text's words, by start, then period."""
    if len(words) < SMALLEST_RUN:
        return []
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words))
    frequent = np.concatenate([[False], np.bincount(codes)[codes] >= PERIODS, [False]])
    edges = np.flatnonzero(frequent[1:] != frequent[:-1])
    runs = []
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if end - start >= SMALLEST_RUN:
            # Small numbers keep the sums small.
            stretch = np.unique(codes[start:end], return_inverse=True)[1].astype(np.int64)
            runs += [(start + at, length, period) for at, length, period in stretch_runs(stretch)]
    return runs


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that only repeat: of each run its first period stays."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def _report(text: bytes | None) -> tuple:
    # bytes.split cuts at the space and at the characters 9 to 13.
    words = (text or b"").split()
    runs = find_runs(words)
    listing = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    digests = (
        hashlib.sha256(listing.encode()).hexdigest(),
        hashlib.sha256(b" ".join(collapse(words, runs))).hexdigest(),
    )
    if not runs:
        return 0, None, None, None, None, *digests
    start, length, period = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]))
    return len(runs), start, length, period, 1000 * length // period, *digests


def _by_document(docs: DataFrame, schema: str, row) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [(doc_id.as_py(), *row(text.as_py())) for doc_id, text in zip(batch.column(0), batch.column(1))]
            if made:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*made), kinds)], names
                )

    names = [part.split()[0] for part in schema.split(", ")]
    kinds = [pa.string() if part.endswith("string") else pa.int64() for part in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(rows, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the one of the most periods, and digests of all of them.

    ``docs`` has doc_id and text; other columns are ignored.  Words are what lies
    between ASCII white space, told apart by their exact bytes, and numbered from 0.
    The chosen run has the greatest length for its period, then the smallest start,
    then the smallest period.  ``runs_sha256`` is taken over lines
    ``start,length,period`` of all runs, ``collapsed_sha256`` over the words that
    :func:`collapse_runs` keeps.  A NULL or empty text has no runs.  Repeated rows
    and NULL ids each keep their row.
    """
    return _by_document(docs, RUNS, _report)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of every document, with only the first period of each run.

    The words that stay are joined by one space; a text without runs stays as it is, NULL included.
    """

    def row(text: bytes | None) -> tuple[str | None]:
        words = (text or b"").split()
        runs = find_runs(words)
        kept = b" ".join(collapse(words, runs)) if runs else text
        return (None if kept is None else kept.decode(),)

    return _by_document(docs, "doc_id bigint, text string", row)
