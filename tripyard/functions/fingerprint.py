"""Row fingerprints: compare or group whole rows by two 64-bit hashes.

Grouping on every column of a wide row shuffles the full row.  A fingerprint
of two independent xxhash64 values (128 bits) lets a job shuffle about 24
bytes per row instead; unequal rows share a fingerprint with probability
around 2^-128 per pair, far below any data size this library meets.

The fingerprint follows SQL equality for grouping: NULL equals NULL (each
column also contributes a NULL flag, because the hash skips NULLs and would
otherwise confuse ``(NULL, 'x')`` with ``('x', NULL)``), NaN equals NaN
(hashing uses the canonical NaN), and ``-0.0`` equals ``0.0``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _hashable(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return F.when(c == 0, F.lit(0.0).cast(df.schema[name].dataType)).otherwise(c)
    return c


def row_fingerprint(df: DataFrame, columns: list[str]) -> list[Column]:
    """Columns ``_h1`` and ``_h2`` fingerprinting ``columns`` of ``df``."""
    values = []
    for name in columns:
        values += [_hashable(df, name), F.col(name).isNull()]
    return [F.xxhash64(F.lit(1), *values).alias("_h1"), F.xxhash64(F.lit(2), *values).alias("_h2")]
