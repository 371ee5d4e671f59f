"""Documents joined with labels without shuffling the texts of unlabelled ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 24


def keep_possible(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` may be in ``ids``; none that is in it goes.

    The ids set bits of one table of fixed size (2 MB), which every task gets.  With
    far more ids than bits it lets more rows through, and the exact join that
    follows is as right as ever.
    """
    at = F.shiftrightunsigned(F.xxhash64(column), 64 - FILTER_BITS)
    word, bit = F.shiftright(at, 6), F.call_function("shiftleft", F.lit(1).cast("bigint"), (at % 64).cast("int"))
    known = ids.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    possible = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0)
    return rows.join(F.broadcast(known), possible, "left_semi")


def sample_of(labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` labelled ids, the same ones on every run."""
    return labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def one_label(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) with one row per id; rows without a label go, and of two labels the larger counts."""
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
