"""File selection: which landing files a load picks up, and which are done.

The landing and staging directories are read as listings (name, size, time),
never as content.  Selection is then ordinary DataFrame work: expressions on
names, and an anti-join against what is already staged or loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.files import feed_of, file_stem, file_year, is_loadable

STAGED_SUFFIX = ".csv"


def landing_manifest(listing: DataFrame) -> DataFrame:
    """Classify each landing file by feed and year and decide whether a load may take it.

    ``listing`` has ``file_name``, ``size_bytes`` and ``modified_at``.
    """
    name = F.col("file_name")
    return listing.select(
        "file_name",
        file_stem(name).alias("stem"),
        feed_of(name).alias("feed"),
        file_year(name).alias("file_year"),
        is_loadable(name).alias("eligible"),
        F.col("size_bytes").cast("bigint").alias("size_bytes"),
        F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
    )


def _staged_by_stem(staged: DataFrame) -> DataFrame:
    """Staged outputs named ``<stem>.csv``, keyed by that exact name."""
    return staged.select(F.col("file_name").alias("_staged_name"), F.col("size_bytes").alias("_staged_bytes"))


def pending_sources(listing: DataFrame, staged: DataFrame) -> DataFrame:
    """Eligible landing files without a complete staged output.

    A staged output counts as complete only when it is named exactly
    ``<stem>.csv`` and holds at least one byte; an empty one is a write that
    stopped.  ``reason`` is ``'new'`` or ``'empty_stage'``.
    """
    manifest = landing_manifest(listing).where("eligible")
    s = _staged_by_stem(staged)
    joined = manifest.join(s, F.concat(manifest["stem"], F.lit(STAGED_SUFFIX)) == s["_staged_name"], "left")
    return joined.where(F.col("_staged_bytes").isNull() | (F.col("_staged_bytes") <= 0)).select(
        "file_name",
        "stem",
        "feed",
        F.when(F.col("_staged_name").isNull(), F.lit("new")).otherwise(F.lit("empty_stage")).alias("reason"),
    )


def staging_audit(staged: DataFrame, listing: DataFrame) -> DataFrame:
    """Classify each staged file as complete, empty or orphaned against the landing files."""
    expected = (
        landing_manifest(listing)
        .where("eligible")
        .select(F.concat("stem", F.lit(STAGED_SUFFIX)).alias("_expected"), F.col("feed").alias("_feed"))
        # Two landing files can share a stem (a repeated download); one feed per name.
        .groupBy("_expected")
        .agg(F.min("_feed").alias("_feed"))
    )
    joined = staged.join(expected, staged["file_name"] == expected["_expected"], "left")
    status = (
        F.when(F.col("_expected").isNull(), F.lit("orphan"))
        .when(F.col("size_bytes") == 0, F.lit("empty"))
        .otherwise(F.lit("complete"))
    )
    return joined.select("file_name", status.alias("status"), F.col("_feed").alias("feed"), F.col("size_bytes").cast("bigint"))
