"""Column expressions over landing-file names.

Monthly trip files are named ``<feed>_tripdata_<YYYY>-<MM>.parquet``.  Every
rule here is a pure expression on a name column, so file selection runs inside
whole-stage codegen and works the same on a directory listing, on a
``source_file`` column of trip rows, or on ``_metadata.file_name`` of a scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed prefixes, tested in this order and case-sensitively.  The trailing
# underscore of "fhvhv_" and "fhv_" keeps high-volume files out of the fhv feed.
FEED_PREFIXES = (("fhvhv", "fhvhv_"), ("fhv", "fhv_"), ("green", "green"), ("yellow", "yellow"))

# Yellow files up to this year have a different layout and are never loaded.
YELLOW_LAST_EXCLUDED_YEAR = 2010

PARQUET_SUFFIX = ".parquet"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_stem(name: Column | str) -> Column:
    """Text before the first '.', or the whole name when it has no dot."""
    return F.substring_index(_col(name), ".", 1)


def is_parquet_name(name: Column | str) -> Column:
    """True when the text after the last '.' is exactly 'parquet' (case matters)."""
    return _col(name).endswith(PARQUET_SUFFIX)


def feed_of(name: Column | str) -> Column:
    """Feed routed by case-sensitive prefix, or NULL for any other file."""
    n = _col(name)
    expr = F.lit(None).cast("string")
    for feed, prefix in reversed(FEED_PREFIXES):
        expr = F.when(n.startswith(prefix), F.lit(feed)).otherwise(expr)
    return expr


def file_year(name: Column | str) -> Column:
    """Year spelled by the name: the text before the first '-', after its last '_'.

    NULL unless that text is one to four ASCII digits.
    """
    token = F.substring_index(F.substring_index(_col(name), "-", 1), "_", -1)
    return F.when(token.rlike(r"\A[0-9]{1,4}\z"), token.cast("int"))


def file_month(name: Column | str) -> Column:
    """Month spelled by the name: the run of digits right after the first '-'.

    NULL when the name has no '-', no digit follows it, or the number is no integer.
    """
    n = _col(name)
    digits = F.regexp_extract(n, r"\A[^-]*-([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def is_loadable(name: Column | str) -> Column:
    """Landing rule: a parquet file of a known feed, and yellow only after 2010."""
    feed = feed_of(name)
    return (
        is_parquet_name(name)
        & feed.isNotNull()
        & ((feed != "yellow") | F.coalesce(file_year(name) > YELLOW_LAST_EXCLUDED_YEAR, F.lit(False)))
    )
