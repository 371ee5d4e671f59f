"""Conform normalised trips to a fact table's types, or quarantine them.

A row is rejected, with a reason, when it breaks a rule of the table: a
missing pickup or drop-off time, or a trip time outside the unsigned 32-bit
range.  Loaded rows keep their values; times are truncated to whole
milliseconds on the wall clock, the precision of the stored type.

Accepted and rejected rows are two filters over the same plan.  The reject
predicate is plain NULL tests and comparisons on columns copied from the raw
feed, so Catalyst pushes it into the Parquet scan and the quarantine pass
skips row groups without rejects on their statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.casts import UINT32_MAX
from tripyard.functions.timefn import truncate_to_millis

REJECT_REASONS = ("missing_pickup_datetime", "missing_dropoff_datetime", "trip_time_out_of_range")

QUARANTINE_EXTRA = "reason string"


def reject_reason(fact: str) -> Column:
    """NULL for a loadable row, else the first rule it breaks."""
    reason = F.when(F.col("pickup_datetime").isNull(), F.lit("missing_pickup_datetime")).when(
        F.col("dropoff_datetime").isNull(), F.lit("missing_dropoff_datetime")
    )
    if fact == "fhv_trips":
        t = F.col("trip_time")
        reason = reason.when((t < 0) | (t > UINT32_MAX), F.lit("trip_time_out_of_range"))
    return reason


def is_rejected(fact: str) -> Column:
    """True exactly for the rows :func:`reject_reason` names, never NULL.

    Written as plain NULL tests and comparisons on raw columns, so Catalyst
    pushes it through the normaliser's projection into the Parquet scan and
    row groups without a rejected row are skipped on their statistics.
    """
    cond = F.col("pickup_datetime").isNull() | F.col("dropoff_datetime").isNull()
    if fact == "fhv_trips":
        t = F.col("trip_time")
        cond = cond | (t.isNotNull() & ((t < 0) | (t > UINT32_MAX)))
    return cond


def conformed_columns(fact: str) -> list[Column]:
    """The fact table's columns in table order, typed, with millisecond times.

    NOT NULL columns other than the two times are filled by the normalisers;
    a NULL there is a bug and fails the load rather than being stored.
    """
    schema, _ = schemas.FACTS[fact]
    out = []
    for field in schema.fields:
        c = F.col(field.name)
        if field.dataType.simpleString() == "timestamp_ntz":
            c = truncate_to_millis(c)
        c = c.cast(field.dataType)
        if not field.nullable and field.name not in ("pickup_datetime", "dropoff_datetime"):
            c = F.coalesce(c, F.raise_error(F.lit(f"NULL in required column {field.name}")).cast(field.dataType))
        out.append(c.alias(field.name))
    return out


def accepted(normalised: DataFrame, fact: str) -> DataFrame:
    """Rows the fact table takes, conformed to its types."""
    return normalised.where(~is_rejected(fact)).select(*conformed_columns(fact))


def rejected(normalised: DataFrame, fact: str) -> DataFrame:
    """Rows the fact table refuses, unchanged, with their reason last."""
    schema, _ = schemas.FACTS[fact]
    reason = reject_reason(fact)
    return normalised.where(is_rejected(fact)).select(
        *[F.col(f.name) for f in schema.fields if f.name != "filename"], reason.alias("reason"), F.col("filename")
    )


def quarantine_ddl(fact: str) -> str:
    """Quarantine table layout: the fact columns, the reason, then the partition column."""
    schema, _ = schemas.FACTS[fact]
    cols = [f"{f.name} {f.dataType.simpleString()}" for f in schema.fields if f.name != "filename"]
    return ", ".join([*cols, QUARANTINE_EXTRA, "filename string"])
