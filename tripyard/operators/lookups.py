"""Dimension lookups: zones to boroughs, dispatching bases to companies.

Trips are enriched with many-to-one left joins against small dimensions.  A
dimension's key is checked to be unique whenever it is used, or the join would
multiply trips.  Spark decides by its size whether to broadcast it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "other"

@dataclass(frozen=True)
class Dimension:
    """A lookup table whose key was checked to be unique."""

    df: DataFrame


def checked_dimension(df: DataFrame, key: str | list[str], name: str) -> Dimension:
    """Check in one small job that ``key`` is unique in ``df`` as it is now.

    Raises ``ValueError`` naming the table when a key value repeats.  Rows with a
    NULL key never match a join and may repeat.
    """
    keys = [key] if isinstance(key, str) else list(key)
    repeated = df.dropna(subset=keys).groupBy(*keys).count().where("count > 1")
    if not repeated.isEmpty():
        raise ValueError(f"{name}: {', '.join(keys)} repeats; a lookup needs one row per key")
    return Dimension(df)


def zone_dimension(zones: DataFrame) -> Dimension:
    return checked_dimension(zones.select("location_id", "borough", "zone"), "location_id", "zone lookup")


def base_dimension(bases: DataFrame) -> Dimension:
    return checked_dimension(bases.select("base_num", "company", "hvfhs_license_num"), "base_num", "base affiliations")


def with_boroughs(trips: DataFrame, zones: Dimension, pickup_raw: Column | None, dropoff_raw: Column | None) -> DataFrame:
    """Add ``pickup_borough`` / ``dropoff_borough`` for the raw zone ids.

    Ids are compared as doubles, so 7.0 finds zone 7 while 7.5, NaN, NULL and
    ids without a zone row find nothing and give NULL.  Rows are never lost.
    """
    out = trips
    for side, raw in (("pickup", pickup_raw), ("dropoff", dropoff_raw)):
        if raw is None:
            continue
        key = f"_{side}_zone_key"
        side_df = (
            zones.df.select(F.col("location_id").cast("double").alias(key), F.col("borough").alias(f"{side}_borough"))
        )
        out = out.join(side_df, raw.cast("double") == side_df[key], "left").drop(key)
    return out


def with_company(trips: DataFrame, bases: Dimension, base_col: str = "dispatching_base_num") -> DataFrame:
    """Add ``company`` and ``base_licence`` for the dispatching base.

    The base must match exactly, with no trimming or case folding; a miss or a
    NULL base gives ``'other'`` for both.
    """
    b = (
        bases.df.select(
            F.col("base_num").alias("_base_key"),
            F.col("company").alias("_company"),
            F.col("hvfhs_license_num").alias("_base_licence"),
        )
    )
    return (
        trips.join(b, F.col(base_col) == b["_base_key"], "left")
        .withColumn("company", F.coalesce(F.col("_company"), F.lit(OTHER)))
        .withColumn("base_licence", F.coalesce(F.col("_base_licence"), F.lit(OTHER)))
        .drop("_base_key", "_company", "_base_licence")
    )


def company_licences(bases: DataFrame) -> DataFrame:
    """One row per company with its licence, plus ``('other', 'other')``.

    A company listed under two different licences is an error, raised when the
    result is computed.
    """
    per_company = bases.groupBy("company").agg(
        F.min("hvfhs_license_num").alias("licence"),
        F.count_distinct("hvfhs_license_num").alias("_licences"),
    )
    checked = per_company.select(
        "company",
        F.when(F.col("_licences") > 1, F.raise_error(F.concat(F.lit("company with two licences: "), F.col("company"))))
        .otherwise(F.col("licence"))
        .cast("string")
        .alias("licence"),
    )
    other = bases.sparkSession.createDataFrame([(OTHER, OTHER)], "company string, licence string")
    return checked.where(F.col("company") != OTHER).unionByName(other)


def borough_list(zones: DataFrame) -> DataFrame:
    """Distinct boroughs of the zone lookup with their number of zones."""
    return zones.groupBy("borough").agg(F.count(F.lit(1)).alias("zones"))


def borough_zone_ids(zones: DataFrame) -> DataFrame:
    """One ascending, repeat-free list of zone ids per borough."""
    return zones.groupBy("borough").agg(F.sort_array(F.collect_set(F.col("location_id").cast("int"))).alias("location_ids"))


def borough_zones(zones: DataFrame, borough: str) -> DataFrame:
    """Zones whose borough equals ``borough`` exactly."""
    return zones.where(F.col("borough") == F.lit(borough)).select(
        F.col("location_id").cast("int").alias("location_id"), F.col("zone").cast("string").alias("zone")
    )
