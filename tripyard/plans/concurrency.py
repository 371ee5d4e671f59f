"""Trips that happen at the same time: fleet size and ride sharing.

Both reports first combine trips within short stretches of time, so what a
window then puts in order is bounded by the calendar and not by the number of
trips; a busy feed, day or route never reaches one task whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.fingerprint import row_fingerprint
from tripyard.functions.timefn import wall_clock_micros
from tripyard.operators.normalise import SPECS
from tripyard.plans.trips import FEEDS, TripSource

LONGEST_TRIP = "INTERVAL 24 HOURS"


def _changes() -> Column:
    """When a trip adds to or leaves the number under way, with a fresh start at midnight."""
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    midnight = F.to_date(dropoff).cast("timestamp_ntz")

    def change(moment: Column, by: int, started: int) -> Column:
        return F.struct(moment.alias("moment"), F.lit(by).alias("by"), F.lit(started).alias("started"))

    begin, end = change(pickup, 1, 1), change(dropoff, -1, 0)
    return (
        F.when(midnight <= pickup, F.array(begin, end))
        # Nothing is left of the trip on a date that it only touches at midnight.
        .when(midnight == dropoff, F.array(begin))
        .otherwise(F.array(begin, change(midnight, 1, 0), end))
    )


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and date, the largest number of trips under way at one moment, and when it was first reached.

    Trips of up to 24 hours count from their pickup until just before their
    drop-off, on both dates if they cross midnight.
    """
    trips = TripSource(spark, data_dir).all_trips(["pickup_datetime", "dropoff_datetime"]).where(
        f"dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + {LONGEST_TRIP}"
    )
    moments = (
        trips.select("feed", F.explode(_changes()).alias("change"))
        .groupBy("feed", "change.moment")
        .agg(F.sum("change.by").alias("by"), F.sum("change.started").alias("started"))
        .withColumn("trip_date", F.to_date("moment"))
        .withColumn("minute", F.hour("moment") * 60 + F.minute("moment"))
    )
    minute = ["feed", "trip_date", "minute"]
    within = Window.partitionBy(*minute).orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    # The highest level of each minute, counted from the level at which the minute began.
    minutes = (
        moments.withColumn("level", F.sum("by").over(within))
        .groupBy(*minute)
        .agg(
            F.sum("by").alias("by"),
            F.sum("started").alias("started"),
            F.max("level").alias("level"),
            F.min(F.struct(-F.col("level"), "moment"))["moment"].alias("moment"),
        )
    )
    before = Window.partitionBy("feed", "trip_date").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    level = F.col("level") + F.coalesce(F.sum("by").over(before), F.lit(0))
    return (
        minutes.withColumn("level", level)
        .groupBy("feed", "trip_date")
        .agg(
            F.sum("started").alias("trips_started"),
            F.max("level").alias("peak_trips"),
            F.min(F.struct(-F.col("level"), "moment"))["moment"].alias("peak_at"),
        )
    )


def ride_sharing_potential(spark: SparkSession, data_dir: str, gap_seconds: int = 300) -> DataFrame:
    """Per feed and month, the trips that another one on the same route follows or precedes within the gap.

    Repeated rows are one trip.  Trips are combined by route and by stretches as
    long as the gap: two in one stretch can always share, and one that is alone
    there only has to look at the nearest trips before and after.
    """
    src = TripSource(spark, data_dir)
    parts = []
    for feed in FEEDS:
        # Boroughs follow from the zones and tell no two trips apart.
        columns = [c for c in SPECS[feed].schema.fieldNames() if c not in ("pickup_borough", "dropoff_borough")]
        rows = src.normalised(feed, columns).where(
            "pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL AND pickup_datetime IS NOT NULL"
        )
        route = ["pickup_location_id", "dropoff_location_id", "pickup_datetime"]
        parts.append(rows.select(F.lit(feed).alias("feed"), *route, *row_fingerprint(rows, columns)).distinct())
    gap = gap_seconds * 1_000_000
    at = wall_clock_micros(F.col("pickup_datetime"))
    route = ["feed", "pickup_location_id", "dropoff_location_id"]
    stretches = (
        reduce(DataFrame.unionByName, parts)
        .withColumn("month", F.trunc(F.to_date("pickup_datetime"), "month"))
        .withColumn("at", at)
        .groupBy(*route, "month", (F.col("at") - F.pmod("at", F.lit(max(gap, 1)))).alias("stretch"))
        .agg(F.count(F.lit(1)).alias("trips"), F.min("at").alias("first"), F.max("at").alias("last"))
    )
    in_order = Window.partitionBy(*route).orderBy("first")
    near = (F.col("first") - F.lag("last").over(in_order) <= gap) | (F.lead("first").over(in_order) - F.col("last") <= gap)
    shareable = F.when((F.col("trips") > 1) | F.col("near"), F.col("trips")).otherwise(0)
    return (
        stretches.withColumn("near", near)
        .groupBy("feed", "month")
        .agg(F.sum("trips").alias("trips"), F.sum(shareable).alias("shareable_trips"))
        .withColumn("share", F.col("shareable_trips") / F.col("trips"))
    )
