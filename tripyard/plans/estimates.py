"""Estimated and network reports: distinct routes, quantiles, heavy hitters, zone rank.

Every estimate uses a mergeable sketch that Spark combines map-side:
HyperLogLog++ for distinct counts and the Greenwald-Khanna summary of
``percentile_approx`` for quantiles, so each group's state stays bounded no
matter how many trips it holds.  Heavy hitters are counted exactly with a
partial aggregation (routes are bounded by zone pairs), and the one-percent
threshold is a scalar subquery over those counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.timefn import month_start
from tripyard.operators.graph import pagerank
from tripyard.plans.trips import TripSource

# Relative standard deviation of the distinct-route sketch: 1% keeps the 10%
# error bound ten deviations away.
ROUTE_SKETCH_RSD = 0.01

# Quantile sketch accuracy: rank error at most 1 / 10000 of a group's rows.
QUANTILE_ACCURACY = 10_000

HEAVY_HITTER_SHARE = 0.01


def _route_trips(src: TripSource) -> DataFrame:
    return src.all_trips(["pickup_datetime", "pickup_location_id", "dropoff_location_id"]).where(
        F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and an estimate of distinct zone-to-zone routes per feed and month."""
    t = _route_trips(TripSource(spark, data_dir))
    # Zone ids fit in 16 bits, so one long identifies a route.
    route = F.col("pickup_location_id").cast("long") * 65536 + F.col("dropoff_location_id").cast("long")
    return t.groupBy("feed", month_start(F.col("pickup_datetime")).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(route, ROUTE_SKETCH_RSD).alias("routes"),
    )


def fare_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile fare per feed and pickup borough."""
    src = TripSource(spark, data_dir)
    fare_of = {"fhvhv": "base_passenger_fare", "green": "fare_amount", "yellow": "fare_amount"}
    t = reduce(
        DataFrame.unionByName,
        [
            src.normalised(feed, ["pickup_borough", col]).select(
                F.lit(feed).alias("feed"), "pickup_borough", F.col(col).alias("fare")
            )
            for feed, col in fare_of.items()
        ],
    ).where(F.col("fare").isNotNull())
    q = F.percentile_approx("fare", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return t.groupBy("feed", "pickup_borough").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
        "feed", "pickup_borough", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def wait_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile seconds from request to vehicle arrival, per company and month."""
    src = TripSource(spark, data_dir)
    t = src.normalised("fhvhv", ["company", "request_datetime", "on_scene_datetime", "pickup_datetime"])
    wait = F.timestamp_diff("MICROSECOND", F.col("request_datetime"), F.col("on_scene_datetime")) / 1e6
    t = t.select("company", month_start(F.col("pickup_datetime")).alias("month"), wait.alias("wait")).where(
        F.col("wait") >= 0
    )
    q = F.percentile_approx("wait", [0.5, 0.9], QUANTILE_ACCURACY)
    return t.groupBy("company", "month").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
        "company", "month", "trips", F.col("_q")[0].alias("p50_wait_s"), F.col("_q")[1].alias("p90_wait_s")
    )


def frequent_zone_pairs_approx(spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Routes carrying at least ``share`` of all trips, with their trip counts."""
    t = _route_trips(TripSource(spark, data_dir))
    pairs = t.groupBy("pickup_location_id", "dropoff_location_id").agg(F.count(F.lit(1)).alias("trips"))
    total = pairs.select(F.sum("trips")).scalar()
    return pairs.where(F.col("trips") >= F.lit(share) * total)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of zones in the trip network, edges weighted by trip counts."""
    src = TripSource(spark, data_dir)
    t = src.all_trips(["pickup_location_id", "dropoff_location_id"])
    nodes = (
        t.select(F.col("pickup_location_id").alias("id"))
        .unionByName(t.select(F.col("dropoff_location_id").alias("id")))
        .where(F.col("id").isNotNull())
    )
    edges = (
        t.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
        .groupBy(F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    ranks = pagerank(nodes, edges)
    return ranks.select(F.col("id").cast("int").alias("location_id"), F.col("rank").alias("score"))


def route_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile plausible trip minutes per borough pair and pickup hour.

    Plausible trips last more than 0 and at most 1440 minutes; boroughs may be
    NULL (unknown zones form their own group).
    """
    t = TripSource(spark, data_dir).all_trips(["pickup_borough", "dropoff_borough", "pickup_datetime", "dropoff_datetime"])
    minutes = F.timestamp_diff("MICROSECOND", F.col("pickup_datetime"), F.col("dropoff_datetime")) / 6e7
    t = t.select("pickup_borough", "dropoff_borough", F.hour("pickup_datetime").alias("hour"), minutes.alias("minutes")).where(
        (F.col("minutes") > 0) & (F.col("minutes") <= 1440)
    )
    q = F.percentile_approx("minutes", [0.5, 0.9], QUANTILE_ACCURACY)
    return t.groupBy("pickup_borough", "dropoff_borough", "hour").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
        "pickup_borough",
        "dropoff_borough",
        F.col("hour").cast("int").alias("hour"),
        "trips",
        F.col("_q")[0].alias("p50_minutes"),
        F.col("_q")[1].alias("p90_minutes"),
    )
