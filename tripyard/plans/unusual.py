"""Days with far more or far fewer trips than usual: events, storms, missing data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.plans.trips import FEEDS, TripSource

# The span that the feeds cover; pickups outside it are clock faults.
FIRST_DAY, LAST_DAY = dt.date(2019, 2, 1), dt.date(2022, 11, 30)
NEAR_WEEKS = (-4, -3, -2, -1, 1, 2, 3, 4)


def unusual_days(spark: SparkSession, data_dir: str, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Days on which a feed has at most half or at least twice its usual trips.

    Usual is the median of the same weekday in the four weeks before and after, as far as
    they lie in the span; a day without trips counts as 0.  Trips are counted per feed and
    day first, so what follows is bounded by the calendar.
    """
    pickup_date = F.to_date("pickup_datetime").alias("trip_date")
    counted = (
        TripSource(spark, data_dir).all_trips(["pickup_datetime"]).groupBy("feed", pickup_date).agg(F.count(F.lit(1)).alias("trips"))
    )
    calendar = spark.createDataFrame([(feed,) for feed in FEEDS], "feed string").withColumn(
        "trip_date", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    )
    days = calendar.join(counted, ["feed", "trip_date"], "left").fillna(0, ["trips"])
    weeks = F.explode(F.array(*[F.lit(7 * w) for w in NEAR_WEEKS]))
    near = days.withColumn("apart", weeks).select("feed", F.date_add("trip_date", F.col("apart")).alias("trip_date"), "trips")
    usual = near.groupBy("feed", "trip_date").agg(F.median("trips").alias("usual_trips"))
    ratio = F.col("trips") / F.col("usual_trips")
    return (
        days.join(usual.where("usual_trips > 0"), ["feed", "trip_date"])
        .where("2 * trips <= usual_trips OR trips >= 2 * usual_trips")
        .select("feed", "trip_date", "trips", "usual_trips", ratio.alias("ratio"))
    )
