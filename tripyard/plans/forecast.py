"""Forecasts of daily pickups per zone.

A forecast made on one day may only know the days before it.  The model therefore
learns from earlier points in time: for each of them, what was known then and what
the four weeks after it brought.  All of these lie before the day from which it is
asked to forecast.

Trips are counted per zone and day first.  From then on the data is bounded by
the number of zones and days, however many trips there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.plans.trips import TripSource

HORIZON_DAYS = 28
# Points in time to learn from, one horizon apart.
LESSONS = 12
# Weeks over which a zone's pickups are averaged, for the same weekday and for all days.
SPANS = (1, 4, 13, 52)

# The last four weeks that the feeds cover.
FIRST_DAY = dt.date(2022, 11, 3)


def _average(weeks: int, weekday: Column | None) -> Column:
    recent = F.col("age") <= 7 * weeks
    if weekday is not None:
        recent = recent & weekday
    return F.coalesce(F.sum(F.when(recent, F.col("trips"))), F.lit(0)) / (weeks if weekday is not None else 7 * weeks)


def _panel(daily: DataFrame, origins: list[dt.date]) -> DataFrame:
    """What was known at each origin about every zone seen before it: origin, zone, pickup_date and averages.

    There is a row for each of the HORIZON_DAYS days from the origin on.
    """
    past = daily.withColumn("origin", F.explode(F.array(*[F.lit(o) for o in origins]))).where("pickup_date < origin")
    past = past.withColumn("age", F.date_diff("origin", "pickup_date"))
    # The day k days after an origin has the weekday of those whose age has the same remainder.
    steps = [(F.pmod(F.col("age") + k, F.lit(7)) == 0) for k in range(7)]
    levels = past.groupBy("origin", "pickup_location_id").agg(
        *[_average(weeks, None).alias(f"all_{weeks}") for weeks in SPANS],
        F.array(*[F.struct(*[_average(weeks, step).alias(f"same_{weeks}") for weeks in SPANS]) for step in steps]).alias("weekdays"),
    )
    days = levels.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_DAYS - 1))))
    return days.select(
        "origin",
        "pickup_location_id",
        F.date_add("origin", F.col("step")).alias("pickup_date"),
        *[f"all_{weeks}" for weeks in SPANS],
        F.get("weekdays", F.col("step") % 7).alias("same"),
    ).select("*", "same.*").drop("same")


def forecast_pickups(daily: DataFrame, first_day: dt.date) -> DataFrame:
    """(pickup_location_id, pickup_date, forecast) for HORIZON_DAYS days from ``first_day`` on.

    ``daily`` has pickup_location_id, pickup_date and trips, one row per zone and day with
    pickups.  Every zone with a pickup before ``first_day`` gets a forecast, never below 0;
    rows from that day on are not used.
    """
    known = daily.where(F.col("pickup_date") < F.lit(first_day)).checkpoint()
    lessons = _panel(known, [first_day - dt.timedelta(HORIZON_DAYS * n) for n in range(1, LESSONS + 1)])
    lessons = lessons.join(known, ["pickup_location_id", "pickup_date"], "left").fillna(0, ["trips"])
    features = [f"{kind}_{weeks}" for kind in ("all", "same") for weeks in SPANS]
    gather = VectorAssembler(inputCols=features, outputCol="features")
    # A little shrinkage keeps the weights of averages that overlap from running apart.
    learner = LinearRegression(labelCol="trips", regParam=0.1, elasticNetParam=0.0)
    asked = gather.transform(_panel(known, [first_day]))
    if lessons.isEmpty():
        # Nothing lies far enough back to learn from.
        return asked.select("pickup_location_id", "pickup_date", F.col("all_4").alias("forecast"))
    model = learner.fit(gather.transform(lessons))
    return model.transform(asked).select(
        "pickup_location_id", "pickup_date", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast")
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str, first_day: dt.date = FIRST_DAY) -> DataFrame:
    """Daily pickups per zone as forecast from the trips before ``first_day``, beside what the four weeks from it on brought."""
    trips = TripSource(spark, data_dir).all_trips(["pickup_datetime", "pickup_location_id"])
    daily = (
        trips.where("pickup_location_id IS NOT NULL AND pickup_datetime IS NOT NULL")
        .groupBy("pickup_location_id", F.to_date("pickup_datetime").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    forecast = forecast_pickups(daily, first_day)
    return forecast.join(daily, ["pickup_location_id", "pickup_date"], "left").select(
        "pickup_location_id", "pickup_date", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"), "forecast"
    )
