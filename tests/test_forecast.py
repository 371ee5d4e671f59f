"""Demand forecasts beat last week's figures and know nothing of the days they are for."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripyard.plans.forecast import FIRST_DAY, forecast_pickups, zone_demand_forecast
from tripyard.plans.trips import TripSource


@pytest.mark.parametrize("scale", ["sf0001", "sf001"])
def test_forecast_beats_the_same_weekday_of_the_week_before(spark, request, scale):
    folder = request.getfixturevalue(scale)
    rows = zone_demand_forecast(spark, folder).collect()
    trips = TripSource(spark, folder).all_trips(["pickup_datetime", "pickup_location_id"]).where("pickup_location_id IS NOT NULL")
    before = trips.where(F.col("pickup_datetime") < F.lit(FIRST_DAY))
    zones = {r[0] for r in before.select("pickup_location_id").distinct().collect()}
    assert {(r.pickup_location_id, r.pickup_date) for r in rows} == {(z, FIRST_DAY + dt.timedelta(k)) for z in zones for k in range(28)}
    assert len(rows) == 28 * len(zones) and all(r.forecast >= 0 for r in rows)
    counts = {
        (r.pickup_location_id, r.day): r["count"]
        for r in trips.groupBy("pickup_location_id", F.to_date("pickup_datetime").alias("day")).count().collect()
    }
    ours = naive = 0
    for r in rows:
        assert r.trips == counts.get((r.pickup_location_id, r.pickup_date), 0)
        week_before = FIRST_DAY - dt.timedelta(7 - (r.pickup_date - FIRST_DAY).days % 7)
        ours += (r.forecast - r.trips) ** 2
        naive += (counts.get((r.pickup_location_id, week_before), 0) - r.trips) ** 2
    assert ours < naive


def test_later_trips_never_change_a_forecast(spark):
    # Made-up demand: 10 pickups on every day, 40 on Saturdays, in one zone; the other had one pickup years ago.
    first = dt.date(2024, 6, 1)
    days = [first + dt.timedelta(k) for k in range(-500, 28)]
    rows = [(1, day, 40 if day.weekday() == 5 else 10) for day in days] + [(2, dt.date(2008, 1, 1), 1)]
    daily = spark.createDataFrame(rows, "pickup_location_id int, pickup_date date, trips bigint")
    changed = daily.where(F.col("pickup_date") < F.lit(first)).unionByName(
        spark.createDataFrame([(1, first, 9999), (3, first, 5)], daily.schema)
    )
    forecasts = [sorted(map(tuple, forecast_pickups(df, first).collect())) for df in (daily, changed)]
    assert [r[:2] for r in forecasts[0]] == [r[:2] for r in forecasts[1]] and len(forecasts[0]) == 56
    for (zone, day, a), (*_, b) in zip(*forecasts):
        assert abs(a - b) < 1e-6
        assert abs(a - ((40 if day.weekday() == 5 else 10) if zone == 1 else 0)) < 1.5
