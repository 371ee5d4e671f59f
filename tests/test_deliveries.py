"""Files and lookups that arrive late, broken, changed or again, on a few months of sample trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tripyard.plans.warehouse import Warehouse

ZONES = "location_id int, zone string, borough string"
WEATHER = (
    "observation_date date, average_wind_speed float, precipitation float, snowfall float, snow_depth float, "
    "max_temperature int, min_temperature int"
)
TIMES = {"fhvhv": "pickup_datetime", "green": "lpep_pickup_datetime"}


def ledger(wh: Warehouse) -> dict[str, int]:
    return {r.filename: r.rows_loaded + r.rows_rejected for r in wh.ledger.latest().collect() if r.rows_loaded is not None}


def contents(wh: Warehouse) -> list[str]:
    return sorted(repr(r) for fact in ("fhv_trips", "taxi_trips") for r in wh.table(fact).collect())


def test_refused_lookups_leave_the_stored_rows(spark):
    wh = Warehouse.fresh(spark, "test-refused")
    wh.create()
    # Made-up observations and zones.
    day = (dt.date(2024, 1, 1), 1.0, None, None, None, 40, 30)
    wh.load_weather(spark.createDataFrame([day, day], WEATHER))
    wh.load_zones(spark.createDataFrame([(1, "a", "EWR"), (2, "b", "Queens")], ZONES))
    before = wh.versions.current()
    with pytest.raises(Exception, match="out of range"):
        wh.load_weather(spark.createDataFrame([(*day[:5], 500, 30)], WEATHER))
    with pytest.raises(ValueError, match="repeats"):
        wh.load_zones(spark.createDataFrame([(1, "a", "EWR"), (1, "b", "Queens")], ZONES))
    assert wh.table("weather_observations").count() == 2 and wh.table("taxi_zones").count() == 2
    assert wh.table("daily_weather_conditions").count() == 2

    # The same rows again are no change; a correction of one of two equal rows is.
    wh.load_weather(spark.createDataFrame([day, day], WEATHER))
    assert wh.versions.current() == before
    wh.load_weather(spark.createDataFrame([day, (*day[:5], 41, 30), (dt.date(2024, 1, 2), *day[1:])], WEATHER))
    wh.load_zones(spark.createDataFrame([(2, "b", "Queens"), (3, None, "Bronx")], ZONES))
    assert sorted(r[:5] for r in wh.versions.changes_since(before).select("table_name", "entry", "change", "rows_before", "rows_after").collect()) == [
        ("taxi_zones", "1", "removed", 1, 0),
        ("taxi_zones", "3", "added", 0, 1),
        ("weather_observations", "2024-01-01", "changed", 2, 2),
        ("weather_observations", "2024-01-02", "added", 0, 1),
    ]
    again = Warehouse(spark, wh.root, f"{wh.database}_again")
    again.create()
    assert again.table("taxi_zones").count() == 2 and again.table("weather_observations").count() == 3
