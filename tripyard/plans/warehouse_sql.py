"""Reference SQL (DuckDB dialect) for the loads of :mod:`tripyard.plans.warehouse`.

Each constant states what a load leaves in its table (or, for the whole
build, what it reports per pending file), over the raw tables registered as
views under their own names.
"""

from __future__ import annotations

from tripyard.plans.audits_sql import PENDING_SOURCES_SQL
from tripyard.plans.trips_sql import NORMALISED_CTES

ZONE_DIMENSION_LOAD_SQL = """
SELECT CAST(location_id AS INTEGER) AS location_id, borough, zone, CAST(NULL AS VARCHAR) AS service_zone
FROM zone_lookup
"""

WEATHER_LOAD_SQL = """
SELECT observation_date, CAST(average_wind_speed AS FLOAT) AS average_wind_speed,
  CAST(precipitation AS FLOAT) AS precipitation, CAST(snowfall AS FLOAT) AS snowfall,
  CAST(snow_depth AS FLOAT) AS snow_depth, CAST(max_temperature AS SMALLINT) AS max_temperature,
  CAST(min_temperature AS TINYINT) AS min_temperature
FROM weather_obs
"""

DAILY_WEATHER_CONDITIONS_SQL = """
SELECT observation_date,
  CAST(precipitation AS DOUBLE) * 2.54 AS prec_cm,
  CAST(average_wind_speed AS DOUBLE) * 16.09 / 36 AS avg_wind_ms,
  CAST(snowfall AS DOUBLE) * 2.54 * 10 AS snowfall_mm,
  CAST(snow_depth AS DOUBLE) * 2.54 * 10 AS snow_depth_mm,
  (CAST(max_temperature AS DOUBLE) - 32) * 5 / 90 AS max_temperature_tenth_celsius,
  (CAST(min_temperature AS DOUBLE) - 32) * 5 / 90 AS min_temperature_tenth_celsius
FROM weather_obs
"""

_MS = "date_trunc('millisecond', {c}) AS {c}"

FHV_TRIPS_LOAD_SQL = f"""
WITH {NORMALISED_CTES}, u AS (SELECT * FROM fhv_n UNION ALL SELECT * FROM fhvhv_n)
SELECT hvfhs_license_num, company, dispatching_base_num, originating_base_num,
  {_MS.format(c='request_datetime')}, {_MS.format(c='on_scene_datetime')},
  {_MS.format(c='pickup_datetime')}, {_MS.format(c='dropoff_datetime')},
  pickup_location_id, dropoff_location_id, pickup_borough, dropoff_borough, trip_miles, trip_time,
  base_passenger_fare, tolls, black_car_fund, sales_tax, congestion_surcharge, airport_fee, tips, driver_pay,
  shared_request, shared_match, access_a_ride, wav_request, wav_match, legacy_shared_ride, filename
FROM u
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND (trip_time IS NULL OR trip_time BETWEEN 0 AND 4294967295)
"""

TAXI_TRIPS_LOAD_SQL = f"""
WITH {NORMALISED_CTES}, u AS (SELECT * FROM green_n UNION ALL SELECT * FROM yellow_n)
SELECT car_type, vendor_id, {_MS.format(c='pickup_datetime')}, {_MS.format(c='dropoff_datetime')},
  pickup_location_id, dropoff_location_id, pickup_borough, dropoff_borough, passenger_count, trip_distance,
  rate_code_id, store_and_fwd_flag, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
  improvement_surcharge, total_amount, congestion_surcharge, airport_fee, trip_type, ehail_fee, filename
FROM u
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
"""


def _file_counts(feed: str, table: str, pickup: str, dropoff: str, extra_rule: str = "true") -> str:
    ok = f"{pickup} IS NOT NULL AND {dropoff} IS NOT NULL AND {extra_rule}"
    return (
        f"SELECT '{feed}' AS feed, source_file, count(*) FILTER (WHERE {ok}) AS loaded, "
        f"count(*) FILTER (WHERE NOT ({ok})) AS rejected FROM {table} GROUP BY source_file"
    )


WAREHOUSE_LOAD_SQL = f"""
WITH p AS ({PENDING_SOURCES_SQL}),
c AS (
  {_file_counts('fhv', 'fhv_feed', 'pickup_datetime', 'dropOff_datetime')}
  UNION ALL {_file_counts('fhvhv', 'fhvhv_feed', 'pickup_datetime', 'dropoff_datetime',
                          'coalesce(trip_time BETWEEN 0 AND 4294967295, true)')}
  UNION ALL {_file_counts('green', 'green_feed', 'lpep_pickup_datetime', 'lpep_dropoff_datetime')}
  UNION ALL {_file_counts('yellow', 'yellow_feed', 'tpep_pickup_datetime', 'tpep_dropoff_datetime')})
SELECT p.file_name, p.stem AS filename, p.feed, coalesce(c.loaded, 0) AS rows_loaded,
  coalesce(c.rejected, 0) AS rows_rejected
FROM p LEFT JOIN c ON c.source_file = p.file_name AND c.feed = p.feed
"""
