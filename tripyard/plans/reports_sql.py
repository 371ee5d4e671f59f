"""Reference SQL (DuckDB dialect) for the reports of :mod:`tripyard.plans.reports`.

Each constant states what one report returns, over the raw tables registered
as views under their own names.  Tests compare the Spark jobs with them.
Double sums are taken over decimals so that the expected value does not
depend on summation order.
"""

from __future__ import annotations

from tripyard.plans.trips_sql import ALL_TRIPS_CTE, FILE_MONTH_SQL, FILE_YEAR_SQL, NORMALISED_CTES

_W = f"WITH {NORMALISED_CTES}, {ALL_TRIPS_CTE}"


def _month(c: str) -> str:
    return f"CAST(date_trunc('month', {c}) AS DATE)"


def _dsum(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(38, 10))) AS DOUBLE)"


TRIPS_PER_PICKUP_BOROUGH_SQL = f"""{_W}
SELECT pickup_borough, count(*) AS trips FROM yellow_n GROUP BY pickup_borough
"""

TRIPS_BY_FEED_BOROUGH_SQL = f"""{_W}
SELECT feed, pickup_borough, count(*) AS trips FROM all_trips GROUP BY feed, pickup_borough
"""

MONTHLY_TRIPS_BY_FEED_SQL = f"""{_W}
SELECT feed, {_month('pickup_datetime')} AS month, count(*) AS trips,
  count(*) FILTER (WHERE year(pickup_datetime) * 12 + month(pickup_datetime)
                   < {FILE_YEAR_SQL('filename')} * 12 + {FILE_MONTH_SQL('filename')}) AS late_trips
FROM all_trips GROUP BY ALL
"""

MONTHLY_COMPANY_TRIPS_SQL = f"""{_W},
per AS (
  SELECT {_month('pickup_datetime')} AS month, company, count(*) AS trips
  FROM (SELECT company, pickup_datetime FROM fhv_n UNION ALL SELECT company, pickup_datetime FROM fhvhv_n)
  GROUP BY ALL)
SELECT month, company, trips, trips / sum(trips) OVER (PARTITION BY month) AS share FROM per
"""

COMPANY_MARKET_SHARE_RANK_SQL = f"""{_W},
per AS (SELECT {_month('pickup_datetime')} AS month, hvfhs_license_num, count(*) AS trips FROM fhvhv_n GROUP BY ALL)
SELECT month, hvfhs_license_num, trips, trips / sum(trips) OVER (PARTITION BY month) AS share,
  CAST(rank() OVER (PARTITION BY month ORDER BY trips DESC) AS INTEGER) AS rank
FROM per
"""

BOROUGH_FLOW_MATRIX_SQL = f"""{_W}
SELECT pickup_borough, dropoff_borough, count(*) AS trips FROM all_trips GROUP BY ALL
"""

TOP_ROUTES_PER_MONTH_SQL = f"""{_W},
routes AS (
  SELECT feed, {_month('pickup_datetime')} AS month, pickup_location_id, dropoff_location_id, count(*) AS trips
  FROM all_trips WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY feed, month ORDER BY trips DESC) AS INTEGER) AS rank FROM routes)
SELECT * FROM ranked WHERE rank <= 10
"""

HOURLY_DEMAND_PROFILE_SQL = f"""{_W}
SELECT feed, CAST(isodow(pickup_datetime) AS INTEGER) AS day_of_week, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
  count(*) AS trips
FROM all_trips GROUP BY ALL
"""

TOP_ZONES_PER_BOROUGH_SQL = f"""{_W},
per AS (
  SELECT pickup_borough, pickup_location_id, count(*) AS trips FROM all_trips
  WHERE pickup_borough IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY pickup_borough ORDER BY trips DESC) AS INTEGER) AS rank FROM per)
SELECT r.pickup_borough, r.pickup_location_id, z.zone, r.trips, r.rank
FROM ranked r LEFT JOIN zone_lookup z ON z.location_id = r.pickup_location_id
WHERE r.rank <= 5
"""

_MONTHLY = f"per AS (SELECT feed, {_month('pickup_datetime')} AS month, count(*) AS trips FROM all_trips GROUP BY ALL)"

MONTH_OVER_MONTH_GROWTH_SQL = f"""{_W}, {_MONTHLY}
SELECT c.feed, c.month, c.trips, p.trips AS prev_trips, (c.trips - p.trips) / p.trips AS growth
FROM per c LEFT JOIN per p ON p.feed = c.feed AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
"""

CUMULATIVE_TRIPS_BY_FEED_SQL = f"""{_W}, {_MONTHLY}
SELECT feed, month, trips, CAST(sum(trips) OVER (PARTITION BY feed ORDER BY month) AS BIGINT) AS cumulative_trips
FROM per
"""

ZONE_DAILY_PICKUPS_SQL = f"""{_W}
SELECT pickup_location_id, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
  count(*) FILTER (WHERE feed = 'fhvhv') AS hv_trips
FROM all_trips WHERE pickup_location_id IS NOT NULL GROUP BY ALL
"""

FHV_BASE_ACTIVITY_SQL = f"""{_W},
per AS (SELECT dispatching_base_num, {_month('pickup_datetime')} AS month, count(*) AS trips FROM fhv_n GROUP BY ALL)
SELECT dispatching_base_num, month, trips, trips / sum(trips) OVER (PARTITION BY month) AS share FROM per
"""

DAILY_FEED_SHARE_SQL = f"""{_W},
per AS (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, feed, count(*) AS trips FROM all_trips GROUP BY ALL)
SELECT pickup_date, feed, trips, trips / sum(trips) OVER (PARTITION BY pickup_date) AS share FROM per
"""

TRIP_DURATION_STATS_SQL = f"""{_W},
d AS (SELECT feed, {_month('pickup_datetime')} AS month,
        date_diff('microsecond', pickup_datetime, dropoff_datetime) / 6e7 AS minutes FROM all_trips),
p AS (SELECT *, CASE WHEN minutes > 0 AND minutes <= 1440 THEN minutes END AS ok FROM d)
SELECT feed, month, count(*) AS trips, count(ok) AS plausible_trips, avg(ok) AS avg_minutes, max(ok) AS max_minutes
FROM p GROUP BY ALL
"""

LATE_ARRIVALS_SQL = f"""{_W}
SELECT feed, CAST({FILE_YEAR_SQL('filename')} * 12 + {FILE_MONTH_SQL('filename')}
                  - (year(pickup_datetime) * 12 + month(pickup_datetime)) AS INTEGER) AS lag_months,
  count(*) AS rows
FROM all_trips
WHERE {FILE_YEAR_SQL('filename')} IS NOT NULL AND {FILE_MONTH_SQL('filename')} IS NOT NULL
GROUP BY ALL
"""

_TAXI = "(SELECT * FROM green_n UNION ALL BY NAME SELECT * FROM yellow_n)"

FARE_PER_MILE_BY_BOROUGH_SQL = f"""{_W}
SELECT car_type, pickup_borough, count(*) AS trips, {_dsum('fare_amount')} AS total_fare,
  {_dsum('trip_distance')} AS total_miles,
  CAST(sum(CAST(fare_amount AS DECIMAL(38, 10))) / sum(CAST(trip_distance AS DECIMAL(38, 10))) AS DOUBLE) AS fare_per_mile
FROM {_TAXI} WHERE trip_distance > 0 AND fare_amount > 0 GROUP BY ALL
"""

TIP_RATE_BY_PAYMENT_SQL = f"""{_W}
SELECT car_type, payment_type, count(*) AS trips, {_dsum('tip_amount')} AS total_tip, {_dsum('fare_amount')} AS total_fare,
  CAST(sum(CAST(tip_amount AS DECIMAL(38, 10))) / sum(CAST(fare_amount AS DECIMAL(38, 10))) AS DOUBLE) AS tip_rate,
  count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips
FROM {_TAXI} WHERE fare_amount > 0 AND tip_amount IS NOT NULL GROUP BY ALL
"""

AIRPORT_TRIP_SUMMARY_SQL = f"""{_W}
SELECT feed, {_month('pickup_datetime')} AS month, count(*) AS airport_trips, {_dsum('airport_fee')} AS airport_fees
FROM (SELECT 'yellow' AS feed, pickup_datetime, airport_fee FROM yellow_n
      UNION ALL SELECT 'fhvhv', pickup_datetime, airport_fee FROM fhvhv_n)
WHERE airport_fee > 0 GROUP BY ALL
"""

CONGESTION_SURCHARGE_REVENUE_SQL = f"""{_W}
SELECT feed, {_month('pickup_datetime')} AS month, count(*) AS trips,
  count(*) FILTER (WHERE congestion_surcharge > 0) AS charged_trips,
  coalesce({_dsum('congestion_surcharge')}, 0.0) AS surcharge_total
FROM (SELECT 'fhvhv' AS feed, pickup_datetime, congestion_surcharge FROM fhvhv_n
      UNION ALL SELECT 'green', pickup_datetime, congestion_surcharge FROM green_n
      UNION ALL SELECT 'yellow', pickup_datetime, congestion_surcharge FROM yellow_n)
GROUP BY ALL
"""

HV_DRIVER_PAY_SHARE_SQL = f"""{_W}
SELECT hvfhs_license_num, {_month('pickup_datetime')} AS month, count(*) AS trips,
  {_dsum('base_passenger_fare')} AS fares, {_dsum('driver_pay')} AS driver_pay, {_dsum('tips')} AS tips,
  CAST(sum(CAST(driver_pay AS DECIMAL(38, 10))) / sum(CAST(base_passenger_fare AS DECIMAL(38, 10))) AS DOUBLE) AS pay_share
FROM fhvhv_n WHERE base_passenger_fare > 0 AND driver_pay IS NOT NULL GROUP BY ALL
"""

SHARED_RIDE_MATCH_RATE_SQL = f"""{_W},
per AS (
  SELECT hvfhs_license_num, {_month('pickup_datetime')} AS month,
    count(*) FILTER (WHERE shared_request = 'Y') AS requests,
    count(*) FILTER (WHERE shared_request = 'Y' AND shared_match = 'Y') AS matched
  FROM fhvhv_n GROUP BY ALL)
SELECT *, matched / requests AS match_rate FROM per WHERE requests > 0
"""

WAV_FULFILMENT_RATE_SQL = f"""{_W},
per AS (
  SELECT hvfhs_license_num, {_month('pickup_datetime')} AS month,
    count(*) FILTER (WHERE wav_request = 'Y') AS requests,
    count(*) FILTER (WHERE wav_request = 'Y' AND wav_match = 'Y') AS fulfilled,
    count(*) FILTER (WHERE wav_match = 'Y' AND wav_request IS DISTINCT FROM 'Y') AS unrequested_wav
  FROM fhvhv_n GROUP BY ALL)
SELECT *, fulfilled / requests AS fulfilment_rate FROM per WHERE requests > 0
"""

PICKUP_WAIT_TIME_SQL = f"""{_W},
w AS (
  SELECT company, {_month('pickup_datetime')} AS month,
    date_diff('microsecond', request_datetime, on_scene_datetime) / 1e6 AS arrival,
    date_diff('microsecond', request_datetime, pickup_datetime) / 1e6 AS to_pickup
  FROM fhvhv_n),
ok AS (SELECT company, month, CASE WHEN arrival >= 0 THEN arrival END AS a, CASE WHEN to_pickup >= 0 THEN to_pickup END AS p FROM w)
SELECT company, month, count(*) AS trips, count(a) AS arrival_trips, avg(a) AS avg_arrival_wait_s,
  count(p) AS pickup_trips, avg(p) AS avg_pickup_wait_s
FROM ok GROUP BY ALL
"""

REVENUE_BY_BOROUGH_MONTH_SQL = f"""{_W}
SELECT car_type, pickup_borough, {_month('pickup_datetime')} AS month, count(*) AS trips,
  {_dsum('total_amount')} AS revenue, {_dsum('fare_amount')} AS fares, {_dsum('tip_amount')} AS tips
FROM {_TAXI} GROUP BY ALL
"""

FARE_COMPONENT_MISMATCH_SQL = f"""{_W},
t AS (
  SELECT 'green' AS feed, filename, total_amount,
    coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
    + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
    + coalesce(ehail_fee, 0) AS parts
  FROM green_n
  UNION ALL
  SELECT 'yellow', filename, total_amount,
    coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
    + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
    + coalesce(airport_fee, 0)
  FROM yellow_n)
SELECT feed, filename, count(*) AS rows,
  count(*) FILTER (WHERE total_amount IS NULL OR abs(total_amount - parts) > 0.01) AS mismatched
FROM t GROUP BY ALL
"""

SPEED_OUTLIERS_SQL = f"""{_W},
t AS (
  SELECT 'yellow' AS feed, filename, pickup_datetime, dropoff_datetime, trip_distance AS distance FROM yellow_n
  UNION ALL SELECT 'green', filename, pickup_datetime, dropoff_datetime, trip_distance FROM green_n
  UNION ALL SELECT 'fhvhv', filename, pickup_datetime, dropoff_datetime, trip_miles FROM fhvhv_n),
s AS (SELECT *, date_diff('microsecond', pickup_datetime, dropoff_datetime) / 3.6e9 AS hours FROM t)
SELECT filename, feed, count(*) AS outliers, max(distance / hours) AS max_mph
FROM s WHERE distance > 0 AND hours > 0 AND distance / hours > 100 GROUP BY ALL
"""

_DAILY_WEATHER = """daily_weather AS (
  SELECT observation_date,
    avg(CAST(precipitation AS DOUBLE) * 2.54) AS prec_cm,
    avg(CAST(snowfall AS DOUBLE) * 2.54 * 10) AS snowfall_mm,
    avg(CAST(average_wind_speed AS DOUBLE) * 16.09 / 36) AS avg_wind_ms,
    avg((CAST(max_temperature AS DOUBLE) - 32) * 5 / 90) AS max_temperature_tenth_celsius
  FROM weather_obs GROUP BY observation_date)"""

DAILY_TRIPS_WEATHER_SQL = f"""{_W}, {_DAILY_WEATHER},
daily AS (SELECT CAST(pickup_datetime AS DATE) AS trip_date, count(*) AS trips FROM all_trips GROUP BY ALL)
SELECT d.trip_date, d.trips, w.prec_cm, w.snowfall_mm, w.avg_wind_ms, w.max_temperature_tenth_celsius
FROM daily d LEFT JOIN daily_weather w ON w.observation_date = d.trip_date
"""

WEATHER_IMPACT_SUMMARY_SQL = f"""{_W}, {_DAILY_WEATHER},
daily AS (SELECT feed, CAST(pickup_datetime AS DATE) AS trip_date, count(*) AS trips FROM all_trips GROUP BY ALL),
c AS (
  SELECT d.feed, d.trips,
    CASE WHEN w.snowfall_mm > 0 THEN 'snow' WHEN w.prec_cm > 0 THEN 'wet' WHEN w.prec_cm = 0 THEN 'dry'
         ELSE 'unknown' END AS day_class
  FROM daily d LEFT JOIN daily_weather w ON w.observation_date = d.trip_date)
SELECT feed, day_class, count(*) AS days, CAST(sum(trips) AS BIGINT) AS trips, sum(trips) / count(*) AS avg_trips_per_day
FROM c GROUP BY ALL
"""

WEATHER_GAP_REPORT_SQL = """
WITH span AS (SELECT min(observation_date) AS lo, max(observation_date) AS hi FROM weather_obs),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS observation_date FROM span),
per AS (SELECT observation_date, count(*) AS rows FROM weather_obs GROUP BY ALL)
SELECT d.observation_date, coalesce(p.rows, 0) AS rows
FROM days d LEFT JOIN per p ON p.observation_date = d.observation_date
WHERE coalesce(p.rows, 0) <> 1
"""

_COMPANY_LICENCES = """licences AS (
  SELECT company, min(hvfhs_license_num) AS licence FROM base_affiliations WHERE company <> 'other' GROUP BY company
  UNION ALL SELECT 'other', 'other')"""

LICENCE_COMPANY_MISMATCH_SQL = f"""{_W}, {_COMPANY_LICENCES}
SELECT n.filename, n.hvfhs_license_num, n.company, count(*) AS rows
FROM fhvhv_n n LEFT JOIN licences l ON l.company = n.company
WHERE n.hvfhs_license_num IS DISTINCT FROM l.licence
GROUP BY ALL
"""

BOROUGH_DAILY_TRIPS_SQL = f"""{_W}
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, feed, pickup_borough, count(*) AS trips
FROM all_trips GROUP BY ALL
"""
