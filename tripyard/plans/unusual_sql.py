"""Reference SQL (DuckDB) for the report of unusual days."""

from __future__ import annotations

from tripyard.plans.trips_sql import NORMALISED_CTES

UNUSUAL_DAYS_SQL = f"""
WITH {NORMALISED_CTES},
pickups AS (
  SELECT 'fhv' AS feed, pickup_datetime FROM fhv_n UNION ALL SELECT 'fhvhv', pickup_datetime FROM fhvhv_n
  UNION ALL SELECT 'green', pickup_datetime FROM green_n UNION ALL SELECT 'yellow', pickup_datetime FROM yellow_n),
counted AS (SELECT feed, CAST(pickup_datetime AS DATE) AS trip_date, count(*) AS trips FROM pickups GROUP BY ALL),
calendar AS (
  SELECT feed, trip_date, coalesce(trips, 0) AS trips
  FROM (SELECT unnest(['fhv', 'fhvhv', 'green', 'yellow']) AS feed)
  CROSS JOIN (SELECT CAST(unnest(range(DATE '2019-02-01', DATE '2022-12-01', INTERVAL 1 DAY)) AS DATE) AS trip_date)
  LEFT JOIN counted USING (feed, trip_date)),
usual AS (
  SELECT a.feed, a.trip_date, a.trips, CAST(median(b.trips) AS DOUBLE) AS usual_trips
  FROM calendar a JOIN calendar b
    ON a.feed = b.feed AND abs(a.trip_date - b.trip_date) IN (7, 14, 21, 28)
  GROUP BY ALL)
SELECT feed, trip_date, trips, usual_trips, trips / usual_trips AS ratio FROM usual
WHERE usual_trips > 0 AND (trips <= usual_trips / 2 OR trips >= 2 * usual_trips)
"""
