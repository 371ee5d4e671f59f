"""Reference SQL (DuckDB dialect) for the reports of :mod:`tripyard.plans.concurrency`."""

from __future__ import annotations

from tripyard.plans.trips_sql import ALL_TRIPS_CTE, NORMALISED_CTES

PEAK_TRIPS_UNDER_WAY_SQL = f"""WITH {NORMALISED_CTES}, {ALL_TRIPS_CTE},
spans AS (
  SELECT feed, pickup_datetime AS p, dropoff_datetime AS d FROM all_trips
  WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOUR
),
days AS (
  SELECT feed, CAST(p AS DATE) AS trip_date, p AS since, d AS until, 1 AS started FROM spans
  UNION ALL
  SELECT feed, CAST(d AS DATE), CAST(CAST(d AS DATE) AS TIMESTAMP), d, 0 FROM spans
  WHERE CAST(d AS DATE) > CAST(p AS DATE) AND d > CAST(CAST(d AS DATE) AS TIMESTAMP)
),
changes AS (
  SELECT feed, trip_date, moment, sum(change) AS change FROM (
    SELECT feed, trip_date, since AS moment, 1 AS change FROM days
    UNION ALL
    SELECT feed, trip_date, until, -1 FROM days
  ) GROUP BY ALL
),
levels AS (
  SELECT feed, trip_date, moment, sum(change) OVER (PARTITION BY feed, trip_date ORDER BY moment) AS level FROM changes
),
peaks AS (
  SELECT feed, trip_date, level, moment FROM levels
  QUALIFY row_number() OVER (PARTITION BY feed, trip_date ORDER BY level DESC, moment) = 1
)
SELECT feed, trip_date, CAST(sum(started) AS BIGINT) AS trips_started,
  CAST(any_value(level) AS BIGINT) AS peak_trips, any_value(moment) AS peak_at
FROM days JOIN peaks USING (feed, trip_date) GROUP BY feed, trip_date
"""

_DISTINCT_TRIPS = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, pickup_location_id AS pu, dropoff_location_id AS d, pickup_datetime AS t "
    f"FROM (SELECT DISTINCT * FROM {feed}_n) WHERE pu IS NOT NULL AND d IS NOT NULL"
    for feed in ("fhv", "fhvhv", "green", "yellow")
)

RIDE_SHARING_POTENTIAL_SQL = f"""WITH {NORMALISED_CTES},
trips AS ({_DISTINCT_TRIPS}),
near AS (
  SELECT feed, t, coalesce(t - lag(t) OVER route <= INTERVAL 300 SECOND, false)
    OR coalesce(lead(t) OVER route - t <= INTERVAL 300 SECOND, false) AS shareable
  FROM trips WINDOW route AS (PARTITION BY feed, pu, d ORDER BY t)
)
SELECT feed, CAST(date_trunc('month', t) AS DATE) AS month, count(*) AS trips,
  count(*) FILTER (WHERE shareable) AS shareable_trips,
  count(*) FILTER (WHERE shareable) / count(*) AS share
FROM near GROUP BY ALL
"""
