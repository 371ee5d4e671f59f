"""Reference SQL (DuckDB dialect) for :mod:`tripyard.plans.staging`."""

from __future__ import annotations

from tripyard.plans.audits_sql import _feed
from tripyard.plans.trips_sql import NORMALISED_CTES

STAGING_CSV_EXPORT_SQL = f"""
WITH {NORMALISED_CTES},
u AS (SELECT filename FROM fhv_n UNION ALL SELECT filename FROM fhvhv_n
      UNION ALL SELECT filename FROM green_n UNION ALL SELECT filename FROM yellow_n)
SELECT filename, {_feed('filename')} AS feed, count(*) AS rows, count(*) AS rows_read_back,
  CAST(0 AS BIGINT) AS mismatched_rows
FROM u GROUP BY filename
"""

STAGING_CSV_IMPORT_SQL = f"""
WITH {NORMALISED_CTES},
u AS (SELECT 'fhv_trips' AS fact, filename, pickup_datetime, dropoff_datetime, trip_time FROM fhv_n
      UNION ALL SELECT 'fhv_trips', filename, pickup_datetime, dropoff_datetime, trip_time FROM fhvhv_n
      UNION ALL SELECT 'taxi_trips', filename, pickup_datetime, dropoff_datetime, NULL FROM green_n
      UNION ALL SELECT 'taxi_trips', filename, pickup_datetime, dropoff_datetime, NULL FROM yellow_n)
SELECT fact, filename, count(*) AS rows FROM u
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND (trip_time IS NULL OR trip_time BETWEEN 0 AND 4294967295)
GROUP BY fact, filename
"""
