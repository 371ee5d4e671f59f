"""Reference SQL (DuckDB dialect) for the exact parts of :mod:`tripyard.plans.estimates`.

Heavy-hitter routes are counted exactly, so their result can be stated; the
sketch-based estimates are tested against exact answers within their error
bounds instead.
"""

from __future__ import annotations

from tripyard.plans.trips_sql import ALL_TRIPS_CTE, NORMALISED_CTES

FREQUENT_ZONE_PAIRS_SQL = f"""
WITH {NORMALISED_CTES}, {ALL_TRIPS_CTE},
pairs AS (
  SELECT pickup_location_id, dropoff_location_id, count(*) AS trips FROM all_trips
  WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY ALL)
SELECT * FROM pairs WHERE trips >= 0.01 * (SELECT sum(trips) FROM pairs)
"""
