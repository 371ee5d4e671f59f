"""Reference SQL (DuckDB dialect) for :mod:`tripyard.plans.audits`.

Each constant states what one audit or lookup report returns, over the raw
tables registered as views under their own names.
"""

from __future__ import annotations

from tripyard.plans.trips_sql import FILE_MONTH_SQL, FILE_YEAR_SQL, NORMALISED_CTES


def _feed(n: str) -> str:
    return (
        f"(CASE WHEN starts_with({n}, 'fhvhv_') THEN 'fhvhv' WHEN starts_with({n}, 'fhv_') THEN 'fhv' "
        f"WHEN starts_with({n}, 'green') THEN 'green' WHEN starts_with({n}, 'yellow') THEN 'yellow' END)"
    )


def _eligible(n: str) -> str:
    return (
        f"(ends_with({n}, '.parquet') AND {_feed(n)} IS NOT NULL "
        f"AND ({_feed(n)} <> 'yellow' OR coalesce({FILE_YEAR_SQL(n)} > 2010, false)))"
    )


LANDING_MANIFEST_SQL = f"""
SELECT file_name, split_part(file_name, '.', 1) AS stem, {_feed('file_name')} AS feed,
  {FILE_YEAR_SQL('file_name')} AS file_year, {_eligible('file_name')} AS eligible, size_bytes, modified_at
FROM landing_files
"""

PENDING_SOURCES_SQL = f"""
WITH m AS ({LANDING_MANIFEST_SQL})
SELECT m.file_name, m.stem, m.feed, CASE WHEN s.file_name IS NULL THEN 'new' ELSE 'empty_stage' END AS reason
FROM m LEFT JOIN staged_outputs s ON s.file_name = m.stem || '.csv'
WHERE m.eligible AND (s.file_name IS NULL OR s.size_bytes <= 0)
"""

STAGING_AUDIT_SQL = f"""
WITH m AS ({LANDING_MANIFEST_SQL}),
e AS (SELECT stem || '.csv' AS expected, min(feed) AS feed FROM m WHERE eligible GROUP BY 1)
SELECT s.file_name,
  CASE WHEN e.expected IS NULL THEN 'orphan' WHEN s.size_bytes = 0 THEN 'empty' ELSE 'complete' END AS status,
  e.feed, s.size_bytes
FROM staged_outputs s LEFT JOIN e ON e.expected = s.file_name
"""

BOROUGH_LIST_SQL = "SELECT borough, count(*) AS zones FROM zone_lookup GROUP BY borough"

BOROUGH_ZONE_IDS_SQL = """
SELECT borough, list_sort(list_distinct(list(CAST(location_id AS INTEGER)))) AS location_ids
FROM zone_lookup GROUP BY borough
"""

BOROUGH_ZONES_SQL = "SELECT CAST(location_id AS INTEGER) AS location_id, zone FROM zone_lookup WHERE borough = 'Queens'"

COMPANY_LICENCE_LOOKUP_SQL = """
SELECT company, min(hvfhs_license_num) AS licence FROM base_affiliations WHERE company <> 'other' GROUP BY company
UNION ALL SELECT 'other', 'other'
"""

BASE_COMPANY_LOOKUP_SQL = f"""
WITH seen AS (
  SELECT dispatching_base_num, count(*) AS trips
  FROM (SELECT dispatching_base_num FROM fhv_feed UNION ALL SELECT dispatching_base_num FROM fhvhv_feed)
  GROUP BY ALL),
lic AS ({COMPANY_LICENCE_LOOKUP_SQL})
SELECT s.dispatching_base_num, coalesce(b.company, 'other') AS company, coalesce(l.licence, 'other') AS licence, s.trips
FROM seen s LEFT JOIN base_affiliations b ON b.base_num = s.dispatching_base_num
LEFT JOIN lic l ON l.company = coalesce(b.company, 'other')
"""

_ZONE_IDS = {
    "fhv": ("fhv_feed", "PUlocationID", "DOlocationID"),
    "fhvhv": ("fhvhv_feed", "PULocationID", "DOLocationID"),
    "green": ("green_feed", "PULocationID", "DOLocationID"),
    "yellow": ("yellow_feed", "PULocationID", "DOLocationID"),
}

ZONE_BOROUGH_LOOKUP_SQL = (
    "WITH ids AS ("
    + " UNION ALL ".join(
        f"SELECT '{feed}' AS feed, '{side}' AS side, CAST({col} AS DOUBLE) AS raw_id FROM {table}"
        for feed, (table, pu, do) in _ZONE_IDS.items()
        for side, col in (("pickup", pu), ("dropoff", do))
    )
    + "), g AS (SELECT feed, side, raw_id, count(*) AS trips FROM ids GROUP BY ALL)"
    + " SELECT g.feed, g.side, g.raw_id, z.borough, g.trips FROM g"
    + " LEFT JOIN zone_lookup z ON CAST(z.location_id AS DOUBLE) = g.raw_id AND NOT isnan(g.raw_id)"
)

# Floating-point columns of each raw feed, in table order.
DOUBLE_COLUMNS = {
    "fhv_feed": ["PUlocationID", "DOlocationID", "SR_Flag"],
    "fhvhv_feed": [
        "trip_miles", "base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee",
        "tips", "driver_pay",
    ],
    "green_feed": [
        "RatecodeID", "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
        "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type", "trip_type",
        "congestion_surcharge",
    ],
    "yellow_feed": [
        "passenger_count", "trip_distance", "RatecodeID", "fare_amount", "extra", "mta_tax", "tip_amount",
        "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
    ],
}

FEED_NAN_CENSUS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE isnan({c})) AS nan_rows, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {table}"
    for table, cols in DOUBLE_COLUMNS.items()
    for c in cols
)

_UNSIGNED = {
    "yellow_feed": [(c, 65535) for c in ("VendorID", "PULocationID", "DOLocationID", "passenger_count", "RatecodeID", "payment_type")],
    "green_feed": [
        (c, 65535)
        for c in ("VendorID", "PULocationID", "DOLocationID", "passenger_count", "RatecodeID", "payment_type", "trip_type")
    ],
    "fhv_feed": [(c, 65535) for c in ("PUlocationID", "DOlocationID", "SR_Flag")],
    "fhvhv_feed": [("PULocationID", 65535), ("DOLocationID", 65535), ("trip_time", 4294967295)],
}


def _range_check(table: str, c: str, upper: int) -> str:
    v = f"CAST({c} AS DOUBLE)"
    finite = f"(NOT isnan({v}) AND NOT isinf({v}))"
    return (
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE isnan({v})) AS nan_rows, "
        f"count(*) FILTER (WHERE {finite} AND {v} <> trunc({v})) AS fractional_rows, "
        f"count(*) FILTER (WHERE {finite} AND ({v} <= -1 OR {v} >= {upper + 1})) AS out_of_range_rows, "
        f"max({v}) FILTER (WHERE {finite}) AS max_value FROM {table}"
    )


UNSIGNED_RANGE_CHECK_SQL = " UNION ALL ".join(
    _range_check(t, c, u) for t, checks in _UNSIGNED.items() for c, u in checks
)

DUPLICATE_TRIP_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, stem, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
      CAST(sum(copies) AS BIGINT) - count(*) AS extra_copies
    FROM (SELECT split_part(source_file, '.', 1) AS stem, * EXCLUDE (source_file), count(*) AS copies
          FROM {table} GROUP BY ALL)
    GROUP BY stem HAVING sum(copies) > count(*)"""
    for table in ("fhv_feed", "fhvhv_feed", "green_feed", "yellow_feed")
)

_TIMES = {
    "fhv": ("pickup_datetime", "dropOff_datetime"),
    "fhvhv": ("pickup_datetime", "dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
}
_FARE = {"fhvhv": "base_passenger_fare", "green": "fare_amount", "yellow": "fare_amount"}


def _validation(feed: str) -> str:
    table, pu, do = _ZONE_IDS[feed]
    p, d = _TIMES[feed]
    any_nan = " OR ".join(f"isnan({c})" for c in DOUBLE_COLUMNS[table])
    unknown = " OR ".join(
        f"(CAST(r.{c} AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(r.{c} AS DOUBLE)) AND {z}.location_id IS NULL)"
        for c, z in ((pu, "zp"), (do, "zd"))
    )
    rules = {
        "missing_pickup": f"{p} IS NULL",
        "missing_dropoff": f"{d} IS NULL",
        "dropoff_before_pickup": f"{d} < {p}",
        "zero_duration": f"{d} = {p}",
        "over_24h": f"{d} > {p} + INTERVAL 24 HOUR",
        "outside_file_month": f"NOT (year({p}) = {FILE_YEAR_SQL('source_file')} AND month({p}) = {FILE_MONTH_SQL('source_file')})",
        "unknown_zone": unknown,
        "nan_value": any_nan,
        "negative_amount": f"{_FARE[feed]} < 0" if feed in _FARE else "false",
        "bad_trip_time": "trip_time < 0" if feed == "fhvhv" else "false",
    }
    rule_list = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{rule}' END" for rule, cond in rules.items())
    return (
        f"SELECT split_part(source_file, '.', 1) AS filename, {_feed('source_file')} AS feed, "
        f"unnest(list_filter([{rule_list}], lambda x: x IS NOT NULL)) AS rule "
        f"FROM {table} r "
        f"LEFT JOIN zone_lookup zp ON CAST(zp.location_id AS DOUBLE) = CAST(r.{pu} AS DOUBLE) "
        f"LEFT JOIN zone_lookup zd ON CAST(zd.location_id AS DOUBLE) = CAST(r.{do} AS DOUBLE) "
        f"WHERE {_eligible('source_file')}"
    )


TRIP_VALIDATION_REPORT_SQL = (
    "SELECT filename, feed, rule, count(*) AS rows FROM ("
    + " UNION ALL ".join(_validation(f) for f in ("fhv", "fhvhv", "green", "yellow"))
    + ") GROUP BY ALL"
)


def _reject(fact: str) -> str:
    time_rule = "WHEN trip_time < 0 OR trip_time > 4294967295 THEN 'trip_time_out_of_range' " if fact == "fhv_trips" else ""
    return (
        "CASE WHEN pickup_datetime IS NULL THEN 'missing_pickup_datetime' "
        "WHEN dropoff_datetime IS NULL THEN 'missing_dropoff_datetime' " + time_rule + "END"
    )


QUARANTINE_SUMMARY_SQL = f"""
WITH {NORMALISED_CTES},
r AS (
  SELECT 'fhv_trips' AS fact, filename, {_reject('fhv_trips')} AS reason FROM fhv_n
  UNION ALL SELECT 'fhv_trips', filename, {_reject('fhv_trips')} FROM fhvhv_n
  UNION ALL SELECT 'taxi_trips', filename, {_reject('taxi_trips')} FROM green_n
  UNION ALL SELECT 'taxi_trips', filename, {_reject('taxi_trips')} FROM yellow_n)
SELECT fact, filename, reason, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""
