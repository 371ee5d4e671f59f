"""Reference SQL (DuckDB dialect) for the four normalisers.

Each constant is a complete query over the raw tables, registered as views
under their own names.  Report SQL reuses them as CTEs through
:data:`NORMALISED_CTES`.  Tests compare the Spark jobs with these queries.
"""

from __future__ import annotations


def _u16(x: str) -> str:
    """Strict 0..65535 integer: NaN and NULL give NULL, fractions truncate, others fail."""
    d = f"CAST({x} AS DOUBLE)"
    return (
        f"CASE WHEN {d} IS NULL OR isnan({d}) THEN NULL "
        f"WHEN {d} <= -1 OR {d} >= 65536 THEN error('value out of range') "
        f"ELSE CAST(trunc({d}) AS INTEGER) END"
    )


def _nn(x: str) -> str:
    d = f"CAST({x} AS DOUBLE)"
    return f"(CASE WHEN isnan({d}) THEN NULL ELSE {d} END)"


def _year(n: str) -> str:
    token = f"regexp_extract(split_part({n}, '-', 1), '[^_]*$')"
    return f"(CASE WHEN regexp_full_match({token}, '[0-9]{{1,4}}') THEN CAST({token} AS INTEGER) END)"


def _month(n: str) -> str:
    rest = f"substr({n}, strpos({n}, '-') + 1)"
    return (
        f"(CASE WHEN strpos({n}, '-') > 0 AND regexp_matches({rest}, '^[0-9]') "
        f"THEN CAST(regexp_extract({rest}, '^[0-9]+') AS INTEGER) END)"
    )


FILE_YEAR_SQL = _year
FILE_MONTH_SQL = _month

ZONE_JOINS = (
    "LEFT JOIN zone_lookup zp ON CAST(zp.location_id AS DOUBLE) = CAST(r.{pu} AS DOUBLE) "
    "LEFT JOIN zone_lookup zd ON CAST(zd.location_id AS DOUBLE) = CAST(r.{do} AS DOUBLE)"
)

BASE_JOIN = "LEFT JOIN base_affiliations b ON b.base_num = r.dispatching_base_num"

YELLOW_NORMALISE_SQL = f"""
SELECT 'yellow' AS car_type, {_u16('r.VendorID')} AS vendor_id,
  r.tpep_pickup_datetime AS pickup_datetime, r.tpep_dropoff_datetime AS dropoff_datetime,
  {_u16('r.PULocationID')} AS pickup_location_id, {_u16('r.DOLocationID')} AS dropoff_location_id,
  zp.borough AS pickup_borough, zd.borough AS dropoff_borough,
  {_u16('r.passenger_count')} AS passenger_count, {_nn('r.trip_distance')} AS trip_distance,
  {_u16('r.RatecodeID')} AS rate_code_id, r.store_and_fwd_flag AS store_and_fwd_flag,
  {_u16('r.payment_type')} AS payment_type, {_nn('r.fare_amount')} AS fare_amount, {_nn('r.extra')} AS extra,
  {_nn('r.mta_tax')} AS mta_tax, {_nn('r.tip_amount')} AS tip_amount, {_nn('r.tolls_amount')} AS tolls_amount,
  {_nn('r.improvement_surcharge')} AS improvement_surcharge, {_nn('r.total_amount')} AS total_amount,
  {_nn('r.congestion_surcharge')} AS congestion_surcharge, {_nn('r.airport_fee')} AS airport_fee,
  CAST(NULL AS INTEGER) AS trip_type, CAST(NULL AS DOUBLE) AS ehail_fee,
  split_part(r.source_file, '.', 1) AS filename
FROM yellow_feed r {ZONE_JOINS.format(pu='PULocationID', do='DOLocationID')}
WHERE ends_with(r.source_file, '.parquet') AND coalesce({_year('r.source_file')} > 2010, false)
"""

GREEN_NORMALISE_SQL = f"""
SELECT 'green' AS car_type, {_u16('r.VendorID')} AS vendor_id,
  r.lpep_pickup_datetime AS pickup_datetime, r.lpep_dropoff_datetime AS dropoff_datetime,
  {_u16('r.PULocationID')} AS pickup_location_id, {_u16('r.DOLocationID')} AS dropoff_location_id,
  zp.borough AS pickup_borough, zd.borough AS dropoff_borough,
  {_u16('r.passenger_count')} AS passenger_count, {_nn('r.trip_distance')} AS trip_distance,
  {_u16('r.RatecodeID')} AS rate_code_id, r.store_and_fwd_flag AS store_and_fwd_flag,
  {_u16('r.payment_type')} AS payment_type, {_nn('r.fare_amount')} AS fare_amount, {_nn('r.extra')} AS extra,
  {_nn('r.mta_tax')} AS mta_tax, {_nn('r.tip_amount')} AS tip_amount, {_nn('r.tolls_amount')} AS tolls_amount,
  {_nn('r.improvement_surcharge')} AS improvement_surcharge, {_nn('r.total_amount')} AS total_amount,
  {_nn('r.congestion_surcharge')} AS congestion_surcharge, CAST(NULL AS DOUBLE) AS airport_fee,
  {_u16('r.trip_type')} AS trip_type, {_nn('r.ehail_fee')} AS ehail_fee,
  split_part(r.source_file, '.', 1) AS filename
FROM green_feed r {ZONE_JOINS.format(pu='PULocationID', do='DOLocationID')}
WHERE ends_with(r.source_file, '.parquet')
"""

FHV_NORMALISE_SQL = f"""
SELECT coalesce(b.hvfhs_license_num, 'other') AS hvfhs_license_num, coalesce(b.company, 'other') AS company,
  r.dispatching_base_num AS dispatching_base_num, r.Affiliated_base_number AS originating_base_num,
  CAST(NULL AS TIMESTAMP) AS request_datetime, CAST(NULL AS TIMESTAMP) AS on_scene_datetime,
  r.pickup_datetime AS pickup_datetime, r.dropOff_datetime AS dropoff_datetime,
  {_u16('r.PUlocationID')} AS pickup_location_id, {_u16('r.DOlocationID')} AS dropoff_location_id,
  zp.borough AS pickup_borough, zd.borough AS dropoff_borough,
  CAST(NULL AS DOUBLE) AS trip_miles, CAST(NULL AS BIGINT) AS trip_time, CAST(NULL AS DOUBLE) AS base_passenger_fare,
  CAST(NULL AS DOUBLE) AS tolls, CAST(NULL AS DOUBLE) AS black_car_fund, CAST(NULL AS DOUBLE) AS sales_tax,
  CAST(NULL AS DOUBLE) AS congestion_surcharge, CAST(NULL AS DOUBLE) AS airport_fee, CAST(NULL AS DOUBLE) AS tips,
  CAST(NULL AS DOUBLE) AS driver_pay, CAST(NULL AS VARCHAR) AS shared_request, CAST(NULL AS VARCHAR) AS shared_match,
  CAST(NULL AS VARCHAR) AS access_a_ride, CAST(NULL AS VARCHAR) AS wav_request, CAST(NULL AS VARCHAR) AS wav_match,
  {_u16('r.SR_Flag')} AS legacy_shared_ride, split_part(r.source_file, '.', 1) AS filename
FROM fhv_feed r {ZONE_JOINS.format(pu='PUlocationID', do='DOlocationID')} {BASE_JOIN}
WHERE ends_with(r.source_file, '.parquet')
"""

FHVHV_NORMALISE_SQL = f"""
SELECT r.hvfhs_license_num AS hvfhs_license_num, coalesce(b.company, 'other') AS company,
  r.dispatching_base_num AS dispatching_base_num, r.originating_base_num AS originating_base_num,
  r.request_datetime AS request_datetime, r.on_scene_datetime AS on_scene_datetime,
  r.pickup_datetime AS pickup_datetime, r.dropoff_datetime AS dropoff_datetime,
  CAST(r.PULocationID AS INTEGER) AS pickup_location_id, CAST(r.DOLocationID AS INTEGER) AS dropoff_location_id,
  zp.borough AS pickup_borough, zd.borough AS dropoff_borough,
  {_nn('r.trip_miles')} AS trip_miles, r.trip_time AS trip_time, {_nn('r.base_passenger_fare')} AS base_passenger_fare,
  {_nn('r.tolls')} AS tolls, {_nn('r.bcf')} AS black_car_fund, {_nn('r.sales_tax')} AS sales_tax,
  {_nn('r.congestion_surcharge')} AS congestion_surcharge, {_nn('r.airport_fee')} AS airport_fee,
  {_nn('r.tips')} AS tips, {_nn('r.driver_pay')} AS driver_pay,
  r.shared_request_flag AS shared_request, r.shared_match_flag AS shared_match,
  r.access_a_ride_flag AS access_a_ride, r.wav_request_flag AS wav_request, r.wav_match_flag AS wav_match,
  CAST(NULL AS INTEGER) AS legacy_shared_ride, split_part(r.source_file, '.', 1) AS filename
FROM fhvhv_feed r {ZONE_JOINS.format(pu='PULocationID', do='DOLocationID')} {BASE_JOIN}
WHERE ends_with(r.source_file, '.parquet')
"""

# The four normalisers as CTEs named <feed>_n, for report SQL to build on.
NORMALISED_CTES = (
    f"fhv_n AS ({FHV_NORMALISE_SQL}), fhvhv_n AS ({FHVHV_NORMALISE_SQL}), "
    f"green_n AS ({GREEN_NORMALISE_SQL}), yellow_n AS ({YELLOW_NORMALISE_SQL})"
)

# All four normalisers over the columns every fact table has, with a feed column.
ALL_TRIPS_CTE = (
    "all_trips AS ("
    + " UNION ALL ".join(
        f"SELECT '{f}' AS feed, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, "
        f"pickup_borough, dropoff_borough, filename FROM {f}_n"
        for f in ("fhv", "fhvhv", "green", "yellow")
    )
    + ")"
)
