"""Typed shapes of the warehouse tables.

Spark has no unsigned integers: 8-bit unsigned columns widen to ``short``,
16-bit to ``int`` and 32-bit to ``bigint``; range checks live in
:mod:`tripyard.functions.casts`.  Trip times are wall-clock ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T


def struct_of(spec: str, required: tuple[str, ...] = ()) -> T.StructType:
    """StructType of ``name type, ...`` text; ``required`` names the non-nullable columns."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()], name not in required))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "smallint": T.ShortType(),
    "tinyint": T.ByteType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}

FHV_TRIPS_DDL = (
    "hvfhs_license_num string, company string, dispatching_base_num string, originating_base_num string, "
    "request_datetime timestamp_ntz, on_scene_datetime timestamp_ntz, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, pickup_location_id int, dropoff_location_id int, pickup_borough string, "
    "dropoff_borough string, trip_miles double, trip_time bigint, base_passenger_fare double, tolls double, "
    "black_car_fund double, sales_tax double, congestion_surcharge double, airport_fee double, tips double, "
    "driver_pay double, shared_request string, shared_match string, access_a_ride string, wav_request string, "
    "wav_match string, legacy_shared_ride int, filename string"
)

TAXI_TRIPS_DDL = (
    "car_type string, vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "pickup_location_id int, dropoff_location_id int, pickup_borough string, dropoff_borough string, "
    "passenger_count int, trip_distance double, rate_code_id int, store_and_fwd_flag string, payment_type int, "
    "fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double, airport_fee double, "
    "trip_type int, ehail_fee double, filename string"
)

TAXI_ZONES_DDL = "location_id int, borough string, zone string, service_zone string"

WEATHER_DDL = (
    "observation_date date, average_wind_speed float, precipitation float, snowfall float, snow_depth float, "
    "max_temperature smallint, min_temperature tinyint"
)

# Columns that the table definitions declare NOT NULL.
FHV_TRIPS_REQUIRED = ("hvfhs_license_num", "company", "pickup_datetime", "dropoff_datetime", "filename")
TAXI_TRIPS_REQUIRED = ("car_type", "pickup_datetime", "dropoff_datetime", "filename")

FHV_TRIPS = struct_of(FHV_TRIPS_DDL, FHV_TRIPS_REQUIRED)
TAXI_TRIPS = struct_of(TAXI_TRIPS_DDL, TAXI_TRIPS_REQUIRED)
TAXI_ZONES = struct_of(TAXI_ZONES_DDL, ("location_id", "borough"))
WEATHER = struct_of(WEATHER_DDL, ("observation_date",))

# Fact table name to (schema, sort columns within a source file).
FACTS = {
    "fhv_trips": (FHV_TRIPS, ("company", "pickup_datetime")),
    "taxi_trips": (TAXI_TRIPS, ("car_type", "pickup_datetime")),
}


def ddl_of(schema: T.StructType) -> str:
    """``name type, ...`` text of a schema, for CREATE TABLE and readers."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
