"""One normaliser for the four trip feeds, each described as data.

A :class:`FeedSpec` states, for every column of the target fact table, where
its value comes from: a raw column copied or narrowed, a lookup, a constant,
the source file's stem, or NULL padding.  :func:`normalise` turns a spec into
one projection over a filtered scan and at most three broadcast joins, so a
feed is enriched in a single stage with no shuffle of trip rows.

Only the columns a caller asks for are built, and only the joins they need are
planned; reports that count trips per month never touch the lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard import schemas
from tripyard.functions.casts import UINT16_MAX, nan_to_null, strict_unsigned, typed_null
from tripyard.functions.files import YELLOW_LAST_EXCLUDED_YEAR, file_stem, file_year, is_parquet_name
from tripyard.operators.lookups import Dimension, with_boroughs, with_company


@dataclass(frozen=True)
class Rule:
    """Where one fact column comes from.

    kind is one of ``copy`` (raw column cast to the fact type, NaN to NULL for
    doubles), ``unsigned`` (strict 0..65535 integer), ``null``, ``const``,
    ``pickup_borough``, ``dropoff_borough``, ``company``, ``base_licence`` and
    ``stem``.
    """

    kind: str
    source: str | None = None


def copy(source: str) -> Rule:
    return Rule("copy", source)


def unsigned(source: str) -> Rule:
    return Rule("unsigned", source)


NULL = Rule("null")
STEM = Rule("stem")
PICKUP_BOROUGH = Rule("pickup_borough")
DROPOFF_BOROUGH = Rule("dropoff_borough")
COMPANY = Rule("company")
BASE_LICENCE = Rule("base_licence")


def const(value: str) -> Rule:
    return Rule("const", value)


@dataclass(frozen=True)
class FeedSpec:
    feed: str
    fact: str
    pickup_id: str
    dropoff_id: str
    rules: dict
    # Files of this feed are loaded only when the year in their name exceeds it.
    years_after: int | None = None

    @property
    def schema(self):
        return schemas.FACTS[self.fact][0]


_FHV_PADDED = (
    "request_datetime on_scene_datetime trip_miles trip_time base_passenger_fare tolls black_car_fund sales_tax "
    "congestion_surcharge airport_fee tips driver_pay shared_request shared_match access_a_ride wav_request wav_match"
).split()

FHV = FeedSpec(
    feed="fhv",
    fact="fhv_trips",
    pickup_id="PUlocationID",
    dropoff_id="DOlocationID",
    rules={
        "hvfhs_license_num": BASE_LICENCE,
        "company": COMPANY,
        "dispatching_base_num": copy("dispatching_base_num"),
        "originating_base_num": copy("Affiliated_base_number"),
        "pickup_datetime": copy("pickup_datetime"),
        "dropoff_datetime": copy("dropOff_datetime"),
        "pickup_location_id": unsigned("PUlocationID"),
        "dropoff_location_id": unsigned("DOlocationID"),
        "pickup_borough": PICKUP_BOROUGH,
        "dropoff_borough": DROPOFF_BOROUGH,
        **{c: NULL for c in _FHV_PADDED},
        "legacy_shared_ride": unsigned("SR_Flag"),
        "filename": STEM,
    },
)

FHVHV = FeedSpec(
    feed="fhvhv",
    fact="fhv_trips",
    pickup_id="PULocationID",
    dropoff_id="DOLocationID",
    rules={
        "hvfhs_license_num": copy("hvfhs_license_num"),
        "company": COMPANY,
        **{
            c: copy(c)
            for c in (
                "dispatching_base_num originating_base_num request_datetime on_scene_datetime pickup_datetime "
                "dropoff_datetime trip_miles trip_time base_passenger_fare tolls sales_tax congestion_surcharge "
                "airport_fee tips driver_pay"
            ).split()
        },
        "pickup_location_id": copy("PULocationID"),
        "dropoff_location_id": copy("DOLocationID"),
        "pickup_borough": PICKUP_BOROUGH,
        "dropoff_borough": DROPOFF_BOROUGH,
        "black_car_fund": copy("bcf"),
        "shared_request": copy("shared_request_flag"),
        "shared_match": copy("shared_match_flag"),
        "access_a_ride": copy("access_a_ride_flag"),
        "wav_request": copy("wav_request_flag"),
        "wav_match": copy("wav_match_flag"),
        "legacy_shared_ride": NULL,
        "filename": STEM,
    },
)


def _taxi_rules(car_type: str, time_prefix: str, padded: tuple[str, ...]) -> dict:
    rules = {
        "car_type": const(car_type),
        "vendor_id": unsigned("VendorID"),
        "pickup_datetime": copy(f"{time_prefix}_pickup_datetime"),
        "dropoff_datetime": copy(f"{time_prefix}_dropoff_datetime"),
        "pickup_location_id": unsigned("PULocationID"),
        "dropoff_location_id": unsigned("DOLocationID"),
        "pickup_borough": PICKUP_BOROUGH,
        "dropoff_borough": DROPOFF_BOROUGH,
        "passenger_count": unsigned("passenger_count"),
        "rate_code_id": unsigned("RatecodeID"),
        "payment_type": unsigned("payment_type"),
        "trip_type": unsigned("trip_type"),
        "filename": STEM,
    }
    for c in (
        "trip_distance store_and_fwd_flag fare_amount extra mta_tax tip_amount tolls_amount "
        "improvement_surcharge total_amount congestion_surcharge airport_fee ehail_fee"
    ).split():
        rules[c] = copy(c)
    for c in padded:
        rules[c] = NULL
    return rules


GREEN = FeedSpec(
    feed="green",
    fact="taxi_trips",
    pickup_id="PULocationID",
    dropoff_id="DOLocationID",
    rules=_taxi_rules("green", "lpep", ("airport_fee",)),
)

YELLOW = FeedSpec(
    feed="yellow",
    fact="taxi_trips",
    pickup_id="PULocationID",
    dropoff_id="DOLocationID",
    rules=_taxi_rules("yellow", "tpep", ("trip_type", "ehail_fee")),
    years_after=YELLOW_LAST_EXCLUDED_YEAR,
)

SPECS = {s.feed: s for s in (FHV, FHVHV, GREEN, YELLOW)}


def eligible(spec: FeedSpec, source_file: Column | None = None) -> Column:
    """Rows a load picks up: parquet source files, and for yellow only years after 2010.

    Only the file name decides; trip timestamps never do.
    """
    name = F.col("source_file") if source_file is None else source_file
    cond = is_parquet_name(name)
    if spec.years_after is not None:
        cond = cond & F.coalesce(file_year(name) > spec.years_after, F.lit(False))
    return cond


def oversized(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw rows with a zone id, code or count outside 0..65535, which no fact table can store.

    Plain comparisons on raw columns, so the Parquet scan skips every row group whose statistics allow none.
    """
    types = {f.name.lower(): f.dataType for f in raw.schema}
    sources = {rule.source for rule in spec.rules.values() if rule.kind == "unsigned"} | {spec.pickup_id, spec.dropoff_id}
    bad = F.lit(False)
    for name in sorted(sources):
        large = F.col(name) >= UINT16_MAX + 1
        if isinstance(types[name.lower()], T.FractionalType):
            # NaN, a missing value, compares as larger than infinity.
            large = large & (F.col(name) <= float("inf"))
        bad = bad | (F.col(name) <= -1) | large
    return raw.where(bad)


def _column(name: str, rule: Rule, data_type) -> Column:
    type_name = data_type.simpleString()
    if rule.kind == "copy":
        c = F.col(rule.source)
        if type_name == "double":
            return nan_to_null(c.cast("double")).alias(name)
        return c.cast(type_name).alias(name)
    if rule.kind == "unsigned":
        return strict_unsigned(F.col(rule.source), name, UINT16_MAX, type_name).alias(name)
    if rule.kind == "null":
        return typed_null(type_name).alias(name)
    if rule.kind == "const":
        return F.lit(rule.source).cast(type_name).alias(name)
    if rule.kind == "stem":
        return file_stem(F.col("source_file")).alias(name)
    if rule.kind in ("pickup_borough", "dropoff_borough", "company", "base_licence"):
        return F.col(rule.kind).cast(type_name).alias(name)
    raise ValueError(f"unknown rule {rule.kind} for {name}")


def normalise(
    raw: DataFrame,
    spec: FeedSpec,
    zones: Dimension | None = None,
    bases: Dimension | None = None,
    columns: list[str] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Raw feed rows to the fact shape of ``spec``.

    One output row per eligible input row, repeated rows included.  ``columns``
    selects fact columns (default: all, in table order); ``keep`` passes raw
    columns through unchanged after them, for reports that need a raw value.
    """
    schema = spec.schema
    wanted = list(columns) if columns is not None else schema.fieldNames()
    kinds = {spec.rules[c].kind for c in wanted}
    df = raw.where(eligible(spec))
    need_pu, need_do = "pickup_borough" in kinds, "dropoff_borough" in kinds
    if need_pu or need_do:
        if zones is None:
            raise ValueError("borough columns need the zone lookup")
        df = with_boroughs(
            df,
            zones,
            F.col(spec.pickup_id) if need_pu else None,
            F.col(spec.dropoff_id) if need_do else None,
        )
    if kinds & {"company", "base_licence"}:
        if bases is None:
            raise ValueError("company columns need the base affiliations")
        df = with_company(df, bases)
    exprs = [_column(c, spec.rules[c], schema[c].dataType) for c in wanted]
    return df.select(*exprs, *[F.col(k) for k in (keep or [])])
