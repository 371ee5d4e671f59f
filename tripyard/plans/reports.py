"""Reports over the normalised trips of the four feeds.

Every report is a job ``(spark, data_dir) -> DataFrame`` that reads the raw
tables of ``data_dir`` and declares one plan.  The pattern is the same
throughout: a pruned scan of each feed, the normaliser's expressions for just
the needed columns, a partial (map-side) aggregation, one shuffle of partial
aggregates, and windows only over those aggregates, whose size is bounded by
months, zones and companies rather than by trips.  Hot keys such as a busy
zone or base are absorbed by the partial aggregation before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.files import file_month, file_year
from tripyard.functions.timefn import day_of_week_iso, month_index, month_start
from tripyard.functions.weather import metric_weather_columns
from tripyard.operators.lookups import company_licences
from tripyard.plans.trips import TripSource

TAXI_FEEDS = ("green", "yellow")
FOR_HIRE_FEEDS = ("fhv", "fhvhv")


def _count() -> Column:
    return F.count(F.lit(1))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _feeds(src: TripSource, feeds: tuple[str, ...], columns: list[str]) -> DataFrame:
    """Union of feed-specific fact columns, with a ``feed`` column first."""
    return _union([src.normalised(f, columns).select(F.lit(f).alias("feed"), *columns) for f in feeds])


def _share_of(total_by: list[str], value: str = "trips") -> Column:
    return F.col(value) / F.sum(value).over(Window.partitionBy(*total_by))


# Trip counts ---------------------------------------------------------------


def trips_per_pickup_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips per pickup borough; unknown or missing zones form the NULL group."""
    src = TripSource(spark, data_dir)
    return src.normalised("yellow", ["pickup_borough"]).groupBy("pickup_borough").agg(_count().alias("trips"))


def trips_by_feed_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of every feed per pickup borough."""
    src = TripSource(spark, data_dir)
    return src.all_trips(["pickup_borough"]).groupBy("feed", "pickup_borough").agg(_count().alias("trips"))


def _trips_per_file_month(src: TripSource) -> DataFrame:
    """Trips per feed, source file and pickup month.

    File names have low cardinality, so parsing their year and month on these
    groups instead of on every trip costs almost nothing.
    """
    t = src.all_trips(["pickup_datetime", "filename"])
    return t.groupBy("feed", "filename", month_start(F.col("pickup_datetime")).alias("month")).agg(
        _count().alias("trips")
    )


def monthly_trips_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per feed and pickup month, and how many came in a later month's file."""
    per = _trips_per_file_month(TripSource(spark, data_dir))
    pickup_ym = month_index(F.year("month"), F.month("month"))
    file_ym = month_index(file_year("filename"), file_month("filename"))
    return per.groupBy("feed", "month").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.coalesce(F.sum(F.when(pickup_ym < file_ym, F.col("trips"))), F.lit(0)).cast("bigint").alias("late_trips"),
    )


def monthly_company_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips per month and company with the company's share of the month."""
    src = TripSource(spark, data_dir)
    t = _feeds(src, FOR_HIRE_FEEDS, ["company", "pickup_datetime"])
    per = t.groupBy(month_start(F.col("pickup_datetime")).alias("month"), "company").agg(_count().alias("trips"))
    return per.withColumn("share", _share_of(["month"]))


def company_market_share_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-volume trips per month and reported licence, with share and tie-sharing rank."""
    src = TripSource(spark, data_dir)
    t = src.normalised("fhvhv", ["hvfhs_license_num", "pickup_datetime"])
    per = t.groupBy(month_start(F.col("pickup_datetime")).alias("month"), "hvfhs_license_num").agg(
        _count().alias("trips")
    )
    by_month = Window.partitionBy("month")
    return per.select(
        "month",
        "hvfhs_license_num",
        "trips",
        (F.col("trips") / F.sum("trips").over(by_month)).alias("share"),
        F.rank().over(by_month.orderBy(F.col("trips").desc())).cast("int").alias("rank"),
    )


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between pickup and drop-off boroughs over all feeds."""
    src = TripSource(spark, data_dir)
    return (
        src.all_trips(["pickup_borough", "dropoff_borough"])
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(_count().alias("trips"))
    )


def top_routes_per_month(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` most travelled zone-to-zone routes per feed and month (ties kept)."""
    src = TripSource(spark, data_dir)
    t = src.all_trips(["pickup_datetime", "pickup_location_id", "dropoff_location_id"]).where(
        F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
    )
    routes = t.groupBy(
        "feed", month_start(F.col("pickup_datetime")).alias("month"), "pickup_location_id", "dropoff_location_id"
    ).agg(_count().alias("trips"))
    ranked = routes.withColumn(
        "rank", F.rank().over(Window.partitionBy("feed", "month").orderBy(F.col("trips").desc())).cast("int")
    )
    return ranked.where(F.col("rank") <= top)


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per feed by ISO weekday (1 = Monday) and wall-clock hour of pickup."""
    src = TripSource(spark, data_dir)
    t = src.all_trips(["pickup_datetime"])
    return t.groupBy(
        "feed",
        day_of_week_iso(F.col("pickup_datetime")).cast("int").alias("day_of_week"),
        F.hour("pickup_datetime").cast("int").alias("hour"),
    ).agg(_count().alias("trips"))


def top_zones_per_borough(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` busiest pickup zones of each borough over all feeds (ties kept)."""
    src = TripSource(spark, data_dir)
    t = src.all_trips(["pickup_borough", "pickup_location_id"]).where(F.col("pickup_borough").isNotNull())
    per = t.groupBy("pickup_borough", "pickup_location_id").agg(_count().alias("trips"))
    ranked = per.withColumn(
        "rank", F.rank().over(Window.partitionBy("pickup_borough").orderBy(F.col("trips").desc())).cast("int")
    ).where(F.col("rank") <= top)
    zones = (
        src.zones.df.select(F.col("location_id").cast("int").alias("_zone_id"), F.col("zone").cast("string"))
    )
    return ranked.join(zones, ranked["pickup_location_id"] == zones["_zone_id"], "left").select(
        "pickup_borough", "pickup_location_id", "zone", "trips", "rank"
    )


def _monthly_feed_trips(src: TripSource) -> DataFrame:
    t = src.all_trips(["pickup_datetime"])
    return t.groupBy("feed", month_start(F.col("pickup_datetime")).alias("month")).agg(_count().alias("trips"))


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips per feed with the previous calendar month's trips and the growth."""
    per = _monthly_feed_trips(TripSource(spark, data_dir))
    w = Window.partitionBy("feed").orderBy("month")
    prev_month, prev_trips = F.lag("month").over(w), F.lag("trips").over(w)
    out = per.select(
        "feed",
        "month",
        "trips",
        F.when(prev_month == F.add_months(F.col("month"), -1), prev_trips).alias("prev_trips"),
    )
    return out.withColumn("growth", (F.col("trips") - F.col("prev_trips")) / F.col("prev_trips"))


def cumulative_trips_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips per feed with the running total up to each month."""
    per = _monthly_feed_trips(TripSource(spark, data_dir))
    w = Window.partitionBy("feed").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("cumulative_trips", F.sum("trips").over(w))


def zone_daily_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone and day over all feeds, with the high-volume part."""
    src = TripSource(spark, data_dir)
    t = src.all_trips(["pickup_location_id", "pickup_datetime"]).where(F.col("pickup_location_id").isNotNull())
    return t.groupBy("pickup_location_id", F.to_date("pickup_datetime").alias("pickup_date")).agg(
        _count().alias("trips"), _count_if(F.col("feed") == "fhvhv").alias("hv_trips")
    )


def fhv_base_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fhv trips per dispatching base, compared exactly, with the base's share."""
    src = TripSource(spark, data_dir)
    t = src.normalised("fhv", ["dispatching_base_num", "pickup_datetime"])
    per = t.groupBy("dispatching_base_num", month_start(F.col("pickup_datetime")).alias("month")).agg(
        _count().alias("trips")
    )
    return per.withColumn("share", _share_of(["month"]))


def daily_feed_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips per feed and each feed's share of the day."""
    src = TripSource(spark, data_dir)
    t = src.all_trips(["pickup_datetime"])
    per = t.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "feed").agg(_count().alias("trips"))
    return per.withColumn("share", _share_of(["pickup_date"]))


def trip_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per feed and month with the mean and longest plausible duration in minutes."""
    src = TripSource(spark, data_dir)
    t = src.all_trips(["pickup_datetime", "dropoff_datetime"])
    minutes = F.timestamp_diff("MICROSECOND", F.col("pickup_datetime"), F.col("dropoff_datetime")) / 6e7
    plausible = F.when((minutes > 0) & (minutes <= 1440), minutes)
    return t.groupBy("feed", month_start(F.col("pickup_datetime")).alias("month")).agg(
        _count().alias("trips"),
        F.count(plausible).alias("plausible_trips"),
        F.avg(plausible).alias("avg_minutes"),
        F.max(plausible).alias("max_minutes"),
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per feed by how many months after the trip their file delivered them."""
    per = _trips_per_file_month(TripSource(spark, data_dir))
    fy, fm = file_year("filename"), file_month("filename")
    lag = month_index(fy, fm) - month_index(F.year("month"), F.month("month"))
    return (
        per.where(fy.isNotNull() & fm.isNotNull())
        .groupBy("feed", lag.cast("int").alias("lag_months"))
        .agg(F.sum("trips").cast("bigint").alias("rows"))
    )


# Money ------------------------------------------------------------------------


def fare_per_mile_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average taxi fare per mile by car type and pickup borough."""
    src = TripSource(spark, data_dir)
    t = _union(
        [src.normalised(f, ["car_type", "pickup_borough", "trip_distance", "fare_amount"]) for f in TAXI_FEEDS]
    ).where((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0))
    return (
        t.groupBy("car_type", "pickup_borough")
        .agg(
            _count().alias("trips"),
            F.sum("fare_amount").alias("total_fare"),
            F.sum("trip_distance").alias("total_miles"),
        )
        .withColumn("fare_per_mile", F.col("total_fare") / F.col("total_miles"))
    )


def tip_rate_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip rate of taxi trips by car type and payment type."""
    src = TripSource(spark, data_dir)
    t = _union(
        [src.normalised(f, ["car_type", "payment_type", "fare_amount", "tip_amount"]) for f in TAXI_FEEDS]
    ).where((F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull())
    return (
        t.groupBy("car_type", "payment_type")
        .agg(
            _count().alias("trips"),
            F.sum("tip_amount").alias("total_tip"),
            F.sum("fare_amount").alias("total_fare"),
            _count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
        )
        .select(
            "car_type",
            "payment_type",
            "trips",
            "total_tip",
            "total_fare",
            (F.col("total_tip") / F.col("total_fare")).alias("tip_rate"),
            "tipped_trips",
        )
    )


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport trips and fees per month for the feeds that charge an airport fee."""
    src = TripSource(spark, data_dir)
    t = _feeds(src, ("yellow", "fhvhv"), ["pickup_datetime", "airport_fee"]).where(F.col("airport_fee") > 0)
    return t.groupBy("feed", month_start(F.col("pickup_datetime")).alias("month")).agg(
        _count().alias("airport_trips"), F.sum("airport_fee").alias("airport_fees")
    )


def congestion_surcharge_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion surcharges per feed and month."""
    src = TripSource(spark, data_dir)
    t = _feeds(src, ("fhvhv", "green", "yellow"), ["pickup_datetime", "congestion_surcharge"])
    return t.groupBy("feed", month_start(F.col("pickup_datetime")).alias("month")).agg(
        _count().alias("trips"),
        _count_if(F.col("congestion_surcharge") > 0).alias("charged_trips"),
        F.coalesce(F.sum("congestion_surcharge"), F.lit(0.0)).alias("surcharge_total"),
    )


def hv_driver_pay_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of high-volume passenger fares paid to drivers, per licence and month."""
    src = TripSource(spark, data_dir)
    t = src.normalised(
        "fhvhv", ["hvfhs_license_num", "pickup_datetime", "base_passenger_fare", "driver_pay", "tips"]
    ).where((F.col("base_passenger_fare") > 0) & F.col("driver_pay").isNotNull())
    return (
        t.groupBy("hvfhs_license_num", month_start(F.col("pickup_datetime")).alias("month"))
        .agg(
            _count().alias("trips"),
            F.sum("base_passenger_fare").alias("fares"),
            F.sum("driver_pay").alias("driver_pay"),
            F.sum("tips").alias("tips"),
        )
        .withColumn("pay_share", F.col("driver_pay") / F.col("fares"))
    )


def _flag_rate(spark: SparkSession, data_dir: str, request: str, match: str, names: tuple[str, str, str]) -> DataFrame:
    src = TripSource(spark, data_dir)
    t = src.normalised("fhvhv", ["hvfhs_license_num", "pickup_datetime", request, match])
    asked, served = F.col(request) == "Y", F.col(match) == "Y"
    requests, matched, rate = names
    per = t.groupBy("hvfhs_license_num", month_start(F.col("pickup_datetime")).alias("month")).agg(
        _count_if(asked).alias(requests),
        _count_if(asked & served).alias(matched),
        _count_if(served & ~F.coalesce(asked, F.lit(False))).alias("unrequested"),
    )
    return per.where(F.col(requests) > 0).withColumn(rate, F.col(matched) / F.col(requests))


def shared_ride_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of shared-ride requests that were matched, per licence and month."""
    out = _flag_rate(spark, data_dir, "shared_request", "shared_match", ("requests", "matched", "match_rate"))
    return out.select("hvfhs_license_num", "month", "requests", "matched", "match_rate")


def wav_fulfilment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of wheelchair-accessible requests served by such a vehicle, per licence and month."""
    out = _flag_rate(spark, data_dir, "wav_request", "wav_match", ("requests", "fulfilled", "fulfilment_rate"))
    return out.select(
        "hvfhs_license_num",
        "month",
        "requests",
        "fulfilled",
        F.col("unrequested").alias("unrequested_wav"),
        "fulfilment_rate",
    )


def pickup_wait_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean seconds from request to vehicle arrival and to pickup, per company and month."""
    src = TripSource(spark, data_dir)
    t = src.normalised("fhvhv", ["company", "request_datetime", "on_scene_datetime", "pickup_datetime"])
    arrival = F.timestamp_diff("MICROSECOND", F.col("request_datetime"), F.col("on_scene_datetime")) / 1e6
    to_pickup = F.timestamp_diff("MICROSECOND", F.col("request_datetime"), F.col("pickup_datetime")) / 1e6
    arrival_ok = F.when(arrival >= 0, arrival)
    pickup_ok = F.when(to_pickup >= 0, to_pickup)
    return t.groupBy("company", month_start(F.col("pickup_datetime")).alias("month")).agg(
        _count().alias("trips"),
        F.count(arrival_ok).alias("arrival_trips"),
        F.avg(arrival_ok).alias("avg_arrival_wait_s"),
        F.count(pickup_ok).alias("pickup_trips"),
        F.avg(pickup_ok).alias("avg_pickup_wait_s"),
    )


def revenue_by_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi revenue, fares and tips per car type, pickup borough and month."""
    src = TripSource(spark, data_dir)
    cols = ["car_type", "pickup_borough", "pickup_datetime", "total_amount", "fare_amount", "tip_amount"]
    t = _union([src.normalised(f, cols) for f in TAXI_FEEDS])
    return t.groupBy("car_type", "pickup_borough", month_start(F.col("pickup_datetime")).alias("month")).agg(
        _count().alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("fare_amount").alias("fares"),
        F.sum("tip_amount").alias("tips"),
    )


def fare_component_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi rows per file whose total differs from the sum of its charged parts by over a cent."""
    src = TripSource(spark, data_dir)
    parts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge"]
    cols = ["filename", "total_amount", "airport_fee", "ehail_fee", *parts]
    t = _feeds(src, TAXI_FEEDS, cols)
    extra_fee = F.when(F.col("feed") == "yellow", F.col("airport_fee")).otherwise(F.col("ehail_fee"))
    component_sum = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0.0)) for c in parts]) + F.coalesce(
        extra_fee, F.lit(0.0)
    )
    bad = F.col("total_amount").isNull() | (F.abs(F.col("total_amount") - component_sum) > 0.01)
    return t.groupBy("feed", "filename").agg(_count().alias("rows"), _count_if(bad).alias("mismatched"))


def speed_outliers(spark: SparkSession, data_dir: str, max_mph: float = 100.0) -> DataFrame:
    """Rows per file whose implied average speed exceeds ``max_mph``."""
    src = TripSource(spark, data_dir)
    distance_of = {"yellow": "trip_distance", "green": "trip_distance", "fhvhv": "trip_miles"}
    t = _union(
        [
            src.normalised(f, ["filename", "pickup_datetime", "dropoff_datetime", d]).select(
                F.lit(f).alias("feed"), "filename", "pickup_datetime", "dropoff_datetime", F.col(d).alias("distance")
            )
            for f, d in distance_of.items()
        ]
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("pickup_datetime"), F.col("dropoff_datetime")) / 3.6e9
    mph = F.try_divide("distance", hours)
    out = t.where((F.col("distance") > 0) & (hours > 0) & (mph > max_mph))
    return out.groupBy("filename", "feed").agg(_count().alias("outliers"), F.max(mph).alias("max_mph"))


# Weather ---------------------------------------------------------------------


def daily_weather_means(weather: DataFrame) -> DataFrame:
    """One row per date: the mean of each metric measure over that date's rows."""
    metric = weather.select("observation_date", *metric_weather_columns())
    measures = [c for c in metric.columns if c != "observation_date"]
    return metric.groupBy("observation_date").agg(*[F.avg(c).alias(c) for c in measures])


def daily_trips_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips of all feeds with that day's weather in metric units."""
    src = TripSource(spark, data_dir)
    daily = src.all_trips(["pickup_datetime"]).groupBy(F.to_date("pickup_datetime").alias("trip_date")).agg(
        _count().alias("trips")
    )
    w = daily_weather_means(src.tables.weather)
    return daily.join(w, daily["trip_date"] == w["observation_date"], "left").select(
        "trip_date", "trips", "prec_cm", "snowfall_mm", "avg_wind_ms", "max_temperature_tenth_celsius"
    )


def weather_impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily trips per feed on snowy, wet, dry and unrecorded days."""
    src = TripSource(spark, data_dir)
    daily = src.all_trips(["pickup_datetime"]).groupBy("feed", F.to_date("pickup_datetime").alias("trip_date")).agg(
        _count().alias("trips")
    )
    w = daily_weather_means(src.tables.weather)
    day_class = (
        F.when(F.col("snowfall_mm") > 0, "snow")
        .when(F.col("prec_cm") > 0, "wet")
        .when(F.col("prec_cm") == 0, "dry")
        .otherwise("unknown")
    )
    joined = daily.join(w, daily["trip_date"] == w["observation_date"], "left")
    return (
        joined.groupBy("feed", day_class.alias("day_class"))
        .agg(_count().alias("days"), F.sum("trips").alias("trips"))
        .withColumn("avg_trips_per_day", F.col("trips") / F.col("days"))
    )


def weather_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days between the first and last observation with zero or several rows."""
    weather = TripSource(spark, data_dir).tables.weather
    per_day = weather.groupBy("observation_date").agg(_count().alias("rows"))
    span = weather.agg(F.min("observation_date").alias("lo"), F.max("observation_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("observation_date"))
    return (
        calendar.join(per_day, "observation_date", "left")
        .select("observation_date", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
        .where(F.col("rows") != 1)
    )


# Lookups ---------------------------------------------------------------------


def licence_company_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-volume trips whose reported licence differs from their base company's licence."""
    src = TripSource(spark, data_dir)
    t = src.normalised("fhvhv", ["filename", "hvfhs_license_num", "company"])
    # At most one row per company of the checked base lookup, so it shares that size bound.
    licences = (company_licences(src.bases.df).withColumnRenamed("company", "_licensed_company"))
    joined = t.join(licences, t["company"] == licences["_licensed_company"], "left")
    bad = ~F.col("hvfhs_license_num").eqNullSafe(F.col("licence"))
    return joined.where(bad).groupBy("filename", "hvfhs_license_num", "company").agg(_count().alias("rows"))


def borough_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips per feed and pickup borough (NULL borough is a group), the base series for dashboards."""
    src = TripSource(spark, data_dir)
    t = src.all_trips(["pickup_borough", "pickup_datetime"])
    return t.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "feed", "pickup_borough").agg(
        _count().alias("trips")
    )
