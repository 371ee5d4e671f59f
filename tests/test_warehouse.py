"""Laws of the warehouse loads: nothing lost, nothing doubled, reruns change nothing."""

from __future__ import annotations

import datetime as dt
import glob
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripyard.operators.lookups import checked_dimension
from tripyard.plans import warehouse as W
from tripyard.plans.trips import TripSource


def _per_file(df, name="rows"):
    return {r["filename"]: r[name] for r in df.groupBy("filename").agg(F.count(F.lit(1)).alias(name)).collect()}


@pytest.mark.parametrize("fact", ["fhv_trips", "taxi_trips"])
def test_fact_load_keeps_every_row_and_reruns_identically(spark, sf0001, fact):
    src = TripSource(spark, sf0001)
    wh = W.Warehouse.fresh(spark, "test-facts")
    wh.create()
    rows = None
    for feed in W.FEEDS_OF_FACT[fact]:
        part = src.normalised(feed)
        rows = part if rows is None else rows.unionByName(part)
    wh.write_fact(fact, rows)
    first = sorted(map(tuple, wh.table(fact).collect()), key=repr)
    loaded, rejected, given = _per_file(wh.table(fact)), _per_file(wh.table(f"{fact}_rejected")), _per_file(rows)
    for stem, n in given.items():
        assert loaded.get(stem, 0) + rejected.get(stem, 0) == n, stem
    assert wh.table(fact).where(F.col("pickup_datetime").isNull() | F.col("dropoff_datetime").isNull()).count() == 0
    micros = wh.table(fact).select(F.extract(F.lit("SECOND"), "pickup_datetime").alias("s")).collect()
    assert all(r.s is None or (r.s * 1000) % 1 == 0 for r in micros)
    wh.write_fact(fact, rows)
    assert sorted(map(tuple, wh.table(fact).collect()), key=repr) == first
    assert wh.table(fact).columns == W.schemas.FACTS[fact][0].fieldNames()


def test_fact_files_are_sorted_by_the_table_key(spark, sf0001):
    src = TripSource(spark, sf0001)
    wh = W.Warehouse.fresh(spark, "test-sorted")
    wh.create()
    wh.write_fact("fhv_trips", src.normalised("fhvhv").unionByName(src.normalised("fhv")))
    files = glob.glob(f"{wh.path('fhv_trips').replace('file:', '')}/filename=*/*.parquet")
    assert files
    for f in files:
        t = pq.read_table(f, columns=["company", "pickup_datetime"]).to_pylist()
        keys = [(r["company"], r["pickup_datetime"]) for r in t]
        assert keys == sorted(keys), f


def test_a_month_split_into_several_files_keeps_their_key_ranges_apart(spark, sf0001):
    src = TripSource(spark, sf0001)
    wh = W.Warehouse.fresh(spark, "test-split")
    wh.create()
    rows = src.normalised("fhvhv")
    stem = rows.groupBy("filename").count().orderBy(F.desc("count")).first().filename
    # Without merging, the month goes to as many tasks as there are shuffle partitions.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        wh.write_fact("fhv_trips", rows.where(F.col("filename") == stem))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = glob.glob(f"{wh.path('fhv_trips').replace('file:', '')}/filename=*/*.parquet")
    assert len(files) > 1
    held = [[(r["company"], r["pickup_datetime"]) for r in pq.read_table(f, columns=["company", "pickup_datetime"]).to_pylist()] for f in files]
    spans = sorted((min(keys), max(keys)) for keys in held)
    assert all(last <= first for (_, last), (first, _) in zip(spans, spans[1:]))


def test_milliseconds_truncate_on_the_wall_clock(spark):
    # Made-up trip inside a daylight-saving gap; the session zone must not move it.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        from tripyard.functions.timefn import truncate_to_millis

        cases = {
            dt.datetime(2021, 3, 14, 2, 30, 0, 123456): dt.datetime(2021, 3, 14, 2, 30, 0, 123000),
            dt.datetime(2019, 3, 13, 16, 25, 37): dt.datetime(2019, 3, 13, 16, 25, 37),
            dt.datetime(2019, 3, 13, 16, 25, 59, 999999): dt.datetime(2019, 3, 13, 16, 25, 59, 999000),
        }
        df = spark.createDataFrame([(k,) for k in cases], "t timestamp_ntz")
        got = df.select("t", truncate_to_millis(F.col("t")).alias("ms")).collect()
        assert {r.t: r.ms for r in got} == cases
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_warehouse_load_law_and_second_run_is_empty(spark, sf0001):
    src = TripSource(spark, sf0001)
    wh = W.Warehouse.fresh(spark, "test-run")
    ledger = wh.run(src).collect()
    assert ledger, "the first run loads the pending files"
    for feed in ("fhv", "fhvhv", "green", "yellow"):
        counts = {
            r["source_file"]: r["n"]
            for r in src.tables.feed(feed).groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).collect()
        }
        for row in (r for r in ledger if r.feed == feed):
            assert row.rows_loaded + row.rows_rejected == counts.get(row.file_name, 0), row
    before = sorted(map(tuple, wh.file_counts().collect()))
    assert wh.run(src).count() == 0
    assert sorted(map(tuple, wh.file_counts().collect())) == before


def test_stopped_load_resumes_without_duplicates(spark, sf0001):
    src = TripSource(spark, sf0001)
    clean = W.Warehouse.fresh(spark, "test-clean")
    clean.run(src)
    expected = sorted(map(tuple, clean.file_counts().collect()))

    broken = W.Warehouse.fresh(spark, "test-broken")
    calls = {"n": 0}

    def crash_on_third(files):
        calls["n"] += 1
        if calls["n"] == 3:
            raise RuntimeError("simulated crash after writing, before the ledger")

    with pytest.raises(RuntimeError):
        broken.run(src, files_per_batch=20, before_ledger=crash_on_third)
    broken.run(src, files_per_batch=20, max_batches=2)
    broken.run(src)
    assert broken.run(src).count() == 0
    assert sorted(map(tuple, broken.file_counts().collect())) == expected


def test_zone_dimension_rejects_repeated_ids(spark):
    wh = W.Warehouse.fresh(spark, "test-zones")
    wh.create()
    zones = spark.createDataFrame([(1, "EWR", "a"), (1, "Queens", "b")], "location_id int, borough string, zone string")
    with pytest.raises(ValueError, match="repeats"):
        wh.load_zones(zones)
    assert wh.table("taxi_zones").isEmpty()


def test_zone_dimension_keeps_values(spark, sf0001):
    out = W.zone_dimension_load(spark, sf0001)
    raw = spark.read.parquet(f"{sf0001}/zone_lookup.parquet")
    assert out.columns == ["location_id", "borough", "zone", "service_zone"]
    assert out.where("service_zone IS NOT NULL").count() == 0
    got = sorted((r.location_id, r.borough, r.zone) for r in out.collect())
    assert got == sorted((r.location_id, r.borough, r.zone) for r in raw.collect())


def test_weather_view_units(spark):
    wh = W.Warehouse.fresh(spark, "test-weather")
    wh.create()
    # Made-up observations chosen to hit each conversion exactly.
    rows = [
        (dt.date(2024, 1, 1), 10.0, 1.0, 2.0, 3.0, 86, 14),
        (dt.date(2024, 1, 2), None, None, None, None, None, 32),
    ]
    schema = "observation_date date, average_wind_speed float, precipitation float, snowfall float, snow_depth float, max_temperature smallint, min_temperature tinyint"
    wh.load_weather(spark.createDataFrame(rows, schema))
    view = {r.observation_date: r for r in wh.table("daily_weather_conditions").collect()}
    a = view[dt.date(2024, 1, 1)]
    assert math.isclose(a.prec_cm, 2.54) and math.isclose(a.avg_wind_ms, 4.469444444444444)
    assert math.isclose(a.snowfall_mm, 50.8) and math.isclose(a.snow_depth_mm, 76.2)
    assert a.max_temperature_tenth_celsius == 3.0 and a.min_temperature_tenth_celsius == -1.0
    b = view[dt.date(2024, 1, 2)]
    assert b.prec_cm is None and b.max_temperature_tenth_celsius is None and b.min_temperature_tenth_celsius == 0.0


def test_weather_rejects_out_of_range_temperature(spark):
    wh = W.Warehouse.fresh(spark, "test-weather-bad")
    wh.create()
    bad = spark.createDataFrame([(dt.date(2024, 1, 1), 300)], "observation_date date, max_temperature int")
    bad = bad.selectExpr("observation_date", "CAST(NULL AS FLOAT) AS average_wind_speed", "CAST(NULL AS FLOAT) AS precipitation",
                         "CAST(NULL AS FLOAT) AS snowfall", "CAST(NULL AS FLOAT) AS snow_depth", "max_temperature",
                         "CAST(0 AS TINYINT) AS min_temperature")
    with pytest.raises(Exception, match="out of range"):
        wh.load_weather(bad)


def test_reload_clears_rejects_that_no_longer_apply(spark, sf0001):
    src = TripSource(spark, sf0001)
    wh = W.Warehouse.fresh(spark, "test-rejects")
    wh.run(src)
    with_rejects = wh.table("fhv_trips_rejected").groupBy("filename").count().orderBy("filename").first()
    assert with_rejects is not None, "the sample data has rejected rows"
    stem = with_rejects.filename
    feed = "fhvhv" if stem.startswith("fhvhv_") else "fhv"
    file_name = f"{stem}.parquet"
    pickup, dropoff = ("pickup_datetime", "dropoff_datetime") if feed == "fhvhv" else ("pickup_datetime", "dropOff_datetime")
    clean = src.tables.feed(feed).where(F.col(pickup).isNotNull() & F.col(dropoff).isNotNull())
    if feed == "fhvhv":
        clean = clean.where((F.col("trip_time") >= 0) | F.col("trip_time").isNull())
    before = wh.table("fhv_trips").where(F.col("filename") == stem).count()
    wh.reload_file(src, W.SourceFile(file_name, stem, feed), clean)
    assert wh.table("fhv_trips_rejected").where(F.col("filename") == stem).count() == 0
    assert wh.table("fhv_trips").where(F.col("filename") == stem).count() == before
    others = wh.table("fhv_trips_rejected").where(F.col("filename") != stem).count()
    assert others == wh.table("fhv_trips_quarantine").where("reason IS NOT NULL AND filename <> '%s'" % stem).count()


def test_reload_with_every_row_rejected_leaves_no_old_rows(spark, sf0001):
    src = TripSource(spark, sf0001)
    wh = W.Warehouse.fresh(spark, "test-all-rejected")
    wh.create()
    wh.write_fact("taxi_trips", src.normalised("green"))
    stem = wh.table("taxi_trips").select("filename").orderBy("filename").first().filename
    file_name = f"{stem}.parquet"
    others = wh.table("taxi_trips").where(F.col("filename") != stem).count()
    # The same month again, but every made-up row now lacks its drop-off time.
    broken = src.tables.feed("green").withColumn("lpep_dropoff_datetime", F.lit(None).cast("timestamp_ntz"))
    wh.reload_file(src, W.SourceFile(file_name, stem, "green"), broken)
    assert wh.table("taxi_trips").where(F.col("filename") == stem).count() == 0
    assert wh.table("taxi_trips_rejected").where(F.col("filename") == stem).count() > 0
    assert wh.table("taxi_trips").where(F.col("filename") != stem).count() == others


def test_time_range_reads_only_overlapping_files(spark, sf0001):
    import datetime as dt

    src = TripSource(spark, sf0001)
    wh = W.Warehouse.fresh(spark, "test-range")
    wh.run(src)
    start, end = dt.datetime(2021, 3, 1), dt.datetime(2021, 3, 8)
    got = wh.trips_between("taxi_trips", start, end)
    everything = wh.table("taxi_trips").where((F.col("pickup_datetime") >= start) & (F.col("pickup_datetime") < end))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, everything.collect()), key=repr)
    assert got.count() > 0
    files_read = {r.filename for r in got.select("filename").distinct().collect()}
    all_files = {r.filename for r in wh.table("taxi_trips").select("filename").distinct().collect()}
    assert files_read < all_files
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partition" in plan.lower()


def _one_month(spark, sf0001, purpose):
    src = TripSource(spark, sf0001)
    wh = W.Warehouse.fresh(spark, purpose)
    wh.create()
    raw = src.tables.feed("green")
    name = raw.where(F.col("source_file").endswith(".parquet")).select(F.min("source_file")).first()[0]
    return src, wh, W.SourceFile(name, name.removesuffix(".parquet"), "green"), raw.where(F.col("source_file") == name)


def test_failed_reload_keeps_the_old_rows_and_is_done_again(spark, sf0001):
    src, wh, month, raw = _one_month(spark, sf0001, "test-failed-reload")
    wh.reload_file(src, month, raw)
    before = sorted(map(repr, wh.table("taxi_trips").collect()))
    assert before
    with pytest.raises(Exception):
        wh.reload_file(src, month, raw.withColumn("VendorID", F.lit(-1).cast("bigint")))
    assert sorted(map(repr, wh.table("taxi_trips").collect())) == before
    latest = wh.table("load_ledger").orderBy(F.desc("load_number")).first()
    assert latest.file_name == month.file_name and latest.rows_loaded is None


def test_files_with_one_stem_are_refused_before_any_write(spark, sf0001):
    wh = W.Warehouse.fresh(spark, "test-shared-stem")
    wh.create()
    stem = "green_tripdata_2019-02"
    with pytest.raises(ValueError, match="share a stem"):
        wh._refuse_shared_stems([W.SourceFile(f"{stem}.parquet", stem, "green"), W.SourceFile(f"{stem}.v2.parquet", stem, "green")])


def test_replaced_lookup_is_checked_again_in_the_same_session(spark, tmp_path):
    path = str(tmp_path / "zones")
    zones = "location_id int, borough string, zone string"
    spark.createDataFrame([(1, "EWR", "a")], zones).write.parquet(path)
    checked_dimension(spark.read.parquet(path), "location_id", "zones")
    spark.createDataFrame([(1, "EWR", "a"), (1, "Queens", "b")], zones).write.mode("overwrite").parquet(path)
    with pytest.raises(ValueError, match="repeats"):
        checked_dimension(spark.read.parquet(path), "location_id", "zones")
