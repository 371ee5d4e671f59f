"""Column functions and lookup joins on small, awkward rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripyard.functions.casts import lenient_unsigned, strict_unsigned, whole_number
from tripyard.functions.files import feed_of, file_month, file_stem, file_year, is_loadable, is_parquet_name
from tripyard.operators.lookups import checked_dimension, with_boroughs, with_company


def test_strict_unsigned_truncates_and_nulls(spark):
    df = spark.createDataFrame([(65535.0,), (1.9,), (float("nan"),), (None,), (-0.5,), (0.0,)], "x double")
    got = [r.v for r in df.select(strict_unsigned(F.col("x"), "x").alias("v")).collect()]
    assert got == [65535, 1, None, None, 0, 0]


@pytest.mark.parametrize("bad", [-1.0, 65536.0, 1e300])
def test_strict_unsigned_fails_out_of_range(spark, bad):
    df = spark.createDataFrame([(bad,)], "x double")
    with pytest.raises(Exception, match="out of range"):
        df.select(strict_unsigned(F.col("x"), "x")).collect()


def test_lenient_unsigned_gives_null_out_of_range(spark):
    df = spark.createDataFrame([("65536",), ("-1",), ("12",), ("abc",), (None,)], "x string")
    assert [r.v for r in df.select(lenient_unsigned(F.col("x")).alias("v")).collect()] == [None, None, 12, None, None]


def test_whole_number_truncates_toward_zero(spark):
    df = spark.createDataFrame([(2.7,), (-2.7,), (float("nan"),), (1e20,)], "x double")
    got = [r.v for r in df.select(whole_number(F.col("x")).alias("v")).collect()]
    assert got[:2] == [2.0, -2.0] and got[2] is None and got[3] == 1e20


NAMES = {
    # name: (stem, feed, year, month, parquet, loadable)
    "fhv_tripdata_2015-01.parquet": ("fhv_tripdata_2015-01", "fhv", 2015, 1, True, True),
    "fhvhv_tripdata_2019-02.parquet": ("fhvhv_tripdata_2019-02", "fhvhv", 2019, 2, True, True),
    "green_tripdata_2014-02.parquet.1": ("green_tripdata_2014-02", "green", 2014, 2, False, False),
    "yellow_tripdata_2010-12.parquet": ("yellow_tripdata_2010-12", "yellow", 2010, 12, True, False),
    "yellow_tripdata_2011-01.parquet": ("yellow_tripdata_2011-01", "yellow", 2011, 1, True, True),
    "yellow_tripdata_latest.parquet": ("yellow_tripdata_latest", "yellow", None, None, True, False),
    "Yellow_tripdata_2020-01.parquet": ("Yellow_tripdata_2020-01", None, 2020, 1, True, False),
    "fhv_tripdata_2016-03.PARQUET": ("fhv_tripdata_2016-03", "fhv", 2016, 3, False, False),
    "yellow_tripdata_2015-06 (1).parquet": ("yellow_tripdata_2015-06 (1)", "yellow", 2015, 6, True, True),
    "green_tripdata_2021-13.parquet": ("green_tripdata_2021-13", "green", 2021, 13, True, True),
    "README.txt": ("README", None, None, None, False, False),
    "parquet": ("parquet", None, None, None, False, False),
}


def test_file_name_rules(spark):
    df = spark.createDataFrame([(n,) for n in NAMES], "n string")
    rows = df.select(
        "n",
        file_stem("n").alias("stem"),
        feed_of("n").alias("feed"),
        file_year("n").alias("year"),
        file_month("n").alias("month"),
        is_parquet_name("n").alias("parquet"),
        is_loadable("n").alias("loadable"),
    ).collect()
    got = {r.n: (r.stem, r.feed, r.year, r.month, r.parquet, r.loadable) for r in rows}
    assert got == NAMES


def test_borough_lookup_matches_exact_ids_only(spark):
    zones = spark.createDataFrame(
        [(1, "EWR", "a"), (2, "Queens", "b"), (7, "Queens", None), (11, "Brooklyn", "c")],
        "location_id int, borough string, zone string",
    )
    trips = spark.createDataFrame(
        [(1, 7.0), (2, 7.5), (3, 264.0), (4, float("nan")), (5, None), (6, 11.0), (7, 0.0)], "k int, pu double"
    )
    dim = checked_dimension(zones, "location_id", "zones")
    got = {r.k: r.pickup_borough for r in with_boroughs(trips, dim, F.col("pu"), None).collect()}
    assert got == {1: "Queens", 2: None, 3: None, 4: None, 5: None, 6: "Brooklyn", 7: None}


def test_company_match_is_exact(spark):
    # Made-up base numbers: exact, lower case, padded, empty and missing.
    bases = spark.createDataFrame(
        [("B70001", "arrow", "HV0002"), ("B70002", "comet", "HV0003")], "base_num string, company string, hvfhs_license_num string"
    )
    trips = spark.createDataFrame(
        [(1, "B70001"), (2, "b70001"), (3, "B70001 "), (4, ""), (5, None), (6, "B70002")], "k int, dispatching_base_num string"
    )
    dim = checked_dimension(bases, "base_num", "bases")
    got = {r.k: (r.company, r.base_licence) for r in with_company(trips, dim).collect()}
    other = ("other", "other")
    assert got == {1: ("arrow", "HV0002"), 2: other, 3: other, 4: other, 5: other, 6: ("comet", "HV0003")}


def test_repeated_lookup_key_is_refused(spark):
    zones = spark.createDataFrame([(1, "EWR"), (1, "Queens")], "location_id int, borough string")
    with pytest.raises(ValueError, match="repeats"):
        checked_dimension(zones, "location_id", "zones")


def test_row_fingerprint_follows_grouping_equality(spark):
    from tripyard.functions.fingerprint import row_fingerprint

    rows = [
        (1, "x", None, 0.0),
        (2, "x", None, -0.0),
        (3, None, "x", 0.0),
        (4, "x", None, float("nan")),
        (5, "x", None, float("nan")),
        (6, "x", "", 0.0),
    ]
    df = spark.createDataFrame(rows, "k int, a string, b string, v double")
    fp = {r.k: (r._h1, r._h2) for r in df.select("k", *row_fingerprint(df, ["a", "b", "v"])).collect()}
    assert fp[1] == fp[2]
    assert fp[4] == fp[5]
    assert len({fp[1], fp[3], fp[4], fp[6]}) == 4
