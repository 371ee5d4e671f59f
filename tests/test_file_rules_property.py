"""File-name rules in Spark agree with a plain-Python statement of the same rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tripyard.functions.files import feed_of, file_month, file_stem, file_year, is_loadable

PREFIXES = ["fhv_", "fhvhv_", "green", "yellow", "Yellow", "fhv", "taxi_", "", "_", "fhvhv"]
MIDDLES = ["tripdata_", "tripdata", "", "trip_data_", "data_2_"]
YEARS = ["2010", "2011", "2022", "2009", "99", "20115", "", "x1", "0"]
MONTHS = ["-01", "-12", "-13", "-1", "", "-", "-ab", "-07 (1)"]
SUFFIXES = [".parquet", ".parquet.1", ".PARQUET", ".parquet.crdownload", ".csv", "", ".md5", ".parquet.part"]


def model(name: str):
    stem = name.split(".", 1)[0]
    feed = None
    for f, prefix in (("fhvhv", "fhvhv_"), ("fhv", "fhv_"), ("green", "green"), ("yellow", "yellow")):
        if name.startswith(prefix):
            feed = f
            break
    token = name.split("-", 1)[0].rsplit("_", 1)[-1]
    year = int(token) if re.fullmatch(r"[0-9]{1,4}", token) else None
    month = None
    if "-" in name:
        m = re.match(r"[0-9]{1,9}", name.split("-", 1)[1])
        month = int(m.group(0)) if m else None
    parquet = "." in name and name.rsplit(".", 1)[1] == "parquet"
    loadable = parquet and feed is not None and (feed != "yellow" or (year is not None and year > 2010))
    return stem, feed, year, month, loadable


names = st.builds(
    lambda *parts: "".join(parts),
    st.sampled_from(PREFIXES),
    st.sampled_from(MIDDLES),
    st.sampled_from(YEARS),
    st.sampled_from(MONTHS),
    st.sampled_from(SUFFIXES),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(names, min_size=50, max_size=300, unique=True))
def test_spark_rules_match_the_model(spark, batch):
    df = spark.createDataFrame([(n,) for n in batch], "n string")
    rows = df.select(
        "n",
        file_stem("n").alias("stem"),
        feed_of("n").alias("feed"),
        file_year("n").alias("year"),
        file_month("n").alias("month"),
        is_loadable("n").alias("loadable"),
    ).collect()
    for r in rows:
        assert (r.stem, r.feed, r.year, r.month, r.loadable) == model(r.n), r.n
