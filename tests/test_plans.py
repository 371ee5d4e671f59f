"""Physical plans have the intended shape: pruned scans, broadcast lookups, no Python."""

from __future__ import annotations

import re

from tripyard.plans import reports, trips
from tripyard.plans.trips import TripSource


def _executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    mode = df.sparkSession.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_normaliser_is_one_stage_of_broadcast_joins(spark, sf001):
    plan = _executed(trips.fhv_normalise(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan
    shuffles = [line for line in plan.splitlines() if "Exchange" in line and "BroadcastExchange" not in line]
    assert shuffles == []


def test_reports_read_only_the_columns_they_need(spark, sf001):
    df = reports.trips_per_pickup_borough(spark, sf001)
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", _formatted(df))
    yellow = [s for s in schemas if "PULocationID" in s]
    assert yellow and all(s == "struct<PULocationID:bigint,source_file:string>" for s in yellow), schemas
    assert "EvalPython" not in _executed(df)


def test_eligibility_filter_reaches_the_scan(spark, sf001):
    plan = _formatted(TripSource(spark, sf001).normalised("green", ["pickup_datetime"]))
    assert "PushedFilters: [IsNotNull(source_file), StringEndsWith(source_file,.parquet)]" in plan


def test_aggregations_combine_before_the_shuffle(spark, sf001):
    assert "partial_count" in _executed(reports.borough_flow_matrix(spark, sf001))


def test_quarantine_predicate_reaches_the_scan(spark, sf001):
    from tripyard.operators import conform

    plan = _formatted(conform.rejected(TripSource(spark, sf001).normalised("fhvhv"), "fhv_trips"))
    assert "Or(IsNull(pickup_datetime),IsNull(dropoff_datetime))" in plan
    assert "LessThan(trip_time,0)" in plan
