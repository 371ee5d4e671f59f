"""Staging CSV keeps text, NULLs and microseconds, and binds columns by header name."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import types as T

from tripyard import schemas


def test_round_trip_report_counts_mismatches_both_ways(spark):
    from tripyard.plans.staging import round_trip_report

    schema = "a string, b string, n double, filename string"
    written = spark.createDataFrame(
        [(None, "x", 1.0, "f1"), ("x", None, 1.0, "f1"), ("y", "y", None, "f1"), ("y", "y", None, "f1"), ("z", "", 2.0, "f2")],
        schema,
    )
    # Read back with the NULL moved to the other column, one copy lost, and an empty string turned NULL.
    back = spark.createDataFrame(
        [("x", None, 1.0, "f1"), ("x", None, 1.0, "f1"), ("y", "y", None, "f1"), ("z", None, 2.0, "f2")], schema
    )
    got = {r.filename: (r.rows, r.rows_read_back, r.mismatched_rows) for r in round_trip_report(written, back).collect()}
    assert got == {"f1": (4, 3, 3), "f2": (1, 1, 2)}
    same = {r.filename: r.mismatched_rows for r in round_trip_report(written, written).collect()}
    assert same == {"f1": 0, "f2": 0}
