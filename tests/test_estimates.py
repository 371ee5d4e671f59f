"""Estimates stay within their error bounds of exact brute-force answers."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import duck_over
from tripyard.plans import estimates
from tripyard.plans.trips_sql import ALL_TRIPS_CTE, NORMALISED_CTES

W = f"WITH {NORMALISED_CTES}, {ALL_TRIPS_CTE}"


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_over(sf001)


def test_distinct_routes_within_bounds(spark, sf001, duck):
    got = {(r.feed, r.month): (r.trips, r.routes) for r in estimates.approx_distinct_routes(spark, sf001).collect()}
    exact = duck.sql(
        f"""{W} SELECT feed, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS trips,
        count(DISTINCT (pickup_location_id, dropoff_location_id)) AS routes FROM all_trips
        WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    assert len(got) == len(exact)
    errors = []
    for feed, month, trips, routes in exact:
        g_trips, g_routes = got[(feed, month)]
        assert g_trips == trips
        errors.append(abs(g_routes - routes) / routes)
    assert max(errors) <= 0.10
    assert np.mean(np.array(errors) <= 0.05) >= 0.95


def _rank_ok(values, p, q, slack=0.01):
    values = np.sort(np.asarray(values))
    n = len(values)
    lo = np.searchsorted(values, p, side="left")
    hi = np.searchsorted(values, p, side="right")
    target = q * n
    return p in values and lo - slack * n <= target <= hi + slack * n


def test_fare_quantiles_rank_error(spark, sf001, duck):
    rows = estimates.fare_quantiles_approx(spark, sf001).collect()
    fares = duck.sql(
        f"""WITH {NORMALISED_CTES}
        SELECT 'fhvhv' AS feed, pickup_borough, base_passenger_fare AS fare FROM fhvhv_n
        UNION ALL SELECT 'green', pickup_borough, fare_amount FROM green_n
        UNION ALL SELECT 'yellow', pickup_borough, fare_amount FROM yellow_n"""
    ).fetchall()
    groups = {}
    for feed, borough, fare in fares:
        if fare is not None:
            groups.setdefault((feed, borough), []).append(fare)
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[(r.feed, r.pickup_borough)]
        assert r.trips == len(vals)
        for p, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert _rank_ok(vals, p, q), (r, q)


def test_wait_percentiles_rank_error(spark, sf001, duck):
    rows = estimates.wait_time_percentiles(spark, sf001).collect()
    waits = duck.sql(
        f"""WITH {NORMALISED_CTES}
        SELECT company, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
          date_diff('microsecond', request_datetime, on_scene_datetime) / 1e6 AS wait
        FROM fhvhv_n WHERE request_datetime IS NOT NULL AND on_scene_datetime >= request_datetime"""
    ).fetchall()
    groups = {}
    for company, month, wait in waits:
        groups.setdefault((company, month), []).append(wait)
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[(r.company, r.month)]
        assert r.trips == len(vals)
        assert _rank_ok(vals, r.p50_wait_s, 0.5) and _rank_ok(vals, r.p90_wait_s, 0.9), r


def test_heavy_hitters_exact(spark, sf001, duck):
    got = {(r.pickup_location_id, r.dropoff_location_id): r.trips for r in estimates.frequent_zone_pairs_approx(spark, sf001, 0.001).collect()}
    pairs = duck.sql(
        f"""{W} SELECT pickup_location_id, dropoff_location_id, count(*) AS trips FROM all_trips
        WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    n = sum(t for _, _, t in pairs)
    want = {(a, b): t for a, b, t in pairs if t >= 0.001 * n}
    assert got == want and got


def test_pagerank_matches_power_iteration(spark, sf001, duck):
    got = {r.location_id: r.score for r in estimates.zone_flow_rank(spark, sf001).collect()}
    rows = duck.sql(
        f"""{W} SELECT pickup_location_id, dropoff_location_id FROM all_trips"""
    ).fetchall()
    nodes = sorted({x for r in rows for x in r if x is not None})
    index = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b in rows:
        if a is not None and b is not None:
            m[index[a], index[b]] += 1
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        new = 0.15 / n + 0.85 * (share @ m + r[out == 0].sum() / n)
        if np.abs(new - r).max() <= 1e-12:
            r = new
            break
        r = new
    assert sorted(got) == nodes
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[z] - r[index[z]]) for z in nodes) < 1e-8


def test_route_travel_time_rank_error(spark, sf001, duck):
    rows = estimates.route_travel_time(spark, sf001).collect()
    durations = duck.sql(
        f"""{W} SELECT pickup_borough, dropoff_borough, hour(pickup_datetime) AS hour,
        date_diff('microsecond', pickup_datetime, dropoff_datetime) / 6e7 AS minutes FROM all_trips"""
    ).fetchall()
    groups = {}
    for pu, do, hour, minutes in durations:
        if minutes is not None and 0 < minutes <= 1440:
            groups.setdefault((pu, do, hour), []).append(minutes)
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[(r.pickup_borough, r.dropoff_borough, r.hour)]
        assert r.trips == len(vals)
        assert _rank_ok(vals, r.p50_minutes, 0.5) and _rank_ok(vals, r.p90_minutes, 0.9), r
