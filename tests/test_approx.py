"""Approximate answers stay within their stated error bounds."""

from __future__ import annotations

from cabwise.plans import batch
from tests.oracle import duck_rows


def test_fare_quantiles_within_rank_error(spark, sf_medium):
    rows = batch.approx_fare_quantiles(spark, sf_medium).orderBy("quantile").collect()
    fares = sorted(r[0] for r in duck_rows("SELECT fare_amount FROM yellow_trips WHERE fare_amount > 0", sf_medium))
    n = len(fares)
    previous = float("-inf")
    for r in rows:
        p, fare = r.quantile, r.fare
        at_most = sum(1 for f in fares if f <= fare)
        at_least = sum(1 for f in fares if f >= fare)
        assert at_most >= (p - 0.01) * n and at_least >= (1 - p - 0.01) * n
        assert fare >= previous
        previous = fare


def test_zone_medians_within_rank_error(spark, sf_medium):
    got = {r.zone_id: r for r in batch.approx_zone_fare_median(spark, sf_medium).collect()}
    by_zone = {}
    for zone, fare in duck_rows(
        "SELECT PULocationID, fare_amount FROM yellow_trips WHERE fare_amount > 0", sf_medium
    ):
        by_zone.setdefault(zone, []).append(fare)
    assert set(got) == set(by_zone)
    for zone, fares in by_zone.items():
        n, median = len(fares), got[zone].approx_median
        assert got[zone].trip_count == n
        assert sum(1 for f in fares if f <= median) >= (0.5 - 0.01) * n
        assert sum(1 for f in fares if f >= median) >= (0.5 - 0.01) * n


def test_distinct_routes_within_five_percent(spark, sf_medium):
    exact = {
        day: (trips, routes)
        for day, trips, routes in duck_rows(
            "SELECT CAST(tpep_pickup_datetime AS DATE), COUNT(*), "
            "COUNT(DISTINCT (PULocationID, DOLocationID)) FROM yellow_trips GROUP BY 1",
            sf_medium,
        )
    }
    got = batch.approx_distinct_routes_per_day(spark, sf_medium).collect()
    assert {r.trip_date for r in got} == set(exact)
    for r in got:
        trips, routes = exact[r.trip_date]
        assert r.trip_count == trips
        assert abs(r.route_count - routes) <= 0.05 * routes
        assert r.route_count <= trips


def test_heavy_hitters_respect_support_and_error(spark, sf_medium):
    counts = dict(duck_rows("SELECT PULocationID, COUNT(*) FROM yellow_trips GROUP BY 1", sf_medium))
    n = sum(counts.values())
    got = {r.zone_id: r.approx_count for r in batch.approx_busiest_zones(spark, sf_medium).collect()}
    assert {z for z, c in counts.items() if c >= 0.02 * n} <= set(got)
    assert all(counts[z] >= (0.02 - 0.005) * n for z in got)
    assert all(abs(c - counts[z]) <= 0.005 * n for z, c in got.items())
