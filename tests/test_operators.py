"""Hand-built cases with answers worked out by hand, and plan checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabwise.functions.columns import exact_sum
from cabwise.operators import daily, fares, fraud, layout, lookup, quality, tips, zones
from cabwise.plans import batch
from cabwise.schema import TRIP_SCHEMA

DAY = dt.datetime(2024, 1, 1, 8, 0, 0)


def trips_of(spark, rows: list[dict]):
    """A trip table from partial rows; unspecified columns are NULL."""
    names = [f.name for f in TRIP_SCHEMA.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, TRIP_SCHEMA)


def zones_of(spark, rows):
    return spark.createDataFrame(
        rows, "LocationID int, Borough string, Zone string, service_zone string"
    )


def test_suspicious_bounds_are_strict(spark):
    rows = [
        {"fare_amount": 50.0, "trip_distance": 0.5, "passenger_count": 1},
        {"fare_amount": 51.0, "trip_distance": 1.0, "passenger_count": 1},
        {"fare_amount": 51.0, "trip_distance": 0.0, "passenger_count": 1},
        {"fare_amount": 51.0, "trip_distance": 0.5, "passenger_count": 0},
        {"fare_amount": 51.0, "trip_distance": 0.5, "passenger_count": None},
        {"fare_amount": None, "trip_distance": 0.5, "passenger_count": 2},
    ]
    trips = trips_of(spark, rows)
    assert fraud.suspicious_trip_count(trips).first()["fraud_count"] == 1
    assert fraud.suspicious_trip_count(trips, require_passengers=False).first()["fraud_count"] == 3
    assert fraud.suspicious_trips(trips).count() == 1
    share = {r.zone_id: r for r in fraud.suspicious_share_by_zone(trips).collect()}
    assert share[None].trip_count == 6 and share[None].fraud_count == 1


def test_cache_reuse_counts_strict_and_released(spark):
    rows = [
        {"fare_amount": 20.0, "trip_distance": 6.0},
        {"fare_amount": 21.0, "trip_distance": 5.0},
        {"fare_amount": 21.0, "trip_distance": 6.0},
        {"fare_amount": None, "trip_distance": 9.0},
    ]
    trips = trips_of(spark, rows)
    for cache in (True, False):
        row = layout.cache_reuse_counts(trips, cache=cache).first()
        assert (row.subset_count, row.long_trip_count) == (2, 1)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_fare_summary_of_no_positive_fares(spark):
    trips = trips_of(spark, [{"fare_amount": 0.0}, {"fare_amount": -5.0}, {"fare_amount": None}])
    row = fares.fare_summary(trips).first()
    assert row.trip_count == 0
    assert row.total_fare is None and row.avg_fare is None
    assert row.max_fare is None and row.min_fare is None


def test_moving_average_skips_missing_days_and_shrinks_at_edges(spark):
    days = [1, 2, 3, 10, 11]
    rows = []
    for n, d in enumerate(days, start=1):
        rows += [{"tpep_pickup_datetime": dt.datetime(2024, 1, d, 12)}] * n
    got = daily.daily_moving_average(trips_of(spark, rows)).collect()
    assert [r.trip_date.day for r in got] == days
    assert [r.moving_avg for r in got] == [2.5, 3.0, 3.0, 3.0, 3.5]
    assert [r.trip_date.day for r in daily.daily_moving_average(trips_of(spark, rows), k=2).collect()] == [1, 2]


def test_tip_baselines_trip_weighted_and_zone_weighted(spark):
    rows = [{"PULocationID": 1, "fare_amount": 10.0, "tip_amount": 1.0}] * 8
    rows += [{"PULocationID": 2, "fare_amount": 10.0, "tip_amount": 2.0}]
    rows += [{"PULocationID": 3, "fare_amount": 10.0, "tip_amount": 6.0}]
    rows += [{"PULocationID": 4, "fare_amount": 0.0, "tip_amount": 9.0}]
    trips = trips_of(spark, rows)
    by_trips = tips.high_tip_zones_vs_trips(trips).collect()
    assert [r.zone_id for r in by_trips] == [3, 2]
    assert by_trips[0].baseline_pct == pytest.approx(16.0)
    by_zones = tips.high_tip_zones_vs_zones(trips).collect()
    assert [r.zone_id for r in by_zones] == [3]
    assert by_zones[0].baseline_pct == pytest.approx(30.0)


def test_shared_and_missing_zone_names(spark):
    lookup_rows = [
        (1, "Harbor", "Twin Name", "Core"),
        (2, "Harbor", "Twin Name", "Core"),
        (3, "Upland", "Twin Name", "Ring"),
        (4, "N/A", None, "N/A"),
    ]
    trips = trips_of(
        spark,
        [
            {"PULocationID": 1, "total_amount": 10.0},
            {"PULocationID": 2, "total_amount": 20.0},
            {"PULocationID": 8, "total_amount": 1.0},
            {"PULocationID": 9, "total_amount": 2.0},
            {"PULocationID": 3, "total_amount": 5.0},
            {"PULocationID": 4, "total_amount": 0.5},
        ],
    )
    z = zones_of(spark, lookup_rows)
    by_id = lookup.zone_revenue_by_id(trips, z).collect()
    assert len(by_id) == 6
    labelled = {r.zone_id: r for r in lookup.zone_revenue_by_id(trips, z, missing_label="Unknown").collect()}
    assert labelled[8].zone == "Unknown" and labelled[8].borough == "Unknown"
    assert labelled[4].zone is None and labelled[4].borough == "N/A"
    by_name = {(r.zone, r.borough): r.revenue for r in lookup.zone_revenue_by_name(trips, z).collect()}
    assert by_name[("Twin Name", "Harbor")] == 30.0
    assert by_name[("Twin Name", "Upland")] == 5.0
    assert by_name[(None, None)] == 3.0
    assert by_name[(None, "N/A")] == 0.5
    only = {r.zone: r.revenue for r in lookup.zone_revenue_by_name(trips, z, by=("zone",)).collect()}
    assert only == {"Twin Name": 35.0, None: 3.5}
    total_by_id = sum(r.revenue for r in by_id)
    assert total_by_id == pytest.approx(sum(by_name.values()))


def test_zone_activity_is_an_inner_join(spark):
    rows = [
        {"PULocationID": 1, "DOLocationID": 2},
        {"PULocationID": 2, "DOLocationID": 2},
        {"PULocationID": 2, "DOLocationID": 3},
        {"PULocationID": None, "DOLocationID": None},
    ]
    got = zones.zone_activity(trips_of(spark, rows)).collect()
    assert [(r.zone_id, r.pickup_count, r.dropoff_count, r.total_activity) for r in got] == [(2, 2, 2, 4)]


def test_busiest_zone_ties_break_on_ascending_id(spark):
    rows = [{"PULocationID": 7}, {"PULocationID": 3}, {"PULocationID": None}]
    got = zones.busiest_zones(trips_of(spark, rows), k=1).collect()
    assert [r.zone_id for r in got] == [3]


def test_requested_day_without_trips_counts_zero(spark, tmp_path):
    rows = [
        {"tpep_pickup_datetime": dt.datetime(2024, 1, 1, 0, 0, 0)},
        {"tpep_pickup_datetime": dt.datetime(2024, 1, 1, 23, 59, 59)},
        {"tpep_pickup_datetime": dt.datetime(2024, 1, 2, 0, 0, 0)},
    ]
    trips = trips_of(spark, rows)
    dates = ("2024-01-01", "2024-01-31")
    view = [(r.pickup_date.isoformat(), r.trip_count) for r in daily.count_days_view(trips, dates).collect()]
    assert view == [("2024-01-01", 2), ("2024-01-31", 0)]


def test_rank_within_borough_skips_after_ties(spark):
    z = zones_of(spark, [(1, "B", "a", "s"), (2, "B", "b", "s"), (3, "B", "c", "s"), (4, "C", "d", "s")])
    trips = trips_of(
        spark,
        [
            {"PULocationID": 1, "total_amount": 5.0},
            {"PULocationID": 2, "total_amount": 5.0},
            {"PULocationID": 3, "total_amount": 1.0},
            {"PULocationID": 4, "total_amount": 2.0},
            {"PULocationID": 99, "total_amount": 50.0},
        ],
    )
    got = {r.zone_id: (r.revenue_rank, r.zone_count) for r in lookup.zone_rank_within_borough(trips, z).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (3, 3), 4: (1, 1)}


def test_rollup_and_cube_margins_add_up(spark):
    z = zones_of(spark, [(1, "B", "a", "s"), (2, "B", None, "s"), (3, "C", "c", "s")])
    trips = trips_of(
        spark,
        [
            {"PULocationID": 1, "total_amount": 1.25, "payment_type": 1},
            {"PULocationID": 2, "total_amount": 2.5, "payment_type": 2},
            {"PULocationID": 3, "total_amount": 4.0, "payment_type": None},
            {"PULocationID": 9, "total_amount": 8.0, "payment_type": 1},
        ],
    )
    roll = lookup.revenue_rollup_borough_zone(trips, z).collect()
    levels = {}
    for r in roll:
        levels.setdefault(r.level, []).append(r)
    assert sum(r.revenue for r in levels["zone"]) == levels["all"][0].revenue == 15.75
    borough_b = [r for r in levels["borough"] if r.borough == "B"][0]
    assert borough_b.revenue == 3.75 and borough_b.zone is None
    assert any(r.level == "zone" and r.borough == "B" and r.zone is None for r in roll)
    cube = lookup.revenue_cube_borough_payment(trips, z).collect()
    assert {r.level for r in cube} == {"borough_payment", "borough", "payment", "all"}
    assert [r.revenue for r in cube if r.level == "all"] == [15.75]


def test_exact_sums_do_not_depend_on_partitioning(spark):
    values = [0.1] * 10 + [0.2] * 7 + [1e-3, 12345.67, -0.07]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    results = {
        df.repartition(n).agg(exact_sum("x").alias("s")).first()["s"] for n in (1, 3, 7, 13)
    }
    assert len(results) == 1
    assert results.pop() == 12348.001


def test_quality_report_counts_repeats_and_checks(spark):
    base = {
        "tpep_pickup_datetime": DAY,
        "tpep_dropoff_datetime": DAY,
        "passenger_count": 0,
        "fare_amount": 10.0,
        "trip_distance": 0.0,
        "total_amount": 10.0,
    }
    rows = [base, base, base, dict(base, passenger_count=None, tpep_pickup_datetime=dt.datetime(2009, 1, 1))]
    got = {r.check_name: (r.row_count, r.row_share) for r in quality.trip_quality_report(trips_of(spark, rows)).collect()}
    assert len(got) == 8
    assert got["repeated_record"] == (2, 0.5)
    assert got["zero_passengers"][0] == 3
    assert got["null_passenger_count"][0] == 1
    assert got["dropoff_not_after_pickup"][0] == 3
    assert got["pickup_outside_month"][0] == 1
    assert got["total_mismatch"][0] == 0
    assert got["nonpositive_fare"][0] == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fraud_screen_reaches_the_scan(spark, sf_small):
    plan = _plan(batch.suspicious_trips(spark, sf_small))
    assert "PushedFilters" in plan and "GreaterThan(fare_amount,50.0)" in plan
    assert "LessThan(trip_distance,1.0)" in plan


def test_lookup_is_broadcast_and_scan_is_pruned(spark, sf_small):
    plan = _plan(batch.zone_revenue_by_id(spark, sf_small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "ReadSchema: struct<PULocationID:int,total_amount:double>" in plan


def test_top_k_uses_take_ordered(spark, sf_small):
    assert "TakeOrderedAndProject" in _plan(batch.busiest_zones(spark, sf_small))


def test_zone_activity_scans_once_without_a_join(spark, sf_small):
    plan = _plan(batch.zone_activity(spark, sf_small))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "fare_summary",
        "revenue_by_zone_payment",
        "zone_revenue_by_name",
        "high_tip_zones_vs_zones",
        "daily_moving_average",
        "trip_quality_report",
        "text_suspicious_count",
        "fare_median_by_zone",
    ],
)
def test_no_python_evaluation_in_plans(spark, sf_small, name):
    plan = _plan(getattr(batch, name)(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_equivalent_answers_agree(spark, sf_medium, tmp_path):
    from cabwise.sources import layout as day_layout
    from cabwise.sources.parquet import trips_in, zones_in

    trips, zone_table = trips_in(spark, sf_medium), zones_in(spark, sf_medium)
    days = ("2024-01-01", "2024-01-15", "2024-01-31", "2023-12-31")
    view = daily.count_days_view(trips, days).collect()
    pruned = day_layout.partition_trips_by_day(trips, str(tmp_path / "days"), days).collect()
    assert view == pruned
    counts = {r.trip_count for r in layout.repartitioned_counts(trips, (1, 3, 8, 16)).collect()}
    assert len(counts) == 1
    by_id = lookup.zone_revenue_by_id(trips, zone_table).agg(F.sum("revenue")).first()[0]
    by_name = lookup.zone_revenue_by_name(trips, zone_table).agg(F.sum("revenue")).first()[0]
    by_borough = lookup.revenue_by_borough(trips, zone_table).agg(F.sum("revenue")).first()[0]
    assert by_id == pytest.approx(by_name, rel=1e-12) == pytest.approx(by_borough, rel=1e-12)
    cached = layout.cache_reuse_counts(trips, cache=True).first()
    uncached = layout.cache_reuse_counts(trips, cache=False).first()
    assert cached == uncached


def test_wall_clock_times_ignore_the_session_time_zone(spark):
    # Made-up trip across the 2024-03-10 clock change in the session's zone
    # (America/New_York): two hours of wall-clock time.
    rows = [
        {
            "PULocationID": 5,
            "tpep_pickup_datetime": dt.datetime(2024, 3, 10, 1, 30),
            "tpep_dropoff_datetime": dt.datetime(2024, 3, 10, 3, 30),
            "trip_distance": 1.0,
            "total_amount": 10.0,
        },
        {
            "PULocationID": 5,
            "tpep_pickup_datetime": dt.datetime(2024, 1, 1, 23, 59, 59),
            "tpep_dropoff_datetime": dt.datetime(2024, 1, 2, 0, 0, 29),
            "trip_distance": 1.0,
            "total_amount": 10.0,
        },
    ]
    trips = trips_of(spark, rows)
    duration = zones.trip_duration_by_zone(trips).first()
    assert duration.max_minutes == 120.0 and duration.avg_minutes == 60.25
    hours = {r.pickup_hour for r in zones.hourly_trip_profile(trips).collect()}
    assert hours == {1, 23}
    days = {r.trip_date for r in daily.daily_counts(trips).collect()}
    assert days == {dt.date(2024, 3, 10), dt.date(2024, 1, 1)}
