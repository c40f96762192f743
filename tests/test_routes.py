"""Routes, areas and the layout for lookups by zone or time, against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from cabwise.operators import graph, routes
from cabwise.plans import batch
from cabwise.schema import TRIP_SCHEMA
from cabwise.sources import csv as csv_io
from cabwise.sources import layout as day_layout
from cabwise.sources.parquet import trips_in
from tests.oracle import duck_rows

_START = dt.datetime(2024, 1, 5, 12)


def trips_of(spark, moves):
    """Made-up trips (pickup zone, drop-off zone, minutes); the other columns are null."""
    rows = [(_START, _START + dt.timedelta(minutes=minutes), a, b) for a, b, minutes in moves]
    known = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int")
    return known.select(*[F.col(f.name) if f.name in known.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TRIP_SCHEMA.fields])


def _fastest(moves):
    durations = defaultdict(list)
    for a, b, minutes in moves:
        if a != b and minutes > 0:
            durations[a, b].append(minutes)
    direct = {pair: median(values) for pair, values in durations.items()}
    best, zones = dict(direct), {zone for pair in direct for zone in pair}
    for via in zones:
        for a in zones:
            for b in zones:
                if a != b and (a, via) in best and (via, b) in best:
                    best[a, b] = min(best.get((a, b), float("inf")), best[a, via] + best[via, b])
    return {pair: (minutes, direct.get(pair)) for pair, minutes in best.items()}


def test_fastest_routes_equal_brute_force(spark):
    rng = random.Random(3)
    chain = [(z, z + 1, 2) for z in range(100, 112)]  # The fastest way to the end has twelve legs.
    moves = [(rng.randrange(14), rng.randrange(14), rng.randrange(-3, 90)) for _ in range(130)] + chain + [(100, 112, 60)]
    got = {(r.from_zone, r.to_zone): (r.minutes, r.direct_minutes) for r in routes.fastest_zone_routes(trips_of(spark, moves)).collect()}
    want = _fastest(moves)
    assert got.keys() == want.keys()
    for pair, (minutes, direct) in want.items():
        assert got[pair] == (pytest.approx(minutes), None if direct is None else pytest.approx(direct))


def test_fastest_routes_of_no_trips(spark):
    assert routes.fastest_zone_routes(trips_of(spark, [(1, 1, 5)])).count() == 0


def test_routes_in_period_are_close_to_exact(spark, sf_medium, odd_dir):
    for tables in (sf_medium, odd_dir):
        exact = {day: (trips, used) for day, trips, used in duck_rows(routes.ROUTES_USED_IN_PERIOD_SQL, tables)}
        got = batch.routes_used_in_period(spark, tables).collect()
        assert {r.trip_date for r in got} == exact.keys()
        for row in got:
            trips, used = exact[row.trip_date]
            assert row.trip_count == trips and abs(row.route_count - used) <= 0.05 * used


def test_communities_recover_planted_areas_whatever_the_row_order(spark):
    rng = random.Random(1)
    area = {zone: zone % 4 for zone in range(40)}
    moves = []
    for _ in range(6000):
        a = rng.randrange(40)
        b = rng.choice([z for z in area if area[z] == area[a]]) if rng.random() < 0.8 else rng.randrange(40)
        moves.append((a, b, 5))
    first = {r.zone_id: r.community for r in graph.zone_communities(trips_of(spark, moves)).collect()}
    assert first == area
    rng.shuffle(moves)
    assert {r.zone_id: r.community for r in graph.zone_communities(trips_of(spark, moves).repartition(5)).collect()} == first


def test_lookups_by_zone_or_day_open_few_files(spark, sf_medium):
    trips = trips_in(spark, sf_medium)
    stored = batch.trips_clustered_by_zone_and_time(spark, sf_medium)
    assert stored.drop("stored_file").exceptAll(trips).isEmpty() and stored.count() == trips.count()
    day = F.to_date("tpep_pickup_datetime").alias("day")
    files = stored.groupBy("stored_file").agg(
        F.count("*"), F.min("PULocationID"), F.max("PULocationID"), F.min(day), F.max(day)
    ).collect()
    for lowest, values in ((2, trips.select("PULocationID")), (4, trips.select(day))):
        wanted = [r[0] for r in values.distinct().collect()]
        opened = [sum(f[1] for f in files if f[lowest] <= value <= f[lowest + 1]) for value in wanted]
        assert sum(opened) / len(opened) <= trips.count() / 3


def test_csv_rows_with_line_breaks_count_once(spark, tmp_path):
    table = spark.createDataFrame([("one\nrow", 1), ("another", 2)], "a string, b int")
    table.write.parquet(str(tmp_path / "parquet"))
    csv_io.export_csv(table, str(tmp_path / "csv"))
    counts = csv_io.format_row_counts(spark, str(tmp_path / "parquet"), str(tmp_path / "csv")).collect()
    assert {r.format: r.row_count for r in counts} == {"parquet": 2, "csv": 2}


def test_merging_keeps_stored_records_without_a_pickup_time(spark, tmp_path):
    path = str(tmp_path / "days")
    rows = lambda *ids: trips_of(spark, [(i, 9, 5) for i in ids])
    undated = lambda *ids: rows(*ids).withColumn("tpep_pickup_datetime", F.lit(None).cast("timestamp_ntz"))
    day_layout.write_by_day(undated(1, 2).union(rows(3)), path)
    day_layout.merge_by_day(undated(4).union(rows(5)), path)
    assert sorted(r.PULocationID for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4, 5]


def test_tables_in_equal_buckets_join_without_a_shuffle(spark, sf_small):
    plan = batch.zone_tables_joined_in_place(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
