"""Deliveries with drifting schemas, late records and monthly publication, on small made-up trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabwise.operators import fleet, layout, models, quality
from cabwise.schema import TRIP_SCHEMA
from cabwise.session import scratch_path
from cabwise.sources import deliveries
from cabwise.sources import layout as day_layout
from cabwise.sources.parquet import trips_in, zones_in

JAN_2 = dt.datetime(2024, 1, 2, 8)


def _trips(spark, *changes):
    """Made-up trips of ten minutes on 2 January, each changed as given."""
    usual = {f.name: None for f in TRIP_SCHEMA.fields} | {
        "VendorID": 1,
        "tpep_pickup_datetime": JAN_2,
        "tpep_dropoff_datetime": JAN_2 + dt.timedelta(minutes=10),
        "trip_distance": 1.0,
        "PULocationID": 1,
        "DOLocationID": 2,
        "total_amount": 5.0,
    }
    return spark.createDataFrame([tuple((usual | change).values()) for change in changes], TRIP_SCHEMA)


def _files(spark, path):
    return {r.f for r in spark.read.parquet(path).select(F.input_file_name().alias("f")).distinct().collect()}


def test_merge_rewrites_only_its_days_and_can_be_repeated(spark):
    path = scratch_path(spark, "merge-test")
    day_3 = {"tpep_pickup_datetime": JAN_2 + dt.timedelta(days=1)}
    day_4 = {"tpep_pickup_datetime": JAN_2 + dt.timedelta(days=2)}
    day_layout.write_by_day(_trips(spark, {}, day_3), path)
    before = _files(spark, path)
    late = _trips(spark, {"VendorID": 2}, {"VendorID": 2}, day_4)
    for _ in range(2):
        day_layout.merge_by_day(late, path)
        counts = {r.pickup_date.day: r["count"] for r in spark.read.parquet(path).groupBy("pickup_date").count().collect()}
        assert counts == {2: 2, 3: 1, 4: 1}
    kept = before & _files(spark, path)
    assert kept and all("2024-01-03" in name for name in kept)
    day_layout.merge_by_day(_trips(spark, {}).limit(0), path)
    assert spark.read.parquet(path).count() == 4


def test_publishing_again_replaces_the_month(spark, odd_dir):
    trips, zones = trips_in(spark, odd_dir), zones_in(spark, odd_dir)
    path, quarantine = scratch_path(spark, "published-test"), scratch_path(spark, "rejected-test")
    published, rejected = deliveries.publish_month_table(trips, zones, path, quarantine)
    assert published.count() + rejected.count() == trips.distinct().count()
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= {"wrong_month", "no_duration"}
    again, rejected = deliveries.publish_month_table(_trips(spark, {}, {}), zones, path, quarantine)
    assert again.count() == 1 and rejected.count() == 0


def test_deliveries_of_different_forms(spark):
    old, new, bad = (scratch_path(spark, "delivery-test") for _ in range(3))
    trips = _trips(spark, {"passenger_count": 2, "Airport_fee": 1.25})
    older = trips.drop("congestion_surcharge").withColumnRenamed("Airport_fee", "airport_fee")
    older.withColumn("passenger_count", F.col("passenger_count").cast("double")).write.parquet(old)
    trips.write.parquet(new)
    combined = deliveries.combine_trip_deliveries(spark, [old, new])
    assert combined.dtypes == trips.dtypes
    assert [tuple(r) for r in combined.collect()] == 2 * [tuple(trips.first())]
    trips.withColumn("passenger_count", F.lit(1.5)).write.parquet(bad)
    with pytest.raises(Exception, match="passenger_count does not fit"):
        deliveries.combine_trip_deliveries(spark, [bad]).collect()
    trips.withColumn("surge", F.lit(1)).write.mode("overwrite").parquet(bad)
    with pytest.raises(ValueError, match="surge"):
        deliveries.combine_trip_deliveries(spark, [bad])


def test_hours_that_clocks_skip_are_kept(spark):
    """02:30 on 10 March 2024 does not exist in New York, the session's time zone."""
    start = dt.datetime(2024, 3, 10, 1, 50)
    text = _trips(spark, {}).select(
        F.lit("2024-03-10 01:50:00").cast("timestamp_ntz").alias("tpep_pickup_datetime"),
        F.lit("2024-03-10 04:10:00").cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
    )
    rows = fleet.trips_under_way_by_hour(text).select(F.col("hour_start").cast("string"), "peak_trips", "busy_minutes")
    got = sorted(tuple(r) for r in rows.collect())
    hours = [f"2024-03-10 0{h}:00:00" for h in range(start.hour, 5)]
    assert got == list(zip(hours, [1, 1, 1, 1], [10.0, 60.0, 60.0, 10.0]))


def test_duration_model_beats_the_median(spark, sf_medium):
    trips = trips_in(spark, sf_medium)
    predicted = models.trip_duration_model(trips)
    earlier = trips.where("tpep_dropoff_datetime > tpep_pickup_datetime AND tpep_pickup_datetime < '2024-01-25'")
    usual = earlier.agg(F.median(F.timestamp_diff("SECOND", "tpep_pickup_datetime", "tpep_dropoff_datetime") / 60)).first()[0]
    error = lambda guess: F.median(F.abs(guess - F.col("actual_minutes")))
    own, plain, least = predicted.agg(error(F.col("predicted_minutes")), error(F.lit(usual)), F.min("predicted_minutes")).first()
    assert own <= 0.75 * plain and least > 0


def test_cached_and_uncached_counts_agree(spark, sf_small):
    plain, cached = layout.cache_speed_comparison(trips_in(spark, sf_small)).orderBy("cached").collect()
    assert plain[1:3] == cached[1:3] and plain.prepare_seconds == 0
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_editions_differ_by_how_often_they_hold_a_record(spark):
    rows = lambda *values: spark.createDataFrame(values, "a int, b string")
    earlier = rows((1, None), (1, None), (2, "x"), (3, "gone"), (4, "same"))
    later = rows((1, None), (2, "x"), (4, "same"), (5, "new"), (5, "new"))
    found = lambda one, other: sorted(map(str, deliveries.compare_editions(one, other).select("a", "earlier_copies", "later_copies").toLocalIterator()))
    rows_of = lambda *counts: sorted(f"Row(a={a}, earlier_copies={e}, later_copies={l})" for a, e, l in counts)
    assert found(earlier, later) == rows_of((1, 2, 1), (3, 1, 0), (5, 0, 2))
    assert found(later, earlier) == rows_of((1, 1, 2), (3, 0, 1), (5, 2, 0))


def test_compacted_days_have_the_fewest_files_and_all_rows(spark, sf_small, tmp_path):
    trips = trips_in(spark, sf_small)
    landed, first, second = (str(tmp_path / name) for name in ("landed", "first", "second"))
    day_layout.with_pickup_date(trips).repartition(23).write.partitionBy("pickup_date").parquet(landed)
    compacted = day_layout.compact_days(spark, landed, first, trips.schema, rows_per_file=40).collect()
    assert sum(r.trip_count for r in compacted) == trips.count() and max(r.files_before for r in compacted) > 20
    assert all(r.files_after == -(-r.trip_count // 40) for r in compacted)
    assert spark.read.schema(trips.schema).parquet(first).select(trips.columns).exceptAll(trips).isEmpty()
    again = day_layout.compact_days(spark, first, second, trips.schema, rows_per_file=40).collect()
    assert all(r.files_before == r.files_after for r in again) and len(again) == len(compacted)


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def _groups_before_shuffling(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "HashAggregate" in plan[plan.index("Exchange hashpartitioning") :]


def test_records_are_shuffled_before_copies_are_dropped(spark):
    distinct = quality.dedupe_trips(_trips(spark, {}, {}, {"VendorID": 2}, {"trip_distance": 0.0}, {"trip_distance": -0.0}))
    assert distinct.count() == 3
    assert _shuffles(distinct) == 1 and not _groups_before_shuffling(distinct)


def test_distinct_records_are_gathered_by_day_in_one_shuffle(spark):
    day_3 = {"tpep_pickup_datetime": JAN_2 + dt.timedelta(days=1)}
    changes = [{"VendorID": i} for i in range(40)]
    trips = _trips(spark, *changes, *changes, day_3, day_3, {"trip_distance": 0.0}, {"trip_distance": -0.0})
    distinct = day_layout.distinct_by_day(day_layout.with_pickup_date(trips), rows_per_part=10)
    counts = {r.pickup_date.day: r["count"] for r in distinct.groupBy("pickup_date").count().collect()}
    assert counts == {2: 41, 3: 1}
    assert _shuffles(distinct) == 2  # One of them only counts the records of each day.


def test_editions_are_shuffled_before_they_are_compared(spark):
    earlier = _trips(spark, {}, {}, {"VendorID": 2}, {"trip_distance": 0.0})
    changes = deliveries.compare_editions(earlier, _trips(spark, {}, {"VendorID": 2}, {"trip_distance": -0.0}))
    assert _shuffles(changes) == 1 and not _groups_before_shuffling(changes)
    assert [(r.earlier_copies, r.later_copies) for r in changes.collect()] == [(2, 1)]


def test_rows_find_their_place_in_their_day_without_a_shuffle(spark, tmp_path):
    trips = _trips(spark, *[{"VendorID": i} for i in range(10)])
    day_layout.with_pickup_date(trips).repartition(3).write.partitionBy("pickup_date").parquet(str(tmp_path / "landed"))
    stored = spark.read.parquet(str(tmp_path / "landed")).withColumn("_file", F.col("_metadata.file_path"))
    placed = day_layout.with_place_in_day(stored)
    assert sorted(r["_place"] for r in placed.collect()) == list(range(10))
    assert "SortMergeJoin" not in placed._jdf.queryExecution().executedPlan().toString()
