"""Learned views on small made-up inputs whose right answer is known."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabwise.operators import models
from tests.test_operators import trips_of


def test_forecast_is_the_weekday_mean_with_empty_days_as_zero(spark):
    # Made-up history: zone 1 has 4 trips every Monday and 2 on one Tuesday
    # in the four weeks ending Sunday 2024-01-28; zone 2 only one Wednesday.
    start = dt.date(2024, 1, 1)  # a Monday
    rows = []
    for week in range(4):
        monday = start + dt.timedelta(days=7 * week)
        rows += [{"PULocationID": 1, "tpep_pickup_datetime": dt.datetime.combine(monday, dt.time(9))}] * 4
    rows += [{"PULocationID": 1, "tpep_pickup_datetime": dt.datetime(2024, 1, 9, 10)}] * 2
    rows += [{"PULocationID": 2, "tpep_pickup_datetime": dt.datetime(2024, 1, 17, 10)}] * 8
    rows += [{"PULocationID": 3, "tpep_pickup_datetime": dt.datetime(2024, 1, 28, 10)}] * 4
    got = {
        (r.zone_id, r.forecast_date): r.forecast_trips
        for r in models.daily_demand_forecast(trips_of(spark, rows)).collect()
    }
    assert got[(1, dt.date(2024, 1, 29))] == 4.0  # Monday
    assert got[(1, dt.date(2024, 1, 30))] == 0.5  # Tuesday: 2 trips over 4 weeks
    assert got[(1, dt.date(2024, 1, 31))] == 0.0
    assert got[(2, dt.date(2024, 1, 31))] == 2.0
    assert len([k for k in got if k[0] == 1]) == 7


def test_clusters_separate_morning_and_evening_zones(spark):
    # Made-up zones: 1-3 are busy at 8 am, 4-6 at 7 pm.
    rows = []
    for zone in range(1, 7):
        hour = 8 if zone <= 3 else 19
        rows += [
            {"PULocationID": zone, "tpep_pickup_datetime": dt.datetime(2024, 1, d, hour, 5)}
            for d in range(1, 26)
        ]
        rows.append({"PULocationID": zone, "tpep_pickup_datetime": dt.datetime(2024, 1, 2, 13)})
    got = {r.zone_id: r for r in models.zone_demand_clusters(trips_of(spark, rows), k=2).collect()}
    assert {got[z].cluster for z in (1, 2, 3)} != {got[z].cluster for z in (4, 5, 6)}
    assert len({got[z].cluster for z in (1, 2, 3)}) == 1
    assert got[1].peak_hour == 8 and got[4].peak_hour == 19


def test_tip_classifier_learns_a_real_signal(spark):
    # Made-up card trips: trips with a fare above 30 are tipped, others not.
    rows = []
    for i in range(400):
        fare = 10.0 + (i % 50)
        rows.append(
            {
                "payment_type": 1,
                "PULocationID": 1 + i % 5,
                "tpep_pickup_datetime": dt.datetime(2024, 1, 1 + i % 28, i % 24, i % 60),
                "trip_distance": fare / 4,
                "fare_amount": fare,
                "tip_amount": 3.0 if fare > 30 else 0.0,
            }
        )
    metrics = {r.metric: r.value for r in models.tip_given_classifier(trips_of(spark, rows)).collect()}
    assert metrics["train_rows"] + metrics["test_rows"] == 400
    assert metrics["test_rows"] > 0
    assert metrics["accuracy"] > metrics["majority_baseline"]
    assert metrics["area_under_roc"] > 0.9


def test_anomaly_score_flags_an_outrageous_fare(spark):
    # Made-up trips: fares of 3 dollars a mile, and one 1-mile trip at 400.
    base = dt.datetime(2024, 1, 3, 12, 0)
    rows = [
        {
            "VendorID": 1,
            "RatecodeID": 1,
            "PULocationID": 1 + i % 3,
            "DOLocationID": 1 + (i + 1) % 3,
            "trip_distance": 1.0 + i % 10,
            "fare_amount": 3.0 * (1.0 + i % 10) + (i % 3) * 0.1,
            "tpep_pickup_datetime": base,
            "tpep_dropoff_datetime": base + dt.timedelta(minutes=3 * (1 + i % 10)),
        }
        for i in range(200)
    ]
    rows.append(dict(rows[0], fare_amount=400.0))
    scored = (
        models.fare_anomaly_model(trips_of(spark, rows))
        .orderBy(F.desc_nulls_last("anomaly_score"))
        .collect()
    )
    assert scored[0].fare_amount == 400.0
    assert scored[0].anomaly_score > 10 * scored[1].anomaly_score
    assert scored[1].predicted_fare == pytest.approx(scored[1].fare_amount, abs=5.0)


def test_classifier_runs_after_text_ingest_in_one_session(spark, sf_small):
    from cabwise.plans import batch

    batch.ingest_trip_text(spark, sf_small).count()
    batch.quarantine_trip_lines(spark, sf_small).count()
    metrics = {r.metric for r in batch.tip_given_classifier(spark, sf_small).collect()}
    assert "area_under_roc" in metrics


def test_anomaly_output_keeps_every_trip(spark, sf_small):
    from cabwise.sources.parquet import trips_in

    trips = trips_in(spark, sf_small)
    scored = models.fare_anomaly_model(trips)
    assert scored.count() == trips.count()
    assert trips.filter("RatecodeID IS NULL").count() > 0
    assert scored.filter("anomaly_score IS NULL").count() == 0


def test_forecast_averages_only_over_observed_days(spark):
    # Made-up history: ten trips on each of seven days; zone 2 was last used months before.
    days = [dt.datetime(2024, 1, d, 12) for d in range(1, 8)]
    rows = [{"PULocationID": 1, "tpep_pickup_datetime": day} for day in days for _ in range(10)]
    got = [r.forecast_trips for r in models.daily_demand_forecast(trips_of(spark, rows)).collect()]
    assert got == [10.0] * 7
    rows.append({"PULocationID": 2, "tpep_pickup_datetime": dt.datetime(2023, 6, 1)})
    zones = {r.zone_id: r.forecast_trips for r in models.daily_demand_forecast(trips_of(spark, rows)).collect()}
    assert set(zones) == {1, 2} and zones[2] == 0.0
