"""Streaming jobs give the batch answer, whatever the batching and restarts.

The small trip table is split into several files.  Each job first sees only
some of them (one file per micro-batch), stops, then restarts from the same
checkpoint after the rest arrive; its final result must equal the batch
answer: no row lost, none counted twice.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabwise.functions.columns import money_total, record_digest
from cabwise.operators import daily, fares, fraud, lookup, quality
from cabwise.schema import TRIP_COLUMNS
from cabwise.sources import text as trip_text
from cabwise.sources.parquet import lines_in, trips_in
from cabwise.streaming import jobs
from tests.oracle import assert_same_rows

PARTS = 4


def _split_table(src: Path, dest: Path, parts: int) -> list[Path]:
    table = pq.read_table(src)
    bounds = np.linspace(0, table.num_rows, parts + 1).astype(int)
    files = []
    for i in range(parts):
        path = dest / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(path)
    return files


@pytest.fixture(scope="module")
def staged_trips(sf_small, tmp_path_factory):
    """All parts in one folder, and an empty landing folder for the restart runs."""
    root = tmp_path_factory.mktemp("trip-parts")
    files = _split_table(Path(sf_small) / "yellow_trips.parquet", root, PARTS)
    return files


def _two_phase(spark, tmp_path, files, start, read):
    """Run ``start`` over the first half of the files, restart after the rest land."""
    landing = tmp_path / "landing"
    landing.mkdir()
    output, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    half = len(files) // 2
    for phase in (files[:half], files[half:]):
        for f in phase:
            target = landing / f.name
            target.write_bytes(f.read_bytes())
            stat = f.stat()
            os.utime(target, (stat.st_atime, stat.st_mtime))
        stream = jobs.trip_stream(spark, str(landing), max_files_per_trigger=1)
        jobs.run_to_end(start(stream, output, checkpoint))
    return read(spark, output)


def test_daily_counts(spark, sf_small, staged_trips, tmp_path):
    got = _two_phase(spark, tmp_path, staged_trips, jobs.start_daily_counts, jobs.read_daily_counts)
    want = daily.daily_counts(trips_in(spark, sf_small), name="trip_count")
    assert_same_rows(got.collect(), want.collect())


def test_zone_counts(spark, sf_small, staged_trips, tmp_path):
    got = _two_phase(spark, tmp_path, staged_trips, jobs.start_zone_counts, jobs.read_zone_counts)
    want = lookup.revenue_by_pickup_id(trips_in(spark, sf_small)).select(
        "zone_id", "trip_count", money_total("revenue").alias("revenue")
    )
    assert_same_rows(got.collect(), want.collect())


def test_hourly_revenue(spark, sf_small, staged_trips, tmp_path):
    got = _two_phase(spark, tmp_path, staged_trips, jobs.start_hourly_revenue, jobs.read_hourly_revenue)
    trips = trips_in(spark, sf_small)
    hour = F.date_trunc("hour", F.col("tpep_pickup_datetime")).cast("timestamp_ntz")
    want = trips.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("revenue")
    )
    want = want.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "trip_count",
        "revenue",
    )
    assert_same_rows(got.collect(), want.collect())


def test_sliding_zone_counts(spark, sf_small, staged_trips, tmp_path):
    got = _two_phase(
        spark, tmp_path, staged_trips, jobs.start_sliding_zone_counts, jobs.read_sliding_zone_counts
    )
    trips = trips_in(spark, sf_small)
    # Each pickup lies in the four windows starting at its quarter-hour and the
    # three quarters before it.
    ts = F.col("tpep_pickup_datetime")
    quarter = F.date_trunc("hour", ts).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), (F.floor(F.minute(ts) / 15) * 15).cast("int"), F.lit(0)
    )
    starts = F.explode(
        F.array(*[quarter - F.expr(f"INTERVAL {15 * i} MINUTES") for i in range(4)])
    )
    want = (
        trips.select(starts.alias("window_start"), F.col("PULocationID").alias("zone_id"))
        .groupBy("window_start", "zone_id")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def _sessions_brute_force(pickups: pd.DataFrame, gap=pd.Timedelta(minutes=30)) -> set:
    out = set()
    for zone, times in pickups.groupby("PULocationID")["tpep_pickup_datetime"]:
        ordered = sorted(times)
        start = prev = ordered[0]
        count = 1
        for t in ordered[1:]:
            if t - prev < gap:
                count += 1
            else:
                out.add((int(zone), start, prev + gap, count))
                start, count = t, 1
            prev = t
        out.add((int(zone), start, prev + gap, count))
    return out


def test_zone_sessions_match_brute_force(spark, sf_small, staged_trips, tmp_path):
    got = _two_phase(spark, tmp_path, staged_trips, jobs.start_zone_sessions, jobs.read_zone_sessions)
    pickups = pq.read_table(
        Path(sf_small) / "yellow_trips.parquet", columns=["PULocationID", "tpep_pickup_datetime"]
    ).to_pandas()
    want = _sessions_brute_force(pickups)
    rows = {
        (r.zone_id, pd.Timestamp(r.session_start), pd.Timestamp(r.session_end), r.trip_count)
        for r in got.collect()
    }
    assert rows == want


def test_fare_summary(spark, sf_small, staged_trips, tmp_path):
    got = _two_phase(spark, tmp_path, staged_trips, jobs.start_fare_summary, jobs.read_fare_summary)
    want = fares.fare_summary(trips_in(spark, sf_small))
    assert_same_rows(got.collect(), want.collect())


def test_suspicious_alerts_exactly_once(spark, sf_small, staged_trips, tmp_path):
    got = _two_phase(
        spark, tmp_path, staged_trips, jobs.start_suspicious_alerts, jobs.read_suspicious_alerts
    )
    want = fraud.suspicious_trips(trips_in(spark, sf_small), columns=jobs.ALERT_COLUMNS)
    assert_same_rows(got.collect(), want.collect())


def test_trips_to_day_partitions(spark, sf_small, staged_trips, tmp_path):
    got = _two_phase(
        spark, tmp_path, staged_trips, jobs.start_trips_to_day_partitions, jobs.read_trips_by_day
    )
    want = trips_in(spark, sf_small).withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_dedup_trips(spark, sf_small, staged_trips, tmp_path):
    got = _two_phase(spark, tmp_path, staged_trips, jobs.start_dedup_trips, jobs.read_trip_files)
    want = quality.dedupe_trips(trips_in(spark, sf_small))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_dedup_treats_signed_zero_and_nulls_as_equal(spark, tmp_path):
    # Made-up records: the same void trip twice, once with -0.0 in a money
    # column, plus a record that differs only by a NULL.
    rows = [
        (1, 0.0, None),
        (1, -0.0, None),
        (1, 0.0, "N"),
    ]
    df = spark.createDataFrame(rows, "VendorID int, fare_amount double, store_and_fwd_flag string")
    columns = tuple(df.columns)
    digests = df.select(record_digest(columns, df.schema).alias("d")).distinct().count()
    assert digests == 2


def test_digest_keeps_microseconds(spark):
    # Made-up records a microsecond apart.
    df = spark.createDataFrame(
        [("2024-01-01 00:00:00.000001",), ("2024-01-01 00:00:00.000002",)], "t string"
    ).select(F.col("t").cast("timestamp_ntz").alias("t"))
    assert df.select(record_digest(("t",), df.schema).alias("d")).distinct().count() == 2


def test_text_ingest(spark, sf_small, tmp_path):
    lines = pq.read_table(Path(sf_small) / "trip_csv_lines.parquet")
    landing = tmp_path / "lines"
    landing.mkdir()
    bounds = np.linspace(0, lines.num_rows, 4).astype(int)
    header = jobs.export_header(spark, sf_small, "trip_csv_lines.parquet")
    output, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for i in range(3):
        path = landing / f"lines-{i:03d}.parquet"
        pq.write_table(lines.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        stream = jobs.line_stream(spark, str(landing), max_files_per_trigger=1)
        jobs.run_to_end(jobs.start_text_ingest(stream, output, checkpoint, header))
    clean = jobs.read_text_clean(spark, output)
    quarantine = jobs.read_text_quarantine(spark, output)
    source = lines_in(spark, sf_small)
    assert_same_rows(clean.collect(), trip_text.parse_trip_lines(source).collect())
    assert_same_rows(quarantine.collect(), trip_text.quarantined_lines(source).collect())
    assert clean.count() + quarantine.count() == source.count()


def test_trip_columns_survive_streaming(spark, sf_small, staged_trips, tmp_path):
    got = _two_phase(spark, tmp_path, staged_trips, jobs.start_dedup_trips, jobs.read_trip_files)
    assert tuple(got.columns) == TRIP_COLUMNS


def test_batch_sessions_match_brute_force(spark, sf_small):
    from cabwise.operators import zones

    got = {
        (r.zone_id, pd.Timestamp(r.session_start), pd.Timestamp(r.session_end), r.trip_count)
        for r in zones.zone_sessions(trips_in(spark, sf_small)).collect()
    }
    pickups = pq.read_table(
        Path(sf_small) / "yellow_trips.parquet", columns=["PULocationID", "tpep_pickup_datetime"]
    ).to_pandas()
    assert got == _sessions_brute_force(pickups)


def test_batch_session_boundaries(spark):
    from cabwise.operators import zones

    # Made-up pickups: 00:29:59 and 00:30:01 straddle a bucket edge two
    # seconds apart; 01:00:01 is exactly thirty minutes after 00:30:01.
    times = ["2024-01-01 00:29:59", "2024-01-01 00:30:01", "2024-01-01 01:00:01", "2024-01-01 01:00:01"]
    df = spark.createDataFrame([(7, t) for t in times], "PULocationID int, t string").select(
        "PULocationID", F.col("t").cast("timestamp_ntz").alias("tpep_pickup_datetime")
    )
    got = [(str(r.session_start), str(r.session_end), r.trip_count) for r in zones.zone_sessions(df).collect()]
    assert got == [
        ("2024-01-01 00:29:59", "2024-01-01 01:00:01", 2),
        ("2024-01-01 01:00:01", "2024-01-01 01:30:01", 2),
    ]


def test_stream_reads_a_table_stored_as_a_directory(spark, sf_small, tmp_path):
    from cabwise.plans import streams

    folder = tmp_path / "tables"
    trips = trips_in(spark, sf_small)
    trips.repartition(3).write.parquet(str(folder / "yellow_trips.parquet"))
    source, pattern = streams.table_source(spark, str(folder), "yellow_trips")
    assert pattern is None and source.endswith("yellow_trips.parquet")
    assert streams.table_source(spark, sf_small, "yellow_trips")[1] == "yellow_trips.parquet"
    got = streams.stream_daily_counts(spark, str(folder))
    want = daily.daily_counts(trips, name="trip_count")
    assert_same_rows(got.collect(), want.collect())
