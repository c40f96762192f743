"""Sources and sinks: text lines, zone CSV, trip CSV round trip, day partitions."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cabwise.schema import TRIP_COLUMNS
from cabwise.sources import csv as csv_io
from cabwise.sources import layout as day_layout
from cabwise.sources import text as trip_text
from cabwise.sources.parquet import trips_in
from tests.oracle import assert_same_rows, duck_rows

HEADER = ",".join(TRIP_COLUMNS)


def record(**changes) -> str:
    """A well-formed 19-field export line, with some fields replaced."""
    fields = [
        "2", "2024-01-05T13:42:11.000", "2024-01-05T13:50:00.000", "1", "2.5", "1", "N",
        "132", "48", "1", "17.7", "0.0", "0.5", "3.0", "0.0", "1.0", "22.2", "2.5", "0.0",
    ]
    for index, value in changes.items():
        fields[int(index.lstrip("f"))] = value
    return ",".join(fields)


# Made-up export lines covering each way a line can be kept or rejected.
LINES = [
    ("a.csv", 1, HEADER, "header"),
    ("a.csv", 2, record(), None),
    ("a.csv", 3, record(f3="", f7="", f9=""), None),
    ("a.csv", 4, record(f1="2024-13-45T00:00:00.000"), None),
    ("a.csv", 5, record(f1="2024-02-30T10:00:00.000"), None),
    ("a.csv", 6, record(f10=" 12.50 ", f3=" 1"), None),
    ("a.csv", 7, record() + "\r", None),
    ("a.csv", 8, ",".join(record().split(",")[:16]), "short"),
    ("a.csv", 9, "", "short"),
    ("a.csv", 10, record(f13=""), "bad_number"),
    ("a.csv", 11, record(f10="nan"), "bad_number"),
    ("a.csv", 12, record(f10="inf"), "bad_number"),
    ("a.csv", 13, record(f10="1d"), "bad_number"),
    ("a.csv", 14, record(f10="$12.50"), "bad_number"),
    ("a.csv", 15, record(f10="12.5.1"), "bad_number"),
    ("a.csv", 16, record(f10="1e400"), "bad_number"),
    ("a.csv", 17, record(f3="1.0"), "bad_integer"),
    ("a.csv", 18, record(f3="one"), "bad_integer"),
    ("a.csv", 19, record(f7="٣"), "bad_integer"),
    ("a.csv", 20, record(f9="99999999999999999999"), "bad_integer"),
    ("a.csv", 21, ",".join(f'"{v}"' for v in record().split(",")), "bad_number"),
    ("b.csv", 1, "﻿" + HEADER, "bad_number"),
    ("b.csv", 2, HEADER, "header"),
    ("b.csv", 3, record(f1="", f16="-3.5e1"), None),
    ("b.csv", 4, "x" * 5000, "short"),
]


def _lines_df(spark):
    return spark.createDataFrame(
        [(f, n, v) for f, n, v, _ in LINES], "file_name string, line_no long, value string"
    )


def test_each_line_gets_the_expected_outcome(spark):
    got = {
        (r.file_name, r.line_no): r.reason
        for r in trip_text.classify_trip_lines(_lines_df(spark)).collect()
    }
    assert got == {(f, n): reason for f, n, _, reason in LINES}


def test_kept_values(spark):
    parsed = {
        (r.file_name, r.line_no): r
        for r in trip_text.classify_trip_lines(_lines_df(spark)).collect()
        if r.reason is None
    }
    zeros = parsed[("a.csv", 3)]
    assert (zeros.passenger_count, zeros.PULocationID, zeros.payment_type) == (0, 0, 0)
    assert parsed[("a.csv", 2)].trip_date == dt.date(2024, 1, 5)
    assert parsed[("a.csv", 4)].trip_date is None
    assert parsed[("a.csv", 5)].trip_date is None
    assert parsed[("a.csv", 6)].fare_amount == 12.5 and parsed[("a.csv", 6)].passenger_count == 1
    assert parsed[("b.csv", 3)].total_amount == -35.0 and parsed[("b.csv", 3)].trip_date is None


def test_rules_agree_with_their_sql_form(spark, tmp_path):
    table = pa.table(
        {
            "file_name": [f for f, _, _, _ in LINES],
            "line_no": pa.array([n for _, n, _, _ in LINES], pa.int64()),
            "value": [v for _, _, v, _ in LINES],
        }
    )
    pq.write_table(table, tmp_path / "trip_csv_lines.parquet")
    lines = spark.read.parquet(str(tmp_path / "trip_csv_lines.parquet"))
    assert_same_rows(
        trip_text.parse_trip_lines(lines).collect(),
        duck_rows(trip_text.INGEST_TRIP_TEXT_SQL, str(tmp_path)),
    )
    assert_same_rows(
        trip_text.quarantined_lines(lines).collect(),
        duck_rows(trip_text.QUARANTINE_TRIP_LINES_SQL, str(tmp_path)),
    )


def test_split_writes_every_line_once(spark, tmp_path):
    clean, quarantine, counts = trip_text.split_trip_lines(_lines_df(spark), str(tmp_path / "split"))
    kept = sum(1 for *_, reason in LINES if reason is None)
    assert clean.count() == kept == counts["kept"]
    assert quarantine.count() == len(LINES) - kept
    assert counts["header"] == 2 and counts["short"] == 3


# Made-up zone lookup rows with the quirks of the shipped file.
ZONES_CSV = (
    '"LocationID","Borough","Zone","service_zone"\r\n'
    '1,"Isle Crest","Saint Brigid\'s Row","Airports"\r\n'
    '2,"Harbor Point","Mill Run, North","Core Zone"\r\n'
    '3,"Eastmere","Trailing Space ","Ring Zone"\r\n'
    '4,"Unknown","Café Quay","N/A"\r\n'
    '5,"N/A",,"N/A"\r\n'
)


def test_zone_csv_reads_the_same_with_and_without_inference(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_bytes(ZONES_CSV.encode("utf-8"))
    declared = csv_io.load_zones_csv(spark, str(path)).orderBy("LocationID").collect()
    inferred = csv_io.load_zones_csv(spark, str(path), infer=True).orderBy("LocationID").collect()
    assert declared == inferred
    assert [r.Zone for r in declared] == [
        "Saint Brigid's Row", "Mill Run, North", "Trailing Space ", "Café Quay", None,
    ]
    assert declared[3].Borough == "Unknown" and declared[4].Borough == "N/A"
    assert all("\r" not in (r.service_zone or "") for r in declared)


def test_trip_csv_round_trip_is_lossless(spark, odd_dir, tmp_path):
    trips = spark.read.parquet(f"{odd_dir}/yellow_trips.parquet")
    extra = trips.limit(3).withColumn("store_and_fwd_flag", F.lit("")).withColumn(
        "fare_amount", F.lit(-0.0)
    ).withColumn("tpep_pickup_datetime", F.lit("2024-01-01 00:30:00.123456").cast("timestamp_ntz"))
    source = trips.unionByName(extra)
    back = csv_io.convert_trips_to_csv(source, str(tmp_path / "csv"))
    assert back.schema == source.schema
    assert back.count() == source.count()
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0
    assert back.filter(F.col("store_and_fwd_flag") == "").count() == 3
    counts = {r.format: r.row_count for r in csv_io.format_row_counts(
        spark, f"{odd_dir}/yellow_trips.parquet", str(tmp_path / "csv")).collect()}
    assert counts["csv"] == source.count()


def test_day_partitions_replace_old_days_and_prune(spark, sf_small, tmp_path):
    path = str(tmp_path / "by-day")
    trips = spark.read.parquet(f"{sf_small}/yellow_trips.parquet")
    stale = trips.limit(5).withColumn(
        "tpep_pickup_datetime", F.lit("2019-06-01 10:00:00").cast("timestamp_ntz")
    )
    day_layout.write_by_day(stale, path)
    counts = day_layout.partition_trips_by_day(trips, path, dates=("2024-01-01", "2019-06-01"))
    got = {r.pickup_date.isoformat(): r.trip_count for r in counts.collect()}
    want = trips.filter(F.to_date("tpep_pickup_datetime") == F.lit("2024-01-01").cast("date")).count()
    assert got == {"2024-01-01": want, "2019-06-01": 0}
    assert not (Path(path) / "pickup_date=2019-06-01").exists()
    plan = day_layout.read_days(spark, path, ["2024-01-01"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2024-01-01" in plan


def test_csv_keeps_spaces_empty_strings_and_line_breaks(spark, tmp_path):
    from cabwise.sources.csv import export_csv, load_zones_csv, read_csv

    kept = [(1, " N "), (2, " "), (3, ""), (4, None), (5, "two\nlines")]
    table = spark.createDataFrame(kept, "id int, flag string")
    export_csv(table, str(tmp_path / "csv"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "csv"), table.schema).collect())) == kept

    zones = tmp_path / "zones.csv"
    zones.write_text('"LocationID","Borough","Zone","service_zone"\r\n1,"","A",\r\n')
    for infer in (False, True):
        assert tuple(load_zones_csv(spark, str(zones), infer=infer).first()) == (1, "", "A", None)


def test_exported_folder_parses_as_text(spark, sf_small, tmp_path):
    trips = trips_in(spark, sf_small)
    csv_io.export_csv(trips.repartition(3), str(tmp_path / "export"))
    lines = trip_text.read_export_lines(spark, str(tmp_path / "export"))
    assert lines.where("line_no = 1").count() == 3
    columns = ["PULocationID", "trip_distance", "fare_amount", "tip_amount", "total_amount"]
    parsed = trip_text.parse_trip_lines(lines).select(columns)
    expected = trips.select(columns)
    assert parsed.count() == expected.count()
    assert parsed.exceptAll(expected).isEmpty()
