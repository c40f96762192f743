"""The meters' messages: hourly figures, unpaired voids and charges read from JSON."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabwise.plans import batch, streams
from cabwise.schema import MESSAGE_SCHEMA
from cabwise.sources import messages as trip_messages
from cabwise.sources.parquet import messages_in
from cabwise.streaming import jobs, messages
from tests.oracle import assert_same_rows, duck_rows

CASES = {
    "late trips": (streams.stream_late_trips, messages.STREAM_LATE_TRIPS_SQL),
    "unpaired voids": (streams.stream_unpaired_voids, messages.STREAM_UNPAIRED_VOIDS_SQL),
    "charges": (batch.trip_events_from_json, trip_messages.TRIP_EVENTS_FROM_JSON_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf_medium, odd_dir, name):
    job, sql = CASES[name]
    for tables in (sf_medium, odd_dir):
        assert_same_rows(job(spark, tables).collect(), duck_rows(sql, tables))


def _land(table: pa.Table, folder, number: int) -> None:
    path = folder / f"part-{number:03d}.parquet"
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))


@pytest.fixture
def in_parts(spark, sf_small, tmp_path):
    """Stream the messages in the order they were received, in 12 batches with a restart after each third."""
    table = pq.read_table(f"{sf_small}/trip_messages.parquet").sort_by("received_at")

    def run(start, read):
        landing = tmp_path / "landing"
        landing.mkdir(exist_ok=True)
        results = []
        for part in range(12):
            low, high = (table.num_rows * p // 12 for p in (part, part + 1))
            _land(table.slice(low, high - low), landing, part)
            if part % 4 == 3:
                stream = jobs.trip_stream(spark, str(landing), schema=MESSAGE_SCHEMA, max_files_per_trigger=1)
                start(stream)
                results.append(read())
        return results

    return run


def test_closed_hours_are_written_once_and_leave_the_state(spark, sf_small, in_parts, tmp_path):
    hours, stray, first, second = (str(tmp_path / name) for name in ("hours", "stray", "c1", "c2"))

    def start(stream):
        for query in (messages.start_hour_closing(stream, hours, first), messages.start_stray_charges(stream, stray, second)):
            jobs.run_to_end(query)

    def read():
        closed = {(r.pickup_zone, r.hour_start): r.trip_count for r in spark.read.parquet(hours).collect()}
        assert len(closed) == spark.read.parquet(hours).count()
        open_hours = spark.read.format("statestore").load(first).count()
        return closed, open_hours, messages.read_hours(spark, hours, first, stray).collect()

    stages = in_parts(start, read)
    assert_same_rows(stages[-1][2], duck_rows(messages.STREAM_LATE_TRIPS_SQL, sf_small))
    for (before, _, _), (after, _, _) in zip(stages, stages[1:]):
        assert before.items() <= after.items()
    closed, open_hours, _ = stages[-1]
    assert open_hours < len(closed) / 4
    late = messages.read_late_charges(spark, stray).count()
    assert late == sum(row.late_count for row in stages[-1][2]) > 0


def test_voids_are_reported_once_after_restarts(spark, sf_small, in_parts, tmp_path):
    output, checkpoint = str(tmp_path / "voids"), str(tmp_path / "c")
    start = lambda stream: jobs.run_to_end(messages.start_unpaired_voids(stream, output, checkpoint))
    stages = in_parts(start, lambda: messages.read_unpaired_voids(spark, output, checkpoint).collect())
    assert_same_rows(stages[-1], duck_rows(messages.STREAM_UNPAIRED_VOIDS_SQL, sf_small))


def test_charge_received_before_its_hour_counts_as_on_time(spark, tmp_path):
    """Made-up messages: the first meter's clock is wrong, the second is in order, the third is late."""
    at = lambda hour, minute=0: dt.datetime(2024, 3, 10, hour, minute)
    rows = [(1, at(1, 30), at(5)), (2, at(5, 40), at(5)), (3, at(9), at(5))]
    full = [(i, i, 1, "charge", received, pickup, pickup, 7, 8, 1.25, None) for i, received, pickup in rows]
    source = str(tmp_path / "in")
    spark.createDataFrame(full, MESSAGE_SCHEMA).write.parquet(source)
    stream = jobs.trip_stream(spark, source, schema=MESSAGE_SCHEMA)
    hours, stray, checkpoint = (str(tmp_path / name) for name in ("hours", "stray", "c"))
    jobs.run_to_end(messages.start_hour_closing(stream, hours, checkpoint))
    jobs.run_to_end(messages.start_stray_charges(stream, stray, str(tmp_path / "c2")))
    assert [tuple(r) for r in messages.read_hours(spark, hours, checkpoint, stray).collect()] == [(7, at(5), 2, 2.5, 1)]


def test_unreadable_details_go_to_the_quarantine_and_unknown_fields_stay(spark, tmp_path):
    """Made-up details, most of them deliberately broken."""
    good = {
        1: '{"device":"k1","charges":{"fare":1.5,"Zuschläge":"-2.25"},"new field":{"deep":[1,2]}}',
        2: ' { "charges" : [ {"amount":1e1,"name":"fare"}, {"name":"fare","amount":"3"} ], "device":{"model":"k2"} } ',
        3: '{"device":5,"charges":{}}',
    }
    bad = ["", "null", "[]", "{}", '{"charges":null}', '{"charges":5}', '{"charges":{"fare":true}}', '{"charges":{"fare":"1,5"}}',
           '{"charges":{"fare":"١"}}', '{"charges":[{"name":1,"amount":1}]}', '{"charges":[{"name":"fare"}]}',
           '{"charges":{"fare":1}} trailing', '{"charges":{"fare":1}}]', '{"charges":{"fare":1', '{"charges":[{"name":"a","amount":1},7]}']
    rows = [*good.items(), *enumerate(bad, 100), (99, None)]
    table = spark.createDataFrame(rows, "record_id long, details string")
    stored, rejected = trip_messages.store_details(table, str(tmp_path / "a"), str(tmp_path / "b"))
    assert {r.record_id for r in rejected.collect()} == set(range(100, 100 + len(bad)))
    assert stored.selectExpr("variant_get(details, '$[\"new field\"].deep[1]', 'int') AS x").where("x = 2").count() == 1
    charges = {tuple(r) for r in trip_messages.trip_charges(stored).collect()}
    assert charges == {(1, "k1", "fare", 1.5), (1, "k1", "Zuschläge", -2.25), (2, "k2", "fare", 13.0)}


def test_loading_a_day_again_or_late_changes_nothing(spark, sf_small, tmp_path):
    table = messages_in(spark, sf_small)
    first = table.where("received_at < '2024-01-10'")
    states = lambda path: sorted(map(str, trip_messages.trip_states(spark, path).collect()))
    once, again = str(tmp_path / "once"), str(tmp_path / "again")
    trip_messages.load_messages(table, once)
    for part in (table.where("received_at >= '2024-01-10'"), first, first):
        trip_messages.load_messages(part, again)
    assert states(again) == states(once)
