"""Stream sink readers: newest value per key, newest snapshot."""

from __future__ import annotations

from pyspark.sql import types as T

from cabwise.streaming import sinks

SCHEMA = T.StructType(
    [T.StructField("zone_id", T.IntegerType()), T.StructField("trip_count", T.LongType())]
)


def _write_batches(spark, path, batches):
    for batch_id, rows in enumerate(batches):
        sinks.batch_writer(path)(spark.createDataFrame(rows, SCHEMA), batch_id)


def test_changelog_keeps_each_keys_newest_row(spark, tmp_path):
    path = str(tmp_path / "changelog")
    # Made-up update batches: zone 1 changes twice, the NULL zone once, zone 2 never again.
    _write_batches(spark, path, [[(1, 5), (2, 7), (None, 1)], [(1, 6)], [(1, 9), (None, 4)]])
    got = {r.zone_id: r.trip_count for r in sinks.read_changelog(spark, path, SCHEMA, ["zone_id"]).collect()}
    assert got == {1: 9, 2: 7, None: 4}


def test_replayed_batch_overwrites_itself(spark, tmp_path):
    path = str(tmp_path / "changelog")
    _write_batches(spark, path, [[(1, 5)], [(1, 6)]])
    # A batch replayed after a failure rewrites its own folder with the same rows.
    sinks.batch_writer(path)(spark.createDataFrame([(1, 6)], SCHEMA), 1)
    rows = spark.read.parquet(path).collect()
    assert sorted((r.batch_id, r.trip_count) for r in rows) == [(0, 5), (1, 6)]


def test_snapshot_reads_only_the_newest_batch(spark, tmp_path):
    path = str(tmp_path / "snapshot")
    _write_batches(spark, path, [[(1, 5), (2, 7)], [(1, 6)]])
    got = sorted((r.zone_id, r.trip_count) for r in sinks.read_snapshot(spark, path, SCHEMA).collect())
    assert got == [(1, 6)]


def test_folded_batches_are_not_read_again(spark, tmp_path):
    path, keys = str(tmp_path / "changelog"), ["zone_id"]
    current = lambda: sinks.read_changelog(spark, path, SCHEMA, keys)
    counts = lambda: {r.zone_id: r.trip_count for r in current().collect()}
    batches = [[(1, 5), (2, 7), (None, 1)], [(1, 6)], [(3, 1)], [(1, 9), (None, 4)]]
    _write_batches(spark, path, batches[:1])
    sinks.fold_changelog(spark, path, SCHEMA, keys)  # The only batch may be written again.
    _write_batches(spark, path, batches)
    for _ in range(2):
        sinks.fold_changelog(spark, path, SCHEMA, keys)
        assert counts() == {1: 9, 2: 7, None: 4, 3: 1}
        # Made up: would change the result if it were read again.
        sinks.batch_writer(path)(spark.createDataFrame([(77, 1)], SCHEMA), 0)
    sinks.batch_writer(path)(spark.createDataFrame([(2, 8)], SCHEMA), 4)
    sinks.fold_changelog(spark, path, SCHEMA, keys)
    assert counts() == {1: 9, 2: 8, None: 4, 3: 1}
