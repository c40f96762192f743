"""Streaming jobs over a table folder, run to catch up with everything present.

Each function streams the folder's trip (or line) table through one job from
:mod:`cabwise.streaming.jobs`, with its sink and checkpoint in fresh folders
under the session's checkpoint root, waits until every available file is
processed, and returns the job's result as read from its sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabwise.schema import MESSAGE_SCHEMA
from cabwise.session import scratch_path
from cabwise.sources.parquet import LINES, MESSAGES, TRIPS, table_path
from cabwise.streaming import jobs, messages

Starter = Callable[[DataFrame, str, str], StreamingQuery]
Reader = Callable[[SparkSession, str], DataFrame]


def table_source(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str | None]:
    """Folder to watch and file-name pattern for one table of the folder.

    A table stored as a directory of part files is watched as that directory;
    a table stored as one file is picked out of the folder by its name.
    """
    path = table_path(data_dir, table)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory():
        return path, None
    return data_dir, f"{table}.parquet"


def _catch_up(spark: SparkSession, data_dir: str, name: str, start: Starter, read: Reader) -> DataFrame:
    source, pattern = table_source(spark, data_dir, TRIPS)
    trips = jobs.trip_stream(spark, source, pattern=pattern)
    output = scratch_path(spark, f"{name}-out")
    jobs.run_to_end(start(trips, output, scratch_path(spark, f"{name}-checkpoint")))
    return read(spark, output)


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup day, kept current over the trip stream."""
    return _catch_up(spark, data_dir, "daily-counts", jobs.start_daily_counts, jobs.read_daily_counts)


def stream_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running pickups and revenue per pickup zone."""
    return _catch_up(spark, data_dir, "zone-counts", jobs.start_zone_counts, jobs.read_zone_counts)


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup hour."""
    return _catch_up(
        spark, data_dir, "hourly-revenue", jobs.start_hourly_revenue, jobs.read_hourly_revenue
    )


def stream_sliding_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone in one-hour windows sliding every fifteen minutes."""
    return _catch_up(
        spark,
        data_dir,
        "sliding-zone-counts",
        jobs.start_sliding_zone_counts,
        jobs.read_sliding_zone_counts,
    )


def stream_zone_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of pickups per zone separated by less than thirty minutes."""
    return _catch_up(
        spark, data_dir, "zone-sessions", jobs.start_zone_sessions, jobs.read_zone_sessions
    )


def stream_fare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five positive-fare statistics, kept current."""
    return _catch_up(
        spark, data_dir, "fare-summary", jobs.start_fare_summary, jobs.read_fare_summary
    )


def stream_suspicious_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert row per suspicious trip."""
    return _catch_up(
        spark,
        data_dir,
        "suspicious-alerts",
        jobs.start_suspicious_alerts,
        jobs.read_suspicious_alerts,
    )


def stream_trips_to_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip stream landed in a table partitioned by pickup day."""
    return _catch_up(
        spark,
        data_dir,
        "trips-by-day",
        jobs.start_trips_to_day_partitions,
        jobs.read_trips_by_day,
    )


def stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct trip record passed on once."""
    return _catch_up(spark, data_dir, "dedup-trips", jobs.start_dedup_trips, jobs.read_trip_files)


def stream_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines parsed as they arrive; returns the clean trip table."""
    source, pattern = table_source(spark, data_dir, LINES)
    header = jobs.export_header(spark, source, pattern)
    lines = jobs.line_stream(spark, source, pattern=pattern)
    output = scratch_path(spark, "text-ingest-out")
    jobs.run_to_end(
        jobs.start_text_ingest(lines, output, scratch_path(spark, "text-ingest-checkpoint"), header)
    )
    return jobs.read_text_clean(spark, output)


def _message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    source, pattern = table_source(spark, data_dir, MESSAGES)
    return jobs.trip_stream(spark, source, pattern=pattern, schema=MESSAGE_SCHEMA)


def stream_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures per zone and pickup hour, closed three hours after it ends, and the charges that came later."""
    hours, stray, checkpoint = (scratch_path(spark, name) for name in ("hours", "stray-charges", "hours-checkpoint"))
    stream = _message_stream(spark, data_dir)
    running = messages.start_hour_closing(stream, hours, checkpoint)
    aside = messages.start_stray_charges(stream, stray, scratch_path(spark, "stray-charges-checkpoint"))
    jobs.run_to_end(running)
    jobs.run_to_end(aside)
    return messages.read_hours(spark, hours, checkpoint, stray)


def stream_unpaired_voids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voids for whose trip no charge was received within a day."""
    output, checkpoint = scratch_path(spark, "unpaired-voids"), scratch_path(spark, "unpaired-voids-checkpoint")
    jobs.run_to_end(messages.start_unpaired_voids(_message_stream(spark, data_dir), output, checkpoint))
    return messages.read_unpaired_voids(spark, output, checkpoint)
