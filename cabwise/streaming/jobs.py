"""Structured Streaming jobs over trip files and CSV export lines as they land.

Every job reads a folder (optionally only the files matching ``pattern``)
with a declared schema, checkpoints its progress and state under
``checkpoint``, and writes to ``output`` through a sink from
:mod:`cabwise.streaming.sinks`, so stopping and restarting from the same
checkpoint neither loses nor repeats rows.  ``start_*`` functions start a
query; ``trigger=None`` processes everything available and stops, which is
how batch-style catch-up runs and tests drive them.  ``read_*`` functions
return the current result from the sink.

No job uses a watermark: the trip feed delivers rows days late, and every
result must count them in their own day, hour or session.  State therefore
grows with the number of groups (days, hours or windows times zones, zone
and half-hour pieces), never with the number of trips, except for
de-duplication, which must remember a digest of every distinct record it has
passed on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cabwise.functions.columns import money_parts, money_total, record_digest, trip_date
from cabwise.operators.fraud import suspicious_filter
from cabwise.operators.zones import ZONE_SESSIONS_SQL, session_pieces, stitch_sessions
from cabwise.schema import LINE_SCHEMA, PICKUP_TIME, TRIP_COLUMNS, TRIP_SCHEMA
from cabwise.sources import text as trip_text
from cabwise.streaming import sinks

Trigger = dict | None


def trip_stream(
    spark: SparkSession,
    source: str,
    pattern: str | None = None,
    schema: T.StructType = TRIP_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Trip rows from Parquet files arriving in ``source``, oldest file first."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _trigger(writer, trigger: Trigger):
    return writer.trigger(availableNow=True) if trigger is None else writer.trigger(**trigger)


def _start_changelog(
    agg: DataFrame, output: str, checkpoint: str, name: str, trigger: Trigger
) -> StreamingQuery:
    writer = (
        agg.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(sinks.batch_writer(output))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def _start_snapshot(
    agg: DataFrame, output: str, checkpoint: str, name: str, trigger: Trigger
) -> StreamingQuery:
    writer = (
        agg.writeStream.queryName(name)
        .outputMode("complete")
        .foreachBatch(sinks.batch_writer(output))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def start_files(
    rows: DataFrame,
    output: str,
    checkpoint: str,
    name: str,
    trigger: Trigger,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    writer = (
        rows.writeStream.queryName(name)
        .outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, trigger).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a catch-up query to finish, re-raising its failure if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- running counts ----------------------------------------------------------

DAILY_COUNTS_SCHEMA = T.StructType(
    [T.StructField("trip_date", T.DateType()), T.StructField("trip_count", T.LongType())]
)


def start_daily_counts(
    trips: DataFrame, output: str, checkpoint: str, trigger: Trigger = None
) -> StreamingQuery:
    """Trips per pickup day, updated as batches complete."""
    agg = trips.groupBy(trip_date(PICKUP_TIME).alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    return _start_changelog(agg, output, checkpoint, "daily_counts", trigger)


def read_daily_counts(spark: SparkSession, output: str) -> DataFrame:
    return sinks.read_changelog(spark, output, DAILY_COUNTS_SCHEMA, ["trip_date"])


def _money_schema(name: str) -> list[T.StructField]:
    return [
        T.StructField(f"{name}_cents", T.LongType()),
        T.StructField(f"{name}_rest", T.DoubleType()),
        T.StructField(f"{name}_n", T.LongType()),
    ]


ZONE_COUNTS_SCHEMA = T.StructType(
    [T.StructField("zone_id", T.IntegerType()), T.StructField("trip_count", T.LongType())]
    + _money_schema("revenue")
)


def start_zone_counts(
    trips: DataFrame, output: str, checkpoint: str, trigger: Trigger = None
) -> StreamingQuery:
    """Running pickups and revenue per pickup zone."""
    agg = trips.groupBy(F.col("PULocationID").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("trip_count"), *money_parts("total_amount", "revenue")
    )
    return _start_changelog(agg, output, checkpoint, "zone_counts", trigger)


def read_zone_counts(spark: SparkSession, output: str) -> DataFrame:
    return sinks.read_changelog(spark, output, ZONE_COUNTS_SCHEMA, ["zone_id"]).select(
        "zone_id", "trip_count", money_total("revenue").alias("revenue")
    )


HOURLY_REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("trip_count", T.LongType()),
    ]
    + _money_schema("revenue")
)


def start_hourly_revenue(
    trips: DataFrame, output: str, checkpoint: str, trigger: Trigger = None
) -> StreamingQuery:
    """Trips and revenue per fixed pickup hour [h:00, h+1:00)."""
    hour = F.window(PICKUP_TIME, "1 hour")
    agg = (
        trips.groupBy(hour.alias("_w"))
        .agg(F.count(F.lit(1)).alias("trip_count"), *money_parts("total_amount", "revenue"))
        .select(
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            "trip_count",
            "revenue_cents",
            "revenue_rest",
            "revenue_n",
        )
    )
    return _start_changelog(agg, output, checkpoint, "hourly_revenue", trigger)


def read_hourly_revenue(spark: SparkSession, output: str) -> DataFrame:
    return sinks.read_changelog(spark, output, HOURLY_REVENUE_SCHEMA, ["window_start"]).select(
        "window_start", "window_end", "trip_count", money_total("revenue").alias("revenue")
    )


SLIDING_ZONE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("zone_id", T.IntegerType()),
        T.StructField("trip_count", T.LongType()),
    ]
)


def start_sliding_zone_counts(
    trips: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger = None,
    length: str = "60 minutes",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Pickups per zone in windows of ``length`` starting every ``slide``."""
    agg = (
        trips.groupBy(F.window(PICKUP_TIME, length, slide).alias("_w"), F.col("PULocationID"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .select(
            F.col("_w.start").alias("window_start"),
            F.col("PULocationID").alias("zone_id"),
            "trip_count",
        )
    )
    return _start_changelog(agg, output, checkpoint, "sliding_zone_counts", trigger)


def read_sliding_zone_counts(spark: SparkSession, output: str) -> DataFrame:
    return sinks.read_changelog(
        spark, output, SLIDING_ZONE_COUNTS_SCHEMA, ["window_start", "zone_id"]
    )


# -- sessions ----------------------------------------------------------------

SESSION_PIECES_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.IntegerType()),
        T.StructField("bucket", T.LongType()),
        T.StructField("first", T.TimestampNTZType()),
        T.StructField("last", T.TimestampNTZType()),
        T.StructField("trips", T.LongType()),
    ]
)


def start_zone_sessions(
    trips: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger = None,
    gap_minutes: int = 30,
) -> StreamingQuery:
    """Keep per-zone, gap-wide pieces of pickup activity for session reports.

    State is one row per (zone, bucket one gap wide) holding its first and
    last pickup and count; each batch writes only the pieces it changed.  A
    late pickup updates its own piece, and the reader re-stitches, so a late
    arrival that bridges two sessions merges them.
    """
    agg = session_pieces(trips, gap_minutes)
    return _start_changelog(agg, output, checkpoint, "zone_sessions", trigger)


def read_zone_sessions(spark: SparkSession, output: str, gap_minutes: int = 30) -> DataFrame:
    pieces = sinks.read_changelog(spark, output, SESSION_PIECES_SCHEMA, ["zone_id", "bucket"])
    return stitch_sessions(pieces, gap_minutes)


# -- fare statistics ---------------------------------------------------------

FARE_SUMMARY_STATE_SCHEMA = T.StructType(
    _money_schema("fare")
    + [
        T.StructField("trip_count", T.LongType()),
        T.StructField("max_fare", T.DoubleType()),
        T.StructField("min_fare", T.DoubleType()),
    ]
)


def start_fare_summary(
    trips: DataFrame, output: str, checkpoint: str, trigger: Trigger = None
) -> StreamingQuery:
    """The five positive-fare statistics, kept current; one row per snapshot."""
    agg = trips.filter(F.col("fare_amount") > F.lit(0.0)).agg(
        *money_parts("fare_amount", "fare"),
        F.count(F.lit(1)).alias("trip_count"),
        F.max("fare_amount").alias("max_fare"),
        F.min("fare_amount").alias("min_fare"),
    )
    return _start_snapshot(agg, output, checkpoint, "fare_summary", trigger)


def read_fare_summary(spark: SparkSession, output: str) -> DataFrame:
    state = sinks.read_snapshot(spark, output, FARE_SUMMARY_STATE_SCHEMA)
    total = money_total("fare")
    return state.select(
        total.alias("total_fare"),
        F.try_divide(total, F.col("fare_n")).alias("avg_fare"),
        "trip_count",
        "max_fare",
        "min_fare",
    )


# -- appending jobs ----------------------------------------------------------

# Columns of an alert row.
ALERT_COLUMNS = (
    "VendorID",
    PICKUP_TIME,
    "PULocationID",
    "fare_amount",
    "trip_distance",
    "passenger_count",
)


def start_suspicious_alerts(
    trips: DataFrame, output: str, checkpoint: str, trigger: Trigger = None
) -> StreamingQuery:
    """Append one alert row per suspicious trip, exactly once across restarts."""
    alerts = trips.filter(suspicious_filter()).select(*ALERT_COLUMNS)
    return start_files(alerts, output, checkpoint, "suspicious_alerts", trigger)


def read_suspicious_alerts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*ALERT_COLUMNS)


def start_trips_to_day_partitions(
    trips: DataFrame, output: str, checkpoint: str, trigger: Trigger = None
) -> StreamingQuery:
    """Append every trip to a Parquet table partitioned by pickup day."""
    rows = trips.withColumn("pickup_date", trip_date(PICKUP_TIME))
    return start_files(
        rows, output, checkpoint, "trips_to_day_partitions", trigger, partition_by=("pickup_date",)
    )


def read_trips_by_day(spark: SparkSession, output: str) -> DataFrame:
    table = spark.read.parquet(output)
    return table.select(*TRIP_COLUMNS, F.col("pickup_date").cast("date"))


def start_dedup_trips(
    trips: DataFrame, output: str, checkpoint: str, trigger: Trigger = None
) -> StreamingQuery:
    """Pass each distinct record on once, however far apart its copies arrive."""
    distinct = (
        trips.withColumn("_digest", record_digest())
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )
    return start_files(distinct, output, checkpoint, "dedup_trips", trigger)


def read_trip_files(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*TRIP_COLUMNS)


# -- text lines --------------------------------------------------------------


def line_stream(
    spark: SparkSession,
    source: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """(file_name, line_no, value) rows from line-table Parquet files landing in ``source``."""
    return trip_stream(spark, source, pattern, LINE_SCHEMA, max_files_per_trigger)


def export_header(spark: SparkSession, source: str, pattern: str | None = None) -> str | None:
    """Header text of the export: line 1 of the first file by name, read once at start."""
    reader = spark.read.schema(LINE_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    lines = reader.parquet(source)
    row = (
        lines.filter(F.col("line_no") == F.lit(1))
        .agg(F.min_by("value", F.col("file_name")).alias("header"))
        .first()
    )
    return None if row is None else row["header"]


def _split_batch(header: str | None) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int, output: str) -> None:
        known = F.lit(header) if header is not None else F.lit(None).cast("string")
        classified = trip_text.classify_trip_lines(batch, known)
        staged = classified.withColumn(
            "outcome",
            F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")),
        )
        sinks.batch_writer(output, partition_by=("outcome",))(staged, batch_id)

    return write


def start_text_ingest(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    header: str | None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Parse arriving export lines; parsed trips and rejected lines land in ``output``.

    Each batch is classified once and written partitioned by outcome
    (``clean`` or ``quarantine``), so every line lands in exactly one table.
    """
    split = _split_batch(header)
    writer = (
        lines.writeStream.queryName("text_ingest")
        .foreachBatch(lambda batch, batch_id: split(batch, batch_id, output))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


_STAGED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("trip_date", T.DateType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("outcome", T.StringType()),
        T.StructField(sinks.BATCH_COLUMN, T.LongType()),
    ]
)


def read_text_clean(spark: SparkSession, output: str) -> DataFrame:
    staged = spark.read.schema(_STAGED_LINE_SCHEMA).parquet(output)
    return staged.filter(F.col("outcome") == F.lit("clean")).select(*trip_text.PARSED_COLUMNS)


def read_text_quarantine(spark: SparkSession, output: str) -> DataFrame:
    staged = spark.read.schema(_STAGED_LINE_SCHEMA).parquet(output)
    return staged.filter(F.col("outcome") == F.lit("quarantine")).select(
        *trip_text.QUARANTINE_COLUMNS
    )


# -- final results in SQL, for checking with DuckDB --------------------------

STREAM_DAILY_COUNTS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, COUNT(*) AS trip_count
FROM yellow_trips GROUP BY 1
"""

STREAM_ZONE_COUNTS_SQL = """
SELECT PULocationID AS zone_id, COUNT(*) AS trip_count, SUM(total_amount) AS revenue
FROM yellow_trips GROUP BY 1
"""

STREAM_HOURLY_REVENUE_SQL = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start,
       date_trunc('hour', tpep_pickup_datetime) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS trip_count, SUM(total_amount) AS revenue
FROM yellow_trips GROUP BY 1, 2
"""

STREAM_SLIDING_ZONE_COUNTS_SQL = """
WITH q AS (
  SELECT date_trunc('hour', tpep_pickup_datetime)
           + to_minutes(CAST(15 * (minute(tpep_pickup_datetime) // 15) AS BIGINT)) AS quarter,
         PULocationID
  FROM yellow_trips
)
SELECT quarter - to_minutes(CAST(15 * k.i AS BIGINT)) AS window_start, PULocationID AS zone_id,
       COUNT(*) AS trip_count
FROM q, range(4) AS k(i)
GROUP BY 1, 2
"""

# Sessions do not depend on arrival order: the final result is the batch one.
STREAM_ZONE_SESSIONS_SQL = ZONE_SESSIONS_SQL

STREAM_SUSPICIOUS_ALERTS_SQL = """
SELECT VendorID, tpep_pickup_datetime, PULocationID, fare_amount, trip_distance, passenger_count
FROM yellow_trips
WHERE fare_amount > 50 AND trip_distance < 1 AND passenger_count > 0
"""

STREAM_TRIPS_TO_DAY_PARTITIONS_SQL = """
SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM yellow_trips
"""
