"""Streaming jobs over the meters' messages, which keep only what may still change.

Messages are read in the order in which they were received, give or take
``disorder``.  A watermark on ``received_at`` tells Spark how far the stream has
come, and groups and messages whose time is over leave the state.  What is
still open when a job stops is in its checkpoint; the ``read_*`` functions add
it from there, so that their answer covers every message processed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cabwise.functions.columns import clock, hour_start, money_split
from cabwise.schema import MESSAGE_SCHEMA
from cabwise.session import checkpoint_root
from cabwise.streaming.jobs import Trigger, start_files

#: Messages may arrive this much after ones received later.
DISORDER = "10 minutes"

STREAM_LATE_TRIPS_SQL = """
SELECT pickup_zone, date_trunc('hour', pickup_at) AS hour_start,
       COUNT(*) FILTER (WHERE on_time) AS trip_count,
       COALESCE(SUM(total_amount) FILTER (WHERE on_time), 0) AS revenue,
       COUNT(*) FILTER (WHERE NOT on_time) AS late_count
FROM (SELECT *, received_at < date_trunc('hour', pickup_at) + INTERVAL 4 HOUR AS on_time
      FROM trip_messages WHERE kind = 'charge')
GROUP BY 1, 2
"""


def closing_time(hours_open: int = 3) -> Column:
    """When the figures of the hour of ``pickup_at`` are closed: ``hours_open`` hours after it ends."""
    return hour_start("pickup_at") + F.make_dt_interval(hours=F.lit(hours_open + 1))


def _charges(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("kind") == "charge")


_FIGURES = ("trip_count", "cents", "rest")
_HOUR = "pickup_zone int, hour_start timestamp_ntz, trip_count long, cents long, rest double"


def _within_hour(hours_open: int) -> Column:
    """Whether a charge was received after the hour of its pickup began and before that hour's figures closed."""
    return (F.col("received_at") >= hour_start("pickup_at")) & (F.col("received_at") < closing_time(hours_open))


def start_hour_closing(
    messages: DataFrame, output: str, checkpoint: str, trigger: Trigger = None, hours_open: int = 3, disorder: str = DISORDER
) -> StreamingQuery:
    """Append each zone's figures of a pickup hour to ``output`` once, when the hour closes.

    The charges of an hour are those in the window of time from its start to its
    closing, in which they are received.  When the stream has passed the end of
    that window, Spark writes the figures and drops them from the state.
    """
    cents, rest = money_split("total_amount")
    charges = _charges(messages).where(_within_hour(hours_open)).select(
        "pickup_zone", hour_start("pickup_at").alias("hour_start"), clock("received_at").alias("at"), cents.alias("cents"), rest.alias("rest")
    )
    open_hours = F.window("at", f"{int(hours_open) + 1} hours", "1 hour").alias("open")
    own = charges.withWatermark("at", disorder).select("*", open_hours).where(F.col("open.start") == clock("hour_start"))
    hours = own.groupBy("pickup_zone", "hour_start", "open").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("cents").alias("cents"), F.sum("rest").alias("rest")
    )
    return start_files(hours.drop("open"), output, checkpoint, "hour_closing", trigger)


def start_stray_charges(
    messages: DataFrame, output: str, checkpoint: str, trigger: Trigger = None, hours_open: int = 3
) -> StreamingQuery:
    """Append the charges that :func:`start_hour_closing` leaves out to ``output``, unchanged.

    Nearly all were received after their hour was closed.  A meter with a wrong
    clock may also send one before its hour has begun.
    """
    return start_files(_charges(messages).where(~_within_hour(hours_open)), output, checkpoint, "stray_charges", trigger)


def read_late_charges(spark: SparkSession, stray_output: str, hours_open: int = 3) -> DataFrame:
    """Charges received after the figures of their hour were closed."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(stray_output).where(F.col("received_at") >= closing_time(hours_open))


def read_hours(spark: SparkSession, output: str, checkpoint: str, stray_output: str, hours_open: int = 3) -> DataFrame:
    """Figures of every pickup hour and zone, closed or still open, and how many charges came too late for them."""
    closed = spark.read.schema(_HOUR).parquet(output)
    checkpoint_root(spark)
    # Both sums have one name in the state, which only a copy of it can be read by place.
    state = spark.read.format("statestore").load(checkpoint).checkpoint()
    still_open = state.select("key.pickup_zone", "key.hour_start", "value.*").toDF("pickup_zone", "hour_start", *_FIGURES)
    late = F.col("received_at") >= closing_time(hours_open)
    cents, rest = money_split("total_amount")
    stray = spark.read.schema(MESSAGE_SCHEMA).parquet(stray_output).select(
        "pickup_zone",
        hour_start("pickup_at").alias("hour_start"),
        *[F.when(~late, value).alias(name) for name, value in zip(_FIGURES, (F.lit(1), cents, rest))],
        late.cast("int").alias("late"),
    )
    every = closed.unionByName(still_open).unionByName(stray, allowMissingColumns=True).groupBy("pickup_zone", "hour_start")
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    return every.agg(
        total("trip_count").alias("trip_count"),
        (total("cents") / 100 + total("rest")).alias("revenue"),
        total("late").alias("late_count"),
    )


STREAM_UNPAIRED_VOIDS_SQL = """
SELECT record_id, trip_id, received_at, pickup_zone FROM trip_messages v
WHERE kind = 'void' AND NOT EXISTS (
  SELECT 1 FROM trip_messages c WHERE c.kind = 'charge' AND c.trip_id = v.trip_id
    AND c.received_at BETWEEN v.received_at - INTERVAL 24 HOUR AND v.received_at + INTERVAL 24 HOUR)
"""

_VOID = ("record_id", "trip_id", "received_at", "pickup_zone")


def start_unpaired_voids(
    messages: DataFrame, output: str, checkpoint: str, trigger: Trigger = None, hours: int = 24, disorder: str = DISORDER
) -> StreamingQuery:
    """Append each void to ``output`` for whose trip no charge came within ``hours`` before or after it.

    A void is reported once, when its time is over.  Voids and charges leave
    the state when no partner can come any more.
    """
    clocked = messages.withColumn("at", clock("received_at")).withWatermark("at", disorder)
    voids = clocked.where(F.col("kind") == "void").select(*_VOID, "at")
    charges = _charges(clocked).select(F.col("trip_id").alias("charged_trip"), F.col("at").alias("charged_at"))
    span = F.expr(f"INTERVAL {int(hours)} HOURS")
    paired = (F.col("trip_id") == F.col("charged_trip")) & F.col("charged_at").between(F.col("at") - span, F.col("at") + span)
    unpaired = voids.join(charges, paired, "left_outer").where(F.col("charged_trip").isNull()).select(*_VOID)
    return start_files(unpaired, output, checkpoint, "unpaired_voids", trigger)


def read_unpaired_voids(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """Every void without a charge so far: those reported, and those whose time is not over."""
    reported = spark.read.schema(T.StructType([MESSAGE_SCHEMA[name] for name in _VOID])).parquet(output)
    waiting = spark.read.format("statestore").option("storeName", "left-keyWithIndexToValue").load(checkpoint)
    return reported.unionByName(waiting.where("not value.matched").select(*[f"value.{name}" for name in _VOID]))
