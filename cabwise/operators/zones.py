"""Per-zone and per-route activity: revenue, rankings, flows, durations, hours.

Every aggregate here groups by zone id, id pair or hour, all of which Spark
combines map-side (partial aggregation) before the shuffle, so the shuffled
volume is bounded by the number of groups per task and a hot pickup zone does
not skew the final stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabwise.functions.columns import (
    duration_minutes,
    exact_mean,
    exact_sum,
    microseconds_between,
    money_total,
    pickup_hour,
    ranked,
)
from cabwise.operators.lookup import pickup_dropoff_counts, route_totals
from cabwise.schema import DROPOFF_TIME, PICKUP_TIME, require_columns

REVENUE_BY_ZONE_PAYMENT_SQL = """
SELECT PULocationID AS zone_id, payment_type, SUM(total_amount) AS revenue,
       COUNT(*) AS trip_count, AVG(total_amount) AS avg_fare
FROM yellow_trips GROUP BY PULocationID, payment_type
ORDER BY ROUND(revenue, 6) DESC, zone_id ASC NULLS LAST, payment_type ASC NULLS LAST
"""


def revenue_by_zone_payment(trips: DataFrame, k: int | None = None) -> DataFrame:
    """Revenue, trips and mean ``total_amount`` per (pickup zone, payment type).

    ``avg_fare`` is the mean of the total charged, not of the metered fare.
    Highest revenue first, ties by zone then payment type.
    """
    require_columns(trips, "PULocationID", "payment_type", "total_amount")
    agg = trips.groupBy(F.col("PULocationID").alias("zone_id"), "payment_type").agg(
        exact_sum("total_amount").alias("revenue"),
        F.count(F.lit(1)).alias("trip_count"),
        exact_mean("total_amount").alias("avg_fare"),
    )
    order = [
        F.desc_nulls_last("revenue"),
        F.asc_nulls_last("zone_id"),
        F.asc_nulls_last("payment_type"),
    ]
    return ranked(agg, order, k)


BUSIEST_ZONES_SQL = """
SELECT PULocationID AS zone_id, COUNT(*) AS trip_count
FROM yellow_trips GROUP BY PULocationID
ORDER BY trip_count DESC, zone_id ASC NULLS LAST LIMIT 10
"""


def pickup_counts(trips: DataFrame, zone_col: str = "PULocationID") -> DataFrame:
    require_columns(trips, zone_col)
    return trips.groupBy(F.col(zone_col).alias("zone_id")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def busiest_zones(trips: DataFrame, k: int | None = 10, zone_col: str = "PULocationID") -> DataFrame:
    """The k pickup zones with the most trips, ties broken by ascending id."""
    return ranked(
        pickup_counts(trips, zone_col), [F.desc("trip_count"), F.asc_nulls_last("zone_id")], k
    )


ZONE_ACTIVITY_SQL = """
WITH p AS (SELECT PULocationID AS zone_id, COUNT(*) AS pickup_count FROM yellow_trips GROUP BY 1),
     d AS (SELECT DOLocationID AS zone_id, COUNT(*) AS dropoff_count FROM yellow_trips GROUP BY 1)
SELECT p.zone_id, pickup_count, dropoff_count, pickup_count + dropoff_count AS total_activity
FROM p JOIN d ON p.zone_id = d.zone_id
ORDER BY total_activity DESC, zone_id
"""


def zone_activity(trips: DataFrame, k: int | None = None) -> DataFrame:
    """Pickups plus drop-offs per zone, for zones that have both, busiest first.

    Both counts come from one scan and one aggregate (see
    :func:`cabwise.operators.lookup.pickup_dropoff_counts`); keeping the zones
    with both kinds of activity gives exactly the inner join of the pickup and
    drop-off counts, without a second scan or a join.  A trip that starts and
    ends in one zone counts twice there; the NULL id is left out.  ``k``
    keeps the k busiest zones.
    """
    counts = pickup_dropoff_counts(trips)
    active = (
        counts.filter(
            F.col("zone_id").isNotNull()
            & (F.col("pickup_count") > F.lit(0))
            & (F.col("dropoff_count") > F.lit(0))
        )
        .select(
            "zone_id",
            "pickup_count",
            "dropoff_count",
            (F.col("pickup_count") + F.col("dropoff_count")).alias("total_activity"),
        )
    )
    return ranked(active, [F.desc("total_activity"), F.asc("zone_id")], k)


ZONE_PAIR_FLOWS_SQL = """
SELECT PULocationID AS pickup_zone_id, DOLocationID AS dropoff_zone_id, COUNT(*) AS trip_count,
       SUM(total_amount) AS revenue, AVG(trip_distance) AS avg_distance
FROM yellow_trips GROUP BY 1, 2
ORDER BY trip_count DESC, pickup_zone_id ASC NULLS LAST, dropoff_zone_id ASC NULLS LAST
"""


def zone_pair_flows(trips: DataFrame) -> DataFrame:
    """The origin-destination matrix: trips, revenue and mean distance per id pair."""
    return (
        route_totals(trips)
        .select(
            "pickup_zone_id",
            "dropoff_zone_id",
            "trip_count",
            money_total("revenue").alias("revenue"),
            F.try_divide(money_total("distance"), F.col("distance_n")).alias("avg_distance"),
        )
        .orderBy(
            F.desc("trip_count"),
            F.asc_nulls_last("pickup_zone_id"),
            F.asc_nulls_last("dropoff_zone_id"),
        )
    )


TRIP_DURATION_BY_ZONE_SQL = """
SELECT PULocationID AS zone_id, COUNT(*) AS trip_count,
       AVG(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0 AS avg_minutes,
       MAX(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0 AS max_minutes,
       AVG(trip_distance) AS avg_distance
FROM yellow_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime
GROUP BY PULocationID ORDER BY zone_id NULLS LAST
"""


def trip_duration_by_zone(trips: DataFrame) -> DataFrame:
    """Mean and longest wall-clock duration, and mean distance, per pickup zone.

    Only trips whose drop-off is strictly after pickup count; no other outlier
    is removed.
    """
    require_columns(trips, "PULocationID", PICKUP_TIME, DROPOFF_TIME, "trip_distance")
    minutes = duration_minutes(PICKUP_TIME, DROPOFF_TIME)
    return (
        trips.filter(F.col(DROPOFF_TIME) > F.col(PICKUP_TIME))
        .groupBy(F.col("PULocationID").alias("zone_id"))
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg(minutes).alias("avg_minutes"),
            F.max(minutes).alias("max_minutes"),
            exact_mean("trip_distance").alias("avg_distance"),
        )
        .orderBy(F.asc_nulls_last("zone_id"))
    )


HOURLY_TRIP_PROFILE_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, COUNT(*) AS trip_count,
       SUM(total_amount) AS revenue, AVG(trip_distance) AS avg_distance
FROM yellow_trips GROUP BY 1 ORDER BY 1
"""


def hourly_trip_profile(trips: DataFrame, time_col: str = PICKUP_TIME) -> DataFrame:
    """Trips, revenue and mean distance per hour of day, pooled over all days."""
    require_columns(trips, time_col, "total_amount", "trip_distance")
    return (
        trips.groupBy(pickup_hour(time_col).alias("pickup_hour"))
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            exact_sum("total_amount").alias("revenue"),
            exact_mean("trip_distance").alias("avg_distance"),
        )
        .orderBy("pickup_hour")
    )


def approx_busiest_zones(
    trips: DataFrame, support: float = 0.02, error: float = 0.005
) -> DataFrame:
    """Heavy-hitter pickup zones: every zone with at least ``support`` of all trips.

    The answer comes from one scan.  Per-zone counts are combined map-side, so
    each task holds one counter per zone it sees and the shuffle carries one row
    per zone per task; the total N is then summed from those few rows.  The
    counts are exact, which is within any ``error`` bound, so a zone is reported
    exactly when its count reaches ``support * N``.
    """
    if not 0 <= error < support <= 1:
        raise ValueError("need 0 <= error < support <= 1")
    counts = pickup_counts(trips)
    everything = Window.partitionBy()
    return (
        counts.withColumn("_n", F.sum("trip_count").over(everything))
        .filter(F.col("trip_count") >= F.lit(support) * F.col("_n"))
        .select("zone_id", F.col("trip_count").alias("approx_count"))
        .orderBy(F.desc("approx_count"), F.asc_nulls_last("zone_id"))
    )


# Equal pickup times always share a session, so they are collapsed first;
# that keeps the window order free of ties.
ZONE_SESSIONS_SQL = """
WITH p AS (
  SELECT PULocationID AS zone_id, tpep_pickup_datetime AS ts, COUNT(*) AS n
  FROM yellow_trips GROUP BY 1, 2
),
f AS (
  SELECT zone_id, ts, n,
         CASE WHEN LAG(ts) OVER (PARTITION BY zone_id ORDER BY ts) IS NULL
                OR ts - LAG(ts) OVER (PARTITION BY zone_id ORDER BY ts) >= INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS starts
  FROM p
),
s AS (
  SELECT zone_id, ts, n,
         SUM(starts) OVER (PARTITION BY zone_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session_no
  FROM f
)
SELECT zone_id, MIN(ts) AS session_start, MAX(ts) + INTERVAL 30 MINUTE AS session_end,
       CAST(SUM(n) AS BIGINT) AS trip_count
FROM s GROUP BY zone_id, session_no
ORDER BY zone_id NULLS LAST, session_start
"""

_EPOCH = "1970-01-01 00:00:00"


def session_pieces(trips: DataFrame, gap_minutes: int = 30, time_col: str = PICKUP_TIME) -> DataFrame:
    """(zone_id, bucket, first, last, trips): pickups per zone and gap-wide time bucket.

    Two consecutive pickups in one bucket are always less than a gap apart,
    so each piece lies inside a single session.  This is a plain aggregate,
    combined map-side, that works the same on a batch table and on a stream.
    """
    require_columns(trips, "PULocationID", time_col)
    gap_us = gap_minutes * 60_000_000
    ts = F.col(time_col)
    micros = microseconds_between(F.lit(_EPOCH).cast("timestamp_ntz"), ts)
    return (
        trips.filter(ts.isNotNull())
        .groupBy(F.col("PULocationID").alias("zone_id"), F.floor(micros / F.lit(gap_us)).alias("bucket"))
        .agg(F.min(ts).alias("first"), F.max(ts).alias("last"), F.count(F.lit(1)).alias("trips"))
    )


def stitch_sessions(pieces: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Join each zone's pieces that are less than a gap apart into sessions.

    A window per zone over at most one piece per bucket orders the pieces; a
    piece starts a session when the previous piece ended a gap or more
    before it.  ``session_end`` is the last pickup plus the gap.
    """
    gap_us = gap_minutes * 60_000_000
    in_zone = Window.partitionBy("zone_id").orderBy("bucket")
    previous_last = F.lag("last").over(in_zone)
    starts = (
        previous_last.isNull()
        | (microseconds_between(previous_last, "first") >= F.lit(gap_us))
    ).cast("int")
    numbered = pieces.withColumn("_starts", starts).withColumn(
        "_session",
        F.sum("_starts").over(in_zone.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return (
        numbered.groupBy("zone_id", "_session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("_end"),
            F.sum("trips").alias("trip_count"),
        )
        .select(
            "zone_id",
            "session_start",
            (F.col("_end") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))).alias(
                "session_end"
            ),
            F.col("trip_count").cast("bigint"),
        )
        .orderBy(F.asc_nulls_last("zone_id"), "session_start")
    )


def zone_sessions(trips: DataFrame, gap_minutes: int = 30, time_col: str = PICKUP_TIME) -> DataFrame:
    """Bursts of pickups per zone: maximal runs with each pickup less than a gap after the last.

    Pickups are first reduced to pieces per zone and gap-wide time bucket
    (:func:`session_pieces`), so no pickup-level sort is needed and a zone
    holding a third of all trips is spread over all tasks; the pieces, at most
    one per bucket, are then stitched into sessions (:func:`stitch_sessions`).
    """
    return stitch_sessions(session_pieces(trips, gap_minutes, time_col), gap_minutes)
