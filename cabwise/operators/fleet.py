"""How cabs are used over time: trips under way, cabs per zone, waits for the next fare.

All three reduce the trips to counts per instant or hour first, combined in
every task before the shuffle.  Windows then run within one hour, or over one
row per hour, so a zone with a third of all trips never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabwise.functions.columns import hour_start, microseconds_between
from cabwise.operators.zones import zone_sessions
from cabwise.schema import DROPOFF_TIME, PICKUP_TIME, require_columns

_HOUR_US = 3_600_000_000
_MINUTE_US = 60_000_000.0


def _later(time: str, us: Column) -> Column:
    return F.col(time) + F.make_dt_interval(secs=us.cast("decimal(18,0)") / F.lit(1_000_000))


TRIPS_UNDER_WAY_BY_HOUR_SQL = """
WITH ends AS (
  SELECT tpep_pickup_datetime AS t, 1 AS change FROM yellow_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime
  UNION ALL
  SELECT tpep_dropoff_datetime, -1 FROM yellow_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
steps AS (
  SELECT t, LEAD(t) OVER (ORDER BY t) AS until, SUM(SUM(change)) OVER (ORDER BY t) AS n FROM ends GROUP BY t),
pieces AS (
  SELECT hour_start, GREATEST(t, hour_start) AS since, LEAST(until, hour_start + INTERVAL 1 HOUR) AS until, n
  FROM (SELECT *, UNNEST(generate_series(date_trunc('hour', t), until - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR))
          AS hour_start FROM steps WHERE n > 0)),
peaks AS (SELECT *, MAX(n) OVER (PARTITION BY hour_start) AS peak FROM pieces)
SELECT hour_start, CAST(MAX(peak) AS BIGINT) AS peak_trips, MIN(since) FILTER (WHERE n = peak) AS peak_at,
       CAST(SUM(n * date_diff('microsecond', since, until)) AS DOUBLE) / 60000000 AS busy_minutes
FROM peaks GROUP BY hour_start
"""


def trips_under_way_by_hour(trips: DataFrame) -> DataFrame:
    """The most trips under way at once in each clock hour, when, and all their minutes.

    A trip is under way from its pickup up to its drop-off.  Trips become +1
    and -1 at two instants, which are summed per instant; a running sum within
    the hour, on top of the trips that the hour began with, is the number under
    way.  Trips are never listed per hour, however long they last.  The running
    sum over hours sees one row per hour.  Output: hour_start, peak_trips,
    peak_at (earliest instant of the peak), busy_minutes.
    """
    require_columns(trips, PICKUP_TIME, DROPOFF_TIME)
    end = lambda time, change: F.struct(F.col(time).alias("at"), F.lit(change).alias("change"))
    instants = (
        trips.where(F.col(DROPOFF_TIME) > F.col(PICKUP_TIME))
        .select(F.inline(F.array(end(PICKUP_TIME, 1), end(DROPOFF_TIME, -1))))
        .groupBy(hour_start("at").alias("hour_start"), "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("offset", microseconds_between("hour_start", "at"))
    )
    so_far = F.sum("change").over(Window.partitionBy("hour_start").orderBy("at"))
    hours = (
        instants.withColumn("n", so_far)
        .groupBy("hour_start")
        .agg(
            F.sum("change").alias("change"),
            F.sum(F.col("change") * (F.lit(_HOUR_US) - F.col("offset"))).alias("area"),
            F.max(F.struct("n", (-F.col("offset")).alias("before"))).alias("top"),
            F.min("offset").alias("first"),
        )
    )
    in_order = Window.orderBy("hour_start")
    hours = hours.select(
        "*",
        (F.sum("change").over(in_order) - F.col("change")).alias("begun_with"),
        F.lead("hour_start").over(in_order).alias("next_hour"),
    )
    at_start = (F.col("first") > 0) & (F.col("top.n") <= 0)
    own = F.struct(
        "hour_start",
        (F.col("begun_with") + F.when(at_start, F.lit(0)).otherwise(F.col("top.n"))).alias("peak_trips"),
        F.when(at_start, F.col("hour_start")).otherwise(_later("hour_start", -F.col("top.before"))).alias("peak_at"),
        ((F.col("begun_with") * F.lit(_HOUR_US) + F.col("area")) / F.lit(_MINUTE_US)).alias("busy_minutes"),
    )
    left = F.col("begun_with") + F.col("change")
    hour = F.expr("INTERVAL '1' HOUR")
    spanned = F.when(
        (left > 0) & (F.col("next_hour") > F.col("hour_start") + hour),
        F.sequence(F.col("hour_start") + hour, F.col("next_hour") - hour, hour),
    )
    without_ends = F.transform(
        F.coalesce(spanned, F.array().cast("array<timestamp_ntz>")),
        lambda h: F.struct(
            h.alias("hour_start"), left.alias("peak_trips"), h.alias("peak_at"), (left * F.lit(60.0)).alias("busy_minutes")
        ),
    )
    return hours.select(F.inline(F.concat(F.array(own), without_ends))).where("peak_trips > 0")


ZONE_CAB_BALANCE_SQL = """
WITH ends AS (
  SELECT PULocationID AS zone_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start, 1 AS departed, 0 AS arrived
  FROM yellow_trips
  UNION ALL
  SELECT DOLocationID, date_trunc('hour', tpep_dropoff_datetime), 0, 1 FROM yellow_trips)
SELECT zone_id, hour_start, SUM(departed) AS departures, SUM(arrived) AS arrivals,
       SUM(SUM(arrived) - SUM(departed)) OVER (PARTITION BY zone_id ORDER BY hour_start) AS balance
FROM ends GROUP BY zone_id, hour_start
"""


def zone_cab_balance(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per zone and clock hour, and the cabs gained since the start.

    ``balance`` is the zone's arrivals minus its departures up to and including
    the hour.  One scan counts both ends of each trip.
    """
    require_columns(trips, PICKUP_TIME, DROPOFF_TIME, "PULocationID", "DOLocationID")
    end = lambda zone, time, arrived: F.struct(
        F.col(zone).alias("zone_id"), hour_start(time).alias("hour_start"), F.lit(arrived).alias("arrived")
    )
    counts = (
        trips.select(F.inline(F.array(end("PULocationID", PICKUP_TIME, False), end("DOLocationID", DROPOFF_TIME, True))))
        .groupBy("zone_id", "hour_start")
        .agg(F.count_if(~F.col("arrived")).alias("departures"), F.count_if("arrived").alias("arrivals"))
    )
    gained = F.sum(F.col("arrivals") - F.col("departures"))
    return counts.withColumn("balance", gained.over(Window.partitionBy("zone_id").orderBy("hour_start")))


WAIT_FOR_NEXT_PICKUP_SQL = """
WITH ended AS (
  SELECT DOLocationID AS zone_id, tpep_dropoff_datetime AS t FROM yellow_trips
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
begun AS (SELECT DISTINCT PULocationID AS zone_id, tpep_pickup_datetime AS t FROM yellow_trips)
SELECT ended.zone_id, COUNT(*) AS dropoff_count, COUNT(begun.t) AS followed_count,
       quantile_cont(date_diff('microsecond', ended.t, begun.t) / 60000000.0, 0.5) AS median_wait
FROM ended ASOF LEFT JOIN begun ON ended.zone_id = begun.zone_id AND ended.t <= begun.t
GROUP BY ended.zone_id
"""


def wait_for_next_pickup(trips: DataFrame) -> DataFrame:
    """Per drop-off zone, the median minutes until the next pickup in the same zone.

    The next pickup is looked for among the instants of the drop-off's own hour,
    then in the first pickups of the zone's later hours.  Equal waits are
    counted before the median is taken.  Output: zone_id, dropoff_count,
    followed_count (drop-offs that a pickup follows), median_wait.
    """
    require_columns(trips, PICKUP_TIME, DROPOFF_TIME, "PULocationID", "DOLocationID")
    end = lambda zone, time, dropped: F.struct(F.col(zone).alias("zone_id"), F.col(time).alias("at"), dropped.alias("dropped"))
    began = end("PULocationID", PICKUP_TIME, F.lit(False))
    ended = end("DOLocationID", DROPOFF_TIME, F.lit(True))
    both = F.col(DROPOFF_TIME) > F.col(PICKUP_TIME)
    instants = (
        trips.select(F.inline(F.when(both, F.array(began, ended)).otherwise(F.array(began))))
        .groupBy("zone_id", hour_start("at").alias("hour_start"), "at")
        .agg(F.count_if("dropped").alias("dropoffs"), F.min(F.when(~F.col("dropped"), F.col("at"))).alias("pickup"))
    )
    rest_of_hour = Window.partitionBy("zone_id", "hour_start").orderBy("at").rowsBetween(0, Window.unboundedFollowing)
    waits = (
        instants.withColumn("next", F.min("pickup").over(rest_of_hour))
        .where("dropoffs > 0")
        .groupBy("zone_id", "hour_start", microseconds_between("at", "next").alias("wait"), F.when(F.col("next").isNull(), F.col("at")).alias("open"))
        .agg(F.sum("dropoffs").alias("dropoffs"))
    )
    later_hours = Window.partitionBy("zone_id").orderBy("hour_start").rowsBetween(1, Window.unboundedFollowing)
    later = (
        instants.groupBy("zone_id", "hour_start")
        .agg(F.min("pickup").alias("first"))
        .withColumn("first_later", F.min("first").over(later_hours))
        .drop("first")
    )
    wait = F.coalesce("wait", microseconds_between("open", "first_later"))
    return (
        waits.join(later, ["zone_id", "hour_start"])
        .groupBy("zone_id", wait.alias("wait"))
        .agg(F.sum("dropoffs").alias("dropoffs"))
        .groupBy("zone_id")
        .agg(
            F.sum("dropoffs").alias("dropoff_count"),
            F.coalesce(F.sum(F.when(F.col("wait").isNotNull(), F.col("dropoffs"))), F.lit(0)).alias("followed_count"),
            (F.percentile("wait", F.lit(0.5), F.col("dropoffs")) / F.lit(_MINUTE_US)).alias("median_wait"),
        )
    )


DROPOFFS_INTO_BURSTS_SQL = """
WITH p AS (
  SELECT PULocationID AS zone_id, tpep_pickup_datetime AS t, COUNT(*) AS n FROM yellow_trips GROUP BY 1, 2),
f AS (
  SELECT *, COALESCE(t - LAG(t) OVER w >= INTERVAL 30 MINUTE, TRUE) AS starts FROM p WINDOW w AS (PARTITION BY zone_id ORDER BY t)),
s AS (SELECT *, SUM(starts::INT) OVER (PARTITION BY zone_id ORDER BY t) AS burst FROM f),
b AS (SELECT zone_id, MIN(t) AS burst_start, MAX(t) AS burst_end, CAST(SUM(n) AS BIGINT) AS pickup_count FROM s GROUP BY zone_id, burst)
SELECT b.*, COUNT(d.DOLocationID) AS dropoff_count
FROM b LEFT JOIN yellow_trips d ON d.DOLocationID = b.zone_id AND d.tpep_dropoff_datetime BETWEEN b.burst_start AND b.burst_end
GROUP BY ALL
"""


def dropoffs_into_bursts(trips: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """For each burst of pickups in a zone, the drop-offs in that zone while it lasted.

    A burst is a longest run of pickups less than ``gap_minutes`` apart; it lasts
    from its first pickup to its last, both included.  Output: zone_id,
    burst_start, burst_end, pickup_count, dropoff_count.

    Drop-offs are counted per zone and instant, then meet the bursts by zone and
    clock hour: a burst of days has one row for each of its hours, so a zone
    with a third of all trips is joined by many tasks, and no task compares
    more than an hour's instants with the bursts of that hour.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    bursts = zone_sessions(trips, gap_minutes).select(
        "zone_id", F.col("session_start").alias("burst_start"), (F.col("session_end") - gap).alias("burst_end"), F.col("trip_count").alias("pickup_count")
    )
    hours = F.sequence(hour_start("burst_start"), hour_start("burst_end"), F.expr("INTERVAL 1 HOUR"))
    in_hours = bursts.withColumn("hour", F.explode(hours)).alias("b")
    arrivals = (
        trips.groupBy(F.col("DOLocationID").alias("zone_id"), F.col(DROPOFF_TIME).alias("at"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("hour", hour_start("at"))
        .alias("d")
    )
    meanwhile = (
        (F.col("b.zone_id") == F.col("d.zone_id")) & (F.col("b.hour") == F.col("d.hour")) & F.col("at").between(F.col("burst_start"), F.col("burst_end"))
    )
    return (
        in_hours.join(arrivals, meanwhile, "left")
        .groupBy("b.zone_id", "burst_start", "burst_end", "pickup_count")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("dropoff_count"))
    )
