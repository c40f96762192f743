"""Day-level series: daily counts, moving averages, changes, running totals.

Trips are first reduced to one row per day (or per zone and day) by an
aggregate that Spark combines map-side; windows then run over those small
series.  A window with no partitioning runs in a single task, which is safe
here because its input has one row per calendar day, never one per trip.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabwise.functions.columns import money_parts, money_total, ranked, trip_date
from cabwise.schema import PICKUP_TIME, require_columns

DEFAULT_DAYS = ("2024-01-01", "2024-01-15")


def daily_counts(trips: DataFrame, time_col: str = PICKUP_TIME, name: str = "daily_trips") -> DataFrame:
    """(trip_date, <name>) for every day with trips; days without trips are absent."""
    require_columns(trips, time_col)
    return trips.groupBy(trip_date(time_col).alias("trip_date")).agg(
        F.count(F.lit(1)).alias(name)
    )


DAILY_MOVING_AVERAGE_SQL = """
WITH d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, COUNT(*) AS daily_trips
           FROM yellow_trips GROUP BY 1)
SELECT trip_date, daily_trips,
       AVG(daily_trips) OVER (ORDER BY trip_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS moving_avg
FROM d ORDER BY trip_date
"""


def daily_moving_average(
    trips: DataFrame,
    preceding: int = 3,
    following: int = 3,
    k: int | None = None,
    time_col: str = PICKUP_TIME,
) -> DataFrame:
    """Trips per day and their centred moving average, earliest day first.

    The frame counts rows, not calendar days: missing days are skipped, and the
    frame shrinks at both ends.  ``k`` keeps the first k days, after the window.
    """
    frame = Window.orderBy("trip_date").rowsBetween(-preceding, following)
    out = daily_counts(trips, time_col).withColumn(
        "moving_avg", F.avg("daily_trips").over(frame)
    )
    return ranked(out, [F.asc("trip_date")], k)


ZONE_DAILY_MOVING_AVERAGE_SQL = """
WITH d AS (SELECT PULocationID AS zone_id, CAST(tpep_pickup_datetime AS DATE) AS trip_date,
                  COUNT(*) AS daily_trips
           FROM yellow_trips GROUP BY 1, 2)
SELECT zone_id, trip_date, daily_trips,
       AVG(daily_trips) OVER (PARTITION BY zone_id ORDER BY trip_date
                              ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS moving_avg
FROM d ORDER BY zone_id, trip_date
"""


def zone_daily_moving_average(
    trips: DataFrame,
    preceding: int = 3,
    following: int = 3,
    time_col: str = PICKUP_TIME,
) -> DataFrame:
    """Per pickup zone, trips per day and their centred moving average within the zone.

    The window is partitioned by zone over one row per (zone, day), so no frame
    crosses zones and no partition holds more rows than there are days.
    """
    require_columns(trips, "PULocationID", time_col)
    per_day = trips.groupBy(
        F.col("PULocationID").alias("zone_id"), trip_date(time_col).alias("trip_date")
    ).agg(F.count(F.lit(1)).alias("daily_trips"))
    frame = Window.partitionBy("zone_id").orderBy("trip_date").rowsBetween(-preceding, following)
    return per_day.withColumn("moving_avg", F.avg("daily_trips").over(frame)).orderBy(
        F.asc_nulls_last("zone_id"), "trip_date"
    )


DAY_OVER_DAY_CHANGE_SQL = """
WITH d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, COUNT(*) AS daily_trips
           FROM yellow_trips GROUP BY 1)
SELECT trip_date, daily_trips,
       LAG(daily_trips) OVER (ORDER BY trip_date) AS previous_trips,
       daily_trips - LAG(daily_trips) OVER (ORDER BY trip_date) AS change
FROM d ORDER BY trip_date
"""


def day_over_day_change(trips: DataFrame, time_col: str = PICKUP_TIME) -> DataFrame:
    """Trips per day beside the previous day that had trips, and the change."""
    by_day = Window.orderBy("trip_date")
    return (
        daily_counts(trips, time_col)
        .withColumn("previous_trips", F.lag("daily_trips").over(by_day))
        .withColumn("change", F.col("daily_trips") - F.col("previous_trips"))
        .orderBy("trip_date")
    )


CUMULATIVE_DAILY_REVENUE_SQL = """
WITH d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, SUM(total_amount) AS revenue
           FROM yellow_trips GROUP BY 1)
SELECT trip_date, revenue,
       SUM(revenue) OVER (ORDER BY trip_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM d ORDER BY trip_date
"""


def cumulative_daily_revenue(trips: DataFrame, time_col: str = PICKUP_TIME) -> DataFrame:
    """Revenue per day and the running total up to and including each day.

    The running total accumulates the exact per-day parts, so the last row
    equals the grand total to the cent.
    """
    require_columns(trips, time_col, "total_amount")
    per_day = trips.groupBy(trip_date(time_col).alias("trip_date")).agg(
        *money_parts("total_amount", "revenue")
    )
    upto = Window.orderBy("trip_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_day.select(
        "trip_date",
        money_total("revenue").alias("revenue"),
        *[F.sum(f"revenue_{p}").over(upto).alias(f"running_{p}") for p in ("cents", "rest", "n")],
    )
    return running.select(
        "trip_date", "revenue", money_total("running").alias("cumulative_revenue")
    ).orderBy("trip_date")


DAILY_REVENUE_BY_ZONE_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, PULocationID AS zone_id,
       COUNT(*) AS trip_count, SUM(total_amount) AS revenue
FROM yellow_trips GROUP BY 1, 2 ORDER BY 1, 2
"""


def daily_revenue_by_zone(trips: DataFrame, time_col: str = PICKUP_TIME) -> DataFrame:
    """Trips and revenue per (pickup day, pickup zone) with at least one trip."""
    require_columns(trips, time_col, "PULocationID", "total_amount")
    return (
        trips.groupBy(trip_date(time_col).alias("trip_date"), F.col("PULocationID").alias("zone_id"))
        .agg(F.count(F.lit(1)).alias("trip_count"), *money_parts("total_amount", "revenue"))
        .select("trip_date", "zone_id", "trip_count", money_total("revenue").alias("revenue"))
        .orderBy("trip_date", F.asc_nulls_last("zone_id"))
    )


BUSIEST_ZONES_BY_DAY_SQL = """
WITH c AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, PULocationID AS zone_id,
                  COUNT(*) AS trip_count
           FROM yellow_trips GROUP BY 1, 2),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY trip_date ORDER BY trip_count DESC, zone_id ASC NULLS LAST) AS INTEGER) AS day_rank FROM c)
SELECT trip_date, day_rank, zone_id, trip_count FROM r WHERE day_rank <= 3
ORDER BY trip_date, day_rank
"""


def busiest_zones_by_day(trips: DataFrame, k: int = 3, time_col: str = PICKUP_TIME) -> DataFrame:
    """For every pickup day, its k busiest pickup zones, ranked 1..k without ties.

    Spark plans the rank filter as a per-partition group limit, so each day
    keeps only k candidates per task before its window is evaluated.
    """
    require_columns(trips, time_col, "PULocationID")
    counts = trips.groupBy(
        trip_date(time_col).alias("trip_date"), F.col("PULocationID").alias("zone_id")
    ).agg(F.count(F.lit(1)).alias("trip_count"))
    order = Window.partitionBy("trip_date").orderBy(F.desc("trip_count"), F.asc_nulls_last("zone_id"))
    return (
        counts.withColumn("day_rank", F.row_number().over(order))
        .filter(F.col("day_rank") <= F.lit(k))
        .select("trip_date", F.col("day_rank").cast("int"), "zone_id", "trip_count")
        .orderBy("trip_date", "day_rank")
    )


def approx_distinct_routes_per_day(trips: DataFrame, time_col: str = PICKUP_TIME) -> DataFrame:
    """Trips and distinct (pickup, drop-off) id pairs per pickup day.

    Trips are counted per day and pair first.  There are at most as many of
    these as pairs of zones, so the exact number costs little more than a sketch.
    """
    require_columns(trips, time_col, "PULocationID", "DOLocationID")
    return (
        trips.groupBy(trip_date(time_col).alias("trip_date"), "PULocationID", "DOLocationID")
        .agg(F.count(F.lit(1)).alias("trips"))
        .groupBy("trip_date")
        .agg(F.sum("trips").alias("trip_count"), F.count(F.lit(1)).alias("route_count"))
        .orderBy("trip_date")
    )


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def requested_days(spark, dates: Sequence[str | dt.date]) -> DataFrame:
    """A one-column (pickup_date) frame of the requested days, from the caller's list."""
    return spark.createDataFrame([(_as_date(d),) for d in dates], "pickup_date date")


def day_range_filter(trips: DataFrame, dates: Sequence[str | dt.date], time_col: str):
    """``time_col`` within any requested day, as half-open timestamp ranges.

    Comparing the raw timestamp with literals, rather than ``to_date(ts)``,
    lets the Parquet scan push the ranges down and skip row groups.
    """
    ts_type = trips.schema[time_col].dataType
    cond = F.lit(False)
    for d in dates:
        day = _as_date(d)
        lo = F.lit(f"{day.isoformat()} 00:00:00").cast(ts_type)
        hi = F.lit(f"{(day + dt.timedelta(days=1)).isoformat()} 00:00:00").cast(ts_type)
        cond = cond | ((F.col(time_col) >= lo) & (F.col(time_col) < hi))
    return cond


COUNT_DAYS_VIEW_SQL = """
WITH days(pickup_date) AS (VALUES (DATE '2024-01-01'), (DATE '2024-01-15'))
SELECT days.pickup_date, COUNT(t.tpep_pickup_datetime) AS trip_count
FROM days LEFT JOIN yellow_trips t ON CAST(t.tpep_pickup_datetime AS DATE) = days.pickup_date
GROUP BY days.pickup_date ORDER BY days.pickup_date
"""


def count_days_view(
    trips: DataFrame,
    dates: Sequence[str | dt.date] = DEFAULT_DAYS,
    time_col: str = PICKUP_TIME,
) -> DataFrame:
    """Trips on each requested pickup day, through a derived date; 0 for empty days.

    Nothing is rewritten: the requested days become pushed timestamp ranges on
    the scan, the survivors are counted per day, and the counts are joined back
    onto the requested days so a day without trips keeps its row.
    """
    require_columns(trips, time_col)
    spark = trips.sparkSession
    counts = (
        trips.filter(day_range_filter(trips, dates, time_col))
        .groupBy(trip_date(time_col).alias("_day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    days = requested_days(spark, dates)
    return (
        days.join(counts, days["pickup_date"] == counts["_day"], "left")
        .select("pickup_date", F.coalesce("_n", F.lit(0)).cast("bigint").alias("trip_count"))
        .orderBy("pickup_date")
    )
