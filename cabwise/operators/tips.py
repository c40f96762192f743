"""Tipping: pickup zones whose mean tip percentage beats a baseline.

A trip's tip percentage is ``tip / fare * 100`` over positive fares; means are
means of ratios, not ratios of sums.  Each zone's sum and count of ratios are
computed in one aggregate (combined map-side), and the baseline is derived from
that small per-zone result with a window over all of it, so the trips are
scanned once and no value is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabwise.functions.columns import ranked, tip_percent
from cabwise.schema import require_columns


def zone_tip_stats(trips: DataFrame) -> DataFrame:
    """(zone_id, trip_count, _pct_sum, _pct_n, tip_pct) per pickup zone."""
    require_columns(trips, "PULocationID", "fare_amount", "tip_amount")
    pct = tip_percent()
    return (
        trips.filter(F.col("fare_amount") > F.lit(0.0))
        .groupBy(F.col("PULocationID").alias("zone_id"))
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.sum(pct).alias("_pct_sum"),
            F.count(pct).alias("_pct_n"),
        )
        .withColumn("tip_pct", F.try_divide(F.col("_pct_sum"), F.col("_pct_n")))
    )


def _above(stats: DataFrame, baseline, k: int | None) -> DataFrame:
    out = (
        stats.withColumn("baseline_pct", baseline)
        .filter(F.col("tip_pct") > F.col("baseline_pct"))
        .select("zone_id", "tip_pct", "trip_count", "baseline_pct")
    )
    return ranked(out, [F.desc("tip_pct"), F.asc_nulls_last("zone_id")], k)


HIGH_TIP_ZONES_VS_TRIPS_SQL = """
WITH kept AS (SELECT PULocationID, tip_amount / fare_amount * 100 AS pct FROM yellow_trips WHERE fare_amount > 0),
z AS (SELECT PULocationID AS zone_id, AVG(pct) AS tip_pct, COUNT(*) AS trip_count FROM kept GROUP BY 1),
b AS (SELECT AVG(pct) AS baseline_pct FROM kept)
SELECT zone_id, tip_pct, trip_count, baseline_pct FROM z, b
WHERE tip_pct > baseline_pct ORDER BY tip_pct DESC, zone_id
"""


def high_tip_zones_vs_trips(trips: DataFrame, k: int | None = None) -> DataFrame:
    """Zones whose mean tip % beats the mean over all trips (each trip weighted equally)."""
    stats = zone_tip_stats(trips)
    everything = Window.partitionBy()
    baseline = F.try_divide(
        F.sum("_pct_sum").over(everything), F.sum("_pct_n").over(everything)
    )
    return _above(stats, baseline, k)


HIGH_TIP_ZONES_VS_ZONES_SQL = """
WITH kept AS (SELECT PULocationID, tip_amount / fare_amount * 100 AS pct FROM yellow_trips WHERE fare_amount > 0),
z AS (SELECT PULocationID AS zone_id, AVG(pct) AS tip_pct, COUNT(*) AS trip_count FROM kept GROUP BY 1),
b AS (SELECT AVG(tip_pct) AS baseline_pct FROM z)
SELECT zone_id, tip_pct, trip_count, baseline_pct FROM z, b
WHERE tip_pct > baseline_pct ORDER BY tip_pct DESC, zone_id
"""


def high_tip_zones_vs_zones(trips: DataFrame, k: int | None = None) -> DataFrame:
    """Zones whose mean tip % beats the unweighted mean of all zones' tip %."""
    stats = zone_tip_stats(trips)
    baseline = F.avg("tip_pct").over(Window.partitionBy())
    return _above(stats, baseline, k)
