"""Fare statistics: summaries, per-payment means, exact and approximate quantiles,
and a least-squares fit of fare against distance.

Quantiles per zone start from counts of each fare in each zone, which are far
fewer than the trips.  Quantiles over all trips use ``percentile_approx``, a
Greenwald-Khanna sketch whose size depends only on the accuracy asked for.  Both merge partial results map-side, so a pickup zone with
a third of all trips is summarised in many tasks before one final merge.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabwise.functions.columns import exact_mean, exact_sum
from cabwise.schema import require_columns


def positive_fares(trips: DataFrame) -> DataFrame:
    require_columns(trips, "fare_amount")
    return trips.filter(F.col("fare_amount") > F.lit(0.0))


FARE_SUMMARY_SQL = """
SELECT SUM(fare_amount) AS total_fare, AVG(fare_amount) AS avg_fare, COUNT(*) AS trip_count,
       MAX(fare_amount) AS max_fare, MIN(fare_amount) AS min_fare
FROM yellow_trips WHERE fare_amount > 0
"""


def fare_summary_columns() -> list:
    return [
        exact_sum("fare_amount").alias("total_fare"),
        exact_mean("fare_amount").alias("avg_fare"),
        F.count(F.lit(1)).alias("trip_count"),
        F.max("fare_amount").alias("max_fare"),
        F.min("fare_amount").alias("min_fare"),
    ]


def fare_summary(trips: DataFrame) -> DataFrame:
    """Total, mean, count, maximum and minimum of the positive fares (one row).

    With no positive fare the count is 0 and the other four are NULL.
    """
    return positive_fares(trips).agg(*fare_summary_columns())


AVG_FARE_BY_PAYMENT_SQL = """
SELECT payment_type, AVG(fare_amount) AS avg_fare
FROM yellow_trips GROUP BY payment_type ORDER BY payment_type NULLS LAST
"""


def avg_fare_by_payment(trips: DataFrame) -> DataFrame:
    """Mean fare per payment type over all trips, zero and negative fares included."""
    require_columns(trips, "payment_type", "fare_amount")
    return (
        trips.groupBy("payment_type")
        .agg(exact_mean("fare_amount").alias("avg_fare"))
        .orderBy(F.asc_nulls_last("payment_type"))
    )


FARE_MEDIAN_BY_ZONE_SQL = """
SELECT PULocationID AS zone_id, COUNT(*) AS trip_count,
       quantile_cont(fare_amount, 0.25) AS fare_p25,
       quantile_cont(fare_amount, 0.5) AS fare_median,
       quantile_cont(fare_amount, 0.75) AS fare_p75
FROM yellow_trips WHERE fare_amount > 0
GROUP BY PULocationID ORDER BY zone_id NULLS LAST
"""


def zone_fare_counts(trips: DataFrame) -> DataFrame:
    """(zone_id, fare_amount, trips): fares repeat, so this is far smaller than the trips."""
    require_columns(trips, "PULocationID")
    return (
        positive_fares(trips)
        .groupBy(F.col("PULocationID").alias("zone_id"), "fare_amount")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def fare_median_by_zone(trips: DataFrame) -> DataFrame:
    """Exact quartiles of each pickup zone's positive fares, linearly interpolated.

    For n sorted fares the p-th percentile sits at 1-based position
    1 + p * (n - 1), interpolating between neighbours, as Spark's ``percentile``
    computes it.
    """
    q = F.percentile(F.col("fare_amount"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("trips"))
    return (
        zone_fare_counts(trips)
        .groupBy("zone_id")
        .agg(F.sum("trips").alias("trip_count"), q.alias("_q"))
        .select(
            "zone_id",
            "trip_count",
            F.col("_q")[0].alias("fare_p25"),
            F.col("_q")[1].alias("fare_median"),
            F.col("_q")[2].alias("fare_p75"),
        )
        .orderBy(F.asc_nulls_last("zone_id"))
    )


def sketch_accuracy(relative_error: float) -> int:
    """``percentile_approx`` accuracy whose rank error is well inside the bound."""
    if not 0 < relative_error < 1:
        raise ValueError("relative_error must lie in (0, 1)")
    return max(10_000, math.ceil(10 / relative_error))


DEFAULT_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_fare_quantiles(
    trips: DataFrame,
    quantiles: Sequence[float] = DEFAULT_QUANTILES,
    relative_error: float = 0.01,
) -> DataFrame:
    """Approximate quantiles of the positive fares, one row per requested quantile.

    One sketch answers every quantile, so the rows are monotone in p.
    """
    probs = [float(p) for p in quantiles]
    sketch = F.percentile_approx(
        F.col("fare_amount"), F.array(*[F.lit(p) for p in probs]), sketch_accuracy(relative_error)
    )
    return (
        positive_fares(trips)
        .agg(sketch.alias("_v"))
        .select(
            F.inline(
                F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("quantile"), F.col("_v").alias("fare"))
            )
        )
        .select(F.col("quantile").cast("double"), F.col("fare").cast("double"))
    )


def approx_zone_fare_median(trips: DataFrame) -> DataFrame:
    """Median positive fare per pickup zone, with the fare count.

    The median is the least fare that at least half of the zone's fares do not
    exceed, read off a running count over the zone's distinct fares.
    """
    zone = Window.partitionBy("zone_id")
    return (
        zone_fare_counts(trips)
        .withColumn("_below", F.sum("trips").over(zone.orderBy("fare_amount")))
        .withColumn("trip_count", F.sum("trips").over(zone))
        .filter(F.col("_below") * 2 >= F.col("trip_count"))
        .groupBy("zone_id", "trip_count")
        .agg(F.min("fare_amount").cast("double").alias("approx_median"))
        .orderBy(F.asc_nulls_last("zone_id"))
    )


FARE_DISTANCE_FIT_SQL = """
SELECT COUNT(*) AS trip_count,
       regr_slope(fare_amount, trip_distance) AS slope,
       regr_intercept(fare_amount, trip_distance) AS intercept,
       regr_r2(fare_amount, trip_distance) AS r_squared
FROM yellow_trips
WHERE RatecodeID = 1 AND fare_amount > 0 AND trip_distance > 0 AND trip_distance <= 100
"""


def fare_distance_fit(
    trips: DataFrame, rate_code: int = 1, max_distance: float = 100.0
) -> DataFrame:
    """Ordinary least-squares line of fare on distance for standard-rate trips.

    Spark's ``regr_*`` aggregates accumulate centred moments in one pass and
    merge them exactly across partitions, so the fit is numerically stable and
    needs no second scan.  All NULL when fewer than two distinct distances
    remain.
    """
    require_columns(trips, "RatecodeID", "fare_amount", "trip_distance")
    kept = trips.filter(
        (F.col("RatecodeID") == F.lit(rate_code))
        & (F.col("fare_amount") > F.lit(0.0))
        & (F.col("trip_distance") > F.lit(0.0))
        & (F.col("trip_distance") <= F.lit(max_distance))
    )
    y, x = F.col("fare_amount"), F.col("trip_distance")
    return kept.agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r_squared"),
    )
