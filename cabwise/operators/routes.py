"""Routes between zones: how many are used in a period, and the fastest chains of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.functions.columns import microseconds_between, trip_date
from cabwise.schema import DROPOFF_TIME, PICKUP_TIME, require_columns
from cabwise.session import checkpoint_root

ROUTES_USED_IN_PERIOD_SQL = """
WITH d AS (SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS trip_date FROM yellow_trips)
SELECT d.trip_date, COUNT(*) AS trip_count, COUNT(DISTINCT (PULocationID, DOLocationID)) AS route_count
FROM d JOIN yellow_trips t ON CAST(t.tpep_pickup_datetime AS DATE) BETWEEN d.trip_date - 6 AND d.trip_date
GROUP BY d.trip_date
"""

#: Log2 of the buckets of a sketch.  14 gives an error of about 1 percent in 16 kB a day.
SKETCH_SIZE = 14


def write_route_summaries(trips: DataFrame, path: str) -> None:
    """Store one row per pickup day at ``path``: the number of trips and a sketch of their routes.

    Sketches are filled in every task and merged after the shuffle, so neither
    the work per task nor the size of a day depends on how trips are spread.
    """
    require_columns(trips, PICKUP_TIME, "PULocationID", "DOLocationID")
    route = F.xxhash64(F.col("PULocationID"), F.lit(0), F.col("DOLocationID"))
    summaries = trips.groupBy(trip_date().alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.hll_sketch_agg(route, SKETCH_SIZE).alias("routes")
    )
    summaries.write.mode("overwrite").parquet(path)


def routes_used_in_period(spark: SparkSession, path: str, days: int = 7) -> DataFrame:
    """(trip_date, trip_count, route_count) for the ``days`` calendar days that end on each day with trips.

    Read from the summaries at ``path`` alone.  ``trip_count`` is exact;
    ``route_count`` estimates the different routes among those trips.
    """
    summaries = spark.read.parquet(path)
    ends = F.explode(F.sequence(F.col("trip_date"), F.date_add("trip_date", days - 1)))
    counted = summaries.withColumn("trip_date", ends).join(summaries.select("trip_date"), "trip_date", "left_semi")
    return counted.groupBy("trip_date").agg(
        F.sum("trip_count").alias("trip_count"), F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("route_count")
    )


def route_minutes(trips: DataFrame) -> DataFrame:
    """(a, b, us): the exact median duration, in microseconds, of the trips from each zone to each other one."""
    duration = microseconds_between(PICKUP_TIME, DROPOFF_TIME)
    moves = trips.where((F.col(DROPOFF_TIME) > F.col(PICKUP_TIME)) & (F.col("PULocationID") != F.col("DOLocationID")))
    return moves.groupBy(F.col("PULocationID").alias("a"), F.col("DOLocationID").alias("b")).agg(F.median(duration).alias("us"))


def fastest_zone_routes(trips: DataFrame) -> DataFrame:
    """(from_zone, to_zone, minutes, direct_minutes): the least typical travel time between any two zones.

    A route is a chain of legs, each as long as the median of its trips.  Known
    routes are made longer by one leg at a time, as long as that finds a
    quicker one.  Only routes that the round before bettered are tried, and
    only legs that no other route beats, as no other leg can be part of a
    fastest route.  Sums of microseconds are exact, so their order is
    irrelevant.  The tables hold one row per pair of zones, whatever the
    number of trips.
    """
    checkpoint_root(trips.sparkSession)
    legs = route_minutes(trips).checkpoint()
    best, bettered = legs, legs
    while True:
        useful = legs.join(best.withColumnRenamed("us", "best"), ["a", "b"]).where("us <= best")
        longer = (
            bettered.select("a", F.col("b").alias("via"), F.col("us").alias("first"))
            .join(useful.select(F.col("a").alias("via"), "b", "us"), "via")
            .where("a != b")
            .groupBy("a", "b")
            .agg(F.min(F.col("first") + F.col("us")).alias("new"))
        )
        merged = best.join(longer, ["a", "b"], "full").select(
            "a", "b", F.least("us", "new").alias("us"), F.coalesce(F.col("new") < F.col("us"), F.col("us").isNull()).alias("is_new")
        )
        merged = merged.checkpoint()
        best, bettered = merged.drop("is_new"), merged.where("is_new").drop("is_new")
        if bettered.isEmpty():
            break
    minutes = lambda us: F.col(us) / 60_000_000
    return best.join(legs.withColumnRenamed("us", "direct"), ["a", "b"], "left").select(
        F.col("a").alias("from_zone"), F.col("b").alias("to_zone"), minutes("us").alias("minutes"), minutes("direct").alias("direct_minutes")
    )
