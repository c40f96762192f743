"""Trip figures for publication, in which no single trip can be made out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.functions.columns import exact_sum, hour_start
from cabwise.operators.quality import NET_TRIP_CHARGES_SQL, net_trip_charges
from cabwise.schema import PICKUP_TIME

PUBLISH_OPEN_TRIP_COUNTS_SQL = f"""
WITH net AS ({NET_TRIP_CHARGES_SQL}),
h AS (
  SELECT *, date_trunc('hour', tpep_pickup_datetime) AS hour,
         COUNT(*) OVER (PARTITION BY date_trunc('hour', tpep_pickup_datetime), PULocationID, DOLocationID) AS n FROM net),
z AS (
  SELECT h.*, COALESCE(p.Borough, 'Unknown') AS pickup_borough, COALESCE(d.Borough, 'Unknown') AS dropoff_borough
  FROM h LEFT JOIN taxi_zones p ON p.LocationID = PULocationID LEFT JOIN taxi_zones d ON d.LocationID = DOLocationID)
SELECT 'hour' AS detail, hour AS starts_at, PULocationID AS pickup_zone, DOLocationID AS dropoff_zone, pickup_borough, dropoff_borough,
       COUNT(*) AS trip_count, AVG(trip_distance) AS avg_distance, AVG(net_total) AS avg_total
FROM z WHERE n >= 5 GROUP BY ALL
UNION ALL
SELECT 'day', CAST(CAST(hour AS DATE) AS TIMESTAMP), NULL, NULL, pickup_borough, dropoff_borough, COUNT(*), AVG(trip_distance), AVG(net_total)
FROM z WHERE n < 5 GROUP BY ALL HAVING COUNT(*) >= 5
"""


def open_trip_counts(trips: DataFrame, zones: DataFrame, fewest: int = 5) -> DataFrame:
    """Counts and means of the trips, each row over at least ``fewest`` of them.

    Trips between two zones within one clock hour are one row, ``detail`` hour, if
    there are enough.  The others are one row per day and pair of boroughs,
    ``detail`` day, again if there are enough; the rest is withheld.  No trip is
    in two rows.  Trips are those of :func:`net_trip_charges`.  Zones that the
    lookup lacks are in the borough Unknown.

    Trips are summed up once per hour and pair of zones.  Both levels of detail
    and the names of the boroughs need only these sums.
    """
    figures = ("trip_count", "distance", "total")
    hours = net_trip_charges(trips).groupBy(
        hour_start(PICKUP_TIME).alias("starts_at"), F.col("PULocationID").alias("pickup_zone"), F.col("DOLocationID").alias("dropoff_zone")
    )
    groups = hours.agg(F.count(F.lit(1)).alias("trip_count"), F.sum("trip_distance").alias("distance"), exact_sum("net_total").alias("total"))
    for end in ("pickup", "dropoff"):
        boroughs = zones.select(F.col("LocationID").alias(f"{end}_zone"), F.col("Borough").alias(f"{end}_borough"))
        groups = groups.join(boroughs, f"{end}_zone", "left").fillna("Unknown", [f"{end}_borough"])
    enough = F.col("trip_count") >= fewest
    day = F.to_date("starts_at").cast("timestamp_ntz")
    days = groups.where(~enough).groupBy(day.alias("starts_at"), "pickup_borough", "dropoff_borough").agg(*[F.sum(c).alias(c) for c in figures])
    detailed = lambda rows, name: rows.where(enough).withColumn("detail", F.lit(name))
    return detailed(groups, "hour").unionByName(detailed(days, "day"), allowMissingColumns=True).select(
        "detail",
        "starts_at",
        "pickup_zone",
        "dropoff_zone",
        "pickup_borough",
        "dropoff_borough",
        "trip_count",
        (F.col("distance") / F.col("trip_count")).alias("avg_distance"),
        (F.col("total") / F.col("trip_count")).alias("avg_total"),
    )


def publish_open_trip_counts(trips: DataFrame, zones: DataFrame, path: str, fewest: int = 5) -> DataFrame:
    """Write :func:`open_trip_counts` to ``path`` and return the published table."""
    counts = open_trip_counts(trips, zones, fewest)
    counts.write.mode("overwrite").parquet(path)
    return trips.sparkSession.read.schema(counts.schema).parquet(path)
