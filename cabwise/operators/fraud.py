"""Fare-fraud screens: a large metered fare for a very short trip.

Filters are plain column-versus-literal comparisons, so Parquet scans receive
them as pushed filters and skip row groups whose statistics rule them out.
Counts per zone are combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabwise.functions.columns import exact_mean, is_suspicious, ranked
from cabwise.operators.lookup import label_by_zone
from cabwise.schema import require_columns

# Columns a suspicious-trip listing shows by default.
SUSPICIOUS_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "fare_amount",
    "trip_distance",
    "passenger_count",
)


def suspicious_filter(
    min_fare: float = 50.0, max_distance: float = 1.0, require_passengers: bool = True
) -> Column:
    """The screen as a filter predicate (a NULL fails, as in any WHERE clause)."""
    cond = (F.col("fare_amount") > F.lit(min_fare)) & (F.col("trip_distance") < F.lit(max_distance))
    if require_passengers:
        cond = cond & (F.col("passenger_count") > F.lit(0))
    return cond


SUSPICIOUS_TRIPS_SQL = """
SELECT VendorID, tpep_pickup_datetime, fare_amount, trip_distance, passenger_count
FROM yellow_trips
WHERE fare_amount > 50 AND trip_distance < 1 AND passenger_count > 0
"""


def suspicious_trips(
    trips: DataFrame,
    min_fare: float = 50.0,
    max_distance: float = 1.0,
    require_passengers: bool = True,
    columns: Sequence[str] | None = SUSPICIOUS_COLUMNS,
    limit: int | None = None,
) -> DataFrame:
    """Trips with ``fare > min_fare``, ``distance < max_distance`` and passengers.

    All bounds are strict; zero distances qualify.  Repeated records appear as
    often as they occur.  ``columns=None`` keeps every column; ``limit`` returns
    an arbitrary sample of that many rows, for display only.
    """
    require_columns(trips, "fare_amount", "trip_distance", "passenger_count")
    out = trips.filter(suspicious_filter(min_fare, max_distance, require_passengers))
    if columns is not None:
        out = out.select(*columns)
    return out if limit is None else out.limit(limit)


SUSPICIOUS_TRIP_COUNT_SQL = """
SELECT COUNT(*) AS fraud_count FROM yellow_trips
WHERE fare_amount > 50 AND trip_distance < 1 AND passenger_count > 0
"""

SUSPICIOUS_TRIP_COUNT_ANY_OCCUPANCY_SQL = """
SELECT COUNT(*) AS fraud_count FROM yellow_trips
WHERE fare_amount > 50 AND trip_distance < 1
"""


def suspicious_trip_count(
    trips: DataFrame,
    min_fare: float = 50.0,
    max_distance: float = 1.0,
    require_passengers: bool = True,
) -> DataFrame:
    """One row, ``fraud_count``: how many trips the screen selects (0 when none)."""
    return trips.filter(suspicious_filter(min_fare, max_distance, require_passengers)).agg(
        F.count(F.lit(1)).alias("fraud_count")
    )


SUSPICIOUS_BY_ZONE_SQL = """
SELECT PULocationID AS zone_id, COUNT(*) AS fraud_count, AVG(fare_amount) AS avg_fraud_fare
FROM yellow_trips
WHERE fare_amount > 50 AND trip_distance < 1 AND passenger_count > 0
GROUP BY PULocationID
ORDER BY fraud_count DESC, zone_id ASC NULLS LAST
"""


def _suspicious_per_zone(trips: DataFrame, **screen) -> DataFrame:
    require_columns(trips, "PULocationID", "fare_amount")
    return (
        trips.filter(suspicious_filter(**screen))
        .groupBy(F.col("PULocationID").alias("zone_id"))
        .agg(
            F.count(F.lit(1)).alias("fraud_count"),
            exact_mean("fare_amount").alias("avg_fraud_fare"),
        )
    )


def suspicious_by_zone(
    trips: DataFrame,
    min_fare: float = 50.0,
    max_distance: float = 1.0,
    require_passengers: bool = True,
    k: int | None = None,
) -> DataFrame:
    """Per pickup zone: suspicious trips and their mean fare, largest count first."""
    per_zone = _suspicious_per_zone(
        trips, min_fare=min_fare, max_distance=max_distance, require_passengers=require_passengers
    )
    return ranked(per_zone, [F.desc("fraud_count"), F.asc_nulls_last("zone_id")], k)


SUSPICIOUS_BY_ZONE_NAMED_SQL = """
SELECT t.PULocationID AS zone_id, z.Zone AS zone, z.Borough AS borough,
       COUNT(*) AS fraud_count, AVG(t.fare_amount) AS avg_fraud_fare
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.fare_amount > 50 AND t.trip_distance < 1 AND t.passenger_count > 0
GROUP BY 1, 2, 3
ORDER BY fraud_count DESC, zone_id ASC NULLS LAST
"""


def suspicious_by_zone_named(
    trips: DataFrame,
    zones: DataFrame,
    min_fare: float = 50.0,
    max_distance: float = 1.0,
    require_passengers: bool = True,
) -> DataFrame:
    """Suspicious trips per pickup zone with the zone's stored name and borough."""
    per_zone = _suspicious_per_zone(
        trips, min_fare=min_fare, max_distance=max_distance, require_passengers=require_passengers
    )
    return (
        label_by_zone(per_zone, zones)
        .select(
            "zone_id",
            F.col("_zone").alias("zone"),
            F.col("_borough").alias("borough"),
            "fraud_count",
            "avg_fraud_fare",
        )
        .orderBy(F.desc("fraud_count"), F.asc_nulls_last("zone_id"))
    )


SUSPICIOUS_SHARE_BY_ZONE_SQL = """
SELECT PULocationID AS zone_id, COUNT(*) AS trip_count,
       COUNT(*) FILTER (WHERE fare_amount > 50 AND trip_distance < 1 AND passenger_count > 0) AS fraud_count,
       COUNT(*) FILTER (WHERE fare_amount > 50 AND trip_distance < 1 AND passenger_count > 0) / COUNT(*) AS fraud_share
FROM yellow_trips
GROUP BY PULocationID
ORDER BY fraud_share DESC, zone_id ASC NULLS LAST
"""


def suspicious_share_by_zone(
    trips: DataFrame,
    min_fare: float = 50.0,
    max_distance: float = 1.0,
    require_passengers: bool = True,
) -> DataFrame:
    """Share of each pickup zone's trips that are suspicious, zero-share zones too."""
    require_columns(trips, "PULocationID")
    flag = is_suspicious(min_fare, max_distance, require_passengers)
    return (
        trips.groupBy(F.col("PULocationID").alias("zone_id"))
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.count_if(flag).alias("fraud_count"),
        )
        .withColumn("fraud_share", F.col("fraud_count") / F.col("trip_count"))
        .orderBy(F.desc("fraud_share"), F.asc_nulls_last("zone_id"))
    )


COUNT_ABOVE_FARE_SQL = """
SELECT COUNT(*) AS trip_count FROM yellow_trips WHERE fare_amount > 20
"""


def count_above_fare(trips: DataFrame, min_fare: float = 20.0) -> DataFrame:
    """One row, ``trip_count``: trips with ``fare_amount > min_fare`` (strict)."""
    require_columns(trips, "fare_amount")
    return trips.filter(F.col("fare_amount") > F.lit(min_fare)).agg(
        F.count(F.lit(1)).alias("trip_count")
    )
