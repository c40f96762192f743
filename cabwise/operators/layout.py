"""Answers that must not depend on physical layout: cached subsets and
repartitioned counts.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.schema import require_columns

CACHE_REUSE_COUNTS_SQL = """
SELECT COUNT(*) AS subset_count, COUNT(*) FILTER (WHERE trip_distance > 5) AS long_trip_count
FROM yellow_trips WHERE fare_amount > 20
"""


def cache_reuse_counts(
    trips: DataFrame,
    min_fare: float = 20.0,
    min_distance: float = 5.0,
    cache: bool = True,
) -> DataFrame:
    """Materialise ``fare > min_fare`` once, then count it and its long part.

    Only the one column the second count needs is kept, so the materialised
    copy is a fraction of the table.  It is stored in memory with spill to disk;
    blocks lost with an executor are recomputed from the scan.  The copy is
    released before returning, so later queries never read it by accident.
    Returns a one-row frame of the two counts, which are the same with or
    without ``cache``.
    """
    require_columns(trips, "fare_amount", "trip_distance")
    subset = trips.filter(F.col("fare_amount") > F.lit(min_fare)).select("trip_distance")
    if cache:
        subset = subset.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        subset_count = subset.count()
        long_trip_count = subset.filter(F.col("trip_distance") > F.lit(min_distance)).count()
    finally:
        if cache:
            subset.unpersist()
    return trips.sparkSession.createDataFrame(
        [(subset_count, long_trip_count)], "subset_count bigint, long_trip_count bigint"
    )


def cache_speed_comparison(trips: DataFrame, min_fare: float = 20.0, min_distance: float = 5.0) -> DataFrame:
    """Time the counts of :func:`cache_reuse_counts` without and with a materialised copy.

    The uncached counts come first, while no copy exists that Spark could read
    instead of the table.  Output: a row each for ``cached`` false and true, with
    both counts, the seconds spent on the copy and the seconds spent on counting.
    """
    require_columns(trips, "fare_amount", "trip_distance")
    subset = trips.filter(F.col("fare_amount") > F.lit(min_fare)).select("trip_distance")

    def timed_counts() -> tuple[int, int, float]:
        start = time.perf_counter()
        counts = subset.count(), subset.filter(F.col("trip_distance") > F.lit(min_distance)).count()
        return *counts, time.perf_counter() - start

    n, n_long, seconds = timed_counts()
    rows = [(False, n, n_long, 0.0, seconds)]
    start = time.perf_counter()
    subset.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        subset.write.format("noop").mode("overwrite").save()
        prepared = time.perf_counter() - start
        n, n_long, seconds = timed_counts()
    finally:
        subset.unpersist()
    rows.append((True, n, n_long, prepared, seconds))
    return trips.sparkSession.createDataFrame(
        rows,
        "cached boolean, subset_count bigint, long_trip_count bigint, prepare_seconds double, count_seconds double",
    )


REPARTITIONED_COUNTS_SQL = """
SELECT p.num_partitions, (SELECT COUNT(*) FROM yellow_trips WHERE fare_amount > 20) AS trip_count
FROM (VALUES (4), (8), (16)) AS p(num_partitions)
ORDER BY 1
"""


def repartitioned_counts(
    trips: DataFrame, partitions: Sequence[int] = (4, 8, 16), min_fare: float = 20.0
) -> DataFrame:
    """Count ``fare > min_fare`` after redistributing the trips into n partitions.

    One row per n.  Catalyst moves the filter below the round-robin shuffle and
    prunes every column, so each shuffle carries only the surviving rows.
    """
    require_columns(trips, "fare_amount")
    parts = [
        trips.repartition(int(n))
        .filter(F.col("fare_amount") > F.lit(min_fare))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .select(F.lit(int(n)).cast("int").alias("num_partitions"), "trip_count")
        for n in partitions
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
