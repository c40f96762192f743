"""Day-partitioned Parquet: one folder per pickup date, read back by pruning.

Writing gathers the rows of a day, so that a day has few files, and splits a
busy day over several tasks, which a ``repartition("pickup_date")`` would not.
``max_records_per_file`` caps file size.

Reading filters on the partition column, which Spark resolves against the
folder names before any file is opened (``PartitionFilters`` in the plan).
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabwise.functions.columns import exact_sum, hour_start, record_fingerprint, trip_date
from cabwise.operators.daily import DEFAULT_DAYS, requested_days
from cabwise.schema import DROPOFF_TIME, PICKUP_TIME, require_columns

PARTITION_COLUMN = "pickup_date"


def with_pickup_date(trips: DataFrame, time_col: str = PICKUP_TIME) -> DataFrame:
    require_columns(trips, time_col)
    return trips.withColumn(PARTITION_COLUMN, trip_date(time_col))


def distinct_by_day(dated: DataFrame, rows_per_part: int = 1_000_000) -> DataFrame:
    """Each distinct record of ``dated``, which has ``pickup_date``, once and gathered by day.

    One shuffle does both.  Every day is cut into parts of about ``rows_per_part``
    records by a hash of the whole record, so that copies meet, a busy day is
    shared by many tasks, and no task depends on the size of the table.
    """
    days = dated.groupBy(F.col(PARTITION_COLUMN).alias("_day")).agg(F.ceil(F.count(F.lit(1)) / F.lit(rows_per_part)).alias("_parts"))
    placed = dated.join(F.broadcast(days), F.col(PARTITION_COLUMN).eqNullSafe(F.col("_day")))
    part = F.pmod(record_fingerprint(tuple(dated.columns), dated.schema)[0], F.col("_parts"))
    gathered = placed.select(*dated.columns, part.alias("_part")).repartition(PARTITION_COLUMN, "_part")
    return gathered.dropDuplicates().drop("_part")


def write_by_day(
    trips: DataFrame,
    path: str,
    mode: str = "overwrite",
    time_col: str = PICKUP_TIME,
    max_records_per_file: int | None = None,
    gathered: bool = False,
) -> None:
    """Write all rows and columns plus ``pickup_date``, one folder per day.

    ``overwrite`` replaces every day at ``path``, including days absent from
    this input, whatever the session's partition-overwrite setting.  Rows are
    gathered by day, and adaptive execution splits a large day over several
    tasks, each of which writes a file.  Rows that are ``gathered`` already are
    written where they are.
    """
    dated = with_pickup_date(trips, time_col)
    if not gathered:
        dated = dated.hint("rebalance", PARTITION_COLUMN)
    writer = (
        dated.write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy(PARTITION_COLUMN)
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.parquet(path)


def merge_by_day(trips: DataFrame, path: str, time_col: str = PICKUP_TIME) -> None:
    """Add records to the day-partitioned table at ``path``, rewriting only their days.

    Records that the table has already are not added again, and a rewritten day
    holds each record once, so a merge can be repeated.  A day is replaced when
    its new files are complete.  Records without a pickup time are one more day.
    """
    added = with_pickup_date(trips, time_col)
    days = [row[0] for row in added.select(PARTITION_COLUMN).distinct().collect()]
    if not days:
        return
    touched = F.col(PARTITION_COLUMN).isin([day for day in days if day is not None])
    if None in days:
        touched = touched | F.col(PARTITION_COLUMN).isNull()
    stored = trips.sparkSession.read.schema(added.schema).parquet(path).filter(touched)
    merged = distinct_by_day(stored.unionByName(added))
    writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(PARTITION_COLUMN).parquet(path)


def _rows_per_file(stored: DataFrame) -> DataFrame:
    return stored.groupBy(PARTITION_COLUMN, "_file").agg(F.count(F.lit(1)).alias("rows"))


def with_place_in_day(stored: DataFrame) -> DataFrame:
    """Rows of a day-partitioned table with ``_place``, their number within their day, from 0.

    ``_file`` holds each row's file.  The list of files is broadcast, so no row is shuffled.
    """
    earlier = Window.partitionBy(PARTITION_COLUMN).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")
    starts = _rows_per_file(stored).select(F.col("_file").alias("of"), start)
    rows = stored.withColumn("_row", F.col("_metadata.row_index"))
    return rows.join(F.broadcast(starts), F.col("_file") == F.col("of")).withColumn("_place", F.col("start") + F.col("_row"))


def compact_days(spark: SparkSession, landed: str, target: str, schema: T.StructType, rows_per_file: int = 1_000_000) -> DataFrame:
    """Write the day-partitioned table at ``landed`` anew to ``target``, with the fewest files per day.

    A file holds at most ``rows_per_file`` rows.  ``landed`` is only read, so a
    run that stops midway loses nothing: readers move to ``target`` when this
    function has returned, and a repeated run writes the same again.  Output:
    pickup_date, files_before, files_after, and trip_count and revenue of the
    compacted table as read back.

    A row's place in its day follows from its place in its file and the sizes of
    the files before it, so even a day with a third of all rows is cut into
    files by many tasks.
    """
    dated = T.StructType([*schema.fields, T.StructField(PARTITION_COLUMN, T.DateType())])
    stored = lambda path: spark.read.schema(dated).parquet(path).withColumn("_file", F.col("_metadata.file_path"))
    chunk = F.floor(F.col("_place") / F.lit(rows_per_file))
    placed = with_place_in_day(stored(landed)).withColumn("_chunk", chunk)
    chunks = placed.repartition(PARTITION_COLUMN, "_chunk").select(*dated.names)
    chunks.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).partitionBy(PARTITION_COLUMN).parquet(target)

    after = stored(target).groupBy(PARTITION_COLUMN).agg(
        F.count_distinct("_file").alias("files_after"), F.count(F.lit(1)).alias("trip_count"), exact_sum("total_amount").alias("revenue")
    )
    before = _rows_per_file(stored(landed)).groupBy(F.col(PARTITION_COLUMN).alias("_day")).agg(F.count(F.lit(1)).alias("files_before"))
    return before.join(after, F.col("_day").eqNullSafe(F.col(PARTITION_COLUMN))).select(
        PARTITION_COLUMN, "files_before", "files_after", "trip_count", "revenue"
    )


def read_days(spark: SparkSession, path: str, dates: Sequence[str | dt.date]) -> DataFrame:
    """Rows of the requested days only; other day folders are never opened."""
    days = [d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in dates]
    table = spark.read.parquet(path)
    return table.filter(F.col(PARTITION_COLUMN).isin(days))


def count_days_partitioned(
    spark: SparkSession, path: str, dates: Sequence[str | dt.date] = DEFAULT_DAYS
) -> DataFrame:
    """Trips per requested day from a day-partitioned folder; 0 for empty days."""
    counts = (
        read_days(spark, path, dates)
        .groupBy(F.col(PARTITION_COLUMN).alias("_day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    wanted = requested_days(spark, dates)
    return (
        wanted.join(counts, wanted["pickup_date"] == counts["_day"], "left")
        .select("pickup_date", F.coalesce("_n", F.lit(0)).cast("bigint").alias("trip_count"))
        .orderBy("pickup_date")
    )


PARTITION_TRIPS_BY_DAY_SQL = """
WITH days(pickup_date) AS (VALUES (DATE '2024-01-01'), (DATE '2024-01-15'))
SELECT days.pickup_date, COUNT(t.tpep_pickup_datetime) AS trip_count
FROM days LEFT JOIN yellow_trips t ON CAST(t.tpep_pickup_datetime AS DATE) = days.pickup_date
GROUP BY days.pickup_date ORDER BY days.pickup_date
"""


def partition_trips_by_day(
    trips: DataFrame,
    path: str,
    dates: Sequence[str | dt.date] = DEFAULT_DAYS,
    time_col: str = PICKUP_TIME,
) -> DataFrame:
    """Rewrite the trips by pickup day at ``path``, then count the requested days."""
    write_by_day(trips, path, time_col=time_col)
    return count_days_partitioned(trips.sparkSession, path, dates)


def _bucket(value: str, limits: Sequence) -> Column:
    """How many of the rising ``limits`` a value has reached."""
    return sum((F.coalesce(F.col(value) >= F.lit(limit), F.lit(False)).cast("int") for limit in limits), F.lit(0))


def write_by_zone_and_time(trips: DataFrame, path: str, rows_per_file: int = 5_000_000, least_files: int = 64) -> None:
    """Write the trips so that a lookup by pickup zone alone, or by pickup time alone, opens few files.

    Zones and times are cut into 16 ranges with about as many trips each.  The
    bits of both range numbers are interleaved, and files follow that order:
    each holds a small range of zones within a small range of times.  Parquet
    keeps the range of every column per file and row group, which readers use
    to skip those that a filter cannot match.
    """
    bits = 4
    shares = [i / 2**bits for i in range(1, 2**bits)]
    limits = trips.agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("PULocationID", shares).alias("zones"),
        F.percentile_approx(PICKUP_TIME, shares).alias("times"),
    ).first()
    zone, time = _bucket("PULocationID", limits["zones"] or []), _bucket(PICKUP_TIME, limits["times"] or [])
    bit = lambda number, place: F.shiftright(number, place).bitwiseAND(F.lit(1))
    cell = sum((F.shiftleft(bit(zone, i), 2 * i + 1) + F.shiftleft(bit(time, i), 2 * i) for i in range(bits)), F.lit(0))
    files = max(least_files, math.ceil(limits["rows"] / rows_per_file))
    order = ["_cell", "PULocationID", PICKUP_TIME]
    placed = trips.withColumn("_cell", cell).repartitionByRange(files, *order).sortWithinPartitions(*order)
    placed.drop("_cell").write.mode("overwrite").parquet(path)


def trips_clustered_by_zone_and_time(trips: DataFrame, path: str) -> DataFrame:
    """Store the trips by :func:`write_by_zone_and_time`; return them with ``stored_file``, the name of their file."""
    write_by_zone_and_time(trips, path)
    stored = trips.sparkSession.read.schema(trips.schema).parquet(path)
    return stored.select(*trips.columns, F.col("_metadata.file_name").alias("stored_file"))


def save_bucketed(rows: DataFrame, table: str, path: str, by: str, buckets: int = 64) -> DataFrame:
    """Store ``rows`` at ``path`` as the catalog table ``table``, dealt into buckets by the column ``by``.

    Tables with equal buckets join on that column, and group by it, without a shuffle.
    """
    rows.repartition(buckets, by).write.mode("overwrite").option("path", path).bucketBy(buckets, by).sortBy(by).saveAsTable(table)
    return rows.sparkSession.table(table)


ZONE_TABLES_JOINED_IN_PLACE_SQL = """
WITH p AS (SELECT PULocationID AS zone_id, COUNT(*) AS n, SUM(total_amount) AS revenue FROM yellow_trips GROUP BY 1),
d AS (SELECT DOLocationID AS zone_id, COUNT(*) AS n, SUM(total_amount) AS revenue FROM yellow_trips GROUP BY 1)
SELECT COALESCE(p.zone_id, d.zone_id) AS zone_id, COALESCE(p.n, 0) AS pickup_count, COALESCE(d.n, 0) AS dropoff_count,
       COALESCE(p.revenue, 0) AS pickup_revenue, COALESCE(d.revenue, 0) AS dropoff_revenue
FROM p FULL JOIN d ON p.zone_id = d.zone_id
"""


def join_zone_tables(pickups: DataFrame, dropoffs: DataFrame) -> DataFrame:
    """Pickups and drop-offs with their revenue per zone, from hourly figures stored by :func:`save_bucketed`.

    Both tables are (zone_id, hour_start, trip_count, revenue).  Stored alike,
    they are summed up and joined where they lie.
    """
    by_zone = lambda table, kind: table.groupBy("zone_id").agg(
        F.sum("trip_count").alias(f"{kind}_count"), exact_sum("revenue").alias(f"{kind}_revenue")
    )
    joined = by_zone(pickups, "pickup").hint("merge").join(by_zone(dropoffs, "dropoff"), "zone_id", "full")
    names = ("pickup_count", "dropoff_count", "pickup_revenue", "dropoff_revenue")
    return joined.select("zone_id", *[F.coalesce(name, F.lit(0)).alias(name) for name in names])


def zone_tables_joined_in_place(trips: DataFrame, path: str, names: Sequence[str]) -> DataFrame:
    """Store hourly figures per pickup zone and per drop-off zone under two table ``names``, then join them in place."""
    stored = []
    for name, zone, time in zip(names, ("PULocationID", "DOLocationID"), (PICKUP_TIME, DROPOFF_TIME)):
        hours = trips.groupBy(F.col(zone).alias("zone_id"), hour_start(time).alias("hour_start"))
        figures = hours.agg(F.count(F.lit(1)).alias("trip_count"), exact_sum("total_amount").alias("revenue"))
        stored.append(save_bucketed(figures, name, f"{path}/{name}", "zone_id", buckets=8))
    return join_zone_tables(*stored)
