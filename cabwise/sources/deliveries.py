"""Trip files as they are delivered: drifting schemas, late records, monthly publication."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabwise.functions.columns import copies_together, exact_sum
from cabwise.schema import DROPOFF_TIME, PICKUP_TIME, TRIP_SCHEMA, require_columns
from cabwise.session import checkpoint_root
from cabwise.sources.layout import PARTITION_COLUMN, distinct_by_day, merge_by_day, with_pickup_date, write_by_day


def _converted(name: str, found: T.DataType, wanted: T.DataType) -> Column:
    """A column in the wanted type; a value that it cannot hold fails the read."""
    value = F.col(f"`{name}`")
    if found == wanted:
        return value
    converted = value.try_cast(wanted)
    kept = value.isNull() | F.coalesce(converted.cast(found) == value, F.lit(False))
    lost = F.raise_error(F.concat(F.lit(f"{name} does not fit {wanted.simpleString()}: "), value.cast("string")))
    return F.when(kept, converted).otherwise(lost.cast(wanted))


def combine_trip_deliveries(spark: SparkSession, paths: Sequence[str], schema: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """All Parquet deliveries at ``paths`` as one table with the columns of ``schema``.

    Columns belong together when their names are equal, whatever their case.
    One that a delivery lacks is null for its rows; one that ``schema`` lacks is
    an error, and so is a value that the declared type cannot hold.  Deliveries
    of one form are read by one scan, so the plan grows with the number of forms
    and not of files.
    """
    forms: dict[str, tuple[T.StructType, list[str]]] = {}
    for path in paths:
        form = spark.read.parquet(path).schema
        forms.setdefault(form.json(), (form, []))[1].append(path)
    wanted = {f.name.lower() for f in schema.fields}
    combined = spark.createDataFrame([], schema)
    for form, members in forms.values():
        found = {f.name.lower(): f for f in form.fields}
        if unknown := sorted(found.keys() - wanted):
            raise ValueError(f"{members[0]} has columns that the table lacks: {unknown}")
        columns = [
            _converted(found[f.name.lower()].name, found[f.name.lower()].dataType, f.dataType).alias(f.name)
            if f.name.lower() in found
            else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
        combined = combined.unionByName(spark.read.schema(form).parquet(*members).select(*columns))
    return combined


MERGE_LATE_TRIPS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       COUNT(*) FILTER (WHERE store_and_fwd_flag IS DISTINCT FROM 'Y') AS stored_count,
       COUNT(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS added_count,
       COUNT(*) AS trip_count, SUM(total_amount) AS revenue
FROM (SELECT DISTINCT * FROM yellow_trips) GROUP BY 1
"""


def merge_late_trips(trips: DataFrame, path: str) -> DataFrame:
    """Store the trips by day at ``path``, then merge in those that vehicles held back.

    Records flagged ``Y`` in store_and_fwd_flag were held in the vehicle and
    arrive late.  Output: one row per day of the merged table, with the records
    stored before, those added, their sum and the day's revenue.
    """
    spark = trips.sparkSession
    late = F.coalesce(F.col("store_and_fwd_flag") == F.lit("Y"), F.lit(False))
    write_by_day(distinct_by_day(with_pickup_date(trips.where(~late))), path, gathered=True)
    checkpoint_root(spark)
    count = F.count(F.lit(1))
    dated = with_pickup_date(trips).schema
    stored = spark.read.schema(dated).parquet(path).groupBy(PARTITION_COLUMN).agg(count.alias("stored_count")).checkpoint()
    merge_by_day(trips.where(late), path)
    merged = (
        spark.read.schema(dated)
        .parquet(path)
        .groupBy(PARTITION_COLUMN)
        .agg(count.alias("trip_count"), exact_sum("total_amount").alias("revenue"))
    )
    before = F.coalesce("stored_count", F.lit(0))
    return merged.join(stored, PARTITION_COLUMN, "left").select(
        PARTITION_COLUMN,
        before.alias("stored_count"),
        (F.col("trip_count") - before).alias("added_count"),
        "trip_count",
        "revenue",
    )


PUBLISH_MONTH_TABLE_SQL = """
SELECT t.*, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       p.Zone AS pickup_zone, p.Borough AS pickup_borough, d.Zone AS dropoff_zone, d.Borough AS dropoff_borough
FROM (SELECT DISTINCT * FROM yellow_trips) t
LEFT JOIN taxi_zones p ON t.PULocationID = p.LocationID
LEFT JOIN taxi_zones d ON t.DOLocationID = d.LocationID
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-02-01'
  AND tpep_dropoff_datetime > tpep_pickup_datetime
"""


def rejection_reason(month: str) -> Column:
    """Why a record cannot be a trip of ``month`` (yyyy-mm); null if it can."""
    start = dt.date.fromisoformat(f"{month}-01")
    end = (start + dt.timedelta(days=31)).replace(day=1)
    at = lambda day: F.lit(day.isoformat()).cast("timestamp_ntz")
    return F.when(
        (F.col(PICKUP_TIME) >= at(start)) & (F.col(PICKUP_TIME) < at(end)),
        F.when(F.col(DROPOFF_TIME) > F.col(PICKUP_TIME), F.lit(None)).otherwise(F.lit("no_duration")),
    ).otherwise(F.lit("wrong_month"))


def publish_month_table(
    trips: DataFrame, zones: DataFrame, path: str, quarantine_path: str, month: str = "2024-01"
) -> tuple[DataFrame, DataFrame]:
    """Publish a month's raw trips; return the published and the quarantined records.

    Resubmitted copies are removed.  Records of another month or without a
    duration go to the quarantine, each with its ``reason``.  The others get
    the names of their zones and are stored by pickup day.  Each month has a
    folder of its own in both tables, which publishing the month again replaces.
    """
    require_columns(trips, PICKUP_TIME, DROPOFF_TIME, "PULocationID", "DOLocationID")
    spark, reason = trips.sparkSession, rejection_reason(month)
    published, quarantined = f"{path}/month={month}", f"{quarantine_path}/month={month}"

    rejected = trips.where(reason.isNotNull()).dropDuplicates().withColumn("reason", reason)
    rejected.write.mode("overwrite").parquet(quarantined)

    named = distinct_by_day(with_pickup_date(trips.where(reason.isNull())))
    for end, zone_id in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        names = zones.select(
            F.col("LocationID").alias("_id"), F.col("Zone").alias(f"{end}_zone"), F.col("Borough").alias(f"{end}_borough")
        )
        named = named.join(names, F.col(zone_id) == F.col("_id"), "left").drop("_id")
    write_by_day(named, published, gathered=True)
    columns = [*trips.columns, PARTITION_COLUMN, "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough"]
    return (
        spark.read.schema(with_pickup_date(named).schema).parquet(published).select(*columns),
        spark.read.schema(rejected.schema).parquet(quarantined),
    )


def compare_editions(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The records that two editions of a file do not hold equally often, with how often each has them.

    Records have no key: they are the same if all columns are equal, null
    matching null.  Both editions are counted by one aggregate, after one
    shuffle, instead of being joined.
    """
    columns = earlier.columns
    in_edition = lambda rows, is_later: rows.select(*columns, F.lit(is_later).alias("_is_later"))
    both = in_edition(earlier, False).unionByName(in_edition(later, True))
    copies = copies_together(both, columns).groupBy(*columns).agg(F.count_if(~F.col("_is_later")).alias("earlier_copies"), F.count_if("_is_later").alias("later_copies"))
    return copies.where("earlier_copies != later_copies")
