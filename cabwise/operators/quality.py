"""Table profile, exact de-duplication and plausibility checks for trip records.

The feed has no trip key and resubmits records, so two rows are the same
record only when every column matches (NULL matching NULL).  Grouping by a
record's fingerprint is an aggregate that Spark combines map-side: copies that
land in one task collapse before the shuffle.  Whole records are dealt out first
and grouped where they arrive, so that no task holds all records of its input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabwise.functions.columns import copies_together, exact_sum, record_fingerprint
from cabwise.schema import DROPOFF_TIME, PICKUP_TIME, TRIP_SCHEMA, require_columns

TRIP_TABLE_PROFILE_SQL = """
SELECT (SELECT COUNT(*) FROM yellow_trips) AS row_count,
       CAST((SELECT COUNT(*) FROM information_schema.columns WHERE table_name = 'yellow_trips') AS INTEGER)
         AS column_count
"""


def trip_table_profile(trips: DataFrame) -> DataFrame:
    """One row: ``row_count`` (every row, repeats included) and ``column_count``."""
    return trips.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(trips.columns)).cast("int").alias("column_count")
    )


def _column_profile_sql(field: T.StructField, position: int) -> str:
    numeric, time = isinstance(field.dataType, T.NumericType), isinstance(field.dataType, T.TimestampNTZType)
    bounds = lambda wanted, kind: [f"CAST({f'{f}({field.name})' if wanted else 'NULL'} AS {kind})" for f in ("MIN", "MAX")]
    return (
        f"SELECT {position}, '{field.name}', '{field.dataType.simpleString()}', COUNT(*) - COUNT({field.name}), "
        f"COUNT(DISTINCT {field.name}), {', '.join(bounds(numeric, 'DOUBLE') + bounds(time, 'TIMESTAMP'))} FROM yellow_trips"
    )


TRIP_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_column_profile_sql(field, i) for i, field in enumerate(TRIP_SCHEMA.fields, 1))


def column_profile(table: DataFrame) -> DataFrame:
    """One row per column of ``table``: its place, name, type, nulls, exact number of different values and range.

    Every row becomes one value per column, and equal values of a column are
    combined in each task before they are shuffled.  A column in which nearly
    every value differs is spread over all tasks, as values are dealt by hash.
    """
    fields = table.schema.fields
    of_type = lambda field, kind, target: F.col(f"`{field.name}`").cast(target) if isinstance(field.dataType, kind) else F.lit(None).cast(target)
    values = [
        F.struct(
            F.lit(position).alias("position"),
            # Adding 0 makes one value of 0.0 and -0.0.
            (F.col(f"`{f.name}`") + 0.0 if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f"`{f.name}`")).cast("string").alias("value"),
            of_type(f, T.NumericType, "double").alias("number"),
            of_type(f, T.TimestampNTZType, "timestamp_ntz").alias("time"),
        )
        for position, f in enumerate(fields, 1)
    ]
    each = table.select(F.inline(F.array(*values))).groupBy("position", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.first("number").alias("number"), F.first("time").alias("time")
    )
    found = each.groupBy("position").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    named = [F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type")) for i, f in enumerate(fields, 1)]
    columns = table.sparkSession.range(1).select(F.inline(F.array(*named)))
    counted = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return columns.join(found, "position", "left").select(
        "position", "column_name", "data_type", counted("null_count"), counted("distinct_count"), "min_number", "max_number", "first_time", "last_time"
    )


DEDUPE_TRIPS_SQL = """
SELECT DISTINCT * FROM yellow_trips
"""


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """One row per distinct record, all columns unchanged."""
    return copies_together(trips).dropDuplicates()


#: Records equal in these columns are versions of one trip's charge.
TRIP_IDENTITY = (
    "VendorID",
    PICKUP_TIME,
    DROPOFF_TIME,
    "PULocationID",
    "DOLocationID",
    "trip_distance",
)

NET_TRIP_CHARGES_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
       COUNT(*) AS record_count, ROUND(SUM(fare_amount), 2) AS net_fare, ROUND(SUM(total_amount), 2) AS net_total
FROM (SELECT DISTINCT * FROM yellow_trips) GROUP BY 1, 2, 3, 4, 5, 6
"""


def net_trip_charges(trips: DataFrame) -> DataFrame:
    """One net charge per trip, from the charge, its voids and its corrections.

    A void repeats the trip with negative amounts, so the sum over a trip's
    distinct records is what was charged in the end, to the cent.  Resubmitted
    copies count once; they are told apart by a 128-bit fingerprint of the whole
    record, so only the trip's identity, two amounts and the fingerprint are
    shuffled.  A void without its charge stays, with its negative amounts.
    """
    require_columns(trips, *TRIP_IDENTITY, "fare_amount", "total_amount")
    first, second = record_fingerprint(tuple(trips.columns), trips.schema)
    records = trips.select(
        *TRIP_IDENTITY, "fare_amount", "total_amount", first.alias("_record_a"), second.alias("_record_b")
    ).dropDuplicates([*TRIP_IDENTITY, "_record_a", "_record_b"])
    return records.groupBy(*TRIP_IDENTITY).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.round(exact_sum("fare_amount"), 2).alias("net_fare"),
        F.round(exact_sum("total_amount"), 2).alias("net_total"),
    )


# Components that make up ``total_amount``, summed with NULL as 0.
TOTAL_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
)


def quality_checks(
    month_start: dt.datetime = dt.datetime(2024, 1, 1),
    month_end: dt.datetime = dt.datetime(2024, 2, 1),
    total_tolerance: float = 0.005,
) -> list[tuple[str, Column]]:
    """The row-level plausibility checks, in report order, as (name, failing?) pairs."""
    start = F.lit(month_start.isoformat(sep=" ")).cast("timestamp_ntz")
    end = F.lit(month_end.isoformat(sep=" ")).cast("timestamp_ntz")
    components = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in TOTAL_COMPONENTS), F.lit(0.0))
    checks = [
        ("null_passenger_count", F.col("passenger_count").isNull()),
        ("zero_passengers", F.col("passenger_count") == 0),
        ("nonpositive_fare", F.col("fare_amount") <= 0),
        ("zero_distance", F.col("trip_distance") == 0),
        ("dropoff_not_after_pickup", F.col(DROPOFF_TIME) <= F.col(PICKUP_TIME)),
        (
            "pickup_outside_month",
            (F.col(PICKUP_TIME) < start) | (F.col(PICKUP_TIME) >= end),
        ),
        (
            "total_mismatch",
            F.abs(F.col("total_amount") - components) > F.lit(total_tolerance),
        ),
    ]
    return [(name, F.coalesce(cond, F.lit(False))) for name, cond in checks]


TRIP_QUALITY_REPORT_SQL = """
WITH t AS (SELECT * FROM yellow_trips),
n AS (SELECT COUNT(*) AS n FROM t),
c AS (
  SELECT 'null_passenger_count' AS check_name, COUNT(*) FILTER (WHERE passenger_count IS NULL) AS row_count FROM t
  UNION ALL SELECT 'zero_passengers', COUNT(*) FILTER (WHERE passenger_count = 0) FROM t
  UNION ALL SELECT 'nonpositive_fare', COUNT(*) FILTER (WHERE fare_amount <= 0) FROM t
  UNION ALL SELECT 'zero_distance', COUNT(*) FILTER (WHERE trip_distance = 0) FROM t
  UNION ALL SELECT 'dropoff_not_after_pickup', COUNT(*) FILTER (WHERE tpep_dropoff_datetime <= tpep_pickup_datetime) FROM t
  UNION ALL SELECT 'pickup_outside_month', COUNT(*) FILTER (WHERE tpep_pickup_datetime < TIMESTAMP '2024-01-01 00:00:00' OR tpep_pickup_datetime >= TIMESTAMP '2024-02-01 00:00:00') FROM t
  UNION ALL SELECT 'total_mismatch', COUNT(*) FILTER (WHERE abs(total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0) + coalesce(Airport_fee, 0))) > 0.005) FROM t
  UNION ALL SELECT 'repeated_record', (SELECT COUNT(*) FROM t) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM t))
)
SELECT check_name, row_count, row_count / n AS row_share FROM c, n
"""


def trip_quality_report(
    trips: DataFrame,
    month_start: dt.datetime = dt.datetime(2024, 1, 1),
    month_end: dt.datetime = dt.datetime(2024, 2, 1),
) -> DataFrame:
    """Rows failing each plausibility check, and their share of all rows.

    Eight rows, always: seven row-level checks plus ``repeated_record`` (rows
    beyond the first of each group of identical rows).  All eight come from one
    shuffle.  Each row is reduced map-side to a 128-bit fingerprint of the
    whole record and its seven check flags, so about 24 bytes per row cross
    the network instead of the record; rows are grouped by fingerprint
    (identical records share their flags), each group's checks are weighted
    by its size, and the copies beyond the first add up to the
    repeated-record count.
    """
    require_columns(trips, "passenger_count", "fare_amount", "trip_distance", PICKUP_TIME, DROPOFF_TIME)
    checks = quality_checks(month_start, month_end)
    first, second = record_fingerprint(tuple(trips.columns), trips.schema)
    flags = trips.select(
        first.alias("_record_a"),
        second.alias("_record_b"),
        *[cond.cast("int").alias(name) for name, cond in checks],
    )
    groups = flags.groupBy("_record_a", "_record_b").agg(
        F.count(F.lit(1)).alias("_copies"), *[F.max(name).alias(name) for name, _ in checks]
    )
    totals = groups.agg(
        F.sum("_copies").alias("_n"),
        *[F.sum(F.col(name) * F.col("_copies")).alias(name) for name, _ in checks],
        F.sum(F.col("_copies") - 1).alias("repeated_record"),
    )
    names = [name for name, _ in checks] + ["repeated_record"]
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("check_name"),
                F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("row_count"),
            )
            for name in names
        ]
    )
    return totals.select(F.col("_n"), F.inline(rows)).select(
        "check_name",
        "row_count",
        F.try_divide(F.col("row_count").cast("double"), F.col("_n")).alias("row_share"),
    )
