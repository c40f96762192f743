"""Column contracts for the trip, zone and text-line tables.

The trip table is read with the schema embedded in its Parquet footer; these
definitions are used to check inputs, to type text and CSV reads, and to build
streaming sources, which need a schema up front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The 19 trip columns, in the order the meter vendors' files carry them.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
    ]
)
TRIP_COLUMNS = tuple(f.name for f in TRIP_SCHEMA.fields)

# The zone lookup: one row per zone id.
ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

# Text lines of a CSV export, one row per line.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# Typed records recovered from the text lines.
PARSED_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_date", T.DateType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)

# Messages that the meters send about trips: charges, corrections and voids.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("trip_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("pickup_at", T.TimestampNTZType()),
        T.StructField("dropoff_at", T.TimestampNTZType()),
        T.StructField("pickup_zone", T.IntegerType()),
        T.StructField("dropoff_zone", T.IntegerType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("details", T.StringType()),
    ]
)

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"


def require_columns(df: DataFrame, *columns: str) -> None:
    """Fail early, with the missing names, when an input lacks needed columns."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input is missing columns {missing}; it has {df.columns}")
