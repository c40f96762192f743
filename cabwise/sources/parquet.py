"""Parquet sources: the trip fact table, the zone lookup and the text-line table.

A *table folder* holds one Parquet dataset per table, named
``<folder>/<table>.parquet``; the job functions in :mod:`cabwise.plans.batch`
take such a folder.  Reads never filter or clean: columns the analytics do not
use pass through, and Catalyst prunes them from each query's scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIPS = "yellow_trips"
ZONES = "taxi_zones"
LINES = "trip_csv_lines"
MESSAGES = "trip_messages"


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


LOAD_TRIPS_SQL = """
SELECT * FROM yellow_trips
"""


def load_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read the trip Parquet table with its embedded schema, every column kept.

    Pickup and drop-off times are TIMESTAMP_NTZ in the file, i.e. wall-clock
    values that no session time zone shifts.
    """
    return spark.read.parquet(path)


def load_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup stored as Parquet."""
    return spark.read.parquet(path)


def load_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the (file_name, line_no, value) table of CSV export lines."""
    return spark.read.parquet(path)


def trips_in(spark: SparkSession, folder: str) -> DataFrame:
    return load_trips(spark, table_path(folder, TRIPS))


def zones_in(spark: SparkSession, folder: str) -> DataFrame:
    return load_zones(spark, table_path(folder, ZONES))


def lines_in(spark: SparkSession, folder: str) -> DataFrame:
    return load_lines(spark, table_path(folder, LINES))


def messages_in(spark: SparkSession, folder: str) -> DataFrame:
    """The meters' messages about trips, one row per message received."""
    return spark.read.parquet(table_path(folder, MESSAGES))
