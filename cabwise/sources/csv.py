"""CSV sources and sinks: the quoted zone lookup and headered trip exports.

Exports are written so that reading them back by header, with the source
schema, gives exactly the source rows: NULLs become empty fields and read back
as NULL, empty strings are quoted, doubles are written in their shortest
round-trip form, and wall-clock timestamps keep every digit of their seconds.
Quoting follows RFC 4180 (a quote inside a quoted field is doubled).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabwise.schema import TRIP_SCHEMA, ZONE_SCHEMA

# Wall-clock timestamps with full microsecond precision.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# When reading, an unquoted empty field is NULL and a quoted empty field ("")
# is the empty string.  The parser reports the first as the null marker and
# the second as the empty marker, so the null marker must be a string no
# field can hold for the two to stay apart.
_READ_EMPTY_AS_EMPTY = {"nullValue": "\u0000", "emptyValue": ""}


def load_zones_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read the zone lookup from a quoted, headered CSV file (CRLF line ends allowed).

    With ``infer`` the column types are inferred from the data (one extra pass
    over the file) and then conformed to the declared ones, so both modes give
    the same rows and types.  Quotes are removed; commas, apostrophes and
    spaces inside quotes are kept; the literal strings ``N/A`` and ``Unknown``
    stay strings, and only an empty unquoted field is NULL.
    """
    reader = spark.read.options(**_CSV_OPTIONS).options(**_READ_EMPTY_AS_EMPTY)
    if infer:
        raw = reader.option("inferSchema", "true").csv(path)
        return raw.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in ZONE_SCHEMA.fields]
        )
    return reader.schema(ZONE_SCHEMA).csv(path)


def export_csv(df: DataFrame, path: str, mode: str = "overwrite", rows_per_file: int = 1_000_000) -> None:
    """Write a table as headered CSV part files; ``overwrite`` replaces the folder.

    A part file holds at most ``rows_per_file`` rows, as one task reads it back.
    """
    writer = df.write.mode(mode).options(**_CSV_OPTIONS).option("maxRecordsPerFile", rows_per_file)
    writer.option("emptyValue", '""').csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType = TRIP_SCHEMA, strict: bool = True
) -> DataFrame:
    """Read a headered CSV folder by header with a declared schema.

    ``strict`` fails the read on any malformed row instead of nulling it, so a
    lossy export can never go unnoticed.  Strings may hold line breaks, so each
    part file is read by one task.
    """
    return (
        spark.read.options(**_CSV_OPTIONS)
        .options(**_READ_EMPTY_AS_EMPTY)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .schema(schema)
        .csv(path)
    )


# A lossless round trip returns the source rows themselves.
CONVERT_TRIPS_TO_CSV_SQL = """
SELECT * FROM yellow_trips
"""


def convert_trips_to_csv(trips: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Export trips as headered CSV at ``path`` and return the folder read back.

    The read-back uses the trips' own schema and column order, so the result
    has the same rows (as a multiset) and types as the input.
    """
    export_csv(trips, path, mode)
    return read_csv(trips.sparkSession, path, trips.schema)


FORMAT_ROW_COUNTS_SQL = """
SELECT 'parquet' AS format, COUNT(*) AS row_count FROM yellow_trips
UNION ALL
SELECT 'csv' AS format, COUNT(*) AS row_count FROM yellow_trips
"""


def format_row_counts(spark: SparkSession, parquet_path: str, csv_path: str) -> DataFrame:
    """Row counts of a Parquet table and of its headered CSV copy, one row each.

    Header lines are not counted, and a record whose string holds a line break
    counts once.  Neither count needs any column.
    """
    parquet = spark.read.parquet(parquet_path).agg(F.count(F.lit(1)).alias("row_count"))
    csv = spark.read.options(**_CSV_OPTIONS).option("multiLine", "true").csv(csv_path).agg(F.count(F.lit(1)).alias("row_count"))
    return parquet.select(F.lit("parquet").alias("format"), "row_count").unionByName(
        csv.select(F.lit("csv").alias("format"), "row_count")
    )
