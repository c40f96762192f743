"""Typed trip records from the text lines of a CSV export.

The export is a folder of headered part files; each line is one row of the
``(file_name, line_no, value)`` line table.  Parsing is a single projection of
built-in expressions over that table (split, regex tests, ``try_cast``), so it
runs inside whole-stage code generation with no Python per row, and every line
is either kept as a typed record or rejected with the first reason that
applies: ``header``, ``short``, ``bad_number`` or ``bad_integer``.

A header is a line equal to the first line of the export (line 1 of the first
file by name); headers that part files repeat are dropped that way, and any
other stray header fails the number test.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.functions import text as rules
from cabwise.schema import TRIP_COLUMNS, require_columns
from cabwise.sources.csv import export_csv

log = logging.getLogger(__name__)

PARSED_COLUMNS = (
    "trip_date",
    "passenger_count",
    "trip_distance",
    "PULocationID",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
)
QUARANTINE_COLUMNS = ("file_name", "line_no", "value", "reason")

# The same rules in SQL over the line table, for checking with DuckDB: every
# line with its reason (NULL when it parses) and parsed fields.
CLASSIFIED_TRIP_LINES_SQL = r"""
WITH head AS (
  SELECT min_by(value, file_name) AS header FROM trip_csv_lines WHERE line_no = 1
),
cut AS (
  SELECT l.file_name, l.line_no, l.value, l.value = head.header AS is_header,
         string_split(l.value, ',') AS f
  FROM trip_csv_lines l, head
),
typed AS (
  SELECT file_name, line_no, value, is_header, len(f) AS n,
    CASE WHEN regexp_full_match(left(f[2], 10), '\d{4}-\d{2}-\d{2}')
         THEN CAST(try_strptime(left(f[2], 10), '%Y-%m-%d') AS DATE) END AS trip_date,
    CASE WHEN f[4] = '' THEN 0 WHEN regexp_full_match(f[4], '\s*[+-]?\d+\s*')
         THEN TRY_CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS BIGINT) END AS passenger_count,
    CASE WHEN regexp_full_match(f[5], '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
         THEN TRY_CAST(regexp_replace(f[5], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS trip_distance,
    CASE WHEN f[8] = '' THEN 0 WHEN regexp_full_match(f[8], '\s*[+-]?\d+\s*')
         THEN TRY_CAST(regexp_replace(f[8], '^\s+|\s+$', '', 'g') AS INTEGER) END AS PULocationID,
    CASE WHEN f[10] = '' THEN 0 WHEN regexp_full_match(f[10], '\s*[+-]?\d+\s*')
         THEN TRY_CAST(regexp_replace(f[10], '^\s+|\s+$', '', 'g') AS BIGINT) END AS payment_type,
    CASE WHEN regexp_full_match(f[11], '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
         THEN TRY_CAST(regexp_replace(f[11], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS fare_amount,
    CASE WHEN regexp_full_match(f[14], '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
         THEN TRY_CAST(regexp_replace(f[14], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS tip_amount,
    CASE WHEN regexp_full_match(f[17], '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
         THEN TRY_CAST(regexp_replace(f[17], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_amount
  FROM cut
),
classified AS (
  SELECT file_name, line_no, value,
    CASE WHEN is_header THEN 'header'
         WHEN n < 17 THEN 'short'
         WHEN trip_distance IS NULL OR NOT isfinite(trip_distance)
           OR fare_amount IS NULL OR NOT isfinite(fare_amount)
           OR tip_amount IS NULL OR NOT isfinite(tip_amount)
           OR total_amount IS NULL OR NOT isfinite(total_amount) THEN 'bad_number'
         WHEN passenger_count IS NULL OR PULocationID IS NULL OR payment_type IS NULL THEN 'bad_integer'
    END AS reason,
    trip_date, passenger_count, trip_distance, PULocationID, payment_type,
    fare_amount, tip_amount, total_amount
  FROM typed
)
"""

INGEST_TRIP_TEXT_SQL = CLASSIFIED_TRIP_LINES_SQL + """
SELECT trip_date, passenger_count, trip_distance, PULocationID, payment_type,
       fare_amount, tip_amount, total_amount
FROM classified WHERE reason IS NULL
"""

QUARANTINE_TRIP_LINES_SQL = CLASSIFIED_TRIP_LINES_SQL + """
SELECT file_name, line_no, value, reason FROM classified WHERE reason IS NOT NULL
"""

TEXT_SUSPICIOUS_COUNT_SQL = CLASSIFIED_TRIP_LINES_SQL + """
SELECT COUNT(*) AS fraud_count FROM classified
WHERE reason IS NULL AND fare_amount > 50 AND trip_distance < 1
"""

TEXT_BUSIEST_ZONES_SQL = CLASSIFIED_TRIP_LINES_SQL + """
SELECT PULocationID AS zone_id, COUNT(*) AS trip_count FROM classified
WHERE reason IS NULL GROUP BY 1 ORDER BY trip_count DESC, zone_id LIMIT 5
"""

TEXT_ZONE_REVENUE_LABELLED_SQL = CLASSIFIED_TRIP_LINES_SQL + """
SELECT c.PULocationID AS zone_id,
       CASE WHEN z.LocationID IS NULL THEN 'Unknown' ELSE z.Zone END AS zone,
       SUM(c.total_amount) AS revenue
FROM classified c LEFT JOIN taxi_zones z ON c.PULocationID = z.LocationID
WHERE c.reason IS NULL
GROUP BY 1, 2
ORDER BY ROUND(revenue, 6) DESC, zone_id
"""


TEXT_ZONE_ACTIVITY_SQL = CLASSIFIED_TRIP_LINES_SQL + r"""
, ends AS (
  SELECT PULocationID AS zone_id, 1 AS pickups, 0 AS dropoffs FROM classified WHERE reason IS NULL
  UNION ALL
  SELECT CASE WHEN f = '' THEN 0 WHEN regexp_full_match(f, '\s*[+-]?\d+\s*')
              THEN TRY_CAST(regexp_replace(f, '^\s+|\s+$', '', 'g') AS INTEGER) END, 0, 1
  FROM (SELECT string_split(value, ',')[9] AS f FROM classified WHERE reason IS NULL))
SELECT zone_id, SUM(pickups) AS pickup_count, SUM(dropoffs) AS dropoff_count, COUNT(*) AS total_activity
FROM ends WHERE zone_id IS NOT NULL
GROUP BY zone_id HAVING SUM(pickups) > 0 AND SUM(dropoffs) > 0
ORDER BY total_activity DESC, zone_id
"""

REPARSE_TRIP_EXPORT_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, COALESCE(passenger_count, 0) AS passenger_count,
       trip_distance, PULocationID, payment_type, fare_amount, tip_amount, total_amount
FROM yellow_trips
"""


def first_line(lines: DataFrame) -> Column:
    """The text of line 1 of the first file by name, as a scalar subquery.

    Only line-1 rows are read (the predicate is pushed to the scan), and the
    value is computed once per query, not per row.
    """
    return (
        lines.filter(F.col("line_no") == F.lit(1))
        .agg(F.min_by("value", F.col("file_name")).alias("header"))
        .scalar()
    )


def read_export_lines(spark: SparkSession, path: str, header: str = ",".join(TRIP_COLUMNS)) -> DataFrame:
    """(file_name, line_no, value) for the lines of CSV files, as the parsing functions take them.

    ``header`` is the line that each file begins with.  Large files are read in
    pieces, where a line's number is not known: ``line_no`` is 1 for headers and
    null for all others.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.when(F.col("value") == F.lit(header), F.lit(1)).cast("bigint").alias("line_no"),
        "value",
    )


def classify_trip_lines(lines: DataFrame, header: Column | str | None = None) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (NULL when it parses).

    ``header`` is the header text to drop; by default the first line of the
    export.  Output columns: file_name, line_no, value, reason, then the parsed
    trip columns (NULL on rejected lines).
    """
    require_columns(lines, "file_name", "line_no", "value")
    if header is None:
        header = first_line(lines)
    elif isinstance(header, str):
        header = F.lit(header)
    fields = F.split(F.col("value"), ",", -1)

    def at(i: int) -> Column:
        return rules.field(F.col("_f"), i)

    numbers = {
        "trip_distance": rules.decimal_value(at(rules.DISTANCE_FIELD)),
        "fare_amount": rules.decimal_value(at(rules.FARE_FIELD)),
        "tip_amount": rules.decimal_value(at(rules.TIP_FIELD)),
        "total_amount": rules.decimal_value(at(rules.TOTAL_FIELD)),
    }
    codes = {
        "passenger_count": rules.code_value(at(rules.PASSENGERS_FIELD), "bigint"),
        "PULocationID": rules.code_value(at(rules.PICKUP_ZONE_FIELD), "int"),
        "payment_type": rules.code_value(at(rules.PAYMENT_FIELD), "bigint"),
    }
    parsed = lines.select(
        "file_name",
        "line_no",
        "value",
        (F.col("value") == header).alias("_is_header"),
        fields.alias("_f"),
    ).select(
        "file_name",
        "line_no",
        "value",
        "_is_header",
        F.size("_f").alias("_n"),
        rules.date_value(at(rules.PICKUP_FIELD)).alias("trip_date"),
        *[c.alias(name) for name, c in codes.items()],
        *[c.alias(name) for name, c in numbers.items()],
    )
    bad_number = F.lit(False)
    for name in numbers:
        bad_number = bad_number | F.col(name).isNull()
    bad_code = F.lit(False)
    for name in codes:
        bad_code = bad_code | F.col(name).isNull()
    reason = (
        F.when(F.col("_is_header"), F.lit("header"))
        .when(F.col("_n") < F.lit(rules.MIN_FIELDS), F.lit("short"))
        .when(bad_number, F.lit("bad_number"))
        .when(bad_code, F.lit("bad_integer"))
    )
    classified = parsed.select(
        "file_name", "line_no", "value", reason.alias("reason"), *PARSED_COLUMNS
    )
    # Catalyst pushes filters below projections by substituting each alias
    # with its defining expression, which would split and parse a line once
    # per use.  A generator is a barrier it does not push through, so
    # every line is split and parsed exactly once, however many later filters
    # read the results.
    return classified.select(F.inline(F.array(F.struct(*classified.columns))))


def parse_trip_lines(lines: DataFrame, header: Column | str | None = None) -> DataFrame:
    """Typed trip records from the lines that parse, one per kept line."""
    return (
        classify_trip_lines(lines, header)
        .filter(F.col("reason").isNull())
        .select(*PARSED_COLUMNS)
    )


def trip_line_ends(lines: DataFrame, header: Column | str | None = None) -> DataFrame:
    """The lines that parse, as typed trip records with their drop-off zone too.

    A drop-off zone that is not an integer is null; an empty one is 0.
    """
    drop_off = F.get(F.split(F.col("value"), ",", -1), F.lit(rules.DROP_OFF_ZONE_FIELD))
    return (
        classify_trip_lines(lines, header)
        .filter(F.col("reason").isNull())
        .select(*PARSED_COLUMNS, rules.code_value(drop_off, "int").alias("DOLocationID"))
    )


def quarantined_lines(lines: DataFrame, header: Column | str | None = None) -> DataFrame:
    """The rejected lines, unchanged, each with the reason it was rejected."""
    return (
        classify_trip_lines(lines, header)
        .filter(F.col("reason").isNotNull())
        .select(*QUARANTINE_COLUMNS)
    )


def _reported(counts: dict, where: str) -> dict:
    log.info("trip lines at %s: %s", where, counts)
    return counts


def split_trip_lines(
    lines: DataFrame, path: str, header: Column | str | None = None
) -> tuple[DataFrame, DataFrame, dict]:
    """Write the parsed trips and the quarantine in one pass; return both and counts.

    The lines are classified once and written as one Parquet dataset
    partitioned by ``outcome`` (``clean`` or ``quarantine``), so the two tables
    come from a single scan and every line lands in exactly one of them.  The
    counts of kept lines and of rejections by reason are then read from the
    written ``reason`` column alone, and logged.
    """
    classified = classify_trip_lines(lines, header)
    staged = classified.select(
        "file_name",
        "line_no",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "reason",
        *PARSED_COLUMNS,
        F.when(F.col("reason").isNull(), F.lit("clean"))
        .otherwise(F.lit("quarantine"))
        .alias("outcome"),
    )
    staged.write.mode("overwrite").partitionBy("outcome").parquet(path)
    written = lines.sparkSession.read.schema(staged.schema).parquet(path)
    counts = {reason: 0 for reason in rules.REJECT_REASONS}
    counts["kept"] = 0
    for row in written.groupBy("reason").count().collect():
        counts[row["reason"] or "kept"] = row["count"]
    clean = written.filter(F.col("outcome") == F.lit("clean")).select(*PARSED_COLUMNS)
    quarantine = written.filter(F.col("outcome") == F.lit("quarantine")).select(
        *QUARANTINE_COLUMNS
    )
    return clean, quarantine, _reported(counts, path)


def ingest_trip_text(
    lines: DataFrame, path: str, header: Column | str | None = None
) -> tuple[DataFrame, dict]:
    """Parse the lines, write the kept trips to ``path`` and report the counts.

    Returns the written table and ``{"kept": n, "dropped": m}``; the kept
    count comes from the written files' metadata.
    """
    kept = parse_trip_lines(lines, header)
    kept.write.mode("overwrite").parquet(path)
    written = lines.sparkSession.read.schema(kept.schema).parquet(path)
    n_kept = written.count()
    counts = {"kept": n_kept, "dropped": lines.count() - n_kept}
    return written, _reported(counts, path)


def reparse_trip_export(trips: DataFrame, path: str) -> DataFrame:
    """Export the trips as CSV text at ``path`` and parse that folder's raw lines."""
    export_csv(trips, path)
    header = ",".join(trips.columns)
    return parse_trip_lines(read_export_lines(trips.sparkSession, path, header), header)
