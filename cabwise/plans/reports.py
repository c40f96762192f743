"""Timed reports: the ten trip questions through each interface, and a comparison.

A report profiles the trip table and runs each question once.  Every answer is
written to a table of its own, and the report has a row per question: where
that table is, how many rows it has, how long the question took and the
physical plan that Spark chose.  Answers never pass through the driver.  Read
one with ``spark.read.parquet(row.answer)``, and call
:func:`cabwise.session.remove_scratch` when they are no longer needed.

Timings are wall-clock seconds from planning to the written answer, measured
once per question, with no warm-up: they are a guide, not a benchmark.
"""

from __future__ import annotations

import contextlib
import io
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.operators import daily, fares, fraud, layout, lookup, quality, tips, zones
from cabwise.plans import batch
from cabwise.plans import sql as sql_views
from cabwise.session import scratch_path
from cabwise.sources import csv as csv_io
from cabwise.sources import layout as day_layout
from cabwise.sources import text as trip_text
from cabwise.sources.parquet import TRIPS, lines_in, table_path, trips_in, zones_in

REPORT_SCHEMA = (
    "report string, question string, interface string, result_rows bigint, "
    "seconds double, answer string, plan string"
)

Question = tuple[str, Callable[[], DataFrame]]


def _plan_text(df: DataFrame) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _run(spark: SparkSession, report: str, interface: str, questions: list[Question]) -> list[tuple]:
    """A report row for each question, with its answer written to a table."""
    rows = []
    for name, ask in questions:
        path = scratch_path(spark, f"answer-{name}")
        start = time.perf_counter()
        answer = ask()
        answer.write.parquet(path)
        seconds = round(time.perf_counter() - start, 4)
        n_rows = spark.read.schema(answer.schema).parquet(path).count()
        rows.append((report, name, interface, n_rows, seconds, path, _plan_text(answer)))
    return rows


def _profile(trips: DataFrame) -> Question:
    return ("profile", lambda: quality.trip_table_profile(trips))


def dataframe_questions(spark: SparkSession, data_dir: str) -> list[Question]:
    """The ten questions as DataFrame operators over the trip and zone tables."""
    trips, zone_table = trips_in(spark, data_dir), zones_in(spark, data_dir)
    return [
        _profile(trips),
        ("q1_suspicious_trips", lambda: fraud.suspicious_trips(trips)),
        ("q2_fare_summary", lambda: fares.fare_summary(trips)),
        ("q3_revenue_by_zone_payment", lambda: zones.revenue_by_zone_payment(trips, k=10)),
        ("q4_busiest_zones", lambda: zones.busiest_zones(trips, k=10)),
        ("q5_daily_moving_average", lambda: daily.daily_moving_average(trips)),
        ("q6_high_tip_zones", lambda: tips.high_tip_zones_vs_trips(trips, k=10)),
        ("q7_zone_revenue", lambda: lookup.zone_revenue_by_id(trips, zone_table, k=10)),
        ("q8_zone_activity", lambda: zones.zone_activity(trips)),
        (
            "q9_partitioned_days",
            lambda: day_layout.partition_trips_by_day(trips, scratch_path(spark, "report-by-day")),
        ),
        ("q10_cached_subset", lambda: layout.cache_reuse_counts(trips)),
        ("q10_uncached_subset", lambda: layout.cache_reuse_counts(trips, cache=False)),
    ]


def dataframe_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, then the ten questions through the DataFrame API."""
    rows = _run(spark, "dataframe", "dataframe", dataframe_questions(spark, data_dir))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


# The ten questions in SQL over the ``taxi_trips`` and ``zone_lookup`` views.
SQL_QUESTIONS = {
    "q1_suspicious_trips": """
        SELECT VendorID, tpep_pickup_datetime, fare_amount, trip_distance, passenger_count
        FROM taxi_trips WHERE fare_amount > 50 AND trip_distance < 1 AND passenger_count > 0""",
    "q2_fare_summary": """
        SELECT SUM(fare_amount) AS total_fare, AVG(fare_amount) AS avg_fare, COUNT(*) AS trip_count,
               MAX(fare_amount) AS max_fare, MIN(fare_amount) AS min_fare
        FROM taxi_trips WHERE fare_amount > 0""",
    "q3_revenue_by_zone_payment": """
        SELECT PULocationID AS zone_id, payment_type, SUM(total_amount) AS revenue,
               COUNT(*) AS trip_count, AVG(total_amount) AS avg_fare
        FROM taxi_trips GROUP BY PULocationID, payment_type
        ORDER BY revenue DESC, zone_id, payment_type LIMIT 10""",
    "q4_busiest_zones": """
        SELECT PULocationID AS zone_id, COUNT(*) AS trip_count FROM taxi_trips
        GROUP BY PULocationID ORDER BY trip_count DESC, zone_id LIMIT 10""",
    "q5_daily_moving_average": """
        WITH per_day AS (
          SELECT to_date(tpep_pickup_datetime) AS trip_date, COUNT(*) AS daily_trips
          FROM taxi_trips GROUP BY to_date(tpep_pickup_datetime))
        SELECT trip_date, daily_trips,
               AVG(daily_trips) OVER (ORDER BY trip_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
                 AS moving_avg
        FROM per_day ORDER BY trip_date""",
    "q6_high_tip_zones": """
        SELECT zone_id, tip_pct, trip_count
        FROM (SELECT PULocationID AS zone_id, COUNT(*) AS trip_count,
                     AVG(100 * tip_amount / fare_amount) AS tip_pct,
                     AVG(AVG(100 * tip_amount / fare_amount)) OVER () AS usual_pct
              FROM taxi_trips WHERE fare_amount > 0 GROUP BY PULocationID)
        WHERE tip_pct > usual_pct
        ORDER BY tip_pct DESC, zone_id LIMIT 10""",
    "q7_zone_revenue": """
        SELECT z.Zone AS zone, z.Borough AS borough, SUM(per_id.revenue) AS revenue
        FROM (SELECT PULocationID, SUM(total_amount) AS revenue FROM taxi_trips GROUP BY ALL) per_id
        LEFT JOIN zone_lookup z ON per_id.PULocationID = z.LocationID
        GROUP BY ALL ORDER BY revenue DESC, zone, borough LIMIT 10""",
    "q8_zone_activity": """
        SELECT zone_id, COUNT_IF(is_pickup) AS pickup_count, COUNT_IF(NOT is_pickup) AS dropoff_count,
               COUNT(*) AS total_activity
        FROM taxi_trips
        LATERAL VIEW STACK(2, PULocationID, TRUE, DOLocationID, FALSE) trip_ends AS zone_id, is_pickup
        WHERE zone_id IS NOT NULL
        GROUP BY zone_id HAVING BOOL_OR(is_pickup) AND NOT BOOL_AND(is_pickup)
        ORDER BY total_activity DESC, zone_id LIMIT 10""",
    "q9_days": """
        SELECT to_date(tpep_pickup_datetime) AS pickup_date, COUNT(*) AS trip_count
        FROM taxi_trips
        WHERE to_date(tpep_pickup_datetime) IN (DATE'2024-01-01', DATE'2024-01-15')
        GROUP BY to_date(tpep_pickup_datetime)""",
    "q10_uncached_subset": """
        SELECT COUNT(*) AS subset_count, COUNT_IF(trip_distance > 5) AS long_trip_count
        FROM taxi_trips WHERE fare_amount > 20""",
}

SUSPICIOUS_PER_ZONE = """
    SELECT PULocationID AS zone_id, COUNT(*) AS fraud_count, AVG(fare_amount) AS avg_fraud_fare
    FROM taxi_trips WHERE fare_amount > 50 AND trip_distance < 1 AND passenger_count > 0
    GROUP BY PULocationID ORDER BY fraud_count DESC, zone_id"""


def _sql_cached_counts(spark: SparkSession) -> DataFrame:
    spark.sql(
        "CACHE TABLE report_fare_subset AS "
        "SELECT trip_distance FROM taxi_trips WHERE fare_amount > 20"
    )
    try:
        subset = spark.sql("SELECT COUNT(*) AS n FROM report_fare_subset").first()["n"]
        long_trips = spark.sql(
            "SELECT COUNT(*) AS n FROM report_fare_subset WHERE trip_distance > 5"
        ).first()["n"]
    finally:
        spark.sql("UNCACHE TABLE IF EXISTS report_fare_subset")
        spark.sql("DROP VIEW IF EXISTS report_fare_subset")
    return spark.createDataFrame(
        [(subset, long_trips)], "subset_count bigint, long_trip_count bigint"
    )


def sql_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten questions in SQL over registered views, timed."""
    sql_views.register_views(trips_in(spark, data_dir), zones_in(spark, data_dir))
    questions: list[Question] = [
        ("profile", lambda: spark.sql("SELECT COUNT(*) AS row_count FROM taxi_trips"))
    ]
    questions += [(name, lambda text=text: spark.sql(text)) for name, text in SQL_QUESTIONS.items()]
    questions.append(("q10_cached_subset", lambda: _sql_cached_counts(spark)))
    return spark.createDataFrame(_run(spark, "sql", "sql", questions), REPORT_SCHEMA)


def text_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV export lines once into a table, then answer the questions on it.

    The first row is the ingest; its answer is the table of parsed trips.
    """
    trips = trip_text.trip_line_ends(lines_in(spark, data_dir))
    ingest = _run(spark, "text", "text", [("ingest", lambda: trips)])
    parsed = spark.read.schema(trips.schema).parquet(ingest[0][5])
    zone_table = zones_in(spark, data_dir)
    dated = parsed.withColumn("pickup_date", F.col("trip_date"))
    questions: list[Question] = [
        ("profile", lambda: parsed.agg(F.count(F.lit(1)).alias("row_count"))),
        (
            "q1_suspicious_count",
            lambda: fraud.suspicious_trip_count(parsed, require_passengers=False),
        ),
        ("q2_fare_summary", lambda: fares.fare_summary(parsed)),
        ("q3_revenue_by_zone_payment", lambda: zones.revenue_by_zone_payment(parsed, k=5)),
        ("q4_busiest_zones", lambda: zones.busiest_zones(parsed, k=5)),
        ("q5_daily_moving_average", lambda: daily.daily_moving_average(parsed, time_col="trip_date")),
        ("q6_high_tip_zones", lambda: tips.high_tip_zones_vs_zones(parsed, k=5)),
        (
            "q7_zone_revenue",
            lambda: lookup.zone_revenue_by_id(parsed, zone_table, missing_label="Unknown", k=5),
        ),
        ("q8_zone_activity", lambda: zones.zone_activity(parsed, k=5)),
        ("q9_days", lambda: daily.count_days_view(dated, time_col="pickup_date")),
        ("q10_cached_subset", lambda: layout.cache_reuse_counts(parsed)),
        ("q10_uncached_subset", lambda: layout.cache_reuse_counts(parsed, cache=False)),
    ]
    return spark.createDataFrame(ingest + _run(spark, "text", "text", questions), REPORT_SCHEMA)


def api_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five questions through the DataFrame API and SQL, then storage checks.

    Also counts the trips from Parquet and from a CSV export of them (read with
    schema inference, as an ad-hoc user would), and counts fares above 20
    after redistributing the table into 4, 8 and 16 partitions.
    """
    trips, zone_table = trips_in(spark, data_dir), zones_in(spark, data_dir)
    sql_views.register_views(trips, zone_table)
    pairs = [
        ("t1_count_above_fare", lambda: fraud.count_above_fare(trips),
         "SELECT COUNT(*) AS trip_count FROM taxi_trips WHERE fare_amount > 20"),
        ("t2_avg_fare_by_payment", lambda: fares.avg_fare_by_payment(trips),
         "SELECT payment_type, AVG(fare_amount) AS avg_fare FROM taxi_trips GROUP BY payment_type"),
        ("t3_zone_revenue", lambda: lookup.zone_revenue_by_name(trips, zone_table),
         sql_views.NAME_REVENUE_SQL),
        ("t4_daily_moving_average", lambda: daily.daily_moving_average(trips),
         SQL_QUESTIONS["q5_daily_moving_average"]),
        ("t5_suspicious_by_zone", lambda: fraud.suspicious_by_zone(trips), SUSPICIOUS_PER_ZONE),
    ]
    rows = []
    for name, ask, text in pairs:
        rows += _run(spark, "comparison", "dataframe", [(name, ask)])
        rows += _run(spark, "comparison", "sql", [(name, lambda text=text: spark.sql(text))])
    csv_path = scratch_path(spark, "report-csv")
    csv_io.export_csv(trips, csv_path)
    stored = {
        "parquet": lambda: spark.read.parquet(table_path(data_dir, TRIPS)),
        "csv": lambda: spark.read.csv(csv_path, header=True, inferSchema=True, multiLine=True),
    }
    for kind, read in stored.items():
        count = lambda read=read: read().agg(F.count(F.lit(1)).alias("row_count"))
        rows += _run(spark, "comparison", kind, [("format_count", count)])
    for n in (4, 8, 16):
        count = lambda n=n: layout.repartitioned_counts(trips, (n,))
        rows += _run(spark, "comparison", f"{n}_partitions", [("repartitioned_count", count)])
    return spark.createDataFrame(rows, REPORT_SCHEMA)


#: The report's questions in order, with the columns that name a row of each answer.
ANSWERS = (
    (batch.suspicious_trip_count, ()),
    (batch.fare_summary, ()),
    (batch.revenue_by_zone_payment, ("zone_id", "payment_type")),
    (batch.busiest_zones, ("zone_id",)),
    (batch.daily_moving_average, ("trip_date",)),
    (batch.high_tip_zones_vs_trips, ("zone_id",)),
    (batch.zone_revenue_by_id, ("zone_id",)),
    (batch.zone_activity, ("zone_id",)),
    (batch.partition_trips_by_day, ("pickup_date",)),
    (batch.cache_reuse_counts, ()),
)


def _as_measures(number: int, answer: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """An answer with a row for each of its numbers."""
    numbers = [name for name, kind in answer.dtypes if name not in keys and kind in ("int", "bigint", "double")]
    measures = [F.struct(F.lit(name).alias("measure"), F.col(name).cast("double").alias("value")) for name in numbers]
    item = F.concat_ws("/", *[F.coalesce(F.col(key).cast("string"), F.lit("")) for key in keys]) if keys else F.lit("")
    label = F.col("zone") if "zone" in answer.columns else F.lit(None).cast("string")
    return answer.select(
        F.lit(number).alias("question"), item.alias("item"), F.inline(F.array(*measures)), label.alias("label")
    )


def trip_report_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full answers of the ten questions, written to one table and read back.

    A row is one number of one answer row: the question, the row's key as text,
    the number's name and value, and the zone's name where the answer has one.
    """
    path = scratch_path(spark, "report-answers")
    for number, (ask, keys) in enumerate(ANSWERS, 1):
        answer = _as_measures(number, ask(spark, data_dir), keys)
        answer.write.mode("append").parquet(path)
    return spark.read.schema(answer.schema).parquet(path)


ZONE_ID_REVENUE = """
    SELECT per_id.zone_id, z.Zone AS zone, z.Borough AS borough, per_id.revenue
    FROM (SELECT PULocationID AS zone_id, SUM(total_amount) AS revenue FROM taxi_trips GROUP BY ALL) per_id
    LEFT JOIN zone_lookup z ON per_id.zone_id = z.LocationID
    ORDER BY revenue DESC, zone_id"""


def _same_rows(left: DataFrame, right: DataFrame, tolerance: float = 1e-9) -> bool:
    """Whether two answers hold the same rows, order aside; doubles may differ by ``tolerance`` of their size.

    Rows are matched by their other columns, which must tell them apart.
    """
    doubles = [name for name, kind in left.dtypes if kind == "double"]
    a, b = left.withColumn("_here", F.lit(True)).alias("a"), right.withColumn("_here", F.lit(True)).alias("b")
    of = lambda side, name: F.col(f"{side}.{name}")
    matched = F.lit(True)
    for name in left.columns:
        if name not in doubles:
            matched = matched & of("a", name).eqNullSafe(of("b", name))
    same = of("a", "_here").isNotNull() & of("b", "_here").isNotNull()
    for name in doubles:
        x, y = of("a", name), of("b", name)
        close = F.abs(x - y) <= F.lit(tolerance) * F.greatest(F.abs(x), F.abs(y))
        same = same & (x.eqNullSafe(y) | F.coalesce(close, F.lit(False)))
    return a.join(b, matched, "full").where(~same).isEmpty()


def interface_plan_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five questions, each composed from calls and asked in SQL: both plans, and whether the answers agree."""
    sql_views.register_views(trips_in(spark, data_dir), zones_in(spark, data_dir))
    pairs = [
        (batch.count_above_fare, "SELECT COUNT(*) AS trip_count FROM taxi_trips WHERE fare_amount > 20"),
        (batch.avg_fare_by_payment, "SELECT payment_type, AVG(fare_amount) AS avg_fare FROM taxi_trips GROUP BY ALL"),
        (batch.zone_revenue_by_id, ZONE_ID_REVENUE),
        (batch.daily_moving_average, SQL_QUESTIONS["q5_daily_moving_average"]),
        (batch.suspicious_by_zone, SUSPICIOUS_PER_ZONE),
    ]
    rows = []
    for number, (ask, text) in enumerate(pairs, 1):
        name = ask.__name__
        questions = [(name, lambda ask=ask: ask(spark, data_dir)), (name, lambda text=text: spark.sql(text))]
        called, queried = _run(spark, "plans", "both", questions)
        answers = [spark.read.parquet(row[5]) for row in (called, queried)]
        rows.append((number, name, called[6], queried[6], called[3], _same_rows(*answers)))
    return spark.createDataFrame(
        rows,
        "test int, question string, call_plan string, text_plan string, answer_rows bigint, answers_equal boolean",
    )
