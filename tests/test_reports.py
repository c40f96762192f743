"""The timed reports run every question once and name a table with each answer."""

from __future__ import annotations

from cabwise.operators import tips, zones
from cabwise.plans import reports
from cabwise.sources.parquet import trips_in


def _by_question(report):
    return {r.question: r for r in report.collect()}


def _answer(spark, row):
    return [tuple(r) for r in spark.read.parquet(row.answer).collect()]


def _same(left, right):
    rounded = lambda rows: sorted(
        (tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows), key=repr
    )
    return rounded(left) == rounded(right)


def _has_all_ten(rows):
    numbers = {name.split("_")[0] for name in rows if name.startswith("q")}
    return numbers == {f"q{i}" for i in range(1, 11)} and {"q10_cached_subset", "q10_uncached_subset"} <= set(rows)


def test_dataframe_report(spark, sf_small):
    rows = _by_question(reports.dataframe_trip_report(spark, sf_small))
    assert _has_all_ten(rows)
    assert rows["q2_fare_summary"].result_rows == 1
    assert rows["q4_busiest_zones"].result_rows == 10
    assert rows["q9_partitioned_days"].result_rows == 2
    assert all(r.seconds >= 0 and r.result_rows == len(_answer(spark, r)) for r in rows.values())
    assert "Scan parquet" in rows["q4_busiest_zones"].plan
    assert _answer(spark, rows["q10_cached_subset"]) == _answer(spark, rows["q10_uncached_subset"])
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_sql_report(spark, sf_small):
    rows = _by_question(reports.sql_trip_report(spark, sf_small))
    assert _has_all_ten(rows)
    trips = trips_in(spark, sf_small)
    activity = [tuple(r) for r in zones.zone_activity(trips, k=10).collect()]
    assert _answer(spark, rows["q8_zone_activity"]) == activity
    high_tips = tips.high_tip_zones_vs_zones(trips, k=10).select("zone_id").collect()
    assert [r[0] for r in _answer(spark, rows["q6_high_tip_zones"])] == [r.zone_id for r in high_tips]
    assert _answer(spark, rows["q10_cached_subset"]) == _answer(spark, rows["q10_uncached_subset"])
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_text_report(spark, sf_small):
    rows = _by_question(reports.text_trip_report(spark, sf_small))
    assert _has_all_ten(rows)
    assert rows["q4_busiest_zones"].result_rows == 5
    assert rows["q1_suspicious_count"].result_rows == 1
    assert _answer(spark, rows["profile"]) == [(rows["ingest"].result_rows,)]
    assert all(total == pickups + dropoffs for _, pickups, dropoffs, total in _answer(spark, rows["q8_zone_activity"]))


def test_api_comparison_report(spark, sf_small):
    rows = reports.api_comparison_report(spark, sf_small).collect()
    assert {"parquet", "csv", "4_partitions", "8_partitions", "16_partitions"} <= {r.interface for r in rows}
    answers = {(r.question, r.interface): r for r in rows}
    pairs = sorted({r.question for r in rows if r.question.startswith("t")})
    assert len(pairs) == 5
    for question in pairs:
        left, right = answers[question, "dataframe"], answers[question, "sql"]
        assert left.plan and right.plan
        assert _same(_answer(spark, left), _answer(spark, right)), question
    assert _answer(spark, answers["format_count", "parquet"]) == _answer(spark, answers["format_count", "csv"])


def test_answers_in_one_table(spark, sf_small):
    answers = reports.trip_report_answers(spark, sf_small)
    assert {r.question for r in answers.select("question").distinct().collect()} == set(range(1, 11))
    assert answers.count() == answers.select("question", "item", "measure").distinct().count()
    busiest = {(r.item, r.value) for r in answers.where("question = 4").collect()}
    assert busiest == {(str(r.zone_id), float(r.trip_count)) for r in zones.busiest_zones(trips_in(spark, sf_small), k=10).collect()}


def test_plans_side_by_side(spark, sf_small):
    rows = reports.interface_plan_comparison(spark, sf_small).collect()
    assert len(rows) == 5
    assert all(r.answers_equal and r.call_plan and r.text_plan for r in rows)
