"""Every job with an exact answer equals the same question asked in SQL and run by DuckDB.

Run over the sf0.01 tables and over the odd-rows copy (NULLs, repeated rows,
repeated keys).  Ranked jobs are also compared in order.
"""

from __future__ import annotations

import pytest

from cabwise.operators import daily, fares, fleet, fraud, graph, layout, lookup, open_data, quality, tips, zones
from cabwise.plans import batch
from cabwise.plans import sql as sql_views
from cabwise.sources import csv as csv_io
from cabwise.sources import deliveries
from cabwise.sources import layout as day_layout
from cabwise.sources import messages as trip_messages
from cabwise.sources import parquet as parquet_io
from cabwise.sources import text as trip_text
from tests.oracle import assert_same_rows, duck_rows

# (job, the question in SQL, compare in order?)
CASES = {
    "trip_table_profile": (batch.trip_table_profile, quality.TRIP_TABLE_PROFILE_SQL, False),
    "dedupe_trips": (batch.dedupe_trips, quality.DEDUPE_TRIPS_SQL, False),
    "trip_quality_report": (batch.trip_quality_report, quality.TRIP_QUALITY_REPORT_SQL, False),
    "sql_over_views": (batch.sql_over_views, sql_views.NAME_REVENUE_OVER_TABLES_SQL, False),
    "count_days_view": (batch.count_days_view, daily.COUNT_DAYS_VIEW_SQL, True),
    "cache_reuse_counts": (batch.cache_reuse_counts, layout.CACHE_REUSE_COUNTS_SQL, False),
    "repartitioned_counts": (batch.repartitioned_counts, layout.REPARTITIONED_COUNTS_SQL, False),
    "suspicious_trips": (batch.suspicious_trips, fraud.SUSPICIOUS_TRIPS_SQL, False),
    "suspicious_trip_count": (batch.suspicious_trip_count, fraud.SUSPICIOUS_TRIP_COUNT_SQL, False),
    "suspicious_trip_count_any_occupancy": (
        batch.suspicious_trip_count_any_occupancy,
        fraud.SUSPICIOUS_TRIP_COUNT_ANY_OCCUPANCY_SQL,
        False,
    ),
    "suspicious_by_zone": (batch.suspicious_by_zone, fraud.SUSPICIOUS_BY_ZONE_SQL, True),
    "suspicious_by_zone_named": (batch.suspicious_by_zone_named, fraud.SUSPICIOUS_BY_ZONE_NAMED_SQL, True),
    "suspicious_share_by_zone": (batch.suspicious_share_by_zone, fraud.SUSPICIOUS_SHARE_BY_ZONE_SQL, True),
    "count_above_fare": (batch.count_above_fare, fraud.COUNT_ABOVE_FARE_SQL, False),
    "fare_summary": (batch.fare_summary, fares.FARE_SUMMARY_SQL, False),
    "avg_fare_by_payment": (batch.avg_fare_by_payment, fares.AVG_FARE_BY_PAYMENT_SQL, False),
    "fare_median_by_zone": (batch.fare_median_by_zone, fares.FARE_MEDIAN_BY_ZONE_SQL, False),
    "fare_distance_fit": (batch.fare_distance_fit, fares.FARE_DISTANCE_FIT_SQL, False),
    "revenue_by_zone_payment": (batch.revenue_by_zone_payment, zones.REVENUE_BY_ZONE_PAYMENT_SQL, True),
    "busiest_zones": (batch.busiest_zones, zones.BUSIEST_ZONES_SQL, True),
    "zone_activity": (batch.zone_activity, zones.ZONE_ACTIVITY_SQL, True),
    "zone_pair_flows": (batch.zone_pair_flows, zones.ZONE_PAIR_FLOWS_SQL, True),
    "trip_duration_by_zone": (batch.trip_duration_by_zone, zones.TRIP_DURATION_BY_ZONE_SQL, False),
    "hourly_trip_profile": (batch.hourly_trip_profile, zones.HOURLY_TRIP_PROFILE_SQL, True),
    "high_tip_zones_vs_trips": (batch.high_tip_zones_vs_trips, tips.HIGH_TIP_ZONES_VS_TRIPS_SQL, True),
    "high_tip_zones_vs_zones": (batch.high_tip_zones_vs_zones, tips.HIGH_TIP_ZONES_VS_ZONES_SQL, True),
    "zone_revenue_by_id": (batch.zone_revenue_by_id, lookup.REVENUE_BY_ZONE_ID_SQL, True),
    "zone_revenue_by_id_labelled": (
        batch.zone_revenue_by_id_labelled,
        lookup.REVENUE_BY_ZONE_ID_LABELLED_SQL,
        True,
    ),
    "zone_revenue_by_name": (batch.zone_revenue_by_name, lookup.REVENUE_BY_ZONE_NAME_SQL, True),
    "zone_revenue_by_name_only": (
        batch.zone_revenue_by_name_only,
        lookup.REVENUE_BY_ZONE_NAME_ONLY_SQL,
        True,
    ),
    "revenue_by_borough": (batch.revenue_by_borough, lookup.REVENUE_BY_BOROUGH_SQL, True),
    "service_zone_revenue": (batch.service_zone_revenue, lookup.SERVICE_ZONE_REVENUE_SQL, True),
    "borough_flow_matrix": (batch.borough_flow_matrix, lookup.BOROUGH_FLOW_MATRIX_SQL, True),
    "payment_mix_by_borough": (batch.payment_mix_by_borough, lookup.PAYMENT_MIX_BY_BOROUGH_SQL, True),
    "zone_rank_within_borough": (
        batch.zone_rank_within_borough,
        lookup.ZONE_RANK_WITHIN_BOROUGH_SQL,
        False,
    ),
    "revenue_rollup_borough_zone": (
        batch.revenue_rollup_borough_zone,
        lookup.REVENUE_ROLLUP_BOROUGH_ZONE_SQL,
        False,
    ),
    "revenue_cube_borough_payment": (
        batch.revenue_cube_borough_payment,
        lookup.REVENUE_CUBE_BOROUGH_PAYMENT_SQL,
        False,
    ),
    "unmatched_zone_ids": (batch.unmatched_zone_ids, lookup.UNMATCHED_ZONE_IDS_SQL, False),
    "zones_without_pickups": (batch.zones_without_pickups, lookup.ZONES_WITHOUT_PICKUPS_SQL, True),
    "daily_moving_average": (batch.daily_moving_average, daily.DAILY_MOVING_AVERAGE_SQL, True),
    "zone_daily_moving_average": (
        batch.zone_daily_moving_average,
        daily.ZONE_DAILY_MOVING_AVERAGE_SQL,
        True,
    ),
    "day_over_day_change": (batch.day_over_day_change, daily.DAY_OVER_DAY_CHANGE_SQL, True),
    "cumulative_daily_revenue": (batch.cumulative_daily_revenue, daily.CUMULATIVE_DAILY_REVENUE_SQL, True),
    "daily_revenue_by_zone": (batch.daily_revenue_by_zone, daily.DAILY_REVENUE_BY_ZONE_SQL, False),
    "busiest_zones_by_day": (batch.busiest_zones_by_day, daily.BUSIEST_ZONES_BY_DAY_SQL, True),
    "load_trips": (batch.load_trips, parquet_io.LOAD_TRIPS_SQL, False),
    "convert_trips_to_csv": (batch.convert_trips_to_csv, csv_io.CONVERT_TRIPS_TO_CSV_SQL, False),
    "format_row_counts": (batch.format_row_counts, csv_io.FORMAT_ROW_COUNTS_SQL, False),
    "partition_trips_by_day": (batch.partition_trips_by_day, day_layout.PARTITION_TRIPS_BY_DAY_SQL, True),
    "ingest_trip_text": (batch.ingest_trip_text, trip_text.INGEST_TRIP_TEXT_SQL, False),
    "quarantine_trip_lines": (batch.quarantine_trip_lines, trip_text.QUARANTINE_TRIP_LINES_SQL, False),
    "text_suspicious_count": (batch.text_suspicious_count, trip_text.TEXT_SUSPICIOUS_COUNT_SQL, False),
    "text_busiest_zones": (batch.text_busiest_zones, trip_text.TEXT_BUSIEST_ZONES_SQL, True),
    "text_zone_revenue_labelled": (
        batch.text_zone_revenue_labelled,
        trip_text.TEXT_ZONE_REVENUE_LABELLED_SQL,
        True,
    ),
    "zone_hop_distance": (batch.zone_hop_distance, graph.ZONE_HOP_DISTANCE_SQL, True),
    "reparse_trip_export": (batch.reparse_trip_export, trip_text.REPARSE_TRIP_EXPORT_SQL, False),
    "publish_month_table": (batch.publish_month_table, deliveries.PUBLISH_MONTH_TABLE_SQL, False),
    "merge_late_trips": (batch.merge_late_trips, deliveries.MERGE_LATE_TRIPS_SQL, False),
    "net_trip_charges": (batch.net_trip_charges, quality.NET_TRIP_CHARGES_SQL, False),
    "text_zone_activity": (batch.text_zone_activity, trip_text.TEXT_ZONE_ACTIVITY_SQL, True),
    "trips_under_way_by_hour": (batch.trips_under_way_by_hour, fleet.TRIPS_UNDER_WAY_BY_HOUR_SQL, False),
    "zone_cab_balance": (batch.zone_cab_balance, fleet.ZONE_CAB_BALANCE_SQL, False),
    "wait_for_next_pickup": (batch.wait_for_next_pickup, fleet.WAIT_FOR_NEXT_PICKUP_SQL, False),
    "trip_column_profile": (batch.trip_column_profile, quality.TRIP_COLUMN_PROFILE_SQL, False),
    "publish_open_trip_counts": (batch.publish_open_trip_counts, open_data.PUBLISH_OPEN_TRIP_COUNTS_SQL, False),
    "load_trip_messages": (batch.load_trip_messages, trip_messages.LOAD_TRIP_MESSAGES_SQL, False),
    "zone_tables_joined_in_place": (batch.zone_tables_joined_in_place, day_layout.ZONE_TABLES_JOINED_IN_PLACE_SQL, False),
    "dropoffs_into_bursts": (batch.dropoffs_into_bursts, fleet.DROPOFFS_INTO_BURSTS_SQL, False),
    "zone_sessions": (batch.zone_sessions, zones.ZONE_SESSIONS_SQL, True),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_medium(spark, sf_medium, name):
    job, sql, ordered = CASES[name]
    assert_same_rows(job(spark, sf_medium).collect(), duck_rows(sql, sf_medium), ordered)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_odd_rows(spark, odd_dir, name):
    job, sql, ordered = CASES[name]
    assert_same_rows(job(spark, odd_dir).collect(), duck_rows(sql, odd_dir), ordered)
