"""Batch jobs over a table folder.

Each function takes a session and a folder holding ``yellow_trips.parquet``,
``taxi_zones.parquet`` and ``trip_csv_lines.parquet``, applies one operator
with its standard parameters, and returns the lazy result.  Jobs that write
(exports, day partitions, quarantines) put their files under the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabwise.operators import daily, fares, fleet, fraud, graph, layout, lookup, models, open_data, quality, routes, tips, zones
from cabwise.plans import sql as sql_views
from cabwise.session import scratch_path
from cabwise.sources import csv as csv_io
from cabwise.sources import deliveries
from cabwise.sources import layout as day_layout
from cabwise.sources import messages as trip_messages
from cabwise.sources import text as trip_text
from cabwise.sources.parquet import TRIPS, lines_in, messages_in, table_path, trips_in, zones_in

# -- ingest and table access -------------------------------------------------


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored trip row and column, as read from Parquet."""
    return trips_in(spark, data_dir)


def convert_trips_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips exported as headered CSV and read back by header."""
    return csv_io.convert_trips_to_csv(trips_in(spark, data_dir), scratch_path(spark, "trips-csv"))


def format_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the trip Parquet table and of its CSV export."""
    csv_path = scratch_path(spark, "trips-csv")
    csv_io.export_csv(trips_in(spark, data_dir), csv_path)
    return csv_io.format_row_counts(spark, table_path(data_dir, TRIPS), csv_path)


def partition_trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips rewritten one folder per pickup day, then 2024-01-01 and 2024-01-15 counted."""
    return day_layout.partition_trips_by_day(
        trips_in(spark, data_dir), scratch_path(spark, "trips-by-day")
    )


def ingest_trip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips parsed from the CSV export lines, written and read back."""
    parsed, _ = trip_text.ingest_trip_text(lines_in(spark, data_dir), scratch_path(spark, "trip-text"))
    return parsed


def quarantine_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export lines that do not parse, each with its reason."""
    _, quarantine, _ = trip_text.split_trip_lines(
        lines_in(spark, data_dir), scratch_path(spark, "trip-lines")
    )
    return quarantine


def reparse_trip_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips exported as CSV text and parsed again from its raw lines."""
    return trip_text.reparse_trip_export(trips_in(spark, data_dir), scratch_path(spark, "trips-csv"))


def publish_month_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published trips of January 2024, with zone names, stored by pickup day."""
    published, _ = deliveries.publish_month_table(
        trips_in(spark, data_dir),
        zones_in(spark, data_dir),
        scratch_path(spark, "published-trips"),
        scratch_path(spark, "rejected-trips"),
    )
    return published


def merge_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per day before and after those held back in vehicles are merged in."""
    return deliveries.merge_late_trips(trips_in(spark, data_dir), scratch_path(spark, "trips-by-day"))


def text_zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups plus drop-offs per zone among the parsed text records."""
    return zones.zone_activity(trip_text.trip_line_ends(lines_in(spark, data_dir)))


def text_suspicious_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large-fare, very short trips among the parsed text records."""
    parsed = trip_text.parse_trip_lines(lines_in(spark, data_dir))
    return fraud.suspicious_trip_count(parsed, require_passengers=False)


def text_busiest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest pickup zones among the parsed text records."""
    return zones.busiest_zones(trip_text.parse_trip_lines(lines_in(spark, data_dir)), k=5)


def text_zone_revenue_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per parsed pickup zone, named from the lookup or Unknown."""
    parsed = trip_text.parse_trip_lines(lines_in(spark, data_dir))
    return lookup.zone_revenue_by_id(
        parsed, zones_in(spark, data_dir), missing_label="Unknown"
    ).select("zone_id", "zone", "revenue")


def trip_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the trip table."""
    return quality.trip_table_profile(trips_in(spark, data_dir))


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per zone name and borough, asked in SQL over registered views."""
    return sql_views.sql_over_views(spark, trips_in(spark, data_dir), zones_in(spark, data_dir))


def count_days_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips on 2024-01-01 and 2024-01-15 through a derived date."""
    return daily.count_days_view(trips_in(spark, data_dir))


def cache_reuse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares above 20 materialised once, counted whole and beyond 5 miles."""
    return layout.cache_reuse_counts(trips_in(spark, data_dir))


def cache_speed_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds that the two counts take without and with a materialised copy."""
    return layout.cache_speed_comparison(trips_in(spark, data_dir))


def repartitioned_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares above 20 counted after redistributing into 4, 8 and 16 partitions."""
    return layout.repartitioned_counts(trips_in(spark, data_dir))


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct trip record."""
    return quality.dedupe_trips(trips_in(spark, data_dir))


def net_trip_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One net charge per trip from all versions of its record."""
    return quality.net_trip_charges(trips_in(spark, data_dir))


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each of eight plausibility checks."""
    return quality.trip_quality_report(trips_in(spark, data_dir))


# -- fraud screens and fares -------------------------------------------------


def suspicious_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with fare > 50, distance < 1 and passengers on board."""
    return fraud.suspicious_trips(trips_in(spark, data_dir))


def suspicious_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trips the fraud screen selects."""
    return fraud.suspicious_trip_count(trips_in(spark, data_dir))


def suspicious_trip_count_any_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud count without the passenger test."""
    return fraud.suspicious_trip_count(trips_in(spark, data_dir), require_passengers=False)


def suspicious_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspicious trips and their mean fare per pickup zone."""
    return fraud.suspicious_by_zone(trips_in(spark, data_dir))


def suspicious_by_zone_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspicious trips per pickup zone with the zone's name and borough."""
    return fraud.suspicious_by_zone_named(trips_in(spark, data_dir), zones_in(spark, data_dir))


def suspicious_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each pickup zone's trips that are suspicious."""
    return fraud.suspicious_share_by_zone(trips_in(spark, data_dir))


def count_above_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a fare above 20."""
    return fraud.count_above_fare(trips_in(spark, data_dir))


def fare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, mean, count, max and min of the positive fares."""
    return fares.fare_summary(trips_in(spark, data_dir))


def avg_fare_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per payment type, unfiltered."""
    return fares.avg_fare_by_payment(trips_in(spark, data_dir))


def fare_median_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of positive fares per pickup zone."""
    return fares.fare_median_by_zone(trips_in(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of positive fares."""
    return fares.approx_fare_quantiles(trips_in(spark, data_dir))


def approx_zone_fare_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median positive fare per pickup zone."""
    return fares.approx_zone_fare_median(trips_in(spark, data_dir))


def fare_distance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of fare on distance for standard-rate trips."""
    return fares.fare_distance_fit(trips_in(spark, data_dir))


# -- zones, routes and tips --------------------------------------------------


def revenue_by_zone_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, trips and mean total per pickup zone and payment type."""
    return zones.revenue_by_zone_payment(trips_in(spark, data_dir))


def busiest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pickup zones with the most trips."""
    return zones.busiest_zones(trips_in(spark, data_dir), k=10)


def approx_busiest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones holding at least 2% of all trips."""
    return zones.approx_busiest_zones(trips_in(spark, data_dir))


def zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups plus drop-offs per zone with both."""
    return zones.zone_activity(trips_in(spark, data_dir))


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean distance per (pickup, drop-off) zone pair."""
    return zones.zone_pair_flows(trips_in(spark, data_dir))


def trip_duration_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and longest duration and mean distance per pickup zone."""
    return zones.trip_duration_by_zone(trips_in(spark, data_dir))


def hourly_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean distance per hour of day."""
    return zones.hourly_trip_profile(trips_in(spark, data_dir))


def zone_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of pickups per zone separated by less than thirty minutes."""
    return zones.zone_sessions(trips_in(spark, data_dir))


def high_tip_zones_vs_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones tipping above the all-trip mean tip %."""
    return tips.high_tip_zones_vs_trips(trips_in(spark, data_dir))


def high_tip_zones_vs_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones tipping above the mean of zone tip %."""
    return tips.high_tip_zones_vs_zones(trips_in(spark, data_dir))


# -- zone lookup -------------------------------------------------------------


def zone_revenue_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per pickup zone id with its name and borough."""
    return lookup.zone_revenue_by_id(trips_in(spark, data_dir), zones_in(spark, data_dir))


def zone_revenue_by_id_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per pickup zone id, unmatched ids labelled Unknown."""
    return lookup.zone_revenue_by_id(
        trips_in(spark, data_dir), zones_in(spark, data_dir), missing_label="Unknown"
    )


def zone_revenue_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per zone name and borough."""
    return lookup.zone_revenue_by_name(trips_in(spark, data_dir), zones_in(spark, data_dir))


def zone_revenue_by_name_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per zone name alone."""
    return lookup.zone_revenue_by_name(
        trips_in(spark, data_dir), zones_in(spark, data_dir), by=("zone",)
    )


def revenue_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup borough."""
    return lookup.revenue_by_borough(trips_in(spark, data_dir), zones_in(spark, data_dir))


def service_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per service zone."""
    return lookup.service_zone_revenue(trips_in(spark, data_dir), zones_in(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup and drop-off borough pair."""
    return lookup.borough_flow_matrix(trips_in(spark, data_dir), zones_in(spark, data_dir))


def payment_mix_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup borough split by payment type."""
    return lookup.payment_mix_by_borough(trips_in(spark, data_dir), zones_in(spark, data_dir))


def zone_rank_within_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue rank of each pickup zone within its borough."""
    return lookup.zone_rank_within_borough(trips_in(spark, data_dir), zones_in(spark, data_dir))


def revenue_rollup_borough_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by borough and zone name with subtotals and a grand total."""
    return lookup.revenue_rollup_borough_zone(trips_in(spark, data_dir), zones_in(spark, data_dir))


def revenue_cube_borough_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue over every borough and payment type combination with margins."""
    return lookup.revenue_cube_borough_payment(trips_in(spark, data_dir), zones_in(spark, data_dir))


def unmatched_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids used by trips but missing from the lookup."""
    return lookup.unmatched_zone_ids(trips_in(spark, data_dir), zones_in(spark, data_dir))


def zones_without_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup zones where no trip starts."""
    return lookup.zones_without_pickups(trips_in(spark, data_dir), zones_in(spark, data_dir))


# -- day series --------------------------------------------------------------


def daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per day and their centred seven-row moving average."""
    return daily.daily_moving_average(trips_in(spark, data_dir))


def zone_daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone, trips per day and their moving average within the zone."""
    return daily.zone_daily_moving_average(trips_in(spark, data_dir))


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per day beside the previous day with trips."""
    return daily.day_over_day_change(trips_in(spark, data_dir))


def cumulative_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per day and its running total."""
    return daily.cumulative_daily_revenue(trips_in(spark, data_dir))


def daily_revenue_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup day and zone."""
    return daily.daily_revenue_by_zone(trips_in(spark, data_dir))


def busiest_zones_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest pickup zones of every day."""
    return daily.busiest_zones_by_day(trips_in(spark, data_dir))


def approx_distinct_routes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and approximate distinct routes per pickup day."""
    return daily.approx_distinct_routes_per_day(trips_in(spark, data_dir))


# -- zone flow graph ---------------------------------------------------------


def zone_flow_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of zones over trips from pickup to drop-off zone."""
    return graph.zone_flow_pagerank(trips_in(spark, data_dir))


def zone_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest trip legs from zone 132 to every zone reachable from it."""
    return graph.zone_hop_distance(trips_in(spark, data_dir), source=132)


# -- learned views -----------------------------------------------------------


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's trips per pickup zone and day from weekday means."""
    return models.daily_demand_forecast(trips_in(spark, data_dir))


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones clustered by the shape of their hourly demand."""
    return models.zone_demand_clusters(trips_in(spark, data_dir))


def tip_given_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of a classifier of tipped card trips."""
    return models.tip_given_classifier(trips_in(spark, data_dir))


def fare_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip scored by how unusual its fare is for its distance, time and zones."""
    return models.fare_anomaly_model(trips_in(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and actual minutes of the trips from 2024-01-25 on."""
    return models.trip_duration_model(trips_in(spark, data_dir))


# -- use of the fleet --------------------------------------------------------


def trips_under_way_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at once in each hour, and all their minutes."""
    return fleet.trips_under_way_by_hour(trips_in(spark, data_dir))


def zone_cab_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and their running difference per zone and hour."""
    return fleet.zone_cab_balance(trips_in(spark, data_dir))


def wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median minutes from a drop-off to the next pickup in its zone."""
    return fleet.wait_for_next_pickup(trips_in(spark, data_dir))


def dropoffs_into_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of pickups per zone with the drop-offs there meanwhile."""
    return fleet.dropoffs_into_bursts(trips_in(spark, data_dir))


# -- routes and areas --------------------------------------------------------


def routes_used_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and different routes in the week up to each day, from stored daily summaries."""
    summaries = scratch_path(spark, "route-summaries")
    routes.write_route_summaries(trips_in(spark, data_dir), summaries)
    return routes.routes_used_in_period(spark, summaries)


def fastest_zone_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least typical travel time between any two zones."""
    return routes.fastest_zone_routes(trips_in(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones grouped into areas that people mostly travel within."""
    return graph.zone_communities(trips_in(spark, data_dir))


def trips_clustered_by_zone_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips as stored for lookups by pickup zone or by pickup time."""
    return day_layout.trips_clustered_by_zone_and_time(trips_in(spark, data_dir), scratch_path(spark, "trips-by-zone-and-time"))


def zone_tables_joined_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups and drop-offs per zone from two stored tables that join without a shuffle."""
    path = scratch_path(spark, "zone-tables")
    run = path.rsplit("-", 1)[-1]
    return day_layout.zone_tables_joined_in_place(trips_in(spark, data_dir), path, (f"pickup_hours_{run}", f"dropoff_hours_{run}"))


# -- messages of the meters --------------------------------------------------


def trip_events_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The charges in the JSON details of the meters' messages, one row per message and charge."""
    stored, _ = trip_messages.store_details(
        messages_in(spark, data_dir), scratch_path(spark, "message-details"), scratch_path(spark, "unreadable-details")
    )
    return trip_messages.trip_charges(stored)


def load_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest state of every trip after all days of messages are loaded."""
    return trip_messages.load_trip_messages(messages_in(spark, data_dir), scratch_path(spark, "trip-messages"))


# -- describing and publishing -----------------------------------------------


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, nulls, distinct values and range of every trip column."""
    return quality.column_profile(trips_in(spark, data_dir))


def publish_open_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip counts and means for publication, none over fewer than five trips."""
    return open_data.publish_open_trip_counts(trips_in(spark, data_dir), zones_in(spark, data_dir), scratch_path(spark, "open-trip-counts"))
