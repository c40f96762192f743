"""Questions that label trips with the zone lookup: names, boroughs, service zones.

Every operator here first aggregates the trips by zone id (or id pair), which
Spark combines map-side, so a zone holding a third of all trips costs no more
than any other.  Only the aggregate, whose size is bounded by the number of
distinct ids, meets the lookup, and Spark chooses the join by the sizes of both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabwise.functions.columns import (
    merge_money_parts,
    money_parts,
    money_total,
    ranked,
)
from cabwise.schema import require_columns


def _zone_labels(zones: DataFrame) -> DataFrame:
    require_columns(zones, "LocationID", "Borough", "Zone", "service_zone")
    return zones.select(
        F.col("LocationID").alias("_loc"),
        F.col("Zone").alias("_zone"),
        F.col("Borough").alias("_borough"),
        F.col("service_zone").alias("_service_zone"),
    )


def label_by_zone(agg: DataFrame, zones: DataFrame, key: str = "zone_id", how: str = "left") -> DataFrame:
    """Attach _zone/_borough/_service_zone/_loc to an aggregate keyed by zone id."""
    labels = _zone_labels(zones)
    return agg.join(labels, agg[key] == labels["_loc"], how)


def revenue_by_pickup_id(trips: DataFrame) -> DataFrame:
    """(zone_id, trip_count, revenue parts) per pickup zone id, null id included."""
    require_columns(trips, "PULocationID", "total_amount")
    return trips.groupBy(F.col("PULocationID").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("trip_count"), *money_parts("total_amount", "revenue")
    )


REVENUE_BY_ZONE_ID_SQL = """
SELECT t.PULocationID AS zone_id, z.Zone AS zone, z.Borough AS borough,
       SUM(t.total_amount) AS revenue
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY t.PULocationID, z.Zone, z.Borough
ORDER BY ROUND(revenue, 6) DESC, zone_id ASC NULLS LAST
"""

REVENUE_BY_ZONE_ID_LABELLED_SQL = """
SELECT t.PULocationID AS zone_id,
       CASE WHEN z.LocationID IS NULL THEN 'Unknown' ELSE z.Zone END AS zone,
       CASE WHEN z.LocationID IS NULL THEN 'Unknown' ELSE z.Borough END AS borough,
       SUM(t.total_amount) AS revenue
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY 1, 2, 3
ORDER BY ROUND(revenue, 6) DESC, zone_id ASC NULLS LAST
"""


def zone_revenue_by_id(
    trips: DataFrame,
    zones: DataFrame,
    missing_label: str | None = None,
    k: int | None = None,
) -> DataFrame:
    """Revenue per pickup zone id, labelled with the zone's name and borough.

    Ids that share a name stay separate rows.  Ids the lookup lacks (and a NULL
    id) get NULL labels, or ``missing_label`` for both when given; an id that is
    in the lookup keeps its stored values, even a NULL name.  Highest revenue
    first, ties by ascending id; ``k`` keeps the first k rows.
    """
    joined = label_by_zone(revenue_by_pickup_id(trips), zones)
    unmatched = F.col("_loc").isNull()
    zone, borough = F.col("_zone"), F.col("_borough")
    if missing_label is not None:
        zone = F.when(unmatched, F.lit(missing_label)).otherwise(zone)
        borough = F.when(unmatched, F.lit(missing_label)).otherwise(borough)
    out = joined.select(
        "zone_id",
        zone.alias("zone"),
        borough.alias("borough"),
        money_total("revenue").alias("revenue"),
    )
    return ranked(out, [F.desc_nulls_last("revenue"), F.asc_nulls_last("zone_id")], k)


REVENUE_BY_ZONE_NAME_SQL = """
SELECT z.Zone AS zone, z.Borough AS borough, SUM(t.total_amount) AS revenue
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY z.Zone, z.Borough
ORDER BY ROUND(revenue, 6) DESC, zone ASC NULLS LAST, borough ASC NULLS LAST
"""

REVENUE_BY_ZONE_NAME_ONLY_SQL = """
SELECT z.Zone AS zone, SUM(t.total_amount) AS revenue
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY z.Zone
ORDER BY ROUND(revenue, 6) DESC, zone ASC NULLS LAST
"""

_NAME_COLUMNS = {"zone": "_zone", "borough": "_borough", "service_zone": "_service_zone"}


def zone_revenue_by_name(
    trips: DataFrame,
    zones: DataFrame,
    by: Sequence[str] = ("zone", "borough"),
    k: int | None = None,
) -> DataFrame:
    """Revenue per zone name (and borough by default), merging ids that share it.

    Revenue is summed per id, the ids are labelled, and the partial sums are
    merged per name, so the join sees one row per id instead of one per trip.
    All unmatched trips form one group whose labels are NULL.
    """
    unknown = [b for b in by if b not in _NAME_COLUMNS]
    if unknown:
        raise ValueError(f"cannot group by {unknown}; choose from {sorted(_NAME_COLUMNS)}")
    joined = label_by_zone(revenue_by_pickup_id(trips), zones)
    keys = [F.col(_NAME_COLUMNS[b]).alias(b) for b in by]
    out = joined.groupBy(*keys).agg(*merge_money_parts("revenue")).select(
        *by, money_total("revenue").alias("revenue")
    )
    order = [F.desc_nulls_last("revenue")] + [F.asc_nulls_last(b) for b in by]
    return ranked(out, order, k)


def _revenue_by_label(trips: DataFrame, zones: DataFrame, label: str, name: str) -> DataFrame:
    joined = label_by_zone(revenue_by_pickup_id(trips), zones)
    return (
        joined.groupBy(F.col(label).alias(name))
        .agg(F.sum("trip_count").alias("trip_count"), *merge_money_parts("revenue"))
        .select(name, "trip_count", money_total("revenue").alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last(name))
    )


REVENUE_BY_BOROUGH_SQL = """
SELECT z.Borough AS borough, COUNT(*) AS trip_count, SUM(t.total_amount) AS revenue
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY z.Borough
ORDER BY ROUND(revenue, 6) DESC, borough ASC NULLS LAST
"""


def revenue_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup borough; unmatched trips form one NULL row."""
    return _revenue_by_label(trips, zones, "_borough", "borough")


SERVICE_ZONE_REVENUE_SQL = """
SELECT z.service_zone AS service_zone, COUNT(*) AS trip_count, SUM(t.total_amount) AS revenue
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY z.service_zone
ORDER BY ROUND(revenue, 6) DESC, service_zone ASC NULLS LAST
"""


def service_zone_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per service zone of the pickup zone."""
    return _revenue_by_label(trips, zones, "_service_zone", "service_zone")


BOROUGH_FLOW_MATRIX_SQL = """
SELECT pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough,
       COUNT(*) AS trip_count, SUM(t.total_amount) AS revenue
FROM yellow_trips t
LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
GROUP BY 1, 2
ORDER BY trip_count DESC, pickup_borough ASC NULLS LAST, dropoff_borough ASC NULLS LAST
"""


def route_totals(trips: DataFrame) -> DataFrame:
    """(pickup_zone_id, dropoff_zone_id, trip_count, revenue parts, distance parts).

    One row per ordered id pair; its size is bounded by the square of the number
    of zones, whatever the number of trips.
    """
    require_columns(trips, "PULocationID", "DOLocationID", "total_amount", "trip_distance")
    return trips.groupBy(
        F.col("PULocationID").alias("pickup_zone_id"),
        F.col("DOLocationID").alias("dropoff_zone_id"),
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        *money_parts("total_amount", "revenue"),
        *money_parts("trip_distance", "distance"),
    )


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per (pickup borough, drop-off borough) pair."""
    pairs = route_totals(trips)
    labels = _zone_labels(zones)
    pick = labels.select(F.col("_loc").alias("_ploc"), F.col("_borough").alias("pickup_borough"))
    drop = labels.select(F.col("_loc").alias("_dloc"), F.col("_borough").alias("dropoff_borough"))
    joined = pairs.join(pick, pairs["pickup_zone_id"] == pick["_ploc"], "left").join(
        drop, pairs["dropoff_zone_id"] == drop["_dloc"], "left"
    )
    return (
        joined.groupBy("pickup_borough", "dropoff_borough")
        .agg(F.sum("trip_count").alias("trip_count"), *merge_money_parts("revenue"))
        .select(
            "pickup_borough",
            "dropoff_borough",
            "trip_count",
            money_total("revenue").alias("revenue"),
        )
        .orderBy(
            F.desc("trip_count"),
            F.asc_nulls_last("pickup_borough"),
            F.asc_nulls_last("dropoff_borough"),
        )
    )


PAYMENT_MIX_BY_BOROUGH_SQL = """
SELECT z.Borough AS borough,
       COUNT(*) FILTER (WHERE t.payment_type = 1) AS card_trips,
       COUNT(*) FILTER (WHERE t.payment_type = 2) AS cash_trips,
       COUNT(*) FILTER (WHERE t.payment_type = 3) AS no_charge_trips,
       COUNT(*) FILTER (WHERE t.payment_type = 4) AS dispute_trips,
       COUNT(*) FILTER (WHERE t.payment_type IS NULL OR t.payment_type NOT IN (1, 2, 3, 4)) AS other_trips,
       COUNT(*) AS total_trips
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY z.Borough
ORDER BY total_trips DESC, borough ASC NULLS LAST
"""

# Payment type codes and the column each is counted in.
PAYMENT_COLUMNS = (
    (1, "card_trips"),
    (2, "cash_trips"),
    (3, "no_charge_trips"),
    (4, "dispute_trips"),
)


def payment_mix_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup borough split by payment type into fixed columns."""
    require_columns(trips, "PULocationID", "payment_type")
    per_id = trips.groupBy(
        F.col("PULocationID").alias("zone_id"), F.col("payment_type")
    ).agg(F.count(F.lit(1)).alias("n"))
    joined = label_by_zone(per_id, zones)
    named = [code for code, _ in PAYMENT_COLUMNS]
    counts = [
        F.coalesce(F.sum(F.when(F.col("payment_type") == code, F.col("n"))), F.lit(0)).alias(name)
        for code, name in PAYMENT_COLUMNS
    ]
    other = F.coalesce(
        F.sum(
            F.when(
                F.col("payment_type").isNull() | ~F.col("payment_type").isin(named), F.col("n")
            )
        ),
        F.lit(0),
    ).alias("other_trips")
    return (
        joined.groupBy(F.col("_borough").alias("borough"))
        .agg(*counts, other, F.sum("n").alias("total_trips"))
        .orderBy(F.desc("total_trips"), F.asc_nulls_last("borough"))
    )


ZONE_RANK_WITHIN_BOROUGH_SQL = """
WITH r AS (
  SELECT z.Borough AS borough, t.PULocationID AS zone_id, z.Zone AS zone,
         SUM(t.total_amount) AS revenue
  FROM yellow_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
  GROUP BY 1, 2, 3
)
SELECT borough, zone_id, zone, revenue,
       CAST(RANK() OVER (PARTITION BY borough ORDER BY ROUND(revenue, 6) DESC) AS INTEGER) AS revenue_rank,
       COUNT(*) OVER (PARTITION BY borough) AS zone_count
FROM r
ORDER BY borough, revenue_rank, zone_id
"""


def zone_rank_within_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank each matched pickup zone id by revenue within its borough (1, 1, 3 on ties).

    The window is partitioned by borough over one row per zone id, so its
    partitions are bounded by the size of the lookup.
    """
    joined = label_by_zone(revenue_by_pickup_id(trips), zones, how="inner")
    per_zone = joined.select(
        F.col("_borough").alias("borough"),
        "zone_id",
        F.col("_zone").alias("zone"),
        money_total("revenue").alias("revenue"),
    )
    in_borough = Window.partitionBy("borough")
    by_revenue = in_borough.orderBy(F.desc_nulls_last("revenue"))
    return per_zone.select(
        "borough",
        "zone_id",
        "zone",
        "revenue",
        F.rank().over(by_revenue).alias("revenue_rank"),
        F.count(F.lit(1)).over(in_borough).alias("zone_count"),
    ).orderBy(F.asc_nulls_last("borough"), "revenue_rank", "zone_id")


REVENUE_ROLLUP_BOROUGH_ZONE_SQL = """
SELECT CASE GROUPING(z.Borough, z.Zone) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'all' END AS level,
       z.Borough AS borough, z.Zone AS zone,
       COUNT(*) AS trip_count, SUM(t.total_amount) AS revenue
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY ROLLUP (z.Borough, z.Zone)
"""


def revenue_rollup_borough_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Revenue by (borough, zone name), with a subtotal per borough and a grand total.

    ``level`` tells a subtotal ('borough') from a group whose zone name is NULL.
    The rollup expands per-id partial sums, never trips.
    """
    joined = label_by_zone(revenue_by_pickup_id(trips), zones)
    return (
        joined.rollup(F.col("_borough").alias("borough"), F.col("_zone").alias("zone"))
        .agg(
            F.sum("trip_count").alias("trip_count"),
            *merge_money_parts("revenue"),
            F.grouping_id().alias("_gid"),
        )
        .select(
            F.when(F.col("_gid") == 0, F.lit("zone"))
            .when(F.col("_gid") == 1, F.lit("borough"))
            .otherwise(F.lit("all"))
            .alias("level"),
            "borough",
            "zone",
            "trip_count",
            money_total("revenue").alias("revenue"),
        )
    )


REVENUE_CUBE_BOROUGH_PAYMENT_SQL = """
SELECT CASE GROUPING(z.Borough, t.payment_type)
         WHEN 0 THEN 'borough_payment' WHEN 1 THEN 'borough' WHEN 2 THEN 'payment' ELSE 'all' END AS level,
       z.Borough AS borough, t.payment_type AS payment_type,
       COUNT(*) AS trip_count, SUM(t.total_amount) AS revenue
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY CUBE (z.Borough, t.payment_type)
"""

_CUBE_LEVELS = ((0, "borough_payment"), (1, "borough"), (2, "payment"), (3, "all"))


def revenue_cube_borough_payment(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Revenue over every (borough, payment type) combination with all margins."""
    require_columns(trips, "PULocationID", "payment_type", "total_amount")
    per_id = trips.groupBy(F.col("PULocationID").alias("zone_id"), "payment_type").agg(
        F.count(F.lit(1)).alias("trip_count"), *money_parts("total_amount", "revenue")
    )
    joined = label_by_zone(per_id, zones)
    level = F.lit(None).cast("string")
    for gid, name in reversed(_CUBE_LEVELS):
        level = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(level)
    return (
        joined.cube(F.col("_borough").alias("borough"), F.col("payment_type"))
        .agg(
            F.sum("trip_count").alias("trip_count"),
            *merge_money_parts("revenue"),
            F.grouping_id().alias("_gid"),
        )
        .select(
            level.alias("level"),
            "borough",
            "payment_type",
            "trip_count",
            money_total("revenue").alias("revenue"),
        )
    )


UNMATCHED_ZONE_IDS_SQL = """
WITH ids AS (
  SELECT PULocationID AS zone_id FROM yellow_trips
  UNION SELECT DOLocationID FROM yellow_trips
),
p AS (SELECT PULocationID AS zone_id, COUNT(*) AS n FROM yellow_trips GROUP BY 1),
d AS (SELECT DOLocationID AS zone_id, COUNT(*) AS n FROM yellow_trips GROUP BY 1)
SELECT ids.zone_id,
       COALESCE(p.n, 0) AS pickup_count,
       COALESCE(d.n, 0) AS dropoff_count
FROM ids
LEFT JOIN p ON ids.zone_id IS NOT DISTINCT FROM p.zone_id
LEFT JOIN d ON ids.zone_id IS NOT DISTINCT FROM d.zone_id
WHERE ids.zone_id IS NULL OR ids.zone_id NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
ORDER BY ids.zone_id NULLS LAST
"""


def pickup_dropoff_counts(trips: DataFrame) -> DataFrame:
    """(zone_id, pickup_count, dropoff_count) for every id used either way, NULL too.

    One scan, one aggregate: each trip yields a pickup row for its pickup id
    and a drop-off row for its drop-off id, and both counts are summed per id.
    Partial aggregation combines them in every task, so the shuffle carries at
    most one row per id per task and no join is needed.
    """
    require_columns(trips, "PULocationID", "DOLocationID")
    sides = F.array(
        F.struct(
            F.col("PULocationID").alias("zone_id"),
            F.lit(1).alias("pick"),
            F.lit(0).alias("drop"),
        ),
        F.struct(
            F.col("DOLocationID").alias("zone_id"),
            F.lit(0).alias("pick"),
            F.lit(1).alias("drop"),
        ),
    )
    return (
        trips.select(F.inline(sides))
        .groupBy("zone_id")
        .agg(
            F.sum("pick").cast("bigint").alias("pickup_count"),
            F.sum("drop").cast("bigint").alias("dropoff_count"),
        )
    )


def unmatched_zone_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Ids used by trips, as pickup or drop-off, that the lookup does not define.

    A NULL id counts as one unmatched id.  May be empty.
    """
    counts = pickup_dropoff_counts(trips)
    known = zones.select(F.col("LocationID").alias("_loc"))
    return counts.join(known, counts["zone_id"] == known["_loc"], "left_anti").orderBy(
        F.asc_nulls_last("zone_id")
    )


ZONES_WITHOUT_PICKUPS_SQL = """
SELECT z.LocationID, z.Borough, z.Zone
FROM taxi_zones z
WHERE NOT EXISTS (SELECT 1 FROM yellow_trips t WHERE t.PULocationID = z.LocationID)
ORDER BY z.LocationID
"""


def zones_without_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Lookup rows whose id is the pickup zone of no trip; drop-offs do not count."""
    require_columns(trips, "PULocationID")
    used = trips.select(F.col("PULocationID").alias("_pu")).distinct()
    return (
        zones.join(used, zones["LocationID"] == used["_pu"], "left_anti")
        .select("LocationID", "Borough", "Zone")
        .orderBy("LocationID")
    )
