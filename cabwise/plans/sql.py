"""SQL access: trips and zones as named views, answering the caller's SQL text.

Views are session-scoped temporary views, re-registered on every call so they
always point at the tables passed in.  Spark parses and optimises the text
with Catalyst exactly as it would the equivalent DataFrame code, hints and
common table expressions included.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

TRIPS_VIEW = "taxi_trips"
ZONES_VIEW = "zone_lookup"

# Revenue per zone name and borough, as a report would ask it in SQL: the
# lookup is hinted for broadcast and every trip, matched or not, is kept.
NAME_REVENUE_SQL = """
SELECT /*+ BROADCAST(z) */ z.Zone, z.Borough, SUM(t.total_amount) AS revenue
FROM taxi_trips t
LEFT JOIN zone_lookup z ON t.PULocationID = z.LocationID
GROUP BY z.Zone, z.Borough
"""

# The same question over the stored table names, for checking with DuckDB.
NAME_REVENUE_OVER_TABLES_SQL = """
SELECT z.Zone, z.Borough, SUM(t.total_amount) AS revenue
FROM yellow_trips t
LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY z.Zone, z.Borough
"""


def register_views(
    trips: DataFrame,
    zones: DataFrame,
    trips_view: str = TRIPS_VIEW,
    zones_view: str = ZONES_VIEW,
) -> None:
    """Register the trips and zones as temporary views under the given names."""
    trips.createOrReplaceTempView(trips_view)
    zones.createOrReplaceTempView(zones_view)


def sql_over_views(
    spark: SparkSession,
    trips: DataFrame,
    zones: DataFrame,
    text: str = NAME_REVENUE_SQL,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``taxi_trips`` and ``zone_lookup`` and run ``text`` over them.

    ``args`` binds named parameters (``:name``) in the text.
    """
    register_views(trips, zones)
    return spark.sql(text, args=dict(args) if args else None)
