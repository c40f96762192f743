"""The zone flow graph: PageRank and hop distance over pickup-to-drop-off moves.

Trips are first reduced to a weighted edge list, one row per ordered zone
pair, whose size is bounded by the square of the number of zones whatever
the number of trips.  Iterations then run as DataFrame joins and aggregates
over that edge list and a node table, several iterations per Spark job; the
node table is checkpointed between jobs (to the session's checkpoint folder)
so lineage stays short and a lost executor costs one job, not the whole run.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabwise.schema import require_columns
from cabwise.session import checkpoint_root


def flow_edges(trips: DataFrame) -> DataFrame:
    """(src, dst, weight): trips per ordered pair of non-null zone ids, self-loops kept."""
    require_columns(trips, "PULocationID", "DOLocationID")
    return (
        trips.filter(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        .groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def flow_nodes(trips: DataFrame) -> DataFrame:
    """(node): every non-null id used as a pickup or a drop-off."""
    pick = trips.select(F.col("PULocationID").alias("node"))
    drop = trips.select(F.col("DOLocationID").alias("node"))
    return pick.union(drop).filter(F.col("node").isNotNull()).distinct()


def _pagerank_step(ranks: DataFrame, links: DataFrame, damping: float) -> DataFrame:
    """One power-iteration step over ``ranks`` (node, dangling, n, rank, previous).

    ``links`` holds (src, dst, share) plus one anchor row per node (src = dst
    = node, share 0, anchor true), so a single join brings each node both its
    inflow and its own state, and the step reads ``ranks`` once.  Reading it
    once keeps the plan linear in the number of steps per job.
    """
    joined = links.join(ranks, links["src"] == ranks["node"]).select(
        F.col("dst").alias("node"),
        (F.col("rank") * F.col("share")).alias("_flow"),
        F.when(F.col("anchor"), F.col("rank")).alias("_own"),
        F.when(F.col("anchor"), F.col("dangling")).alias("_dangling"),
        F.when(F.col("anchor"), F.col("n")).alias("_n"),
    )
    per_node = joined.groupBy("node").agg(
        F.sum("_flow").alias("_in"),
        F.max("_own").alias("previous"),
        F.max("_dangling").alias("dangling"),
        F.max("_n").alias("n"),
    )
    everything = Window.partitionBy()
    dangling_mass = F.sum(
        F.when(F.col("dangling"), F.col("previous")).otherwise(F.lit(0.0))
    ).over(everything)
    updated = F.lit(1.0 - damping) / F.col("n") + F.lit(damping) * (
        F.col("_in") + dangling_mass / F.col("n")
    )
    return per_node.select("node", "dangling", "n", updated.alias("rank"), "previous")


def zone_flow_pagerank(
    trips: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-13,
    max_iterations: int = 1000,
    steps_per_job: int = 10,
) -> DataFrame:
    """PageRank of zones over the trip-count-weighted flow graph; ranks sum to 1.

    Dangling zones (no outgoing trips) spread their rank evenly over all
    nodes.  Iterates until no rank changes by more than ``tolerance``
    relative to its value, checking after every ``steps_per_job`` steps, and
    raises an error if that takes more than ``max_iterations``.
    """
    checkpoint_root(trips.sparkSession)
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("weight")).checkpoint()
    edges = pairs.dropna().select(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"), "weight")
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    nodes = flow_nodes(pairs)
    anchors = nodes.select(
        F.col("node").alias("src"),
        F.col("node").alias("dst"),
        F.lit(0.0).alias("share"),
        F.lit(True).alias("anchor"),
    )
    links = (
        edges.join(out_weight, "src")
        .select(
            "src",
            "dst",
            (F.col("weight") / F.col("_out")).alias("share"),
            F.lit(False).alias("anchor"),
        )
        .unionByName(anchors)
        .checkpoint()
    )
    has_out = out_weight.select(F.col("src").alias("node"), F.lit(True).alias("_has_out"))
    everything = Window.partitionBy()
    ranks = (
        nodes.join(has_out, "node", "left")
        .select(
            "node",
            F.col("_has_out").isNull().alias("dangling"),
            F.count(F.lit(1)).over(everything).alias("n"),
        )
        .withColumn("rank", F.lit(1.0) / F.col("n"))
        .withColumn("previous", F.col("rank"))
    )
    ranks = ranks.checkpoint()
    done = 0
    while done < max_iterations:
        for _ in range(min(steps_per_job, max_iterations - done)):
            ranks = _pagerank_step(ranks, links, damping)
            done += 1
        ranks = ranks.checkpoint()
        change = ranks.agg(
            F.max(F.abs(F.col("rank") - F.col("previous")) / F.col("rank")).alias("c")
        ).first()["c"]
        if change is None or change <= tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {change} after {done} steps")
    return ranks.select(F.col("node").alias("zone_id"), "rank").orderBy(
        F.desc("rank"), "zone_id"
    )


ZONE_HOP_DISTANCE_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT PULocationID AS src, DOLocationID AS dst FROM yellow_trips
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
),
bound AS (SELECT COUNT(*) AS n FROM (SELECT src FROM e UNION SELECT dst FROM e)),
walk(zone_id, hops) AS (
  SELECT 132, 0
  UNION
  SELECT e.dst, walk.hops + 1 FROM walk JOIN e ON walk.zone_id = e.src, bound
  WHERE walk.hops < bound.n
)
SELECT zone_id, CAST(MIN(hops) AS INTEGER) AS hops FROM walk GROUP BY zone_id ORDER BY hops, zone_id
"""


def zone_hop_distance(trips: DataFrame, source: int = 132, max_hops: int | None = None) -> DataFrame:
    """Fewest trip legs from ``source`` to every zone reachable from it.

    Breadth-first search as repeated joins: each round joins the current
    frontier to the distinct edge list and drops zones already reached.  The
    number of rounds is the graph's eccentricity from ``source``, and each
    round's frontier is checkpointed.
    """
    spark = trips.sparkSession
    checkpoint_root(spark)
    edges = flow_edges(trips).select("src", "dst").checkpoint()
    reached = spark.createDataFrame([(int(source), 0)], "zone_id int, hops int")
    frontier = reached
    hops = 0
    while max_hops is None or hops < max_hops:
        hops += 1
        step = (
            frontier.join(edges, frontier["zone_id"] == edges["src"])
            .select(F.col("dst").alias("zone_id"))
            .distinct()
            .join(reached, "zone_id", "left_anti")
            .select("zone_id", F.lit(hops).alias("hops"))
            .checkpoint()
        )
        if step.isEmpty():
            break
        reached = reached.unionByName(step).checkpoint()
        frontier = step
    return reached.orderBy("hops", "zone_id")


def _group_zones(flows: pd.DataFrame, least_gain: float) -> pd.DataFrame:
    """Group the zones of a table of flows (src, dst, weight) by the best single change at a time."""
    zones, ends = np.unique(flows[["src", "dst"]].to_numpy(), return_inverse=True)
    ends, n = ends.reshape(-1, 2), len(zones)
    between = np.zeros((n, n))
    np.add.at(between, (ends[:, 0], ends[:, 1]), flows["weight"].to_numpy() / flows["weight"].sum())
    between += between.T
    size = between.sum(axis=1)
    np.fill_diagonal(between, 0)
    group = np.arange(n)
    while True:
        is_in = (group[:, None] == np.arange(n)).astype(float)  # Some groups are empty: a zone may move to one of its own.
        links, sizes = between @ is_in, size @ is_in
        own = links[np.arange(n), group]
        move = links - own[:, None] - size[:, None] * (sizes - sizes[group][:, None] + size[:, None]) / 2
        move[np.arange(n), group] = 0
        join = np.triu(is_in.T @ links - sizes[:, None] * sizes / 2, 1)
        if max(move.max(), join.max()) <= least_gain:
            break
        if move.max() >= join.max():
            zone, target = np.unravel_index(move.argmax(), move.shape)
            group[zone] = target
        else:
            stays, goes = np.unravel_index(join.argmax(), join.shape)
            group[group == goes] = stays
    named = pd.DataFrame({"zone_id": zones, "community": group})
    named["community"] = named.groupby("community")["zone_id"].transform("min")
    return named.astype("int32")


#: More zones than this do not fit the matrix that :func:`zone_communities` works on.
MOST_ZONES = 5_000


def zone_communities(trips: DataFrame, least_gain: float = 1e-10) -> DataFrame:
    """(zone_id, community): zones grouped so that people mostly travel within a group.

    Quality is modularity: the share of trips that stay within their group, less
    the share expected if trips started and ended independently.  Every zone
    begins as its own group.  The best change is made, which moves one zone or
    joins two groups, until none gains ``least_gain``.  The same trips always
    give the same groups.  A community is named by its least zone.

    The trips are counted per pair of zones by all tasks.  Only those counts, at
    most the square of the number of zones however many trips there are, go to
    the one task that groups them: each change depends on the one before.
    """
    flows = flow_edges(trips)
    if flow_nodes(trips).count() > MOST_ZONES:
        raise ValueError(f"more than {MOST_ZONES} zones")
    return flows.groupBy().applyInPandas(lambda counts: _group_zones(counts, least_gain), "zone_id int, community int")
