"""Graph operators against direct computations in NumPy and plain Python."""

from __future__ import annotations

from collections import deque
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from cabwise.operators import graph
from cabwise.sources.parquet import trips_in


def _pairs(data_dir: str):
    table = pq.read_table(
        Path(data_dir) / "yellow_trips.parquet", columns=["PULocationID", "DOLocationID"]
    ).to_pandas()
    return table


def _dense_pagerank(pairs, damping=0.85):
    nodes = sorted(set(pairs["PULocationID"].dropna()) | set(pairs["DOLocationID"].dropna()))
    index = {n: i for i, n in enumerate(nodes)}
    both = pairs.dropna()
    n = len(nodes)
    weights = np.zeros((n, n))
    for (u, v), w in both.groupby(["PULocationID", "DOLocationID"]).size().items():
        weights[index[u], index[v]] += w
    out = weights.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        spread = np.where(out > 0, rank / np.where(out > 0, out, 1), 0.0) @ weights
        dangling = rank[out == 0].sum()
        new = (1 - damping) / n + damping * (spread + dangling / n)
        if np.max(np.abs(new - rank)) < 1e-16:
            rank = new
            break
        rank = new
    return dict(zip(nodes, rank))


def test_pagerank_matches_dense_solution(spark, sf_small):
    got = {r.zone_id: r.rank for r in graph.zone_flow_pagerank(trips_in(spark, sf_small)).collect()}
    want = _dense_pagerank(_pairs(sf_small))
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node, value in want.items():
        assert abs(got[node] - value) <= 1e-9 * value


def test_pagerank_with_dangling_zone(spark):
    # Made-up trips: zone 3 receives trips but starts none.
    rows = [(1, 2), (2, 1), (1, 3), (2, 3), (1, 1)]
    trips = spark.createDataFrame(rows, "PULocationID int, DOLocationID int")
    got = {r.zone_id: r.rank for r in graph.zone_flow_pagerank(trips).collect()}
    import pandas as pd

    want = _dense_pagerank(pd.DataFrame(rows, columns=["PULocationID", "DOLocationID"]))
    for node, value in want.items():
        assert abs(got[node] - value) <= 1e-9 * value


def _bfs(pairs, source):
    adjacency = {}
    for u, v in pairs.dropna().itertuples(index=False):
        adjacency.setdefault(int(u), set()).add(int(v))
    dist = {source: 0}
    queue = deque([source])
    while queue:
        u = queue.popleft()
        for v in adjacency.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    return dist


def test_hop_distance_matches_bfs(spark, sf_small):
    got = {r.zone_id: r.hops for r in graph.zone_hop_distance(trips_in(spark, sf_small)).collect()}
    assert got == _bfs(_pairs(sf_small), 132)


def test_hop_distance_on_a_chain(spark):
    # Made-up trips forming a chain 5 -> 6 -> 7 with a branch back to 5.
    rows = [(5, 6), (6, 7), (7, 5), (8, 9)]
    trips = spark.createDataFrame(rows, "PULocationID int, DOLocationID int")
    got = {r.zone_id: r.hops for r in graph.zone_hop_distance(trips, source=5).collect()}
    assert got == {5: 0, 6: 1, 7: 2}
