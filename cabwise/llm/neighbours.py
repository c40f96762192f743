"""Approximate nearest neighbours: one pruned graph per shard, searched by every query."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cabwise.llm.text import fingerprint, read_table, written
from cabwise.llm.vectors import matrix, usable_vectors


@dataclass(frozen=True)
class GraphSettings:
    """How the graph of a shard is built and searched.

    Each vector has up to ``degree`` neighbours.  A search keeps the ``beam``
    best vectors seen, and a neighbour is dropped if another one is closer to
    it by the factor ``slack``.  Vectors within ``near`` of a point of the graph,
    relative to the longest vector, hang on that point instead of being points
    themselves; otherwise a large group of near copies would fill the beam.
    ``shard_rows`` vectors, about, must fit in one task.  Every query visits
    every shard, so large corpora want large shards.
    """

    degree: int = 32
    beam: int = 96
    slack: float = 1.2
    near: float = 0.1
    shard_rows: int = 16_384


class _Graph:
    """A directed graph over unit vectors in which searches walk towards a query.

    Number ``len(points)`` stands for no neighbour.  ``host`` is the point of the
    graph that each vector hangs on, often itself.  Every search starts from the
    first ``beam`` points, so a small shard is searched whole.
    """

    def __init__(self, points: np.ndarray, settings: GraphSettings):
        self.points, self.settings, self.none = points, settings, len(points)
        self.links = np.full((len(points) + 1, settings.degree), self.none, np.int32)
        self.host, self.starts = np.arange(len(points)), np.empty(0, int)
        done, size = 0, settings.degree
        while done < len(points):
            block = np.arange(done, min(len(points), done + size))
            found = self.search(points[block])
            self._find_hosts(block, found[:, 0])
            added = block[self.host[block] == block]
            near = found[added - done] if done else np.tile(added, (len(added), 1))
            near[near == added[:, None]] = self.none
            self.links[added] = self._diverse(added, near)
            self._link_back(added)
            self.starts = np.concatenate([self.starts, added])[: settings.beam]
            done, size = int(block[-1]) + 1, min(2 * size, 1024)
        self._by_host = np.argsort(self.host, kind="stable")
        self._counts = np.bincount(self.host, minlength=len(points))
        self._first = np.cumsum(self._counts) - self._counts

    def hanging_on(self, hosts: np.ndarray) -> np.ndarray:
        """All vectors that hang on these points of the graph, themselves included."""
        counts = self._counts[hosts]
        return self._by_host[np.arange(counts.sum()) + np.repeat(self._first[hosts] - np.cumsum(counts) + counts, counts)]

    def _find_hosts(self, block: np.ndarray, nearest: np.ndarray) -> None:
        """Hang each new vector on its nearest point, or on an earlier vector of the block, if that is close."""
        apart, new = self.settings.near**2 / 2, self.points[block]
        alike = np.tril(1 - new @ new.T <= apart, -1)
        host = np.where(alike.any(axis=1), block[alike.argmax(axis=1)], block)
        known = np.minimum(nearest, self.none - 1)
        is_close = (nearest != self.none) & (1 - np.einsum("ij,ij->i", new, self.points[known]) <= apart)
        self.host[block] = np.where(is_close, known, host)
        while (self.host[self.host[block]] != self.host[block]).any():
            self.host[block] = self.host[self.host[block]]

    def search(self, queries: np.ndarray) -> np.ndarray:
        """The numbers of the ``beam`` nearest points of the graph found per query, nearest first."""
        return np.concatenate([self._search(queries[i : i + 256]) for i in range(0, len(queries), 256)])

    def _search(self, queries: np.ndarray) -> np.ndarray:
        beam = self.settings.beam
        found = np.full((len(queries), beam + 1), self.none, np.int32)
        score = np.full((len(queries), beam + 1), -np.inf)
        first, starts = queries @ self.points[self.starts].T, len(self.starts)
        order = np.argsort(-first, axis=1)
        found[:, :starts], score[:, :starts] = self.starts[order], np.take_along_axis(first, order, 1)
        fresh = found != self.none
        seen = np.zeros((len(queries), self.none + 1), np.int16)
        seen[:, self.starts] = seen[:, [self.none]] = -1
        active = np.arange(len(queries))
        while len(active):
            # Walk on from the four best points of each query that were not left yet.
            places = np.where(fresh[active], np.arange(beam + 1), beam)
            places = np.partition(places, 3, axis=1)[:, :4]
            fresh[active[:, None], places] = False
            near = self.links[found[active[:, None], places]].reshape(len(active), -1)
            row, column = np.nonzero(seen[active[:, None], near] == 0)
            point = near[row, column]
            seen[active[row], point] = column + 1
            once = seen[active[row], point] == column + 1
            row, column, point = row[once], column[once], point[once]
            new = np.full(near.shape, -np.inf)
            new[row, column] = np.einsum("ij,ij->i", self.points[point], queries[active[row]])
            scores = np.hstack([score[active, :beam], new])
            best = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
            best = np.take_along_axis(best, np.argsort(-np.take_along_axis(scores, best, 1), axis=1, kind="stable"), 1)
            pick = lambda old, new: np.take_along_axis(np.hstack([old, new]), best, 1)
            score[active, :beam] = np.take_along_axis(scores, best, 1)
            fresh[active, :beam] = pick(fresh[active, :beam], new > -np.inf)
            found[active, :beam] = pick(found[active, :beam], near)
            found[active, :beam][score[active, :beam] == -np.inf] = self.none
            active = active[fresh[active].any(axis=1)]
        found[score == -np.inf] = self.none
        return found[:, :beam]

    def _diverse(self, of: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Up to ``degree`` of the points ``near`` each point: the nearest first, without those that it leads to."""
        result = np.full((len(of), self.settings.degree), self.none, np.int32)
        for low in range(0, len(of), 256):
            block, centre = near[low : low + 256], self.points[of[low : low + 256]]
            there = self.points[np.minimum(block, self.none - 1)]
            apart = np.where(block == self.none, np.inf, 1 - np.einsum("ijk,ik->ij", there, centre))
            between, rows = 1 - there @ there.transpose(0, 2, 1), np.arange(len(block))
            left = apart.copy()
            for place in range(self.settings.degree):
                chosen = left.argmin(axis=1)
                some = left[rows, chosen] < np.inf
                if not some.any():
                    break
                result[low + rows[some], place] = block[rows[some], chosen[some]]
                left[self.settings.slack**2 * between[rows, chosen] <= apart] = np.inf
                left[rows, chosen] = np.inf
        return result

    def _link_back(self, added: np.ndarray) -> None:
        """Link the neighbours of new points to them, and prune those that then have too many."""
        source = np.repeat(added, self.settings.degree)
        target = self.links[added].ravel()
        source, target = source[target != self.none], target[target != self.none]
        apart = 1 - np.einsum("ij,ij->i", self.points[source], self.points[target])
        order = np.lexsort((apart, target))
        source, target = source[order], target[order]
        targets, starts, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(starts, counts)
        nearest = place < 2 * self.settings.degree
        back = np.full((len(targets), 2 * self.settings.degree), self.none, np.int32)
        back[np.repeat(np.arange(len(targets)), counts)[nearest], place[nearest]] = source[nearest]
        known = self.links[targets]
        back[(back[:, :, None] == known[:, None, :]).any(axis=2)] = self.none
        every = np.sort(np.hstack([known, back]), axis=1)
        full = every[:, self.settings.degree] != self.none
        self.links[targets[~full]] = every[~full, : self.settings.degree]
        self.links[targets[full]] = self._diverse(targets[full], every[full])


def _search_shard(settings: GraphSettings, k: int):
    """For rows (number, copies, vector) of one shard, then those of queries: the nearest of each query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, graph = [], None
        for batch in batches:
            is_query = batch.column("is_query").to_numpy(zero_copy_only=False)
            if not is_query.all():
                held.append(batch.filter(pa.array(~is_query)))
            if not is_query.any() or not held:
                continue
            if graph is None:
                vectors = np.concatenate([matrix(part.column("vector")) for part in held]).astype(float)
                copies = pa.chunked_array([part.column("ids") for part in held]).combine_chunks()
                held = [None]
                # With one more entry all vectors have length 1, and the nearest point has the largest inner product.
                scaled = vectors / np.linalg.norm(vectors, axis=1).max()
                rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
                graph = _Graph(np.column_stack([scaled, rest]), settings)
            queries = batch.filter(pa.array(is_query))
            wanted = matrix(queries.column("vector")).astype(float)
            unit = wanted / np.linalg.norm(wanted, axis=1, keepdims=True)
            found = graph.search(np.column_stack([unit, np.zeros(len(unit))]))
            rows, near, scores = [], [], []
            for row, (hosts, query) in enumerate(zip(found, wanted)):
                numbers = graph.hanging_on(hosts[hosts != graph.none])
                score = (vectors[numbers] * query).sum(axis=1)
                if len(score) > k:  # Ties with the last one stay, as their ids decide.
                    best = score >= np.partition(score, -k - 1)[-k - 1]
                    numbers, score = numbers[best], score[best]
                rows.append(np.full(len(score), row))
                near.append(numbers)
                scores.append(score)
            told = queries.take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays(
                [told.column("query_id"), told.column("a"), copies.take(pa.array(np.concatenate(near))), pa.array(np.concatenate(scores))],
                names=["query_id", "query", "ids", "score"],
            )

    return search


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 20, settings: GraphSettings = GraphSettings()) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` candidates found with the largest inner product per query.

    Both tables have ``vec_id`` and ``embedding``.  A query is not its own
    neighbour: candidates with its vec_id are passed over.  Ties go to the
    smaller vec_id.  Fewer than ``k`` candidates are all returned.  Scores are
    exact; a neighbour may be missed.

    Vectors that are zero or that :func:`usable_vectors` leaves out take no
    part, nor do queries of another length than the candidates.  Repeated rows
    count once; a vec_id with several vectors is as many queries or candidates.
    Other columns are ignored.  Empty tables give an empty table.

    Equal vectors are one point of a graph with their ``k`` + 1 smallest ids,
    as no answer can hold more of them.  Each shard is built in the task that
    searches it, and queries stream past it.
    """
    if k >= settings.beam:
        raise ValueError("the beam must be wider than k")
    named = lambda rows: rows.where(F.exists("embedding", lambda c: c != 0)).select(
        "vec_id", F.col("embedding").alias("vector"), fingerprint("embedding").alias("name")
    ).select("vec_id", "vector", "name.*")
    usable = usable_vectors(candidates.select("vec_id", "embedding"), "embedding")
    once = named(usable).dropDuplicates(["vec_id", "a", "b"])
    nth = F.row_number().over(Window.partitionBy("a", "b").orderBy("vec_id"))
    points = once.withColumn("nth", nth).where(F.col("nth") <= k + 1).groupBy("a", "b")
    points = written(points.agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    shards = max(1, math.ceil(points.count() / settings.shard_rows))

    sample = points.select(F.size("vector").alias("length")).first()
    asked = usable_vectors(queries.select("vec_id", "embedding"), "embedding").where(F.size("embedding") == (sample["length"] if sample else 0))
    asked = named(asked).dropDuplicates(["vec_id", "a", "b"]).withColumnRenamed("vec_id", "query_id")
    rows = points.select(F.pmod("a", F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("is_query"), "*").unionByName(
        asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("is_query"), "*"), allowMissingColumns=True
    )
    by_shard = rows.repartitionById(shards, "shard").sortWithinPartitions("is_query", "a", "b")
    found = by_shard.mapInArrow(_search_shard(settings, k), "query_id long, query long, ids array<long>, score double")
    pairs = found.select("query_id", "query", "score", F.explode("ids").alias("vec_id")).where(~F.col("vec_id").eqNullSafe(F.col("query_id")))
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest of all embeddings to every twentieth one."""
    embeddings = read_table(spark, tables, "embeddings")
    return nearest_neighbours(embeddings.where("vec_id % 20 = 0"), embeddings)
