"""Whitening and neighbour search on small made-up vectors, odd rows included."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabwise.llm import neighbours, whitening

_ROWS = "vec_id long, embedding array<float>, label int, score double, n long"


def rows_of(spark, vectors):
    """Embeddings with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, 1, 0.5, 7) for i, v in vectors], _ROWS).repartition(5)


_ODD = [(900, None), (901, []), (902, [1.0, None, 2.0]), (903, [1.0, math.nan, 2.0]), (904, [1.0, math.inf, 2.0]), (905, [1.0])]


def _vectors(count, dim, seed):
    values = np.random.default_rng(seed).standard_normal((count, dim)) * np.linspace(2, 0.5, dim)
    return values.astype(np.float32)


def test_whitening_matches_a_dense_solution(spark):
    values = _vectors(300, 9, 1)
    values[50:120] = values[50]  # A large group of equal vectors counts once.
    vectors = [(i, v.tolist()) for i, v in enumerate(values)]
    bad = [(i, v if v is None or len(v) < 2 else [*v, *[0.0] * 6]) for i, v in _ODD]
    got = whitening.whitened_components(rows_of(spark, [*vectors, vectors[3], *bad])).toPandas()
    assert len(got) == 4 * 301 and sorted(got.vec_id.unique()) == list(range(300))

    x = np.floor(256 * values.astype(float)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    assert (got.n == n).all() and (got.identity_error < 1e-9).all()
    for component in range(1, 5):
        part = got[got.component == component].drop_duplicates("vec_id").sort_values("vec_id")
        assert (part.deviation.to_numpy() == ((n * x - sums) ** 2).sum(axis=1)).all()
        want = (x - sums / n) @ axes[:, -component] / math.sqrt(variances[-component])
        assert min(abs(part.whitened - want).max(), abs(part.whitened + want).max()) < 1e-8
        assert part.explained.iloc[0] == pytest.approx(variances[-component] / variances.sum())


def test_leading_eigenpairs_with_close_and_equal_values():
    values = np.r_[5.0, 5.0, 4.0001, 4.0, np.linspace(3.999, 0, 56)]
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((60, 60)))[0]
    matrix = turn * values @ turn.T
    found, vectors = whitening.leading_eigenpairs(lambda block: matrix @ block, 60, 4, 1e-13)
    assert found == pytest.approx(values[:4], abs=1e-11)
    assert abs(matrix @ vectors - vectors * found).max() < 1e-11


def test_whitening_of_odd_tables(spark):
    assert whitening.whitened_components(rows_of(spark, _ODD[:2])).count() == 0
    same = whitening.whitened_components(rows_of(spark, [(1, [0.5, 1.0]), (2, [0.5, 1.0])])).collect()
    assert [(r.vec_id, r.component, r.deviation, r.whitened) for r in sorted(same)] == [(i, c, 0, None) for i in (1, 2) for c in (1, 2)]
    line = whitening.whitened_components(rows_of(spark, [(1, [0.0, 0.0]), (2, [3.0, 0.0])])).collect()
    assert sorted((r.vec_id, r.component, r.whitened and round(abs(r.whitened), 12)) for r in line) == [(1, 1, 1.0), (1, 2, None), (2, 1, 1.0), (2, 2, None)]


def test_deviation_beyond_64_bits_is_null(spark):
    large = whitening.whitened_components(rows_of(spark, [(1, [1e15, 0.0]), (2, [0.0, 1.0])])).collect()
    assert {r.deviation for r in large} == {None} and [abs(r.whitened) for r in large if r.component == 1] == pytest.approx([1.0, 1.0])


def _nearest(queries, vectors, k):
    """(query id: [(vec_id, score)]) by comparing every pair."""
    known = {i: np.array(v, dtype=np.float32).astype(float) for i, v in vectors}
    return {
        q: sorted(((i, float((known[q] * v).sum())) for i, v in known.items() if i != q), key=lambda p: (-p[1], p[0]))[:k] for q in queries
    }


def _found(frame):
    result = {}
    for row in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        result.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(result[row.query_id])
    return result


def test_neighbours_over_several_shards(spark):
    values = _vectors(4000, 16, 3)  # Their lengths differ widely, so the nearest is not the most alike.
    values[1000:2300] = values[1000] + np.random.default_rng(4).standard_normal((1300, 16)).astype(np.float32) * 1e-3
    vectors = [(i, v.tolist()) for i, v in enumerate(values)]
    table = rows_of(spark, vectors)
    settings = neighbours.GraphSettings(shard_rows=1500)
    got = _found(neighbours.nearest_neighbours(table.where("vec_id % 20 = 0"), table, 20, settings))
    want = _nearest(range(0, 4000, 20), vectors, 20)
    assert got.keys() == want.keys() and all(len(pairs) == 20 for pairs in got.values())
    hits = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]
    assert np.mean(hits) >= 0.9
    scores = {q: dict(_nearest([q], vectors, 4000)[q]) for q in list(want)[:10]}
    assert all(score == pytest.approx(scores[q][i], rel=1e-14) for q in scores for i, score in got[q])


def test_neighbours_of_odd_rows_and_copies(spark):
    copies = [(i, [1.0, 0.0, 0.0]) for i in range(100, 160)]
    others = [(1, [0.5, 0.5, 0.0]), (2, [-1.0, 0.0, 0.0]), (3, [0.0, 0.0, 0.0]), *_ODD]
    table = rows_of(spark, [*copies, copies[0], copies[0], *others])
    got = _found(neighbours.nearest_neighbours(table.where("vec_id in (1, 100, 159, 3, 900, 903)"), table, 20))
    assert got.keys() == {1, 100, 159}
    assert got[100] == [(i, 1.0) for i in range(101, 121)]
    assert got[159] == [(i, 1.0) for i in range(100, 120)]
    assert got[1] == [(i, 0.5) for i in range(100, 120)]


def test_few_candidates_are_all_returned(spark):
    table = rows_of(spark, [(i, [float(i), 1.0, -0.0]) for i in range(8)])
    got = _found(neighbours.nearest_neighbours(table.where("vec_id = 7"), table))
    assert got == {7: [(i, 7.0 * i + 1) for i in range(6, -1, -1)]}
    assert neighbours.nearest_neighbours(table, table.where(F.lit(False))).count() == 0
