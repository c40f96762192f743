"""Whiten embeddings: uncorrelated coordinates of unit variance along their leading components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.text import read_table, written
from cabwise.llm.vectors import matrix, usable_vectors

_EPSILON = np.finfo(float).eps


def _orthonormal(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to ``basis``."""
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
        vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=0), np.finfo(float).tiny)
        left, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = left[:, sizes > 1e-10]
    return vectors[:, : len(basis) - basis.shape[1]]


def _minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, reduction: float) -> np.ndarray:
    """MINRES for several right-hand sides in step, until each residual has shrunk by ``reduction``."""
    norm = lambda v: np.linalg.norm(v, axis=0)
    over = lambda v, size: np.divide(v, size, out=np.zeros_like(v), where=size > 0)
    first = norm(right)
    v_old, v = np.zeros_like(right), over(right, first)
    w_old, w = np.zeros_like(right), np.zeros_like(right)
    solution, left = np.zeros_like(right), first.copy()
    beta = np.zeros_like(first)
    cos_old, cos, sin_old, sin = np.ones_like(first), np.ones_like(first), np.zeros_like(first), np.zeros_like(first)
    for _ in range(len(right)):
        image = apply(v)
        alpha = (v * image).sum(axis=0)
        following = image - alpha * v - beta * v_old
        beta_next = norm(following)
        delta = cos * alpha - cos_old * sin * beta
        size = np.hypot(delta, beta_next)
        w_old, w = w, over(v - sin_old * beta * w_old - (sin * alpha + cos_old * cos * beta) * w, size)
        cos_old, cos, sin_old, sin = cos, over(delta, size), sin, over(beta_next, size)
        solution += cos * left * w
        left = -sin * left
        if (abs(left) <= reduction * first).all():
            break
        v_old, v, beta = v, over(following, beta_next), beta_next
    return solution


def leading_eigenpairs(
    product: Callable[[np.ndarray], np.ndarray], dim: int, count: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors.

    The matrix is known only by its ``product`` with a block of columns, which
    is all that is costly.  Jacobi-Davidson: Rayleigh-Ritz in a growing basis
    gives the best pairs so far; each is bettered by solving its correction
    equation with MINRES, all of them in step so that they share products.
    Pairs are locked once their residual is at most ``tolerance``.  As many
    pairs again are followed as guards, so that no larger eigenvalue is missed.
    """
    count, width = min(count, dim), min(dim, 2 * count)
    basis = _orthonormal(np.random.default_rng(0).standard_normal((dim, width)), np.empty((dim, 0)))
    images = product(basis)
    added = _orthonormal(images, basis)
    locked, values = 0, np.zeros(0)
    while True:
        if added.shape[1]:
            basis, images = np.hstack([basis, added]), np.hstack([images, product(added)])
        free = basis[:, locked:].T @ images[:, locked:]
        found, turn = np.linalg.eigh((free + free.T) / 2)
        found, turn = found[::-1], turn[:, ::-1]
        basis[:, locked:], images[:, locked:] = basis[:, locked:] @ turn, images[:, locked:] @ turn
        values = np.concatenate([values[:locked], found])
        residuals = images[:, :width] - basis[:, :width] * values[:width]
        errors = np.linalg.norm(residuals, axis=0)
        while locked < count and errors[locked] <= tolerance:
            locked += 1
        settled = errors[locked:] <= np.maximum(tolerance, values[:count].min() - values[locked:width])
        if basis.shape[1] == dim or (locked == count and settled.all()):
            order = np.argsort(-values[:width], kind="stable")[:count]
            return values[order], basis[:, order]
        known = basis[:, :width]
        away = lambda v: v - known @ (known.T @ v)
        target = values[locked:width]
        correct = lambda v: away(product(away(v)) - target * away(v))
        added = _orthonormal(_minres(correct, away(-residuals[:, locked:]), 0.3), basis)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``part`` over blocks of all vectors; each task sends one block of that shape."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += part(matrix(batch.column(0)).astype(float))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    sums = vectors.mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros(int(np.prod(shape)))
    for place, value in sums.collect():
        total[place] = value
    return total.reshape(shape)


@dataclass(frozen=True)
class Whitening:
    """A fitted transform of whole-number vectors.

    ``n`` distinct vectors have the sums ``sums`` per dimension.  Column i of
    ``components`` is the direction of the i-th largest variance,
    ``variances[i]``, which is the share ``explained[i]`` of all variance.
    ``identity_error`` is how far the covariance of the whitened vectors is
    from the identity, at its worst entry.
    """

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None


def whole_numbers(embedding: str, steps: int = 256) -> F.Column:
    """The vector in whole steps of 1 / ``steps``, rounded down."""
    return F.transform(embedding, lambda c: F.floor(c.cast("double") * steps))


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Fit on each distinct vector of the only column of ``vectors`` once; None for an empty table.

    Equal vectors are combined before they are shuffled.  The covariance is
    never formed: every product with it is a pass over the distinct vectors, in
    which each task centres its rows and sends one sum.  The driver holds a few
    vectors of the embeddings' length.
    """
    name = vectors.columns[0]
    distinct = written(vectors.distinct(), "distinct-vectors")
    place = distinct.select(F.posexplode(name).alias("place", "value")).groupBy("place")
    sums = place.agg(F.sum(F.col("value").cast("decimal(19,0)")).alias("total"), F.count("*").alias("n")).orderBy("place").collect()
    if not sums:
        return None
    n, dim = sums[0]["n"], len(sums)
    mean = np.array([int(row["total"]) / n for row in sums])
    trace = float(_total(distinct, lambda x: ((x - mean) ** 2).sum(keepdims=True).ravel(), (1,))[0]) / n

    def product(block: np.ndarray) -> np.ndarray:
        return _total(distinct, lambda x: (x - mean).T @ ((x - mean) @ block), block.shape) / n

    values, axes = leading_eigenpairs(product, dim, components, _EPSILON * trace)
    axes = axes * np.sign(axes[abs(axes).argmax(axis=0), range(axes.shape[1])])
    varies = values > dim * _EPSILON * trace
    values = np.where(varies, values, 0.0)
    scaled = axes[:, varies] / np.sqrt(values[varies])
    error = abs(scaled.T @ product(scaled) - np.eye(scaled.shape[1])).max() if varies.any() else None
    return Whitening(n, tuple(int(row["total"]) for row in sums), axes, values, values / trace if trace else values, error)


def whiten(rows: DataFrame, vector: str, fitted: Whitening) -> DataFrame:
    """``rows`` with ``whitened`` (one double per component) and ``deviation`` instead of ``vector``.

    A component along which the fitted vectors do not vary gives null.
    ``deviation`` is the squared distance from the mean times the square of
    ``fitted.n``, an exact whole number, or null where it exceeds 64 bits.
    """
    wrapped = np.array([total % (1 << 64) for total in fitted.sums], dtype=np.uint64).view(np.int64)
    mean = np.array([total / fitted.n for total in fitted.sums])
    varies = fitted.variances > 0
    scaled = fitted.components / np.sqrt(np.where(varies, fitted.variances, 1.0))
    kept = [name for name in rows.columns if name != vector]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(vector))
            apart = np.int64(fitted.n) * x - wrapped  # Wraps, which leaves any total below 2**63 exact.
            too_large = (((x - mean) * fitted.n) ** 2).sum(axis=1) >= 2.0**63
            deviation = pa.array((apart * apart).sum(axis=1), mask=too_large)
            whitened = (x - mean) @ scaled
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(varies)),
                pa.array(whitened.ravel(), mask=np.tile(~varies, len(x))),
            )
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], deviation, lists], names=[*kept, "deviation", "whitened"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields if f.name != vector)
    return rows.mapInArrow(project, fields + "deviation long, whitened array<double>")


def whitened_components(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) per vector and component.

    Vectors that :func:`usable_vectors` leaves out have no rows.  Repeated rows
    and equal vectors each have their own, but count once in the fit.  Fewer
    dimensions than ``components`` give fewer rows per vector.  Null ids are
    kept.  An empty table gives an empty table.  Other columns are ignored.
    """
    usable = usable_vectors(embeddings.select("vec_id", "embedding"), "embedding")
    rows = usable.select("vec_id", whole_numbers("embedding").alias("x"))
    fitted = fit_whitening(rows.select("x"), components)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return embeddings.sparkSession.createDataFrame([], columns)
    explained = F.array(*[F.lit(float(share)) for share in fitted.explained])
    return whiten(rows, "x", fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(fitted.identity_error).cast("double").alias("identity_error"),
    )


def embedding_whitening(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding along the leading components of all."""
    return whitened_components(read_table(spark, tables, "embeddings"))
