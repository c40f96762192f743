"""Columns of vectors: which rows are usable, and their blocks as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` whose vector can be compared with the others.

    Null and empty vectors and those with a null, infinite or NaN entry are
    left out.  Where lengths differ, the vectors of the commonest length stay
    (the longest of equally common ones).
    """
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)
    length = F.size(column).alias("length")
    commonest = rows.groupBy(length).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(column) == (commonest["length"] if commonest else 0))


def matrix(vectors: pa.Array) -> np.ndarray:
    """An Arrow column of vectors of one length, as one row each."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
