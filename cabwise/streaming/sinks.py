"""Stream sinks that survive stops, restarts and lost executors.

Progress lives in each query's checkpoint folder.  Appending queries use
Spark's Parquet file sink, which records committed files in its own log, so
a replayed batch never adds rows twice.  Aggregating queries write each
micro-batch through ``foreachBatch`` into its own ``batch_id=<n>`` folder with
overwrite: a batch replayed after a failure rewrites the same folder with the
same rows, which makes the write idempotent.

* A *snapshot* sink (complete output mode) holds the whole result in every
  batch folder; readers take the newest folder.
* A *changelog* sink (update output mode) holds only the groups a batch
  changed; readers take, per key, the row from the newest batch that has it.
  :func:`fold_changelog` sums up the batches so far in one table, from which
  readers then start, so their work does not grow with the number of batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"


def batch_writer(path: str, partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest complete result written by a snapshot sink."""
    table = spark.read.schema(_with_batch(schema)).parquet(path)
    newest = table.agg(F.max(BATCH_COLUMN)).scalar()
    return table.filter(F.col(BATCH_COLUMN) == newest).drop(BATCH_COLUMN)


def _folds(path: str) -> str:
    return f"{path.rstrip('/')}-folds"


def _newest_fold(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """The last batch that a finished fold covers, and where its rows are."""
    list_of_folds = spark._jvm.org.apache.hadoop.fs.Path(_folds(path))
    if not list_of_folds.getFileSystem(spark._jsc.hadoopConfiguration()).exists(list_of_folds):
        return None
    newest = spark.read.schema("upto long, rows string").parquet(_folds(path)).agg(F.max(F.struct("upto", "rows")).alias("fold")).first()
    return newest["fold"] and tuple(newest["fold"])


def _changes(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of the newest fold and of all batches after it, with their batch."""
    table = spark.read.schema(_with_batch(schema)).parquet(path)
    fold = _newest_fold(spark, path)
    if not fold:
        return table
    upto, rows = fold
    return table.where(F.col(BATCH_COLUMN) > upto).unionByName(spark.read.schema(table.schema).parquet(rows))


def _newest_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's row from its newest batch.

    A hash aggregate keeps, per key, the row with the largest batch id; it is
    combined map-side, so no sort of the changelog is needed.
    """
    values = [name for name in changes.columns if name not in keys]
    newest_row = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row")
    return changes.groupBy(*keys).agg(newest_row).select(*keys, *[F.col(f"_row.{name}").alias(name) for name in values])


def read_changelog(
    spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]
) -> DataFrame:
    """The current result of a changelog sink: each key's row from its newest batch."""
    return _newest_rows(_changes(spark, path, schema), keys).drop(BATCH_COLUMN)


def fold_changelog(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> None:
    """Write the current rows of all finished batches as one table, from which readers start.

    The newest batch may be written again after a failure, so it is left out.
    The fold counts once its rows are complete, and may be repeated or run
    beside the stream.  Batch folders that it covers are no longer read; they
    may be deleted when no reader that started before the fold is running.
    """
    changes = _changes(spark, path, schema)
    newest = changes.agg(F.max(BATCH_COLUMN)).first()[0]
    finished = changes.where(F.col(BATCH_COLUMN) < newest)
    if newest is None or finished.isEmpty():
        return
    rows = f"{path.rstrip('/')}-fold-{uuid.uuid4().hex}"
    _newest_rows(finished, keys).write.parquet(rows)
    spark.createDataFrame([(newest - 1, rows)], "upto long, rows string").coalesce(1).write.mode("append").parquet(_folds(path))
