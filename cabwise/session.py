"""Where jobs put the files they write for themselves.

Jobs that stage output (day-partitioned copies, CSV exports, stream sinks and
stream checkpoints) write under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor can reach it and the files survive
the loss of any one machine.  Only when the session names no such folder, as in
a local test session, is one created.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"

_SCRATCH: list[str] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, created locally only if unset.

    The folder named by ``spark.checkpoint.dir`` wins; otherwise the folder
    the SparkContext already checkpoints to; otherwise (a local session with
    neither) a new local folder becomes the SparkContext's checkpoint folder.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    context = spark.sparkContext
    if root:
        if not context.getCheckpointDir():
            context.setCheckpointDir(root)
        return root.rstrip("/")
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all machines share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="cabwise-checkpoints-"))
    return context.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job's output."""
    path = f"{checkpoint_root(spark)}/cabwise/{name}-{uuid.uuid4().hex}"
    _SCRATCH.append(path)
    return path


def remove_scratch(spark: SparkSession) -> None:
    """Delete what this process has written under :func:`scratch_path` so far.

    Call it once results that read from there are no longer needed.
    """
    while _SCRATCH:
        path = spark._jvm.org.apache.hadoop.fs.Path(_SCRATCH.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
