"""Session-level helpers: where to cut lineage, and broadcasts with a checked size."""

from __future__ import annotations

import atexit
import uuid

from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WRITTEN: list[str] = []


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stream state.

    Uses the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder already set on the
    context). Only when neither is set does it fall back to a folder inside the session's
    warehouse, which is shared storage on a cluster as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/offerlift/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The checkpoint is written to the cluster's shared checkpoint folder, so a lost executor
    does not force the whole plan to be recomputed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation of what came
    before. The folder is removed when the Python process ends.
    """
    path = scratch_path(df.sparkSession, name)
    _WRITTEN.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def files_state(spark: SparkSession, path: str) -> tuple:
    """Path, size and modification time of every file at ``path``, to tell whether a table has changed."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(folder):
        return ()
    found, state = system.listFiles(folder, True), []
    while found.hasNext():
        file = found.next()
        state.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(state))


@atexit.register
def _remove_written() -> None:
    context = SparkContext._active_spark_context
    if not _WRITTEN or context is None or context._jsc is None:
        return
    try:
        for path in _WRITTEN:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
    except (Py4JError, OSError):
        return  # the JVM is already gone; the folder stays for the cluster's own clean-up


def broadcast_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows, else leave it to a shuffle join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
