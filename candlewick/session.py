"""Session-level helpers: lineage cuts and scratch folders in the shared checkpoint folder."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach).  Only a
    local-mode session without one gets a fresh local folder, set as the
    session's checkpoint folder so later calls agree.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="candlewick-checkpoints-")
    log.warning("spark.checkpoint.dir is unset; using %s for this local session", folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root, for tables a job writes."""
    return f"{checkpoint_root(spark)}/candlewick/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and return a plan that reads it.

    Used between rounds of iterative jobs so plans stay small and a lost
    executor reads the stored rows, not the first round's.  They are kept as
    Parquet, which is several times smaller than a checkpoint of the rows; later
    steps read only the columns they use, and joins know the size.
    ``spark`` is the session to read them in, if not that of ``df``.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return (spark or df.sparkSession).read.schema(df.schema).parquet(path)
