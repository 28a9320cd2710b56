"""Loading the input tables of a run from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Input tables of the analytics job, one Parquet file or folder each.
MINUTE_BARS = "minute_bars"
CONSTITUENT_LISTS = "constituent_lists"
STOCK_REGISTRY = "stock_registry"
BAR_FILES = "bar_files"
SHARE_COUNTS = "share_counts"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer input splits than the session has cores.

    A small table stored as one row group is read by a single task, which
    would then parse and pre-aggregate every line alone.  Such a scan is
    redistributed round-robin across the cores; a large table already has at
    least as many splits as cores and is returned untouched, so no shuffle of
    raw data is added at scale.  Counting splits only plans the scan.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without an RDD view (Spark Connect) keep the scan as it is
        return df
    if splits >= cores:
        return df
    # Hash by the row id rather than round-robin: the same rows land in the same
    # partitions on a retry without the per-task sort round-robin needs, repeated
    # rows are still spread, and filters above stay above (they are meant for the
    # parallel side of the exchange, not the single scan task).
    return df.repartition(cores, F.monotonically_increasing_id())


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw bar lines as stored, so that file filters reach the scan.

    A table of few splits can be spread over the cores with :func:`spread`.
    """
    return read_table(spark, folder, MINUTE_BARS)
