"""Result store: Parquet tables in one folder, replaced or bucket-updated per run.

Tables keyed by symbol are partitioned by a hash bucket of the symbol, and those
with a long history by the year of the date as well, so an incremental run
rewrites only the parts it touched (dynamic partition overwrite) instead of the
whole table.  A table counts as present when
it holds data; files of a write that never committed lie in hidden folders and
do not count, and the optional ``_SUCCESS`` marker plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import scratch_path

BUCKET, YEAR = "bucket", "year"
DEFAULT_BUCKETS = 16


def bucket_of(symbol: Column | str = "symbol", buckets: int = DEFAULT_BUCKETS) -> Column:
    c = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_complete(spark: SparkSession, path: str) -> bool:
    """True when a table with committed data exists at ``path``."""
    fs, p = _fs_path(spark, path)
    return fs.exists(p) and any(not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(p))


def _note(spark: SparkSession, path: str, text: str | None = None) -> str:
    """Read the note beside the table at ``path``, or write ``text`` as the new one."""
    fs, p = _fs_path(spark, f"{path.rstrip('/')}.unfinished")
    io = spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils
    if text is not None:
        out = fs.create(p, True)
        out.write(bytearray(text.encode()))
        out.close()
        return text
    if not fs.exists(p):
        return ""
    size = fs.getFileStatus(p).getLen()
    source = fs.open(p)
    try:
        return bytes(source.readNBytes(size)).decode()
    finally:
        io.closeStream(source)


def open_for_update(spark: SparkSession, path: str) -> bool:
    """Finish a replacement that stopped half way, then tell whether the table has data.

    Jobs that change a table call this before they read it.  A table has one
    writer at a time; readers need not call it.
    """
    if unfinished := _note(spark, path):
        _overwrite(_gather(spark.read.parquet(unfinished)), path)
        _note(spark, path, "")
    return table_complete(spark, path)


def _gather(rows: DataFrame) -> DataFrame:
    """Bring the rows of a part together, and split a part that is much larger than the others."""
    parts = [F.col(c) for c in (YEAR, BUCKET) if c in rows.columns]
    return rows.hint("rebalance", *parts) if parts else rows


def _overwrite(rows: DataFrame, path: str) -> None:
    """Replace the table, or only the parts that ``rows`` belong to where it is partitioned."""
    parts = [c for c in (YEAR, BUCKET) if c in rows.columns]
    if not parts:
        rows.write.mode("overwrite").parquet(path)
        return
    writer = rows.write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def replace_safely(df: DataFrame, path: str, gathered: bool = False) -> None:
    """Replace a table by rows that may come from it, so that a stop at any point loses nothing.

    The new rows are first written whole to the checkpoint folder and noted
    beside the table.  While the note stands, :func:`open_for_update` repeats
    the replacement.  Rows that lie together by part are ``gathered`` already.
    """
    spark = df.sparkSession
    prepared = scratch_path(spark, "replacement")
    df.write.parquet(prepared)
    _note(spark, path, prepared)
    rows = spark.read.schema(df.schema).parquet(prepared)
    _overwrite(rows if gathered else _gather(rows), path)
    _note(spark, path, "")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def with_parts(df: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Daily rows with the year and the bucket that a table with a long history is partitioned by."""
    return df.withColumn(YEAR, F.year("date")).withColumn(BUCKET, bucket_of("symbol", buckets))


def in_parts_of(rows: DataFrame) -> Column:
    """A literal filter on exactly the years and buckets in ``rows``, of which there are few."""
    years: dict[int, list[int]] = {}
    for bucket, year in rows.select(BUCKET, YEAR).distinct().collect():
        years.setdefault(bucket, []).append(year)
    found = F.lit(False)
    for bucket, its_years in years.items():
        found = found | ((F.col(BUCKET) == bucket) & F.col(YEAR).isin(its_years))
    return found


def gather_parts(df: DataFrame) -> DataFrame:
    """Daily rows with their year and bucket, the rows of a part together."""
    return _gather(with_parts(df))


def replace_history(df: DataFrame, path: str, gathered: bool = False) -> None:
    """Write daily rows as the whole new content of a table partitioned by year and bucket.

    Rows read from another such table are ``gathered`` by part already.
    """
    rows = with_parts(df) if gathered else gather_parts(df)
    rows.write.mode("overwrite").partitionBy(YEAR, BUCKET).parquet(path)


def replace_table(df: DataFrame, path: str, bucketed: bool = False, buckets: int = DEFAULT_BUCKETS) -> None:
    """Write ``df`` as the whole new content of the table at ``path``."""
    # Result tables hold daily rows (small next to the bars); one file per bucket.
    writer_df = df.withColumn(BUCKET, bucket_of("symbol", buckets)).repartition(BUCKET) if bucketed else df
    writer = writer_df.write.mode("overwrite")
    if bucketed:
        writer = writer.partitionBy(BUCKET)
    writer.parquet(path)


def replace_buckets(df: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Replace only the buckets present in ``df`` (all rows of every bucket it touches).

    ``df`` may be derived from the very buckets it replaces.  A stop half way
    loses nothing, see :func:`replace_safely`.
    """
    replace_safely(df.withColumn(BUCKET, bucket_of("symbol", buckets)), path)


def partition_values(df: DataFrame, column: str) -> list:
    """The distinct values of a partition column in ``df``, for a literal partition filter.

    Only used for columns with few possible values (buckets, months, trading
    days), so the list stays small whatever the number of rows.
    """
    return [r[0] for r in df.select(column).distinct().collect()]


def read_buckets(spark: SparkSession, path: str, buckets_df: DataFrame) -> DataFrame:
    """Rows of the given buckets only.

    The touched buckets become a literal filter on the partition column, so
    only their files are listed and read (static partition pruning), whatever
    statistics ``buckets_df`` has.
    """
    wanted = partition_values(buckets_df, BUCKET)
    return read_table(spark, path).where(F.col(BUCKET).isin(wanted)).drop(BUCKET)
