"""Minute-bar ingestion: raw bar-file lines to typed bars.

A raw line carries the text of one CSV row (``date, open, high, low, close,
volume``) together with the name of the file it came from and when it was
received.  The symbol exists only in the file name.  Parsing is a single
projection of built-in expressions, so it fuses with whatever follows it in
one codegen stage and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.parsing import (
    BAR_FILE,
    BAR_FILE_SUFFIX,
    BAR_TIME,
    DECIMAL_TEXT,
    is_bar_file,
    parse_bar_time,
    parse_decimal,
    symbol_from_file_name,
)
from candlewick.session import scratch_path

PRICE_COLUMNS = ("open", "high", "low", "close")
REQUIRED_BAR_COLUMNS = ("date", "open", "high", "low", "close", "volume")

RAW_BAR_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("date", T.StringType()),
        T.StructField("open", T.StringType()),
        T.StructField("high", T.StringType()),
        T.StructField("low", T.StringType()),
        T.StructField("close", T.StringType()),
        T.StructField("volume", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType(), False),
    ]
)

BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
BAR_COLUMNS = tuple(f.name for f in BAR_SCHEMA.fields)


def bar_file_lines(raw: DataFrame) -> DataFrame:
    """Keep lines of files named ``NAME_minute.csv``; other files (notes, maps) are ignored."""
    return raw.where(is_bar_file("file_name"))


def parse_minute_bars(raw: DataFrame) -> DataFrame:
    """Typed bars from raw lines, one row per line of a bar file.

    Columns are taken by name.  Repeated lines and lines with an unparseable
    time are kept, so they can be counted and reported downstream.
    """
    missing = [c for c in ("file_name", *REQUIRED_BAR_COLUMNS, "received_at") if c not in raw.columns]
    if missing:
        raise ValueError(f"raw bar lines lack columns {missing}")
    datetime = parse_bar_time("date")
    return bar_file_lines(raw).select(
        symbol_from_file_name("file_name").alias("symbol"),
        datetime.alias("datetime"),
        datetime.cast("date").alias("date"),
        *[parse_decimal(c).alias(c) for c in PRICE_COLUMNS],
        parse_decimal("volume").alias("volume"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
    )


def read_minute_bars(spark: SparkSession, path: str) -> DataFrame:
    """Parsed bars from a Parquet table of raw bar lines."""
    return parse_minute_bars(spark.read.parquet(path))


def bar_columns_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """``path``, the number of columns (``width``) and the place of each bar column in every bar file.

    The header is a file's first line that isn't blank.  It is looked up by the
    tasks that read the start of a file, and only numbers are kept of it, so that
    one hash aggregate does the work.  A column that the header lacks has place 0.
    """
    lines = spark.read.option("pathGlobFilter", f"?*{BAR_FILE_SUFFIX}").text(folder)
    starts = lines.where((F.col("_metadata.file_block_start") == 0) & (F.trim("value") != "")).select(
        F.col("_metadata.file_path").alias("path"),
        F.monotonically_increasing_id().alias("line"),
        F.split(F.translate("value", '\ufeff"', ""), ",").alias("names"),
    )
    places = [F.min_by(F.array_position("names", c), "line").cast("int").alias(c) for c in REQUIRED_BAR_COLUMNS]
    return starts.groupBy("path").agg(F.min_by(F.size("names"), "line").alias("width"), *places)


def read_bar_csvs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw bar lines of every ``NAME_minute.csv`` directly inside ``folder``, columns taken by header name.

    All files are read in one scan by position, and each line picks its values by
    the places found in its own file's header.  Other columns are ignored, and a
    column that a file lacks is NULL on its lines.
    """
    columns = scratch_path(spark, "bar-columns")
    bar_columns_by_file(spark, folder).write.parquet(columns)
    # Read back from files, their size tells Spark whether they can be broadcast.
    columns = spark.read.parquet(columns)
    width = columns.agg(F.max("width")).first()[0] or 1
    fields = [f"c{i}" for i in range(width)]
    lines = (
        spark.read.option("pathGlobFilter", f"?*{BAR_FILE_SUFFIX}")
        .option("header", "true").option("escape", '"').option("maxColumns", max(width, 20480))
        .schema(T.StructType([T.StructField(c, T.StringType()) for c in fields]))
        .csv(folder)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file_name"),
            F.array(*fields).alias("values"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        )
    )
    return lines.join(columns, "path").select(
        "file_name", *[F.get("values", F.col(c) - 1).alias(c) for c in REQUIRED_BAR_COLUMNS], "received_at"
    )


def read_bar_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Typed bars of every ``NAME_minute.csv`` file in ``folder``, columns taken by header name."""
    return parse_minute_bars(read_bar_csvs(spark, folder))


# DuckDB SQL for the same parsing, used as an independent statement of what the
# parser returns.  It expects the raw lines as a view named minute_bars.
# PARSED_LINES_SQL keeps every raw column and adds the parsed values as p_*.
PARSED_LINES_SQL = f"""
SELECT *, CAST(p_datetime AS DATE) AS p_date FROM (
  SELECT *,
         regexp_extract(file_name, '{BAR_FILE}', 1) AS p_symbol,
         CASE WHEN regexp_matches(date, '{BAR_TIME}')
              THEN try_cast(regexp_extract(date, '{BAR_TIME}', 1) || ' ' ||
                            regexp_extract(date, '{BAR_TIME}', 2) AS TIMESTAMP) END AS p_datetime,
         CASE WHEN regexp_matches(trim(open), '{DECIMAL_TEXT}') THEN try_cast(trim(open) AS DOUBLE) END AS p_open,
         CASE WHEN regexp_matches(trim(high), '{DECIMAL_TEXT}') THEN try_cast(trim(high) AS DOUBLE) END AS p_high,
         CASE WHEN regexp_matches(trim(low), '{DECIMAL_TEXT}') THEN try_cast(trim(low) AS DOUBLE) END AS p_low,
         CASE WHEN regexp_matches(trim(close), '{DECIMAL_TEXT}') THEN try_cast(trim(close) AS DOUBLE) END AS p_close,
         CASE WHEN regexp_matches(trim(volume), '{DECIMAL_TEXT}') THEN try_cast(trim(volume) AS DOUBLE) END AS p_volume
  FROM minute_bars
  WHERE suffix(file_name, '{BAR_FILE_SUFFIX}') AND regexp_matches(file_name, '{BAR_FILE}')
)
"""

PARSED_BARS_SQL = f"""
SELECT p_symbol AS symbol, p_datetime AS datetime, p_date AS date, p_open AS open, p_high AS high,
       p_low AS low, p_close AS close, p_volume AS volume, received_at
FROM ({PARSED_LINES_SQL})
"""
