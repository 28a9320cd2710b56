"""Bar-level data quality: quarantine, duplicates, session hours, price rules, coverage.

Everything here is a filter, a projection or a partial (map-side combined)
aggregate keyed at least by symbol and a time unit, so a symbol with a large
share of all lines is pre-aggregated inside each task before any shuffle.
No operator collects a group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.parsing import parse_bar_time, parse_decimal
from candlewick.sources.bars import BAR_COLUMNS, PARSED_BARS_SQL, PARSED_LINES_SQL, bar_file_lines

RAW_LINE_COLUMNS = ("file_name", "date", "open", "high", "low", "close", "volume", "received_at")
PRICE_COLUMNS = ("open", "high", "low", "close")

# Trading session on the exchange wall clock, as minutes after midnight: [09:15, 15:30).
SESSION_OPEN_MINUTE = 9 * 60 + 15
SESSION_CLOSE_MINUTE = 15 * 60 + 30


def quarantine_reason(parsed_time, parsed_prices: list, parsed_volume):
    """The first failing check of a line: ``bad_time``, ``bad_price`` or ``bad_volume``."""
    any_price_null = F.lit(False)
    for p in parsed_prices:
        any_price_null = any_price_null | p.isNull()
    return (
        F.when(parsed_time.isNull(), F.lit("bad_time"))
        .when(any_price_null, F.lit("bad_price"))
        .when(parsed_volume.isNull(), F.lit("bad_volume"))
    )


def with_quarantine_reason(raw: DataFrame) -> DataFrame:
    """Raw bar-file lines with the reason they cannot be used as they stand (NULL if usable)."""
    reason = quarantine_reason(
        parse_bar_time("date"), [parse_decimal(c) for c in PRICE_COLUMNS], parse_decimal("volume")
    )
    return bar_file_lines(raw).select(*RAW_LINE_COLUMNS, reason.alias("reason"))


def bar_quarantine(raw: DataFrame) -> DataFrame:
    """Raw lines of bar files that fail parsing, with the first reason; repeats kept."""
    return with_quarantine_reason(raw).where(F.col("reason").isNotNull())


def clean_bar_lines(raw: DataFrame) -> DataFrame:
    """Raw lines of bar files that pass every check; the complement of :func:`bar_quarantine`."""
    return with_quarantine_reason(raw).where(F.col("reason").isNull()).drop("reason")


def write_lines_apart(raw: DataFrame, path: str) -> None:
    """Write every line of a bar file once, unusable and usable ones in folders of their own."""
    lines = with_quarantine_reason(raw).withColumn("usable", F.col("reason").isNull())
    lines.write.mode("overwrite").partitionBy("usable").parquet(path)


def read_lines(spark: SparkSession, path: str, usable: bool) -> DataFrame:
    """The usable or the unusable lines that :func:`write_lines_apart` stored."""
    schema = "file_name string, date string, open string, high string, low string, close string, volume string, "
    lines = spark.read.schema(schema + "received_at timestamp_ntz, reason string, usable boolean").parquet(path)
    lines = lines.where(F.col("usable") == usable).drop("usable")
    return lines.drop("reason") if usable else lines


def duplicate_bar_report(bars: DataFrame) -> DataFrame:
    """Symbol-minute keys held by more than one line: copies, distinct variants, exact flag.

    Two partial aggregates: first per key and value combination (NULLs group
    together), then per key.
    """
    values = ["open", "high", "low", "close", "volume"]
    per_variant = (
        bars.where(F.col("datetime").isNotNull())
        .groupBy("symbol", "datetime", *values)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_key = per_variant.groupBy("symbol", "datetime").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants")
    )
    return per_key.where(F.col("copies") > 1).select(
        "symbol", "datetime", F.col("copies").cast("bigint"), F.col("variants").cast("bigint"),
        (F.col("variants") == 1).alias("exact"),
    )


def version_order() -> F.Column:
    """Which of two lines for the same symbol and minute is the later version.

    The later ``received_at`` wins; lines received at the same instant are
    ordered by their values (a non-null value above a NULL), so the choice is
    the same on every run.
    """
    return F.struct(F.col("received_at"), *[F.col(c) for c in ("open", "high", "low", "close", "volume")])


def latest_versions(bars: DataFrame) -> DataFrame:
    """One bar per symbol and minute key: the line received last.

    ``max_by`` over the key is a partial aggregate, so repeats collapse before
    the shuffle.
    """
    return (
        bars.where(F.col("datetime").isNotNull())
        .groupBy("symbol", "datetime")
        .agg(F.max_by(F.struct(*BAR_COLUMNS), version_order()).alias("b"))
        .select("b.*")
    )


def out_of_session_bars(bars: DataFrame) -> DataFrame:
    """Bars stamped before 09:15:00 or at/after 15:30:00 on the wall clock; repeats kept."""
    dt = F.col("datetime")
    minute_of_day = F.hour(dt) * 60 + F.minute(dt)
    return bars.where(
        dt.isNotNull() & ((minute_of_day < SESSION_OPEN_MINUTE) | (minute_of_day >= SESSION_CLOSE_MINUTE))
    )


def ohlc_consistency_check(bars: DataFrame) -> DataFrame:
    """Bars whose prices or volume contradict each other, with the first rule broken.

    A comparison with a NULL operand does not apply (SQL three-valued logic
    sends it to the next branch).
    """
    o, h, l, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    rule = (
        F.when(h < l, F.lit("high_below_low"))
        .when((o < l) | (o > h), F.lit("open_outside"))
        .when((c < l) | (c > h), F.lit("close_outside"))
        .when((o <= 0) | (h <= 0) | (l <= 0) | (c <= 0), F.lit("zero_price"))
        .when(v < 0, F.lit("negative_volume"))
    )
    return (
        bars.select("symbol", "datetime", "open", "high", "low", "close", "volume", rule.alias("rule"))
        .where(F.col("rule").isNotNull())
    )


def bar_quality_summary(bars: DataFrame) -> DataFrame:
    """Per symbol: rows, NULL counts per field, first and last non-null date."""
    def nulls(c):
        return F.count_if(F.col(c).isNull()).cast("bigint").alias(f"null_{'time' if c == 'datetime' else c}")

    return bars.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        nulls("datetime"), nulls("open"), nulls("high"), nulls("low"), nulls("close"), nulls("volume"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def symbol_coverage(bars: DataFrame) -> DataFrame:
    """Per symbol: first and last date, distinct trading days, bars, first and last bar time.

    Counted in two partial aggregates (per symbol and day, then per symbol),
    so distinct days need no distinct-aggregate expansion.
    """
    per_day = (
        bars.where(F.col("datetime").isNotNull())
        .groupBy("symbol", "date")
        .agg(F.count(F.lit(1)).alias("n"), F.min("datetime").alias("lo"), F.max("datetime").alias("hi"))
    )
    return per_day.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("trading_days"),
        F.sum("n").cast("bigint").alias("bars"),
        F.min("lo").alias("first_bar"),
        F.max("hi").alias("last_bar"),
    )


def trading_calendar_gaps(bars: DataFrame) -> DataFrame:
    """Trading dates strictly inside a symbol's history on which it has no bar.

    The calendar is the set of dates on which any symbol trades.  Each
    symbol's span is expanded to its calendar days and equi-joined to the
    calendar on date, then the days it traded are removed with an anti join:
    no range or cross join, and the work is proportional to the output.
    """
    days = bars.where(F.col("datetime").isNotNull()).select("symbol", "date").distinct()
    calendar = days.select("date").distinct()
    spans = days.groupBy("symbol").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    inside = spans.where(F.datediff("last", "first") > 1).select(
        "symbol", F.explode(F.sequence(F.date_add("first", 1), F.date_sub("last", 1))).alias("date")
    )
    return inside.join(calendar, "date", "left_semi").join(days, ["symbol", "date"], "left_anti").select("symbol", "date")


# DuckDB statements over the raw lines (view minute_bars).
BAR_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT file_name, date, open, high, low, close, volume, received_at,
         CASE WHEN p_datetime IS NULL THEN 'bad_time'
              WHEN p_open IS NULL OR p_high IS NULL OR p_low IS NULL OR p_close IS NULL THEN 'bad_price'
              WHEN p_volume IS NULL THEN 'bad_volume' END AS reason
  FROM ({PARSED_LINES_SQL})
) WHERE reason IS NOT NULL
"""

DUPLICATE_BAR_REPORT_SQL = f"""
WITH bars AS ({PARSED_BARS_SQL}),
v AS (SELECT symbol, datetime, open, high, low, close, volume, count(*) AS n
      FROM bars WHERE datetime IS NOT NULL GROUP BY ALL)
SELECT symbol, datetime, sum(n)::BIGINT AS copies, count(*)::BIGINT AS variants, count(*) = 1 AS exact
FROM v GROUP BY symbol, datetime HAVING sum(n) > 1
"""

OUT_OF_SESSION_BARS_SQL = f"""
SELECT * FROM ({PARSED_BARS_SQL})
WHERE datetime IS NOT NULL
  AND (hour(datetime) * 60 + minute(datetime) < 555 OR hour(datetime) * 60 + minute(datetime) >= 930)
"""

OHLC_CONSISTENCY_CHECK_SQL = f"""
SELECT * FROM (
  SELECT symbol, datetime, open, high, low, close, volume,
         CASE WHEN high < low THEN 'high_below_low'
              WHEN open < low OR open > high THEN 'open_outside'
              WHEN close < low OR close > high THEN 'close_outside'
              WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'zero_price'
              WHEN volume < 0 THEN 'negative_volume' END AS rule
  FROM ({PARSED_BARS_SQL})
) WHERE rule IS NOT NULL
"""

BAR_QUALITY_SUMMARY_SQL = f"""
SELECT symbol, count(*)::BIGINT AS rows,
       count_if(datetime IS NULL)::BIGINT AS null_time, count_if(open IS NULL)::BIGINT AS null_open,
       count_if(high IS NULL)::BIGINT AS null_high, count_if(low IS NULL)::BIGINT AS null_low,
       count_if(close IS NULL)::BIGINT AS null_close, count_if(volume IS NULL)::BIGINT AS null_volume,
       min(date) AS first_date, max(date) AS last_date
FROM ({PARSED_BARS_SQL}) GROUP BY symbol
"""

SYMBOL_COVERAGE_SQL = f"""
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date)::BIGINT AS trading_days,
       count(*)::BIGINT AS bars, min(datetime) AS first_bar, max(datetime) AS last_bar
FROM ({PARSED_BARS_SQL}) WHERE datetime IS NOT NULL GROUP BY symbol
"""

TRADING_CALENDAR_GAPS_SQL = f"""
WITH b AS (SELECT DISTINCT symbol, date FROM ({PARSED_BARS_SQL}) WHERE datetime IS NOT NULL),
cal AS (SELECT DISTINCT date FROM b),
span AS (SELECT symbol, min(date) AS f, max(date) AS l FROM b GROUP BY symbol)
SELECT s.symbol, c.date FROM span s JOIN cal c ON c.date > s.f AND c.date < s.l
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.symbol = s.symbol AND b.date = c.date)
"""

BAR_DEDUP_SQL = f"""
SELECT * FROM ({PARSED_BARS_SQL}) WHERE datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, datetime ORDER BY received_at DESC, open DESC NULLS LAST,
  high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) = 1
"""
