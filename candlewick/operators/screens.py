"""Cross-sectional screens over daily rows and indicators.

Per-date rankings use a window partitioned by date with a rank filter; Spark
plans that as a partial per-task group limit before the shuffle
(``WindowGroupLimit``), so only the top rows of each date move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.indicators import previous
from candlewick.operators.daily import DAILY_SUMMARY_SQL
from candlewick.operators.indicators import ALL_INDICATOR_COLUMNS, ALL_INDICATORS_SQL

# Usual strength-index levels and the default number of names per ranking.
RSI_OVERBOUGHT = 70.0
RSI_OVERSOLD = 30.0
TOP_K = 10


def market_breadth(daily: DataFrame) -> DataFrame:
    """Per date: advancing, declining, unchanged and not comparable symbols."""
    c, p = F.col("close"), F.col("prev_close")
    return daily.groupBy("date").agg(
        F.count_if(c > p).cast("bigint").alias("advancing"),
        F.count_if(c < p).cast("bigint").alias("declining"),
        F.count_if(c == p).cast("bigint").alias("unchanged"),
        F.count_if(c.isNull() | p.isNull()).cast("bigint").alias("no_compare"),
    )


def _top_by_date(rows: DataFrame, order, k: int) -> DataFrame:
    w = Window.partitionBy("date").orderBy(order, F.col("symbol").asc())
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_movers(daily: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per date the ``k`` largest gainers and losers by open-to-close change, ties by symbol."""
    rows = daily.where(F.col("percentage_change").isNotNull()).select("date", "symbol", "percentage_change")
    gainers = _top_by_date(rows, F.col("percentage_change").desc(), k).withColumn("direction", F.lit("gainer"))
    losers = _top_by_date(rows, F.col("percentage_change").asc(), k).withColumn("direction", F.lit("loser"))
    cols = ["date", "direction", F.col("rank").cast("int").alias("rank"), "symbol", "percentage_change"]
    return gainers.select(*cols).unionByName(losers.select(*cols))


def volume_leaders(daily: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per date the ``k`` symbols with the largest daily volume, ties by symbol."""
    rows = daily.where(F.col("volume").isNotNull()).select("date", "symbol", "volume")
    return _top_by_date(rows, F.col("volume").desc(), k).select(
        "date", F.col("rank").cast("int").alias("rank"), "symbol", "volume"
    )


def rsi_extremes(rsi_rows: DataFrame, high: float = RSI_OVERBOUGHT, low: float = RSI_OVERSOLD) -> DataFrame:
    """Daily rows with RSI at or beyond the overbought or oversold level."""
    r = F.col("rsi")
    zone = F.when(r >= high, F.lit("overbought")).when(r <= low, F.lit("oversold"))
    return rsi_rows.select("symbol", "date", "rsi", zone.alias("zone")).where(F.col("zone").isNotNull())


def bollinger_breakouts(indicators: DataFrame) -> DataFrame:
    """Daily rows whose close is above the upper or below the lower band."""
    c, u, l = F.col("close"), F.col("bollinger_upper"), F.col("bollinger_lower")
    side = F.when(c > u, F.lit("above")).when(c < l, F.lit("below"))
    return indicators.select("symbol", "date", "close", "bollinger_upper", "bollinger_lower", side.alias("side")).where(
        F.col("side").isNotNull()
    )


def price_gaps(daily: DataFrame) -> DataFrame:
    """Days opening above the previous day's high (gap_up) or below its low (gap_down)."""
    o = F.col("open")
    rows = daily.select(
        "symbol", "date", "open", "prev_close",
        previous("high").alias("prev_high"),
        previous("low").alias("prev_low"),
    )
    kind = F.when(o > F.col("prev_high"), F.lit("gap_up")).when(o < F.col("prev_low"), F.lit("gap_down"))
    return rows.select(
        "symbol", "date", "open", "prev_high", "prev_low", (o - F.col("prev_close")).alias("gap"), kind.alias("kind")
    ).where(F.col("kind").isNotNull())


def latest_snapshot(indicators: DataFrame) -> DataFrame:
    """Each symbol's most recent row, as a partial ``max_by`` aggregate (no sort, no window)."""
    cols = [c for c in ALL_INDICATOR_COLUMNS if c in indicators.columns]
    return indicators.groupBy("symbol").agg(F.max_by(F.struct(*cols), "date").alias("r")).select("r.*")


# DuckDB statements over the raw lines (view minute_bars).
MARKET_BREADTH_SQL = f"""
SELECT date, count(*) FILTER (WHERE close > prev_close) AS advancing,
       count(*) FILTER (WHERE close < prev_close) AS declining,
       count(*) FILTER (WHERE close = prev_close) AS unchanged,
       count(*) FILTER (WHERE close IS NULL OR prev_close IS NULL) AS no_compare
FROM ({DAILY_SUMMARY_SQL}) GROUP BY date
"""

TOP_MOVERS_DAILY_SQL = f"""
WITH d AS (SELECT date, symbol, percentage_change FROM ({DAILY_SUMMARY_SQL}) WHERE percentage_change IS NOT NULL)
SELECT * FROM (
  SELECT date, 'gainer' AS direction,
         CAST(row_number() OVER (PARTITION BY date ORDER BY percentage_change DESC, symbol) AS INTEGER) AS rank,
         symbol, percentage_change FROM d
  UNION ALL
  SELECT date, 'loser', CAST(row_number() OVER (PARTITION BY date ORDER BY percentage_change ASC, symbol) AS INTEGER),
         symbol, percentage_change FROM d
) WHERE rank <= 10
"""

VOLUME_LEADERS_DAILY_SQL = f"""
SELECT * FROM (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY volume DESC, symbol) AS INTEGER) AS rank,
         symbol, volume
  FROM ({DAILY_SUMMARY_SQL}) WHERE volume IS NOT NULL
) WHERE rank <= 10
"""

RSI_EXTREMES_SQL = f"""
SELECT symbol, date, rsi, CASE WHEN rsi >= 70 THEN 'overbought' ELSE 'oversold' END AS zone
FROM ({ALL_INDICATORS_SQL}) WHERE rsi >= 70 OR rsi <= 30
"""

BOLLINGER_BREAKOUTS_SQL = f"""
SELECT symbol, date, close, bollinger_upper, bollinger_lower,
       CASE WHEN close > bollinger_upper THEN 'above' ELSE 'below' END AS side
FROM ({ALL_INDICATORS_SQL}) WHERE close > bollinger_upper OR close < bollinger_lower
"""

PRICE_GAPS_SQL = f"""
SELECT symbol, date, open, prev_high, prev_low, open - prev_close AS gap,
       CASE WHEN open > prev_high THEN 'gap_up' ELSE 'gap_down' END AS kind
FROM (SELECT *, lag(high) OVER (PARTITION BY symbol ORDER BY date) AS prev_high,
                lag(low) OVER (PARTITION BY symbol ORDER BY date) AS prev_low
      FROM ({DAILY_SUMMARY_SQL}))
WHERE open > prev_high OR open < prev_low
"""

LATEST_INDICATOR_SNAPSHOT_SQL = f"""
SELECT * FROM ({ALL_INDICATORS_SQL}) QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1
"""
