"""Industry-level aggregates of member symbols' daily rows.

The registry (one row per instrument) is joined on exact symbol; Spark
broadcasts it when it is below the broadcast size threshold.  Aggregation by
``(industry, date)`` is partial before the shuffle, so a large industry does
not become one hot task; the sector rolling average then runs over one row
per industry and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.indicators import MOVING_AVERAGE_PERIOD, last_rows
from candlewick.operators.companies import with_shares
from candlewick.operators.daily import DAILY_SUMMARY_SQL


def member_rows(daily: DataFrame, registry: DataFrame) -> DataFrame:
    return daily.join(registry.select("symbol", "industry"), "symbol")


def sector_daily_change(daily: DataFrame, registry: DataFrame) -> DataFrame:
    """Equal-weighted daily change per industry and date."""
    return member_rows(daily, registry).groupBy("industry", "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("symbols"),
        F.avg("absolute_change").alias("avg_absolute_change"),
        F.avg("percentage_change").alias("avg_percentage_change"),
        F.sum("volume").alias("volume"),
    )


def sector_moving_average(daily: DataFrame, registry: DataFrame, period: int = MOVING_AVERAGE_PERIOD) -> DataFrame:
    """Mean close of an industry's members per date, and its average over ``period + 1`` rows."""
    sector_close = member_rows(daily, registry).groupBy("industry", "date").agg(F.avg("close").alias("sector_close"))
    return sector_close.select(
        "industry", "date", "sector_close",
        F.avg("sector_close").over(last_rows(period + 1, key="industry")).alias("moving_average"),
        F.lit(period).cast("int").alias("period"),
    )


def market_caps(daily: DataFrame, registry: DataFrame, shares: DataFrame) -> DataFrame:
    """``industry, date, symbol, market_cap``: shares in force times close, for positive closes.

    Symbols that did not trade on a date have no row, nor have companies before
    their first share count.
    """
    members = daily.where(F.col("close") > 0).select("symbol", "date", "close").join(
        registry.select("symbol", "industry", "isin_code"), "symbol"
    )
    return with_shares(members, shares).select(
        "industry", "date", "symbol", (F.col("shares") * F.col("close")).alias("market_cap")
    )


def sector_market_cap(daily: DataFrame, registry: DataFrame, shares: DataFrame) -> DataFrame:
    """Total market capitalisation per industry and date, and the symbols it covers."""
    return market_caps(daily, registry, shares).groupBy("industry", "date").agg(
        F.count(F.lit(1)).alias("symbols"), F.sum("market_cap").alias("market_cap")
    )


def sector_weight(daily: DataFrame, registry: DataFrame, shares: DataFrame) -> DataFrame:
    """Each symbol's share of its industry's market capitalisation per date; shares of an industry add up to 1.

    The window holds one industry's symbols on one date.
    """
    total = F.sum("market_cap").over(Window.partitionBy("industry", "date"))
    return market_caps(daily, registry, shares).withColumn("weight", F.col("market_cap") / total)


_MARKET_CAP_SQL = f"""
SELECT r.industry, d.date, d.symbol, s.shares * d.close AS market_cap
FROM ({DAILY_SUMMARY_SQL}) d JOIN stock_registry r ON r.symbol = d.symbol
ASOF JOIN (SELECT DISTINCT * FROM share_counts WHERE shares IS NOT NULL) s ON s.isin_code = r.isin_code AND s.valid_from <= d.date
WHERE d.close > 0 AND s.shares > 0
"""

SECTOR_MARKET_CAP_SQL = f"""
SELECT industry, date, count(*) AS symbols, sum(market_cap) AS market_cap FROM ({_MARKET_CAP_SQL}) GROUP BY industry, date
"""

SECTOR_WEIGHT_SQL = f"""
SELECT *, market_cap / sum(market_cap) OVER (PARTITION BY industry, date) AS weight FROM ({_MARKET_CAP_SQL})
"""

SECTOR_DAILY_CHANGE_SQL = f"""
SELECT r.industry, d.date, count(*)::BIGINT AS symbols, avg(d.absolute_change) AS avg_absolute_change,
       avg(d.percentage_change) AS avg_percentage_change, sum(d.volume) AS volume
FROM ({DAILY_SUMMARY_SQL}) d JOIN stock_registry r ON r.symbol = d.symbol
GROUP BY r.industry, d.date
"""

SECTOR_MOVING_AVERAGE_SQL = f"""
SELECT industry, date, sector_close,
       avg(sector_close) OVER (PARTITION BY industry ORDER BY date ROWS BETWEEN 50 PRECEDING AND CURRENT ROW) AS moving_average,
       50 AS period
FROM (SELECT r.industry, d.date, avg(d.close) AS sector_close
      FROM ({DAILY_SUMMARY_SQL}) d JOIN stock_registry r ON r.symbol = d.symbol GROUP BY r.industry, d.date)
"""
