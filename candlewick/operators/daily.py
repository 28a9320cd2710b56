"""Roll minute bars up to daily (or weekly, monthly, 15-minute) OHLCV bars.

Plan shape: the aggregate is a partial (map-side) aggregate keyed by
``(symbol, period)`` followed by one shuffle, so a symbol that holds a large
share of all lines is collapsed to one row per day inside each input task
before anything moves.  ``min_by``/``max_by`` on the bar time pick the open
and the close, and keep a NULL price rather than skipping
it.  The previous close is one ``lag`` over a window partitioned by symbol,
whose rows are the few thousand trading days of one symbol, never its bars.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.indicators import previous
from candlewick.sources.bars import PARSED_BARS_SQL

_EPOCH = datetime(1970, 1, 1)

SUMMARY_VALUE_COLUMNS = (
    "open", "high", "low", "close", "volume", "prev_close", "absolute_change", "percentage_change",
)
DAILY_COLUMNS = ("symbol", "date", *SUMMARY_VALUE_COLUMNS)


def first_last_keys(bars: DataFrame) -> tuple[Column, Column]:
    """Ordering keys that pick the opening and the closing bar of a group.

    The open is the bar with the earliest datetime and the close the bar with
    the latest.  Among bars sharing that datetime the most recently received
    line wins, since a later line for the same minute is a revision.  Bars
    that still tie prefer the largest price, NULL lowest, so the pick never depends on the order rows arrive in.
    """
    o, c = F.col("open"), F.col("close")
    # Differences of wall clock times are intervals, which never pass through the session time zone.
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    received = F.col("received_at") if "received_at" in bars.columns else epoch
    return (
        F.struct(F.col("datetime").alias("t"), (epoch - received).alias("r"), o.isNull().alias("n"), (-o).alias("v")),
        F.struct(F.col("datetime").alias("t"), received.alias("r"), c.isNotNull().alias("n"), c.alias("v")),
    )


def ohlcv_columns(bars: DataFrame) -> list[Column]:
    """Aggregates of one OHLCV bar: NULL open/close prices are kept, others skip NULLs."""
    first_key, last_key = first_last_keys(bars)
    return [
        F.min_by("open", first_key).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", last_key).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def ohlcv(bars: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Open, high, low, close and volume per group of bars."""
    return bars.groupBy(*keys).agg(*ohlcv_columns(bars))


def day_shares(bars: DataFrame) -> DataFrame:
    """What ``bars`` add to each symbol's days: one row per day that can be joined with those of other bars."""
    first_key, last_key = first_last_keys(bars)
    return joined_shares(bars.withColumns({"first": first_key, "last": last_key}))


def joined_shares(shares: DataFrame) -> DataFrame:
    """One row per symbol and date from the shares that several sets of bars have in it."""
    return shares.groupBy("symbol", "date").agg(
        F.min("first").alias("first"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("last").alias("last"),
        F.sum("volume").alias("volume"),
    )


def bars_of_shares(shares: DataFrame) -> DataFrame:
    """The daily bars that :func:`ohlcv` gives; the keys of the first and the last bar hold their prices."""
    open_, close = (-F.col("first.v")).alias("open"), F.col("last.v").alias("close")
    return shares.select("symbol", "date", open_, "high", "low", close, "volume")


def with_changes(summary: DataFrame, order: str = "date") -> DataFrame:
    """Add the previous row's close and the open-to-close change of each row.

    ``percentage_change`` is a fraction and is 0 when open is 0 or NULL.
    """
    open_, close = F.col("open"), F.col("close")
    return summary.select(
        "*",
        previous("close", order=order).alias("prev_close"),
        (close - open_).alias("absolute_change"),
        F.when(open_.isNull() | (open_ == 0), F.lit(0.0)).otherwise((close - open_) / open_).alias("percentage_change"),
    )


def timed_bars(bars: DataFrame) -> DataFrame:
    """Bars with a usable time; lines with a NULL datetime never form a day."""
    return bars.where(F.col("datetime").isNotNull())


def daily_summary(bars: DataFrame) -> DataFrame:
    """One row per symbol and trading date with OHLCV, previous close and change."""
    daily = ohlcv(timed_bars(bars), ["symbol", "date"])
    return with_changes(daily).select(*DAILY_COLUMNS)


def period_summary(bars: DataFrame, unit: str) -> DataFrame:
    """OHLCV per symbol and calendar ``week`` (Monday start) or ``month``."""
    if unit not in ("week", "month"):
        raise ValueError(f"unit must be 'week' or 'month', got {unit!r}")
    start = F.date_trunc(unit, F.col("date")).cast("date").alias("period_start")
    summary = ohlcv(timed_bars(bars), ["symbol", start])
    return with_changes(summary, order="period_start").select("symbol", "period_start", *SUMMARY_VALUE_COLUMNS)


def weekly_summary(bars: DataFrame) -> DataFrame:
    return period_summary(bars, "week")


def monthly_summary(bars: DataFrame) -> DataFrame:
    return period_summary(bars, "month")


def intraday_resample(bars: DataFrame, minutes: int = 15) -> DataFrame:
    """OHLCV bars of ``minutes`` minutes per symbol, buckets floored on the wall clock."""
    if minutes < 1 or 60 % minutes:
        raise ValueError("minutes must divide an hour")
    dt = F.col("datetime")
    # Subtracting from the wall clock itself never passes through the session time zone.
    past = F.make_dt_interval(F.lit(0), F.lit(0), (F.minute(dt) % minutes).cast("int"), F.extract(F.lit("SECOND"), dt))
    bucket = (dt - past).alias("bucket_start")
    b = timed_bars(bars)
    return b.groupBy("symbol", bucket).agg(*ohlcv_columns(b), F.count(F.lit(1)).alias("bars"))


# DuckDB statement of the daily roll-up over the raw lines (view minute_bars).
DAILY_SUMMARY_SQL = f"""
WITH bars AS ({PARSED_BARS_SQL}),
d AS (
  SELECT symbol, date,
         arg_min_null(open, (datetime, -epoch_us(received_at), open IS NULL, -open)) AS open, max(high) AS high, min(low) AS low,
         arg_max_null(close, (datetime, epoch_us(received_at), close IS NOT NULL, close)) AS close, sum(volume) AS volume
  FROM bars WHERE datetime IS NOT NULL GROUP BY symbol, date
)
SELECT symbol, date, open, high, low, close, volume,
       lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close,
       close - open AS absolute_change,
       CASE WHEN open IS NULL OR open = 0 THEN 0.0 ELSE (close - open) / open END AS percentage_change
FROM d
"""


def _period_sql(unit: str) -> str:
    return f"""
WITH bars AS ({PARSED_BARS_SQL}),
d AS (
  SELECT symbol, CAST(date_trunc('{unit}', date) AS DATE) AS period_start,
         arg_min_null(open, (datetime, -epoch_us(received_at), open IS NULL, -open)) AS open, max(high) AS high, min(low) AS low,
         arg_max_null(close, (datetime, epoch_us(received_at), close IS NOT NULL, close)) AS close, sum(volume) AS volume
  FROM bars WHERE datetime IS NOT NULL GROUP BY 1, 2
)
SELECT symbol, period_start, open, high, low, close, volume,
       lag(close) OVER (PARTITION BY symbol ORDER BY period_start) AS prev_close,
       close - open AS absolute_change,
       CASE WHEN open IS NULL OR open = 0 THEN 0.0 ELSE (close - open) / open END AS percentage_change
FROM d
"""


WEEKLY_SUMMARY_SQL = _period_sql("week")
MONTHLY_SUMMARY_SQL = _period_sql("month")

INTRADAY_15M_SQL = f"""
WITH bars AS ({PARSED_BARS_SQL})
SELECT symbol, time_bucket(INTERVAL 15 MINUTE, datetime) AS bucket_start,
       arg_min_null(open, (datetime, -epoch_us(received_at), open IS NULL, -open)) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, (datetime, epoch_us(received_at), close IS NOT NULL, close)) AS close, sum(volume) AS volume, count(*) AS bars
FROM bars WHERE datetime IS NOT NULL GROUP BY 1, 2
"""
