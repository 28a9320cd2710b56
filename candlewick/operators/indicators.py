"""Technical indicators over daily rows, all symbols at once.

Every indicator is a window over ``partitionBy("symbol").orderBy("date")``.
The daily roll-up already shuffles by symbol for its ``lag``; the indicator
windows reuse that partitioning and sort, so ``all_indicators`` adds no
exchange and no sort beyond the daily summary's.  A window partition is one
symbol's trading days (about 250 a year), so a symbol with many bars is not
a skewed partition here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions import indicators as ind
from candlewick.operators.daily import DAILY_COLUMNS, DAILY_SUMMARY_SQL

INDICATOR_COLUMNS = ("moving_average", "rsi", "bollinger_upper", "bollinger_lower", "atr", "obv")
ALL_INDICATOR_COLUMNS = (*DAILY_COLUMNS, *INDICATOR_COLUMNS)


def moving_average(daily: DataFrame, period: int = ind.MOVING_AVERAGE_PERIOD, exact: bool = False) -> DataFrame:
    """Moving average of close labelled ``period``.

    By default the frame is the row and ``period`` rows before it (51 rows for
    50), the established definition of this job; ``exact=True`` uses ``period`` rows.
    """
    ind.check_period(period)
    return daily.select(
        "symbol", "date",
        ind.moving_average(period, exact=exact).alias("moving_average"),
        F.lit(period).cast("int").alias("period"),
    )


def moving_average_multi_period(daily: DataFrame, periods: Sequence[int] = (20, 50, 200)) -> DataFrame:
    """One row per daily row and period, each over ``period + 1`` rows; one window pass."""
    periods = [ind.check_period(p) for p in periods]
    wide = daily.select("symbol", "date", *[ind.moving_average(p).alias(f"ma_{p}") for p in periods])
    per = [F.struct(F.lit(p).cast("int").alias("period"), F.col(f"ma_{p}").alias("moving_average")) for p in periods]
    return wide.select("symbol", "date", F.inline(F.array(*per)))


def rsi(daily: DataFrame, period: int = ind.RSI_PERIOD) -> DataFrame:
    return daily.select("symbol", "date", ind.rsi(period).alias("rsi"), F.lit(period).cast("int").alias("period"))


def rsi_multi_period(daily: DataFrame, periods: Sequence[int] = (7, 14, 21)) -> DataFrame:
    periods = [ind.check_period(p) for p in periods]
    wide = daily.select("symbol", "date", *[ind.rsi(p).alias(f"rsi_{p}") for p in periods])
    per = [F.struct(F.lit(p).cast("int").alias("period"), F.col(f"rsi_{p}").alias("rsi")) for p in periods]
    return wide.select("symbol", "date", F.inline(F.array(*per)))


def bollinger_bands(daily: DataFrame, period: int = ind.BOLLINGER_PERIOD, width: float = ind.BOLLINGER_WIDTH) -> DataFrame:
    upper, lower = ind.bollinger_bands(period, width)
    return daily.select("symbol", "date", upper.alias("bollinger_upper"), lower.alias("bollinger_lower"))


def bollinger_middle_band(daily: DataFrame, period: int = ind.BOLLINGER_PERIOD) -> DataFrame:
    return daily.select("symbol", "date", ind.bollinger_middle(period).alias("middle_band"))


def atr(daily: DataFrame, period: int = ind.ATR_PERIOD) -> DataFrame:
    return daily.select("symbol", "date", ind.atr(period).alias("atr"), F.lit(period).cast("int").alias("period"))


def obv(daily: DataFrame) -> DataFrame:
    return daily.select("symbol", "date", ind.obv().alias("obv"))


def close_to_close_change(daily: DataFrame) -> DataFrame:
    return daily.select("symbol", "date", "prev_close", ind.close_change().alias("change"))


def gain_loss_series(daily: DataFrame) -> DataFrame:
    change = ind.close_change()
    return daily.select("symbol", "date", ind.gain(change).alias("gain"), ind.loss(change).alias("loss"))


def true_range(daily: DataFrame) -> DataFrame:
    return daily.select("symbol", "date", ind.true_range().alias("true_range"))


def signed_volume(daily: DataFrame) -> DataFrame:
    return daily.select("symbol", "date", ind.signed_volume().alias("signed_volume"))


def all_indicators(daily: DataFrame, obv: Column | None = None, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Daily summary columns plus all five indicators, in one select over one window spec.

    Series that begin in the middle pass an ``obv`` that starts from an earlier
    total.  Columns named in ``keep`` follow the indicators.
    """
    upper, lower = ind.bollinger_bands()
    return daily.select(
        *DAILY_COLUMNS,
        ind.moving_average().alias("moving_average"),
        ind.rsi().alias("rsi"),
        upper.alias("bollinger_upper"),
        lower.alias("bollinger_lower"),
        ind.atr().alias("atr"),
        (ind.obv() if obv is None else obv).alias("obv"),
        *keep,
    )


def in_date_range(indicators: DataFrame, start, end) -> DataFrame:
    """Rows dated ``start`` to ``end`` inclusive.

    The filter sits above the windows, so every value still sees the symbol's
    full history (Catalyst does not push a date filter through a window
    partitioned by symbol).
    """
    d = F.col("date")
    return indicators.where((d >= F.lit(start).cast("date")) & (d <= F.lit(end).cast("date")))


# DuckDB statements of the indicators, over the raw lines (view minute_bars).
_W = "PARTITION BY symbol ORDER BY date"

ALL_INDICATORS_SQL = f"""
WITH daily AS ({DAILY_SUMMARY_SQL}),
x AS (
  SELECT *, close - prev_close AS chg,
         greatest(high - low, abs(high - prev_close), abs(low - prev_close)) AS tr,
         CASE WHEN close > prev_close THEN volume WHEN close < prev_close THEN -volume ELSE 0.0 END AS sv
  FROM daily
),
y AS (
  SELECT *,
    avg(close) OVER ({_W} ROWS BETWEEN 50 PRECEDING AND CURRENT ROW) AS moving_average,
    avg(CASE WHEN chg > 0 THEN chg ELSE 0.0 END) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS ag,
    avg(CASE WHEN chg < 0 THEN -chg ELSE 0.0 END) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS al,
    avg(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS bm,
    stddev_samp(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS bs,
    avg(tr) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS atr,
    sum(coalesce(sv, 0.0)) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS obv
  FROM x
)
SELECT symbol, date, open, high, low, close, volume, prev_close, absolute_change, percentage_change,
       moving_average,
       CASE WHEN al = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + ag / al) END AS rsi,
       bm + 2.0 * bs AS bollinger_upper, bm - 2.0 * bs AS bollinger_lower,
       atr, obv
FROM y
"""

MOVING_AVERAGE_SQL = f"SELECT symbol, date, moving_average, 50 AS period FROM ({ALL_INDICATORS_SQL})"
RSI_SQL = f"SELECT symbol, date, rsi, 14 AS period FROM ({ALL_INDICATORS_SQL})"
BOLLINGER_BANDS_SQL = f"SELECT symbol, date, bollinger_upper, bollinger_lower FROM ({ALL_INDICATORS_SQL})"
ATR_SQL = f"SELECT symbol, date, atr, 14 AS period FROM ({ALL_INDICATORS_SQL})"
OBV_SQL = f"SELECT symbol, date, obv FROM ({ALL_INDICATORS_SQL})"

CLOSE_TO_CLOSE_CHANGE_SQL = f"SELECT symbol, date, prev_close, close - prev_close AS change FROM ({DAILY_SUMMARY_SQL})"
GAIN_LOSS_SERIES_SQL = f"""
SELECT symbol, date,
       CASE WHEN close - prev_close > 0 THEN close - prev_close ELSE 0.0 END AS gain,
       CASE WHEN close - prev_close < 0 THEN prev_close - close ELSE 0.0 END AS loss
FROM ({DAILY_SUMMARY_SQL})
"""
TRUE_RANGE_SQL = f"""
SELECT symbol, date, greatest(high - low, abs(high - prev_close), abs(low - prev_close)) AS true_range
FROM ({DAILY_SUMMARY_SQL})
"""
SIGNED_VOLUME_SQL = f"""
SELECT symbol, date,
       CASE WHEN close > prev_close THEN volume WHEN close < prev_close THEN -volume ELSE 0.0 END AS signed_volume
FROM ({DAILY_SUMMARY_SQL})
"""
BOLLINGER_MIDDLE_BAND_SQL = f"""
SELECT symbol, date, avg(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS middle_band
FROM ({DAILY_SUMMARY_SQL})
"""
MOVING_AVERAGE_EXACT_SQL = f"""
SELECT symbol, date, avg(close) OVER ({_W} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS moving_average, 50 AS period
FROM ({DAILY_SUMMARY_SQL})
"""
MOVING_AVERAGE_MULTI_PERIOD_SQL = " UNION ALL ".join(
    f"""SELECT symbol, date, {p} AS period,
       avg(close) OVER ({_W} ROWS BETWEEN {p} PRECEDING AND CURRENT ROW) AS moving_average
FROM ({DAILY_SUMMARY_SQL})"""
    for p in (20, 50, 200)
)
RSI_MULTI_PERIOD_SQL = " UNION ALL ".join(
    f"""SELECT symbol, date, {p} AS period,
       CASE WHEN al = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + ag / al) END AS rsi
FROM (SELECT symbol, date,
        avg(CASE WHEN close - prev_close > 0 THEN close - prev_close ELSE 0.0 END)
          OVER ({_W} ROWS BETWEEN {p - 1} PRECEDING AND CURRENT ROW) AS ag,
        avg(CASE WHEN close - prev_close < 0 THEN prev_close - close ELSE 0.0 END)
          OVER ({_W} ROWS BETWEEN {p - 1} PRECEDING AND CURRENT ROW) AS al
      FROM ({DAILY_SUMMARY_SQL}))"""
    for p in (7, 14, 21)
)

INDICATORS_DATE_RANGE_SQL = f"""
SELECT * FROM ({ALL_INDICATORS_SQL}) WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
"""
