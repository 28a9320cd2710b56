"""Indicator formulas as Column expressions over a per-symbol, date-ordered window.

Each formula is defined once here and shared by the narrow indicator
operators, ``all_indicators`` and the sector and streaming jobs, so all of
them compute identical values.  Frames count rows (trading days present), not
calendar days, and short frames at the start of a series are evaluated as they
are, without warm-up NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Default parameters of the indicators.
MOVING_AVERAGE_PERIOD = 50  # labelled 50, averaged over 51 rows (the row and 50 before it)
RSI_PERIOD = 14
BOLLINGER_PERIOD = 20
BOLLINGER_WIDTH = 2.0
ATR_PERIOD = 14


def check_period(period: int) -> int:
    if not isinstance(period, int) or period < 1:
        raise ValueError(f"period must be a positive integer, got {period!r}")
    return period


def series_window(key: str = "symbol", order: str = "date") -> WindowSpec:
    """Rows of one series in time order; every indicator shares this partitioning and sort."""
    return Window.partitionBy(key).orderBy(order)


def last_rows(n: int, key: str = "symbol", order: str = "date") -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return series_window(key, order).rowsBetween(-(check_period(n) - 1), Window.currentRow)


def running(key: str = "symbol", order: str = "date") -> WindowSpec:
    return series_window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def previous(c: str, key: str = "symbol", order: str = "date") -> Column:
    """Value on the series' previous row; NULL on its first."""
    return F.lag(c).over(series_window(key, order))


def close_change() -> Column:
    return F.col("close") - F.col("prev_close")


def gain(change: Column) -> Column:
    """The change if above 0, else 0, also for a NULL change."""
    return F.when(change > 0, change).otherwise(F.lit(0.0))


def loss(change: Column) -> Column:
    """The size of the change if below 0, else 0, also for a NULL change."""
    return F.when(change < 0, -change).otherwise(F.lit(0.0))


def moving_average(period: int = MOVING_AVERAGE_PERIOD, exact: bool = False, key: str = "symbol") -> Column:
    """Mean of the non-null closes; ``period + 1`` rows by default, ``period`` rows when exact."""
    rows = check_period(period) if exact else period + 1
    return F.avg("close").over(last_rows(rows, key))


def rsi(period: int = RSI_PERIOD) -> Column:
    """Strength index from simple means of gains and losses; 100 when the mean loss is 0."""
    change = close_change()
    frame = last_rows(period)
    avg_gain = F.avg(gain(change)).over(frame)
    avg_loss = F.avg(loss(change)).over(frame)
    return F.when(avg_loss == 0, F.lit(100.0)).otherwise(100.0 - 100.0 / (1.0 + avg_gain / avg_loss))


def bollinger_middle(period: int = BOLLINGER_PERIOD) -> Column:
    return F.avg("close").over(last_rows(period))


def bollinger_bands(period: int = BOLLINGER_PERIOD, width: float = BOLLINGER_WIDTH) -> tuple[Column, Column]:
    """Mean plus and minus ``width`` sample deviations; NULL below two closes."""
    frame = last_rows(period)
    mean = F.avg("close").over(frame)
    spread = F.lit(float(width)) * F.stddev_samp("close").over(frame)
    return mean + spread, mean - spread


def true_range() -> Column:
    """Largest non-null of high - low, |high - prev_close|, |low - prev_close|."""
    high, low, prev = F.col("high"), F.col("low"), F.col("prev_close")
    return F.greatest(high - low, F.abs(high - prev), F.abs(low - prev))


def atr(period: int = ATR_PERIOD) -> Column:
    return F.avg(true_range()).over(last_rows(period))


def signed_volume() -> Column:
    """Volume on an up close, minus volume on a down close, else 0 (also when a close is NULL)."""
    close, prev = F.col("close"), F.col("prev_close")
    return F.when(close > prev, F.col("volume")).when(close < prev, -F.col("volume")).otherwise(F.lit(0.0))


def obv() -> Column:
    """Running total of signed volume over the whole history; a NULL volume adds nothing."""
    return F.sum(F.coalesce(signed_volume(), F.lit(0.0))).over(running())
