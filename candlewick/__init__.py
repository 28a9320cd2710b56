"""candlewick: equity minute-bar analytics as Spark DataFrame jobs.

Raw bar lines are parsed into typed bars, rolled up to daily OHLCV and turned
into technical indicators (moving average, RSI, Bollinger bands, ATR, OBV) for
every symbol in one distributed plan.  Every operator is a pure
``DataFrame -> DataFrame`` transformation built from Spark built-ins, so
Catalyst can prune columns, push filters into the scan and share one sort
across all window computations.
"""

__version__ = "0.1.0"
