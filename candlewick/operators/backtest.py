"""Trading rules tested on stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MARGIN = 1e-9


def moving_average_trades(wide: DataFrame) -> DataFrame:
    """Trades of holding a symbol while its close is above its moving average.

    ``wide`` holds daily rows with ``moving_average``.  A signal is known only
    at the close, so each trade opens and ends at the open of the next trading
    day.  A trade still open has no exit and no return.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    above = F.coalesce(F.col("close") > F.col("moving_average") * (1 + MARGIN), F.lit(False))
    signals = (
        wide.select("symbol", "date", "open", above.alias("above"))
        .select(
            "symbol",
            "date",
            "above",
            F.lag("above", 1, False).over(w).alias("was_above"),
            F.lead("date").over(w).alias("entry_date"),
            F.lead("open").over(w).alias("entry_price"),
        )
        .where(F.col("above") != F.col("was_above"))
    )
    # Signals of a symbol alternate, so the next one closes the trade.
    trades = signals.select(
        "*", F.lead("entry_date").over(w).alias("exit_date"), F.lead("entry_price").over(w).alias("exit_price")
    ).where(F.col("above") & F.col("entry_date").isNotNull())
    profit = F.when(F.col("entry_price") != 0, F.col("exit_price") / F.col("entry_price") - 1)
    return trades.select("symbol", "entry_date", "entry_price", "exit_date", "exit_price", profit.alias("trade_return"))
