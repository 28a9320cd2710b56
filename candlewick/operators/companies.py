"""Companies behind trading symbols: index level, history across symbol changes, risk figures.

A constituent list says which symbol stands for which ISIN from its date on.
Lists are small next to bars, so each operator turns them into one row per
symbol or date first and meets the bars or daily rows in an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators import daily as d
from candlewick.operators import indicators as ind

BASE_LEVEL = 1000.0
COMPANY_COLUMNS = ("isin_code", *[c for c in ind.ALL_INDICATOR_COLUMNS if c != "symbol"])


def listed_companies(lists: DataFrame) -> DataFrame:
    """``list_date, symbol, isin_code``: the first complete row of each symbol on each list."""
    complete = lists.where(F.col("symbol").isNotNull() & F.col("isin_code").isNotNull())
    return complete.groupBy("list_date", "symbol").agg(F.min_by("isin_code", "row_no").alias("isin_code"))


def _latest(value: Column, keys: list[str]) -> Column:
    """The last non-null ``value`` up to and including each date."""
    w = Window.partitionBy(*keys).orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(value, ignorenulls=True).over(w)


def with_shares(rows: DataFrame, shares: DataFrame) -> DataFrame:
    """Rows (``isin_code``, ``date``, ``close``) with the company's number of shares on that date.

    Rows without a close or a positive number of shares are left out.
    """
    # Share counts enter each company's dates as rows of their own and are carried forward.
    counts = shares.where(F.col("shares").isNotNull()).select("isin_code", F.col("valid_from").alias("date"), "shares")
    held = rows.unionByName(counts, allowMissingColumns=True).withColumn("shares", _latest(F.col("shares"), ["isin_code"]))
    return held.where(F.col("close").isNotNull() & (F.col("shares") > 0))


def index_level(daily: DataFrame, lists: DataFrame, shares: DataFrame) -> DataFrame:
    """Capitalisation-weighted level of the index, starting from 1000.

    A date's members are the symbols of the latest list up to it.  A member
    counts on a date with positive close, previous close and share count.  The
    level moves only by the prices of counting members, so a company that joins
    or leaves, or a new share count, does not move it.
    """
    # One row per date: which list is in force.
    dates = daily.select("date", F.lit(None).cast("date").alias("list_date")).distinct()
    published = lists.select(F.col("list_date").alias("date"), "list_date").distinct()
    in_force = dates.unionByName(published).select("date", _latest(F.col("list_date"), []).alias("list_date")).distinct()
    members = (
        daily.where((F.col("close") > 0) & (F.col("prev_close") > 0))
        .select("symbol", "date", "close", "prev_close")
        .join(in_force, "date")
        .join(listed_companies(lists), ["list_date", "symbol"])
        .select("isin_code", "date", "close", "prev_close")
    )
    weight = F.col("shares").cast("double")
    moves = (
        with_shares(members, shares)
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("members"),
            (F.sum(weight * F.col("close")) / F.sum(weight * F.col("prev_close")) - 1).alias("change"),
        )
    )
    # One row per trading date: the only ordering without a key.
    level = F.lit(BASE_LEVEL) * F.product(1 + F.col("change")).over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    return moves.select("date", "members", "change", level.alias("level"))


def company_bars(bars: DataFrame, lists: DataFrame) -> DataFrame:
    """Bars with ``symbol`` replaced by the ISIN it stood for on the bar's date.

    Before its first list a symbol stands for that list's ISIN.  Bars of symbols
    that no list names are left out.
    """
    w = Window.partitionBy("symbol").orderBy("list_date")
    spells = (
        listed_companies(lists)
        .withColumn("before", F.lag("isin_code").over(w))
        .where(F.col("before").isNull() | (F.col("before") != F.col("isin_code")))
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list(F.struct("list_date", "isin_code"))).alias("spells"))
    )
    begun = F.filter("spells", lambda s: s["list_date"] <= F.col("date"))
    isin = F.coalesce(F.try_element_at(begun, F.lit(-1)), F.col("spells")[0])["isin_code"]
    return bars.join(spells, "symbol").withColumn("symbol", isin).drop("spells")


def company_history(bars: DataFrame, lists: DataFrame) -> DataFrame:
    """Daily summary and all indicators per company, running on across changes of its symbol."""
    wide = ind.all_indicators(d.daily_summary(company_bars(d.timed_bars(bars), lists)))
    return wide.withColumnRenamed("symbol", "isin_code").select(*COMPANY_COLUMNS)


def risk_report(daily: DataFrame, index: DataFrame) -> DataFrame:
    """Growth, volatility, worst drawdown and beta against ``index`` of every symbol.

    Returns are close to close, between positive closes only.  Figures that need
    more returns than a symbol has are NULL.
    """
    close, before = F.col("close"), F.col("prev_close")
    past = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    positive = F.when(close > 0, close)
    rows = daily.select(
        "symbol",
        "date",
        F.when((close > 0) & (before > 0), close / before - 1).alias("return"),
        (positive / F.max(positive).over(past) - 1).alias("drawdown"),
    ).join(index.select("date", "change"), "date", "left")
    both = F.when(F.col("return").isNotNull(), F.col("change"))
    return rows.groupBy("symbol").agg(
        F.count("return").alias("returns"),
        F.when(F.count("return") > 0, F.product(1 + F.col("return"))).alias("growth"),
        F.when(F.count("return") > 1, F.stddev_samp("return")).alias("volatility"),
        F.min("drawdown").alias("max_drawdown"),
        F.when(F.min(both) < F.max(both), F.covar_samp("return", "change") / F.var_samp(both)).alias("beta"),
    )
