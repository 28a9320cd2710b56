"""Index level, company history, risk figures and the backtest on small made-up tables."""

from datetime import date, datetime, timedelta

import pytest

from candlewick.operators import backtest, companies, sectors
from candlewick.operators.daily import daily_summary
from candlewick.sources.bars import BAR_SCHEMA

LISTS = "list_date date, row_no int, company_name string, industry string, symbol string, series string, isin_code string"
DAYS = [date(2024, 1, 1) + timedelta(i) for i in range(6)]


def bars(spark, closes):
    """One bar a day for each ``symbol: closes``; None leaves the day out."""
    rows = [
        (s, datetime(d.year, d.month, d.day, 10), d, c, c, c, c, 1.0, datetime(2024, 2, 1))
        for s, values in closes.items()
        for d, c in zip(DAYS, values)
        if c is not None
    ]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def lists(spark, *rows):
    return spark.createDataFrame([(d, n, "c", "i", s, "EQ", i) for d, n, s, i in rows], LISTS)


def test_index_moves_by_prices_only(spark):
    daily = daily_summary(bars(spark, {"A": [10.0, 11.0, 11.0, 22.0], "B": [10.0, 10.0, 10.0, 10.0], "C": [5.0, 50.0, 50.0, 50.0]}))
    listed = lists(
        spark, (DAYS[0], 1, "A", "IA"), (DAYS[0], 2, "B", "IB"), (DAYS[0], 3, "B", "IX"), (DAYS[0], 4, None, "IC"),
        (DAYS[2], 1, "A", "IA"), (DAYS[2], 2, "C", "IC"),
    )
    shares = spark.createDataFrame(
        [("IA", DAYS[0], 1), ("IB", DAYS[0], 1), ("IC", DAYS[0], 1), ("IA", DAYS[3], 50), ("IA", DAYS[3], None)],
        "isin_code string, valid_from date, shares long",
    )
    rows = companies.index_level(daily, listed, shares).orderBy("date").collect()
    assert [(r.date, r.members) for r in rows] == [(DAYS[1], 2), (DAYS[2], 2), (DAYS[3], 2)]
    assert [r.level for r in rows] == pytest.approx([1050.0, 1050.0, 1050.0 * (50 * 22 + 50) / (50 * 11 + 50)])
    assert companies.index_level(daily, listed.limit(0), shares).count() == 0


def test_company_history_runs_on_across_a_symbol_change(spark):
    listed = lists(spark, (DAYS[1], 1, "OLD", "I1"), (DAYS[3], 1, "NEW", "I1"), (DAYS[3], 2, "OLD", "I2"))
    history = companies.company_history(
        bars(spark, {"OLD": [1.0, 2.0, 3.0, 9.0], "NEW": [None, None, None, 4.0], "NONE": [7.0]}), listed
    )
    rows = history.orderBy("isin_code", "date").collect()
    assert [(r.isin_code, r.close, r.prev_close) for r in rows] == [
        ("I1", 1.0, None), ("I1", 2.0, 1.0), ("I1", 3.0, 2.0), ("I1", 4.0, 3.0), ("I2", 9.0, None),
    ]


def test_risk_figures(spark):
    daily = daily_summary(bars(spark, {"A": [10.0, 20.0, 10.0, 15.0], "ONE": [1.0], "ZERO": [0.0, 1.0]}))
    index = spark.createDataFrame([(DAYS[1], 0.5), (DAYS[2], -0.25), (DAYS[3], 0.25)], "date date, change double")
    rows = {r.symbol: r for r in companies.risk_report(daily, index).collect()}
    a = rows["A"]
    assert (a.returns, a.growth, a.max_drawdown) == (3, pytest.approx(1.5), -0.5)
    assert (a.volatility, a.beta) == (pytest.approx(0.7637626), pytest.approx(2.0))
    assert tuple(rows["ONE"])[1:] == (0, None, None, 0.0, None)
    assert tuple(rows["ZERO"])[1:] == (0, None, None, 0.0, None)


def test_trades_open_and_close_a_day_after_the_signal(spark):
    prices = [(1.0, 5.0), (2.0, 11.0), (3.0, 12.0), (4.0, None), (0.0, 11.0), (6.0, 11.0)]
    rows = [("A", d, o, c, 10.0) for d, (o, c) in zip(DAYS, prices)] + [("B", DAYS[0], 1.0, 11.0, 10.0)]
    wide = spark.createDataFrame(rows, "symbol string, date date, open double, close double, moving_average double")
    trades = sorted(tuple(r) for r in backtest.moving_average_trades(wide).collect())
    assert trades == [("A", DAYS[2], 3.0, DAYS[4], 0.0, -1.0), ("A", DAYS[5], 6.0, None, None, None)]


def test_sector_weights_use_the_shares_in_force(spark):
    daily = daily_summary(bars(spark, {"A": [10.0, 10.0, 0.0], "B": [30.0, 30.0, 5.0], "C": [1.0, 1.0, 1.0], "D": [9.0]}))
    registry = spark.createDataFrame(
        [("A", "Power", "IA"), ("B", "Power", "IB"), ("C", "Banks", "IC"), ("D", "Banks", "ID")], "symbol string, industry string, isin_code string"
    )
    shares = spark.createDataFrame(
        [("IA", DAYS[0], 3), ("IA", DAYS[1], 9), ("IA", DAYS[1], 9), ("IB", DAYS[0], 1), ("IB", DAYS[1], None), ("IC", DAYS[1], 2)],
        "isin_code string, valid_from date, shares long",
    )
    weights = {(r.symbol, r.date): r.weight for r in sectors.sector_weight(daily, registry, shares).collect()}
    assert weights == {
        ("A", DAYS[0]): 0.5, ("B", DAYS[0]): 0.5, ("A", DAYS[1]): 0.75, ("B", DAYS[1]): 0.25, ("B", DAYS[2]): 1.0,
        ("C", DAYS[1]): 1.0, ("C", DAYS[2]): 1.0,
    }
    caps = {(r.industry, r.date): (r.symbols, r.market_cap) for r in sectors.sector_market_cap(daily, registry, shares).collect()}
    assert caps[("Power", DAYS[1])] == (2, 120.0) and ("Banks", DAYS[0]) not in caps
