"""Small hand-checked series that pin the formulas and frame lengths."""

from datetime import date, datetime, timedelta

import pytest

from candlewick.operators.daily import daily_summary
from candlewick.operators import indicators as ind

BAR_SCHEMA = "symbol string, datetime timestamp_ntz, open double, high double, low double, close double, volume double"

# AAA: rows out of order, a gap up, a flat day, a calendar gap and a gap down.
# BBB: a zero open and no gains.  CCC: a NULL open and a NULL close.
GOLDEN_BARS = [
    ("AAA", "2024-01-01 09:16:00", 101, 105, 100, 104, 20),
    ("AAA", "2024-01-01 09:15:00", 100, 102, 99, 101, 10),
    ("AAA", "2024-01-02 09:15:00", 110, 112, 108, 110, 40),
    ("AAA", "2024-01-03 09:15:00", 110, 111, 109, 110, 50),
    ("AAA", "2024-01-08 09:15:00", 100, 101, 95, 98, 60),
    ("BBB", "2024-01-01 09:15:00", 0, 5, 0, 5, 7),
    ("BBB", "2024-01-02 09:15:00", 5, 5, 4, 4, 3),
    ("CCC", "2024-01-01 09:15:00", None, 11, 9, 10, 1),
    ("CCC", "2024-01-01 09:16:00", 10, 12, 10, 12, 1),
    ("CCC", "2024-01-02 09:15:00", 12, 13, 11, None, 5),
    ("CCC", "2024-01-03 09:15:00", 14, 15, 13, 14, 6),
]

# symbol, date, open, high, low, close, volume, prev_close, absolute_change, percentage_change,
# moving_average, rsi, bollinger_upper, bollinger_lower, atr, obv
EXPECTED = [
    ("AAA", "2024-01-01", 100, 105, 99, 104, 30, None, 4, 0.04, 104, 100, None, None, 6, 0),
    ("AAA", "2024-01-02", 110, 112, 108, 110, 40, 104, 0, 0, 107, 100, 115.485281, 98.514719, 7, 40),
    ("AAA", "2024-01-03", 110, 111, 109, 110, 50, 110, 0, 0, 108, 100, 114.928203, 101.071797, 5.333333, 40),
    ("AAA", "2024-01-08", 100, 101, 95, 98, 60, 110, -2, -0.02, 105.5, 33.333333, 116.989125, 94.010875, 7.75, -20),
    ("BBB", "2024-01-01", 0, 5, 0, 5, 7, None, 5, 0, 5, 100, None, None, 5, 0),
    ("BBB", "2024-01-02", 5, 5, 4, 4, 3, 5, -1, -0.2, 4.5, 0, 5.914214, 3.085786, 3, -3),
    ("CCC", "2024-01-01", None, 12, 9, 12, 2, None, None, 0, 12, 100, None, None, 3, 0),
    ("CCC", "2024-01-02", 12, 13, 11, None, 5, 12, None, None, 12, 100, None, None, 2.5, 0),
    ("CCC", "2024-01-03", 14, 15, 13, 14, 6, None, 0, 0, 13, 100, 15.828427, 10.171573, 2.333333, 0),
]


def bars_df(spark, rows):
    def f(v):
        return None if v is None else float(v)

    data = [(s, datetime.fromisoformat(t), f(o), f(h), f(l), f(c), f(v)) for s, t, o, h, l, c, v in rows]
    df = spark.createDataFrame(data, BAR_SCHEMA)
    return df.withColumn("date", df.datetime.cast("date"))


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-6


def test_golden_daily_and_indicators(spark):
    got = ind.all_indicators(daily_summary(bars_df(spark, GOLDEN_BARS))).orderBy("symbol", "date").collect()
    assert len(got) == len(EXPECTED)
    for row, exp in zip(got, EXPECTED):
        assert row.symbol == exp[0] and row.date == date.fromisoformat(exp[1])
        for name, value in zip(ind.ALL_INDICATOR_COLUMNS[2:], exp[2:]):
            assert close(row[name], None if value is None else float(value)), (exp[0], exp[1], name, row[name], value)


def one_bar_a_day(spark, n=60, first_price=None):
    start = datetime(2024, 1, 1, 9, 15)
    rows = []
    for i in range(1, n + 1):
        p = float(i if (i != 1 or first_price is None) else first_price)
        rows.append(("S", (start + timedelta(days=i - 1)).isoformat(sep=" "), p, p, p, p, 1.0))
    return daily_summary(bars_df(spark, rows))


def test_frame_lengths(spark):
    daily = one_bar_a_day(spark)
    last = ind.all_indicators(daily).orderBy("date").collect()
    day60 = last[59]
    assert close(day60.moving_average, 35.0)  # the row and 50 before it: mean of 10..60
    assert close(day60.bollinger_upper, 50.5 + 2 * 35 ** 0.5)
    assert close(day60.bollinger_lower, 50.5 - 2 * 35 ** 0.5)
    assert day60.obv == 59.0
    assert close(last[13].atr, 13 / 14)
    assert close(last[14].atr, 1.0)
    exact = ind.moving_average(daily, 50, exact=True).orderBy("date").collect()[59]
    assert close(exact.moving_average, 35.5) and exact.period == 50


def test_rsi_frame(spark):
    rows = ind.rsi(one_bar_a_day(spark, first_price=3)).orderBy("date").collect()
    assert close(rows[14].rsi, 92.857143)
    assert close(rows[15].rsi, 100.0)
    assert all(r.period == 14 for r in rows)


def test_multi_period_matches_single(spark):
    daily = one_bar_a_day(spark, n=80)
    multi = {(r.date, r.period): r.moving_average for r in ind.moving_average_multi_period(daily, (20, 50)).collect()}
    for r in ind.moving_average(daily).collect():
        assert close(multi[(r.date, 50)], r.moving_average)
    rsi_multi = {(r.date, r.period): r.rsi for r in ind.rsi_multi_period(daily).collect()}
    for r in ind.rsi(daily).collect():
        assert close(rsi_multi[(r.date, 14)], r.rsi)


def test_period_must_be_positive(spark):
    daily = one_bar_a_day(spark, n=3)
    with pytest.raises(ValueError):
        ind.moving_average(daily, 0)


def test_revised_line_wins_a_tied_close(spark):
    raw = spark.createDataFrame(
        [
            ("A", datetime(2024, 1, 2, 9, 15), 10.0, 11.0, 9.0, 10.5, 1.0, datetime(2024, 1, 2, 9, 16)),
            ("A", datetime(2024, 1, 2, 15, 29), 10.5, 11.0, 9.0, 10.0, 1.0, datetime(2024, 1, 2, 15, 30)),
            # a later revision of the same minute: its close must win
            ("A", datetime(2024, 1, 2, 15, 29), 10.5, 11.0, 9.0, 10.8, 1.0, datetime(2024, 1, 3, 8, 0)),
        ],
        BAR_SCHEMA + ", received_at timestamp_ntz",
    ).withColumn("date", __import__("pyspark.sql.functions", fromlist=["col"]).col("datetime").cast("date"))
    (row,) = daily_summary(raw).collect()
    assert row.close == 10.8 and row.volume == 3.0
