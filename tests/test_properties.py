"""Properties of the indicators that hold for any input."""

import os

import pytest
from pyspark.sql import functions as F

from candlewick.operators import daily, indicators
from candlewick.plans import jobs
from candlewick.sources.bars import parse_minute_bars

from .helpers import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def raw(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "minute_bars.parquet")).cache()
    yield lines
    lines.unpersist()


def wide(raw):
    return indicators.all_indicators(daily.daily_summary(parse_minute_bars(raw)))


def test_rsi_bounds_and_band_order(raw):
    out = wide(raw)
    bad = out.where((F.col("rsi") < 0) | (F.col("rsi") > 100) | F.col("rsi").isNull() | (F.col("bollinger_upper") < F.col("bollinger_lower")))
    assert bad.count() == 0
    assert out.where(F.col("obv").isNull()).count() == 0


def test_row_order_and_partitioning_do_not_matter(raw):
    shuffled = raw.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    assert_same_rows(rows_of(wide(shuffled)), rows_of(wide(raw.coalesce(1))))


def test_symbols_do_not_affect_each_other(raw):
    symbol = parse_minute_bars(raw).where(F.col("datetime").isNotNull()).select("symbol").first()[0]
    alone = raw.where(F.col("file_name") == f"{symbol}_minute.csv")
    together = wide(raw).where(F.col("symbol") == symbol)
    assert_same_rows(rows_of(wide(alone)), rows_of(together))


def test_later_days_change_no_earlier_row(raw):
    bars = parse_minute_bars(raw)
    cut = bars.agg(F.percentile_approx(F.datediff("date", F.lit("1970-01-01")), 0.5)).first()[0]
    cut_date = F.date_add(F.lit("1970-01-01").cast("date"), int(cut))
    early = indicators.all_indicators(daily.daily_summary(bars.where(F.col("date") <= cut_date)))
    full = indicators.all_indicators(daily.daily_summary(bars)).where(F.col("date") <= cut_date)
    assert_same_rows(rows_of(early), rows_of(full))


def test_date_range_keeps_history(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    ranged = jobs.indicators_date_range(spark, tables, "2022-01-01", "2022-06-30")
    full = jobs.all_indicators(spark, tables).where(F.col("date").between("2022-01-01", "2022-06-30"))
    assert_same_rows(rows_of(ranged), rows_of(full))


def test_gain_and_loss(raw):
    gl = indicators.gain_loss_series(daily.daily_summary(parse_minute_bars(raw)))
    assert gl.where((F.col("gain") < 0) | (F.col("loss") < 0) | ((F.col("gain") > 0) & (F.col("loss") > 0))).count() == 0
