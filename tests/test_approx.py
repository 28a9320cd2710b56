"""Approximate aggregates against exact answers."""

import math
import os

from pyspark.sql import functions as F

from candlewick.plans import jobs


def test_active_symbols_within_five_percent(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    approx = dict((r[0], r[1]) for r in jobs.approx_active_symbols_daily(spark, tables).collect())
    exact = dict(
        (r[0], r[1])
        for r in jobs.parsed_bars(spark, tables).where(F.col("datetime").isNotNull())
        .groupBy("date").agg(F.countDistinct("symbol")).collect()
    )
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def within_rank(values, value, q):
    """True when ``value`` sits within 0.01 n of position ceil(q n) in sorted ``values``."""
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(p - target) <= 0.01 * n + 1e-9 for p in positions)


def test_return_quantiles_rank_error(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    daily = jobs.daily_rows(spark, tables).where(F.col("percentage_change").isNotNull())
    per_date = {r[0]: sorted(r[1]) for r in daily.groupBy("date").agg(F.collect_list("percentage_change")).collect()}
    for r in jobs.approx_return_quantiles(spark, tables).collect():
        assert within_rank(per_date[r.date], r.value, r.q)


def test_volume_quantiles_rank_error(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    daily = jobs.daily_rows(spark, tables).where(F.col("volume").isNotNull())
    per_symbol = {r[0]: sorted(r[1]) for r in daily.groupBy("symbol").agg(F.collect_list("volume")).collect()}
    for r in jobs.approx_volume_quantiles(spark, tables).collect():
        assert within_rank(per_symbol[r.symbol], r.p50, 0.5)
        assert within_rank(per_symbol[r.symbol], r.p95, 0.95)
