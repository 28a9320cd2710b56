"""Spreading small scans over the cores."""

import os

from candlewick.sources import tables


def test_single_split_scan_is_spread(spark, data_root):
    raw = tables.read_table(spark, os.path.join(data_root, "sf0.001"), tables.MINUTE_BARS)
    spread = tables.spread(raw)
    assert spread.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert spread.count() == raw.count()
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, raw.collect()))


def test_scan_with_enough_splits_is_untouched(spark):
    wide = spark.range(0, 1000, 1, numPartitions=spark.sparkContext.defaultParallelism * 2)
    assert tables.spread(wide) is wide
