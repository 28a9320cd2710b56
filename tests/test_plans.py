"""Physical plan shape: built-in expressions only, pushed filters, pruned columns, two shuffles."""

import os

import pytest

from candlewick.operators import daily, indicators, quality
from candlewick.sources.bars import parse_minute_bars


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "minute_bars.parquet"))


def test_no_python_in_the_hot_path(raw):
    text = plan_text(indicators.all_indicators(daily.daily_summary(parse_minute_bars(raw))))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_two_exchanges_from_bars_to_indicators(spark, raw):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(indicators.all_indicators(daily.daily_summary(parse_minute_bars(raw))))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") == 2
    assert "Exchange SinglePartition" not in text


def test_bar_file_filter_reaches_the_scan(spark, raw):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan_text(parse_minute_bars(raw))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "StringEndsWith(file_name,_minute.csv)" in text


def test_columns_are_pruned(spark, raw):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan_text(quality.symbol_coverage(parse_minute_bars(raw)))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "open" not in read_schema and "volume" not in read_schema
    assert "file_name" in read_schema and "date" in read_schema
