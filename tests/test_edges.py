"""Edge cases of parsing, time zones, stored tables and long conflict chains, on rows made up here."""

from datetime import datetime

from pyspark.sql import functions as F

from candlewick.functions.parsing import parse_bar_time, parse_decimal
from candlewick.operators.daily import intraday_resample
from candlewick.operators.instruments import accepted_instruments
from candlewick.sources import store


def test_trailing_newline_and_overflow_are_no_values(spark):
    rows = spark.createDataFrame([("2024-01-02 09:15:00\n", "1e400"), ("2024-01-02 09:15:00", "1.5")], "t string, v string")
    got = rows.select(parse_bar_time("t"), parse_decimal("v")).collect()
    assert [tuple(r) for r in got] == [(None, None), (datetime(2024, 1, 2, 9, 15), 1.5)]


def test_quarter_hours_keep_the_wall_clock_over_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        bars = spark.sql(
            "SELECT 'A' AS symbol, timestamp_ntz'2024-03-10 02:44:59.5' AS datetime, 1D AS open, 1D AS high, 1D AS low, 1D AS close, 1D AS volume"
        )
        assert intraday_resample(bars).select(F.col("bucket_start").cast("string")).first()[0] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_upsert_without_success_marker_keeps_the_table(spark, scratch):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        path = f"{scratch}/t"
        store.replace_table(spark.range(200).select(F.col("id").cast("string").alias("symbol"), "id"), path, bucketed=True)
        assert store.table_complete(spark, path) and not store.table_complete(spark, f"{scratch}/none")
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_chain_of_conflicts_is_decided_in_list_order(spark):
    """Row n shares its symbol with the row before or its ISIN with the row after, so every other row goes in."""
    rows = [(datetime(2024, 1, 1).date(), n, "c", "i", f"S{n // 2}", "EQ", f"I{(n + 1) // 2}") for n in range(6)]
    lists = spark.createDataFrame(rows, "list_date date, row_no long, company_name string, industry string, symbol string, series string, isin_code string")
    taken = accepted_instruments(lists.limit(0).withColumn("id", F.lit(1)), lists)
    assert sorted(r.row_no for r in taken.collect()) == [0, 2, 4]
