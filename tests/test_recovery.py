"""Stored tables after a write that stopped half way."""

import os

import pytest
from pyspark.sql import functions as F

from candlewick.operators.quality import clean_bar_lines, read_lines
from candlewick.plans import incremental as inc
from candlewick.plans import jobs
from candlewick.sources import store

from .helpers import rows_of


def test_half_finished_replacement_is_completed(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "t")
    store.replace_buckets(spark.range(200).select(F.col("id").cast("string").alias("symbol"), F.lit(0).alias("v")), path)

    def stop(rows, to):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(store, "_overwrite", stop)
        with pytest.raises(RuntimeError):
            store.replace_buckets(store.read_table(spark, path).select("symbol", F.lit(1).alias("v")), path)
    assert store.open_for_update(spark, path)
    assert store.read_table(spark, path).agg(F.count("*"), F.sum("v")).first() == (200, 200)


def test_half_finished_batch_is_not_read_and_is_replaced(spark, data_root, scratch):
    raw = jobs.raw_lines(spark, os.path.join(data_root, "sf0.001"))
    path = os.path.join(scratch, "bars")
    cut = inc.approx_received_quantile(raw, 0.5)
    first = inc.extend_bar_store(spark, raw, path, until=cut)
    inc.read_bar_store(spark, path, with_month=True).limit(5).write.partitionBy("month").parquet(f"{path}/batch=2")
    assert inc.read_bar_store(spark, path).count() == first
    second = inc.extend_bar_store(spark, raw, path)
    assert first + second == inc.read_bar_store(spark, path).count() == jobs.minute_bar_ingest(spark, os.path.join(data_root, "sf0.001")).count()


def test_jobs_store_their_side_tables(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    jobs.bar_quarantine(spark, tables, f"{scratch}/lines")
    assert rows_of(read_lines(spark, f"{scratch}/lines", usable=True)) == rows_of(clean_bar_lines(jobs.raw_lines(spark, tables)))
    report = jobs.bar_header_validation(spark, tables, f"{scratch}/valid")
    stored = {r.symbol for r in store.read_table(spark, f"{scratch}/valid").collect()}
    assert stored and stored <= {r.symbol for r in report.where("valid").collect()}
    once = rows_of(jobs.instrument_merge(spark, tables, f"{scratch}/registry"))
    assert rows_of(jobs.instrument_merge(spark, tables, f"{scratch}/registry")) == once
