"""Result stores: replacement, restart after a stop, incremental refresh, upsert, JDBC."""

import os

import pytest
from pyspark.sql import functions as F

from candlewick.plans import incremental as inc
from candlewick.plans import jobs
from candlewick.plans import run as runs
from candlewick.sources import store

from .helpers import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def table_rows(spark, target, table):
    return rows_of(store.read_table(spark, f"{target}/{table}").drop(store.BUCKET))


def test_publish_twice_leaves_identical_tables(spark, tables, scratch):
    counts_once = rows_of(jobs.publish_refresh(spark, tables, target=scratch))
    first = {t: table_rows(spark, scratch, t) for t in runs.RESULT_TABLES}
    counts_twice = rows_of(jobs.publish_refresh(spark, tables, target=scratch))
    assert counts_once == counts_twice
    daily_rows = jobs.daily_summary(spark, tables).count()
    assert all(n == daily_rows for _, n in counts_twice)
    for t in runs.RESULT_TABLES:
        assert table_rows(spark, scratch, t) == first[t]


@pytest.mark.parametrize("stop_after", [0, 1, 4, 7, 100])
def test_rerun_after_stop_equals_one_clean_run(spark, tables, scratch, stop_after):
    clean = os.path.join(scratch, "clean")
    runs.analytics_run(spark, tables, clean)
    resumed = os.path.join(scratch, "resumed")
    runs.rerun_after_stop(spark, tables, resumed, stop_after)
    for t in [runs.REGISTRY_TABLE, *runs.RESULT_TABLES, runs.AUDIT_TABLE]:
        assert table_rows(spark, resumed, t) == table_rows(spark, clean, t), t


def test_registry_ids_are_unique_and_kept(spark, tables, scratch):
    runs.analytics_run(spark, tables, scratch)
    reg = store.read_table(spark, f"{scratch}/registry")
    assert reg.select("id").distinct().count() == reg.count() == reg.select("symbol").distinct().count()
    stored = store.read_table(spark, f"{scratch}/registry").join(
        spark.read.parquet(os.path.join(tables, "stock_registry.parquet")), ["id", "symbol", "isin_code"], "inner"
    )
    assert stored.count() == spark.read.parquet(os.path.join(tables, "stock_registry.parquet")).count()


def test_row_audit_total(spark, tables, scratch):
    audit = dict(jobs.row_audit(spark, tables, target=scratch).collect())
    assert audit["total"] == sum(v for k, v in audit.items() if k != "total")
    assert audit["daily_summary"] == audit["obv"] == audit["rsi"]


def test_repeated_writes_count_once(spark, tables, scratch):
    run = runs.AnalyticsRun(spark, tables, scratch)
    run.run()
    once = rows_of(run.audit())
    # A wide table in more files and a stage run again: the counts are those of the committed rows.
    store.replace_table(runs.result_projection(run.wide.repartition(7), "obv"), f"{scratch}/obv")
    for _, step in zip(range(3), run.steps()):
        pass
    assert rows_of(run.audit()) == once == rows_of(store.read_table(spark, f"{scratch}/{runs.AUDIT_TABLE}"))


def test_incremental_refresh_equals_full_run(spark, tables, scratch):
    refreshed = jobs.incremental_bar_refresh(spark, tables, target=os.path.join(scratch, "inc"))
    full = jobs.analytics_run(spark, tables, target=os.path.join(scratch, "full"))
    assert_same_rows(rows_of(refreshed), rows_of(full))
    mark = inc.read_progress(spark, os.path.join(scratch, "inc"))
    assert mark == spark.read.parquet(os.path.join(tables, "minute_bars.parquet")).agg(F.max("received_at")).first()[0]


def test_refresh_without_new_lines_changes_nothing(spark, tables, scratch):
    target = os.path.join(scratch, "inc")
    jobs.incremental_bar_refresh(spark, tables, target=target)
    before = rows_of(inc.stored_indicators(spark, target))
    assert inc.refresh(spark, jobs.raw_lines(spark, tables), target) == 0
    assert rows_of(inc.stored_indicators(spark, target)) == before


def test_bar_store_in_two_runs_equals_one(spark, tables, scratch):
    two = rows_of(jobs.bar_store_build(spark, tables, target=os.path.join(scratch, "two")))
    one_path = os.path.join(scratch, "one")
    inc.extend_bar_store(spark, jobs.raw_lines(spark, tables), one_path)
    assert two == rows_of(inc.read_bar_store(spark, one_path))
    assert inc.extend_bar_store(spark, jobs.raw_lines(spark, tables), one_path) == 0


def test_daily_upsert_equals_recompute(spark, tables, scratch):
    merged = jobs.daily_summary_upsert(spark, tables, target=scratch)
    assert_same_rows(rows_of(merged), rows_of(jobs.daily_summary(spark, tables)))


def test_jdbc_write_twice_same_table(spark, tables):
    url = "jdbc:derby:memory:candlewick_test_twice;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    once = rows_of(jobs.jdbc_result_write(spark, tables, url=url, properties=props))
    twice = jobs.jdbc_result_write(spark, tables, url=url, properties=props)
    assert twice.columns == jobs.daily_summary(spark, tables).columns
    assert rows_of(twice) == once
    assert_same_rows(once, rows_of(jobs.daily_summary(spark, tables)))
