"""Refreshes that take in later lines and constituent lists, against one full run."""

import os

import pytest
from pyspark.sql import functions as F

from candlewick.plans import incremental as inc
from candlewick.plans import jobs
from candlewick.plans import run as runs
from candlewick.sources import store

from .helpers import assert_same_rows, rows_of

LINE = "file_name string, date string, open string, high string, low string, close string, volume string, received_at timestamp_ntz"


def files_of(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("cut", [None, "2021-06-01 00:00:00"])
def test_later_lists_and_lines_end_in_a_full_run(spark, data_root, scratch, cut):
    tables = os.path.join(data_root, "sf0.001")
    list_date = None if cut is None else "2019-01-02"
    refreshed = jobs.constituent_list_refresh(spark, tables, list_date, cut, os.path.join(scratch, "inc"))
    full = jobs.analytics_run(spark, tables, target=os.path.join(scratch, "full"))
    assert_same_rows(rows_of(refreshed), rows_of(full))
    for table in [runs.REGISTRY_TABLE, *runs.RESULT_TABLES]:
        stored = [store.read_table(spark, f"{scratch}/{run}/{table}").drop(store.YEAR, store.BUCKET) for run in ("inc", "full")]
        assert_same_rows(*map(rows_of, stored))


def made_up_lines(spark, days, symbols="AB", received="2024-01-01 00:00:00", price=10):
    """Two bars a day of made-up prices."""
    rows = [
        (f"{s}_minute.csv", f"{day} 09:{15 + m}:00", str(price + i % 7 + m), str(price + 9 + i % 5), "1", str(price + i % 11), str(i + 1))
        for s in symbols for i, day in enumerate(days) for m in (0, 1)
    ]
    return spark.createDataFrame([(*r, None) for r in rows], LINE).withColumn("received_at", F.lit(received).cast("timestamp_ntz"))


def test_a_new_day_leaves_earlier_years_alone_and_a_late_one_does_not(spark, scratch):
    days = [str(r[0]) for r in spark.sql("SELECT explode(sequence(DATE'2022-09-01', DATE'2023-03-01'))").collect()]
    registry = spark.createDataFrame([(1, "a", "i", "A", "EQ", "x1"), (2, "b", "i", "B", "EQ", "x2")], "id long, company_name string, industry string, symbol string, series string, isin_code string")
    raw = made_up_lines(spark, days[:100] + days[101:-1])
    inc.initial_run(spark, raw, registry, scratch)
    results = [inc.INDICATORS, *runs.RESULT_TABLES]
    before = {t: files_of(f"{scratch}/{t}/year=2022") for t in results}
    assert all(before.values())
    history = inc.read_progress(spark, scratch)

    raw = raw.unionByName(made_up_lines(spark, days[-1:], received="2024-01-02 00:00:00"))
    assert inc.refresh(spark, raw, scratch) == 4 and inc.read_progress(spark, scratch) > history
    assert {t: files_of(f"{scratch}/{t}/year=2022") for t in results} == before

    raw = raw.unionByName(made_up_lines(spark, days[100:101], "A", "2024-01-03 00:00:00", price=30))
    assert inc.refresh(spark, raw, scratch) == 2
    assert files_of(f"{scratch}/obv/year=2022") != before["obv"]
    bars = inc.parse_minute_bars(raw)
    assert_same_rows(rows_of(inc.stored_indicators(spark, scratch)), rows_of(inc.ind.all_indicators(inc.d.daily_summary(bars))))
    assert inc.refresh(spark, raw, scratch) == 0


def test_refresh_stopped_before_its_end_is_redone(spark, scratch, monkeypatch):
    days = [f"2023-{m:02}-{d:02}" for m in (1, 2, 3) for d in range(1, 28)]
    registry = spark.createDataFrame([(1, "a", "i", "A", "EQ", "x1")], "id long, company_name string, industry string, symbol string, series string, isin_code string")
    lists = spark.createDataFrame([("2024-01-01", 1, "b", "i", "B", "EQ", "x2")], "list_date string, row_no long, company_name string, industry string, symbol string, series string, isin_code string")
    lists = lists.withColumn("list_date", F.col("list_date").cast("date"))
    raw = made_up_lines(spark, days[:-2])
    inc.initial_run(spark, raw, registry, scratch)
    raw = raw.unionByName(made_up_lines(spark, days[-2:], received="2024-01-02 00:00:00"))

    def stop(*marks):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(inc, "write_progress", stop)
        with pytest.raises(RuntimeError):
            inc.refresh(spark, raw, scratch, lists)
    inc.refresh(spark, raw, scratch, lists)
    expected = inc.ind.all_indicators(inc.d.daily_summary(inc.parse_minute_bars(raw)))
    assert_same_rows(rows_of(inc.stored_indicators(spark, scratch)), rows_of(expected))
    assert {(r.id, r.symbol) for r in store.read_table(spark, f"{scratch}/registry").collect()} == {(1, "A"), (2, "B")}
