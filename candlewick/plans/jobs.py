"""Runnable jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
input tables (``minute_bars``, ``constituent_lists``, ``stock_registry``,
``bar_files``) and returns a lazy DataFrame; nothing is collected.  They are
thin compositions of the operators with their default parameters, the way a
scheduled job would call them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import approx as ap
from candlewick.operators import backtest
from candlewick.operators import companies as co
from candlewick.operators import constituents as cons
from candlewick.operators import daily as d
from candlewick.operators import files as fl
from candlewick.operators import indicators as ind
from candlewick.operators import instruments as ins
from candlewick.operators import quality as q
from candlewick.operators import screens as sc
from candlewick.operators import sectors as sec
from candlewick.plans import incremental as inc
from candlewick.plans import run as runs
from candlewick.sources import store
from candlewick.session import checkpoint_root, scratch_path
from candlewick.sources import tables as t
from candlewick.sources.bars import parse_minute_bars


def parsed_bars(spark: SparkSession, tables: str) -> DataFrame:
    return parse_minute_bars(t.read_lines(spark, tables))


def daily_rows(spark: SparkSession, tables: str) -> DataFrame:
    return d.daily_summary(parsed_bars(spark, tables))


def raw_lines(spark: SparkSession, tables: str) -> DataFrame:
    return t.read_lines(spark, tables)


def registry(spark: SparkSession, tables: str) -> DataFrame:
    return t.read_table(spark, tables, t.STOCK_REGISTRY)


def lists(spark: SparkSession, tables: str) -> DataFrame:
    return t.read_table(spark, tables, t.CONSTITUENT_LISTS)


# -- ingestion --------------------------------------------------------------

def minute_bar_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Typed bars of every bar-file line, symbol taken from the file name."""
    return parsed_bars(spark, tables)


# -- roll-ups ---------------------------------------------------------------

def daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Daily OHLCV per symbol with previous close and open-to-close change."""
    return daily_rows(spark, tables)


def weekly_summary(spark: SparkSession, tables: str) -> DataFrame:
    return d.weekly_summary(parsed_bars(spark, tables))


def monthly_summary(spark: SparkSession, tables: str) -> DataFrame:
    return d.monthly_summary(parsed_bars(spark, tables))


def intraday_resample_15m(spark: SparkSession, tables: str) -> DataFrame:
    return d.intraday_resample(parsed_bars(spark, tables), 15)


# -- indicators -------------------------------------------------------------

def moving_average(spark: SparkSession, tables: str) -> DataFrame:
    return ind.moving_average(daily_rows(spark, tables))


def moving_average_exact(spark: SparkSession, tables: str, period: int = 50) -> DataFrame:
    return ind.moving_average(daily_rows(spark, tables), period, exact=True)


def moving_average_multi_period(spark: SparkSession, tables: str) -> DataFrame:
    return ind.moving_average_multi_period(daily_rows(spark, tables))


def rsi(spark: SparkSession, tables: str) -> DataFrame:
    return ind.rsi(daily_rows(spark, tables))


def rsi_multi_period(spark: SparkSession, tables: str) -> DataFrame:
    return ind.rsi_multi_period(daily_rows(spark, tables))


def bollinger_bands(spark: SparkSession, tables: str) -> DataFrame:
    return ind.bollinger_bands(daily_rows(spark, tables))


def bollinger_middle_band(spark: SparkSession, tables: str) -> DataFrame:
    return ind.bollinger_middle_band(daily_rows(spark, tables))


def atr(spark: SparkSession, tables: str) -> DataFrame:
    return ind.atr(daily_rows(spark, tables))


def obv(spark: SparkSession, tables: str) -> DataFrame:
    return ind.obv(daily_rows(spark, tables))


def close_to_close_change(spark: SparkSession, tables: str) -> DataFrame:
    return ind.close_to_close_change(daily_rows(spark, tables))


def gain_loss_series(spark: SparkSession, tables: str) -> DataFrame:
    return ind.gain_loss_series(daily_rows(spark, tables))


def true_range(spark: SparkSession, tables: str) -> DataFrame:
    return ind.true_range(daily_rows(spark, tables))


def signed_volume(spark: SparkSession, tables: str) -> DataFrame:
    return ind.signed_volume(daily_rows(spark, tables))


def all_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """Daily summary and all five indicators for every symbol in one plan."""
    return ind.all_indicators(daily_rows(spark, tables))



# -- instruments ------------------------------------------------------------

def instrument_list_load(spark: SparkSession, tables: str, list_date=None) -> DataFrame:
    """One constituent snapshot (the latest by default) as typed rows in file order."""
    return ins.constituent_snapshot(lists(spark, tables), list_date)


def instrument_merge(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Replay every constituent list in order and store the registry at ``target`` in place of an older one."""
    target = target or scratch_path(spark, "registry")
    known = store.read_table(spark, target) if store.open_for_update(spark, target) else registry(spark, tables)
    store.replace_safely(ins.merge_instruments(known, lists(spark, tables)), target)
    return store.read_table(spark, target)


def instrument_conflict_report(spark: SparkSession, tables: str) -> DataFrame:
    return ins.instrument_conflicts(registry(spark, tables), lists(spark, tables))


def listed_bars(spark: SparkSession, tables: str) -> DataFrame:
    return ins.listed_bars(parsed_bars(spark, tables), registry(spark, tables))


def symbol_subset(spark: SparkSession, tables: str, symbols=None, n: int = 1) -> DataFrame:
    return ins.select_symbols(parsed_bars(spark, tables), symbols, n)


def unlisted_symbol_report(spark: SparkSession, tables: str) -> DataFrame:
    return ins.unlisted_symbol_report(parsed_bars(spark, tables), registry(spark, tables))


def daily_summary_enriched(spark: SparkSession, tables: str) -> DataFrame:
    return ins.enrich_daily(daily_rows(spark, tables), registry(spark, tables))


# -- constituent history ----------------------------------------------------

def constituent_changes(spark: SparkSession, tables: str) -> DataFrame:
    return cons.constituent_changes(lists(spark, tables))


def instrument_attribute_history(spark: SparkSession, tables: str) -> DataFrame:
    return cons.instrument_attribute_history(lists(spark, tables))


def symbol_rename_map(spark: SparkSession, tables: str) -> DataFrame:
    return cons.symbol_rename_map(lists(spark, tables))


# -- bar files --------------------------------------------------------------

def bar_file_discovery(spark: SparkSession, tables: str) -> DataFrame:
    return fl.bar_file_discovery(t.read_table(spark, tables, t.BAR_FILES))


def bar_header_validation(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Report every bar file's header; the daily summary of valid files alone is stored at ``target``."""
    report = fl.bar_header_validation(t.read_table(spark, tables, t.BAR_FILES))
    valid = fl.lines_of_valid_files(raw_lines(spark, tables), report)
    store.replace_table(d.daily_summary(parse_minute_bars(valid)), target or scratch_path(spark, "valid_files_daily"))
    return report


# -- data quality -----------------------------------------------------------

def bar_quarantine(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Store unusable and usable lines apart at ``target``, in one pass; returns the unusable ones."""
    target = target or scratch_path(spark, "bar_lines")
    q.write_lines_apart(raw_lines(spark, tables), target)
    return q.read_lines(spark, target, usable=False)


def duplicate_bar_report(spark: SparkSession, tables: str) -> DataFrame:
    return q.duplicate_bar_report(parsed_bars(spark, tables))


def bar_dedup(spark: SparkSession, tables: str) -> DataFrame:
    return q.latest_versions(parsed_bars(spark, tables))


def out_of_session_bars(spark: SparkSession, tables: str) -> DataFrame:
    return q.out_of_session_bars(parsed_bars(spark, tables))


def ohlc_consistency_check(spark: SparkSession, tables: str) -> DataFrame:
    return q.ohlc_consistency_check(parsed_bars(spark, tables))


def bar_quality_summary(spark: SparkSession, tables: str) -> DataFrame:
    return q.bar_quality_summary(parsed_bars(spark, tables))


def symbol_coverage(spark: SparkSession, tables: str) -> DataFrame:
    return q.symbol_coverage(parsed_bars(spark, tables))


def trading_calendar_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return q.trading_calendar_gaps(parsed_bars(spark, tables))


# -- screens ----------------------------------------------------------------

def market_breadth(spark: SparkSession, tables: str) -> DataFrame:
    return sc.market_breadth(daily_rows(spark, tables))


def top_movers_daily(spark: SparkSession, tables: str, k: int = sc.TOP_K) -> DataFrame:
    return sc.top_movers(daily_rows(spark, tables), k)


def volume_leaders_daily(spark: SparkSession, tables: str, k: int = sc.TOP_K) -> DataFrame:
    return sc.volume_leaders(daily_rows(spark, tables), k)


def rsi_extremes(spark: SparkSession, tables: str) -> DataFrame:
    return sc.rsi_extremes(ind.rsi(daily_rows(spark, tables)))


def bollinger_breakouts(spark: SparkSession, tables: str) -> DataFrame:
    return sc.bollinger_breakouts(ind.all_indicators(daily_rows(spark, tables)))


def price_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return sc.price_gaps(daily_rows(spark, tables))


def latest_indicator_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    return sc.latest_snapshot(ind.all_indicators(daily_rows(spark, tables)))


def indicators_date_range(spark: SparkSession, tables: str, start="2023-01-01", end="2023-12-31") -> DataFrame:
    """All indicators for dates in [start, end], computed over each symbol's full history."""
    return ind.in_date_range(ind.all_indicators(daily_rows(spark, tables)), start, end)


# -- sectors ----------------------------------------------------------------

def sector_daily_change(spark: SparkSession, tables: str) -> DataFrame:
    return sec.sector_daily_change(daily_rows(spark, tables), registry(spark, tables))


def sector_moving_average(spark: SparkSession, tables: str) -> DataFrame:
    return sec.sector_moving_average(daily_rows(spark, tables), registry(spark, tables))


def sector_market_cap(spark: SparkSession, tables: str) -> DataFrame:
    """Total market capitalisation per industry and date."""
    return sec.sector_market_cap(daily_rows(spark, tables), registry(spark, tables), t.read_table(spark, tables, t.SHARE_COUNTS))


def sector_weight(spark: SparkSession, tables: str) -> DataFrame:
    """Weight of every symbol in its industry per date, by market capitalisation."""
    return sec.sector_weight(daily_rows(spark, tables), registry(spark, tables), t.read_table(spark, tables, t.SHARE_COUNTS))


# -- companies and trading rules ----------------------------------------------

def index_level(spark: SparkSession, tables: str) -> DataFrame:
    """Capitalisation-weighted level of the index on every trading date."""
    return co.index_level(daily_rows(spark, tables), lists(spark, tables), t.read_table(spark, tables, t.SHARE_COUNTS))


def company_history(spark: SparkSession, tables: str) -> DataFrame:
    """Daily summary and indicators per company, across changes of its symbol."""
    return co.company_history(parsed_bars(spark, tables), lists(spark, tables))


def symbol_risk_report(spark: SparkSession, tables: str) -> DataFrame:
    """Growth, volatility, drawdown and beta of every symbol; daily rows are stored once for both uses."""
    path = scratch_path(spark, "risk_daily")
    store.replace_table(daily_rows(spark, tables), path)
    daily = store.read_table(spark, path)
    return co.risk_report(daily, co.index_level(daily, lists(spark, tables), t.read_table(spark, tables, t.SHARE_COUNTS)))


def moving_average_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Trades that follow the moving average, with their returns."""
    return backtest.moving_average_trades(ind.all_indicators(daily_rows(spark, tables)))


# -- approximate aggregates ---------------------------------------------------

def approx_active_symbols_daily(spark: SparkSession, tables: str) -> DataFrame:
    return ap.active_symbols_daily(parsed_bars(spark, tables))


def approx_return_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return ap.return_quantiles(daily_rows(spark, tables))


def approx_volume_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return ap.volume_quantiles(daily_rows(spark, tables))


# -- end-to-end runs and sinks ------------------------------------------------

def analytics_run(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """The whole run into a result store (a new folder below the checkpoint root by default)."""
    return runs.analytics_run(spark, tables, target or scratch_path(spark, "analytics_run"))


def row_audit(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Row counts of every stage of one run."""
    return runs.run_row_audit(spark, tables, target or scratch_path(spark, "row_audit"))


def analytics_rerun_after_stop(spark: SparkSession, tables: str, stop_after: int = 3, target: str | None = None) -> DataFrame:
    """Stop a run after ``stop_after`` table writes and start it again on the same input.

    Returns the result tables as stored after the second run.
    """
    target = target or scratch_path(spark, "analytics_rerun")
    runs.rerun_after_stop(spark, tables, target, stop_after)
    return runs.stored_results(spark, target)


def publish_refresh(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Publish the six result tables of all symbols and report the rows each holds."""
    target = target or scratch_path(spark, "publish")
    runs.publish(ind.all_indicators(daily_rows(spark, tables)), target)
    return runs.stored_row_counts(spark, target)


def jdbc_result_write(spark: SparkSession, tables: str, url: str | None = None, table: str = "daily_summary",
                      properties: dict | None = None) -> DataFrame:
    """Write the daily summary of all symbols to a database table and read it back.

    Without a ``url`` a local session uses an embedded in-memory Derby
    database inside the Spark JVM; a cluster must name a shared database.
    """
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("a JDBC url is required outside local mode")
        name = scratch_path(spark, "derby").rsplit("/", 1)[-1]
        url = f"jdbc:derby:memory:{name};create=true"
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", **(properties or {})}
    runs.write_jdbc(daily_rows(spark, tables), url, table, properties)
    return runs.read_jdbc(spark, url, table, properties)


# -- incremental runs ---------------------------------------------------------

def _cut(spark: SparkSession, tables: str, cut):
    """The given cut, or a data-derived one: the time about 90% of the lines had arrived by."""
    return cut if cut is not None else inc.approx_received_quantile(raw_lines(spark, tables), 0.9)


def bar_store_build(spark: SparkSession, tables: str, cut=None, target: str | None = None) -> DataFrame:
    """Build the typed bar store in two runs, up to ``cut`` and after it; returns its contents."""
    target = target or scratch_path(spark, "bar_store")
    cut = _cut(spark, tables, cut)
    raw = raw_lines(spark, tables)
    inc.extend_bar_store(spark, raw, target, until=cut)
    inc.extend_bar_store(spark, raw, target)
    return inc.read_bar_store(spark, target)


def incremental_bar_refresh(spark: SparkSession, tables: str, cut=None, target: str | None = None) -> DataFrame:
    """Run on lines received up to ``cut``, then refresh with the rest; returns the stored results."""
    target = target or scratch_path(spark, "incremental")
    cut = _cut(spark, tables, cut)
    raw = raw_lines(spark, tables)
    merged = ins.merge_instruments(registry(spark, tables), lists(spark, tables))
    inc.initial_run(spark, raw, merged, target, until=cut)
    inc.refresh(spark, raw, target)
    return inc.stored_indicators(spark, target)


def constituent_list_refresh(spark: SparkSession, tables: str, list_date=None, cut=None, target: str | None = None) -> DataFrame:
    """Run on constituent lists up to ``list_date`` and lines up to ``cut``, then take in the rest of both.

    Companies listed later enter the stored registry and results with their full
    history.  By default the last list is left for the second run, and no line is.
    """
    target = target or scratch_path(spark, "list_refresh")
    raw, published = raw_lines(spark, tables), lists(spark, tables)
    if list_date is None:
        dates = published.select("list_date").distinct().orderBy(F.desc("list_date")).limit(2).collect()
        list_date = dates[1][0] if len(dates) == 2 else None
    earlier = published.where(F.lit(False) if list_date is None else F.col("list_date") <= F.lit(list_date).cast("date"))
    known = ins.merge_instruments(registry(spark, tables), earlier)
    inc.initial_run(spark, raw, known, target, until=cut, list_date=earlier.agg(F.max("list_date")).first()[0])
    inc.refresh(spark, raw, target, published)
    return inc.stored_indicators(spark, target)


def daily_summary_upsert(spark: SparkSession, tables: str, cut=None, target: str | None = None) -> DataFrame:
    """Store the daily summary of lines up to ``cut``, merge in the recomputation over all lines."""
    target = target or scratch_path(spark, "daily_upsert")
    cut = _cut(spark, tables, cut)
    raw = raw_lines(spark, tables)
    early = d.daily_summary(parse_minute_bars(inc.received_between(raw, until=cut)))
    store.replace_history(early, target)
    inc.upsert_daily_summary(spark, target, d.daily_summary(parse_minute_bars(raw)))
    return store.read_table(spark, target).select(*d.DAILY_COLUMNS)
