"""Incremental runs: extend a typed bar store and refresh results with newly received lines.

Store layout below one folder:

``bars``
    Typed bars partitioned by batch and month of the bar date.  ``bars_batches``
    names the finished batches and the largest ``received_at`` of each.  A batch
    that stopped half way is not read, and the next one takes its place.
``daily_summary``, ``moving_average``, ``rsi``, ``bollinger_bands``, ``atr``, ``obv``, ``indicators``
    Results partitioned by year and by a hash bucket of the symbol.
``recent``
    The last daily rows of every symbol, as many as the longest indicator frame
    reaches back, with the running volume.  New days start from them, so their
    symbols' history is neither read nor rewritten.
``progress``
    One row: the largest ``received_at``, the last list date and the largest
    instrument id whose effects are in the results.  Written last, so a refresh
    that stopped part way is simply redone.

A refresh recomputes every (symbol, date) that received a line from all of that
day's stored bars (partition pruning reads only the touched months), and all
days of newly registered symbols.  From each symbol's first recomputed day on,
previous close and indicators are computed anew.  A late line for an old day
therefore changes that day and every later row whose windows or running volume
include it, exactly as a full recomputation would, and earlier years stay as
they are.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.indicators import MOVING_AVERAGE_PERIOD, running, series_window, signed_volume
from candlewick.operators import daily as d
from candlewick.operators import indicators as ind
from candlewick.operators import instruments as ins
from candlewick.plans.run import REGISTRY_TABLE, RESULT_TABLES, result_projection
from candlewick.session import cut_lineage
from candlewick.sources import store
from candlewick.sources.bars import BAR_COLUMNS, BAR_SCHEMA, parse_minute_bars

BARS = "bars"
INDICATORS = "indicators"
PROGRESS = "progress"
PROGRESS_SCHEMA = "watermark timestamp_ntz, list_date date, last_id long"
RECENT = "recent"
# Rows before a day that its indicators look at; the moving average reaches back furthest.
RECENT_ROWS = MOVING_AVERAGE_PERIOD
RECENT_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume", "obv")
_EPOCH = datetime(1970, 1, 1)


# -- typed bar store ----------------------------------------------------------

BATCH, MONTH = "batch", "month"
MONTH_SCHEMA = T.StructType([*BAR_SCHEMA.fields, T.StructField(MONTH, T.DateType())])
BAR_STORE_SCHEMA = T.StructType([*BAR_SCHEMA.fields, T.StructField(BATCH, T.IntegerType()), T.StructField(MONTH, T.DateType())])
BATCHES_SCHEMA = "batch int, received_until timestamp_ntz"


def bar_month(date_col: str = "date"):
    return F.trunc(F.col(date_col), "month")


def read_bar_store(spark: SparkSession, path: str, with_month: bool = False) -> DataFrame:
    finished, _ = finished_batches(spark, path)
    df = spark.read.schema(BAR_STORE_SCHEMA).parquet(path).where(F.col(BATCH) <= finished)
    return df.select(*BAR_COLUMNS, *([MONTH] if with_month else []))


def finished_batches(spark: SparkSession, path: str) -> tuple[int, datetime | None]:
    """Number of the last finished batch (0 without one) and the largest ``received_at`` stored."""
    batches = f"{path}_batches"
    if not store.table_complete(spark, batches):
        return 0, None
    last = spark.read.schema(BATCHES_SCHEMA).parquet(batches).agg(F.max(BATCH), F.max("received_until")).first()
    return last[0] or 0, last[1]


def received_between(raw: DataFrame, after=None, until=None) -> DataFrame:
    """Raw lines with ``after < received_at <= until`` (either bound optional)."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col("received_at") > F.lit(after).cast("timestamp_ntz"))
    if until is not None:
        cond = cond & (F.col("received_at") <= F.lit(until).cast("timestamp_ntz"))
    return raw.where(cond)


def extend_bar_store(spark: SparkSession, raw: DataFrame, path: str, until=None) -> int:
    """Add parsed lines received after the last finished batch (and up to ``until``).

    Returns the number of lines added.  Lines are written once, gathered by
    month, where a large month is split over several tasks.
    """
    finished, after = finished_batches(spark, path)
    batch = f"{path}/{BATCH}={finished + 1}"
    rows = parse_minute_bars(received_between(raw, after, until)).withColumn(MONTH, bar_month())
    rows.hint("rebalance", F.col(MONTH)).write.mode("overwrite").partitionBy(MONTH).parquet(batch)
    added, last = spark.read.schema(MONTH_SCHEMA).parquet(batch).agg(F.count(F.lit(1)), F.max("received_at")).first()
    if added:
        done = spark.createDataFrame([(finished + 1, last)], BATCHES_SCHEMA)
        done.coalesce(1).write.mode("append").parquet(f"{path}_batches")
    return added


def approx_received_quantile(raw: DataFrame, q: float = 0.9):
    """A time that about ``q`` of the lines were received by; a data-derived cut."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col("received_at"))
    row = raw.agg(F.percentile_approx(micros, q, 10_000).alias("m")).select(
        F.timestamp_add("MICROSECOND", F.col("m"), F.lit(_EPOCH).cast("timestamp_ntz")).alias("t")
    ).first()
    return row["t"]


# -- results ------------------------------------------------------------------

def write_progress(spark: SparkSession, target: str, watermark, list_date, last_id) -> None:
    marks = spark.createDataFrame([(watermark, list_date, last_id)], PROGRESS_SCHEMA)
    store.replace_safely(marks.coalesce(1), f"{target}/{PROGRESS}")


def read_progress(spark: SparkSession, target: str, mark: str = "watermark"):
    """One of the stored marks: ``watermark``, ``list_date`` or ``last_id``; None before the first run."""
    path = f"{target}/{PROGRESS}"
    if not store.open_for_update(spark, path):
        return None
    return store.read_table(spark, path).first()[mark]


def newest(rows: DataFrame, count: int = RECENT_ROWS) -> DataFrame:
    """The last ``count`` daily rows of every symbol; ``age`` is 1 for the newest."""
    age = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("date")))
    return rows.select(*RECENT_COLUMNS, age.alias("age")).where(F.col("age") <= count)


def _result_tables(wide: DataFrame) -> dict[str, DataFrame]:
    """The wide rows and their six projections."""
    return {INDICATORS: wide.select(*ind.ALL_INDICATOR_COLUMNS)} | {t: result_projection(wide, t) for t in RESULT_TABLES}


def initial_run(spark: SparkSession, raw: DataFrame, registry: DataFrame, target: str, until=None, list_date=None) -> None:
    """Build the store from lines received up to ``until`` (all lines when None).

    ``list_date`` is the date of the last constituent list merged into ``registry``.
    """
    store.replace_table(cut_lineage(registry), f"{target}/{REGISTRY_TABLE}")
    extend_bar_store(spark, raw, f"{target}/{BARS}", until)
    bars = read_bar_store(spark, f"{target}/{BARS}")
    stored_registry = store.read_table(spark, f"{target}/{REGISTRY_TABLE}")
    # The wide rows are computed and gathered once; the other tables are narrow reads of them.
    store.replace_history(ind.all_indicators(d.daily_summary(ins.listed_bars(bars, stored_registry))), f"{target}/{INDICATORS}")
    wide = stored_indicators(spark, target)
    for table in RESULT_TABLES:
        store.replace_history(result_projection(wide, table), f"{target}/{table}", gathered=True)
    store.replace_table(newest(wide).drop("age"), f"{target}/{RECENT}", bucketed=True)
    mark = bars.agg(F.max("received_at")).first()[0]
    write_progress(spark, target, mark, list_date, stored_registry.agg(F.max("id")).first()[0])


def take_in_lists(spark: SparkSession, lists: DataFrame, target: str):
    """Merge constituent lists after the last one taken in into the stored registry; returns the last list date.

    Stored instruments keep their rows and ids.
    """
    done = read_progress(spark, target, "list_date")
    later = lists if done is None else lists.where(F.col("list_date") > F.lit(done))
    last = later.agg(F.max("list_date")).first()[0]
    if last is None:
        return done
    path = f"{target}/{REGISTRY_TABLE}"
    store.replace_safely(ins.merge_instruments(store.read_table(spark, path), later), path)
    return last


def _days_to_compute(spark: SparkSession, target: str, new: DataFrame) -> DataFrame:
    """Daily bars of all days with new lines, and of the whole history of newly registered symbols."""
    last_id = F.lit(read_progress(spark, target, "last_id") or 0)
    registry = store.read_table(spark, f"{target}/{REGISTRY_TABLE}")
    touched = cut_lineage(
        ins.listed_bars(new.where(F.col("datetime").isNotNull()), registry.where(F.col("id") <= last_id))
        .select("symbol", "date").distinct()
    )
    bars = read_bar_store(spark, f"{target}/{BARS}", with_month=True)
    # A literal filter on the partition column: only the touched months are read.
    months = store.partition_values(touched.select(bar_month().alias(MONTH)), MONTH)
    needed = bars.where(F.col(MONTH).isin(months)).join(touched, ["symbol", "date"], "left_semi").select(*BAR_COLUMNS)
    added = registry.where(F.col("id") > last_id)
    if not added.isEmpty():
        needed = needed.unionByName(ins.listed_bars(bars, added).select(*BAR_COLUMNS))
    return cut_lineage(d.ohlcv(d.timed_bars(needed), ["symbol", "date"]))


def recompute(days: DataFrame, recent: DataFrame, history_of: Callable[[DataFrame], DataFrame],
              with_indicators: bool = True) -> tuple[DataFrame, DataFrame]:
    """Rows from each symbol's first day in ``days`` on, and the rows before it that they build on.

    They are wide rows, or daily ones without the indicators.  ``recent`` holds the last stored rows of every symbol, and ``history_of``
    gives all stored rows of at least the symbols in the frame it is called with.
    Of the rows, those whose daily values are new or may have moved are
    ``changed``, and those of symbols with stored rows from that day on ``late``.
    """
    last = recent.groupBy("symbol").agg(F.max("date").alias("last"))
    starts = cut_lineage(
        days.groupBy("symbol").agg(F.min("date").alias("start")).join(last, "symbol", "left")
        .select("symbol", "start", F.coalesce(F.col("last") >= F.col("start"), F.lit(False)).alias("late"))
    )
    # Only symbols with a day before their newest one need their stored history.
    late = starts.where("late")
    history = history_of(late).join(late, "symbol")
    earlier = recent.join(starts.where("NOT late"), "symbol").select(*RECENT_COLUMNS).unionByName(
        history.where("date < start").select(*RECENT_COLUMNS)
    )
    before = cut_lineage(newest(earlier, RECENT_ROWS if with_indicators else 1))
    later = history.where("date >= start").join(days, ["symbol", "date"], "left_anti")
    bar = ["symbol", "date", "open", "high", "low", "close", "volume"]
    # The row before the first new one carries the running volume; those before it add nothing.
    carried = F.when(F.col("age") == 1, F.col("obv")).otherwise(F.lit(0.0))
    series = before.select(*bar, carried.alias("carried")).unionByName(
        later.select(*bar).unionByName(days.select(*bar, F.lit(True).alias("new")), allowMissingColumns=True), allowMissingColumns=True
    )
    # A new row moves the previous close of the row after it.
    changed = F.coalesce("new", F.lag("new").over(series_window()), F.lit(False)).alias("changed")
    obv = F.sum(F.coalesce("carried", signed_volume(), F.lit(0.0))).over(running())
    daily, keep = d.with_changes(series), ["carried", changed]
    rows = ind.all_indicators(daily, obv, keep) if with_indicators else daily.select(*d.DAILY_COLUMNS, *keep)
    return rows.where(F.col("carried").isNull()).drop("carried").join(starts.select("symbol", "late"), "symbol"), before


def refresh(spark: SparkSession, raw: DataFrame, target: str, lists: DataFrame | None = None) -> int:
    """Apply lines and constituent lists that came after the stored marks; returns the lines applied.

    A symbol that a new list registers appears with its whole history.
    """
    done = read_progress(spark, target)
    for table in (INDICATORS, RECENT, REGISTRY_TABLE, *RESULT_TABLES):
        store.open_for_update(spark, f"{target}/{table}")
    extend_bar_store(spark, raw, f"{target}/{BARS}")
    list_date = read_progress(spark, target, "list_date") if lists is None else take_in_lists(spark, lists, target)
    new = received_between(read_bar_store(spark, f"{target}/{BARS}"), done)
    applied, mark = new.agg(F.count(F.lit(1)), F.max("received_at")).first()
    days = _days_to_compute(spark, target, new)
    if not days.isEmpty():
        def history_of(symbols: DataFrame) -> DataFrame:
            return store.read_buckets(spark, f"{target}/{INDICATORS}", symbols.select(store.bucket_of("symbol").alias(store.BUCKET)))

        wide, before = recompute(days, store.read_table(spark, f"{target}/{RECENT}"), history_of)
        wide = cut_lineage(store.with_parts(wide))
        changed = wide.groupBy("symbol").agg(F.min("date").alias("start"))
        stored = store.read_table(spark, f"{target}/{INDICATORS}").where(store.in_parts_of(wide)).join(changed, "symbol", "left")
        kept = stored.where(F.col("start").isNull() | (F.col("date") < F.col("start")))
        parts = kept.select(*ind.ALL_INDICATOR_COLUMNS).unionByName(wide.select(*ind.ALL_INDICATOR_COLUMNS))
        parts = cut_lineage(store.gather_parts(parts))
        for table, df in _result_tables(parts).items():
            store.replace_safely(store.with_parts(df), f"{target}/{table}", gathered=True)
        buckets = wide.select(store.BUCKET)
        others = store.read_buckets(spark, f"{target}/{RECENT}", buckets).join(changed, "symbol", "left_anti")
        last = newest(before.select(*RECENT_COLUMNS).unionByName(wide.select(*RECENT_COLUMNS))).drop("age")
        store.replace_buckets(others.select(*RECENT_COLUMNS).unionByName(last), f"{target}/{RECENT}")
    last_id = store.read_table(spark, f"{target}/{REGISTRY_TABLE}").agg(F.max("id")).first()[0]
    write_progress(spark, target, mark or done, list_date, last_id)
    return applied


def stored_indicators(spark: SparkSession, target: str) -> DataFrame:
    return store.read_table(spark, f"{target}/{INDICATORS}").select(*ind.ALL_INDICATOR_COLUMNS)


# -- keyed upsert of a daily summary table --------------------------------------

def upsert_daily_summary(spark: SparkSession, path: str, recomputed: DataFrame) -> DataFrame:
    """Merge recomputed daily rows into a stored daily summary table keyed by (symbol, date).

    Rows whose values changed are replaced and new keys inserted; no stored
    key is deleted.  Only years and buckets holding a changed or new key are rewritten.
    Returns the changed and new rows.
    """
    store.open_for_update(spark, path)
    stored = store.read_table(spark, path).select(*d.DAILY_COLUMNS, F.lit(True).alias("_stored"))
    value_cols = [c for c in d.DAILY_COLUMNS if c not in ("symbol", "date")]
    joined = recomputed.alias("n").join(stored.alias("o"), ["symbol", "date"], "left")
    same = F.lit(True)
    for c in value_cols:
        same = same & F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
    is_new = F.col("o._stored").isNull()
    changed = cut_lineage(
        joined.where(is_new | ~same).select("symbol", "date", *[F.col(f"n.{c}").alias(c) for c in value_cols])
    )
    if changed.isEmpty():
        return changed
    touched = store.read_table(spark, path).where(store.in_parts_of(store.with_parts(changed)))
    kept = touched.join(changed.select("symbol", "date"), ["symbol", "date"], "left_anti")
    store.replace_safely(store.with_parts(kept.select(*d.DAILY_COLUMNS).unionByName(changed.select(*d.DAILY_COLUMNS))), path)
    return changed
