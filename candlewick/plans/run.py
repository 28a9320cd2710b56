"""The end-to-end analytics run and its publishing steps.

One run: replay the constituent lists into the instrument registry, parse the
minute bars, keep bars of registered symbols, roll them up to daily rows,
compute all five indicators in one window pass, and publish the registry and
six result tables into a result store, each replacing its previous contents.
Row counts are taken from the committed files, whose footers hold them, so tasks
that were repeated during a write never count twice.

The run is a sequence of steps, each ending in one table write; a caller may
stop after any step.  Starting again on the same input yields the state of one
clean run: the registry merge is idempotent (merging the same lists again
inserts nothing and ids are deterministic), and every result table is fully
replaced.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators import daily as d
from candlewick.operators import indicators as ind
from candlewick.operators import instruments as ins
from candlewick.sources import store
from candlewick.sources import tables as t
from candlewick.sources.bars import parse_minute_bars

# Result tables of a run and their columns, in publishing order.
RESULT_TABLES = {
    "daily_summary": list(d.DAILY_COLUMNS),
    "moving_average": ["symbol", "date", "moving_average", "period"],
    "rsi": ["symbol", "date", "rsi", "period"],
    "bollinger_bands": ["symbol", "date", "bollinger_upper", "bollinger_lower"],
    "atr": ["symbol", "date", "atr", "period"],
    "obv": ["symbol", "date", "obv"],
}
PERIODS = {"moving_average": 50, "rsi": 14, "atr": 14}
REGISTRY_TABLE = "registry"
WIDE_TABLE = "indicators"
AUDIT_TABLE = "row_audit"


def result_projection(wide: DataFrame, table: str, keep: Sequence[str] = ()) -> DataFrame:
    """One result table's columns from the wide indicator rows, followed by those named in ``keep``."""
    cols = []
    for c in RESULT_TABLES[table]:
        if c == "period":
            cols.append(F.lit(PERIODS[table]).cast("int").alias("period"))
        else:
            cols.append(F.col(c))
    return wide.select(*cols, *keep)


def publish(wide: DataFrame, target: str) -> None:
    """Write the six result tables from the wide rows, replacing earlier contents.

    The wide rows are stored first, so they are computed once.
    """
    store.replace_table(wide, f"{target}/{WIDE_TABLE}")
    wide = store.read_table(wide.sparkSession, f"{target}/{WIDE_TABLE}")
    for table in RESULT_TABLES:
        store.replace_table(result_projection(wide, table), f"{target}/{table}")


def row_counts(frames: dict[str, DataFrame], name: str) -> DataFrame:
    """Rows of each frame, by its name in column ``name``; for stored tables only file footers are read."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias(name), "rows") for stage, df in frames.items()]
    return reduce(DataFrame.unionByName, counts)


def stored_row_counts(spark: SparkSession, target: str) -> DataFrame:
    """Rows held by each result table after publishing, read back from the store."""
    return row_counts({table: store.read_table(spark, f"{target}/{table}") for table in RESULT_TABLES}, "table_name")


@dataclass
class AnalyticsRun:
    """One analytics run from a folder of input tables into a result store folder."""

    spark: SparkSession
    tables: str
    target: str

    def registry_source(self) -> DataFrame:
        """The registry to merge into: the store's if a run committed one, else the input table."""
        path = f"{self.target}/{REGISTRY_TABLE}"
        if store.open_for_update(self.spark, path):
            return store.read_table(self.spark, path)
        return t.read_table(self.spark, self.tables, t.STOCK_REGISTRY)

    def steps(self) -> Iterator[str]:
        """Run step by step; yields the name of each table right after it is written."""
        spark = self.spark
        lists = t.read_table(spark, self.tables, t.CONSTITUENT_LISTS)
        store.replace_safely(ins.merge_instruments(self.registry_source(), lists), f"{self.target}/{REGISTRY_TABLE}")
        yield REGISTRY_TABLE

        # The wide rows are written once; the six result tables are column-pruned
        # reads of that table, so the bars are scanned and aggregated only once.
        store.replace_table(ind.all_indicators(d.daily_summary(self.listed_bars())), f"{self.target}/{WIDE_TABLE}")
        wide = store.read_table(spark, f"{self.target}/{WIDE_TABLE}")
        self.wide = wide
        yield WIDE_TABLE
        for table in RESULT_TABLES:
            store.replace_table(result_projection(wide, table), f"{self.target}/{table}")
            yield table

        store.replace_table(self.audit(), f"{self.target}/{AUDIT_TABLE}")
        yield AUDIT_TABLE

    def listed_bars(self) -> DataFrame:
        """Parsed bars of registered symbols.

        They are joined with the registry as stored: its file size lets Spark
        broadcast it under the broadcast threshold, so the bars are filtered where
        they are read instead of being shuffled by symbol.
        """
        bars = parse_minute_bars(t.read_lines(self.spark, self.tables))
        return ins.listed_bars(bars, store.read_table(self.spark, f"{self.target}/{REGISTRY_TABLE}"))

    def audit(self) -> DataFrame:
        """Rows of every stage and their total.  Bars are counted by one narrow scan of their file names."""
        stages = {
            "constituent_rows": t.read_table(self.spark, self.tables, t.CONSTITUENT_LISTS),
            "registry": store.read_table(self.spark, f"{self.target}/{REGISTRY_TABLE}"),
            "bars": self.listed_bars(),
        } | {table: store.read_table(self.spark, f"{self.target}/{table}") for table in RESULT_TABLES}
        counts = row_counts(stages, "stage")
        return counts.rollup("stage").agg(F.sum("rows").alias("rows")).select(F.coalesce("stage", F.lit("total")).alias("stage"), "rows")

    def run(self) -> DataFrame:
        for _ in self.steps():
            pass
        return self.wide


def analytics_run(spark: SparkSession, tables: str, target: str) -> DataFrame:
    """Run everything and return the daily rows with all indicators of registered symbols."""
    return AnalyticsRun(spark, tables, target).run()


def run_row_audit(spark: SparkSession, tables: str, target: str) -> DataFrame:
    r = AnalyticsRun(spark, tables, target)
    r.run()
    return store.read_table(spark, f"{target}/{AUDIT_TABLE}")


def rerun_after_stop(spark: SparkSession, tables: str, target: str, stop_after: int) -> DataFrame:
    """Stop a run after ``stop_after`` table writes, then run again from the start."""
    first = AnalyticsRun(spark, tables, target).steps()
    for _, _step in zip(range(stop_after), first):
        pass
    first.close()
    return AnalyticsRun(spark, tables, target).run()


def stored_results(spark: SparkSession, target: str) -> DataFrame:
    """The six stored result tables joined back into wide rows."""
    wide = store.read_table(spark, f"{target}/daily_summary")
    for table, cols in RESULT_TABLES.items():
        if table == "daily_summary":
            continue
        keep = [c for c in cols if c not in ("symbol", "date", "period")]
        wide = wide.join(store.read_table(spark, f"{target}/{table}").select("symbol", "date", *keep), ["symbol", "date"], "left")
    return wide.select(*ind.ALL_INDICATOR_COLUMNS)


# -- JDBC -------------------------------------------------------------------

def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, string_type: str = "VARCHAR(1024)") -> None:
    """Replace a database table with ``df`` in one write holding all rows.

    The table is created when missing; string columns get ``string_type``
    rather than the driver's default large-object type.
    """
    props = dict(properties or {})
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    writer = df.write.mode("overwrite")
    if strings:
        writer = writer.option("createTableColumnTypes", ", ".join(f"{c} {string_type}" for c in strings))
    for k, v in props.items():
        writer = writer.option(k, v)
    writer.jdbc(url, table, properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


# DuckDB statements of the run's results over the input tables.
def _registered(sql: str) -> str:
    from candlewick.operators.instruments import INSTRUMENT_MERGE_SQL

    return f"SELECT * FROM ({sql}) x WHERE x.symbol IN (SELECT symbol FROM ({INSTRUMENT_MERGE_SQL}))"


def _analytics_run_sql() -> str:
    return _registered(ind.ALL_INDICATORS_SQL)


def _row_audit_sql() -> str:
    from candlewick.operators.instruments import INSTRUMENT_MERGE_SQL
    from candlewick.sources.bars import PARSED_BARS_SQL

    daily = f"(SELECT count(*) FROM ({_registered(d.DAILY_SUMMARY_SQL)}))"
    counts = [
        ("constituent_rows", "(SELECT count(*) FROM constituent_lists)"),
        ("registry", f"(SELECT count(*) FROM ({INSTRUMENT_MERGE_SQL}))"),
        ("bars", f"(SELECT count(*) FROM ({_registered(PARSED_BARS_SQL)}))"),
        *[(table, daily) for table in RESULT_TABLES],
    ]
    parts = [f"SELECT '{s}' AS stage, CAST({q} AS BIGINT) AS rows" for s, q in counts]
    body = " UNION ALL ".join(parts)
    return f"SELECT * FROM ({body}) UNION ALL SELECT 'total', CAST(sum(rows) AS BIGINT) FROM ({body})"


def _publish_refresh_sql() -> str:
    parts = [f"SELECT '{table}' AS table_name, count(*)::BIGINT AS rows FROM ({d.DAILY_SUMMARY_SQL})" for table in RESULT_TABLES]
    return " UNION ALL ".join(parts)


ANALYTICS_RUN_SQL = _analytics_run_sql()
ROW_AUDIT_SQL = _row_audit_sql()
PUBLISH_REFRESH_SQL = _publish_refresh_sql()
