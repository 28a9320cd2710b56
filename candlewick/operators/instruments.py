"""Instrument registry: constituent lists, the insert-if-free merge, and symbol filters.

The registry holds one row per instrument with a unique ``symbol`` and a
unique ``isin_code``.  New constituent rows are inserted in list order unless
their symbol or ISIN is already taken by a stored row or by an earlier
inserted row; a rejected row blocks nothing.  That rule is order dependent,
so the merge runs in rounds, each a handful of distributed aggregates and
anti joins: in every round the rows that come first for both their symbol and
their ISIN among the undecided rows are certainly inserted, and every
undecided row that shares a key with them is certainly rejected.  The
earliest undecided row always qualifies, so each round makes progress; on
real lists one or two rounds decide everything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.daily import DAILY_SUMMARY_SQL
from candlewick.session import cut_lineage
from candlewick.sources.bars import PARSED_BARS_SQL

INSTRUMENT_FIELDS = ("company_name", "industry", "symbol", "series", "isin_code")
REGISTRY_COLUMNS = ("id", *INSTRUMENT_FIELDS)

# Header names of the published constituent CSV and the columns they become.
CONSTITUENT_HEADER = {
    "Company Name": "company_name",
    "Industry": "industry",
    "Symbol": "symbol",
    "Series": "series",
    "ISIN Code": "isin_code",
}


def read_constituent_csv(spark, path: str, list_date=None) -> DataFrame:
    """Read a constituent CSV as instrument rows with their position in the file.

    Values are kept as text exactly as written.  ``row_no`` increases with
    the position in the file (file splits are numbered in order).
    """
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    missing = [h for h in CONSTITUENT_HEADER if h not in raw.columns]
    if missing:
        raise ValueError(f"constituent list lacks columns {missing}")
    out = raw.select(
        F.monotonically_increasing_id().alias("row_no"),
        *[F.col(f"`{h}`").alias(c) for h, c in CONSTITUENT_HEADER.items()],
    )
    if list_date is not None:
        out = out.select(F.lit(list_date).cast("date").alias("list_date"), "*")
    return out


def constituent_snapshot(lists: DataFrame, list_date=None) -> DataFrame:
    """One snapshot of the constituent lists, in file order; the latest when no date is given."""
    missing = [c for c in INSTRUMENT_FIELDS if c not in lists.columns]
    if missing:
        raise ValueError(f"constituent rows lack columns {missing}")
    if list_date is None:
        latest = lists.agg(F.max("list_date").alias("list_date"))
        chosen = lists.join(F.broadcast(latest), "list_date")  # one row: size is fixed
    else:
        chosen = lists.where(F.col("list_date") == F.lit(list_date).cast("date"))
    return chosen.select("row_no", *INSTRUMENT_FIELDS).orderBy("row_no")


def _complete(df: DataFrame):
    cond = F.lit(True)
    for c in INSTRUMENT_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return cond


_ORDER_TYPE = "struct<list_date:date,row_no:bigint>"


def _order() -> F.Column:
    return F.struct(F.col("list_date"), F.col("row_no"))


def accepted_instruments(existing: DataFrame, lists: DataFrame) -> DataFrame:
    """The constituent rows the merge inserts: ``list_date, row_no`` and the five fields.

    Every round decides at least the first undecided row, so the loop ends.
    """
    ordered = lists.where(_complete(lists)).select("list_date", "row_no", *INSTRUMENT_FIELDS)
    # Only the first row of each (symbol, isin) pair can ever be inserted: any
    # later row with the same pair finds its symbol taken by then.
    firsts = ordered.groupBy("symbol", "isin_code").agg(
        F.min_by(F.struct("list_date", "row_no", "company_name", "industry", "series"), _order()).alias("r")
    ).select("r.list_date", "r.row_no", "r.company_name", "r.industry", "symbol", "r.series", "isin_code")
    taken_symbols = existing.select("symbol")
    taken_isins = existing.select("isin_code")
    undecided = cut_lineage(
        firsts.join(taken_symbols, "symbol", "left_anti").join(taken_isins, "isin_code", "left_anti")
        .withColumn("ord", _order())
    )
    accepted = []
    while not undecided.isEmpty():
        first_by_symbol = undecided.groupBy("symbol").agg(F.min("ord").alias("first_s"))
        first_by_isin = undecided.groupBy("isin_code").agg(F.min("ord").alias("first_i"))
        winners = cut_lineage(
            undecided.join(first_by_symbol, "symbol").join(first_by_isin, "isin_code")
            .where((F.col("ord") == F.col("first_s")) & (F.col("ord") == F.col("first_i")))
            .drop("first_s", "first_i")
        )
        accepted.append(winners)
        undecided = cut_lineage(
            undecided.join(winners.select("symbol"), "symbol", "left_anti")
            .join(winners.select("isin_code"), "isin_code", "left_anti")
        )
    cols = ["list_date", "row_no", *INSTRUMENT_FIELDS]
    if not accepted:
        return firsts.select(*cols).limit(0)
    out = accepted[0].select(*cols)
    for part in accepted[1:]:
        out = out.unionByName(part.select(*cols))
    return out


def assign_ids(accepted: DataFrame, start_after: int) -> DataFrame:
    """Give accepted rows consecutive ids above ``start_after`` in list order.

    Rows are numbered within their snapshot (one window partition per list
    date), and each snapshot is offset by the rows of earlier snapshots; the
    offsets come from a table with one row per list date.
    """
    per_date = accepted.groupBy("list_date").agg(F.count(F.lit(1)).alias("n"))
    offsets = per_date.select(
        "list_date",
        F.coalesce(
            F.sum("n").over(Window.orderBy("list_date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("offset"),
    )
    numbered = accepted.withColumn("rn", F.row_number().over(Window.partitionBy("list_date").orderBy("row_no")))
    return numbered.join(offsets, "list_date").select(
        (F.lit(int(start_after)) + F.col("offset") + F.col("rn")).cast("bigint").alias("id"),
        *INSTRUMENT_FIELDS,
        "list_date",
        "row_no",
    )


def merge_instruments(existing: DataFrame, lists: DataFrame) -> DataFrame:
    """The registry after replaying all constituent lists: stored rows plus inserted rows.

    Stored rows never change.  Inserted rows get new ids above the largest
    stored id.  Merging the same lists again inserts nothing.
    """
    max_id = existing.agg(F.max("id")).first()[0] or 0
    new_rows = assign_ids(accepted_instruments(existing, lists), max_id)
    return existing.select(*REGISTRY_COLUMNS).unionByName(new_rows.select(*REGISTRY_COLUMNS))


def instrument_conflicts(existing: DataFrame, lists: DataFrame, accepted: DataFrame | None = None) -> DataFrame:
    """Constituent rows the merge rejects, each copy counted, with the first reason that applies.

    Reasons: ``null_field``; ``symbol_taken`` by a stored row or an earlier
    inserted row; ``isin_taken`` likewise.  A reason is decided once per
    distinct row and joined back to every copy, so copies stay spread over
    the tasks that read them; of an inserted row's copies all but one (the one
    with the smallest row id) are reported.
    """
    if accepted is None:
        accepted = accepted_instruments(existing, lists)
    ord_ = _order().cast(_ORDER_TYPE)
    keys = ["list_date", "row_no"]
    distinct_rows = lists.select(*keys, *INSTRUMENT_FIELDS).dropDuplicates(keys)
    # Holders of each symbol and ISIN: stored rows hold them from the start.
    no_ord = F.lit(None).cast(_ORDER_TYPE)
    sym_holder = existing.select("symbol", F.lit(True).alias("s_stored"), no_ord.alias("s_ord")).unionByName(
        accepted.select("symbol", F.lit(False).alias("s_stored"), ord_.alias("s_ord"))
    )
    isin_holder = existing.select("isin_code", F.lit(True).alias("i_stored"), no_ord.alias("i_ord")).unionByName(
        accepted.select("isin_code", F.lit(False).alias("i_stored"), ord_.alias("i_ord"))
    )
    decided = (
        distinct_rows.join(accepted.select(*keys, F.lit(True).alias("accepted")), keys, "left")
        .join(sym_holder, "symbol", "left")
        .join(isin_holder, "isin_code", "left")
        .withColumn("ord", ord_)
    )
    symbol_taken = F.col("s_stored") | (F.col("s_ord") <= F.col("ord"))
    isin_taken = F.col("i_stored") | (F.col("i_ord") <= F.col("ord"))
    reason = (
        F.when(~_complete(decided), F.lit("null_field"))
        .when(F.coalesce(symbol_taken, F.lit(False)), F.lit("symbol_taken"))
        .when(F.coalesce(isin_taken, F.lit(False)), F.lit("isin_taken"))
    )
    reasons = decided.select(*keys, F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"), reason.alias("reason"))
    copies = lists.select(*keys, "symbol", "isin_code").withColumn("_rid", F.monotonically_increasing_id())
    tagged = copies.join(reasons, keys)
    kept_copy = tagged.where("accepted").groupBy(*keys).agg(F.min("_rid").alias("_rid"))
    rejected = tagged.join(kept_copy, [*keys, "_rid"], "left_anti")
    return rejected.select("list_date", "row_no", "symbol", "isin_code", "reason")


# -- symbol filters over parsed bars ------------------------------------------

def listed_bars(bars: DataFrame, registry: DataFrame) -> DataFrame:
    """Bars whose symbol is registered (exact match); a semi join never duplicates a bar.

    The registry side is small; Spark broadcasts it when its size is below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
    """
    return bars.join(registry.select("symbol"), "symbol", "left_semi")


def unlisted_symbol_report(bars: DataFrame, registry: DataFrame) -> DataFrame:
    """Symbols with bars but no registry row (``unlisted``) and registry symbols without bars (``no_bars``)."""
    counts = bars.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"))
    reg = registry.select("symbol", F.lit(True).alias("registered")).distinct()
    both = counts.join(reg, "symbol", "full_outer")
    return both.where(F.col("registered").isNull() | F.col("bars").isNull()).select(
        "symbol",
        F.when(F.col("registered").isNull(), F.lit("unlisted")).otherwise(F.lit("no_bars")).alias("status"),
        F.coalesce(F.col("bars"), F.lit(0)).cast("bigint").alias("bars"),
    )


def select_symbols(bars: DataFrame, symbols: Sequence[str] | None = None, n: int = 1) -> DataFrame:
    """All bars of chosen symbols, ordered by symbol then time (NULL times last).

    Chosen are the listed ``symbols`` if given, else the ``n`` smallest symbols
    in binary order; the top-n is a partial top-k per task, never a full sort.
    """
    if symbols is not None:
        chosen_bars = bars.where(F.col("symbol").isin(list(symbols)))
    else:
        chosen = bars.select("symbol").where(F.col("symbol").isNotNull()).distinct().orderBy("symbol").limit(int(n))
        chosen_bars = bars.join(chosen, "symbol", "left_semi")
    return chosen_bars.orderBy(F.col("symbol"), F.col("datetime").asc_nulls_last())


def enrich_daily(daily: DataFrame, registry: DataFrame) -> DataFrame:
    """Daily rows of registered symbols with company name, industry and ISIN attached."""
    return daily.join(registry.select("symbol", "company_name", "industry", "isin_code"), "symbol")


# DuckDB statement of the merge as a literal replay: walk the rows in list
# order, carrying the sets of taken symbols and ISINs.
_REPLAY_SQL = """
WITH RECURSIVE src AS (
  SELECT row_number() OVER (ORDER BY list_date, row_no) AS k, * FROM constituent_lists
),
reg AS (SELECT coalesce(list(symbol), []) AS syms, coalesce(list(isin_code), []) AS isins FROM stock_registry),
walk(k, syms, isins, accepted, reason) AS (
  SELECT 0::BIGINT, syms, isins, NULL::BOOLEAN, NULL::VARCHAR FROM reg
  UNION ALL
  SELECT k, CASE WHEN reason IS NULL THEN list_append(syms, symbol) ELSE syms END,
            CASE WHEN reason IS NULL THEN list_append(isins, isin_code) ELSE isins END,
            reason IS NULL, reason
  FROM (
    SELECT s.k, s.symbol, s.isin_code, w.syms, w.isins,
           CASE WHEN s.company_name IS NULL OR s.industry IS NULL OR s.symbol IS NULL
                     OR s.series IS NULL OR s.isin_code IS NULL THEN 'null_field'
                WHEN list_contains(w.syms, s.symbol) THEN 'symbol_taken'
                WHEN list_contains(w.isins, s.isin_code) THEN 'isin_taken' END AS reason
    FROM walk w JOIN src s ON s.k = w.k + 1
  )
)
"""

INSTRUMENT_MERGE_SQL = _REPLAY_SQL + """
SELECT id, company_name, industry, symbol, series, isin_code FROM stock_registry
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stock_registry) + row_number() OVER (ORDER BY s.k) AS id,
       s.company_name, s.industry, s.symbol, s.series, s.isin_code
FROM walk w JOIN src s USING (k) WHERE w.accepted
"""

INSTRUMENT_CONFLICT_REPORT_SQL = _REPLAY_SQL + """
SELECT s.list_date, s.row_no, s.symbol, s.isin_code, w.reason
FROM walk w JOIN src s USING (k) WHERE NOT w.accepted
"""

INSTRUMENT_LIST_LOAD_SQL = """
SELECT row_no, company_name, industry, symbol, series, isin_code FROM constituent_lists
WHERE list_date = (SELECT max(list_date) FROM constituent_lists)
"""

LISTED_BARS_SQL = f"""
SELECT * FROM ({PARSED_BARS_SQL}) b WHERE b.symbol IN (SELECT symbol FROM stock_registry)
"""

SYMBOL_SUBSET_SQL = f"""
SELECT * FROM ({PARSED_BARS_SQL}) b
WHERE b.symbol IN (SELECT DISTINCT symbol FROM ({PARSED_BARS_SQL}) WHERE symbol IS NOT NULL ORDER BY symbol LIMIT 1)
"""

UNLISTED_SYMBOL_REPORT_SQL = f"""
WITH c AS (SELECT symbol, count(*) AS n FROM ({PARSED_BARS_SQL}) GROUP BY symbol)
SELECT symbol, 'unlisted' AS status, n::BIGINT AS bars FROM c WHERE symbol NOT IN (SELECT symbol FROM stock_registry)
UNION ALL
SELECT DISTINCT symbol, 'no_bars', 0::BIGINT FROM stock_registry WHERE symbol NOT IN (SELECT symbol FROM c)
"""

DAILY_SUMMARY_ENRICHED_SQL = f"""
SELECT d.*, r.company_name, r.industry, r.isin_code
FROM ({DAILY_SUMMARY_SQL}) d JOIN stock_registry r ON r.symbol = d.symbol
"""
