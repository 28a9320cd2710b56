"""History of the constituent lists: membership changes, renames and attribute versions.

Snapshots are compared with the previous list date present.  The list of
snapshot dates has one row per download (a few a year), so the table that
pairs each date with its predecessor is tiny; everything keyed by symbol or
ISIN is joined and windowed per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ("company_name", "industry", "symbol", "series")


def previous_list_dates(lists: DataFrame) -> DataFrame:
    """``list_date, prev_date`` for every snapshot date (NULL for the earliest).

    The window runs over distinct snapshot dates only, one row per download.
    """
    dates = lists.select("list_date").distinct()
    return dates.select("list_date", F.lag("list_date").over(Window.orderBy("list_date")).alias("prev_date"))


def constituent_changes(lists: DataFrame) -> DataFrame:
    """Symbols added to or removed from the list against the previous snapshot."""
    members = lists.where(F.col("symbol").isNotNull()).select("list_date", "symbol").distinct()
    pairs = previous_list_dates(lists).where(F.col("prev_date").isNotNull())
    current = members.join(pairs, "list_date")  # members of every list that has a predecessor
    added = current.join(
        members.withColumnRenamed("list_date", "prev_date"), ["prev_date", "symbol"], "left_anti"
    ).select("list_date", "symbol", F.lit("added").alias("change"))
    earlier = members.withColumnRenamed("list_date", "prev_date").join(pairs, "prev_date")
    removed = earlier.join(members, ["list_date", "symbol"], "left_anti").select(
        "list_date", "symbol", F.lit("removed").alias("change")
    )
    return added.unionByName(removed)


def first_row_per_isin(lists: DataFrame) -> DataFrame:
    """Per ISIN and list date, the row that comes first in the file."""
    return (
        lists.where(F.col("isin_code").isNotNull())
        .groupBy("isin_code", "list_date")
        .agg(F.min_by(F.struct(*ATTRIBUTES), "row_no").alias("a"))
        .select("isin_code", "list_date", "a.*")
    )


def instrument_attribute_history(lists: DataFrame) -> DataFrame:
    """Versions of each ISIN's name, industry, symbol and series with validity dates.

    A new version starts when any attribute differs (NULLs equal) from the
    ISIN's previous appearance; dates where the ISIN is absent do not split a
    version.  ``valid_to`` is the start of the next version.
    """
    rows = first_row_per_isin(lists)
    w = Window.partitionBy("isin_code").orderBy("list_date")
    changed = F.lit(False)
    for a in ATTRIBUTES:
        changed = changed | ~F.col(a).eqNullSafe(F.lag(a).over(w))
    first = F.lag("list_date").over(w).isNull()
    starts = rows.withColumn("new_version", first | changed).where("new_version")
    return starts.select(
        "isin_code",
        F.col("list_date").alias("valid_from"),
        F.lead("list_date").over(w).alias("valid_to"),
        *ATTRIBUTES,
    ).select("isin_code", "valid_from", "valid_to", "company_name", "industry", "symbol", "series")


def symbol_rename_map(lists: DataFrame) -> DataFrame:
    """Symbol changes of an ISIN against its previous appearance in the lists."""
    rows = first_row_per_isin(lists.where(F.col("symbol").isNotNull()))
    w = Window.partitionBy("isin_code").orderBy("list_date")
    return (
        rows.select("isin_code", "list_date", F.lag("symbol").over(w).alias("old_symbol"), F.col("symbol").alias("new_symbol"))
        .where(F.col("old_symbol").isNotNull() & (F.col("old_symbol") != F.col("new_symbol")))
    )


# DuckDB statements over the constituent_lists view.
CONSTITUENT_CHANGES_SQL = """
WITH m AS (SELECT DISTINCT list_date, symbol FROM constituent_lists WHERE symbol IS NOT NULL),
d AS (SELECT list_date, lag(list_date) OVER (ORDER BY list_date) AS prev_date
      FROM (SELECT DISTINCT list_date FROM constituent_lists))
SELECT d.list_date, m.symbol, 'added' AS change FROM d JOIN m ON m.list_date = d.list_date
WHERE d.prev_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM m p WHERE p.list_date = d.prev_date AND p.symbol = m.symbol)
UNION ALL
SELECT d.list_date, m.symbol, 'removed' FROM d JOIN m ON m.list_date = d.prev_date
WHERE NOT EXISTS (SELECT 1 FROM m c WHERE c.list_date = d.list_date AND c.symbol = m.symbol)
"""

_FIRST_ROWS_SQL = """
SELECT isin_code, list_date, company_name, industry, symbol, series FROM constituent_lists
WHERE isin_code IS NOT NULL {extra}
QUALIFY row_number() OVER (PARTITION BY isin_code, list_date ORDER BY row_no) = 1
"""

INSTRUMENT_ATTRIBUTE_HISTORY_SQL = f"""
WITH r AS ({_FIRST_ROWS_SQL.format(extra='')}),
f AS (
  SELECT *, lag(company_name) OVER w AS pc, lag(industry) OVER w AS pi, lag(symbol) OVER w AS ps,
            lag(series) OVER w AS pse, lag(list_date) OVER w AS pd
  FROM r WINDOW w AS (PARTITION BY isin_code ORDER BY list_date)
),
s AS (
  SELECT * FROM f WHERE pd IS NULL OR company_name IS DISTINCT FROM pc OR industry IS DISTINCT FROM pi
                        OR symbol IS DISTINCT FROM ps OR series IS DISTINCT FROM pse
)
SELECT isin_code, list_date AS valid_from, lead(list_date) OVER (PARTITION BY isin_code ORDER BY list_date) AS valid_to,
       company_name, industry, symbol, series
FROM s
"""

SYMBOL_RENAME_MAP_SQL = f"""
SELECT * FROM (
  SELECT isin_code, list_date, lag(symbol) OVER (PARTITION BY isin_code ORDER BY list_date) AS old_symbol,
         symbol AS new_symbol
  FROM ({_FIRST_ROWS_SQL.format(extra='AND symbol IS NOT NULL')})
) WHERE old_symbol IS NOT NULL AND old_symbol <> new_symbol
"""
