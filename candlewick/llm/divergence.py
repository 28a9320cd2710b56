"""Audit of how the sources of a language differ in their words.

A term's share in a source is compared with its share in another source, or in
the whole language, by a chi-square term in whole numbers.  The comparison
depends only on how often the term occurs on both sides, so terms are gathered
into cells of equal counts, every cell is evaluated once, and terms are looked
up again only for the cells that reach the report.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.common import written

# Terms are runs of ASCII letters and of all characters beyond ASCII; this is what lies between them.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

# The audit as one DuckDB statement that looks at every term in every source.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
),
grp AS (SELECT DISTINCT lang, source FROM docs),
kept AS (
  SELECT lang, term FROM (SELECT lang, unnest(list_distinct(terms)) AS term FROM docs) GROUP BY ALL HAVING count(*) >= 3
),
found AS (SELECT lang, source, term, count(*) AS n FROM (SELECT lang, source, unnest(terms) AS term FROM docs) GROUP BY ALL),
here AS (
  SELECT lang, source, term, coalesce(n, 0)::HUGEINT AS n
  FROM grp JOIN kept USING (lang) LEFT JOIN found USING (lang, source, term)
),
p AS (
  SELECT lang, source, term, n,
         1 + (1000000000 * (n + 1)) // (sum(n) OVER g + count(*) OVER g) AS p
  FROM here WINDOW g AS (PARTITION BY lang, source)
),
whole AS (
  SELECT lang, term, 1 + (1000000000 * (n + 1)) // (sum(n) OVER l + count(*) OVER l) AS q
  FROM (SELECT lang, term, sum(n)::HUGEINT AS n FROM here GROUP BY ALL) WINDOW l AS (PARTITION BY lang)
),
rows AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
         coalesce((SELECT sum((x.p - y.p) * (x.p - y.p) // y.p) FROM p x JOIN p y USING (lang, term)
                   WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0)::BIGINT AS value
  FROM grp a JOIN grp b ON a.lang = b.lang AND a.source <> b.source
  UNION ALL
  SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT FROM p JOIN whole USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM rows QUALIFY part = 'pair' OR rank <= 200
"""


def _lower_ascii(text: Column) -> Column:
    all_ascii = F.length(text) == F.octet_length(text)
    return F.when(all_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, documents``: occurrences of every term and the documents that hold it."""
    terms = F.sort_array(F.split(_lower_ascii(F.coalesce("text", F.lit(""))), BETWEEN))
    # Equal terms of a document lie side by side, so the first of each can be told from its neighbour.
    # The outer form spares a filter on the array's size, for which every text would be split once more.
    listed = docs.select("lang", "source", terms.alias("terms")).select("*", F.posexplode_outer("terms").alias("at", "term"))
    first = (F.col("at") == 0) | (F.get("terms", F.col("at") - 1) != F.col("term"))
    return listed.where("term <> ''").select("lang", "source", "term", first.alias("first")).groupBy("lang", "source", "term").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("first"), 1)).alias("documents")
    )


def _share(n: str, total: str, terms: str = "vocabulary") -> Column:
    """Smoothed share of a term in billionths, from 1.  Decimals keep products of large counts exact."""
    return F.expr(
        f"1 + (1000000000BD * (CAST({n} AS DECIMAL(20, 0)) + 1)) div CAST({total} + {terms} AS DECIMAL(20, 0))"
    )


def _divergence(share: Column | str, expected: Column | str) -> Column:
    return F.call_function("div", (F.col(share) - F.col(expected)) * (F.col(share) - F.col(expected)), F.col(expected))


def _term_cells(kept: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The ``top`` most over-represented terms of each group, ranked by cells of equal counts."""
    places = kept.select("lang", "term", "total", F.inline("counts"))
    cells = places.groupBy("lang", "source", "n", "total").agg(F.count(F.lit(1)).alias("terms"))
    valued = written(
        cells.join(groups, ["lang", "source"])
        .select("*", _share("n", "group_total").alias("p"), _share("total", "lang_total").alias("q"))
        .where("p > q")
        .select("lang", "source", "n", "total", "terms", _divergence("p", "q").alias("value")),
        "term-cells",
    )
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # Every value has a term at least, so the first values suffice for as many ranks.
    values = (
        valued.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= top)
        .withColumn("before", F.coalesce(F.sum("terms").over(best.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .where(F.col("before") < top)
        .select("lang", "source", "value", "before")
    )
    chosen = valued.join(values, ["lang", "source", "value"]).select("lang", "source", "n", "total", "value", "before")
    tied = Window.partitionBy("lang", "source", "value").orderBy("term")
    return (
        places.join(chosen, ["lang", "source", "n", "total"])
        .withColumn("place", F.row_number().over(tied)).where(F.col("place") <= top)
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value",
                (F.col("before") + F.col("place")).cast("int").alias("rank"))
        .where(F.col("rank") <= top)
    )


def _pair_cells(kept: DataFrame) -> DataFrame:
    """``lang, source, item, n, m, terms``: terms found ``n`` times in one source and ``m`` times in a later one.

    Only terms that both sources hold are paired.  A term that one side lacks is
    counted with that side's terms, from which the shared ones are taken off.
    """
    # Terms with the same counts everywhere need to be paired only once.
    alike = kept.groupBy("lang", "counts").agg(F.count(F.lit(1)).alias("terms"))
    one = alike.select("lang", "counts", "terms", F.inline("counts").alias("source", "n"))
    both = one.select("lang", "terms", "source", "n", F.inline("counts").alias("item", "m")).where("source < item")
    shared = both.groupBy("lang", "source", "item", "n", "m").agg(F.sum("terms").alias("terms"))
    parts = F.expr(
        "inline(array(struct(n, m, terms), struct(n, 0L AS m, -terms AS terms), "
        "struct(0L AS n, m, -terms AS terms), struct(0L AS n, 0L AS m, terms)))"
    )
    return shared.select("lang", "source", "item", parts.alias("n", "m", "terms"))


def _own_cells(kept: DataFrame, pairs: DataFrame) -> DataFrame:
    """The cells of :func:`_pair_cells` as if no two sources shared a term."""
    own = kept.select("lang", F.inline("counts")).groupBy("lang", "source", "n").agg(F.count(F.lit(1)).alias("terms"))
    here = pairs.select("lang", "source", "item").join(own, ["lang", "source"])
    there = pairs.select("lang", "source", "item").join(own.withColumnRenamed("source", "item"), ["lang", "item"])
    either = here.select("lang", "source", "item", "n", F.lit(0).cast("long").alias("m"), "terms").unionByName(
        there.select("lang", "source", "item", F.lit(0).cast("long").alias("n"), F.col("n").alias("m"), "terms")
    )
    parts = F.expr("inline(array(struct(n, m, terms), struct(0L AS n, 0L AS m, -terms AS terms)))")
    none = pairs.select("lang", "source", "item", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("m"),
                        F.col("vocabulary").alias("terms"))
    return either.select("lang", "source", "item", parts.alias("n", "m", "terms")).unionByName(none)


def _source_pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Every source of a language against every other one, over all kept terms."""
    others = groups.select("lang", F.col("source").alias("item"), F.col("group_total").alias("item_total"))
    pairs = groups.join(others, "lang").where("source < item")
    keys = ["lang", "source", "item"]
    cells = _pair_cells(kept).unionByName(_own_cells(kept, pairs)).groupBy(*keys, "n", "m").agg(F.sum("terms").alias("terms"))
    valued = (
        cells.where("terms > 0").join(pairs, keys)
        .select(*keys, "terms", _share("n", "group_total").alias("p"), _share("m", "item_total").alias("q"))
        .select(*keys, *[(F.col("terms").cast("decimal(19,0)") * _divergence(a, b)).alias(a) for a, b in ("pq", "qp")])
    )
    totals = valued.groupBy(*keys).agg(F.sum("p").cast("long").alias("there"), F.sum("q").cast("long").alias("back"))
    both_ways = F.expr(
        "inline(array(struct(source, item, coalesce(there, 0) AS value), "
        "struct(item AS source, source AS item, coalesce(back, 0) AS value)))"
    )
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (
        pairs.select(*keys).join(totals, keys, "left")
        .select("lang", both_ways).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
        .withColumn("rank", F.row_number().over(ranked))
    )


def source_divergence(docs: DataFrame, min_documents: int = 3, top: int = 200) -> DataFrame:
    """How far the sources of each language lie apart, and which terms set each source off.

    ``docs`` has ``lang``, ``source`` and ``text``; NULLs count as empty, other
    columns are ignored and every row is a document, also a repeated one.  A
    language's terms are those in at least ``min_documents`` of its documents.
    Returns ``lang, source, part, item, value, rank``: part ``pair`` ranks all
    other sources by their divergence from this one (0 without terms), part
    ``term`` the ``top`` terms more frequent here than in the language.  Ties
    rank by the item's UTF-8 bytes.  An empty table gives an empty result.
    """
    rows = docs.select(
        F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text"
    )
    kept = written(
        term_counts(rows).groupBy("lang", "term").agg(
            F.sum("n").alias("total"),
            F.sum("documents").alias("documents"),
            F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"),
        ).where(F.col("documents") >= min_documents).drop("documents"),
        "terms",
    )
    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"), F.sum("total").alias("lang_total"))
    sources = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("group_total"))
    groups = written(
        rows.select("lang", "source").distinct().join(languages, "lang", "left").join(sources, ["lang", "source"], "left")
        .na.fill(0, ["vocabulary", "lang_total", "group_total"]),
        "sources",
    )
    return _source_pairs(kept, groups).unionByName(_term_cells(kept, groups, top))
