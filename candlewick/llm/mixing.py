"""Mix document sources to target weights by weighted sampling without replacement.

Each source gets a target number of words.  Whole epochs of the source come
first; the fraction left over is drawn by exponential keys (``-ln(u) / weight``,
smallest first, after Efraimidis and Spirakis), so better documents are likelier
to be repeated.  The running sum over keys is split: keys fall into ordered
slices, slice totals give the sum up to each slice, and only the one slice per
source that holds the cut is sorted row by row.  A source holding most rows is
therefore never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.common import written

SLICES = 4096
WORD = r"[^\x20\x09-\x0D]+"
SIGNS = r"[#*$%&|<>!]"

MIX_TARGETS_SQL = r"""
WITH RECURSIVE sizes AS (
  SELECT source, sum(len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')))::DOUBLE AS s
  FROM documents GROUP BY source
), ranked AS (
  SELECT source, s, [3, 1, 2][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS w FROM sizes
), ordered AS (
  SELECT *, row_number() OVER (ORDER BY 2 * s / w, source NULLS LAST) AS k FROM ranked
), fill AS (
  SELECT 0 AS k, 1.5 * (SELECT sum(s) FROM ordered) AS left_over, (SELECT sum(w) FROM ordered)::DOUBLE AS weights,
         NULL::VARCHAR AS source, NULL::DOUBLE AS target
  UNION ALL
  SELECT o.k, f.left_over - least(2 * o.s, f.left_over * o.w / f.weights), f.weights - o.w,
         o.source, least(2 * o.s, f.left_over * o.w / f.weights)
  FROM fill f JOIN ordered o ON o.k = f.k + 1
)
SELECT source, target FROM fill WHERE k > 0
"""


def word_count(text: Column | str = "text") -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(c, F.lit(WORD)), F.lit(0)).cast("long")


def text_weight(text: Column | str = "text") -> Column:
    """Quality weight between 0.2 and 1: falls with the share of signs that prose rarely needs."""
    c = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    share = F.regexp_count(c, F.lit(SIGNS)) / F.greatest(F.length(c), F.lit(1))
    return 0.2 + 0.8 * F.exp(-20 * share)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: float) -> DataFrame:
    """Target words per source, from one row per source (``source``, ``source_size``).

    Sources ordered by code point, NULL last, take ``weights`` in turn and share
    ``share`` times all words.  No target passes ``repeats`` times its source;
    what it gives up goes to the others by weight.  Sources fill up in order of
    size per weight, so one pass over that order finds the level of the rest.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))
    cap = repeats * F.col("source_size")
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onward)
    filled = F.col("cap") <= F.col("level") * F.col("weight")
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", cap.cast("double"))
        .withColumn("level", level)
        .withColumn("place", F.row_number().over(order))
        .withColumn("rest", F.min(F.when(~filled, F.struct("place", "level"))).over(everything)["level"])
        .select("source", "source_size", F.when(filled, F.col("cap")).otherwise(F.col("rest") * F.col("weight")).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    repeats: float = 2,
    quality: Column | None = None,
    seed: int = 7,
) -> DataFrame:
    """Words taken of every document: its size times the number of times the mix uses it.

    ``docs`` needs doc_id, source and text.  A NULL text has size 0 and is never
    taken; documents without a source form a source of their own.  The same
    input and seed give the same mix.  Documents are taken whole: the last one
    drawn is taken when that brings the source nearer its target.  Repeated rows
    are separate documents.  An empty table gives an empty result.
    """
    return _drawn(docs, weights, share, repeats, quality, seed).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * (F.col("epochs") + F.col("extra").cast("long"))).alias("taken"),
    )


def draw_key(quality: Column | None = None, seed: int = 7) -> Column:
    """The exponential key of a document, by its doc_id and weight; the smallest keys of a source are drawn first."""
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(uniform) / (text_weight() if quality is None else quality)


def _drawn(
    docs: DataFrame, weights: tuple[float, ...], share: float, repeats: float, quality: Column | None, seed: int
) -> DataFrame:
    """Size and key of every document, the whole ``epochs`` of its source, and whether it is drawn once more (``extra``)."""
    rows = written(
        docs.select("doc_id", "source", word_count().alias("size"), draw_key(quality, seed).alias("key")).withColumn(
            "slice", F.floor((1 - F.exp(-F.col("key"))) * SLICES).cast("int")
        ),
        "mix-sizes",
    )
    slices = written(rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "mix-slices")
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, share, repeats)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    up_to = Window.partitionBy("same").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    source = F.struct("source").alias("same")  # a struct of a NULL compares as equal
    plan = written(
        slices.select(source, "slice", "slice_size")
        .join(targets.withColumn("same", F.struct("source")).drop("source"), "same")
        .withColumn("epochs", epochs.cast("long"))
        .withColumn("before", F.coalesce(F.sum("slice_size").over(up_to), F.lit(0)))
        .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size") - F.col("before"))
        .drop("before"),
        "mix-plan",
    )
    placed = rows.select("doc_id", source, "slice", "size", "key").join(plan, ["same", "slice"])
    cut = (F.col("budget") > 0) & (F.col("budget") < F.col("slice_size"))
    in_order = Window.partitionBy("same", "slice").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    drawn_before = F.coalesce(F.sum("size").over(in_order), F.lit(0))
    whole = placed.where(~cut).withColumn("extra", (F.col("budget") >= F.col("slice_size")) & (F.col("budget") > 0))
    partly = placed.where(cut).withColumn("extra", drawn_before + F.col("size") / 2 <= F.col("budget"))
    return whole.unionByName(partly)


def repeat_by_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    repeats: float = 2,
    quality: Column | None = None,
    seed: int = 7,
) -> DataFrame:
    """Every row of ``docs`` as often as :func:`mix_sources` uses it, with all its columns.

    A source draws its documents in order of their keys, so the last one drawn
    tells which of the others are.  That is one row per source, and the texts
    stay where they are.  Rows without a doc_id are left out; rows that share
    doc_id, source and key are drawn together.
    """
    drawn = _drawn(docs, weights, share, repeats, quality, seed).where("size > 0")
    place = F.when(F.col("extra"), F.struct("key", "doc_id"))
    cuts = written(drawn.groupBy("same").agg(F.max("epochs").alias("epochs"), F.max(place).alias("last")), "mix-cuts")
    rows = docs.where(F.col("doc_id").isNotNull() & F.col("text").rlike(WORD)).select(
        F.struct(*docs.columns).alias("row"),
        F.struct("source").alias("same"),
        F.struct(draw_key(quality, seed).alias("key"), "doc_id").alias("place"),
    )
    times = F.col("epochs") + F.coalesce(F.col("place") <= F.col("last"), F.lit(False)).cast("long")
    uses = F.explode(F.array_repeat(F.lit(0), times.cast("int")))
    return rows.join(cuts, "same").select("row", uses).select("row.*")
