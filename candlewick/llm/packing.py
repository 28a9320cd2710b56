"""Pack token sequences of equal length with little padding, by minimum bin slack.

Documents are cut into full windows and one remainder each.  Which remainders
share a window depends on their lengths alone, so the plan is made from a
histogram with one entry per length.  For the longest remainder left, a subset
sum over the other lengths (a bitset of reachable fills) finds the set that
leaves the least slack, and that pattern is used as often as the counts allow.
Documents then take the places of their length by rank, in Spark.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.common import map_batches, text_rows, written
from candlewick.llm.tokens import encoder

WINDOW = 2048
RANK_SHARES = 1024


def best_fill(counts: Counter, room: int) -> Counter:
    """The multiset of available lengths whose sum comes closest to ``room`` without passing it."""
    reached, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        available, group = min(counts[length], room // length), 1
        while available > 0:
            times = min(group, available)
            steps.append((length, times, reached))
            reached |= (reached << (length * times)) & within
            available -= times
            group *= 2
        if reached >> room & 1:
            break
    fill, chosen = reached.bit_length() - 1, Counter()
    for length, times, before in reversed(steps):
        if not before >> fill & 1:
            chosen[length] += times
            fill -= length * times
    return chosen


def plan_windows(counts: dict[int, int], window: int = WINDOW) -> list[tuple[int, Counter]]:
    """Patterns of piece lengths and how many windows use each; together they place every piece.

    Each pattern uses up a length or leaves fewer of it than the pattern takes,
    so the number of patterns depends on ``window``, not on the number of pieces.
    """
    left, plan = Counter({n: c for n, c in counts.items() if c > 0}), []
    while left:
        longest = max(left)
        pattern = best_fill(left - Counter([longest]), window - longest) + Counter([longest])
        times = min(left[n] // m for n, m in pattern.items())
        plan.append((times, pattern))
        left -= Counter({n: m * times for n, m in pattern.items()})
    return plan


def _places(plan: list[tuple[int, Counter]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length, which ranks go to which windows: length, from, to, a window, first window, offset."""
    used, rows, sequence = Counter(), [], 0
    for times, pattern in plan:
        offset = 0
        for length, each in sorted(pattern.items(), reverse=True):
            rows.append((length, used[length], used[length] + each * times, each, sequence, offset))
            used[length] += each * times
            offset += length * each
        sequence += times
    return rows


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document's ids: full windows first, then what is left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, texts in text_rows(batch):
                rows = []
                for key, ids in zip(keys, encoder(tokenizer).encode(texts, end_id)):
                    for at in range(0, len(ids), 4 * window):
                        part = ids[at : at + 4 * window]
                        row = (key, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4)
                        rows.append((*row, memoryview(part).cast("I").tolist()) if with_ids else row)
                kinds = [pa.int64()] * 5 + [pa.list_(pa.int32())] * with_ids
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    names = [field.split()[0] for field in schema.split(", ")]
    return map_batches(docs.select("doc_id", "text"), run, schema)


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Place the ids of every row of ``docs`` (doc_id, text) in sequences of at most ``window`` ids.

    Returns one row per piece: where it starts in its document, its length and
    checksum, its document's number of ids, and its sequence and offset there;
    ``with_ids`` adds the ids.  Pieces fill a sequence from 0 without gaps;
    only the end of a sequence needs padding.  ``end_id`` closes every document,
    so a NULL or empty text still has one id.  Rows that repeat a doc_id are
    documents of their own.  Other columns are ignored, and an empty table gives
    no rows.
    """
    pieces = written(cut_documents(docs, tokenizer, end_id, window, with_ids), "pieces").withColumn(
        "share", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_SHARES))
    )
    shares = written(pieces.groupBy("length", "share").count(), "piece-counts")
    lengths = dict(shares.groupBy("length").agg(F.sum("count")).collect())  # at most one row per length up to the window
    earlier = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    ranks = written(
        shares.select("length", "share", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("earlier")), "piece-ranks"
    )
    places = docs.sparkSession.createDataFrame(
        _places(plan_windows(lengths, window)),
        "length long, rank_from long, rank_to long, each long, first_sequence long, first_offset long",
    )
    in_share = Window.partitionBy("length", "share").orderBy("doc_id", "start")
    rank = F.col("earlier") + F.row_number().over(in_share) - 1
    ranked = pieces.join(ranks, ["length", "share"]).withColumn("rank", rank).alias("p")
    place = F.broadcast(places).alias("q")  # its size depends on the window alone
    at = F.col("rank") - F.col("rank_from")
    return ranked.join(
        place, F.expr("p.length = q.length AND rank >= rank_from AND rank < rank_to")
    ).select(
        "doc_id",
        "start",
        "p.length",
        "ids_crc32",
        "doc_tokens",
        (F.col("first_sequence") + F.floor(at / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + at % F.col("each") * F.col("p.length")).alias("offset"),
        *(["ids"] if with_ids else []),
    )
