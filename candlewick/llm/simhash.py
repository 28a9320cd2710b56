"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Comparing all fingerprints is out of the question, so each 64-bit fingerprint is
embedded as 32 counts: the bits set in each 2-bit segment.  The Manhattan
distance of two count vectors never exceeds the number of differing bits.  The
segments form blocks; two vectors within distance d agree on all but d blocks at
most, so fingerprints meet in a grid whose cells are the counts of every choice
of (blocks - d) blocks.  Within a cell, pairs must pass the Manhattan bound and
then the exact bit count.

Only distinct fingerprints are compared, and a task reports links only where
they join groups not yet joined, so thousands of near copies give thousands of
links, not millions.  Crowded cells are cut into parts that are compared two by
two in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import map_batches, text_rows, words_of, written
from candlewick.llm.components import components

SEED = 42
EVEN_BITS = np.uint64(0x5555555555555555)
SEGMENTS = 32
CROWDED = 20_000  # about as many fingerprints of a cell are compared in one task
SAMPLED = 64  # one fingerprint in so many serves to find crowded cells
UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
TO_LOWER = bytes.maketrans(UPPER, LOWER)


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """SimHash of a text: each bit is 1 if set in over half the hashes of its word shingles.

    Repeated shingles count each time.  A text with fewer words than a shingle
    is one shingle; a text without words has fingerprint 0.
    """
    words = words_of(text.translate(TO_LOWER)) if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(first, last)), np.uint64, len(last))
    totals = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        totals += np.unpackbits(hashes[start : start + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(totals * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in text_rows(batch):
                bits = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(bits)], ["doc_id", "fingerprint"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, fingerprint long")


def segment_counts(bits: np.ndarray) -> np.ndarray:
    """The 32 counts of set bits per 2-bit segment, each in its own 2 bits."""
    return bits - ((bits >> np.uint64(1)) & EVEN_BITS)


def manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Manhattan distance of packed counts; counts 1 and 2 differ in both bits but by one."""
    x = a ^ b
    return np.bitwise_count(x) - np.bitwise_count(x & (x >> np.uint64(1)) & EVEN_BITS)


def grid_blocks(distance: int, rows: int) -> int:
    """How many blocks the segments form, so that a cell of the grid holds few unrelated fingerprints.

    Two random segments have equal counts with probability 3/8.  Any number
    above ``distance`` finds every pair; more blocks mean more cells a row.
    """
    blocks = distance + 2
    while blocks < SEGMENTS and rows * 0.375 ** (SEGMENTS * (blocks - distance) / blocks) > 64:
        blocks += 1
    return blocks


def _cells(bits: np.ndarray, distance: int, blocks: int) -> np.ndarray:
    """One row of cell numbers per fingerprint, a column for each choice of blocks that agree."""
    counts = segment_counts(bits)
    edges = [2 * (SEGMENTS * i // blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    out = []
    for number, chosen in enumerate(combinations(masks, blocks - distance)):
        mixed = ((counts & np.uint64(sum(chosen))) + np.uint64(number + 1)) * np.uint64(0x9E3779B97F4A7C15)
        out.append((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9))
    return np.stack(out, axis=1).view(np.int64)


class _Groups:
    """Union-find over the fingerprints that have a link within one task."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        parent = self.parent
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def _near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    """Which pairs differ in ``distance`` bits at most: the Manhattan bound first, then the exact count."""
    near = manhattan(segment_counts(a), segment_counts(b)) <= distance
    near[near] = np.bitwise_count((a ^ b)[near]) <= distance
    return near


def _tree_links(bits: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """A tree of links for each connected group of one cell.

    A fingerprint leaves the search once reached, so a dense group costs about
    its size, not its square.
    """
    left = np.ones(len(bits), bool)
    for seed in range(len(bits)):
        queue = [seed] if left[seed] else []
        left[seed] = False
        while queue:
            at = queue.pop()
            rest = np.flatnonzero(left)
            found = rest[_near(bits[rest], bits[at], distance)]
            left[found] = False
            queue.extend(found.tolist())
            yield from ((int(bits[at]), int(other)) for other in bits[found])


def _links(cell: np.ndarray, bits: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links within runs of equal ``cell``: all short runs at once, step by step, and long runs one by one."""
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    sizes = np.diff(np.r_[starts, len(cell)])
    for start, size in zip(starts[sizes > 256], sizes[sizes > 256]):
        yield from _tree_links(bits[start : start + size], distance)
    end = np.repeat(starts + sizes, sizes)
    at, step = np.flatnonzero(np.repeat(sizes <= 256, sizes)), 1
    while len(at := at[at + step < end[at]]):
        near = at[_near(bits[at], bits[at + step], distance)]
        yield from zip(bits[near].tolist(), bits[near + step].tolist())
        step += 1


def _compare(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links of a partition sorted by cell, each reported only if it joins two groups of this partition."""
    groups, cell, bits = _Groups(), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def joined(upto: int) -> pa.RecordBatch:
        found = _links(cell[:upto], bits[:upto].view(np.uint64), distance) if upto else ()
        pairs = np.array([pair for pair in found if groups.join(*pair)], np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["node", "other"])

    for batch in batches:
        cell = np.concatenate([cell, batch.column(0).to_numpy(zero_copy_only=False)])
        bits = np.concatenate([bits, batch.column(1).to_numpy(zero_copy_only=False)])
        last = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last run may go on in the next batch
        yield joined(last)
        cell, bits = cell[last:], bits[last:]
    yield joined(len(cell))


def near_links(distinct: DataFrame, distance: int = 4) -> DataFrame:
    """Links (``node, other``) that connect all fingerprints within ``distance`` bits, without listing every pair."""
    blocks = grid_blocks(distance, distinct.count())

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False)
            cells = _cells(bits.view(np.uint64), distance, blocks)
            each = np.repeat(bits, cells.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(cells.ravel()), pa.array(each)], ["cell", "fingerprint"])

    def in_cells(rows: DataFrame) -> DataFrame:
        return map_batches(rows.select("fingerprint"), spread, "cell long, fingerprint long")

    sampled = in_cells(distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(SAMPLED)) == 0))
    parts = F.ceil(F.col("count") * SAMPLED / CROWDED).cast("int")
    crowded = written(sampled.groupBy("cell").count().select("cell", parts.alias("parts")).where("parts > 1"), "crowded-cells")
    part = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("parts")).cast("int")
    meets = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("parts"), F.lit(1)) - 1))
    pair = F.when(
        F.col("parts").isNotNull(), F.xxhash64("cell", F.least("part", "meets"), F.greatest("part", "meets"))
    ).otherwise(F.col("cell"))
    cells = (
        in_cells(distinct)
        .join(crowded, "cell", "left")
        .withColumn("part", part)
        .withColumn("meets", meets)
        .select(pair.alias("cell"), "fingerprint")
    )
    in_order = cells.repartition("cell").sortWithinPartitions("cell")
    return map_batches(in_order, lambda batches: _compare(batches, distance), "node long, other long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest doc_id reachable over such links, the
    document's own included.  A NULL or wordless text has fingerprint 0 and is
    linked like any other.  Repeated rows share a component; rows with a NULL
    doc_id are linked but name no component.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    rows = written(fingerprints(docs, shingle), "fingerprints")
    distinct = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    linked = written(
        components(near_links(distinct, distance)).join(distinct, F.col("node") == F.col("fingerprint")), "linked-fingerprints"
    )
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    reached = linked.join(smallest, "component").select("fingerprint", "smallest")
    classes = written(
        distinct.join(reached, "fingerprint", "left").select(
            "fingerprint", F.coalesce("smallest", "first").alias("component_id")
        ),
        "fingerprint-classes",
    )
    return rows.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id, and all their columns."""
    found = near_duplicates(docs, shingle, distance).where("doc_id <> component_id")
    gone = written(found.select("doc_id"), "near-copies")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
