"""Find passages that documents share, whole or nearly, by compact windows.

The tokens of a text are its five-word shingles.  Under one hash function the
Cartesian tree over the tokens' hashes groups all stretches that have the same
smallest token; a node that can hold a passage is a compact window.  Where the
windows of several functions overlap by a passage, all passages in the overlap
share the whole signature of smallest tokens.

Texts without a window in common with another are set aside first.  The others
are candidates where they agree under three functions at once.  The nine functions
form a square, and the threes are its twelve lines: rows, columns and wrapped
diagonals.  Any five functions hold one, so passages that agree under five meet.

Of the texts that share a signature, all are compared with the first.  Where that
leaves some of them unconnected, more of them are compared with all others, four
times as many each time, so an unlike first text hides no pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.common import map_batches, text_rows, words_of, written
from candlewick.llm.components import components
from candlewick.llm.mixing import word_count

SHINGLE = 5
PASSAGE_WORDS = 50
SIMILARITY = 0.8
SIDE = 3
FUNCTIONS = SIDE * SIDE
MIXERS = np.random.default_rng(1).integers(1 << 63, size=FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
ROWS = [[SIDE * row + place for place in range(SIDE)] for row in range(SIDE)]
SLOPES = [[SIDE * row + (row * slope + start) % SIDE for row in range(SIDE)] for slope in range(SIDE) for start in range(SIDE)]
THREES = ROWS + SLOPES
MORE_FIRSTS = 4
BASE = np.uint64(0x27BB2EE687B0B0FD)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
LINKS = "first_doc long, other_doc long, first_word long, other_word long, n_words long"


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` words, in order; none for fewer words.

    A rolling polynomial over the words' hashes, so its cost does not depend on ``length``.
    """
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.full(len(hashes), BASE))
    sums = np.r_[np.uint64(0), np.cumsum(hashes * powers)]
    runs = sums[length:] - sums[:-length]
    return runs * np.cumprod(np.full(len(runs), INVERSE))


def tokens_of(text: bytes) -> np.ndarray:
    """The hash of every shingle of a text in lower case, in order."""
    return run_hashes(word_hashes(words_of(text.lower())), SHINGLE)


def smallest_tokens(tokens: np.ndarray, width: int, functions: int = FUNCTIONS) -> np.ndarray:
    """For each function, the smallest hash of every ``width`` tokens in a row.

    Equal values in a row are one compact window: the nodes of the Cartesian tree
    that span ``width`` tokens are the tokens that are smallest somewhere here.
    """
    low = (tokens ^ (tokens >> np.uint64(31))) * MIXERS[:functions, None]
    span = 1
    while span < width:
        step = min(span, width - span)
        low, span = np.minimum(low[:, :-step], low[:, step:]), span + step
    return low


def _windows(docs: DataFrame, width: int) -> DataFrame:
    """``hash, doc_id`` of the compact windows of every text under the first functions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, texts in text_rows(batch):
                found = []
                for key, text in zip(keys, texts):
                    tokens = tokens_of(text or b"")
                    if len(tokens) >= width:
                        hashes = np.unique(smallest_tokens(tokens, width, SIDE))
                        found.append((hashes.view(np.int64), np.full(len(hashes), key)))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["hash", "doc_id"])

    return map_batches(docs.select("doc_id", "text"), run, "hash long, doc_id long")


def signatures(tokens: np.ndarray, known: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of the passages that have a known window, each with the first and last place where one begins.

    A signature that includes one of the first functions is left out where that
    function's window is not known, since no other text can have it.
    """
    low = smallest_tokens(tokens, width)
    hits = np.isin(low[:SIDE], known)
    keys, places = [], []
    for number, three in enumerate(THREES):
        first_functions = [function for function in three if function < SIDE]
        at = np.flatnonzero(hits[first_functions].all(axis=0) if first_functions else hits.any(axis=0))
        a, b, c = low[three][:, at]
        key = ((a * BASE + b) * BASE + c) * BASE + np.uint64(number)
        edge = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
        keys.append(key[edge])
        places.append(np.stack([at[edge], at[np.r_[edge[1:], len(key)][: len(edge)] - 1]]))
    keys, (first, last) = np.concatenate(keys), np.concatenate(places, axis=1)
    different, group = np.unique(keys, return_inverse=True)
    low_end, high_end = np.full(len(different), len(tokens)), np.zeros(len(different), np.int64)
    np.minimum.at(low_end, group, first)
    np.maximum.at(high_end, group, last)
    return different.view(np.int64), low_end, high_end


def _signatures(docs: DataFrame, known: DataFrame, width: int) -> DataFrame:
    """``key, doc_id, first, last``: signatures of texts, and where passages with each begin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                ids, texts = next(text_rows(part))
                found = []
                for doc, text, shared in zip(ids, texts, part.column(part.schema.get_field_index("known"))):
                    keys, *places = signatures(tokens_of(text), shared.values.to_numpy().view(np.uint64), width)
                    found.append((keys, np.full(len(keys), doc), *places))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["key", "doc_id", "first", "last"])

    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(known, "doc_id")
    return map_batches(texts, run, "key long, doc_id long, first long, last long")


def in_dense_stretch(hits: np.ndarray, width: int, share: float) -> np.ndarray:
    """Whether each token lies in a stretch of ``width`` tokens or more of which at least ``share`` are hits."""
    sums = np.r_[0.0, np.cumsum(hits - share)] + 1e-9 * np.arange(len(hits) + 1)
    best_later = np.maximum.accumulate(sums[::-1])[::-1]
    ends = np.searchsorted(-best_later, -sums, side="right") - 1
    starts = np.flatnonzero(ends - np.arange(len(sums)) >= width)
    edges = np.zeros(len(sums), np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends[starts], -1)
    return np.cumsum(edges)[:-1] > 0


def _in_dense_stretches(docs: DataFrame, members: DataFrame, width: int, share: float) -> DataFrame:
    """The rows of ``members`` whose passages lie where enough tokens of their text occur in others of these texts.

    A line that many texts share gives them common signatures, but what stands
    around it is their own, so they need not be compared.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in text_rows(batch):
                found = [np.unique(tokens_of(text)).view(np.int64) for text in texts]
                keys = np.repeat(np.array(ids, np.int64), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(keys)], ["token", "doc_id"])

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                ids, texts = next(text_rows(part))
                found = []
                for doc, text, known in zip(ids, texts, part.column(part.schema.get_field_index("known"))):
                    hits = np.isin(tokens_of(text).view(np.int64), known.values.to_numpy())
                    edges = np.flatnonzero(np.diff(np.r_[False, in_dense_stretch(hits, width, share), False]))
                    found.append((np.full(len(edges) // 2, doc), edges[::2], edges[1::2]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["doc_id", "start", "end"])

    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    rows = written(map_batches(texts.join(members.select("doc_id").distinct(), "doc_id"), tokens, "token long, doc_id long"), "tokens")
    known = rows.join(_in_several(rows, "token"), "token").groupBy("doc_id").agg(F.collect_list("token").alias("known"))
    stretches = written(map_batches(texts.join(known, "doc_id"), dense, "doc_id long, start long, end long"), "dense-stretches")
    one, other = members.alias("one"), stretches.alias("other")
    inside = F.expr(f"one.doc_id = other.doc_id AND start <= last AND first + {width} <= end")
    return one.join(other, inside, "left_semi")


def _longest_stretch(hits: np.ndarray, share: float) -> tuple[int, int]:
    """First and last hit of the longest stretch in which at least ``share`` of the tokens are hits."""
    sums = np.r_[0.0, np.cumsum(hits - share)]
    first = np.searchsorted(-np.minimum.accumulate(sums), -sums - 1e-9)
    end = int((np.arange(len(sums)) - first).argmax())
    inside = np.flatnonzero(hits[first[end] : end]) + first[end]
    return (int(inside[0]), int(inside[-1])) if len(inside) else (0, -1)


def _dense_stretches(hits: np.ndarray, share: float, width: int) -> Iterator[tuple[int, int]]:
    """First and last token of stretches of ``width`` tokens or more with enough hits: the longest, then those beside it."""
    rest = [(0, len(hits))]
    while rest:
        left, end = rest.pop()
        if end - left >= width:
            first, last = _longest_stretch(hits[left:end], share)
            if last - first + 1 >= width:
                yield left + first, left + last
                rest += [(left, left + first), (left + last + 1, end)]


def _similar_stretches(a: np.ndarray, b: np.ndarray, width: int, similarity: float) -> Iterator[tuple[int, int, int, int]]:
    share = 2 * similarity / (1 + similarity)  # of each side, when both are equally long
    for b_first, b_last in _dense_stretches(np.isin(b, a), share, width):
        inside = b[b_first : b_last + 1]
        for a_first, a_last in _dense_stretches(np.isin(a, inside), share, width):
            part = a[a_first : a_last + 1]
            first, last = _longest_stretch(np.isin(inside, part), share)
            other = inside[first : last + 1]
            if len(other) >= width and len(np.intersect1d(part, other)) >= similarity * len(np.union1d(part, other)):
                yield a_first, a_last, b_first + first, b_first + last


def shared_passage(one: bytes, other: bytes, width: int, similarity: float) -> tuple[int, int, int, int] | None:
    """The longest passage two stretches of text share: first and last token in each, or None.

    Both sides have at least ``width`` tokens, and the Jaccard similarity of
    their sets of tokens is at least ``similarity``.  Every dense stretch of either
    text is tried; where none is similar enough, a verbatim repeat of ``width``
    tokens still counts.
    """
    both = [run_hashes(word_hashes(words_of(text)), SHINGLE) for text in (one, other)]
    numbers = np.unique(np.concatenate(both), return_inverse=True)[1]  # small ones are looked up faster than hashes
    a, b = np.split(numbers, [len(both[0])])
    if min(np.isin(a, b).sum(), np.isin(b, a).sum()) < 2 * similarity / (1 + similarity) * width:
        return None
    found = list(_similar_stretches(a, b, width, similarity))
    if not found:
        found = [(*ends[2:], *ends[:2]) for ends in _similar_stretches(b, a, width, similarity)]
    if found:
        return max(found, key=lambda ends: min(ends[1] - ends[0], ends[3] - ends[2]))
    _, a_at, b_at = np.intersect1d(*(run_hashes(tokens, width) for tokens in both), return_indices=True)
    return (int(a_at[0]), int(a_at[0]) + width - 1, int(b_at[0]), int(b_at[0]) + width - 1) if len(a_at) else None


def _stretches(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each pair the words that may hold its passage in both documents; every text is moved once at most."""

    def side(number: int, name: str) -> DataFrame:
        place = {"doc_id": "doc", "left_end": "left", "right_end": "right"}
        columns = [F.col(f"{name}_{c}").alias(n) for n, c in place.items()]
        return pairs.select("first_doc", "other_doc", F.lit(number).alias("side"), *columns)

    sides = side(0, "first").unionByName(side(1, "other"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["first_doc", "other_doc", "side", "left_end"]
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                _, texts = next(text_rows(part))
                ends = part.column("right_end").to_pylist()
                lefts = part.column("left_end").to_pylist()
                words = [b" ".join(words_of(t.lower())[a : b + SHINGLE]) for t, a, b in zip(texts, lefts, ends)]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), pa.array(words, pa.binary())], [*names, "words"])

    rows = sides.join(docs.select("doc_id", "text"), "doc_id")
    return map_batches(rows, cut, "first_doc long, other_doc long, side int, left_end long, words binary")


def _compared(docs: DataFrame, pairs: DataFrame, width: int, similarity: float) -> DataFrame:
    """The pairs that do share a passage, with its place in both documents."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["first_doc", "other_doc", "first_word", "other_word", "n_words"]
        for batch in batches:
            rows = []
            for start in range(0, batch.num_rows, 256):
                for r in batch.slice(start, 256).to_pylist():
                    if found := shared_passage(r["a_words"], r["b_words"], width, similarity):
                        place = r["a_left"] + found[0], r["b_left"] + found[2], found[3] - found[2] + SHINGLE
                        rows.append((r["first_doc"], r["other_doc"], *place))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    side = [
        F.max(F.when(F.col("side") == number, F.col(column))).alias(f"{name}_{short}")
        for number, name in enumerate("ab")
        for short, column in (("words", "words"), ("left", "left_end"))
    ]
    both = _stretches(docs, pairs).groupBy("first_doc", "other_doc").agg(*side)
    return map_batches(both, compare, LINKS)


def _copies(docs: DataFrame) -> DataFrame:
    """``first_doc, doc_id`` of every document whose whole text an earlier one has."""
    digests = docs.where("text IS NOT NULL").select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    return digests.join(firsts.where("first_doc < last_doc"), "digest").where("doc_id > first_doc").select("first_doc", "doc_id")


def _pairs(matches: DataFrame) -> DataFrame:
    """One row per pair of documents, with the words of each that hold all stretches the pair has keys in."""
    return matches.groupBy("first_doc", "other_doc").agg(
        F.min("first_left").alias("first_left"),
        F.max("first_right").alias("first_right"),
        F.min("other_left").alias("other_left"),
        F.max("other_right").alias("other_right"),
    )


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs with more than one doc_id; every row is moved once."""
    same = Window.partitionBy(key)
    ends = rows.withColumn("low", F.min("doc_id").over(same)).withColumn("high", F.max("doc_id").over(same))
    return ends.where("low < high").drop("low", "high")


def _groups(found: DataFrame) -> DataFrame:
    """``key, doc_id, first, last`` of shared signatures, those that the same texts have made one.

    Texts with a long passage in common share hundreds of signatures, which all
    ask for the same comparisons.
    """
    same, doc = Window.partitionBy("key"), F.xxhash64("doc_id")
    texts = [F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1)), F.bit_xor(doc), F.bit_xor(F.xxhash64(doc, F.lit(1)))]
    known_by = found.withColumns({f"texts_{i}": c.over(same) for i, c in enumerate(texts)}).where("texts_0 < texts_1")
    group = F.xxhash64(*(f"texts_{i}" for i in range(len(texts)))).alias("key")
    return known_by.groupBy(group, "doc_id").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _in_several(rows: DataFrame, key: str, column: str = "doc_id") -> DataFrame:
    """The values of ``key`` that occur with more than one value of ``column``."""
    return rows.groupBy(key).agg(F.min(column).alias("low"), F.max(column).alias("high")).where("low < high").select(key)


def passage_links(docs: DataFrame, words: int = PASSAGE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs of documents that share a passage of at least ``words`` words, and where it lies in each.

    Of documents that share one passage, each is linked to the first or to one
    linked to it, so the links connect all of them without listing every pair.
    """
    width = words - SHINGLE + 1
    copies = written(_copies(docs), "passage-copies")
    zero = F.lit(0).cast("long")
    whole = docs.select("doc_id", "text").join(copies, "doc_id").withColumn("n_words", word_count()).where(F.col("n_words") >= words)
    whole = whole.select("first_doc", F.col("doc_id").alias("other_doc"), zero.alias("first_word"), zero.alias("other_word"), "n_words")

    windows = _shared(_windows(docs, width).join(copies, "doc_id", "left_anti"), "hash")
    known = written(windows.groupBy("doc_id").agg(F.collect_list("hash").alias("known")), "known-windows")
    groups = _groups(_signatures(docs, known, width))
    members = written(groups.withColumn("component", F.col("doc_id")), "signature-groups")

    links, firsts_of_key, classes = [written(whole, "copy-links")], 1, None
    left, right = F.greatest(F.col("first") - width, F.lit(0)), F.col("last") + 2 * width
    place = F.struct("doc_id", left.alias("left_end"), right.alias("right_end"), "component")
    while not members.isEmpty():
        share = F.pmod(F.xxhash64("doc_id"), F.lit(firsts_of_key))
        firsts = written(members.groupBy("key", share.alias("share")).agg(F.min(place).alias("leader")).drop("share"), "first-texts")
        to_first = members.join(firsts, "key").where("component <> leader.component")
        to_first = to_first.select(F.least("leader", place).alias("a"), F.greatest("leader", place).alias("b")).select("a.*", "b.*")
        to_first = to_first.toDF(*(f"{side}_{c}" for side in ("first", "other") for c in ("doc", "left", "right", "component")))
        links.append(written(_compared(docs, written(_pairs(to_first), "passage-pairs"), width, similarity), "first-links"))

        if classes is None or not links[-1].isEmpty():
            joined = reduce(DataFrame.unionByName, links[1:]).select(F.col("first_doc").alias("node"), F.col("other_doc").alias("other"))
            classes = written(components(joined).toDF("doc_id", "class"), "text-classes")
        done = firsts.select("key", F.col("leader.doc_id").alias("doc_id"))
        placed = members.join(classes, "doc_id", "left").withColumn("component", F.coalesce("class", "doc_id")).drop("class")
        placed = written(placed.join(done, ["key", "doc_id"], "left_anti"), "texts-left")
        members = written(placed.join(_in_several(placed, "key", "component"), "key"), "signature-groups")
        if firsts_of_key == 1:
            placed = written(_in_dense_stretches(docs, members, width, 2 * similarity / (1 + similarity)), "texts-left")
            members = written(placed.join(_in_several(placed, "key", "component"), "key"), "signature-groups")
        firsts_of_key *= MORE_FIRSTS
    return reduce(DataFrame.unionByName, links)


def repeated_passages(docs: DataFrame, words: int = PASSAGE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) that shares a passage with another.

    ``class_id`` is the smallest doc_id reachable over shared passages,
    ``n_links`` the links found to the document, ``first_word`` and ``n_words``
    the place of its longest shared passage.  Texts are compared in lower case.
    NULL, empty and short texts share nothing, and neither do rows that repeat a
    doc_id or have none.  Other columns are ignored, and an empty table gives no
    rows.
    """
    links = written(passage_links(docs.where("doc_id IS NOT NULL"), words, similarity), "passage-links")
    ends = links.select("first_doc", F.col("first_word"), "n_words").toDF("doc_id", "first_word", "n_words").unionByName(
        links.select("other_doc", "other_word", "n_words").toDF("doc_id", "first_word", "n_words")
    )
    longest = ends.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_links"), F.max(F.struct("n_words", "first_word")).alias("longest")
    )
    classes = components(links.select(F.col("first_doc").alias("node"), F.col("other_doc").alias("other")))
    return longest.join(classes, F.col("doc_id") == F.col("node")).select(
        "doc_id", F.col("component").alias("class_id"), "n_links", "longest.first_word", "longest.n_words"
    )
