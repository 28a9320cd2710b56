"""Groups words with their misspellings: each word gets the far more frequent word one edit away.

Letters are hashed to a few symbols.  Two words one edit apart have reduced words
that are equal or one edit apart themselves, and the whole neighbourhood of a
reduced word is small enough to write down.  Joining the neighbourhoods with the
reduced vocabulary gives candidates, which are compared letter by letter.
Every pair has to be found from one end only, so insertions are left to the
longer word and a replacement to the word with the smaller symbol.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import map_batches, written

# Runs of ASCII letters and of the letters of western European languages.
WORD = r"[A-Za-zÀ-ÿ]+"
SYMBOLS = 6
# Longest word whose neighbours are written down.
LONG = 64

# A reduced word's key is the sum of symbol[i] * STEP**i, modulo 2**64.
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)
SYMBOL_KEYS = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def words_in(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: every word of every text as often as it occurs, A-Z lower-cased; NULL texts have none."""
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    ascii_only = F.length("word") == F.octet_length("word")
    lowered = F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", ascii_uppercase, ascii_lowercase))
    return found.select("doc_id", lowered.alias("word"))


def _keys(letters: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the reduced words of equally long words, then keys of their neighbours and the word each belongs to."""
    count, length = letters.shape
    reduced = (letters * np.uint32(2654435761) >> np.uint32(16)) % np.uint32(symbols)
    steps = np.full(length, STEP, np.uint64)
    steps[0] = 1
    steps = np.cumprod(steps, dtype=np.uint64)
    parts = SYMBOL_KEYS[reduced] * steps
    until = np.cumsum(parts, axis=1, dtype=np.uint64)
    own = until[:, -1]
    # One letter less: of a run of equal symbols only the last, as the others give the same.
    last_of_run = np.ones((count, length), bool)
    last_of_run[:, :-1] = reduced[:, 1:] != reduced[:, :-1]
    shorter = until - parts + (own[:, None] - until) * np.uint64(BACK)
    keys, words = [shorter[last_of_run]], [np.nonzero(last_of_run)[0]]
    # Another letter in place of one, towards larger symbols.
    for symbol in range(1, symbols):
        smaller = reduced < symbol
        changed = own[:, None] - parts + SYMBOL_KEYS[symbol] * steps
        keys.append(changed[smaller])
        words.append(np.nonzero(smaller)[0])
    return own, np.concatenate(keys), np.concatenate(words)


def _reduced(batches: Iterator[pa.RecordBatch], neighbours: bool, symbols: int) -> Iterator[pa.RecordBatch]:
    """``key, word, n``: every word under its reduced word, or under each neighbour of that."""
    for batch in batches:
        words = batch.column(0).to_pylist()
        lengths = np.array([len(w) for w in words])
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            letters = np.frombuffer("".join(words[i] for i in same).encode("utf-32-le"), np.uint32)
            own, near, of = _keys(letters.reshape(-1, length), symbols)
            keys, rows = (near, batch.take(pa.array(same[of]))) if neighbours else (own, batch.take(pa.array(same)))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *rows.columns], ["key", "word", "n"])


def _meet(asked: DataFrame, held: DataFrame, once: str = "true") -> DataFrame:
    """Words one edit apart among those with the same key."""
    others = held.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    one_edit = F.levenshtein("word", "other", 1) == 1
    return asked.join(others, "key").where(F.expr(once) & one_edit).select("word", "n", "other", "other_n")


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """``word, n, other, other_n``: each two of the distinct ``words`` (``word``, ``n``) one edit apart, once.

    Very long words have too many neighbours.  They meet by one of their ends,
    half a word or nearly so, since one edit leaves the start or the end as it is.
    """
    schema = "key long, word string, n long"
    usual = words.where(F.length("word").between(1, LONG))
    held = map_batches(usual, partial(_reduced, neighbours=False, symbols=symbols), schema)
    asked = map_batches(usual, partial(_reduced, neighbours=True, symbols=symbols), schema)
    # The ends are as long for words of one length as for those a letter longer.
    ends = F.expr(
        f"explode(array_distinct(flatten(transform(array(length(word), length(word) + 1), l -> array("
        f"'<' || left(word, l div {LONG} * {LONG // 2}), '>' || right(word, l div {LONG} * {LONG // 2}))))))"
    )
    long = words.where(F.length("word") >= LONG).select(ends.alias("key"), "word", "n")
    any_long = f"word < other AND greatest(length(word), length(other)) > {LONG}"
    return _meet(asked, held).unionByName(_meet(held, held, "word < other")).unionByName(
        _meet(long, long, any_long).distinct()
    )


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms of each word (``word``, ``form``) lead in the end.

    Every round doubles the steps taken, and each step multiplies the count, so a
    handful of rounds suffice.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(roots.join(onward, "root", "left"), "forms")
        if moved.where("next IS NOT NULL").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``min_length`` letters that occurs ``min_count`` times.

    ``words`` has a row per occurrence of a ``word``; NULLs and other columns are
    ignored.  ``n`` counts its occurrences, ``n_near`` the words one inserted,
    deleted or replaced letter away.  ``form`` is the most frequent of those, the
    first in code-point order of equal ones, if it occurs ``ratio`` times as often
    as the word, else NULL; ``root`` follows the forms to the last.  An empty
    table gives an empty result.
    """
    counts = written(
        words.where(F.length("word") >= max(1, min_length)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count),
        "words",
    )
    both_ways = F.expr("inline(array(struct(word, other, other_n), struct(other AS word, word AS other, n AS other_n)))")
    near = near_words(counts).select(both_ways).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best")
    )
    frequent = -F.col("best.n") >= ratio * F.col("n")
    variants = written(
        counts.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, -F.col("best.n")).alias("form_n"),
        ),
        "variants",
    )
    roots = _last_forms(variants.where("form IS NOT NULL"))
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
