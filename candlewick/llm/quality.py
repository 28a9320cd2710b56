"""Rule-based quality filter that stops at the first rule a document breaks.

The verdict does not depend on the order of the rules, the cost does.  So each
rule is timed on a small sample, its share of rejections is counted there, and
the rules run in order of rejections per second: cheap rules that reject much
come first, and most documents that go never reach the costly ones.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import map_batches, text_rows, words_of

SAMPLE_ROWS = 500
MIN_WORDS = 50
SPAN_WORDS = 5000
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = CAPITALS + CAPITALS.lower()
SPACES = b" \t\n\x0b\f\r"
CONTINUATION = bytes(range(0x80, 0xC0))  # all bytes of a UTF-8 character but its first


def _count(text: bytes, signs: bytes) -> int:
    return len(text) - len(text.translate(None, signs))


class Page:
    """Measures of one text, each taken when first asked for."""

    def __init__(self, text: bytes | None) -> None:
        self.text = text or b""

    @cached_property
    def words(self) -> list[bytes]:
        return words_of(self.text)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text.translate(None, SPACES + CONTINUATION))

    @cached_property
    def symbols(self) -> int:
        return _count(self.text, SYMBOLS)

    @cached_property
    def repeated_lines(self) -> tuple[int, int]:
        """Lines with a word that equal an earlier line, and their bytes."""
        seen, lines, size = set(), 0, 0
        for line in self.text.split(b"\n"):
            if line in seen:
                lines, size = lines + 1, size + len(line)
            elif line and not line.isspace():
                seen.add(line)
        return lines, size

    @cached_property
    def distinct_words(self) -> float:
        """Different words in a span of ``SPAN_WORDS``, on average over spans that cover the text."""
        last = max(0, len(self.words) - SPAN_WORDS)
        starts = [*range(0, last, SPAN_WORDS), last]
        return sum(len(set(self.words[at : at + SPAN_WORDS])) for at in starts) / len(starts)

    @cached_property
    def repeated_words(self) -> int:
        """Words that lie in a three-word window found more than once."""
        words = self.words
        n = len(words)
        if n < 4:
            return 0
        first: dict[bytes, int] = {}
        ids = np.fromiter(map(first.setdefault, words, range(n)), np.int64, n)  # each word as its first position
        pairs = ids[:-1] * n + ids[1:]
        if n >= 1 << 21:  # three positions no longer fit in 63 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        windows = pairs[:-1] * n + ids[2:]
        in_order = np.sort(windows)
        found_again = in_order[1:][in_order[1:] == in_order[:-1]]
        if not len(found_again):
            return 0
        at = np.isin(windows, found_again)
        inside = np.zeros(n, bool)
        for shift in range(3):
            inside[shift : n - 2 + shift] |= at
        return int(inside.sum())


# A rule names what it rejects and returns True for a page that breaks it.
RULES: dict[str, Callable[[Page], bool]] = {
    "symbols": lambda p: p.symbols > 0.1 * len(p.words),
    "exclamations": lambda p: p.text.count(b"!") > 0.2 * len(p.words),
    "capitals": lambda p: _count(p.text, CAPITALS) > 0.4 * max(1, _count(p.text, LETTERS)),
    "long_words": lambda p: p.word_chars > 15 * len(p.words),
    "repeated_lines": lambda p: p.repeated_lines[1] > 0.3 * len(p.text),
    "few_distinct_words": lambda p: p.distinct_words < 0.2 * min(len(p.words), SPAN_WORDS),
    "repeated_windows": lambda p: p.repeated_words > 0.4 * len(p.words),
}


def order_rules(docs: DataFrame, rules: dict[str, Callable[[Page], bool]] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on the first ``sample_rows`` texts, best first.

    Each rule is timed on fresh pages, so it pays for every measure it needs.
    A rule that rejected nothing in the sample comes after those that did.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t for _, some in text_rows(batch) for t in some]
            for name, broken in rules.items():
                began = time.perf_counter()
                rejected = sum(broken(Page(t)) for t in texts)
                spent = time.perf_counter() - began
                yield pa.RecordBatch.from_pydict({"rule": [name], "rejected": [float(rejected)], "seconds": [spent]})

    sample = docs.select("doc_id", "text").where(F.col("text").isNotNull()).limit(sample_rows)
    seen = map_batches(sample, profile, "rule string, rejected double, seconds double").groupBy("rule").sum().collect()
    score = {r[0]: ((r[1] + 0.01) / (r[2] + 1e-6)) for r in seen}
    return sorted(rules, key=lambda name: -score.get(name, 0.0))


def judge(docs: DataFrame, rules: dict[str, Callable[[Page], bool]] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (doc_id, text).

    ``base_failed`` is true for fewer than 50 words or when more than half of
    the words lie in repeated windows; such a page goes without running a rule.
    ``rejected_by`` names the first rule broken in the order chosen for this
    run, NULL for a page that stays or failed the base test.  A NULL text counts
    as empty.  Repeated rows are judged alike, and an empty table gives no rows.
    """
    order = order_rules(docs, rules, sample_rows)
    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, rejected_by string"
    )
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in text_rows(batch):
                rows = []
                for doc_id, page in zip(ids, map(Page, texts)):
                    n = len(page.words)
                    failed = n < MIN_WORDS or 100 * page.repeated_words > 50 * n
                    rule = None if failed else next((name for name in order if rules[name](page)), None)
                    kept = not failed and rule is None
                    rows.append((doc_id, n, page.word_chars, page.symbols, page.repeated_lines[0], page.repeated_words, failed, kept, rule))
                kinds = [pa.int64()] * 6 + [pa.bool_()] * 2 + [pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return map_batches(docs.select("doc_id", "text"), run, schema)
