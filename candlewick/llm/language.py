"""Language of texts and of the passages within them.

A word is scored for every learned language by the log-probabilities of its
character trigrams.  The script of its letters narrows the candidates first: a
language never seen in that script is out.  Viterbi decoding then labels the
words of a text so that scores are high and switches, each of which costs a
fixed penalty, are few; runs of one label are the language spans of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import map_batches, text_rows, written

UNKNOWN = "und"
BUCKETS = 1 << 15
TRAINING_ROWS = 20_000
SWITCH_PENALTY = 6.0
OTHER_SCRIPT = -30.0
BYTES_AT_ONCE = 2 << 20

# Scripts by the first byte of their letters in UTF-8; what no range names counts as no letter.
SCRIPT_RANGES = [
    (0x41, 0x5A, 1),  # Latin capitals
    (0x61, 0x7A, 1),  # Latin
    (0xC3, 0xCA, 1),  # Latin with marks
    (0xCD, 0xCF, 2),  # Greek
    (0xD0, 0xD4, 3),  # Cyrillic
    (0xD5, 0xD6, 4),  # Armenian, Hebrew
    (0xD7, 0xD7, 5),  # Hebrew
    (0xD8, 0xDF, 6),  # Arabic and its relatives
    (0xE0, 0xE0, 7),  # Indic scripts and Thai
    (0xE1, 0xE1, 8),  # Georgian, Ethiopic, Khmer and others
    (0xE3, 0xE3, 9),  # kana
    (0xE4, 0xE9, 10),  # Han
    (0xEA, 0xED, 11),  # Hangul
]
SCRIPTS = 12


def _table() -> tuple[np.ndarray, np.ndarray]:
    script, space = np.zeros(256, np.int8), np.zeros(256, bool)
    for first, last, number in SCRIPT_RANGES:
        script[first : last + 1] = number
    space[[0x20, *range(0x09, 0x0E)]] = True
    return script, space


SCRIPT_OF, IS_SPACE = _table()


def _trigrams(text: np.ndarray) -> np.ndarray:
    """A bucket for the three bytes that end at each position; white space bounds words."""
    codes = text.astype(np.uint32)
    mixed = codes.copy()
    mixed[1:] += codes[:-1] << 8
    mixed[2:] += codes[:-2] << 16
    return ((mixed * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64)


def _joined(texts: list[bytes | None]) -> np.ndarray:
    """All texts in lower case behind each other, with a space around each, as bytes."""
    return np.frombuffer(b" " + b" ".join((t or b"").lower() for t in texts) + b" ", np.uint8)


@dataclass
class LanguageModel:
    """Log-probabilities of trigram buckets and of scripts, one column per language."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


def learn_languages(docs: DataFrame, max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from rows with a text and a ``lang``; about ``max_rows`` of them, chosen by a hash of doc_id.

    Each task counts trigrams and scripts of its rows; Spark adds the counts up,
    so what reaches the driver has a fixed size per language.  Without labelled
    rows the model knows no language.
    """
    labelled = docs.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    share = min(1.0, max_rows / max(1, labelled.select("lang").count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= int(share * (1 << 20)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[bytes]] = {}
            langs = batch.column(2).to_pylist()
            for lang, text in zip(langs, (t for _, some in text_rows(batch) for t in some)):
                by_language.setdefault(lang, []).append(text)
            for lang, texts in by_language.items():
                joined = _joined(texts)
                counts = np.r_[
                    np.bincount(_trigrams(joined)[~IS_SPACE[joined]], minlength=BUCKETS),
                    np.bincount(SCRIPT_OF[joined], minlength=SCRIPTS),
                ]
                place = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(place), pa.string()), pa.array(place), pa.array(counts[place])], ["lang", "place", "n"]
                )

    rows = map_batches(chosen, count, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n"))
    table = rows.toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((BUCKETS + SCRIPTS, len(languages)))
    counts[table["place"], [languages.index(x) for x in table["lang"]]] = table["n"].astype(float)
    trigrams = counts[:BUCKETS] + 0.1
    scripts = counts[BUCKETS:]
    rare = scripts < 1e-4 * np.maximum(1, scripts[1:].sum(axis=0))
    scripts = np.where(rare, OTHER_SCRIPT, 0.0)
    scripts[0] = 0.0
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32), scripts.astype(np.float32))


def _decode(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Best label of every word, for many texts side by side: one step handles the n-th word of each."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")  # texts with more than n words
    came_from = np.zeros(scores.shape, np.int16)
    labels = np.zeros(len(scores), np.int16)
    best = np.zeros((len(starts), scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for n in range(steps):
        now = best[: active[n]]
        at = starts[: active[n]] + n
        top = now.argmax(axis=1)
        switched = now[np.arange(len(now)), top][:, None] - penalty
        stay = now >= switched
        came_from[at] = np.where(stay, own, top[:, None])
        best[: active[n]] = np.where(stay, now, switched) + scores[at]
    label = best.argmax(axis=1).astype(np.int16)
    for n in range(steps - 1, -1, -1):
        at = starts[: active[n]] + n
        labels[at] = label[: active[n]]
        label[: active[n]] = came_from[at, label[: active[n]]]
    return labels


def label_words(texts: list[bytes | None], model: LanguageModel, penalty: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the label of every word, -1 where the text has no letters, and the letters per word."""
    joined = _joined(texts)
    space = IS_SPACE[joined]
    first = np.flatnonzero(~space & np.r_[True, space[:-1]])  # where words start
    script = SCRIPT_OF[joined]
    sizes = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
    bounds = np.searchsorted(first, np.r_[1, 1 + np.cumsum(sizes)])
    lengths = np.diff(bounds)
    letters = np.add.reduceat((script > 0).astype(np.int32), first) if len(first) else np.zeros(0, np.int32)
    scores = np.zeros((len(first), len(model.languages)), np.float32)
    if len(first):
        buckets = _trigrams(joined)
        kind = np.maximum.reduceat(script, first)
        for i in range(len(model.languages)):
            one = model.trigrams[:, i][buckets]
            one[space] = 0
            scores[:, i] = np.add.reduceat(one, first) + model.scripts[kind, i]
        scores[letters == 0] = 0
    labels = _decode(scores, bounds[:-1], lengths, penalty)
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield labels[a:b], letters[a:b]


def _has_letter(text: bytes | None) -> bool:
    return bool(text) and any(map(str.isalpha, text.decode("utf-8", "replace")))


def _spans(labels: np.ndarray, letters: np.ndarray, languages: list[str]) -> list[dict]:
    edges = np.r_[0, np.flatnonzero(np.diff(labels)) + 1, len(labels)]
    return [
        {"first_word": int(a), "n_words": int(b - a), "lang": languages[labels[a]], "letters": int(letters[a:b].sum())}
        for a, b in zip(edges, edges[1:])
        if b > a
    ]


def language_spans(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Main language, its share and the language spans of every row of ``docs`` (doc_id, text).

    ``lang_pred`` is the language with most letters and ``score`` its share of
    them.  A NULL text, one without letters, or a model without languages gives
    ``und``, score 0 and no spans.  Repeated rows are labelled alike; other
    columns are never looked at.  An empty table gives no rows.
    """
    span = pa.struct([("first_word", pa.int64()), ("n_words", pa.int64()), ("lang", pa.string()), ("letters", pa.int64())])

    def label(keys: list, texts: list[bytes | None]) -> pa.RecordBatch:
        found = []
        for text, (labels, letters) in zip(texts, label_words(texts, model, penalty)):
            if not _has_letter(text) or not model.languages:
                found.append((UNKNOWN, 0.0, []))
                continue
            weights = np.bincount(labels, weights=letters + 1e-6, minlength=len(model.languages))
            top = int(weights.argmax())
            found.append((model.languages[top], float(weights[top] / weights.sum()), _spans(labels, letters, model.languages)))
        kinds = (pa.string(), pa.float64(), pa.list_(span))
        columns = [pa.array(c, k) for c, k in zip(zip(*found), kinds)]
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *columns], ["doc_id", "lang_pred", "score", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts, size = [], [], 0
            for some_keys, some in text_rows(batch):
                keys, texts, size = keys + some_keys, texts + some, size + sum(len(t or b"") for t in some)
                if size > BYTES_AT_ONCE:
                    yield label(keys, texts)
                    keys, texts, size = [], [], 0
            if keys:
                yield label(keys, texts)

    schema = "doc_id long, lang_pred string, score double, spans array<struct<first_word:long,n_words:long,lang:string,letters:long>>"
    return map_batches(docs.select("doc_id", "text"), run, schema)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the quarter of documents kept apart from learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def keep_known(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the rows whose language cannot be told; a row with a NULL doc_id stays."""
    unknown = language_spans(docs, model).where(F.col("lang_pred") == UNKNOWN).select("doc_id")
    return docs.join(written(unknown, "unknown-language"), "doc_id", "left_anti").select(docs.columns)
