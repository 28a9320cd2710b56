"""Score documents by masked pseudo-likelihood under a small bidirectional network.

The network predicts every word from the two words on each side.  Words fall
into buckets by hash; a bucket is predicted in two steps, its group and its place
in the group, so a prediction costs two short softmaxes.  It is trained on the
whole corpus: every task improves the shared weights on its own rows, and the
results are averaged in small groups of tasks, level by level, so neither a task
nor the driver ever holds more than a few copies of the weights.  A document's
score is the sum of the log-probabilities of its words, each given its neighbours.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import map_batches, text_rows, words_of, written

GROUPS = 32
VOCABULARY = GROUPS * GROUPS
WIDTH = 24
SIDES = (-2, -1, 1, 2)
EDGE = VOCABULARY  # stands for what lies before the first and after the last word
TRAIN_EVERY = 8
ROUNDS = 2
AVERAGED_AT_ONCE = 16
STEP_TOKENS = 256
SCORED_AT_ONCE = 1 << 14  # words, few enough for a processor's cache
SHAPES = [(VOCABULARY + 1, WIDTH), (len(SIDES), WIDTH), (WIDTH, GROUPS), (GROUPS, WIDTH, GROUPS), (GROUPS,), (GROUPS, GROUPS)]

Weights = list[np.ndarray]


def first_weights(seed: int = 1) -> Weights:
    """Small random embeddings, equal sides, and output layers that start out even."""
    draw = np.random.default_rng(seed)
    scale = [0.3, 0.0, 0.1, 0.1, 0.0, 0.0]
    weights = [(draw.standard_normal(shape) * s).astype(np.float32) for shape, s in zip(SHAPES, scale)]
    weights[1] += 0.5
    return weights


def _pack(weights: Weights) -> bytes:
    return b"".join(w.astype("<f4").tobytes() for w in weights)


def _unpack(packed: bytes) -> Weights:
    flat, out, at = np.frombuffer(packed, "<f4"), [], 0
    for shape in SHAPES:
        size = int(np.prod(shape))
        out.append(flat[at : at + size].reshape(shape).copy())
        at += size
    return out


def word_buckets(text: bytes | None) -> np.ndarray:
    words = words_of(text)
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % VOCABULARY


def _with_context(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words, the buckets around each, and the number of words of each text."""
    buckets = [word_buckets(t) for t in texts]
    gap = np.full(2, EDGE)
    line = np.concatenate([gap, *(part for b in buckets for part in (b, gap))])
    at = np.flatnonzero(line != EDGE)
    return line[at], np.stack([line[at + side] for side in SIDES], axis=1), np.array([len(b) for b in buckets], np.int64)


def _hidden(weights: Weights, around: np.ndarray) -> np.ndarray:
    return np.tanh(sum(weights[0][around[:, i]] * weights[1][i] for i in range(len(SIDES))))


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Softmax of every row; rows are laid out as columns, over which numpy reduces several times faster."""
    e = np.ascontiguousarray(logits.T)
    e = np.exp(e - e.max(axis=0))
    e /= e.sum(axis=0)
    return e.T


def _by_group(groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(groups, kind="stable")
    edges = np.searchsorted(groups[order], np.arange(GROUPS + 1))
    return ((g, order[a:b]) for g, (a, b) in enumerate(zip(edges, edges[1:])) if b > a)


def log_probabilities(weights: Weights, target: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Log-probability of each word given the words around it."""
    out = np.zeros(len(target))
    for start in range(0, len(target), SCORED_AT_ONCE):
        part = slice(start, start + SCORED_AT_ONCE)
        hidden = _hidden(weights, around[part])
        groups, places = np.divmod(target[part], GROUPS)
        found = np.log(_softmax(hidden @ weights[2] + weights[4])[np.arange(len(groups)), groups] + 1e-12)
        for g, rows in _by_group(groups):
            inside = _softmax(hidden[rows] @ weights[3][g] + weights[5][g])
            found[rows] += np.log(inside[np.arange(len(rows)), places[rows]] + 1e-12)
        out[part] = found
    return out


def train(weights: Weights, target: np.ndarray, around: np.ndarray, squares: Weights, rate: float = 0.05) -> None:
    """One pass of AdaGrad over the given words, in place.

    The words of a step are lined up by group, so that one product serves all groups.
    """
    for start in range(0, len(target), STEP_TOKENS):
        words, near = target[start : start + STEP_TOKENS], around[start : start + STEP_TOKENS]
        order = np.argsort(words)
        near, (groups, places) = near[order], np.divmod(words[order], GROUPS)
        every, sizes = np.arange(len(words)), np.bincount(groups, minlength=GROUPS)
        line = groups, every - (np.cumsum(sizes) - sizes)[groups]

        context = weights[0][near]
        hidden = np.tanh(np.einsum("nsw,sw->nw", context, weights[1]))
        error = _softmax(hidden @ weights[2] + weights[4])
        error[every, groups] -= 1
        lined_up = np.zeros((GROUPS, sizes.max(), WIDTH), np.float32)
        lined_up[line] = hidden
        inside = _softmax((lined_up @ weights[3])[line] + weights[5][groups])
        inside[every, places] -= 1
        errors = np.zeros((*lined_up.shape[:2], GROUPS), np.float32)
        errors[line] = inside

        back = error @ weights[2].T + (errors @ weights[3].transpose(0, 2, 1))[line]
        back *= 1 - hidden**2
        cells = near[..., None] * WIDTH + np.arange(WIDTH)
        moved = np.bincount(cells.ravel(), (back[:, None] * weights[1]).ravel(), weights[0].size)
        slopes = [
            moved.astype(np.float32).reshape(weights[0].shape),
            np.einsum("nw,nsw->sw", back, context),
            hidden.T @ error,
            lined_up.transpose(0, 2, 1) @ errors,
            error.sum(axis=0),
            errors.sum(axis=1),
        ]
        for weight, slope, square in zip(weights, slopes, squares):
            slope /= len(words)
            square += slope * slope
            slope *= rate
            slope /= np.sqrt(square) + 1e-6
            weight -= slope


def _average(parts: DataFrame) -> Weights | None:
    """Mean weights of all tasks, each counted by its words; groups of tasks are merged level by level."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, words, at = None, 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                more = np.frombuffer(row["weights"], "<f4").astype(np.float64) * row["words"]
                total = more if total is None else total + more
                words, at = words + row["words"], row["part"]
        if words:
            mean = (total / words).astype("<f4").tobytes()
            yield pa.RecordBatch.from_pydict({"part": [at // AVERAGED_AT_ONCE], "words": [words], "weights": [mean]})

    count = parts.count()
    while count > 1:
        groups = -(-count // AVERAGED_AT_ONCE)
        parts = written(
            map_batches(parts.repartition(groups, F.pmod("part", F.lit(groups))), merge, "part long, words long, weights binary"),
            "merged-weights",
        )
        parts, count = parts.withColumn("part", F.monotonically_increasing_id()), parts.count()
    row = parts.first()
    return _unpack(row["weights"]) if row else None


def fit(docs: DataFrame, rounds: int = ROUNDS, every: int = TRAIN_EVERY) -> Weights:
    """Train on all rows of ``docs`` (doc_id, text), each word of each text at least once.

    The places in every stretch of ``every`` words are dealt out over the
    rounds.  Without any words the first weights stay.
    """
    weights = first_weights()
    for turn in range(rounds):
        packed = _pack(weights)

        def improve(batches: Iterator[pa.RecordBatch], packed: bytes = packed, turn: int = turn) -> Iterator[pa.RecordBatch]:
            own = _unpack(packed)
            squares, words, part = [np.full(s, 1e-4, np.float32) for s in SHAPES], 0, 0
            for batch in batches:
                for keys, texts in text_rows(batch):
                    target, around, sizes = _with_context(texts)
                    place = np.arange(len(target)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    chosen = place % every % rounds == turn % min(every, rounds)
                    train(own, target[chosen], around[chosen], squares)
                    words += len(target[chosen])
                    part = part or zlib.crc32(repr(keys[0]).encode())
            if words:
                yield pa.RecordBatch.from_pydict({"part": [part], "words": [words], "weights": [_pack(own)]})

        parts = written(map_batches(docs.select("doc_id", "text"), improve, "part long, words long, weights binary"), "weights")
        weights = _average(parts) or weights
    return weights


def score(docs: DataFrame, weights: Weights) -> DataFrame:
    """``doc_id, n_words, log_likelihood`` and its mean per word for every row of ``docs``.

    Every word of the whole text counts.  A NULL or wordless text has 0 words,
    log-likelihood 0 and no mean.  Repeated rows score alike, other columns are
    ignored, and an empty table gives no rows.
    """
    packed = _pack(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _unpack(packed)
        for batch in batches:
            for keys, texts in text_rows(batch):
                target, around, sizes = _with_context(texts)
                sums = np.r_[0.0, np.cumsum(log_probabilities(own, target, around))]
                ends = np.cumsum(sizes)
                totals = sums[ends] - sums[ends - sizes]
                means = [t / n if n else None for t, n in zip(totals.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(sizes), pa.array(totals), pa.array(means, pa.float64())],
                    ["doc_id", "n_words", "log_likelihood", "mean_log_likelihood"],
                )

    schema = "doc_id long, n_words long, log_likelihood double, mean_log_likelihood double"
    return map_batches(docs.select("doc_id", "text"), run, schema)
