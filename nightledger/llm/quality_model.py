"""A quality score from an additive model with pairwise interactions.

The model is a sum of lookup tables: one per feature, and one for each of the few
pairs of features that add most. Boosting goes round the tables; each turn adds a
shallow tree, fitted on a table's bins, to that table. A score is then a few
table look-ups and additions.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.frames import stage

# Labelled documents that the model learns from. More labels than this are sampled by a hash of the key.
TRAINING_ROWS = 50_000
HELD_OUT_ONE_IN = 5
THRESHOLD = 0.3

BINS = 32
PAIR_BINS = 8
PAIRS = 5
ROUNDS = 60
DEPTH = 2
LEARNING_RATE = 0.2
RIDGE = 5.0

FEATURES = (
    "log_words", "word_length", "symbols", "bars", "capitals", "digits", "stops", "loud", "distinct_words", "top_word", "line_words", "repeated_lines",
)


def features_of(text: str | None) -> list[float]:
    """The features of one text, all 0 for a text without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars = sum(map(len, words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    share = lambda marks: count[list(marks)].sum() / chars
    times = Counter(words)
    return [
        float(np.log1p(len(words))),
        chars / len(words),
        share(b"#*$%&<>@^~=_+\\/{}[]"),
        share(b"|"),
        count[65:91].sum() / chars,
        count[48:58].sum() / chars,
        share(b".,;:"),
        share(b"!?"),
        len(times) / len(words) ** 0.8,
        max(times.values()) / len(words),
        float(np.log1p(len(words) / len(lines))),
        1 - len(set(lines)) / len(lines),
    ]


def features(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([features_of(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return measure(text)


@dataclass
class AdditiveModel:
    """Cut points of the bins, and the tables that a score adds up."""

    start: float
    cuts: list[np.ndarray]
    pair_cuts: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Learn from rows ``x`` and labels ``y``. With one label only (or none), every score is that share (or a half)."""
        rate = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else 0.5
        cuts = [_cuts(column, BINS) for column in x.T]
        model = cls(float(np.log(rate / (1 - rate))), cuts, [_cuts(column, PAIR_BINS) for column in x.T], {})
        if len(np.unique(y)) < 2:
            return model
        single = [(f,) for f in range(x.shape[1])]
        raw = model._boost(x, y, np.full(len(y), model.start), single)
        # The pairs whose joint bins explain most of what is still wrong.
        gains = {pair: _gain(*model._sums(x, y, raw, pair)) for pair in combinations(range(x.shape[1]), 2)}
        model._boost(x, y, raw, sorted(gains, key=gains.get, reverse=True)[:PAIRS])
        return model

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        raw = np.full(len(x), self.start)
        for key, table in self.tables.items():
            raw += table[self._bins(x, key)]
        return 1 / (1 + np.exp(-raw))

    def _bins(self, x: np.ndarray, key: tuple[int, ...]) -> tuple[np.ndarray, ...]:
        cuts = self.cuts if len(key) == 1 else self.pair_cuts
        return tuple(np.searchsorted(cuts[f], x[:, f], side="right") for f in key)

    def _sums(self, x: np.ndarray, y: np.ndarray, raw: np.ndarray, key: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        return _summed(self._bins(x, key), y, raw, BINS if len(key) == 1 else PAIR_BINS)

    def _boost(self, x: np.ndarray, y: np.ndarray, raw: np.ndarray, keys: list[tuple[int, ...]]) -> np.ndarray:
        raw, bins = raw.copy(), {key: self._bins(x, key) for key in keys}
        for key in keys:
            self.tables[key] = np.zeros((BINS if len(key) == 1 else PAIR_BINS,) * len(key))
        for _ in range(ROUNDS):
            for key in keys:
                slope, weight = _summed(bins[key], y, raw, len(self.tables[key]))
                step = LEARNING_RATE * _tree(slope, weight, DEPTH)
                self.tables[key] += step
                raw += step[bins[key]]
        return raw


def _cuts(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.array([])


def _summed(bins: tuple[np.ndarray, ...], y: np.ndarray, raw: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature of the loss, summed per bin."""
    chance = 1 / (1 + np.exp(-raw))
    flat = np.ravel_multi_index(bins, (size,) * len(bins))
    shape, cells = (size,) * len(bins), size ** len(bins)
    total = lambda values: np.bincount(flat, values, cells).reshape(shape)
    return total(y - chance), total(chance * (1 - chance))


def _gain(slope: np.ndarray, weight: np.ndarray) -> float:
    return float((slope**2 / (weight + RIDGE)).sum())


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A tree over the cells of a table: each split halves one axis where the loss falls most."""
    leaf = np.full(slope.shape, slope.sum() / (weight.sum() + RIDGE))
    if not depth:
        return leaf
    best, cut = slope.sum() ** 2 / (weight.sum() + RIDGE) + 1e-9, None
    for axis in range(slope.ndim):
        other = tuple(a for a in range(slope.ndim) if a != axis)
        g, h = slope.sum(axis=other).cumsum(), weight.sum(axis=other).cumsum()
        gains = g**2 / (h + RIDGE) + (g[-1] - g) ** 2 / (h[-1] - h + RIDGE)
        if len(g) > 1 and gains[:-1].max() > best:
            best, cut = gains[:-1].max(), (axis, int(gains[:-1].argmax()) + 1)
    if cut is None:
        return leaf
    axis, at = cut
    parts = zip(np.split(slope, [at], axis), np.split(weight, [at], axis), strict=True)
    return np.concatenate([_tree(g, h, depth - 1) for g, h in parts], axis)


def score_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality") -> DataFrame:
    """Score every document: ``key``, ``held_out``, ``score`` and ``predicted``.

    One document in five, by the CRC-32 of its key, is held out: its label is never
    learned from. Rows with a NULL label or key teach nothing. Texts without words
    are scored like any other, by features of 0. Repeated rows get equal scores.
    """
    held_out = F.coalesce(F.crc32(docs[key].cast("string").cast("binary")) % HELD_OUT_ONE_IN == 0, F.lit(False))
    rows = stage(docs.select(docs[key].alias("key"), held_out.alias("held_out"), features(docs[text]).alias("x")), "features")
    known = labels.where(labels[label].isNotNull()).select(labels[key].alias("key"), labels[label].cast("double").alias("y"))
    sample = rows.where(~F.col("held_out")).join(known, "key").orderBy(F.xxhash64("key"), "key", "y").limit(TRAINING_ROWS)
    taught = sample.select("x", "y").toArrow()
    x = np.array(taught["x"].to_pylist(), dtype=float).reshape(-1, len(FEATURES))
    model = AdditiveModel.fit(x, taught["y"].to_numpy())

    @F.arrow_udf("double")
    def score(measured: pa.Array) -> pa.Array:
        return pa.array(model.score(measured.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))))

    scored = rows.select(F.col("key").alias(key), "held_out", score("x").alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))
