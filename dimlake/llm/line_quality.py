"""Document quality from a conditional random field over lines.

Every line is good or bad.  What speaks for either are its own shape, that of
the lines around it, and what its neighbours are.  Only whole documents carry
labels: a good one has good lines only, a bad one at least one bad line; the
field learns which.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimlake.llm.common import documents, stored
from dimlake.llm.language_id import for_training
from dimlake.sources.tables import read_table

_CHUNK = 1 << 18  # bytes whose features are computed at once
_SPACE, _LETTER, _CAPITAL, _DIGIT, _STOP, _SYMBOL = range(6)


def _classes() -> np.ndarray:
    """The kind of each byte; bytes of non-ASCII characters count as letters."""
    kinds = np.full(256, _LETTER, np.uint8)
    kinds[:128] = _SYMBOL
    kinds[:33] = _SPACE
    for chars, kind in (("az", _LETTER), ("AZ", _CAPITAL), ("09", _DIGIT)):
        kinds[ord(chars[0]) : ord(chars[1]) + 1] = kind
    kinds[[ord(c) for c in ".,;:!?'\"()-"]] = _STOP
    return kinds


_KINDS = _classes()
WIDTH = 25


def _shapes(data: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Shares that describe each line of ``data``; line breaks stand at ``breaks``."""
    lines = len(breaks) + 1
    kinds = _KINDS[data]
    ends = np.append(breaks, len(data))
    sizes = np.diff(np.concatenate(([-1], ends))) - 1
    counts = np.zeros((lines, 6))
    for kind in range(6):
        counts[:, kind] = np.diff(np.searchsorted(np.flatnonzero(kinds == kind), ends), prepend=0)
    counts[1:, _SPACE] -= 1  # the line break before
    solid = kinds != _SPACE
    starts = np.flatnonzero(solid & ~np.concatenate(([False], solid[:-1])))
    words = np.diff(np.searchsorted(starts, ends), prepend=0)
    found = np.zeros((lines, 6))
    if len(starts):
        line = np.searchsorted(breaks, starts)
        value = np.where(solid, data, 0).astype(np.int64)
        total = np.add.reduceat(value, starts)
        weighted = np.add.reduceat(value * np.arange(len(data)), starts) - total * starts
        size = np.add.reduceat(solid, starts, dtype=np.int64)
        close = kinds[starts + size - 1]
        letters = np.add.reduceat((kinds == _LETTER) | (kinds == _CAPITAL), starts, dtype=np.int64)
        again = np.zeros(len(starts), bool)
        again[1:] = (total[1:] == total[:-1]) & (weighted[1:] == weighted[:-1]) & (line[1:] == line[:-1])
        capital = kinds[starts] == _CAPITAL
        for i, mark in enumerate((again, letters == 0, close == _SYMBOL, size > 20, capital, close == _STOP)):
            found[:, i] = np.bincount(line, mark, lines)
    shares = np.concatenate((counts / np.maximum(sizes, 1)[:, None], found / np.maximum(words, 1)[:, None]), axis=1)
    return np.column_stack((shares, np.sqrt(np.maximum(shares, 0)), np.log1p(sizes) / 5)).astype(np.float32)


def line_shapes(texts: list[str | None], mix: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shapes of all lines of ``texts``, their lengths in bytes, and how many lines each text has.

    With ``mix`` only the products of the shapes with its columns are kept,
    so that a text of very many lines fits in memory.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(encoded), np.uint8)
    breaks = np.flatnonzero(data == 10)
    found, begin, at = [], 0, 0
    while at <= len(breaks):
        # As many lines as fit in a chunk, one at least.
        to = max(int(np.searchsorted(breaks, begin + _CHUNK)), at + 1)
        end = int(breaks[to - 1]) if to <= len(breaks) else len(data)
        shapes = _shapes(data[begin:end], breaks[at : to - 1] - begin)
        found.append(shapes if mix is None else shapes @ mix)
        begin, at = end + 1, to
    sizes = np.diff(np.concatenate(([-1], breaks, [len(data)]))) - 1
    return np.concatenate(found), sizes, np.array([t.count(b"\n") + 1 for t in encoded])


def _beside(lines: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of the lines before and after each line of the same text, zeros where there is none."""
    before, after, ends = np.zeros_like(lines), np.zeros_like(lines), np.cumsum(counts)
    before[1:], after[:-1] = lines[:-1], lines[1:]
    before[ends - counts], after[ends - 1] = 0, 0
    return before, after


class LineField:
    """A linear-chain field of two states.

    It weighs a line's own shape, that of the lines before and after it, and
    staying good or bad from line to line.
    """

    def __init__(self):
        self.weights = np.zeros(3 * WIDTH + 1)
        self.stay = np.array([1.0, 1.0])  # bad, good
        self.scale, self.shift = 1.0, 0.0

    def _step(self, odds):
        """Log odds of the next line before its own features are seen."""
        return np.logaddexp(odds + self.stay[1], 0) - np.logaddexp(odds, self.stay[0])

    def fit(self, texts: list[str | None], good: np.ndarray, rounds: int = 150, doubt: float = 0.02) -> None:
        """Maximise the likelihood that good texts, and only they, have no bad line.

        ``doubt`` is the share of labels that may be wrong.
        """
        shapes, _, counts = line_shapes(texts)
        features = np.column_stack((shapes, *_beside(shapes, counts), np.ones(len(shapes)))).astype(np.float64)
        shape = len(counts), int(counts.max())
        column = np.arange(len(features)) - np.repeat(np.cumsum(counts) - counts, counts)
        row = np.repeat(np.arange(len(counts)), counts)
        inner = np.arange(1, shape[1])[None] < counts[:, None]
        moments = np.zeros((2, len(self.weights) + 2))
        share = max(good.mean(), 1e-3), max(1 - good.mean(), 1e-3)
        balance = np.where(good, 0.5 / share[0], 0.5 / share[1])
        for number in range(1, rounds + 1):
            own = np.zeros(shape)
            own[row, column] = features @ self.weights
            past, ahead = own.copy(), np.zeros(shape)
            for i in range(1, shape[1]):
                past[:, i] += self._step(past[:, i - 1])
            for i in range(shape[1] - 2, -1, -1):
                ahead[:, i] = np.where(inner[:, i], self._step(own[:, i + 1] + ahead[:, i + 1]), 0)
            bad = _sigmoid(-(past + ahead))
            # Pairs of neighbours: how likely a good line is followed by another.
            following = (own + ahead)[:, 1:]
            keep = np.where(inner, -np.logaddexp(0, -(following + self.stay[1])), 0)
            all_good = np.exp(keep.sum(axis=1) - np.logaddexp(0, -(past + ahead)[:, 0]))
            pairs = np.stack((np.full_like(following, self.stay[0]), past[:, :-1], following, past[:, :-1] + following + self.stay[1]))
            pairs = np.exp(pairs - pairs.max(axis=0))
            pairs = np.where(inner, pairs / pairs.sum(axis=0), 0)
            seen = doubt + (1 - 2 * doubt) * all_good
            pull = balance * (1 - 2 * doubt) * all_good * np.where(good, 1 / seen, -1 / (1 - seen))
            gradient = np.concatenate((
                (pull[row] * bad[row, column]) @ features,
                [-(pull * pairs[0].sum(axis=1)).sum(), (pull * np.where(inner, 1 - pairs[3], 0).sum(axis=1)).sum()],
            )) / len(counts) - 1e-4 * np.append(self.weights, [0, 0])
            for i, (rate, value) in enumerate(((0.9, gradient), (0.99, gradient**2))):
                moments[i] += (1 - rate) * (value - moments[i])
            change = 0.1 * moments[0] / (1 - 0.9**number) / (np.sqrt(moments[1] / (1 - 0.99**number)) + 1e-8)
            self.weights += change[:-2]
            self.stay = np.clip(self.stay + change[-2:], 0, 5)

    def marginals(self, own: np.ndarray) -> np.ndarray:
        """The probability that each line of one document is good, from the weighted features of its lines."""
        (bad, good), exp, log = np.exp(self.stay).tolist(), math.exp, math.log
        own = np.clip(own, -30, 30).tolist()

        def sweep(values):
            odds, found = 0.0, []
            for i, value in enumerate(values):
                if i:
                    e = exp(odds)
                    odds = log((e * good + 1) / (e + bad))
                found.append(odds)
                odds += value
            return np.array(found)

        return _sigmoid(sweep(own) + np.array(own) + sweep(own[::-1])[::-1])

    def good_shares(self, texts: list[str | None]) -> np.ndarray:
        """Log odds of the share of each text that stands in good lines, by their lengths."""
        mixed, sizes, counts = line_shapes(texts, self.weights[:-1].reshape(3, WIDTH).T)
        before, after = _beside(mixed[:, 1:], counts)
        own = mixed[:, 0] + before[:, 0] + after[:, 1] + self.weights[-1]
        found, begin = [], 0
        for count in counts.tolist():
            weight = sizes[begin : begin + count] + 1
            found.append(self.marginals(own[begin : begin + count]) @ weight / weight.sum())
            begin += count
        share = np.clip(found, 1e-6, 1 - 1e-6)
        return np.log(share / (1 - share))

    def calibrate(self, texts: list[str | None], good: np.ndarray) -> None:
        """Fit the logistic curve from log odds to scores by Newton's method."""
        x = np.column_stack((self.good_shares(texts), np.ones(len(texts))))
        fit = np.array([1.0, 0.0])
        for _ in range(50):
            p = _sigmoid(x @ fit)
            fit += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), (good - p) @ x - 1e-3 * fit)
        self.scale, self.shift = fit

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """How likely each text is labelled good."""
        return _sigmoid(self.scale * self.good_shares(texts) + self.shift)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    texts_per_label: int = 1000,
    max_chars: int = 50_000,
) -> LineField:
    """A field that tells the texts of documents labelled 1 from those labelled 0.

    It learns from at most ``texts_per_label`` different texts of each label,
    chosen by a hash of the text among those of at most ``max_chars``
    characters; a fifth of them calibrates the scores.  Other and null labels
    are ignored.  Without any labelled text every score is 0.5.

    Only hashes meet the labels; texts are read again for the chosen ids.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).where(F.length("text") <= max_chars)
    hashed = texts.select("id", F.xxhash64("text").alias("draw"))
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good"))
    different = hashed.join(marked.where("good IN (0, 1)"), "id").groupBy("good", "draw").agg(F.min("id").alias("id"))
    chosen = [different.where(F.col("good") == good).orderBy("draw").limit(texts_per_label) for good in (0, 1)]
    chosen = stored(chosen[0].union(chosen[1]), "quality-sample")
    sample = texts.join(F.broadcast(chosen), "id").dropDuplicates(["good", "draw"]).toPandas().sort_values(["draw", "good"])
    field = LineField()
    held = sample["draw"].to_numpy() % 5 == 0
    for own, learn in ((~held, field.fit), (held, field.calibrate)):
        part = sample[own] if own.any() else sample
        if len(part):
            learn(part["text"].tolist(), part["good"].to_numpy() == 1)
    return field


def quality_score(spark: SparkSession, field: LineField, text: Column) -> Column:
    """The score of each text, from 0 to 1; null counts as empty."""
    shared = spark.sparkContext.broadcast(field)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts.tolist()))

    return score(text)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from the labels of those not held out."""
    docs = documents(spark, root)
    field = train(docs.where(for_training()), read_table(spark, root, "labels"))
    scored = docs.select("doc_id", (~for_training()).alias("held_out"), quality_score(spark, field, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
