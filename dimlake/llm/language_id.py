"""Language identification with character n-gram language models."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimlake.llm.common import documents, stored

ORDER = 4
UNKNOWN = "und"
_SPACE = 32
_PIECE = 256
_CODES = np.uint64(0x110000)


@cache
def _folding() -> np.ndarray:
    """For every code point: itself in lower case if it is part of a word, else a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if unicodedata.category(char)[0] in "LM":
            table[code] = ord(char.lower()[0])
    return table


def letters(text: str | None) -> np.ndarray:
    """Code points of ``text`` (composed form): words in lower case, all else as single spaces."""
    codes = np.frombuffer(unicodedata.normalize("NFC", text or "").encode("utf-32-le", "surrogatepass"), "<u4")
    folded = _folding()[codes]
    gap = folded == _SPACE
    keep = ~gap
    keep[1:] |= ~gap[:-1]
    return folded[keep]


def _grams(codes: np.ndarray, order: int) -> np.ndarray:
    """A 64-bit hash of each character with the ``order`` - 1 before it, spaces before the first."""
    padded = np.concatenate((np.full(order - 1, _SPACE, np.uint64), codes.astype(np.uint64)))
    found = padded[: len(codes)].copy()
    for i in range(1, order):
        found *= _CODES
        found += padded[i : i + len(codes)]
    return _mix(found, order)


def _mix(found: np.ndarray, order: int) -> np.ndarray:
    return (found ^ (found >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15 + 2 * order)


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


class KneserNey:
    """An interpolated Kneser-Ney model of one language, in sorted hash arrays.

    Each order keeps the discounted share of its n-grams and the weight that
    each context leaves to the next lower order.
    """

    def __init__(self, grams: list[str], counts: np.ndarray):
        codes = np.array([[ord(c) for c in g] for g in grams], dtype=np.uint64).reshape(-1, ORDER)
        counts = np.asarray(counts, np.float64)
        self.levels = []
        for order in range(ORDER, 0, -1):
            keys, contexts = self._keys(codes, order), self._keys(codes[:, :-1], order - 1)
            ones, twos = (counts == 1).sum(), (counts == 2).sum()
            discount = ones / (ones + 2 * twos) if ones and twos else 0.5
            known, inverse = np.unique(contexts, return_inverse=True)
            total = np.bincount(inverse, counts)
            share = (counts - discount) / total[inverse]
            left = discount * np.bincount(inverse) / total
            rank = np.argsort(keys)
            self.levels.append((keys[rank], share[rank], known, left))
            # The next order counts how many different characters precede each n-gram.
            codes, counts = np.unique(codes[:, 1:], axis=0, return_counts=True)
            counts = counts.astype(np.float64)

    @staticmethod
    def _keys(codes: np.ndarray, order: int) -> np.ndarray:
        found = np.zeros(len(codes), np.uint64)
        for i in range(order):
            found = found * _CODES + codes[:, i]
        return _mix(found, order)

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        """log2 P(last character | the others) for each row of code points."""
        total, weight = np.zeros(len(codes)), np.ones(len(codes))
        for order, (keys, share, known, left) in zip(range(ORDER, 0, -1), self.levels):
            tail = codes[:, ORDER - order :]
            at, hit = _find(keys, self._keys(tail, order))
            total += np.where(hit, weight * share[at], 0)
            at, hit = _find(known, self._keys(tail[:, :-1], order - 1))
            weight *= np.where(hit, left[at], 1)
        return np.log2(total + weight / float(_CODES))


class HashTable:
    """A sorted array of hashes with the position at which each 20-bit prefix starts."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys, np.uint64(2**64 - 1))
        self.starts = np.searchsorted(keys, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44)).astype(np.int32)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = self.starts[wanted >> np.uint64(44)].astype(np.intp)
        while True:
            found = self.keys[at]
            before = found < wanted
            if not before.any():
                return at, found == wanted
            at += before


@dataclass
class LanguageModels:
    """All languages' models over one sorted table of the n-grams that any of them knows."""

    names: list[str]
    models: list[KneserNey]
    table: HashTable
    scores: np.ndarray
    sharpness: float = 1.0
    typical: np.ndarray | None = None  # per language: mean, spread between and within texts
    limit: float = np.inf
    met: dict = field(default_factory=dict)

    @classmethod
    def fit(cls, counts: pd.DataFrame) -> LanguageModels:
        """From columns lang, gram (``ORDER`` characters) and n."""
        names = sorted(counts["lang"].unique())
        models = [KneserNey(c["gram"].tolist(), c["n"].to_numpy()) for _, c in counts.groupby("lang", sort=True)]
        grams = np.array([[ord(c) for c in g] for g in counts["gram"].unique()], dtype=np.uint64)
        keys = KneserNey._keys(grams, ORDER)
        rank = np.argsort(keys)
        scores = np.stack([m.log_probability(grams) for m in models], axis=1)[rank]
        return cls(names, models, HashTable(keys[rank]), np.pad(scores.T, ((0, 0), (0, 1))).astype(np.float32))

    def _unseen(self, keys: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """Scores of n-grams outside the table; they recur, so they are remembered."""
        new = [i for i, k in enumerate(keys.tolist()) if k not in self.met]
        if len(self.met) + len(new) > 200_000:
            self.met.clear()
            new = list(range(len(keys)))
        if new:
            found = np.stack([m.log_probability(grams[new]) for m in self.models], axis=1)
            self.met.update(zip(keys[new].tolist(), found))
        return np.array([self.met[k] for k in keys.tolist()]).T

    def entropies(self, text: str | None, variance: bool = False) -> tuple[int, np.ndarray, float, np.ndarray]:
        """Characters scored, and bits per character: under each language, under each piece's best, their variance.

        A text that quotes another known language has a low entropy piece by
        piece, though not under any one language.
        """
        if not any(map(str.isalpha, text or "")):
            return 0, np.zeros(len(self.names)), 0.0, np.zeros(len(self.names))
        codes = letters(text)
        total, best, squares = np.zeros(len(self.names)), 0.0, np.zeros(len(self.names))
        for begin in range(0, len(codes), 1 << 18):
            part = codes[max(0, begin - ORDER + 1) : begin + (1 << 18)]
            skip = min(begin, ORDER - 1)
            keys = _grams(part, ORDER)[skip:]
            at, hit = self.table.find(keys)
            scores = np.stack([row.take(at, mode="clip") for row in self.scores])
            if not hit.all():
                missed = np.flatnonzero(~hit)
                padded = np.concatenate((np.full(ORDER - 1, _SPACE, np.uint64), part.astype(np.uint64)))
                grams = np.lib.stride_tricks.sliding_window_view(padded, ORDER)[missed + skip]
                scores[:, missed] = self._unseen(keys[missed], grams)
            pieces = np.add.reduceat(scores, np.arange(0, scores.shape[1], _PIECE), axis=1)
            total -= pieces.sum(axis=1)
            best -= pieces.max(axis=0).sum()
            if variance:
                squares += np.square(scores).sum(axis=1)
        mean = total / len(codes)
        return len(codes), mean, best / len(codes), squares / len(codes) - mean**2

    def calibrate(self, texts: pd.DataFrame, slack: float = 2.0) -> None:
        """Fit confidence and rejection to ``texts`` (lang, text) that the models have not seen.

        Confidence is a softmax over entropies whose sharpness has the highest
        likelihood.  A text is rejected when its entropy lies further above its
        language's mean than ``slack`` times nearly all calibration texts; the
        furthest twentieth may be mislabelled and is left out.
        """
        found = [(self.names.index(lang), *self.entropies(text, variance=True)) for lang, text in zip(texts["lang"], texts["text"])]
        found = [f for f in found if f[1]]
        truth = np.array([f[0] for f in found], np.int64)
        mean = np.array([f[2] for f in found]).reshape(-1, len(self.names))
        rows = np.arange(len(found))
        grid = 2.0 ** np.arange(-2, 7)
        gain = [np.log(np.maximum(self._softmax(mean, s)[rows, truth], 1e-12)).sum() for s in grid]
        self.sharpness = float(grid[int(np.argmax(gain))])
        self.typical = np.tile([4.0, 0.5, 4.0], (len(self.names), 1))
        excess = [7.0]  # clean texts reach this now and then, unknown languages more than twice as much
        for lang in range(len(self.names)):
            own = [(f[1], f[3], f[4][lang]) for f in found if f[0] == lang]
            if len(own) >= 10:
                size, bits, within = np.array(own).T
                centre = np.median(bits)
                spread = 1.4826 * np.median(np.abs(bits - centre)) + 0.02
                self.typical[lang] = centre, spread, max(np.median(within), 0.1)
                excess.append(np.quantile(self._excess(lang, size, bits), 0.95))
        self.limit = slack * max(excess)

    @staticmethod
    def _softmax(bits: np.ndarray, sharpness: float) -> np.ndarray:
        weight = np.exp2(-sharpness * (bits - bits.min(axis=-1, keepdims=True)))
        return weight / weight.sum(axis=-1, keepdims=True)

    def _excess(self, lang: int, size, bits):
        mean, spread, within = self.typical[lang]
        return (bits - mean) / np.sqrt(spread**2 + within / size)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether the text is accepted.

        Null texts and texts without a letter are ``und`` and not accepted.
        """
        if not self.names:
            return UNKNOWN, 0.0, any(map(str.isalpha, text or ""))
        size, bits, mixed, _ = self.entropies(text)
        if not size:
            return UNKNOWN, 0.0, False
        best = int(np.argmin(bits))
        accepted = self.typical is None or bool(self._excess(best, size, mixed) <= self.limit)
        return self.names[best], float(self._softmax(bits, self.sharpness)[best]), accepted


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for begin in range(0, len(texts), 256):
                spaces = np.full(ORDER - 1, _SPACE, np.uint32)
                codes = np.concatenate([np.concatenate((spaces, letters(t))) for t in texts[begin : begin + 256]])
                keys = _grams(codes, ORDER)
                _, first, n = np.unique(keys, return_index=True, return_counts=True)
                first, n = first[first >= ORDER - 1], n[first >= ORDER - 1]
                grams = np.lib.stride_tricks.sliding_window_view(codes, ORDER)[first - ORDER + 1]
                chars = ["".join(map(chr, g)) for g in grams.tolist()]
                yield pd.DataFrame({"lang": lang, "gram": chars, "n": n})


def train(
    labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id", texts_per_language: int = 2000
) -> LanguageModels:
    """Models of every language of ``labelled``, from a bounded sample of its texts.

    Each language with a non-null label gives about ``texts_per_language``
    whole texts, chosen by hash; a tenth of them calibrates
    confidence and rejection.  Without any labelled text with a letter there
    are no languages: every text is then accepted as ``und``.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModels([], [], HashTable(np.zeros(0, np.uint64)), np.zeros((0, 1), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))])
    draw = F.pmod(F.xxhash64("id", "text"), F.lit(1_000_003)) / 1_000_003
    sample = stored(
        rows.where(draw < share[F.col("lang")]).select("lang", "text", (F.pmod(F.hash("text"), F.lit(10)) == 0).alias("held")),
        "language-sample",
    )
    learned = sample.where(~F.col("held"))
    if not learned.take(1):
        learned = sample
    counts = (
        learned.select("lang", "text")
        .mapInPandas(_count_grams, "lang string, gram string, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    models = LanguageModels.fit(counts.toPandas())
    known = F.col("lang").isin(models.names)
    models.calibrate(sample.where(F.col("held") & known).select("lang", "text").toPandas())
    return models


def predicted(spark: SparkSession, models: LanguageModels, text: Column) -> Column:
    """A struct of lang, score and accepted for each text."""
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score", "accepted"])

    return predict(text)


def for_training(id_col: str = "doc_id") -> Column:
    """True for the two thirds of documents that models may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 != 1, F.lit(True))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, by models of the documents not held out."""
    docs = documents(spark, root)
    models = train(docs.where(for_training()))
    found = docs.select("doc_id", predicted(spark, models, F.col("text")).alias("p"))
    return found.select(
        "doc_id", (~for_training()).alias("held_out"), F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted"
    )
