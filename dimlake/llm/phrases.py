"""Removal of long passages that repeat across documents."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimlake.llm.common import documents, stored

_PRIMES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def split_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


class RunHashes:
    """Hashes of all runs of consecutive words, from running sums."""

    def __init__(self, prime: int):
        self.prime = np.uint64(prime)
        self.inverse = np.uint64(pow(prime, -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, words: np.ndarray, run: int) -> np.ndarray:
        """One hash per run of ``run`` of the hashed ``words``."""
        n = len(words)
        if len(self.up) < n:
            steps = np.ones(2 * n, np.uint64)
            steps[1:] = self.prime
            self.up = np.cumprod(steps)
            steps[1:] = self.inverse
            self.down = np.cumprod(steps)
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * self.up[:n])))
        return (total[run:] - total[:-run]) * self.down[: n - run + 1]


def _hashed(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words], dtype=np.uint64)


def picked_phrases(hashes: np.ndarray, span: int) -> np.ndarray:
    """For every ``span`` consecutive phrase hashes, the position of the smallest, the first if several are.

    Equal passages of ``span`` phrases have the same smallest phrase, so the
    picks of two documents meet in every such passage that they share.
    """
    mixed = hashes ^ (hashes >> np.uint64(31))
    windows = np.lib.stride_tricks.sliding_window_view(mixed, span)
    picks = [np.argmin(windows[i : i + 8192], axis=1) + np.arange(i, min(i + 8192, len(windows)))
             for i in range(0, len(windows), 8192)]
    return np.concatenate(picks)


def covered(starts: np.ndarray, lengths: np.ndarray, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in one of the runs."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges[:-1]) > 0


def located(texts: list[bytes], phrases: set[bytes]) -> list[list[int]]:
    """Byte offsets in each text (words joined by one space) at which any of ``phrases`` occurs."""
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        # Latin-1 maps each byte to one character; the spaces keep matches on word borders.
        automaton.add_word(f" {phrase.decode('latin-1')} ", len(phrase))
    automaton.make_automaton()
    return [
        [end - size - 1 for end, size in automaton.iter(f" {text.decode('latin-1')} ")] for text in texts
    ]


def _rows(found: list[tuple], columns: list[str]) -> pd.DataFrame:
    """One frame from (document, array, array, ...) tuples, one row per array element."""
    ids = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
    return pd.DataFrame(dict(zip(columns, [ids, *(np.concatenate(c) for c in list(zip(*found))[1:])])))


def drop_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 50,
    phrase: int = 10,
) -> DataFrame:
    """``docs`` without passages that an earlier document holds; adds n_words and n_removed.

    Words are runs of anything but ASCII white space.  A word goes if it lies
    in ``window`` consecutive words that also start in a document with a
    smaller id, judged on the input.  Kept words are joined by one space; a
    text that loses nothing keeps its own spacing.  A null text has no words
    and stays null.  Rows with a null id keep their text; rows that share an
    id are one document.

    1. Every document picks phrases of ``phrase`` words so that equal windows
       pick the same one; phrases picked by two documents are confirmed.
    2. Confirmed phrases go to the documents that picked them.  Each block of
       documents compiles them into an Aho-Corasick automaton and is streamed
       through it once, so that the number of automata grows with the input
       and the work per document doesn't.
    3. Consecutive windows that pick the same phrase are compared as a whole.
       Only where a phrase has different surroundings are the windows of each,
       from the first document that has them, compared one by one.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("__id"), F.col(text_col).alias("__text")
    )
    span = window - phrase + 1

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = RunHashes(_PRIMES[0])
        for batch in batches:
            out = []
            for doc, text in zip(batch["__id"].tolist(), batch["__text"]):
                words = split_words(text)
                if len(words) >= window:
                    hashes = runs(_hashed(words), phrase)
                    at = np.unique(picked_phrases(hashes, span))
                    _, first = np.unique(hashes[at], return_index=True)
                    at = at[first]
                    out.append((doc, at.astype(np.int32), hashes[at].view(np.int64)))
            if out:
                yield _rows(out, ["__id", "at", "phrase"])

    picks = stored(texts.mapInPandas(pick, "__id long, at int, phrase long"), "phrases")
    confirmed = stored(
        picks.groupBy("phrase").agg(F.min("__id").alias("a"), F.max("__id").alias("b")).where("a < b").select("phrase"),
        "confirmed-phrases",
    )
    shared = picks.join(confirmed, "phrase").groupBy("__id").agg(F.collect_list("at").alias("at"))

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        phrase_runs, window_runs = (RunHashes(p) for p in _PRIMES)
        for batch in batches:
            split = [split_words(t) for t in batch["__text"]]
            phrases = {b" ".join(w[i : i + phrase]) for w, at in zip(split, batch["at"]) for i in at}
            joined = [b" ".join(w) for w in split]
            out = []
            for doc, words, text, found in zip(batch["__id"].tolist(), split, joined, located(joined, phrases)):
                ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
                occurs = np.zeros(len(words), bool)
                occurs[np.searchsorted(ends, np.array(found, np.int64), side="right")] = True
                hashed = _hashed(words)
                hashes = phrase_runs(hashed, phrase)
                picks = picked_phrases(hashes, span)
                starts = np.flatnonzero(np.diff(picks, prepend=-1))
                stops = np.append(starts[1:], len(picks))
                kept = occurs[picks[starts]]
                windows = window_runs(hashed, window).view(np.int64)
                for at, stop in zip(starts[kept].tolist(), stops[kept].tolist()):
                    out.append((doc, at, hashes[picks[at]].view(np.int64), windows[at:stop]))
            yield pd.DataFrame(out, columns=["__id", "at", "phrase", "windows"])

    # Windows are told apart by 128 bits: their own hash and their phrase's.
    found = stored(
        texts.join(shared, "__id")
        .mapInPandas(surroundings, "__id long, at int, phrase long, windows array<long>")
        .withColumn("whole", F.xxhash64("windows")),
        "surroundings",
    )
    firsts = stored(found.groupBy("phrase", "whole").agg(F.min("__id").alias("first")), "first-surroundings")
    several = stored(firsts.groupBy("phrase").count().where("count > 1").select("phrase"), "varied-phrases")
    placed = found.join(firsts, ["phrase", "whole"])
    again = placed.where("__id > first").select("__id", "at", (F.size("windows") + window - 1).alias("length"))
    single = stored(
        placed.where("__id = first")
        .join(several, "phrase", "left_semi")
        .select("__id", "phrase", "at", F.posexplode("windows").alias("i", "hash"))
        .select("__id", "phrase", "hash", (F.col("at") + F.col("i")).alias("at")),
        "windows",
    )
    earliest = stored(
        single.groupBy("phrase", "hash")
        .agg(F.min("__id").alias("first"), F.max("__id").alias("last"))
        .where("first < last")
        .select("phrase", "hash", "first"),
        "repeated-windows",
    )
    alone = single.join(earliest, ["phrase", "hash"]).where("__id > first").select("__id", "at", F.lit(window).alias("length"))
    drops = again.union(alone).groupBy("__id").agg(F.collect_list("at").alias("__at"), F.collect_list("length").alias("__length"))

    @F.pandas_udf("text string, n_words long, n_removed long")
    def keep(texts: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.DataFrame:
        rows = []
        for text, at, length in zip(texts, starts, lengths):
            words = split_words(text)
            if at is None:
                rows.append((text, len(words), 0))
                continue
            gone = covered(np.asarray(at, np.int64), np.asarray(length, np.int64), len(words))
            kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
            rows.append((kept.decode("utf-8", "surrogatepass"), len(words), int(gone.sum())))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    joined = docs.join(drops, F.col(id_col).cast("long") == F.col("__id"), "left")
    columns = [F.col("__kept.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "n_removed")]
    counts = [F.col(f"__kept.{c}") for c in ("n_words", "n_removed")]
    return joined.withColumn("__kept", keep(F.col(text_col), F.col("__at"), F.col("__length"))).select(*columns, *counts)


def passage_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and a digest of what is kept of every document."""
    docs = documents(spark, root).select("doc_id", "text")
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.trim(words).cast("binary"), 256).alias("kept_sha256")
    )
