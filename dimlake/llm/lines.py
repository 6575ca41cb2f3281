"""Removal of lines that repeat across documents."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimlake.llm.common import documents, stored

_PROBES = 4
_CHUNK = 1 << 16  # bytes of a filter that travel as one row


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """The key of each line of ``text``: stripped, A-Z lower-cased; None if shorter than ``min_chars``."""
    keys = [line.strip().lower() for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n")]
    return [
        k if len(k) >= 4 * min_chars or len(k) >= min_chars and len(k.decode("utf-8", "surrogatepass")) >= min_chars
        else None
        for k in keys
    ]


def _positions(keys: list[bytes], bits: int) -> np.ndarray:
    """Filter bits of each key, one row of ``_PROBES`` positions per key."""
    digest = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], dtype=np.uint64)
    step = (digest >> np.uint64(32)) | np.uint64(1)
    probes = digest[:, None] + np.arange(_PROBES, dtype=np.uint64) * step[:, None]
    return (probes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)) % np.uint64(bits)


class LineFilters:
    """Two Bloom filters over line keys: bits met at least once, and at least twice.

    Filters of two sets of documents combine to those of both sets: a bit met
    once in each is met twice.  A key found in two documents therefore has all
    its bits in ``twice``; a few other keys may too.
    """

    def __init__(self, size: int):
        self.once = np.zeros(size, np.uint8)
        self.twice = np.zeros(size, np.uint8)

    def add(self, keys: list[bytes]) -> None:
        at, times = np.unique(_positions(keys, 8 * len(self.once)), return_counts=True)
        at = at.astype(np.int64)
        mask = np.left_shift(1, at & 7).astype(np.uint8)
        again = (times > 1) | ((self.once[at >> 3] & mask) > 0)
        np.bitwise_or.at(self.twice, at[again] >> 3, mask[again])
        np.bitwise_or.at(self.once, at >> 3, mask)

    def merge(self, once: np.ndarray, twice: np.ndarray) -> None:
        self.twice |= twice | (self.once & once)
        self.once |= once


def repeated_bits(docs: DataFrame, text_col: str, min_chars: int, size: int) -> np.ndarray:
    """The ``twice`` filter over all documents, ``size`` bytes whatever their number.

    Each task fills its own pair of filters; their pieces are merged by piece
    number in the cluster, one at a time.
    """
    schema = "chunk int, once binary, twice binary"

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filters = LineFilters(size)
        for batch in batches:
            keys: list[bytes] = []
            for text in batch[text_col]:
                keys.extend({k for k in line_keys(text, min_chars) if k is not None})
            if keys:
                filters.add(keys)
        rows = [
            (i // _CHUNK, *(zlib.compress(f[i : i + _CHUNK].tobytes(), 1) for f in (filters.once, filters.twice)))
            for i in range(0, size, _CHUNK)
            if filters.once[i : i + _CHUNK].any()
        ]
        yield pd.DataFrame(rows, columns=["chunk", "once", "twice"])

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict[int, LineFilters] = {}
        for batch in batches:
            for chunk, *packed in batch.itertuples(index=False):
                once, twice = (np.frombuffer(zlib.decompress(p), np.uint8) for p in packed)
                merged.setdefault(chunk, LineFilters(len(once))).merge(once, twice)
        rows = [(c, b"", zlib.compress(f.twice.tobytes(), 1)) for c, f in merged.items()]
        yield pd.DataFrame(rows, columns=["chunk", "once", "twice"])

    pieces = docs.select(text_col).mapInPandas(fill, schema).repartition("chunk").mapInPandas(merge, schema)
    twice = np.zeros(size, np.uint8)
    for row in pieces.select("chunk", "twice").toLocalIterator():
        piece = np.frombuffer(zlib.decompress(row["twice"]), np.uint8)
        twice[row["chunk"] * _CHUNK :][: len(piece)] = piece
    return twice


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 10,
    filter_mb: int = 16,
) -> DataFrame:
    """``docs`` without lines that an earlier document holds; adds n_lines and n_dropped.

    A line's key is the line without ASCII white space at its ends, A-Z in
    lower case.  Keys of ``min_chars`` code points or more that two or more
    documents hold lose all their lines except in the document with the
    smallest id.  A null or empty text is one empty line; null stays null.
    Rows with a null id keep all lines; rows that share an id are one document
    and lose the same lines.

    Only lines that pass the twice-seen filter are shuffled, to be confirmed
    by digest.  With more than about 2 million distinct lines per MB of
    ``filter_mb`` more lines pass, so the shuffle grows; results don't change.
    """
    spark = docs.sparkSession
    twice = spark.sparkContext.broadcast(repeated_bits(docs, text_col, min_chars, max(1, filter_mb) << 20))

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = twice.value
        for batch in batches:
            ids, at, digests = [], [], []
            for doc, text in zip(batch["__id"].tolist(), batch["__text"]):
                numbered = [(n, k) for n, k in enumerate(line_keys(text, min_chars)) if k is not None]
                if not numbered:
                    continue
                bits = _positions([k for _, k in numbered], 8 * len(seen)).astype(np.int64)
                hit = ((seen[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1).all(axis=1)
                for i in np.flatnonzero(hit).tolist():
                    ids.append(doc)
                    at.append(numbered[i][0])
                    digests.append(hashlib.blake2b(numbered[i][1], digest_size=16).digest())
            yield pd.DataFrame({"__id": pd.Series(ids, dtype="int64"), "line": pd.Series(at, dtype="int32"), "digest": digests})

    found = stored(
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("__id"), F.col(text_col).alias("__text"))
        .mapInPandas(suspects, "__id long, line int, digest binary"),
        "suspect-lines",
    )
    firsts = stored(
        found.groupBy("digest")
        .agg(F.min("__id").alias("first"), F.max("__id").alias("last"))
        .where("first < last")
        .select("digest", "first"),
        "repeated-lines",
    )
    drops = (
        found.join(firsts, "digest")
        .where("__id > first")
        .groupBy("__id")
        .agg(F.collect_set("line").alias("__drop"))
    )

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def keep(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        rows = []
        for text, drop in zip(texts, drops):
            lines = (text or "").split("\n")
            gone = set() if drop is None else set(drop)
            kept = "\n".join(line for n, line in enumerate(lines) if n not in gone) if gone else text
            rows.append((kept, len(lines), len(gone)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    joined = docs.join(drops, F.col(id_col).cast("long") == F.col("__id"), "left")
    columns = [F.col("__kept.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")]
    counts = [F.col(f"__kept.{c}") for c in ("n_lines", "n_dropped")]
    return joined.withColumn("__kept", keep(F.col(text_col), F.col("__drop"))).select(*columns, *counts)


def line_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and a digest of what is kept of every document."""
    docs = documents(spark, root).select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )
