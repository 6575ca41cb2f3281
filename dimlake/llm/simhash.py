"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimlake.llm.common import connected_components, documents, stored


def fingerprint(text: str | None, words: int = 3) -> int:
    """64-bit SimHash of the ``words``-word shingles of ``text``, as a signed long.

    A-Z are lower-cased, words are runs of anything but ASCII white space,
    shingles are hashed with XXH64 (seed 42).  A text with fewer words is one
    shingle; a text without words (or null) has fingerprint zero.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = min(words, len(parts))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[s:e], 42) for s, e in zip(starts[: len(parts) - n + 1].tolist(), ends[n - 1 :].tolist())],
        dtype="<u8",
    )
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(text: Column, words: int = 3) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return of(text)


def _ball(value: Column, low: int, high: int) -> Column:
    """``value`` with one bit of the segment [low, high) flipped, for each bit."""
    flips = F.array(*[F.lit((1 << i) - (1 << 64 if i == 63 else 0)).cast("long") for i in range(low, high)])
    return F.transform(flips, lambda bit: value.bitwiseXOR(bit))


def near_candidates(prints: DataFrame, segments: int = 4) -> DataFrame:
    """The distinct fingerprints that share two of their segments with another one.

    Two bits lie in two segments at most, so any others differ in more than
    two bits.  A fingerprint stands in one table for each pair of segments.
    """
    width = 64 // segments
    parts = [((1 << width) - 1) << (width * i) for i in range(segments)]
    masks = [a | b for i, a in enumerate(parts) for b in parts[i + 1 :]]
    signed = [F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks]
    tables = F.transform(F.array(*signed), lambda m: F.struct(m.alias("table"), F.col("print").bitwiseAND(m).alias("key")))
    # Spread first: the few files of distinct fingerprints would make few tasks.
    entries = prints.repartition("print").select("print", F.inline(tables))
    shared = entries.groupBy("table", "key").agg(F.min("print").alias("least"), F.max("print").alias("most")).where("least <> most")
    return entries.join(shared.select("table", "key"), ["table", "key"]).select("print").distinct()


def linked_fingerprints(prints: DataFrame, max_bits: int, segments: int = 4) -> DataFrame:
    """Links (a, b: fingerprints) that connect all fingerprints within ``max_bits`` bits.

    ``prints`` holds distinct fingerprints in column ``print``.  Those that
    share enough segments with another one (see ``near_candidates``) go on.
    Each of them enters a table under each value of the radius-1 Hamming ball
    of each of its segments, the other segments unchanged, and under itself.
    Two fingerprints at distance two or less meet under such a value, so
    matches are fetched by equality.  A value is shared by 65 fingerprints at
    most, and members of an entry are linked to one of them, after checking
    the complete distance; so a large group of similar fingerprints makes
    neither a large entry nor all its pairs.  (Entries under one segment's
    value alone would hold all fingerprints that share it.)
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    if max_bits == 0:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).limit(0)
    width = 64 // segments
    value = F.col("print")
    balls = [_ball(value, at, at + width) for at in range(0, 64, width)]
    near = stored(near_candidates(prints, segments), "near-fingerprints")
    entries = near.repartition("print").select("print", F.explode(F.concat(F.array(value), *balls)).alias("entry"))
    # At distance one, one of the two fingerprints is the entry itself.
    head = F.min("print") if max_bits == 2 else F.min(F.when(F.col("print") == F.col("entry"), value))
    matches = (
        entries.groupBy("entry")
        .agg(F.collect_list("print").alias("members"), head.alias("b"))
        .where(F.size("members") > 1)
        .select(F.explode("members").alias("a"), "b")
    )
    return matches.where(
        (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    ).distinct()


def simhash_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 2
) -> DataFrame:
    """(id, fingerprint: long, component_id) for every row of ``docs``.

    Documents are linked when their fingerprints differ in ``max_bits`` bits or
    fewer; ``component_id`` is the smallest id reachable over links.  Null
    texts and texts without words share fingerprint zero.  Rows with a null id
    are returned with the component of their fingerprint; repeated ids are
    separate rows of one document.
    """
    marked = stored(
        docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), words).alias("print")), "fingerprints"
    )
    classes = stored(marked.groupBy("print").agg(F.min("id").alias("first")), "classes")
    links = linked_fingerprints(classes.select("print"), max_bits)
    joined = connected_components(links)
    # Components are named by fingerprints so far; rename by smallest id.
    of = classes.join(joined.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    of = stored(of, "members")
    names = stored(of.groupBy("component").agg(F.min("first").alias("component_id")), "components")
    of = stored(of.join(names, "component").select("print", "component_id"), "classes")
    return marked.join(of, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")


def simhash_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash_components(documents(spark, root), words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
