"""Packing tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import os
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from dimlake.llm.common import documents, stored

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_BYTES = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
_BIN = "filled int, members array<struct<id:long,offset:int>>"


class WordTokenizer:
    """Token ids of texts, each distinct word encoded once.

    For tokenizers that never join characters across a space or line end, so
    that a text's ids are those of its words in a row.  If the tokenizer also
    ignores case and splits letters from punctuation, words of letters go
    straight to its model, which takes half the time.
    """

    def __init__(self, path: str, keep: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.keep = keep
        self.known: dict[str, bytes] = {}
        self.spelling: dict[str, str] = {}
        self.plain = all(
            self._encoded([whole])[0] == b"".join(self._packed(self._modelled(part)) for part in parts)
            for whole, parts in {"Words,": ("words", ","), "É.": ("é", "."), "xyZZy": ("xyzzy",)}.items()
        )

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return np.array(ids, dtype="<u4").tobytes()

    def _encoded(self, words: list[str]) -> list[bytes]:
        return [self._packed(e.ids) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _modelled(self, word: str) -> list[int]:
        """The model's ids of one run of characters, spelt in its byte alphabet."""
        for char in set(word) - self.spelling.keys():
            self.spelling[char] = _BYTES.pre_tokenize_str(char)[0][0]
        return [t.id for t in self.tokenizer.model.tokenize("".join(map(self.spelling.__getitem__, word)))]

    def _letters(self, word: str) -> bytes | None:
        """Ids of a word of letters, with a comma or full stop at most; None for other words."""
        tail = word[-1:] if word[-1:] in (",", ".") else ""
        core = word[: len(word) - len(tail)]
        # Final sigma has two lower-case forms.
        small = core.lower() if "\u03a3" not in core else ""
        if not (small.isalpha() and core.isalpha() and unicodedata.is_normalized("NFC", core)):
            return None
        if (ids := self.known.get(small)) is None:
            ids = self.known[small] = self._packed(self._modelled(small))
        if tail and tail not in self.known:
            self.known[tail] = self._packed(self._modelled(tail))
        return ids + self.known[tail] if tail else ids

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            new = {w for w in words if w not in self.known}
            if len(self.known) + len(new) > self.keep:
                self.known.clear()
                new = set(words)
            other = []
            for word in new:
                if self.plain and (ids := self._letters(word)) is not None:
                    self.known[word] = ids
                else:
                    other.append(word)
            self.known.update(zip(other, self._encoded(other)))
            yield b"".join(map(self.known.__getitem__, words))


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, length: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): documents as token ids and a closing id 0.

    Documents longer than ``length`` ids are cut into pieces of ``length``; the
    last one may be shorter.  A null text is an empty one: just the closing id.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _tokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["id"], encode([t or "" for t in batch["text"]])):
                ids += b"\0\0\0\0"
                for n, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append((doc, n, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(cut, _PIECE)


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item positions, largest items first, each into the fullest bin that it fits."""
    bins: list[list[int]] = []
    room: list[int] = []  # distinct free sizes in order, with the bins that have them
    by_room: dict[int, list[int]] = {}
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        at = bisect_left(room, size)
        if at == len(room):
            chosen, free = len(bins), capacity
            bins.append([])
        else:
            free = room[at]
            chosen = by_room[free].pop()
            if not by_room[free]:
                del by_room[free], room[at]
        bins[chosen].append(item)
        free -= size
        if free:
            if free not in by_room:
                insort(room, free)
                by_room[free] = []
            by_room[free].append(chosen)
    return bins


def _packer(capacity: int, block: int):
    """Packs the bins of a task best-fit, ``block`` at a time, moving their members along."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= block:
                yield packed(pd.concat(held, ignore_index=True))
                held = []
        if held:
            yield packed(pd.concat(held, ignore_index=True))

    def packed(items: pd.DataFrame) -> pd.DataFrame:
        filled, members = items["filled"].to_numpy(), items["members"].tolist()
        rows = []
        for found in best_fit(filled, capacity):
            at, inside = 0, []
            for item in found:
                inside += [(m["id"], m["offset"] + at) for m in members[item]]
                at += int(filled[item])
            rows.append((at, [{"id": i, "offset": o} for i, o in inside]))
        return pd.DataFrame(rows, columns=["filled", "members"])

    return pack


def pack_pieces(
    pieces: DataFrame, capacity: int, fan_in: int = 8, full: float = 0.995, block: int = 100_000
) -> DataFrame:
    """``pieces`` with sequence_id and offset: their place in sequences of ``capacity`` ids.

    Partitions pack their pieces best-fit.  Bins filled to ``full`` are done;
    the others become items of the next round, on ``fan_in`` times fewer
    partitions, until they fit in one.  More than ``block`` bins that a round
    hardly merges any more, such as those that are all just over half full,
    stay as they are.  A task packs ``block`` items at a time and a bin has at
    most ``capacity`` members, so memory is bounded.  Null and repeated ids
    are pieces like any others.
    Sequence numbers are unique but not consecutive.
    """
    spark = pieces.sparkSession
    keyed = stored(pieces.withColumn("_key", F.monotonically_increasing_id()), "pieces")
    whole = F.col("length") == capacity
    items = keyed.where(~whole).select(
        F.col("length").cast("int").alias("filled"),
        F.array(F.struct(F.col("_key").alias("id"), F.lit(0).alias("offset"))).alias("members"),
    )
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pack = _packer(capacity, block)
    done, before = [], None
    while True:
        bins = stored(items.repartition(parts).mapInPandas(pack, _BIN), "bins")
        items = bins.where(F.col("filled") < full * capacity)
        left = items.count()
        settled = left > block and before is not None and left > 0.95 * before
        if parts == 1 or settled:
            done.append(bins)
            break
        done.append(bins.where(F.col("filled") >= full * capacity))
        parts, before = max(-(-parts // fan_in), -(-left // block)), left
    places = done[0]
    for more in done[1:]:
        places = places.union(more)
    # A bin is known by its first member's key.
    placed = places.select(F.col("members")[0]["id"].alias("sequence_id"), F.inline("members")).select(
        F.col("id").alias("_key"), "sequence_id", F.col("offset").cast("long").alias("offset")
    )
    alone = keyed.where(whole).select("*", F.col("_key").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return keyed.where(~whole).join(placed, "_key").select(alone.columns).union(alone).drop("_key")


def packing_report(spark: SparkSession, root: str, tokenizer_path: str | None = None, length: int = 2048) -> DataFrame:
    """Every piece of every document with its place in a training sequence.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names, on every machine.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(token_pieces(documents(spark, root), path, length), length)
