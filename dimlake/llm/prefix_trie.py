"""The trie of conversation prefixes: which conversations begin alike, and what sharing their turns saves.

Conversations are sorted by their turns, so the members of a node, all that
begin with the same turns, stand side by side.  Each node finds its first and
last member by binary search over a sparse table of the prefix lengths that
neighbours share.  Every task holds one block of the sorted conversations;
nodes that reach beyond a block are merged from the shares of all blocks they
touch.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimlake.llm.common import stored

TURN = 16  # bytes of a turn's digest
MEASURES = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
NO_ENDS = sha256(b"").hexdigest()


def shared_turns(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each sequence but the first shares with the one before it.

    ``turns`` holds the digests of all sequences one after another, as rows.
    """
    size = np.minimum(lengths[1:], lengths[:-1])
    row = np.repeat(np.arange(1, len(lengths)), size)
    step = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    differ = (turns[starts[row] + step] != turns[starts[row - 1] + step]).any(axis=1)
    found = size.copy()
    np.minimum.at(found, row[differ] - 1, step[differ])
    return found


class SparseMinimum:
    """Minima of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 1 << len(self.levels) <= len(values):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            found = last.copy()
            found[:-half] = np.minimum(last[:-half], last[half:])
            self.levels.append(found)
        self.levels = np.stack(self.levels)

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value of each range, both ends included."""
        level = np.frexp(last - first + 1)[1] - 1
        return np.minimum(self.levels[level, first], self.levels[level, last + 1 - (1 << level)])


class Block:
    """Neighbouring conversations of the sorted order, and the measures of their prefixes.

    ``before`` and ``after`` are the turns shared with the conversations on
    either side of the block, -1 where there is none.
    """

    def __init__(self, row):
        self.ids = np.frombuffer(row.ids, np.int64)
        self.lengths = np.frombuffer(row.lengths, np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.turns = np.frombuffer(row.turns, np.uint64).reshape(-1, TURN // 8)
        self.before, self.after = int(row.before), int(row.after)
        n = len(self.ids)
        self.shared = np.concatenate(([self.before], shared_turns(self.turns, self.starts, self.lengths), [self.after]))
        self.prefixes, self.least_id = SparseMinimum(self.shared), SparseMinimum(self.ids)
        self.words = np.concatenate(([0], np.cumsum(np.frombuffer(row.words, np.int64))))
        own = self.shared[:n]
        self.repeated = np.concatenate(([0], np.cumsum(self.words_until(np.arange(n), np.maximum(own, 0)))))
        self.leaves = np.concatenate(([0], np.cumsum(self.shared[1:] < self.lengths)))
        # Where a node of ``shared`` turns gets one more child, by that number and place.
        self.branches = np.sort((own * (n + 1) + np.arange(n))[self.lengths > own])
        same = (own == self.lengths) & (np.arange(n) > 0)
        same[1:] &= self.lengths[1:] == self.lengths[:-1]
        self.runs = np.append(np.flatnonzero(~same), n)

    def words_until(self, rows, depth):
        return self.words[self.starts[rows] + depth] - self.words[self.starts[rows]]

    def extents(self, rows: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last conversation of the block that share the first ``depth`` turns of each row."""
        first, last, n = rows.copy(), rows.copy(), len(self.ids)
        for level in range(len(self.prefixes.levels) - 1, -1, -1):
            step, table = 1 << level, self.prefixes.levels[level]
            wider = (first >= step) & (table[np.maximum(first - step + 1, 0)] >= depth)
            first[wider] -= step
            wider = (last + step < n) & (table[np.minimum(last + 1, n)] >= depth)
            last[wider] += step
        return first, last

    def measure(self, first: np.ndarray, last: np.ndarray, depth: np.ndarray) -> list[np.ndarray]:
        """The block's share in the ``MEASURES`` of nodes with these members.

        A member saves the words that it shares with its neighbour before it,
        but for those above the node; a node's first member saves nothing.
        """
        n = len(self.ids)
        starts = depth > self.shared[first]
        above = self.words_until(first, np.maximum(depth - 1, 0))
        begin = first + starts
        saved = self.repeated[last + 1] - self.repeated[begin] - (last + 1 - begin) * above
        key = depth * (n + 1)
        children = np.searchsorted(self.branches, key + last, "right") - np.searchsorted(self.branches, key + first)
        children += starts & (self.lengths[first] > depth)
        return [self.least_id.between(first, last), last + 1 - first, children, self.leaves[last + 1] - self.leaves[first], saved]

    def ends(self, first: int, depth: int) -> str | None:
        """Ids of the members that have no further turn; they are the first of the node."""
        if self.lengths[first] != depth:
            return None
        return ",".join(map(str, self.ids[first : self.runs[np.searchsorted(self.runs, first, "right")]].tolist()))

    def open_nodes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, depths and sides of the nodes that reach over the block's start (True) or only over its end."""
        rows = np.repeat([0, len(self.ids) - 1], [self.before + 1, self.after + 1])
        depth = np.concatenate((np.arange(self.before + 1), np.arange(self.after + 1)))
        left = np.arange(len(rows)) <= self.before
        again = ~left & (self.extents(rows, depth)[0] == 0) & (depth <= self.before)
        return rows[~again], depth[~again], left[~again]

    def prefix_keys(self, row: int, depths: np.ndarray) -> list[bytes]:
        """Digests of the row's first turns, for each of the ascending ``depths``."""
        turns = self.turns[self.starts[row] : self.starts[row] + self.lengths[row]].tobytes()
        running, at, keys = sha256(), 0, []
        for depth in depths.tolist():
            running.update(turns[TURN * at : TURN * depth])
            at = depth
            keys.append(running.digest())
        return keys


def _packed(sequences: DataFrame) -> DataFrame:
    """Blocks of the sorted conversations, one row each; ``block`` ascends in sorted order."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, batch in enumerate(batches):
            lengths = batch["path"].str.len().to_numpy(np.int64) // TURN
            words = np.concatenate([np.zeros(0, np.int64), *batch["words"]]).astype(np.int64)
            yield pd.DataFrame(
                {
                    "part": batch["part"].iloc[:1].to_numpy(),
                    "number": number,
                    "first": batch["path"].iloc[:1].to_numpy(),
                    "last": batch["path"].iloc[-1:].to_numpy(),
                    "ids": [batch["conv_id"].to_numpy(np.int64).tobytes()],
                    "lengths": [lengths.tobytes()],
                    "turns": [b"".join(batch["path"])],
                    "words": [words.tobytes()],
                }
            )

    ordered = sequences.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    schema = "part long, number long, first binary, last binary, ids binary, lengths binary, turns binary, words binary"
    packed = ordered.withColumn("part", F.spark_partition_id()).mapInPandas(pack, schema)
    return stored(packed.withColumn("block", F.expr("(part << 32) + number")), "conversation-blocks")


def _edges(blocks: DataFrame) -> DataFrame:
    """Per block, the turns that it shares with its neighbours on both sides.

    Only the first and last block of each partition look beyond it, so the
    window over everything has one row per partition.
    """

    @F.pandas_udf("long")
    def common(one: pd.Series, other: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(one, other):
            if a is None or b is None:
                found.append(-1)
                continue
            size = min(len(a), len(b)) // TURN
            x, y = (np.frombuffer(v, np.uint64, size * TURN // 8).reshape(-1, TURN // 8) for v in (a, b))
            found.append(int(np.append((x != y).any(axis=1), True).argmax()))
        return pd.Series(found, dtype="int64")

    parts = blocks.groupBy("part").agg(F.min_by("first", "number").alias("first"), F.max_by("last", "number").alias("last"))
    across = Window.orderBy("part")
    parts = parts.select("part", F.lag("last").over(across).alias("_last"), F.lead("first").over(across).alias("_first"))
    within = Window.partitionBy("part").orderBy("number")
    near = blocks.select(
        "part", "block", "first", "last", F.lag("last").over(within).alias("_p"), F.lead("first").over(within).alias("_n")
    ).join(parts, "part")
    return stored(
        near.select(
            "block",
            common(F.coalesce("_p", "_last"), F.col("first")).alias("before"),
            common(F.col("last"), F.coalesce("_n", "_first")).alias("after"),
        ),
        "conversation-edges",
    )


def _shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each block's share in the nodes that reach beyond it."""
    for batch in batches:
        for row in batch.itertuples():
            block = Block(row)
            rows, depth, left = block.open_nodes()
            if not len(rows):
                continue
            first, last = block.extents(rows, depth)
            found = pd.DataFrame(dict(zip(MEASURES, block.measure(first, last, depth))))
            found["key"] = block.prefix_keys(0, depth[left]) + block.prefix_keys(-1, depth[~left])
            found["ends"] = [block.ends(f, d) for f, d in zip(first.tolist(), depth.tolist())]
            yield found.assign(block=row.block, depth=depth, at_start=left)


def _hash_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest per key over its texts, which arrive in order; holds one batch at a time."""
    key, running = None, None
    for batch in batches:
        found = []
        for k, text in zip(batch["key"], batch["ends"]):
            if k != key:
                if key is not None:
                    found.append((key, running.hexdigest()))
                key, running = k, sha256(text.encode())
            else:
                running.update(b"," + text.encode())
        if found:
            yield pd.DataFrame(found, columns=["key", "ends_sha256"])
    if key is not None:
        yield pd.DataFrame([(key, running.hexdigest())], columns=["key", "ends_sha256"])


def _finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes whose first member stands in a block, with all measures."""
    for batch in batches:
        for row in batch.itertuples():
            block = Block(row)
            n = len(block.ids)
            count = block.lengths - block.shared[:n]
            rows = np.repeat(np.arange(n), count)
            depth = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count) + block.shared[rows] + 1
            first, last = block.extents(rows, depth)
            found = pd.DataFrame(dict(zip(MEASURES, block.measure(first, last, depth))))
            digests = np.full(len(rows), NO_ENDS, object)
            for i in np.flatnonzero(block.lengths[first] == depth).tolist():
                digests[i] = sha256(block.ends(int(first[i]), int(depth[i])).encode()).hexdigest()
            found["ends_sha256"] = digests

            parents = np.maximum(depth - 1, 0)
            up_first, up_last = block.extents(rows, parents)
            parent = block.least_id.between(up_first, up_last)
            merged = {True: {}, False: {}}
            for node in row.merged if row.merged is not None else ():
                merged[node["at_start"]][node["depth"]] = node
            beyond = np.flatnonzero((last == n - 1) & (depth <= block.after)).tolist()
            for name in [*MEASURES, "ends_sha256"]:
                values = found[name].to_numpy(copy=True)
                for i in beyond:
                    values[i] = merged[False][int(depth[i])][name]
                found[name] = values
            at_start = (up_first == 0) & (parents <= block.before)
            at_end = (up_last == n - 1) & (parents <= block.after)
            for i in np.flatnonzero(at_start | at_end).tolist():
                parent[i] = merged[bool(at_start[i])][int(parents[i])]["conv_id"]
            found["parent_conv_id"] = pd.Series(parent).astype("Int64").where(depth > 0)
            yield found.assign(depth=depth)


def prefix_nodes(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns``: one row per node of their trie.

    ``turns`` has conv_id, turn, role and text.  Turns follow by ``turn``,
    null first, then by content; a null role or text is an empty one.  Rows
    without conv_id are left out.  ``ids`` may name further conversations
    (conv_id), which have no turns; the root holds them.

    A node is named by its smallest member conv_id and its depth in turns.
    Columns: conv_id, depth, parent_conv_id (null for the root, depth 0),
    n_convs (members), n_children, n_leaves (childless nodes below it, or
    itself), saved_tokens (words that its subtree need not repeat when every
    node is stored once) and ends_sha256 (over the ids of the members that
    end there, ascending, joined by commas).  No conversations give no rows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    content = F.struct(
        "turn",
        F.unhex(F.substring(digest, 1, 2 * TURN)).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    rows = turns.select("conv_id", content.alias("t"))
    if ids is not None:
        rows = rows.union(ids.select("conv_id").distinct().withColumn("t", F.lit(None).cast(rows.schema["t"].dataType)))
    sequences = (
        rows.where("conv_id IS NOT NULL")
        .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.sort_array(F.collect_list("t")).alias("t"))
        .select(
            "conv_id",
            F.unhex(F.array_join(F.transform("t", lambda t: F.hex(t["digest"])), "")).alias("path"),
            F.col("t.words").alias("words"),
        )
    )
    blocks = _packed(sequences)
    edged = blocks.drop("part", "number", "first", "last").join(_edges(blocks), "block")
    measures = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    shares = stored(
        edged.mapInPandas(_shares, f"{measures}, key binary, ends string, block long, depth long, at_start boolean"),
        "conversation-shares",
    )
    ends = (
        shares.where("ends IS NOT NULL")
        .select("key", "block", "ends")
        .repartition("key")
        .sortWithinPartitions("key", "block")
        .mapInPandas(_hash_ends, "key binary, ends_sha256 string")
    )
    nodes = (
        shares.groupBy("key")
        .agg(F.min("conv_id").alias("conv_id"), *[F.sum(m).alias(m) for m in MEASURES[1:]])
        .join(ends, "key", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
    )
    merged = (
        shares.select("key", "block", "depth", "at_start")
        .join(nodes, "key")
        .groupBy("block")
        .agg(F.collect_list(F.struct("at_start", "depth", *MEASURES, "ends_sha256")).alias("merged"))
    )
    found = edged.join(stored(merged, "conversation-nodes"), "block", "left")
    found = found.mapInPandas(_finish, f"{measures}, ends_sha256 string, parent_conv_id long, depth long")
    return found.select("conv_id", "depth", "parent_conv_id", *MEASURES[1:], "ends_sha256")
