"""Prefix tries against one built turn by turn."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from dimlake.llm.prefix_trie import prefix_nodes


def expected(conversations: dict[int, list[tuple[str, str]]]):
    """Node rows of conversations given as lists of (role, text)."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(o[:-1] == m for o in below if o)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below if m)
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(conversations[c]) == len(node)))
        parent = min(members[node[:-1]]) if node else None
        digest = sha256(ends.encode()).hexdigest()
        rows.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, digest))
    return sorted(rows, key=str)


def frame(spark, conversations):
    rows = [(c, t, role, text) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


@pytest.fixture(params=[3, 10_000])
def rows_per_block(request, spark):
    """Blocks of three conversations let most nodes reach over several."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield request.param
    spark.conf.set(name, before)


def test_nodes_equal_those_of_a_plain_trie(spark, rows_per_block):
    rng = random.Random(3)
    # Made-up turns; a third of the conversations are copies of one.
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["yes", "no it is", "a b c"]))
    conversations = {i: [turn() for _ in range(rng.choice([1, 2, 3, 6]))] for i in range(60)}
    conversations |= {i: [("user", "the same"), ("assistant", "as ever")] for i in range(60, 90)}
    found = prefix_nodes(frame(spark, conversations))
    assert sorted(map(tuple, found.collect()), key=str) == expected(conversations)
    # Some conversations have no turns at all; extra columns are ignored.
    more = spark.createDataFrame([(i,) for i in (-4, -4, 5, 100, 101, 102, 103)], "conv_id long")
    clashing = frame(spark, conversations).selectExpr("*", "1 AS depth", "2 AS path", "3 AS t", "4 AS block")
    everyone = {i: [] for i in (-4, 100, 101, 102, 103)} | conversations
    assert sorted(map(tuple, prefix_nodes(clashing, more).collect()), key=str) == expected(everyone)


def test_odd_turns(spark):
    long = " ".join(f"w{i}" for i in range(50_000))
    rows = [
        (1, None, None, None), (1, 2, "user", "x y"), (1, 2, "user", "x y"), (None, 1, "user", "lost"),
        (2, 1, "", ""), (2, 7, "user", "x y"), (3, 1, "user", long), (4, 1, "user", long), (5, 1, "use", "r" + long),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    same = {1: [("", ""), ("user", "x y"), ("user", "x y")], 2: [("", ""), ("user", "x y")]}
    same |= {3: [("user", long)], 4: [("user", long)], 5: [("use", "r" + long)]}
    assert sorted(map(tuple, prefix_nodes(turns).collect()), key=str) == expected(same)
    assert prefix_nodes(turns.where("false")).count() == 0
    alone = turns.where("false"), turns.where("conv_id = 3")
    assert [tuple(r) for r in prefix_nodes(*alone).collect()] == expected({3: []})
