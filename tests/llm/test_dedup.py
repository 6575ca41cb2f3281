"""Duplicate removal against brute force over small random texts."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from dimlake.llm.cover_tree import linked_vectors
from dimlake.llm.lines import drop_repeated_lines
from dimlake.llm.phrases import drop_repeated_passages
from dimlake.llm.simhash import fingerprint, simhash_components


def components(ids, linked):
    """Smallest id reachable over pairs for which ``linked`` holds."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def table(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string")


def test_lines_keep_first_occurrence(spark):
    rng = random.Random(3)
    lines = [f"  Line number {i} of many\t" for i in range(30)] + ["short", ""]
    texts = {i: "\n".join(rng.choice([str.upper, str.lower, str])(rng.choice(lines)) for _ in range(8)) for i in range(40)}
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    expected = {}
    for doc, text in texts.items():
        kept = [
            x for x in text.split("\n")
            if len(key(x)) < 10 or not any(key(x) in map(key, t.split("\n")) for d, t in texts.items() if d < doc)
        ]
        expected[doc] = ("\n".join(kept), 8, 8 - len(kept))
    # A filter of the smallest size lets more lines pass; the result is the same.
    for size in (1, 16):
        found = drop_repeated_lines(table(spark, texts), filter_mb=size).collect()
        assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected


def test_passages_match_every_window(spark):
    rng = random.Random(5)
    passages = [[f"w{rng.randrange(40)}" for _ in range(rng.randrange(15, 60))] for _ in range(12)]
    texts = {i: " ".join(w for _ in range(5) for w in rng.choice(passages)) for i in range(30)}
    window, first, expected = 20, {}, {}
    for doc, text in sorted(texts.items()):
        words = text.split()
        gone = [False] * len(words)
        for at in range(len(words) - window + 1):
            if first.setdefault(tuple(words[at : at + window]), doc) < doc:
                gone[at : at + window] = [True] * window
        expected[doc] = (" ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone))
    found = drop_repeated_passages(table(spark, texts), window=window, phrase=5).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected


def test_fingerprint_counts_every_shingle():
    text = "A b\tc d  a B c é"
    words = re.findall(r"[^\x20\x09-\x0D]+", text.replace("A", "a").replace("B", "b"))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) & (1 << 64) - 1 == expected
    assert fingerprint("One Two") & (1 << 64) - 1 == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_simhash_links_at_the_limit(spark):
    rng = random.Random(1)
    base = [f"word{i}" for i in range(120)]
    texts = {}
    for i in range(60):
        words = base[:]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(120)] = f"new{rng.randrange(5)}"
        texts[i] = " ".join(words)
    prints = {i: fingerprint(t) & (1 << 64) - 1 for i, t in texts.items()}
    for bits in (0, 1, 2):
        expected = components(texts, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= bits)
        found = simhash_components(table(spark, texts), max_bits=bits).collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == expected


def test_embeddings_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    rows = {i: (centres[i % 12] + rng.normal(size=8) * rng.choice([0.1, 0.3, 1.0]), i % 3 % 2) for i in range(300)}
    rows |= {i: rows[5] for i in range(300, 340)}
    data = [(i, v.tolist(), label) for i, (v, label) in rows.items()]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, data[5][1], None), (904, [None] * 8, 1), (905, [], 0)]
    frame = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, label int")
    unit = {i: v / np.linalg.norm(v) for i, (v, _) in rows.items()}
    linked = {(a, b) for a in rows for b in rows if rows[a][1] == rows[b][1] and unit[a] @ unit[b] >= 0.93}
    root = components(list(rows), lambda a, b: (a, b) in linked)
    expected = {i: (sum((i, b) in linked and b != i for b in rows), root[i], root[i] == i) for i in rows}
    expected |= {i: (0, i, True) for i, _, _ in odd}
    for block in (2048, 40):
        found = linked_vectors(frame, block=block).collect()
        assert {r["vec_id"]: tuple(r)[1:] for r in found} == expected
    assert linked_vectors(frame.where("false")).count() == 0


def test_odd_documents(odd_docs, no_docs):
    lines = {(r["doc_id"], r["text"]): (r["n_lines"], r["n_dropped"]) for r in drop_repeated_lines(odd_docs).collect()}
    assert lines[2, "second text\nother end"] == (3, 1)
    assert lines[3, None] == lines[4, ""] == (1, 0)
    assert any(doc is None and text.startswith("no id\nThe same") for doc, text in lines)
    passages = [(r["doc_id"], r["text"], r["n_removed"]) for r in drop_repeated_passages(odd_docs).collect()]
    assert passages.count((6, "tail", 30_000)) == 2
    assert (3, None, 0) in passages
    groups = {r["doc_id"]: r["component_id"] for r in simhash_components(odd_docs).collect()}
    assert groups[3] == groups[4] == 3 and groups[6] == 5
    for dedup in (drop_repeated_lines, drop_repeated_passages, simhash_components):
        assert dedup(no_docs).count() == 0
