"""Merkle manifests against trees built plainly, level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dimlake.llm.merkle import address, record_digest, verify_records


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves):
    """The root, and every leaf's siblings level by level as (left, right)."""
    ways, level, own = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for i, at in enumerate(own):
            first = at - at % 3
            run = level[first : first + 3]
            ways[i].append(("".join(run[: at - first]), "".join(run[at - first + 1 :])))
            own[i] = at // 3
        level = [digest("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
    return level[0], ways


def expected(records):
    """Rows (id, leaf, subroot, root, proof digest, folded, verified) of (id, group, leaf, received) records."""
    order = lambda v: (v is not None, v)
    groups = sorted({g for _, g, _, _ in records}, key=order)
    members = {g: sorted((r for r in records if r[1] == g), key=lambda r: (order(r[0]), r[2])) for g in groups}
    trees = {g: tree([r[2] for r in members[g]]) for g in groups}
    root, tops = tree([trees[g][0] for g in groups])
    rows = []
    for group, top in zip(groups, tops):
        for (i, _, leaf, folded), way in zip(members[group], trees[group][1]):
            for left, right in way + top:
                folded = digest(left + folded + right)
            proof = digest("".join(left + right for left, right in way + top))
            rows.append((i, leaf, trees[group][0], root, proof, folded, folded == root))
    return rows


# Subtrees of three leaves give many levels of them; the usual ones hold small trees whole.
@pytest.mark.parametrize("height", [1, 7])
def test_proofs_equal_those_of_a_plain_tree(spark, height):
    sizes = {"big": 40, "é": 9, "Z": 4, "one": 1, None: 5}
    records = [(i, g, digest(f"{g}{i}"), digest(f"{g}{i}" + "x" * (i % 4 == 1))) for g, n in sizes.items() for i in range(n)]
    records += [records[3], (None, "big", digest("no id"), digest("no id"))]
    rows = spark.createDataFrame(records, "doc_id long, source string, leaf string, received string").repartition(5)
    # Columns named like the operator's own are ignored.
    clashing = rows.selectExpr("*", "1 AS tree", "2 AS place", "3 AS size", "4 AS digest")
    found = verify_records(clashing, received_col="received", height=height).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(records), key=str)


def test_a_single_record_is_its_own_root(spark):
    record = spark.createDataFrame([(7, None, None)], "doc_id long, source string, text string")
    leaf = digest("1:7--")
    found = verify_records(record.withColumn("leaf", record_digest("doc_id", "source", "text")), with_proof=True).first()
    assert tuple(found) == (7, leaf, leaf, leaf, digest(""), leaf, True, [])


def test_no_records_give_no_rows(spark, no_docs):
    assert verify_records(no_docs.withColumn("leaf", F.lit("")), group_col="lang").count() == 0


def test_record_digests_count_bytes(spark, odd_docs):
    row = spark.createDataFrame([("é\n", None, -3)], "a string, b string, c int").select(record_digest("a", "b", "c")).first()
    assert row[0] == digest("3:é\n-2:-3")
    assert odd_docs.select(record_digest("doc_id", "text").alias("d")).where("d IS NULL").count() == 0


def test_a_subtree_has_one_address_for_every_node():
    for levels in range(1, 9):
        found = [address(levels, level, i) for level in range(levels) for i in range(3 ** (levels - 1 - level))]
        assert sorted(found) == list(range(len(found)))
        assert address(levels, levels - 1, 0) == 0
    # Two levels: the root, then its leaves.  Four: the upper two, then each pair below.
    assert [address(4, 1, i) for i in range(9)] == [4 + 4 * i for i in range(9)]
