"""Near-duplicate embeddings by a distributed cover-tree join."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimlake.llm.common import connected_components, stored
from dimlake.sources.tables import read_table

_SLACK = 1e-9  # bounds are widened by more than the rounding of distances


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


class CoverTree:
    """Nested levels of centres over unit vectors, with halving radii.

    Every centre of a level stays one on the next, where points further than
    the halved radius from all centres join.  ``levels`` holds per level the
    centres, each centre's parent (its place in the level above), and the
    distance to the furthest point below it.  The last level is all points.
    """

    def __init__(self, points: np.ndarray, smallest: float):
        self.points = points
        centres, nearest = np.zeros(1, np.int64), np.zeros(len(points), np.int64)
        apart = _distances(points, points[:1])[:, 0]
        self.levels = [(centres, np.zeros(1, np.int64), np.array([apart.max()]))]
        radius = 1.0
        while radius > smallest and len(centres) < len(points):
            above, parents = nearest.copy(), [nearest[centres]]
            added = list(centres)
            while (far := np.flatnonzero(apart > radius)).size:
                # A batch of far points, thinned so that new centres are a radius apart.
                batch = far[:256]
                near = _distances(points[batch], points[batch]) <= radius
                chosen: list[int] = []
                for i in range(len(batch)):
                    if not near[i, chosen].any():
                        chosen.append(i)
                new = batch[chosen]
                to_new = _distances(points, points[new])
                best = to_new.argmin(axis=1)
                closer = to_new[np.arange(len(points)), best] < apart
                nearest[closer] = len(added) + best[closer]
                apart[closer] = to_new[closer, best[closer]]
                apart[new], nearest[new] = 0, len(added) + np.arange(len(new))
                added.extend(new.tolist())
                parents.append(above[new])
            centres = np.array(added)
            # Points may have moved to another centre, so a parent covers whatever its children do.
            self.levels.append((centres, np.concatenate(parents), np.zeros(len(centres))))
            np.maximum.at(self.levels[-1][2], nearest, apart)
            radius /= 2
        self.levels.append((np.arange(len(points)), nearest, np.zeros(len(points))))
        for (up, _, reach), (down, parent, below) in zip(self.levels[-2::-1], self.levels[:0:-1]):
            span = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", points[down], points[up[parent]]), 0))
            np.maximum.at(reach, parent, span + below)


def linked_pairs(a: CoverTree, b: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in a, in b) of all points with at least this cosine.

    Both trees are descended together; a pair of nodes goes on only if the
    points below them can be close enough.
    """
    reach = np.sqrt(max(2 - 2 * cosine, 0)) + _SLACK
    depth = max(len(a.levels), len(b.levels))
    alive = np.ones((1, 1), bool)
    for level in range(depth):
        nodes = []
        for tree, axis in ((a, 0), (b, 1)):
            at = min(level, len(tree.levels) - 1)
            centres, parents, below = tree.levels[at]
            if level and at == level:
                alive = alive.take(parents, axis=axis)
            nodes.append((centres, below))
        (left, reach_a), (right, reach_b) = nodes
        rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        if not len(rows):
            return rows, rows
        near = a.points[left[rows]] @ b.points[right[columns]].T
        if level < depth - 1:
            bound = reach + reach_a[rows][:, None] + reach_b[columns]
            near = 2 - 2 * near <= bound * bound + _SLACK
        else:
            near = near >= cosine
        kept = np.zeros_like(alive)
        kept[np.ix_(rows, columns)] = near & alive[np.ix_(rows, columns)]
        alive = kept
    return np.nonzero(alive)


def _units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors of length one in double precision; vectors without a direction are left out."""
    for batch in batches:
        rows = []
        for vec, label, values in batch.itertuples(index=False):
            if values is None or not len(values):
                continue
            unit = np.array([np.nan if v is None else v for v in values], np.float64)
            top = np.abs(unit).max()
            if not np.isfinite(top) or not top:
                continue
            unit = unit / top
            unit = (unit / np.sqrt(unit @ unit) + 0.0).astype("<f8").tobytes()
            rows.append((vec, label, hashlib.blake2b(unit, digest_size=16).digest(), unit))
        yield pd.DataFrame(rows, columns=["id", "label", "mark", "unit"])


def _compare(cosine: float):
    """Links between the two blocks of a group, or within its one block."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sides = []
        for block, part in rows.groupby("block"):
            points = np.stack([np.frombuffer(u, "<f8") for u in part["unit"]])
            sides.append((CoverTree(points, smallest=0.1), part["id"].to_numpy(), part["copies"].to_numpy()))
        pair = rows["pair"].iloc[0]
        columns = ["id", "links", "root"]
        if len(sides) == 1 and pair[0] != pair[1]:
            return pd.DataFrame(columns=columns)
        (a, a_ids, a_copies), (b, b_ids, b_copies) = sides[0], sides[-1]
        left, right = linked_pairs(a, b, cosine)
        if len(sides) == 1:
            left, right = left[left != right], right[left != right]
        ids, at = np.unique(np.concatenate((a_ids[left], b_ids[right])), return_inverse=True)
        at_left, at_right = at[: len(left)], at[len(left) :]
        links = np.bincount(at_left, b_copies[right], minlength=len(ids))
        if len(sides) == 2:
            links = links + np.bincount(at_right, a_copies[left], minlength=len(ids))
        # A spanning forest says as much about components as all pairs.
        root = np.arange(len(ids))
        while True:
            lower = root.copy()
            np.minimum.at(lower, at_left, root[at_right])
            np.minimum.at(lower, at_right, root[at_left])
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        return pd.DataFrame({"id": ids, "links": links.astype(np.int64), "root": ids[root]}, columns=columns)

    return compare


def linked_vectors(
    vectors: DataFrame,
    cosine: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    block: int = 2048,
) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors of the same non-null label are linked if their cosine is at least
    ``cosine``.  ``n_links`` counts the other vectors linked directly;
    ``component_id`` is the smallest id reachable.  Vectors that are null,
    empty or zero, or hold a null or non-finite value, link with nothing.
    Vectors of one label must have the same length.  Rows that
    share an id share one result; rows with a null id are left out of all links.

    Equal vectors become one with a count.  Each label's vectors are dealt to
    blocks of about ``block`` around randomly drawn pivots, the top level of
    the tree; pairs of blocks whose covering balls are too far apart are
    dropped and every other pair is joined by descending two cover trees.
    """
    units = stored(
        vectors.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), vector_col)
        .mapInPandas(_units, "id long, label string, mark binary, unit binary"),
        "unit-vectors",
    )
    distinct = stored(
        units.groupBy("label", "mark").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("unit").alias("unit")),
        "distinct-vectors",
    )
    found = stored(_links(distinct, cosine, block), "vector-links")
    direct = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = stored(
        distinct.select("label", "mark", "id", "copies")
        .join(direct, "id", "left")
        .join(joined.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label", "mark",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        ),
        "vector-classes",
    )
    members = units.select("id", "label", "mark").join(classes, ["label", "mark"]).select("id", "n_links", "component_id")
    members = members.groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    members = members.withColumnRenamed("id", "__id")
    own = F.col(id_col).cast("long")
    component = F.coalesce("component_id", own)
    return vectors.select(id_col).join(members, own == F.col("__id"), "left").select(
        F.col(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == own).alias("kept"),
    )


def _links(distinct: DataFrame, cosine: float, block: int) -> DataFrame:
    """(id, links, root) from every pair of blocks that can hold links."""
    spark = distinct.sparkSession
    sizes = {r["label"]: r["count"] for r in distinct.groupBy("label").count().collect()}
    wanted = {label: -(-n // block) for label, n in sizes.items() if n > block}
    pivots: dict[str, np.ndarray] = {}
    if wanted:
        share = F.create_map(*[F.lit(x) for label, n in wanted.items() for x in (label, min(256, n) / sizes[label])])
        drawn = distinct.where(
            F.col("label").isin(list(wanted)) & (F.pmod(F.xxhash64("mark"), F.lit(1_000_003)) / 1_000_003 < share[F.col("label")])
        )
        for label, part in drawn.select("label", "unit").toPandas().groupby("label"):
            pivots[label] = np.stack([np.frombuffer(u, "<f8") for u in part["unit"]])
    tops = spark.sparkContext.broadcast(pivots)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            node, apart = np.zeros(len(batch), np.int32), np.full(len(batch), 2.0)
            for label, at in batch.groupby("label").indices.items():
                if label in tops.value:
                    points = np.stack([np.frombuffer(u, "<f8") for u in batch["unit"].iloc[at]])
                    away = _distances(points, tops.value[label])
                    node[at], apart[at] = away.argmin(axis=1), away.min(axis=1)
            yield batch.assign(node=node, apart=apart)

    placed = stored(
        distinct.select("id", "label", "copies", "unit").mapInPandas(
            assign, "id long, label string, copies long, unit binary, node int, apart double"
        ),
        "vector-nodes",
    )
    nodes = placed.groupBy("label", "node").agg(F.count("*").alias("n"), F.max("apart").alias("reach")).toPandas()
    limit = np.sqrt(max(2 - 2 * cosine, 0)) + _SLACK
    partners: list[tuple] = []
    for label, part in nodes.groupby("label"):
        part = part.sort_values("node")
        parts = -(-part["n"].to_numpy() // block)
        first = np.cumsum(parts) - parts
        number, reach = part["node"].to_numpy(), part["reach"].to_numpy()
        tree = pivots.get(label)
        for i in range(len(part)):
            away = _distances(tree[number[i : i + 1]], tree[number])[0] if tree is not None else np.zeros(len(part))
            near = np.flatnonzero(away <= reach[i] + reach + limit)
            others = [int(first[j] + k) for j in near for k in range(parts[j])]
            partners.append((label, int(number[i]), int(first[i]), int(parts[i]), others))
    if not partners:
        partners.append(("", -1, 0, 1, []))
    plan = spark.createDataFrame(partners, "label string, node int, first int, parts int, others array<int>")
    own = F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    pairs = F.transform("others", lambda o: F.array(F.least("block", o), F.greatest("block", o)))
    dealt = (
        placed.join(plan, ["label", "node"])
        .withColumn("block", own)
        .select("id", "label", "copies", "unit", "block", F.explode(pairs).alias("pair"))
    )
    return dealt.groupBy("label", "pair").applyInPandas(_compare(cosine), "id long, links long, root long")


def embedding_report(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding among those of its label."""
    return linked_vectors(read_table(spark, root, "embeddings"))
