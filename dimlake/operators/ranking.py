"""Ranking operators: top-k per group, ties at the maximum, extremes.

All of them work on already-aggregated input (counts per key), so a hot key
of the raw data has been collapsed to one row before any ranking starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimlake.session import shuffle_partitions


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    buckets: int | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group under a total ``order``, ranked 1..k.

    ``row_number`` with a filter lets Spark keep only the top ``k`` rows of
    each group in every input partition before the shuffle (a partial
    window-group limit), so a large group never moves whole.  Spark does
    that only up to ``spark.sql.optimizer.windowGroupLimitThreshold``; for a
    larger ``k`` each group is first ranked within ``buckets`` hash buckets
    of its rows, and only the bucket winners are ranked per group.  The
    order must be total for the result to be deterministic.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    group_cols = list(group_cols)
    threshold = int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if k > threshold:
        n = buckets or shuffle_partitions(df.sparkSession)
        bucket = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(n))
        within = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
        df = (
            df.withColumn("_bucket", bucket)
            .withColumn("_r", F.row_number().over(within))
            .where(F.col("_r") <= k)
            .drop("_bucket", "_r")
        )
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def ties_at_max(df: DataFrame, group_cols: Sequence[str], measure: str) -> DataFrame:
    """Every row whose ``measure`` equals the largest of its group, ties kept.

    Written as an aggregate joined back to its input rather than a window, so
    no group is ever gathered into one task.
    """
    group_cols = list(group_cols)
    renamed = [f"_g{i}" for i in range(len(group_cols))]
    best = df.groupBy(*group_cols).agg(F.max(measure).alias("_best"))
    best = best.select(*[F.col(c).alias(r) for c, r in zip(group_cols, renamed)], "_best")
    cond = [F.col(c).eqNullSafe(F.col(r)) for c, r in zip(group_cols, renamed)]
    cond.append(F.col(measure) == F.col("_best"))
    return df.join(best, cond, "inner").select(*df.columns)


def flag_extremes(df: DataFrame, measure: str, flag_col: str = "extreme") -> DataFrame:
    """Mark rows 'max', 'min' or 'none' by ``measure`` over the whole input.

    Every tied row is marked, and 'max' wins when all values are equal.  The
    bounds come from one global aggregate, a single row that is broadcast.
    """
    bounds = df.agg(F.max(measure).alias("_hi"), F.min(measure).alias("_lo"))
    m = F.col(measure)
    return (
        df.crossJoin(F.broadcast(bounds))
        .withColumn(
            flag_col,
            F.when(m == F.col("_hi"), "max").when(m == F.col("_lo"), "min").otherwise("none"),
        )
        .drop("_hi", "_lo")
    )


def preview(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` under ``order`` (a top-n, not a sort)."""
    if order:
        return df.orderBy(*order).limit(n)
    return df.limit(n)
