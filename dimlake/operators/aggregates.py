"""Grouped aggregates: counts, per-group facts, keyed picks.

Keyed picks ("one row per key") use ``min``/``max`` over structs instead of a
``row_number`` window, so they aggregate partially before the shuffle and a
key holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType

from dimlake.functions.ordering import nulls_last_key
from dimlake.operators.joins import lookup_side


def counts_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key (NULL keys form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_values_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """``COUNT(key)`` per key: a NULL key forms a group whose count is 0."""
    return df.groupBy(key).agg(F.count(key).alias(name))


def group_facts(
    df: DataFrame,
    measure: str,
    group: str,
    truncate_scale: int | None = None,
) -> DataFrame:
    """``max_<m>``, ``min_<m>`` and ``average_<m>`` of a measure per group.

    The average is of non-NULL values (NULL when there are none).  For a
    decimal measure it is the exact mean, rounded half away from zero to six
    decimals.  ``truncate_scale`` instead truncates the exact
    mean toward zero to that many decimals.
    """
    c = F.col(measure)
    names = (f"max_{measure}", f"min_{measure}", f"average_{measure}")
    dtype = df.schema[measure].dataType
    if truncate_scale is None:
        average = F.round(F.avg(c), 6) if isinstance(dtype, DecimalType) else F.avg(c)
        return df.groupBy(group).agg(F.max(c).alias(names[0]), F.min(c).alias(names[1]), average.alias(names[2]))
    if not isinstance(dtype, NumericType):
        raise TypeError(f"{measure} is not numeric")
    exact = c if isinstance(dtype, DecimalType) else c.cast("decimal(38,10)")
    precision = 20 if isinstance(dtype, DecimalType) and dtype.precision <= 16 else 38
    factor = 10**truncate_scale
    sums = df.groupBy(group).agg(
        F.max(c).alias(names[0]),
        F.min(c).alias(names[1]),
        F.sum(exact).alias("_sum"),
        F.count(c).alias("_n"),
    )
    # Integral division truncates toward zero; NULLIF keeps an all-NULL
    # group at NULL instead of dividing by zero.
    quotient = F.expr(f"(_sum * {factor}) div nullif(_n, 0)")
    average = (quotient.cast(f"decimal({precision},0)") / F.lit(factor)).cast(
        f"decimal({precision},{truncate_scale})"
    )
    return sums.select(group, names[0], names[1], average.alias(names[2]))


def pick_smallest(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """One row per ``key`` with the smallest ``cols`` tuple, NULLs last.

    Columns compare in the given order; strings by code point.
    """
    cols = list(cols)
    picked = df.groupBy(key).agg(F.min(F.struct(*nulls_last_key(*cols))).alias("_p"))
    return picked.select(key, *[F.col(f"_p.{c}").alias(c) for c in cols])


def pick_latest(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """One row per ``key`` with ``value_cols`` of the greatest ``order_cols``.

    Ties on the order columns are broken by the values themselves, so the
    result never depends on row order.

    Comparing whole tuples sorts the rows, which holds them in memory.  So each
    key's greatest first order column is found first, in a hash table, and
    only the rows that have it are compared.
    """
    order_cols = list(order_cols)
    latest = df.groupBy(F.col(key).alias("_key")).agg(F.max(order_cols[0]).alias("_latest"))
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col(order_cols[0]).eqNullSafe(F.col("_latest"))
    df = df.join(lookup_side(latest), same, "left_semi")
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)]
    fields += [F.col(c).alias(c) for c in value_cols]
    picked = df.groupBy(key).agg(F.max(F.struct(*fields)).alias("_p"))
    return picked.select(key, *[F.col(f"_p.{c}").alias(c) for c in value_cols])
