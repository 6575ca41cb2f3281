"""Joins of large tables on keys that may be NULL or very common.

Adaptive execution picks the physical join from the sides' real sizes and
splits partitions that a common key makes large.  What it cannot know is that
rows with a NULL key never match: those are spread here, or they would all
meet in one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.session import broadcast_limit

# Partitions over which rows with a NULL key are spread.
_SPREAD = 1000


def fits_broadcast(df: DataFrame) -> bool:
    """True when the text of ``df``'s rows is measured to be below the session's broadcast threshold."""
    size = F.lit(24 + 8 * len(df.columns))
    for name in df.columns:
        size = size + F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0))
    return (df.agg(F.sum(size.cast("long"))).first()[0] or 0) <= broadcast_limit(df.sparkSession)


def lookup_side(df: DataFrame, small: bool | None = None) -> DataFrame:
    """``df`` as the right side of a join that looks the left side's rows up in hash tables.

    Whole in every task if it is ``small`` (measured when not given), else each
    task's part of it.  A sort-merge join would sort the left side's rows, and
    a sort keeps as many of them in memory as fit.
    """
    return F.broadcast(df) if (fits_broadcast(df) if small is None else small) else df.hint("shuffle_hash")


def equi_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on same-named ``keys``, which appear once; NULL matches nothing."""
    missing = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    row = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in left.columns]), F.lit(_SPREAD)) + 1
    spread = left.withColumn("_spread", F.when(missing, row).otherwise(F.lit(0)).cast("long"))
    # Always 0, computed so that it stays part of the key.
    fixed = right.withColumn("_spread", F.pmod(F.xxhash64(*keys), F.lit(1)).cast("long"))
    return spread.join(fixed, [*keys, "_spread"], how).drop("_spread")
