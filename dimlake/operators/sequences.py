"""Comparing rows with their predecessors, however many rows one key has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame, keys: Sequence[str], period: str, order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """``df`` with ``previous``: a struct of ``values`` of the row before it among those of its keys.

    Rows are ordered by ``order``, NULL first; the first row of a key has a
    NULL ``previous``.  ``period`` names a column that never falls in that
    order, such as the month.  Each period of a key is compared by itself and
    the last row of a period is carried into the next, so a key that holds
    much of the data is not left to one task.
    """
    values = list(dict.fromkeys(values))
    row = F.struct(*order, *[v for v in values if v not in order])
    last = df.groupBy(*keys, period).agg(F.max(row).alias("_last"))
    following = F.lead(period).over(Window.partitionBy(*keys).orderBy(period))
    carried = last.withColumn("_next", following).where(F.col("_next").isNotNull())
    carried = carried.select(*keys, F.col("_next").alias(period), "_last.*", F.lit(True).alias("_carried"))
    both = df.withColumn("_carried", F.lit(False)).unionByName(carried, allowMissingColumns=True)
    within = Window.partitionBy(*keys, period).orderBy(F.col("_carried").desc(), *order)
    return both.withColumn("previous", F.lag(F.struct(*values)).over(within)).where(~F.col("_carried")).drop("_carried")
