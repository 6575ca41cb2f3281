"""Orderings that aggregates can use.

Picking "the smallest tuple, NULLs last" or "the latest row" with a window
partitioned by the key sends every row of a key to one task, which breaks on
a hot key.  Comparing structs inside ``min``/``max`` gives the same answer
with map-side partial aggregation instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_key(*cols: str) -> list[Column]:
    """Struct fields that order ``cols`` ascending with NULL after every value.

    Strings compare by their UTF-8 bytes, which is Unicode code point order.
    Each column is preceded by its own NULL flag (false < true).
    """
    fields: list[Column] = []
    for i, name in enumerate(cols):
        fields.append(F.col(name).isNull().alias(f"_n{i}"))
        fields.append(F.col(name).alias(name))
    return fields
