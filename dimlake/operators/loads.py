"""Conforming raw rows to a declared table schema.

A load either converts every value or fails as a whole: a value that does
not convert raises inside the Spark job, so nothing is written.  This does
not depend on the session's ANSI setting, because conversion uses
``try_cast`` and the failure is raised explicitly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def strip_space(text: Column | str) -> Column:
    """``text`` without white space of any kind at its ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def convert_or_fail(col: Column, dtype, label: str, *, blank_as_null: bool = False) -> Column:
    """``col`` converted to ``dtype``; NULL stays NULL, anything unconvertible raises.

    With ``blank_as_null`` an empty or all-blank text value becomes NULL.
    """
    source = col
    if blank_as_null:
        source = F.when(strip_space(col.cast("string")) == F.lit(""), F.lit(None)).otherwise(col)
    if isinstance(dtype, StringType):
        return source.cast("string")
    converted = source.try_cast(dtype)
    message = F.concat(F.lit(f"cannot convert {label} value '"), source.cast("string"), F.lit(f"' to {dtype.simpleString()}"))
    return F.when(source.isNull(), F.lit(None).cast(dtype)).when(
        converted.isNull(), F.raise_error(message).cast(dtype)
    ).otherwise(converted)


def conform(
    df: DataFrame,
    schema: StructType,
    sources: Mapping[str, str] | None = None,
    blank_as_null: frozenset[str] = frozenset(),
) -> DataFrame:
    """Rows of ``df`` as ``schema``: renamed, converted, in declared order.

    ``sources`` maps a target column to its source column (default: the same
    name).  Columns in ``blank_as_null`` treat blank text as NULL.
    """
    sources = dict(sources or {})
    cols = []
    for fld in schema.fields:
        src = sources.get(fld.name, fld.name)
        cols.append(
            convert_or_fail(
                F.col(f"`{src}`"), fld.dataType, fld.name, blank_as_null=fld.name in blank_as_null
            ).alias(fld.name)
        )
    return df.select(*cols)
