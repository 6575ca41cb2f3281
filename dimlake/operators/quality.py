"""Data-quality checks and reconciliations.

Each check returns a small DataFrame of findings and never raises by itself;
``enforce`` collects the findings (a handful of rows), reports every one of
them, and only then raises once naming all failures.  This keeps a run from
stopping at the first bad check while the others stay unknown.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dimlake.schemas import TableSpec

log = logging.getLogger(__name__)


class DataQualityError(RuntimeError):
    """Raised after reporting, when at least one check failed."""


def enforce(findings: DataFrame, label: str, passed: str = "passed") -> list:
    """Collect ``findings``, log each, and raise if any row did not pass."""
    rows = findings.collect()
    failed = [r for r in rows if not r[passed]]
    for r in rows:
        log.info("%s: %s", "PASS" if r[passed] else "FAIL", r.asDict())
    if failed:
        names = ", ".join(str(r[label]) for r in failed)
        raise DataQualityError(f"{len(failed)} check(s) failed: {names}")
    return rows


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _stack(agg_row: DataFrame, label_col: str, value_col: str, labels: Sequence[str]) -> DataFrame:
    """Turn one aggregate row with columns v0..vn into (label, value) rows."""
    pairs = ", ".join(f"'{lbl}', v{i}" for i, lbl in enumerate(labels))
    return agg_row.selectExpr(f"stack({len(labels)}, {pairs}) AS (`{label_col}`, `{value_col}`)")


# --- counts --------------------------------------------------------------


def check_has_rows(spark: SparkSession, tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """One row per table: its row count and whether it has any row.

    A table given as None (missing) fails with a NULL count.
    """
    if not tables:
        raise ValueError("check_has_rows needs at least one table")
    frames = []
    for name, df in tables.items():
        if df is None:
            schema = StructType(
                [StructField("table_name", StringType()), StructField("row_count", LongType())]
            )
            frames.append(spark.createDataFrame([(name, None)], schema))
        else:
            frames.append(
                df.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(name).alias("table_name"), "row_count"
                )
            )
    counts = _union_all(frames)
    return counts.withColumn("passed", F.coalesce(F.col("row_count") > 0, F.lit(False)))


# --- expected values -----------------------------------------------------


@dataclass(frozen=True)
class Check:
    """A one-value check: the first column of the query's first row must equal ``expected``."""

    name: str
    sql: str
    expected: object


def _equal(actual: object, expected: object) -> bool:
    """Equality by value; neither text nor a boolean equals a number."""
    if isinstance(expected, str) and isinstance(actual, (date, timedelta)):
        return str(actual) == expected
    return isinstance(actual, bool) == isinstance(expected, bool) and actual == expected


def _outcome(spark: SparkSession, check: Check) -> tuple[str, str | None, str | None, bool]:
    """Run one check; a query that fails or returns no row is a failed check."""
    text = lambda v: None if v is None else str(v)
    try:
        rows = spark.sql(check.sql).limit(1).collect()
    except PySparkException as exc:
        log.warning("check %s cannot run: %s", check.name, str(exc).splitlines()[0])
        rows = []
    passed = bool(rows) and _equal(rows[0][0], check.expected)
    return check.name, text(rows[0][0]) if rows else None, text(check.expected), passed


def check_expected(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """Evaluate every check; one row per check with actual, expected and passed.

    Each query runs by itself, so one that fails takes no other with it.
    Values are compared as they are, whole numbers to the last digit; NULL
    equals NULL.
    """
    if not checks:
        raise ValueError("check_expected needs at least one check; an empty list never passes")
    return spark.createDataFrame(
        [_outcome(spark, c) for c in checks], "check_name string, actual string, expected string, passed boolean"
    )


# --- column rules --------------------------------------------------------


def check_null_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL count per key column, in one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"v{i}") for i, c in enumerate(columns)])
    return _stack(agg, "column_name", "null_count", columns).withColumn(
        "passed", F.col("null_count") == 0
    )


def check_constraints(df: DataFrame, table: TableSpec) -> DataFrame:
    """Violations of a table's declared rules, one row per rule, in one pass.

    ``not_null:<c>`` counts NULLs, ``max_length:<c>`` values longer than the
    limit in characters, ``primary_key:<k>`` rows minus distinct keys.
    """
    rules: list[str] = []
    measures: list[Column] = []
    for c in table.not_null:
        rules.append(f"not_null:{c}")
        measures.append(F.count_if(F.col(c).isNull()))
    for c, limit in table.max_length.items():
        rules.append(f"max_length:{c}")
        measures.append(F.count_if(F.char_length(F.col(c)) > limit))
    if table.key:
        rules.append(f"primary_key:{','.join(table.key)}")
        measures.append(F.count(F.lit(1)) - F.count_distinct(*[F.col(k) for k in table.key]))
    agg = df.agg(*[m.cast("long").alias(f"v{i}") for i, m in enumerate(measures)])
    return _stack(agg, "rule", "violations", rules).withColumn("passed", F.col("violations") == 0)


# --- reconciliation ------------------------------------------------------


def reconcile_counts(fact: DataFrame, plays: DataFrame) -> DataFrame:
    """Fact rows against play events; a positive difference is join fan-out."""
    a = plays.agg(F.count(F.lit(1)).alias("log_plays"))
    b = fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    return (
        a.crossJoin(b)
        .withColumn("difference", F.col("fact_rows") - F.col("log_plays"))
        .withColumn("passed", F.col("difference") == 0)
    )


def reconcile_partitions(fact: DataFrame, plays_by_month: DataFrame) -> DataFrame:
    """Fact rows against plays for every (year, month) either side has.

    ``plays_by_month`` has one row per play with its year and month.
    """
    a = plays_by_month.groupBy("year", "month").agg(F.count(F.lit(1)).alias("log_plays"))
    b = fact.groupBy("year", "month").agg(F.count(F.lit(1)).alias("fact_rows"))
    both = a.join(b, ["year", "month"], "full")
    return both.select(
        "year",
        "month",
        F.coalesce("log_plays", F.lit(0)).alias("log_plays"),
        F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
    ).withColumn("passed", F.col("log_plays") == F.col("fact_rows"))


def reconcile_bags(lake: DataFrame, source: DataFrame) -> DataFrame:
    """Surplus copies on either side of two bags of equal columns.

    'missing' rows are source rows with no remaining equal lake row, 'extra'
    rows the reverse; NULLs compare equal.  Equal bags give no rows.  Both
    sides are counted per distinct row in one aggregation (a repeated row
    collapses before the shuffle), and each difference is written out as
    that many copies.
    """
    cols = source.columns
    tagged = source.select(*cols, F.lit(1).alias("_src"), F.lit(0).alias("_lake")).unionByName(
        lake.select(*cols, F.lit(0).alias("_src"), F.lit(1).alias("_lake"))
    )
    counts = tagged.groupBy(*cols).agg(F.sum("_src").alias("_src"), F.sum("_lake").alias("_lake"))
    surplus = counts.where(F.col("_src") != F.col("_lake")).select(
        F.when(F.col("_src") > F.col("_lake"), F.lit("missing")).otherwise(F.lit("extra")).alias("side"),
        *cols,
        F.explode(F.sequence(F.lit(1), F.abs(F.col("_src") - F.col("_lake")))).alias("_copy"),
    )
    return surplus.drop("_copy")
