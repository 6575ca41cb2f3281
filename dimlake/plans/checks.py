"""Checks and ad-hoc access over the source tables.

Row-count gates, expected-value checks, fact reconciliation, period-scoped
log reads and parameterised SQL over named views.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimlake.functions.timeparts import utc_wall_clock
from dimlake.operators.quality import (
    Check,
    check_expected,
    check_has_rows,
    enforce,
    reconcile_counts,
    reconcile_partitions,
)
from dimlake.plans import lake, star
from dimlake.session import scratch_path
from dimlake.sources.tables import ALL_TABLES, BIKE_STATIONS, BIKE_TRIPS, LISTEN_LOG, SONG_CATALOG, SourceTables


def log_month_slice(log: DataFrame, year: int, month: int) -> DataFrame:
    """Log rows landed in folder ``log_data/<year>/<month>/``, all columns.

    The landing folder decides, not the event time; the folder is matched
    whole (month 1 never takes months 10-12) with a prefix test that the
    Parquet scan can use.
    """
    return log.where(F.col("src_file").startswith(f"log_data/{year}/{month}/"))


def query_views(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    sql: str,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register ``tables`` as temporary views and run ``sql`` with bound ``args``.

    Values are bound as named parameters (``:name``), never formatted into
    the SQL text.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args or {}))


def plays_with_month(log: DataFrame) -> DataFrame:
    """Play events with the UTC year and month of their instant."""
    t = utc_wall_clock("ts")
    return star.play_events(log).select(F.year(t).alias("year"), F.month(t).alias("month"))


# Checks that hold for any well-formed source tables.
DEFAULT_CHECKS: tuple[Check, ...] = (
    Check("log_ts_present", "SELECT count(*) FROM listen_log WHERE ts IS NULL", 0),
    Check("catalog_song_id_present", "SELECT count(*) FROM song_catalog WHERE song_id IS NULL", 0),
    Check("trip_id_present", "SELECT count(*) FROM bike_trips WHERE trip_id IS NULL", 0),
    Check("station_id_present", "SELECT count(*) FROM bike_stations WHERE id IS NULL", 0),
    Check(
        "plays_are_logged_in",
        "SELECT count(*) FROM listen_log WHERE page = 'NextSong' AND auth <> 'Logged In'",
        0,
    ),
)


# ---------------------------------------------------------------------------
# Reports over a source root.
# ---------------------------------------------------------------------------


def _table_or_none(t: SourceTables, name: str) -> DataFrame | None:
    try:
        return t.table(name)
    except AnalysisException:
        return None


def check_has_rows_report(spark: SparkSession, root: str, names: Sequence[str] = ALL_TABLES) -> DataFrame:
    """Row counts of the named source tables; raises, naming them, if any is empty or missing."""
    t = SourceTables(spark, root)
    report = check_has_rows(spark, {name: _table_or_none(t, name) for name in names})
    enforce(report, "table_name")
    return report


def check_expected_report(
    spark: SparkSession, root: str, checks: Sequence[Check] = DEFAULT_CHECKS
) -> DataFrame:
    SourceTables(spark, root).register_views((LISTEN_LOG, SONG_CATALOG, BIKE_TRIPS, BIKE_STATIONS))
    report = check_expected(spark, checks)
    enforce(report, "check_name")
    return report


def reconcile_counts_report(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    fact = star.fact_songplays(t.listen_log, t.song_catalog)
    return reconcile_counts(fact, star.play_events(t.listen_log)).select(
        "log_plays", "fact_rows", "difference", "passed"
    )


def reconcile_partitions_report(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    fact = star.fact_songplays(t.listen_log, t.song_catalog)
    return reconcile_partitions(fact, plays_with_month(t.listen_log))


def log_month_slice_report(spark: SparkSession, root: str, year: int = 2018, month: int = 1) -> DataFrame:
    return log_month_slice(SourceTables(spark, root).listen_log, year, month)


# Plays and listeners of one month by subscription level, a parameterised query over the lake's views.
PLAYS_BY_LEVEL_SQL = (
    "SELECT level, count(*) AS plays, count(DISTINCT user_id) AS listeners "
    "FROM songplays WHERE year = :year AND month = :month GROUP BY level"
)


def query_lake(spark: SparkSession, lake_root: str, sql: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run ``sql`` over the stored lake tables, each a view of its own name.

    Conditions on year and month select partition folders of ``time`` and
    ``songplays``; the others are never read.
    """
    tables = {name: lake.read_lake_table(spark, lake_root, name) for name in lake.LAKE_TABLES}
    return query_views(spark, tables, sql, args)


def query_views_report(spark: SparkSession, root: str, year: int = 2018, month: int = 1) -> DataFrame:
    """Builds the lake in a fresh folder and asks it for one month's plays by level."""
    t = SourceTables(spark, root)
    out = scratch_path(spark, "lake")
    lake.build_lake(
        spark, t.song_catalog, t.listen_log, out, partitioning={"songs": ("year",)}, stage_inputs=False
    )
    return query_lake(spark, out, PLAYS_BY_LEVEL_SQL, {"year": year, "month": month})


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

CHECK_HAS_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM {name}"
    for name in ALL_TABLES
)

CHECK_EXPECTED_SQL = " UNION ALL ".join(
    f"SELECT '{c.name}' AS check_name, CAST(({c.sql}) AS VARCHAR) AS actual, '{c.expected}' AS expected, "
    f"({c.sql}) = {c.expected} AS passed"
    for c in DEFAULT_CHECKS
)

RECONCILE_COUNTS_SQL = f"""
WITH a AS (SELECT count(*) AS log_plays FROM listen_log WHERE page = 'NextSong'),
b AS (SELECT count(*) AS fact_rows FROM ({star.FACT_SONGPLAYS_SQL}))
SELECT log_plays, fact_rows, fact_rows - log_plays AS difference, fact_rows = log_plays AS passed FROM a, b
"""

RECONCILE_PARTITIONS_SQL = f"""
WITH a AS (
  SELECT CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
         CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month, count(*) AS n
  FROM listen_log WHERE page = 'NextSong' GROUP BY 1, 2
),
b AS (SELECT year, month, count(*) AS n FROM ({star.FACT_SONGPLAYS_SQL}) GROUP BY 1, 2)
SELECT coalesce(a.year, b.year) AS year, coalesce(a.month, b.month) AS month,
       coalesce(a.n, 0) AS log_plays, coalesce(b.n, 0) AS fact_rows, coalesce(a.n, 0) = coalesce(b.n, 0) AS passed
FROM a FULL JOIN b ON a.year = b.year AND a.month = b.month
"""

LOG_MONTH_SLICE_SQL = "SELECT * FROM listen_log WHERE starts_with(src_file, 'log_data/2018/1/')"

QUERY_VIEWS_SQL = f"""
WITH songplays AS ({star.FACT_SONGPLAYS_SQL})
{PLAYS_BY_LEVEL_SQL.replace(":year", "2018").replace(":month", "1")}
"""
