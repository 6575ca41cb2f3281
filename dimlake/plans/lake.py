"""The listening lake: raw JSON in, five partitioned Parquet tables out.

``build_lake`` parses each raw input once.  The parsed, projected rows are
written to an intermediate Parquet table in the shared checkpoint folder, and
the five tables are built from that columnar copy, so JSON parsing (the
expensive part) never repeats and a lost executor never loses the copy.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from dimlake.operators.quality import reconcile_bags
from dimlake.plans import star
from dimlake.schemas import LOG_EVENT, SONG_RECORD, SONGPLAY, TIME
from dimlake.session import ScratchFolder, scratch_path
from dimlake.sources.files import month_range, scan_json
from dimlake.sources.sinks import clear_partitions, read_back, read_folders, replace_partitions, replace_table, table_counts
from dimlake.sources.tables import SourceTables

LAKE_TABLES = ("songs", "artists", "users", "time", "songplays")

# Partition layout of each lake table.  Songs by (year, artist) makes one
# folder per artist and year; at catalog scale consider ("year",) alone.
LAKE_PARTITIONING: dict[str, tuple[str, ...]] = {
    "songs": ("year", "artist_id"),
    "artists": (),
    "users": (),
    "time": ("year", "month"),
    "songplays": ("year", "month"),
}

_LOG_COLUMNS_USED = [
    "ts",
    "userId",
    "firstName",
    "lastName",
    "gender",
    "level",
    "sessionId",
    "itemInSession",
    "location",
    "userAgent",
    "song",
    "artist",
    "length",
    "page",
]


def _project(schema: StructType, names: Sequence[str]) -> StructType:
    return StructType([schema[n] for n in names])


# Declared schema of each lake table, used when reading it back.
LAKE_SCHEMAS: dict[str, StructType] = {
    "songs": _project(SONG_RECORD, star.SONG_COLUMNS),
    "artists": _project(SONG_RECORD, star.ARTIST_COLUMNS),
    "users": StructType([StructField(c, StringType()) for c in star.USER_COLUMNS]),
    "time": TIME,
    "songplays": SONGPLAY,
}


def lake_table_frames(catalog: DataFrame, log: DataFrame) -> dict[str, DataFrame]:
    """The five lake tables as lazy DataFrames over catalog and log rows."""
    return {
        "songs": star.dim_songs(catalog),
        "artists": star.dim_artists(catalog),
        "users": star.dim_users(log),
        "time": star.dim_time(log),
        "songplays": star.fact_songplays(log, catalog),
    }


def build_lake(
    spark: SparkSession,
    catalog: DataFrame,
    log: DataFrame,
    output_root: str,
    *,
    tables: Sequence[str] = LAKE_TABLES,
    partitioning: dict[str, tuple[str, ...]] | None = None,
    compression: str | None = None,
    stage_inputs: bool = True,
) -> DataFrame:
    """Write the lake tables under ``output_root`` and return their row counts.

    Each named table is replaced whole.  With ``stage_inputs`` the catalog
    and the plays are first copied, projected, into Parquet under the
    session's checkpoint folder; pass False when the inputs are already
    columnar.  Counts are read back from storage.
    """
    layout = dict(LAKE_PARTITIONING)
    layout.update(partitioning or {})

    def write_tables(catalog: DataFrame, log: DataFrame) -> None:
        frames = lake_table_frames(catalog, log)
        for name in tables:
            # Spread many small values over all tasks instead of letting one
            # task write every folder.
            spread = "hash" if _many_folders(layout[name]) else "rebalance"
            replace_table(frames[name], f"{output_root}/{name}", layout[name], compression, spread)

    if stage_inputs:
        with ScratchFolder(spark, "lake-stage") as stage:
            replace_table(catalog.select(*SONG_RECORD.fieldNames()), f"{stage}/catalog")
            replace_table(star.play_events(log).select(*_LOG_COLUMNS_USED), f"{stage}/plays")
            write_tables(spark.read.parquet(f"{stage}/catalog"), spark.read.parquet(f"{stage}/plays"))
    else:
        write_tables(catalog, log)
    return lake_counts(spark, output_root, tables, layout)


def _many_folders(partition_by: Sequence[str]) -> bool:
    """Whether a layout has very many small values, as those keyed by artist do."""
    return "artist_id" in partition_by


def lake_counts(
    spark: SparkSession,
    output_root: str,
    tables: Iterable[str] = LAKE_TABLES,
    layout: Mapping[str, Sequence[str]] = LAKE_PARTITIONING,
) -> DataFrame:
    """(table_name, row_count) of the written lake tables, read from storage."""
    many_folders = [name for name, partition_by in layout.items() if _many_folders(partition_by)]
    return table_counts(spark, output_root, tables, LAKE_SCHEMAS, many_folders)


def read_lake_table(spark: SparkSession, output_root: str, name: str) -> DataFrame:
    """A lake table read back with its declared column order and types."""
    return read_back(spark, f"{output_root}/{name}", LAKE_SCHEMAS[name])


def build_lake_from_json(
    spark: SparkSession,
    song_paths: str | Sequence[str],
    log_paths: str | Sequence[str],
    output_root: str,
    *,
    compression: str | None = None,
    partitioning: dict[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """The lake job: read raw JSON song records and log files with declared schemas."""
    catalog = scan_json(spark, song_paths, SONG_RECORD, recursive=True)
    log = scan_json(spark, log_paths, LOG_EVENT)
    return build_lake(
        spark, catalog, log, output_root, compression=compression, partitioning=partitioning
    )


# --- attribute reconciliation --------------------------------------------


def reconcile_lake_table(spark: SparkSession, output_root: str, name: str, source: DataFrame) -> DataFrame:
    """Surplus rows between a written lake table and its source projection."""
    read = read_folders if _many_folders(LAKE_PARTITIONING[name]) else read_back
    return reconcile_bags(read(spark, f"{output_root}/{name}", LAKE_SCHEMAS[name]), source)


def song_source(catalog: DataFrame) -> DataFrame:
    return catalog.select(*star.SONG_COLUMNS).distinct()


def artist_source(catalog: DataFrame) -> DataFrame:
    return catalog.select(*star.ARTIST_COLUMNS).distinct()


def user_source(log: DataFrame) -> DataFrame:
    return (
        star.play_events(log)
        .select(*[F.col(s).alias(d) for s, d in zip(star.USER_SOURCE_COLUMNS, star.USER_COLUMNS)])
        .distinct()
    )


# --- month backfill of the fact --------------------------------------------

LOAD_PARTITIONS = ("load_year", "load_month")
_LANDING_FOLDER = r"^log_data/(\d+)/(\d+)/"


def landing_month_filter(src_file: str, months: Iterable[tuple[int, int]]):
    """Rows whose landing file lies in one of the month folders.

    Written as prefix tests, which Parquet can use to skip row groups.
    """
    cond = F.lit(False)
    for y, m in months:
        cond = cond | F.col(src_file).startswith(f"log_data/{y}/{m}/")
    return cond


def backfill_play_months(
    spark: SparkSession,
    log: DataFrame,
    catalog: DataFrame,
    target: str,
    first: tuple[int, int],
    last: tuple[int, int],
) -> None:
    """Rebuild the songplays of the landing months ``first``..``last``.

    Only those months' partitions of ``target`` (by load_year, load_month,
    the landing folder's year and month) are replaced; rerunning a month
    rewrites it with the same rows.  A month whose log no longer holds plays
    ends up empty; one without any log rows is left as it was.
    """
    months = month_range(first, last)
    rows = log.where(landing_month_filter("src_file", months)).withColumns(
        {
            "load_year": F.regexp_extract("src_file", _LANDING_FOLDER, 1).cast("int"),
            "load_month": F.regexp_extract("src_file", _LANDING_FOLDER, 2).cast("int"),
        }
    )
    fact = star.fact_songplays(rows, catalog, extra=list(LOAD_PARTITIONS))
    seen = rows.groupBy(*LOAD_PARTITIONS).agg(F.count_if(F.col("page") == "NextSong").alias("plays")).collect()
    replace_partitions(fact, target, LOAD_PARTITIONS)
    clear_partitions(spark, target, SONGPLAY, [dict(zip(LOAD_PARTITIONS, r)) for r in seen if not r["plays"]])


PLAY_BACKFILL_SCHEMA = StructType(SONGPLAY.fields + [StructField(c, IntegerType()) for c in LOAD_PARTITIONS])


def read_play_backfill(spark: SparkSession, target: str) -> DataFrame:
    return read_back(spark, target, PLAY_BACKFILL_SCHEMA)


# ---------------------------------------------------------------------------
# Reports over a source root.
# ---------------------------------------------------------------------------


def _lake_from_tables(spark: SparkSession, root: str, tables: Sequence[str]) -> str:
    t = SourceTables(spark, root)
    out = scratch_path(spark, "lake")
    build_lake(spark, t.song_catalog, t.listen_log, out, tables=tables, stage_inputs=False)
    return out


def fresh_lake(spark: SparkSession, root: str) -> str:
    """A new lake built from the source tables; its songs are stored by year alone, which makes fewer folders."""
    t = SourceTables(spark, root)
    out = scratch_path(spark, "lake")
    build_lake(spark, t.song_catalog, t.listen_log, out, partitioning={"songs": ("year",)}, stage_inputs=False)
    return out


def reconcile_song_attributes_report(spark: SparkSession, root: str) -> DataFrame:
    out = _lake_from_tables(spark, root, ["songs"])
    return reconcile_lake_table(spark, out, "songs", song_source(SourceTables(spark, root).song_catalog))


def reconcile_artist_attributes_report(spark: SparkSession, root: str) -> DataFrame:
    out = _lake_from_tables(spark, root, ["artists"])
    return reconcile_lake_table(spark, out, "artists", artist_source(SourceTables(spark, root).song_catalog))


def reconcile_user_attributes_report(spark: SparkSession, root: str) -> DataFrame:
    out = _lake_from_tables(spark, root, ["users"])
    return reconcile_lake_table(spark, out, "users", user_source(SourceTables(spark, root).listen_log))


def backfill_play_months_report(
    spark: SparkSession,
    root: str,
    first: tuple[int, int] = (2018, 1),
    last: tuple[int, int] = (2019, 1),
    again: tuple[tuple[int, int], tuple[int, int]] | None = ((2018, 6), (2018, 7)),
) -> DataFrame:
    """Backfill ``first``..``last`` into a fresh target, optionally rerun a sub-range."""
    t = SourceTables(spark, root)
    target = scratch_path(spark, "play-backfill")
    backfill_play_months(spark, t.listen_log, t.song_catalog, target, first, last)
    if again is not None:
        backfill_play_months(spark, t.listen_log, t.song_catalog, target, *again)
    return read_play_backfill(spark, target)


# Every fact row of the whole log, tagged with the landing folder's month.
BACKFILL_PLAY_MONTHS_SQL = f"""
SELECT {", ".join(star.FACT_COLUMNS)},
       CAST(regexp_extract(src, '^log_data/(\\d+)/(\\d+)/', 1) AS INTEGER) AS load_year,
       CAST(regexp_extract(src, '^log_data/(\\d+)/(\\d+)/', 2) AS INTEGER) AS load_month
FROM ({star.FACT_SONGPLAYS_SQL.replace("p.itemInSession AS item_in_session", "p.itemInSession AS item_in_session, p.src_file AS src")})
"""


# A correct lake has no surplus rows on either side.
RECONCILE_SONG_ATTRIBUTES_SQL = (
    "SELECT 'missing' AS side, song_id, title, artist_id, year, duration FROM song_catalog WHERE false"
)
RECONCILE_ARTIST_ATTRIBUTES_SQL = (
    "SELECT 'missing' AS side, artist_id, artist_name, artist_location, artist_latitude, artist_longitude "
    "FROM song_catalog WHERE false"
)
RECONCILE_USER_ATTRIBUTES_SQL = (
    "SELECT 'missing' AS side, userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level "
    "FROM listen_log WHERE false"
)
