"""The listening warehouse: typed staging, keyed star tables, and a key gate.

A warehouse is a folder holding one Parquet table per name.  Loads follow
the usual warehouse discipline:

* staging tables are emptied and reloaded from raw input each run;
* the fact and the four dimensions are reloaded whole from staging, keyed
  one row per id where the declared key requires it;
* a gate then checks the fact's keys and fails the run, after reporting,
  when any key is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from dimlake.functions.keys import play_id
from dimlake.functions.timeparts import epoch_to_timestamp
from dimlake.operators.aggregates import pick_latest
from dimlake.operators.loads import conform
from dimlake.operators.quality import check_null_keys, enforce
from dimlake.plans import star
from dimlake.schemas import (
    LOG_EVENT,
    SONG_RECORD,
    STAGING_EVENT,
    WAREHOUSE_SONGPLAY,
    WAREHOUSE_TABLES,
)
from dimlake.session import ScratchFolder, scratch_path
from dimlake.sources.landing import (
    WAREHOUSE_PATHS,
    classify_landed_lines,
    classify_landed_lines_by_path,
    rejection_reason,
    split_landed_lines,
)
from dimlake.sources.files import file_manifest, number_lines, scan_json, scan_lines, scan_periods
from dimlake.sources.sinks import counting, declare_table, materialize, read_back, replace_table
from dimlake.sources.tables import SourceTables

# Log column feeding each staging column.
_STAGING_SOURCES = {
    "firstname": "firstName",
    "iteminsession": "itemInSession",
    "lastname": "lastName",
    "sessionid": "sessionId",
    "useragent": "userAgent",
    "userid": "userId",
}

GATED_KEYS = ("playid", "userid")


def staging_events_typed(log: DataFrame) -> DataFrame:
    """Log events in the staging schema: lower-case names, declared types.

    A blank userId becomes NULL; any other value that does not convert fails
    the whole load.
    """
    return conform(log, STAGING_EVENT, _STAGING_SOURCES, blank_as_null=frozenset({"userid"}))


def create_tables(spark: SparkSession, warehouse: str) -> DataFrame:
    """Declare every warehouse table; bike tables only when missing.

    Returns one row per declared column with its type, whether the column
    is required and part of the key, and whether this run created the table.
    """
    rows = []
    for table in WAREHOUSE_TABLES:
        created = declare_table(
            spark, f"{warehouse}/{table.name}", table.schema, if_missing=table.create_if_missing
        )
        for fld in table.schema.fields:
            rows.append(
                (
                    table.name,
                    fld.name,
                    fld.dataType.simpleString(),
                    fld.name in table.not_null,
                    fld.name in table.key,
                    created,
                )
            )
    schema = StructType(
        [
            StructField("table_name", StringType()),
            StructField("column_name", StringType()),
            StructField("data_type", StringType()),
            StructField("not_null", BooleanType()),
            StructField("is_key", BooleanType()),
            StructField("created", BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def warehouse_songplays(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """The keyed fact from staging: one row per lake songplay, warehouse names."""
    plays = star.play_events(staged_events).select(
        F.col("ts"),
        F.col("userid").cast("string").alias("userId"),
        F.col("userid").alias("_userid"),
        F.col("sessionid").alias("sessionId"),
        F.col("iteminsession").alias("itemInSession"),
        "level",
        "location",
        F.col("useragent").alias("userAgent"),
        "song",
        "artist",
        "length",
    )
    matched = star.match_catalog(plays, staged_songs)
    return matched.select(
        play_id("ts", "userId", "sessionId", "itemInSession", "song_id").alias("playid"),
        epoch_to_timestamp("ts").alias("start_time"),
        F.col("_userid").alias("userid"),
        "level",
        F.col("song_id").alias("songid"),
        F.col("artist_id").alias("artistid"),
        F.col("sessionId").cast("int").alias("sessionid"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def warehouse_users(staged_events: DataFrame) -> DataFrame:
    """One row per user id with the attributes of the listener's latest play."""
    plays = star.play_events(staged_events).where(F.col("userid").isNotNull())
    latest = pick_latest(
        plays, "userid", ["ts", "sessionid", "iteminsession"], ["firstname", "lastname", "gender", "level"]
    )
    return latest.select(
        F.col("userid").alias("user_id"),
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        "gender",
        "level",
    )


def load_warehouse(spark: SparkSession, log: DataFrame, catalog: DataFrame, warehouse: str) -> DataFrame:
    """Stage, reload the star whole, report the load, then gate on the fact's keys.

    The report has one row per table and column: row_count, the rows written,
    and null_count, those with a NULL there.  Both are counted while writing.
    It replaces table load_report before the gate, which goes by its figures
    and raises ``DataQualityError`` when playid or userid has NULLs.
    """
    figures: dict[str, dict[str, int]] = {}

    def load(name: str, rows: DataFrame) -> None:
        observed, found = counting(rows)
        replace_table(observed, f"{warehouse}/{name}")
        figures[name] = found()

    load("staging_events", staging_events_typed(log))
    load("staging_songs", catalog.select(*SONG_RECORD.fieldNames()))
    events = read_back(spark, f"{warehouse}/staging_events", STAGING_EVENT)
    songs = read_back(spark, f"{warehouse}/staging_songs", SONG_RECORD)

    load("songplays", warehouse_songplays(events, songs))
    load("users", warehouse_users(events))
    load("songs", star.dim_songs_keyed(songs))
    load("artists", star.dim_artists_keyed(songs))
    load("time", star.dim_time(events))

    rows = [(t, column, f[""], nulls) for t, f in figures.items() for column, nulls in f.items() if column]
    report = spark.createDataFrame(rows, "table_name string, column_name string, row_count long, null_count long")
    report = materialize(spark, report, f"{warehouse}/load_report")
    keys = report.where((F.col("table_name") == "songplays") & F.col("column_name").isin(*GATED_KEYS))
    enforce(keys.withColumn("passed", F.col("null_count") == 0), "column_name")
    return report


def build_warehouse(spark: SparkSession, log: DataFrame, catalog: DataFrame, warehouse: str) -> DataFrame:
    """The warehouse load (see ``load_warehouse``); returns the songplays table read back."""
    load_warehouse(spark, log, catalog, warehouse)
    return read_back(spark, f"{warehouse}/songplays", WAREHOUSE_SONGPLAY)


def build_warehouse_from_files(
    spark: SparkSession,
    song_paths: str,
    log_root: str,
    periods: list[tuple[int, int]],
    warehouse: str,
) -> DataFrame:
    """The warehouse job over raw JSON: the song records and the log files of
    the given (year, month) landing folders, ``<log_root>/<year>/<month>/``.
    """
    catalog = scan_json(spark, song_paths, SONG_RECORD, recursive=True)
    log = scan_periods(
        spark, log_root.rstrip("/") + "/{year}/{month}/", periods, lambda p: scan_json(spark, p, LOG_EVENT)
    )
    if log is None:
        log = spark.createDataFrame([], LOG_EVENT)
    return build_warehouse(spark, log, catalog, warehouse)


def stage_log_lines(
    spark: SparkSession,
    lines: DataFrame,
    staging: str,
    quarantine: str,
    *,
    by_path: bool = False,
    schema: StructType = LOG_EVENT,
) -> DataFrame:
    """Load landed raw lines into a typed staging table; quarantine the rest.

    Both tables are emptied first.  Valid lines take columns by key name, or
    with ``by_path`` the warehouse staging columns through one JSON path each.
    ``schema`` declares the records on the lines, for example ``SONG_RECORD``.
    Lines are parsed and classified once into the shared checkpoint folder,
    and both tables are cut from that one copy, so every line lands in
    exactly one of them.  Returns the staging rows read back.
    """
    if by_path:
        classified = classify_landed_lines_by_path(lines)
        columns = [c for c, _, _ in WAREHOUSE_PATHS]
    else:
        classified = classify_landed_lines(lines, schema=schema)
        columns = schema.fieldNames()
    with ScratchFolder(spark, "landing-classified") as work:
        replace_table(classified, work)
        rows, rejected = split_landed_lines(spark.read.parquet(work), columns)
        replace_table(rows, staging)
        replace_table(rejected, quarantine)
    return spark.read.parquet(staging).select(*rows.columns)


def quarantine_report(lines: DataFrame) -> DataFrame:
    """Landed lines that staging rejects, counted per file and reason (see ``rejection_reason``)."""
    rejected = classify_landed_lines(lines).where(~F.col("_ok"))
    return rejected.groupBy("src_file", rejection_reason().alias("reason")).agg(F.count(F.lit(1)).alias("lines"))


def stage_song_files(spark: SparkSession, songs_root: str, staging: str, quarantine: str) -> DataFrame:
    """Load raw song record files into typed staging; quarantine lines that are no song record.

    Both tables are emptied first.  Returns the staging rows read back.
    """
    files = [r["path"] for r in file_manifest(spark, songs_root).where("length > 0").collect()]
    with ScratchFolder(spark, "song-lines") as work:
        if files:
            scan_lines(spark, songs_root, files).write.parquet(work)
        else:
            spark.createDataFrame([], "src_file string, line_no long, value string, block long").write.parquet(work)
        lines = number_lines(spark.read.parquet(work))
        staged = stage_log_lines(spark, lines, staging, quarantine, schema=SONG_RECORD)
    return staged.select(*SONG_RECORD.fieldNames())


# ---------------------------------------------------------------------------
# Reports over a source root.
# ---------------------------------------------------------------------------


def landing_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_report(SourceTables(spark, root).log_landing)


def staging_events_typed_report(spark: SparkSession, root: str) -> DataFrame:
    return staging_events_typed(SourceTables(spark, root).listen_log)


def create_tables_report(spark: SparkSession, root: str) -> DataFrame:
    return create_tables(spark, scratch_path(spark, "warehouse"))


def build_warehouse_report(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return build_warehouse(spark, t.listen_log, t.song_catalog, scratch_path(spark, "warehouse"))


def warehouse_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and NULLs that a fresh load wrote, per table and column."""
    t = SourceTables(spark, root)
    return load_warehouse(spark, t.listen_log, t.song_catalog, scratch_path(spark, "warehouse"))


def check_null_keys_report(spark: SparkSession, root: str) -> DataFrame:
    """Key NULL counts of the fact the warehouse load would write; raises if there are any."""
    t = SourceTables(spark, root)
    songplays = warehouse_songplays(staging_events_typed(t.listen_log), t.song_catalog)
    report = check_null_keys(songplays, GATED_KEYS)
    enforce(report, "column_name")
    return report


def stage_log_events_report(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "landing")
    lines = SourceTables(spark, root).log_landing
    return stage_log_lines(spark, lines, f"{work}/staging", f"{work}/quarantine")


def stage_log_events_paths_report(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "landing")
    lines = SourceTables(spark, root).log_landing
    return stage_log_lines(spark, lines, f"{work}/staging", f"{work}/quarantine", by_path=True)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

STAGING_EVENTS_TYPED_SQL = """
SELECT artist, auth, firstName AS firstname, gender, CAST(itemInSession AS INTEGER) AS iteminsession,
       lastName AS lastname, length, level, location, method, page, registration,
       CAST(sessionId AS INTEGER) AS sessionid, song, CAST(status AS INTEGER) AS status, ts,
       userAgent AS useragent, CAST(NULLIF(trim(userId), '') AS INTEGER) AS userid
FROM listen_log
"""

BUILD_WAREHOUSE_SQL = f"""
SELECT songplay_id AS playid, make_timestamp(start_time * 1000) AS start_time,
       CAST(NULLIF(trim(user_id), '') AS INTEGER) AS userid, level, song_id AS songid,
       artist_id AS artistid, CAST(session_id AS INTEGER) AS sessionid, location, user_agent
FROM ({star.FACT_SONGPLAYS_SQL})
"""

CHECK_NULL_KEYS_SQL = f"""
WITH f AS ({BUILD_WAREHOUSE_SQL})
SELECT 'playid' AS column_name, count(*) FILTER (WHERE playid IS NULL) AS null_count,
       count(*) FILTER (WHERE playid IS NULL) = 0 AS passed FROM f
UNION ALL
SELECT 'userid', count(*) FILTER (WHERE userid IS NULL), count(*) FILTER (WHERE userid IS NULL) = 0 FROM f
"""


def _landing_sql(paths, text_to_int=()) -> str:
    """Reference SQL of landed-line staging for (column, key, type) triples."""
    kinds = {f.name: f.dataType.simpleString() for f in LOG_EVENT.fields}
    allowed = {"string": "('VARCHAR')", "bigint": "('BIGINT', 'UBIGINT')", "double": "('BIGINT', 'UBIGINT', 'DOUBLE')"}
    checks, values = [], []
    for column, key, dtype in paths:
        kind = f"json_type(j, '$.{key}')"
        present = f"coalesce({kind} <> 'NULL', false)"
        target = {"string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE"}[
            dtype.simpleString()
        ]
        if column in text_to_int:
            raw = f"trim(json_extract_string(j, '$.{key}'))"
            value = f"CASE WHEN {raw} = '' THEN NULL ELSE TRY_CAST({raw} AS INTEGER) END"
            converts = f"({raw} = '' OR {value} IS NOT NULL)"
        elif target == "VARCHAR":
            value = f"json_extract_string(j, '$.{key}')"
            converts = "true"
        else:
            value = f"TRY_CAST(json_extract(j, '$.{key}') AS {target})"
            converts = f"{value} IS NOT NULL"
        checks.append(f"(NOT {present} OR ({kind} IN {allowed[kinds[key]]} AND {converts}))")
        values.append(f"{value} AS {column}")
    ok = " AND ".join(checks)
    return f"""
WITH lines AS (
  SELECT src_file, line_no, CASE WHEN json_valid(trim(value)) AND json_type(trim(value)) = 'OBJECT'
                                 THEN CAST(trim(value) AS JSON) END AS j
  FROM log_landing
)
SELECT {", ".join(values)}, src_file, line_no FROM lines WHERE j IS NOT NULL AND {ok}
"""


STAGE_LOG_EVENTS_SQL = _landing_sql([(f.name, f.name, f.dataType) for f in LOG_EVENT.fields])

STAGE_LOG_EVENTS_PATHS_SQL = _landing_sql(WAREHOUSE_PATHS, ("userid",))

# A line that is no JSON object is malformed; white space is what the staging trims.
QUARANTINE_REPORT_SQL = f"""
WITH rejected AS (
  SELECT src_file, trim(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS value FROM log_landing
  WHERE (src_file, line_no) NOT IN (SELECT (src_file, line_no) FROM ({STAGE_LOG_EVENTS_SQL}))
)
SELECT src_file,
       CASE WHEN value = '' THEN 'empty'
            WHEN NOT json_valid(value) OR json_type(CASE WHEN json_valid(value) THEN value END) <> 'OBJECT' THEN 'malformed'
            ELSE 'ill_typed' END AS reason,
       count(*) AS lines
FROM rejected GROUP BY ALL
"""


def _figures_sql(tables: dict[str, tuple[str, list[str]]]) -> str:
    """Rows and NULLs per column of tables given as (SQL, columns)."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count FROM ({sql})"
        for name, (sql, columns) in tables.items()
        for c in columns
    )


_LOADED = {
    "staging_events": STAGING_EVENTS_TYPED_SQL,
    "staging_songs": "SELECT * FROM song_catalog",
    "songplays": BUILD_WAREHOUSE_SQL,
    "users": star.DIM_USERS_LATEST_SQL,
    "songs": star.DIM_SONGS_KEYED_SQL,
    "artists": star.DIM_ARTISTS_KEYED_SQL,
    "time": star.DIM_TIME_SQL,
}
WAREHOUSE_LOAD_SQL = _figures_sql({t.name: (_LOADED[t.name], t.schema.fieldNames()) for t in WAREHOUSE_TABLES if t.name in _LOADED})
