"""The listening star schema: one fact and four dimensions.

Lake flavour (what the Parquet lake stores):

* ``dim_songs`` / ``dim_artists`` / ``dim_users`` are distinct rows, so one id
  can appear once per variant (another spelling, another level);
* ``dim_time`` breaks each distinct play instant into UTC calendar parts;
* ``fact_songplays`` is every play joined to every catalog record with the
  same title, artist name and length, NULL ids when none matches.

Warehouse flavour (one row per key, as a primary key requires):

* ``dim_songs_keyed`` / ``dim_artists_keyed`` pick the smallest attribute
  tuple per id, NULLs last; ``dim_users_latest`` takes the attributes of a
  listener's latest play.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimlake.functions.keys import play_id
from dimlake.functions.timeparts import calendar_parts, utc_wall_clock
from dimlake.operators.aggregates import pick_latest, pick_smallest
from dimlake.operators.joins import equi_join, lookup_side
from dimlake.sources.tables import SourceTables

PLAY_PAGE = "NextSong"

SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"]
USER_SOURCE_COLUMNS = ["userId", "firstName", "lastName", "gender", "level"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
FACT_COLUMNS = [
    "songplay_id",
    "start_time",
    "year",
    "month",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
    "item_in_session",
]


def play_events(log: DataFrame) -> DataFrame:
    """Log events that are song plays: page exactly 'NextSong'."""
    return log.where(F.col("page") == F.lit(PLAY_PAGE))


def dim_songs(catalog: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) rows."""
    return catalog.select(*SONG_COLUMNS).distinct()


def dim_artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist rows: one per spelling or location variant of an id."""
    return catalog.select(*ARTIST_COLUMNS).distinct()


def dim_users(log: DataFrame) -> DataFrame:
    """Distinct listener rows among plays, one per level held."""
    plays = play_events(log)
    return plays.select(
        *[F.col(src).alias(dst) for src, dst in zip(USER_SOURCE_COLUMNS, USER_COLUMNS)]
    ).distinct()


def dim_time(log: DataFrame) -> DataFrame:
    """UTC calendar breakdown of each distinct play instant."""
    instants = play_events(log).select(F.col("ts").alias("start_time")).distinct()
    parts = calendar_parts("start_time")
    return instants.select("start_time", *[col.alias(name) for name, col in parts.items()])


MATCH_KEYS = ["song", "artist", "length"]


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """The catalog as a match table: join columns named as the play's.

    Records with a NULL title, artist name or duration can never match a
    play, so they are dropped before the join rather than shipped.
    """
    return catalog.select(
        F.col("title").alias("song"),
        F.col("artist_name").alias("artist"),
        F.col("duration").alias("length"),
        "song_id",
        "artist_id",
    ).where(F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull())


def match_catalog(plays: DataFrame, catalog: DataFrame, *, broadcast_catalog: bool | None = None) -> DataFrame:
    """Left-join plays to every catalog record with the same song, artist and length.

    The comparison is exact (case, spaces, every digit); NULL never matches.
    Repeated catalog records repeat the play.  The catalog is measured to
    tell whether to broadcast it, unless ``broadcast_catalog`` says so.
    """
    return equi_join(plays, lookup_side(catalog_keys(catalog), broadcast_catalog), MATCH_KEYS, "left")


def songplay_rows(matched: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Fact columns of plays already matched to the catalog."""
    t = utc_wall_clock("ts")
    return matched.select(
        play_id("ts", "userId", "sessionId", "itemInSession", "song_id").alias("songplay_id"),
        F.col("ts").alias("start_time"),
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        F.col("itemInSession").alias("item_in_session"),
        *extra,
    )


def fact_songplays(
    log: DataFrame,
    catalog: DataFrame,
    *,
    extra: Sequence[str] = (),
    broadcast_catalog: bool | None = None,
) -> DataFrame:
    """Every play with the song and artist ids of its matching catalog records.

    ``extra`` keeps further log columns (such as ``gender``) after the fact
    columns for analyses that need them.
    """
    needed = [
        "ts",
        "userId",
        "sessionId",
        "itemInSession",
        "level",
        "location",
        "userAgent",
        "song",
        "artist",
        "length",
        *[c for c in extra if c not in ("level", "location")],
    ]
    plays = play_events(log).select(*needed)
    matched = match_catalog(plays, catalog, broadcast_catalog=broadcast_catalog)
    return songplay_rows(matched, extra)


def matched_plays(fact: DataFrame) -> DataFrame:
    """Songplays whose song was found in the catalog."""
    return fact.where(F.col("song_id").isNotNull())


def dim_songs_keyed(catalog: DataFrame) -> DataFrame:
    """One row per song_id: the smallest (title, artist_id, year, duration)."""
    return pick_smallest(catalog, "song_id", ["title", "artist_id", "year", "duration"])


def dim_artists_keyed(catalog: DataFrame) -> DataFrame:
    """One row per artist_id: the smallest (name, location, latitude, longitude)."""
    picked = pick_smallest(catalog, "artist_id", ARTIST_COLUMNS[1:])
    return picked.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def dim_users_latest(log: DataFrame) -> DataFrame:
    """One row per listener id with the attributes of the latest play.

    Latest means greatest ts, then sessionId, then itemInSession.  Plays
    without a user id (not logged in) are skipped.
    """
    plays = play_events(log).where(F.col("userId") != F.lit(""))
    latest = pick_latest(
        plays,
        "userId",
        ["ts", "sessionId", "itemInSession"],
        ["firstName", "lastName", "gender", "level"],
    )
    return latest.select(
        F.col("userId").cast("int").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


# ---------------------------------------------------------------------------
# Reports over a source root, with their reference SQL (DuckDB dialect, over
# the source tables registered as views under their own names).
# ---------------------------------------------------------------------------

def play_events_report(spark: SparkSession, root: str) -> DataFrame:
    return play_events(SourceTables(spark, root).listen_log)


def dim_songs_report(spark: SparkSession, root: str) -> DataFrame:
    return dim_songs(SourceTables(spark, root).song_catalog)


def dim_artists_report(spark: SparkSession, root: str) -> DataFrame:
    return dim_artists(SourceTables(spark, root).song_catalog)


def dim_users_report(spark: SparkSession, root: str) -> DataFrame:
    return dim_users(SourceTables(spark, root).listen_log)


def dim_time_report(spark: SparkSession, root: str) -> DataFrame:
    return dim_time(SourceTables(spark, root).listen_log)


def fact_songplays_report(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return fact_songplays(t.listen_log, t.song_catalog)


def matched_plays_report(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return matched_plays(fact_songplays(t.listen_log, t.song_catalog))


def dim_songs_keyed_report(spark: SparkSession, root: str) -> DataFrame:
    return dim_songs_keyed(SourceTables(spark, root).song_catalog)


def dim_artists_keyed_report(spark: SparkSession, root: str) -> DataFrame:
    return dim_artists_keyed(SourceTables(spark, root).song_catalog)


def dim_users_latest_report(spark: SparkSession, root: str) -> DataFrame:
    return dim_users_latest(SourceTables(spark, root).listen_log)


PLAY_EVENTS_SQL = "SELECT * FROM listen_log WHERE page = 'NextSong'"

DIM_SONGS_SQL = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog"

DIM_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
FROM song_catalog
"""

DIM_USERS_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_log WHERE page = 'NextSong'
"""

DIM_TIME_SQL = """
WITH instants AS (
  SELECT DISTINCT ts, make_timestamp(ts * 1000) AS t FROM listen_log WHERE page = 'NextSong'
)
SELECT ts AS start_time,
       CAST(hour(t) AS INTEGER) AS hour,
       CAST(dayofweek(t) + 1 AS INTEGER) AS day,
       CAST(weekofyear(t) AS INTEGER) AS week,
       CAST(month(t) AS INTEGER) AS month,
       CAST(year(t) AS INTEGER) AS year,
       strftime(t, '%a') AS weekday,
       CAST(dayofmonth(t) AS INTEGER) AS day_of_month,
       strftime(t, '%H:%M:%S') AS time_of_day
FROM instants
"""

# Every play joined to every catalog record with equal title, artist and
# length; the key is the MD5 of ts, userId, sessionId, itemInSession, song_id.
FACT_SONGPLAYS_SQL = """
SELECT md5(concat_ws(':',
           coalesce(CAST(p.ts AS VARCHAR), ''),
           coalesce(p.userId, ''),
           coalesce(CAST(p.sessionId AS VARCHAR), ''),
           coalesce(CAST(p.itemInSession AS VARCHAR), ''),
           coalesce(c.song_id, ''))) AS songplay_id,
       p.ts AS start_time,
       CAST(year(make_timestamp(p.ts * 1000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(p.ts * 1000)) AS INTEGER) AS month,
       p.userId AS user_id,
       p.level,
       c.song_id,
       c.artist_id,
       p.sessionId AS session_id,
       p.location,
       p.userAgent AS user_agent,
       p.itemInSession AS item_in_session
FROM listen_log p
LEFT JOIN song_catalog c
  ON c.title = p.song AND c.artist_name = p.artist AND c.duration = p.length
WHERE p.page = 'NextSong'
"""

MATCHED_PLAYS_SQL = f"SELECT * FROM ({FACT_SONGPLAYS_SQL}) WHERE song_id IS NOT NULL"

DIM_SONGS_KEYED_SQL = """
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (
    PARTITION BY song_id
    ORDER BY title ASC NULLS LAST, artist_id ASC NULLS LAST, year ASC NULLS LAST, duration ASC NULLS LAST
  ) AS rn FROM song_catalog
) WHERE rn = 1
"""

DIM_ARTISTS_KEYED_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM (
  SELECT *, row_number() OVER (
    PARTITION BY artist_id
    ORDER BY artist_name ASC NULLS LAST, artist_location ASC NULLS LAST,
             artist_latitude ASC NULLS LAST, artist_longitude ASC NULLS LAST
  ) AS rn FROM song_catalog
) WHERE rn = 1
"""

DIM_USERS_LATEST_SQL = """
SELECT CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM (
  SELECT *, row_number() OVER (
    PARTITION BY userId
    ORDER BY ts DESC, sessionId DESC, itemInSession DESC,
             firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST, level DESC NULLS LAST
  ) AS rn FROM listen_log WHERE page = 'NextSong' AND userId <> ''
) WHERE rn = 1
"""
