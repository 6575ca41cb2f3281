"""Listening analytics over the songplays fact and its dimensions.

Every analysis reads matched plays (plays whose song was found in the
catalog) unless it says otherwise.  Counting always happens before any join
or ranking, so the hot songs and the one very busy listener are collapsed by
map-side partial aggregation before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dimlake.functions.keys import region_of
from dimlake.functions.timeparts import hour_block, season_of, utc_wall_clock
from dimlake.operators.joins import equi_join, lookup_side
from dimlake.operators.ranking import flag_extremes, ties_at_max, top_k_per_group
from dimlake.plans import star
from dimlake.plans.star import (
    DIM_ARTISTS_KEYED_SQL,
    DIM_ARTISTS_SQL,
    DIM_SONGS_KEYED_SQL,
    DIM_SONGS_SQL,
    DIM_TIME_SQL,
    DIM_USERS_LATEST_SQL,
    DIM_USERS_SQL,
    FACT_SONGPLAYS_SQL,
)
from dimlake.session import scratch_path
from dimlake.sources.sinks import materialize
from dimlake.sources.tables import SourceTables


def plays_by_artist(fact: DataFrame, artists: DataFrame, period: tuple[int, int] | None = None) -> DataFrame:
    """Matched plays per artist_id, labelled with each of the artist's rows.

    ``artists`` is the lake's artists dimension (one row per variant), so an
    artist with two spellings appears twice, each time with the full count.
    ``period`` optionally restricts plays to one (year, month).
    """
    plays = star.matched_plays(fact)
    if period is not None:
        year, month = period
        plays = plays.where((F.col("year") == year) & (F.col("month") == month))
    counts = plays.groupBy("artist_id").agg(F.count(F.lit(1)).alias("plays"))
    return counts.join(artists.select("artist_id", "artist_name"), "artist_id").select(
        "artist_id", "artist_name", "plays"
    )


def plays_by_song(fact: DataFrame, songs: DataFrame, year: int | None = None) -> DataFrame:
    """Matched plays per song_id, labelled with each of the song's rows."""
    plays = star.matched_plays(fact)
    if year is not None:
        plays = plays.where(F.col("year") == year)
    counts = plays.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    return counts.join(songs.select("song_id", "title"), "song_id").select("song_id", "title", "plays")


def artist_plays_extremes(plays_per_artist: DataFrame) -> DataFrame:
    """Mark the most and least played rows of a plays-by-artist result."""
    return flag_extremes(plays_per_artist, "plays")


def session_tracks(
    fact: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    session_id: int,
    item_in_session: int | None = None,
) -> DataFrame:
    """Artist, title and duration of every song heard in one session.

    One row per matched play and per lake songs row and artists row of its
    ids; the session filter reaches the log scan.
    """
    plays = star.matched_plays(fact).where(F.col("session_id") == session_id)
    if item_in_session is not None:
        plays = plays.where(F.col("item_in_session") == item_in_session)
    return (
        plays.select("item_in_session", "song_id", "artist_id")
        .join(songs.select("song_id", "title", "duration"), "song_id")
        .join(artists.select("artist_id", "artist_name"), "artist_id")
        .select("item_in_session", "artist_name", "title", "duration")
    )


def user_session_playlist(
    fact: DataFrame,
    songs_keyed: DataFrame,
    artists_keyed: DataFrame,
    users_latest: DataFrame,
    user_id: str,
    session_id: int,
) -> DataFrame:
    """One listener's songs of one session in play order, with names attached.

    The keyed dimensions have one row per id, so every play gives exactly
    one row; a missing dimension row leaves its columns NULL.
    """
    plays = star.matched_plays(fact).where(
        (F.col("user_id") == F.lit(user_id)) & (F.col("session_id") == session_id)
    )
    return (
        plays.select(
            "item_in_session", "song_id", "artist_id", F.col("user_id").try_cast("int").alias("_uid")
        )
        .join(songs_keyed.select("song_id", "title", "duration"), "song_id", "left")
        .join(artists_keyed.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left")
        .join(
            users_latest.select(F.col("user_id").alias("_uid"), "first_name", "last_name"), "_uid", "left"
        )
        .select("item_in_session", "artist_name", "title", "duration", "first_name", "last_name")
        .orderBy("item_in_session")
    )


def song_listeners(
    fact: DataFrame, songs_keyed: DataFrame, users_latest: DataFrame, title: str
) -> DataFrame:
    """Every listener who played a song with this exact title, with their name."""
    titled = songs_keyed.where(F.col("title") == F.lit(title)).select("song_id")
    listeners = (
        star.matched_plays(fact)
        .join(titled, "song_id", "left_semi")
        .select(F.col("user_id").try_cast("int").alias("user_id"))
        .where(F.col("user_id").isNotNull())
        .distinct()
    )
    return listeners.join(
        users_latest.select("user_id", "first_name", "last_name"), "user_id", "left"
    ).select("user_id", "first_name", "last_name")


def user_favorites(fact: DataFrame, k: int = 3) -> DataFrame:
    """Each listener's k most played songs; ties go to the smaller song_id."""
    counts = star.matched_plays(fact).groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("plays"))
    ranked = top_k_per_group(counts, ["user_id"], [F.col("plays").desc(), F.col("song_id").asc()], k)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "song_id", "plays")


def top_songs_by_segment(fact_with_gender: DataFrame, k: int = 10) -> DataFrame:
    """Top k songs per time-of-day block or season, per gender and level.

    Segments use the play instant in UTC: four six-hour blocks from midnight,
    and seasons of three months starting in December.  Each play is counted
    once per segment kind in a single pass.
    """
    t = utc_wall_clock("start_time")
    segments = F.array(
        F.struct(F.lit("time_of_day").alias("segment_kind"), hour_block(F.hour(t)).alias("segment")),
        F.struct(F.lit("season").alias("segment_kind"), season_of(F.month(t)).alias("segment")),
    )
    plays = (
        star.matched_plays(fact_with_gender)
        .select("song_id", "gender", "level", F.explode(segments).alias("_s"))
        .select("_s.segment_kind", "_s.segment", "gender", "level", "song_id")
    )
    groups = ["segment_kind", "segment", "gender", "level"]
    counts = plays.groupBy(*groups, "song_id").agg(F.count(F.lit(1)).alias("plays"))
    ranked = top_k_per_group(counts, groups, [F.col("plays").desc(), F.col("song_id").asc()], k)
    return ranked.select(*groups, F.col("rank").cast("int").alias("rank"), "song_id", "plays")


def songs_in_all_regions(fact: DataFrame) -> DataFrame:
    """Songs whose matched plays cover every region seen among matched plays.

    Relational division as two aggregates: distinct regions per song, and
    the one-row total, compared after a broadcast of that single row.  Both
    read the distinct (song, region) pairs, which are stored once in the
    checkpoint folder so that plays are matched only once.
    """
    pairs = (
        star.matched_plays(fact)
        .select("song_id", region_of("location").alias("region"))
        .where(F.col("region").isNotNull())
        .distinct()
    )
    pairs = materialize(fact.sparkSession, pairs, scratch_path(fact.sparkSession, "song-regions"))
    per_song = pairs.groupBy("song_id").agg(F.count(F.lit(1)).alias("covered"))
    total = pairs.agg(F.count_distinct("region").alias("regions"))
    return (
        per_song.crossJoin(F.broadcast(total))
        .where(F.col("covered") == F.col("regions"))
        .select("song_id", "regions")
    )


def top_artist_per_month(fact: DataFrame) -> DataFrame:
    """The most played artist(s) of each (year, month), ties all kept."""
    counts = (
        star.matched_plays(fact).groupBy("year", "month", "artist_id").agg(F.count(F.lit(1)).alias("plays"))
    )
    return ties_at_max(counts, ["year", "month"], "plays").select("year", "month", "artist_id", "plays")


def top_song_per_year(fact: DataFrame) -> DataFrame:
    """The most played song(s) of each year, ties all kept."""
    counts = star.matched_plays(fact).groupBy("year", "song_id").agg(F.count(F.lit(1)).alias("plays"))
    return ties_at_max(counts, ["year"], "plays").select("year", "song_id", "plays")


def songs_per_year(songs: DataFrame) -> DataFrame:
    """Rows of the songs dimension per release year; year 0 is a group too."""
    return songs.groupBy("year").agg(F.count(F.lit(1)).alias("songs"))


def distinct_artists_played(fact: DataFrame) -> DataFrame:
    """Exact number of distinct artist ids among matched plays."""
    return star.matched_plays(fact).agg(F.count_distinct("artist_id").alias("artists"))


def approx_distinct_artists_played(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct artists among matched plays.

    With ``rsd`` 0.01 the estimate stays well within 5% of the exact count;
    the sketch merges partially, so no artist list is ever gathered.
    """
    return star.matched_plays(fact).agg(
        F.approx_count_distinct("artist_id", rsd).cast("double").alias("artists")
    )


def played_songs(fact: DataFrame, songs: DataFrame) -> DataFrame:
    """Each matched play with the attributes of every songs row of its id."""
    plays = star.matched_plays(fact).select("songplay_id", "start_time", "song_id")
    joined = equi_join(plays, lookup_side(songs), ["song_id"], "inner")
    return joined.select("songplay_id", "start_time", "song_id", "title", "artist_id", "year", "duration")


def plays_in_catalog(fact: DataFrame, catalog: DataFrame) -> DataFrame:
    """Songplays whose song_id appears among the catalog's song ids.

    An uncorrelated ``IN`` over the source, written as a left semi join: the
    catalog side only contributes its distinct ids, and no play is repeated.
    """
    ids = catalog.select("song_id").where(F.col("song_id").isNotNull())
    return fact.join(lookup_side(ids), "song_id", "left_semi").select(*fact.columns)


def enrich_plays(
    fact: DataFrame, users_latest: DataFrame, songs_keyed: DataFrame, artists_keyed: DataFrame
) -> DataFrame:
    """Every play with listener, song, artist and calendar attributes.

    The keyed dimensions have one row per id, so left joins never drop or
    repeat a play.  Weekday and hour are what the time dimension holds for
    the play's instant; they are computed from the instant itself rather
    than joined from a dimension as large as the fact.
    """
    t = utc_wall_clock("start_time")
    plays = fact.select(
        "songplay_id",
        "start_time",
        "user_id",
        "level",
        "song_id",
        "artist_id",
        F.col("user_id").try_cast("int").alias("_uid"),
        F.date_format(t, "E").alias("weekday"),
        F.hour(t).alias("hour"),
    )
    users = users_latest.select(F.col("user_id").alias("_uid"), "first_name", "last_name")
    songs = songs_keyed.select("song_id", "title", "duration")
    artists = artists_keyed.select("artist_id", F.col("name").alias("artist_name"))
    joined = plays.join(users, "_uid", "left")
    joined = equi_join(joined, lookup_side(songs), ["song_id"], "left")
    joined = equi_join(joined, lookup_side(artists), ["artist_id"], "left")
    return joined.select(
        "songplay_id",
        "start_time",
        "user_id",
        "level",
        "first_name",
        "last_name",
        "title",
        "duration",
        "artist_name",
        "weekday",
        "hour",
    )


def lookup_play_by_time(fact: DataFrame, ts: int) -> DataFrame:
    """Songplays at one instant; the filter reaches the log scan."""
    return fact.where(F.col("start_time") == F.lit(ts))


def user_lookup_by_name(log: DataFrame, first_name: str, last_name: str, source: str = "dimension") -> DataFrame:
    """User ids for an exact first and last name, duplicates kept.

    ``source`` 'dimension' searches the lake users dimension, 'log' every raw
    log event.
    """
    if source == "dimension":
        rows = star.dim_users(log).where(
            (F.col("first_name") == F.lit(first_name)) & (F.col("last_name") == F.lit(last_name))
        )
        return rows.select("user_id")
    if source == "log":
        rows = log.where((F.col("firstName") == F.lit(first_name)) & (F.col("lastName") == F.lit(last_name)))
        return rows.select(F.col("userId").alias("user_id"))
    raise ValueError(f"unknown source {source!r}")


def session_opening(fact: DataFrame, session_id: int) -> Row:
    """start_time, song_id and user_id of a session's first matched play; NULLs if it has none.

    The session filter reaches the log scan.
    """
    order = F.struct("start_time", "item_in_session", "song_id", "user_id")
    plays = star.matched_plays(fact).where(F.col("session_id") == session_id)
    return plays.agg(F.min(order).alias("_first")).select("_first.*").first()


# ---------------------------------------------------------------------------
# Reports over a source root.
# ---------------------------------------------------------------------------


def _fact(t: SourceTables, extra=()) -> DataFrame:
    return star.fact_songplays(t.listen_log, t.song_catalog, extra=extra)


def plays_by_artist_report(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return plays_by_artist(_fact(t), star.dim_artists(t.song_catalog))


def plays_by_song_report(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return plays_by_song(_fact(t), star.dim_songs(t.song_catalog))


def artist_plays_extremes_report(spark: SparkSession, root: str) -> DataFrame:
    return artist_plays_extremes(plays_by_artist_report(spark, root))


def session_tracks_report(spark: SparkSession, root: str, session_id: int = 100) -> DataFrame:
    t = SourceTables(spark, root)
    return session_tracks(_fact(t), star.dim_songs(t.song_catalog), star.dim_artists(t.song_catalog), session_id)


def user_session_playlist_report(spark: SparkSession, root: str, session_id: int = 100) -> DataFrame:
    """The playlist of the listener whose session it is."""
    t = SourceTables(spark, root)
    fact = _fact(t)
    return user_session_playlist(
        fact,
        star.dim_songs_keyed(t.song_catalog),
        star.dim_artists_keyed(t.song_catalog),
        star.dim_users_latest(t.listen_log),
        session_opening(fact, session_id)["user_id"],
        session_id,
    )


def song_listeners_report(spark: SparkSession, root: str, session_id: int = 100) -> DataFrame:
    """Everyone who played a song with the title that opened the session."""
    t = SourceTables(spark, root)
    fact = _fact(t)
    songs_keyed = star.dim_songs_keyed(t.song_catalog)
    opening = songs_keyed.where(F.col("song_id") == F.lit(session_opening(fact, session_id)["song_id"]))
    title = opening.agg(F.min("title")).first()[0]
    return song_listeners(fact, songs_keyed, star.dim_users_latest(t.listen_log), title)


def user_favorites_report(spark: SparkSession, root: str) -> DataFrame:
    return user_favorites(_fact(SourceTables(spark, root)))


def top_songs_by_segment_report(spark: SparkSession, root: str) -> DataFrame:
    return top_songs_by_segment(_fact(SourceTables(spark, root), extra=["gender"]))


def songs_in_all_regions_report(spark: SparkSession, root: str) -> DataFrame:
    return songs_in_all_regions(_fact(SourceTables(spark, root)))


def top_artist_per_month_report(spark: SparkSession, root: str) -> DataFrame:
    return top_artist_per_month(_fact(SourceTables(spark, root)))


def top_song_per_year_report(spark: SparkSession, root: str) -> DataFrame:
    return top_song_per_year(_fact(SourceTables(spark, root)))


def songs_per_year_report(spark: SparkSession, root: str) -> DataFrame:
    return songs_per_year(star.dim_songs(SourceTables(spark, root).song_catalog))


def distinct_artists_played_report(spark: SparkSession, root: str) -> DataFrame:
    return distinct_artists_played(_fact(SourceTables(spark, root)))


def approx_distinct_artists_played_report(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_artists_played(_fact(SourceTables(spark, root)))


def played_songs_report(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return played_songs(_fact(t), star.dim_songs(t.song_catalog))


def enrich_plays_report(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return enrich_plays(
        _fact(t),
        star.dim_users_latest(t.listen_log),
        star.dim_songs_keyed(t.song_catalog),
        star.dim_artists_keyed(t.song_catalog),
    )


def plays_in_catalog_report(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return plays_in_catalog(_fact(t), t.song_catalog)


def lookup_play_by_time_report(spark: SparkSession, root: str, session_id: int = 100) -> DataFrame:
    """All plays at the instant at which the session's first matched play began."""
    fact = _fact(SourceTables(spark, root))
    return lookup_play_by_time(fact, session_opening(fact, session_id)["start_time"])


def user_lookup_by_name_report(spark: SparkSession, root: str, session_id: int = 100) -> DataFrame:
    """User ids that share the name of the session's listener."""
    log = SourceTables(spark, root).listen_log
    plays = star.play_events(log).where(F.col("sessionId") == session_id)
    name = plays.agg(F.min("firstName").alias("first"), F.min("lastName").alias("last")).first()
    return user_lookup_by_name(log, name["first"], name["last"], "dimension")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the reports above.
# ---------------------------------------------------------------------------

_MATCHED = f"fact AS ({FACT_SONGPLAYS_SQL}), matched AS (SELECT * FROM fact WHERE song_id IS NOT NULL)"

PLAYS_BY_ARTIST_SQL = f"""
WITH {_MATCHED}, artists AS ({DIM_ARTISTS_SQL}),
counts AS (SELECT artist_id, count(*) AS plays FROM matched GROUP BY artist_id)
SELECT c.artist_id, a.artist_name, c.plays FROM counts c JOIN artists a ON a.artist_id = c.artist_id
"""

PLAYS_BY_SONG_SQL = f"""
WITH {_MATCHED}, songs AS ({DIM_SONGS_SQL}),
counts AS (SELECT song_id, count(*) AS plays FROM matched GROUP BY song_id)
SELECT c.song_id, s.title, c.plays FROM counts c JOIN songs s ON s.song_id = c.song_id
"""

ARTIST_PLAYS_EXTREMES_SQL = f"""
WITH p AS ({PLAYS_BY_ARTIST_SQL}), b AS (SELECT max(plays) AS hi, min(plays) AS lo FROM p)
SELECT artist_id, artist_name, plays,
       CASE WHEN plays = hi THEN 'max' WHEN plays = lo THEN 'min' ELSE 'none' END AS extreme
FROM p, b
"""

_SESSION_OPENING = """
pick AS (SELECT session_id, user_id, song_id, start_time FROM matched WHERE session_id = 100
         ORDER BY start_time, item_in_session, song_id, user_id LIMIT 1)
"""

SESSION_TRACKS_SQL = f"""
WITH {_MATCHED}, songs AS ({DIM_SONGS_SQL}), artists AS ({DIM_ARTISTS_SQL}), {_SESSION_OPENING}
SELECT m.item_in_session, a.artist_name, s.title, s.duration
FROM matched m
JOIN pick ON pick.session_id = m.session_id
JOIN songs s ON s.song_id = m.song_id
JOIN artists a ON a.artist_id = m.artist_id
"""

USER_SESSION_PLAYLIST_SQL = f"""
WITH {_MATCHED}, songs AS ({DIM_SONGS_KEYED_SQL}), artists AS ({DIM_ARTISTS_KEYED_SQL}),
users AS ({DIM_USERS_LATEST_SQL}), {_SESSION_OPENING}
SELECT m.item_in_session, a.name AS artist_name, s.title, s.duration, u.first_name, u.last_name
FROM matched m
JOIN pick ON pick.session_id = m.session_id AND pick.user_id = m.user_id
LEFT JOIN songs s ON s.song_id = m.song_id
LEFT JOIN artists a ON a.artist_id = m.artist_id
LEFT JOIN users u ON u.user_id = TRY_CAST(m.user_id AS INTEGER)
"""

SONG_LISTENERS_SQL = f"""
WITH {_MATCHED}, songs AS ({DIM_SONGS_KEYED_SQL}), users AS ({DIM_USERS_LATEST_SQL}),
{_SESSION_OPENING},
wanted AS (SELECT s.title FROM pick JOIN songs s ON s.song_id = pick.song_id),
listeners AS (
  SELECT DISTINCT TRY_CAST(m.user_id AS INTEGER) AS user_id
  FROM matched m JOIN songs s ON s.song_id = m.song_id JOIN wanted w ON w.title = s.title
  WHERE TRY_CAST(m.user_id AS INTEGER) IS NOT NULL
)
SELECT l.user_id, u.first_name, u.last_name FROM listeners l LEFT JOIN users u ON u.user_id = l.user_id
"""

USER_FAVORITES_SQL = f"""
WITH {_MATCHED},
counts AS (SELECT user_id, song_id, count(*) AS plays FROM matched GROUP BY user_id, song_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, song_id) AS rank FROM counts)
SELECT user_id, CAST(rank AS INTEGER) AS rank, song_id, plays FROM ranked WHERE rank <= 3
"""

TOP_SONGS_BY_SEGMENT_SQL = """
WITH plays AS (
  SELECT c.song_id, p.gender, p.level, make_timestamp(p.ts * 1000) AS t
  FROM listen_log p
  JOIN song_catalog c ON c.title = p.song AND c.artist_name = p.artist AND c.duration = p.length
  WHERE p.page = 'NextSong'
),
segs AS (
  SELECT 'time_of_day' AS segment_kind, CAST(hour(t) // 6 AS INTEGER) AS segment, gender, level, song_id FROM plays
  UNION ALL
  SELECT 'season', CAST((month(t) % 12) // 3 AS INTEGER), gender, level, song_id FROM plays
),
counts AS (SELECT segment_kind, segment, gender, level, song_id, count(*) AS plays FROM segs GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY segment_kind, segment, gender, level ORDER BY plays DESC, song_id) AS rank
  FROM counts
)
SELECT segment_kind, segment, gender, level, CAST(rank AS INTEGER) AS rank, song_id, plays
FROM ranked WHERE rank <= 10
"""

SONGS_IN_ALL_REGIONS_SQL = f"""
WITH {_MATCHED},
pairs AS (
  SELECT DISTINCT song_id, substr(location, strpos(location, ', ') + 2) AS region
  FROM matched WHERE strpos(location, ', ') > 0
),
total AS (SELECT count(DISTINCT region) AS regions FROM pairs)
SELECT p.song_id, total.regions
FROM pairs p, total
GROUP BY p.song_id, total.regions
HAVING count(*) = total.regions
"""

TOP_ARTIST_PER_MONTH_SQL = f"""
WITH {_MATCHED},
counts AS (SELECT year, month, artist_id, count(*) AS plays FROM matched GROUP BY ALL)
SELECT year, month, artist_id, plays FROM counts c
WHERE plays = (SELECT max(plays) FROM counts d WHERE d.year = c.year AND d.month = c.month)
"""

TOP_SONG_PER_YEAR_SQL = f"""
WITH {_MATCHED},
counts AS (SELECT year, song_id, count(*) AS plays FROM matched GROUP BY ALL)
SELECT year, song_id, plays FROM counts c
WHERE plays = (SELECT max(plays) FROM counts d WHERE d.year = c.year)
"""

SONGS_PER_YEAR_SQL = f"SELECT year, count(*) AS songs FROM ({DIM_SONGS_SQL}) GROUP BY year"

DISTINCT_ARTISTS_PLAYED_SQL = f"WITH {_MATCHED} SELECT count(DISTINCT artist_id) AS artists FROM matched"

PLAYED_SONGS_SQL = f"""
WITH {_MATCHED}, songs AS ({DIM_SONGS_SQL})
SELECT m.songplay_id, m.start_time, s.song_id, s.title, s.artist_id, s.year, s.duration
FROM matched m JOIN songs s ON s.song_id = m.song_id
"""

ENRICH_PLAYS_SQL = f"""
WITH fact AS ({FACT_SONGPLAYS_SQL}), users AS ({DIM_USERS_LATEST_SQL}), songs AS ({DIM_SONGS_KEYED_SQL}),
artists AS ({DIM_ARTISTS_KEYED_SQL}), time AS ({DIM_TIME_SQL})
SELECT f.songplay_id, f.start_time, f.user_id, f.level, u.first_name, u.last_name,
       s.title, s.duration, a.name AS artist_name, t.weekday, t.hour
FROM fact f
LEFT JOIN users u ON u.user_id = TRY_CAST(f.user_id AS INTEGER)
LEFT JOIN songs s ON s.song_id = f.song_id
LEFT JOIN artists a ON a.artist_id = f.artist_id
LEFT JOIN time t ON t.start_time = f.start_time
"""

PLAYS_IN_CATALOG_SQL = f"""
SELECT * FROM ({FACT_SONGPLAYS_SQL}) WHERE song_id IN (SELECT song_id FROM song_catalog)
"""

LOOKUP_PLAY_BY_TIME_SQL = f"""
WITH {_MATCHED}, {_SESSION_OPENING}
SELECT fact.* FROM fact JOIN pick ON pick.start_time = fact.start_time
"""

USER_LOOKUP_BY_NAME_SQL = f"""
WITH users AS ({DIM_USERS_SQL}),
pick AS (SELECT min(firstName) AS first_name, min(lastName) AS last_name
         FROM listen_log WHERE page = 'NextSong' AND sessionId = 100)
SELECT u.user_id FROM users u JOIN pick ON pick.first_name = u.first_name AND pick.last_name = u.last_name
"""
