"""Who listens, how often, and what they hear next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimlake.functions.timeparts import epoch_to_date
from dimlake.operators.ranking import top_k_per_group
from dimlake.operators.sequences import with_previous
from dimlake.plans import star
from dimlake.session import scratch_path
from dimlake.sources.sinks import materialize, replace_partitions
from dimlake.sources.tables import SourceTables


def _listeners_plays(log: DataFrame) -> DataFrame:
    """Plays of listeners who were logged in."""
    return star.play_events(log).where(F.col("userId") != "")


def user_level_history(log: DataFrame) -> DataFrame:
    """The periods that each listener spent at one subscription level.

    At each instant the play of the greatest session, then item, tells the
    level.  ``valid_to`` is where the listener's next period starts, NULL for
    the last.  Only the plays at which a level changes are compared across a
    listener's whole history; the rest is compared day by day.
    """
    held = (
        _listeners_plays(log)
        .groupBy("userId", "ts")
        .agg(F.max(F.struct("sessionId", "itemInSession", "level"))["level"].alias("level"))
        .withColumn("day", epoch_to_date("ts"))
    )
    compared = with_previous(held, ["userId"], "day", ["ts"], ["level"])
    starts = compared.where(F.col("previous").isNull() | ~F.col("previous.level").eqNullSafe(F.col("level")))
    return starts.select(
        F.col("userId").alias("user_id"),
        "level",
        F.col("ts").alias("valid_from"),
        F.lead("ts").over(Window.partitionBy("userId").orderBy("ts")).alias("valid_to"),
    )


def up_next_songs(fact: DataFrame, k: int = 5) -> DataFrame:
    """For each song, the ``k`` songs most often played right after it in a session.

    Only matched plays count, repeated ones once; a song may follow itself.
    Ties go to the smaller next_song_id.
    """
    session = ["user_id", "session_id"]
    heard = star.matched_plays(fact).select(*session, "item_in_session", "song_id").distinct()
    following = F.lead("song_id").over(Window.partitionBy(*session).orderBy("item_in_session", "song_id"))
    steps = heard.select("song_id", following.alias("next_song_id")).where(F.col("next_song_id").isNotNull())
    counts = steps.groupBy("song_id", "next_song_id").agg(F.count(F.lit(1)).alias("times"))
    ranked = top_k_per_group(counts, ["song_id"], [F.col("times").desc(), F.col("next_song_id").asc()], k)
    return ranked.select("song_id", F.col("rank").cast("int").alias("rank"), "next_song_id", "times")


def artist_listeners(fact: DataFrame) -> DataFrame:
    """(user_id, artist_id): who heard which artist, once each."""
    return star.matched_plays(fact).where(F.col("user_id") != "").select("user_id", "artist_id").distinct()


# Rows of ``artist_listeners`` that one task compares with as many others, and the least number of blocks.
_BLOCK_ROWS, _BLOCKS = 4_000_000, 6


def related_artists(heard: DataFrame, k: int = 10, broadest: int = 4) -> DataFrame:
    """For each artist, the ``k`` artists whose listeners overlap most with theirs.

    ``heard`` holds ``artist_listeners`` rows; store them first, since they are
    read several times.  ``similarity`` is the number of shared listeners over
    that of listeners of either artist; ties go to the smaller
    related_artist_id.

    Artists are dealt to blocks, and each task compares two blocks.  It counts
    shared listeners in memory and returns an artist's first ``k`` in the other
    block, so pairs of artists are never stored.

    The ``broadest`` listeners, who may have heard nearly every artist, are
    kept as a bit each (63 at most).
    """
    widest = heard.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(broadest).collect()
    apart = [r["user_id"] for r in widest]
    bits = sum((F.when(F.col("user_id") == u, 1 << i).otherwise(0) for i, u in enumerate(apart)), F.lit(0))
    artists = heard.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("listeners"),
        F.sum(bits).alias("bits"),
        F.collect_list(F.when(~F.col("user_id").isin(apart), F.col("user_id"))).alias("users"),
    )
    blocks = max(_BLOCKS, -(-heard.count() // _BLOCK_ROWS))
    own = F.pmod(F.xxhash64("artist_id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    ours = artists.select("*", own.alias("block"), every.alias("other")).groupBy("block", "other")
    others = artists.select("*", every.alias("block"), own.alias("other")).groupBy("block", "other")
    found = ours.cogroup(others).applyInArrow(
        _closest_artists(k), "artist_id string, related_artist_id string, shared_listeners long, similarity double"
    )
    ranked = top_k_per_group(found, ["artist_id"], [F.desc("similarity"), F.col("related_artist_id")], k)
    return ranked.select(
        "artist_id", F.col("rank").cast("int").alias("rank"), "related_artist_id", "shared_listeners", "similarity"
    )


def _closest_artists(k: int):
    """Finds, for each artist of one block, the ``k`` most similar ones of another."""

    def closest(ours, others):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        ours, others = ours.combine_chunks(), others.sort_by("artist_id").combine_chunks()
        names, listeners, bits = others["artist_id"], others["listeners"].to_numpy(), others["bits"].to_numpy()
        heard = pc.list_flatten(others["users"]).combine_chunks().dictionary_encode()
        # The artists of the other block, listener by listener.
        listener = heard.indices.to_numpy()
        artist = np.repeat(np.arange(len(others)), pc.list_value_length(others["users"]).to_numpy())
        artist = artist[np.argsort(listener, kind="stable")]
        size = np.bincount(listener, minlength=len(heard.dictionary))
        start = np.cumsum(size) - size
        # Artists who share only broad listeners are the more similar the fewer listeners they have.  So of all with the
        # same bits, only the k + 1 with the fewest can be among anyone's first k.
        order = np.lexsort((listeners, bits))
        same = bits[order]
        fewest = order[(np.arange(len(order)) - np.searchsorted(same, same) <= k) & (same > 0)]

        users = pc.fill_null(pc.index_in(pc.list_flatten(ours["users"]), heard.dictionary), -1).to_numpy()
        ends = np.cumsum(pc.list_value_length(ours["users"]).to_numpy())
        itself = pc.fill_null(pc.index_in(ours["artist_id"], names), -1).to_numpy()
        rows = []
        for i, (n, own, end) in enumerate(zip(ours["listeners"].to_numpy(), ours["bits"].to_numpy(), ends)):
            who = users[ends[i - 1] if i else 0 : end]
            who = who[who >= 0]
            each = size[who]
            at = np.repeat(start[who] - np.cumsum(each) + each, each) + np.arange(each.sum())
            shared = np.bincount(artist[at], minlength=len(others))
            near = shared > 0
            near[fewest] |= bits[fewest] & own > 0
            if itself[i] >= 0:
                near[itself[i]] = False
            near = np.flatnonzero(near)
            both = shared[near] + np.bitwise_count(bits[near] & own)
            similarity = both / (n + listeners[near] - both)
            if len(near) > k:
                first = similarity >= np.partition(similarity, -k)[-k]
                near, both, similarity = near[first], both[first], similarity[first]
            # ``near`` ascends by artist_id, so a stable sort settles ties.
            best = np.argsort(-similarity, kind="stable")[:k]
            rows.append((np.full(len(best), i), near[best], both[best], similarity[best]))
        if not rows:
            rows = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        i, near, both, similarity = (np.concatenate(c) for c in zip(*rows))
        columns = [ours["artist_id"].take(pa.array(i)), names.take(pa.array(near)), pa.array(both, pa.int64()), pa.array(similarity)]
        return pa.table(columns, ["artist_id", "related_artist_id", "shared_listeners", "similarity"])

    return closest


def listener_retention(log: DataFrame) -> DataFrame:
    """How many listeners of each month's newcomers play songs in later months.

    A listener's active months, a handful whatever the number of plays, are
    gathered by one partial aggregate; the earliest names the cohort.
    """
    month = F.trunc(epoch_to_date("ts"), "month")
    active = _listeners_plays(log).groupBy("userId").agg(F.collect_set(month).alias("months"))
    seen = active.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    return (
        seen.groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("listeners"))
    )


def active_listeners(log: DataFrame, days: int = 30) -> DataFrame:
    """Listeners per day, and over the ``days`` days up to it; every day from the first to the last play.

    A listener counts in a period from an active day until ``days`` later, or
    until the next active day counts in its place.  So each active day adds
    one and takes one away, and running totals give all periods at once.
    """
    seen = _listeners_plays(log).select("userId", epoch_to_date("ts").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("userId").orderBy("day"))
    until = F.least(F.date_add("day", days), "next")
    changes = seen.withColumn("next", following).select(
        F.explode(
            F.array(
                F.struct("day", F.lit(1).alias("began"), F.lit(1).alias("change")),
                F.struct(until.alias("day"), F.lit(0).alias("began"), F.lit(-1).alias("change")),
            )
        ).alias("c")
    ).select("c.*")
    daily = changes.groupBy("day").agg(F.sum("began").alias("listeners"), F.sum("change").alias("change"))
    span = seen.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row per calendar day from here on.
    return calendar.join(daily, "day", "left").select(
        "day",
        F.coalesce("listeners", F.lit(0)).alias("listeners"),
        F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("day")).alias("listeners_in_period"),
    )


def session_lengths(log: DataFrame) -> DataFrame:
    """Plays, music time, start and end of every session, with its listener's latest name."""
    sessions = (
        star.play_events(log)
        .groupBy(F.col("sessionId").alias("session_id"), F.col("userId").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.sum("length").alias("duration"),
            F.min("ts").alias("start_time"),
            F.max("ts").alias("end_time"),
        )
    )
    names = star.dim_users_latest(log).select(F.col("user_id").alias("_uid"), "first_name", "last_name")
    named = sessions.withColumn("_uid", F.col("user_id").try_cast("int")).join(names, "_uid", "left")
    return named.select(
        "session_id", "user_id", "first_name", "last_name", "plays", "duration", "start_time", "end_time"
    )


def plays_by_level_month(fact: DataFrame) -> DataFrame:
    """Songplays per month and subscription level held at the time."""
    return fact.groupBy("year", "month", "level").agg(F.count(F.lit(1)).alias("plays"))


# --- distinct artists over ranges of months ----------------------------------

_MONTH = ("year", "month")
_SUMMARY = "year int, month int, sketch binary"


def store_artist_summaries(fact: DataFrame, table: str, lg_size: int = 14) -> None:
    """One mergeable sketch of the artists played per month; other months of ``table`` stay as they are.

    A sketch takes at most 2**``lg_size`` bytes; at 14 an estimate is off by
    about 0.7 %.
    """
    plays = star.matched_plays(fact)
    sketches = plays.groupBy(*_MONTH).agg(F.hll_sketch_agg("artist_id", F.lit(lg_size)).alias("sketch"))
    replace_partitions(sketches, table, _MONTH)


def artists_by_month_range(
    spark: SparkSession, table: str, ranges: list[tuple[tuple[int, int], tuple[int, int]]] | None = None
) -> DataFrame:
    """Estimated number of distinct artists played in each range of months, from stored summaries alone.

    ``ranges`` lists (first, last) months as (year, month), both included; by
    default every range that starts and ends in a stored month.
    """
    stored = spark.read.schema(_SUMMARY).parquet(table).select(F.make_date("year", "month", F.lit(1)).alias("at"), "sketch")
    if ranges is None:
        first, last = stored.select(F.col("at").alias("first_month")), stored.select(F.col("at").alias("last_month"))
        wanted = first.join(last, F.col("first_month") <= F.col("last_month"))
    else:
        texts = [tuple(f"{y:04d}-{m:02d}-01" for y, m in r) for r in ranges]
        wanted = spark.createDataFrame(texts, "first_month string, last_month string")
        wanted = wanted.select(*[F.to_date(c).alias(c) for c in wanted.columns]).distinct()
    months = wanted.withColumn("at", F.explode(F.expr("sequence(first_month, last_month, interval 1 month)")))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double")
    return months.join(stored, "at", "left").groupBy("first_month", "last_month").agg(
        F.coalesce(estimate, F.lit(0.0)).alias("artists")
    )


# ---------------------------------------------------------------------------
# Reports over a source root.
# ---------------------------------------------------------------------------


def _fact(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return star.fact_songplays(t.listen_log, t.song_catalog)


def user_level_history_report(spark: SparkSession, root: str) -> DataFrame:
    return user_level_history(SourceTables(spark, root).listen_log)


def up_next_songs_report(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return up_next_songs(_fact(spark, root), k)


def related_artists_report(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    heard = materialize(spark, artist_listeners(_fact(spark, root)), scratch_path(spark, "heard-artists"))
    return related_artists(heard, k)


def listener_retention_report(spark: SparkSession, root: str) -> DataFrame:
    return listener_retention(SourceTables(spark, root).listen_log)


def active_listeners_report(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    return active_listeners(SourceTables(spark, root).listen_log, days)


def session_lengths_report(spark: SparkSession, root: str) -> DataFrame:
    return session_lengths(SourceTables(spark, root).listen_log)


def plays_by_level_month_report(spark: SparkSession, root: str) -> DataFrame:
    return plays_by_level_month(_fact(spark, root))


def artists_by_month_range_report(spark: SparkSession, root: str) -> DataFrame:
    table = f"{scratch_path(spark, 'warehouse')}/artist_summaries"
    store_artist_summaries(_fact(spark, root), table)
    return artists_by_month_range(spark, table)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

_PLAYS = "(SELECT *, make_timestamp(ts * 1000) AS played_at FROM listen_log WHERE page = 'NextSong' AND userId <> '')"

USER_LEVEL_HISTORY_SQL = f"""
WITH held AS (
  SELECT userId, ts, level FROM {_PLAYS}
  QUALIFY row_number() OVER (PARTITION BY userId, ts ORDER BY sessionId DESC, itemInSession DESC, level DESC) = 1
), starts AS (
  SELECT * FROM held
  QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY userId ORDER BY ts)
)
SELECT userId AS user_id, level, ts AS valid_from, lead(ts) OVER (PARTITION BY userId ORDER BY ts) AS valid_to
FROM starts
"""

UP_NEXT_SONGS_SQL = f"""
WITH heard AS (
  SELECT DISTINCT user_id, session_id, item_in_session, song_id FROM ({star.FACT_SONGPLAYS_SQL}) WHERE song_id IS NOT NULL
), steps AS (
  SELECT song_id,
         lead(song_id) OVER (PARTITION BY user_id, session_id ORDER BY item_in_session, song_id) AS next_song_id
  FROM heard
), counts AS (
  SELECT song_id, next_song_id, count(*) AS times FROM steps WHERE next_song_id IS NOT NULL GROUP BY ALL
)
SELECT song_id, CAST(row_number() OVER w AS INTEGER) AS rank, next_song_id, times FROM counts
WINDOW w AS (PARTITION BY song_id ORDER BY times DESC, next_song_id) QUALIFY rank <= 5
"""

RELATED_ARTISTS_SQL = f"""
WITH heard AS (
  SELECT DISTINCT user_id, artist_id FROM ({star.FACT_SONGPLAYS_SQL}) WHERE song_id IS NOT NULL AND user_id <> ''
), sizes AS (SELECT artist_id, count(*) AS n FROM heard GROUP BY artist_id), pairs AS (
  SELECT a.artist_id, b.artist_id AS related_artist_id, count(*) AS shared_listeners
  FROM heard a JOIN heard b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id GROUP BY ALL
), scored AS (
  SELECT p.*, shared_listeners / (s.n + r.n - shared_listeners) AS similarity
  FROM pairs p JOIN sizes s USING (artist_id) JOIN sizes r ON r.artist_id = related_artist_id
)
SELECT artist_id, CAST(row_number() OVER w AS INTEGER) AS rank, related_artist_id, shared_listeners, similarity FROM scored
WINDOW w AS (PARTITION BY artist_id ORDER BY similarity DESC, related_artist_id) QUALIFY rank <= 10
"""

LISTENER_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT userId, CAST(date_trunc('month', played_at) AS DATE) AS month FROM {_PLAYS}),
     firsts AS (SELECT userId, min(month) AS cohort FROM active GROUP BY userId)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS listeners
FROM active JOIN firsts USING (userId) GROUP BY ALL
"""

ACTIVE_LISTENERS_SQL = f"""
WITH seen AS (SELECT DISTINCT userId, CAST(played_at AS DATE) AS day FROM {_PLAYS}),
     days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM seen)
SELECT d.day, count(DISTINCT userId) FILTER (WHERE s.day = d.day) AS listeners,
       count(DISTINCT userId) AS listeners_in_period
FROM days d LEFT JOIN seen s ON s.day BETWEEN d.day - 29 AND d.day GROUP BY d.day
"""

SESSION_LENGTHS_SQL = f"""
SELECT sessionId AS session_id, userId AS user_id, u.first_name, u.last_name, count(*) AS plays,
       sum(length) AS duration, min(ts) AS start_time, max(ts) AS end_time
FROM listen_log LEFT JOIN ({star.DIM_USERS_LATEST_SQL}) u ON TRY_CAST(userId AS INTEGER) = u.user_id
WHERE page = 'NextSong' GROUP BY ALL
"""

PLAYS_BY_LEVEL_MONTH_SQL = f"""
SELECT year, month, level, count(*) AS plays FROM ({star.FACT_SONGPLAYS_SQL}) GROUP BY ALL
"""

# Exact numbers, for comparison with the estimates.
ARTISTS_BY_MONTH_RANGE_SQL = f"""
WITH plays AS (
  SELECT DISTINCT make_date(year, month, 1) AS start, artist_id FROM ({star.FACT_SONGPLAYS_SQL}) WHERE song_id IS NOT NULL
), months AS (SELECT DISTINCT start FROM plays)
SELECT f.start AS first_month, l.start AS last_month, CAST(count(DISTINCT artist_id) AS DOUBLE) AS artists
FROM months f JOIN months l ON f.start <= l.start JOIN plays p ON p.start BETWEEN f.start AND l.start GROUP BY ALL
"""
