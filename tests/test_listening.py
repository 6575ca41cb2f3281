"""Listening analytics against their reference SQL, plus tie and estimate laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dimlake.operators.ranking import flag_extremes, preview
from dimlake.plans import listening as L
from tests.conftest import assert_matches_sql, rows_of

REPORTS = [
    ("plays_by_artist", L.plays_by_artist_report, L.PLAYS_BY_ARTIST_SQL),
    ("plays_by_song", L.plays_by_song_report, L.PLAYS_BY_SONG_SQL),
    ("artist_plays_extremes", L.artist_plays_extremes_report, L.ARTIST_PLAYS_EXTREMES_SQL),
    ("session_tracks", L.session_tracks_report, L.SESSION_TRACKS_SQL),
    ("user_session_playlist", L.user_session_playlist_report, L.USER_SESSION_PLAYLIST_SQL),
    ("song_listeners", L.song_listeners_report, L.SONG_LISTENERS_SQL),
    ("user_favorites", L.user_favorites_report, L.USER_FAVORITES_SQL),
    ("top_songs_by_segment", L.top_songs_by_segment_report, L.TOP_SONGS_BY_SEGMENT_SQL),
    ("songs_in_all_regions", L.songs_in_all_regions_report, L.SONGS_IN_ALL_REGIONS_SQL),
    ("top_artist_per_month", L.top_artist_per_month_report, L.TOP_ARTIST_PER_MONTH_SQL),
    ("top_song_per_year", L.top_song_per_year_report, L.TOP_SONG_PER_YEAR_SQL),
    ("songs_per_year", L.songs_per_year_report, L.SONGS_PER_YEAR_SQL),
    ("distinct_artists_played", L.distinct_artists_played_report, L.DISTINCT_ARTISTS_PLAYED_SQL),
    ("played_songs", L.played_songs_report, L.PLAYED_SONGS_SQL),
    ("enrich_plays", L.enrich_plays_report, L.ENRICH_PLAYS_SQL),
    ("lookup_play_by_time", L.lookup_play_by_time_report, L.LOOKUP_PLAY_BY_TIME_SQL),
    ("user_lookup_by_name", L.user_lookup_by_name_report, L.USER_LOOKUP_BY_NAME_SQL),
    ("plays_in_catalog", L.plays_in_catalog_report, L.PLAYS_IN_CATALOG_SQL),
]


@pytest.mark.parametrize("name,report,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql(spark, sf, name, report, sql):
    df = report(spark, sf)
    assert_matches_sql(df, sf, sql)


def test_reports_return_rows(spark, sf):
    for report in (L.session_tracks_report, L.song_listeners_report, L.user_lookup_by_name_report):
        assert report(spark, sf).count() > 0


def test_approx_distinct_within_five_percent(spark, sf):
    exact = L.distinct_artists_played_report(spark, sf).first()["artists"]
    approx = L.approx_distinct_artists_played_report(spark, sf).first()["artists"]
    assert abs(approx - exact) <= 0.05 * exact


def test_flag_extremes_ties(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1), ("d", 2), ("e", 1)], "k string, plays long")
    got = dict(rows_of(flag_extremes(df, "plays").select("k", "extreme")))
    assert got == {"a": "max", "b": "max", "c": "min", "d": "none", "e": "min"}
    same = spark.createDataFrame([("a", 2), ("b", 2)], "k string, plays long")
    assert {r[0] for r in rows_of(flag_extremes(same, "plays").select("extreme"))} == {"max"}


def test_user_favorites_ranks_have_no_gaps(spark, sf):
    fav = L.user_favorites_report(spark, sf)
    bad = fav.groupBy("user_id").agg({"rank": "max", "*": "count"}).where("`max(rank)` <> `count(1)`")
    assert bad.count() == 0


def test_preview_is_a_top_n(spark):
    df = spark.createDataFrame([(i,) for i in range(100)], "x int")
    assert preview(df, 5).count() == 5
    assert [r[0] for r in rows_of(preview(df, 3, [F.col("x").desc()]))] == [99, 98, 97]


def test_top_k_beyond_the_partial_limit_threshold(spark):
    from dimlake.operators.ranking import top_k_per_group

    df = spark.createDataFrame(
        [("hot", i, i % 7) for i in range(400)] + [("cold", i, 1) for i in range(5)], "g string, item int, n int"
    )
    order = [F.col("n").desc(), F.col("item").asc()]
    direct = rows_of(top_k_per_group(df, ["g"], order, 30).select("g", "rank", "item"))
    previous = spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "10")
    try:
        bucketed = rows_of(top_k_per_group(df, ["g"], order, 30, buckets=4).select("g", "rank", "item"))
    finally:
        spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", previous)
    assert sorted(bucketed) == sorted(direct)
    assert len([r for r in direct if r[0] == "hot"]) == 30 and len([r for r in direct if r[0] == "cold"]) == 5
