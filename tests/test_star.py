"""Star-schema builders against their reference SQL and hand-made edge rows."""

from __future__ import annotations

import hashlib

import pytest

from dimlake.operators.aggregates import pick_latest
from dimlake.plans import star
from dimlake.schemas import LOG_EVENT, SONG_RECORD
from dimlake.sources.tables import SourceTables
from tests.conftest import assert_matches_sql, assert_same_bag, rows_of

REPORTS = [
    ("play_events", star.play_events_report, star.PLAY_EVENTS_SQL),
    ("dim_songs", star.dim_songs_report, star.DIM_SONGS_SQL),
    ("dim_artists", star.dim_artists_report, star.DIM_ARTISTS_SQL),
    ("dim_users", star.dim_users_report, star.DIM_USERS_SQL),
    ("dim_time", star.dim_time_report, star.DIM_TIME_SQL),
    ("fact_songplays", star.fact_songplays_report, star.FACT_SONGPLAYS_SQL),
    ("matched_plays", star.matched_plays_report, star.MATCHED_PLAYS_SQL),
    ("dim_songs_keyed", star.dim_songs_keyed_report, star.DIM_SONGS_KEYED_SQL),
    ("dim_artists_keyed", star.dim_artists_keyed_report, star.DIM_ARTISTS_KEYED_SQL),
    ("dim_users_latest", star.dim_users_latest_report, star.DIM_USERS_LATEST_SQL),
]


@pytest.mark.parametrize("name,report,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql(spark, sf, name, report, sql):
    assert_matches_sql(report(spark, sf), sf, sql)


def test_fact_same_with_shuffle_join(spark, sf):
    """The salted shuffle join gives exactly the broadcast join's rows."""
    t = SourceTables(spark, sf)
    broadcast = star.fact_songplays(t.listen_log, t.song_catalog, broadcast_catalog=True)
    shuffled = star.fact_songplays(t.listen_log, t.song_catalog, broadcast_catalog=False)
    assert broadcast.exceptAll(shuffled).count() == 0
    assert shuffled.exceptAll(broadcast).count() == 0


def _log_row(**kw):
    """A made-up log event for the test; keyword arguments override fields."""
    base = dict(
        artist=None, auth="Logged In", firstName="A", gender="F", itemInSession=0, lastName="B",
        length=None, level="free", location="Town, XX", method="PUT", page="NextSong",
        registration=1.0, sessionId=1, song=None, status=200, ts=0, userAgent="ua", userId="1",
    )
    base.update(kw)
    return tuple(base[f.name] for f in LOG_EVENT.fields)


def _log(spark, rows):
    return spark.createDataFrame(rows, LOG_EVENT)


def test_time_parts_known_instants(spark):
    log = _log(
        spark,
        [_log_row(ts=1542241826796), _log_row(ts=1546214400000), _log_row(ts=1546214400000, page="Home")]
    )
    got = {r.start_time: r for r in star.dim_time(log).collect()}
    a = got[1542241826796]
    assert (a.hour, a.day, a.week, a.month, a.year, a.weekday, a.day_of_month, a.time_of_day) == (
        0, 5, 46, 11, 2018, "Thu", 15, "00:30:26",
    )
    b = got[1546214400000]
    assert (b.week, b.year, b.month) == (1, 2018, 12)
    assert len(got) == 2


def test_catalog_match_is_exact(spark):
    def rec(artist_id, artist_name, duration, song_id, title):
        return (1, artist_id, None, "", None, artist_name, duration, song_id, title, 0)

    catalog = spark.createDataFrame(
        [
            rec("AR1", "Band", 200.5, "SO1", "Song"),
            # The same record twice: a matching play appears twice.
            rec("AR2", "Twice", 100.0, "SO2", "Dup"),
            rec("AR2", "Twice", 100.0, "SO2", "Dup"),
        ],
        SONG_RECORD,
    )
    log = _log(
        spark,
        [
            _log_row(song="Song", artist="Band", length=200.5, ts=1),
            _log_row(song="Song", artist="Band", length=200.501, ts=2),
            _log_row(song="song", artist="Band", length=200.5, ts=3),
            _log_row(song="Song", artist=None, length=200.5, ts=4),
            _log_row(song="Dup", artist="Twice", length=100.0, ts=5),
        ]
    )
    for flag in (True, False):
        fact = star.fact_songplays(log, catalog, broadcast_catalog=flag)
        got = sorted(rows_of(fact.select("start_time", "song_id")), key=lambda r: (r[0], r[1] or ""))
        assert got == [(1, "SO1"), (2, None), (3, None), (4, None), (5, "SO2"), (5, "SO2")]


def test_play_id_keeps_null_positions(spark):
    log = _log(spark, [_log_row(ts=7, userId="", sessionId=3, itemInSession=4)])
    catalog = spark.createDataFrame([], SONG_RECORD)
    row = star.fact_songplays(log, catalog).first()
    assert row.songplay_id == hashlib.md5(b"7::3:4:").hexdigest()


def test_users_latest_prefers_latest_play(spark):
    log = _log(
        spark,
        [
            _log_row(userId="5", level="free", ts=10),
            _log_row(userId="5", level="paid", ts=20),
            _log_row(userId="5", level="free", ts=20, page="Home"),
            _log_row(userId="6", level="free", ts=1),
            _log_row(userId="", level="free", ts=99),
        ]
    )
    got = {r.user_id: r.level for r in star.dim_users_latest(log).collect()}
    assert got == {5: "paid", 6: "free"}
    assert sorted(r.level for r in star.dim_users(log).where("user_id = '5'").collect()) == ["free", "paid"]


def test_time_parts_ignore_session_time_zone(spark):
    log = _log(spark, [_log_row(ts=1542241826796)])
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = star.dim_time(log).first()
        fact = star.fact_songplays(log, spark.createDataFrame([], SONG_RECORD)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (row.hour, row.day, row.weekday, row.day_of_month) == (0, 5, "Thu", 15)
    assert (fact.year, fact.month) == (2018, 11)


def test_latest_attributes_are_picked_without_sorting_all_rows(spark):
    # Made-up levels; a listener without an id or without instants counts as any other.
    rows = [(1, 5, 0, "free"), (1, 7, 0, "free"), (1, 7, 1, "paid"), (1, 7, 1, "free"), (1, None, 9, "paid"), (None, 3, 0, "free"), (2, None, 0, "paid")]
    plays = spark.createDataFrame(rows, "user int, ts long, item int, level string")
    latest = pick_latest(plays, "user", ["ts", "item"], ["level"])
    assert_same_bag(rows_of(latest), [(1, "paid"), (None, "free"), (2, "paid")])
    # Rows are sorted for the comparison only above the join that leaves the latest ones.
    plan = latest._jdf.queryExecution().sparkPlan().toString()
    assert "Sort" not in plan[plan.index("Join"):]
