"""Listening analytics and lake jobs on a few plays written out by hand.

Catalog and plays are made up for the tests.  One artist has two spellings,
one listener changes name and level, one play is logged twice, and one names
a song that the catalog lacks.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pytest

from dimlake.plans import checks, lake, star, warehouse
from dimlake.plans import listening as L
from dimlake.schemas import LOG_EVENT, SONG_RECORD
from tests.conftest import rows_of
from tests.test_plans import plan_of

SONGS = {
    "S1": ("Alpha", "A1", "Ann", 100.0),
    "S2": ("Beta", "A1", "ANN", 200.0),
    "S3": ("Gamma", "A2", "Bob", 300.0),
}
EVE, EVE_LATER = ("1", "Eve", "Old", "F", "free"), ("1", "Eve", "New", "F", "paid")
TOM = ("2", "Tom", "Ray", "M", "free")
JANUARY, FEBRUARY = datetime(2018, 1, 1, 5, tzinfo=timezone.utc), datetime(2018, 2, 1, 13, tzinfo=timezone.utc)


def song_records() -> list[dict]:
    return [
        {"song_id": s, "title": title, "artist_id": a, "artist_name": name, "duration": length, "year": 2000, "num_songs": 1}
        for s, (title, a, name, length) in SONGS.items()
    ]


def play(listener, start, minute, session, item, song, location) -> dict:
    user, first, last, gender, level = listener
    title, _, artist, length = SONGS.get(song, ("Nowhere", "", "Nobody", 1.0))
    return {
        "ts": int(start.timestamp() * 1000) + 60_000 * minute, "page": "NextSong", "userId": user, "firstName": first,
        "lastName": last, "gender": gender, "level": level, "sessionId": session, "itemInSession": item,
        "song": title, "artist": artist, "length": length, "location": location,
    }


def plays() -> list[dict]:
    twice = play(EVE, JANUARY, 1, 10, 1, "S2", "Here, NY-NJ")
    return [
        play(EVE, JANUARY, 0, 10, 0, "S1", "Here, NY-NJ"),
        twice,
        twice,
        play(EVE, JANUARY, 2, 10, 2, "unknown", "Here, TX"),
        play(TOM, FEBRUARY, 0, 11, 0, "S1", "There, CA"),
        play(TOM, FEBRUARY, 1, 11, 1, "S3", "There, CA"),
        play(TOM, FEBRUARY, 2, 11, 2, "S3", None),
        play(EVE_LATER, FEBRUARY, 3, 12, 0, "S1", None),
    ]


def frame(spark, rows, schema):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


@pytest.fixture()
def log(spark):
    return frame(spark, plays(), LOG_EVENT)


@pytest.fixture()
def catalog(spark):
    return frame(spark, song_records(), SONG_RECORD)


@pytest.fixture()
def fact(log, catalog):
    return star.fact_songplays(log, catalog, extra=["gender"])


def test_session_tracks_name_every_spelling(fact, catalog):
    tracks = L.session_tracks(fact, star.dim_songs(catalog), star.dim_artists(catalog), 10)
    beta = [(1, "ANN", "Beta", 200.0), (1, "Ann", "Beta", 200.0)]
    assert sorted(rows_of(tracks)) == sorted([(0, "ANN", "Alpha", 100.0), (0, "Ann", "Alpha", 100.0), *beta, *beta])


def test_a_playlist_has_one_row_per_play_in_order(fact, catalog, log):
    keyed = star.dim_songs_keyed(catalog), star.dim_artists_keyed(catalog), star.dim_users_latest(log)
    beta = (1, "ANN", "Beta", 200.0, "Eve", "New")
    assert rows_of(L.user_session_playlist(fact, *keyed, "1", 10)) == [(0, "ANN", "Alpha", 100.0, "Eve", "New"), beta, beta]
    assert rows_of(L.user_session_playlist(fact, *keyed, "2", 10)) == []


def test_listeners_of_a_title(fact, catalog, log):
    songs, users = star.dim_songs_keyed(catalog), star.dim_users_latest(log)
    assert sorted(rows_of(L.song_listeners(fact, songs, users, "Alpha"))) == [(1, "Eve", "New"), (2, "Tom", "Ray")]
    assert rows_of(L.song_listeners(fact, songs, users, "alpha")) == []


def test_favourites_and_segments_break_ties_by_song(fact):
    assert sorted(rows_of(L.user_favorites(fact, 1))) == [("1", 1, "S1", 2), ("2", 1, "S3", 2)]
    assert sorted(rows_of(L.top_songs_by_segment(fact, 1))) == [
        ("season", 0, "F", "free", 1, "S2", 2),
        ("season", 0, "F", "paid", 1, "S1", 1),
        ("season", 0, "M", "free", 1, "S3", 2),
        ("time_of_day", 0, "F", "free", 1, "S2", 2),
        ("time_of_day", 2, "F", "paid", 1, "S1", 1),
        ("time_of_day", 2, "M", "free", 1, "S3", 2),
    ]


def test_only_regions_of_matched_plays_count(fact):
    assert rows_of(L.songs_in_all_regions(fact)) == [("S1", 2)]
    assert rows_of(L.songs_in_all_regions(fact.where("location IS NULL"))) == []


def test_artists_tied_in_a_month_all_stay(fact):
    assert sorted(rows_of(L.top_artist_per_month(fact))) == [(2018, 1, "A1", 3), (2018, 2, "A1", 2), (2018, 2, "A2", 2)]


def test_enriched_plays_keep_every_play(fact, catalog, log):
    found = L.enrich_plays(fact, star.dim_users_latest(log), star.dim_songs_keyed(catalog), star.dim_artists_keyed(catalog))
    names = found.select("user_id", "level", "last_name", "title", "artist_name", "weekday", "hour")
    assert sorted(rows_of(names), key=str) == sorted(
        [
            ("1", "free", "New", "Alpha", "ANN", "Mon", 5),
            ("1", "free", "New", "Beta", "ANN", "Mon", 5),
            ("1", "free", "New", "Beta", "ANN", "Mon", 5),
            ("1", "free", "New", None, None, "Mon", 5),
            ("2", "free", "Ray", "Alpha", "ANN", "Thu", 13),
            ("2", "free", "Ray", "Gamma", "Bob", "Thu", 13),
            ("2", "free", "Ray", "Gamma", "Bob", "Thu", 13),
            ("1", "paid", "New", "Alpha", "ANN", "Thu", 13),
        ],
        key=str,
    )


# --- the stored lake --------------------------------------------------------


def _raw_files(folder: str, songs: str, log: str) -> tuple[str, str]:
    os.makedirs(f"{folder}/song_data/A/A")
    for name, text in (("song_data/A/A/songs.json", songs), ("log.json", log)):
        with open(f"{folder}/{name}", "w", encoding="utf-8") as out:
            out.write(text)
    return f"{folder}/song_data", f"{folder}/log.json"


def _lines(records: list[dict]) -> str:
    return "".join(json.dumps(r) + "\n" for r in records)


def test_reports_over_the_stored_lake_read_one_month(spark, scratch):
    paths = _raw_files(scratch, _lines(song_records()), "\n" + _lines(plays()))
    counts = dict(rows_of(lake.build_lake_from_json(spark, *paths, f"{scratch}/lake")))
    assert counts == {"songs": 3, "artists": 3, "users": 3, "time": 7, "songplays": 8}

    songplays, artists = (lake.read_lake_table(spark, f"{scratch}/lake", n) for n in ("songplays", "artists"))
    february = L.plays_by_artist(songplays, artists, period=(2018, 2))
    assert sorted(rows_of(february)) == [("A1", "ANN", 2), ("A1", "Ann", 2), ("A2", "Bob", 2)]
    pruned = [line for line in plan_of(february).splitlines() if line.startswith("PartitionFilters")]
    assert any("year" in line and "= 2018" in line and "month" in line and "= 2)" in line for line in pruned)

    levels = checks.query_lake(spark, f"{scratch}/lake", checks.PLAYS_BY_LEVEL_SQL, {"year": 2018, "month": 2})
    assert sorted(rows_of(levels)) == [("free", 3, 1), ("paid", 1, 1)]


def test_an_empty_lake_counts_zero(spark, scratch):
    counts = rows_of(lake.build_lake_from_json(spark, *_raw_files(scratch, "", ""), f"{scratch}/lake"))
    assert sorted(counts) == [(name, 0) for name in sorted(lake.LAKE_TABLES)]


@pytest.mark.parametrize("broken", ["songs", "log"])
def test_a_truncated_record_fails_the_lake(spark, scratch, broken):
    texts = {"songs": _lines(song_records()), "log": _lines(plays())}
    texts[broken] += '{"title": "cut o'
    with pytest.raises(Exception, match="(?i)malformed"):
        lake.build_lake_from_json(spark, *_raw_files(scratch, *texts.values()), f"{scratch}/lake")


def test_song_records_are_staged_like_events(spark, scratch):
    good, late = json.dumps(song_records()[0]), json.dumps(song_records()[1])
    values = [good, good[:-5], late.replace("200.0", '"200.0"'), "[]"]
    lines = spark.createDataFrame([("songs.json", i, v) for i, v in enumerate(values)], "src_file string, line_no long, value string")
    staged = warehouse.stage_log_lines(spark, lines, f"{scratch}/songs", f"{scratch}/bad", schema=SONG_RECORD)
    assert rows_of(staged.select("song_id", "title", "duration")) == [("S1", "Alpha", 100.0)]
    assert sorted(r["line_no"] for r in spark.read.parquet(f"{scratch}/bad").collect()) == [1, 2, 3]
