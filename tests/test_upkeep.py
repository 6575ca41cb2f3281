"""Compacting stored songplays, and matching them with songs that arrive late."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dimlake.plans import late_songs, star, upkeep
from dimlake.schemas import LOG_EVENT, SONG_RECORD, SONGPLAY
from dimlake.sources.sinks import append_table, read_back
from tests.conftest import assert_same_bag, rows_of


def data_files(table):
    return set(glob.glob(f"{table}/**/*.parquet", recursive=True))


@pytest.fixture()
def table(spark, scratch):
    """Made-up plays: month 1 in five files, month 2 in one, rows without a month in two; row 0 of each file repeated."""
    path = f"{scratch}/songplays"
    for month, loads in ((1, 5), (2, 1), (None, 2)):
        for load in range(loads):
            ids = spark.range(2000).union(spark.range(1)).coalesce(1)
            year = None if month is None else 2018
            known = {"year": F.lit(year), "month": F.lit(month), "songplay_id": F.sha2(F.concat("id", F.lit(f"-{month}-{load}")), 256)}
            row = [known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SONGPLAY.fields]
            append_table(ids.select(*row), path, ("year", "month"))
    return path


def test_small_files_are_merged_once(spark, table):
    rows, before = rows_of(read_back(spark, table, SONGPLAY)), data_files(table)
    found = upkeep.compact_songplays(spark, table)
    assert_same_bag(rows_of(found), [(2018, 1, 5, 1, 10005), (2018, 2, 1, 1, 2001), (None, None, 2, 1, 4002)])
    assert_same_bag(rows_of(read_back(spark, table, SONGPLAY)), rows)
    after = data_files(table)
    assert {f for f in before if "month=2" in f} == {f for f in after if "month=2" in f}
    upkeep.compact_songplays(spark, table)
    assert data_files(table) == after


def test_large_months_keep_several_files(spark, table):
    size = max(r["bytes"] for r in upkeep.month_files(spark, table).collect())
    found = {r["month"]: r for r in upkeep.compact_songplays(spark, table, size // 3 + 1).collect()}
    assert (found[1]["files_after"], found[1]["row_count"]) == (3, 10005)
    after = data_files(table)
    upkeep.compact_songplays(spark, table, size // 3 + 1)
    assert data_files(table) == after


def test_a_failed_merge_keeps_the_files(spark, table, monkeypatch):
    before = data_files(table)
    ill_typed = StructType([StructField("songplay_id", LongType()), *SONGPLAY.fields[1:]])
    monkeypatch.setattr(upkeep, "SONGPLAY", ill_typed)
    with pytest.raises(Exception):
        upkeep.compact_songplays(spark, table)
    assert data_files(table) == before


def song(name, song_id, delivery):
    return (1, f"A{song_id}", None, None, None, "The Band", 10.5, song_id, name, 2000, delivery)


@pytest.fixture()
def library(spark, scratch):
    """Made-up plays of songs x, y and z; those at 1 are alike but for the song, and one log row is repeated."""
    plays = [(1, "x"), (1, "z"), (1, "x"), (2, "y"), (3, "z"), (4, None), (40 * 86_400_000, "z"), (40 * 86_400_000, "x")]
    event = {"page": "NextSong", "userId": "7", "sessionId": 1, "itemInSession": 0, "level": "free", "artist": "The Band", "length": 10.5}
    log = spark.createDataFrame([tuple((event | {"ts": ts, "song": s}).get(f.name) for f in LOG_EVENT.fields) for ts, s in plays], LOG_EVENT)
    schema = SONG_RECORD.simpleString()[7:-1] + ",delivery:string"
    records = [song("y", "S1", "a"), song("x", "S2", "b"), song("y", "S3", "b"), song("x", "S4", "c")]
    catalog = spark.createDataFrame(records, f"struct<{schema}>")

    def run(*deliveries):
        return late_songs.rematch_late_songs(spark, scratch, log, catalog.where(F.col("delivery").isin(*deliveries)))

    def check(*deliveries):
        expected = star.fact_songplays(log, catalog.where(F.col("delivery").isin(*deliveries)))
        assert_same_bag(rows_of(late_songs.read_songplays(spark, scratch)), rows_of(expected))

    return run, check


def test_late_songs_are_matched_once(library, scratch):
    run, check = library
    for deliveries, new in (("a", ["a"]), ("ab", ["b"]), ("abc", ["c"])):
        assert run(*deliveries) == new
        check(*deliveries)
    files = data_files(f"{scratch}/songplays")
    assert run(*"abc") == []
    assert data_files(f"{scratch}/songplays") == files


@pytest.mark.parametrize("stop", ["_enter", "replace_partitions", "applied"])
def test_a_stopped_revision_is_finished_by_the_next_run(library, monkeypatch, stop):
    run, check = library
    run("a")
    enter = late_songs._enter

    def stopped(*args):
        if stop == "applied" and args[3] == "decided":
            return enter(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(late_songs, "_enter" if stop == "applied" else stop, stopped)
    with pytest.raises(RuntimeError):
        run(*"ab")
    check(*("ab" if stop == "applied" else "a"))
    monkeypatch.undo()
    run(*"ab")
    check(*"ab")
