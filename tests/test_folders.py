"""Tables with a folder and a file for each of many values."""

from __future__ import annotations

import glob
import os

import pytest

from dimlake.sources import sinks
from dimlake.sources.sinks import read_back, read_folders, replace_table, table_counts
from tests.conftest import assert_same_bag, rows_of

# Made-up ids with characters that folder names must escape.
IDS = ["A1", "a/b", "50%", "x+y z", "k=v", "é:ü", "%2F", "[q]?", None]


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_each_value_gets_one_file_and_reads_back(spark, scratch, compression):
    rows = [(f"S{i}", artist, year, i / 4) for i, artist in enumerate(IDS * 3) for year in (0, 1999, None)]
    songs = spark.createDataFrame(rows, "song_id string, artist_id string, year long, duration double")
    path = f"{scratch}/songs"
    for _ in range(2):
        replace_table(songs, path, ["year", "artist_id"], compression, "hash")
        files = [f for f in glob.glob(f"{path}/*/*/*", include_hidden=True) if os.path.isfile(f)]
        # No checksum files either: each would cost as much as the data file.
        assert len(files) == len(IDS) * 3
        assert all(f.endswith(".gz.parquet" if compression else ".snappy.parquet") for f in files)
        assert os.path.exists(f"{path}/_SUCCESS")
        assert_same_bag(rows_of(read_back(spark, path, songs.schema)), rows)
        assert_same_bag(rows_of(read_folders(spark, path, songs.schema)), rows)
        assert rows_of(table_counts(spark, scratch, ["songs"])) == [("songs", len(rows))]
        assert rows_of(table_counts(spark, scratch, ["songs"], many_folders=["songs"])) == [("songs", len(rows))]


def test_a_value_larger_than_a_batch_stays_in_one_file(spark, scratch):
    rows = spark.range(25_000).selectExpr("id", "'A' AS artist_id")
    replace_table(rows, f"{scratch}/songs", ["artist_id"], spread="hash")
    assert len(glob.glob(f"{scratch}/songs/*/*.parquet")) == 1
    assert read_folders(spark, f"{scratch}/songs", rows.schema).distinct().count() == 25_000


def test_columns_without_folders_are_read_as_stored(spark, scratch):
    rows = spark.createDataFrame([("S1", "A/1", 2000), ("S2", None, None)], "song_id string, artist_id string, year long")
    replace_table(rows, f"{scratch}/songs", ["year"])
    assert_same_bag(rows_of(read_folders(spark, f"{scratch}/songs", rows.schema)), rows_of(rows))


def test_tasks_open_small_files_themselves(spark, scratch, monkeypatch):
    songs = spark.range(40).selectExpr("id", "CAST(id % 20 AS STRING) AS artist_id")
    replace_table(songs, f"{scratch}/songs", ["artist_id"], spread="hash")
    # What an interrupted task leaves is no part of the table.
    open(f"{scratch}/songs/artist_id=1/.unfinished", "w").close()
    stored = read_folders(spark, f"{scratch}/songs", songs.schema)
    counts = table_counts(spark, scratch, ["songs"], many_folders=["songs"])
    # Spark's reader, which is slow to open a file, has none to open.
    assert stored.inputFiles() == counts.inputFiles() == []
    assert_same_bag(rows_of(stored), rows_of(songs))
    assert rows_of(counts) == [("songs", 40)]
    # In any other store it has them all.
    monkeypatch.setattr(sinks, "local_folder", lambda spark, path: None)
    stored = read_folders(spark, f"{scratch}/songs", songs.schema)
    assert len(stored.inputFiles()) == 20
    assert_same_bag(rows_of(stored), rows_of(songs))
    assert rows_of(table_counts(spark, scratch, ["songs"], many_folders=["songs"])) == [("songs", 40)]
