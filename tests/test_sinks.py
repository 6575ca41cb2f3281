"""Writing partitioned tables."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimlake.schemas import SONG_RECORD
from dimlake.sources.sinks import append_table, read_back, replace_partitions, replace_table
from dimlake.streaming.refresh import refresh_plays
from tests.conftest import assert_same_bag, rows_of

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize("write", [append_table, replace_partitions, replace_table])
def test_partitioned_writes_keep_files_open_instead_of_sorting(spark, scratch, monkeypatch, write):
    seen, parquet = [], DataFrameWriter.parquet

    def noted(self, *args, **options):
        seen.append(int(spark.conf.get(OPEN_FILES)))
        return parquet(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    before = spark.conf.get(OPEN_FILES)
    # More months than a task keeps files open for, in one task and in turn.
    rows = spark.range(3000).coalesce(1).select("id", (F.col("id") % 100).cast("int").alias("month"))
    write(rows, f"{scratch}/plays", ["month"])
    assert seen[-1] > 0
    assert spark.conf.get(OPEN_FILES) == before
    assert_same_bag(rows_of(read_back(spark, f"{scratch}/plays", rows.schema)), rows_of(rows))


def test_streamed_plays_are_written_unsorted_until_the_last_batch(spark, scratch, monkeypatch):
    seen, wait = [], StreamingQuery.awaitTermination

    def noted(self, *args):
        ended = wait(self, *args)
        seen.append(int(spark.conf.get(OPEN_FILES)))
        return ended

    monkeypatch.setattr(StreamingQuery, "awaitTermination", noted)
    before = spark.conf.get(OPEN_FILES)
    # Made-up plays, one a month.
    plays = spark.range(12).select(F.lit("NextSong").alias("page"), (F.col("id") * 2_678_400_000).alias("ts"))
    plays.write.json(f"{scratch}/landing")
    catalog = spark.createDataFrame([], SONG_RECORD)
    stored = refresh_plays(spark, f"{scratch}/landing/*.json", catalog, f"{scratch}/songplays", f"{scratch}/progress")
    assert sorted(r["start_time"] for r in stored.collect()) == [r["ts"] for r in plays.orderBy("ts").collect()]
    assert seen and seen[0] > 0
    assert spark.conf.get(OPEN_FILES) == before
