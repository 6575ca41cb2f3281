"""Keeping the stored songplays fact matched with a catalog that arrives in deliveries.

Each delivery of song records is used once.  Table ``song_deliveries`` lists
them by revision, the run that used them, in two states.  ``decided`` means
that the revision's rows are stored whole, ``applied`` that they have replaced
those of table songplays.  A run stopped before the first leaves songplays as
it was; after a stop between the two, the next run puts the same rows in place.
Only one run at a time may change a warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dimlake.operators.joins import equi_join, lookup_side
from dimlake.plans import star
from dimlake.schemas import SONGPLAY
from dimlake.session import ScratchFolder
from dimlake.sources.sinks import in_partitions, read_back, replace_partitions, table_exists

MONTH = ("year", "month")
_ENTRY = "delivery string, rows string"


def _entries(spark: SparkSession, warehouse: str) -> list[Row]:
    table = f"{warehouse}/song_deliveries"
    if not table_exists(spark, table):
        return []
    return spark.read.schema(f"{_ENTRY}, revision int, state string").parquet(table).collect()


def _enter(spark: SparkSession, warehouse: str, revision: int, state: str, deliveries: Sequence[str], rows: str) -> None:
    # One file, so that an entry counts as a whole or not at all.
    entry = spark.createDataFrame([(d, rows) for d in deliveries], _ENTRY).coalesce(1)
    entry.write.mode("overwrite").parquet(f"{warehouse}/song_deliveries/revision={revision}/state={state}")


def rematch_late_songs(spark: SparkSession, warehouse: str, log: DataFrame, catalog: DataFrame) -> list[str]:
    """Bring table songplays up to date with new deliveries of song records; returns the deliveries used.

    ``catalog`` holds all song records so far, with column ``delivery``
    telling which one (never NULL) brought them.  The first run stores the
    plays of ``log``.  Later runs revise the plays that new records match:
    the row of a play without a song is replaced, and a play that had one
    gains rows.  Only months with such plays are rewritten.
    """
    entries = _entries(spark, warehouse)
    applied = {e["revision"] for e in entries if e["state"] == "applied"}
    for revision in sorted({e["revision"] for e in entries} - applied):
        left = [e for e in entries if e["revision"] == revision]
        _apply(spark, warehouse, revision, [e["delivery"] for e in left], left[0]["rows"])
    used = sorted({e["delivery"] for e in entries})
    new = sorted({r["delivery"] for r in catalog.select("delivery").distinct().collect()} - set(used))
    if not new:
        return []
    records = catalog.where(F.col("delivery").isin(new))
    if used:
        rows = _revised_months(spark, f"{warehouse}/songplays", log, records, catalog.where(F.col("delivery").isin(used)))
    else:
        rows = star.fact_songplays(log, records)
    revision = max((e["revision"] for e in entries), default=0) + 1
    ready = ScratchFolder(spark, "revised-plays")
    rows.write.parquet(ready.path)
    _enter(spark, warehouse, revision, "decided", new, ready.path)
    _apply(spark, warehouse, revision, new, ready.path)
    ready.remove()
    return new


def _apply(spark: SparkSession, warehouse: str, revision: int, deliveries: Sequence[str], rows: str) -> None:
    replace_partitions(read_back(spark, rows, SONGPLAY), f"{warehouse}/songplays", MONTH)
    _enter(spark, warehouse, revision, "applied", deliveries, rows)


def _revised_months(spark: SparkSession, table: str, log: DataFrame, new: DataFrame, old: DataFrame) -> DataFrame:
    """All rows of the months in which records of ``new`` match a play."""
    plays = star.play_events(log)
    new_keys, old_keys = lookup_side(star.catalog_keys(new)), lookup_side(star.catalog_keys(old))
    gained = star.songplay_rows(equi_join(plays, new_keys, star.MATCH_KEYS, "inner"))
    # One row for each log row that had no song before, also if log rows are repeated.
    first_match = equi_join(equi_join(plays, new_keys, star.MATCH_KEYS, "left_semi"), old_keys, star.MATCH_KEYS, "left_anti")
    nothing = F.lit(None).cast("string")
    replaced = star.songplay_rows(first_match.withColumns({"song_id": nothing, "artist_id": nothing}))
    months = [tuple(r) for r in gained.select(*MONTH).distinct().collect()]
    stored = read_back(spark, table, SONGPLAY).where(in_partitions(MONTH, months))
    unmatched = stored.where(F.col("song_id").isNull()).exceptAll(replaced)
    return star.matched_plays(stored).union(unmatched).union(gained)


def read_songplays(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_back(spark, f"{warehouse}/songplays", SONGPLAY)
