"""The regular listening reports, rebuilt from the stored lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimlake.operators.ranking import flag_extremes
from dimlake.plans import lake, listening
from dimlake.session import scratch_path
from dimlake.sources.sinks import materialize


def listening_reports(spark: SparkSession, lake_root: str, warehouse: str, year: int, month: int) -> DataFrame:
    """Artists heard in a month, songs heard in its year, and songs per release year, in one table.

    Reads only the lake's tables, and of songplays only the months asked for.
    Replaces table listening_reports and returns it: report, id, label, total,
    and extreme, which marks the largest and smallest totals of each report.
    """
    plays = lake.read_lake_table(spark, lake_root, "songplays")
    songs = lake.read_lake_table(spark, lake_root, "songs")
    artists = lake.read_lake_table(spark, lake_root, "artists")
    reports = {
        "artist_plays": listening.plays_by_artist(plays, artists, (year, month)),
        "song_plays": listening.plays_by_song(plays, songs, year),
        "songs_per_year": listening.songs_per_year(songs).select("year", F.lit(None).cast("string"), "songs"),
    }
    found = None
    for name, rows in reports.items():
        rows = flag_extremes(rows.toDF("id", "label", "total").withColumn("id", F.col("id").cast("string")), "total")
        rows = rows.select(F.lit(name).alias("report"), "id", "label", "total", "extreme")
        found = rows if found is None else found.union(rows)
    return materialize(spark, found, f"{warehouse}/listening_reports")


def lake_listening_reports(spark: SparkSession, root: str, year: int = 2018, month: int = 11) -> DataFrame:
    """The reports of one month from a fresh lake."""
    return listening_reports(spark, lake.fresh_lake(spark, root), scratch_path(spark, "warehouse"), year, month)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), for November 2018.
# ---------------------------------------------------------------------------

_REPORTS = {
    "artist_plays": listening.PLAYS_BY_ARTIST_SQL.replace("FROM matched", "FROM matched WHERE year = 2018 AND month = 11"),
    "song_plays": listening.PLAYS_BY_SONG_SQL.replace("FROM matched", "FROM matched WHERE year = 2018"),
    "songs_per_year": f"SELECT year, CAST(NULL AS VARCHAR), songs FROM ({listening.SONGS_PER_YEAR_SQL})",
}
LISTENING_REPORTS_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS report, CAST(id AS VARCHAR) AS id, label, total,
       CASE total WHEN max(total) OVER () THEN 'max' WHEN min(total) OVER () THEN 'min' ELSE 'none' END AS extreme
FROM ({sql}) r(id, label, total)
"""
    for name, sql in _REPORTS.items()
)
