"""Column expressions and optional report parameters."""

from __future__ import annotations

from pyspark.sql import functions as F

from dimlake.functions import epoch_to_date, region_of, season_of
from dimlake.functions.timeparts import hour_block
from dimlake.plans import listening as L
from dimlake.plans import star
from dimlake.plans.star import FACT_SONGPLAYS_SQL
from dimlake.sources.tables import SourceTables
from tests.conftest import assert_matches_sql, rows_of


def test_region_of(spark):
    df = spark.createDataFrame(
        [("Metro, NY-NJ",), ("Metro, A, B",), ("NoComma",), (None,), ("Trailing, ",), ("a,b",)], "loc string"
    )
    got = [r[0] for r in rows_of(df.select(region_of("loc")))]
    assert got == ["NY-NJ", "A, B", None, None, "", None]


def test_seasons_and_hour_blocks(spark):
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("m"))
    got = {m: s for m, s in rows_of(months.select("m", season_of(F.col("m"))))}
    assert got == {12: 0, 1: 0, 2: 0, 3: 1, 4: 1, 5: 1, 6: 2, 7: 2, 8: 2, 9: 3, 10: 3, 11: 3}
    hours = spark.range(0, 24).select(F.col("id").cast("int").alias("h"))
    blocks = {h: b for h, b in rows_of(hours.select("h", hour_block(F.col("h"))))}
    assert [blocks[h] for h in (0, 5, 6, 11, 12, 17, 18, 23)] == [0, 0, 1, 1, 2, 2, 3, 3]


def test_dates_are_those_of_utc(spark):
    days = spark.range(1).select(epoch_to_date(F.lit(1514764799999)), epoch_to_date(F.lit(1514764800000))).first()
    assert [str(d) for d in days] == ["2017-12-31", "2018-01-01"]


def test_plays_by_artist_for_one_month(spark, sf):
    t = SourceTables(spark, sf)
    fact = star.fact_songplays(t.listen_log, t.song_catalog)
    df = L.plays_by_artist(fact, star.dim_artists(t.song_catalog), period=(2018, 11))
    sql = f"""
    WITH m AS (SELECT * FROM ({FACT_SONGPLAYS_SQL}) WHERE song_id IS NOT NULL AND year = 2018 AND month = 11),
    c AS (SELECT artist_id, count(*) AS plays FROM m GROUP BY artist_id)
    SELECT c.artist_id, a.artist_name, c.plays
    FROM c JOIN (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
                 FROM song_catalog) a ON a.artist_id = c.artist_id
    """
    assert_matches_sql(df, sf, sql)


def test_plays_by_song_for_one_year(spark, sf):
    t = SourceTables(spark, sf)
    fact = star.fact_songplays(t.listen_log, t.song_catalog)
    in_2018 = L.plays_by_song(fact, star.dim_songs(t.song_catalog), year=2018)
    counted = in_2018.select("song_id", "plays").distinct().agg(F.sum("plays")).first()[0]
    assert counted == star.matched_plays(fact).where(F.col("year") == 2018).count() > 0
    assert L.plays_by_song(fact, star.dim_songs(t.song_catalog), year=1999).count() == 0


def test_session_tracks_at_one_item(spark, sf):
    t = SourceTables(spark, sf)
    fact = star.fact_songplays(t.listen_log, t.song_catalog)
    session = 100
    songs, artists = star.dim_songs(t.song_catalog), star.dim_artists(t.song_catalog)
    whole = L.session_tracks(fact, songs, artists, session)
    first_item = whole.agg(F.min("item_in_session")).first()[0]
    one = L.session_tracks(fact, songs, artists, session, item_in_session=first_item)
    assert one.count() == whole.where(F.col("item_in_session") == first_item).count() > 0
    assert L.session_tracks(fact, songs, artists, -1).count() == 0
