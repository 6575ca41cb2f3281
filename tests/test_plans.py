"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from dimlake.plans import audience, bikeshare, checks, listening, star, warehouse
from dimlake.sources.tables import SourceTables


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_fact_broadcasts_small_catalog_and_prunes_the_log(spark, sf):
    plan = plan_of(star.fact_songplays_report(spark, sf))
    assert "BroadcastHashJoin LeftOuter" in plan
    assert "EqualTo(page,NextSong)" in plan
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "page" in line][0]
    for unused in ("registration", "method", "auth", "status", "firstName"):
        assert unused not in scan


@pytest.mark.parametrize(
    "report", [star.fact_songplays_report, listening.plays_in_catalog_report, listening.played_songs_report]
)
def test_a_large_catalog_is_looked_up_without_sorting_the_plays(spark, sf, report):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
        plan = plan_of(report(spark, sf))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_large_tables_are_scanned_once_per_use(spark, sf):
    assert plan_of(bikeshare.station_traffic_report(spark, sf)).split("\n\n\n")[0].count("Scan parquet") == 2
    regions = plan_of(listening.songs_in_all_regions_report(spark, sf))
    assert "listen_log" not in regions and "song-regions" in regions


def test_related_artists_never_join_listeners_with_themselves(spark):
    heard = spark.createDataFrame([("1", "A"), ("1", "B"), ("2", "A")], "user_id string, artist_id string")
    assert "Join" not in plan_of(audience.related_artists(heard))


def test_top_k_limits_before_the_shuffle(spark, sf):
    plan = plan_of(listening.user_favorites_report(spark, sf))
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize(
    "report",
    [
        star.dim_users_latest_report,
        star.dim_songs_keyed_report,
        star.dim_artists_keyed_report,
        listening.top_artist_per_month_report,
        listening.top_song_per_year_report,
    ],
)
def test_keyed_picks_use_aggregates_not_windows(spark, sf, report):
    plan = plan_of(report(spark, sf))
    assert "Window" not in plan


def test_session_filter_reaches_the_scan(spark, sf):
    t = SourceTables(spark, sf)
    fact = star.fact_songplays(t.listen_log, t.song_catalog)
    df = listening.session_tracks(fact, star.dim_songs(t.song_catalog), star.dim_artists(t.song_catalog), 42)
    assert "EqualTo(sessionId,42)" in plan_of(df)


def test_month_slice_prefix_reaches_the_scan(spark, sf):
    assert "StringStartsWith(src_file,log_data/2018/1/)" in plan_of(checks.log_month_slice_report(spark, sf))


@pytest.mark.parametrize(
    "report",
    [
        star.fact_songplays_report,
        star.dim_time_report,
        listening.top_songs_by_segment_report,
        listening.enrich_plays_report,
        warehouse.staging_events_typed_report,
        warehouse.check_null_keys_report,
    ],
)
def test_no_python_in_the_plan(spark, sf, report):
    plan = plan_of(report(spark, sf))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
