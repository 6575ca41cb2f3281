"""Audience, bike-flow and erasure reports against reference SQL, and what they promise."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dimlake.operators.sequences import with_previous
from dimlake.plans import audience, bike_flows, lake, lake_reports, upkeep, warehouse
from dimlake.sources.tables import SourceTables
from tests.conftest import assert_matches_sql, assert_same_bag, data_dir, duck, rows_of

REPORTS = {
    audience.user_level_history_report: audience.USER_LEVEL_HISTORY_SQL,
    audience.up_next_songs_report: audience.UP_NEXT_SONGS_SQL,
    audience.related_artists_report: audience.RELATED_ARTISTS_SQL,
    audience.listener_retention_report: audience.LISTENER_RETENTION_SQL,
    audience.active_listeners_report: audience.ACTIVE_LISTENERS_SQL,
    audience.session_lengths_report: audience.SESSION_LENGTHS_SQL,
    audience.plays_by_level_month_report: audience.PLAYS_BY_LEVEL_MONTH_SQL,
    bike_flows.bike_relocations_report: bike_flows.BIKE_RELOCATIONS_SQL,
    bike_flows.station_rebalancing_report: bike_flows.STATION_REBALANCING_SQL,
    bike_flows.peak_rentals_report: bike_flows.PEAK_RENTALS_SQL,
    upkeep.erase_listeners_report: upkeep.ERASE_LISTENERS_SQL,
    lake_reports.lake_listening_reports: lake_reports.LISTENING_REPORTS_SQL,
    warehouse.warehouse_load_report: warehouse.WAREHOUSE_LOAD_SQL,
    warehouse.landing_quarantine_report: warehouse.QUARANTINE_REPORT_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_report(spark, scale, report):
    root = data_dir(scale)
    assert_matches_sql(report(spark, root), root, REPORTS[report])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_artist_estimates_stay_close(spark, scale):
    root = data_dir(scale)
    exact = {(a, b): n for a, b, n in duck(root, audience.ARTISTS_BY_MONTH_RANGE_SQL)}
    found = {(a, b): n for a, b, n in rows_of(audience.artists_by_month_range_report(spark, root))}
    assert found.keys() == exact.keys()
    assert all(abs(found[r] - exact[r]) <= 0.05 * exact[r] for r in exact)


def test_a_month_of_artist_summaries_is_replaced_alone(spark, scratch):
    plays = lambda rows: spark.createDataFrame(rows, "year int, month int, song_id string, artist_id string")
    first = [(2018, m, "S", f"A{m}{i}") for m in (1, 2, 12) for i in range(10)] + [(2018, 3, None, "A")]
    audience.store_artist_summaries(plays(first), scratch)
    audience.store_artist_summaries(plays([(2018, 2, "S", "A10"), (2018, 2, "S", "new")]), scratch)
    ranges = [((2018, 1), (2018, 2)), ((2018, 2), (2018, 2)), ((2018, 3), (2018, 4)), ((2018, 2), (2019, 1))]
    found = audience.artists_by_month_range(spark, scratch, ranges).orderBy("first_month", "last_month")
    assert [round(r["artists"]) for r in found.collect()] == [11, 2, 12, 0]
    # Ranges are answered without the plays.
    assert "listen_log" not in found._jdf.queryExecution().toString()


def test_previous_rows_cross_periods(spark):
    rows = [("a", 1, 1, "x"), ("a", 1, 2, "y"), ("a", 4, 9, None), ("a", 5, 10, "z"), ("b", 4, 3, "w")]
    df = spark.createDataFrame(rows, "k string, period int, at int, v string")
    found = with_previous(df, ["k"], "period", ["at"], ["v"]).orderBy("k", "at").select("k", "at", "previous").collect()
    assert [(r["k"], r["at"], r["previous"] and r["previous"]["v"]) for r in found] == [
        ("a", 1, None), ("a", 2, "x"), ("a", 9, "y"), ("a", 10, None), ("b", 3, None)
    ]
    assert [r["previous"] is None for r in found] == [True, False, False, False, True]


def test_laws_of_the_reports(spark, sf):
    t = SourceTables(spark, sf)
    cohorts = {}
    for r in audience.listener_retention(t.listen_log).collect():
        cohorts.setdefault(r["cohort"], {})[r["months_since"]] = r["listeners"]
    assert all(max(later.values()) == later[0] for later in cohorts.values())
    assert bike_flows.station_rebalancing(t.bike_trips).agg(F.sum("net_departures")).first()[0] == 0
    plan = bike_flows.station_rebalancing(t.bike_trips)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def _small_lake(spark, root):
    """Made-up plays: listener 9 in two months, one of them shared with others."""
    plays = [("p1", 2018, 1, "9"), ("p2", 2018, 1, "90"), ("p2", 2018, 1, "90"), ("p3", 2018, 2, "9"), ("p4", 2018, 3, "09")]
    from dimlake.schemas import SONGPLAY

    rows = [(p, 1, y, m, u, "free", None, None, 1, None, None, 0) for p, y, m, u in plays]
    spark.createDataFrame(rows, SONGPLAY).write.partitionBy("year", "month").parquet(f"{root}/songplays")
    users = [(u, "A", "B", None, "free") for u in ("9", "90", "09")]
    spark.createDataFrame(users, lake.LAKE_SCHEMAS["users"]).write.parquet(f"{root}/users")


def test_erasing_rewrites_only_the_listeners_months(spark, scratch):
    _small_lake(spark, scratch)
    march, users = _files(f"{scratch}/songplays/year=2018/month=3"), _files(f"{scratch}/users")
    upkeep.erase_listeners(spark, scratch, ["nobody"])
    assert _files(f"{scratch}/users") == users
    upkeep.erase_listeners(spark, scratch, ["9"])
    left = lake.read_lake_table(spark, scratch, "songplays").orderBy("songplay_id").collect()
    assert [(r["songplay_id"], r["month"]) for r in left] == [("p2", 1), ("p2", 1), ("p4", 3)]
    assert {r["user_id"] for r in lake.read_lake_table(spark, scratch, "users").collect()} == {"90", "09"}
    assert _files(f"{scratch}/songplays/year=2018/month=3") == march
    before = _files(scratch)
    upkeep.erase_listeners(spark, scratch, ["9"])
    assert _files(scratch) == before


def test_failed_erasure_keeps_the_old_rows(spark, scratch, monkeypatch):
    _small_lake(spark, scratch)
    before = _files(scratch)
    fail = lambda rows: rows.withColumn("level", F.raise_error(F.lit("stopped")))
    with pytest.raises(Exception, match="stopped"):
        upkeep.rewrite_partitions(spark, f"{scratch}/songplays", lake.SONGPLAY, ("year", "month"), [(2018, 1)], fail)
    assert _files(scratch) == before


def test_load_figures_are_taken_while_writing(spark, scratch):
    from dimlake.sources.sinks import counting, replace_table

    read = spark.sparkContext.accumulator(0)
    rows = spark.createDataFrame([(1, None), (2, ""), (None, None)], "a int, b string")

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    for _ in range(2):
        observed, figures = counting(rows.mapInPandas(count, "a int, b string"))
        replace_table(observed, f"{scratch}/t")
        assert figures() == {"": 3, "a": 1, "b": 2}
    assert read.value == 6
    observed, figures = counting(rows.where("false"))
    replace_table(observed, f"{scratch}/t")
    assert figures() == {"": 0, "a": 0, "b": 0}


def test_load_report_is_kept_when_the_gate_fails(spark, tiny, scratch):
    from dimlake.operators.quality import DataQualityError

    t = SourceTables(spark, tiny)
    log = t.listen_log.withColumn("userId", F.when(F.col("userId") != "9", F.col("userId")).otherwise(""))
    with pytest.raises(DataQualityError, match="userid"):
        warehouse.load_warehouse(spark, log, t.song_catalog, scratch)
    report = {(r["table_name"], r["column_name"]): r for r in spark.read.parquet(f"{scratch}/load_report").collect()}
    assert report["songplays", "userid"]["null_count"] > 0 == report["songplays", "playid"]["null_count"]


@pytest.mark.parametrize("broadest", [0, 1, 3])
def test_broad_listeners_change_no_relation(spark, broadest):
    """Two listeners heard nearly all of 60 artists, others a few each."""
    heard = {("all", a) for a in range(60)} | {("most", a) for a in range(0, 60, 2)}
    heard |= {(f"u{i}", (i * i * 7 + j) % 60) for i in range(25) for j in range(i % 4 + 1)}
    names = [(u, f"A{a:02d}") for u, a in sorted(heard)]
    who = {a: {u for u, b in names if b == a} for _, a in names}
    expected = []
    for a in who:
        near = sorted((-len(who[a] & who[b]) / len(who[a] | who[b]), b) for b in who if b != a and who[a] & who[b])
        expected += [(a, i + 1, b, len(who[a] & who[b]), -s) for i, (s, b) in enumerate(near[:4])]
    found = audience.related_artists(spark.createDataFrame(names, "user_id string, artist_id string"), 4, broadest)
    assert_same_bag(rows_of(found), expected)
