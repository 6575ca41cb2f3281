"""Jobs that read and write files: loads, backfills, gates, staging, streaming."""

from __future__ import annotations

import os
import time
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dimlake.functions.timeparts import time_of_day
from dimlake.operators.aggregates import group_facts
from dimlake.operators.quality import Check, DataQualityError, check_expected, check_has_rows, enforce
from dimlake.plans import checks, lake, star, trip_loads, warehouse
from dimlake.schemas import LOG_EVENT, SONG_RECORD, TRIP, WAREHOUSE_TABLES
from dimlake.sources.landing import parse_landed_lines
from dimlake.sources.sinks import declare_table, read_back
from dimlake.sources.tables import SourceTables
from dimlake.streaming.refresh import read_songplays, refresh_plays, start_refresh
from tests.conftest import assert_matches_sql, rows_of


def _same_rows(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


# --- lake ------------------------------------------------------------------


def test_lake_round_trip_from_json(spark, tiny, scratch):
    t = SourceTables(spark, tiny)
    t.song_catalog.write.json(f"{scratch}/song_data/a")
    (
        t.listen_log.withColumn("_m", F.regexp_extract("src_file", r"^log_data/(\d+/\d+)/", 1))
        .drop("src_file")
        .write.partitionBy("_m")
        .json(f"{scratch}/log_data_by_month")
    )
    logs = f"{scratch}/log_data_by_month/*/*.json"
    counts = dict(rows_of(lake.build_lake_from_json(spark, f"{scratch}/song_data", logs, f"{scratch}/lake")))
    frames = lake.lake_table_frames(t.song_catalog, t.listen_log)
    for name in lake.LAKE_TABLES:
        stored = lake.read_lake_table(spark, f"{scratch}/lake", name)
        _same_rows(stored, frames[name].select(*stored.columns))
        assert counts[name] == stored.count()
    # A second run replaces every table whole.
    again = dict(rows_of(lake.build_lake_from_json(spark, f"{scratch}/song_data", logs, f"{scratch}/lake")))
    assert again == counts
    assert os.path.isdir(f"{scratch}/lake/songplays/year=2018")
    assert any(d.startswith("artist_id=") for d in os.listdir(next(
        os.path.join(f"{scratch}/lake/songs", d) for d in os.listdir(f"{scratch}/lake/songs") if d.startswith("year=")
    )))


def test_gzip_lake(spark, tiny, scratch):
    t = SourceTables(spark, tiny)
    lake.build_lake(spark, t.song_catalog, t.listen_log, scratch, compression="gzip", stage_inputs=False)
    files = [f for _, _, fs in os.walk(scratch) for f in fs if f.endswith(".parquet")]
    assert files and all(".gz." in f for f in files)


def test_play_backfill_is_idempotent(spark, sf):
    df = lake.backfill_play_months_report(spark, sf)
    assert_matches_sql(df, sf, lake.BACKFILL_PLAY_MONTHS_SQL)


def test_play_backfill_spares_other_months(spark, sf, scratch):
    t = SourceTables(spark, sf)
    lake.backfill_play_months(spark, t.listen_log, t.song_catalog, scratch, (2018, 1), (2018, 1))
    lake.backfill_play_months(spark, t.listen_log, t.song_catalog, scratch, (2018, 10), (2018, 10))
    before = lake.read_play_backfill(spark, scratch).where("load_month = 10").count()
    lake.backfill_play_months(spark, t.listen_log, t.song_catalog, scratch, (2018, 1), (2018, 1))
    after = lake.read_play_backfill(spark, scratch)
    assert after.where("load_month = 10").count() == before
    months = {r[0] for r in rows_of(after.select("load_month").distinct())}
    assert months == {1, 10}


def test_reconcile_detects_planted_defects(spark, tiny, scratch):
    t = SourceTables(spark, tiny)
    source = lake.song_source(t.song_catalog)
    lake_rows = source.limit(3).union(source)  # three surplus copies
    found = lake.reconcile_bags(lake_rows, source)
    assert rows_of(found.groupBy("side").count()) == [("extra", 3)]
    assert lake.reconcile_bags(source, source).count() == 0


def test_reconcile_counts_copies_both_ways_with_nulls(spark):
    source = spark.createDataFrame([("a", None), ("a", None), ("b", 1)], "k string, v int")
    lake_rows = spark.createDataFrame([("a", None), ("c", 2), ("c", 2)], "k string, v int")
    got = sorted(rows_of(lake.reconcile_bags(lake_rows, source)), key=str)
    assert got == sorted([("missing", "a", None), ("missing", "b", 1), ("extra", "c", 2), ("extra", "c", 2)], key=str)


# --- trip loads ------------------------------------------------------------

_HEADER = ",".join(TRIP.fieldNames())


def _write(path, lines, header=_HEADER):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join([header, *lines]) + "\n")


def _trip_line(trip_id, month=1, bike=3, birth="1980"):
    """A made-up trip line in the monthly file format."""
    start = f"2018-{month:02d}-02 08:00:00.000000"
    return f"{trip_id},{start},{start},{bike},600.00,1,A St,2,B St,Subscriber,,{birth}"


def _station_files(root):
    _write(
        f"{root}/stations/stations.csv",
        ["1,A St,Town,41.000000,-87.000000,15,2013-06-10 10:43:46.000000"],
        header="id,name,city,latitude,longitude,dpcapacity,online_date",
    )


def test_checked_load_types_and_nulls(spark, scratch):
    _write(f"{scratch}/trips/2018/1/trips.csv", [_trip_line(1), _trip_line(2, birth="")])
    _station_files(scratch)
    trips = trip_loads.load_checked_trips(
        spark, f"{scratch}/wh", f"{scratch}/trips/*/*/*.csv", f"{scratch}/stations/stations.csv"
    )
    got = sorted(rows_of(trips), key=lambda r: r[0])
    assert got[0][1] == datetime(2018, 1, 2, 8, 0, 0) and got[0][4] == Decimal("600.00")
    assert got[1][10] is None and got[1][11] is None


def test_checked_load_fails_on_bad_field(spark, scratch):
    _write(f"{scratch}/trips/2018/1/trips.csv", [_trip_line(1, bike="x")])
    _station_files(scratch)
    with pytest.raises(Exception):
        trip_loads.load_checked_trips(
            spark, f"{scratch}/wh", f"{scratch}/trips/*/*/*.csv", f"{scratch}/stations/stations.csv"
        )


def test_checked_load_fails_naming_empty_table(spark, scratch):
    _write(f"{scratch}/trips/2018/1/trips.csv", [])
    _station_files(scratch)
    with pytest.raises(DataQualityError, match="trips"):
        trip_loads.load_checked_trips(
            spark, f"{scratch}/wh", f"{scratch}/trips/*/*/*.csv", f"{scratch}/stations/stations.csv"
        )


def test_month_backfill_reads_whole_folders_only(spark, scratch):
    _write(f"{scratch}/trips/2018/1/trips.csv", [_trip_line(1), _trip_line(1)])
    _write(f"{scratch}/trips/2018/10/trips.csv", [_trip_line(10, month=10)])
    target = f"{scratch}/by_month"
    trip_loads.backfill_trip_months(spark, scratch, target, (2018, 1), (2018, 1))
    got = rows_of(trip_loads.read_month_table(spark, target).select("trip_id", "load_month"))
    assert sorted(got) == [(1, 1), (1, 1)]
    trip_loads.backfill_trip_months(spark, scratch, target, (2018, 1), (2018, 12))
    trip_loads.backfill_trip_months(spark, scratch, target, (2018, 1), (2018, 1))
    got = rows_of(trip_loads.read_month_table(spark, target).select("trip_id", "load_month"))
    assert sorted(got) == [(1, 1), (1, 1), (10, 10)]
    # A range without any file leaves the table as it was.
    trip_loads.backfill_trip_months(spark, scratch, target, (2017, 1), (2017, 2))
    assert trip_loads.read_month_table(spark, target).count() == 3


def test_append_adds_rows_again(spark, scratch):
    _write(f"{scratch}/trips/2018/4/trips.csv", [_trip_line(4, month=4)])
    table = f"{scratch}/wh/trips"
    declare_table(spark, table, TRIP, if_missing=True)
    trip_loads.append_trip_month(spark, table, scratch, 2018, 4)
    trip_loads.append_trip_month(spark, table, scratch, 2018, 4)
    assert read_back(spark, table, TRIP).count() == 2


def test_trip_facts_fail_on_empty(spark, scratch):
    empty = spark.createDataFrame([], TRIP)
    with pytest.raises(DataQualityError):
        trip_loads.build_trip_facts(spark, empty, scratch)
    assert not os.path.exists(f"{scratch}/trips_facts")


def test_trip_facts_law(spark, sf):
    facts = trip_loads.build_trip_facts_report(spark, sf)
    assert facts.where("NOT (min_tripduration <= average_tripduration AND "
                       "average_tripduration <= max_tripduration)").count() == 0
    assert_matches_sql(facts, sf, trip_loads.BUILD_TRIP_FACTS_SQL)


def test_rider_tables_rebuild(spark, sf, scratch):
    t = SourceTables(spark, sf)
    first = dict(rows_of(trip_loads.refresh_rider_tables(spark, t.bike_trips, t.bike_stations, scratch)))
    second = dict(rows_of(trip_loads.refresh_rider_tables(spark, t.bike_trips, t.bike_stations, scratch)))
    assert first == second
    assert_matches_sql(trip_loads.refresh_rider_tables_report(spark, sf), sf, trip_loads.REFRESH_RIDER_TABLES_SQL)


# --- warehouse -------------------------------------------------------------


def _event(**kw):
    """A made-up log event; keyword arguments override fields."""
    base = dict(artist="Band", auth="Logged In", firstName="A", gender="F", itemInSession=0, lastName="B",
                length=200.5, level="free", location="Town, XX", method="PUT", page="NextSong",
                registration=1.0, sessionId=1, song="Song", status=200, ts=1000, userAgent="ua", userId="7")
    base.update(kw)
    return tuple(base[f.name] for f in LOG_EVENT.fields)


def test_staging_types_and_blank_user(spark):
    log = spark.createDataFrame([_event(userId="7"), _event(userId=""), _event(userId="  ")], LOG_EVENT)
    assert sorted(r[0] or 0 for r in rows_of(warehouse.staging_events_typed(log).select("userid"))) == [0, 0, 7]
    bad = spark.createDataFrame([_event(userId="x")], LOG_EVENT)
    with pytest.raises(PySparkException):
        warehouse.staging_events_typed(bad).collect()


def test_warehouse_gate_fails_on_null_user(spark, scratch):
    log = spark.createDataFrame([_event(userId="7"), _event(userId="", ts=2000)], LOG_EVENT)
    catalog = spark.createDataFrame([(1, "AR1", None, "", None, "Band", 200.5, "SO1", "Song", 0)], SONG_RECORD)
    with pytest.raises(DataQualityError, match="userid"):
        warehouse.build_warehouse(spark, log, catalog, scratch)


def test_warehouse_matches_fact(spark, sf):
    assert_matches_sql(warehouse.build_warehouse_report(spark, sf), sf, warehouse.BUILD_WAREHOUSE_SQL)


def test_warehouse_from_files_reads_only_the_periods(spark, tiny, scratch):
    t = SourceTables(spark, tiny)
    t.song_catalog.write.json(f"{scratch}/song_data/x")
    for month in (1, 10):
        rows = t.listen_log.where(F.col("src_file").startswith(f"log_data/2018/{month}/")).drop("src_file")
        rows.write.json(f"{scratch}/log_data/2018/{month}")
    songplays = warehouse.build_warehouse_from_files(
        spark, f"{scratch}/song_data", f"{scratch}/log_data", [(2018, 1)], f"{scratch}/wh"
    )
    january = t.listen_log.where(F.col("src_file").startswith("log_data/2018/1/"))
    expected = star.fact_songplays(january, t.song_catalog)
    assert songplays.count() == expected.count() > 0


def test_create_tables_keeps_existing_bike_tables(spark, scratch):
    warehouse.create_tables(spark, scratch)
    row = (1, datetime(2018, 1, 1), datetime(2018, 1, 1), 1, Decimal("1.00"), 1, "A", 2, "B", None, None, None)
    spark.createDataFrame([row], TRIP).write.mode("overwrite").parquet(f"{scratch}/trips")
    report = warehouse.create_tables(spark, scratch)
    created = dict(rows_of(report.select("table_name", "created").distinct()))
    assert created["trips"] is False and created["songplays"] is True
    assert spark.read.parquet(f"{scratch}/trips").count() == 1
    for table in WAREHOUSE_TABLES:
        stored = spark.read.parquet(f"{scratch}/{table.name}")
        assert [(f.name, f.dataType) for f in stored.schema.fields] == [
            (f.name, f.dataType) for f in table.schema.fields
        ]
    keys = {r["table_name"] for r in report.where("is_key").collect()}
    assert {"songplays", "users", "songs", "time", "trips", "stations"} <= keys


def test_landed_lines_split_exactly(spark, sf, scratch):
    lines = SourceTables(spark, sf).log_landing
    staged = warehouse.stage_log_lines(spark, lines, f"{scratch}/st", f"{scratch}/q")
    quarantined = spark.read.parquet(f"{scratch}/q")
    assert staged.count() + quarantined.count() == lines.count()
    keys = staged.select("src_file", "line_no").unionByName(quarantined.select("src_file", "line_no"))
    assert keys.distinct().count() == lines.count()
    assert quarantined.count() > 0
    # Quoted session ids and fractional timestamps never reach staging.
    bad = quarantined.where(F.col("value").rlike('"sessionId": "') | F.col("value").rlike('"ts": [0-9]+\\.'))
    assert bad.count() > 0


@pytest.mark.parametrize("by_path", [False, True])
def test_landed_lines_match_reference(spark, sf, by_path):
    report = warehouse.stage_log_events_paths_report if by_path else warehouse.stage_log_events_report
    sql = warehouse.STAGE_LOG_EVENTS_PATHS_SQL if by_path else warehouse.STAGE_LOG_EVENTS_SQL
    assert_matches_sql(report(spark, sf), sf, sql)


# --- checks ----------------------------------------------------------------


def test_check_expected_reports_all_then_fails(spark, tiny):
    SourceTables(spark, tiny).register_views()
    report = check_expected(
        spark,
        [
            Check("ok", "SELECT count(*) FROM bike_stations WHERE id IS NULL", 0),
            Check("wrong", "SELECT count(*) FROM bike_stations", -1),
            Check("no_row", "SELECT id FROM bike_stations WHERE false", None),
            Check("null_equal", "SELECT CAST(NULL AS INT)", None),
            Check("no_table", "SELECT count(*) FROM no_such_table", 0),
        ],
    )
    got = {r["check_name"]: r["passed"] for r in report.collect()}
    assert got == {"ok": True, "wrong": False, "no_row": False, "null_equal": True, "no_table": False}
    with pytest.raises(DataQualityError, match="wrong, no_row"):
        enforce(report, "check_name")
    with pytest.raises(ValueError):
        check_expected(spark, [])


def test_has_rows_flags_empty_and_missing(spark):
    empty = spark.createDataFrame([], TRIP)
    report = check_has_rows(spark, {"trips": empty, "stations": None})
    assert {r["table_name"]: r["passed"] for r in report.collect()} == {"trips": False, "stations": False}


def test_has_rows_report_fails_naming_a_missing_table(spark, sf):
    assert all(r["passed"] for r in checks.check_has_rows_report(spark, sf, ["bike_trips"]).collect())
    with pytest.raises(DataQualityError, match="no_such_table"):
        checks.check_has_rows_report(spark, sf, ["bike_trips", "no_such_table"])


def test_expected_values_are_compared_as_they_are(spark):
    wanted = [
        Check("long", "SELECT 9007199254740993", 9007199254740992),
        Check("boolean", "SELECT true", 1),
        Check("suffix", "SELECT '1d'", "1"),
        Check("zeros", "SELECT '007'", 7),
        Check("fails", "SELECT raise_error('broken')", None),
        Check("whole", "SELECT 2.0D", 2),
        Check("day", "SELECT DATE'2018-01-02'", "2018-01-02"),
    ]
    assert {r["check_name"] for r in check_expected(spark, wanted).collect() if r["passed"]} == {"whole", "day"}
    with pytest.raises(DataQualityError, match="fails"):
        enforce(check_expected(spark, wanted), "check_name")


def test_query_views_binds_parameters(spark, sf):
    t = SourceTables(spark, sf)
    df = checks.query_views(
        spark, {"listen_log": t.listen_log}, "SELECT count(*) AS n FROM listen_log WHERE page = :p", {"p": "Home"}
    )
    assert df.first()["n"] == t.listen_log.where(F.col("page") == "Home").count()


def test_month_of_the_stored_lake_matches_sql(spark, tiny):
    assert_matches_sql(checks.query_views_report(spark, tiny), tiny, checks.QUERY_VIEWS_SQL)


# --- streaming -------------------------------------------------------------


def test_stream_refresh_restarts_without_duplicates(spark, tiny, scratch):
    t = SourceTables(spark, tiny)
    files = sorted(r[0] for r in t.listen_log.select("src_file").distinct().collect())
    landing = f"{scratch}/landing"

    def land(names):
        for name in names:
            rows = t.listen_log.where(F.col("src_file") == name).drop("src_file")
            rows.coalesce(1).write.json(f"{landing}/{name}.d")

    glob = f"{landing}/log_data/*/*/*.json.d/*.json"
    target, ckpt = f"{scratch}/songplays", f"{scratch}/ckpt"
    land(files[:3])
    refresh_plays(spark, glob, t.song_catalog, target, ckpt, max_files_per_trigger=1)
    land(files[3:])
    refresh_plays(spark, glob, t.song_catalog, target, ckpt, max_files_per_trigger=50)
    out = refresh_plays(spark, glob, t.song_catalog, target, ckpt)
    expected = star.fact_songplays(t.listen_log.drop("src_file"), t.song_catalog)
    _same_rows(out, expected.select(*out.columns))


def test_stream_stopped_mid_run_resumes_exactly(spark, tiny, scratch):
    t = SourceTables(spark, tiny)
    landing = f"{scratch}/landing"
    for name in sorted(r[0] for r in t.listen_log.select("src_file").distinct().collect()):
        t.listen_log.where(F.col("src_file") == name).drop("src_file").coalesce(1).write.json(f"{landing}/{name}.d")
    glob = f"{landing}/log_data/*/*/*.json.d/*.json"
    target, ckpt = f"{scratch}/songplays", f"{scratch}/ckpt"

    query = start_refresh(
        spark, glob, t.song_catalog, target, ckpt,
        max_files_per_trigger=1, available_now=False, processing_time="1 second",
    )
    deadline = time.time() + 120
    while query.lastProgress is None or query.lastProgress["batchId"] < 1:
        assert time.time() < deadline
        time.sleep(0.5)
    query.stop()
    partial = read_songplays(spark, target).count()

    out = refresh_plays(spark, glob, t.song_catalog, target, ckpt)
    expected = star.fact_songplays(t.listen_log.drop("src_file"), t.song_catalog)
    assert 0 < partial < expected.count()
    _same_rows(out, expected.select(*out.columns))


def test_month_backfill_across_a_year_boundary(spark, scratch):
    _write(f"{scratch}/trips/2018/12/trips.csv", [_trip_line(12, month=12)])
    _write(f"{scratch}/trips/2019/1/trips.csv", [_trip_line(13, month=1)])
    _write(f"{scratch}/trips/2018/1/trips.csv", [_trip_line(1, month=1)])
    target = f"{scratch}/by_month"
    trip_loads.backfill_trip_months(spark, scratch, target, (2018, 12), (2019, 1))
    got = rows_of(trip_loads.read_month_table(spark, target).select("trip_id", "load_year", "load_month"))
    assert sorted(got) == [(12, 2018, 12), (13, 2019, 1)]


# --- reloads and odd input -------------------------------------------------

_TRIP_HEADER = ",".join(TRIP.fieldNames()) + "\n"
_TRIP_ROW = '1,2018-01-01 00:00:00.000000,2018-01-01 00:10:00.000000,7,600.00,1,"A St",2,"B,Subscriber,Male,1990\n'


def _trip_file(scratch, month, text):
    os.makedirs(f"{scratch}/trips/2018/{month}", exist_ok=True)
    with open(f"{scratch}/trips/2018/{month}/trips.csv", "w", encoding="utf-8") as fh:
        fh.write(_TRIP_HEADER + text)


def test_a_month_without_rows_any_more_is_emptied(spark, scratch):
    target = f"{scratch}/target"
    for month in (1, 2):
        _trip_file(scratch, month, _TRIP_ROW)
    trip_loads.backfill_trip_months(spark, scratch, target, (2018, 1), (2018, 3))
    _trip_file(scratch, 1, "")
    trip_loads.backfill_trip_months(spark, scratch, target, (2018, 1), (2018, 3))
    assert [r["load_month"] for r in spark.read.parquet(target).collect()] == [2]


def test_a_month_without_plays_any_more_is_emptied(spark, tiny, scratch):
    t = SourceTables(spark, tiny)
    lake.backfill_play_months(spark, t.listen_log, t.song_catalog, scratch, (2018, 1), (2018, 2))
    lake.backfill_play_months(spark, t.listen_log.where("page <> 'NextSong'"), t.song_catalog, scratch, (2018, 1), (2018, 1))
    assert {r[0] for r in rows_of(lake.read_play_backfill(spark, scratch).select("load_month"))} == {2}


def test_a_landed_line_is_one_object_and_nothing_else(spark):
    values = ['\t{"ts": 1} \r', '{"ts": 2} xyz', '{"ts": 3}{"ts": 4}', '{"ts": 5},{"ts": 6}', '{"ts": 7}]', "[]", ""]
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "src_file string, line_no long, value string")
    staged, rejected = parse_landed_lines(lines)
    assert [r["ts"] for r in staged.collect()] == [1]
    assert rejected.count() == 6


def test_clock_text_and_averages(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:  # 02:30 does not exist there on that day
        assert spark.range(1).select(time_of_day(F.lit(1520735400000))).first()[0] == "02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    rows = spark.sql("SELECT 'a' AS g, CAST(v AS DECIMAL(9,6)) AS m FROM VALUES (1), (1), (2) AS t(v)")
    assert str(group_facts(rows, "m", "g").first()["average_m"]) == "1.333333"
