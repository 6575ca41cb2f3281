"""Bike-share loads: checked CSV loads, monthly appends and backfills, and
the derived report tables.

Monthly trip files live in ``<root>/trips/<year>/<month>/`` (month not
zero-padded).  A backfill reads exactly the requested month folders and
replaces exactly those month partitions of its target, so a rerun changes
nothing and other months are never touched.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from dimlake.operators.quality import check_has_rows, enforce
from dimlake.plans import bikeshare as B
from dimlake.schemas import STATION, TRIP, TRIPS_TABLE, STATIONS_TABLE
from dimlake.session import scratch_path
from dimlake.sources.files import month_range, scan_csv, scan_periods
from dimlake.sources.sinks import (
    append_table,
    clear_partitions,
    declare_table,
    materialize,
    read_back,
    replace_partitions,
    replace_table,
    table_counts,
)
from dimlake.sources.tables import SourceTables

log = logging.getLogger(__name__)

MONTH_PARTITIONS = ("load_year", "load_month")
MONTH_TABLE = StructType(TRIP.fields + [StructField(c, IntegerType()) for c in MONTH_PARTITIONS])
_FOLDER_MONTH = r"/(\d+)/(\d+)/[^/]*$"


def month_folder(root: str, year: int, month: int) -> str:
    return f"{root.rstrip('/')}/trips/{year}/{month}/"


def load_checked_trips(
    spark: SparkSession,
    warehouse: str,
    trip_paths: str | Sequence[str],
    station_paths: str | Sequence[str],
) -> DataFrame:
    """Create trips and stations if missing, load both from CSV, require rows.

    Files are read by column position with the declared types; a field that
    does not convert fails the load.  Each table is emptied before its load,
    so a rerun gives the same tables.  Raises, naming the table, when one is
    empty after loading.  Returns the trips table.
    """
    trips_path, stations_path = f"{warehouse}/trips", f"{warehouse}/stations"
    declare_table(spark, trips_path, TRIP, if_missing=True)
    declare_table(spark, stations_path, STATION, if_missing=True)
    replace_table(scan_csv(spark, station_paths, STATION), stations_path)
    replace_table(scan_csv(spark, trip_paths, TRIP), trips_path)
    trips = read_back(spark, trips_path, TRIP)
    stations = read_back(spark, stations_path, STATION)
    enforce(check_has_rows(spark, {TRIPS_TABLE.name: trips, STATIONS_TABLE.name: stations}), "table_name")
    return trips


def append_trip_month(spark: SparkSession, trips_table: str, files_root: str, year: int, month: int) -> None:
    """Append every data line of one month folder to the trips table.

    Nothing is cleared, so running the same month twice adds its rows twice.
    """
    append_table(scan_csv(spark, month_folder(files_root, year, month), TRIP), trips_table)


def backfill_trip_months(
    spark: SparkSession,
    files_root: str,
    target: str,
    first: tuple[int, int],
    last: tuple[int, int],
) -> None:
    """Load the month folders ``first``..``last`` into a month-partitioned table.

    Partitions are the folder's (load_year, load_month), not the trip's start.
    Only months with a file are replaced, by nothing if the file has no rows;
    a month without one is left as it was.  Rerunning a month rewrites the same rows.
    """
    months = month_range(first, last)
    template = files_root.rstrip("/") + "/trips/{year}/{month}/"

    def read(paths: str) -> DataFrame:
        return scan_csv(spark, paths, TRIP, with_file="_file")

    rows = scan_periods(spark, template, months, read)
    if rows is None:
        return
    tagged = rows.select(
        *TRIP.fieldNames(),
        F.regexp_extract("_file", _FOLDER_MONTH, 1).cast("int").alias("load_year"),
        F.regexp_extract("_file", _FOLDER_MONTH, 2).cast("int").alias("load_month"),
    )
    landed = {tuple(map(int, m.groups())) for f in rows.inputFiles() if (m := re.search(_FOLDER_MONTH, f))}
    filled = {tuple(r) for r in tagged.select(*MONTH_PARTITIONS).distinct().collect()}
    replace_partitions(tagged, target, MONTH_PARTITIONS)
    clear_partitions(spark, target, TRIP, [dict(zip(MONTH_PARTITIONS, m)) for m in sorted(landed - filled)])


def build_trip_facts(spark: SparkSession, trips: DataFrame, warehouse: str) -> DataFrame:
    """Require trips, then store per-bike duration statistics as trips_facts.

    The average is truncated toward zero to two decimals.  The table is
    replaced whole; nothing is written when trips is empty.
    """
    enforce(check_has_rows(spark, {TRIPS_TABLE.name: trips}), "table_name")
    facts = B.trip_duration_by_bike(trips, truncate_scale=2)
    return materialize(spark, facts, f"{warehouse}/trips_facts")


def refresh_rider_tables(
    spark: SparkSession, trips: DataFrame, stations: DataFrame, warehouse: str
) -> DataFrame:
    """Rebuild the four bike-share report tables and log the rider extremes.

    Returns (table_name, row_count) of each rebuilt table, read back.
    """
    tables = {
        "lifetime_rides": B.lifetime_rides(trips),
        "city_station_counts": B.city_station_counts(stations),
        "older_riders": B.older_riders(trips),
        "younger_riders": B.younger_riders(trips),
    }
    for name, df in tables.items():
        replace_table(df, f"{warehouse}/{name}")
    for label, df in (("youngest", B.youngest_rider(trips)), ("oldest", B.oldest_rider(trips))):
        row = df.first()
        if row is not None:
            log.info("%s rider birth year: %s", label, row["birthyear"])
    return table_counts(spark, warehouse, tables)


def read_month_table(spark: SparkSession, target: str) -> DataFrame:
    return read_back(spark, target, MONTH_TABLE)


# ---------------------------------------------------------------------------
# Reports over a source root.
# ---------------------------------------------------------------------------


def build_trip_facts_report(spark: SparkSession, root: str) -> DataFrame:
    return build_trip_facts(spark, SourceTables(spark, root).bike_trips, scratch_path(spark, "warehouse"))


def refresh_rider_tables_report(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return refresh_rider_tables(spark, t.bike_trips, t.bike_stations, scratch_path(spark, "warehouse"))


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store a report as table ``name`` of a fresh warehouse and read it back."""
    return materialize(spark, df, f"{scratch_path(spark, 'warehouse')}/{name}", df.schema)


def lifetime_rides_table(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, B.lifetime_rides_report(spark, root), "lifetime_rides")


def city_station_counts_table(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, B.city_station_counts_report(spark, root), "city_station_counts")


def older_riders_table(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, B.older_riders_report(spark, root), "older_riders")


def younger_riders_table(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, B.younger_riders_report(spark, root), "younger_riders")


def station_traffic_table(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, B.station_traffic_report(spark, root), "station_traffic")


BUILD_TRIP_FACTS_SQL = """
SELECT bikeid, max(tripduration) AS max_tripduration, min(tripduration) AS min_tripduration,
       CAST((CAST(sum(tripduration) * 100 AS HUGEINT) // count(tripduration)) / 100 AS DECIMAL(20,2))
         AS average_tripduration
FROM bike_trips GROUP BY bikeid
"""

REFRESH_RIDER_TABLES_SQL = """
SELECT 'lifetime_rides' AS table_name, count(DISTINCT bikeid) AS row_count FROM bike_trips
UNION ALL SELECT 'city_station_counts', count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END)
  FROM bike_stations
UNION ALL SELECT 'older_riders', count(*) FROM bike_trips WHERE birthyear > 0 AND birthyear <= 1945
UNION ALL SELECT 'younger_riders', count(*) FROM bike_trips WHERE birthyear > 2000
"""
