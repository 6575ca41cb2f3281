"""Bike-share reports: rides per bike, stations per city, rider cohorts,
station traffic and per-group trip statistics.

Trips are the large table; every report aggregates trips before it joins
anything, so the busy station and the busy bike are collapsed by map-side
partial aggregation and no join ever sees raw trips twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimlake.operators.aggregates import count_values_by, counts_by, group_facts
from dimlake.operators.quality import check_constraints
from dimlake.schemas import STATIONS_TABLE, TRIP, TRIPS_TABLE
from dimlake.sources.tables import SourceTables

TRIP_COLUMNS = TRIP.fieldNames()


def trips_only(trips: DataFrame) -> DataFrame:
    """Trip columns in table order (drops bookkeeping such as the source file)."""
    return trips.select(*TRIP_COLUMNS)


def lifetime_rides(trips: DataFrame) -> DataFrame:
    """Rides per bike; repeated rows count each time."""
    return counts_by(trips, ["bikeid"], "rides")


def city_station_counts(stations: DataFrame) -> DataFrame:
    """Listed stations per city (``COUNT(city)``: a NULL city would count 0)."""
    return count_values_by(stations, "city", "stations")


def younger_riders(trips: DataFrame, after: int = 2000) -> DataFrame:
    """Trips by riders born after ``after``; unknown years drop out."""
    return trips_only(trips).where(F.col("birthyear") > after)


def older_riders(trips: DataFrame, through: int = 1945) -> DataFrame:
    """Trips by riders born in (0, ``through``]; 0 and NULL drop out."""
    y = F.col("birthyear")
    return trips_only(trips).where((y > 0) & (y <= through))


def youngest_rider(trips: DataFrame, after: int = 2000) -> DataFrame:
    """Latest birth year among younger riders; no row when there is none."""
    young = younger_riders(trips, after)
    return young.agg(F.max("birthyear").alias("birthyear")).where(F.col("birthyear").isNotNull())


def oldest_rider(trips: DataFrame, through: int = 1945) -> DataFrame:
    """Earliest birth year among older riders; no row when there is none."""
    old = older_riders(trips, through)
    return old.agg(F.min("birthyear").alias("birthyear")).where(F.col("birthyear").isNotNull())


def station_traffic(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per station, one row per departure name.

    A station renamed during the period has one row per name, each with the
    station's full counts.  Stations with only departures or only arrivals
    are absent.  Departures are added up over a station's few names, so trips
    are read twice: once by origin and once by destination.
    """
    by_name = trips.groupBy("from_station_id", "from_station_name").agg(F.count(F.lit(1)).alias("_n"))
    departures = by_name.withColumn("num_departures", F.sum("_n").over(Window.partitionBy("from_station_id")))
    arrivals = trips.groupBy("to_station_id").agg(F.count(F.lit(1)).alias("num_arrivals"))
    return (
        departures.join(arrivals, F.col("from_station_id") == F.col("to_station_id"))
        .select(
            F.col("from_station_id").alias("station_id"),
            F.col("from_station_name").alias("station_name"),
            F.col("num_departures").cast("long").alias("num_departures"),
            "num_arrivals",
        )
    )


def trip_duration_by_bike(
    df: DataFrame,
    measure: str = "tripduration",
    group: str = "bikeid",
    truncate_scale: int | None = None,
) -> DataFrame:
    """Maximum, minimum and average of ``measure`` per ``group`` of any table."""
    return group_facts(df, measure, group, truncate_scale)


def check_trip_constraints(trips: DataFrame) -> DataFrame:
    return check_constraints(trips, TRIPS_TABLE)


def check_station_constraints(stations: DataFrame) -> DataFrame:
    return check_constraints(stations, STATIONS_TABLE)


# ---------------------------------------------------------------------------
# Reports over a source root.
# ---------------------------------------------------------------------------


def lifetime_rides_report(spark: SparkSession, root: str) -> DataFrame:
    return lifetime_rides(SourceTables(spark, root).bike_trips)


def city_station_counts_report(spark: SparkSession, root: str) -> DataFrame:
    return city_station_counts(SourceTables(spark, root).bike_stations)


def younger_riders_report(spark: SparkSession, root: str) -> DataFrame:
    return younger_riders(SourceTables(spark, root).bike_trips)


def older_riders_report(spark: SparkSession, root: str) -> DataFrame:
    return older_riders(SourceTables(spark, root).bike_trips)


def youngest_rider_report(spark: SparkSession, root: str) -> DataFrame:
    return youngest_rider(SourceTables(spark, root).bike_trips)


def oldest_rider_report(spark: SparkSession, root: str) -> DataFrame:
    return oldest_rider(SourceTables(spark, root).bike_trips)


def station_traffic_report(spark: SparkSession, root: str) -> DataFrame:
    return station_traffic(SourceTables(spark, root).bike_trips)


def trip_duration_by_bike_report(spark: SparkSession, root: str) -> DataFrame:
    return trip_duration_by_bike(SourceTables(spark, root).bike_trips)


def check_trip_constraints_report(spark: SparkSession, root: str) -> DataFrame:
    return check_trip_constraints(SourceTables(spark, root).bike_trips)


def check_station_constraints_report(spark: SparkSession, root: str) -> DataFrame:
    return check_station_constraints(SourceTables(spark, root).bike_stations)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

_TRIP_LIST = ", ".join(TRIP_COLUMNS)

LIFETIME_RIDES_SQL = "SELECT bikeid, count(*) AS rides FROM bike_trips GROUP BY bikeid"

CITY_STATION_COUNTS_SQL = "SELECT city, count(city) AS stations FROM bike_stations GROUP BY city"

YOUNGER_RIDERS_SQL = f"SELECT {_TRIP_LIST} FROM bike_trips WHERE birthyear > 2000"

OLDER_RIDERS_SQL = f"SELECT {_TRIP_LIST} FROM bike_trips WHERE birthyear > 0 AND birthyear <= 1945"

YOUNGEST_RIDER_SQL = f"SELECT birthyear FROM ({YOUNGER_RIDERS_SQL}) ORDER BY birthyear DESC LIMIT 1"

OLDEST_RIDER_SQL = f"SELECT birthyear FROM ({OLDER_RIDERS_SQL}) ORDER BY birthyear LIMIT 1"

STATION_TRAFFIC_SQL = """
WITH dep AS (SELECT from_station_id AS id, count(*) AS n FROM bike_trips GROUP BY 1),
arr AS (SELECT to_station_id AS id, count(*) AS n FROM bike_trips GROUP BY 1),
names AS (SELECT DISTINCT from_station_id AS id, from_station_name AS name FROM bike_trips)
SELECT names.id AS station_id, names.name AS station_name,
       CAST(dep.n AS BIGINT) AS num_departures, CAST(arr.n AS BIGINT) AS num_arrivals
FROM names JOIN dep ON dep.id = names.id JOIN arr ON arr.id = names.id
"""

TRIP_DURATION_BY_BIKE_SQL = """
SELECT bikeid, max(tripduration) AS max_tripduration, min(tripduration) AS min_tripduration,
       round(avg(tripduration), 6) AS average_tripduration
FROM bike_trips GROUP BY bikeid
"""

CHECK_TRIP_CONSTRAINTS_SQL = """
SELECT rule, violations, violations = 0 AS passed FROM (
  SELECT unnest([
    'not_null:trip_id', 'not_null:start_time', 'not_null:end_time', 'not_null:bikeid',
    'not_null:tripduration', 'not_null:from_station_id', 'not_null:from_station_name',
    'not_null:to_station_id', 'not_null:to_station_name',
    'max_length:from_station_name', 'max_length:to_station_name', 'max_length:usertype',
    'max_length:gender', 'primary_key:trip_id']) AS rule,
  unnest([
    count(*) FILTER (WHERE trip_id IS NULL), count(*) FILTER (WHERE start_time IS NULL),
    count(*) FILTER (WHERE end_time IS NULL), count(*) FILTER (WHERE bikeid IS NULL),
    count(*) FILTER (WHERE tripduration IS NULL), count(*) FILTER (WHERE from_station_id IS NULL),
    count(*) FILTER (WHERE from_station_name IS NULL), count(*) FILTER (WHERE to_station_id IS NULL),
    count(*) FILTER (WHERE to_station_name IS NULL),
    count(*) FILTER (WHERE length(from_station_name) > 100),
    count(*) FILTER (WHERE length(to_station_name) > 100),
    count(*) FILTER (WHERE length(usertype) > 20), count(*) FILTER (WHERE length(gender) > 6),
    count(*) - count(DISTINCT trip_id)]) AS violations
  FROM bike_trips
)
"""

CHECK_STATION_CONSTRAINTS_SQL = """
SELECT rule, violations, violations = 0 AS passed FROM (
  SELECT unnest([
    'not_null:id', 'not_null:name', 'not_null:city', 'not_null:latitude', 'not_null:longitude',
    'not_null:dpcapacity', 'not_null:online_date', 'max_length:name', 'max_length:city',
    'primary_key:id']) AS rule,
  unnest([
    count(*) FILTER (WHERE id IS NULL), count(*) FILTER (WHERE name IS NULL),
    count(*) FILTER (WHERE city IS NULL), count(*) FILTER (WHERE latitude IS NULL),
    count(*) FILTER (WHERE longitude IS NULL), count(*) FILTER (WHERE dpcapacity IS NULL),
    count(*) FILTER (WHERE online_date IS NULL), count(*) FILTER (WHERE length(name) > 250),
    count(*) FILTER (WHERE length(city) > 100), count(*) - count(DISTINCT id)]) AS violations
  FROM bike_stations
)
"""
