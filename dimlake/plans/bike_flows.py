"""Where bikes go: moves without a rental, stations that run out, and fleet peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimlake.operators.sequences import with_previous
from dimlake.sources.tables import SourceTables


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Trips that start at another station than the bike's previous trip ended.

    Rows of the same trip_id count as one trip.  Stations compare by id, so a
    renamed station is no relocation.
    """
    columns = ["bikeid", "trip_id", "start_time", "end_time", "from_station_id", "to_station_id"]
    once = trips.select(*columns).dropDuplicates(["trip_id"]).withColumn("month", F.trunc("start_time", "month"))
    compared = with_previous(once, ["bikeid"], "month", ["start_time", "trip_id"], ["to_station_id", "end_time"])
    return compared.where(F.col("previous.to_station_id") != F.col("from_station_id")).select(
        "bikeid",
        "trip_id",
        F.col("previous.to_station_id").alias("from_station_id"),
        F.col("from_station_id").alias("to_station_id"),
        F.col("previous.end_time").alias("left_at"),
        F.col("start_time").alias("found_at"),
    )


def station_rebalancing(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and their difference per station and day; a negative one means bikes pile up.

    Each trip becomes a departure and an arrival in one reading of the trips.
    """
    ends = F.array(
        F.struct(F.col("from_station_id").alias("station_id"), F.to_date("start_time").alias("day"), F.lit(1).alias("out")),
        F.struct(F.col("to_station_id").alias("station_id"), F.to_date("end_time").alias("day"), F.lit(0).alias("out")),
    )
    counts = (
        trips.select(F.explode(ends).alias("e"))
        .groupBy("e.station_id", "e.day")
        .agg(F.sum("e.out").alias("num_departures"), F.sum(1 - F.col("e.out")).alias("num_arrivals"))
    )
    return counts.withColumn("net_departures", F.col("num_departures") - F.col("num_arrivals"))


def peak_rentals(trips: DataFrame) -> DataFrame:
    """The most bikes out at one moment of each day, and the first such moment.

    Departures and returns are first added up per second, so a day has at
    most 86,400 rows; each day then starts from what earlier ones left out.
    Days on which no trip is under way are absent.
    """
    once = trips.where("end_time > start_time").select("trip_id", "start_time", "end_time").dropDuplicates(["trip_id"])
    changes = F.array(
        F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("change")),
    )
    seconds = once.select(F.explode(changes).alias("c")).groupBy("c.at").agg(F.sum("c.change").alias("change"))
    span = once.agg(F.to_date(F.min("start_time")).alias("first"), F.to_date(F.max("end_time")).alias("last"))
    midnights = span.where("first IS NOT NULL").select(
        F.explode(F.sequence(*[F.col(c).cast("timestamp_ntz") for c in ("first", "last")], F.expr("interval 1 day"))).alias("at"),
        F.lit(0).cast("long").alias("change"),
    )
    moments = seconds.union(midnights).groupBy("at").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("at"))
    daily = moments.groupBy("day").agg(F.sum("change").alias("net"))
    # One row per calendar day.
    carried = daily.select("day", (F.sum("net").over(Window.orderBy("day")) - F.col("net")).alias("carried"))
    within = Window.partitionBy("day").orderBy("at")
    running = moments.withColumn("out", F.sum("change").over(within)).join(carried, "day")
    earlier = -F.timestamp_diff("SECOND", F.col("day").cast("timestamp_ntz"), F.col("at"))
    moment = F.struct((F.col("out") + F.col("carried")).alias("peak"), earlier.alias("earlier"), "at")
    best = running.groupBy("day").agg(F.max(moment).alias("b"))
    return best.where("b.peak > 0").select("day", "b.peak", F.col("b.at").alias("peak_at"))


# ---------------------------------------------------------------------------
# Reports over a source root.
# ---------------------------------------------------------------------------


def bike_relocations_report(spark: SparkSession, root: str) -> DataFrame:
    return bike_relocations(SourceTables(spark, root).bike_trips)


def station_rebalancing_report(spark: SparkSession, root: str) -> DataFrame:
    return station_rebalancing(SourceTables(spark, root).bike_trips)


def peak_rentals_report(spark: SparkSession, root: str) -> DataFrame:
    return peak_rentals(SourceTables(spark, root).bike_trips)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

_TRIPS = "(SELECT DISTINCT ON (trip_id) * FROM bike_trips)"

BIKE_RELOCATIONS_SQL = f"""
SELECT bikeid, trip_id, was AS from_station_id, from_station_id AS to_station_id, left_at, start_time AS found_at
FROM (
  SELECT *, lag(to_station_id) OVER w AS was, lag(end_time) OVER w AS left_at
  FROM {_TRIPS} WINDOW w AS (PARTITION BY bikeid ORDER BY start_time, trip_id)
) WHERE was <> from_station_id
"""

STATION_REBALANCING_SQL = """
SELECT station_id, day, CAST(sum(o) AS BIGINT) AS num_departures, CAST(sum(1 - o) AS BIGINT) AS num_arrivals,
       CAST(sum(2 * o - 1) AS BIGINT) AS net_departures
FROM (
  SELECT from_station_id AS station_id, CAST(start_time AS DATE) AS day, 1 AS o FROM bike_trips
  UNION ALL SELECT to_station_id, CAST(end_time AS DATE), 0 FROM bike_trips
) GROUP BY ALL
"""

PEAK_RENTALS_SQL = f"""
WITH trips AS (SELECT * FROM {_TRIPS} WHERE end_time > start_time),
     days AS (SELECT unnest(generate_series(date_trunc('day', min(start_time)), max(end_time), INTERVAL 1 DAY)) AS moment FROM trips),
     changes AS (SELECT start_time AS moment, 1 AS c FROM trips UNION ALL SELECT end_time, -1 FROM trips UNION ALL SELECT moment, 0 FROM days),
     out AS (SELECT moment, sum(sum(c)) OVER (ORDER BY moment) AS n FROM changes GROUP BY moment)
SELECT CAST(moment AS DATE) AS day, CAST(n AS BIGINT) AS peak, moment AS peak_at FROM out WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
"""
