"""Declared schemas and table rules.

Raw inputs are always read with a declared schema: inference costs a full
pass over the data and silently changes types between runs.  The warehouse
tables carry their declared rules (required columns, text lengths, keys) as
data, because Parquet tables cannot enforce them; ``operators.quality`` turns
them into checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


# One song record file of the catalog, with the field names a JSON reader sees.
SONG_RECORD = _struct(
    ("num_songs", LongType()),
    ("artist_id", StringType()),
    ("artist_latitude", DoubleType()),
    ("artist_location", StringType()),
    ("artist_longitude", DoubleType()),
    ("artist_name", StringType()),
    ("duration", DoubleType()),
    ("song_id", StringType()),
    ("title", StringType()),
    ("year", LongType()),
)

# One app event of the activity log, as written in the landed JSON files.
LOG_EVENT = _struct(
    ("artist", StringType()),
    ("auth", StringType()),
    ("firstName", StringType()),
    ("gender", StringType()),
    ("itemInSession", LongType()),
    ("lastName", StringType()),
    ("length", DoubleType()),
    ("level", StringType()),
    ("location", StringType()),
    ("method", StringType()),
    ("page", StringType()),
    ("registration", DoubleType()),
    ("sessionId", LongType()),
    ("song", StringType()),
    ("status", LongType()),
    ("ts", LongType()),
    ("userAgent", StringType()),
    ("userId", StringType()),
)

# One bike rental, in the column order of the monthly CSV files.
TRIP = _struct(
    ("trip_id", LongType()),
    ("start_time", TimestampNTZType()),
    ("end_time", TimestampNTZType()),
    ("bikeid", LongType()),
    ("tripduration", DecimalType(16, 2)),
    ("from_station_id", LongType()),
    ("from_station_name", StringType()),
    ("to_station_id", LongType()),
    ("to_station_name", StringType()),
    ("usertype", StringType()),
    ("gender", StringType()),
    ("birthyear", LongType()),
)

# One listed bike station, in the column order of the stations CSV file.
STATION = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("city", StringType()),
    ("latitude", DecimalType(9, 6)),
    ("longitude", DecimalType(9, 6)),
    ("dpcapacity", IntegerType()),
    ("online_date", TimestampNTZType()),
)

# Warehouse staging copy of a log event: lower-case names, declared types.
STAGING_EVENT = _struct(
    ("artist", StringType()),
    ("auth", StringType()),
    ("firstname", StringType()),
    ("gender", StringType()),
    ("iteminsession", IntegerType()),
    ("lastname", StringType()),
    ("length", DoubleType()),
    ("level", StringType()),
    ("location", StringType()),
    ("method", StringType()),
    ("page", StringType()),
    ("registration", DoubleType()),
    ("sessionid", IntegerType()),
    ("song", StringType()),
    ("status", IntegerType()),
    ("ts", LongType()),
    ("useragent", StringType()),
    ("userid", IntegerType()),
)

# Lake fact: one play per matching catalog record.
SONGPLAY = _struct(
    ("songplay_id", StringType()),
    ("start_time", LongType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("user_id", StringType()),
    ("level", StringType()),
    ("song_id", StringType()),
    ("artist_id", StringType()),
    ("session_id", LongType()),
    ("location", StringType()),
    ("user_agent", StringType()),
    ("item_in_session", LongType()),
)

# Warehouse fact, keyed by playid.
WAREHOUSE_SONGPLAY = _struct(
    ("playid", StringType()),
    ("start_time", TimestampType()),
    ("userid", IntegerType()),
    ("level", StringType()),
    ("songid", StringType()),
    ("artistid", StringType()),
    ("sessionid", IntegerType()),
    ("location", StringType()),
    ("user_agent", StringType()),
)

WAREHOUSE_USER = _struct(
    ("user_id", IntegerType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("gender", StringType()),
    ("level", StringType()),
)

WAREHOUSE_SONG = _struct(
    ("song_id", StringType()),
    ("title", StringType()),
    ("artist_id", StringType()),
    ("year", LongType()),
    ("duration", DoubleType()),
)

WAREHOUSE_ARTIST = _struct(
    ("artist_id", StringType()),
    ("name", StringType()),
    ("location", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

TIME = _struct(
    ("start_time", LongType()),
    ("hour", IntegerType()),
    ("day", IntegerType()),
    ("week", IntegerType()),
    ("month", IntegerType()),
    ("year", IntegerType()),
    ("weekday", StringType()),
    ("day_of_month", IntegerType()),
    ("time_of_day", StringType()),
)


@dataclass(frozen=True)
class TableSpec:
    """A declared table: its schema and the rules its DDL states."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    # Bike tables are created only when missing; the music tables are
    # (re)declared on every run.
    create_if_missing: bool = False


TRIPS_TABLE = TableSpec(
    name="trips",
    schema=TRIP,
    key=("trip_id",),
    not_null=(
        "trip_id",
        "start_time",
        "end_time",
        "bikeid",
        "tripduration",
        "from_station_id",
        "from_station_name",
        "to_station_id",
        "to_station_name",
    ),
    max_length={"from_station_name": 100, "to_station_name": 100, "usertype": 20, "gender": 6},
    create_if_missing=True,
)

STATIONS_TABLE = TableSpec(
    name="stations",
    schema=STATION,
    key=("id",),
    not_null=("id", "name", "city", "latitude", "longitude", "dpcapacity", "online_date"),
    max_length={"name": 250, "city": 100},
    create_if_missing=True,
)

WAREHOUSE_TABLES: tuple[TableSpec, ...] = (
    TableSpec("staging_events", STAGING_EVENT),
    TableSpec("staging_songs", SONG_RECORD),
    TableSpec(
        "songplays",
        WAREHOUSE_SONGPLAY,
        key=("playid",),
        not_null=("playid", "start_time", "userid"),
        max_length={"playid": 32},
    ),
    TableSpec("users", WAREHOUSE_USER, key=("user_id",), not_null=("user_id",)),
    TableSpec("songs", WAREHOUSE_SONG, key=("song_id",), not_null=("song_id",)),
    TableSpec("artists", WAREHOUSE_ARTIST, not_null=("artist_id",)),
    TableSpec("time", TIME, key=("start_time",), not_null=("start_time",)),
    TRIPS_TABLE,
    STATIONS_TABLE,
)


def spec(name: str) -> TableSpec:
    for table in WAREHOUSE_TABLES:
        if table.name == name:
            return table
    raise KeyError(name)
