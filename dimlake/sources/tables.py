"""Named source tables stored as Parquet under one root folder.

A source root holds one Parquet dataset per table, ``<root>/<name>.parquet``
(a file or a folder of files).  Reads are lazy; Spark prunes columns and
pushes filters into each scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

SONG_CATALOG = "song_catalog"
LISTEN_LOG = "listen_log"
LOG_LANDING = "log_landing"
BIKE_TRIPS = "bike_trips"
BIKE_STATIONS = "bike_stations"

ALL_TABLES = (SONG_CATALOG, LISTEN_LOG, LOG_LANDING, BIKE_TRIPS, BIKE_STATIONS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class SourceTables:
    """Lazy handles on the source tables of one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def song_catalog(self) -> DataFrame:
        return self.table(SONG_CATALOG)

    @cached_property
    def listen_log(self) -> DataFrame:
        return self.table(LISTEN_LOG)

    @cached_property
    def log_landing(self) -> DataFrame:
        return self.table(LOG_LANDING)

    @cached_property
    def bike_trips(self) -> DataFrame:
        return self.table(BIKE_TRIPS)

    @cached_property
    def bike_stations(self) -> DataFrame:
        return self.table(BIKE_STATIONS)

    def register_views(self, names=ALL_TABLES) -> None:
        """Expose the tables to ``spark.sql`` under their own names."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)
