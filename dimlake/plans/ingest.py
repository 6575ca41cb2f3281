"""Loading landed raw log files into the stored songplays fact, each file once.

A run is one numbered load.  Its plays and its quarantined lines go to folders
of that number; entering its files in the ledger comes last and makes the load
count.  A run stopped before that leaves rows that no reader sees, and the
next run writes the same load anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from dimlake.plans import star
from dimlake.schemas import LOG_EVENT, SONGPLAY
from dimlake.session import ScratchFolder
from dimlake.sources.files import file_manifest, number_lines, scan_lines
from dimlake.sources.landing import QUARANTINE_COLUMNS, classify_landed_lines, split_landed_lines
from dimlake.sources.sinks import read_back, table_exists, unsorted_writes

_PLACE = [StructField("src_file", StringType()), StructField("line_no", LongType())]
_LOAD = StructField("load", IntegerType())
INGESTED_PLAY = StructType([*SONGPLAY.fields, *_PLACE])
QUARANTINED = StructType([*_PLACE, StructField("value", StringType())])
LEDGER = StructType([_PLACE[0], StructField("length", LongType()), _LOAD])


def loaded_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ledger: every loaded landing file, its size and the number of its load."""
    if not table_exists(spark, f"{warehouse}/loaded_files"):
        return spark.createDataFrame([], LEDGER)
    return read_back(spark, f"{warehouse}/loaded_files", LEDGER)


def _last_load(spark: SparkSession, warehouse: str) -> int:
    return loaded_files(spark, warehouse).agg(F.max("load")).first()[0] or 0


def ingest_landed_plays(spark: SparkSession, landing: str, catalog: DataFrame, warehouse: str) -> int:
    """Load the files under ``landing`` that no earlier run loaded; returns their number.

    Lines are judged as ``warehouse.stage_log_lines`` does.  Plays among the
    valid ones are matched with the catalog and added to table songplays,
    invalid lines to table quarantine; earlier loads are not touched.  A
    landed file must not change afterwards.  Only one run at a time may load
    into a warehouse.
    """
    landed = file_manifest(spark, landing).withColumnRenamed("path", "src_file")
    fresh = landed.join(loaded_files(spark, warehouse), "src_file", "left_anti").collect()
    if not fresh:
        return 0
    load = _last_load(spark, warehouse) + 1
    with ScratchFolder(spark, "landed-lines") as work:
        lines = scan_lines(spark, landing, [r["src_file"] for r in fresh])
        classify_landed_lines(lines, extra=["block"]).write.parquet(work)
        rows, rejected = split_landed_lines(number_lines(spark.read.parquet(work)), LOG_EVENT.fieldNames())
        plays = star.fact_songplays(rows, catalog, extra=[f.name for f in _PLACE])
        _write_load(plays.hint("rebalance", "year", "month"), f"{warehouse}/songplays", load, ("year", "month"))
        _write_load(rejected, f"{warehouse}/quarantine", load)
    # One file, so that the load counts as a whole or not at all.
    _write_load(spark.createDataFrame(fresh, "src_file string, length long").coalesce(1), f"{warehouse}/loaded_files", load)
    return len(fresh)


def _write_load(rows: DataFrame, table: str, load: int, partition_by: tuple[str, ...] = ()) -> None:
    with unsorted_writes(rows.sparkSession):
        rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{table}/load={load}")


def _read_loads(spark: SparkSession, warehouse: str, name: str, schema: StructType) -> DataFrame:
    last = _last_load(spark, warehouse)
    if not last:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields, _LOAD])).parquet(f"{warehouse}/{name}")
    return rows.where(F.col("load") <= last).select(*schema.fieldNames())


def read_ingested_plays(spark: SparkSession, warehouse: str) -> DataFrame:
    """Songplays of all finished loads, with the file and line that each came from."""
    return _read_loads(spark, warehouse, "songplays", INGESTED_PLAY)


def read_quarantine(spark: SparkSession, warehouse: str) -> DataFrame:
    """Lines that finished loads could not read."""
    return _read_loads(spark, warehouse, "quarantine", QUARANTINED).select(*QUARANTINE_COLUMNS)
