"""Changing the stored lake in place, month by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimlake.plans import lake, star
from dimlake.schemas import SONGPLAY
from dimlake.sources.files import file_manifest
from dimlake.sources.sinks import in_partitions, read_back, replace_table, rewrite_partitions, unsorted_writes

MONTH = ("year", "month")


def erase_listeners(spark: SparkSession, lake_root: str, user_ids: Sequence[str]) -> None:
    """Remove every row of the given listeners from the lake's users and songplays.

    Ids compare exactly, as text.  Months without these listeners keep their
    files; so does users if it holds none of them.
    """
    erased = F.coalesce(F.col("user_id").isin(*user_ids), F.lit(False))
    plays = lake.read_lake_table(spark, lake_root, "songplays")
    months = [tuple(r) for r in plays.where(erased).select(*MONTH).distinct().collect()]
    rewrite_partitions(spark, f"{lake_root}/songplays", SONGPLAY, MONTH, months, lambda rows: rows.where(~erased))
    users = lake.read_lake_table(spark, lake_root, "users")
    if users.where(erased).take(1):
        replace_table(users.where(~erased), f"{lake_root}/users")


def month_files(spark: SparkSession, table: str) -> DataFrame:
    """Number and bytes of the data files of each year and month of ``table``; no file is opened."""
    files = file_manifest(spark, table).where(F.col("path").endswith(".parquet"))
    month = [F.regexp_extract("path", f"(?:^|/){name}=([^/]+)/", 1).try_cast("int").alias(name) for name in MONTH]
    return files.groupBy(*month).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def compact_songplays(spark: SparkSession, table: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Merge the files of every month of ``table`` that has more of them than it needs.

    A month needs one file for each ``target_bytes`` that it holds, or part of
    them.  Other months keep their files.  A month's old files go only when
    all new ones are written, so a failed run leaves them.  Returns the number
    of files before and after, and of rows, per year and month.
    """
    before = month_files(spark, table).collect()
    now, total = before, None
    # Merged files are often smaller, so that a month may then need even fewer.
    while total is None or sum(r["files"] for r in now) < total:
        total = sum(r["files"] for r in now)
        needed = [(r["year"], r["month"], max(1, -(-r["bytes"] // target_bytes))) for r in now]
        crowded = [month for month, r in zip(needed, now) if r["files"] > month[2]]
        if crowded:
            _merge_files(spark, table, crowded)
            now = month_files(spark, table).collect()
    counts = "year int, month int, files_before long, files_after long"
    after = {(r["year"], r["month"]): r["files"] for r in now}
    files = spark.createDataFrame([(r["year"], r["month"], r["files"], after[r["year"], r["month"]]) for r in before], counts)
    rows = read_back(spark, table, SONGPLAY).groupBy(*MONTH).agg(F.count(F.lit(1)).alias("row_count"))
    same = [files[name].eqNullSafe(rows[name]) for name in MONTH]
    return files.join(rows, same, "left").select(
        *[files[name] for name in MONTH], "files_before", "files_after", F.coalesce("row_count", F.lit(0)).alias("row_count")
    )


def _merge_files(spark: SparkSession, table: str, months: Sequence[tuple[int, int, int]]) -> None:
    """Rewrite each (year, month, files) of ``months`` as at most that many files of equal size."""
    place, first = F.lit(None).cast("int"), 0
    row = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    for *month, files in months:
        place = F.when(in_partitions(MONTH, [month]), F.pmod(row, F.lit(files)).cast("int") + first).otherwise(place)
        first += files
    stored = spark.read.schema(SONGPLAY).parquet(table).where(in_partitions(MONTH, [m[:2] for m in months]))
    merged = stored.withColumn("_file", place).repartitionById(first, F.col("_file")).drop("_file")
    with unsorted_writes(spark):
        merged.write.partitionBy(*MONTH).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)


def erase_listeners_report(spark: SparkSession, root: str, user_ids: Sequence[str] = ("9",)) -> DataFrame:
    """Songplays of a fresh lake after erasing the given listeners."""
    out = lake.fresh_lake(spark, root)
    erase_listeners(spark, out, user_ids)
    return lake.read_lake_table(spark, out, "songplays")


ERASE_LISTENERS_SQL = f"SELECT * FROM ({star.FACT_SONGPLAYS_SQL}) WHERE user_id <> '9'"
