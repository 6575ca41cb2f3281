"""Table writers: full replace, append, partition replace, empty declare.

A table is a Parquet folder.  How rows reach the writer tasks depends on the
partition layout:

* ``rebalance`` (the default) clusters rows by the partition columns and
  lets adaptive execution split a value holding a large share of the rows
  (one busy month) over several tasks and files.  Right for layouts with few
  values and much data per value.
* ``hash`` spreads rows over a fixed number of tasks by the partition
  columns.  Right for layouts with many small values, such as songs by
  (year, artist): adaptive execution would merge such a small table into one
  task that then creates every folder and file by itself.  On a local or
  mounted disk the tasks write these files directly (see ``write_folders``).

A task that writes few partition values keeps a file open for each (see
``unsorted_writes``), so its memory does not grow with the rows it writes.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimlake.session import ScratchFolder, local_folder, shuffle_partitions
from dimlake.sources.folders import NO_VALUE, decoded, folder_value, read_files, write_folders

# Partition values for which a task keeps files open at once.
_OPEN_FILES = 64


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes in this block don't sort a task's rows by partition, which would hold them in memory.

    A task keeps a file open for each partition value instead; if it meets
    very many of them, Spark sorts the remaining rows.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(_OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _write(
    df: DataFrame,
    path: str,
    mode: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
    spread: str = "rebalance",
    **options: str,
) -> None:
    if partition_by:
        if spread == "hash":
            df = df.repartition(shuffle_partitions(df.sparkSession), *partition_by)
            folder = local_folder(df.sparkSession, path)
            if folder and mode == "overwrite" and not options:
                # Spark empties the table first, and marks it as complete when all files are there.
                none = df.sparkSession.createDataFrame([], df.schema).write.partitionBy(*partition_by)
                none.mode(mode).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
                write_folders(df, folder, partition_by, compression)
                none.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path)
                return
        elif spread == "rebalance":
            df = df.hint("rebalance", *partition_by)
        else:
            raise ValueError(f"unknown spread {spread!r}")
    writer = df.write.mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    with unsorted_writes(df.sparkSession) if spread == "rebalance" else nullcontext():
        writer.parquet(path)


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
    spread: str = "rebalance",
) -> None:
    """Replace the whole table at ``path`` with ``df``.

    If there is a table already, the new rows are first stored beside it, in
    the checkpoint folder: rows that fail to compute leave the old table as it
    is.  So ``df`` may read the very table that it replaces.
    """
    if table_exists(df.sparkSession, path):
        with ScratchFolder(df.sparkSession, "replacement") as ready:
            df.write.parquet(ready)
            stored = df.sparkSession.read.schema(df.schema).parquet(ready)
            _write(stored, path, "overwrite", partition_by, compression, spread)
        return
    _write(df, path, "overwrite", partition_by, compression, spread)


def counting(df: DataFrame) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """``df``, and what to call once it has been written: its number of rows ('') and of NULLs in each column.

    The figures are taken while the rows pass to the writer; nothing is read again.
    """
    seen = Observation()
    nulls = {f"n{i}": name for i, name in enumerate(df.columns)}
    counts = [F.count_if(F.col(f"`{name}`").isNull()).alias(n) for n, name in nulls.items()]
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"), *counts)

    def figures() -> dict[str, int]:
        found = seen.get
        return {"": found.get("rows") or 0} | {name: found.get(n) or 0 for n, name in nulls.items()}

    return observed, figures


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Add ``df``'s rows to the table without touching existing rows."""
    _write(df, path, "append", partition_by)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; all others stay as they are."""
    _write(df, path, "overwrite", partition_by, partitionOverwriteMode="dynamic")


def clear_partitions(spark: SparkSession, path: str, schema: StructType, partitions: Iterable[dict[str, int]]) -> None:
    """Leave the given partitions without rows; ``schema`` is that of the other columns."""
    for values in partitions:
        folder = "/".join(f"{name}={NO_VALUE if value is None else value}" for name, value in values.items())
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/{folder}")


def in_partitions(partition_by: Sequence[str], partitions: Iterable[Sequence]) -> Column:
    """Whether a row lies in one of the given partitions; None stands for the partition without a value."""
    chosen = F.lit(False)
    for values in partitions:
        here = F.lit(True)
        for name, value in zip(partition_by, values):
            here = here & (F.col(name).isNull() if value is None else F.col(name) == value)
        chosen = chosen | here
    return chosen


def rewrite_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
    partitions: Sequence[tuple],
    change: Callable[[DataFrame], DataFrame],
) -> None:
    """Replace the rows of the given partitions by ``change(rows)``.

    Files of all other partitions stay as they are.  The new rows are first
    stored in the checkpoint folder, so a run that fails to compute them
    leaves the old ones.
    """
    if not partitions:
        return
    chosen = in_partitions(partition_by, partitions)
    with ScratchFolder(spark, "rewrite") as ready:
        change(read_back(spark, path, schema).where(chosen)).write.parquet(ready)
        rows = spark.read.schema(schema).parquet(ready)
        filled = {tuple(r) for r in rows.select(*partition_by).distinct().collect()}
        replace_partitions(rows, path, partition_by)
        emptied = [dict(zip(partition_by, values)) for values in partitions if tuple(values) not in filled]
        others = StructType([f for f in schema.fields if f.name not in partition_by])
        clear_partitions(spark, path, others, emptied)


def read_back(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a written table, restoring declared column order and types."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_folders(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """``read_back`` for whole tables of very many partition folders, taking partition values from file paths.

    Spark's own discovery of partition folders takes time that grows with the
    square of their number.  On a local or mounted disk tasks open the files
    directly (see ``read_files``).  Filters on partition values skip no files.
    """
    folder = local_folder(spark, path)
    if folder and os.path.isdir(folder):
        rows, file = read_files(spark, folder, schema), F.col("_path")
    else:
        rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
        file = decoded(F.col("_metadata.file_path"))
    return rows.select(*[folder_value(f.name, f.dataType, file).alias(f.name) for f in schema.fields])


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.option("recursiveFileLookup", "true").parquet(path).schema
    except AnalysisException:
        return False
    return True


def declare_table(spark: SparkSession, path: str, schema: StructType, *, if_missing: bool) -> bool:
    """Create an empty table with ``schema``; returns whether it was created.

    With ``if_missing`` an existing table is left untouched; otherwise the
    table is emptied and declared anew.
    """
    if if_missing and table_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    return True


def materialize(
    spark: SparkSession, df: DataFrame, path: str, schema: StructType | None = None
) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back."""
    replace_table(df, path)
    return read_back(spark, path, schema if schema is not None else df.schema)


def table_counts(
    spark: SparkSession,
    root: str,
    names: Iterable[str],
    schemas: Mapping[str, StructType] | None = None,
    many_folders: Collection[str] = (),
) -> DataFrame:
    """(table_name, row_count) of tables stored under ``root``, read from storage.

    An empty partitioned table has no file to tell its schema, so it counts
    as 0 only if ``schemas`` declares it.  ``many_folders`` names the tables
    to be read as ``read_folders`` does.
    """
    schemas = schemas or {}

    def rows(name: str) -> DataFrame:
        if name in many_folders:
            return read_folders(spark, f"{root}/{name}", StructType())
        # Without their partition values, which take long to find in many folders.
        files = spark.read.option("recursiveFileLookup", "true")
        return (files.schema(schemas[name]) if name in schemas else files).parquet(f"{root}/{name}")

    frames = [
        rows(name)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in names
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)
