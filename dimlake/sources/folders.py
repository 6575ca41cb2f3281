"""Tables of very many small partition folders on a local or mounted disk.

Where Hadoop's native library is missing, its local file system starts several
processes for every file it creates.  With a folder and a file for each value
that takes far longer than writing the rows, so tasks create the files here.
They open them here too: Spark's reader spends more time on opening a file of
a few rows than on anything else.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StringType, StructField, StructType

from dimlake.session import shuffle_partitions

# The folder name Spark gives to a partition whose value is NULL.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Characters that partition folders hold as % and their code.
_ESCAPED = {c: f"%{c:02X}" for c in [*range(1, 32), 127, *map(ord, "\"#%'*/:=?\\{[]^")]}
_SUFFIX = {"gzip": "gz", "uncompressed": "none"}

# Rows of small files that a task hands on together.
_ROWS_TOGETHER = 10_000


def write_folders(df: DataFrame, folder: str, partition_by: Sequence[str], compression: str | None = None) -> None:
    """Write each partition value's rows as one Parquet file below ``folder``, which every task can reach.

    All rows of a value must be in one task of ``df``.  A file appears under
    its name only when it is complete, and a task that runs again replaces its
    own files.
    """
    codec = (compression or df.sparkSession.conf.get("spark.sql.parquet.compression.codec")).lower()
    names = {f"_folder{i}": F.col(f"`{c}`").cast("string") for i, c in enumerate(partition_by)}
    rows = df.withColumns(names).drop(*partition_by).sortWithinPartitions(*names)
    rows.mapInArrow(_folder_writer(folder, list(partition_by), codec), "files long").write.format("noop").mode("overwrite").save()


def _folder_writer(root: str, partition_by: list[str], codec: str):
    """Writes batches sorted by partition value; holds one batch and one open file at a time."""

    def write(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.parquet as pq

        task, files = TaskContext.get().partitionId(), 0
        current, out, ready, final = None, None, None, None

        def finish() -> None:
            out.close()
            os.replace(ready, final)

        for batch in batches:
            table = pa.Table.from_batches([batch])
            values = [table.column(f"_folder{i}").to_pylist() for i in range(len(partition_by))]
            data = table.drop_columns([f"_folder{i}" for i in range(len(partition_by))])
            start = 0
            for value, same in groupby(zip(*values)):
                if value != current:
                    if out:
                        finish()
                    place = os.path.join(root, *[f"{c}={v.translate(_ESCAPED) if v else NO_VALUE}" for c, v in zip(partition_by, value)])
                    os.makedirs(place, exist_ok=True)
                    ready = os.path.join(place, f".{uuid.uuid4().hex}")
                    final = os.path.join(place, f"part-{task:05d}-{files}.{_SUFFIX.get(codec, codec)}.parquet")
                    current, files = value, files + 1
                    out = pq.ParquetWriter(ready, data.schema, compression="none" if codec == "uncompressed" else codec)
                rows = sum(1 for _ in same)
                out.write_table(data.slice(start, rows))
                start += rows
        if out:
            finish()
        yield pa.RecordBatch.from_pydict({"files": [files]})

    return write


def read_files(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Rows of all Parquet files below ``folder``, which every task can reach, and each row's file as ``_path``.

    Tasks list the folders and open the files.  A column that a file lacks is
    NULL.  A file is read by one task, a few batches at a time.
    """
    tops = spark.createDataFrame([(e.path,) for e in os.scandir(folder) if _is_data(e.name)], "_path string")
    tasks = shuffle_partitions(spark)
    files = tops.repartition(tasks, "_path").mapInArrow(_list_files, "_path string").repartition(tasks, "_path")
    stored = StructType([StructField(f.name, f.dataType) for f in schema.fields])
    return files.mapInArrow(_file_reader(to_arrow_schema(stored)), StructType([*stored.fields, StructField("_path", StringType())]))


def _is_data(name: str) -> bool:
    """Whether Spark reads a file or folder of this name as part of a table."""
    return not name.startswith(".") and (not name.startswith("_") or "=" in name)


def _list_files(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in batches:
        for top in batch.column(0).to_pylist():
            found = [] if os.path.isdir(top) else [top]
            for place, folders, names in os.walk(top):
                folders[:] = filter(_is_data, folders)
                found += [os.path.join(place, name) for name in names if _is_data(name)]
            yield pa.RecordBatch.from_pydict({"_path": pa.array(found, pa.string())})


def _file_reader(schema):
    """Reads the files named in each batch; rows of small files are put together."""

    def read(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.dataset as ds

        def together(parts: list) -> list:
            return pa.Table.from_batches(parts).combine_chunks().rename_columns([*schema.names, "_path"]).to_batches()

        for batch in batches:
            files = ds.dataset(batch.column(0).to_pylist(), schema=schema, format="parquet")
            ready, rows = [], 0
            for part in files.to_batches(columns=[*schema.names, "__filename"], use_threads=False):
                ready.append(part)
                rows += part.num_rows
                if rows >= _ROWS_TOGETHER:
                    yield from together(ready)
                    ready, rows = [], 0
            if rows:
                yield from together(ready)

    return read


def folder_value(name: str, dtype: DataType, path: Column) -> Column:
    """Column ``name`` of a row read from file ``path``: from its folder ``name=value`` if there is one, else as stored."""
    found = F.regexp_extract(path, f"/{name}=([^/]*)/", 1)
    value = F.when(found != NO_VALUE, decoded(found)).cast(dtype)
    return F.when(found == "", F.col(f"`{name}`")).otherwise(value)


def decoded(text: Column) -> Column:
    """``text`` with every % and code replaced by its character."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
