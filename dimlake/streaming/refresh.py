"""Keep the songplays fact current as log files land.

A file-stream source picks up newly landed JSON log files; each micro-batch
of plays is joined to the static catalog exactly as the batch fact does, and
appended to a Parquet table partitioned by year and month.  The checkpoint
records which files were processed and the Parquet sink records which
batches were committed, so a stopped job restarts where it left off,
writing no row twice and losing none.

A play whose catalog record arrives later stays unmatched; a full batch
reload of the fact revises it.

The catalog is broadcast when its measured size allows; otherwise the join
shuffles.  A stream is planned before it sees data, so adaptive execution
cannot choose for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dimlake.plans import star
from dimlake.schemas import LOG_EVENT, SONGPLAY
from dimlake.sources.sinks import read_back, unsorted_writes


def start_refresh(
    spark: SparkSession,
    log_glob: str,
    catalog: DataFrame,
    target: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the incremental songplays refresh; returns the running query.

    ``log_glob`` names the landed files (for example
    ``<landing>/log_data/*/*/*.json``).  With ``available_now`` the query
    processes every file present at start, in batches of at most
    ``max_files_per_trigger`` files, and stops; otherwise it keeps polling
    every ``processing_time``.  Each batch follows the session's settings of
    its time: run it within ``unsorted_writes`` to spare it a sort by month.
    """
    reader = spark.readStream.schema(LOG_EVENT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    plays = reader.json(log_glob)
    fact = star.fact_songplays(plays, catalog)
    writer = (
        fact.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("year", "month")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(target)


def refresh_plays(
    spark: SparkSession,
    log_glob: str,
    catalog: DataFrame,
    target: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every landed file not yet processed, then return the target."""
    with unsorted_writes(spark):
        query = start_refresh(
            spark, log_glob, catalog, target, checkpoint, max_files_per_trigger=max_files_per_trigger
        )
        query.awaitTermination()
    return read_songplays(spark, target)


def read_songplays(spark: SparkSession, target: str) -> DataFrame:
    """The refreshed fact, read through the sink's commit log."""
    return read_back(spark, target, SONGPLAY)
