"""Shared helpers: stored intermediate tables and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimlake.session import scratch_path
from dimlake.sources.tables import read_table


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor costs one task, not the
    whole lineage, and adaptive execution can split a skewed join against it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b: long).

    ``component`` is the smallest node reachable.  Alternates two steps until
    nothing changes: every node hands its larger neighbours to its smallest
    neighbour, then its smaller ones.  The number of edges never grows, and
    each step is a partial aggregate and a join that adaptive execution can
    split, so a node with very many neighbours does not stay in one task.
    """
    links = stored(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    seen = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        both = links.union(links.select("b", "a"))
        least = stored(both.groupBy(F.col("a").alias("b")).agg(F.min(F.least("a", "b")).alias("least")), "least")
        handed = stored(
            links.join(least, "b").select("a", F.col("least").alias("b")).distinct(), "links"
        )
        least = stored(handed.groupBy("a").agg(F.min("b").alias("least")), "least")
        links = stored(
            handed.join(least, "a")
            .select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                    F.col("least").alias("b"))
            .distinct(),
            "links",
        )
    roots = links.select(F.col("b").alias("node")).distinct()
    return (
        links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        .union(roots.select("node", F.col("node").alias("component")))
    )
