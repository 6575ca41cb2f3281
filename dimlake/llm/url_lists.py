"""URL filters: which captures were on a blocklist when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dimlake.llm.common import stored


def host(url: Column) -> Column:
    """The lower-case host of a URL, without user, port and final dot; empty if there is none."""
    return F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+?)\.?(?:[:/?#]|$)", 1)


def domains(name: Column) -> Column:
    """A host and all domains above it: a.b.org, b.org, org."""
    parts = F.split(name, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), ".")
    )


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Dated list entries as (list, domain, valid_from, valid_to) intervals, the end excluded.

    ``entries`` has columns list, domain, action (``add`` or ``remove``) and
    at (timestamp).  An addition holds until the next removal of the same
    domain from the same list, or for good (null end).  Of entries with the
    same time a removal wins; repeated entries count once.  Entries with a
    null list, domain or time, or another action, say nothing and are left out.
    """
    dated = (
        entries.where(F.col("action").isin("add", "remove") & F.col("at").isNotNull() & F.col("list").isNotNull())
        .withColumn("domain", F.regexp_replace(F.lower(F.trim("domain")), r"^\.|\.$", ""))
        .where(F.col("domain") != "")
        # One row per instant bounds a domain's history by time, not by the number of entries.
        .groupBy("list", "domain", "at")
        .agg(F.max(F.col("action") == "remove").alias("removed"))
    )
    history = Window.partitionBy("list", "domain").orderBy("at")
    changes = dated.withColumn("before", F.lag("removed").over(history)).where(
        F.coalesce(F.col("before") != F.col("removed"), ~F.col("removed"))
    )
    return (
        changes.withColumn("valid_to", F.lead("at").over(history))
        .where(~F.col("removed"))
        .select("list", "domain", F.col("at").alias("valid_from"), "valid_to")
    )


def filter_urls(
    captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at"
) -> DataFrame:
    """``captures`` with blocked and blocked_by, as of each capture's fetch time.

    A capture is blocked if its host or a domain above it was on a list when
    it was fetched; ``blocked_by`` holds those (list, domain) pairs in order.
    A capture without a host or fetch time is not blocked.  Every row of
    ``captures`` comes back once.

    Lists meet distinct hosts first, so each host's history is looked up once
    however often the host was fetched; captures then join that history by
    host, stored beforehand so that a very common host can be split.
    """
    intervals = validity_intervals(entries)
    hosts = captures.select(host(F.col(url_col)).alias("__host")).where("__host <> ''").distinct()
    listed = stored(
        hosts.select("__host", F.explode(domains(F.col("__host"))).alias("domain"))
        .join(intervals, "domain")
        .groupBy("__host")
        .agg(F.sort_array(F.collect_list(F.struct("list", "domain", "valid_from", "valid_to"))).alias("__listed")),
        "listed-hosts",
    )
    at = F.col(time_col)
    active = F.filter(
        F.coalesce("__listed", F.array()),
        lambda e: F.coalesce((e["valid_from"] <= at) & (e["valid_to"].isNull() | (at < e["valid_to"])), F.lit(False)),
    )
    found = captures.withColumn("__host", host(F.col(url_col))).join(listed, "__host", "left")
    return found.select(
        *[F.col(f"`{c}`") for c in captures.columns if c not in ("blocked", "blocked_by")],
        (F.size(active) > 0).alias("blocked"),
        F.array_distinct(F.transform(active, lambda e: F.struct(e["list"].alias("list"), e["domain"].alias("domain")))).alias(
            "blocked_by"
        ),
    )
