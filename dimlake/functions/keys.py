"""Key and attribute expressions of the listening star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def play_id(*parts: Column | str) -> Column:
    """Deterministic play key: lower-case hex MD5 of the parts joined by ':'.

    Each part is written as decimal text with NULL written as '', so the key
    keeps its place for every part (``concat_ws`` alone would skip NULLs and
    let different plays collide).
    """
    return F.md5(F.concat_ws(":", *[_as_text(p) for p in parts]))


def region_of(location: Column | str) -> Column:
    """The text of a location after its first ', '; NULL when there is none."""
    loc = F.col(location) if isinstance(location, str) else location
    pos = F.instr(loc, ", ")
    return F.when(pos > 0, loc.substr(pos + 2, F.length(loc)))
