"""Calendar parts of epoch-millisecond instants, always in UTC.

The log stores play instants as epoch milliseconds.  Converting through a
``TIMESTAMP`` would make every calendar part depend on the session time zone,
so the instant is turned into its UTC wall-clock time as a zone-free
``TIMESTAMP_NTZ`` by plain arithmetic, and every part is read from that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_TEXT = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ms: Column | str) -> Column:
    """Epoch milliseconds -> UTC wall-clock ``TIMESTAMP_NTZ`` (NULL stays NULL)."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.lit(_EPOCH_TEXT).cast("timestamp_ntz"))


def epoch_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds -> ``TIMESTAMP`` instant."""
    return F.timestamp_millis(_col(ms))


def epoch_to_date(ms: Column | str) -> Column:
    """Epoch milliseconds -> the UTC calendar date."""
    return F.to_date(utc_wall_clock(ms))


def time_of_day(ms: Column | str) -> Column:
    """Clock time of the instant in UTC, ``HH:mm:ss`` on a 24-hour clock."""
    # From the text: formatting would pass through the session's time zone.
    return F.substring(utc_wall_clock(ms).cast("string"), 12, 8)


def calendar_parts(ms: Column | str) -> dict[str, Column]:
    """The time-dimension breakdown of an epoch-millisecond instant.

    ``day`` is the day of the week (Sunday = 1) and ``week`` the ISO-8601
    week, while ``year`` is the calendar year, so 2018-12-31 is week 1 of
    year 2018.
    """
    t = utc_wall_clock(ms)
    return {
        "hour": F.hour(t),
        "day": F.dayofweek(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
        "weekday": F.date_format(t, "E"),
        "day_of_month": F.dayofmonth(t),
        "time_of_day": time_of_day(ms),
    }


def season_of(month: Column) -> Column:
    """Three-month seasons: 0 Dec-Feb, 1 Mar-May, 2 Jun-Aug, 3 Sep-Nov."""
    return F.floor(F.pmod(month, F.lit(12)) / F.lit(3)).cast("int")


def hour_block(hour: Column, hours: int = 6) -> Column:
    """Hour of day in blocks of ``hours`` from midnight (0 = 00-05 for 6)."""
    return F.floor(hour / F.lit(hours)).cast("int")
