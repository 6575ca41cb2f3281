"""Column expressions used across the jobs; all are native Spark expressions."""

from dimlake.functions.keys import play_id, region_of
from dimlake.functions.ordering import nulls_last_key
from dimlake.functions.timeparts import (
    calendar_parts,
    epoch_to_date,
    epoch_to_timestamp,
    season_of,
    time_of_day,
    utc_wall_clock,
)

__all__ = [
    "calendar_parts",
    "epoch_to_date",
    "epoch_to_timestamp",
    "nulls_last_key",
    "play_id",
    "region_of",
    "season_of",
    "time_of_day",
    "utc_wall_clock",
]
