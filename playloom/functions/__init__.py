"""Column expressions shared by the operators: keys, time handling and JSON leaves."""

from playloom.functions.keys import artist_surrogate_key, play_surrogate_key, PLAY_COLUMNS
from playloom.functions.timefmt import (
    DISPLAY_TIME_FORMAT,
    LOCAL_OFFSET_HOURS,
    epoch_of_day,
    parse_display_time,
    shift_to_local,
    utc_day_of_epoch,
    weekday_label,
    is_daytime,
)

__all__ = [
    "artist_surrogate_key",
    "play_surrogate_key",
    "PLAY_COLUMNS",
    "DISPLAY_TIME_FORMAT",
    "LOCAL_OFFSET_HOURS",
    "epoch_of_day",
    "parse_display_time",
    "shift_to_local",
    "utc_day_of_epoch",
    "weekday_label",
    "is_daytime",
]
