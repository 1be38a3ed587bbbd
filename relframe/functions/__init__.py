"""Column helpers: time windows, LIKE patterns, epoch decoding and key sets."""

from .clock import (after_midnight, epoch_seconds, epoch_to_ntz, last_hour, last_hours, midnight,
                    ntz, parse_as_of, previous_day, same_day)
from .keys import key_frame
from .patterns import like, lower_like

__all__ = ["after_midnight", "epoch_seconds", "epoch_to_ntz", "key_frame", "last_hour",
           "last_hours", "like", "lower_like", "midnight", "ntz", "parse_as_of", "previous_day",
           "same_day"]
