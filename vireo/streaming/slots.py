"""Sliding windows as sums over short time slots.

Windows are 120 s long and start every 2 s, aligned to the epoch.  Streams keep
one row per 2-second slot; a window is the 60 slots from its start on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_SECONDS, SLOTS_PER_WINDOW = 2, 60


def time_slot(time_col: str) -> Column:
    """Number of the slot a timestamp lies in."""
    return F.floor(F.unix_micros(F.col(time_col)) / F.lit(SLOT_SECONDS * 1_000_000)).cast("bigint")


def window_bounds() -> list[Column]:
    """window_start and window_end of the window that begins with ``slot``."""
    start = F.col("slot") * SLOT_SECONDS
    return [F.timestamp_seconds(start).alias("window_start"),
            F.timestamp_seconds(start + SLOT_SECONDS * SLOTS_PER_WINDOW).alias("window_end")]
