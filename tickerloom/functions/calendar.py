"""Date and timestamp truncation, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: str = "bar_date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def floor_to_minutes(timestamp_col: str, minutes: int) -> Column:
    """Floor a timestamp to the start of its `minutes`-long tumbling window, aligned to midnight.

    `minutes` must divide a day evenly, and a projection can contain only one such window.
    `date_trunc` is avoided because it converts TIMESTAMP_NTZ values through the session time
    zone, shifting those that fall in a daylight saving gap.
    """
    return F.window(timestamp_col, f"{minutes} minutes")["start"]
