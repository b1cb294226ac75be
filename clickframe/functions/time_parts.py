"""Hour, minute and minute-of-day parts of an impression timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def time_parts(ts: Column | str) -> dict[str, Column]:
    """Hour 0-23, minute 0-59 and minute of day 0-1439 of a timestamp, as written.

    On ``timestamp_ntz`` input no time-zone shift happens; seconds are ignored and a
    null timestamp gives nulls.
    """
    if isinstance(ts, str):
        ts = F.col(ts)
    hour = F.hour(ts)
    minute = F.minute(ts)
    return {"hour_of_day": hour, "minute_of_hour": minute, "hour_min": hour * 60 + minute}


def add_time_parts(df: DataFrame, ts: str = "datetime") -> DataFrame:
    return df.withColumns(time_parts(ts))
