"""Calendar features from epoch seconds.

Models see the local hour, minute and weekday as categories, so they are
unpadded decimal text ("7", not "07"), and weekdays count from Sunday = 1.
The conversion to local time follows daylight saving and does not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcast.feeds import LOCAL_TIME_ZONE


# Epoch seconds of the years 1 to 9999, which timestamps can hold.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def _possible(seconds: Column) -> Column:
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)


def event_time(seconds: Column) -> Column:
    """The instant ``seconds`` after the epoch, as a timestamp; null beyond the years 1 to 9999."""
    return F.timestamp_seconds(_possible(seconds))


def utc_wall_clock(seconds: Column) -> Column:
    """UTC wall-clock time (timestamp without zone) of an epoch instant.

    Plain zone-free arithmetic on the epoch, so the session time zone plays no part. Null
    beyond the years 1 to 9999.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", _possible(seconds), epoch)


def local_wall_clock(seconds: Column, zone: str = LOCAL_TIME_ZONE) -> Column:
    """Local wall-clock time (timestamp without zone) of an epoch instant."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(seconds))


def calendar_features(df: DataFrame, time_col: str = "timestamp", zone: str = LOCAL_TIME_ZONE) -> DataFrame:
    """Add ``event_time`` and text ``hour``, ``minute`` and ``day_of_week``.

    Existing columns of those names are replaced.
    """
    local = local_wall_clock(F.col(time_col), zone=zone)
    return df.withColumns(
        {
            "event_time": event_time(F.col(time_col)),
            "hour": F.hour(local).cast("string"),
            "minute": F.minute(local).cast("string"),
            "day_of_week": F.dayofweek(local).cast("string"),
        }
    )
