"""Display helpers for reports: forecast times, rounding and default ranges."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedcast.feeds import FORECAST_HORIZON_SECONDS, LOCAL_TIME_ZONE
from feedcast.functions.calendar import local_wall_clock
from feedcast.functions.numbers import numeric_text

FORECAST_TIME_FORMAT = "yyyy/MM/dd HH:mm"


def forecast_time(observed: Column, horizon: int = FORECAST_HORIZON_SECONDS, zone: str = LOCAL_TIME_ZONE) -> Column:
    """Local time the forecast of a reading refers to, as ``yyyy/MM/dd HH:mm``."""
    return F.date_format(local_wall_clock(observed + F.lit(horizon), zone), FORECAST_TIME_FORMAT)


def as_number(text: Column) -> Column:
    """Text read as a decimal number; null when it is not one."""
    return numeric_text(text).try_cast("double")


def round_half_up(x: Column, digits: int = 0) -> Column:
    """Round halves toward +infinity: ``floor(x * 10^d + 0.5) / 10^d``."""
    if digits == 0:
        return F.floor(x + F.lit(0.5))
    scale = float(10 ** digits)
    # floor() yields a 64-bit integer, so NaN is carried through explicitly.
    return F.when(F.isnan(x), x).otherwise(F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale))


def local_midnight_epoch(day: dt.date, zone: str = LOCAL_TIME_ZONE) -> int:
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(zone)).timestamp())


def default_report_range(today: dt.date | str | None = None, zone: str = LOCAL_TIME_ZONE) -> tuple[int, int]:
    """Local midnight seven days before ``today`` through local midnight yesterday."""
    if today is None:
        today = dt.datetime.now(ZoneInfo(zone)).date()
    elif isinstance(today, str):
        today = dt.date.fromisoformat(today)
    start = local_midnight_epoch(today - dt.timedelta(days=7), zone)
    end = local_midnight_epoch(today - dt.timedelta(days=1), zone)
    return start, end


def check_range(start: int, end: int) -> None:
    if start > end:
        raise ValueError(f"report range starts at {start}, after its end {end}")
