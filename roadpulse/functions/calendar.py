"""Calendar features for wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3_600
SATURDAY = 5

# Start hours of time slots 1 to 7.
SLOT_START_HOURS = (0, 6, 9, 12, 15, 18, 21)


def hour_of_day(time: Column) -> Column:
    return F.hour(time)


def day_of_week(time: Column) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(time)


def month_of_year(time: Column) -> Column:
    return F.month(time)


def is_weekend(day: Column) -> Column:
    """Return 1 for Saturday or Sunday and 0 otherwise, including when ``day`` is null."""
    return F.when(day >= SATURDAY, 1).otherwise(0)


def time_slot(hour: Column) -> Column:
    """Bucket ``hour`` into a time slot from 1 to 7. Null and out-of-range hours map to the last slot."""
    last_slot = len(SLOT_START_HOURS)
    slot = F.when(hour < SLOT_START_HOURS[0], last_slot)
    for slot_number, next_start in enumerate(SLOT_START_HOURS[1:], start=1):
        slot = slot.when(hour < next_start, slot_number)
    return slot.otherwise(last_slot)


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which depends on the session time zone and DST."""
    parts = (F.year(time), F.month(time), F.dayofmonth(time), F.hour(time))
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))


def hours(num_hours: Column) -> Column:
    """Return an interval of ``num_hours`` wall-clock hours."""
    return F.make_dt_interval(hours=num_hours.cast("int"))


def whole_seconds(interval: Column) -> Column:
    """Convert an interval to whole seconds."""
    return interval.cast("bigint")


def epoch_seconds(time: Column) -> Column:
    """Return the wall-clock seconds since 1970-01-01."""
    return whole_seconds(time - F.lit("1970-01-01").cast("timestamp_ntz"))


def cycle_sin(position: Column, period: int) -> Column:
    return _snap_to_zero(F.sin(position * (2 * math.pi) / period))


def cycle_cos(position: Column, period: int) -> Column:
    return _snap_to_zero(F.cos(position * (2 * math.pi) / period))


def _snap_to_zero(value: Column) -> Column:
    # In floating point sin(pi) is about 1e-16, so a tree model could otherwise split it from sin(0).
    return F.when(F.abs(value) < 1e-12, 0.0).otherwise(value)
