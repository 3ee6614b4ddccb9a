"""Calendar parts, time-of-day buckets, cyclical encodings and hour flags."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.functions.values import col_

# Names of the four time-of-day buckets, by bucket number.
TIME_OF_DAY_NAMES = ["Night", "Morning", "Afternoon", "Evening"]
# English weekday names, Monday first.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def day_of_week(ts: str | Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(col_(ts)).cast("int")


def time_of_day_bucket(hour: Column) -> Column:
    """0 for hours 0-6, 1 for 7-12, 2 for 13-18, 3 for 19-23."""
    return (F.when(hour <= 6, 0).when(hour <= 12, 1).when(hour <= 18, 2)
            .otherwise(3).cast("int"))


def time_of_day_name(bucket: Column) -> Column:
    expr = F.when(bucket == 0, F.lit(TIME_OF_DAY_NAMES[0]))
    for i, name in enumerate(TIME_OF_DAY_NAMES[1:], start=1):
        expr = expr.when(bucket == i, F.lit(name))
    return expr


def weekday_name(index: Column) -> Column:
    expr = F.when(index == 0, F.lit(WEEKDAY_NAMES[0]))
    for i, name in enumerate(WEEKDAY_NAMES[1:], start=1):
        expr = expr.when(index == i, F.lit(name))
    return expr


def cyclical(value: Column, period: float, prefix: str) -> dict[str, Column]:
    angle = value * F.lit(2.0 * math.pi / period)
    return {f"{prefix}_sin": F.sin(angle), f"{prefix}_cos": F.cos(angle)}


def hour_flags(hour: Column) -> dict[str, Column]:
    """Rush hour is 7-9 and 17-19; night is 22-23 and 0-5."""
    return {
        "is_rush_hour": (hour.between(7, 9) | hour.between(17, 19)).cast("int"),
        "is_night": ((hour >= 22) | (hour <= 5)).cast("int"),
    }


def moving_calendar(ts: str | Column) -> dict[str, Column]:
    """The calendar features that change when a row is moved to another time."""
    t = col_(ts)
    hour = F.hour(t)
    dow = day_of_week(t)
    out = {}
    out.update(cyclical(hour, 24.0, "hour"))
    out.update(cyclical(dow, 7.0, "day"))
    out.update(cyclical(F.month(t), 12.0, "month"))
    out.update(hour_flags(hour))
    out["is_weekend"] = (dow >= 5).cast("int")
    return out


def calendar_columns(ts: str | Column) -> dict[str, Column]:
    """All calendar features of a naive local time, with no zone shift."""
    t = col_(ts)
    hour = F.hour(t).cast("int")
    dow = day_of_week(t)
    bucket = time_of_day_bucket(hour)
    out = {
        "hour": hour,
        "day_of_week": dow,
        "day_of_month": F.dayofmonth(t).cast("int"),
        "month": F.month(t).cast("int"),
        "quarter": F.quarter(t).cast("int"),
        "year": F.year(t).cast("int"),
        "is_weekend": (dow >= 5).cast("int"),
        "time_of_day": time_of_day_name(bucket),
        "time_of_day_numeric": bucket,
    }
    out.update(cyclical(hour, 24.0, "hour"))
    out.update(cyclical(dow, 7.0, "day"))
    out.update(cyclical(F.month(t), 12.0, "month"))
    out.update(hour_flags(hour))
    return out
