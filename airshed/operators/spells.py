"""Runs of successive readings in a series, and the spells of unhealthy air among them."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.series import carry_name, series_windows
from airshed.schema import SERIES_KEY, TIME_COL

UNHEALTHY_ABOVE = 150.0
SPELL_GAP_HOURS = 3


def hours(n: int | Column) -> Column:
    return F.make_dt_interval(hours=F.lit(n))


def with_runs(rows: DataFrame, follows: Callable[[Window], Column], *, keys: Iterable[str] = (SERIES_KEY,),
              order: str = TIME_COL) -> DataFrame:
    """Add ``run``, the time at which a row's run began.

    ``follows(w)`` tells whether a row continues the run of the row before it; it may look one row back.
    """
    first = series_windows(rows, lambda w: {"_first": F.when(~F.coalesce(follows(w), F.lit(False)), F.col(order))},
                           keys=keys, order=order, before=1)
    begun = lambda w: F.last("_first", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return series_windows(first, lambda w: {"run": F.coalesce(begun(w), F.col(carry_name("_first")))}, keys=keys,
                          order=order, carry_last=["_first"]).drop("_first")


def unhealthy_spells(readings: DataFrame, *, keys: Iterable[str] = (SERIES_KEY,), above: float = UNHEALTHY_ABOVE,
                     gap_hours: int = SPELL_GAP_HOURS) -> DataFrame:
    """Each series' longest runs of readings above a limit: when they began and ended, their size and their peak.

    Readings without a plausible AQI neither extend nor break a spell. Neighbours lie at most ``gap_hours`` apart. The
    peak is the first reading with the highest AQI.
    """
    keys = list(keys)
    counted = readings.where("aqi > 0 and aqi < 500").select(*keys, TIME_COL, "aqi")

    def follows(w: Window) -> Column:
        near = F.lag(TIME_COL).over(w) >= F.col(TIME_COL) - hours(gap_hours)
        return (F.col("aqi") > above) & (F.lag("aqi").over(w) > above) & near

    bad = with_runs(counted, follows, keys=keys).where(F.col("aqi") > above)
    spells = bad.groupBy(*keys, F.col("run").alias("started_at")).agg(
        F.max(TIME_COL).alias("ended_at"), F.count("*").alias("reading_count"),
        F.min(F.struct((-F.col("aqi")).alias("low"), F.col(TIME_COL).alias("at"))).alias("_peak"))
    return spells.select(*keys, "started_at", "ended_at", "reading_count", (-F.col("_peak.low")).alias("peak_aqi"),
                         F.col("_peak.at").alias("peak_at"))
