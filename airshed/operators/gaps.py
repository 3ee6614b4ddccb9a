"""Missing hours of a series, and which of them other sources could fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.series import carry_name, series_windows
from airshed.operators.spells import hours
from airshed.schema import SERIES_KEY, TIME_COL

K = SERIES_KEY


def hours_found(times: dict[str, DataFrame], stations: DataFrame, as_of: str) -> DataFrame:
    """One row per station and clock hour in which any source has a time, with a flag for each source.

    Times before a station was commissioned or after ``as_of`` do not count, nor do unknown stations.
    """
    rows = None
    for source in times:
        flags = [F.lit(other == source).alias(other) for other in times]
        part = times[source].select(K, F.col(TIME_COL).cast("timestamp_ntz").alias(TIME_COL), *flags)
        rows = part if rows is None else rows.unionByName(part)
    known = stations.select(K, F.col("commissioned_at").alias("_from"))
    valid = rows.join(known, K).where(F.col(TIME_COL).between(F.col("_from"), F.lit(as_of).cast("timestamp_ntz")))
    hour = F.date_trunc("hour", TIME_COL).cast("timestamp_ntz").alias("hour")
    return valid.groupBy(K, hour).agg(*[F.bool_or(source).alias(source) for source in times])


def gaps(found: DataFrame, stored: str, others: list[str]) -> DataFrame:
    """Each station's longest runs of hours without a stored time, from its first to its last hour in any source.

    ``found`` comes from hours_found(). Counts the hours of a gap that each other source has (``<source>_hours``), and
    those that any of them has (``recoverable_hours``).
    """
    marked = found.withColumn("_stored", F.when(F.col(stored), F.col("hour")))
    begun = lambda w: F.last("_stored", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    after = series_windows(marked, lambda w: {"_after": F.coalesce(begun(w), F.col(carry_name("_stored")))},
                           keys=[K], order="hour", carry_last=["_stored"])
    # A group is a stored hour with all hours up to the next one; the hours before the first stored one form their own.
    missing = ~F.col(stored)
    groups = after.groupBy(K, "_after").agg(
        F.min("hour").alias("_first"), F.max("hour").alias("_last"),
        *[F.count_if(missing & F.col(o)).alias(f"{o}_hours") for o in others],
        F.count_if(missing).alias("recoverable_hours"))
    groups = groups.withColumn("_from", F.coalesce(F.col("_after") + hours(1), F.col("_first")))
    ends = series_windows(groups, lambda w: {"_next": F.lead("_after").over(w)}, keys=[K], order="_from", after=1)
    ends = ends.withColumn("gap_end", F.coalesce(F.col("_next") - hours(1), F.col("_last")))
    size = F.timestamp_diff("HOUR", F.col("_from"), F.col("gap_end")) + 1
    return ends.withColumn("missing_hours", size).where("missing_hours > 0").select(
        K, F.col("_from").alias("gap_start"), "gap_end", "missing_hours", *[f"{o}_hours" for o in others],
        "recoverable_hours")
