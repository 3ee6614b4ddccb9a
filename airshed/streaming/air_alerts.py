"""Keep a table of unhealthy-air spells up to date while feed messages arrive.

A message counts at its own time, so a late one may join, split, extend or remove spells that are already published.
After each micro-batch the stretches of time around its readings are judged again, together with the published spells
that they touch. Only spells that changed are written; those that are gone are marked as removed. Everything a batch
writes lies under its own id and follows from earlier batches alone, so a batch that is run again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.operators.spells import SPELL_GAP_HOURS, hours, unhealthy_spells, with_runs
from airshed.schema import SERIES_KEY, TIME_COL
from airshed.session import cut_lineage
from airshed.sources.feature_table import BATCH, MONTH, FeatureTable
from airshed.streaming.feed_stream import run_feed_stream

K = SERIES_KEY
SPELL = ["ended_at", "reading_count", "peak_aqi", "peak_at"]
ALERT_SCHEMA = (f"{K} long, started_at timestamp_ntz, ended_at timestamp_ntz, reading_count long, peak_aqi double, "
                "peak_at timestamp_ntz, removed boolean, revision string")


def create_alert_table(spark: SparkSession, path: str) -> FeatureTable:
    schema = spark.createDataFrame([], ALERT_SCHEMA).schema
    return FeatureTable(spark, path).create(schema, key=[K, "started_at"], event_time="started_at", order=["revision"],
                                            name="air_alerts", description="Spells of unhealthy air")


def alerts_at(table: FeatureTable, before: str | None = None) -> DataFrame:
    """The spells that stand now, or did before a batch."""
    log = table.read_log()
    return table.latest_of(log if before is None else log.where(F.col(BATCH) < before)).where("not removed")


def touched_stretches(times: DataFrame, spells: DataFrame, gap_hours: int) -> tuple[DataFrame, DataFrame]:
    """Stretches (low, high) in which spells may have changed, and the published spells that lie in them.

    ``times`` are the times of new or corrected readings. A reading reaches as far as a spell's neighbours may lie apart.
    """
    close = lambda w: F.lag(TIME_COL).over(w) >= F.col(TIME_COL) - hours(2 * gap_hours)
    reached = with_runs(times, close).groupBy(K, "run").agg(F.max(TIME_COL).alias("_last")).select(
        K, (F.col("run") - hours(gap_hours)).alias("low"), (F.col("_last") + hours(gap_hours)).alias("high"),
        F.lit(None).cast("timestamp_ntz").alias("started_at"))
    both = reached.unionByName(spells.select(K, F.col("started_at").alias("low"), F.col("ended_at").alias("high"),
                                             "started_at"))
    # Rows per station are bounded by the time it spans, not by its readings.
    w = Window.partitionBy(K).orderBy("low", "high")
    ahead = F.max("high").over(w.rowsBetween(Window.unboundedPreceding, -1))
    joined = both.withColumn("_new", F.when(ahead >= F.col("low"), 0).otherwise(1)).withColumn(
        "stretch", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    stretches = joined.groupBy(K, "stretch").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.bool_or(
        F.col("started_at").isNull()).alias("_touched")).where("_touched").drop("_touched")
    inside = joined.where("started_at is not null").join(stretches.select(K, "stretch"), [K, "stretch"])
    return stretches, inside.select(K, "started_at")


def readings_in(table: FeatureTable, stretches: DataFrame) -> DataFrame:
    """The table's current readings within stretches, reading only the months that these touch."""
    days = stretches.withColumn("_day", F.explode(F.expr("sequence(to_date(low), to_date(high))"))) \
        .withColumn(MONTH, F.date_format("_day", "yyyy-MM"))
    rows = table.read_log().withColumn("_day", F.to_date(TIME_COL)).join(days, [K, "_day", MONTH])
    kept = rows.where(F.col(TIME_COL).between(F.col("low"), F.col("high")))
    places = kept.select(K, TIME_COL, "stretch").distinct()
    return table.latest_of(kept).join(places, [K, TIME_COL])


def update_alerts(readings: FeatureTable, alerts: FeatureTable, batch: str, gap_hours: int = SPELL_GAP_HOURS) -> None:
    """Bring the alerts in line with the readings that a batch added."""
    times = readings.read_log().where(F.col(BATCH) == batch).select(K, TIME_COL).distinct()
    published = cut_lineage(alerts_at(alerts, before=batch))
    stretches, inside = touched_stretches(times, published, gap_hours)
    stretches = cut_lineage(stretches)
    spells = unhealthy_spells(readings_in(readings, stretches), keys=[K, "stretch"], gap_hours=gap_hours)
    spells = cut_lineage(spells.select(K, "started_at", *SPELL))
    changed = spells.join(published, [K, "started_at", *SPELL], "left_anti").withColumn("removed", F.lit(False))
    gone = published.join(inside, [K, "started_at"], "left_semi").join(spells, [K, "started_at"], "left_anti")
    alerts.upsert(changed.unionByName(gone.select(*changed.columns[:-1], F.lit(True).alias("removed")))
                  .withColumn("revision", F.lit(batch)), batch_id=batch)


def run_alert_stream(spark: SparkSession, landing_path: str, stations: DataFrame, output: str,
                     max_files_per_trigger: int | None = None) -> FeatureTable:
    """Process all available feed messages, then stop; returns the table of alerts. Safe to run again after a stop."""
    alerts = create_alert_table(spark, f"{output}/alerts")
    run_feed_stream(spark, landing_path, stations, f"{output}/table", f"{output}/dead_letters", f"{output}/checkpoint",
                    max_files_per_trigger, after_batch=lambda table, batch: update_alerts(table, alerts, batch))
    return alerts
