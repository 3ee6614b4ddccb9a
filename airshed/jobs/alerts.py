"""Spells of unhealthy air, kept up to date from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.levels import aqi_category_code, with_band
from airshed.jobs.sql import FEED_READINGS
from airshed.session import work_dir
from airshed.sources.tables import read_table, table_path
from airshed.streaming.air_alerts import alerts_at, run_alert_stream


def unhealthy_air_alerts(spark: SparkSession, root: str, output: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Each station's spells of unhealthy air in the feed, with their start, end and peak."""
    alerts = alerts_at(run_alert_stream(spark, table_path(root, "feed_payloads"), read_table(spark, root, "stations"),
                                        output or work_dir(spark, "air-alerts"), max_files_per_trigger))
    labelled = with_band(alerts.withColumn("_code", aqi_category_code("peak_aqi")), read_table(spark, root, "aqi_bands"),
                         code_col="_code", label="peak_label", color=None)
    return labelled.select("station_id", "started_at", "ended_at", "reading_count", "peak_aqi", "peak_at", "peak_label")


UNHEALTHY_AIR_ALERTS_SQL = f"""WITH {FEED_READINGS},
 p AS (SELECT *, lag(aqi) OVER w AS before, lag(datetime) OVER w AS before_at FROM feed WHERE aqi > 0 AND aqi < 500
   WINDOW w AS (PARTITION BY station_id ORDER BY datetime)),
 n AS (SELECT *, sum(CASE WHEN before > 150 AND before_at >= datetime - INTERVAL 3 HOUR THEN 0 ELSE 1 END) OVER (
   PARTITION BY station_id ORDER BY datetime) AS run FROM p WHERE aqi > 150),
 s AS (SELECT station_id, min(datetime) AS started_at, max(datetime) AS ended_at, count(*) AS reading_count,
   max(aqi) AS peak_aqi, arg_min(datetime, (-aqi, datetime)) AS peak_at FROM n GROUP BY station_id, run)
SELECT s.*, b.label AS peak_label FROM s
JOIN aqi_bands b ON b.code = CASE WHEN peak_aqi <= 200 THEN 4 WHEN peak_aqi <= 300 THEN 5 ELSE 6 END"""
