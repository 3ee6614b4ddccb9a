"""Latest readings, current conditions, recent trend and the forecast jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.levels import aqi_category_code, with_band
from airshed.functions.values import is_valid
from airshed.jobs.sql import CURRENT_READINGS, FEED_READINGS, valid
from airshed.ml.metrics import regression_scores
from airshed.operators import forecast as fc
from airshed.operators.cleaning import clean_readings
from airshed.operators.series import series_windows
from airshed.schema import DEFAULT_AS_OF, POLLUTANTS, WEATHER
from airshed.sources.feed import published_forecasts, readings_with_forecasts
from airshed.sources.tables import load_current_readings, read_table

LATEST_COLUMNS = ["station_id", "datetime", "recency", "aqi", *POLLUTANTS, *WEATHER, "data_quality", "ingest_seq"]


def latest_reading(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """Each station's k newest stored readings, raw and uncleaned."""
    out = fc.latest_rows(load_current_readings(spark, root), k)
    return out.select(*LATEST_COLUMNS).withColumn("recency", F.col("recency").cast("int"))


def current_conditions(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each station's latest cleaned reading with its AQI level and colour."""
    cleaned = clean_readings(load_current_readings(spark, root), as_of=as_of)
    latest = fc.latest_rows(cleaned, 1).withColumn("aqi_category_numeric", aqi_category_code("aqi"))
    out = with_band(latest, read_table(spark, root, "aqi_bands"))
    return out.select("station_id", "datetime", "aqi", "label", "color", "pm25", "pm10", "o3", "no2",
                      "temperature", "humidity")


def recent_trend(spark: SparkSession, root: str) -> DataFrame:
    """Average AQI step over each station's most recent readings."""
    return fc.recent_trend(load_current_readings(spark, root))


FORECAST_SCENARIO_COLUMNS = ["station_id", "day", "forecast_time", *fc.SCENARIO_COLUMNS, *fc.MOVING_COLUMNS]


def forecast_scenarios(spark: SparkSession, root: str, days: int = 3, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Feature rows for each forecast day per station, from its latest reading."""
    latest = fc.latest_rows(load_current_readings(spark, root), 1)
    out = fc.forecast_scenarios(latest, days=days, as_of=as_of)
    return out.select(*FORECAST_SCENARIO_COLUMNS).withColumn("day", F.col("day").cast("int"))


def forecast_adjust(spark: SparkSession, root: str, days: int = 3, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Three-day AQI forecast per station from the latest reading tilted by the recent trend."""
    cur = load_current_readings(spark, root)
    base = fc.persistence_base(fc.latest_rows(cur, 1), days)
    return fc.forecast_adjust(base, fc.recent_trend(cur), days=days, as_of=as_of)


def published_forecast_check(spark: SparkSession, root: str) -> DataFrame:
    """How well the feed's own daily PM2.5 forecasts matched what each station then measured, by days ahead."""
    readings = readings_with_forecasts(read_table(spark, root, "feed_payloads"), read_table(spark, root, "stations"))
    return fc.daily_forecast_errors(published_forecasts(readings), readings)


PUBLISHED_FORECAST_CHECK_SQL = f"""WITH {FEED_READINGS},
 m AS (SELECT station_id, CAST(datetime AS DATE) AS day,
   avg(TRY_CAST(json_extract_string(payload, '$.data.iaqi.pm25.v') AS DOUBLE)) AS measured FROM feed GROUP BY 1, 2),
 l AS (SELECT station_id, datetime, TRY_CAST(json_extract(payload, '$.data.forecast.daily.pm25') AS JSON[]) AS entries
   FROM feed),
 e AS (SELECT station_id, datetime, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM l),
 f AS (SELECT *, TRY_CAST(json_extract_string(entry, '$.day') AS DATE) AS day,
   TRY_CAST(json_extract_string(entry, '$.avg') AS DOUBLE) AS expected FROM e),
 d AS (SELECT station_id, day, CAST(day - CAST(datetime AS DATE) AS INTEGER) AS lead_days,
   arg_max(expected, (datetime, place)) AS expected FROM f WHERE expected IS NOT NULL GROUP BY 1, 2, 3)
SELECT station_id, lead_days, count(*) AS n, avg(expected - measured) AS bias, avg(abs(expected - measured)) AS mae,
  sqrt(avg((expected - measured) ** 2)) AS rmse
FROM d JOIN m USING (station_id, day) WHERE lead_days >= 1 AND measured IS NOT NULL GROUP BY 1, 2"""


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, MAE and R² per station of the previous-reading AQI predictor."""
    cur = load_current_readings(spark, root).select("station_id", "datetime", "aqi")
    pairs = series_windows(cur, lambda w: {"prediction": F.lag("aqi", 1).over(w)}, before=1)
    pairs = pairs.where(is_valid("aqi") & is_valid("prediction")).withColumnRenamed("aqi", "label")
    return regression_scores(pairs, ["station_id"])


LATEST_READING_SQL = f"""WITH {CURRENT_READINGS},
 r AS (SELECT *, CAST(row_number() OVER (PARTITION BY station_id ORDER BY datetime DESC) AS INTEGER) AS recency
       FROM cur)
SELECT {', '.join(LATEST_COLUMNS)} FROM r WHERE recency <= 1"""

RECENT_TREND_SQL = f"""WITH {CURRENT_READINGS},
 r AS (SELECT station_id, aqi, row_number() OVER (PARTITION BY station_id ORDER BY datetime DESC) AS rn,
   count(*) OVER (PARTITION BY station_id) AS n FROM cur),
 m AS (SELECT *, CASE WHEN n >= 24 THEN 24 WHEN n >= 3 THEN 3 ELSE n END AS m FROM r)
SELECT station_id, CAST(m AS INTEGER) AS m,
  CASE WHEN m < 3 THEN 0.0
       WHEN count(*) FILTER (WHERE aqi IS NULL OR NOT (isfinite(aqi) OR isinf(aqi))) > 0 THEN NULL
       ELSE (max(aqi) FILTER (WHERE rn = 1) - max(aqi) FILTER (WHERE rn = m)) / (m - 1) END AS trend
FROM m WHERE rn <= m GROUP BY station_id, m"""

REGRESSION_METRICS_SQL = f"""WITH {CURRENT_READINGS},
 p AS (SELECT station_id, {valid('aqi')} AS actual,
   {valid('lag(aqi) OVER (PARTITION BY station_id ORDER BY datetime)')} AS prediction FROM cur),
 q AS (SELECT * FROM p WHERE actual IS NOT NULL AND prediction IS NOT NULL)
SELECT station_id, count(*) AS n, sqrt(avg((actual - prediction) ^ 2)) AS rmse, avg(abs(actual - prediction)) AS mae,
  CASE WHEN var_pop(actual) > 0 THEN 1 - sum((actual - prediction) ^ 2) / (var_pop(actual) * count(*)) END AS r2
FROM q GROUP BY station_id"""

FORECAST_ADJUST_SQL = f"""WITH {CURRENT_READINGS},
 l AS (SELECT station_id, CASE WHEN isfinite(aqi) OR isinf(aqi) THEN aqi END AS base FROM (SELECT *,
   row_number() OVER (PARTITION BY station_id ORDER BY datetime DESC) AS rn FROM cur) x WHERE rn = 1),
 t AS ({RECENT_TREND_SQL.replace('WITH ' + CURRENT_READINGS + ',', 'WITH ' + CURRENT_READINGS + ',', 1)}),
 d AS (SELECT l.station_id, base, coalesce(t.trend, 0) AS trend, unnest([1, 2, 3]) AS day FROM l
   LEFT JOIN t USING (station_id)),
 a AS (SELECT station_id, CAST(day AS INTEGER) AS day, strftime(TIMESTAMP '{DEFAULT_AS_OF}' + day * INTERVAL 1 DAY,
   '%Y-%m-%d') AS date, CASE WHEN base IS NOT NULL THEN greatest(0, base + CASE WHEN day >= 2 AND abs(trend) > 0.1
   THEN trend * 24 * 0.3 * (day - 1) ELSE 0 END) END AS aqi FROM d)
SELECT *, CASE WHEN aqi IS NULL THEN NULL WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Moderate'
  WHEN aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN aqi <= 200 THEN 'Unhealthy'
  WHEN aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS category FROM a"""
