"""Feature jobs on the current feature table: lags, changes, calendar, levels and interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.calendar import calendar_columns
from airshed.functions.interactions import pollutant_columns
from airshed.functions.levels import with_band
from airshed.jobs.sql import CURRENT_READINGS, nn
from airshed.operators import features as feat
from airshed.operators.cleaning import clean_readings
from airshed.plans.feature_refresh import REVISION, create_value_features, refresh_features
from airshed.schema import POLLUTANTS
from airshed.session import store, work_dir
from airshed.sources.tables import current_readings, load_current_readings, read_table

KEY = ["station_id", "datetime"]


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Each measure's stored value 1-24 readings earlier in its station."""
    cur = load_current_readings(spark, root).select(*KEY, "aqi", *POLLUTANTS)
    out = feat.lag_features(cur)
    return out.select(*KEY, *[f"{c}_lag_{k}" for c, lags in feat.LAG_PLAN for k in lags])


def change_features(spark: SparkSession, root: str) -> DataFrame:
    """One- and two-reading differences and forward-filled fractional change per station."""
    cur = load_current_readings(spark, root).select(*KEY, "aqi", *POLLUTANTS)
    out = feat.change_features(cur)
    cols = [f"{c}_{s}" for c in feat.CHANGE_COLUMNS for s in ("diff_1", "diff_2", "pct_change")]
    return out.select(*KEY, *cols)


REFRESH_SINCE = "2025-01-30 00:00:00"


def features_refresh(spark: SparkSession, root: str, since: str = REFRESH_SINCE, output: str | None = None) -> DataFrame:
    """The lag and change features that readings ingested at or after ``since`` add or change.

    Features of the earlier readings are stored first; then only these rows are written into them.
    """
    readings = read_table(spark, root, "station_readings").select(*KEY, *feat.CHANGE_COLUMNS, "ingest_seq", "ingested_at")
    late = F.col("ingested_at") >= F.lit(since).cast("timestamp_ntz")
    table = create_value_features(spark, f"{output or work_dir(spark, 'features')}/value_features")
    stored = feat.value_features(current_readings(readings.where(~late)))
    table.upsert(stored.withColumn(REVISION, F.lit(0)), batch_id="revision-0")
    return refresh_features(table, current_readings(readings), readings.where(late))


CALENDAR_OUTPUT = ["hour", "day_of_week", "day_of_month", "month", "quarter", "year", "is_weekend",
                   "time_of_day", "time_of_day_numeric", "hour_sin", "hour_cos", "day_sin", "day_cos",
                   "month_sin", "month_cos", "is_rush_hour", "is_night"]


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts, buckets, cyclical encodings and hour flags of each reading's local time."""
    cur = load_current_readings(spark, root).select(*KEY)
    cols = calendar_columns("datetime")
    return cur.select(*KEY, *[cols[c].alias(c) for c in CALENDAR_OUTPUT])


def reading_levels(spark: SparkSession, root: str) -> DataFrame:
    """AQI category code, fractional band, and level name and colour from the band lookup."""
    cur = load_current_readings(spark, root).select(*KEY, "aqi")
    d = cur.withColumns(feat.reading_level_columns())
    d = with_band(d, read_table(spark, root, "aqi_bands"))
    return d.select(*KEY, "aqi", "aqi_category_numeric", "aqi_category", "label", "color")


WEATHER_OUTPUT = ["temp_humidity_interaction", "discomfort_index", "wind_pm25_interaction",
                  "pressure_temp_ratio", "heat_index", "dew_point_est"]


def weather_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Weather interaction, comfort, heat and estimated dew-point columns per reading."""
    cur = load_current_readings(spark, root)
    cols = feat.weather_interaction_columns()
    return cur.select(*KEY, *[cols[c].alias(c) for c in WEATHER_OUTPUT])


POLLUTANT_OUTPUT = ["pm25_pm10_ratio", "pm_total", "no2_o3_product", "pollutant_sum", "pollutant_mean",
                    "pollutant_std", "visibility_index", "respiratory_risk", "ozone_warning", "winter_smog_risk"]


def pollutant_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Pollutant ratios, row statistics across pollutants, health indices and alert flags."""
    cur = load_current_readings(spark, root)
    cols = pollutant_columns()
    cols["pm25_pm10_ratio"] = F.when(F.col("pm10") != -1, cols["pm25_pm10_ratio"])
    return cur.select(*KEY, *[cols[c].alias(c) for c in POLLUTANT_OUTPUT])


def features_engineer(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned readings with the full engineered feature set; incomplete rows removed."""
    cleaned = store(clean_readings(load_current_readings(spark, root)))
    return feat.engineer_features(cleaned)


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per station: cleaned rows in, complete engineered rows out, and how much the column set grew.

    One pass over the engineered rows: completeness is a row-local test
    counted per station, so nothing is engineered twice.
    """
    cleaned = store(clean_readings(load_current_readings(spark, root)))
    engineered = feat.engineer_features(cleaned, drop_incomplete=False)
    complete = feat.complete_row_condition(engineered)
    per_station = engineered.groupBy("station_id").agg(F.count(F.lit(1)).alias("rows_in"),
                                                      F.count_if(complete).alias("rows_out"))
    cols_in, cols_out = len(cleaned.columns), len(engineered.columns)
    return per_station.select(
        "station_id", "rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("rows_dropped"),
        F.round(F.try_divide(100.0 * (F.col("rows_in") - F.col("rows_out")), F.col("rows_in")), 2)
        .alias("pct_dropped"),
        F.lit(cols_in).alias("columns_in"), F.lit(cols_out).alias("columns_out"),
        F.lit(cols_out - cols_in).alias("features_added"),
        F.lit(round(100.0 * (cols_out - cols_in) / cols_in, 2)).alias("growth_pct"))


def rolling_features(spark: SparkSession, root: str) -> DataFrame:
    """Mean, deviation, minimum and maximum over each station's last readings."""
    rolled = feat.rolling_features(load_current_readings(spark, root))
    return rolled.select("station_id", "datetime", *feat.feature_families()["rolling"])


def feature_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every column that feature engineering adds to the stored readings, with its one family."""
    columns = feat.engineer_features(load_current_readings(spark, root), drop_incomplete=False).columns
    rows = [(c, family) for family, names in feat.feature_families().items() for c in names if c in columns]
    return spark.createDataFrame(rows, "feature string, family string")


def _lag_sql() -> str:
    cols = ",\n  ".join(f"lag({c}, {k}) OVER w AS {c}_lag_{k}" for c, lags in feat.LAG_PLAN for k in lags)
    return (f"WITH {CURRENT_READINGS}\nSELECT station_id, datetime,\n  {cols}\nFROM cur\n"
            "WINDOW w AS (PARTITION BY station_id ORDER BY datetime)")


def _change_sql() -> str:
    inner = ", ".join(f"{nn(c)} AS v_{c}" for c in feat.CHANGE_COLUMNS)
    fills = ", ".join(
        f"last_value(v_{c} IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY datetime "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f_{c}"
        for c in feat.CHANGE_COLUMNS)
    outs = []
    for c in feat.CHANGE_COLUMNS:
        outs += [f"v_{c} - lag(v_{c}, 1) OVER w AS {c}_diff_1", f"v_{c} - lag(v_{c}, 2) OVER w AS {c}_diff_2",
                 f"CASE WHEN lag(f_{c}, 1) OVER w <> 0 THEN f_{c} / lag(f_{c}, 1) OVER w - 1 END AS {c}_pct_change"]
    return (f"WITH {CURRENT_READINGS},\n v AS (SELECT station_id, datetime, {inner} FROM cur),\n"
            f" f AS (SELECT *, {fills} FROM v)\n"
            f"SELECT station_id, datetime, {', '.join(outs)} FROM f\n"
            "WINDOW w AS (PARTITION BY station_id ORDER BY datetime)")


LAG_FEATURES_SQL = _lag_sql()
CHANGE_FEATURES_SQL = _change_sql()


def _refresh_sql() -> str:
    earlier = f"FROM (SELECT * FROM station_readings WHERE ingested_at < TIMESTAMP '{REFRESH_SINCE}')"
    lag, change = (s.replace("FROM station_readings", earlier) for s in (LAG_FEATURES_SQL, CHANGE_FEATURES_SQL))
    differs = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in feat.VALUE_FEATURES)
    return (f"WITH a AS (SELECT * FROM ({LAG_FEATURES_SQL}) JOIN ({CHANGE_FEATURES_SQL}) USING (station_id, datetime)),\n"
            f" b AS (SELECT * FROM ({lag}) JOIN ({change}) USING (station_id, datetime))\n"
            "SELECT a.station_id, a.datetime, CASE WHEN b.station_id IS NULL THEN 'new' ELSE 'changed' END AS change, "
            f"{', '.join(f'a.{c}' for c in feat.VALUE_FEATURES)}\n"
            f"FROM a LEFT JOIN b USING (station_id, datetime) WHERE b.station_id IS NULL OR {differs}")


FEATURES_REFRESH_SQL = _refresh_sql()

CALENDAR_FEATURES_SQL = f"""WITH {CURRENT_READINGS}
SELECT station_id, datetime, CAST(hour(datetime) AS INTEGER) AS hour,
  CAST(isodow(datetime) - 1 AS INTEGER) AS day_of_week, CAST(day(datetime) AS INTEGER) AS day_of_month,
  CAST(month(datetime) AS INTEGER) AS month, CAST(quarter(datetime) AS INTEGER) AS quarter,
  CAST(year(datetime) AS INTEGER) AS year, CAST(isodow(datetime) >= 6 AS INTEGER) AS is_weekend,
  CASE WHEN hour(datetime) <= 6 THEN 'Night' WHEN hour(datetime) <= 12 THEN 'Morning'
       WHEN hour(datetime) <= 18 THEN 'Afternoon' ELSE 'Evening' END AS time_of_day,
  CAST(CASE WHEN hour(datetime) <= 6 THEN 0 WHEN hour(datetime) <= 12 THEN 1
       WHEN hour(datetime) <= 18 THEN 2 ELSE 3 END AS INTEGER) AS time_of_day_numeric,
  sin(2 * pi() * hour(datetime) / 24) AS hour_sin, cos(2 * pi() * hour(datetime) / 24) AS hour_cos,
  sin(2 * pi() * (isodow(datetime) - 1) / 7) AS day_sin, cos(2 * pi() * (isodow(datetime) - 1) / 7) AS day_cos,
  sin(2 * pi() * month(datetime) / 12) AS month_sin, cos(2 * pi() * month(datetime) / 12) AS month_cos,
  CAST(hour(datetime) BETWEEN 7 AND 9 OR hour(datetime) BETWEEN 17 AND 19 AS INTEGER) AS is_rush_hour,
  CAST(hour(datetime) >= 22 OR hour(datetime) <= 5 AS INTEGER) AS is_night
FROM cur"""

READING_LEVELS_SQL = f"""WITH {CURRENT_READINGS},
 c AS (SELECT station_id, datetime, aqi,
   CAST(CASE WHEN {nn('aqi')} IS NULL OR aqi = -1 THEN 0 WHEN aqi <= 50 THEN 1 WHEN aqi <= 100 THEN 2
        WHEN aqi <= 150 THEN 3 WHEN aqi <= 200 THEN 4 WHEN aqi <= 300 THEN 5 ELSE 6 END AS BIGINT)
     AS aqi_category_numeric,
   CASE WHEN {nn('aqi')} IS NULL OR aqi <= 0 OR aqi > 500 THEN NULL WHEN aqi <= 50 THEN 0.0
        WHEN aqi <= 100 THEN 1.0 WHEN aqi <= 150 THEN 2.0 WHEN aqi <= 200 THEN 3.0 WHEN aqi <= 300 THEN 4.0
        ELSE 5.0 END AS aqi_category
   FROM cur)
SELECT c.*, b.label, b.color FROM c LEFT JOIN aqi_bands b ON b.code = c.aqi_category_numeric"""

WEATHER_INTERACTIONS_SQL = f"""WITH {CURRENT_READINGS},
 v AS (SELECT station_id, datetime, {nn('temperature')} AS t, {nn('humidity')} AS rh, {nn('pressure')} AS p,
   {nn('wind_speed')} AS w, {nn('pm25')} AS pm25 FROM cur)
SELECT station_id, datetime, t * rh AS temp_humidity_interaction,
  t - (0.55 - 0.0055 * rh) * (t - 14.5) AS discomfort_index, w * pm25 AS wind_pm25_interaction,
  CASE WHEN t + 273.15 <> 0 THEN p / (t + 273.15) END AS pressure_temp_ratio, t + 0.5 * rh AS heat_index,
  CASE WHEN t > 0 AND rh > 0 THEN t - (100 - rh) / 5 ELSE -1 END AS dew_point_est
FROM v"""

POLLUTANT_INTERACTIONS_SQL = f"""WITH {CURRENT_READINGS},
 v AS (SELECT station_id, datetime, {nn('pm25')} AS pm25, {nn('pm10')} AS pm10, {nn('o3')} AS o3,
   {nn('no2')} AS no2, {nn('so2')} AS so2, {nn('co')} AS co, {nn('temperature')} AS t FROM cur),
 l AS (SELECT *, list_filter([pm25, pm10, o3, no2, so2, co], lambda x: x IS NOT NULL) AS vals FROM v)
SELECT station_id, datetime,
  CASE WHEN pm10 <> -1 THEN pm25 / (pm10 + 1) END AS pm25_pm10_ratio, pm25 + pm10 AS pm_total,
  no2 * o3 AS no2_o3_product, coalesce(list_sum(vals), 0) AS pollutant_sum,
  CASE WHEN len(vals) > 0 THEN list_avg(vals) END AS pollutant_mean,
  CASE WHEN len(vals) > 1 THEN list_aggregate(vals, 'stddev_samp') END AS pollutant_std,
  exp(-0.01 * pm25) AS visibility_index, 0.5 * pm25 + 0.3 * pm10 + 0.1 * no2 + 0.1 * so2 AS respiratory_risk,
  CAST(coalesce(o3 > 100, false) AS INTEGER) AS ozone_warning,
  CAST(coalesce(t < 10 AND pm25 > 50, false) AS INTEGER) AS winter_smog_risk
FROM l"""
