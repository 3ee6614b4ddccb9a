"""Cleaning jobs: the ten-step cleaning, each filter on its own, the audit and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.values import is_present, nan_to_null
from airshed.jobs.sql import CURRENT_READINGS, nn
from airshed.operators import cleaning as cl
from airshed.schema import DEFAULT_AS_OF, POLLUTANTS, WEATHER
from airshed.sources.tables import load_current_readings

KEY = ["station_id", "datetime"]


def readings_clean(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each station's current readings after the ten ordered cleaning steps and smoothing."""
    return cl.clean_readings(load_current_readings(spark, root), as_of=as_of)


def iqr_outlier_filter(spark: SparkSession, root: str, column: str = "pm25", multiplier: float = 1.5) -> DataFrame:
    """Readings inside their station's interpolated quartile fences for one measure."""
    return cl.iqr_filter(load_current_readings(spark, root), column, multiplier)


def zscore_outlier_filter(spark: SparkSession, root: str, column: str = "pm25", threshold: float = 3.0) -> DataFrame:
    """Readings within three population deviations of the station mean (stations over 30 rows)."""
    return cl.zscore_filter(load_current_readings(spark, root), column, threshold)


DOMAIN_OUTPUT = ["pm25", "pm10", "co", "no2", "o3", "so2", "temperature", "humidity", "pressure", "wind_speed"]


def domain_range_filter(spark: SparkSession, root: str, temperature_bound: bool = True) -> DataFrame:
    """Readings whose pollutant and weather values are all present and plausible."""
    cur = load_current_readings(spark, root)
    return cl.domain_range_filter(cur, temperature_bound).select(*KEY, *DOMAIN_OUTPUT)


def ratio_band_filter(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose PM2.5-to-AQI ratio lies in the station's 5th-95th percentile band."""
    return cl.ratio_band_filter(load_current_readings(spark, root)).select(*KEY, "aqi", "pm25", "ratio")


def median_smooth(spark: SparkSession, root: str) -> DataFrame:
    """Pollutants replaced by the centred three-reading median, raw values alongside."""
    cur = load_current_readings(spark, root).select(*KEY, *POLLUTANTS)
    out = cl.median_smooth(cur)
    return out.select(*KEY, *POLLUTANTS, *[f"{p}_raw" for p in POLLUTANTS])


def cleaning_audit(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows in, out and filled per station and cleaning step, with the retention grade."""
    return cl.cleaning_audit(load_current_readings(spark, root), as_of=as_of)


SUMMARY_MEASURES = ["rows", "aqi_mean", "aqi_std", "pm25_mean", "pm10_mean"]


def _summary(df: DataFrame, positive_only: bool) -> DataFrame:
    def v(c):
        x = nan_to_null(c)
        return F.when(x > 0, x) if positive_only else x
    return df.groupBy("station_id").agg(
        F.count(F.lit(1)).cast("double").alias("rows"), F.avg(v("aqi")).alias("aqi_mean"),
        F.stddev_samp(v("aqi")).alias("aqi_std"), F.avg(v("pm25")).alias("pm25_mean"),
        F.avg(v("pm10")).alias("pm10_mean"))


def before_after_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Row count, AQI mean and spread and PM means per station, before and after cleaning."""
    cur = load_current_readings(spark, root)
    before = _summary(cur, positive_only=True)
    after = _summary(cl.clean_readings(cur, as_of=as_of), positive_only=False)
    b = before.select("station_id", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("before")) for m in SUMMARY_MEASURES])))
    a = after.select("station_id", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("after")) for m in SUMMARY_MEASURES])))
    out = b.join(a, ["station_id", "measure"], "left")
    out = out.withColumn("after", F.when(F.col("measure") == "rows", F.coalesce("after", F.lit(0.0)))
                         .otherwise(F.col("after")))
    change = F.when(F.col("before").isNull() | (F.col("before") == 0), F.lit(0.0)).otherwise(
        F.try_divide(100.0 * (F.col("after") - F.col("before")), F.col("before")))
    return out.select("station_id", "measure", "before", "after", change.alias("change_pct"))


LOW_VARIANCE_COLUMNS = ["aqi", *POLLUTANTS, *[f"{p}_raw" for p in POLLUTANTS], *WEATHER]


def low_variance_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                        threshold: float = 0.01) -> DataFrame:
    """Cleaned measure columns whose sample variance per station is below a threshold."""
    cleaned = cl.clean_readings(load_current_readings(spark, root), as_of=as_of)
    aggs = []
    for c in LOW_VARIANCE_COLUMNS:
        x = F.when(is_present(c), F.col(c))
        aggs += [F.var_samp(x).alias(f"v_{c}"), F.count(x).alias(f"n_{c}")]
    stats = cleaned.groupBy("station_id").agg(*aggs)
    long = stats.select("station_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"v_{c}").alias("variance"), F.col(f"n_{c}").alias("n"))
        for c in LOW_VARIANCE_COLUMNS])))
    return long.where((F.col("n") >= 2) & (F.col("variance") < threshold)).select(
        "station_id", "column_name", "variance")


def _clean_sql(as_of: str = DEFAULT_AS_OF) -> str:
    measures = ["aqi", *POLLUTANTS, *WEATHER]
    base = ", ".join(f"{nn(c)} AS {c}" for c in measures)
    neg = ", ".join([f"CASE WHEN {p} >= 0 THEN {p} END AS {p}" for p in POLLUTANTS] + WEATHER)
    gas = ["co", "no2", "o3", "so2"]
    med = ", ".join(f"quantile_cont({g}, 0.5) AS m_{g}" for g in gas)
    fill = ", ".join(["s.aqi", "s.pm25", "s.pm10"] + [f"coalesce(s.{g}, m.m_{g}) AS {g}" for g in gas]
                     + [f"s.{w}" for w in WEATHER])

    def iqr(src, dst, c):
        return (f" q_{dst} AS (SELECT station_id, quantile_cont({c}, 0.25) AS a, quantile_cont({c}, 0.75) AS b "
                f"FROM {src} GROUP BY station_id),\n"
                f" {dst} AS (SELECT s.* FROM {src} s JOIN q_{dst} q USING (station_id) "
                f"WHERE s.{c} BETWEEN q.a - 1.5 * (q.b - q.a) AND q.b + 1.5 * (q.b - q.a)),\n")

    def z(src, dst, c):
        return (f" z_{dst} AS (SELECT station_id, count(*) AS n, avg({c}) AS mu, stddev_pop({c}) AS sd "
                f"FROM {src} GROUP BY station_id),\n"
                f" {dst} AS (SELECT s.* FROM {src} s JOIN z_{dst} z USING (station_id) WHERE z.n <= 30 OR "
                f"(s.{c} IS NOT NULL AND (z.sd = 0 OR abs(s.{c} - z.mu) / z.sd < 3))),\n")

    dom = " AND ".join(f"{c} BETWEEN {lo} AND {hi}" for c, (lo, hi) in cl.DOMAIN_BOUNDS.items())
    smooth = ", ".join(
        f"CASE WHEN n > 3 THEN list_aggregate(list_filter([lag({p}) OVER w, {p}, lead({p}) OVER w], "
        f"lambda x: x IS NOT NULL), 'median') ELSE {p} END AS {p}" for p in POLLUTANTS)
    raws = ", ".join(f"{p} AS {p}_raw" for p in POLLUTANTS)
    return (
        f"WITH {CURRENT_READINGS},\n"
        f" s0 AS (SELECT station_id, datetime, {base} FROM cur),\n"
        f" s1 AS (SELECT * FROM s0 WHERE aqi > 0 AND aqi < 500),\n"
        f" s2 AS (SELECT station_id, datetime, aqi, {neg} FROM s1 "
        f"WHERE CASE WHEN pm25 >= 0 THEN pm25 END IS NOT NULL AND CASE WHEN pm10 >= 0 THEN pm10 END IS NOT NULL),\n"
        f" m3 AS (SELECT station_id, {med} FROM s2 GROUP BY station_id),\n"
        f" s3 AS (SELECT s.station_id, s.datetime, {fill} FROM s2 s JOIN m3 m USING (station_id)),\n"
        + iqr("s3", "s4", "aqi") + iqr("s4", "s5", "pm25") + z("s5", "s6", "pm25")
        + iqr("s6", "s7", "pm10") + z("s7", "s8", "pm10")
        + f" s9 AS (SELECT * FROM s8 WHERE {dom}),\n"
        f" s10 AS (SELECT * FROM s9 WHERE datetime <= TIMESTAMP '{as_of}'),\n"
        f" r11 AS (SELECT station_id, quantile_cont(pm25 / (aqi + 1), 0.05) AS lo, "
        f"quantile_cont(pm25 / (aqi + 1), 0.95) AS hi FROM s10 GROUP BY station_id),\n"
        f" s11 AS (SELECT s.* FROM s10 s JOIN r11 r USING (station_id) "
        f"WHERE round(s.pm25 / (s.aqi + 1), 9) BETWEEN round(r.lo, 9) AND round(r.hi, 9)),\n"
        f" s12 AS (SELECT *, {raws}, count(*) OVER (PARTITION BY station_id) AS n FROM s11)\n"
        f"SELECT station_id, datetime, aqi, {smooth}, {', '.join(p + '_raw' for p in POLLUTANTS)}, "
        f"{', '.join(WEATHER)}\nFROM s12 WINDOW w AS (PARTITION BY station_id ORDER BY datetime)")


READINGS_CLEAN_SQL = _clean_sql()


def _cleaned_view_sql() -> str:
    """The cleaned readings as a CTE named ``clean`` (for statements built on them)."""
    body = READINGS_CLEAN_SQL
    head, _, last = body.rpartition("\nSELECT station_id, datetime, aqi,")
    return head + ",\n clean AS (SELECT station_id, datetime, aqi," + last + ")"


CLEANED_CTE = _cleaned_view_sql()

IQR_OUTLIER_FILTER_SQL = f"""WITH {CURRENT_READINGS},
 v AS (SELECT station_id, datetime, {nn('pm25')} AS value FROM cur WHERE {nn('pm25')} IS NOT NULL),
 q AS (SELECT station_id, quantile_cont(value, 0.25) AS a, quantile_cont(value, 0.75) AS b FROM v GROUP BY 1)
SELECT v.station_id, v.datetime, v.value, q.a - 1.5 * (q.b - q.a) AS lower, q.b + 1.5 * (q.b - q.a) AS upper
FROM v JOIN q USING (station_id)
WHERE v.value BETWEEN q.a - 1.5 * (q.b - q.a) AND q.b + 1.5 * (q.b - q.a)"""

ZSCORE_OUTLIER_FILTER_SQL = f"""WITH {CURRENT_READINGS},
 z AS (SELECT station_id, count(*) AS n, avg({nn('pm25')}) AS mu, stddev_pop({nn('pm25')}) AS sd
       FROM cur GROUP BY 1)
SELECT c.station_id, c.datetime, c.pm25 AS value FROM cur c JOIN z USING (station_id)
WHERE z.n <= 30 OR ({nn('c.pm25')} IS NOT NULL AND (z.sd = 0 OR abs(c.pm25 - z.mu) / z.sd < 3))"""

DOMAIN_RANGE_FILTER_SQL = (
    f"WITH {CURRENT_READINGS}\nSELECT station_id, datetime, {', '.join(DOMAIN_OUTPUT)} FROM cur WHERE "
    + " AND ".join(f"{nn(c)} BETWEEN {lo} AND {hi}" for c, (lo, hi) in cl.DOMAIN_BOUNDS.items()))

RATIO_BAND_FILTER_SQL = f"""WITH {CURRENT_READINGS},
 v AS (SELECT station_id, datetime, aqi, pm25, pm25 / (aqi + 1) AS ratio FROM cur
       WHERE {nn('aqi')} > 0 AND {nn('aqi')} < 500 AND {nn('pm25')} IS NOT NULL),
 p AS (SELECT station_id, quantile_cont(ratio, 0.05) AS lo, quantile_cont(ratio, 0.95) AS hi FROM v GROUP BY 1)
SELECT v.* FROM v JOIN p USING (station_id) WHERE round(ratio, 9) BETWEEN round(lo, 9) AND round(hi, 9)"""

MEDIAN_SMOOTH_SQL = f"""WITH {CURRENT_READINGS},
 c AS (SELECT *, count(*) OVER (PARTITION BY station_id) AS n FROM cur)
SELECT station_id, datetime, {', '.join(
    f"CASE WHEN n > 3 THEN list_aggregate(list_filter([lag({nn(p)}) OVER w, {nn(p)}, lead({nn(p)}) OVER w], "
    f"lambda x: x IS NOT NULL), 'median') ELSE {p} END AS {p}" for p in POLLUTANTS)},
  {', '.join(f'{p} AS {p}_raw' for p in POLLUTANTS)}
FROM c WINDOW w AS (PARTITION BY station_id ORDER BY datetime)"""

LOW_VARIANCE_REPORT_SQL = CLEANED_CTE + """,
 long AS (UNPIVOT clean ON {cols} INTO NAME column_name VALUE v)
SELECT station_id, column_name, var_samp(v) AS variance FROM long WHERE (isfinite(v) OR isinf(v))
GROUP BY station_id, column_name HAVING count(v) >= 2 AND var_samp(v) < 0.01""".format(
    cols=", ".join(LOW_VARIANCE_COLUMNS))
