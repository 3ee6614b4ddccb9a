"""Profiling jobs over the current feature table, and the combined data profile."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.jobs.sql import CURRENT_READINGS, nn, valid
from airshed.operators import profiling as pr
from airshed.schema import CORRELATION_MEASURES, OUTLIER_MEASURES, POLLUTANTS, SUMMARY_MEASURES
from airshed.session import cut_lineage
from airshed.sources.tables import load_current_readings, read_table


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    """Each station's current row count with the table's column counts by kind and family."""
    return pr.dataset_overview(load_current_readings(spark, root))


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Columns with missing values per station, with counts and percentages, largest first."""
    return pr.missing_profile(load_current_readings(spark, root))


def sentinel_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of −1 sentinels in AQI and each pollutant per station."""
    return pr.sentinel_profile(load_current_readings(spark, root))


def duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    """Surplus stored rows per station that repeat a timestamp or a whole row."""
    return pr.duplicate_profile(read_table(spark, root, "station_readings"))


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of eight key measures per station, −1 treated as missing."""
    return pr.summary_stats(load_current_readings(spark, root))


def category_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Readings per AQI category and station, with shares of categorised readings."""
    return pr.category_distribution(load_current_readings(spark, root), read_table(spark, root, "aqi_bands"))


def time_coverage(spark: SparkSession, root: str) -> DataFrame:
    """First and last reading time and span per station, over valid-AQI rows and over all rows."""
    return pr.time_coverage(load_current_readings(spark, root))


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Hour of day with the highest and the lowest mean AQI per station."""
    return pr.hourly_profile(load_current_readings(spark, root))


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean AQI per station and day of week."""
    return pr.weekday_profile(load_current_readings(spark, root))


def monthly_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean AQI of every calendar month in each station's span, with highest and lowest month."""
    return pr.monthly_means(load_current_readings(spark, root))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Worsening or improving: last three monthly means against the first three, per station."""
    return pr.monthly_trend(pr.monthly_means(load_current_readings(spark, root)))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of eleven measures per station."""
    return pr.correlation_matrix(load_current_readings(spark, root))


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Each measure's correlation with AQI per station, ranked and labelled."""
    return pr.target_correlations(pr.correlation_matrix(load_current_readings(spark, root)))


def collinear_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Measure pairs per station correlated beyond |r| > 0.85."""
    return pr.collinear_pairs(pr.correlation_matrix(load_current_readings(spark, root)))


def outlier_profile(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the 1.5-IQR fences of five key measures, per station."""
    return pr.outlier_profile(load_current_readings(spark, root))


def approx_quartile_fences(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based quartiles and fences of key measures per station, for very long series."""
    return pr.approx_quartile_fences(load_current_readings(spark, root))


def weekend_effect(spark: SparkSession, root: str) -> DataFrame:
    """Mean AQI on weekends against weekdays, per station."""
    return pr.weekend_effect(load_current_readings(spark, root))


def time_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean AQI of the night, morning, afternoon and evening buckets, per station."""
    return pr.time_of_day_profile(load_current_readings(spark, root))


def data_status_check(spark: SparkSession, root: str, interval_hours: float = 1.0,
                      horizon_days: int = 3) -> DataFrame:
    """Valid-data volume per station, training readiness at the horizon, and advice."""
    return pr.data_status_check(load_current_readings(spark, root), interval_hours, horizon_days)


def data_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """The eight-part data profile of every station as one long-form report.

    Rows are ``(station_id, section, item, metric, value, text)``: overview,
    quality, statistics, distribution, temporal, correlation, outliers and
    relationships. All parts read one materialised copy of the current rows.
    """
    cur = cut_lineage(load_current_readings(spark, root))
    bands = read_table(spark, root, "aqi_bands")

    def part(df, section, item, metrics, texts=()):
        structs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                            F.lit(None).cast("string").alias("text")) for m in metrics]
        structs += [F.struct(F.lit(t).alias("metric"), F.lit(None).cast("double").alias("value"),
                             F.col(t).cast("string").alias("text")) for t in texts]
        item_col = F.col(item).cast("string") if item else F.lit("")
        return df.select("station_id", F.lit(section).alias("section"), item_col.alias("item"),
                         F.inline(F.array(*structs)))

    matrix = pr.correlation_matrix(cur)
    parts = [
        part(pr.dataset_overview(cur), "overview", None,
             ["row_count", "column_count", "numeric_column_count", "pollutant_columns", "weather_columns"]),
        part(pr.missing_profile(cur), "quality", "column_name", ["null_count", "null_pct"]),
        part(pr.sentinel_profile(cur), "quality", "measure", ["sentinel_count", "sentinel_pct"]),
        part(pr.duplicate_profile(read_table(spark, root, "station_readings")), "quality", None, ["duplicate_timestamps", "duplicate_rows"]),
        part(pr.summary_stats(cur), "statistics", "measure",
             ["n", "mean", "std", "min", "p25", "p50", "p75", "max", "skewness", "kurtosis"]),
        part(pr.category_distribution(cur, bands), "distribution", "label", ["count", "pct"]),
        part(pr.time_coverage(cur), "temporal", None, ["valid_span_days", "all_span_days"],
             ["valid_first", "valid_last"]),
        part(pr.hourly_profile(cur), "temporal", None, ["peak_hour", "peak_mean", "best_hour", "best_mean"]),
        part(pr.weekday_profile(cur), "temporal", "weekday", ["mean_aqi", "rows"]),
        part(pr.monthly_trend(pr.monthly_means(cur)), "temporal", None, ["earlier", "recent", "change_pct"],
             ["trend"]),
        part(pr.target_correlations(matrix), "correlation", "feature", ["r", "position"], ["strength"]),
        part(pr.collinear_pairs(matrix).withColumn("pair", F.concat_ws("~", "feature_a", "feature_b")),
             "correlation", "pair", ["r"]),
        part(pr.outlier_profile(cur), "outliers", "measure", ["lower", "upper", "outliers", "outlier_pct"]),
        part(pr.weekend_effect(cur), "relationships", None, ["weekday_mean", "weekend_mean", "difference"],
             ["direction"]),
        part(pr.time_of_day_profile(cur), "relationships", "name", ["mean_aqi", "rows"]),
        part(pr.data_status_check(cur), "readiness", None, ["valid_rows", "valid_pct", "training_rows"],
             ["readiness", "advice"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- DuckDB statements of the same results ----

_MISSING_COLS = ["timestamp", "timestamp_unix", "datetime", "station_name", "station_url", "latitude", "longitude",
                 "aqi", *POLLUTANTS, "temperature", "humidity", "pressure", "wind_speed", "dew_point",
                 *[f"{c}_imputed" for c in [*POLLUTANTS, "temperature", "humidity", "pressure", "wind_speed",
                                             "dew_point"]], "data_quality", "source", "ingest_seq", "ingested_at"]
_DOUBLE_COLS = {"latitude", "longitude", "aqi", *POLLUTANTS, "temperature", "humidity", "pressure", "wind_speed",
                "dew_point"}


def _missing_sql() -> str:
    sels = []
    for c in _MISSING_COLS:
        cond = f"{nn(c)} IS NULL" if c in _DOUBLE_COLS else f"{c} IS NULL"
        sels.append(f"SELECT station_id, '{c}' AS column_name, count(*) FILTER (WHERE {cond}) AS null_count, "
                    f"count(*) AS n FROM cur GROUP BY station_id")
    body = "\n UNION ALL ".join(sels)
    return (f"WITH {CURRENT_READINGS},\n m AS ({body})\n"
            "SELECT station_id, column_name, null_count, round_even(100.0 * null_count / n, 2) AS null_pct,\n"
            "  CAST(row_number() OVER (PARTITION BY station_id ORDER BY null_count DESC, column_name) AS INTEGER)"
            " AS rank\nFROM m WHERE null_count > 0")


MISSING_PROFILE_SQL = _missing_sql()

SENTINEL_PROFILE_SQL = f"WITH {CURRENT_READINGS},\n s AS (" + "\n UNION ALL ".join(
    f"SELECT station_id, '{m}' AS measure, count(*) FILTER (WHERE {m} = -1) AS sentinel_count, count(*) AS n "
    f"FROM cur GROUP BY station_id" for m in ["aqi", *POLLUTANTS]) + """)
SELECT station_id, measure, sentinel_count, 100.0 * sentinel_count / n AS sentinel_pct FROM s WHERE sentinel_count > 0"""

DUPLICATE_PROFILE_SQL = """SELECT station_id, count(*) AS rows, count(*) - count(DISTINCT timestamp) AS duplicate_timestamps,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM station_readings s2 WHERE s2.station_id = s.station_id))
    AS duplicate_rows
FROM station_readings s GROUP BY station_id"""

SUMMARY_STATS_SQL = f"WITH {CURRENT_READINGS},\n l AS (" + "\n UNION ALL ".join(
    f"SELECT station_id, '{m}' AS measure, {valid(m)} AS v FROM cur" for m in SUMMARY_MEASURES) + """)
SELECT station_id, measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max,
  CASE WHEN count(v) < 3 THEN NULL WHEN var_pop(v) = 0 THEN 0 ELSE skewness(v) END AS skewness,
  CASE WHEN count(v) < 4 THEN NULL WHEN var_pop(v) = 0 THEN 0 ELSE kurtosis(v) END AS kurtosis
FROM l GROUP BY station_id, measure"""

CATEGORY_DISTRIBUTION_SQL = f"""WITH {CURRENT_READINGS},
 c AS (SELECT station_id, CAST(CASE WHEN {valid('aqi')} IS NULL THEN 0 WHEN aqi <= 50 THEN 1 WHEN aqi <= 100 THEN 2
   WHEN aqi <= 150 THEN 3 WHEN aqi <= 200 THEN 4 WHEN aqi <= 300 THEN 5 ELSE 6 END AS INTEGER) AS code FROM cur),
 g AS (SELECT station_id, code, count(*) AS count FROM c WHERE code <> 0 GROUP BY 1, 2)
SELECT g.station_id, g.code, b.label, g.count, 100.0 * g.count / sum(g.count) OVER (PARTITION BY g.station_id) AS pct
FROM g LEFT JOIN aqi_bands b ON b.code = g.code"""

TIME_COVERAGE_SQL = f"""WITH {CURRENT_READINGS},
 t AS (SELECT station_id, min(datetime) FILTER (WHERE {valid('aqi')} IS NOT NULL) AS valid_first,
   max(datetime) FILTER (WHERE {valid('aqi')} IS NOT NULL) AS valid_last, min(datetime) AS all_first,
   max(datetime) AS all_last FROM cur GROUP BY 1)
SELECT station_id, valid_first, valid_last,
  CAST(floor(epoch(valid_last - valid_first) / 86400) AS BIGINT) AS valid_span_days, all_first, all_last,
  epoch(all_last - all_first) / 86400.0 AS all_span_days FROM t"""

HOURLY_PROFILE_SQL = f"""WITH {CURRENT_READINGS},
 h AS (SELECT station_id, CAST(hour(datetime) AS INTEGER) AS hour, avg(aqi) AS m FROM cur
       WHERE {valid('aqi')} IS NOT NULL GROUP BY 1, 2)
SELECT station_id, arg_max(hour, (m, -hour)) AS peak_hour, max(m) AS peak_mean, arg_min(hour, (m, hour)) AS best_hour,
  min(m) AS best_mean, CAST(count(*) AS INTEGER) AS hours_present FROM h GROUP BY 1"""

WEEKDAY_PROFILE_SQL = f"""WITH {CURRENT_READINGS}
SELECT station_id, CAST(isodow(datetime) - 1 AS INTEGER) AS weekday_index, dayname(datetime) AS weekday,
  avg(aqi) AS mean_aqi, count(*) AS rows FROM cur WHERE {valid('aqi')} IS NOT NULL GROUP BY 1, 2, 3"""

MONTHLY_MEANS_SQL = f"""WITH {CURRENT_READINGS},
 v AS (SELECT station_id, last_day(datetime) AS month_end, aqi FROM cur WHERE {valid('aqi')} IS NOT NULL),
 s AS (SELECT station_id, min(month_end) AS f, max(month_end) AS l FROM v GROUP BY 1 HAVING count(*) > 30),
 g AS (SELECT station_id, last_day(unnest(generate_series(date_trunc('month', f), date_trunc('month', l),
   INTERVAL 1 MONTH))) AS month_end FROM s),
 m AS (SELECT station_id, month_end, avg(aqi) AS mean_aqi FROM v GROUP BY 1, 2),
 j AS (SELECT g.station_id, g.month_end, m.mean_aqi FROM g LEFT JOIN m USING (station_id, month_end))
SELECT station_id, month_end, mean_aqi,
  (row_number() OVER (PARTITION BY station_id ORDER BY mean_aqi DESC NULLS LAST, month_end) = 1
   AND mean_aqi IS NOT NULL) AS is_highest,
  (row_number() OVER (PARTITION BY station_id ORDER BY mean_aqi ASC NULLS LAST, month_end) = 1
   AND mean_aqi IS NOT NULL) AS is_lowest
FROM j"""

MONTHLY_TREND_SQL = "WITH mm AS (" + MONTHLY_MEANS_SQL.replace("WITH ", "", 1).join(["SELECT * FROM (WITH ", ")"]) + """),
 r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY month_end) AS a,
   row_number() OVER (PARTITION BY station_id ORDER BY month_end DESC) AS b FROM mm),
 t AS (SELECT station_id, count(*) AS months, avg(mean_aqi) FILTER (WHERE a <= 3) AS earlier,
   avg(mean_aqi) FILTER (WHERE b <= 3) AS recent FROM r GROUP BY 1)
SELECT station_id, earlier, recent, CASE WHEN recent > earlier THEN 'worsening' ELSE 'improving' END AS trend,
  CASE WHEN earlier <> 0 THEN 100.0 * abs(recent - earlier) / earlier END AS change_pct FROM t WHERE months >= 3"""


def _corr_sql() -> str:
    masked = ", ".join(f"{valid(m)} AS {m}" for m in CORRELATION_MEASURES)
    sels = []
    for a, b in combinations(CORRELATION_MEASURES, 2):
        both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
        sels.append(
            f"SELECT station_id, '{a}' AS feature_a, '{b}' AS feature_b, count(*) FILTER (WHERE {both}) AS n_pairs, "
            f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND stddev_samp({a}) FILTER (WHERE {both}) > 0 "
            f"AND stddev_samp({b}) FILTER (WHERE {both}) > 0 THEN covar_samp({a}, {b}) FILTER (WHERE {both}) / "
            f"(stddev_samp({a}) FILTER (WHERE {both}) * stddev_samp({b}) FILTER (WHERE {both})) END AS r FROM v "
            f"GROUP BY station_id")
    return f"WITH {CURRENT_READINGS},\n v AS (SELECT station_id, {masked} FROM cur)\n" + "\nUNION ALL ".join(sels)


CORRELATION_MATRIX_SQL = _corr_sql()

TARGET_CORRELATIONS_SQL = "WITH cm AS (SELECT * FROM (" + CORRELATION_MATRIX_SQL + """) x)
SELECT station_id, feature_b AS feature, r,
  CAST(row_number() OVER (PARTITION BY station_id ORDER BY r DESC NULLS LAST, feature_b) AS INTEGER) AS position,
  CASE WHEN abs(r) > 0.7 THEN 'Strong' WHEN abs(r) > 0.4 THEN 'Moderate' ELSE 'Weak' END AS strength,
  CASE WHEN r > 0 THEN 'positive' ELSE 'negative' END AS direction
FROM cm WHERE feature_a = 'aqi'"""

COLLINEAR_PAIRS_SQL = "SELECT station_id, feature_a, feature_b, r, n_pairs FROM (" + CORRELATION_MATRIX_SQL + \
    ") x WHERE abs(r) > 0.85"

OUTLIER_PROFILE_SQL = f"WITH {CURRENT_READINGS},\n l AS (" + "\n UNION ALL ".join(
    f"SELECT station_id, '{m}' AS measure, {valid(m)} AS v FROM cur" for m in OUTLIER_MEASURES) + """),
 q AS (SELECT station_id, measure, count(v) AS n, quantile_cont(v, 0.25) AS a, quantile_cont(v, 0.75) AS b
       FROM l WHERE v IS NOT NULL GROUP BY 1, 2),
 f AS (SELECT station_id, measure, n, a - 1.5 * (b - a) AS lower, b + 1.5 * (b - a) AS upper FROM q)
SELECT f.station_id, f.measure, f.n, f.lower, f.upper, count(*) FILTER (WHERE l.v < f.lower OR l.v > f.upper) AS outliers,
  100.0 * count(*) FILTER (WHERE l.v < f.lower OR l.v > f.upper) / f.n AS outlier_pct
FROM f JOIN l USING (station_id, measure) WHERE l.v IS NOT NULL GROUP BY 1, 2, 3, 4, 5"""

WEEKEND_EFFECT_SQL = f"""WITH {CURRENT_READINGS},
 e AS (SELECT station_id, avg({nn('aqi')}) FILTER (WHERE isodow(datetime) < 6) AS weekday_mean,
   avg({nn('aqi')}) FILTER (WHERE isodow(datetime) >= 6) AS weekend_mean FROM cur
   WHERE aqi IS NULL OR aqi <> -1 GROUP BY 1)
SELECT station_id, weekday_mean, weekend_mean, weekend_mean - weekday_mean AS difference,
  CASE WHEN weekend_mean - weekday_mean > 0 THEN 'Higher' ELSE 'Lower' END AS direction FROM e"""

TIME_OF_DAY_PROFILE_SQL = f"""WITH {CURRENT_READINGS},
 b AS (SELECT station_id, aqi, CAST(CASE WHEN hour(datetime) <= 6 THEN 0 WHEN hour(datetime) <= 12 THEN 1
   WHEN hour(datetime) <= 18 THEN 2 ELSE 3 END AS INTEGER) AS bucket FROM cur WHERE {valid('aqi')} IS NOT NULL)
SELECT station_id, bucket, ['Night', 'Morning', 'Afternoon', 'Evening'][bucket + 1] AS name, avg(aqi) AS mean_aqi,
  count(*) AS rows FROM b GROUP BY 1, 2"""

DATA_STATUS_CHECK_SQL = f"""WITH {CURRENT_READINGS},
 s AS (SELECT station_id, count(*) AS total_rows, count(*) FILTER (WHERE {valid('aqi')} IS NOT NULL) AS valid_rows
       FROM cur GROUP BY 1),
 r AS (SELECT *, 100.0 * valid_rows / total_rows AS valid_pct, 24 AS steps_per_day,
   greatest(0, valid_rows - 72) AS training_rows FROM s),
 g AS (SELECT *, CASE WHEN training_rows >= 50 THEN 'EXCELLENT' WHEN training_rows >= 20 THEN 'GOOD'
   WHEN training_rows >= 10 THEN 'LIMITED' ELSE 'INSUFFICIENT' END AS readiness,
   CASE WHEN valid_rows - 72 >= 20 THEN 3 WHEN valid_rows - 48 >= 20 THEN 2 WHEN valid_rows - 24 >= 20 THEN 1 END AS h
   FROM r)
SELECT station_id, total_rows, valid_rows, valid_pct, CAST(steps_per_day AS INTEGER) AS steps_per_day,
  CAST(training_rows AS BIGINT) AS training_rows, readiness,
  CASE WHEN readiness <> 'INSUFFICIENT' THEN 'ok' WHEN h IS NOT NULL THEN 'reduce_horizon'
       WHEN valid_rows - 1 >= 10 THEN 'single_step' ELSE 'collect_more' END AS advice,
  CAST(CASE WHEN readiness <> 'INSUFFICIENT' THEN 3 ELSE h END AS INTEGER) AS advised_horizon_days
FROM g"""
