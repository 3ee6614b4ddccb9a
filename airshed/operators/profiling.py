"""Data profiles per station: quality, distributions, time patterns and correlations.

Every profile is a grouped aggregation keyed by station (partial aggregation
before the shuffle, so a hot station is combined map-side) and returns long
form: one row per station and item, never a wide report on the driver.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.functions.calendar import day_of_week, time_of_day_bucket, time_of_day_name, weekday_name
from airshed.functions.levels import aqi_category_code, with_band
from airshed.functions.stats import pair_count, pearson, sample_excess_kurtosis, sample_skewness
from airshed.functions.values import is_present, is_valid, mask_sentinel, nan_to_null
from airshed.schema import (CORRELATION_MEASURES, OUTLIER_MEASURES, POLLUTANTS, SERIES_KEY, SUMMARY_MEASURES,
                            TIME_COL, WEATHER)

K = SERIES_KEY


def _long(df: DataFrame, keys: list[str], items: list[tuple[str, dict[str, Column]]], name: str) -> DataFrame:
    """Unpivot per-item column groups into rows (one struct per item, then ``inline``)."""
    structs = [F.struct(F.lit(item).alias(name), *[c.alias(n) for n, c in cols.items()]) for item, cols in items]
    return df.select(*keys, F.inline(F.array(*structs)))


def dataset_overview(current: DataFrame) -> DataFrame:
    """Row count per station with the table's column counts by kind and family."""
    fields = current.schema.fields
    numeric = sum(isinstance(f.dataType, T.NumericType) for f in fields)
    strings = sum(isinstance(f.dataType, T.StringType) for f in fields)
    times = sum(isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)) for f in fields)
    cols = set(current.columns)
    return current.groupBy(K).agg(F.count(F.lit(1)).alias("row_count")).select(
        K, "row_count", F.lit(len(fields)).alias("column_count"), F.lit(numeric).alias("numeric_column_count"),
        F.lit(strings).alias("string_column_count"), F.lit(times).alias("timestamp_column_count"),
        F.lit(sum(c in cols for c in POLLUTANTS)).alias("pollutant_columns"),
        F.lit(sum(c in cols for c in WEATHER)).alias("weather_columns"))


def missing_profile(current: DataFrame) -> DataFrame:
    """Per station and column: NULL-or-NaN count and percentage, largest first."""
    cols = [c for c in current.columns if c != K]
    dtypes = dict(current.dtypes)

    def missing(c):
        x = F.col(c)
        return x.isNull() | F.isnan(x) if dtypes[c] in ("double", "float") else x.isNull()

    stats = current.groupBy(K).agg(F.count(F.lit(1)).alias("_rows"),
                                   *[F.count_if(missing(c)).alias(f"m_{c}") for c in cols])
    long = _long(stats, [K, "_rows"], [(c, {"null_count": F.col(f"m_{c}")}) for c in cols], "column_name")
    long = long.where(F.col("null_count") > 0)
    w = Window.partitionBy(K).orderBy(F.col("null_count").desc(), F.col("column_name"))
    return long.select(K, "column_name", "null_count",
                       F.bround(F.try_divide(100.0 * F.col("null_count"), F.col("_rows")), 2).alias("null_pct"),
                       F.row_number().over(w).cast("int").alias("rank"))


def sentinel_profile(current: DataFrame, measures=("aqi", *POLLUTANTS)) -> DataFrame:
    stats = current.groupBy(K).agg(F.count(F.lit(1)).alias("_rows"),
                                   *[F.count_if(F.col(m) == -1).alias(f"s_{m}") for m in measures])
    long = _long(stats, [K, "_rows"], [(m, {"sentinel_count": F.col(f"s_{m}")}) for m in measures], "measure")
    return long.where(F.col("sentinel_count") > 0).select(
        K, "measure", "sentinel_count", F.try_divide(100.0 * F.col("sentinel_count"), F.col("_rows")).alias("sentinel_pct"))


def duplicate_profile(stored: DataFrame) -> DataFrame:
    """Surplus stored rows per station: repeated timestamps and repeated whole rows.

    Distinct rows come from a shuffle on the whole row, which spreads a hot
    station; grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    rows = stored.groupBy(K).agg(F.count(F.lit(1)).alias("rows"))
    times = stored.select(K, "timestamp").distinct().groupBy(K).agg(F.count(F.lit(1)).alias("_t"))
    whole = stored.distinct().groupBy(K).agg(F.count(F.lit(1)).alias("_r"))
    out = rows.join(times, K).join(whole, K)
    return out.select(K, "rows", (F.col("rows") - F.col("_t")).alias("duplicate_timestamps"),
                      (F.col("rows") - F.col("_r")).alias("duplicate_rows"))


def measure_long(current: DataFrame, measures, keep_cols=()) -> DataFrame:
    """(station, measure, value) with NULL, NaN and −1 as NULL."""
    return current.select(K, *keep_cols, F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), mask_sentinel(m).alias("value")) for m in measures])))


def summary_stats(current: DataFrame, measures=SUMMARY_MEASURES) -> DataFrame:
    long = measure_long(current, measures)
    v = F.col("value")
    q = F.percentile(v, [0.25, 0.5, 0.75])
    return long.groupBy(K, "measure").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
        q[0].alias("p25"), q[1].alias("p50"), q[2].alias("p75"), F.max(v).alias("max"),
        sample_skewness(v).alias("skewness"), sample_excess_kurtosis(v).alias("kurtosis"))


def category_distribution(current: DataFrame, bands: DataFrame) -> DataFrame:
    d = current.select(K, aqi_category_code("aqi").cast("int").alias("code")).where(F.col("code") != 0)
    counts = d.groupBy(K, "code").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(K))
    counts = counts.withColumn("pct", F.try_divide(100.0 * F.col("count"), total))
    out = with_band(counts, bands, code_col="code", color=None)
    return out.select(K, "code", "label", "count", "pct")


def time_coverage(current: DataFrame, time_col: str = TIME_COL) -> DataFrame:
    t = F.col(time_col)
    vt = F.when(is_valid("aqi"), t)
    out = current.groupBy(K).agg(F.min(vt).alias("valid_first"), F.max(vt).alias("valid_last"),
                                 F.min(t).alias("all_first"), F.max(t).alias("all_last"))
    return out.select(
        K, "valid_first", "valid_last",
        F.timestamp_diff("DAY", F.col("valid_first"), F.col("valid_last")).cast("bigint").alias("valid_span_days"),
        "all_first", "all_last",
        (F.timestamp_diff("SECOND", F.col("all_first"), F.col("all_last")) / 86400.0).alias("all_span_days"))


def _valid_aqi(current: DataFrame) -> DataFrame:
    return current.where(is_valid("aqi"))


def hourly_profile(current: DataFrame, time_col: str = TIME_COL) -> DataFrame:
    hours = _valid_aqi(current).groupBy(K, F.hour(time_col).cast("int").alias("hour")).agg(
        F.avg("aqi").alias("mean"))
    return hours.groupBy(K).agg(
        F.max_by("hour", F.struct(F.col("mean"), -F.col("hour"))).alias("peak_hour"),
        F.max("mean").alias("peak_mean"),
        F.min_by("hour", F.struct(F.col("mean"), F.col("hour"))).alias("best_hour"),
        F.min("mean").alias("best_mean"),
        F.count(F.lit(1)).cast("int").alias("hours_present"))


def weekday_profile(current: DataFrame, time_col: str = TIME_COL) -> DataFrame:
    d = _valid_aqi(current).withColumn("weekday_index", day_of_week(time_col))
    out = d.groupBy(K, "weekday_index").agg(F.avg("aqi").alias("mean_aqi"), F.count(F.lit(1)).alias("rows"))
    return out.select(K, "weekday_index", weekday_name(F.col("weekday_index")).alias("weekday"), "mean_aqi", "rows")


def monthly_means(current: DataFrame, min_rows: int = 30, time_col: str = TIME_COL) -> DataFrame:
    """Mean AQI of every calendar month in a station's span, empty months as NULL."""
    d = _valid_aqi(current).select(K, "aqi", F.last_day(F.col(time_col)).alias("month_end"))
    months = d.groupBy(K, "month_end").agg(F.avg("aqi").alias("mean_aqi"), F.count(F.lit(1)).alias("_rows"))
    spans = months.groupBy(K).agg(F.sum("_rows").alias("_rows"), F.min("month_end").alias("_first"),
                                  F.max("month_end").alias("_last")).where(F.col("_rows") > min_rows)
    grid = spans.select(K, F.explode(F.sequence(F.trunc("_first", "month"), F.trunc("_last", "month"),
                                                F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    grid = grid.select(K, F.last_day("_m").alias("month_end"))
    out = grid.join(months.drop("_rows"), [K, "month_end"], "left")
    hi = Window.partitionBy(K).orderBy(F.col("mean_aqi").desc_nulls_last(), F.col("month_end"))
    lo = Window.partitionBy(K).orderBy(F.col("mean_aqi").asc_nulls_last(), F.col("month_end"))
    has = F.col("mean_aqi").isNotNull()
    return out.select(K, "month_end", "mean_aqi", ((F.row_number().over(hi) == 1) & has).alias("is_highest"),
                      ((F.row_number().over(lo) == 1) & has).alias("is_lowest"))


def monthly_trend(months: DataFrame, span: int = 3) -> DataFrame:
    first = Window.partitionBy(K).orderBy("month_end")
    last = Window.partitionBy(K).orderBy(F.col("month_end").desc())
    d = months.select(K, "mean_aqi", F.row_number().over(first).alias("_a"), F.row_number().over(last).alias("_b"))
    out = d.groupBy(K).agg(F.count(F.lit(1)).alias("_months"),
                           F.avg(F.when(F.col("_a") <= span, F.col("mean_aqi"))).alias("earlier"),
                           F.avg(F.when(F.col("_b") <= span, F.col("mean_aqi"))).alias("recent"))
    out = out.where(F.col("_months") >= span)
    trend = F.when(F.col("recent") > F.col("earlier"), "worsening").otherwise("improving")
    change = F.try_divide(100.0 * F.abs(F.col("recent") - F.col("earlier")), F.col("earlier"))
    return out.select(K, "earlier", "recent", trend.alias("trend"), change.alias("change_pct"))




def correlation_matrix(current: DataFrame, measures=CORRELATION_MEASURES) -> DataFrame:
    """Pearson r of every measure pair per station, on pairwise-complete rows, −1 as missing."""
    d = current.select(K, *[mask_sentinel(m).alias(m) for m in measures])
    pairs = list(combinations(measures, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs += [pair_count(F.col(a), F.col(b)).alias(f"n{i}"), pearson(F.col(a), F.col(b)).alias(f"r{i}")]
    stats = d.groupBy(K).agg(*aggs)
    structs = [F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                        F.col(f"n{i}").alias("n_pairs"),
                        F.when(F.col(f"n{i}") >= 2, F.col(f"r{i}")).alias("r"))
               for i, (a, b) in enumerate(pairs)]
    return stats.select(K, F.inline(F.array(*structs)))


def target_correlations(matrix: DataFrame, target: str = "aqi") -> DataFrame:
    d = matrix.where(F.col("feature_a") == target).select(K, F.col("feature_b").alias("feature"), "r")
    w = Window.partitionBy(K).orderBy(F.col("r").desc_nulls_last(), F.col("feature"))
    r = F.col("r")
    strength = F.when(F.abs(r) > 0.7, "Strong").when(F.abs(r) > 0.4, "Moderate").otherwise("Weak")
    direction = F.when(r > 0, "positive").otherwise("negative")
    return d.select(K, "feature", "r", F.row_number().over(w).cast("int").alias("position"),
                    strength.alias("strength"), direction.alias("direction"))


def collinear_pairs(matrix: DataFrame, threshold: float = 0.85) -> DataFrame:
    return matrix.where(F.abs(F.col("r")) > threshold).select(K, "feature_a", "feature_b", "r", "n_pairs")


def outlier_profile(current: DataFrame, measures=OUTLIER_MEASURES, multiplier: float = 1.5) -> DataFrame:
    long = measure_long(current, measures).where(F.col("value").isNotNull())
    q = F.percentile("value", [0.25, 0.75])
    fences = long.groupBy(K, "measure").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    iqr = F.col("_q")[1] - F.col("_q")[0]
    fences = fences.select(K, "measure", "n", (F.col("_q")[0] - multiplier * iqr).alias("lower"),
                           (F.col("_q")[1] + multiplier * iqr).alias("upper"))
    flagged = long.join(fences, [K, "measure"])
    out = flagged.groupBy(K, "measure", "n", "lower", "upper").agg(
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("outliers"))
    return out.select(K, "measure", "n", "lower", "upper", "outliers",
                      F.try_divide(100.0 * F.col("outliers"), F.col("n")).alias("outlier_pct"))


def approx_quartile_fences(current: DataFrame, measures=OUTLIER_MEASURES, accuracy: int = 1000,
                           multiplier: float = 1.5) -> DataFrame:
    """Quartiles from a mergeable quantile sketch: rank error at most n/accuracy, one pass, bounded memory."""
    long = measure_long(current, measures).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    out = long.groupBy(K, "measure").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    return out.select(K, "measure", "n", q1.alias("q1"), F.col("_q")[1].alias("median"), q3.alias("q3"),
                      (q1 - multiplier * (q3 - q1)).alias("lower"), (q3 + multiplier * (q3 - q1)).alias("upper"))


def weekend_effect(current: DataFrame, time_col: str = TIME_COL) -> DataFrame:
    d = current.where(~(F.col("aqi") == -1) | F.col("aqi").isNull())
    aqi = nan_to_null("aqi")
    weekend = day_of_week(time_col) >= 5
    out = d.groupBy(K).agg(F.avg(F.when(~weekend, aqi)).alias("weekday_mean"),
                           F.avg(F.when(weekend, aqi)).alias("weekend_mean"))
    diff = F.col("weekend_mean") - F.col("weekday_mean")
    return out.select(K, "weekday_mean", "weekend_mean", diff.alias("difference"),
                      F.when(diff > 0, "Higher").otherwise("Lower").alias("direction"))


def time_of_day_profile(current: DataFrame, time_col: str = TIME_COL) -> DataFrame:
    d = _valid_aqi(current).withColumn("bucket", time_of_day_bucket(F.hour(time_col)))
    out = d.groupBy(K, "bucket").agg(F.avg("aqi").alias("mean_aqi"), F.count(F.lit(1)).alias("rows"))
    return out.select(K, "bucket", time_of_day_name(F.col("bucket")).alias("name"), "mean_aqi", "rows")


READINESS = [(50, "EXCELLENT"), (20, "GOOD"), (10, "LIMITED")]


def data_status_check(current: DataFrame, interval_hours: float = 1.0, horizon_days: int = 3,
                      min_horizon_rows: int = 20, min_single_step_rows: int = 10) -> DataFrame:
    """Valid-data volume per station and whether it supports training at the forecast horizon."""
    steps = max(1, int(24 // interval_hours))
    d = current.groupBy(K).agg(F.count(F.lit(1)).alias("total_rows"),
                               F.count_if(is_valid("aqi")).alias("valid_rows"))
    training = F.greatest(F.lit(0), F.col("valid_rows") - horizon_days * steps)
    readiness = F.when(F.col("training_rows") >= READINESS[0][0], READINESS[0][1])
    for n, label in READINESS[1:]:
        readiness = readiness.when(F.col("training_rows") >= n, label)
    readiness = readiness.otherwise("INSUFFICIENT")
    candidates = F.filter(F.sequence(F.lit(1), F.lit(horizon_days)),
                          lambda h: F.col("valid_rows") - h * steps >= min_horizon_rows)
    best_h = F.array_max(candidates)
    d = d.select(K, "total_rows", "valid_rows", F.try_divide(100.0 * F.col("valid_rows"), F.col("total_rows")).alias("valid_pct"),
                 F.lit(steps).cast("int").alias("steps_per_day"), training.cast("bigint").alias("training_rows"))
    d = d.withColumn("readiness", readiness)
    insufficient = F.col("readiness") == "INSUFFICIENT"
    advice = (F.when(~insufficient, "ok").when(best_h.isNotNull(), "reduce_horizon")
              .when(F.col("valid_rows") - 1 >= min_single_step_rows, "single_step").otherwise("collect_more"))
    advised = F.when(~insufficient, F.lit(horizon_days)).when(best_h.isNotNull(), best_h)
    return d.select("*", advice.alias("advice"), advised.cast("int").alias("advised_horizon_days"))
