"""The ten ordered cleaning steps, the standalone filters, and the cleaning audit.

Order matters: every statistic (medians, quartiles, z-scores, percentiles) is
taken over the rows the previous step left. Rows are not removed as they
fail; they are tagged with the first step that rejects them, so the cleaned
table and the per-step audit come from one pass. The readings are stored once.
Each step adds its limits to a table with one row per station, and the next
step reads the stored rows again and judges them by the limits so far. So only
grouped aggregates pass a shuffle, partially aggregated before it, which
combines a hot station map-side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.values import is_present, nan_to_null
from airshed.operators.series import series_windows
from airshed.schema import DEFAULT_AS_OF, DOMAIN_BOUNDS, GASES, POLLUTANTS, SERIES_KEY, TIME_COL, WEATHER
from airshed.session import cut_lineage, store

# Step numbers and names of the cleaning audit, in execution order.
STEPS = [(1, "valid_aqi"), (2, "particulates"), (3, "gas_median"), (4, "iqr_aqi"), (5, "iqr_pm25"),
         (6, "zscore_pm25"), (7, "iqr_pm10"), (8, "zscore_pm10"), (9, "domain_range"), (10, "future"),
         (11, "ratio_band"), (12, "smooth")]
# The limits of at most this many stations are sent to every task; those of more are joined through a shuffle.
BROADCAST_SERIES = 100_000
DROP = "_drop_step"
FILLED = "_filled"
CLEAN_COLUMNS = [SERIES_KEY, TIME_COL, "aqi", *POLLUTANTS, *[f"{p}_raw" for p in POLLUTANTS],
                 "temperature", "humidity", "pressure", "wind_speed", "dew_point"]


def as_of_literal(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def _alive() -> Column:
    return F.col(DROP).isNull()


def _reject(df: DataFrame, step: int, keep: Column) -> DataFrame:
    """Tag alive rows that fail ``keep`` (a NULL test fails) with ``step``."""
    fails = _alive() & ~F.coalesce(keep, F.lit(False))
    return df.withColumn(DROP, F.when(fails, F.lit(step)).otherwise(F.col(DROP)))


def iqr_fences(x: Column, multiplier: float = 1.5) -> list[Column]:
    q = F.percentile(x, [0.25, 0.75])
    iqr = q[1] - q[0]
    return [(q[0] - F.lit(multiplier) * iqr).alias("_lower"), (q[1] + F.lit(multiplier) * iqr).alias("_upper")]


def _iqr_step(step: int, column: str, multiplier: float) -> tuple[int, list[Column], Column]:
    low, high = f"_lower_{step}", f"_upper_{step}"
    aggs = [c.alias(n) for c, n in zip(iqr_fences(F.col(column), multiplier), [low, high])]
    return step, aggs, F.col(column).between(F.col(low), F.col(high))


def _zscore_step(step: int, column: str, threshold: float, min_rows: int) -> tuple[int, list[Column], Column]:
    x, rows, mean, sd = F.col(column), f"_rows_{step}", f"_mean_{step}", f"_sd_{step}"
    aggs = [F.count(F.lit(1)).alias(rows), F.avg(x).alias(mean), F.stddev_pop(x).alias(sd)]
    keep = F.when(F.col(rows) <= min_rows, F.lit(True)).when(
        x.isNull(), F.lit(False)).when(F.col(sd) == 0, F.lit(True)).otherwise(
        F.try_divide(F.abs(x - F.col(mean)), F.col(sd)) < F.lit(threshold))
    return step, aggs, keep


def domain_condition(bounds=DOMAIN_BOUNDS, temperature_bound: bool = True) -> Column:
    cond = F.lit(True)
    for c, (lo, hi) in bounds.items():
        if c == "temperature" and not temperature_bound:
            continue
        v = F.col(c)
        cond = cond & v.isNotNull() & ~F.isnan(v) & v.between(F.lit(lo), F.lit(hi))
    return cond


def ratio_expr(pm25: Column, aqi: Column) -> Column:
    return F.try_divide(pm25, aqi + F.lit(1.0))


def tag_cleaning_steps(current: DataFrame, *, as_of=DEFAULT_AS_OF, keys=(SERIES_KEY,), time_col: str = TIME_COL,
                       iqr_multiplier: float = 1.5, z_threshold: float = 3.0, z_min_rows: int = 30,
                       temperature_bound: bool = True, ratio_band=(0.05, 0.95), ratio_digits: int = 9) -> DataFrame:
    """Run cleaning steps 1-11 as row tags; returns every input row with ``_drop_step``.

    ``_drop_step`` is NULL for rows that survive and otherwise the first step
    that rejected the row. ``_filled`` counts gas cells the median filled.
    """
    keys = list(keys)
    measures = ["aqi", *POLLUTANTS, *WEATHER]
    d = current.select(*keys, time_col, *[nan_to_null(c).alias(c) for c in measures])
    d = d.withColumn(DROP, F.lit(None).cast("int"))
    # 1: a usable AQI, strictly inside (0, 500).
    d = _reject(d, 1, (F.col("aqi") > 0) & (F.col("aqi") < 500))
    # 2: negative pollutants are unknown; both particulate readings are required.
    d = d.withColumns({p: F.when(F.col(p) >= 0, F.col(p)) for p in POLLUTANTS})
    d = _reject(d, 2, F.col("pm25").isNotNull() & F.col("pm10").isNotNull())
    d = store(d)
    # 3: gas gaps take the station median of the surviving rows.
    limits = cut_lineage(d.where(_alive()).groupBy(*keys).agg(
        *[F.percentile(F.col(g), 0.5).alias(f"_med_{g}") for g in GASES]))
    small = limits.count() <= BROADCAST_SERIES
    ratio = ratio_expr(F.col("pm25"), F.col("aqi"))
    low, high = F.col("_band")[0], F.col("_band")[1]
    steps = [
        # 4-8: quartile fences and z-scores, each on the rows the last step left.
        _iqr_step(4, "aqi", iqr_multiplier),
        _iqr_step(5, "pm25", iqr_multiplier),
        _zscore_step(6, "pm25", z_threshold, z_min_rows),
        _iqr_step(7, "pm10", iqr_multiplier),
        _zscore_step(8, "pm10", z_threshold, z_min_rows),
        # 9: physically plausible values only.
        (9, [], domain_condition(temperature_bound=temperature_bound)),
        # 10: nothing later than the as-of time.
        (10, [], F.col(time_col) <= as_of_literal(as_of)),
        # 11: the PM2.5-to-AQI ratio inside the station's own percentile band.
        # Rounding keeps the order, so only ratios outside the exact band need it.
        (11, [F.percentile(ratio, list(ratio_band)).alias("_band")], ratio.between(low, high) | F.round(
            ratio, ratio_digits).between(F.round(low, ratio_digits), F.round(high, ratio_digits))),
    ]
    for i, (_, aggs, _) in enumerate(steps):
        if aggs:
            found = _judged(d, limits, keys, steps[:i], small).where(_alive()).groupBy(*keys).agg(*aggs)
            limits = cut_lineage(limits.join(found, keys, "left"))
    return _judged(d, limits, keys, steps, small).select(*d.columns, FILLED)


def _judged(d: DataFrame, limits: DataFrame, keys: list[str], steps: list[tuple], small: bool) -> DataFrame:
    """Rows with their gas gaps filled, tagged with the first of ``steps`` whose limits reject them."""
    d = d.join(F.broadcast(limits) if small else limits, keys, "left")
    filled = F.lit(0)
    for g in GASES:
        filled = filled + (_alive() & F.col(g).isNull() & F.col(f"_med_{g}").isNotNull()).cast("int")
    d = d.withColumn(FILLED, filled)
    d = d.withColumns({g: F.when(_alive(), F.coalesce(F.col(g), F.col(f"_med_{g}"))).otherwise(F.col(g))
                       for g in GASES})
    # One flat expression: a tag for each step, made from the tag before, would grow with every step.
    fails = [F.when(~F.coalesce(keep, F.lit(False)), F.lit(step)) for step, _, keep in steps]
    return d.withColumn(DROP, F.coalesce(F.col(DROP), *fails))


def centred_median3(w: Window, c: str) -> Column:
    """Median of a row and its two neighbours, ignoring NULLs (two values give their mean)."""
    vals = F.array_sort(F.array_compact(F.array(F.lag(F.col(c), 1).over(w), F.col(c),
                                                F.lead(F.col(c), 1).over(w))))
    n = F.size(vals)
    return (F.when(n == 3, F.get(vals, 1)).when(n == 2, (F.get(vals, 0) + F.get(vals, 1)) / 2.0)
            .when(n == 1, F.get(vals, 0)))


def median_smooth(df: DataFrame, cols=POLLUTANTS, *, keys=(SERIES_KEY,), order: str = TIME_COL,
                  min_rows: int = 3, **kw) -> DataFrame:
    """Replace each column by its centred 3-reading median within the series.

    ``<c>_raw`` keeps the value as it was. Series with ``min_rows`` rows or
    fewer are left unchanged. NaN is ignored like NULL.
    """
    d = df.withColumns({f"{c}_raw": F.col(c) for c in cols})
    d = d.withColumns({f"_m_{c}": nan_to_null(c) for c in cols})

    def build(w):
        return {f"_s_{c}": centred_median3(w, f"_m_{c}") for c in cols}

    out = series_windows(d, build, keys=keys, order=order, before=1, after=1, keep_position=True, **kw)
    big = F.col("_n") > min_rows
    out = out.withColumns({c: F.when(big, F.col(f"_s_{c}")).otherwise(F.col(f"{c}_raw")) for c in cols})
    return out.drop("_pos", "_n", *[f"_s_{c}" for c in cols], *[f"_m_{c}" for c in cols])


def clean_readings(current: DataFrame, *, as_of=DEFAULT_AS_OF, keys=(SERIES_KEY,), time_col: str = TIME_COL,
                   **kw) -> DataFrame:
    """Cleaned readings: rows surviving steps 1-11, with pollutants smoothed."""
    tagged = tag_cleaning_steps(current, as_of=as_of, keys=keys, time_col=time_col, **kw)
    survivors = tagged.where(_alive()).drop(DROP, FILLED)
    smoothed = median_smooth(survivors, keys=keys, order=time_col)
    return smoothed.select(*keys, time_col, *[c for c in CLEAN_COLUMNS if c not in (SERIES_KEY, TIME_COL)])


def cleaning_audit(current: DataFrame, *, as_of=DEFAULT_AS_OF, keys=(SERIES_KEY,), time_col: str = TIME_COL,
                   **kw) -> DataFrame:
    """Rows in, rows out and cells filled per station and cleaning step, with a retention grade."""
    keys = list(keys)
    tagged = tag_cleaning_steps(current, as_of=as_of, keys=keys, time_col=time_col, **kw)
    aggs = [F.count(F.lit(1)).alias("_total"), F.sum(FILLED).alias("_filled3")]
    aggs += [F.count_if(F.col(DROP) == s).alias(f"_d{s}") for s, _ in STEPS[:-1]]
    per_station = tagged.groupBy(*keys).agg(*aggs)
    survivors = tagged.where(_alive()).drop(DROP, FILLED)
    smoothed = median_smooth(survivors, keys=keys, order=time_col)
    changed = F.lit(0)
    for p in POLLUTANTS:
        changed = changed + (~F.col(p).eqNullSafe(F.col(f"{p}_raw"))).cast("int")
    smooth_counts = smoothed.groupBy(*keys).agg(F.sum(changed).alias("_changed"))
    d = per_station.join(smooth_counts, keys, "left")
    steps = []
    for s, name in STEPS:
        dropped_before = sum((F.col(f"_d{k}") for k, _ in STEPS[:-1] if k < s), F.lit(0))
        rows_in = F.col("_total") - dropped_before
        dropped = F.col(f"_d{s}") if s < 12 else F.lit(0)
        filled = (F.col("_filled3") if s == 3 else F.coalesce(F.col("_changed"), F.lit(0)) if s == 12
                  else F.lit(0))
        steps.append(F.struct(F.lit(s).alias("step"), F.lit(name).alias("step_name"),
                              rows_in.cast("bigint").alias("rows_in"),
                              (rows_in - dropped).cast("bigint").alias("rows_out"),
                              filled.cast("bigint").alias("values_filled")))
    out = d.select(*keys, "_total", F.inline(F.array(*steps)))
    final = F.sum(F.when(F.col("step") == 12, F.col("rows_out"))).over(Window.partitionBy(*keys))
    pct = F.try_divide(100.0 * final, F.col("_total"))
    out = out.withColumn("retention_pct", pct.cast("double"))
    grade = (F.when(F.col("retention_pct") > 90, "EXCELLENT").when(F.col("retention_pct") > 80, "GOOD")
             .when(F.col("retention_pct") > 70, "FAIR").otherwise("POOR"))
    return out.select(*keys, F.col("step").cast("int"), "step_name", "rows_in", "rows_out", "values_filled",
                      "retention_pct", grade.alias("grade"))


def iqr_filter(df: DataFrame, column: str = "pm25", multiplier: float = 1.5, *, keys=(SERIES_KEY,),
               time_col: str = TIME_COL) -> DataFrame:
    """Rows whose value lies inside the interpolated quartile fences of its station."""
    keys = list(keys)
    d = df.select(*keys, time_col, nan_to_null(column).alias("value")).where(F.col("value").isNotNull())
    stats = d.groupBy(*keys).agg(*[c.alias(n) for c, n in zip(iqr_fences(F.col("value"), multiplier),
                                                            ["lower", "upper"])])
    out = d.join(stats, keys)
    return out.where(F.col("value").between(F.col("lower"), F.col("upper")))


def zscore_filter(df: DataFrame, column: str = "pm25", threshold: float = 3.0, min_rows: int = 30, *,
                  keys=(SERIES_KEY,), time_col: str = TIME_COL) -> DataFrame:
    """Rows within ``threshold`` population deviations of the station mean; short stations pass whole."""
    keys = list(keys)
    d = df.select(*keys, time_col, F.col(column).alias("value"))
    v = nan_to_null("value")
    stats = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.avg(v).alias("_mean"),
                                 F.stddev_pop(v).alias("_sd"))
    out = d.join(stats, keys)
    keep = (F.col("_rows") <= min_rows) | (is_present("value") & (
        (F.col("_sd") == 0) | (F.try_divide(F.abs(F.col("value") - F.col("_mean")), F.col("_sd")) < F.lit(threshold))))
    return out.where(keep).select(*keys, time_col, "value")


def domain_range_filter(df: DataFrame, temperature_bound: bool = True) -> DataFrame:
    return df.where(domain_condition(temperature_bound=temperature_bound))


def ratio_band_filter(df: DataFrame, band=(0.05, 0.95), digits: int = 9, *, keys=(SERIES_KEY,),
                      time_col: str = TIME_COL) -> DataFrame:
    """Rows whose PM2.5/(AQI + 1) lies within the station's own percentile band, compared at ``digits``."""
    keys = list(keys)
    aqi, pm25 = nan_to_null("aqi"), nan_to_null("pm25")
    d = df.where((aqi > 0) & (aqi < 500) & pm25.isNotNull())
    d = d.select(*keys, time_col, "aqi", "pm25", ratio_expr(F.col("pm25"), F.col("aqi")).alias("ratio"))
    stats = d.groupBy(*keys).agg(F.percentile("ratio", list(band)).alias("_band"))
    out = d.join(stats, keys)
    keep = F.round("ratio", digits).between(F.round(F.col("_band")[0], digits), F.round(F.col("_band")[1], digits))
    return out.where(keep).drop("_band")
