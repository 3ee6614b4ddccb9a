"""Per-station feature engineering: lags, rolling statistics, changes and row features.

Offsets count readings, not hours: after cleaning leaves gaps, "24 readings
back" is not always a day. All row-offset windows go through
:func:`airshed.operators.series.series_windows`, so a long series is split
into parallel chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import calendar_columns
from airshed.functions.interactions import dew_point_estimate, health_columns, pollutant_columns, weather_columns
from airshed.functions.levels import aqi_category_bin, aqi_category_code
from airshed.functions.values import nan_to_null
from airshed.operators.series import carry_name, series_windows
from airshed.schema import (AQI_LAGS, AQI_WINDOWS, POLLUTANT_LAGS, POLLUTANT_WINDOWS, POLLUTANTS,
                            SERIES_KEY, TIME_COL)

LAG_PLAN = [("aqi", AQI_LAGS)] + [(p, POLLUTANT_LAGS) for p in POLLUTANTS]
ROLLING_PLAN = [("aqi", AQI_WINDOWS)] + [(p, POLLUTANT_WINDOWS) for p in POLLUTANTS]
CHANGE_COLUMNS = ["aqi", *POLLUTANTS]
DEEPEST_LAG = max(k for _, lags in LAG_PLAN for k in lags)
VALUE_FEATURES = [*[f"{c}_lag_{k}" for c, lags in LAG_PLAN for k in lags],
                  *[f"{c}_{s}" for c in CHANGE_COLUMNS for s in ("diff_1", "diff_2", "pct_change")]]


def lag_exprs(w: Window, plan=LAG_PLAN) -> dict[str, Column]:
    return {f"{c}_lag_{k}": F.lag(F.col(c), k).over(w) for c, lags in plan for k in lags}


def rolling_exprs(w: Window, plan=ROLLING_PLAN) -> dict[str, Column]:
    out = {}
    for c, widths in plan:
        x = nan_to_null(c)
        for n in widths:
            frame = w.rowsBetween(1 - n, 0)
            out[f"{c}_rolling_mean_{n}"] = F.avg(x).over(frame)
            out[f"{c}_rolling_std_{n}"] = F.stddev_samp(x).over(frame)
            out[f"{c}_rolling_min_{n}"] = F.min(x).over(frame)
            out[f"{c}_rolling_max_{n}"] = F.max(x).over(frame)
    return out


def lag_features(df: DataFrame, plan=LAG_PLAN, *, keys=(SERIES_KEY,), order=TIME_COL, **kw) -> DataFrame:
    """``<c>_lag_<k>``: the stored value k readings earlier in the same series."""
    depth = max(k for _, lags in plan for k in lags)
    return series_windows(df, lambda w: lag_exprs(w, plan), keys=keys, order=order, before=depth, **kw)


def rolling_features(df: DataFrame, plan=ROLLING_PLAN, *, keys=(SERIES_KEY,), order=TIME_COL, **kw) -> DataFrame:
    """``<c>_rolling_<stat>_<n>``: mean, sample std, min and max of the last n readings."""
    depth = max(n for _, widths in plan for n in widths) - 1
    return series_windows(df, lambda w: rolling_exprs(w, plan), keys=keys, order=order, before=depth, **kw)


def change_features(df: DataFrame, cols=CHANGE_COLUMNS, *, keys=(SERIES_KEY,), order=TIME_COL, **kw) -> DataFrame:
    """``<c>_diff_1``, ``<c>_diff_2`` and ``<c>_pct_change`` per series.

    The fractional change uses values forward-filled within the series and is
    NULL where the earlier filled value is 0 (no infinities are produced).
    """
    d = df.withColumns({f"_v_{c}": nan_to_null(c) for c in cols})
    out = series_windows(d, lambda w: _change_with_prev(w, cols), keys=keys, order=order, before=2,
                         carry_last=[f"_v_{c}" for c in cols], **kw)
    return out.drop(*[f"_v_{c}" for c in cols])


def value_features(df: DataFrame, *, keys=(SERIES_KEY,), order=TIME_COL, **kw) -> DataFrame:
    """The columns of ``lag_features`` and ``change_features``, made in one pass over each series."""
    filled = {f"_v_{c}": nan_to_null(c) for c in CHANGE_COLUMNS}
    out = series_windows(df.withColumns(filled), lambda w: lag_exprs(w) | _change_with_prev(w, CHANGE_COLUMNS),
                         keys=keys, order=order, before=DEEPEST_LAG, carry_last=list(filled), **kw)
    return out.drop(*filled)


def _change_with_prev(w: Window, cols) -> dict[str, Column]:
    out = {}
    for c in cols:
        v = F.col(f"_v_{c}")
        filled = F.coalesce(F.last(v, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)),
                            F.col(carry_name(f"_v_{c}")))
        prev_filled = F.coalesce(F.last(v, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                 F.col(carry_name(f"_v_{c}")))
        has_prev = F.lag(F.lit(1), 1).over(w).isNotNull()
        out[f"{c}_diff_1"] = v - F.lag(v, 1).over(w)
        out[f"{c}_diff_2"] = v - F.lag(v, 2).over(w)
        out[f"{c}_pct_change"] = F.when(has_prev & (prev_filled != 0), F.try_divide(filled, prev_filled) - F.lit(1.0))
    return out


def calendar_features(df: DataFrame, time_col: str = TIME_COL) -> DataFrame:
    return df.withColumns(calendar_columns(time_col))


def reading_level_columns(aqi: str = "aqi") -> dict[str, Column]:
    return {"aqi_category_numeric": aqi_category_code(aqi), "aqi_category": aqi_category_bin(aqi)}


def weather_interaction_columns() -> dict[str, Column]:
    out = weather_columns()
    out["dew_point_est"] = dew_point_estimate("temperature", "humidity")
    return out


def engineered_columns(w: Window) -> dict[str, Column]:
    out = {}
    out.update(lag_exprs(w))
    out.update(rolling_exprs(w))
    out.update(_change_with_prev(w, CHANGE_COLUMNS))
    return out


def engineer_features(cleaned: DataFrame, *, keys=(SERIES_KEY,), order=TIME_COL, drop_incomplete: bool = True,
                      **kw) -> DataFrame:
    """The full feature set on cleaned readings, then rows with any gap removed.

    Lags, rolling statistics and changes share one chunked window pass; the
    calendar, interaction and health columns are row-local expressions added
    in a single projection.
    """
    d = cleaned.withColumns({f"_v_{c}": nan_to_null(c) for c in CHANGE_COLUMNS})
    out = series_windows(d, engineered_columns, keys=keys, order=order, before=24,
                         carry_last=[f"_v_{c}" for c in CHANGE_COLUMNS], **kw)
    out = out.drop(*[f"_v_{c}" for c in CHANGE_COLUMNS])
    row = {}
    row.update(calendar_columns(order))
    row.update(pollutant_columns())
    row.update(weather_columns())
    row["aqi_category"] = aqi_category_bin("aqi")
    out = out.withColumns(row)
    if drop_incomplete:
        out = drop_incomplete_rows(out)
    return out


def drop_incomplete_rows(df: DataFrame, exclude=()) -> DataFrame:
    """Keep rows with no NULL, NaN or infinite value in any column."""
    return df.where(complete_row_condition(df, exclude))


def complete_row_condition(df: DataFrame, exclude=()) -> Column:
    """True for rows with no NULL, NaN or infinite value in any column."""
    cond = F.lit(True)
    numeric = {"double", "float"}
    for name, dtype in df.dtypes:
        if name in exclude:
            continue
        c = F.col(name)
        part = c.isNotNull()
        if dtype in numeric:
            part = part & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
        cond = cond & part
    return cond


def feature_families() -> dict[str, list[str]]:
    """The columns that feature engineering adds, by the family whose expressions create them."""
    w = Window.partitionBy(SERIES_KEY).orderBy(TIME_COL)
    domain = ["aqi_category", *health_columns()]
    return {"lag": list(lag_exprs(w)), "rolling": list(rolling_exprs(w)), "time": list(calendar_columns(TIME_COL)),
            "rate_of_change": list(_change_with_prev(w, CHANGE_COLUMNS)),
            "interaction": [c for c in {**weather_columns(), **pollutant_columns()} if c not in domain], "domain": domain}
