"""Supervised-learning tables per station: labels, time splits, folds and sequence windows.

Offsets count readings. Positions are global within each station and come
from :func:`airshed.operators.series.series_windows`, so long stations are
numbered in parallel chunks rather than in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.operators.series import POS, SIZE, series_windows
from airshed.schema import POLLUTANTS, SERIES_KEY, TIME_COL

K = SERIES_KEY
SEQUENCE_FEATURES = [*POLLUTANTS, "temperature", "humidity", "pressure", "wind_speed"]
MULTI_STEP_TARGETS = ["aqi", "pm25", "pm10", "o3", "no2"]


def with_positions(df: DataFrame, keys=(SERIES_KEY,), order: str = TIME_COL,
                   counted: DataFrame | None = None) -> DataFrame:
    """Add ``_pos`` (0-based position in the series) and ``_n`` (series length)."""
    return series_windows(df, lambda w: {}, keys=keys, order=order, keep_position=True, counted=counted)


def single_step_labels(df: DataFrame, horizon: int = 1, target: str = "aqi", label: str = "label",
                       keys=(SERIES_KEY,), order: str = TIME_COL) -> DataFrame:
    """``label`` is ``target`` ``horizon`` rows later in the series; the last ``horizon`` rows are dropped."""
    out = series_windows(df, lambda w: {label: F.lead(F.col(target), horizon).over(w)}, keys=keys, order=order,
                         after=horizon, keep_position=True)
    return out.where(F.col(POS) < F.col(SIZE) - horizon).drop(POS, SIZE)


def multi_step_label_name(target: str, day: int) -> str:
    return f"{target}_t+{day}d"


def multi_step_labels(df: DataFrame, days: int = 3, steps_per_day: int = 24, targets=MULTI_STEP_TARGETS,
                      keys=(SERIES_KEY,), order: str = TIME_COL, counted: DataFrame | None = None) -> DataFrame:
    """``<c>_t+<d>d``: each target ``d · steps_per_day`` rows ahead, for days 1 to ``days``."""
    def build(w):
        return {multi_step_label_name(c, d): F.lead(F.col(c), d * steps_per_day).over(w)
                for c in targets for d in range(1, days + 1)}
    return series_windows(df, build, keys=keys, order=order, after=days * steps_per_day, counted=counted)


def test_count(n: Column, fraction: float) -> Column:
    """ceil(fraction · n) with exact decimal arithmetic, so 0.2 · 10 is 2, not 3."""
    num, den = _as_ratio(fraction)
    return F.floor((n * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("bigint")


def _as_ratio(x: float) -> tuple[int, int]:
    from fractions import Fraction
    f = Fraction(str(x)).limit_denominator(10 ** 6)
    return f.numerator, f.denominator


def chronological_split(df: DataFrame, test_fraction: float = 0.2, keys=(SERIES_KEY,),
                        order: str = TIME_COL, counted: DataFrame | None = None) -> DataFrame:
    """``position`` from 1 and ``split``: the last ceil(fraction · n) rows of each series are 'test'."""
    d = with_positions(df, keys, order, counted)
    position = F.col(POS) + 1
    n_test = test_count(F.col(SIZE), test_fraction)
    split = F.when(position > F.col(SIZE) - n_test, "test").otherwise("train")
    return d.withColumns({"position": position.cast("bigint"), "split": split, "_n_train": F.col(SIZE) - n_test}
                         ).drop(POS, SIZE)


def labelled_split(df: DataFrame, horizon: int = 1, test_fraction: float = 0.2, target: str = "aqi",
                   label: str = "label", keys=(SERIES_KEY,), order: str = TIME_COL,
                   counted: DataFrame | None = None) -> DataFrame:
    """:func:`single_step_labels` then :func:`chronological_split`, in one window pass.

    Dropping a series' last ``horizon`` rows leaves every earlier row's
    position unchanged, so positions and the labelled series length come
    straight from the labelling pass. ``counted`` is that of :func:`series_windows`.
    """
    out = series_windows(df, lambda w: {label: F.lead(F.col(target), horizon).over(w)}, keys=keys, order=order,
                         after=horizon, keep_position=True, counted=counted)
    n = F.col(SIZE) - horizon
    out = out.where(F.col(POS) < n)
    position = F.col(POS) + 1
    n_test = test_count(n, test_fraction)
    split = F.when(position > n - n_test, "test").otherwise("train")
    return out.withColumns({"position": position.cast("bigint"), "split": split, "_n_train": n - n_test}
                           ).drop(POS, SIZE)


def time_series_folds(df: DataFrame, k: int = 5, keys=(SERIES_KEY,), order: str = TIME_COL) -> DataFrame:
    """Expanding-window folds: fold j tests the block of t = n // (k+1) rows at n − (k − j)·t, trains before it."""
    d = with_positions(df, keys, order)
    t = F.floor(F.col(SIZE) / (k + 1))
    d = d.withColumn("_t", t).where(F.col("_t") > 0)
    d = d.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    start = F.col(SIZE) - (F.lit(k) - F.col("fold")) * F.col("_t")
    role = F.when(F.col(POS) < start, "train").when(F.col(POS) < start + F.col("_t"), "test")
    d = d.withColumn("role", role).where(F.col("role").isNotNull())
    return d.withColumns({"fold": F.col("fold").cast("int"), "position": F.col(POS).cast("bigint")}).drop(
        POS, SIZE, "_t")


def sequence_windows(split_rows: DataFrame, features=SEQUENCE_FEATURES, max_length: int = 24,
                     label: str = "label", keys=(SERIES_KEY,), order: str = TIME_COL) -> DataFrame:
    """Windows of the ``L`` feature vectors before each row, within one split, paired with the row's label.

    ``L = min(max_length, train rows // 4)`` per series. ``split_rows`` carries
    ``split`` and ``_n_train`` from :func:`chronological_split`.
    """
    vec = F.array(*[F.col(c).cast("double") for c in features])
    d = split_rows.withColumn("_vec", vec)
    out = series_windows(d, lambda w: {"_hist": F.collect_list("_vec").over(w.rowsBetween(-max_length, -1))},
                         keys=keys, order=order, before=max_length, keep_position=True)
    length = F.least(F.lit(max_length), F.floor(F.col("_n_train") / 4))
    split_start = F.when(F.col("split") == "train", F.lit(0)).otherwise(F.col("_n_train"))
    out = out.withColumn("_L", length).where((F.col("_L") >= 1) & (F.col(POS) - F.col("_L") >= split_start))
    window = F.slice(F.col("_hist"), F.size("_hist") - F.col("_L") + 1, F.col("_L"))
    return out.select(*keys, order, "split", window.alias("window"), F.col(label).alias("label"),
                      F.col("_L").cast("int").alias("window_length"))


def zero_variance_columns(df: DataFrame, columns: list[str], keys=(SERIES_KEY,)) -> DataFrame:
    """Per series, columns whose present values are all equal (at least one), with that value."""
    aggs = []
    for c in columns:
        x = F.when(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
        aggs += [F.min(x).alias(f"mn_{c}"), F.max(x).alias(f"mx_{c}")]
    stats = df.groupBy(*keys).agg(*aggs)
    long = stats.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"mn_{c}").alias("value"), F.col(f"mx_{c}").alias("_max"))
        for c in columns])))
    return long.where(F.col("value").isNotNull() & (F.col("value") == F.col("_max"))).drop("_max")
