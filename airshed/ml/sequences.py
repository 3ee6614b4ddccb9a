"""Sequence regression on fixed-length windows of past readings.

Windows are scaled with train-row statistics, left-padded with zeros (the
scaled mean) to the longest window length so every station shares one
feature layout, flattened, and fitted with a pooled ridge regression.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.ml.selection import fit_standardizer
from airshed.operators.labels import SEQUENCE_FEATURES


def scaled_flat_windows(windows: DataFrame, stats: dict, max_length: int = 24) -> DataFrame:
    means = F.array(*[F.lit(float(stats[c][0] or 0.0)) for c in SEQUENCE_FEATURES])
    scales = F.array(*[F.lit(float(stats[c][1])) for c in SEQUENCE_FEATURES])
    width = len(SEQUENCE_FEATURES)

    def scale_step(step):
        return F.transform(step, lambda x, i: F.coalesce(
            F.try_divide(F.nanvl(x, F.lit(None).cast("double")) - F.get(means, i), F.get(scales, i)), F.lit(0.0)))

    scaled = F.transform(F.col("window"), scale_step)
    pad = F.array_repeat(F.array_repeat(F.lit(0.0), width), F.lit(max_length) - F.size(scaled))
    flat = F.flatten(F.concat(pad, scaled))
    return windows.withColumn("features", array_to_vector(flat))


def fit_sequence_model(spark: SparkSession, windows: DataFrame, train_rows: DataFrame,
                       min_windows: int = 20, reg: float = 10.0) -> DataFrame:
    """Fit on train windows and score test windows; empty when there are too few train windows."""
    schema = "station_id bigint, datetime timestamp_ntz, label double, prediction double"
    train_w = windows.where("split = 'train'")
    if train_w.count() < min_windows:
        return spark.createDataFrame([], schema)
    stats = fit_standardizer(train_rows, SEQUENCE_FEATURES)
    data = scaled_flat_windows(windows, stats)
    clean_label = F.nanvl(F.col("label"), F.lit(None).cast("double"))
    fit_rows = data.where("split = 'train'").withColumn("label", clean_label).where("label is not null")
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0).fit(
        fit_rows)
    scored = model.transform(data.where("split = 'test'"))
    return scored.select("station_id", "datetime", "label", F.col("prediction").cast("double"))
