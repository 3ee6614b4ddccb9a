"""Named Parquet tables under a data root, and the current version of the feature table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.schema import SERIES_KEY, TIME_COL


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def latest_per_key(df: DataFrame, keys: list[str], order: list, limit: int = 1,
                   rank_col: str | None = None) -> DataFrame:
    """Keep the first ``limit`` rows per key under ``order``.

    Planned as a window group limit, which Spark also applies before the
    shuffle, so repeated keys are thinned map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= limit)
    return out if rank_col else out.drop(name)


def current_readings(readings: DataFrame, keys=(SERIES_KEY, TIME_COL)) -> DataFrame:
    """One row per (station, time): the write with the highest ``ingest_seq``.

    Exact replays share an ``ingest_seq`` and are copies, so any of them may
    win; corrections carry a later sequence and replace what they correct.
    The shuffle is on the full key, which spreads even a hot station evenly.
    """
    return latest_per_key(readings, list(keys), [F.col("ingest_seq").desc()])


def load_current_readings(spark: SparkSession, root: str) -> DataFrame:
    return current_readings(read_table(spark, root, "station_readings"))
