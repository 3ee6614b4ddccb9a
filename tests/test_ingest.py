"""Feed and history ingest: the stream and the batch backfill agree, and every payload is accounted for."""

import os
import tempfile

from pyspark.sql import functions as F
from airshed.sources.feature_table import FeatureTable


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merged_version_is_written_and_older_ones_stay(spark, tmp_path):
    rows = lambda *values: spark.createDataFrame(values, "id long, at timestamp_ntz, seq long, aqi double") \
        .withColumn("at", F.lit("2024-01-01").cast("timestamp_ntz"))
    table = FeatureTable(spark, str(tmp_path / "table")).create(rows((0, None, 0, 0.0)).schema, ["id"], "at", ["seq"])
    table.upsert(rows((1, None, 1, 10.0), (2, None, 1, 20.0)), "first")
    table.upsert(rows((2, None, 2, 25.0)), "second")
    values = lambda df: {r.id: r.aqi for r in df.collect()}
    assert table.merge() == 2 and table.read_log().count() == 2
    table.upsert(rows((2, None, 2, 25.0)), "second")
    assert values(table.current()) == {1: 10.0, 2: 25.0}
    table.upsert(rows((1, None, 3, 15.0)), "third")
    assert values(table.current()) == {1: 15.0, 2: 25.0}
    assert values(table.current(version=1)) == {1: 10.0, 2: 25.0}
