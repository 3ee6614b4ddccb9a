"""Refreshed features equal features computed afresh, and only what changed is written."""

import random

from pyspark.sql import functions as F

from airshed.operators.features import VALUE_FEATURES, value_features
from airshed.plans.feature_refresh import REVISION, create_value_features, features_digest, refresh_features
from airshed.schema import POLLUTANTS


def _readings(spark, rows):
    measures = ", ".join(f"{c} double" for c in ["aqi", *POLLUTANTS])
    d = spark.createDataFrame(rows, f"station_id long, hour int, {measures}")
    return d.withColumn("datetime", F.expr("timestamp_ntz'2024-01-01' + make_dt_interval(0, hour)")).drop("hour")


def _rows(df):
    return {(r.station_id, r.datetime): str(tuple(r[c] for c in VALUE_FEATURES)) for r in df.collect()}


def test_refresh_writes_what_changed(spark, tmp_path):
    """Made-up readings with NaN, zeros and a gap longer than any lag; three batches add and correct some."""
    rnd = random.Random(3)
    value = lambda: rnd.choice([None, float("nan"), 0.0, *[rnd.uniform(1, 300) for _ in range(5)]])
    rows = {(s, h): [value() for _ in range(7)] for s in (1, 2, 3) for h in range(90) if h % 7}
    for h in range(30, 70):
        if (1, h) in rows:
            rows[1, h][2] = None
    frame = lambda found: _readings(spark, [(*k, *v) for k, v in found.items()])
    table = create_value_features(spark, str(tmp_path / "features"))
    table.upsert(value_features(frame(rows)).withColumn(REVISION, F.lit(0)), "revision-0")
    for batch in ({(1, 63): [9.0] * 7, (1, 64): [8.0] * 7}, {(2, 5): [7.0] * 7, (4, 1): [6.0] * 7}, {(3, 88): rows[3, 88]}):
        before = _rows(table.current())
        rows |= batch
        changes = refresh_features(table, frame(rows), frame(batch))
        afresh = _rows(value_features(frame(rows)))
        assert _rows(table.current()) == afresh
        assert _rows(changes) == {k: v for k, v in afresh.items() if before.get(k) != v}
        assert {(r.station_id, r.datetime) for r in changes.where("change = 'new'").collect()} == set(afresh) - set(before)
        assert refresh_features(table, frame(rows), frame(batch)).isEmpty()


def test_digests_differ_as_features_do(spark):
    """Only the digest of the stored features is compared, so it has to tell nulls in different places apart."""
    rest = [1.0] * (len(VALUE_FEATURES) - 2)
    pairs = [(0.0, 0.0), (0.0, None), (None, 0.0), (None, None), (float("nan"), None), (float("nan"), float("nan"))]
    d = spark.createDataFrame([(*p, *rest) for p in pairs], ", ".join(f"{c} double" for c in VALUE_FEATURES))
    assert d.select(features_digest()).distinct().count() == len(pairs)
    same = spark.createDataFrame([(0.0, 0.0, *rest), (-0.0, -0.0, *rest)], d.schema)
    assert same.select(features_digest()).distinct().count() == 1
