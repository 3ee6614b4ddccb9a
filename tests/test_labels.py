"""The one-pass label-and-split equals labelling followed by a chronological split."""

from datetime import datetime, timedelta

import pytest

from airshed.jobs import training
from airshed.operators import labels as lb, series


def test_labelled_split_equals_two_passes(spark):
    rows = []
    for station, n in ((1, 37), (2, 5), (3, 1), (4, 2)):
        for i in range(n):
            rows.append((station, datetime(2024, 3, 1) + timedelta(hours=i), float(i * station % 17)))
    df = spark.createDataFrame(rows, "station_id bigint, datetime timestamp_ntz, aqi double")
    for horizon in (1, 3):
        want = lb.chronological_split(lb.single_step_labels(df, horizon))
        got = lb.labelled_split(df, horizon)
        assert sorted(got.columns) == sorted(want.columns)
        key = lambda r: (r.station_id, r.datetime)
        assert sorted(got.select(*want.columns).collect(), key=key) == sorted(want.collect(), key=key)


@pytest.mark.parametrize("job", [training.model_rows, training.training_set_build])
def test_looking_for_long_series_repeats_no_windows(spark, small_root, monkeypatch, job):
    plans, find = [], series.has_long_series

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return find(df, *args)

    monkeypatch.setattr(series, "has_long_series", noted)
    job(spark, small_root)
    assert len(plans) == 3 and not any("Window" in p for p in plans)
