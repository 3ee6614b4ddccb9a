"""Spells of unhealthy air: the same whether messages come at once, in pieces, late or again."""

import os
import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from airshed.jobs import alerts
from airshed.operators.spells import unhealthy_spells
from tests.oracle import assert_matches

START = datetime(2024, 5, 1)


@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_alerts_match_duckdb_statement(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = alerts.unhealthy_air_alerts(spark, folder)
    assert assert_matches(found, alerts.UNHEALTHY_AIR_ALERTS_SQL, folder, ["station_id", "started_at"]) > 0


def message(i, hour, aqi, station=1):
    """A feed message made up for the test."""
    at = START + timedelta(hours=hour)
    return i, f"s{station}", at, START + timedelta(days=9, seconds=i), f'{{"status": "ok", "data": {{"aqi": {aqi}}}}}'


# In this order: two spells and a single reading, a message that joins the spells, one that splits them again, two that
# take the first and the last reading out of their spells, and one without a value beside one that extends a spell.
BATCHES = [[message(i, h, 160 + h) for i, h in enumerate([0, 1, 2, 7, 8, 30])] + [message(90, 3, 180, station=2)],
           [message(10, 4.5, 210)], [message(11, 4.5, 90)], [message(12, 0, 120), message(13, 30, 20)],
           [message(14, 8, '"-"'), message(15, 9, 155)]]
FEED = "message_id long, station_code string, collected_at timestamp_ntz, received_at timestamp_ntz, payload string"


def test_late_messages_correct_published_alerts(spark, root, tmp_path):
    tables = tmp_path / "tables"
    spark.createDataFrame([(1, "s1"), (2, "s2")], "station_id long, station_code string").write.parquet(
        str(tables / "stations.parquet"))
    shutil.copy(os.path.join(root, "aqi_bands.parquet"), tables / "aqi_bands.parquet")
    seen = []
    for batch in BATCHES:
        # Every call resumes the same stream after a stop.
        spark.createDataFrame(batch, FEED).coalesce(1).write.mode("append").parquet(str(tables / "feed_payloads.parquet"))
        found = alerts.unhealthy_air_alerts(spark, str(tables), str(tmp_path / "resumed"))
        rows = sorted(tuple(r) for r in found.collect())
        seen.append([((r[1] - START) / timedelta(hours=1), (r[2] - START) / timedelta(hours=1), r[3], r[4])
                     for r in rows if r[0] == 1])
    assert sorted(map(tuple, alerts.unhealthy_air_alerts(spark, str(tables)).collect())) == rows
    single = (30, 30, 1, 190)
    assert seen == [[(0, 2, 3, 162), (7, 8, 2, 168), single], [(0, 8, 6, 210), single],
                    [(0, 2, 3, 162), (7, 8, 2, 168), single], [(1, 2, 2, 162), (7, 8, 2, 168)],
                    [(1, 2, 2, 162), (7, 9, 2, 167)]]


def test_alerts_do_not_depend_on_how_the_feed_is_cut(spark, small_root, tmp_path):
    feed = spark.read.parquet(os.path.join(small_root, "feed_payloads.parquet"))
    folder = tmp_path / "tables"
    feed.repartition(3, F.xxhash64("message_id")).write.parquet(str(folder / "feed_payloads.parquet"))
    for name in ("stations", "aqi_bands"):
        shutil.copy(os.path.join(small_root, f"{name}.parquet"), folder / f"{name}.parquet")
    cut = alerts.unhealthy_air_alerts(spark, str(folder), max_files_per_trigger=1)
    whole = alerts.unhealthy_air_alerts(spark, small_root)
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, whole.collect()))


def test_a_long_series_gives_the_same_spells(spark, monkeypatch):
    from airshed.operators import spells as module
    rows = [(1, START + timedelta(minutes=40 * i), float(100 + (i * i) % 97)) for i in range(600)]
    readings = spark.createDataFrame(rows, "station_id long, datetime timestamp_ntz, aqi double")
    want = sorted(map(tuple, unhealthy_spells(readings).collect()))
    plain = module.series_windows
    monkeypatch.setattr(module, "series_windows", lambda *args, **options: plain(*args, **options, target_rows=50))
    assert sorted(map(tuple, unhealthy_spells(readings).collect())) == want and len(want) > 20
