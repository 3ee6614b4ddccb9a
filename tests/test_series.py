"""Chunked per-series windows must equal one plain window per series."""

from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from airshed.operators.series import POS, SIZE, carry_name, series_windows


def _rows():
    rows = []
    start = datetime(2024, 1, 1)
    # One long series with an irregular rate, gaps and nulls, one short
    # series, and a series of a single row.
    for i in range(400):
        t = start + timedelta(hours=i) + timedelta(minutes=(i * 37) % 50)
        value = None if i % 7 == 3 else float((i * 13) % 29)
        rows.append((1, t, value))
    for i in range(400, 460):
        rows.append((1, start + timedelta(days=40, hours=i), None if i % 11 else float(i)))
    for i in range(25):
        rows.append((2, start + timedelta(hours=3 * i), float(i)))
    rows.append((3, start, None))
    return rows


def _build(w):
    return {
        "lag1": F.lag("v", 1).over(w),
        "lag3": F.lag("v", 3).over(w),
        "lead2": F.lead("v", 2).over(w),
        "mean5": F.avg("v").over(w.rowsBetween(-4, 0)),
        "centre3": F.max("v").over(w.rowsBetween(-1, 1)),
        # Forward fill: the last value seen in this window partition, else the carry from earlier chunks.
        "ffill": F.coalesce(F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)),
                            F.col(carry_name("v"))),
    }


def _plain(df):
    w = Window.partitionBy("station_id").orderBy("datetime")
    d = df.withColumn(carry_name("v"), F.lit(None).cast("double"))
    d = d.select("*", *[e.alias(n) for n, e in _build(w).items()])
    return d.withColumn(POS, F.row_number().over(w) - 1).withColumn(
        SIZE, F.count(F.lit(1)).over(Window.partitionBy("station_id"))).drop(carry_name("v"))


def test_chunked_equals_plain(spark):
    df = spark.createDataFrame(_rows(), "station_id int, datetime timestamp, v double")
    want = sorted(_plain(df).collect(), key=lambda r: (r.station_id, r.datetime))
    for target in (5, 40, 10_000):
        got = series_windows(df, _build, before=6, after=2, carry_last=["v"], target_rows=target,
                             keep_position=True)
        got = sorted(got.select(*want[0].__fields__).collect(), key=lambda r: (r.station_id, r.datetime))
        assert len(got) == len(want)
        for a, b in zip(got, want):
            diff = {k: (a[k], b[k]) for k in a.__fields__ if a[k] != b[k]}
            assert not diff, (target, a.station_id, a.datetime, diff)


def test_counting_the_source_rows_changes_nothing(spark):
    source = spark.createDataFrame(_rows(), "station_id int, datetime timestamp, v double")
    df = source.where("v > 3")
    rows = lambda d: sorted(tuple(r) for r in d.select("station_id", "datetime", "back", POS, SIZE).fillna(-1.0).collect())
    build = lambda w: {"back": F.lag("v", 2).over(w)}
    want = rows(series_windows(df, build, before=2, keep_position=True))
    for target in (df.count(), 40):
        assert rows(series_windows(df, build, before=2, keep_position=True, target_rows=target, counted=source)) == want


def test_windows_on_windows_do_not_repeat_their_input(spark, capsys):
    df = spark.createDataFrame(_rows(), "station_id int, datetime timestamp, v double")
    sizes = []
    for name in ("one", "two", "three"):
        df = series_windows(df, lambda w: {name: F.lag("v", 2).over(w)}, before=2, after=1, target_rows=40)
        df.explain()
        sizes.append(capsys.readouterr().out.count("Window ["))
    assert sizes == sizes[:1] * 3


def test_rows_without_a_time_come_first(spark):
    df = spark.createDataFrame([*_rows(), (1, None, 7.0)], "station_id int, datetime timestamp, v double")
    build = lambda w: {"back": F.lag("v", 1).over(w)}
    rows = lambda target: sorted((r.station_id, str(r.datetime), str(r.back), r[POS], r[SIZE]) for r in series_windows(
        df, build, before=1, keep_position=True, target_rows=target).collect())
    assert rows(40) == rows(10_000)
