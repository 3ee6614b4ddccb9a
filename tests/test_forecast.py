"""Forecast scenario rows follow their rule, checked row by row against each station's latest reading."""

import math

from airshed.jobs import dashboard
from airshed.schema import POLLUTANTS


def test_scenarios_decay_from_latest(spark, small_root):
    latest = {r.station_id: r for r in dashboard.latest_reading(spark, small_root).collect()}
    rows = dashboard.forecast_scenarios(spark, small_root, days=3).collect()
    assert len(rows) == 3 * len(latest)
    for r in rows:
        base = latest[r.station_id]
        assert r.day in (1, 2, 3)
        assert r.aqi == base.aqi and r.temperature == base.temperature and r.humidity == base.humidity
        for p in POLLUTANTS:
            want = base[p] if r.day == 1 or base[p] is None else base[p] * 0.95 ** (r.day - 1)
            if want is None or (isinstance(want, float) and math.isnan(want)):
                assert r[p] is None or math.isnan(r[p])
            else:
                assert math.isclose(r[p], want, rel_tol=1e-12, abs_tol=1e-12)
        for name in ("hour_sin", "hour_cos", "day_sin", "day_cos", "month_sin", "month_cos"):
            assert -1.0 - 1e-12 <= r[name] <= 1.0 + 1e-12
