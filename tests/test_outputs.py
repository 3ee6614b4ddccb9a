"""Jobs that write their results: what is on disk after a call equals what the call returned."""

import os

from airshed.jobs import features


def test_each_engineered_column_has_one_family(spark, root):
    rows = features.feature_groups(spark, root).collect()
    sizes = {}
    for row in rows:
        sizes[row.family] = sizes.get(row.family, 0) + 1
    assert len({r.feature for r in rows}) == len(rows)
    assert sizes == {"lag": 30, "rolling": 88, "time": 17, "rate_of_change": 21, "interaction": 11, "domain": 5}
