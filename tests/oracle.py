"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _same(a, b, rel: float, abs_: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_matches(spark_df, sql: str, root: str, keys: list[str], rel: float = 1e-6, abs_: float = 1e-7,
                   columns: list[str] | None = None) -> int:
    got = spark_df.toPandas()
    want = duck_frame(sql, root)
    cols = columns or list(got.columns)
    assert list(got.columns) == list(spark_df.columns)
    missing = [c for c in cols if c not in want.columns]
    assert not missing, f"oracle lacks columns {missing}"
    assert len(got) == len(want), f"row count {len(got)} != oracle {len(want)}"
    got = got.sort_values(keys, kind="mergesort").reset_index(drop=True)
    want = want.sort_values(keys, kind="mergesort").reset_index(drop=True)
    for c in cols:
        bad = [i for i in range(len(got)) if not _same(got.at[i, c], want.at[i, c], rel, abs_)]
        assert not bad, (f"column {c}: {len(bad)} mismatches, first at key "
                         f"{got.loc[bad[0], keys].to_dict()}: {got.at[bad[0], c]!r} vs {want.at[bad[0], c]!r}")
    return len(got)
