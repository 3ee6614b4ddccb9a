"""Row-offset windows over long series, split into time chunks with halo rows.

A plain ``Window.partitionBy(station)`` puts every reading of a station in one
task. That is fine for hourly stations, but one hot station can hold a large
share of all readings. Here each series is cut into contiguous time chunks
whose width adapts to the series' own reading rate, so chunks hold roughly
``target_rows`` rows. Every chunk receives copies of the ``before`` rows that
precede it and the ``after`` rows that follow it ("halo" rows), so any window
frame within ``[-before, after]`` rows is evaluated exactly, chunk by chunk,
in parallel. Positions are global within the series. The rows are stored first,
since chunks and halos are found from their times; they pass one shuffle.

Series shorter than ``target_rows`` form a single chunk and get no halo rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.schema import SERIES_KEY, TIME_COL
from airshed.session import cut_lineage, store

POS = "_pos"        # 0-based position of the row in its series
SIZE = "_n"         # number of rows in the series
CHUNK = "_chunk"
OWN = "_own"
DEFAULT_TARGET_ROWS = 250_000
_EPOCH = "_epoch_s"


def carry_name(c: str) -> str:
    return f"_carry_{c}"


def _epoch_seconds(order: str) -> Column:
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            F.col(order).cast("timestamp_ntz"))


def series_widths(df: DataFrame, keys: list[str], target_rows: int) -> DataFrame:
    """Per series: ``_width``, the chunk width in seconds, NULL for series of at most ``target_rows`` rows.

    The rate is estimated from the series' row count and its central 98% time
    span (approximate quantiles, so clock faults do not stretch it). Widths
    are powers of two in seconds, at least one hour. The aggregation is
    partial, so a hot series is combined before the shuffle.
    """
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.percentile_approx(_EPOCH, [0.01, 0.99], 1000).alias("_q"))
    span = F.greatest(F.col("_q")[1] - F.col("_q")[0], F.lit(1)).cast("double")
    width_s = F.greatest(F.lit(3600.0), F.lit(float(target_rows)) * span / (F.col("_cnt") * 0.98))
    width = F.when(F.col("_cnt") > target_rows,
                   F.pow(F.lit(2.0), F.ceil(F.log2(width_s))).cast("bigint"))
    return stats.select(*keys, width.alias("_width"))


def has_long_series(df: DataFrame, keys: list[str], target_rows: int) -> bool:
    """True when some series holds more than ``target_rows`` rows (one small aggregation job)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
    return counts.where(F.col("_cnt") > target_rows).limit(1).count() > 0


def _edge_times(d: DataFrame, keys: list[str], rows: int, last: bool, name: str) -> DataFrame:
    """Per chunk, the times of its last (or first) ``rows`` rows."""
    t = F.col(_EPOCH)
    w = Window.partitionBy(*keys, CHUNK).orderBy(t.desc() if last else t)
    edge = d.select(*keys, CHUNK, _EPOCH).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= rows)
    return edge.groupBy(*keys, CHUNK).agg(F.collect_list(_EPOCH).alias(name))


def _halo_bound(times: str, w: Window, rows: int, latest: bool) -> Column:
    """The time of the ``rows``-th row beyond a chunk, from the edge times of the chunks in ``w``."""
    near = F.sort_array(F.flatten(F.collect_list(times).over(w)), not latest)
    return F.get(near, F.least(F.lit(rows), F.size(near)) - 1)


def chunk_table(d: DataFrame, keys: list[str], before: int, after: int, carry_last: list[str]) -> DataFrame:
    """Per chunk of the long series: ``_own`` describes it, ``_others`` the chunks whose halo may reach into it.

    Each is a struct of the chunk, the position of its first row, the series' length, the times that its halo rows
    lie between, and the carried values.
    """
    aggs = [F.count(F.lit(1)).alias("_c"), F.min(_EPOCH).alias("_first"), F.max(_EPOCH).alias("_last")]
    aggs += [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(_EPOCH))).alias(f"_last_{c}") for c in carry_last]
    chunks = d.groupBy(*keys, CHUNK).agg(*aggs)
    wk = Window.partitionBy(*keys).orderBy(CHUNK)
    earlier = wk.rowsBetween(Window.unboundedPreceding, -1)
    since, until = F.col("_first"), F.col("_last")
    if before:
        chunks = chunks.join(_edge_times(d, keys, before, True, "_lasts"), [*keys, CHUNK])
        since = F.coalesce(_halo_bound("_lasts", wk.rowsBetween(-before, -1), before, True), since)
    if after:
        chunks = chunks.join(_edge_times(d, keys, after, False, "_firsts"), [*keys, CHUNK])
        until = F.coalesce(_halo_bound("_firsts", wk.rowsBetween(1, after), after, False), until)
    own = F.struct(F.col(CHUNK).alias("chunk"), F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("start"),
                   F.sum("_c").over(Window.partitionBy(*keys)).alias("size"), since.alias("since"), until.alias("until"),
                   *[F.last(F.col(f"_last_{c}"), ignorenulls=True).over(earlier).alias(carry_name(c)) for c in carry_last])
    chunks = chunks.select(*keys, CHUNK, "_first", "_last", own.alias("_own"))
    # A halo comes from at most `before` chunks behind and `after` chunks ahead, since every chunk holds a row.
    others = F.collect_list("_own").over(wk.rowsBetween(-after, before))
    return chunks.select(*keys, CHUNK, "_own", F.filter(others, lambda x: (x["chunk"] != F.col(CHUNK)) & (
        x["since"] <= F.col("_last")) & (x["until"] >= F.col("_first"))).alias("_others"))


def _whole_series(d: DataFrame, build, keys, order, carry_last, keep_position) -> DataFrame:
    """Every series fits one task: a single window partitioned by the series key."""
    wo = Window.partitionBy(*keys).orderBy(F.col(order), F.col(_EPOCH))
    d = d.withColumns({POS: F.row_number().over(wo) - 1,
                       SIZE: F.count(F.lit(1)).over(Window.partitionBy(*keys))})
    d = d.withColumns({carry_name(c): F.lit(None).cast(dict(d.dtypes)[c]) for c in carry_last})
    w = Window.partitionBy(*keys).orderBy(POS)
    new_cols = build(w)
    out = d.select("*", *[expr.alias(name) for name, expr in new_cols.items()])
    drop = [_EPOCH] + [carry_name(c) for c in carry_last]
    if not keep_position:
        drop += [POS, SIZE]
    return out.drop(*drop)


def series_windows(df: DataFrame, build: Callable[[Window], dict[str, Column]], *,
                   keys: Iterable[str] = (SERIES_KEY,), order: str = TIME_COL,
                   before: int = 0, after: int = 0, carry_last: Iterable[str] = (),
                   target_rows: int = DEFAULT_TARGET_ROWS, keep_position: bool = False,
                   counted: DataFrame | None = None) -> DataFrame:
    """Add the columns ``build(w)`` returns, for a window ``w`` over each series.

    When no series exceeds ``target_rows`` rows, one plain window per series
    is used instead; the results are identical. To find out, the rows of
    ``df`` are counted, which runs its plan. Where that is expensive, name in
    ``counted`` a table that holds at least the same rows, such as the one
    that ``df`` was made from.

    ``w`` is partitioned by chunk and ordered by global position; frames must
    stay within ``before`` rows back and ``after`` rows ahead. ``carry_last``
    columns get a companion ``_carry_<c>``: the last non-null value of ``c``
    in earlier chunks, for forward fills that reach past the halo.
    With ``keep_position`` the result keeps ``_pos`` and ``_n``.
    """
    keys = list(keys)
    carry_last = list(carry_last)
    d = df.withColumn(_EPOCH, _epoch_seconds(order))
    if not has_long_series(d if counted is None else counted, keys, target_rows):
        return _whole_series(d, build, keys, order, carry_last, keep_position)
    # Only long series are cut, so the tables of widths and chunks are small.
    d = store(d)
    widths = F.broadcast(series_widths(d, keys, target_rows).where("_width is not null"))
    # Rows without a time come first, as in a window.
    d = d.withColumn(_EPOCH, F.coalesce(_EPOCH, F.lit(-2 ** 60)))
    cut = F.floor(F.col(_EPOCH) / F.col("_width")).cast("bigint")
    chunks = cut_lineage(chunk_table(d.join(widths, keys).withColumn(CHUNK, cut), keys, before, after, carry_last))

    # A row goes to its own chunk and to those whose halo it is part of. Short series have one chunk, without a number.
    rows = d.join(widths, keys, "left").withColumn("_home", cut).drop("_width")
    rows = rows.join(F.broadcast(chunks.withColumnRenamed(CHUNK, "_home")), [*keys, "_home"], "left")
    t = F.col(_EPOCH)
    halo = F.filter("_others", lambda x: F.when(x["chunk"] > F.col("_home"), t >= x["since"]).otherwise(t <= x["until"]))
    rows = rows.withColumn("_at", F.explode(F.when(F.col("_own").isNull(), F.array("_own")).otherwise(
        F.concat(F.array("_own"), halo)))).drop("_own", "_others")
    rows = rows.withColumns({CHUNK: F.col("_at.chunk"), OWN: F.col("_at.chunk").eqNullSafe(F.col("_home"))})

    whole = Window.partitionBy(*keys, CHUNK)
    ahead = F.count_if(F.col("_home") < F.col(CHUNK)).over(whole)
    u = rows.withColumns({
        POS: F.coalesce(F.col("_at.start"), F.lit(0)) + F.row_number().over(whole.orderBy(F.col(order), t)) - 1 - ahead,
        SIZE: F.coalesce(F.col("_at.size"), F.count(F.lit(1)).over(whole)),
        **{carry_name(c): F.col("_at")[carry_name(c)] for c in carry_last}}).drop("_at", "_home")
    w = whole.orderBy(POS)
    new_cols = build(w)
    out = u.select("*", *[expr.alias(name) for name, expr in new_cols.items()]).where(F.col(OWN))
    drop = [CHUNK, OWN, _EPOCH] + [carry_name(c) for c in carry_last]
    if not keep_position:
        drop += [POS, SIZE]
    return out.drop(*drop)
