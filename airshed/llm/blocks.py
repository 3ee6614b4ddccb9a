"""Finding what documents have in common without bringing their texts together.

Documents are dealt into blocks of bounded size. A block sends each distinct hash that it holds once, packed by bucket,
and learns from the buckets which of its hashes also stand elsewhere. So a passage that a third of all documents share
costs one entry for each block, not one for each document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.session import work_dir

BLOCK_BYTES = 2 << 20
LEAST_BLOCKS = 256
BLOCKS_PER_BUCKET = 8

NO_HASHES = np.zeros(0, np.uint64)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's result to the session's shared folder and read it back, so that no later loss repeats the step."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_blocks(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, int]:
    """Columns doc_id, text (null as empty), key (of the row's content) and block, and the number of blocks."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, size // BLOCK_BYTES)
    key = F.xxhash64("doc_id", text_col)
    return docs.select("doc_id", F.coalesce(text_col, F.lit("")).alias("text"), key.alias("key"),
                       F.pmod(key, F.lit(blocks)).cast("int").alias("block")), blocks


def by_key(rows: pa.Table) -> pa.Table:
    """The rows of a block in the one order that all steps see."""
    return rows.sort_by("key").combine_chunks()


def packed(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def unpacked(column: pa.ChunkedArray, kind=np.uint64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def dealt(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal places together, the distinct places, and where each begins (and the last ends)."""
    order = np.argsort(place, kind="stable")
    distinct, first = np.unique(place[order], return_index=True)
    return order, distinct, np.r_[first, len(place)]


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values stand in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _meet(rows: pa.Table, crowd: int | None = None) -> pa.Table:
    once, many = unpacked(rows["once"]), unpacked(rows["many"])
    found = np.sort(np.concatenate([once, many, many]))
    common = np.unique(found[1:][found[1:] == found[:-1]])
    own = [np.frombuffer(a + b, np.uint64) for a, b in zip(rows["once"].to_pylist(), rows["many"].to_pylist())]
    kept = [values[is_in(values, common)] for values in own]
    found = pa.table({"block": rows["block"], "common": packed(kept)})
    if crowd is not None:
        distinct, n = np.unique(np.concatenate([once, many]), return_counts=True)
        crowded = [is_in(values, distinct[n >= crowd]) for values in kept]
        found = pa.table({"block": rows["block"], "common": packed([k[~c] for k, c in zip(kept, crowded)]),
                          "crowded": packed([k[c] for k, c in zip(kept, crowded)])})
    return found.filter(pa.array([len(k) > 0 for k in kept], pa.bool_()))


def common_hashes(docs: DataFrame, blocks: int,
                  hashes: Callable[[pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray]],
                  known: DataFrame | None = None, crowd: int | None = None) -> DataFrame:
    """The hashes of each block that also stand elsewhere, as rows of (block, common).

    With ``crowd``, hashes that stand in so many blocks come in a column of their own, ``crowded``.

    ``hashes`` gets the rows of a block and the hashes already known to be common, and returns the distinct hashes
    that the block holds and whether each stands in it more than once.
    """
    buckets = max(LEAST_BLOCKS, blocks // BLOCKS_PER_BUCKET)

    def send(rows: pa.Table, common: np.ndarray) -> pa.Table:
        values, repeated = hashes(by_key(rows), common)
        order, places, bounds = dealt((values % np.uint64(buckets)).astype(np.int32))
        values, repeated = values[order], repeated[order]
        runs = [slice(a, b) for a, b in zip(bounds, bounds[1:])]
        block = rows["block"][0].as_py() if rows.num_rows else 0
        return pa.table({"bucket": pa.array(places, pa.int32()), "block": pa.array([block] * len(places), pa.int32()),
                         "once": packed([values[r][~repeated[r]] for r in runs[:len(places)]]),
                         "many": packed([values[r][repeated[r]] for r in runs[:len(places)]])})

    schema = "bucket int, block int, once binary, many binary"
    if known is None:
        sent = docs.groupBy("block").applyInArrow(lambda rows: send(rows, NO_HASHES), schema)
    else:
        sent = docs.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
            lambda rows, common: send(rows, np.sort(unpacked(common["common"]))), schema)
    schema = "block int, common binary" + (", crowded binary" if crowd is not None else "")
    return sent.groupBy("bucket").applyInArrow(lambda rows: _meet(rows, crowd), schema)


def distinct_hashes(values: np.ndarray, owners: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes, and which of them stand more than once (with owners: in more than one of them)."""
    order = np.argsort(values, kind="stable")
    distinct, first, count = np.unique(values[order], return_index=True, return_counts=True)
    if owners is None or not len(values):
        return distinct, count > 1
    owners = owners[order]
    return distinct, np.minimum.reduceat(owners, first) != np.maximum.reduceat(owners, first)
