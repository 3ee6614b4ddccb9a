"""Removing byte strings that an earlier document already holds, with suffix arrays over sampled positions.

In every window of the minimum length the smallest hash of a short substring marks an anchor, so equal windows have
equal anchors at the same place. Only anchors that stand in several documents go on. Their suffixes, with the bytes
before them, are gathered by anchor and sorted: multikey quicksort down to a shallow depth, then blind tries for the
groups that still agree. Common prefixes of neighbours in the sorted order tell which windows are equal.

An anchor in a crowd of documents, as in a line that many of them share, would bring the surroundings of all of them to
one task. Its windows are looked up first, and only those that stand in several documents go on, each by its own hash.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.blocks import (BLOCKS_PER_BUCKET, LEAST_BLOCKS, by_key, common_hashes, dealt, distinct_hashes, in_blocks,
                                is_in, packed, unpacked)
from airshed.llm.text import Rolling, pieces, rolling_bytes, utf8

MATCH_BYTES = 50
ANCHOR_BYTES = 24
SHALLOW_WORDS = 2

#: Documents that may hold an anchor before its windows go separate ways.
CROWD = 5000

#: Windows that can hold one anchor, and the bytes of an anchor's surroundings: those from it on, those before it
#: backwards, and filling up to whole 8-byte words. OUTSIDE, which no UTF-8 text holds, stands beyond a text's ends.
SHIFTS = MATCH_BYTES - ANCHOR_BYTES + 1
CONTEXT = np.r_[np.arange(MATCH_BYTES), -np.arange(1, SHIFTS)]
CONTEXT_WORDS = -(-len(CONTEXT) // 8)
OUTSIDE = 0xFF

#: CONTEXT in the order of the text, in which surroundings compress best on their way between tasks.
TEXT_ORDER = np.argsort(CONTEXT)

_LAST = np.iinfo(np.int64).max


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """The smallest or largest of every ``size`` neighbours, by doubling."""
    width, out = 1, values
    while width * 2 <= size:
        out = pick(out[:-width], out[width:])
        width *= 2
    return pick(out[:len(out) - (size - width)], out[size - width:]) if size > width else out


def _least(rolling: Rolling, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash at each position, and for each window the smallest hash in it (0 if it doesn't lie in one text)."""
    values = rolling.windows(ANCHOR_BYTES) | np.uint64(1)
    least = _sliding(values, SHIFTS, np.minimum)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(least)]
    least[np.arange(len(least)) + MATCH_BYTES > ends] = 0
    return values, least


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchor positions of all windows that lie in one text, and the anchors' hashes."""
    if len(data) < MATCH_BYTES:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    values, least = _least(rolling_bytes(data), offsets)
    edge = np.zeros(SHIFTS - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), SHIFTS, np.maximum) == values)
    return at, values[at]


def windows_of(data: np.ndarray, offsets: np.ndarray, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows whose anchor is one of ``crowded``, which is sorted."""
    if len(data) < MATCH_BYTES or not len(crowded):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rolling = rolling_bytes(data)
    at = np.flatnonzero(is_in(_least(rolling, offsets)[1], crowded))
    return at, rolling.of(at, at + MATCH_BYTES)


def crowd_blocks(blocks: int) -> int:
    """In how many of the blocks an anchor stands that CROWD documents hold, as these are dealt out by chance."""
    return math.ceil(blocks * -math.expm1(-CROWD / blocks))


def surroundings(data: np.ndarray, offsets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The bytes around each position in the order of CONTEXT, as rows of big-endian words."""
    text = np.searchsorted(offsets, at, "right") - 1
    places = at[:, None] + CONTEXT
    inside = (places >= offsets[text][:, None]) & (places < offsets[text + 1][:, None])
    out = np.zeros((len(at), 8 * CONTEXT_WORDS), np.uint8)
    out[:, :len(CONTEXT)] = np.where(inside, data[np.where(inside, places, 0)], OUTSIDE)
    return out


def _pack(strings: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(strings[:, TEXT_ORDER]).tobytes())


def _unpack(packs: list[bytes]) -> np.ndarray:
    strings = np.frombuffer(b"".join(map(zstandard.decompress, packs)), np.uint8).reshape(-1, len(CONTEXT))
    out = np.zeros((len(strings), 8 * CONTEXT_WORDS), np.uint8)
    out[:, TEXT_ORDER] = strings
    return out


def _split(order: np.ndarray, group: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sort the tied places of ``order`` by key within their groups, in place; returns the finer groups."""
    inner = np.lexsort((keys, group[tied]))
    order[tied], keys = order[tied][inner], keys[inner]
    fresh = np.r_[True, group[1:] != group[:-1]]
    fresh[tied[1:][(keys[1:] != keys[:-1]) & (group[tied[1:]] == group[tied[:-1]])]] = True
    return np.cumsum(fresh) - 1


def deep_shallow_order(strings: np.ndarray, shallow: int = SHALLOW_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of bytes; returns the order and the common prefix of each row with the one before (0 for the first).

    Multikey quicksort compares one word at a time, and only within groups that agree so far. After ``shallow`` words
    the rest is ordered by blind tries, all groups at once: a node knows just the first word in which its members
    differ, skips everything before it, and branches there.
    """
    words = strings.view(">u8").astype(np.uint64)
    order, group = np.arange(len(words)), np.zeros(len(words), np.int64)

    def tied() -> np.ndarray:
        return np.flatnonzero(np.bincount(group, minlength=1)[group] > 1)

    for depth in range(shallow):
        if len(at := tied()):
            group = _split(order, group, at, words[order[at], depth])
    at = tied()
    while len(at):
        first = np.flatnonzero(np.r_[True, group[at][1:] != group[at][:-1]])
        size = np.diff(np.r_[first, len(at)])
        members = words[order[at]]
        differs = np.logical_or.reduceat(members != np.repeat(members[first], size, axis=0), first, axis=0)
        open_ = np.repeat(differs.any(1), size)
        branch = np.repeat(differs.argmax(1), size)[open_]
        at = at[open_]
        if len(at):
            group = _split(order, group, at, words[order[at], branch])
            at = at[np.bincount(group)[group[at]] > 1]
    return order, _common_prefix(strings[order])


def _common_prefix(rows: np.ndarray) -> np.ndarray:
    differs = rows[1:] != rows[:-1]
    return np.r_[0, np.where(differs.any(1), differs.argmax(1), rows.shape[1])].astype(np.int64)[:len(rows)]


def earlier_windows(strings: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each row, a bit for every shift at which its window also stands in a row with a smaller document.

    The window at shift ``j`` begins ``j`` bytes before the anchor. Two rows share it if they agree on that many bytes
    backwards and on the rest forwards.
    """
    if not len(docs):
        return np.zeros(0, np.uint32)
    order, forward = deep_shallow_order(strings)
    strings, docs = strings[order], docs[order]
    left = np.zeros((len(docs), 8 * -(-(SHIFTS - 1) // 8)), np.uint8)
    left[:, :SHIFTS - 1] = strings[:, MATCH_BYTES:MATCH_BYTES + SHIFTS - 1]
    back_order, backward = deep_shallow_order(left)
    own = strings != OUTSIDE
    ahead = np.where(own[:, :MATCH_BYTES].all(1), MATCH_BYTES, own[:, :MATCH_BYTES].argmin(1))
    behind = own[:, MATCH_BYTES:MATCH_BYTES + SHIFTS - 1]
    behind = np.where(behind.all(1), SHIFTS - 1, behind.argmin(1))
    masks, back = np.zeros(len(docs), np.uint32), np.zeros(len(docs), np.int64)
    for shift in range(SHIFTS):
        back[back_order] = np.cumsum(backward < shift)
        same = np.cumsum(forward < MATCH_BYTES - shift) * (len(docs) + 1) + back
        by_window = np.argsort(same, kind="stable")
        first = np.flatnonzero(np.r_[True, same[by_window][1:] != same[by_window][:-1]])
        smallest = np.empty(len(docs), np.int64)
        smallest[by_window] = np.repeat(np.minimum.reduceat(docs[by_window], first),
                                        np.diff(np.r_[first, len(docs)]))
        hit = (smallest < docs) & (behind >= shift) & (ahead >= MATCH_BYTES - shift)
        masks |= hit.astype(np.uint32) << np.uint32(shift)
    out = np.empty_like(masks)
    out[order] = masks
    return out


def _ids(rows: pa.Table) -> np.ndarray:
    return rows["doc_id"].fill_null(_LAST).to_numpy()


def _standing(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray,
              known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, hashes and documents of the windows whose hash is one of ``known``, which is sorted."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    values = rolling_bytes(data).windows(MATCH_BYTES)
    at = np.flatnonzero(is_in(values, known))
    text = np.searchsorted(offsets, at, "right") - 1
    whole = at + MATCH_BYTES <= offsets[text + 1]
    return at[whole], values[at[whole]], ids[text[whole]]


def _repeated(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, first: np.ndarray,
              earlier: np.ndarray) -> np.ndarray:
    """Starts of all windows that an earlier document holds.

    ``first`` has a start of each window to look for, in the first document here that holds it, and ``earlier`` tells
    whether one before that holds it too.
    """
    if not len(first):
        return first
    values = rolling_bytes(data).of(first, first + MATCH_BYTES)
    order = np.argsort(values)
    values, first, earlier = values[order], first[order], earlier[order]
    at, own, owners = _standing(data, offsets, ids, values)
    which = np.searchsorted(values, own)
    return at[earlier[which] | (owners > ids[np.searchsorted(offsets, first, "right") - 1][which])]


def to_compare(rows: DataFrame, blocks: int) -> DataFrame:
    """What the blocks send to be compared, by bucket: surroundings of common anchors, and windows of crowded ones."""
    buckets = max(LEAST_BLOCKS, blocks // BLOCKS_PER_BUCKET)

    names = {"bucket": pa.int32(), "block": pa.int32(), "docs": pa.binary(), "places": pa.binary(),
             "strings": pa.binary(), "later": pa.binary(), "alone": pa.bool_()}

    def sent(block: pa.Table, found: np.ndarray, runs: list[np.ndarray], owners: np.ndarray, places: np.ndarray,
             strings: np.ndarray, later: np.ndarray, alone: bool) -> pa.Table:
        """A row for each bucket; ``alone`` says that the places are those of single windows, not of anchors."""
        return pa.table([pa.array(found, pa.int32()), pa.array([block["block"][0].as_py()] * len(found), pa.int32()),
                         packed([owners[r] for r in runs]), packed([places[r] for r in runs]),
                         pa.array([_pack(strings[r]) for r in runs], pa.binary()),
                         packed([later] + [later[:0]] * (len(found) - 1)),
                         pa.array([alone] * len(found), pa.bool_())], names=list(names))

    def hashes(find: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]):
        def of(block: pa.Table, known: np.ndarray):
            found, owners, ids, row = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], _ids(block), 0
            for part in pieces(block, "text"):
                data, offsets = utf8(part["text"])
                at, values = find(data, offsets, known)
                found.append(values)
                owners.append(ids[row + np.searchsorted(offsets, at, "right") - 1])
                row += part.num_rows
            return distinct_hashes(np.concatenate(found), np.concatenate(owners))
        return of

    def gather(block: pa.Table, common: pa.Table) -> pa.Table:
        block = by_key(block)
        return pa.concat_tables([around_anchors(block, np.sort(unpacked(common["common"]))),
                                 crowded_windows(block, np.sort(unpacked(common["windows"])))])

    def crowded_windows(block: pa.Table, common: np.ndarray) -> pa.Table:
        """Send one entry for each distinct window, of the block's first document that has it."""
        data, offsets = utf8(block["text"])
        at, values, owners = _standing(data, offsets, _ids(block), common)
        if not len(at):
            return pa.schema(names).empty_table()
        order = np.lexsort((owners, values))
        first = order[np.r_[True, values[order][1:] != values[order][:-1]]]
        strings = np.full((len(first), 8 * CONTEXT_WORDS), OUTSIDE, np.uint8)
        strings[:, :MATCH_BYTES] = data[at[first][:, None] + np.arange(MATCH_BYTES)]
        order, found, bounds = dealt((values[first] % np.uint64(buckets)).astype(np.int32))
        return sent(block, found, [order[a:b] for a, b in zip(bounds, bounds[1:])], owners[first], at[first], strings,
                    at[:0], True)

    def around_anchors(block: pa.Table, common: np.ndarray) -> pa.Table:
        """Send one entry for each distinct surroundings, of the block's first document that has them."""
        ids, row, begin = _ids(block), 0, 0
        strings, values, owners, places = [], [], [], []
        for part in pieces(block, "text"):
            data, offsets = utf8(part["text"])
            at, own = anchors(data, offsets)
            at, own = at[known := is_in(own, common)], own[known]
            strings.append(surroundings(data, offsets, at))
            values.append(own)
            owners.append(ids[row + np.searchsorted(offsets, at, "right") - 1])
            places.append(at + begin)
            row, begin = row + part.num_rows, begin + len(data)
        if not sum(map(len, values)):
            return pa.schema(names).empty_table()
        strings, values, owners, places = map(np.concatenate, (strings, values, owners, places))
        same, equal = np.unique(strings.view(f"V{strings.shape[1]}").ravel(), return_inverse=True)
        smallest = np.full(len(same), _LAST)
        np.minimum.at(smallest, equal, owners)
        later = owners > smallest[equal]
        order, found, bounds = dealt((values[~later] % np.uint64(buckets)).astype(np.int32))
        runs = [np.flatnonzero(~later)[order[a:b]] for a, b in zip(bounds, bounds[1:])]
        return sent(block, found, runs, owners, places, strings, places[later], False)

    near = common_hashes(rows, blocks, hashes(lambda data, offsets, _: anchors(data, offsets)),
                         crowd=crowd_blocks(blocks))
    crowded = common_hashes(rows, blocks, hashes(windows_of), near.select("block", F.col("crowded").alias("common")))
    nothing = F.lit(b"")
    common = near.select("block", "common", nothing.alias("windows")).unionByName(
        crowded.select("block", nothing.alias("common"), F.col("common").alias("windows")))
    return rows.groupBy("block").cogroup(common.groupBy("block")).applyInArrow(
        gather, "bucket int, block int, docs binary, places binary, strings binary, later binary, alone boolean")


def repeated_bytes(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a 50-byte string that also starts in a document with a smaller doc_id.

    Strings are judged on the input, so what the first document holds stays there and goes everywhere else. Returns a
    row for each row of ``docs``: doc_id, n_bytes, ``removed`` (the removed runs as start and end in bytes) and
    ``kept`` (the other bytes back to back). Null texts count as empty. Rows with one doc_id are one document and take
    nothing from each other. Rows without doc_id come after all others.
    """
    rows, blocks = in_blocks(docs, text_col)

    def compare(bucket: pa.Table) -> pa.Table:
        masks = earlier_windows(_unpack(bucket["strings"].to_pylist()), unpacked(bucket["docs"], np.int64))
        bounds = np.cumsum([0] + [len(p) // 8 for p in bucket["places"].to_pylist()])
        return pa.table({"block": bucket["block"], "places": bucket["places"], "later": bucket["later"],
                         "alone": bucket["alone"], "masks": packed([masks[a:b] for a, b in zip(bounds, bounds[1:])])})

    def cut(block: pa.Table, found: pa.Table) -> pa.Table:
        data, offsets = utf8((block := by_key(block))["text"])
        cover = np.zeros(len(data) + 1, np.int32)
        alone = found.filter(found["alone"])
        starts = _repeated(data, offsets, _ids(block), unpacked(alone["places"], np.int64),
                           unpacked(alone["masks"], np.uint32) > 0)
        np.add.at(cover, starts, 1)
        np.add.at(cover, starts + MATCH_BYTES, -1)
        found = found.filter(pc.invert(found["alone"]))
        places, masks = unpacked(found["places"], np.int64), unpacked(found["masks"], np.uint32)
        later = unpacked(found["later"], np.int64)
        ends = np.searchsorted(offsets, later, "right")
        for shift in range(SHIFTS):
            whole = (later - shift >= offsets[ends - 1]) & (later - shift + MATCH_BYTES <= offsets[ends])
            starts = np.concatenate([places[masks >> np.uint32(shift) & np.uint32(1) > 0], later[whole]]) - shift
            np.add.at(cover, starts, 1)
            np.add.at(cover, starts + MATCH_BYTES, -1)
        gone = np.cumsum(cover)[:-1] > 0
        removed, kept = [], []
        for a, b in zip(offsets, offsets[1:]):
            own = gone[a:b]
            edges = np.flatnonzero(np.diff(np.r_[False, own, False])) if own.any() else own[:0]
            removed.append([{"start": int(i), "end": int(j)} for i, j in zip(edges[::2], edges[1::2])])
            kept.append(data[a:b][~own].tobytes())
        return pa.table({"doc_id": block["doc_id"], "n_bytes": np.diff(offsets),
                         "removed": pa.array(removed, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                         "kept": pa.array(kept, pa.binary())})

    compared = to_compare(rows, blocks).groupBy("bucket").applyInArrow(
        compare, "block int, places binary, later binary, alone boolean, masks binary")
    return rows.groupBy("block").cogroup(compared.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
