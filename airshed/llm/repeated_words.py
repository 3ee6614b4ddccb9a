"""Removing passages of words that stand more than once in a corpus, found by difference-cover anchors.

Positions whose remainder lies in a difference cover carry an anchor, the hash of the next few words. For any two equal
windows some anchor stands at the same place in both. Anchors that occur once are dropped; the common ones are extended
to the full windows around them, and a window counts only if all its words occur elsewhere too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.llm.blocks import NO_HASHES, by_key, common_hashes, distinct_hashes, in_blocks, is_in, unpacked
from airshed.llm.text import Rolling, Words, pieces, utf8

WINDOW_WORDS = 35

#: Every difference modulo the period is the difference of two members.
PERIOD = 21
COVER = [0, 1, 4, 14, 16]


class _Windows:
    """Anchors and windows of some whole texts."""

    def __init__(self, rows: pa.Table, window: int):
        self.data, offsets = utf8(rows["text"])
        self.words = Words(self.data, offsets)
        self.place = np.arange(len(self.words.hash)) - np.repeat(self.words.first[:-1], self.words.count)
        self.left = np.repeat(self.words.count, self.words.count) - self.place
        self.rolling, self.window = Rolling(self.words.hash), window

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        size = self.window - PERIOD + 1
        at = np.flatnonzero(np.isin(self.place % PERIOD, COVER) & (self.left >= size))
        return at, self.rolling.of(at, at + size)

    def starts(self, near: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all windows, or of those with one of the anchors ``near`` within the period."""
        whole = self.left >= self.window
        if near is not None:
            before = np.zeros(len(whole) + 1, np.int64)
            before[near + 1] = 1
            before = np.cumsum(before)
            whole &= before[np.minimum(np.arange(len(whole)) + PERIOD, len(whole))] > before[:-1]
        at = np.flatnonzero(whole)
        return at, self.rolling.of(at, at + self.window)


def repeated_words(docs: DataFrame, text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Remove each word inside a run of ``window`` words that also starts anywhere else, in the same text or another.

    Words are what white space separates. Runs are judged on the input, so no copy of a repeated passage stays. Returns
    a row for each row of ``docs``: doc_id, n_words, n_removed and ``kept``, the other words joined by one space. Null
    texts have no words. Repeated rows are copies of each other and lose what they share. ``window`` must be above the
    cover's period.
    """
    rows, blocks = in_blocks(docs, text_col)

    def anchors(block: pa.Table, _: np.ndarray):
        found = [_Windows(part, window).anchors()[1] for part in pieces(block, "text")]
        return distinct_hashes(np.concatenate([NO_HASHES, *found]))

    def extended(block: pa.Table, common: np.ndarray):
        found = []
        for part in pieces(block, "text"):
            windows = _Windows(part, window)
            at, values = windows.anchors()
            found.append(windows.starts(at[is_in(values, common)])[1])
        return distinct_hashes(np.concatenate([NO_HASHES, *found]))

    def cut(block: pa.Table, common: pa.Table) -> pa.Table:
        common, out = np.sort(unpacked(common["common"])), []
        for part in pieces(by_key(block), "text"):
            windows = _Windows(part, window)
            words, text = windows.words, windows.data.tobytes()
            at, values = windows.starts()
            at = at[is_in(values, common)]
            cover = np.zeros(len(words.hash) + window + 1, np.int64)
            cover[at] += 1
            cover[at + window] -= 1
            keep = np.cumsum(cover)[:len(words.hash)] == 0
            removed, kept = [], []
            for a, b in zip(words.first, words.first[1:]):
                own = np.flatnonzero(keep[a:b]) + a
                removed.append(b - a - len(own))
                kept.append(b" ".join([text[i:j] for i, j in zip(words.start[own].tolist(), words.end[own].tolist())])
                            .decode())
            out.append(pa.table({"doc_id": part["doc_id"], "n_words": words.count,
                                 "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())}))
        return pa.concat_tables(out) if out else pa.table(
            {"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()),
             "n_removed": pa.array([], pa.int64()), "kept": pa.array([], pa.string())})

    near = common_hashes(rows, blocks, anchors)
    common = common_hashes(rows, blocks, extended, near)
    return rows.groupBy("block").cogroup(common.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")
