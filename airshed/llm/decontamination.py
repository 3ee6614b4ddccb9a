"""Removing benchmark passages from training text with sharded suffix arrays.

Each batch of documents is a shard. Its word suffixes that can still hold a benchmark window are sorted into a suffix
array, and every benchmark window is found in it by binary search. Windows that follow each other in both texts make up
the longest verbatim matches. Documents never leave their task. The benchmark travels to the shards, in blocks of bounded
size, one pass over the documents for each block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.blocks import stored
from airshed.llm.text import LOWER, Words, byte_class, pieces, utf8

WINDOW_WORDS = 10
BLOCK_CHARS = 8_000_000

#: Words are runs of ASCII letters and digits and of everything beyond ASCII.
WORD_BYTES = byte_class(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))


def _words(column) -> Words:
    data, offsets = utf8(column)
    return Words(LOWER[data], offsets, WORD_BYTES)


class TestSuffixes:
    """The windows of some benchmark items, as sorted keys over a vocabulary of their words."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int):
        words = _words(pa.array(texts, pa.string()))
        self.ids = ids
        self.vocabulary = np.unique(words.hash)
        codes = np.searchsorted(self.vocabulary, words.hash) + 1
        self.by_length = {}
        for length in np.unique(np.minimum(words.count, window)):
            if not length:
                continue
            own = np.flatnonzero(np.minimum(words.count, window) == length)
            size = words.count[own] - length + 1
            items = np.repeat(own, size)
            places = np.arange(len(items)) - np.repeat(np.cumsum(size) - size, size)
            rows = codes[(words.first[items] + places)[:, None] + np.arange(length)]
            allowed = np.zeros((length, len(self.vocabulary) + 1), bool)
            for place in range(length):
                allowed[place, rows[:, place]] = True
            keys = _keys(rows)
            order = np.argsort(keys, kind="stable")
            distinct, first = np.unique(keys[order], return_index=True)
            self.by_length[int(length)] = allowed, distinct, np.r_[first, len(keys)], items[order], places[order]


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word codes as byte strings that sort in the order of the codes."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def _longest(text: np.ndarray, item: np.ndarray, place: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Rows (text, item, place in the item, start in the text, words): each pair's longest match, the first if equal.

    Windows that follow each other both in the text and in the item belong to one match.
    """
    order = np.lexsort((start, start - place, item, text))
    rows = np.stack([text, item, place, start], 1)[order]
    joined = (np.diff(rows, axis=0) == [0, 0, 1, 1]).all(1)
    first = np.flatnonzero(np.r_[True, ~joined])
    size = np.diff(np.r_[first, len(rows)]) + length - 1
    found = np.column_stack([rows[first], size])
    found = found[np.lexsort((found[:, 3], -size, found[:, 1], found[:, 0]))]
    return found[np.r_[True, (np.diff(found[:, :2], axis=0) != 0).any(1)]]


def _search(column, tests: TestSuffixes) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of a shard, which of them lie in a benchmark window, and the longest match of each text and item."""
    words = _words(column)
    n = len(words.hash)
    hit, matches = np.zeros(n + 1, np.int64), [np.zeros((0, 5), np.int64)]
    if n and len(tests.vocabulary):
        at = np.minimum(np.searchsorted(tests.vocabulary, words.hash), len(tests.vocabulary) - 1)
        codes = np.where(tests.vocabulary[at] == words.hash, at + 1, 0)
        left = np.repeat(words.first[1:], words.count) - np.arange(n)
        texts = words.text_of()
        for length, (allowed, keys, firsts, items, places) in tests.by_length.items():
            suffixes = np.flatnonzero(allowed[0][codes] & (left >= length))
            for place in range(1, length):
                suffixes = suffixes[allowed[place][codes[suffixes + place]]]
            array = _keys(codes[suffixes[:, None] + np.arange(length)])
            order = np.argsort(array, kind="stable")
            array, suffixes = array[order], suffixes[order]
            low, high = np.searchsorted(array, keys, "left"), np.searchsorted(array, keys, "right")
            found, windows = [], []
            for key in np.flatnonzero(high > low):
                here, there = suffixes[low[key]: high[key]], np.arange(firsts[key], firsts[key + 1])
                found.append(np.repeat(here, len(there)))
                windows.append(np.tile(there, len(here)))
            if found:
                found, windows = np.concatenate(found), np.concatenate(windows)
                np.add.at(hit, found, 1)
                np.add.at(hit, found + length, -1)
                text = texts[found]
                matches.append(_longest(text, items[windows], places[windows], found - words.first[text], length))
    return words, np.cumsum(hit)[:n] > 0, np.concatenate(matches)


MATCH = "array<struct<item: string, item_start: long, start: long, words: long>>"


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_text_col: str = "text",
                      item_col: str = "item_id", window: int = WINDOW_WORDS,
                      block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Find the benchmark passages in each document.

    A window is ``window`` consecutive words of an item, or a whole shorter item. Adds to ``docs`` the columns
    ``n_words``, ``n_hit`` (words inside any occurrence of a window) and ``matches``: for each item with a window here,
    ordered by id, the longest run of words that both share, where it begins in the item and in the text, and its length.
    Columns of ``docs`` with these names are replaced. Null or empty texts have no words. An item without an id marks
    words but is not listed. Every row is judged by itself, so repeated rows get equal results. An empty benchmark marks
    nothing.
    """
    chars = benchmark.agg(F.coalesce(F.sum(F.length(item_text_col)), F.lit(0))).first()[0]
    blocks = chars // block_chars + 1
    match = pa.struct([("item", pa.string()), ("item_start", pa.int64()), ("start", pa.int64()), ("words", pa.int64())])
    added = {"n_words": pa.int64(), "n_hit": pa.int64(), "matches": pa.list_(match), "_hits": pa.binary()}
    out = docs.drop(*added)
    schema = out.withColumns({"n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"),
                              "matches": F.lit(None).cast(MATCH), "_hits": F.lit(b"")}).schema
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64(item_text_col), F.lit(blocks)) == block) \
            .select(F.col(item_col).cast("string"), item_text_col).collect()
        tests = docs.sparkSession.sparkContext.broadcast(
            TestSuffixes([r[0] for r in rows], [r[1] for r in rows], window))

        def search(batches, tests=tests, first=block == 0):
            for batch in batches:
                for part in pieces(batch, text_col):
                    words, hit, matches = _search(part.column(text_col), tests.value)
                    found = [[] for _ in range(part.num_rows)] if first else part.column("matches").to_pylist()
                    for text, item, place, start, size in matches.tolist():
                        if tests.value.ids[item] is not None:
                            found[text].append({"item": tests.value.ids[item], "item_start": place, "start": start,
                                                "words": size})
                    bits, before = [], None if first else part.column("_hits").to_pylist()
                    counts = np.zeros(part.num_rows, np.int64)
                    for text in range(part.num_rows):
                        own = hit[words.first[text]: words.first[text + 1]]
                        if not first:
                            own = own | np.unpackbits(np.frombuffer(before[text], np.uint8), count=len(own)).view(bool)
                        counts[text] = own.sum()
                        bits.append(np.packbits(own).tobytes() if blocks > 1 else b"")
                        found[text].sort(key=lambda m: (m["item"], -m["words"]))
                    kept = [c for c in part.schema.names if c not in added]
                    values = [words.count, counts, found, bits]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(c) for c in kept] + [pa.array(v, t) for v, t in zip(values, added.values())],
                        names=[*kept, *added])

        out = out.mapInArrow(search, schema)
        if block < blocks - 1:
            # Otherwise a task would hold all blocks of the benchmark at once.
            out = stored(out, "overlap")
    return out.drop("_hits")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Keep the documents in which no benchmark window occurs, with their own columns only."""
    marked = benchmark_overlap(docs.select(F.struct("*").alias("_row"), F.col("text")), benchmark, **options)
    return marked.where("n_hit = 0").select("_row.*")
