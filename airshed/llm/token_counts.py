"""Counting the tokens of texts with a transducer compiled from a vocabulary's merges.

The transducer reads the bytes of a word and tells with each one by how much the number of tokens so far changes. Its
state says which tokens may still be under way, and after which token each of them would stand. States and transitions
are compiled when a text first needs them, and kept.

All words of a batch advance together, one byte at a time. Words that are longer than a chunk are cut. Each chunk is run
from the state that the bytes before it suggest, which gives one entry of the chunk's state map. The maps are composed
from left to right in one scan, and a chunk is run again where the one before it ends in another state.
"""

from __future__ import annotations

import functools
import json
import math
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The pattern that splits lower-cased text into words for this family of vocabularies.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

WORD_END = "</w>"

#: Texts are read in slices of about this many characters, cut at white space.
SLICE_CHARS = 1 << 20

CHUNK_BYTES = 64
WARM_UP_BYTES = 32

#: Beyond this many states the transducer is compiled afresh, so that its memory stays bounded.
MOST_STATES = 120_000

SPACE, LETTER, NUMBER, OTHER, UNSEEN = range(5)
_KIND = regex.compile(r"(\p{White_Space})|(\p{L})|(\p{N})|.", regex.DOTALL)
_kinds = np.full(0x110000, UNSEEN, np.uint8)


def byte_letters() -> list[str]:
    """The letter that stands for each byte value in the vocabulary: itself if it is visible, else one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class Transducer:
    """States are numbered from 0, where every word begins and ends. Symbols are bytes, plus 256 for a word's last."""

    def __init__(self, merges: list[list[str]]):
        self.rank = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in merges}
        symbols = {letter + end: [byte + 256 * bool(end)] for byte, letter in enumerate(byte_letters())
                   for end in ("", WORD_END)}
        for a, b in merges:
            symbols[a + b] = symbols[a] + symbols[b]
        self.next_node, self.token_at = {}, [None]
        for token, spelling in symbols.items():
            node = 0
            for symbol in spelling:
                if (node, symbol) not in self.next_node:
                    self.next_node[node, symbol] = len(self.token_at)
                    self.token_at.append(None)
                node = self.next_node[node, symbol]
            self.token_at[node] = token
        self.inner = {node for node, _ in self.next_node}
        self.apart = functools.lru_cache(1 << 18)(self._apart)
        self.forget()

    def forget(self) -> None:
        start = ((0, None, 0),)
        self.states, self.number = [start], {start: 0}
        self.column, self.columns = np.full(512, -1), 0
        self.table = np.full((1024, 64), -1, np.int32)

    def _edge(self, token: str, side: int, until: float) -> Iterator[tuple[str, float]]:
        """The pieces that stand at one edge of a token while it is put together, and the merge that ends each."""
        while True:
            yield token, until
            if token not in self.parts:
                return
            until = self.rank[self.parts[token]]
            token = self.parts[token][side]

    def _apart(self, left: str, right: str, until: float = math.inf) -> bool:
        """Whether no merge joins pieces of two neighbouring tokens before ``until``."""
        for a, a_ends in self._edge(left, 1, until):
            for b, b_ends in self._edge(right, 0, until):
                joined = self.rank.get((a, b), math.inf)
                # Of equal merges that overlap, the leftmost comes first.
                if joined < a_ends and joined <= b_ends:
                    return False
        return True

    @functools.cache
    def stands(self, token: str) -> bool:
        """Whether the token's own text is encoded as this one token."""
        if token not in self.parts:
            return True
        a, b = self.parts[token]
        return self.stands(a) and self.stands(b) and self.apart(a, b, self.rank[a, b])

    def compile(self, state: int, symbol: int) -> tuple[int, int]:
        """The state after a symbol, and the change in the number of tokens."""
        last, change, open_tokens = None, 0, []
        for node, before, count in self.states[state]:
            child = self.next_node.get((node, symbol))
            if child is None:
                continue
            if child in self.inner:
                open_tokens.append((child, before, count))
            token = self.token_at[child]
            if token is not None and self.stands(token) and (before is None or self.apart(before, token)):
                last, change = token, count + 1
        if last is None:
            raise ValueError("the merges do not give every text one encoding")
        if symbol >= 256:
            return 0, change
        key = (*((node, before, count - change) for node, before, count in open_tokens), (0, last, 0))
        if key not in self.number:
            self.number[key] = len(self.states)
            self.states.append(key)
        return self.number[key], change

    def place(self, symbols: np.ndarray) -> np.ndarray:
        """The table columns of symbols; new symbols get new ones."""
        new = np.flatnonzero(np.bincount(symbols, minlength=512)[:512] * (self.column < 0))
        self.column[new] = self.columns + np.arange(len(new))
        self.columns += len(new)
        if self.columns > self.table.shape[1]:
            wider = np.full((len(self.table), 2 * self.columns), -1, np.int32)
            wider[:, :self.table.shape[1]] = self.table
            self.table = wider
        return self.column[symbols]

    def step(self, state: np.ndarray, column: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Advance many states by a symbol each. An entry of the table holds the next state and the change plus 64."""
        entry = self.table[state, column]
        while (unknown := np.flatnonzero(entry < 0)).size:
            for s, c in set(zip(state[unknown].tolist(), symbol[unknown].tolist())):
                after, change = self.compile(s, c)
                if after >= len(self.table):
                    self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
                self.table[s, self.column[c]] = after << 7 | change + 64
            entry = self.table[state, column]
        return entry >> 7, (entry & 127) - 64

    def run(self, state: np.ndarray, first: np.ndarray, end: np.ndarray, columns: np.ndarray,
            symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run from each state over the symbols ``[first, end)``: the states reached, and the changes summed up."""
        order = np.argsort(first - end, kind="stable")
        state, at, size = state[order], first[order], (end - first)[order]
        count = np.zeros(len(state), np.int64)
        for done in range(size[0] if len(size) else 0):
            live = np.searchsorted(-size, -done, "left")
            state[:live], change = self.step(state[:live], columns[at[:live] + done], symbols[at[:live] + done])
            count[:live] += change
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return state[back], count[back]

    def count(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens in each chunk of the symbols, and where the chunks begin; ``words`` tells where words begin."""
        if len(self.states) > MOST_STATES:
            self.forget()
        columns = self.place(symbols)
        pieces = np.diff(np.r_[words, len(symbols)]) - 1 >> CHUNK_BYTES.bit_length() - 1
        word = np.repeat(np.arange(len(words)), pieces + 1)
        inner = np.arange(len(word)) - np.searchsorted(word, word)
        first = words[word] + CHUNK_BYTES * inner
        end = np.r_[first[1:], len(symbols)]
        entry = np.zeros(len(first), np.int64)
        cut = np.flatnonzero(inner)
        entry[cut], _ = self.run(entry[cut], first[cut] - WARM_UP_BYTES, first[cut], columns, symbols)
        leave, count = self.run(entry, first, end, columns, symbols)
        while (wrong := cut[leave[cut - 1] != entry[cut]]).size:
            entry[wrong] = leave[wrong - 1]
            leave[wrong], count[wrong] = self.run(entry[wrong], first[wrong], end[wrong], columns, symbols)
        return count, first


@functools.lru_cache(maxsize=1)
def compiled(tokenizer: bytes) -> tuple[Transducer, regex.Pattern]:
    """The transducer of a tokenizer file's content, and a pattern for its special strings."""
    found = json.loads(tokenizer)
    special = [t["content"] for t in found["added_tokens"]]
    return Transducer(found["model"]["merges"]), regex.compile("|".join(map(regex.escape, special)) or r"(?!)")


def kinds_of(text: str, data: np.ndarray) -> np.ndarray:
    """For each byte of a text's UTF-8, whether its character is white space, a letter, a number or another one."""
    points = data if text.isascii() else np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds = _kinds[points]
    if (kinds == UNSEEN).any():
        for point in np.unique(points[kinds == UNSEEN]).tolist():
            _kinds[point] = {1: SPACE, 2: LETTER, 3: NUMBER, None: OTHER}[_KIND.match(chr(point)).lastindex]
        kinds = _kinds[points]
    if points is data:
        return kinds
    return np.repeat(kinds, np.diff(np.r_[np.flatnonzero((data & 0xC0) != 0x80), len(data)]))


def word_symbols(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of a text's words, the byte that each stands for, and where in the symbols the words begin."""
    data = np.frombuffer(text.encode(), np.uint8)
    kind = kinds_of(text, data)
    before = np.r_[np.uint8(SPACE), kind[:-1]]
    head = (data & 0xC0) != 0x80
    begins = head & (kind != SPACE) & ((kind != before) | (kind == NUMBER))
    quote = np.flatnonzero(begins & (data == ord("'")))
    after = np.r_[data, np.zeros(3, np.uint8)]
    one, two = after[quote + 1], after[quote + 2]
    short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
    long = np.isin(one.astype(np.uint16) << 8 | two, np.frombuffer(b"erevll", np.dtype("<u2")))
    begins = np.r_[begins, True, True, True]
    for found, size in ((quote[short], 2), (quote[long], 3)):
        begins[found + 1] = begins[found + size - 1] = False
        begins[found + size] = True
    begins = begins[:len(data)] & (kind != SPACE)
    ends = np.r_[(begins | (kind == SPACE))[1:], True]
    at = np.flatnonzero(kind != SPACE)
    return data[at] + 256 * ends[at].astype(np.int64), at, np.flatnonzero(begins[at])


def plain(text: str) -> str:
    """Composed and lower-cased, each character by itself."""
    return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def slices(text: str, size: int) -> Iterator[str]:
    """A text cut before white space into slices of ``size`` characters, or more where there is none."""
    start = 0
    while len(text) - start > size:
        cut = regex.compile(r"\p{White_Space}").search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def count_batch(texts: list[str | None], tokenizer: bytes, size: int = SLICE_CHARS) -> np.ndarray:
    """The number of tokens in each text."""
    transducer, special = compiled(tokenizer)
    counts = np.zeros(len(texts), np.int64)
    held, owners, chars = [], [], 0

    def flush() -> None:
        text = "\n".join(held)
        symbols, at, words = word_symbols(text)
        found, first = transducer.count(symbols, words)
        starts = np.cumsum([0] + [len(h.encode()) + 1 for h in held[:-1]])
        owner = np.asarray(owners)[np.searchsorted(starts, at[first], "right") - 1]
        np.add.at(counts, owner, found)

    for row, text in enumerate(texts):
        parts = special.split(text or "")
        counts[row] = len(parts) - 1
        for part in parts:
            for piece in slices(part, size):
                if piece:
                    held.append(plain(piece))
                    owners.append(row)
                    chars += len(piece)
                if chars >= size:
                    flush()
                    held, owners, chars = [], [], 0
    if held:
        flush()
    return counts


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of tokens in each whole text.

    ``tokenizer_file`` is the JSON file of a lower-casing BPE vocabulary with word ends; it is read once, on Spark's
    driver. No begin or end tokens are added. Special strings inside a text count as one token each. Null and empty
    texts have none. Repeated rows are counted alike. Other columns stay, except that ``n_tokens`` is replaced.
    """
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    found = json.loads(content)
    splits = [p.get("pattern", {}).get("Regex") for p in (found["pre_tokenizer"] or {}).get("pretokenizers", [])]
    if found["model"].get("end_of_word_suffix") != WORD_END or WORD_PATTERN not in splits:
        raise ValueError(f"{tokenizer_file} holds another kind of tokenizer")
    tokenizer = docs.sparkSession.sparkContext.broadcast(content)
    docs = docs.drop("n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 1024):
                part = batch.slice(row, 1024)
                counts = count_batch(part.column(text_col).to_pylist(), tokenizer.value)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(counts)],
                                                 names=[*part.schema.names, "n_tokens"])

    return docs.mapInArrow(count, docs.withColumn("n_tokens", F.lit(0).cast("long")).schema)
