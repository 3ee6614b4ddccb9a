"""Rearranging texts for fill-in-the-middle training, with a learned index over the places where a text may be cut.

A text is cut between words. The index of a text predicts where the n-th cut lies: lines between a few knots fit all
places to within a bound, and one byte for each place corrects the prediction exactly. It is small enough to be stored
beside the text, so that every epoch can draw new cuts without reading words again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.text import NOT_SPACE, pieces, utf8

#: How far a line may miss a place, in characters: what a signed byte corrects.
MOST_ERROR = 127

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For all texts, the places (in characters) between their units, the start included, and each text's first one.

    A unit is a word with the white space before it, or the white space at the end of a text.
    """
    word = np.r_[NOT_SPACE[data], False]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = word[:-1] & ~word[1:]
    ends[offsets[1:][np.diff(offsets) > 0]] = True
    chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    at = np.flatnonzero(ends)
    n = np.diff(np.searchsorted(at, offsets, "right"))
    first = np.r_[0, np.cumsum(n + 1)]
    places = np.zeros(first[-1], np.int64)
    rest = np.ones(len(places), bool)
    rest[first[:-1]] = False
    places[rest] = chars[at] - np.repeat(chars[offsets[:-1]], n)
    return places, first


def fit_lines(places: np.ndarray, first: np.ndarray, error: int = MOST_ERROR) -> tuple[np.ndarray, np.ndarray]:
    """Knots (as positions in ``places``) and what must be added to the line through them at each place.

    A line spans each sequence from its first to its last place. Where it misses by more than ``error``, it is halved.
    """
    low, high = first[:-1], first[1:] - 1
    rest, knots = np.zeros(len(places), np.int8), [low, high]
    while len(low):
        size = high - low + 1
        start = np.cumsum(size) - size
        line = np.repeat(np.arange(len(low)), size)
        step = np.arange(len(line)) - start[line]
        rise = (places[high] - places[low])[line]
        miss = places[low[line] + step] - places[low][line] - rise * step // np.maximum(high - low, 1)[line]
        fits = np.maximum.reduceat(np.abs(miss), start) <= error
        good = fits[line]
        rest[(low[line] + step)[good]] = miss[good]
        low, high = low[~fits], high[~fits]
        middle = (low + high) // 2
        knots.append(middle)
        low, high = np.r_[low, middle], np.r_[middle, high]
    return np.unique(np.concatenate(knots)), rest


def index_cuts(docs: DataFrame, text_col: str = "text", error: int = MOST_ERROR) -> DataFrame:
    """Add ``cuts``, the index over the places where each text may be cut.

    ``cuts.knots`` are (number, place) pairs and ``cuts.rest`` holds the correction for every place. Null and empty texts
    have one place, the start. Other columns stay, except that ``cuts`` is replaced.
    """
    if not 0 <= error <= MOST_ERROR:
        raise ValueError(f"error must lie between 0 and {MOST_ERROR}")
    docs = docs.drop("cuts")
    knot = pa.struct([("number", pa.int32()), ("place", pa.int32())])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, text_col):
                places, first = _places(*utf8(part.column(text_col)))
                knots, rest = fit_lines(places, first, error)
                text = np.searchsorted(first, knots, "right") - 1
                pairs = pa.StructArray.from_arrays([pa.array(knots - first[text], pa.int32()),
                                                    pa.array(places[knots], pa.int32())], fields=list(knot))
                cuts = pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(np.searchsorted(knots, first), pa.int32()), pairs),
                     pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(rest))], names=["knots", "rest"])
                yield pa.RecordBatch.from_arrays([*part.columns, cuts], names=[*part.schema.names, "cuts"])

    kind = "struct<knots: array<struct<number: int, place: int>>, rest: array<tinyint>>"
    return docs.mapInArrow(index, docs.withColumn("cuts", F.lit(None).cast(kind)).schema)


def units(cuts: Column) -> Column:
    """How many units a text has."""
    return F.size(cuts["rest"]).cast("long") - 1


def place_of(cuts: Column, number: Column) -> Column:
    """Where the cut after ``number`` units lies: predicted on its line, then corrected."""
    before = F.element_at(F.filter(cuts["knots"], lambda k: k["number"] <= number), -1)
    after = F.coalesce(F.get(F.filter(cuts["knots"], lambda k: k["number"] > number), 0), before)
    run = F.greatest(after["number"] - before["number"], F.lit(1)).cast("long")
    rise = (after["place"] - before["place"]).cast("long") * (number - before["number"])
    return (before["place"] + F.call_function("div", rise, run) + F.get(cuts["rest"], number.cast("int"))).cast("int")


def draws(doc_id: str | Column, seed: int) -> list[Column]:
    """Four numbers from 0 to 2^32 - 1 that depend on the document's id and the seed alone. A null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def _check_marks(marks: tuple[str, str, str]) -> None:
    """Marks must be told apart wherever texts end, so none may hold another or begin like one ends."""
    for j, a in enumerate(marks):
        for k, b in enumerate(marks):
            if not a or any(a.startswith(b, i) or b.startswith(a[i:]) for i in range(len(a)) if (j, i) != (k, 0)):
                raise ValueError("the marks overlap")


def fill_in_middle(indexed: DataFrame, seed: int, rate: float = 0.5, suffix_first: float = 0.8, text_col: str = "text",
                   id_col: str = "doc_id", marks: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE)) -> DataFrame:
    """Cut texts in three at random and put the middle last, so that a model learns to fill it in.

    ``indexed`` comes from index_cuts(). A share ``rate`` of all texts is rearranged, and of these a share
    ``suffix_first`` has the suffix before the prefix. Adds ``form`` (plain, psm or spm), ``prefix_chars``,
    ``middle_chars`` (null for plain texts) and ``output``; columns with these names are replaced. Empty texts, null ones
    (read as empty) and those that contain a mark stay plain. Rows with one id are cut by the same draws.
    """
    _check_marks(marks)
    docs = indexed.drop("form", "prefix_chars", "middle_chars", "output")
    text, cuts = F.coalesce(F.col(text_col), F.lit("")), F.col("cuts")
    one, two, chance, order = draws(id_col, seed)
    one, two = one % (units(cuts) + 1), two % (units(cuts) + 1)
    marked = F.lit(False)
    for mark in marks:
        marked = marked | text.contains(mark)
    plain = (text == "") | marked | (chance % 100 >= round(100 * rate))
    form = F.when(plain, "plain").when(order % 100 < round(100 * suffix_first), "spm").otherwise("psm")
    cut = docs.withColumn("_cut", F.when(~plain, F.struct(place_of(cuts, F.least(one, two)).alias("a"),
                                                          place_of(cuts, F.greatest(one, two)).alias("b"))))
    a, b = F.col("_cut.a"), F.col("_cut.b")
    start, middle, end = F.substring(text, F.lit(1), a), F.substring(text, a + 1, b - a), F.substring(text, b + 1, F.length(text))
    p, s, m = map(F.lit, marks)
    output = F.when(F.col("_form") == "plain", text).when(F.col("_form") == "psm", F.concat(p, start, s, end, m, middle)) \
        .otherwise(F.concat(s, end, p, start, m, middle))
    return cut.withColumn("_form", form).select(
        *docs.columns, F.col("_form").alias("form"), a.cast("long").alias("prefix_chars"),
        (b - a).cast("long").alias("middle_chars"), output.alias("output"))


def restored(output: str | Column = "output", form: str | Column = "form",
             marks: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE)) -> Column:
    """The text that an output was made from."""
    output = F.col(output) if isinstance(output, str) else output
    form = F.col(form) if isinstance(form, str) else form
    p, s, m = marks

    def between(left: str, right: str) -> Column:
        return F.substring_index(F.substring(output, F.lit(len(left) + 1), F.length(output)), right, 1)

    def after(mark: str) -> Column:
        return F.substring(output, F.instr(output, mark) + len(mark), F.length(output))

    def inner(left: str, right: str) -> Column:
        return F.substring_index(after(left), right, 1)

    return F.when(form == "psm", F.concat(between(p, s), after(m), inner(s, m))) \
        .when(form == "spm", F.concat(inner(p, m), after(m), between(s, p))).otherwise(output)
