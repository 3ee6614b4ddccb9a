"""Finding groups of near-duplicate documents with bottom-k sketches.

A document is the set of its word shingles. One hash function orders all shingles, and the k smallest of a set are its
sketch. Lists of the documents that retain a value give candidate pairs, the sketch of the pair's union estimates their
similarity, and the full sets confirm it. In each list every document first meets one pivot, so large groups of copies
are joined by few links. What still lies apart after that is compared in blocks of full sets, with no pair left out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.blocks import stored
from airshed.llm.text import LOWER, Rolling, Words, mix, pieces, utf8

SHINGLE_WORDS = 4
SIMILARITY = 0.8

#: Values in a sketch.
SKETCH = 32

#: The chance that bounds on sketches hide a pair of the least similarity.
MISSED = 1e-7

PIVOT_ROUNDS = 2

#: Documents whose full sets are compared at once.
GROUP_BLOCK = 400


def shared_values(similarity: float) -> int:
    """How many of the SKETCH smallest values of their union two sets of this similarity share, but for a small chance."""
    tail, shared = 0.0, 0
    while tail < MISSED:
        tail += math.comb(SKETCH, shared) * similarity ** shared * (1 - similarity) ** (SKETCH - shared)
        shared += 1
    if not 0 < similarity <= 1 or shared < 2:
        raise ValueError(f"sketches of {SKETCH} values cannot find pairs of a similarity of {similarity}")
    return shared - 1


def shingle_sets(column, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted hashes; a shorter text is one shingle, an empty one has none."""
    data, offsets = utf8(column)
    words = Words(LOWER[data], offsets)
    rolling, all_runs = Rolling(words.hash), np.arange(len(words.hash))
    runs = rolling.of(all_runs, np.minimum(all_runs + size, len(words.hash)))
    sets = []
    for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - first >= size:
            sets.append(np.unique(runs[first:end - size + 1]))
        else:
            sets.append(rolling.of(np.array([first]), np.array([end])) if end > first else runs[:0])
    return sets


def sketches(docs: DataFrame, text_col: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_key, n_shingles, node (a fingerprint of the whole set, null if empty) and sketch of each row."""
    rows = docs.select("doc_id", F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))

    def sketch(batches):
        for batch in batches:
            for part in pieces(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                nodes = [int(mix(np.array([mix(s).sum() + np.uint64(len(s))])).view(np.int64)[0]) if len(s) else None
                         for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(nodes, pa.int64()), pa.array([s[:SKETCH].view(np.int64) for s in sets],
                                                           pa.list_(pa.int64()))],
                    names=["doc_id", "text_key", "n_shingles", "node", "sketch"])

    return rows.mapInArrow(sketch, "doc_id long, text_key long, n_shingles long, node long, sketch array<long>")


def rare_values(sets: DataFrame, shared: int) -> DataFrame:
    """The inverted lists that are worth reading: rows of value, node and the node's first document.

    Two similar sets share at least ``shared`` of their values. So if each drops the most common ``shared`` - 1 of its own
    (in one order for all), they still share one. Values of one set only lead nowhere and come first in that order.
    """
    values = sets.select("node", F.col("first.doc_id").alias("born"), F.size("sketch").alias("k"), F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    ranked = values.join(common, "value").withColumn("place", F.row_number().over(
        Window.partitionBy("node").orderBy(F.col("n").desc(), "value")))
    return ranked.where(F.col("place") >= F.ceil(F.col("k") * shared / SKETCH)).select("value", "node", "born")


def _plausible(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Keep the pairs (a, b) whose sizes and union sketch allow the similarity."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                                    F.col("sketch").alias(f"s_{name}"))
    union = F.slice(F.array_sort(F.array_union("s_a", "s_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("s_a", "s_b"), union))
    sizes = F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b") - 1e-9
    return pairs.join(side("a"), "a").join(side("b"), "b") \
        .where(sizes & (shared >= shared_values(similarity) / SKETCH * F.size(union))).select("a", "b")


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: float, size: int) -> DataFrame:
    """Keep the pairs whose full sets reach the similarity."""
    percent = round(100 * similarity)

    def compare(batches):
        for batch in batches:
            for part in pieces(batch, "text_a"):
                sets = zip(shingle_sets(part.column("text_a"), size), shingle_sets(part.column("text_b"), size))
                shared = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in sets]
                linked = pa.array([100 * both >= percent * (total - both) for both, total in shared], pa.bool_())
                yield part.select(["a", "b"]).filter(linked)

    side = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b") \
        .mapInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as rows of node and component.

    Every round hangs the larger neighbours of a node on its smallest one, then its smaller ones likewise, until nothing
    moves. Each group ends as a star around its smallest node.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(),
                   "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
                                              .alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _placed(lists: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Lists with each node's component so far, without those that lie in one component already."""
    if groups is None:
        return lists.withColumn("component", F.col("node"))
    placed = lists.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = placed.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("value")
    return placed.join(apart, "value", "left_semi")


def _pivots(lists: DataFrame, step: int = 0) -> DataFrame:
    """One member of each list: at first the one with the smallest document, as copies tend to follow what they copy."""
    order = F.struct(F.when(F.lit(step == 0), F.col("born")), F.xxhash64("node", F.lit(step)))
    return lists.groupBy("value").agg(F.min_by(F.struct("node", "component"), order).alias("pivot"))


def _linked_apart(members: pa.Table, percent: int, size: int) -> pa.Table:
    """Links between the components of a block (or between two blocks), one for each two components that have any."""
    members = members.combine_chunks()
    sets = [s for part in pieces(members, "text") for s in shingle_sets(part["text"], size)]
    sizes = np.array([len(s) for s in sets])
    component, side = members["component"].to_numpy(), members["side"].to_numpy(zero_copy_only=False).astype(np.int64)
    left, right = (np.flatnonzero(side != other) for other in (1, 0))
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sets)), sizes), count[column] > 1
    column, owner = (np.cumsum(count > 1) - 1)[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int((count > 1).sum()), 2048):
        run = slice(*np.searchsorted(column, [start, start + 2048]))
        held = np.zeros((len(sets), 2048), np.float32)
        held[owner[run], column[run] - start] = 1
        common += held[left] @ held[right].T
    union = sizes[left][:, None] + sizes[right] - common
    a, b = np.nonzero((100 * common >= percent * union) & (component[left][:, None] != component[right]))
    nodes = members["node"].to_numpy()
    pairs = np.stack([component[left[a]], component[right[b]]], 1)
    _, first = np.unique(np.sort(pairs, 1), axis=0, return_index=True)
    return pa.table({"a": nodes[left[a[first]]], "b": nodes[right[b[first]]]})


def _across(lists: DataFrame, texts: DataFrame, similarity: float, size: int) -> DataFrame:
    """Links between members of a list that lie in different components, from their full sets.

    Lists with one pivot are read as one group. A large group is dealt into blocks, and each two blocks meet in a task
    of their own.
    """
    groups = lists.join(_pivots(lists), "value").select(F.col("pivot.node").alias("group"), "node", "component").distinct()
    sizes = groups.groupBy("group").agg(F.count("*").alias("n"), F.min("component").alias("low"),
                                        F.max("component").alias("high")).where("low < high")
    blocks = F.ceil(F.col("n") / GROUP_BLOCK).cast("int")
    dealt = groups.join(sizes.select("group", blocks.alias("blocks")), "group") \
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    met = dealt.select("group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                       side.alias("side"), "node", "component").join(texts, "node")
    percent = round(100 * similarity)
    return met.groupBy("group", "low", "high").applyInArrow(
        lambda members: _linked_apart(members, percent, size), "a long, b long")


def _grouped(docs: DataFrame, text_col: str, similarity: float, shingle_words: int) -> DataFrame:
    """The columns of near_duplicates() and ``group``, one node of each group; null for texts without shingles."""
    shared = shared_values(similarity)
    rows = stored(sketches(docs, text_col, shingle_words), "sketches")
    sets = stored(rows.where("node is not null").groupBy("node").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"),
        F.min(F.struct("doc_id", "text_key")).alias("first")), "sets")
    lists = stored(rare_values(sets, shared), "lists")
    able = lists.select("node").distinct().join(sets, "node").select("node", "first.*")
    same = F.col("_doc").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key"))
    texts = stored(docs.select(F.col("doc_id").alias("_doc"), F.xxhash64(text_col).alias("_key"),
                               F.col(text_col).alias("text")).join(able, same).select("node", "text")
                   .dropDuplicates(["node"]), "texts")
    groups = None
    for step in range(PIVOT_ROUNDS + 1):
        placed = stored(_placed(lists, groups), "lists")
        if step < PIVOT_ROUNDS:
            pairs = placed.join(_pivots(placed, step), "value").where("component != pivot.component") \
                .select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b")).distinct()
            found = _confirmed(_plausible(pairs, sets, similarity), texts, similarity, shingle_words)
        else:
            found = _across(placed, texts, similarity, shingle_words)
        found = stored(found, "found")
        if groups is None:
            groups = components(found)
        elif not found.isEmpty():
            groups = components(found.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    named = rows.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    smallest = named.where("node is not null").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "group", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"), "group")


def near_duplicates(docs: DataFrame, text_col: str = "text", similarity: float = SIMILARITY,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose shingle sets reach a Jaccard similarity, directly or over others.

    Returns a row for each row of ``docs``: doc_id, text_key (a hash of the text), n_shingles and component_id, the
    smallest doc_id of the group. Null and empty texts have no shingles and are linked with nothing. Repeated rows have
    equal sets and so one group. A null doc_id belongs to its group but never names it, unless no other is there. The
    lower the similarity, the more candidates are compared; one too low for the sketches is refused.
    """
    return _grouped(docs, text_col, similarity, shingle_words).drop("group")


def one_of_each(docs: DataFrame, text_col: str = "text", similarity: float = SIMILARITY,
                shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id, in all its columns."""
    groups = _grouped(docs, text_col, similarity, shingle_words)
    kept = groups.groupBy("group", F.when(F.col("group").isNull(), F.struct("doc_id", "text_key"))).agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")) \
        .select(F.col("first.doc_id").alias("_doc"), F.col("first.text_key").alias("_key"))
    same = F.col("_doc").eqNullSafe(docs.doc_id) & (F.col("_key") == F.xxhash64(text_col))
    return docs.join(kept, same).dropDuplicates(["_doc", "_key"]).select(*docs.columns)
