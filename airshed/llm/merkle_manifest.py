"""A manifest that proves what a dataset holds: a hash tree over all rows, and for every row the path to its root.

The rows of each source form a tree of their own, and the sources' roots form the tree above them. Nodes are hashed in
runs of a fixed size. Every run first knows only the siblings on its way to the run above. Joining the runs with
themselves doubles that distance, and the siblings are appended, until each run knows its way to the root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.blocks import stored

RUN = 16

#: Runs whose paths are sent to all tasks; more of them are spread evenly by a shuffle.
MOST_BROADCAST = 5_000

#: The number that the tree above the sources goes by.
TOP = -1

SIBLINGS = "array<struct<before: string, after: string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as its number of bytes, a colon and its text, and null as a dash."""
    def field(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Store rows sorted by ``order`` and add ``place``, each row's number from 0, without one task seeing them all."""
    at = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("_at", F.monotonically_increasing_id()), "ordered")
    part, row = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    # A row for each partition.
    sizes = at.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).select("_part", (
        F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    return at.withColumn("_part", part).join(sizes, "_part").withColumn("place", F.col("_before") + row) \
        .drop("_part", "_before", "_at")


def _upward(tree: Column, level: Column, place: Column, n: Column, trees: int) -> Column:
    """The run that holds a node which stands at ``place`` among ``n`` nodes, and where in it; null for the root."""
    def run(tree, level, place):
        return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"),
                        F.floor(place / RUN).cast("long").alias("run"), (place % RUN).cast("int").alias("slot"))
    return F.when(n > 1, run(tree, level, place)).when((tree != TOP) & F.lit(trees > 1), run(F.lit(TOP), F.lit(0), tree))


def _grown(nodes: DataFrame, most: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Hash nodes (tree, place, n, digest) upward: the runs of every level, and the root of each tree."""
    runs, roots, level = [], [nodes.where("n = 1").select("tree", "digest")], 0
    while most > 1:
        found = nodes.where("n > 1").groupBy("tree", "n", F.floor(F.col("place") / RUN).cast("long").alias("run")) \
            .agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("found"))
        members = F.transform("found", lambda m: m["digest"])
        found = stored(found.select("tree", F.lit(level).alias("level"), "run", members.alias("members"),
                                    F.sha2(F.array_join(members, ""), 256).alias("digest"),
                                    F.ceil(F.col("n") / RUN).cast("long").alias("n")), "runs")
        runs.append(found)
        nodes = found.select("tree", F.col("run").alias("place"), "n", "digest")
        roots.append(nodes.where("n = 1").select("tree", "digest"))
        most, level = -(-most // RUN), level + 1
    return runs, roots


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _siblings(members: Column, slot: Column) -> Column:
    return F.array(F.struct(
        F.array_join(F.slice(members, F.lit(1), slot), "").alias("before"),
        F.array_join(F.slice(members, slot + 2, F.lit(RUN)), "").alias("after")))


def _paths(runs: DataFrame, height: int) -> DataFrame:
    """Each run's siblings on the whole way to the root, by doubling the distance that it knows."""
    key = F.struct("tree", "level", "run")
    above = runs.select(key.alias("next"), F.col("members").alias("_members"))
    known = runs.withColumn("next", F.when(F.col("up").isNotNull(), F.struct("up.tree", "up.level", "up.run")))
    known = known.join(above, "next", "left").select(
        "tree", "level", "run", "members", F.when(F.col("next").isNull(), F.array().cast(SIBLINGS)).otherwise(
            _siblings(F.col("_members"), F.col("up.slot"))).alias("path"), "next")
    distance = 1
    while distance < height:
        known = stored(known, "paths")
        wanted = known.where("next is not null").select("next").distinct()
        above = stored(known.select(key.alias("next"), F.col("path").alias("_path"), F.col("next").alias("_next"))
                       .join(wanted, "next", "left_semi"), "ancestors")
        # The higher up, the fewer the runs, and the more point to each. A path has few KB.
        if above.count() <= MOST_BROADCAST:
            above = F.broadcast(above)
        known = known.join(above, "next", "left").select(
            "tree", "level", "run", "members",
            F.concat("path", F.coalesce("_path", F.array().cast(SIBLINGS))).alias("path"), F.col("_next").alias("next"))
        distance *= 2
    return known


def levels(n: int) -> int:
    """How many times ``n`` nodes are hashed in runs until one is left."""
    return 0 if n <= 1 else 1 + levels(-(-n // RUN))


def manifest(rows: DataFrame, source_col: str = "source", id_col: str = "doc_id",
             digest_col: str = "leaf") -> DataFrame:
    """Add to each row its proof that the dataset holds it.

    ``rows`` has a digest of each row's content, as from row_digest(); keep its other columns few, as they travel along.
    Rows stand in their source by id, nulls first, and by digest where ids are equal; sources stand in byte order, null
    first. Adds ``subroot``, ``root`` and ``path``, the siblings before and after the row's node on each level upward;
    columns with these names are replaced. A source of one row has that row's digest as its root. Equal rows get proofs
    of their own. An empty table has no rows and no root.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    held = rows.select(F.struct(*kept).alias("row"), F.col(source_col).alias("source"), F.col(id_col).alias("id"),
                       F.col(digest_col).alias("digest"))
    ordered = in_order(stored(held, "digests"), "source", "id", "digest")
    sources = ordered.groupBy("source").agg(F.min("place").alias("start"), F.count("*").alias("n"))
    sources = stored(in_order(sources, "start").withColumnRenamed("place", "tree"), "sources")
    count, most = sources.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()
    same = ordered.source.eqNullSafe(sources.source)
    leaves = stored(ordered.join(sources, same).select(
        "row", "digest", "tree", (F.col("place") - F.col("start")).alias("place"), "n"), "leaves")

    runs, roots = _grown(leaves.select("tree", "place", "n", "digest"), most)
    subroots = stored(_union(roots), "subroots")
    top, peak = _grown(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"),
                                       F.lit(count).cast("long").alias("n"), "digest"), count)
    root = _union(peak).select("digest").first()
    leaves = leaves.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    upward = lambda level, place: _upward(F.col("tree"), level, place, F.col("n"), count)
    if runs or top:
        whole = _union(runs + top).withColumn("up", upward(F.col("level") + 1, F.col("run")))
        known = _paths(whole, levels(most) + levels(count)).select(
            F.struct("tree", "level", "run").alias("_run"), "members", "path")
        leaves = leaves.withColumn("up", upward(F.lit(0), F.col("place")))
        proved = leaves.join(known, F.struct("up.tree", "up.level", "up.run") == F.col("_run")).withColumn(
            "path", F.concat(_siblings(F.col("members"), F.col("up.slot")), "path"))
    else:
        proved = leaves.withColumn("path", F.array().cast(SIBLINGS))
    return proved.select("row.*", "subroot", F.lit(root and root[0]).cast("string").alias("root"), "path")


def siblings_digest(path: str | Column = "path") -> Column:
    """One digest over all siblings of a proof, from the row upward."""
    steps = F.transform(path, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(steps, ""), 256)


def folded(digest: str | Column, path: str | Column = "path") -> Column:
    """The root that follows from a row's digest and its proof. It is the dataset's root only if the row is unchanged."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
