"""Approximate nearest neighbours by inner product, over pruned graphs.

Vectors are dealt into shards. In each, a directed graph grows batch by batch: a greedy search proposes
neighbours for the new nodes, and pruning keeps a neighbour only if no kept one is clearly nearer to it, so that edges
lead in all directions. Queries travel to every shard in blocks, walk its graph with a beam, and the best of all shards
are ranked by the exact measure.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.blocks import stored

SHARD_VECTORS = 8_000
QUERY_BLOCK = 2_000
DEGREE = 48
BUILD_BEAM = 64
SEARCH_BEAM = 128
RELAXATION = 1.2
BATCH = 500
ENTRIES = 32


def _lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that makes all equally long, so that the largest product is the nearest."""
    squares = (vectors.astype(np.float64) ** 2).sum(1)
    return np.c_[vectors, np.sqrt(np.maximum(squares.max() - squares, 0))].astype(np.float32)


def beam_search(points: np.ndarray, edges: np.ndarray, start: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` best nodes met by each query, best first; -1 where fewer were met. All queries walk at once."""
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, start] = seen[:, -1] = True
    entry = -np.sort(-(queries @ points[start].T), 1), np.argsort(-(queries @ points[start].T), 1)
    nodes = np.full((len(queries), beam), -1)
    near = np.full((len(queries), beam), -np.inf, np.float32)
    done = np.ones((len(queries), beam), bool)
    nodes[:, :len(start)], near[:, :len(start)], done[:, :len(start)] = start[entry[1]], entry[0], False
    while len(rows):
        best = (~done[rows]).argmax(1)
        done[rows, best] = True
        new = edges[nodes[rows, best]]
        fresh = ~seen[rows[:, None], new]
        seen[rows[:, None], new] = True
        score = np.where(fresh, np.einsum("qed,qd->qe", points[new], queries[rows]), -np.inf).astype(np.float32)
        all_near = np.concatenate([near[rows], score], 1)
        order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        near[rows] = np.take_along_axis(all_near, order, 1)
        nodes[rows] = np.where(near[rows] > -np.inf, np.take_along_axis(np.concatenate([nodes[rows], new], 1), order, 1), -1)
        closed = np.concatenate([done[rows], ~fresh], 1)
        done[rows] = np.take_along_axis(closed, order, 1) | (nodes[rows] < 0)
        rows = rows[~done[rows].all(1)]
    return nodes


def _distinct(options: np.ndarray) -> np.ndarray:
    """Rows of nodes without repetition; -1 stands in for what is left out."""
    ordered = np.sort(options, 1)
    return np.where(np.c_[np.zeros(len(options), bool), ordered[:, 1:] == ordered[:, :-1]], -1, ordered)


def robust_prune(points: np.ndarray, own: np.ndarray, options: np.ndarray, degree: int) -> np.ndarray:
    """Choose up to ``degree`` neighbours for each node in ``own`` from its row of ``options`` (-1: none).

    The nearest option left is kept, and it removes every other that is nearer to it, by the relaxation factor, than to
    the node itself.
    """
    options = _distinct(np.where(options == own[:, None], -1, options))
    near = points[options]
    length = (points[own[0]] ** 2).sum()
    away = np.where(options < 0, np.inf, 2 * length - 2 * np.einsum("ncd,nd->nc", near, points[own]))
    between = 2 * length - 2 * near @ near.transpose(0, 2, 1)
    kept, rows = np.full((len(own), degree), -1), np.arange(len(own))
    for place in range(degree):
        best = away.argmin(1)
        alive = np.isfinite(away[rows, best])
        if not alive.any():
            break
        kept[alive, place] = options[rows, best][alive]
        away[RELAXATION ** 2 * between[rows, best] <= away] = np.inf
        away[rows, best] = np.inf
    return kept


def build_graph(vectors: np.ndarray, degree: int = DEGREE, seed: int = 7) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lifted points, their edges (-1 leads nowhere) and the nodes to start from.

    Searches start from the middle and from some random nodes, so that a dense group of near copies in the middle can't
    fill the whole beam.
    """
    points = _lifted(vectors)
    edges = np.full((len(points) + 1, degree), -1)
    order = np.random.default_rng(seed).permutation(len(points))
    middle = int((points @ points.mean(0)).argmax())
    order = np.r_[middle, order[order != middle]]
    start = order[:ENTRIES]
    for sweep in range(2):
        done = len(start) if not sweep else 0
        while done < len(order):
            batch = order[done:done + (min(BATCH, max(1, done)) if not sweep else BATCH)]
            done += len(batch)
            met = beam_search(points, edges, start, points[batch], BUILD_BEAM)
            edges[batch] = robust_prune(points, batch, np.c_[met, edges[batch]], degree)
            source, target = np.repeat(batch, degree), edges[batch].ravel()
            source, target = source[target >= 0], target[target >= 0]
            by_target = np.argsort(target, kind="stable")
            source, target = source[by_target], target[by_target]
            nodes, first, count = np.unique(target, return_index=True, return_counts=True)
            back = np.full((len(nodes), max(count, default=1)), -1)
            back[np.repeat(np.arange(len(nodes)), count), np.arange(len(target)) - np.repeat(first, count)] = source
            for part in range(0, len(nodes), BATCH):
                own = nodes[part:part + BATCH]
                options = _distinct(np.c_[edges[own], back[part:part + BATCH]])
                full = (options >= 0).sum(1) > degree
                options = -np.sort(-options, 1)
                edges[own[~full]] = options[~full, :degree]
                if full.any():
                    edges[own[full]] = robust_prune(points, own[full], options[full], degree)
    return points, edges, start


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite numbers, not all zero; its components as doubles."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", values.alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest(queries: DataFrame, vectors: DataFrame, count: int = 20, beam: int = SEARCH_BEAM) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query, without the query's own row.

    Both tables have vec_id and embedding, all of one dimension. Returns query_id, rank (from 1), vec_id and score (the
    exact product in double precision); ties go to the smaller vec_id. Vectors that are null, zero, or hold null or
    non-finite components take no part. Equal vectors are one node of the graph. It carries the smallest ids only, as
    later ones can't be among the ``count`` first. Rows that repeat an id and vector count once.
    """
    vectors = _usable(vectors).dropDuplicates(["vec_id", "embedding"])
    total = vectors.count()
    shards = max(1, -(-total // SHARD_VECTORS))
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    points = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1) \
        .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")) \
        .withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))

    def build(shard: pa.Table) -> pa.Table:
        own = np.stack(shard["embedding"].to_numpy())
        _, edges, start = build_graph(own)
        return pa.table({"shard": shard["shard"][:1], "start": pa.array([start], pa.list_(pa.int64())), "ids": pa.array([shard["ids"].to_pylist()],
                         pa.list_(pa.list_(pa.int64()))), "vectors": pa.array([own.tobytes()], pa.binary()),
                         "edges": pa.array([edges.astype(np.int32).tobytes()], pa.binary())})

    def search(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                ids = one["ids"].as_py()
                own = np.frombuffer(one["vectors"].as_py()).reshape(len(ids), -1)
                edges = np.frombuffer(one["edges"].as_py(), np.int32).reshape(len(ids) + 1, -1)
                asked = one["queries"].as_py()
                lifted = _lifted(own)
                for part in range(0, len(asked), BATCH):
                    some = asked[part:part + BATCH]
                    sought = np.array([q["embedding"] for q in some])
                    met = beam_search(lifted, edges, np.array(one["start"].as_py()), np.c_[sought, np.zeros(len(some))].astype(
                        np.float32), max(beam, 2 * count))
                    found = [], [], []
                    for query, vector, nodes in zip(some, sought, met):
                        nodes = nodes[nodes >= 0]
                        scores = (own[nodes] * vector).sum(1)
                        best = sorted((-score, i) for score, node in zip(scores.tolist(), nodes.tolist())
                                      for i in ids[node] if i != query["vec_id"])[:count]
                        found[0].extend([query["vec_id"]] * len(best))
                        found[1].extend(i for _, i in best)
                        found[2].extend(-score for score, _ in best)
                    yield pa.RecordBatch.from_arrays([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()),
                                                      pa.array(found[2], pa.float64())],
                                                     names=["query_id", "vec_id", "score"])

    graphs = stored(points.groupBy("shard").applyInArrow(
        build, "shard int, start array<long>, ids array<array<long>>, vectors binary, edges binary"), "graphs")
    queries = _usable(queries).dropDuplicates(["vec_id"])
    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    asked = queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")) \
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
    work = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))) \
        .repartition(blocks * shards, "block", "shard").join(graphs, "shard")
    found = work.select("start", "ids", "vectors", "edges", "queries").mapInArrow(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
