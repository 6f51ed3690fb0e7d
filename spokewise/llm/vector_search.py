"""Approximate nearest neighbours by inner product on robust-pruned graphs.

The vectors are dealt into shards, and each shard gets a directed graph. Greedy
searches from fixed entry points propose a vector's neighbours; pruning keeps
the nearest and drops those that a kept one already leads to, so a few diverse
edges remain. Queries search the graph of every shard with a beam.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from spokewise.llm.tables import stored

SHARD_ROWS = 4096
QUERY_ROWS = 4096
DEGREE = 24
POOL = 64  # nearest candidates that a search keeps while a graph is built
QUERY_POOL = 112  # and when it is queried
BEAM = 4  # candidates that a search follows at once
RELAXATION = 1.2
ENTRIES = 16


def _search(points: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray,
            pool: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest points found for each query, nearest first, and all points followed.

    Places that found no point hold ``len(points)``. All queries take their
    steps together; one step follows the nearest ``BEAM`` points not yet followed.
    """
    count, rows = len(points), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), count + 1), bool)
    seen[:, entries] = seen[:, count] = True
    found = np.full((len(queries), pool), count)
    found[:, :len(entries)] = entries
    near = np.full((len(queries), pool), -np.inf, np.float32)
    near[:, :len(entries)] = queries @ points[entries].T
    followed = np.isneginf(near)
    path = []
    while not followed.all():
        best = np.argsort(np.where(followed, np.inf, -near), axis=1)[:, :BEAM]
        step = np.where(followed[rows, best], count, found[rows, best])
        followed[rows, best] = True
        path.append(step)
        new = edges[step].reshape(len(queries), -1)
        new = np.where(seen[rows, new], count, new)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = count
        seen[rows, new] = True
        score = np.matmul(points[np.minimum(new, count - 1)], queries[:, :, None])[:, :, 0]
        score[new == count] = -np.inf
        found, near = np.concatenate([found, new], axis=1), np.concatenate([near, score], axis=1)
        followed = np.concatenate([followed, new == count], axis=1)
        keep = np.argsort(-near, axis=1)[:, :pool]
        found, near, followed = found[rows, keep], near[rows, keep], followed[rows, keep]
    return found, np.concatenate([found, *path], axis=1)


def _prune(points: np.ndarray, owners: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """At most ``DEGREE`` diverse neighbours of each owner among its candidates."""
    count, rows = len(points), np.arange(len(owners))
    candidates = np.sort(np.where(candidates == owners[:, None], count, candidates), axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = count
    vectors = points[np.minimum(candidates, count - 1)]
    norm = float(points[0] @ points[0])  # all points are equally long
    away = 2 * (norm - np.matmul(vectors, points[owners][:, :, None])[:, :, 0])
    away[candidates == count] = np.inf
    order = np.argsort(away, axis=1)[:, :3 * DEGREE]
    candidates, away, vectors = (x[rows[:, None], order] for x in (candidates, away, vectors))
    between = 2 * (norm - np.matmul(vectors, vectors.transpose(0, 2, 1)))
    kept = np.full((len(owners), DEGREE), count)
    for place in range(DEGREE):
        best = np.argmin(away, axis=1)
        open_ = np.isfinite(away[rows, best])
        if not open_.any():
            break
        kept[open_, place] = candidates[rows, best][open_]
        covered = RELAXATION ** 2 * between[rows, best] <= away
        away[covered & open_[:, None]] = np.inf
        away[rows, best] = np.inf
    return kept


def lengthened(vectors: np.ndarray) -> np.ndarray:
    """One more coordinate makes all vectors equally long, so that the nearest
    by distance is the one with the largest inner product."""
    squares = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
    return np.hstack([vectors, np.sqrt(squares.max() - squares)[:, None]]).astype(np.float32)


def build_graph(vectors: np.ndarray, batch: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Edges (``len(vectors)`` where there is none) and entry points of one shard."""
    points, count = lengthened(vectors), len(vectors)
    random = np.random.default_rng(count)
    edges = np.full((count + 1, DEGREE), count)
    edges[:count] = random.integers(0, count, (count, DEGREE))
    centre = np.argmax(points @ points.mean(axis=0))
    entries = np.unique(np.append(random.permutation(count)[:POOL if count <= POOL else ENTRIES - 1], centre))
    for owners in np.array_split(random.permutation(count), -(-count // batch)):
        _, candidates = _search(points, edges, entries, points[owners], POOL)
        edges[owners] = _prune(points, owners, np.concatenate([candidates, edges[owners]], axis=1))
    # Edges are followed one way only, so each vector also considers those that chose it.
    chosen_by, chosen = np.repeat(np.arange(count), DEGREE), edges[:count].ravel()
    order = np.lexsort((-np.einsum("ij,ij->i", points[chosen_by], points[np.minimum(chosen, count - 1)]), chosen))
    chosen_by, chosen = chosen_by[order], chosen[order]
    nth = np.arange(len(chosen)) - np.searchsorted(chosen, chosen)
    back = np.full((count + 1, 2 * DEGREE), count)
    some = nth < 2 * DEGREE
    back[chosen[some], nth[some]] = chosen_by[some]
    for owners in np.array_split(np.arange(count), -(-count // batch)):
        edges[owners] = _prune(points, owners, np.concatenate([edges[owners], back[owners]], axis=1))
    return edges, entries


def search_graph(vectors: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray,
                 pool: int = QUERY_POOL) -> np.ndarray:
    """The vectors with the largest inner products found for each query."""
    points = lengthened(vectors)
    queries = np.hstack([queries, np.zeros((len(queries), 1))]).astype(np.float32)
    return np.concatenate([_search(points, edges, entries, part, max(pool, len(entries)))[0]
                           for part in np.array_split(queries, -(-len(queries) // 512))])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int, identity: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``, id, ``score``.

    Nearest means the largest inner product, then the smaller id; ``score`` is
    computed in double precision. A query never finds the vector with its own
    id. Vectors that are null or zero, or hold a null or a non-finite value,
    take no part, nor do null ids; vectors only meet others of their length.
    Equal vectors are one point of a graph, which lists the ``k + 1`` smallest ids.
    """
    def valid(rows: DataFrame) -> DataFrame:
        odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (rows.select(F.col(identity).alias("id"), F.col(vector).cast("array<float>").alias("vector"))
                .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~odd
                       & F.exists("vector", lambda x: x != 0))
                .withColumn("width", F.size("vector")))

    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    points = stored(valid(vectors).dropDuplicates(["id"]).withColumn("nth", nth).where(F.col("nth") <= k + 1)
                    .groupBy("width", "vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    asked = valid(queries).dropDuplicates(["id"])
    shards = max(1, round(points.count() / SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by([("first", "ascending")])
        edges, entries = build_graph(_matrix(table["vector"]))
        return pa.table({"width": table["width"][:1], "shard": table["shard"][:1],
                         "ids": pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
                         "vectors": pa.array([_matrix(table["vector"]).astype(np.float32).tobytes()]),
                         "edges": pa.array([edges.astype(np.int32).tobytes()]),
                         "entries": pa.array([entries.astype(np.int32).tobytes()])})

    graphs = stored(
        points.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
        .withColumn("first", F.col("ids")[0]).groupBy("width", "shard").applyInArrow(
            build, "width int, shard int, ids array<array<bigint>>, vectors binary, edges binary, entries binary"),
        "graphs")

    def search(key: tuple, graph: pa.Table, asked: pa.Table) -> pa.Table:
        if not graph.num_rows or not asked.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        width = graph["width"][0].as_py()
        ids = graph["ids"][0].as_py()
        matrix = np.frombuffer(graph["vectors"][0].as_py(), np.float32).reshape(-1, width)
        edges = np.frombuffer(graph["edges"][0].as_py(), np.int32).reshape(-1, DEGREE)
        wanted = _matrix(asked["vector"]).astype(np.float64)
        found = search_graph(matrix, edges, np.frombuffer(graph["entries"][0].as_py(), np.int32), wanted,
                             max(QUERY_POOL, 4 * (k + 1)))
        found = found[:, :k + 1]
        scores = np.einsum("qd,qkd->qk", wanted, matrix[np.minimum(found, len(matrix) - 1)].astype(np.float64))
        rows = []
        for query, places, near in zip(asked["id"].to_pylist(), found.tolist(), scores.tolist()):
            own = sorted((-score, id_) for place, score in zip(places, near) if place < len(ids)
                         for id_ in ids[place] if id_ != query)
            rows += [(query, id_, -score) for score, id_ in own[:k]]
        columns = zip(*rows) if rows else [()] * 3
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "id", "score"])

    keys = ["width", "shard", "block"]
    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    found = graphs.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        search, "query_id bigint, id bigint, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(identity), "score")
