"""Approximate nearest neighbours through learned partitions of a neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.llm.tables import saved

#: Vectors in one block of the index, and queries in one block of a search.
BLOCK = 2048


def matrix(vectors) -> np.ndarray:
    """Unit rows in double precision; shorter vectors count as ending in zeros."""
    width = max(map(len, vectors), default=1)
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _resized(x: np.ndarray, width: int) -> np.ndarray:
    return x[:, :width] if x.shape[1] >= width else np.pad(x, ((0, 0), (0, width - x.shape[1])))


def balanced_parts(x: np.ndarray, near: np.ndarray, parts: int, rounds: int, seed: int) -> np.ndarray:
    """Cut a neighbour graph into parts of about equal size with few edges between them.

    Parts start around random vectors. In each round every vector asks for the
    part that most of its neighbours are in, and parts take those that want
    them most until they are full.
    """
    n = len(x)
    room = int(np.ceil(1.15 * n / parts))
    pull = x @ x[np.random.default_rng(seed).choice(n, parts, replace=False)].T
    for _ in range(rounds + 1):
        part, left = np.full(n, -1), np.full(parts, room)
        wishes = np.argsort(-pull, axis=1, kind="stable")
        for i in np.argsort(np.partition(pull, -2, axis=1)[:, -2] - pull.max(axis=1), kind="stable"):
            part[i] = next(p for p in wishes[i] if left[p])
            left[part[i]] -= 1
        votes = np.zeros((n, parts))
        np.add.at(votes, (np.repeat(np.arange(n), near.shape[1]), part[near].ravel()), 1)
        centres = np.stack([x[part == p].sum(axis=0) if (part == p).any() else x[p] for p in range(parts)])
        pull = votes + x @ (centres / (np.linalg.norm(centres, axis=1, keepdims=True) + 1e-12)).T
    return part


@dataclass(frozen=True)
class Router:
    """A softmax classifier from unit vectors to parts, and how many parts a query must visit."""

    weights: np.ndarray
    probes: int

    def ranked(self, x: np.ndarray) -> np.ndarray:
        """Parts by falling probability."""
        return np.argsort(-(_resized(x, len(self.weights)) @ self.weights), axis=1, kind="stable")


def fit_router(vectors: list, per_part: int = 128, k: int = 10, recall: float = 0.97, seed: int = 3) -> Router:
    """Partition a sample's neighbour graph and learn to route to its parts.

    The number of probed parts is the least with which ``recall`` of the
    sample's neighbours lie in a probed part.
    """
    x = matrix(vectors)
    parts = len(x) // per_part
    if parts < 2:
        return Router(np.zeros((x.shape[1] if len(x) else 1, 1)), 1)
    k = min(k, len(x) - 1)
    near = np.empty((len(x), k), dtype=np.int64)
    for a in range(0, len(x), 512):
        sims = x[a : a + 512] @ x.T
        sims[np.arange(len(sims)), np.arange(a, a + len(sims))] = -2
        near[a : a + 512] = np.argpartition(-sims, k - 1, axis=1)[:, :k]
    target = np.eye(parts)[balanced_parts(x, near, parts, rounds=8, seed=seed)]
    w = np.zeros((x.shape[1], parts))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, 301):
        z = x @ w
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        slope = x.T @ (p - target) / len(x) + 1e-5 * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    order = np.argsort(-(x @ w), axis=1, kind="stable")
    place = np.argsort(order, axis=1)
    visited = np.take_along_axis(place, order[:, 0][near], axis=1)
    probes = next(p for p in range(1, parts + 1) if (visited < p).mean() >= recall or p == parts)
    return Router(w, probes)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, all components finite."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _blocks(rows: DataFrame, ids: str, vectors: str) -> DataFrame:
    """Rows of a part gathered in blocks of about ``BLOCK``, however many the part has."""
    sizes = rows.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    return (
        rows.join(F.broadcast(sizes), "part")
        .groupBy("part", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"))
        .agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
        .select("part", F.col("rows.id").alias(ids), F.col("rows.vector").alias(vectors))
    )


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, max_fit_rows: int = 4096) -> DataFrame:
    """The ``k`` most similar vectors of each query, by cosine.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``: nearest first, ties to the
    smaller id, a query never its own neighbour. The router learns from about
    ``max_fit_rows`` vectors drawn by hash; every vector is indexed. Vectors
    without a direction take no part. Of exact copies only the ``k + 1``
    smallest ids are indexed: no other can be among the ``k`` nearest.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asked")
    )
    total = rows.count()
    drawn = F.pmod(F.xxhash64(F.lit(1), "vector"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, max_fit_rows / max(total, 1)))
    sample = rows.where(drawn).groupBy("vector").agg(F.min("id").alias("id")).orderBy("id").limit(2 * max_fit_rows)
    router = spark.sparkContext.broadcast(fit_router([r.vector for r in sample.select("vector").collect()]))

    def routed(frames: Iterator[pd.DataFrame], most: int | None) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                parts = router.value.ranked(matrix(f.vector.tolist()))[:, : most or router.value.probes]
                yield f.iloc[np.repeat(np.arange(len(f)), parts.shape[1])].assign(part=parts.ravel())

    same = Window.partitionBy("vector").orderBy("id")
    distinct = rows.select("id", "vector").withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    schema = "id long, vector array<double>, part int"
    index = saved(distinct.mapInPandas(lambda x: routed(x, 1), schema), "vector-index")
    asked = saved(rows.where("asked").select("id", "vector").mapInPandas(lambda x: routed(x, None), schema), "vector-queries")
    pairs = _blocks(index, "ids", "vectors").join(_blocks(asked, "query_ids", "queries"), "part")

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for row in f.itertuples():
                ids, x = np.asarray(row.ids), matrix(row.vectors)
                asking, q = np.asarray(row.query_ids), matrix(row.queries)
                width = max(x.shape[1], q.shape[1])
                x, q = _resized(x, width), _resized(q, width)
                sims = np.where(asking[:, None] == ids[None, :], -np.inf, q @ x.T)
                floor = np.partition(sims, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -np.inf)
                a, b = np.nonzero((sims >= floor[:, None] - 1e-9) & (sims > -np.inf))
                # Summed pair by pair, equal vectors get equal scores; a matrix product may differ in the last bits.
                yield pd.DataFrame({"query_id": asking[a], "vec_id": ids[b], "score": (q[a] * x[b]).sum(axis=1)})

    found = pairs.select("ids", "vectors", "query_ids", "queries").mapInPandas(compared, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.dropDuplicates(["query_id", "vec_id"])
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
