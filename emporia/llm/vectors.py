"""Nearest vectors by a forest of sorted hash strings.

Each tree hashes a vector to a long string of bits, one for the side of each of its random planes, and
keeps the strings in a sorted array. A query descends every tree to its longest matching prefix and then
ascends all trees together, one bit at a time, each step taking in the vectors that share the shorter
prefix. Near vectors share long prefixes, and how likely two vectors share one follows from the angle
between them. So the ascent ends as soon as a vector as far away as the worst one found would have been
seen with probability ``recall``. There is no limit on candidates: where vectors have no near ones, the
search goes on up to the root, which holds every vector.

Vectors and queries are dealt out in blocks, each block of vectors being its own forest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.text import pinned

TREES, BITS = 24, 30
ROW_BLOCK, QUERY_BLOCK = 16_384, 16_384


def is_usable(x: Column) -> Column:
    """Whether a vector has a direction and only finite numbers."""
    return F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding, size)`` of the vectors that take part, each id once."""
    x = F.col("embedding")
    rows = vectors.select("vec_id", x.cast("array<double>").alias("embedding"))
    rows = rows.where(F.col("vec_id").isNotNull() & is_usable(x)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return rows.withColumn("size", F.size("embedding"))


class Forest:
    """The trees over one block of vectors. Vectors are lifted to a sphere, so that angles tell distances."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.centre = vectors.mean(axis=0)
        self.radius = np.linalg.norm(vectors - self.centre, axis=1).max() * 1.0001 or 1.0
        planes = np.random.default_rng(11).normal(size=(vectors.shape[1] + 1, TREES * BITS))
        self.planes = planes.astype(np.float32)
        self.lifted = self.lift(vectors)
        strings = self.strings(self.lifted)
        self.order = np.argsort(strings, axis=0, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=0)

    def lift(self, x: np.ndarray) -> np.ndarray:
        x = (x - self.centre) / self.radius
        height = np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1)))
        x = np.c_[x, height]
        return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)

    def strings(self, lifted: np.ndarray) -> np.ndarray:
        out = np.zeros((len(lifted), TREES), np.int64)
        for a in range(0, len(lifted), 4096):
            side = (lifted[a : a + 4096] @ self.planes > 0).reshape(-1, TREES, BITS)
            out[a : a + 4096] = side @ (1 << np.arange(BITS)[::-1])
        return out

    def search(self, queries: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int, recall: float):
        """For each query the rows and distances of its ``k`` nearest, ties by id, without its own row."""
        lifted = self.lift(queries)
        strings = self.strings(lifted)
        low, high = (np.zeros((BITS + 1, len(queries), TREES), np.int64) for _ in range(2))
        for t in range(TREES):
            for up in range(BITS + 1):
                prefix = strings[:, t] >> up
                low[up, :, t] = np.searchsorted(self.sorted[:, t], prefix << up)
                high[up, :, t] = np.searchsorted(self.sorted[:, t], (prefix + 1) << up)
        reach = (high - low).sum(axis=2)
        for q in range(len(queries)):
            seen = np.zeros(len(ids), bool)
            up = int(np.searchsorted(reach[:, q], min(2 * k, reach[BITS, q])))
            while True:
                for t in range(TREES):
                    seen[self.order[low[up, q, t] : high[up, q, t], t]] = True
                seen[ids == own[q]] = False
                found = np.flatnonzero(seen)
                cosine = self.lifted[found] @ lifted[q]
                if up == BITS:
                    break
                if len(found) >= k:
                    worst = np.partition(cosine, len(found) - k)[len(found) - k]
                    same = 1 - np.arccos(np.clip(worst, -1, 1)) / np.pi
                    if 1 - (1 - same ** (BITS - up)) ** TREES >= recall:
                        break
                up += 1
            distance = np.sqrt(((self.vectors[found] - queries[q]) ** 2).sum(axis=1))
            near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1]) if len(found) > k else np.arange(len(found))
            best = near[np.lexsort((ids[found[near]], distance[near]))[:k]]
            yield found[best], distance[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``queries`` the ``k`` nearest other vectors.

    Nearness is the Euclidean distance of the original vectors; ties go to the smaller vec_id. Vectors
    that are null, all zero or hold a null or non-finite number take no part. Vectors of different
    length are never compared. Of repeated ids the smallest vector counts. A query with fewer than ``k``
    others gets them all; an empty table gives no rows.
    """
    rows = pinned(usable(vectors))
    asked = pinned(usable(queries)).withColumnRenamed("vec_id", "query_id")
    row_blocks, query_blocks = -(-rows.count() // ROW_BLOCK) or 1, -(-asked.count() // QUERY_BLOCK) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    left = rows.withColumn("rows", deal("vec_id", row_blocks)).withColumn("asked", every(query_blocks))
    right = asked.withColumn("asked", deal("query_id", query_blocks)).withColumn("rows", every(row_blocks))

    def run(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(wanted):
            ids, asked_ids = own["vec_id"].to_numpy(), wanted["query_id"].to_numpy()
            forest = Forest(np.stack(own["embedding"].to_numpy()))
            answers = forest.search(np.stack(wanted["embedding"].to_numpy()), ids, asked_ids, k, recall)
            found = [pd.DataFrame({"query_id": q, "vec_id": ids[at], "score": d}) for q, (at, d) in zip(asked_ids, answers)]
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    key = ["size", "rows", "asked"]
    near = left.groupBy(key).cogroup(right.groupBy(key)).applyInPandas(run, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
