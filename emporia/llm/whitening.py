"""Whitening of vectors: uncorrelated components of variance one.

The covariance is summed over all vectors in Spark. Its eigenvectors come from spectral divide and
conquer: the polar factor of the covariance minus a shift is +1 on the components above the shift and -1
on those below, which gives projectors onto both. Each subspace is split further by itself until single
components remain. Polar factors are found by QR-based dynamically weighted Halley iterations (QDWH).
Only this step, whose size is the vectors' length and not their number, runs on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvectors with their eigenvalues' signs."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = EPS / n  # no singular value that counts is smaller
    for _ in range(30):
        square = low * low
        root = np.cbrt(4 * (1 - square) / square**2)
        s = np.sqrt(1 + root)
        p = s + np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * s)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis, _ = np.linalg.qr(np.r_[np.sqrt(r) * x, np.eye(n)])
        new = q / r * x + (p - q / r) / np.sqrt(r) * basis[:n] @ basis[n:].T
        new = (new + new.T) / 2
        change = np.linalg.norm(new - x)
        x, low = new, min(1.0, low * (p + q * square) / (1 + r * square))
        if change < n * EPS ** (1 / 3) * 1e-3 and 1 - low < 1e-12:
            break
    return x


def eigen(a: np.ndarray, scale: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors (as columns) of a symmetric matrix, in no order."""
    n = len(a)
    scale = scale or np.linalg.norm(a) or 1.0
    small = 4 * n * EPS * scale
    diagonal = np.diag(a)
    if n == 1 or np.linalg.norm(a - np.diag(diagonal)) <= EPS * scale:
        return diagonal.copy(), np.eye(n)
    rng = np.random.default_rng(n)
    best = None
    for attempt in range(12):
        shift = (np.median(diagonal), diagonal.mean())[attempt] if attempt < 2 else rng.uniform(diagonal.min(), diagonal.max())
        above = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        k = int(round(np.trace(above)))
        if not 0 < k < n:
            continue
        basis = rng.normal(size=(n, k))
        for _ in range(2):
            basis = np.linalg.qr(above @ basis[:, :k], mode="complete")[0]
        turned = basis.T @ a @ basis
        left = np.linalg.norm(turned[k:, :k])  # zero if both subspaces are invariant
        if best is None or left < best[0]:
            best = left, k, basis, turned
        if left <= small:
            break
    if best is None:  # all eigenvalues are equal but for rounding
        return diagonal.copy(), np.eye(n)
    _, k, basis, turned = best
    parts = [eigen((b + b.T) / 2, scale) for b in (turned[:k, :k], turned[k:, k:])]
    vectors = np.c_[basis[:, :k] @ parts[0][1], basis[:, k:] @ parts[1][1]]
    return np.r_[parts[0][0], parts[1][0]], vectors


def finite(vectors: DataFrame, column: str) -> DataFrame:
    """``(vec_id, x)`` of the vectors that are not null or empty and hold only finite numbers."""
    x = F.col(column).cast("array<double>")
    good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.select("vec_id", x.alias("x")).where(F.col("vec_id").isNotNull() & good & (F.size(x) > 0))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def summed(rows: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of(x)``, ``size`` numbers, over batches x of all rows; tasks add up their own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                total += of(matrix(batch)).ravel()
        yield pa.record_batch([pa.array(np.arange(size)), pa.array(total)], ["cell", "value"])

    sums = rows.select("x").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(size)
    for row in sums.toLocalIterator():
        total[row.cell] = row.value
    return total


def covariance(rows: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    d = len(mean)
    return summed(rows, d * d, lambda x: (x - mean).T @ (x - mean)).reshape(d, d) / n


@dataclass
class Whitening:
    """What :func:`fit` learned: number of vectors, their sums, and components by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # one column each
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: DataFrame, column: str = "embedding") -> DataFrame:
        """``(vec_id, x, deviation)``: vectors as whitened components. Those that :func:`fit` leaves out have no row.

        deviation is a vector's squared distance from the mean, times the squared number of vectors. It is
        exact for vectors of whole numbers, and null where it exceeds a long.
        """
        n, sums = self.n, self.sums
        mean, weights = sums / max(n, 1), self.components / np.sqrt(self.variances)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    x = matrix(batch)
                    white = (x - mean) @ weights
                    ends = np.arange(len(batch) + 1, dtype=np.int32) * white.shape[1]
                    away = n * x - sums
                    too_far = (away * away).sum(axis=1) >= 2.0**63
                    away = np.where(too_far[:, None], 0, away).astype(np.int64)
                    columns = [
                        batch.column("vec_id"),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())),
                        pa.array((away * away).sum(axis=1), mask=too_far),
                    ]
                    yield pa.record_batch(columns, ["vec_id", "x", "deviation"])

        rows = finite(vectors, column).where(F.size("x") == len(mean))
        return rows.mapInArrow(run, "vec_id long, x array<double>, deviation long")

    def identity_error(self, whitened: DataFrame) -> float:
        """The largest entry by which the covariance of whitened vectors differs from the identity."""
        k = len(self.variances)
        if not k:
            return 0.0
        mean = summed(whitened, k, lambda x: x.sum(axis=0)) / self.n
        return float(np.abs(covariance(whitened, mean, self.n) - np.eye(k)).max())


def fit(vectors: DataFrame, count: int | None = None, column: str = "embedding") -> Whitening:
    """The ``count`` components of largest variance, or all, learned from every vector.

    Null and empty vectors and those with null or non-finite numbers take no part; neither do vectors
    of another length than most have. Repeated rows count each time. Directions without variance are no
    components, so a table of equal vectors, or an empty one, has none. Each component's largest
    entry is positive.
    """
    rows = finite(vectors, column)
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    d, n = sizes
    rows = rows.where(F.size("x") == d)
    sums = summed(rows, d, lambda x: x.sum(axis=0))
    spread = covariance(rows, sums / n, n)
    values, components = eigen(spread)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > d * EPS * max(values.max(), 0)][:count]
    components = components[:, order]
    largest = np.abs(components).argmax(axis=0)
    components = components * np.where(components[largest, np.arange(len(order))] < 0, -1, 1)
    return Whitening(n, sums, components, values[order], float(np.trace(spread)))
