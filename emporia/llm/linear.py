"""Sparse logistic regression for small training sets, and samples of labelled rows to fit it on."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class Rows:
    """Sparse rows: feature numbers and values of all rows one after another, and each row's count."""

    index: np.ndarray
    value: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[np.ndarray, np.ndarray]]) -> Rows:
        if not rows:
            return cls(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
        index, value = (np.concatenate([np.asarray(r[i]) for r in rows]) for i in (0, 1))
        return cls(index.astype(np.int64), value.astype(float), np.array([len(r[0]) for r in rows]))

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row(), self.value * w[self.index], len(self.lengths))

    def back(self, r: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.index, self.value * r[self.row()], size)

    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def fit(rows: Rows, labels: np.ndarray, size: int, l1: float = 0.0, l2: float = 1e-4, pairs: Rows | None = None, pull: float = 0.0, steps: int = 200) -> tuple[np.ndarray, float]:
    """Weights and bias by accelerated proximal gradient descent on the mean log loss.

    ``pairs`` holds feature differences whose scores should be zero; ``pull`` weighs their mean square.
    """
    w, b = np.zeros(size), 0.0
    if not len(labels) or labels.min() == labels.max():
        return w, 0.0 if not len(labels) else 4.0 * (2 * labels[0] - 1)
    n, m = len(labels), len(pairs.lengths) if pairs else 0
    v = np.random.default_rng(0).normal(size=size)
    for _ in range(12):  # the largest curvature, by power iteration
        v /= np.linalg.norm(v)
        v = rows.back(rows.times(v), size) / n / 4 + (2 * pull / m * pairs.back(pairs.times(v), size) if m else 0)
    rate = 1 / (1.1 * np.linalg.norm(v) + l2 + 0.3)
    wz, bz, t = w, b, 1.0
    for _ in range(steps):
        error = (sigmoid(rows.times(wz) + bz) - labels) / n
        slope = rows.back(error, size) + l2 * wz
        if m:
            slope += 2 * pull / m * pairs.back(pairs.times(wz), size)
        moved = wz - rate * slope
        new, new_b = np.sign(moved) * np.maximum(np.abs(moved) - rate * l1, 0), bz - rate * error.sum()
        t, last = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        wz, bz = new + (last - 1) / t * (new - w), new_b + (last - 1) / t * (new_b - b)
        w, b = new, new_b
    return w, b


def sample(rows: DataFrame, n: int) -> DataFrame:
    """At most ``n`` rows, always the same ones for the same ids, in no relation to their order."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)


def labelled(labels: DataFrame, column: str) -> DataFrame:
    """``(doc_id, label)``, one row for each document with a label of 0 or 1; the larger if there are two."""
    rows = labels.select("doc_id", F.col(column).cast("int").alias("label"))
    return rows.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
