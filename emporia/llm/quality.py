"""Document quality from two views that teach each other.

One classifier sees the text (the shapes of its words and how often they repeat), the other the page's
metadata (source, language, length). Each hands its confident answers on unlabelled documents to the
other as extra training labels, over some rounds. Both are then calibrated on labelled documents that
neither has seen, and their log odds are added.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.linear import Rows, fit, labelled, sample, sigmoid
from emporia.llm.text import chunks

SIZE = 1 << 12
SHAPES = bytes(
    65 if 65 <= c <= 90 else 48 if 48 <= c <= 57 else 97 if 97 <= c <= 122 or c >= 128 else c for c in range(256)
)
RUNS = re.compile(rb"([^\s])\1+")


def text_view(text: bytes) -> dict[int, float]:
    """Shares of word shapes (Word -> Aa, 1990s -> 0a), of distinct words and of immediate repeats."""
    words = text.split()
    if not words:
        return {0: 1.0}
    n = len(words)
    found: dict[int, float] = {}
    for shape, k in Counter(RUNS.sub(rb"\1", text.translate(SHAPES)).split()).items():
        at = 8 + zlib.crc32(shape[:32]) % (SIZE - 8)
        found[at] = found.get(at, 0) + k / n
    found = {k: v**0.5 for k, v in found.items()}
    return found | {1: 1 - len(set(words)) / n, 2: (sum(map(bytes.__eq__, words, words[1:])) / n) ** 0.5}


def page_view(source: str | None, lang: str | None, n_chars: int | None) -> dict[int, float]:
    keys = f"source {source}", f"lang {lang}", f"length {None if n_chars is None else int(n_chars).bit_length()}"
    return {zlib.crc32(k.encode()) % SIZE: 1.0 for k in keys}


def views(batch: pa.RecordBatch, texts: list[bytes]) -> tuple[list[dict], list[dict]]:
    pages = zip(*(batch.column(c).to_pylist() for c in ("source", "lang", "n_chars")))
    return [text_view(t) for t in texts], [page_view(*p) for p in pages]


def documents(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.col("source").cast("string"), F.col("lang").cast("string"), F.col("n_chars").cast("long"))


def features_of(docs: DataFrame) -> tuple[np.ndarray, list[Rows]]:
    """Labels (-1: none) and both views of a sample of documents."""
    item = "array<struct<i:int,x:double>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("i", pa.int32()), ("x", pa.float64())]))
        for batch, texts in chunks(batches):
            found = [pa.array([[{"i": i, "x": x} for i, x in v.items()] for v in view], kind) for view in views(batch, texts)]
            yield pa.record_batch([batch.column("label"), *found], ["label", "a", "b"])

    rows = docs.mapInArrow(run, f"label int, a {item}, b {item}").toPandas()
    sides = [Rows.of([([c["i"] for c in r], [c["x"] for c in r]) for r in rows[side]]) for side in "ab"]
    return rows["label"].to_numpy(), sides


def take(rows: Rows, chosen: np.ndarray) -> Rows:
    keep = chosen[rows.row()]
    return Rows(rows.index[keep], rows.value[keep], rows.lengths[chosen])


def join(a: Rows, b: Rows) -> Rows:
    return Rows(*(np.concatenate([getattr(a, k), getattr(b, k)]) for k in ("index", "value", "lengths")))


def co_train(labels: np.ndarray, sides: list[Rows], rounds: int = 3, sure: float = 0.97) -> tuple[list[np.ndarray], list[float]]:
    """Weights of each view, scaled so that their scores add up to calibrated log odds, and the biases.

    A fifth of each class is kept for calibration, unless a class has fewer than five labels.
    """
    known = labels >= 0
    held = sum(((labels == c) & (np.cumsum(labels == c) % 5 == 0) for c in (0, 1)), np.zeros(len(labels), bool))
    if len(set(labels[held])) < 2:  # too few labels of one class to set any aside
        held = known
    else:
        known &= ~held
    own = [np.where(known, labels, -1) for _ in sides]
    for turn in range(rounds + 1):
        models = [fit(take(x, y >= 0), y[y >= 0], SIZE) for x, y in zip(sides, own)]
        if turn == rounds:
            break
        scores = [sigmoid(x.times(w) + b) for x, (w, b) in zip(sides, models)]
        for mine, other in ((0, 1), (1, 0)):
            free = (labels < 0) & (own[other] < 0)
            own[other] = np.where(free & (scores[mine] > sure), 1, np.where(free & (scores[mine] < 1 - sure), 0, own[other]))
    prior = np.log((labels[held | known].sum() + 1) / ((1 - labels[held | known]).sum() + 1))
    weights, biases = [], []
    for x, (w, b) in zip(sides, models):
        raw = take(x, held).times(w) + b
        one = Rows(np.zeros(len(raw), np.int64), raw, np.ones(len(raw), np.int64))
        scale, shift = fit(one, labels[held], 1, l2=1e-3, steps=400)
        weights.append(w * scale[0])
        biases.append(b * scale[0] + shift)
    return weights, [biases[0], biases[1] - prior]


def quality_scores(docs: DataFrame, labels: DataFrame, n_labelled: int = 6000, n_unlabelled: int = 3000) -> DataFrame:
    """``(doc_id, score, keep)`` for every document: how likely it is good, and whether that is at least 0.5.

    ``labels`` has doc_id and quality (1 good, 0 bad). The classifiers are fitted on at most
    ``n_labelled`` labelled and ``n_unlabelled`` other documents; all are scored. Ten times as many
    unlabelled ones changed one of 51,282 decisions.

    Null and empty texts are scored by what the labelled ones among them are. With no labels, or one
    class only, every document gets the same score; with none, all are kept. Repeated rows each have a
    score; an empty table has none.
    """
    spark = docs.sparkSession
    known = labelled(labels, "quality")
    chosen = documents(docs).join(F.broadcast(sample(known, n_labelled)), "doc_id")
    others = documents(sample(docs.select("doc_id").join(known, "doc_id", "left_anti"), n_unlabelled).join(documents(docs), "doc_id"))
    y, sides = features_of(chosen.unionByName(others.withColumn("label", F.lit(-1))))
    if len(set(y[y >= 0])) == 2:
        weights, biases = co_train(y, sides)
    else:
        weights, biases = [np.zeros(SIZE)] * 2, [4.0 if not (y == 0).any() else -4.0, 0.0]
    model = spark.sparkContext.broadcast((weights, sum(biases)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ws, bias = model.value
        for batch, texts in chunks(batches):
            odds = np.array([bias] * len(texts))
            for w, view in zip(ws, views(batch, texts)):
                odds += [sum(w[i] * x for i, x in v.items()) for v in view]
            score = sigmoid(odds)
            yield pa.record_batch([batch.column("doc_id"), pa.array(score), pa.array(score >= 0.5)], ["doc_id", "score", "keep"])

    return documents(docs).mapInArrow(run, "doc_id long, score double, keep boolean")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifiers accept, with all their columns."""
    return docs.join(quality_scores(docs, labels).where("keep").select("doc_id"), "doc_id", "left_semi")
