"""Toxicity scores that do not depend on which group of people a text mentions.

A linear classifier over the words of a text. Where a labelled text mentions a group, copies of it
mention other groups instead; the classifier is penalised for every difference in score between a text
and its copies, so that it learns insults and not the groups that insults are often aimed at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.linear import Rows, fit, labelled, sample, sigmoid
from emporia.llm.text import PLAIN_WORDS, chunks, hash_words, texts_only

BITS = 18
# Terms that name groups of people; those of one line can stand in for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("disabled", "blind", "deaf", "old", "young"),
)


def slots(words: list[bytes]) -> np.ndarray:
    """The feature number of each word."""
    return (hash_words(words) >> np.uint64(64 - BITS)).astype(np.int64)


def word_slots(text: bytes) -> np.ndarray:
    """The distinct features of a text: its words, lower-cased and without punctuation."""
    return np.unique(slots(list(set(text.translate(PLAIN_WORDS).split()))))


def swaps(features: list[np.ndarray], terms: tuple[tuple[str, ...], ...]) -> Rows:
    """For each text that mentions a term and each that could replace it, the change in features."""
    rows = []
    for group in terms:
        at = slots([t.encode() for t in group])
        for x in features:
            for a in at[np.isin(at, x)]:
                rows += [([a, b], [1.0, -1.0]) for b in at if b != a and b not in x]
    return Rows.of(rows)


def train(features: list[np.ndarray], labels: np.ndarray, terms=IDENTITY_TERMS, pull: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and bias from texts' features; words that fewer than three texts have get no weight."""
    count = np.bincount(np.concatenate([*features, np.zeros(0, np.int64)]), minlength=1 << BITS)
    named = slots([t.encode() for g in terms for t in g])
    count[named] += 3
    rows = Rows.of([(x[count[x] >= 3], np.ones((count[x] >= 3).sum())) for x in features])
    return fit(rows, labels, 1 << BITS, l1=4e-4, l2=1e-5, pairs=swaps(features, terms), pull=pull, steps=300)


def toxicity_scores(docs: DataFrame, labels: DataFrame, n_labelled: int = 8000, terms=IDENTITY_TERMS) -> DataFrame:
    """``(doc_id, score, predicted)`` for every document: how likely it is toxic, and whether at least 0.5.

    ``labels`` has doc_id and toxic (1 or 0); at most ``n_labelled`` of them are learnt from, all
    documents are scored. Only words count: null and empty texts get the score of a text without any
    telling word. Without labels that is the same for all texts.
    """
    spark = docs.sparkSession
    chosen = texts_only(docs, "doc_id", "text").join(F.broadcast(sample(labelled(labels, "toxic"), n_labelled)), "doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            words = pa.array([word_slots(t).astype(np.int32) for t in texts], pa.list_(pa.int32()))
            yield pa.record_batch([batch.column("label"), words], ["label", "words"])

    known = chosen.mapInArrow(learn, "label int, words array<int>").toPandas()
    weights, bias = train([np.asarray(x, np.int64) for x in known["words"]], known["label"].to_numpy(), terms)
    if known.empty:
        bias = -4.0
    model = spark.sparkContext.broadcast((weights.astype(np.float32), bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, b = model.value
        for batch, texts in chunks(batches):
            score = sigmoid(np.array([b + w[word_slots(t)].sum() for t in texts], float))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    return texts_only(docs, "doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")
