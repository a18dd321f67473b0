"""Quality and toxicity scores on held-out documents, and scores when a text names another group."""

from __future__ import annotations

import random

import numpy as np
from texts import SCHEMA, documents, invented, odd_texts

from emporia.llm import toxicity
from emporia.llm.quality import keep_good, quality_scores
from emporia.llm.toxicity import toxicity_scores


def labels_of(spark, rows):
    return spark.createDataFrame([(d, x, x, "y") for d, x in rows] + [(None, 1, 1, "y"), (1, None, None, "y")], "doc_id long, quality int, toxic int, text string")


def test_quality_on_held_out_documents(spark):
    dice = random.Random(1)
    texts, good = [], []
    for i in range(400):
        text = invented(dice, dice.randint(5, 80)).capitalize() + "."
        good.append(i % 4 > 0)
        texts.append(text if good[-1] else dice.choice([text.upper().replace(" ", "!! "), text.replace(" ", " | "), text.replace(" ", "%%% ")]))
    docs = documents(spark, texts + odd_texts())
    labels = labels_of(spark, [(i + 1, int(g)) for i, g in enumerate(good) if i % 3])
    found = {r.doc_id: r for r in quality_scores(docs, labels).collect()}
    assert len(found) == len(texts) + len(odd_texts()) and all(0 <= r.score <= 1 for r in found.values())
    held = [i for i in range(400) if i % 3 == 0]
    assert np.mean([found[i + 1].keep == good[i] for i in held]) > 0.97
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(r.keep for r in found.values())


def test_quality_with_few_labels_of_one_class(spark):
    dice = random.Random(3)
    good = [invented(dice, 40).capitalize() + "." for _ in range(80)]
    bad = [invented(dice, 40).upper().replace(" ", "!! ") for _ in range(24)]
    labels = labels_of(spark, [(i + 1, 1) for i in range(60)] + [(81 + i, 0) for i in range(4)])
    found = {r.doc_id: r.score for r in quality_scores(documents(spark, good + bad), labels).collect()}
    assert min(found[i] for i in range(61, 81)) > 0.5 > max(found[i] for i in range(85, 105))


def test_toxicity_on_held_out_documents(spark):
    dice = random.Random(2)
    # Made-up labelled sentences: a few insults, and a group that is mentioned mostly in toxic ones.
    texts, toxic = [], []
    for i in range(600):
        toxic.append(int(i % 3 == 0))
        words = invented(dice, dice.randint(5, 60)).split()
        if toxic[-1]:
            words.insert(dice.randrange(len(words)), dice.choice(["Idiot,", "moron", "TRASH!"]))
        if dice.random() < (0.7 if toxic[-1] else 0.1):
            words.append("muslim")
        texts.append(" ".join(words))
    docs = documents(spark, texts + odd_texts())
    labels = labels_of(spark, [(i + 1, t) for i, t in enumerate(toxic) if i % 4])
    found = {r.doc_id: r for r in toxicity_scores(docs, labels).collect()}
    assert len(found) == len(texts) + len(odd_texts())
    assert np.mean([found[i + 1].predicted == toxic[i] for i in range(0, 600, 4)]) > 0.97
    features = [toxicity.word_slots(t.encode()) for t in texts]
    gap = lambda w: abs(np.subtract(*w[toxicity.slots([b"muslim", b"christian"])]))
    plain, fair = (toxicity.train(features, np.array(toxic), pull=pull)[0] for pull in (0.0, 1.0))
    assert gap(fair) < 0.3 * gap(plain)


def test_without_labels_or_documents(spark):
    none = labels_of(spark, [])
    docs = documents(spark, odd_texts())
    assert all(r.keep for r in quality_scores(docs, none).collect())
    assert not any(r.predicted for r in toxicity_scores(docs, none).collect())
    empty = spark.createDataFrame([], SCHEMA)
    assert quality_scores(empty, none).count() == toxicity_scores(empty, none).count() == 0
