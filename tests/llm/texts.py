"""Made-up documents for the tests of text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, label string, stop int"


def invented(dice: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{dice.randrange(vocabulary)}" for _ in range(n))


def documents(spark, texts, first_id: int = 1):
    """A documents table that also has null metadata and columns named like those operators use inside."""
    rows = [(first_id + i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, None if t is None else len(t), None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    """Null, empty, blank and single words, repeated rows, other scripts, and one very long text."""
    return [None, "", " \t\n", "one", "one two", "one", "Élan vital 数学 ☃", "a b " * 30_000, None]
