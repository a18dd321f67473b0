"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

from texts import SCHEMA, documents, odd_texts

from emporia.llm.spelling import count_words, group_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, counts[w], len(near[w]), counts.get(forms[w]))
    return out


def test_variants_equal_a_comparison_of_all_words(spark):
    dice = random.Random(5)
    words = ["banana", "bananna", "schön", "schon", "schöne", "straße", "ÀBCDE", "aaaaa", "aaaaaa", "x×÷yz", "Over-ride", "naïve" * 400]
    for _ in range(250):  # few letters, so that many words are near each other
        words.append("".join(dice.choice("abcé") for _ in range(dice.randint(4, 8))))
    texts = odd_texts() + [" ".join(dice.choices(words, weights=[(i + 1) ** 3 for i in range(len(words))], k=200)) + ". 7days" for _ in range(60)]
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in runs.items() if len(w) >= 5 and n >= 3}
    found = group_variants(count_words(documents(spark, texts))).collect()
    assert len(found) == len(counts) > 150
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected(counts)
    assert any(r.form and r.root != r.form for r in found)


def test_filters_in_several_groups_find_the_same(spark, monkeypatch):
    counts = {"".join(w): 1 + 3 * i for i, w in enumerate({("a" * (i % 5 + 4)) + "bcdefg"[i % 6] for i in range(30)})}
    monkeypatch.setattr("emporia.llm.spelling.FILTER_WORDS", 4)
    found = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected(counts)


def test_no_words(spark):
    assert group_variants(count_words(spark.createDataFrame([], SCHEMA))).count() == 0
    assert group_variants(count_words(documents(spark, [None, "", "a b c"]))).count() == 0
