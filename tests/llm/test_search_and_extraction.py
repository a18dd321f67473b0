"""Licence notices, nearest vectors and main texts against plain searches and written pages."""

from __future__ import annotations

import random
import re

import numpy as np
from texts import SCHEMA, documents, invented, odd_texts

from emporia.llm.html import Model, extract_text, main_text
from emporia.llm.labelled_pages import labelled_pages
from emporia.llm.licenses import PHRASES, scan_licenses
from emporia.llm.vectors import nearest

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_licence_phrases_equal_a_plain_search(spark):
    dice = random.Random(1)
    parts = ["cc by", "CC-BY", "general public license", "General, Public\nLicense", "all rights", "reserved", "all rights reserved", "cc", "by", "é"]
    texts = odd_texts() + [" ".join(dice.choice([*parts, invented(dice, 2)]) for _ in range(dice.randint(1, 30))) for _ in range(150)]
    found = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts, 1):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for label, p in PHRASES for at in range(len(words)) if words[at : at + len(p.split())] == p.split()]
        starts = [at for at, _ in places]
        r = found[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_long_notices(spark):
    dice = random.Random(8)
    notice = invented(dice, 700, 10**6)
    words = notice.split()
    changed = " ".join("other" if i % 20 == 7 else w for i, w in enumerate(words))
    texts = [f"x y {notice} z", changed, " ".join(words[:400]), " ".join(words[::-1])]
    found = scan_licenses(documents(spark, texts), notices=[("own", notice), ("mit", "Released under the MIT License")])
    assert [r.labels for r in found.orderBy("doc_id").collect()] == ["own", "own", "", ""]


def test_licence_notices_with_changed_words(spark):
    texts = {
        "x y Licensed under the Apache License, Version 2.0. z": "apache",
        "Permission is granted, free of charge, to any person obtaining a copy of this software": "mit",
        "the software is licensed to any person under the rules of the house": "",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc",
        "Released under the MIT License. lodash MIT License react MIT License express MIT License": "mit",
        "licensed under the new GNU Affero General Public License" + " x Public License" * 9: "agpl,gpl",
        "released under" + " x MIT License" * 9: "",
    }
    found = {r.doc_id: r.labels for r in scan_licenses(documents(spark, list(texts))).collect()}
    assert found == dict(enumerate(texts.values(), 1))


def test_nearest_vectors_recall(spark):
    dice = np.random.default_rng(2)
    centres = dice.normal(size=(20, 24)) * 3
    points = np.r_[centres[dice.integers(0, 20, 1500)] + dice.normal(size=(1500, 24)), np.tile(centres[:1], (40, 1))]
    # Made-up broken vectors: none of them may take part.
    broken = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23]
    rows = [(i, None if v is None else list(map(lambda x: x, v)), "x") for i, v in enumerate([*points.tolist(), *broken, [1.0, 2.0], [3.0, 4.0]])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = nearest(vectors, vectors.where("vec_id % 20 = 0 or vec_id >= 1500")).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
    small = len(rows) - 2
    assert [v for v, _ in by_query.pop(small)] == [small + 1] and [v for v, _ in by_query.pop(small + 1)] == [small]
    hits = 0
    for q, answers in by_query.items():
        distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(len(points)), distance)) if i != q][:10]
        hits += len({v for v, _ in answers} & set(order)) / 10
        assert len(answers) == 10 and np.allclose([s for _, s in answers], distance[[v for v, _ in answers]], rtol=1e-12, atol=0)
        if q >= 1500:
            assert [v for v, _ in answers] == order
    assert len(by_query) == 75 + 40 and hits / len(by_query) > 0.95


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><div class=logo>Logo</div><ul><li><a href=/>Home</a></li><li><a href=/b>News</a></li></ul></header>
<div class="cookie-notice"><p>We use cookies to make this site better for you.</p></div>
<article><h1>Title &amp; more</h1><p>First   <b>bold</b> paragraph with a <a title="a > b" href="/x">link</a> and
some more words to read.<p>Second one, not closed, that goes on for quite a while.<ul><li>a point &#8364; 5<li>another</ul>
<div class="share"><ul><li><a href=/t>Share</a></li><li><a href=/m>Mail</a></li></ul></div></article>
<script>var x = "<p>no</p>";</script><section class="comments"><h3>Comments</h3><p>I liked reading this article very much.</p></section>
<aside><h3>Related</h3><ul><li><a href=/r>Other article</a></li></ul></aside>
<form><p>Search</p><button>Go</button></form><footer>&copy; 2020 Example</footer></body></html>"""
TEXT = """Title & more
First bold paragraph with a link and some more words to read.
Second one, not closed, that goes on for quite a while.
a point € 5
another"""


def test_main_text_of_a_page(spark):
    odd = [None, "", "just words", "<p", "<div>" * 3000 + "deep" + "</div>" * 10, PAGE, "<<<>>> & &amp <b"]
    pages = spark.createDataFrame([(i, "u", h, "x") for i, h in enumerate(odd)], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert found[5] == TEXT and found[0] == found[1] == "" and len(found) == len(odd)
    assert extract_text(pages.limit(0)).count() == 0


def test_only_whole_skipped_elements_are_left_out():
    model = Model.train(labelled_pages())
    others = ["<svg-icon></svg-icon>", "<title-bar></title-bar>", "<template-x></template-x>", "<svg/>", '<SVG viewBox="0 > 0" class="a" />']
    skipped = ["<svg><text>No</text></svg>", '<svg class="a/"><path d="M0"/><text>No</text></svg >', "<template>No</template>", "<script src=a />No</script>"]
    for element in others + skipped:
        assert main_text(PAGE.replace("<h1>", element + "<h1>"), model) == TEXT, element


P = "<p>A paragraph of ordinary length that a reader would want to read in full, with detail.</p>"
LINKS = "<ul><li><a href=/>Home</a></li><li><a href=/b>News</a></li></ul>"


def test_articles_without_a_known_container():
    model = Model.train(labelled_pages())
    text = "Title\n" + "\n".join([P[3:-4]] * 4)
    for start, end in (("", ""), ("<div>", "</div>"), ('<div class="mw-parser-output">', "</div>"), ('<div id=x7 class="css-1x8k">', "</div>"), ("<table><tr><td>", "</td></tr></table>")):
        page = f"<html><body><nav>{LINKS}</nav>{start}<h1>Title</h1>{P * 4}{end}<div class=css-9>{LINKS}</div><footer>&copy; 2020</footer></body></html>"
        assert main_text(page, model) == text, start
    assert main_text("<body>Some text without any tags<br>that goes on in a second line of words</body>", model)


def test_quotes_in_tags_are_read_as_browsers_do():
    model = Model.train(labelled_pages())
    for tag in ("<p title=don't>", '<p class="a"">', "<p a='x>y' b = \"'>\">", "<p data-id=nav data-class='menu footer'>", '<p "x">'):
        assert main_text(f"<article>{P}{tag}Kept text.</p>{P}</article>", model) == f"{P[3:-4]}\nKept text.\n{P[3:-4]}", tag


def test_marginals_equal_a_sum_over_all_labellings():
    from itertools import product

    from emporia.llm.html import parse, signs

    model = Model.train(labelled_pages()[:50])
    elements = parse("<div><p>one two</p><nav><ul><li>x</li></ul></nav></div><div class=text><p>a b c</p></div>").elements
    odds = [np.exp(sum(model.odds.get(f, 0) for f in signs(e))) for e in elements]
    total, kept = 0.0, np.zeros(len(elements))
    for state in product((0, 1), repeat=len(elements) - 1):
        state = (0, *state)
        given = [model.given.get(elements[e.parent].tag, model.given[""])[state[e.parent]] for e in elements]
        weight = np.prod([(g if s else 1 - g) * (o if s else 1) for g, o, s in list(zip(given, odds, state))[1:]])
        total, kept = total + weight, kept + weight * np.array(state)
    assert np.allclose(model.marginals(elements), kept / total, atol=1e-6)


def test_extraction_of_held_out_pages():
    pages = labelled_pages()
    model, right, all_blocks = Model.train(pages[:300]), 0, 0
    from emporia.llm.html import parse

    for source in pages[300:]:
        page = parse(source)
        state = []
        for e in page.elements:
            state.append((bool(state) and state[e.parent]) if e.main is None else e.main)
        expected = "\n".join(t for at, t in page.blocks if state[at])
        right, all_blocks = right + (main_text(source, model) == expected), all_blocks + 1
    assert right / all_blocks > 0.85


def test_repeated_vectors_are_searched_once(spark):
    points = np.random.default_rng(2).normal(size=(30, 8))
    rows = spark.createDataFrame([(i, [float(a) for a in p]) for i, p in enumerate(points)] * 3, "vec_id long, embedding array<double>")
    found = nearest(rows, rows.where("vec_id < 3")).groupBy("query_id").agg({"vec_id": "collect_set"}).collect()
    assert len(found) == 3 and all(len(r[1]) == 10 for r in found)


def test_empty_documents(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest(none, none).count() == 0
