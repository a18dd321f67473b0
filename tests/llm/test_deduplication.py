"""Near-duplicates, repeated passages and benchmark leaks against plain comparisons of everything."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import xxhash
from texts import SCHEMA, documents, invented, odd_texts

from emporia.llm import decontamination
from emporia.llm.components import connected_components
from emporia.llm.decontamination import contaminated, without_benchmark
from emporia.llm.simhash import keep_one_of_each, near_duplicates
from emporia.llm.substrings import remove_repeats, with_repeats_removed

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, max_bits):
    component = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= max_bits)
            changed, component[a] = changed or least < component[a], min(least, component[a])
    return component


def test_near_duplicates_equal_all_pairs(spark):
    dice = random.Random(1)
    texts = odd_texts()
    for _ in range(25):
        words = invented(dice, 300).split()
        for _ in range(dice.randint(1, 6)):
            texts.append(" ".join(words))
            words[dice.randrange(300)] = "Changed"
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = {i + 1: simhash(t) for i, t in enumerate(texts)}
    assert {d: r.fingerprint % 2**64 for d, r in found.items()} == prints
    expected = components(prints, 3)
    assert {d: r.component_id for d, r in found.items()} == expected
    assert len(set(expected.values())) < len(texts) - 20
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_crowded_blocks_lose_no_link(spark, monkeypatch):
    from emporia.llm import simhash as module

    monkeypatch.setattr(module, "BLOCK_ROWS", 8)
    dice = random.Random(2)
    prints = {}
    for start in range(12):
        x = dice.getrandbits(64)
        for i in range(20):
            prints[start * 20 + i] = x
            x ^= sum(1 << b for b in dice.sample(range(64), dice.randint(1, 5)))
    rows = [(module.signed(p), d) for d, p in prints.items()]
    links = module.linked(spark.createDataFrame(rows, "fingerprint long, node long"), 3)
    found = dict(connected_components(links).collect())
    assert {d: found.get(d, d) for d in prints} == components(prints, 3)


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("(id * 7) % 301 a", "((id + 1) * 7) % 301 b")
    assert {r.component for r in connected_components(chain).collect()} == {0}


def repeats(rows, width=20):
    """Kept words by document, from every window in order."""
    seen, out = {}, {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - width + 1):
            if seen.setdefault(tuple(words[i : i + width]), (doc, i)) != (doc, i):
                gone.update(range(i, i + width))
        kept = [w for i, w in enumerate(words) if i not in gone]
        out[doc] = len(words), len(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest()
    return out


def test_repeated_passages_equal_all_windows(spark):
    dice = random.Random(3)
    shared = [invented(dice, n) for n in (12, 19, 20, 21, 60)]
    texts = odd_texts()
    for _ in range(120):
        parts = [invented(dice, dice.randint(0, 40)), dice.choice(shared), invented(dice, dice.randint(0, 40)), dice.choice(shared)]
        texts.append("\n ".join(parts[: dice.randint(1, 4)]))
    docs = documents(spark, texts).repartition(5)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeats(docs).collect()}
    assert found == repeats(enumerate(texts, 1))
    new = with_repeats_removed(docs)
    assert new.columns == docs.columns
    for row in new.collect():
        old = found[row.doc_id]
        assert hashlib.sha256(" ".join(WORD.findall(row.text or "")).encode()).hexdigest() == old[2]
        assert row.text == texts[row.doc_id - 1] if not old[1] else row.n_chars == len(row.text)


def test_a_common_short_line_is_spread_over_many_keys(spark, monkeypatch):
    from emporia.llm import substrings as module

    monkeypatch.setattr(module, "CROWDED", 200, raising=False)
    dice = random.Random(6)
    line, passage = invented(dice, 12), invented(dice, 30)
    texts = [f"{invented(dice, 30)} {line} {invented(dice, 30)} {passage if i % 9 == 0 else ''}" for i in range(400)]
    docs = documents(spark, texts).repartition(4)
    runs = module.window_runs(docs, 20).where("hashes is not null")
    # Each of the 4 partitions may leave out one place, of at most 16 windows.
    assert runs.groupBy("anchor").agg({"*": "count"}).toDF("anchor", "n").where("n > 200 + 4 * 16").count() == 0
    assert runs.selectExpr("sum(stop - start) n").first().n > 400 * 40
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeats(docs).collect()}
    assert found == repeats(enumerate(texts, 1))


def test_a_line_that_each_chunk_has_once_is_counted(spark, monkeypatch):
    from emporia.llm import substrings as module

    monkeypatch.setattr(module, "CROWDED", 3000)
    monkeypatch.setattr("emporia.llm.text.CHUNK_BYTES", 1)
    dice = random.Random(8)
    line = invented(dice, 12)
    docs = documents(spark, [f"{invented(dice, 30)} {line} {invented(dice, 30)}" for _ in range(3000)])
    # Each text is a chunk of its own here, and its other words are found nowhere else.
    common = set(module.leading(module.anchors_of(module.mixed(module.hash_words(line.encode().split())), 5)).tolist())
    crowded = module.crowded_anchors(docs, 20).tolist()
    assert crowded and set(crowded) <= common


def test_a_repeated_row_does_not_remove_itself(spark):
    docs = documents(spark, [invented(random.Random(4), 50)])
    assert [r.n_removed for r in remove_repeats(docs.union(docs)).collect()] == [0, 0]


def test_benchmark_passages_with_replaced_words(spark):
    dice = random.Random(5)
    items = [invented(dice, n, 5000).replace("w1", "é") for n in (40, 60, 14)] + [None, "", "too short"]
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in enumerate(items)] + [(0, items[0], "x")], "item_id long, text string, label string")

    def replaced(text, every):
        return " ".join("other" if i % every == every - 1 else w for i, w in enumerate(text.split()))

    leaks = {
        f"{invented(dice, 30)} {items[0]} {invented(dice, 9)}": 0,
        replaced(items[1], 7).upper().replace(" ", ", "): 1,
        invented(dice, 500) + " " + " ".join(items[1].split()[20:45]): 1,
        items[2]: 2,
    }
    clean = odd_texts() + [invented(dice, 300, 5000) for _ in range(30)] + [" ".join(items[0].split()[:8]), replaced(items[1], 2)]
    docs = documents(spark, [*leaks, *clean])
    found = contaminated(docs, benchmark).collect()
    assert {r.doc_id: r.item_id for r in found} == dict(enumerate(leaks.values(), 1))
    assert next((r.start, r.stop, r.matched) for r in found if r.doc_id == 1) == (30, 70, 40)
    kept = without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(clean)


def test_some_mask_survives_all_replacements_that_still_count():
    for size in range(1, 13):
        masks = decontamination.masks_for(size, 0.8)
        for gone in combinations(range(size), size - -(-4 * size // 5)):
            places = [(m, at) for m in masks for at in range(size - len(m) + 1)]
            assert any(all(m[i - at] == "0" for i in gone if at <= i < at + len(m)) for m, at in places), (size, gone)


def test_short_benchmark_items(spark):
    dice = random.Random(7)
    items = [invented(dice, n, 10**6) for n in (1, 3, 5, 7, 8, 10, 11, 12)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts, expected = [], set()
    for i, item in enumerate(items):
        size = len(item.split())
        for wrong in (0, size // 5, size // 5 + 1):
            words = item.split()
            for at in range(wrong):
                words[min(size - 1, size // 2 - 1 + 2 * at)] = "other"
            texts.append(f"{invented(dice, 9, 10**6)} {' '.join(words)} {invented(dice, 9, 10**6)}")
            if wrong <= size // 5:
                expected.add((len(texts), i))
    found = contaminated(documents(spark, [*texts, f"{items[0]} " * 30_000]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected | {(len(texts) + 1, 0)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (near_duplicates(docs), remove_repeats(docs), contaminated(docs, benchmark), keep_one_of_each(docs), with_repeats_removed(docs)):
        assert found.count() == 0
    assert contaminated(documents(spark, ["a b c"]), benchmark).count() == 0
