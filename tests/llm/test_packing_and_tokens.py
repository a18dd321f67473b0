"""Packed sequences hold every token once; token totals follow inserts, revisions and deletions."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from texts import SCHEMA, documents, invented, odd_texts
from tokenizers import Tokenizer

from emporia.llm import packing
from emporia.llm.token_rollup import commit_batch, count_tokens, totals
from emporia.llm.tokens import tokenizer_path


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return tokenizer_path("word_bpe_49k.json")


def test_every_token_is_packed_once(spark, tokenizer):
    dice = random.Random(1)
    texts = odd_texts() + [invented(dice, dice.randint(1, 900)) for _ in range(60)] + ["It's 12% <|endoftext|>x ΣΑΣ", "Don't, we'll... (see \"a-b\"), e\u0301, x…, 'so', THE!!'s 3.5%; =\u0338, ok,'s i.e.: A.\x1c b,\u00a0c"]
    found = packing.pack_documents(documents(spark, texts), tokenizer, with_ids=True)
    known = Tokenizer.from_file(tokenizer)
    whole, places = defaultdict(dict), defaultdict(list)
    for r in found.collect():
        assert r.length == len(r.ids) <= 4096 and r.start == 4096 * r.piece
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        whole[r.doc_id][r.piece] = r.ids
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts, 1):
        ids = known.encode(text or "", add_special_tokens=False).ids + [1]
        assert [x for piece in sorted(whole[i]) for x in whole[i][piece]] == ids
    for parts in places.values():
        assert np.cumsum([0] + [n for _, n in sorted(parts)])[:-1].tolist() == [at for at, _ in sorted(parts)]
        assert sum(n for _, n in parts) <= 4096
    tokens = sum(n for parts in places.values() for _, n in parts)
    assert len(places) == -(-tokens // 4096)
    assert sum(len(r.ids) for r in packing.sequences(found).collect()) == tokens


def test_partitions_exchange_until_the_bound_is_met(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTITION_ROWS", 100)
    dice = random.Random(2)
    lengths = [dice.randint(1, 60) for _ in range(2000)] + [100] * 50
    items = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    found = packing.pack(items, 100).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(lengths)))
    bound = packing.lower_bound(np.bincount(lengths, minlength=101))
    assert bound <= len({r.sequence_id for r in found}) <= 1.005 * bound


def test_lower_bound_never_exceeds_a_packing():
    dice = np.random.default_rng(3)
    assert packing.lower_bound(np.bincount([51] * 7, minlength=101)) == 7
    assert packing.lower_bound(np.bincount([34] * 9, minlength=101)) == 5
    for _ in range(200):
        lengths = dice.integers(1, dice.integers(2, 101), dice.integers(1, 60))
        bins, offsets = packing.best_fit_decreasing(lengths, 100)
        assert packing.lower_bound(np.bincount(lengths, minlength=101)) <= bins.max() + 1
        assert (offsets + lengths).max() <= 100


def test_token_totals_follow_changes(spark, tmp_path, tokenizer):
    ledger, schema = str(tmp_path / "ledger"), "doc_id long, source string, lang string, tokenizer_version string, n_tokens long, deleted boolean"
    assert totals(spark, ledger).count() == 0
    dice, now = random.Random(4), {}
    for batch in range(4):
        rows = []
        for doc in dice.sample(range(30), 15):
            row = (doc, dice.choice(["a", "b", None]), "en", "v1", dice.randint(0, 9), batch > 0 and dice.random() < 0.4)
            rows.append(row)
            now[doc] = None if row[5] else row
        changes = spark.createDataFrame(rows + rows[:2] + [(None, "a", "en", "v1", 5, False)], schema)
        assert commit_batch(spark, ledger, f"2024/{batch}*", changes)
        assert not commit_batch(spark, ledger, f"2024/{batch}*", changes)
        expected = defaultdict(lambda: [0, 0])
        for row in filter(None, now.values()):
            expected[row[1]][0] += 1
            expected[row[1]][1] += row[4]
        assert {r.source: [r.documents, r.tokens] for r in totals(spark, ledger).collect()} == expected


def test_counts_are_those_of_whole_texts(spark, tokenizer):
    texts = odd_texts()
    counts = {r.doc_id: r.n_tokens for r in count_tokens(documents(spark, texts), tokenizer, "v1").collect()}
    known = Tokenizer.from_file(tokenizer)
    assert counts == {i: len(known.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts, 1)}


def test_empty_tables(spark, tokenizer):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), tokenizer).count() == 0
