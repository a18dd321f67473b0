"""The jobs over stored tables, and the pipeline from documents to packed sequences."""

from __future__ import annotations

import random
import tempfile
from zlib import crc32

import corpus_pipeline
import numpy as np
import pytest
from texts import documents, invented, odd_texts

from emporia.llm import jobs
from emporia.llm.packing import sequences


@pytest.fixture(scope="module")
def tables_dir(spark) -> str:
    """A small tables folder: good and bad documents, copies, a shared passage, a leaked benchmark item."""
    folder, dice = tempfile.mkdtemp(prefix="run-", dir="/tmp"), random.Random(6)
    passage, item = invented(dice, 60, 10**6), invented(dice, 30, 10**6)
    texts = [f"{invented(dice, 60, 10**6).capitalize()}." for _ in range(60)]
    texts += [t.upper().replace(" ", "!! ") for t in texts[:20]]
    texts += [texts[0], f"{invented(dice, 30, 10**6).capitalize()} {passage}.", f"{passage.capitalize()} {invented(dice, 30, 10**6)}.", f"{texts[1]} {item}"]
    documents(spark, texts + odd_texts()).write.parquet(f"{folder}/documents.parquet")
    labels = [(i + 1, int(i < 60), int(i % 2)) for i in range(80) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    vectors = [(i, [float(a) for a in v]) for i, v in enumerate(np.random.default_rng(1).normal(size=(300, 8)))] + [(300, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_pipeline_keeps_good_documents_once(spark, tables_dir):
    packed = corpus_pipeline.run(spark, tables_dir)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert set(range(1, 61)) <= kept and not kept & set(range(61, 82))
    assert {82, 83} <= kept and 84 not in kept
    rows = packed.collect()
    assert all(crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length for r in rows)
    joined = {r.sequence_id: r.ids for r in sequences(packed).collect()}
    assert all(joined[r.sequence_id][r.offset : r.offset + r.length] == r.ids for r in rows)


def test_pipeline_goes_on_after_a_failed_stage(spark, tables_dir, monkeypatch):
    folder, ran = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []

    def noted(name, stage, fails=False):
        def run(*given):
            ran.append(name)
            if fails:
                raise OSError("made up for the test")
            return stage(*given)

        return name, run

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(*s, fails=i == 2) for i, s in enumerate(stages)])
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, tables_dir, folder)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(*s) for s in stages])
    packed = corpus_pipeline.run(spark, tables_dir, folder)
    names = [name for name, _ in stages]
    assert ran == names[:3] + names[2:]
    assert packed.count() == corpus_pipeline.run(spark, tables_dir, folder).count() > 0
    assert len(ran) == 6


def test_pipeline_on_empty_tables(spark, tables_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_fingerprints_and_held_out_labels(spark, tables_dir):
    found = jobs.near_duplicate_documents(spark, tables_dir).collect()
    assert all(len(r.fingerprint) == 16 and r.fingerprint == r.fingerprint.lower() for r in found)
    assert {r.fingerprint for r in found if r.doc_id == 85} == {"0" * 16}
    scored = jobs.document_toxicity(spark, tables_dir).collect()
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) for r in scored)


def test_whitened_vectors(spark, tables_dir):
    x = np.array([r.embedding for r in spark.read.parquet(f"{tables_dir}/embeddings.parquet").dropna().orderBy("vec_id").collect()])
    x = np.floor(64 * x).astype(np.int64) + 1_000_000
    away = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    rows = jobs.whitened_vectors(spark, tables_dir).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in rows] == [(i, c) for i in range(300) for c in range(1, 9)]
    assert all(r.deviation == away[r.vec_id] and r.n == 300 and r.identity_error < 1e-9 for r in rows)
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose([r.explained for r in rows[:8]], values / values.sum())


def test_token_totals_and_vector_jobs(spark, tables_dir):
    totals = jobs.token_totals(spark, tables_dir)
    assert totals.agg({"documents": "sum"}).first()[0] == spark.read.parquet(f"{tables_dir}/documents.parquet").count()
    assert jobs.nearest_vectors(spark, tables_dir).count() == 30
    assert jobs.duplicate_vectors(spark, tables_dir).count() == 301
