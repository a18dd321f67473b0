"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A ledger folder holds one folder per committed batch. A batch states what changed for each document as
signed entries: a new document adds, a deleted one takes back what the ledger has for it, and a revised
one does both. Totals are additive, so current ones are the sum over batches. Entries lie in parts by a
hash of the document, and a batch reads only the parts of the documents that it names. A batch counts once its totals are completely written;
committing it again changes nothing, and what a broken attempt leaves is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.text import chunks
from emporia.llm.tokens import word_encoder

GROUP = ["source", "lang", "tokenizer_version"]
PARTS = 64


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """``(doc_id, source, lang, tokenizer_version, n_tokens)`` for every document; null texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch, texts in chunks(batches):
            counts = pa.array(encoder.encode(texts)[1].astype(np.int64))
            columns = [batch.column(c) for c in ("doc_id", "source", "lang")]
            yield pa.record_batch([*columns, counts], ["doc_id", "source", "lang", "n_tokens"])

    rows = docs.select("doc_id", F.col("source").cast("string"), F.col("lang").cast("string"), "text")
    counted = rows.mapInArrow(run, "doc_id long, source string, lang string, n_tokens long")
    return counted.withColumn("tokenizer_version", F.lit(version))


def committed(spark: SparkSession, ledger: str) -> dict[str, str]:
    """The folder of each committed batch, by the batch's id."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(ledger)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{ledger}/*/*/totals/_SUCCESS")) or []
    paths = sorted(str(x.getPath().getParent().getParent()) for x in done)
    return {unquote(p.split("/")[-2].removeprefix("batch-")): p for p in reversed(paths)}


def commit_batch(spark: SparkSession, ledger: str, batch_id: str, changes: DataFrame) -> bool:
    """Apply ``changes`` to the ledger, once; False if the batch was committed before.

    ``changes`` has doc_id, source, lang, tokenizer_version, n_tokens and optionally ``deleted``. A
    document is counted once per tokenizer version: a later batch that names it replaces its count,
    also when its source or language changed. Of several rows for one document in a batch, a
    deletion wins, then the largest count. Rows without doc_id are left out; a null source or
    language is a group of its own. One writer commits at a time.
    """
    before = committed(spark, ledger)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")
    if batch_id in before:
        return False
    if "deleted" not in changes.columns:
        changes = changes.withColumn("deleted", F.lit(False))
    rank = F.struct(F.coalesce("deleted", F.lit(False)).alias("deleted"), F.coalesce("n_tokens", F.lit(0)).alias("tokens"), "source", "lang")
    new = changes.where("doc_id is not null").groupBy("doc_id", "tokenizer_version").agg(F.max(rank).alias("x"))
    columns = ["doc_id", *GROUP, "documents", "tokens"]
    added = new.where("not x.deleted").select("doc_id", "tokenizer_version", "x.source", "x.lang", F.lit(1).cast("long").alias("documents"), "x.tokens")
    entries = added.select(columns)
    if before:
        touched = [r.part for r in new.select(part.alias("part")).distinct().collect()]  # at most PARTS
        old = reduce(DataFrame.union, [spark.read.parquet(f"{p}/entries").select(*columns, "part") for p in before.values()])
        old = old.where(F.col("part").isin(touched)).drop("part")
        old = old.join(new, ["doc_id", "tokenizer_version"], "left_semi").groupBy("doc_id", *GROUP)
        old = old.agg((-F.sum("documents")).alias("documents"), (-F.sum("tokens")).alias("tokens")).where("documents <> 0")
        entries = entries.union(old.select(columns))
    attempt = f"{ledger}/batch-{quote(batch_id, safe='')}/{uuid.uuid4().hex}"
    entries.withColumn("part", part).repartition("part").write.partitionBy("part").parquet(f"{attempt}/entries")
    sums = [F.sum(c).alias(c) for c in ("documents", "tokens")]
    spark.read.parquet(f"{attempt}/entries").groupBy(GROUP).agg(*sums).write.parquet(f"{attempt}/totals")
    return True


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """``(source, lang, tokenizer_version, documents, tokens)`` over all committed batches."""
    parts = [f"{p}/totals" for p in committed(spark, ledger).values()]
    if not parts:
        return spark.createDataFrame([], "source string, lang string, tokenizer_version string, documents long, tokens long")
    sums = [F.sum(c).alias(c) for c in ("documents", "tokens")]
    return spark.read.parquet(*parts).groupBy(GROUP).agg(*sums).where("documents <> 0")
