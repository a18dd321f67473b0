"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. They are written in between, so that a lost
executor never costs more than one stage. A run that was given a folder and failed goes on after its last
finished stage when it is started with the same folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from emporia.llm import decontamination, packing, quality, simhash, substrings
from emporia.llm.jobs import TOKENIZER
from emporia.llm.text import read
from emporia.llm.tokens import tokenizer_path
from emporia.session import output_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality.keep_good(docs, read(spark, tables_dir, "labels"))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.keep_one_of_each(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return substrings.with_repeats_removed(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontamination.without_benchmark(docs, read(spark, tables_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack_documents(docs, tokenizer_path(TOKENIZER), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_near_duplicate),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def finished(spark: SparkSession, folder: str, number: int) -> str | None:
    """Where a stage's complete result lies in the folder of a run, if it has one."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{number}-*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return min((str(x.getPath().getParent()) for x in found or []), default=None)


def run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All stages over the documents table; returns the packed pieces with their token ids."""
    folder = out_dir or output_dir(spark, "corpus")
    docs = read(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = finished(spark, folder, number)
        if path is None:
            path = f"{folder}/{number}-{uuid.uuid4().hex[:12]}"
            stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
