"""Licence notices in documents, by votes on how texts line up with known notices.

Every two neighbouring words of a text are hashed and joined to the places where notices have them.
Each match votes for an offset between text and notice. Votes are summed by offset, neighbouring offsets
merge (a word more or less shifts the rest), and a notice counts where enough of its own word pairs are
matched within a span of about its length. Where repeated words near a notice make a longer chain of
offsets, every part of the chain that is short enough is looked at. Short phrases have to match entirely
at one offset.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.text import PLAIN_WORDS, chunks, joined_words, mixed, positions, rolling_hashes, texts_only

# Phrases that count wherever their words stand one after another.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)
# Common wordings of licence notices. Whole licence texts can be given in their place.
NOTICES = (
    ("agpl", "licensed under the GNU Affero General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl", "subject to the terms of the Mozilla Public License"),
)
# Marks the row that carries a text's number of words; no word pair has this hash but by chance.
WORD_COUNT = 0
SLACK = 3


def word_pairs(docs: DataFrame) -> DataFrame:
    """``(doc_id, at, pair)``: the hash of every two neighbouring words, and one row with the word count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            tokens, lengths = joined_words(texts, PLAIN_WORDS)
            at, ids = positions(lengths), batch.column("doc_id").to_numpy()
            keep = np.flatnonzero(np.repeat(lengths, lengths)[:-1] - at[:-1] >= 2)
            pairs = rolling_hashes(mixed(tokens), 2)[keep].view(np.int64)
            columns = (ids, np.repeat(ids, lengths)[keep]), (lengths, at[keep]), (np.full(len(ids), WORD_COUNT), pairs)
            yield pa.record_batch([pa.array(np.concatenate(c), pa.int64()) for c in columns], ["doc_id", "at", "pair"])

    return texts_only(docs, "doc_id", "text").mapInArrow(run, "doc_id long, at long, pair long")


def notice_pairs(spark, notices: Sequence[tuple[str, str]]) -> DataFrame:
    """``(pair, notice, place, label, phrase, pairs)`` for every word pair of the phrases and notices."""
    rows = [(WORD_COUNT, -1, 0, None, False, 1)]
    for i, (label, text) in enumerate([*PHRASES, *notices]):
        tokens, _ = joined_words([text.encode()], PLAIN_WORDS)
        pairs = rolling_hashes(mixed(tokens), 2).view(np.int64).tolist()
        rows += [(p, i, at, label, i < len(PHRASES), len(pairs)) for at, p in enumerate(pairs)]
    return spark.createDataFrame(rows, "pair long, notice int, place int, label string, phrase boolean, pairs int")


def scan_licenses(docs: DataFrame, least: float = 0.8, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per document with what it says about licences.

    ``notices`` are pairs of a label and a text of any length.

    ``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score)``: places of base
    phrases, the smallest and largest word they start at (null without any), their labels, those
    and the labels of notices, each distinct, sorted and joined by commas, and the best matched share
    of any notice. Null and empty texts have no words. Rows that share a doc_id count as one document.
    """
    # Which places of a notice are matched, 64 to a column.
    longest = max((len(text.split()) for _, text in notices), default=1)
    places = [f"places{i}" for i in range(-(-longest // 64))]
    bit = lambda i: F.expr(f"if(place div 64 = {i}, shiftleft(1L, cast(place % 64 as int)), 0L)")
    count = lambda bits: reduce(Column.__add__, [F.bit_count(b) for b in bits])
    votes = (
        word_pairs(docs)
        .join(F.broadcast(notice_pairs(docs.sparkSession, notices)), "pair")
        .groupBy("doc_id", "notice", (F.col("at") - F.col("place")).alias("offset"))
        .agg(
            *(F.bit_or(bit(i)).alias(name) for i, name in enumerate(places)),
            F.min("at").alias("begin"),
            F.max("at").alias("end"),
            *(F.first(c).alias(c) for c in ("label", "phrase", "pairs")),
        )
    )
    by_offset = Window.partitionBy("doc_id", "notice").orderBy("offset")
    apart = F.col("phrase") | (F.col("notice") < 0) | (F.col("offset") - F.lag("offset", 1, -(1 << 40)).over(by_offset) > SLACK)
    # Offsets up to half a notice and SLACK + 1 apart keep within the span; half a word more allows for rounding.
    reach = F.floor(F.col("pairs") / 2) + SLACK + 1.5
    part = Window.partitionBy("doc_id", "notice", "diagonal").orderBy(F.col("offset") / reach).rangeBetween(0, 1)
    merged = (
        votes.withColumn("diagonal", F.sum(F.when(apart, 1).otherwise(0)).over(by_offset))
        .withColumn("matched", count(F.bit_or(name).over(part) for name in places))
        .groupBy("doc_id", "notice", "diagonal")
        .agg(
            *(F.bit_or(name).alias(name) for name in places),
            F.max("matched").alias("matched"),
            (F.max("end") - F.min("begin")).alias("span"),
            F.max("offset").alias("offset"),
            *(F.first(c).alias(c) for c in ("label", "phrase", "pairs")),
        )
        .withColumn("near", F.col("span") <= F.col("pairs") * 1.5 + SLACK)
        .withColumn("share", F.when(F.col("near"), count(places)).otherwise(F.col("matched")) / F.col("pairs"))
    )
    base = F.col("phrase") & (F.col("share") == 1)
    found = base | (~F.col("phrase") & (F.col("notice") >= 0) & (F.col("share") >= least))
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return merged.groupBy("doc_id").agg(
        F.max(F.when(F.col("notice") < 0, F.col("offset"))).alias("n_words"),
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("offset"))).alias("first_word"),
        F.max(F.when(base, F.col("offset"))).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"),
    )
