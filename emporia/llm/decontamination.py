"""Benchmark passages in training documents, found even where some words were replaced.

Spaced seeds are masks over neighbouring words: a seed hashes only the words under its ones, so a word
that was replaced under a zero does not hide the match. Seeds of documents are joined to those of the
benchmark. Each hit says how document and benchmark item line up; the words around it are then compared
one by one, and a stretch counts where most of them agree. Short items have masks of their own length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.joins import broadcast_if_small
from emporia.llm.text import BASE, PLAIN_WORDS, chunks, hash_words, joined_words, mixed, pinned, positions, texts_only

# Wherever two of LONG neighbouring words are replaced, one of these masks fits beside or around them.
MASKS = ("11011011", "11100111", "10111101", "11010111")
LONG = 12
# A bitmap of the seeds' leading bits has this many bits for each seed, up to 2**31 bits (256 MB) in all.
BITS_PER_SEED, MOST_BITS = 64, 31


def masks_for(size: int, share: float) -> tuple[str, ...]:
    """Masks of which one at least has all its words wherever ``share`` of ``size`` words agree.

    Words that may differ spoil one block each, so with two blocks more than that two are whole.
    """
    agree = max(1, math.ceil(share * size - 1e-9))
    if size == LONG and agree >= LONG - 2:
        return MASKS
    blocks = size - agree + 2
    if blocks == 2:
        return ("1" * size,)
    block = [i * blocks // size for i in range(size)]
    whole = combinations(sorted(set(block)), min(2, agree))
    return tuple("".join("01"[b in pair] for b in block) for pair in whole)


def seeds(tokens: np.ndarray, room: np.ndarray, masks: tuple[str, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask the seed at every place with room for it, and these places."""
    for mask in masks:
        places = np.flatnonzero(room >= len(mask))
        found = np.full(len(places), int("1" + mask, 2), np.uint64)
        for i, bit in enumerate(mask):
            if bit == "1":
                found = found * np.uint64(BASE) + tokens[places + i]
        yield mixed(found), places


def seed_rows(texts: DataFrame, key: str, masks: dict[int, tuple[str, ...]], wanted=None) -> DataFrame:
    """``(key, at, seed, size)`` by the masks of each size.

    Without ``wanted`` a text has the seeds of its own size, its words or the largest size if it has more.
    With it a text has those of all sizes whose leading bits it holds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if wanted is not None:
            bitmap = wanted.value
            wanted_bits = (8 * len(bitmap)).bit_length() - 1
        for batch, found in chunks(batches):
            tokens, lengths = joined_words(found, PLAIN_WORDS)
            at, ids = positions(lengths), np.repeat(batch.column(key).to_numpy(), lengths)
            tokens, words = mixed(tokens), np.repeat(lengths, lengths)
            for size, own in masks.items():
                room = words - at
                if wanted is None:
                    room[np.minimum(words, max(masks)) != size] = 0
                for seed, places in seeds(tokens, room, own):
                    if wanted is not None:
                        top = (seed >> np.uint64(64 - wanted_bits)).astype(np.int64)
                        keep = bitmap[top >> 3] >> (top & 7) & 1 == 1
                        seed, places = seed[keep], places[keep]
                    columns = ids[places], at[places], seed.view(np.int64), np.full(len(places), size)
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], [key, "at", "seed", "size"])

    return texts_only(texts, key, "text").mapInArrow(run, f"{key} long, at long, seed long, size long")


def leading_bits(known: DataFrame):
    """A broadcast bitmap of the leading bits of all seeds, sized by their number."""
    bits = min(MOST_BITS, max(16, (BITS_PER_SEED * known.count()).bit_length()))
    top = F.shiftrightunsigned("seed", 64 - bits)
    bytes_ = known.select(F.shiftright(top, 3).alias("byte"), F.expr(f"shiftleft(1, cast(shiftrightunsigned(seed, {64 - bits}) & 7 as int))").alias("bit"))
    found = bytes_.groupBy("byte").agg(F.bit_or("bit").alias("bits")).toPandas()
    bitmap = np.zeros(1 << (bits - 3), np.uint8)
    bitmap[found["byte"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return known.sparkSession.sparkContext.broadcast(bitmap)


def agreement(doc: np.ndarray, item: np.ndarray, offset: int, least_words: int, share: float) -> tuple[int, int, int] | None:
    """First and last word (exclusive) of the document that agree with the item, and how many do.

    A stretch of ``least_words`` words, or of the whole item if shorter, agrees if ``share`` of it does.
    """
    a, b = max(0, -offset), min(len(item), len(doc) - offset)
    width = min(least_words, len(item))
    if b - a < width:
        return None
    same = item[a:b] == doc[a + offset : b + offset]
    total = np.r_[0, np.cumsum(same)]
    good = np.flatnonzero(total[width:] - total[:-width] >= share * width - 1e-9)
    if not len(good):
        return None
    inside = np.flatnonzero(same[good[0] : good[-1] + width]) + good[0]
    return int(inside[0] + a + offset), int(inside[-1] + 1 + a + offset), len(inside)


def contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = 12, share: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, start, stop, matched)``: every document that holds a passage of an item.

    start and stop are words of the document, matched is how many of them agree; for a passage that
    occurs more than once it is the longest. Documents without one have no row. Null or empty texts
    hold nothing. Items shorter than ``least_words`` count where ``share`` of all their words agree, so
    those of one to four words have to occur as they are if ``share`` is 0.8. Repeated rows change nothing,
    and an empty table on either side gives no rows.
    """
    docs, benchmark = (x.select(key, F.lower("text").alias("text")) for x, key in ((docs, "doc_id"), (benchmark, "item_id")))
    items = texts_only(benchmark, "item_id", "text").where("text is not null").distinct()
    masks = {size: masks_for(size, share) for size in range(1, min(least_words, LONG) + 1)}
    known = pinned(seed_rows(items, "item_id", masks).distinct())
    sizes = {r.size for r in known.select("size").distinct().collect()}  # at most LONG rows
    hits = seed_rows(docs, "doc_id", {n: m for n, m in masks.items() if n in sizes}, leading_bits(known))
    hits = hits.withColumnRenamed("at", "doc_at")
    offset = (F.col("doc_at") - F.col("at")).alias("offset")
    # One row for each document and item, as the text of both is joined to it.
    lined_up = pinned(
        hits.join(known, ["seed", "size"]).groupBy("doc_id", "item_id").agg(F.collect_set(offset).alias("offsets"))
    )
    found = lined_up.join(items.withColumnRenamed("text", "item"), "item_id")
    suspects = broadcast_if_small(lined_up.select("doc_id").distinct())
    texts = texts_only(docs, "doc_id", "text").join(suspects, "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, words = None, None
        items: dict[bytes, np.ndarray] = {}
        for batch, found in chunks(batches):
            rows = []
            columns = (batch.column(c).to_pylist() for c in ("doc_id", "item_id", "offsets", "item"))
            for text, doc_id, item_id, offsets, item in zip(found, *columns):
                if text is not last:
                    if text != last:
                        words = hash_words(text.translate(PLAIN_WORDS).split())
                    last = text
                if item not in items:
                    if len(items) > 10_000:
                        items.clear()
                    items[item] = hash_words(item.encode().translate(PLAIN_WORDS).split())
                for offset in offsets:
                    if hit := agreement(words, items[item], offset, least_words, share):
                        rows.append((doc_id, item_id, *hit))
            if rows:
                names = ["doc_id", "item_id", "start", "stop", "matched"]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    verified = texts.join(found, "doc_id").select("doc_id", "item_id", "offsets", "item", "text")
    verified = verified.mapInArrow(run, "doc_id long, item_id long, start long, stop long, matched long")
    longest = F.max(F.struct("matched", (-F.col("start")).alias("start"), "stop")).alias("x")
    return verified.groupBy("doc_id", "item_id").agg(longest).select(
        "doc_id", "item_id", (-F.col("x.start")).alias("start"), "x.stop", "x.matched"
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    return docs.where("doc_id is not null").join(contaminated(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
