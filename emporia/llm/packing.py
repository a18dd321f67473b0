"""Packing of tokenized documents into as few training sequences as possible.

Documents are packed by best-fit decreasing within partitions of bounded size. Dual feasible functions
give a lower bound on the sequences that any packing of a partition needs. A partition that meets its
bound is certified. Those with a gap, and each one's last sequences that are not full, exchange
documents: their emptiest sequences are dealt to fewer partitions and packed again, until the whole
meets the bound for all documents or one partition holds what is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.text import chunks, pinned, texts_only
from emporia.llm.tokens import word_encoder

PARTITION_ROWS = 50_000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Each document's token ids and ``end_id``, cut every ``capacity`` ids only where it is longer.

    Returns ``(doc_id, piece, start, length, ids_crc32)`` and, if asked for, ``ids``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch, texts in chunks(batches):
            ids, lengths = encoder.encode(texts)
            rows = []
            for doc, end, n in zip(batch.column("doc_id").to_pylist(), np.cumsum(lengths).tolist(), lengths.tolist()):
                own = np.r_[ids[end - n : end], np.uint32(end_id)].astype("<u4")
                for i, start in enumerate(range(0, n + 1, capacity)):
                    part = own[start : start + capacity]
                    rows.append((doc, i, start, len(part), zlib.crc32(part.tobytes()), part.view(np.int32)))
            *columns, part = zip(*rows)
            kinds = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
            columns = [pa.array(c, k) for c, k in zip(columns, kinds)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                ends = np.cumsum([0, *map(len, part)], dtype=np.int32)
                columns, names = [*columns, pa.ListArray.from_arrays(ends, np.concatenate(part))], [*names, "ids"]
            yield pa.record_batch(columns, names)

    return texts_only(docs, "doc_id", "text").mapInArrow(run, PIECE + ", ids array<int>" * with_ids)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length its bin and its offset there."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = n = 0  # bit r of rooms is set while a bin has room r
    order = np.argsort(-lengths, kind="stable")
    for i, size in zip(order.tolist(), lengths[order].tolist()):
        if fits := rooms >> size:
            room = size + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b, n = capacity, n, n + 1
        bins[i], offsets[i] = b, capacity - room
        if left := room - size:
            by_room[left].append(b)
            rooms |= 1 << left
    return bins, offsets


def lower_bound(counts: np.ndarray) -> int:
    """The most bins that a dual feasible function proves necessary; counts[x] items have length x."""
    capacity = len(counts) - 1
    size = np.arange(capacity + 1)
    best = -(-int(counts @ size) // capacity)
    number, total = np.cumsum(counts[::-1])[::-1], np.r_[0, np.cumsum(counts * size)]
    # Items over capacity - k fill a bin, items under k count nothing, the others count their length.
    k = np.arange(1, capacity // 2 + 1)
    large = number[capacity - k + 1]
    best = max(best, int((large + -(-(total[capacity - k + 1] - total[k]) // capacity)).max(initial=0)))
    # Lengths rounded down to multiples of 1/k of a bin, for items that do not divide it exactly.
    for k in range(1, 33):
        exact = (k + 1) * size % capacity == 0
        value = np.where(exact, size * k, (k + 1) * size // capacity * capacity)
        best = max(best, -(-int(counts @ value) // (k * capacity)))
    return best


def repack(capacity: int, turn: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        if turn and bins.max() + 1 >= group["sequence_id"].nunique():
            bins = np.unique(group["sequence_id"], return_inverse=True)[1]
        else:
            group["sequence_id"] = (turn << 56) + group["part"].astype("int64") * (1 << 32) + bins
            group["offset"] = offsets
        fill = np.bincount(bins, lengths)
        certified = len(fill) == lower_bound(np.bincount(lengths, minlength=capacity + 1))
        offered = np.zeros(len(fill), bool)
        offered[np.argsort(fill, kind="stable")[: 1 + len(fill) // 50 if certified else 2 + len(fill) // 10]] = True
        group["offered"] = (offered & (fill < capacity))[bins]
        return group

    return run


def pack(items: DataFrame, capacity: int = 4096) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``: the sequence each goes to and its place there.

    ``items`` has doc_id, piece and length (1 to capacity); equal rows are packed each on its own.
    Sequences have no gaps. An empty table gives an empty result.
    """
    columns = items.columns
    items = pinned(items)
    by_length = np.zeros(capacity + 1, np.int64)
    for length, n in items.groupBy("length").count().collect():  # at most one row per length
        by_length[length] = n
    goal, left = lower_bound(by_length), int(by_length.sum())
    waiting = items.withColumns(
        {"sequence_id": F.lit(-1).cast("long"), "offset": F.lit(0).cast("long"), "offered": F.lit(True), "part": F.lit(0)}
    )
    settled, used, turn = None, 0, 0
    while True:
        parts = -(-left // PARTITION_ROWS) or 1
        # Documents are dealt out at first, later whole sequences.
        key = ["sequence_id"] if turn else ["doc_id", "piece"]
        dealt = waiting.withColumn("part", F.pmod(F.xxhash64(*key, F.lit(turn)), F.lit(parts)).cast("int"))
        packed = pinned(dealt.groupBy("part").applyInPandas(repack(capacity, turn), dealt.schema))
        now = packed.groupBy("offered").agg(F.count("*"), F.count_distinct("sequence_id")).collect()
        sequences = sum(r[2] for r in now)
        left = sum(r[1] for r in now if r.offered)
        if parts == 1 or used + sequences == goal or not left:
            return (packed if settled is None else settled.union(packed)).select(*columns, "sequence_id", "offset")
        kept = packed.where("not offered")
        settled = kept if settled is None else settled.union(kept)
        used += sum(r[2] for r in now if not r.offered)
        waiting, turn = packed.where("offered"), turn + 1


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """All documents as pieces with their places in sequences of at most ``capacity`` tokens.

    Null and empty texts count as one token, the end mark. Other columns are ignored. With ``with_ids``
    every piece has its token ids, which :func:`sequences` joins; they wait while places are found.
    """
    found = pieces(docs, tokenizer, capacity, end_id, with_ids)
    if not with_ids:
        return pack(found, capacity)
    found = pinned(found.withColumn("row", F.monotonically_increasing_id()))
    places = pack(found.select("row", "doc_id", "piece", "length"), capacity).select("row", "sequence_id", "offset")
    return found.join(places, "row").drop("row")


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the token ids of each sequence, from pieces that were packed with ids."""
    placed = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return placed.select("sequence_id", F.flatten("parts.ids").alias("ids"))
