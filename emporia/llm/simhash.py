"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; documents link when theirs differ in at most ``max_bits`` of them. Copies
share a fingerprint and are handled once. Fingerprints that can link are brought together by parts
they must share: split the bits into one part more than the allowed difference and at least one part
is equal. Within such a block every fingerprint has a row of distances to fixed pivot fingerprints.
Two fingerprints cannot be nearer than the largest difference between their rows, so most pairs are
discarded without looking at them, and survivors are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from emporia.llm.components import connected_components
from emporia.llm.text import LOWER, chunks, pinned, texts_only

PIVOTS = np.random.default_rng(7).integers(0, 2**64, 12, dtype=np.uint64)
# Blocks with more fingerprints than this are split by further shared parts.
BLOCK_ROWS = 4096


def shingle_hashes(text: bytes, width: int) -> list[int]:
    """XXH64 (seed 42) of every ``width`` consecutive words; of all words when there are fewer."""
    words = text.translate(LOWER).split()
    if len(words) <= width:
        return [xxh64_intdigest(b" ".join(words), 42)] if words else []
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts, line = [0, *ends[: -width].tolist()], b" ".join(words)
    return [xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, (ends[width - 1 :] - 1).tolist())]


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each run of hashes, the 64 bits that are set in over half of it; zero for an empty run."""
    out = np.zeros(len(lengths), np.uint64)
    full = np.flatnonzero(lengths)
    if not len(full):
        return out
    n = lengths[full]
    # Eight counters of one byte each are added at once, over at most 255 hashes.
    pieces = -(-n // 255)
    first_piece = np.cumsum(pieces) - pieces
    within = np.arange(pieces.sum()) - np.repeat(first_piece, pieces)
    starts = np.repeat(np.cumsum(n) - n, pieces) + within * 255
    for bit in range(8):
        ones = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(ones, starts).astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64)
        counts = np.add.reduceat(sums, first_piece, axis=0)
        for byte in range(8):
            out[full] |= (2 * counts[:, byte] > n).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document; texts that are null or have no word give 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            hashes = [np.array(shingle_hashes(t, shingle), np.uint64) for t in texts]
            lengths = np.array([len(h) for h in hashes])
            bits = majority_bits(np.concatenate(hashes), lengths)
            yield pa.record_batch([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    return texts_only(docs, "doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def part_masks(fixed: int, parts: int) -> list[int]:
    """``fixed`` with one more part of the remaining bits, for each of ``parts`` near-equal parts."""
    free = [b for b in range(64) if not fixed >> b & 1]
    return [fixed | sum(1 << b for b in free[i::parts]) for i in range(parts) if free[i::parts]]


def signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def blocks(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Rows ``(mask, shared, fingerprint, node)``: any two that can link meet under a mask.

    Crowded blocks are dealt anew by one more shared part of the bits that are still free, until
    none is crowded; as fingerprints are distinct, a block is small once few bits are free.
    """
    spark, done, masks = nodes.sparkSession, None, {0: part_masks(0, max_bits + 1)}
    rows = nodes.withColumn("mask", F.lit(0).cast("long"))
    while True:
        table = spark.createDataFrame([(signed(m), [signed(x) for x in xs]) for m, xs in masks.items()], "mask long, next array<long>")
        rows = rows.join(F.broadcast(table), "mask").withColumn("mask", F.explode("next")).drop("next")
        rows = rows.withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask")))
        crowded = pinned(rows.groupBy("mask", "shared").count().where(F.col("count") > BLOCK_ROWS).drop("count"))
        found = [r.mask % 2**64 for r in crowded.select("mask").distinct().collect()]
        ready = rows if not found else rows.join(crowded, ["mask", "shared"], "left_anti")
        done = ready if done is None else done.unionByName(ready)
        if not found:
            return done.select("mask", "shared", "fingerprint", "node")
        masks = {m: part_masks(m, max_bits + 1) for m in found}
        rows = rows.join(crowded, ["mask", "shared"], "left_semi").drop("shared")


def spanning_links(block: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links that connect, within each block, all rows that any chain of links connects.

    ``block`` is sorted. Rows are compared at growing distance in the array, all blocks at once;
    pairs that are connected already are skipped, so there are fewer links than rows.
    """
    n = len(block)
    table = [np.bitwise_count(prints ^ p).astype(np.int8) for p in PIVOTS]
    end = np.searchsorted(block, block, side="right")
    parent, left, right = np.arange(n), [], []
    a, step = np.arange(n), 1
    while len(a := a[a + step < end[a]]):
        x = a[parent[a] != parent[a + step]]
        for distances in table:
            x = x[np.abs(distances[x] - distances[x + step]) <= max_bits]
        x = x[np.bitwise_count(prints[x] ^ prints[x + step]) <= max_bits]
        for i in x.tolist():
            j, k = i, i + step
            while parent[j] != j:
                j = parent[j]
            while parent[k] != k:
                k = parent[k]
            if j != k:
                parent[max(j, k)] = min(j, k)
                left.append(i)
                right.append(i + step)
        while len(x) and (parent[parent] != parent).any():
            parent = parent[parent]
        step += 1
    return left, right


def linked(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between nodes with distinct fingerprints, enough to connect each component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(last: bool) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            mask, shared, prints, node = (table.column(c).to_numpy() for c in table.column_names)
            edge = np.flatnonzero((np.diff(mask) != 0) | (np.diff(shared) != 0)) + 1
            stop = len(mask) if last else edge[-1] if len(edge) else 0
            held[:] = table.slice(stop).combine_chunks().to_batches()
            block = np.searchsorted(edge, np.arange(stop), side="right")
            i, j = spanning_links(block, prints[:stop].view(np.uint64), max_bits)
            yield pa.record_batch([pa.array(node[i]), pa.array(node[j])], ["a", "b"])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) > 100_000:
                yield from links(last=False)
        if held:
            yield from links(last=True)

    rows = blocks(nodes, max_bits).repartition("mask", "shared").sortWithinPartitions("mask", "shared")
    return rows.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    component_id is the smallest doc_id that links reach, the document itself included. Texts that
    are null, empty or without words have fingerprint 0 and link like any other. An empty table gives
    an empty result; other columns are ignored.
    """
    prints = pinned(fingerprints(docs, shingle))
    nodes = pinned(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    found = connected_components(linked(nodes, max_bits))
    reps = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(reps, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents that have the smallest doc_id of their component, with all their columns."""
    kept = near_duplicates(docs, shingle, max_bits).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
