"""Passages that repeat across or within documents, found by hashing every window of words.

Each window of ``width`` consecutive words has a rolling hash. All but the first occurrence of a
window, in order of document and position, are marked; marked windows merge into the longest
intervals of words to remove.

Windows travel in runs: a run holds neighbouring windows that share the smallest hash of any
``ANCHOR`` words within them, so equal windows always meet under that key although only one row moves
per run. Each task first settles repeats among its own texts and sends on only what it saw first, so
a passage that half of all documents share reaches its key once per chunk and not once per document.
A common line shorter than a window has other words around it in every document, so all of these windows
differ but share an anchor. Windows of such crowded anchors travel one by one under their own hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporia.llm.text import chunks, hash_words, joined_words, mixed, positions, rolling_hashes, texts_only

ANCHOR = 5
HASH_BYTES = 6
# Windows that may meet under one anchor.
CROWDED = 500_000
# Crowded anchors are told by their leading bits, so that a list of them takes 32 MB at most.
CROWDED_BITS = 22
# An anchor that a chunk of texts has in one place is counted in every SPREADth chunk, that many times.
SPREAD = 64


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def later_repeats(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """True for each window whose hash an earlier one has; they are sorted by document and start."""
    order = np.argsort(hashes, kind="stable")
    h, doc, start = hashes[order], docs[order], starts[order]
    first = np.maximum.accumulate(np.where(np.r_[True, h[1:] != h[:-1]][: len(h)], np.arange(len(h)), 0))
    out = np.zeros(len(order), bool)
    out[order] = (doc != doc[first]) | (start != start[first])
    return out


def spans(docs: np.ndarray, starts: np.ndarray, width: int) -> pa.RecordBatch:
    """Windows, sorted by document and start, as the intervals of words that they cover."""
    step = np.diff(starts)
    new = np.r_[True, (np.diff(docs) != 0) | (step <= 0) | (step > width)][: len(docs)]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(docs)][: len(first)] - 1
    columns = docs[first], starts[first], starts[last] + width
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "stop"])


def anchors_of(tokens: np.ndarray, width: int) -> np.ndarray:
    """The smallest hash of any ``ANCHOR`` words within every ``width`` consecutive ones."""
    inner = min(ANCHOR, width)
    return least_of(rolling_hashes(tokens, inner), width - inner + 1)


def leading(anchors: np.ndarray) -> np.ndarray:
    return (anchors >> np.uint64(64 - CROWDED_BITS)).astype(np.int64)


def crowded_anchors(docs: DataFrame, width: int) -> np.ndarray:
    """The leading bits of anchors of more than ``CROWDED`` windows.

    They decide only how windows travel, not which of them repeat. So the many anchors that a chunk has in
    one place may be estimated, and an anchor that shares its leading bits with a crowded one does no harm.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            tokens, lengths = joined_words(texts)
            if len(tokens) < width:
                continue
            anchors = anchors_of(mixed(tokens), width)
            anchors = anchors[(np.repeat(lengths, lengths) - positions(lengths) >= width)[: len(anchors)]]
            first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]][: len(anchors)])
            found, group = np.unique(anchors[first], return_inverse=True)
            windows = np.bincount(group, np.diff(np.r_[first, len(anchors)]), len(found)).astype(np.int64)
            alone = windows <= max(1, width - ANCHOR + 1)
            turn = mixed(found + mixed(batch.column("doc_id").to_numpy()[:1].astype(np.uint64)))
            windows[alone] *= SPREAD
            counted = ~alone | (turn % np.uint64(SPREAD) == 0)
            yield pa.record_batch([pa.array(found[counted].view(np.int64)), pa.array(windows[counted])], ["anchor", "windows"])

    counts = texts_only(docs, "doc_id", "text").mapInArrow(run, "anchor long, windows long")
    crowded = counts.groupBy("anchor").agg(F.sum("windows").alias("windows")).where(F.col("windows") > CROWDED)
    bits = crowded.select(F.shiftrightunsigned("anchor", 64 - CROWDED_BITS).alias("bits")).distinct()
    return bits.toPandas()["bits"].to_numpy(np.int64)


def window_runs(docs: DataFrame, width: int) -> DataFrame:
    """Rows ``(anchor, doc_id, start, stop, hashes)``.

    A row with hashes is a run of windows from word ``start`` on; one without is an interval to remove.
    A window of a crowded anchor is a run of its own, with its hash as the anchor.
    """
    crowded = crowded_anchors(docs, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            ids = batch.column("doc_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            tokens, lengths = joined_words([texts[i] for i in order])
            if len(tokens) < width:
                continue
            at, doc = positions(lengths), np.repeat(ids[order], lengths)
            room = np.repeat(lengths, lengths) - at >= width
            tokens = mixed(tokens)
            hashes = rolling_hashes(tokens, width)
            anchors = anchors_of(tokens, width)
            keep = np.flatnonzero(room[: len(hashes)])
            hashes, anchors, at, doc = hashes[keep], anchors[keep], at[keep], doc[keep]
            again = later_repeats(hashes, doc, at)
            if again.any():
                found = spans(doc[again], at[again], width)
                spread = mixed(found.column("doc_id").to_numpy().astype(np.uint64))
                yield rows(spread, *found.columns, pa.nulls(len(found), pa.binary()))
            hashes, anchors, at, doc = hashes[~again], anchors[~again], at[~again], doc[~again]
            if len(hashes):
                if len(crowded):
                    anchors = np.where(np.isin(leading(anchors), crowded), hashes, anchors)
                first = np.flatnonzero(np.r_[True, (np.diff(doc) != 0) | (np.diff(at) != 1) | (anchors[1:] != anchors[:-1])])
                ends = np.r_[first, len(hashes)].astype(np.int32)
                data = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
                blobs = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends * HASH_BYTES), pa.py_buffer(data)])
                yield rows(anchors[first], pa.array(doc[first]), pa.array(at[first]), pa.array(at[first] + np.diff(ends)), blobs)

    def rows(anchors: np.ndarray, *columns: pa.Array) -> pa.RecordBatch:
        return pa.record_batch([pa.array(anchors.view(np.int64)), *columns], ["anchor", "doc_id", "start", "stop", "hashes"])

    return texts_only(docs, "doc_id", "text").mapInArrow(
        run, "anchor long, doc_id long, start long, stop long, hashes binary"
    )


def repeated_spans(docs: DataFrame, width: int = 20) -> DataFrame:
    """Intervals ``(doc_id, start, stop)`` of words covered by windows that also start earlier.

    Intervals may overlap. Texts that are null or shorter than ``width`` words have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def settle(last: bool) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            anchors = table.column("anchor").to_numpy()
            edges = np.flatnonzero(np.diff(anchors)) + 1
            stop = len(anchors) if last else edges[-1] if len(edges) else 0
            held[:] = table.slice(stop).to_batches()
            if not stop:
                return
            table = table.slice(0, stop)
            done = table.filter(pa.compute.is_null(table.column("hashes")))
            yield from done.select(["doc_id", "start", "stop"]).to_batches()
            # Keys of one run need no look: a task has settled repeats within each text already.
            group = np.searchsorted(edges, np.arange(stop), side="right")
            shared = np.bincount(group)[group] > 1
            table = table.filter(pa.array(shared & table.column("hashes").is_valid().to_numpy()))
            if not len(table):
                return
            anchors, doc, start, end = (table.column(c).to_numpy() for c in ("anchor", "doc_id", "start", "stop"))
            lengths = end - start
            raw = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint8).reshape(-1, HASH_BYTES)
            hashes = np.zeros((len(raw), 8), np.uint8)
            hashes[:, :HASH_BYTES] = raw
            # Equal windows share their anchor, so it may take part in the hash that they are compared by.
            hashes = mixed(hashes.view("<u8").ravel()) ^ np.repeat(anchors.view(np.uint64), lengths)
            doc, at = np.repeat(doc, lengths), np.repeat(start, lengths) + positions(lengths)
            again = later_repeats(hashes, doc, at)
            if again.any():
                yield spans(doc[again], at[again], width)

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) > 100_000:
                yield from settle(last=False)
        if held:
            yield from settle(last=True)

    runs = window_runs(docs, width)
    return (
        runs.repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(run, "doc_id long, start long, stop long")
    )


def without_spans(text: bytes, cuts: list[dict] | None) -> tuple[bytes, int, int, str]:
    """The text without the words in ``cuts``, its words before, words removed, and the rest's SHA-256.

    What stays keeps its own white space, apart from what stood around removed words.
    """
    words = text.split()
    if not cuts:
        return text, len(words), 0, hashlib.sha256(b" ".join(words)).hexdigest()
    gone = np.zeros(len(words) + 1, np.int64)
    np.add.at(gone, [c["start"] for c in cuts], 1)
    np.add.at(gone, [c["stop"] for c in cuts], -1)
    keep = np.cumsum(gone)[:-1] == 0
    kept = [w for w, k in zip(words, keep.tolist()) if k]
    raw = np.frombuffer(text, np.uint8)
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    begins = np.flatnonzero(~blank & np.r_[True, blank[:-1]])
    bounds = np.r_[begins, len(text)]
    edge = np.flatnonzero(np.diff(np.r_[False, keep, False]))
    pieces = [text[bounds[a] : bounds[b]] for a, b in edge.reshape(-1, 2).tolist()]
    return b"".join(pieces).strip(), len(words), int((~keep).sum()), hashlib.sha256(b" ".join(kept)).hexdigest()


def cut_texts(docs: DataFrame, width: int) -> DataFrame:
    """``docs`` with their new texts, all other columns, and n_words, n_removed and kept_sha256 at the end."""
    names = docs.columns
    # Numbered columns cannot clash with those added here.
    plain = docs.where("doc_id is not null").toDF(*map(str, range(len(names))))
    doc_id, text = str(names.index("doc_id")), names.index("text")
    written = [*plain.columns, "n_words", "n_removed", "kept_sha256"]
    cuts = repeated_spans(docs, width).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("cuts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, str(text)):
            found = [without_spans(t, c) for t, c in zip(texts, batch.column("cuts").to_pylist())]
            new, *rest = zip(*found)
            columns = batch.columns[: len(names)]
            columns[text] = pa.array(new, pa.binary(), mask=columns[text].is_null().to_numpy(False)).cast(pa.string())
            yield pa.record_batch([*columns, *map(pa.array, rest)], written)

    schema = StructType(plain.schema.fields).add("n_words", "long").add("n_removed", "long").add("kept_sha256", "string")
    joined = plain.join(cuts, F.col(f"`{doc_id}`") == F.col("doc_id"), "left").drop("doc_id")
    return joined.mapInArrow(run, schema)


def remove_repeats(docs: DataFrame, width: int = 20) -> DataFrame:
    """Every document without the passages that another document or place has earlier.

    Returns ``(doc_id, text, n_words, n_removed, kept_sha256)``. A window is judged on the input, not
    on what is left of it. Null texts count as having no words and stay null. An empty table
    gives an empty result; other columns are ignored.
    """
    return cut_texts(docs.select("doc_id", "text"), width).withColumnsRenamed({"0": "doc_id", "1": "text"})


def with_repeats_removed(docs: DataFrame, width: int = 20) -> DataFrame:
    """The documents with their new texts and lengths; those that lose every word are left out."""
    new = cut_texts(docs, width).where("n_removed < n_words or n_words = 0")
    columns = {name: F.col(f"`{i}`") for i, name in enumerate(docs.columns)}
    if "n_chars" in columns:
        length = F.length(columns["text"]).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, length).otherwise(columns["n_chars"])
    return new.select(*(c.alias(name) for name, c in columns.items()))
