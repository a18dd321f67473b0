"""Spelling variants: words that differ by one letter from a much more frequent word.

Each word's neighbourhood is generated: every word that one deleted or one replaced letter would make.
An inserted letter is a deletion seen from the other word, so it needs no edits of its own. Edits exist
as hashes only, each derived from the word's own hash, and are looked up in Bloom filters of the
vocabulary, one filter per word length. Only the few that a filter lets through become strings and meet
the vocabulary in an exact join, which removes the filters' false positives.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.text import chunks, mixed, pinned, texts_only

# One byte per character: lower-cases A-Z, keeps a-z and U+00C0 to U+00FF, blanks the rest.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))
# Distinct words that a task counts before it hands them on.
HELD_WORDS = 500_000
# A filter has one block of 64 bits for every two words, and each word sets five bits of its block.
WORDS_PER_BLOCK, BITS = 2, 5
# Words whose filters are broadcast together: 32 million take 128 MB.
FILTER_WORDS = 32_000_000


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``(word, n)``: how often each word occurs in all texts together.

    Words are unbroken runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased. Null and empty
    texts have none, repeated rows count each time, and an empty table gives no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            kept = [(w.decode("latin-1"), n) for w, n in held.items() if len(w) >= min_length]
            held.clear()
            return pa.record_batch([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

        for _, texts in chunks(batches):
            for text in texts:
                held.update(text.decode().encode("latin-1", "replace").translate(LETTERS).split())
                if len(held) > HELD_WORDS:
                    yield counted()
        yield counted()

    found = texts_only(docs, "doc_id", "text").select("text").mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_hash(place, letter) -> np.ndarray:
    """The share that ``letter`` at ``place`` has in a word's hash, which is the sum over its letters."""
    return mixed((np.asarray(place, np.uint64) * np.uint64(256) + letter + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def same_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of words of one length: their numbers, and their letters as a matrix of bounded size."""
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for part in np.array_split(rows, -(-len(rows) * int(length) // 200_000)):
            yield part, np.frombuffer(b"".join(words[i] for i in part), np.uint8).reshape(len(part), length)


def places_in_filter(hashes: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Each hash's block in a filter, and the bits that it sets there."""
    spread = mixed(hashes)
    bits = np.zeros(len(hashes), np.uint64)
    for i in range(BITS):
        bits |= np.uint64(1) << ((spread >> np.uint64(6 * i)) & np.uint64(63))
    return ((spread >> np.uint64(32)) % np.uint64(n_blocks)).astype(np.int64), bits


def length_filters(words: DataFrame, sizes: dict[int, int]) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each word length in ``sizes``, which gives the number of words."""
    blocks = {length: -(-n // WORDS_PER_BLOCK) for length, n in sizes.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in same_length([w.encode("latin-1") for w in batch.column(0).to_pylist()]):
                length = letters.shape[1]
                hashes = letter_hash(np.arange(length), letters).sum(axis=1, dtype=np.uint64)
                block, bits = places_in_filter(hashes, blocks[length])
                yield pa.record_batch([pa.array(np.full(len(block), length, np.int32)), pa.array(block), pa.array(bits.view(np.int64))], ["length", "block", "bits"])

    rows = words.where(F.length("word").isin(*sizes)).select("word").mapInArrow(run, "length int, block long, bits long")
    table = rows.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (table.column(c).to_numpy() for c in table.column_names)
    filters = {k: np.zeros(n, np.uint64) for k, n in blocks.items()}
    for k in filters:
        filters[k][block[length == k]] = bits[length == k].view(np.uint64)
    return filters


def edits_in(filters: dict[int, np.ndarray], alphabet: np.ndarray, letters: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(row, place, letter)`` of the edits that the filters let through; letter -1 stands for a deletion.

    A letter is only replaced by later ones of the alphabet, as the word made finds this one by itself
    otherwise, and of equal letters in a row only the first is deleted. So no two words meet twice.
    """
    n, length = letters.shape
    places = np.arange(length)
    own = letter_hash(places, letters)
    whole = own.sum(axis=1, dtype=np.uint64)
    shorter, same = filters.get(length - 1), filters.get(length)

    def passed(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        block, bits = places_in_filter(hashes, len(table))
        return np.flatnonzero(table[block] & bits == bits)

    if shorter is not None and length > 1:
        moved = letter_hash(places[:-1], letters[:, 1:])  # every letter but the first, one place to the left
        left = np.zeros(n, np.uint64)
        right = moved.sum(axis=1, dtype=np.uint64)
        for i in range(length):
            rows = np.flatnonzero(letters[:, i] != letters[:, i - 1]) if i else np.arange(n)
            yield from ((int(rows[x]), i, -1) for x in passed(shorter, (left + right)[rows]))
            left = left + own[:, i]
            if i < length - 1:
                right = right - moved[:, i]
    if same is not None:
        for i in range(length):
            rows, new = np.nonzero(alphabet[None, :] > letters[:, i, None])
            hashes = (whole - own[:, i])[rows] + letter_hash(i, alphabet)[new]
            yield from ((int(rows[x]), i, int(alphabet[new[x]])) for x in passed(same, hashes))


def neighbours(words: DataFrame) -> DataFrame:
    """``(word, near, n_near)``: all pairs of words that are one edit apart, both ways round."""
    counts = words.groupBy(F.length("word").alias("length")).count().orderBy("length").collect()
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''").distinct().collect()
    alphabet = np.array(sorted(ord(r.letter) for r in letters), np.uint8)
    groups: list[dict[int, int]] = [{}]
    for length, n in counts:
        if groups[-1] and sum(groups[-1].values()) + n > FILTER_WORDS:
            groups.append({})
        groups[-1][length] = n
    found = None
    for sizes in filter(None, groups):
        filters = words.sparkSession.sparkContext.broadcast(length_filters(words, sizes))

        def run(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, n = [w.encode("latin-1") for w in batch.column(0).to_pylist()], batch.column(1)
                for rows, matrix in same_length(texts):
                    at, made = [], []
                    for row, place, letter in edits_in(filters.value, alphabet, matrix):
                        word = texts[rows[row]]
                        at.append(rows[row])
                        made.append((word[:place] + (bytes([letter]) if letter >= 0 else b"") + word[place + 1 :]).decode("latin-1"))
                    at = pa.array(at, pa.int64())
                    yield pa.record_batch([batch.column(0).take(at), n.take(at), pa.array(made, pa.string())], ["word", "n", "near"])

        reached = {*sizes, *(length + 1 for length in sizes)}
        tried = words.where(F.length("word").isin(*reached)).mapInArrow(run, "word string, n long, near string")
        found = tried if found is None else found.union(tried)
    if found is None:
        return words.select("word", F.col("word").alias("near"), F.col("n").alias("n_near")).limit(0)
    exact = pinned(found.join(words.select(F.col("word").alias("near"), F.col("n").alias("n_near")), "near"))
    return exact.select("word", "near", "n_near").union(exact.select("near", "word", "n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``forms(word, form)`` from each word ends.

    Every round doubles the steps taken. Counts at least double with each step, so few rounds do.
    """
    state = pinned(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        state = pinned(state.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if state.where("moved").isEmpty():
            return state.select("word", "root")
        state = state.drop("moved")


def group_variants(counts: DataFrame, ratio: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``counts(word, n)``, one per word.

    Two words are near if one inserted, deleted or replaced letter turns one into the other. A word's
    form is its most frequent near word, the first in alphabetical order of several, provided that it is
    ``ratio`` times as frequent; otherwise it has none. Its root is where its form's forms end, or the
    word itself. No words give no rows.
    """
    words = pinned(counts.select("word", "n"))
    best = F.min(F.struct((-F.col("n_near")).alias("order"), "near"))
    near = neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    likely = -F.col("best.order") >= ratio * F.col("n")
    found = pinned(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(likely, F.col("best.near")).alias("form"), F.when(likely, -F.col("best.order")).alias("form_n"),
        )
    )
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
