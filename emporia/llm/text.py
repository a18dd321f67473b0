"""Words, word hashes and Arrow plumbing shared by the text operators.

Texts are handled as UTF-8 bytes. Operators read whole texts in Arrow batches and cut each batch
into chunks of bounded size, so that one task's memory does not depend on how long texts are
together; a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from emporia.session import ensure_checkpoint_dir

CHUNK_BYTES = 4 << 20
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# Lower-cases A-Z, keeps digits, letters and every byte of a non-ASCII character, blanks the rest.
PLAIN_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
BASE = 0x9E3779B97F4A7C15


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def pinned(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the session's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of ``batches`` holding about CHUNK_BYTES of text, with the texts as bytes (null: empty)."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary())
        sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1])
        group = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        for a, b in zip(bounds, bounds[1:]):
            if b > a:
                yield batch.slice(a, b - a), [t or b"" for t in texts.slice(a, b - a).to_pylist()]


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that sums of them do not cancel."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def rolling_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Polynomial (Rabin-Karp) hash of every ``width`` consecutive tokens, modulo 2**64."""
    n = len(tokens) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * np.uint64(BASE) + tokens[i : i + n]
    return mixed(out)


def joined_words(texts: list[bytes], table: bytes = None) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts one after another, and each text's number of words."""
    hashes, lengths = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = (text.translate(table) if table else text).split()
        lengths[i] = len(words)
        hashes.append(hash_words(words))
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), lengths


def positions(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of consecutive runs of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def texts_only(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns alone, so that no others are read or can clash; rows need the first, their id."""
    return docs.select(*columns).where(F.col(columns[0]).isNotNull())
