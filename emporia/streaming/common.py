"""Shared pieces of the streaming jobs: sources, idempotent batch sinks and published results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emporia.schema import TableSpec


def read_stream(
    spark: SparkSession,
    source_dir: str,
    spec: TableSpec,
    files_glob: str | None = None,
    max_files: int | None = None,
    max_bytes: int = 1 << 30,
) -> DataFrame:
    """A stream of a table's Parquet files arriving in ``source_dir``, with the declared schema.

    ``files_glob`` restricts the files read (for a folder holding several tables);
    a micro-batch takes at most ``max_files`` files if given, else files of about ``max_bytes``.
    """
    reader = spark.readStream.schema(spec.struct)
    reader = reader.option("maxFilesPerTrigger", max_files) if max_files else reader.option("maxBytesPerTrigger", max_bytes)
    if files_glob:
        reader = reader.option("pathGlobFilter", files_glob)
    return reader.parquet(source_dir)


def batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Land one micro-batch's rows under its batch id exactly once, deleting nothing.

    Each attempt writes a complete folder of its own (hidden from readers) and renames it into
    place. If an earlier attempt of the same batch already landed, the batch's rows are the same
    (a replayed micro-batch recomputes the same result), so this attempt's folder is left unused.
    """
    spark = df.sparkSession
    final = batch_path(root, name, batch_id)
    jvm = spark.sparkContext._jvm
    final_path = jvm.org.apache.hadoop.fs.Path(final)
    fs = final_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(final_path):
        return
    attempt = f"{root}/{name}/_attempts/batch_id={batch_id}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(attempt)
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(attempt), final_path) and not fs.exists(final_path):
        raise OSError(f"could not move {attempt} to {final}")


def read_batches(spark: SparkSession, root: str, name: str, schema: str | StructType) -> DataFrame:
    """All rows written by :func:`write_batch` under ``name``; none before the first batch."""
    if not landed_batches(spark, root, name):
        return spark.createDataFrame([], schema)
    # The folder of a batch adds its id as a column.
    return spark.read.parquet(f"{root}/{name}/batch_id=*")


def landed_batches(spark: SparkSession, root: str, name: str) -> list[int]:
    """The ids of the batches written under ``name``, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/batch_id=*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(int(status.getPath().getName().partition("=")[2]) for status in found)


def latest_published(spark: SparkSession, root: str, name: str, before: int | None = None) -> DataFrame | None:
    """What the newest micro-batch (with ``before``, the newest one under that id) published, even if no rows."""
    ids = [i for i in landed_batches(spark, root, name) if before is None or i < before]
    return spark.read.parquet(batch_path(root, name, ids[-1])) if ids else None


def run_until_caught_up(writer) -> None:
    """Start a stream that processes everything available, then stops (restartable)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
