"""Typed Parquet tables: declared-schema reads, writes to new paths, and table-level reports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporia.schema import SHOP_TABLES, SPECS, TableSpec
from emporia.session import ensure_checkpoint_dir


# Names the tables folder that another one follows.
FOLLOWED = "follows.txt"
# Parquet footers that are read at the same time.
FOOTER_READERS = 32


class SchemaMismatch(ValueError):
    """Stored files do not hold a declared column, or hold it in another type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Scan a stored table with its declared schema; the schema is never inferred.

    The schema of every stored file is compared with the declaration first: a missing declared
    column or one held in another type raises :class:`SchemaMismatch`. Extra stored columns are
    dropped, and filters and column selections applied later still reach the Parquet reader.
    """
    table = spark.read.schema(spec.struct).parquet(path)
    files = table.inputFiles()
    for file in [path] if len(files) < 2 else _one_per_schema(spark, files):
        if fault := _schema_fault(spark.read.parquet(file).schema, spec.struct):
            raise SchemaMismatch(f"{path}: {fault} in {file}")
    return table


def _one_per_schema(spark: SparkSession, files: list[str]) -> list[str]:
    """One of the Parquet files for each different schema among them.

    Only footers are read, through Hadoop, so any file system that Spark reads will do.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def stored(file: str) -> str:
        found = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
            jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(found, conf)
        )
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    with ThreadPoolExecutor(FOOTER_READERS) as readers:
        examples = dict(zip(readers.map(stored, files), files))
    return [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)).toString() for f in examples.values()]


def _schema_fault(stored: StructType, declared: StructType) -> str | None:
    """The first declared column that is missing or of another type, or None."""
    types = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in types:
            return f"declared column {field.name} is missing"
        if types[field.name] != field.dataType:
            return f"column {field.name} is {types[field.name].simpleString()}, declared {field.dataType.simpleString()}"
    return None


def _file(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def follow(spark: SparkSession, folder: str, tables_dir: str) -> None:
    """Let ``folder`` fall back to ``tables_dir`` for the tables that it does not hold itself.

    They must differ: a job would otherwise write into the tables that it reads.
    """
    (out, out_fs), (given, given_fs) = _file(spark, folder), _file(spark, tables_dir)
    if out_fs.makeQualified(out).equals(given_fs.makeQualified(given)):
        raise ValueError(f"a job cannot write its results into the folder that it reads: {folder}")
    path, fs = _file(spark, f"{folder}/{FOLLOWED}")
    if not fs.exists(path):
        out = fs.create(path)
        out.write(bytearray(tables_dir, "utf-8"))
        out.close()


def stored_table(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a tables folder, or the nearest one that it follows, holds the table ``name``."""
    folder, seen = tables_dir, set()
    while not path_exists(spark, table_path(folder, name)):
        path, fs = _file(spark, f"{folder}/{FOLLOWED}")
        if folder in seen or not fs.exists(path):
            return table_path(tables_dir, name)
        seen.add(folder)
        stream = fs.open(path)
        folder = bytes(stream.readAllBytes()).decode()
        stream.close()
    return table_path(folder, name)


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, stored_table(spark, tables_dir, name), SPECS[name])


def load_tables(
    spark: SparkSession, tables_dir: str, names: tuple[str, ...] = SHOP_TABLES
) -> dict[str, DataFrame]:
    """Typed scans of several tables stored as ``<tables_dir>/<name>.parquet``."""
    return {n: load_table(spark, tables_dir, n) for n in names}


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as Parquet. The default refuses to overwrite, since a plan may be reading it."""
    df.write.mode(mode).parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, spec: TableSpec | None = None) -> DataFrame:
    """Write ``df`` to a new path and return a scan of what was written (cutting the lineage)."""
    write_table(df, path)
    if spec is not None:
        return spark.read.schema(spec.struct).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def append_once(spark: SparkSession, rows: DataFrame, staged_path: str, path: str) -> DataFrame:
    """Write ``rows`` to a new path, then add what was written to the table at ``path``; returns the rows."""
    staged = write_and_read(spark, rows, staged_path)
    staged.write.mode("append").parquet(path)
    return staged


def path_exists(spark: SparkSession, path: str) -> bool:
    found, fs = _file(spark, path)
    return fs.exists(found)


def is_directory(spark: SparkSession, path: str) -> bool:
    found, fs = _file(spark, path)
    return fs.exists(found) and fs.getFileStatus(found).isDirectory()


def create_like(spark: SparkSession, like: DataFrame, path: str) -> DataFrame:
    """Create an empty table with ``like``'s columns at ``path`` unless a table exists there.

    An existing table is left untouched. Returns the table's contents.
    """
    if not path_exists(spark, path):
        like.limit(0).write.mode("ignore").parquet(path)
    return spark.read.schema(like.schema).parquet(path)


def key_range(df: DataFrame, key: str) -> DataFrame:
    """One row: lowest and highest non-NULL key, both 1 when there is none."""
    return df.agg(
        F.coalesce(F.min(key), F.lit(1)).cast("bigint").alias("min_key"),
        F.coalesce(F.max(key), F.lit(1)).cast("bigint").alias("max_key"),
    )


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and stored megabytes per table, plus a ``total`` row summing both.

    Sizes come from the listing of the table's files, so files without rows count too.
    """
    per_table = None
    for name, df in tables.items():
        ensure_checkpoint_dir(df.sparkSession)
        files = df.sparkSession.read.format("binaryFile").load(df.inputFiles())
        for part, rows, size in ((df, F.count(F.lit(1)), F.lit(0)), (files, F.lit(0), F.coalesce(F.sum("length"), F.lit(0)))):
            part = part.agg(rows.cast("bigint").alias("rows"), size.cast("double").alias("bytes"))
            part = part.withColumn("table_name", F.lit(name))
            per_table = part if per_table is None else per_table.unionByName(part)
    per_table = per_table.groupBy("table_name").agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))
    # One row per table: pinned once so the total below does not scan the tables again.
    per_table = per_table.select(
        "table_name", "rows", (F.col("bytes") / F.lit(1048576.0)).alias("stored_mb")
    ).checkpoint(eager=True)
    total = per_table.agg(
        F.lit("total").alias("table_name"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("stored_mb").alias("stored_mb"),
    )
    return per_table.unionByName(total)


def reload_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write a full set of tables as ``<folder>/<name>.parquet`` (a new folder) and return scans.

    This replaces a dataset wholesale: readers switch to the new folder, and keys are whatever the
    given tables hold (generated datasets start them at 1).
    """
    spark = next(iter(tables.values())).sparkSession
    out = {}
    for name, df in tables.items():
        path = table_path(folder, name)
        write_table(df, path)
        out[name] = read_table(spark, path, SPECS[name]) if name in SPECS else spark.read.parquet(path)
    return out
