"""Bulk loading and staging jobs for tab-delimited text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.columns import DEFAULT_AS_OF
from emporia.operators.bulk_load import bulk_load_tables as load_blocks
from emporia.operators.quality import column_changes, with_subtotal
from emporia.plans.common import Run, tables
from emporia.schema import LOAD_COLUMNS
from emporia.sources.tables import load_tables
from emporia.sources.tsv import format_tsv_lines, restore_tsv, write_tsv


def bulk_load_tables(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Load staged lines into all six shop tables, block by block, replacing them."""
    (lines,) = tables(spark, tables_dir, "copy_lines")
    run = Run(spark, "bulk_load_tables", out_dir, tables_dir)
    report, loaded, rejects = load_blocks(lines, as_of)
    report.write.parquet(run.path("load_blocks"))
    rejects.write.parquet(run.path("load_rejects"))
    for name, df in loaded.items():
        run.write(name, df)
    return spark.read.parquet(run.path("load_blocks"))


def bulk_load_rejects(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each staged line that makes its block fail, with the reason, so a load can be fixed and retried."""
    (lines,) = tables(spark, tables_dir, "copy_lines")
    _, _, rejects = load_blocks(lines, as_of)
    return rejects


def export_tsv_blocks(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, table: str = "users"
) -> DataFrame:
    """Stage a table as headerless tab-delimited text, at most 200,000 lines per file."""
    (df,) = tables(spark, tables_dir, table)
    run = Run(spark, "export_tsv_blocks", out_dir, tables_dir)
    key = df.columns[0]
    staged = df.select(F.col(key), format_tsv_lines(df, LOAD_COLUMNS[table]).alias("line"))
    staged.write.parquet(run.path(f"{table}_lines"))
    staged = spark.read.parquet(run.path(f"{table}_lines"))
    write_tsv(staged.select("line"), f"{run.dir}/{table}_tsv")
    return staged


def reload_tables_from_text(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, text_dir: str | None = None
) -> DataFrame:
    """Replace all six shop tables by staged text files, and report what was loaded and what it changed.

    ``text_dir`` holds a folder ``<table>_tsv`` per table with every column but subtotal, keys included.
    Without it the stored tables are staged first, as for a move to another system. Every file is checked
    before any table is written, so a malformed line leaves no half-replaced shop. The report has one
    row per table and staged column: table_name, column_name, loaded_rows, null_values, and
    changed_values, the rows whose loaded value differs from the stored one of the same key.
    """
    run = Run(spark, "reload_tables_from_text", out_dir, tables_dir)
    stored = load_tables(spark, tables_dir)
    staged = {name: [c for c in df.columns if c != "subtotal"] for name, df in stored.items()}
    if text_dir is None:
        text_dir = f"{run.dir}/text"
        for name, df in stored.items():
            write_tsv(df.select(format_tsv_lines(df, staged[name]).alias("line")), f"{text_dir}/{name}_tsv")
    restored = {name: restore_tsv(spark, f"{text_dir}/{name}_tsv", name, columns) for name, columns in staged.items()}
    restored["order_items"] = with_subtotal(restored["order_items"])
    reports = [column_changes(stored[name], run.write(name, df), name, staged[name]) for name, df in restored.items()]
    return reduce(DataFrame.unionByName, reports)


# The same results in SQL (DuckDB dialect), used by the tests, for the staged users lines.
EXPORT_TSV_BLOCKS_SQL = r"""
SELECT user_id,
  concat_ws(chr(9),
    COALESCE(replace(replace(replace(name, '\', ''), chr(9), ' '), chr(10), ' '), '\N'),
    COALESCE(replace(replace(replace(email, '\', ''), chr(9), ' '), chr(10), ' '), '\N'),
    COALESCE(replace(replace(replace(password_hash, '\', ''), chr(9), ' '), chr(10), ' '), '\N'),
    COALESCE(CAST(registered_at AS VARCHAR), '\N'),
    COALESCE(CAST(is_active AS VARCHAR), '\N'),
    COALESCE(replace(replace(replace(country, '\', ''), chr(9), ' '), chr(10), ' '), '\N')) AS line
FROM users
"""
