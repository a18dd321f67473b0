"""Shared helpers for jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.schema import SPECS
from emporia.session import output_dir
from emporia.sources.tables import follow, load_table, write_and_read


def tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, tables_dir, n) for n in names]


class Run:
    """One run of a job: a new output folder and typed writes into it.

    The folder can be the next job's tables folder: it names the one that the run read from, where
    tables that this run did not write are found.
    """

    def __init__(self, spark: SparkSession, label: str, out_dir: str | None, tables_dir: str):
        self.spark = spark
        self.dir = out_dir or output_dir(spark, label)
        follow(spark, self.dir, tables_dir)

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}.parquet"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write table ``name`` (typed by its spec when it has one) and return a scan of it."""
        spec = SPECS.get(name)
        if spec is not None:
            df = df.select(*spec.names)
        return write_and_read(self.spark, df, self.path(name), spec)
