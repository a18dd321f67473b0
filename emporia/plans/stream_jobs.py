"""Streaming jobs over stored tables, each reading one table as a stream of arriving files."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.columns import DEFAULT_AS_OF
from emporia.plans.common import Run, tables
from emporia.schema import SPECS
from emporia.sources.tables import is_directory, path_exists, stored_table
from emporia.streaming import aggregates, flash_sale, submissions
from emporia.streaming.common import read_stream


def _stream_of(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream a stored table: its folder of files, or a single ``<name>.parquet`` file."""
    path = stored_table(spark, tables_dir, name)
    if is_directory(spark, path):
        return read_stream(spark, path, SPECS[name])
    return read_stream(spark, path.rpartition("/")[0], SPECS[name], files_glob=f"{name}.parquet")


def stream_category_sales(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Category sales above 5,000 kept up to date while order lines arrive."""
    p, c = tables(spark, tables_dir, "products", "categories")
    run = Run(spark, "stream_category_sales", out_dir, tables_dir)
    items = _stream_of(spark, tables_dir, "order_items")
    return aggregates.run_category_sales_stream(spark, items, p, c, run.dir)


def stream_orders_by_weekday(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order counts per weekday kept up to date while orders arrive."""
    run = Run(spark, "stream_orders_by_weekday", out_dir, tables_dir)
    orders = _stream_of(spark, tables_dir, "order_headers")
    result = aggregates.weekday_counts_stream(orders)
    published = aggregates.publish_complete(spark, result, run.dir, "orders_by_weekday", order_by="dow")
    return published.orderBy(F.asc_nulls_last("dow")).select("weekday", "order_count")


def stream_flash_sale_purchases(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """The flash sale run continuously over arriving purchase requests."""
    u, p, o = tables(spark, tables_dir, "users", "products", "order_headers")
    run = Run(spark, "stream_flash_sale_purchases", out_dir, tables_dir)
    requests = _stream_of(spark, tables_dir, "purchase_requests")
    outcomes = flash_sale.run_flash_sale_stream(spark, requests, u, p, o, run.dir, as_of)
    # Each run, restarts included, writes the tables as a new version.
    version = next(v for v in count(1) if not path_exists(spark, f"{run.dir}/tables-{v}"))
    after = Run(spark, "", f"{run.dir}/tables-{version}", tables_dir)
    left, all_orders = flash_sale.tables_after_stream(spark, p, o, run.dir, as_of)
    after.write("products", left)
    after.write("order_headers", all_orders)
    return outcomes.select("request_id", "accepted", "reason")


def stream_ingest_order_submissions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land order submissions continuously, each once; reject bad ones whole."""
    u, p, o, i, pay = tables(spark, tables_dir, "users", "products", "order_headers", "order_items", "payments")
    run = Run(spark, "stream_ingest_order_submissions", out_dir, tables_dir)
    subs = _stream_of(spark, tables_dir, "order_submissions")
    return submissions.run_submissions_stream(spark, subs, u, p, o, i, pay, run.dir)
