"""Continuously maintained aggregates: category sales and orders per weekday.

After each micro-batch the complete current result is published under the batch id. Category totals
go on from the last published ones, weekday counts live in the stream's state store.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.columns import weekday_name, weekday_number
from emporia.operators.reports import sales_by_category
from emporia.streaming.common import latest_published, run_until_caught_up, write_batch


def run_category_sales_stream(
    spark: SparkSession,
    items: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    out_dir: str,
    min_total: float = 5000,
) -> DataFrame:
    """Running sales per category name, kept above ``min_total``; returns the newest result.

    ``items`` is a stream of order lines. Each micro-batch sums its lines per product before they meet
    the catalogue, so that a hot product costs one row, and adds them to the totals of the last batch.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        totals = sales_by_category(categories, products, batch)
        if (before := latest_published(spark, out_dir, "category_totals", before=batch_id)) is not None:
            totals = totals.unionByName(before).groupBy("category").agg(F.sum("total_sales").alias("total_sales"))
        totals = totals.select("category", F.col("total_sales").cast("decimal(22,2)").alias("total_sales"))
        write_batch(totals, out_dir, "category_totals", batch_id)

    writer = items.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/category_sales").foreachBatch(add)
    run_until_caught_up(writer)
    totals = latest_published(spark, out_dir, "category_totals")
    if totals is None:
        return spark.createDataFrame([], "category string, total_sales decimal(22,2)")
    return totals.filter(F.col("total_sales") > F.lit(Decimal(str(min_total))))


def weekday_counts_stream(orders: DataFrame) -> DataFrame:
    """Streaming running order counts per padded weekday name (complete mode)."""
    ts = F.col("ordered_at")
    return orders.groupBy(weekday_name(ts).alias("weekday"), weekday_number(ts).alias("dow")).agg(
        F.count(F.lit(1)).alias("order_count")
    )


def publish_complete(
    spark: SparkSession, result: DataFrame, out_dir: str, name: str, order_by: str | None = None
) -> DataFrame:
    """Run a complete-mode aggregate stream until caught up, publishing each batch's full result.

    Returns the latest published result. Calling again with the same ``out_dir`` resumes.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.orderBy(order_by) if order_by else batch
        write_batch(out.coalesce(1), out_dir, name, batch_id)

    writer = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
        .foreachBatch(publish)
    )
    run_until_caught_up(writer)
    published = latest_published(spark, out_dir, name)
    return result.sparkSession.createDataFrame([], result.schema) if published is None else published
