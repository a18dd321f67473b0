"""The flash sale as a stream of purchase requests, with the same result for any order of files.

A product's units go to its smallest valid request ids. Files may arrive late, so a purchase that stood
so far can be displaced by an earlier request. Each micro-batch therefore decides its new requests
together with the purchases that stand, which are at most as many as there are units in stock, and writes
those that stand afterwards. Purchases once displaced never return, as later requests only raise the bar.

Repeated requests are dropped by streaming deduplication on request_id (no watermark: a copy may come
much later). All state is written with every batch, so a restarted stream goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.columns import DEFAULT_AS_OF
from emporia.operators.batches import decide_purchases, purchase_orders
from emporia.operators.keys import max_key, number_rows
from emporia.streaming.common import latest_published, read_batches, run_until_caught_up, write_batch


OUTCOME_SCHEMA = "request_id long, accepted boolean, reason string"


def run_flash_sale_stream(
    spark: SparkSession,
    requests: DataFrame,
    users: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    out_dir: str,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the flash sale until caught up; returns the outcomes of all requests so far.

    Each micro-batch writes under its id: the outcomes of its requests, the purchases that stand with
    their order ids (continuing after the orders table and all ids given before), and the requests whose
    purchases it displaced.
    """
    first_key = max_key(orders, "order_id") + 1

    def sink(batch: DataFrame, batch_id: int) -> None:
        standing = latest_published(spark, out_dir, "standing", before=batch_id)
        new = batch.withColumn("order_id", F.lit(None).cast("long"))
        decided = decide_purchases(products, users, new if standing is None else new.unionByName(standing.select(*new.columns)))
        known = F.col("order_id").isNotNull()
        outcomes = decided.where(~known).select("request_id", F.col("reason").isNull().alias("accepted"), "reason")
        write_batch(outcomes, out_dir, "request_outcomes", batch_id)
        write_batch(decided.where(known & F.col("reason").isNotNull()).select("request_id"), out_dir, "displaced", batch_id)
        bought = decided.where("reason is null").select(*new.columns)
        given = latest_published(spark, out_dir, "next_key", before=batch_id)
        first = first_key if given is None else given.first()["order_id"]
        ordered = number_rows(bought.where(~known).drop("order_id"), ["request_id"], "order_id", first)
        write_batch(bought.where(known).unionByName(ordered), out_dir, "standing", batch_id)
        write_batch(spark.createDataFrame([(first + ordered.count(),)], "order_id long"), out_dir, "next_key", batch_id)

    writer = (
        requests.dropDuplicates(["request_id"])
        .writeStream.outputMode("append")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/flash_sale")
        .foreachBatch(sink)
    )
    run_until_caught_up(writer)
    outcomes = read_batches(spark, out_dir, "request_outcomes", OUTCOME_SCHEMA)
    displaced = read_batches(spark, out_dir, "displaced", "request_id long").select("request_id", F.lit(True).alias("late"))
    late = F.col("late").isNotNull()
    return outcomes.join(displaced, "request_id", "left").select(
        "request_id", (F.col("accepted") & ~late).alias("accepted"), F.when(late, F.lit("out_of_stock")).otherwise(F.col("reason")).alias("reason")
    )


def tables_after_stream(
    spark: SparkSession, products: DataFrame, orders: DataFrame, out_dir: str, as_of: str = DEFAULT_AS_OF
) -> tuple[DataFrame, DataFrame]:
    """(products with the stock left, orders with the purchases that stand) after all processed batches."""
    standing = latest_published(spark, out_dir, "standing")
    if standing is None:
        return products, orders
    sold = standing.groupBy(F.col("product_id").alias("_sold_id")).agg(F.count(F.lit(1)).alias("_units"))
    stock = (F.col("stock") - F.coalesce("_units", F.lit(0))).cast("int").alias("stock")
    left = products.join(sold, F.col("product_id") == F.col("_sold_id"), "left")
    left = left.select(*[stock if c == "stock" else F.col(c) for c in products.columns])
    return left, orders.unionByName(purchase_orders(standing, as_of, "order_id").select(*orders.columns))
