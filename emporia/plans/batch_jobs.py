"""Jobs for the flash sale, order submissions and batched product upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.columns import DEFAULT_AS_OF
from emporia.operators import batches
from emporia.operators.keys import max_key
from emporia.plans.common import Run, tables
from emporia.sources.tables import load_tables


def flash_sale_purchases(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Apply one-unit purchase requests against stock in request order."""
    p, o, u, r = tables(spark, tables_dir, "products", "order_headers", "users", "purchase_requests")
    run = Run(spark, "flash_sale_purchases", out_dir, tables_dir)
    outcomes, next_products, new_orders = batches.flash_sale_purchases(p, o, u, r, as_of)
    outcomes.write.parquet(run.path("request_outcomes"))
    result = spark.read.parquet(run.path("request_outcomes"))
    run.write("products", next_products)
    new_orders.write.parquet(run.path("order_headers_added"))
    run.write("order_headers", o.unionByName(spark.read.parquet(run.path("order_headers_added")).drop("request_id")))
    result.filter(~F.col("accepted")).write.parquet(run.path("rejected_requests"))
    return result


def ingest_order_submissions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land submitted orders with lines, total and card payment; reject bad submissions whole."""
    s, u, p, o, i, pay = tables(
        spark, tables_dir, "order_submissions", "users", "products", "order_headers", "order_items", "payments"
    )
    run = Run(spark, "ingest_order_submissions", out_dir, tables_dir)
    decided = batches.submission_outcomes(s, u, p)
    decided.write.parquet(run.path("submission_outcomes"))
    decided = spark.read.parquet(run.path("submission_outcomes"))
    new_orders, new_items, new_payments = batches.land_submissions(
        decided, max_key(o, "order_id") + 1, max_key(i, "item_id") + 1, max_key(pay, "payment_id") + 1
    )
    run.write("order_headers", o.unionByName(new_orders.select(*o.columns)))
    run.write("order_items", i.unionByName(new_items.select(*i.columns)))
    run.write("payments", pay.unionByName(new_payments.select(*pay.columns)))
    decided.filter(~F.col("accepted")).select("submission_id", "user_id", "submitted_at", "arrived_at", "lines", "reason").write.parquet(
        run.path("submission_quarantine")
    )
    return decided.select("submission_id", "accepted", "reason", "line_count", "total")


def upsert_products(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Apply batches of product records: new skus insert, known skus add stock; batches are atomic."""
    p, c, up = tables(spark, tables_dir, "products", "categories", "product_upserts")
    run = Run(spark, "upsert_products", out_dir, tables_dir)
    changed, next_products, outcomes = batches.upsert_products(p, c, up, as_of)
    next_products = run.write("products", next_products)
    outcomes.filter(~F.col("ok")).select("batch_id").write.parquet(run.path("failed_batches"))
    changed.write.parquet(run.path("products_changed"))
    return spark.read.parquet(run.path("products_changed")).select(
        "product_id", "sku", "category_id", "name", "price", "stock", "created_at"
    )


def upsert_batch_outcomes(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per product_upserts batch: whether it landed whole, and how many records it held."""
    p, c, up = tables(spark, tables_dir, "products", "categories", "product_upserts")
    _, _, outcomes = batches.upsert_products(p, c, up, as_of)
    sizes = up.groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"))
    return outcomes.join(sizes, "batch_id").select("batch_id", F.col("ok").alias("landed"), "records")


def apply_intake(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Apply all raw inputs: product batches, then purchase requests, then submitted orders.

    Each step works on the tables that the last one left, and new orders of both kinds share one key
    sequence. The output folder holds all six tables, ready for the next job, besides ``failed_batches``,
    ``rejected_requests`` and ``rejected_submissions``. Returns one row per request and submission:
    source, source_id, accepted and the reason of a rejection.
    """
    shop = load_tables(spark, tables_dir)
    upserts, requests, submissions = tables(spark, tables_dir, "product_upserts", "purchase_requests", "order_submissions")
    run = Run(spark, "apply_intake", out_dir, tables_dir)
    users, orders = run.write("users", shop["users"]), shop["order_headers"]
    categories = run.write("categories", shop["categories"])

    _, received, landed = batches.upsert_products(shop["products"], categories, upserts, as_of)
    received = run.write("products_received", received)
    run.write("failed_batches", landed.where("not ok").select("batch_id"))

    bought, products, purchases = batches.flash_sale_purchases(received, orders, users, requests, as_of)
    products = run.write("products", products)
    purchases = run.write("purchase_orders", purchases)
    bought = run.write("request_outcomes", bought)
    run.write("rejected_requests", requests.dropDuplicates(["request_id"]).join(bought.where("not accepted").select("request_id", "reason"), "request_id"))

    decided = run.write("submission_outcomes", batches.submission_outcomes(submissions, users, products))
    run.write("rejected_submissions", decided.where("not accepted").drop("accepted", "line_count", "total"))
    orders = orders.unionByName(purchases.select(*orders.columns))
    submitted, lines, payments = batches.land_submissions(
        decided, max_key(orders, "order_id") + 1, max_key(shop["order_items"], "item_id") + 1, max_key(shop["payments"], "payment_id") + 1
    )
    for name, before, new in (("order_headers", orders, submitted), ("order_items", shop["order_items"], lines), ("payments", shop["payments"], payments)):
        run.write(name, before.unionByName(new.select(*before.columns)))
    outcome = lambda rows, source, key: rows.select(F.lit(source).alias("source"), F.col(key).alias("source_id"), "accepted", "reason")
    return outcome(bought, "purchase_requests", "request_id").union(outcome(decided, "order_submissions", "submission_id"))
