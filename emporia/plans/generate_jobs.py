"""Generation jobs. Text pools and sizes are derived from the stored tables, so the generated data
reads like the real tables and grows with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.functions.columns import DEFAULT_AS_OF
from emporia.operators import generate as gen
from emporia.plans.common import Run, tables
from emporia.sources.tables import load_report


def _pools(spark: SparkSession, tables_dir: str) -> gen.Pools:
    u, p = tables(spark, tables_dir, "users", "products")
    return gen.pools_from_tables(u, p)


def generate_users(spark: SparkSession, tables_dir: str, seed: int = 0, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Bulk-profile users, as many as the stored users table holds."""
    (u,) = tables(spark, tables_dir, "users")
    return gen.generate_users(spark, _pools(spark, tables_dir), u.count(), "bulk", seed, as_of)


def generate_categories(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Medium-profile categories named from words of the stored product names."""
    return gen.generate_categories(spark, _pools(spark, tables_dir), "medium", seed)


def generate_products(spark: SparkSession, tables_dir: str, seed: int = 0, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Medium-profile products over the stored categories, as many as the stored products."""
    c, p = tables(spark, tables_dir, "categories", "products")
    return gen.generate_products(c, _pools(spark, tables_dir), p.count(), "medium", seed, as_of)


def generate_orders(spark: SparkSession, tables_dir: str, seed: int = 0, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Medium-profile orders for the stored users, three orders for every two users."""
    (u,) = tables(spark, tables_dir, "users")
    return gen.generate_orders(u, max(1, u.count() * 3 // 2), "medium", seed, as_of)


def generate_order_items(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Two distinct random products per stored order, at the product's price."""
    o, p = tables(spark, tables_dir, "order_headers", "products")
    return gen.generate_order_items(o, p, "medium", seed)


def generate_payments(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Bulk-profile payments for the first half of the stored orders."""
    (o,) = tables(spark, tables_dir, "order_headers")
    return gen.generate_payments(o, "bulk", as_of).drop("external_txn_id")


def assign_random(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Two distinct random products attached to every stored order."""
    o, p = tables(spark, tables_dir, "order_headers", "products")
    chosen = gen.assign_random(o.select("order_id"), "order_id", p.select("product_id"), 2, seed, replace=False)
    return chosen.select("order_id", "draw_no", "product_id")


def _dataset(
    spark: SparkSession, tables_dir: str, level: str, scale: float, label: str, out_dir: str | None, as_of: str
) -> DataFrame:
    run = Run(spark, label, out_dir, tables_dir)
    written = gen.generate_dataset(spark, _pools(spark, tables_dir), level, scale, 0, as_of, sink=run.write)
    return load_report(written)


def generate_light_dataset(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """The light test load as six tables; returns rows and size per table."""
    return _dataset(spark, tables_dir, "light", 1.0, "generate_light_dataset", out_dir, as_of)


def generate_medium_dataset(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """The medium test load as six tables; returns rows and size per table."""
    return _dataset(spark, tables_dir, "medium", 1.0, "generate_medium_dataset", out_dir, as_of)


def generate_bulk_dataset(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """The bulk test load scaled to the stored orders (1,000,000 orders at scale 1)."""
    (o,) = tables(spark, tables_dir, "order_headers")
    scale = o.count() / gen.PROFILES["bulk"].orders
    return _dataset(spark, tables_dir, "bulk", scale, "generate_bulk_dataset", out_dir, as_of)
