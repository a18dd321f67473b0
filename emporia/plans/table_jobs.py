"""Jobs about tables themselves: typed reads, keys, integrity checks and size reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import keys, quality
from emporia.plans.common import Run, tables
from emporia.schema import SHOP_TABLES, SPECS
from emporia.sources import tables as src


def read_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products table read with its declared schema (fails on a mismatching file)."""
    return src.read_table(spark, src.table_path(tables_dir, "products"), SPECS["products"])


def create_like(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create the (empty) product archive with the products columns if it does not exist."""
    (p,) = tables(spark, tables_dir, "products")
    run = Run(spark, "create_like", out_dir, tables_dir)
    return src.create_like(spark, p, run.path("archived_products"))


def key_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest category key, (1, 1) when empty."""
    (c,) = tables(spark, tables_dir, "categories")
    return src.key_range(c, "category_id")


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and stored megabytes per shop table and in total."""
    return src.load_report(src.load_tables(spark, tables_dir, SHOP_TABLES))


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product keys every incoming product record would get, in upsert_id order."""
    p, up = tables(spark, tables_dir, "products", "product_upserts")
    return keys.assign_ids(up.select("upsert_id"), p, "product_id", ["upsert_id"]).select(
        "upsert_id", "product_id"
    )


def with_subtotal(spark: SparkSession, tables_dir: str) -> DataFrame:
    (i,) = tables(spark, tables_dir, "order_items")
    return quality.with_subtotal(i).select("item_id", "subtotal")


def _shop(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return src.load_tables(spark, tables_dir, SHOP_TABLES)


def check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_columns(_shop(spark, tables_dir))


def check_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_rules(_shop(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(_shop(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_shop(spark, tables_dir))


def integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.integrity_audit(_shop(spark, tables_dir))


# The same results in SQL (DuckDB dialect), used by the tests, for the table jobs with fixed results.
READ_TABLE_SQL = "SELECT product_id, category_id, name, price, stock, sku, created_at FROM products"

CREATE_LIKE_SQL = "SELECT product_id, category_id, name, price, stock, sku, created_at FROM products WHERE FALSE"

KEY_RANGE_SQL = """
SELECT CAST(COALESCE(MIN(category_id), 1) AS BIGINT) AS min_key, CAST(COALESCE(MAX(category_id), 1) AS BIGINT) AS max_key
FROM categories
"""

ASSIGN_IDS_SQL = """
SELECT upsert_id,
       CAST((SELECT COALESCE(MAX(product_id), 0) FROM products) + ROW_NUMBER() OVER (ORDER BY upsert_id) AS BIGINT)
         AS product_id
FROM product_upserts
"""


def integrity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts per table and rule across the six shop tables."""
    return quality.integrity_summary(_shop(spark, tables_dir))
