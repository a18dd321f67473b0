"""Report jobs over stored shop tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emporia.functions.columns import DEFAULT_AS_OF
from emporia.operators import baskets, customers, demand, reports
from emporia.plans.common import Run, tables


def category_sales(spark: SparkSession, tables_dir: str, min_total: float = 5000) -> DataFrame:
    """Sales per category name above 5,000, cancelled orders included."""
    c, p, i = tables(spark, tables_dir, "categories", "products", "order_items")
    return reports.category_sales(c, p, i, min_total)


def sales_detail(spark: SparkSession, tables_dir: str, status: str = "ENTREGADO", limit: int = 10) -> DataFrame:
    """The first ten delivered lines with customer, product and category names."""
    o, u, i, p, c = tables(spark, tables_dir, "order_headers", "users", "order_items", "products", "categories")
    return reports.sales_detail(o, u, i, p, c, status, limit)


def sales_detail_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every delivered line with names, written as a table for downstream reporting."""
    o, u, i, p, c = tables(spark, tables_dir, "order_headers", "users", "order_items", "products", "categories")
    run = Run(spark, "sales_detail_export", out_dir, tables_dir)
    return run.write("sales_detail", reports.delivered_lines(o, u, i, p, c))


def above_category_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    (p,) = tables(spark, tables_dir, "products")
    return reports.above_category_average(p)


def latest_order_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    (o,) = tables(spark, tables_dir, "order_headers")
    return reports.latest_order_per_user(o)


def users_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    u, o = tables(spark, tables_dir, "users", "order_headers")
    return reports.users_without_orders(u, o)


def vip_customers(
    spark: SparkSession, tables_dir: str, statuses: Sequence[str] = ("PAGADO", "ENTREGADO"), min_avg: float = 500
) -> DataFrame:
    o, u = tables(spark, tables_dir, "order_headers", "users")
    return reports.vip_customers(o, u, statuses, min_avg)


def price_tiers(spark: SparkSession, tables_dir: str, low: float = 50, high: float = 200) -> DataFrame:
    (p,) = tables(spark, tables_dir, "products")
    return reports.price_tiers(p, low, high)


def orders_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    (o,) = tables(spark, tables_dir, "order_headers")
    return reports.orders_by_weekday(o)


def users_by_email_domain(
    spark: SparkSession, tables_dir: str, domains: Sequence[str] = ("gmail.com", "hotmail.com")
) -> DataFrame:
    (u,) = tables(spark, tables_dir, "users")
    return reports.users_by_email_domain(u, domains)


def top_products_per_category(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    p, c = tables(spark, tables_dir, "products", "categories")
    return reports.top_products_per_category(p, c, k)


def order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    (o,) = tables(spark, tables_dir, "order_headers")
    return reports.order_count(o)


def order_total_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    o, i = tables(spark, tables_dir, "order_headers", "order_items")
    return reports.order_total_mismatches(o, i)


def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments that do not reconcile with their order, one row per payment and issue."""
    pay, o = tables(spark, tables_dir, "payments", "order_headers")
    return reports.payment_reconciliation(pay, o)


def monthly_sales(
    spark: SparkSession, tables_dir: str, statuses: Sequence[str] = ("PAGADO", "ENVIADO", "ENTREGADO")
) -> DataFrame:
    """Orders and line revenue per month for paid, shipped and delivered orders."""
    o, i = tables(spark, tables_dir, "order_headers", "order_items")
    return reports.monthly_sales(o, i, statuses)


def products_bought_together(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every two products ever ordered together, with the shared orders and how far they exceed chance."""
    i, o, p = tables(spark, tables_dir, "order_items", "order_headers", "products")
    run = Run(spark, "products_bought_together", out_dir, tables_dir)
    return run.write("product_pairs", baskets.products_bought_together(i, o, p))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers order again in later months, by the month of their first order."""
    (o,) = tables(spark, tables_dir, "order_headers")
    return customers.customer_retention(o)


def forecast_demand(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Units of every product that customers will order this month, with forecasts of the past year as proof."""
    i, o, p = tables(spark, tables_dir, "order_items", "order_headers", "products")
    return demand.forecast_demand(i, o, p, as_of)
