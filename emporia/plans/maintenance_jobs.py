"""Maintenance jobs: updates, deletes, archiving, inserts and their combinations.

Each job writes the changed tables' next state to a fresh folder and returns the rows the change
is about, read back from what was written.
"""

from __future__ import annotations

import secrets
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.columns import DEFAULT_AS_OF
from emporia.operators import anonymous, changes, cleaning, customers, inserts, stray_payments
from emporia.plans.common import Run, tables
from emporia.schema import SPECS
from emporia.session import output_dir
from emporia.sources.tables import append_once, create_like, load_tables, reload_tables


def clean_shop_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the rows that the schema accepts and quarantine the rest: one row per rejected row, with the reason.

    All six tables are written with accepted rows only; rejected rows go, whole, to ``<table>_rejected``.
    """
    run = Run(spark, "clean_shop_tables", out_dir, tables_dir)
    accepted, rejected = cleaning.clean_shop_tables(load_tables(spark, tables_dir))
    reports = []
    for name, rows in accepted.items():
        run.write(name, rows)
        quarantined = run.write(f"{name}_rejected", rejected[name])
        reports.append(quarantined.select(F.lit(name).alias("table_name"), F.col(SPECS[name].key).alias("row_key"), "reason"))
    return reduce(DataFrame.unionByName, reports)


def merge_duplicate_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge accounts that share an email address into the oldest one, with their orders."""
    u, o = tables(spark, tables_dir, "users", "order_headers")
    run = Run(spark, "merge_duplicate_users", out_dir, tables_dir)
    merged, next_users, next_orders = customers.merge_duplicate_users(u, o)
    run.write("users", next_users)
    run.write("order_headers", next_orders)
    return run.write("merged_users", merged)


def anonymous_copy(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, secret: str | None = None
) -> DataFrame:
    """Copy all six tables with personal data replaced, for development and tests; returns the copy's users.

    The same ``secret`` gives the same copy; without one each copy is its own. The copy's folder holds
    neither the secret nor a way back to the original.
    """
    copies = anonymous.anonymous_tables(load_tables(spark, tables_dir), secret or secrets.token_hex())
    return reload_tables(copies, out_dir or output_dir(spark, "anonymous_copy"))["users"]


def match_stray_payments(spark: SparkSession, tables_dir: str, out_dir: str | None = None, days: int = 3) -> DataFrame:
    """Find the order of every payment whose order is missing or unknown, and book the payments found.

    Payments that could belong to several orders, or compete for one, go to ``ambiguous_payments`` with
    every order that they fit.
    """
    pay, o = tables(spark, tables_dir, "payments", "order_headers")
    run = Run(spark, "match_stray_payments", out_dir, tables_dir)
    fits = run.write("payment_fits", stray_payments.payment_fits(pay, o, days))
    outcomes = run.write("stray_payments", stray_payments.match_payments(fits))
    run.write("payments", stray_payments.book_matches(pay, outcomes))
    run.write("ambiguous_payments", fits.join(outcomes.where("outcome = 'ambiguous'").select("payment_id"), "payment_id", "left_semi"))
    return outcomes


def reprice_by_category(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raise by 10% the price of products in categories described as 'lujo' (any case)."""
    p, c = tables(spark, tables_dir, "products", "categories")
    run = Run(spark, "reprice_by_category", out_dir, tables_dir)
    return run.write("products", changes.reprice_by_category(p, c)).select("product_id", "price")


def restock(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add 50 units to every product with stock below 5."""
    (p,) = tables(spark, tables_dir, "products")
    run = Run(spark, "restock", out_dir, tables_dir)
    return run.write("products", changes.restock(p)).select("product_id", "stock")


def cancel_stale_orders(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Cancel orders pending for more than a calendar year."""
    (o,) = tables(spark, tables_dir, "order_headers")
    run = Run(spark, "cancel_stale_orders", out_dir, tables_dir)
    return run.write("order_headers", changes.cancel_stale_orders(o, as_of)).select("order_id", "status")


def deactivate_users_without_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clear the active flag of users who never ordered (NOT IN semantics)."""
    u, o = tables(spark, tables_dir, "users", "order_headers")
    run = Run(spark, "deactivate_users_without_orders", out_dir, tables_dir)
    return run.write("users", changes.deactivate_users_without_orders(u, o)).select("user_id", "is_active")


def recompute_order_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set every order total to the sum of its lines."""
    o, i = tables(spark, tables_dir, "order_headers", "order_items")
    run = Run(spark, "recompute_order_totals", out_dir, tables_dir)
    return run.write("order_headers", changes.recompute_order_totals(o, i)).select("order_id", "total")


def drop_empty_categories(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete categories without products (NOT IN semantics)."""
    c, p = tables(spark, tables_dir, "categories", "products")
    run = Run(spark, "drop_empty_categories", out_dir, tables_dir)
    return run.write("categories", changes.drop_empty_categories(c, p)).select("category_id", "name")


def purge_cancelled_items(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete the lines of cancelled orders."""
    i, o = tables(spark, tables_dir, "order_items", "order_headers")
    run = Run(spark, "purge_cancelled_items", out_dir, tables_dir)
    return run.write("order_items", changes.purge_cancelled_items(i, o)).select("item_id", "order_id")


def soft_delete_orders(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, order_ids: tuple[int, ...] = (100,)
) -> DataFrame:
    """Mark the chosen orders cancelled instead of deleting them."""
    (o,) = tables(spark, tables_dir, "order_headers")
    run = Run(spark, "soft_delete_orders", out_dir, tables_dir)
    return run.write("order_headers", changes.soft_delete_orders(o, order_ids)).select("order_id", "status")


def archive_products(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    on_referenced: str = "skip",
    as_of: str = DEFAULT_AS_OF,
    archive_path: str | None = None,
) -> DataFrame:
    """Move old products without stock to the archive; sold ones stay (``skip``) or fail (``error``).

    Give ``archive_path`` to add to an archive that lasts. Returns the products archived by this run.
    """
    p, i = tables(spark, tables_dir, "products", "order_items")
    run = Run(spark, "archive_products", out_dir, tables_dir)
    remaining, archived = changes.archive_products(p, i, as_of, 2, on_referenced)
    archive_path = archive_path or run.path("archived_products")
    create_like(spark, p, archive_path)
    run.write("products", remaining)
    return append_once(spark, archived, run.path("products_archived"), archive_path)


def delete_orders(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, status: str = "CANCELADO"
) -> DataFrame:
    """Delete orders in ``status`` with their lines; refused when one has a payment."""
    o, i, pay = tables(spark, tables_dir, "order_headers", "order_items", "payments")
    run = Run(spark, "delete_orders", out_dir, tables_dir)
    next_orders, next_items, deleted = changes.delete_orders(o, i, pay, F.col("status") == status)
    deleted.write.parquet(run.path("deleted_rows"))
    run.write("order_headers", next_orders)
    run.write("order_items", next_items)
    return spark.read.parquet(run.path("deleted_rows"))


def log_inactive_users(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    log_path: str | None = None,
) -> DataFrame:
    """Append an audit entry for every inactive user to the inactive-user log.

    Give ``log_path`` to go on with a log that lasts. Returns the entries of this run.
    """
    (u,) = tables(spark, tables_dir, "users")
    return _log_inactive(spark, Run(spark, "log_inactive_users", out_dir, tables_dir), u, as_of, log_path)


def _log_inactive(spark: SparkSession, run: Run, users: DataFrame, as_of: str, log_path: str | None) -> DataFrame:
    log_path = log_path or run.path("inactive_user_log")
    log = create_like(spark, spark.createDataFrame([], SPECS["inactive_user_log"].struct), log_path)
    return append_once(spark, inserts.log_inactive_users(log, users, as_of), run.path("inactive_user_log_entries"), log_path)


def backfill_payments(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Add a PAYPAL payment for every unpaid order with a positive total."""
    o, pay = tables(spark, tables_dir, "order_headers", "payments")
    run = Run(spark, "backfill_payments", out_dir, tables_dir)
    added = run.write("payments_added", inserts.backfill_payments(pay, o, as_of))
    run.write("payments", pay.unionByName(added))
    return added.select("order_id", "method", "amount", "paid_at")


# The two categories the maintenance script inserts, in order (name, description).
NEW_CATEGORIES = (
    ("Gaming", "Accesorios y consolas de videojuegos"),
    ("Oficina", "Mobiliario y papelería"),
)


def insert_ignore_categories(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, rows=NEW_CATEGORIES
) -> DataFrame:
    """Insert several categories at once, skipping names that already exist."""
    (c,) = tables(spark, tables_dir, "categories")
    run = Run(spark, "insert_ignore_categories", out_dir, tables_dir)
    given = spark.createDataFrame(
        [(n, d, i + 1) for i, (n, d) in enumerate(rows)],
        "name string, description string, position bigint",
    )
    added = run.write("categories_added", inserts.insert_ignore_categories(c, given))
    run.write("categories", c.unionByName(added))
    return added


def insert_ignore_products(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Insert incoming product records whose sku is new; the first record per sku wins."""
    p, up = tables(spark, tables_dir, "products", "product_upserts")
    run = Run(spark, "insert_ignore_products", out_dir, tables_dir)
    fresh = inserts.insert_ignore_products(p, up, as_of)
    fresh.write.parquet(run.path("products_added"))
    added = spark.read.parquet(run.path("products_added"))
    run.write("products", p.unionByName(added.drop("upsert_id")))
    return added.select("product_id", "upsert_id", "sku", "stock", "created_at")


def pay_pending_orders(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Record a card payment with a random transaction id for the first pending order."""
    o, pay = tables(spark, tables_dir, "order_headers", "payments")
    run = Run(spark, "pay_pending_orders", out_dir, tables_dir)
    added = run.write("payments_added", inserts.pay_pending_orders(pay, o, as_of))
    run.write("payments", pay.unionByName(added))
    return added.select("order_id", "method", "amount", "paid_at", "external_txn_id")


def insert_with_rejects(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Insert product records one by one, quarantining each failing record with its reason."""
    p, c, up = tables(spark, tables_dir, "products", "categories", "product_upserts")
    run = Run(spark, "insert_with_rejects", out_dir, tables_dir)
    outcomes, inserted = inserts.insert_products_with_rejects(p, c, up, as_of)
    outcomes.write.parquet(run.path("outcomes"))
    result = spark.read.parquet(run.path("outcomes"))
    inserted.write.parquet(run.path("products_added"))
    added = spark.read.parquet(run.path("products_added"))
    run.write("products", p.unionByName(added.drop("upsert_id")))
    up.join(result.filter(~F.col("accepted")).select("upsert_id", "reason"), "upsert_id").write.parquet(
        run.path("product_quarantine")
    )
    return result


def guarded_update(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, product_id: int = 1, stock: int = -10
) -> DataFrame:
    """Set a product's stock only if the changed row still passes every products rule."""
    (p,) = tables(spark, tables_dir, "products")
    run = Run(spark, "guarded_update", out_dir, tables_dir)
    updated, violations = inserts.guarded_update(
        p, SPECS["products"], F.col("product_id") == product_id, {"stock": F.lit(stock).cast("int")}
    )
    violations.write.parquet(run.path("violations"))
    if updated is p:
        return p.select("product_id", "stock")
    return run.write("products", updated).select("product_id", "stock")


def append_rows(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Insert the example product (defaults and a new key filled in) and return it with its key."""
    (p,) = tables(spark, tables_dir, "products")
    run = Run(spark, "append_rows", out_dir, tables_dir)
    rows = spark.createDataFrame(
        [(1, "Laptop Gamer Pro", Decimal("25000.00"), 10, "LAP-001", 1)],
        "category_id bigint, name string, price decimal(10,2), stock int, sku string, position bigint",
    )
    _, inserted = inserts.append_rows(p, rows, SPECS["products"], ["position"], as_of)
    added = run.write("products_added", inserted)
    run.write("products", p.unionByName(added))
    return added


def settle_orders(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Recompute every order total, then pay (PAYPAL) each positive unpaid order."""
    o, i, pay = tables(spark, tables_dir, "order_headers", "order_items", "payments")
    run = Run(spark, "settle_orders", out_dir, tables_dir)
    settled = run.write("order_headers", changes.recompute_order_totals(o, i))
    added = run.write("payments_added", inserts.new_payments(settled, pay, as_of, "PAYPAL"))
    run.write("payments", pay.unionByName(added))
    return added.select("order_id", "method", "amount", "paid_at")


def cancel_stale_and_purge(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Cancel stale pending orders, then delete the lines of every cancelled order."""
    o, i = tables(spark, tables_dir, "order_headers", "order_items")
    run = Run(spark, "cancel_stale_and_purge", out_dir, tables_dir)
    next_orders = run.write("order_headers", changes.cancel_stale_orders(o, as_of))
    run.write("order_items", changes.purge_cancelled_items(i, next_orders))
    return next_orders.select("order_id", "status")


def deactivate_and_log_inactive(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    log_path: str | None = None,
) -> DataFrame:
    """Deactivate users who never ordered, then log every inactive user."""
    u, o = tables(spark, tables_dir, "users", "order_headers")
    run = Run(spark, "deactivate_and_log_inactive", out_dir, tables_dir)
    next_users = run.write("users", changes.deactivate_users_without_orders(u, o))
    return _log_inactive(spark, run, next_users, as_of, log_path)


# The same results in SQL (DuckDB dialect), used by the tests, for the combined jobs' results.
APPEND_ROWS_SQL = """
SELECT CAST((SELECT COALESCE(MAX(product_id), 0) FROM products) + 1 AS BIGINT) AS product_id,
       CAST(1 AS BIGINT) AS category_id, 'Laptop Gamer Pro' AS name, CAST(25000.00 AS DECIMAL(10,2)) AS price,
       CAST(10 AS INTEGER) AS stock, 'LAP-001' AS sku, TIMESTAMP '2027-01-01 00:00:00' AS created_at
"""

SETTLE_ORDERS_SQL = """
WITH settled AS (
  SELECT o.order_id,
         CAST(COALESCE((SELECT SUM(i.subtotal) FROM order_items i WHERE i.order_id = o.order_id), 0)
              AS DECIMAL(12,2)) AS total
  FROM order_headers o)
SELECT order_id, 'PAYPAL' AS method, total AS amount, TIMESTAMP '2027-01-01 00:00:00' AS paid_at
FROM settled s
WHERE total > 0 AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = s.order_id)
"""

CANCEL_STALE_AND_PURGE_SQL = """
SELECT order_id,
       CASE WHEN status = 'PENDIENTE' AND ordered_at < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 1 YEAR
            THEN 'CANCELADO' ELSE status END AS status
FROM order_headers
"""

DEACTIVATE_AND_LOG_INACTIVE_SQL = """
WITH next_users AS (
  SELECT user_id,
         CASE WHEN user_id NOT IN (SELECT user_id FROM order_headers) THEN FALSE ELSE is_active END AS is_active
  FROM users)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY user_id) AS BIGINT) AS log_id, user_id,
       TIMESTAMP '2027-01-01 00:00:00' AS reported_at
FROM next_users WHERE is_active = FALSE
"""
