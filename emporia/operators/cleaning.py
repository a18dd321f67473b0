"""Cleaning the shop tables: rows that the schema accepts, and the rest with the reason.

Rows count as if they entered empty tables one by one, parents first and each table by key. A row that
names a rejected parent is therefore rejected too, down to the payments of an unknown user's orders,
while a row whose email, name, sku or order was only held by a rejected row is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.joins import broadcast_if_small
from emporia.operators.quality import check_rules_of, column_rules, with_subtotal
from emporia.schema import AMOUNT_LIMIT, SHOP_TABLES, SPECS, TableSpec
from emporia.session import ensure_checkpoint_dir


def own_fault(spec: TableSpec) -> Column:
    """Why a row breaks the schema whatever else is stored: not_null, too_long or check; else NULL."""
    faults = [F.when(broken, F.lit(rule.partition(":")[0])) for rule, broken in column_rules(spec) + check_rules_of(spec)]
    if spec.name == "order_items":
        faults.append(F.when(F.abs(F.col("quantity") * F.col("unit_price")) >= AMOUNT_LIMIT, F.lit("check")))
    return F.coalesce(*faults)


def with_reasons(rows: DataFrame, spec: TableSpec, accepted: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``reason``, NULL for those that enter the table after its ``accepted`` parents.

    Keys are taken to be unique. Of the rows that share a value of another unique column and have no
    other fault, the one with the smallest key enters.
    """
    rows = rows.withColumn("reason", own_fault(spec))
    for fk in spec.foreign_keys:
        parents = accepted[fk.parent].select(F.col(fk.parent_key).alias("_parent"))
        rows = rows.join(broadcast_if_small(parents), F.col(fk.column) == F.col("_parent"), "left")
        unknown = F.col(fk.column).isNotNull() & F.col("_parent").isNull()
        rows = rows.withColumn("reason", F.coalesce("reason", F.when(unknown, F.lit("foreign_key")))).drop("_parent")
    for column in spec.unique:
        if column != spec.key:
            rows = rows.checkpoint()
            sound = rows.where(F.col("reason").isNull() & F.col(column).isNotNull())
            first = sound.groupBy(F.col(column).alias("_value")).agg(F.min(spec.key).alias("_first"), F.count(F.lit(1)).alias("_n"))
            # Only values that rows share can clash, so the rest need not meet the rows again.
            shared = first.where("_n > 1").drop("_n")
            rows = rows.join(broadcast_if_small(shared), F.col(column) == F.col("_value"), "left")
            late = F.col(spec.key) > F.col("_first")
            rows = rows.withColumn("reason", F.coalesce("reason", F.when(late, F.lit("unique")))).drop("_value", "_first")
    return rows


def clean_shop_tables(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The accepted rows of each shop table, and its rejected rows, whole, with their ``reason``.

    Reasons, the first that applies: not_null, too_long, check, foreign_key, unique. Together they are
    the rows given; stored subtotals are ignored and those of accepted lines computed anew. Cleaning the
    accepted rows again rejects nothing.
    """
    ensure_checkpoint_dir(next(iter(tables.values())).sparkSession)
    accepted: dict[str, DataFrame] = {}
    rejected: dict[str, DataFrame] = {}
    for name in SHOP_TABLES:
        decided = with_reasons(tables[name], SPECS[name], accepted).checkpoint()
        accepted[name] = decided.where("reason is null").drop("reason")
        rejected[name] = decided.where("reason is not null")
    accepted["order_items"] = with_subtotal(accepted["order_items"])
    return accepted, rejected


CLEAN_SHOP_TABLES_SQL = r"""
WITH u0 AS (
  SELECT user_id AS k, email AS v,
    CASE WHEN user_id IS NULL OR name IS NULL OR email IS NULL OR password_hash IS NULL THEN 'not_null'
         WHEN length(name) > 100 OR length(email) > 100 OR length(password_hash) > 255 OR length(country) > 50 THEN 'too_long'
         WHEN NOT regexp_full_match(email, '[a-z0-9._+%-]+@[a-z0-9.-]+[.][a-z]+', 'i') THEN 'check' END AS r
  FROM users),
u AS (SELECT k, CASE WHEN r IS NULL AND k > MIN(k) FILTER (WHERE r IS NULL) OVER (PARTITION BY v) THEN 'unique' ELSE r END AS r FROM u0),
c0 AS (
  SELECT category_id AS k, name AS v,
    CASE WHEN category_id IS NULL OR name IS NULL THEN 'not_null' WHEN length(name) > 50 THEN 'too_long' END AS r
  FROM categories),
c AS (SELECT k, CASE WHEN r IS NULL AND k > MIN(k) FILTER (WHERE r IS NULL) OVER (PARTITION BY v) THEN 'unique' ELSE r END AS r FROM c0),
p0 AS (
  SELECT product_id AS k, sku AS v,
    CASE WHEN product_id IS NULL OR name IS NULL OR price IS NULL OR stock IS NULL OR sku IS NULL THEN 'not_null'
         WHEN length(name) > 150 OR length(sku) > 20 THEN 'too_long'
         WHEN price <= 0 OR stock < 0 THEN 'check'
         WHEN category_id NOT IN (SELECT k FROM c WHERE r IS NULL) THEN 'foreign_key' END AS r
  FROM products),
p AS (SELECT k, CASE WHEN r IS NULL AND k > MIN(k) FILTER (WHERE r IS NULL) OVER (PARTITION BY v) THEN 'unique' ELSE r END AS r FROM p0),
o AS (
  SELECT order_id AS k,
    CASE WHEN order_id IS NULL THEN 'not_null'
         WHEN length(status) > 20 THEN 'too_long'
         WHEN status NOT IN ('PENDIENTE', 'PAGADO', 'ENVIADO', 'ENTREGADO', 'CANCELADO') THEN 'check'
         WHEN user_id NOT IN (SELECT k FROM u WHERE r IS NULL) THEN 'foreign_key' END AS r
  FROM order_headers),
i AS (
  SELECT item_id AS k,
    CASE WHEN item_id IS NULL OR quantity IS NULL OR unit_price IS NULL THEN 'not_null'
         WHEN quantity <= 0 OR abs(quantity * unit_price) >= 10000000000 THEN 'check'
         WHEN order_id NOT IN (SELECT k FROM o WHERE r IS NULL)
           OR product_id NOT IN (SELECT k FROM p WHERE r IS NULL) THEN 'foreign_key' END AS r
  FROM order_items),
y0 AS (
  SELECT payment_id AS k, order_id AS v,
    CASE WHEN payment_id IS NULL OR amount IS NULL THEN 'not_null'
         WHEN length(method) > 50 OR length(external_txn_id) > 100 THEN 'too_long'
         WHEN method NOT IN ('TARJETA', 'PAYPAL', 'TRANSFERENCIA') THEN 'check'
         WHEN order_id NOT IN (SELECT k FROM o WHERE r IS NULL) THEN 'foreign_key' END AS r
  FROM payments),
y AS (
  SELECT k, CASE WHEN r IS NULL AND v IS NOT NULL AND k > MIN(k) FILTER (WHERE r IS NULL) OVER (PARTITION BY v) THEN 'unique' ELSE r END AS r
  FROM y0)
SELECT 'users' AS table_name, k AS row_key, r AS reason FROM u WHERE r IS NOT NULL
UNION ALL SELECT 'categories', k, r FROM c WHERE r IS NOT NULL
UNION ALL SELECT 'products', k, r FROM p WHERE r IS NOT NULL
UNION ALL SELECT 'order_headers', k, r FROM o WHERE r IS NOT NULL
UNION ALL SELECT 'order_items', k, r FROM i WHERE r IS NOT NULL
UNION ALL SELECT 'payments', k, r FROM y WHERE r IS NOT NULL
"""
