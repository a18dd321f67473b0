"""Set-based updates and deletes. Each returns the table's next state; callers write it to a new path.

SQL semantics kept on purpose: a row whose condition is NULL is neither updated nor deleted, and
``NOT IN`` against a key list holding a NULL matches nothing. That NULL test is one bounded probe
(it stops at the first NULL) rather than a join against a flag row.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.columns import DEFAULT_AS_OF, ts_ntz, years_before
from emporia.functions.joins import broadcast_if_small, has_rows
from emporia.operators.reports import lines_per_order


class ChangeRefused(RuntimeError):
    """A change would break a rule the schema enforces, so nothing was changed."""


def _holds(cond: Column) -> Column:
    """True only where ``cond`` is true; NULL counts as false, as in a WHERE clause."""
    return F.coalesce(cond, F.lit(False))


def reprice_by_category(
    products: DataFrame,
    categories: DataFrame,
    pattern: str = "%lujo%",
    factor: Decimal = Decimal("1.10"),
) -> DataFrame:
    """Multiply the price of products whose category description matches ``pattern`` (ILIKE).

    The new price is rounded half away from zero to cents; every other product keeps its price.
    """
    matching = categories.filter(F.col("description").ilike(pattern)).select(
        F.col("category_id").alias("_cat")
    ).distinct()
    matching = broadcast_if_small(matching.withColumn("_hit", F.lit(True)))
    joined = products.join(matching, products["category_id"] == matching["_cat"], "left")
    new_price = F.round(F.col("price") * F.lit(factor), 2).cast("decimal(10,2)")
    return joined.select(
        *[
            F.when(_holds(F.col("_hit")), new_price).otherwise(F.col("price")).alias("price")
            if c == "price"
            else F.col(c)
            for c in products.columns
        ]
    )


REPRICE_BY_CATEGORY_SQL = """
SELECT p.product_id,
       CASE WHEN p.category_id IN (SELECT category_id FROM categories WHERE description ILIKE '%lujo%')
            THEN CAST(ROUND(p.price * 1.10, 2) AS DECIMAL(10,2)) ELSE p.price END AS price
FROM products p
"""


def restock(products: DataFrame, below: int = 5, amount: int = 50) -> DataFrame:
    """Add ``amount`` units where stock is strictly below ``below``; NULL stock stays NULL."""
    stock = F.col("stock")
    return products.withColumn(
        "stock", F.when(_holds(stock < below), stock + F.lit(amount)).otherwise(stock)
    )


RESTOCK_SQL = """
SELECT product_id, CASE WHEN stock < 5 THEN stock + 50 ELSE stock END AS stock FROM products
"""


def cancel_stale_orders(orders: DataFrame, as_of: str = DEFAULT_AS_OF, years: int = 1) -> DataFrame:
    """Cancel orders still exactly PENDIENTE placed strictly before ``as_of`` minus ``years`` years."""
    stale = (F.col("status") == "PENDIENTE") & (F.col("ordered_at") < years_before(ts_ntz(as_of), years))
    return orders.withColumn(
        "status", F.when(_holds(stale), F.lit("CANCELADO")).otherwise(F.col("status"))
    )


CANCEL_STALE_ORDERS_SQL = """
SELECT order_id,
       CASE WHEN status = 'PENDIENTE' AND ordered_at < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 1 YEAR
            THEN 'CANCELADO' ELSE status END AS status
FROM order_headers
"""


def deactivate_users_without_orders(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Clear ``is_active`` for users not among the orders' user ids, with NOT IN semantics.

    If any order has a NULL user_id nothing changes. Order user ids are deduplicated map-side
    before the join, so a very active account adds one row, not its order count.
    """
    if has_rows(orders.filter(F.col("user_id").isNull()).select("user_id")):
        return users
    ordered = orders.select(F.col("user_id").alias("_ordered")).distinct()
    joined = users.join(ordered, users["user_id"] == ordered["_ordered"], "left")
    return joined.select(
        *[
            F.when(F.col("_ordered").isNull(), F.lit(False)).otherwise(F.col(c)).alias(c)
            if c == "is_active"
            else F.col(c)
            for c in users.columns
        ]
    )


DEACTIVATE_USERS_WITHOUT_ORDERS_SQL = """
SELECT user_id,
       CASE WHEN user_id NOT IN (SELECT user_id FROM order_headers) THEN FALSE ELSE is_active END AS is_active
FROM users
"""


def recompute_order_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Set every total to the sum of its lines' non-NULL subtotals, or 0.00 without any."""
    sums = lines_per_order(order_items).select(F.col("order_id").alias("_oid"), "lines_total")
    joined = orders.join(sums, orders["order_id"] == sums["_oid"], "left")
    new_total = F.coalesce(F.col("lines_total"), F.lit(0)).cast("decimal(12,2)")
    return joined.select(
        *[new_total.alias(c) if c == "total" else F.col(c) for c in orders.columns]
    )


RECOMPUTE_ORDER_TOTALS_SQL = """
SELECT o.order_id,
       CAST(COALESCE((SELECT SUM(i.subtotal) FROM order_items i WHERE i.order_id = o.order_id), 0)
            AS DECIMAL(12,2)) AS total
FROM order_headers o
"""


def drop_empty_categories(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Delete categories no product refers to, with NOT IN semantics (a NULL category keeps all)."""
    if has_rows(products.filter(F.col("category_id").isNull()).select("category_id")):
        return categories
    used = products.select("category_id").distinct()
    return categories.join(used, "category_id", "left_semi")


DROP_EMPTY_CATEGORIES_SQL = """
SELECT category_id, name FROM categories
WHERE (category_id NOT IN (SELECT category_id FROM products)) IS NOT TRUE
"""


def purge_cancelled_items(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Delete the lines of orders whose status is exactly CANCELADO; totals are left as they are."""
    cancelled = orders.filter(F.col("status") == "CANCELADO").select("order_id").distinct()
    return order_items.join(cancelled, "order_id", "left_anti").select(*order_items.columns)


PURGE_CANCELLED_ITEMS_SQL = """
SELECT item_id, order_id FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = i.order_id AND o.status = 'CANCELADO')
"""


def soft_delete_orders(orders: DataFrame, order_ids: Sequence[int] = (100,)) -> DataFrame:
    """Mark the given orders CANCELADO whatever their status; unknown ids do nothing."""
    chosen = F.col("order_id").isin(*[int(i) for i in order_ids])
    return orders.withColumn(
        "status", F.when(_holds(chosen), F.lit("CANCELADO")).otherwise(F.col("status"))
    )


SOFT_DELETE_ORDERS_SQL = """
SELECT order_id, CASE WHEN order_id IN (100) THEN 'CANCELADO' ELSE status END AS status
FROM order_headers
"""


def archive_products(
    products: DataFrame,
    order_items: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    years: int = 2,
    on_referenced: str = "error",
) -> tuple[DataFrame, DataFrame]:
    """Split products into (remaining, archived): zero stock and created over ``years`` years ago.

    NULL stock or date never qualifies. With ``on_referenced="error"`` a candidate that appears in
    order lines raises :class:`ChangeRefused` before anything is returned; ``"skip"`` keeps such
    candidates in products. Archived and remaining rows together are exactly the input.
    """
    if on_referenced not in ("error", "skip"):
        raise ValueError("on_referenced must be 'error' or 'skip'")
    cutoff = years_before(ts_ntz(as_of), years)
    is_candidate = _holds((F.col("stock") == 0) & (F.col("created_at") < cutoff))
    sold = order_items.select(F.col("product_id").alias("_sold")).distinct()
    sold_candidates = (
        products.filter(is_candidate)
        .select("product_id")
        .join(sold, F.col("product_id") == F.col("_sold"), "left_semi")
        .select(F.col("product_id").alias("_blocked"))
    )
    if on_referenced == "error" and has_rows(sold_candidates):
        raise ChangeRefused("an archive candidate is referenced by order lines")
    flagged = products.join(sold_candidates, F.col("product_id") == F.col("_blocked"), "left")
    move = is_candidate & F.col("_blocked").isNull()
    archived = flagged.filter(move).select(*products.columns)
    remaining = flagged.filter(~move).select(*products.columns)
    return remaining, archived


ARCHIVE_PRODUCTS_SQL = """
SELECT * FROM products p
WHERE p.stock = 0 AND p.created_at < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 2 YEAR
  AND NOT EXISTS (SELECT 1 FROM order_items i WHERE i.product_id = p.product_id)
"""


def delete_orders(
    orders: DataFrame, order_items: DataFrame, payments: DataFrame, where: Column
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete the orders matching ``where`` together with their lines (the cascade).

    A payment names its order without a cascade, so if any chosen order has one the delete is
    refused with :class:`ChangeRefused`. Returns (orders, order_items, deleted) where ``deleted``
    lists ``(table_name, row_key)`` for each removed row.
    """
    chosen_mask = _holds(where)
    chosen = orders.filter(chosen_mask).select("order_id").distinct()
    paid = payments.select("order_id").distinct()
    if has_rows(chosen.join(paid, "order_id", "left_semi")):
        raise ChangeRefused("a chosen order has a payment")
    next_orders = orders.filter(~chosen_mask)
    next_items = order_items.join(chosen, "order_id", "left_anti").select(*order_items.columns)
    deleted = orders.filter(chosen_mask).select(
        F.lit("order_headers").alias("table_name"), F.col("order_id").alias("row_key")
    ).unionByName(
        order_items.join(chosen, "order_id", "left_semi").select(
            F.lit("order_items").alias("table_name"), F.col("item_id").alias("row_key")
        )
    )
    return next_orders, next_items, deleted


DELETE_ORDERS_SQL = """
SELECT 'order_headers' AS table_name, order_id AS row_key FROM order_headers WHERE status = 'CANCELADO'
UNION ALL
SELECT 'order_items', item_id FROM order_items
WHERE order_id IN (SELECT order_id FROM order_headers WHERE status = 'CANCELADO')
"""
