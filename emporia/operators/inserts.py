"""Inserts: audit entries, payments, insert-or-ignore, keyed appends and row-by-row rejects.

New keys always continue from the target's current largest key, numbered by :mod:`keys` without
any single-task window. Rule checks reuse the table specs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.columns import DEFAULT_AS_OF, ts_ntz
from emporia.functions.joins import broadcast_if_small, has_rows
from emporia.operators.changes import ChangeRefused
from emporia.operators.keys import assign_ids, number_rows
from emporia.schema import SPECS, TableSpec


def conform(rows: DataFrame, spec: TableSpec, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cast ``rows`` to the declared columns of ``spec`` and fill omitted columns with defaults.

    Only columns missing from ``rows`` take defaults (timestamps ``as_of``, flags true, stock 0,
    status PENDIENTE, total 0.00); an explicit NULL stays NULL. Extra columns are kept at the end.
    """
    now = ts_ntz(as_of)
    cols = []
    for c in spec.columns:
        if c.name in rows.columns:
            cols.append(F.col(c.name).cast(spec.struct[c.name].dataType).alias(c.name))
        elif c.name in spec.defaults:
            cols.append(spec.defaults[c.name](now).cast(spec.struct[c.name].dataType).alias(c.name))
        else:
            cols.append(F.lit(None).cast(spec.struct[c.name].dataType).alias(c.name))
    extra = [F.col(c) for c in rows.columns if c not in spec.names]
    return rows.select(*cols, *extra)


def append_rows(
    target: DataFrame,
    rows: DataFrame,
    spec: TableSpec,
    order_by: Sequence[str | Column],
    as_of: str = DEFAULT_AS_OF,
) -> tuple[DataFrame, DataFrame]:
    """Insert ``rows`` into ``target`` with defaults and new keys in ``order_by`` order.

    Returns (next table, inserted rows with their keys).
    """
    keyed = assign_ids(rows.drop(spec.key), target, spec.key, order_by)
    inserted = conform(keyed, spec, as_of).select(*spec.names)
    return target.select(*spec.names).unionByName(inserted), inserted


def log_inactive_users(log: DataFrame, users: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Audit entries for users whose flag is exactly false, numbered in user_id order after the log.

    Returns the new entries; a rerun logs the same users again.
    """
    inactive = users.filter(F.col("is_active") == F.lit(False)).select("user_id")
    entries = assign_ids(inactive, log, "log_id", ["user_id"])
    return entries.select("log_id", "user_id", ts_ntz(as_of).alias("reported_at"))


LOG_INACTIVE_USERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY user_id) AS BIGINT) AS log_id, user_id,
       TIMESTAMP '2027-01-01 00:00:00' AS reported_at
FROM users WHERE is_active = FALSE
"""


def new_payments(
    orders: DataFrame,
    payments: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    method: str = "PAYPAL",
) -> DataFrame:
    """One payment for every order with a positive total that no payment names yet.

    Payment ids continue after the largest payment_id, in order_id order.
    """
    paid = payments.select("order_id").distinct()
    unpaid = orders.filter(F.col("total") > 0).join(paid, "order_id", "left_anti")
    fresh = unpaid.select(
        "order_id",
        F.lit(method).alias("method"),
        F.col("total").alias("amount"),
        ts_ntz(as_of).alias("paid_at"),
        F.lit(None).cast("string").alias("external_txn_id"),
    )
    keyed = assign_ids(fresh, payments, "payment_id", ["order_id"])
    return keyed.select(*SPECS["payments"].names)


def backfill_payments(
    payments: DataFrame, orders: DataFrame, as_of: str = DEFAULT_AS_OF, method: str = "PAYPAL"
) -> DataFrame:
    """Payments to add for unpaid orders with a positive total, whatever their status."""
    return new_payments(orders, payments, as_of, method)


BACKFILL_PAYMENTS_SQL = """
SELECT order_id, 'PAYPAL' AS method, total AS amount, TIMESTAMP '2027-01-01 00:00:00' AS paid_at
FROM order_headers o
WHERE total > 0 AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.order_id)
"""


def insert_ignore(
    target: DataFrame, rows: DataFrame, unique: str, order_by: str
) -> DataFrame:
    """Rows of ``rows`` to insert under ON CONFLICT DO NOTHING on column ``unique``.

    A row is skipped when its value equals an existing one exactly or an earlier row's (by
    ``order_by``). The first-row-per-value filter is an aggregation, reduced map-side.
    """
    firsts = rows.groupBy(unique).agg(F.min(order_by).alias("_first"))
    existing = target.select(unique).filter(F.col(unique).isNotNull()).distinct()
    kept = rows.join(firsts, unique, "left").filter(
        F.col("_first").isNull() | (F.col(order_by) == F.col("_first"))
    )
    return kept.join(existing, unique, "left_anti").drop("_first")


def insert_ignore_categories(
    categories: DataFrame, rows: DataFrame, order_by: str = "position"
) -> DataFrame:
    """New categories from ``rows`` (name, description, ``order_by``), skipping known names."""
    fresh = insert_ignore(categories, rows, "name", order_by)
    keyed = assign_ids(fresh, categories, "category_id", [order_by])
    return keyed.select("category_id", "name", "description", F.lit(True).alias("is_active"))


INSERT_IGNORE_CATEGORIES_SQL = """
WITH r(name, description, pos) AS (VALUES
  ('Gaming', 'Accesorios y consolas de videojuegos', 1), ('Oficina', 'Mobiliario y papelería', 2)),
kept AS (SELECT * FROM r WHERE name NOT IN (SELECT name FROM categories WHERE name IS NOT NULL))
SELECT CAST((SELECT COALESCE(MAX(category_id), 0) FROM categories)
            + ROW_NUMBER() OVER (ORDER BY pos) AS BIGINT) AS category_id,
       name, description, TRUE AS is_active
FROM kept
"""


def insert_ignore_products(
    products: DataFrame, records: DataFrame, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Products to insert from incoming records whose sku is new; the first record per sku wins.

    Records are taken in upsert_id order and inserted as given (no rule checks); keys continue
    after the largest product_id. The result keeps ``upsert_id`` beside the product columns.
    """
    fresh = insert_ignore(products, records, "sku", "upsert_id")
    keyed = assign_ids(fresh, products, "product_id", ["upsert_id"])
    return keyed.select(
        "product_id",
        "category_id",
        "name",
        "price",
        "stock",
        "sku",
        ts_ntz(as_of).alias("created_at"),
        "upsert_id",
    )


INSERT_IGNORE_PRODUCTS_SQL = """
WITH firsts AS (SELECT sku, MIN(upsert_id) AS f FROM product_upserts GROUP BY sku),
kept AS (
  SELECT u.* FROM product_upserts u JOIN firsts ON u.upsert_id = firsts.f
  WHERE u.sku NOT IN (SELECT sku FROM products WHERE sku IS NOT NULL))
SELECT CAST((SELECT COALESCE(MAX(product_id), 0) FROM products)
            + ROW_NUMBER() OVER (ORDER BY upsert_id) AS BIGINT) AS product_id,
       upsert_id, sku, stock, TIMESTAMP '2027-01-01 00:00:00' AS created_at
FROM kept
"""


def pay_pending_orders(
    payments: DataFrame, orders: DataFrame, as_of: str = DEFAULT_AS_OF, limit: int = 1
) -> DataFrame:
    """A TARJETA payment with a random ``TXN-<32 hex>`` id for the first ``limit`` pending orders.

    Candidates are exactly PENDIENTE with a positive total, smallest order_id first (a top-k pick,
    limited by design). If a chosen order already has a payment, :class:`ChangeRefused` is raised.
    """
    chosen = (
        orders.filter((F.col("status") == "PENDIENTE") & (F.col("total") > 0))
        .orderBy("order_id")
        .limit(limit)
        .select("order_id", "total")
    )
    if has_rows(chosen.join(payments.select("order_id").distinct(), "order_id", "left_semi")):
        raise ChangeRefused("a chosen order already has a payment")
    fresh = chosen.select(
        "order_id",
        F.lit("TARJETA").alias("method"),
        F.col("total").alias("amount"),
        ts_ntz(as_of).alias("paid_at"),
        F.concat(F.lit("TXN-"), F.md5(F.expr("uuid()"))).alias("external_txn_id"),
    )
    keyed = assign_ids(fresh, payments, "payment_id", ["order_id"])
    return keyed.select(*SPECS["payments"].names)


def rejection_reason(spec: TableSpec, known_parents: dict[str, Column]) -> Column:
    """First failed rule of an incoming row of ``spec``'s table, or NULL when all pass.

    Order: not_null (required columns other than the key), too_long, check, foreign_key. The
    surrogate key is assigned on insert, and uniqueness depends on other rows, so both are left out.
    ``known_parents`` maps a foreign key column to a boolean Column telling whether its parent exists.
    """
    required = [c for c in spec.required if c != spec.key]
    limited = [(c, n) for c, n in spec.limited]
    checks = [fn(F.col(c)) for _, (c, fn) in spec.checks.items()]
    reason = F.when(F.lit(False), F.lit(None).cast("string"))
    if required:
        reason = reason.when(F.greatest(*[F.col(c).isNull() for c in required]) if len(required) > 1 else F.col(required[0]).isNull(), F.lit("not_null"))
    if limited:
        too_long = [F.coalesce(F.char_length(F.col(c)) > n, F.lit(False)) for c, n in limited]
        reason = reason.when(F.greatest(*too_long) if len(too_long) > 1 else too_long[0], F.lit("too_long"))
    if checks:
        failed = [~F.coalesce(c, F.lit(True)) for c in checks]
        reason = reason.when(F.greatest(*failed) if len(failed) > 1 else failed[0], F.lit("check"))
    for column, known in known_parents.items():
        reason = reason.when(F.col(column).isNotNull() & ~known, F.lit("foreign_key"))
    return reason


def insert_with_rejects(
    target: DataFrame,
    rows: DataFrame,
    spec: TableSpec,
    order_by: str,
    parents: dict[str, DataFrame] | None = None,
    as_of: str = DEFAULT_AS_OF,
) -> tuple[DataFrame, DataFrame]:
    """Try incoming rows one by one in ``order_by`` order, keeping each failure aside with its reason.

    A row is rejected with the first reason that applies (not_null, too_long, check, foreign_key,
    unique); ``unique`` means its value of the table's unique column equals an existing row's or an
    earlier accepted row's. ``parents`` gives the parent table of each foreign key column. Since the
    other reasons do not depend on earlier rows, serial order reduces to: the first rule-passing row
    per unique value is accepted unless the value already exists.

    Returns (outcomes, inserted rows): outcomes hold ``order_by``, accepted, reason and the new key
    (NULL when rejected); inserted rows are conformed to the spec, keyed after the target's largest
    key in ``order_by`` order, and keep ``order_by``.
    """
    known_cols: dict[str, Column] = {}
    tagged = rows
    for fk in spec.foreign_keys:
        if parents and fk.column in parents:
            ids = broadcast_if_small(
                parents[fk.column].select(F.col(fk.parent_key).alias(f"_pk_{fk.column}")).distinct()
            )
            tagged = tagged.join(ids, tagged[fk.column] == ids[f"_pk_{fk.column}"], "left")
            known_cols[fk.column] = F.col(f"_pk_{fk.column}").isNotNull()
    tagged = tagged.withColumn("reason", rejection_reason(spec, known_cols)).drop(
        *[f"_pk_{c}" for c in known_cols]
    )
    unique = [c for c in spec.unique if c != spec.key]
    if unique:
        col = unique[0]
        firsts = tagged.filter(F.col("reason").isNull()).groupBy(col).agg(F.min(order_by).alias("_first"))
        existing = target.select(F.col(col).alias("_existing")).filter(F.col("_existing").isNotNull()).distinct()
        tagged = (
            tagged.join(firsts, col, "left")
            .join(existing, F.col(col) == F.col("_existing"), "left")
            .withColumn(
                "reason",
                F.when(F.col("reason").isNotNull(), F.col("reason")).when(
                    (F.col(order_by) != F.col("_first")) | F.col("_existing").isNotNull(), F.lit("unique")
                ),
            )
            .drop("_first", "_existing")
        )
    accepted = tagged.filter(F.col("reason").isNull()).drop("reason")
    keyed = assign_ids(accepted.drop(spec.key) if spec.key in accepted.columns else accepted, target, spec.key, [order_by])
    inserted = conform(keyed, spec, as_of).select(*spec.names, order_by)
    outcomes = tagged.join(inserted.select(order_by, spec.key), order_by, "left").select(
        order_by, F.col("reason").isNull().alias("accepted"), "reason", spec.key
    )
    return outcomes, inserted


def insert_products_with_rejects(
    products: DataFrame,
    categories: DataFrame,
    records: DataFrame,
    as_of: str = DEFAULT_AS_OF,
) -> tuple[DataFrame, DataFrame]:
    """Incoming product records tried one by one in upsert_id order; see :func:`insert_with_rejects`.

    Inserted products get ``created_at = as_of`` whatever the record holds.
    """
    rows = records.drop("created_at") if "created_at" in records.columns else records
    return insert_with_rejects(products, rows, SPECS["products"], "upsert_id", {"category_id": categories}, as_of)


INSERT_WITH_REJECTS_SQL = """
WITH t AS (
  SELECT u.*,
    CASE WHEN u.sku IS NULL OR u.name IS NULL OR u.price IS NULL OR u.stock IS NULL THEN 'not_null'
         WHEN length(u.name) > 150 OR length(u.sku) > 20 THEN 'too_long'
         WHEN u.price <= 0 OR u.stock < 0 THEN 'check'
         WHEN u.category_id IS NOT NULL
              AND u.category_id NOT IN (SELECT category_id FROM categories) THEN 'foreign_key'
    END AS r0
  FROM product_upserts u),
f AS (SELECT sku, MIN(upsert_id) AS first_id FROM t WHERE r0 IS NULL GROUP BY sku),
d AS (
  SELECT t.upsert_id,
    CASE WHEN r0 IS NOT NULL THEN r0
         WHEN t.upsert_id <> f.first_id OR t.sku IN (SELECT sku FROM products WHERE sku IS NOT NULL)
         THEN 'unique' END AS reason
  FROM t LEFT JOIN f ON t.sku = f.sku)
SELECT upsert_id, reason IS NULL AS accepted, reason,
  CASE WHEN reason IS NULL THEN CAST((SELECT COALESCE(MAX(product_id), 0) FROM products)
       + ROW_NUMBER() OVER (PARTITION BY reason IS NULL ORDER BY upsert_id) AS BIGINT) END AS product_id
FROM d
"""


def guarded_update(
    df: DataFrame, spec: TableSpec, where: Column, assignments: dict[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Apply ``assignments`` to rows matching ``where`` only if every changed row passes the rules.

    Rules (NOT NULL, lengths, CHECKs) are checked on the changed rows only. Returns
    (next table, violations); with any violation the table comes back unchanged.
    """
    from emporia.operators.quality import _tagged, check_rules_of, column_rules

    chosen = F.coalesce(where, F.lit(False))
    changed = df.filter(chosen).select(*[assignments.get(c, F.col(c)).alias(c) for c in df.columns])
    violations = _tagged(changed, spec, column_rules(spec) + check_rules_of(spec))
    if has_rows(violations):
        return df, violations
    updated = df.select(
        *[
            F.when(chosen, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
            for c in df.columns
        ]
    )
    return updated, violations


GUARDED_UPDATE_SQL = """
WITH changed AS (SELECT product_id, name, price, -10 AS stock, sku FROM products WHERE product_id = 1),
bad AS (SELECT 1 FROM changed
        WHERE name IS NULL OR price IS NULL OR stock IS NULL OR sku IS NULL
           OR length(name) > 150 OR length(sku) > 20 OR price <= 0 OR stock < 0)
SELECT product_id,
       CASE WHEN product_id = 1 AND NOT EXISTS (SELECT 1 FROM bad) THEN -10 ELSE stock END AS stock
FROM products
"""


__all__ = [
    "append_rows",
    "backfill_payments",
    "conform",
    "guarded_update",
    "insert_ignore",
    "insert_ignore_categories",
    "insert_ignore_products",
    "insert_products_with_rejects",
    "insert_with_rejects",
    "log_inactive_users",
    "new_payments",
    "number_rows",
    "pay_pending_orders",
]
