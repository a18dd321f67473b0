"""Schema rules checked per table rather than per row.

Every check returns one ``(table_name, rule, row_key)`` row per violating row and rule, where
``row_key`` is the row's first column. Column and CHECK rules are evaluated in a single scan per
table (an array of failed rule names, exploded); uniqueness and foreign keys are aggregations and
hash joins on the key. Keys and violations are dealt out by the number of rows checked, so that what
a task holds does not grow with the tables, even where most rows break a rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.joins import BROADCAST_MAX_ROWS, dealt_by
from emporia.schema import SPECS, TableSpec

RESULT_COLUMNS = ("table_name", "rule", "row_key")


def with_subtotal(order_items: DataFrame) -> DataFrame:
    """Recompute ``subtotal = quantity * unit_price`` exactly, as decimal(12,2); NULL if either is."""
    return order_items.withColumn(
        "subtotal", (F.col("quantity") * F.col("unit_price")).cast("decimal(12,2)")
    )


WITH_SUBTOTAL_SQL = """
SELECT item_id, CAST(quantity * unit_price AS DECIMAL(12,2)) AS subtotal FROM order_items
"""


def _tagged(df: DataFrame, spec: TableSpec, rules: list[tuple[str, Column]]) -> DataFrame | None:
    if not rules:
        return None
    failed = F.filter(F.array(*[F.when(v, F.lit(r)) for r, v in rules]), lambda x: x.isNotNull())
    return df.select(
        F.lit(spec.name).alias("table_name"),
        F.explode(failed).alias("rule"),
        F.col(spec.key).cast("bigint").alias("row_key"),
    )


def column_rules(spec: TableSpec) -> list[tuple[str, Column]]:
    """NOT NULL and length rules of a table as (rule name, violation) pairs."""
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in spec.required]
    rules += [(f"too_long:{c}", F.char_length(F.col(c)) > n) for c, n in spec.limited]
    return rules


def check_rules_of(spec: TableSpec) -> list[tuple[str, Column]]:
    """CHECK rules of a table as (rule name, violation) pairs; a NULL value passes."""
    return [(r, ~F.coalesce(fn(F.col(c)), F.lit(True))) for r, (c, fn) in spec.checks.items()]


def _union(parts: list[DataFrame | None], spark_df: DataFrame) -> DataFrame:
    parts = [p for p in parts if p is not None]
    if not parts:
        return spark_df.sparkSession.createDataFrame(
            [], "table_name string, rule string, row_key bigint"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    return {name: df.count() for name, df in tables.items()}


def _different(parts: list[DataFrame | None], tables: dict[str, DataFrame], counts: dict[str, int]) -> DataFrame:
    """The violations in ``parts``, each once. Any row may break a rule, so the rows checked decide the tasks."""
    found = _union(parts, next(iter(tables.values())))
    return dealt_by(found, "row_key", sum(counts.values())).distinct()


def check_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs in required columns (``not_null:<col>``) and over-long strings (``too_long:<col>``)."""
    parts = [_tagged(df, SPECS[n], column_rules(SPECS[n])) for n, df in tables.items()]
    return _different(parts, tables, _row_counts(tables))


def check_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking a CHECK rule: email format, price > 0, stock >= 0, status, quantity > 0, method."""
    parts = [_tagged(df, SPECS[n], check_rules_of(SPECS[n])) for n, df in tables.items()]
    return _different(parts, tables, _row_counts(tables))


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row whose primary or unique key value occurs more than once (exact; NULLs never collide)."""
    counts = _row_counts(tables)
    return _different(_unique_parts(tables, counts), tables, counts)


def _unique_parts(tables: dict[str, DataFrame], counts: dict[str, int]) -> list[DataFrame | None]:
    parts: list[DataFrame | None] = []
    for name, df in tables.items():
        spec = SPECS[name]
        for col in spec.unique:
            present = df.filter(F.col(col).isNotNull())
            sizes = dealt_by(present, col, counts[name]).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
            found = sizes.filter(F.col("_n") > 1).select(col)
            # A repeated key is its rows' row_key already. For other values a task holds those that repeat.
            if col != spec.key:
                found = present.join(found.hint("shuffle_hash"), col, "left_semi")
            parts.append(
                found.select(
                    F.lit(name).alias("table_name"),
                    F.lit(f"unique:{col}").alias("rule"),
                    F.col(spec.key).cast("bigint").alias("row_key"),
                )
            )
    return parts


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-NULL foreign key names no parent row (``foreign_key:<col>``)."""
    counts = _row_counts(tables)
    return _different(_fk_parts(tables, counts), tables, counts)


def _fk_parts(tables: dict[str, DataFrame], counts: dict[str, int]) -> list[DataFrame | None]:
    parts: list[DataFrame | None] = []
    for name, df in tables.items():
        spec = SPECS[name]
        for fk in spec.foreign_keys:
            if fk.parent not in tables:
                continue
            parents = tables[fk.parent].select(F.col(fk.parent_key).alias(fk.column))
            if counts[fk.parent] <= BROADCAST_MAX_ROWS:
                parents = F.broadcast(parents)
            else:  # a task holds its parent keys only, however many rows name one of them
                parents = dealt_by(parents, fk.column, counts[fk.parent]).hint("shuffle_hash")
            parts.append(
                df.filter(F.col(fk.column).isNotNull())
                .join(parents, fk.column, "left_anti")
                .select(
                    F.lit(name).alias("table_name"),
                    F.lit(f"foreign_key:{fk.column}").alias("rule"),
                    F.col(spec.key).cast("bigint").alias("row_key"),
                )
            )
    return parts


def check_generated(order_items: DataFrame) -> DataFrame:
    """Lines whose stored subtotal differs from quantity times unit price (NULL vs value differs).

    The product is compared in full, also where it is too large for a subtotal.
    """
    expected = F.col("quantity") * F.col("unit_price")
    return order_items.filter(~F.col("subtotal").eqNullSafe(expected)).select(
        F.lit("order_items").alias("table_name"),
        F.lit("generated:subtotal").alias("rule"),
        F.col("item_id").cast("bigint").alias("row_key"),
    )


def column_changes(before: DataFrame, after: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """What replacing table ``name`` changed: one row per column with loaded_rows, null_values, changed_values.

    Rows are matched by their first column; two NULLs are equal, and rows without a match are not changed.
    """
    old = before.select(F.col(columns[0]).alias("_key"), F.struct(*columns).alias("_old"))
    rows = after.join(old, F.col(columns[0]) == F.col("_key"), "left")
    number = lambda found: F.count(F.when(found, 1))
    changed = lambda c: F.col("_old").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_old.{c}"))
    counts = rows.agg(
        F.count(F.lit(1)).alias("loaded_rows"),
        *[number(F.col(c).isNull()).alias(f"nulls_{c}") for c in columns],
        *[number(changed(c)).alias(f"changed_{c}") for c in columns],
    )
    per_column = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"nulls_{c}").alias("null_values"), F.col(f"changed_{c}").alias("changed_values"))
        for c in columns
    ]
    counts = counts.select("loaded_rows", F.explode(F.array(*per_column)).alias("c"))
    return counts.select(F.lit(name).alias("table_name"), "c.column_name", "loaded_rows", "c.null_values", "c.changed_values")


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Every schema rule violation across the shop tables, one row per violating row and rule.

    Column and CHECK rules share one scan per table; the result is a set.
    """
    parts: list[DataFrame | None] = []
    for name, df in tables.items():
        spec = SPECS[name]
        parts.append(_tagged(df, spec, column_rules(spec) + check_rules_of(spec)))
    counts = _row_counts(tables)
    parts += _unique_parts(tables, counts)
    parts += _fk_parts(tables, counts)
    if "order_items" in tables:
        parts.append(check_generated(tables["order_items"]))
    return _different(parts, tables, counts)


# The same results in SQL (DuckDB dialect), used by the tests, for the checks, written out from the same specs.
def _sql_union(selects: list[str]) -> str:
    return "\nUNION\n".join(selects)


def _columns_sql() -> str:
    out = []
    for name in ("users", "categories", "products", "order_headers", "order_items", "payments"):
        spec = SPECS[name]
        for c in spec.required:
            out.append(f"SELECT '{name}' AS table_name, 'not_null:{c}' AS rule, {spec.key} AS row_key FROM {name} WHERE {c} IS NULL")
        for c, n in spec.limited:
            out.append(f"SELECT '{name}', 'too_long:{c}', {spec.key} FROM {name} WHERE length({c}) > {n}")
    return _sql_union(out)


_RULES_SQL_PARTS = [
    "SELECT 'users' AS table_name, 'check:email' AS rule, user_id AS row_key FROM users "
    "WHERE NOT COALESCE(regexp_matches(email, '^[A-Za-z0-9._+%-]+@[A-Za-z0-9.-]+[.][A-Za-z]+$', 'i'), TRUE)",
    "SELECT 'products', 'check:price', product_id FROM products WHERE price <= 0",
    "SELECT 'products', 'check:stock', product_id FROM products WHERE stock < 0",
    "SELECT 'order_headers', 'check:status', order_id FROM order_headers "
    "WHERE status NOT IN ('PENDIENTE', 'PAGADO', 'ENVIADO', 'ENTREGADO', 'CANCELADO')",
    "SELECT 'order_items', 'check:quantity', item_id FROM order_items WHERE quantity <= 0",
    "SELECT 'payments', 'check:method', payment_id FROM payments "
    "WHERE method NOT IN ('TARJETA', 'PAYPAL', 'TRANSFERENCIA')",
]


def _unique_sql() -> str:
    out = []
    for name in ("users", "categories", "products", "order_headers", "order_items", "payments"):
        spec = SPECS[name]
        for c in spec.unique:
            out.append(
                f"SELECT '{name}' AS table_name, 'unique:{c}' AS rule, {spec.key} AS row_key FROM {name} "
                f"WHERE {c} IN (SELECT {c} FROM {name} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1)"
            )
    return _sql_union(out)


def _fk_sql() -> str:
    out = []
    for name in ("users", "categories", "products", "order_headers", "order_items", "payments"):
        spec = SPECS[name]
        for fk in spec.foreign_keys:
            out.append(
                f"SELECT '{name}' AS table_name, 'foreign_key:{fk.column}' AS rule, {spec.key} AS row_key "
                f"FROM {name} c WHERE {fk.column} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_key} = c.{fk.column})"
            )
    return _sql_union(out)


CHECK_COLUMNS_SQL = _columns_sql()
CHECK_RULES_SQL = _sql_union(_RULES_SQL_PARTS)
CHECK_UNIQUE_SQL = _unique_sql()
CHECK_FOREIGN_KEYS_SQL = _fk_sql()
INTEGRITY_AUDIT_SQL = _sql_union(
    [
        CHECK_COLUMNS_SQL,
        CHECK_RULES_SQL,
        CHECK_UNIQUE_SQL,
        CHECK_FOREIGN_KEYS_SQL,
        "SELECT 'order_items', 'generated:subtotal', item_id FROM order_items "
        "WHERE subtotal IS DISTINCT FROM quantity * unit_price",
    ]
)


def integrity_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Number of violating rows per table and rule, from :func:`integrity_audit`."""
    return integrity_audit(tables).groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


INTEGRITY_SUMMARY_SQL = (
    "SELECT table_name, rule, COUNT(*) AS violations FROM (" + INTEGRITY_AUDIT_SQL + ") t GROUP BY table_name, rule"
)
