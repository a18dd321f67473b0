"""Replay of the whole maintenance script, statement by statement, on the previous state.

Statements run in script order: the audit-log insert, the category insert, the pending-order
payment, the product upsert, four updates, four deletes (the last one archiving), and the four
transaction scenarios. A statement the schema would refuse changes nothing and is reported with
its error, and the script goes on, as a script run statement by statement does. After every
statement that changes tables, their next state is written, which also cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.columns import DEFAULT_AS_OF
from emporia.operators import batches, changes, inserts
from emporia.operators.differences import shop_changes
from emporia.plans.common import Run, tables
from emporia.schema import SHOP_TABLES, SPECS
from emporia.sources.tables import create_like

STEP_SCHEMA = "step int, statement string, outcome string, rows_affected bigint"


def replay_maintenance_script(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Run the maintenance script over the six shop tables; one row per statement."""
    run = Run(spark, "replay_maintenance_script", out_dir, tables_dir)
    state = dict(zip(SHOP_TABLES, tables(spark, tables_dir, *SHOP_TABLES)))
    version = {name: 0 for name in SHOP_TABLES}
    steps: list[tuple[int, str, str, int]] = []

    def save(name: str, df: DataFrame) -> DataFrame:
        version[name] += 1
        state[name] = run.write(f"{name}_v{version[name]}", df.select(*SPECS[name].names)) if name in SPECS else df
        return state[name]

    def record(statement: str, outcome: str, n: int) -> None:
        steps.append((len(steps) + 1, statement, outcome, int(n)))

    # Inserts
    log_spec = SPECS["inactive_user_log"]
    log = create_like(spark, spark.createDataFrame([], log_spec.struct), run.path("inactive_user_log"))
    entries = inserts.log_inactive_users(log, state["users"], as_of)
    entries.write.mode("append").parquet(run.path("inactive_user_log"))
    record("log inactive users", "ok", spark.read.parquet(run.path("inactive_user_log")).count())

    given = spark.createDataFrame(
        [("Gaming", "Accesorios y consolas de videojuegos", 1), ("Oficina", "Mobiliario y papelería", 2)],
        "name string, description string, position bigint",
    )
    added = inserts.insert_ignore_categories(state["categories"], given).checkpoint()
    save("categories", state["categories"].unionByName(added))
    record("insert categories, ignoring known names", "ok", added.count())

    try:
        paid = inserts.pay_pending_orders(state["payments"], state["order_headers"], as_of).checkpoint()
        save("payments", state["payments"].unionByName(paid))
        record("pay the first pending order", "ok", paid.count())
    except changes.ChangeRefused as e:
        record("pay the first pending order", f"error: {e}", 0)

    record_up = spark.createDataFrame(
        [(1, 1, "LAP-001", 1, "Laptop Gamer Pro", Decimal("25000.00"), 10)],
        "upsert_id bigint, batch_id bigint, sku string, category_id bigint, name string, "
        "price decimal(10,2), stock int",
    )
    changed_rows, next_products, outcome = batches.upsert_products(
        state["products"], state["categories"], record_up, as_of
    )
    ok = outcome.filter("ok").count() > 0
    if ok:
        save("products", next_products)
    record("upsert product LAP-001", "ok" if ok else "error: rule violated", changed_rows.count() if ok else 0)

    def update(statement: str, name: str, column: str, change: Callable[[DataFrame], DataFrame]) -> None:
        """Save the changed table; its old values ride along to count the rows that differ."""
        after = change(state[name].withColumn("_old", F.col(column)))
        n = after.filter(~F.col(column).eqNullSafe(F.col("_old"))).count()
        save(name, after)
        record(statement, "ok", n)

    # Updates
    update(
        "raise prices of luxury categories by 10%", "products", "price",
        lambda products: changes.reprice_by_category(products, state["categories"]),
    )
    update("restock products below 5 units", "products", "stock", changes.restock)
    update(
        "cancel orders pending over a year", "order_headers", "status",
        lambda orders: changes.cancel_stale_orders(orders, as_of),
    )
    update(
        "deactivate users without orders", "users", "is_active",
        lambda users: changes.deactivate_users_without_orders(users, state["order_headers"]),
    )

    # Deletes
    before_n = state["categories"].count()
    after = save("categories", changes.drop_empty_categories(state["categories"], state["products"]))
    record("delete categories without products", "ok", before_n - after.count())
    before_n = state["order_items"].count()
    after = save("order_items", changes.purge_cancelled_items(state["order_items"], state["order_headers"]))
    record("delete lines of cancelled orders", "ok", before_n - after.count())
    update("mark order 100 cancelled", "order_headers", "status", lambda orders: changes.soft_delete_orders(orders, (100,)))
    archive_path = run.path("archived_products")
    create_like(spark, state["products"], archive_path)
    try:
        remaining, archived = changes.archive_products(state["products"], state["order_items"], as_of, 2, "error")
        archived = archived.checkpoint()
        archived.write.mode("append").parquet(archive_path)
        save("products", remaining)
        record("archive old products without stock", "ok", archived.count())
    except changes.ChangeRefused as e:
        record("archive old products without stock", f"error: {e}", 0)

    # Transaction scenarios
    request = spark.createDataFrame(
        [(1, 1, 5, Decimal("1500.00"))], "request_id bigint, user_id bigint, product_id bigint, total decimal(12,2)"
    )
    outcomes, next_products, new_orders = batches.flash_sale_purchases(
        state["products"], state["order_headers"], state["users"], request, as_of
    )
    accepted = outcomes.filter("accepted").count()
    if accepted:
        save("products", next_products)
        save("order_headers", state["order_headers"].unionByName(new_orders.select(*SPECS["order_headers"].names)))
        record("purchase of product 5", "ok", accepted)
    else:
        reason = outcomes.select("reason").first()[0]
        record("purchase of product 5", f"rolled back: {reason}", 0)

    updated, violations = inserts.guarded_update(
        state["products"], SPECS["products"], F.col("product_id") == 1, {"stock": F.lit(-10).cast("int")}
    )
    n_bad = violations.count()
    if n_bad:
        record("set product 1 stock to -10", "rolled back: rule violated", 0)
    else:
        save("products", updated)
        record("set product 1 stock to -10", "ok", 1)

    wanted = spark.createDataFrame(
        [("Categoria Temp", 1), ("Categoria Temp", 2), ("Categoria Final", 3)], "name string, position bigint"
    )
    outcomes_c, fresh = inserts.insert_with_rejects(
        state["categories"], wanted, SPECS["categories"], "position", as_of=as_of
    )
    fresh = fresh.checkpoint()
    inserted = fresh.count()
    save("categories", state["categories"].unionByName(fresh.drop("position")))
    record("insert categories with a savepoint", f"ok, {3 - inserted} rejected", inserted)

    record("count orders", "ok", state["order_headers"].count())
    return spark.createDataFrame(steps, STEP_SCHEMA)


def maintenance_changes(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every value and row that the script's updates and deletes would change; the tables stay as they are."""
    names = ("users", "categories", "products", "order_headers", "order_items")
    given = dict(zip(names, tables(spark, tables_dir, *names)))
    products = changes.restock(changes.reprice_by_category(given["products"], given["categories"]))
    orders = changes.cancel_stale_orders(given["order_headers"], as_of)
    items = changes.purge_cancelled_items(given["order_items"], orders)
    after = {
        "users": changes.deactivate_users_without_orders(given["users"], orders),
        "categories": changes.drop_empty_categories(given["categories"], products),
        "products": changes.archive_products(products, items, as_of, on_referenced="skip")[0],
        "order_headers": changes.soft_delete_orders(orders),
        "order_items": items,
    }
    return shop_changes(given, after)
