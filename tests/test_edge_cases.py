"""Edge cases of NULLs, ties and boundaries on small tables built here (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from emporia.operators import batches, changes, inserts, quality
from emporia.schema import SPECS
from emporia.sources.tsv import parse_load_lines

PRODUCTS = SPECS["products"].struct
ORDERS = SPECS["order_headers"].struct
USERS = SPECS["users"].struct
CATEGORIES = SPECS["categories"].struct
ITEMS = SPECS["order_items"].struct
PAYMENTS = SPECS["payments"].struct
T0 = dt.datetime(2020, 1, 1)


def product(pid, cat=1, price=D("10.00"), stock=10, sku=None, created=T0, name="p"):
    return (pid, cat, name, price, stock, sku or f"S{pid}", created)


def order(oid, uid=1, when=T0, status="PENDIENTE", total=D("1.00")):
    return (oid, uid, when, status, total)


def test_insert_ignore_first_row_wins(spark):
    cats = spark.createDataFrame([(1, "Gaming", None, True)], CATEGORIES)
    rows = spark.createDataFrame(
        [("Gaming", "x", 1), ("Oficina", "y", 2), ("Oficina", "z", 3)], "name string, description string, position bigint"
    )
    out = inserts.insert_ignore_categories(cats, rows).collect()
    assert [(r.category_id, r.name, r.description) for r in out] == [(2, "Oficina", "y")]


def test_pay_pending_refuses_paid_order(spark):
    orders = spark.createDataFrame([order(1, total=D("5"))], ORDERS)
    paid = spark.createDataFrame([(1, 1, T0, "TARJETA", D("5"), None)], PAYMENTS)
    with pytest.raises(changes.ChangeRefused):
        inserts.pay_pending_orders(paid, orders)
    empty = spark.createDataFrame([], PAYMENTS)
    row = inserts.pay_pending_orders(empty, orders).collect()[0]
    assert row.external_txn_id.startswith("TXN-") and len(row.external_txn_id) == 36


def test_upsert_adds_stock_and_keeps_price(spark):
    prods = spark.createDataFrame([product(1, 1, D("1.00"), 3, "LAP-001")], PRODUCTS)
    cats = spark.createDataFrame([(1, "A", None, True)], CATEGORIES)
    rec = spark.createDataFrame(
        [(1, 1, "LAP-001", 1, "Laptop", D("25000.00"), 10)],
        "upsert_id bigint, batch_id bigint, sku string, category_id bigint, name string, price decimal(10,2), stock int",
    )
    changed, _, _ = batches.upsert_products(prods, cats, rec)
    r = changed.collect()[0]
    assert (r.stock, r.price, r.created_at) == (13, D("1.00"), dt.datetime(2027, 1, 1))


def test_reprice_rounds_half_up_and_skips_null_description(spark):
    cats = spark.createDataFrame([(1, "A", "De LUJO", True), (2, "B", None, True)], CATEGORIES)
    prods = spark.createDataFrame([product(1, 1, D("10.05")), product(2, 2, D("10.05"))], PRODUCTS)
    prices = {r.product_id: r.price for r in changes.reprice_by_category(prods, cats).collect()}
    assert prices == {1: D("11.06"), 2: D("10.05")}


def test_restock_below_five(spark):
    prods = spark.createDataFrame([product(1, stock=0), product(2, stock=4), product(3, stock=5), product(4, stock=-3)], PRODUCTS)
    stock = {r.product_id: r.stock for r in changes.restock(prods).collect()}
    assert stock == {1: 50, 2: 54, 3: 5, 4: 47}


def test_cancel_stale_uses_calendar_year(spark):
    orders = spark.createDataFrame(
        [order(1, when=dt.datetime(2026, 1, 1)), order(2, when=dt.datetime(2025, 12, 31, 23, 59, 59)),
         order(3, when=dt.datetime(2024, 2, 29), status="PENDIENTE "), order(4, when=None)],
        ORDERS,
    )
    status = {r.order_id: r.status for r in changes.cancel_stale_orders(orders).collect()}
    assert status == {1: "PENDIENTE", 2: "CANCELADO", 3: "PENDIENTE ", 4: "PENDIENTE"}


def test_recompute_totals_zero_without_lines(spark):
    orders = spark.createDataFrame([order(1, total=D("99.00"))], ORDERS)
    items = spark.createDataFrame([], ITEMS)
    assert changes.recompute_order_totals(orders, items).collect()[0].total == D("0.00")


def test_drop_empty_categories_null_guard(spark):
    cats = spark.createDataFrame([(1, "A", None, True), (2, "B", None, True)], CATEGORIES)
    prods = spark.createDataFrame([product(1, 1), product(2, None)], PRODUCTS)
    assert changes.drop_empty_categories(cats, prods).count() == 2


def test_archive_keeps_null_dates_and_refuses_sold(spark):
    prods = spark.createDataFrame(
        [product(1, stock=0, created=None), product(2, stock=0, created=T0), product(3, stock=0, created=T0)], PRODUCTS
    )
    items = spark.createDataFrame([(1, 1, 3, 1, D("1"), D("1"))], ITEMS)
    with pytest.raises(changes.ChangeRefused):
        changes.archive_products(prods, items)
    remaining, archived = changes.archive_products(prods, items, on_referenced="skip")
    assert [r.product_id for r in archived.collect()] == [2]
    assert sorted(r.product_id for r in remaining.collect()) == [1, 3]


def test_delete_orders_cascades_and_refuses_paid(spark):
    orders = spark.createDataFrame([order(1, status="CANCELADO"), order(2, status="CANCELADO")], ORDERS)
    items = spark.createDataFrame([(10, 1, 1, 1, D("1"), D("1")), (11, 3, 1, 1, D("1"), D("1"))], ITEMS)
    paid = spark.createDataFrame([(1, 2, T0, "TARJETA", D("1"), None)], PAYMENTS)
    with pytest.raises(changes.ChangeRefused):
        changes.delete_orders(orders, items, paid, F.col("order_id") == 2)
    o, i, deleted = changes.delete_orders(orders, items, paid, F.col("order_id") == 1)
    assert sorted((r.table_name, r.row_key) for r in deleted.collect()) == [("order_headers", 1), ("order_items", 10)]
    assert [r.item_id for r in i.collect()] == [11]


def test_conform_fills_omitted_not_explicit_null(spark):
    rows = spark.createDataFrame([(1, None)], "user_id bigint, status string")
    omitted = inserts.conform(rows.drop("status"), SPECS["order_headers"]).collect()[0]
    explicit = inserts.conform(rows, SPECS["order_headers"]).collect()[0]
    assert omitted.status == "PENDIENTE" and explicit.status is None


def test_unique_check_ignores_nulls(spark):
    pays = spark.createDataFrame([(1, None, T0, "TARJETA", D("1"), None), (2, None, T0, "TARJETA", D("1"), None)], PAYMENTS)
    assert quality.check_unique({"payments": pays}).count() == 0


def test_flash_sale_stops_at_stock(spark):
    prods = spark.createDataFrame([product(1, stock=2)], PRODUCTS)
    users = spark.createDataFrame([(1, "a", "a@b.co", "h", T0, True, None)], USERS)
    orders = spark.createDataFrame([], ORDERS)
    reqs = spark.createDataFrame(
        [(i, 1, 1, D("5"), T0) for i in (1, 2, 3)], SPECS["purchase_requests"].struct
    )
    outcomes, next_products, new_orders = batches.flash_sale_purchases(prods, orders, users, reqs)
    assert sorted((r.request_id, r.accepted) for r in outcomes.collect()) == [(1, True), (2, True), (3, False)]
    assert next_products.collect()[0].stock == 0
    assert new_orders.count() == 2


def test_guarded_update_refuses_negative_stock(spark):
    prods = spark.createDataFrame([product(1, stock=3), product(2, stock=-1)], PRODUCTS)
    updated, violations = inserts.guarded_update(
        prods, SPECS["products"], F.col("product_id") == 1, {"stock": F.lit(-10).cast("int")}
    )
    assert violations.count() == 1
    assert {r.product_id: r.stock for r in updated.collect()} == {1: 3, 2: -1}


def test_submission_with_bad_line_is_rejected_whole(spark):
    users = spark.createDataFrame([(1, "a", "a@b.co", "h", T0, True, None)], USERS)
    prods = spark.createDataFrame([product(1)], PRODUCTS)
    subs = spark.createDataFrame(
        [(1, 1, T0, T0, [(1, 2, D("3.00"))]), (2, 1, T0, T0, [(1, 1, D("3.00")), (1, 0, D("3.00"))]),
         (3, 9, T0, T0, [(1, 1, D("3.00"))]), (4, 1, T0, T0, [])],
        SPECS["order_submissions"].struct,
    )
    decided = {r.submission_id: (r.accepted, r.reason, r.total) for r in batches.submission_outcomes(subs, users, prods).collect()}
    assert decided == {1: (True, None, D("6.00")), 2: (False, "bad_line", None), 3: (False, "unknown_user", None),
                       4: (False, "no_lines", None)}


def test_copy_line_fields(spark):
    lines = spark.createDataFrame(
        [(1, "users", 0, "Ana\ta@b.co\thash\t2026-12-01\ttrue\t\\N"),
         (2, "users", 0, "Ana\ta@b.co\thash\t2026-12-01\ttrue"),
         (3, "users", 0, "Ana\r\tsin-arroba\thash\t2026-12-01\ttrue\t"),
         (4, "users", 0, "\\N\ta@b.co\thash\t2026-12-01\ttrue\tX"),
         (5, "users", 0, "Ana\ta@b.co\thash\t2026-12-01 10:00:00\ttrue\tX"),
         (6, "users", 0, "Ana\ta@b.co\thash\t2026-12-01\tTRUE\tX")],
        SPECS["copy_lines"].struct,
    )
    parsed = {r.line_id: r for r in parse_load_lines(lines, "users").collect()}
    assert parsed[1].bad_reason is None and parsed[1].country is None
    assert parsed[2].bad_reason == "field_count"
    assert parsed[3].bad_reason == "check:email" and parsed[3].name == "Ana\r" and parsed[3].country == ""
    assert parsed[4].bad_reason == "not_null:name"
    assert parsed[5].bad_reason == "type:registered_at" and parsed[6].bad_reason == "type:is_active"


def test_insert_with_rejects_keeps_rows_around_a_failure(spark):
    cats = spark.createDataFrame([(7, "Hogar", None, True)], CATEGORIES)
    rows = spark.createDataFrame(
        [("Categoria Temp", 1), ("Categoria Temp", 2), ("Categoria Final", 3), (None, 4), ("x" * 51, 5)],
        "name string, position bigint",
    )
    outcomes, inserted = inserts.insert_with_rejects(cats, rows, SPECS["categories"], "position")
    got = {r.position: (r.accepted, r.reason, r.category_id) for r in outcomes.collect()}
    assert got == {1: (True, None, 8), 2: (False, "unique", None), 3: (True, None, 9),
                   4: (False, "not_null", None), 5: (False, "too_long", None)}
    assert {r.name: r.is_active for r in inserted.collect()} == {"Categoria Temp": True, "Categoria Final": True}
