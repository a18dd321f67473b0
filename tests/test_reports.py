"""Reports over stored tables, compared with plain Python over the same rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import combinations

import pytest

from compare import duckdb_rows, multiset
from emporia.operators.baskets import product_pairs
from emporia.plans import report_jobs, stream_jobs


class Shop:
    """The rows of each table as dictionaries."""

    def __init__(self, tables_dir: str):
        self.tables_dir = tables_dir

    def __getattr__(self, table: str) -> list[dict]:
        columns, rows = duckdb_rows(self.tables_dir, f"SELECT * FROM {table}")
        return [dict(zip(columns, row)) for row in rows]


def by(rows: list[dict], key: str) -> dict[object, list[dict]]:
    found = defaultdict(list)
    for row in rows:
        if row[key] is not None:
            found[row[key]].append(row)
    return found


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def sold_lines(shop: Shop) -> list[tuple]:
    """(line, product, category) for every line with a known product in a known category."""
    products, categories = by(shop.products, "product_id"), by(shop.categories, "category_id")
    return [
        (line, product, category)
        for line in shop.order_items
        for product in products.get(line["product_id"], [])
        for category in categories.get(product["category_id"], [])
    ]


def test_category_sales(spark, tables_dir):
    sums = Counter()
    for line, _, category in sold_lines(Shop(tables_dir)):
        sums[category["name"]] += line["subtotal"] or 0
    want = multiset((name, total) for name, total in sums.items() if total > 5000)
    assert multiset(report_jobs.category_sales(spark, tables_dir).collect()) == want
    assert multiset(stream_jobs.stream_category_sales(spark, tables_dir).collect()) == want


def test_delivered_lines(spark, tables_dir):
    shop = Shop(tables_dir)
    orders, users = by(shop.order_headers, "order_id"), by(shop.users, "user_id")
    rows = [
        (line["item_id"], order["order_id"], user["name"], product["name"], category["name"], line["subtotal"])
        for line, product, category in sold_lines(shop)
        for order in orders.get(line["order_id"], [])
        if order["status"] == "ENTREGADO"
        for user in users.get(order["user_id"], [])
    ]
    assert multiset(report_jobs.sales_detail_export(spark, tables_dir).collect()) == multiset(rows)
    first = [r.order_id for r in report_jobs.sales_detail(spark, tables_dir).collect()]
    assert first == sorted(row[1] for row in rows)[:10]


def test_latest_order_per_user(spark, tables_dir):
    orders = defaultdict(list)
    for o in Shop(tables_dir).order_headers:
        orders[o["user_id"]].append(o)
    # Orders without a date count as the newest.
    latest = {
        u: max(found, key=lambda o: (o["ordered_at"] or datetime.max, o["order_id"])) for u, found in orders.items()
    }
    want = multiset((u, o["order_id"], o["ordered_at"], o["total"], 1) for u, o in latest.items())
    assert multiset(report_jobs.latest_order_per_user(spark, tables_dir).collect()) == want


def test_users_without_orders(spark, tables_dir):
    shop = Shop(tables_dir)
    want = {u["user_id"] for u in shop.users} - {o["user_id"] for o in shop.order_headers}
    assert multiset(report_jobs.users_without_orders(spark, tables_dir).collect()) == multiset((u,) for u in want)


def test_price_tiers(spark, tables_dir):
    def tier(price: Decimal | None) -> str:
        if price is None or price > 200:
            return "Premium"
        return "Económico" if price < 50 else "Estándar"

    want = multiset((p["product_id"], p["name"], p["price"], tier(p["price"])) for p in Shop(tables_dir).products)
    assert multiset(report_jobs.price_tiers(spark, tables_dir).collect()) == want


def test_top_products_per_category(spark, tables_dir):
    shop = Shop(tables_dir)
    categories = by(shop.categories, "category_id")
    want = []
    for category_id, products in by(shop.products, "category_id").items():
        # A product meets every stored row of its category.
        rows = [(p, c) for p in products for c in categories.get(category_id, [])]
        prices = [Decimal("Infinity") if p["price"] is None else p["price"] for p, _ in rows]
        for (p, c), price in zip(rows, prices):
            if (rank := 1 + sum(other > price for other in prices)) <= 3:
                want.append((p["product_id"], p["name"], c["name"], p["price"], rank))
    assert multiset(report_jobs.top_products_per_category(spark, tables_dir).collect()) == multiset(want)


def test_orders_by_weekday(spark, tables_dir):
    days = Counter(o["ordered_at"] and f"{o['ordered_at']:%A}".ljust(9) for o in Shop(tables_dir).order_headers)
    for job in (report_jobs.orders_by_weekday, stream_jobs.stream_orders_by_weekday):
        found = [tuple(r) for r in job(spark, tables_dir).collect()]
        assert dict(found) == days and found[0][0] == "Sunday   "


def test_users_by_email_domain(spark, tables_dir):
    users = Shop(tables_dir).users
    domains = ("correo.test", "buzon.example")
    want = [(u["user_id"], u["name"], u["email"]) for u in users if (u["email"] or "").lower().rpartition("@")[2] in domains and "@" in u["email"]]
    assert want
    assert multiset(report_jobs.users_by_email_domain(spark, tables_dir, domains=domains).collect()) == multiset(want)


def test_product_pairs_of_long_orders(spark):
    dice = random.Random(2)
    baskets = {o: {dice.randrange(40) for _ in range(n)} for o, n in enumerate([1, 2, 3, 5, 30, 60, 200, 200])}
    want = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    lines = spark.createDataFrame([(o, p) for o, basket in baskets.items() for p in basket], "order_id long, product_id long")
    for part in (500, 7, 1):
        assert {(r.product_a, r.product_b): r.shared_orders for r in product_pairs(lines, part).collect()} == want


def test_forecasts_beat_repeating_the_month_before(spark, data_root):
    rows = report_jobs.forecast_demand(spark, f"{data_root}/sf0.01").collect()
    units = {(r.product_id, r.month): r.units for r in rows}
    error = plain = 0.0
    for r in rows:
        assert r.forecast_units >= 0 and (r.units is None) == (r.month.year == 2027)
        if r.month.year == 2026 and r.month.month > 1:
            error += (r.forecast_units - r.units) ** 2
            plain += (units[r.product_id, r.month.replace(month=r.month.month - 1)] - r.units) ** 2
    assert error <= 0.75 * plain
