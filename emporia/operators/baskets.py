"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.joins import broadcast_if_small
from emporia.session import ensure_checkpoint_dir

# Products of one order that are paired in one piece; longer orders are paired part by part.
PART_PRODUCTS = 500


def order_products(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct ``(order_id, product_id)`` of lines whose order and product both exist."""
    lines = items.select("order_id", "product_id").where("order_id is not null and product_id is not null").distinct()
    for known, key in ((products, "product_id"), (orders, "order_id")):
        lines = lines.join(broadcast_if_small(known.select(key).where(F.col(key).isNotNull())), key, "left_semi")
    return lines


def product_pairs(lines: DataFrame, part: int = PART_PRODUCTS) -> DataFrame:
    """``(product_a, product_b, shared_orders)`` for every two products that distinct ``lines`` have in one order.

    An order's products are dealt into parts of about ``part`` products, and every two parts meet in a
    group of their own. So a group's size is bounded while long orders are spread over many tasks.
    """
    sizes = lines.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts"))
    dealt = lines.join(sizes, "order_id").withColumn("own", F.pmod(F.xxhash64("product_id"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    group = ["order_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    of = lambda side: F.array_sort(F.collect_list(F.when(side, F.col("product_id"))))
    met = dealt.groupBy(*group).agg(of(F.col("own") <= F.col("other")).alias("left"), of(F.col("own") > F.col("other")).alias("right"))
    rows = met.select(F.explode("left").alias("x"), "left", "right", (F.col("low") == F.col("high")).alias("alone"))
    others = F.when(F.col("alone"), F.filter("left", lambda y: y > F.col("x"))).otherwise(F.col("right"))
    pairs = rows.select("x", F.explode(others).alias("y"))
    pairs = pairs.groupBy(F.least("x", "y").alias("product_a"), F.greatest("x", "y").alias("product_b"))
    return pairs.agg(F.count(F.lit(1)).alias("shared_orders"))


def products_bought_together(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """``(product_a, product_b, shared_orders, lift)`` for every two products ever ordered together.

    lift is how many times more orders hold both than if customers chose them independently. Lines of
    unknown orders or products do not count, and a product counts once in an order.
    """
    ensure_checkpoint_dir(items.sparkSession)
    lines = order_products(items, orders, products).checkpoint()
    n = lines.select("order_id").distinct().count()
    holding = lines.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    a, b = (holding.select(F.col("product_id").alias(f"product_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    pairs = product_pairs(lines).join(broadcast_if_small(a), "product_a").join(broadcast_if_small(b), "product_b")
    lift = F.col("shared_orders") * F.lit(float(n)) / (F.col("n_a") * F.col("n_b"))
    return pairs.select("product_a", "product_b", "shared_orders", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH l AS (
  SELECT DISTINCT order_id, product_id FROM order_items
  WHERE order_id IN (SELECT order_id FROM order_headers) AND product_id IN (SELECT product_id FROM products)),
h AS (SELECT product_id, COUNT(*) AS n FROM l GROUP BY product_id),
p AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS shared_orders
  FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, shared_orders,
       shared_orders * (SELECT CAST(COUNT(DISTINCT order_id) AS DOUBLE) FROM l) / (x.n * y.n) AS lift
FROM p JOIN h x ON x.product_id = product_a JOIN h y ON y.product_id = product_b
"""
