"""Payments without a known order, and the orders that they belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def payment_fits(payments: DataFrame, orders: DataFrame, days: int = 3) -> DataFrame:
    """``(payment_id, order_id)``: every unpaid order that each stray payment fits, or NULL if there is none.

    A payment is stray when its order is NULL or unknown. It fits an order of exactly its amount that was
    placed at most ``days`` days before it was paid.
    """
    # Orders lie in two neighbouring spans of days and payments in one, so that they meet by equal keys.
    span = lambda at: F.floor(F.unix_date(F.to_date(at)) / (days + 1))
    stray = payments.join(orders.select("order_id"), "order_id", "left_anti")
    stray = stray.select("payment_id", "amount", "paid_at", span("paid_at").alias("span"))
    unpaid = orders.where("order_id is not null and total is not null and ordered_at is not null")
    unpaid = unpaid.join(payments.select("order_id"), "order_id", "left_anti")
    first = span("ordered_at")
    unpaid = unpaid.select("order_id", F.col("total").alias("amount"), "ordered_at", F.explode(F.array(first, first + 1)).alias("span"))
    latest = F.col("ordered_at") + F.make_dt_interval(F.lit(days))
    met = [stray["amount"] == unpaid["amount"], stray["span"] == unpaid["span"], F.col("paid_at").between(F.col("ordered_at"), latest)]
    return stray.join(unpaid, met, "left").select("payment_id", "order_id")


def match_payments(fits: DataFrame) -> DataFrame:
    """``(payment_id, outcome, fitting_orders, order_id)`` for every stray payment of :func:`payment_fits`.

    ``matched`` needs a payment that fits one order only, which no other stray payment fits. So no
    order is matched twice, and writing the matches leaves nothing new to match.
    """
    per_payment = fits.groupBy("payment_id").agg(F.count("order_id").alias("fitting_orders"), F.min("order_id").alias("fitting"))
    sought = fits.where("order_id is not null").groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where("n = 1")
    only = (F.col("fitting_orders") == 1) & (F.col("fitting") == F.col("order_id"))
    outcome: Column = F.when(F.col("fitting_orders") == 0, "none").when(F.col("order_id").isNull(), "ambiguous").otherwise("matched")
    return per_payment.join(sought, only, "left").select("payment_id", outcome.alias("outcome"), "fitting_orders", "order_id")


def book_matches(payments: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``payments`` with the order of every match filled in."""
    found = outcomes.where("outcome = 'matched'").select("payment_id", F.col("order_id").alias("_found"))
    order = F.coalesce("_found", "order_id").alias("order_id")
    return payments.join(found, "payment_id", "left").select(*[order if c == "order_id" else c for c in payments.columns])


MATCH_STRAY_PAYMENTS_SQL = """
WITH stray AS (
  SELECT payment_id, amount, paid_at FROM payments p
  WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = p.order_id)),
fit AS (
  SELECT s.payment_id, o.order_id,
         COUNT(*) OVER (PARTITION BY s.payment_id) AS orders, COUNT(*) OVER (PARTITION BY o.order_id) AS payments
  FROM stray s JOIN order_headers o
    ON o.total = s.amount AND s.paid_at >= o.ordered_at AND s.paid_at <= o.ordered_at + INTERVAL 3 DAY
  WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.order_id))
SELECT s.payment_id,
       CASE WHEN MAX(orders) IS NULL THEN 'none' WHEN MAX(orders) = 1 AND MAX(payments) = 1 THEN 'matched' ELSE 'ambiguous' END AS outcome,
       COALESCE(MAX(orders), 0) AS fitting_orders,
       CASE WHEN MAX(orders) = 1 AND MAX(payments) = 1 THEN MAX(order_id) END AS order_id
FROM stray s LEFT JOIN fit USING (payment_id) GROUP BY s.payment_id
"""
