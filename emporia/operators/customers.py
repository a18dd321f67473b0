"""Customers across the shop's history: duplicate accounts, and how many come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.joins import broadcast_if_small
from emporia.session import ensure_checkpoint_dir


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """``(user_id, kept_user_id)`` for every account that shares its email with one of a smaller user_id.

    Emails are equal when they are so without spaces, tabs and line ends at both ends and in lower case.
    One that is NULL or has no ``@`` equals no other.
    """
    email = F.lower(F.trim("email", F.lit(" \t\r\n")))
    accounts = users.select("user_id", email.alias("address")).where(F.col("address").contains("@"))
    kept = accounts.groupBy("address").agg(F.min("user_id").alias("kept_user_id"), F.count(F.lit(1)).alias("n"))
    kept = kept.where("n > 1").drop("n")
    return accounts.join(kept, "address").where("user_id <> kept_user_id").select("user_id", "kept_user_id")


def merge_duplicate_users(users: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge accounts of the same email into the oldest one. Returns (merged accounts, next users, next orders).

    Merged accounts have user_id, kept_user_id and moved_orders, the number of orders that went to the
    kept account. Kept accounts and all other orders stay as they are.
    """
    ensure_checkpoint_dir(users.sparkSession)
    merged = duplicate_accounts(users).checkpoint()
    known = broadcast_if_small(merged)
    per_user = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("moved_orders"))
    report = merged.join(per_user, "user_id", "left").select("user_id", "kept_user_id", F.coalesce("moved_orders", F.lit(0)).alias("moved_orders"))
    owner = F.coalesce("kept_user_id", "user_id").alias("user_id")
    next_orders = orders.join(known, "user_id", "left").select(*[owner if c == "user_id" else c for c in orders.columns])
    return report, users.join(known, "user_id", "left_anti").select(*users.columns), next_orders


MERGE_DUPLICATE_USERS_SQL = """
WITH a AS (
  SELECT user_id, lower(trim(email, chr(32) || chr(9) || chr(10) || chr(13))) AS address FROM users WHERE contains(email, '@')),
k AS (SELECT user_id, MIN(user_id) OVER (PARTITION BY address) AS kept_user_id FROM a)
SELECT user_id, kept_user_id, (SELECT COUNT(*) FROM order_headers o WHERE o.user_id = k.user_id) AS moved_orders
FROM k WHERE user_id <> kept_user_id
"""


def customer_retention(orders: DataFrame) -> DataFrame:
    """``(cohort_month, months_after, customers, cohort_size)``: who orders again in which later month.

    A cohort are the customers whose first order lies in the same calendar month. Orders without user or
    date are left out; months in which none of a cohort ordered have no row.
    """
    dated = orders.where("user_id is not null and ordered_at is not null")
    month = F.year("ordered_at") * 12 + F.month("ordered_at") - 1
    # A customer's months are few, however many orders there are, and are reduced before the shuffle.
    active = dated.groupBy("user_id").agg(F.collect_set(month).alias("months"))
    since = active.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = since.groupBy("first", (F.col("month") - F.col("first")).alias("months_after")).agg(F.count(F.lit(1)).alias("customers"))
    size = F.first("customers").over(Window.partitionBy("first").orderBy("months_after"))
    start = F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1))
    return counts.select(start.alias("cohort_month"), F.col("months_after").cast("int").alias("months_after"), "customers", size.alias("cohort_size"))


CUSTOMER_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month
  FROM order_headers WHERE user_id IS NOT NULL AND ordered_at IS NOT NULL),
f AS (SELECT user_id, MIN(month) AS cohort_month FROM m GROUP BY user_id)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after, COUNT(*) AS customers,
       (SELECT COUNT(*) FROM f g WHERE g.cohort_month = f.cohort_month) AS cohort_size
FROM f JOIN m USING (user_id) GROUP BY cohort_month, month
"""
