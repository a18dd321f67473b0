"""How many units of each product customers will order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.columns import DEFAULT_AS_OF, ts_ntz

# Months that a forecast averages, and past months that are forecast as proof.
YEAR = 12


def forecast_demand(items: DataFrame, orders: DataFrame, products: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``(product_id, month, units, forecast_units)`` for the month of ``as_of`` and the twelve before it.

    A forecast is the product's mean over the twelve months before, months without sales included, so
    orders of its own month or later never change it. ``units`` is what was ordered: 0 without sales,
    NULL for the month of ``as_of``. Lines need a quantity of at least 1, a dated order and a known product.
    """
    count = lambda at: F.year(at) * 12 + F.month(at) - 1
    # Months are counted back from that of as_of, which is 0.
    back = count(ts_ntz(as_of)) - count(F.col("ordered_at"))
    dated = orders.select("order_id", back.alias("back")).where(F.col("back").between(1, 2 * YEAR))
    sold = items.where("quantity >= 1 and product_id is not null").join(dated, "order_id")
    units = [F.coalesce(F.sum(F.when(F.col("back") == n, F.col("quantity"))), F.lit(0)) for n in range(2 * YEAR, 0, -1)]
    history = sold.groupBy("product_id").agg(F.array(*units).alias("history"))
    known = products.select("product_id").where("product_id is not null").distinct()
    history = known.join(history, "product_id", "left").select(
        "product_id", F.coalesce("history", F.array_repeat(F.lit(0).cast("long"), 2 * YEAR)).alias("history")
    )
    rows = history.select("product_id", "history", F.explode(F.sequence(F.lit(0), F.lit(YEAR))).alias("at"))
    before = F.slice("history", F.col("at") + 1, F.lit(YEAR))
    return rows.select(
        "product_id",
        F.to_date(F.add_months(F.trunc(ts_ntz(as_of), "month"), F.col("at") - YEAR)).alias("month"),
        F.get("history", F.col("at") + YEAR).alias("units"),
        (F.aggregate(before, F.lit(0).cast("long"), lambda total, n: total + n) / YEAR).alias("forecast_units"),
    )


FORECAST_DEMAND_SQL = """
WITH sold AS (
  SELECT product_id, date_trunc('month', ordered_at) AS month, SUM(quantity) AS units
  FROM order_items JOIN order_headers USING (order_id)
  WHERE quantity >= 1 AND ordered_at < TIMESTAMP '2027-01-01' GROUP BY ALL),
months AS (SELECT product_id, month FROM products, generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) g(month)),
filled AS (SELECT product_id, month, COALESCE(units, 0) AS units FROM months LEFT JOIN sold USING (product_id, month)),
forecast AS (
  SELECT *, AVG(units) OVER (PARTITION BY product_id ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS forecast_units
  FROM filled)
SELECT product_id, CAST(month AS DATE) AS month,
       CASE WHEN month < TIMESTAMP '2027-01-01' THEN CAST(units AS BIGINT) END AS units, forecast_units
FROM forecast WHERE month >= TIMESTAMP '2026-01-01'
"""
