"""Batch operators for work that is otherwise done one transaction at a time.

* Flash-sale purchases: each request takes one unit, in request order, until a product's stock
  runs out. Because every request is exactly one unit, serial order reduces to ranking the valid
  requests of each product by request_id and accepting ranks up to the stock.
* Order submissions: header, lines, total and card payment land together or not at all.
* Product upserts in batches: each batch lands whole or not at all, and a batch's outcome depends
  on earlier batches touching the same skus. Outcomes are found by a fixpoint over set-based
  passes; pass k settles every batch whose chain of sku dependencies is at most k long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.columns import DEFAULT_AS_OF, ts_ntz
from emporia.functions.joins import broadcast_if_small, has_rows
from emporia.functions.prefix import prefix_sums
from emporia.operators.keys import assign_ids, number_rows
from emporia.schema import AMOUNT_LIMIT
from emporia.session import ensure_checkpoint_dir


def _known(df: DataFrame, key: str, alias: str) -> DataFrame:
    return df.select(F.col(key).alias(alias)).filter(F.col(alias).isNotNull()).distinct().withColumn(
        f"{alias}_known", F.lit(True)
    )


# --------------------------------------------------------------------------- flash sale

def purchase_reasons(requests: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Tag distinct requests with the product's stock and a first static reason (or NULL).

    Adds ``stock`` (the product's stored stock) and ``reason`` (unknown_user, unknown_product).
    """
    reqs = requests.dropDuplicates(["request_id"])
    users_k = _known(users, "user_id", "_u")
    stock = products.groupBy(F.col("product_id").alias("_p")).agg(F.min("stock").alias("stock"))
    tagged = reqs.join(users_k, reqs["user_id"] == users_k["_u"], "left").join(
        stock, reqs["product_id"] == stock["_p"], "left"
    )
    reason = F.when(F.col("_u_known").isNull(), F.lit("unknown_user")).when(
        F.col("_p").isNull(), F.lit("unknown_product")
    )
    return tagged.withColumn("reason", reason).drop("_u", "_u_known", "_p")


def decide_purchases(products: DataFrame, users: DataFrame, requests: DataFrame) -> DataFrame:
    """The distinct one-unit requests with ``reason``, NULL if accepted, decided in request_id order.

    A product accepts its first valid requests up to its stock (NULL or below 1 accepts none).
    """
    ensure_checkpoint_dir(requests.sparkSession)
    tagged = purchase_reasons(requests, users, products).checkpoint(eager=True)
    valid = tagged.filter(F.col("reason").isNull())
    ranked = prefix_sums(valid, "product_id", "request_id", {"earlier": F.lit(1)})
    sold_out = F.when(F.col("earlier") >= F.coalesce("stock", F.lit(0)), F.lit("out_of_stock"))
    decided = ranked.withColumn("reason", sold_out).drop("earlier")
    return tagged.filter(F.col("reason").isNotNull()).unionByName(decided).checkpoint(eager=True)


def purchase_orders(accepted: DataFrame, as_of: str, key: str = "request_id") -> DataFrame:
    """The PAGADO orders of accepted requests, with their column ``key``."""
    return accepted.select(
        key,
        "user_id",
        ts_ntz(as_of).alias("ordered_at"),
        F.lit("PAGADO").alias("status"),
        F.col("total").cast("decimal(12,2)").alias("total"),
    )


def flash_sale_purchases(
    products: DataFrame,
    orders: DataFrame,
    users: DataFrame,
    requests: DataFrame,
    as_of: str = DEFAULT_AS_OF,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply one-unit purchase requests against stock in request_id order.

    Returns (outcomes, next products, new orders). Outcomes have request_id, accepted, reason
    (unknown_user, unknown_product, out_of_stock). Each accepted request lowers the stock by one and
    adds a PAGADO order for the request's user and total dated ``as_of``.
    """
    decided = decide_purchases(products, users, requests)
    outcomes = decided.select("request_id", F.col("reason").isNull().alias("accepted"), "reason")
    accepted = decided.filter(F.col("reason").isNull())
    taken = accepted.groupBy(F.col("product_id").alias("_p")).agg(F.count(F.lit(1)).alias("_taken"))
    next_products = products.join(taken, products["product_id"] == taken["_p"], "left").select(
        *[
            (F.col("stock") - F.coalesce(F.col("_taken"), F.lit(0))).cast("int").alias("stock")
            if c == "stock"
            else F.col(c)
            for c in products.columns
        ]
    )
    return outcomes, next_products, assign_ids(purchase_orders(accepted, as_of), orders, "order_id", ["request_id"])


FLASH_SALE_PURCHASES_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM purchase_requests),
t AS (
  SELECT r.request_id, r.product_id, p.stock,
    CASE WHEN r.user_id IS NULL OR r.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
           THEN 'unknown_user'
         WHEN p.product_id IS NULL THEN 'unknown_product' END AS r0
  FROM r LEFT JOIN (SELECT product_id, MIN(stock) AS stock FROM products GROUP BY product_id) p
    ON r.product_id = p.product_id),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id, r0 IS NULL ORDER BY request_id) AS rk FROM t)
SELECT request_id,
       r0 IS NULL AND rk <= COALESCE(stock, 0) AS accepted,
       CASE WHEN r0 IS NOT NULL THEN r0 WHEN rk > COALESCE(stock, 0) THEN 'out_of_stock' END AS reason
FROM k
"""


# --------------------------------------------------------------------------- order submissions

def submission_outcomes(
    submissions: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Decide each distinct submission: accepted, reason, line_count, total (NULL when rejected).

    Reasons, first that applies: unknown_user, no_lines, bad_line (NULL or unknown product,
    quantity NULL or below 1, NULL unit price, or an amount too large to store, also of all lines
    together). Keeps submission columns for landing.
    """
    subs = submissions.dropDuplicates(["submission_id"])
    users_k = _known(users, "user_id", "_u")
    lines = subs.select("submission_id", F.posexplode("lines").alias("line_no", "line")).select(
        "submission_id", "line_no", "line.product_id", "line.quantity", "line.unit_price"
    )
    prods_k = _known(products, "product_id", "_p")
    line_bad = (
        F.col("product_id").isNull()
        | F.col("_p_known").isNull()
        | F.coalesce(F.col("quantity") < 1, F.lit(True))
        | F.col("unit_price").isNull()
        | (F.abs(F.col("quantity") * F.col("unit_price")) >= AMOUNT_LIMIT)
    )
    per_sub = (
        lines.join(prods_k, lines["product_id"] == prods_k["_p"], "left")
        .groupBy("submission_id")
        .agg(
            F.max(line_bad.cast("int")).alias("_bad"),
            F.sum(F.col("quantity") * F.col("unit_price")).alias("_sum"),
        )
    )
    tagged = subs.join(users_k, subs["user_id"] == users_k["_u"], "left")
    tagged = tagged.join(per_sub, "submission_id", "left")
    reason = (
        F.when(F.col("_u_known").isNull(), F.lit("unknown_user"))
        .when(F.size("lines") == 0, F.lit("no_lines"))
        .when((F.col("_bad") == 1) | (F.abs("_sum") >= AMOUNT_LIMIT), F.lit("bad_line"))
    )
    return (
        tagged.withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .withColumn("line_count", F.size("lines").cast("int"))
        .withColumn(
            "total", F.when(F.col("accepted"), F.col("_sum").cast("decimal(12,2)"))
        )
        .drop("_u", "_u_known", "_bad", "_sum")
    )


def land_submissions(
    decided: DataFrame, first_order_id: int, first_item_id: int, first_payment_id: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New (orders, order_items, payments) for accepted submissions.

    Keys are consecutive from the given first values: orders and payments in submission_id order,
    lines in (submission_id, position in the list) order. One numbering pass serves all three:
    a submission's position gives its order and payment keys, and the count of lines of earlier
    submissions gives the key of its first line.
    """
    accepted = decided.filter(F.col("accepted")).select(
        "submission_id", "user_id", "submitted_at", "total", "lines", F.size("lines").alias("_n_lines")
    )
    numbered = number_rows(
        accepted,
        ["submission_id"],
        name="_position",
        start=0,
        weight="_n_lines",
        weight_before="_lines_before",
    )
    new_orders = numbered.select(
        "submission_id",
        (F.col("_position") + F.lit(first_order_id)).alias("order_id"),
        "user_id",
        F.col("submitted_at").alias("ordered_at"),
        F.lit("PAGADO").alias("status"),
        "total",
    )
    new_items = numbered.select(
        "submission_id",
        (F.col("_position") + F.lit(first_order_id)).alias("order_id"),
        "_lines_before",
        F.posexplode("lines").alias("line_no", "line"),
    ).select(
        "submission_id",
        (F.col("_lines_before") + F.col("line_no") + F.lit(first_item_id)).alias("item_id"),
        "order_id",
        "line_no",
        "line.product_id",
        "line.quantity",
        "line.unit_price",
        (F.col("line.quantity") * F.col("line.unit_price")).cast("decimal(12,2)").alias("subtotal"),
    )
    new_payments = numbered.select(
        "submission_id",
        (F.col("_position") + F.lit(first_payment_id)).alias("payment_id"),
        (F.col("_position") + F.lit(first_order_id)).alias("order_id"),
        F.col("submitted_at").alias("paid_at"),
        F.lit("TARJETA").alias("method"),
        F.col("total").alias("amount"),
        F.lit(None).cast("string").alias("external_txn_id"),
    )
    return new_orders, new_items, new_payments


INGEST_ORDER_SUBMISSIONS_SQL = """
WITH s AS (SELECT DISTINCT ON (submission_id) * FROM order_submissions),
l AS (
  SELECT s.submission_id, u.ln.product_id AS product_id, u.ln.quantity AS quantity,
         u.ln.unit_price AS unit_price
  FROM s, LATERAL (SELECT UNNEST(s.lines) AS ln) u),
b AS (
  SELECT submission_id,
         MAX(CASE WHEN product_id IS NULL
                    OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
                    OR quantity IS NULL OR quantity < 1 OR unit_price IS NULL
                    OR ABS(quantity * unit_price) >= 10000000000 THEN 1 ELSE 0 END) AS bad,
         SUM(quantity * unit_price) AS tot
  FROM l GROUP BY submission_id),
d AS (
  SELECT s.submission_id,
    CASE WHEN s.user_id IS NULL
              OR s.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) THEN 'unknown_user'
         WHEN len(s.lines) = 0 THEN 'no_lines'
         WHEN b.bad = 1 OR ABS(b.tot) >= 10000000000 THEN 'bad_line' END AS reason,
    CAST(len(s.lines) AS INTEGER) AS line_count, b.tot
  FROM s LEFT JOIN b ON s.submission_id = b.submission_id)
SELECT submission_id, reason IS NULL AS accepted, reason, line_count,
       CASE WHEN reason IS NULL THEN CAST(tot AS DECIMAL(12,2)) END AS total
FROM d
"""


# --------------------------------------------------------------------------- product upserts

def _insert_ok(category_known: Column) -> Column:
    return (
        F.col("name").isNotNull()
        & F.col("price").isNotNull()
        & F.col("stock").isNotNull()
        & F.col("sku").isNotNull()
        & (F.col("price") > 0)
        & (F.col("stock") >= 0)
        & (F.col("category_id").isNull() | category_known)
    )


def upsert_products(
    products: DataFrame,
    categories: DataFrame,
    records: DataFrame,
    as_of: str = DEFAULT_AS_OF,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply batches of product records in batch_id order, each batch whole or not at all.

    A record whose sku matches a product exactly adds its stock to it and resets created_at; other
    records insert a product. A batch fails if a sku repeats within it or any resulting row would
    break a products rule (NOT NULL, price > 0, stock >= 0, and for inserts a NULL or known
    category). Returns (changed or inserted products in their final state, next products table,
    batch outcomes with batch_id and ok).

    Outcomes are computed by iterating set-based passes to a fixpoint. Each pass assumes the
    previous pass's batch outcomes, recomputes every record's state (whether its sku is known and
    its stock before the batch) with skew-safe prefix sums over earlier successful batches, and
    re-decides every batch. The sequential result is the only fixpoint, and pass k already settles
    every batch whose dependency chain through shared skus is at most k long.
    """
    ensure_checkpoint_dir(records.sparkSession)
    cats = broadcast_if_small(_known(categories, "category_id", "_c"))
    recs = records.join(cats, records["category_id"] == cats["_c"], "left").withColumn(
        "insert_ok", _insert_ok(F.col("_c_known").isNotNull())
    ).drop("_c", "_c_known")
    existing = products.filter(F.col("sku").isNotNull()).groupBy(F.col("sku").alias("_s")).agg(
        F.min("stock").alias("init_stock"),
        F.max(
            (
                F.col("name").isNull()
                | F.col("price").isNull()
                | F.col("stock").isNull()
                | F.coalesce(F.col("price") <= 0, F.lit(True))
            ).cast("int")
        ).alias("init_bad"),
    )
    recs = (
        recs.join(existing, recs["sku"] == existing["_s"], "left")
        .withColumn("exists", F.col("_s").isNotNull())
        .drop("_s")
    )
    dup = (
        recs.groupBy("batch_id", "sku").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        .select("batch_id").distinct().withColumn("dup", F.lit(True))
    )
    recs = recs.join(dup, "batch_id", "left").withColumn("dup", F.coalesce(F.col("dup"), F.lit(False)))
    shared = recs.groupBy("sku").agg(F.count_distinct("batch_id").alias("_b")).filter(F.col("_b") > 1)
    recs = recs.join(shared, "sku", "left").withColumn("shared", F.col("_b").isNotNull()).checkpoint(eager=True)

    def lands(added: Column, applied: Column) -> Column:
        """Whether a record lands after ``applied`` earlier records of its sku added ``added`` units."""
        stock_after = F.coalesce(F.col("init_stock"), F.lit(0)) + added + F.col("stock")
        existing_bad = F.col("exists") & (F.col("init_bad") == 1)
        update_ok = ~existing_bad & F.coalesce(stock_after >= 0, F.lit(False))
        return F.when(F.col("exists") | (applied > 0), update_ok).otherwise(F.col("insert_ok"))

    # Records that share their sku with no other batch are decided once, the others in every pass.
    alone = F.col("shared") | lands(F.lit(0), F.lit(0))
    state = (
        recs.groupBy("batch_id")
        .agg(F.min(~F.col("dup") & F.coalesce(alone, F.lit(True))).alias("alone_ok"))
        .withColumn("ok", F.col("alone_ok"))
        .checkpoint(eager=True)
    )
    contested = recs.filter("shared").checkpoint(eager=True)
    while True:
        before = prefix_sums(
            contested.join(state.select("batch_id", "ok"), "batch_id"),
            "sku",
            "batch_id",
            {
                "added_before": F.when(F.col("ok"), F.col("stock")).otherwise(F.lit(0)),
                "applied_before": F.when(F.col("ok"), F.lit(1)).otherwise(F.lit(0)),
            },
        )
        failed = before.filter(~lands(F.col("added_before"), F.col("applied_before"))).select("batch_id").distinct()
        now = F.col("alone_ok") & F.col("_failed").isNull()
        state = (
            state.join(failed.withColumn("_failed", F.lit(True)), "batch_id", "left")
            .select("batch_id", "alone_ok", now.alias("ok"), (now != F.col("ok")).alias("changed"))
            .checkpoint(eager=True)
        )
        if not has_rows(state.filter("changed")):
            break
    state = state.select("batch_id", "ok")

    applied = recs.join(state.filter("ok"), "batch_id", "left_semi")
    applied = prefix_sums(applied, "sku", "batch_id", {"applied_before": F.lit(1)}).checkpoint(eager=True)
    added = applied.groupBy(F.col("sku").alias("_s")).agg(F.sum("stock").alias("_add"))
    inserts = applied.filter(~F.col("exists") & (F.col("applied_before") == 0))
    inserted = assign_ids(
        inserts.select("upsert_id", "category_id", "name", "price", "sku"),
        products,
        "product_id",
        ["upsert_id"],
    )
    inserted = inserted.join(added, inserted["sku"] == added["_s"]).select(
        "product_id", "category_id", "name", "price",
        F.col("_add").cast("int").alias("stock"), "sku", ts_ntz(as_of).alias("created_at"),
    )
    touched = products.join(added, products["sku"] == added["_s"], "left")
    next_existing = touched.select(
        "product_id", "category_id", "name", "price",
        F.when(F.col("_add").isNotNull(), (F.col("stock") + F.col("_add")).cast("int"))
        .otherwise(F.col("stock"))
        .alias("stock"),
        "sku",
        F.when(F.col("_add").isNotNull(), ts_ntz(as_of)).otherwise(F.col("created_at")).alias("created_at"),
        F.col("_add").isNotNull().alias("_changed"),
    )
    changed_rows = next_existing.filter("_changed").drop("_changed").unionByName(inserted)
    next_products = next_existing.drop("_changed").unionByName(inserted)
    return changed_rows, next_products, state
