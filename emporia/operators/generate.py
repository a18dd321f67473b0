"""Reproducible generation of shop tables at any scale, as distributed Spark jobs.

Every table starts from ``spark.range`` and every random choice is a hash draw of
``(seed, column, row id)``, so the output does not depend on partitioning or task order. Text comes
from pools (first names, last names, countries, words, email domains), normally derived from
existing tables, and is attached with :func:`assign_random`, an equi-join on a drawn pool index.

Three load profiles set the sizes and value ranges:

* ``light``: 50 users, 10 categories, 100 products, 50 paid orders of 1-3 lines, a card payment each;
* ``medium``: 2,000 users, 20 categories, 5,000 products, 3,000 delivered orders of two distinct
  products, PAYPAL payments for positive totals;
* ``bulk``: 100,000 users and products, 50 categories, 1,000,000 orders with a flat total of 100,
  500,000 random lines and card payments for the first half of the orders.

Growing tables are multiplied by ``scale``; categories are fixed per profile.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.columns import DEFAULT_AS_OF, draw, draw_between, draw_unit, ts_ntz
from emporia.operators.keys import number_rows
from emporia.schema import SPECS


@dataclass(frozen=True)
class Profile:
    name: str
    users: int
    categories: int
    products: int
    orders: int
    lines: int  # bulk: total lines; other profiles derive lines per order
    payments: int  # bulk: payments for the first orders; other profiles pay by rule


PROFILES = {
    "light": Profile("light", 50, 10, 100, 50, 0, 0),
    "medium": Profile("medium", 2_000, 20, 5_000, 3_000, 0, 0),
    "bulk": Profile("bulk", 100_000, 50, 100_000, 1_000_000, 500_000, 500_000),
}

# Letters folded to ASCII when building email local parts.
_ACCENTED = "áéíóúàèìòùäëïöüâêîôûñçÁÉÍÓÚÀÈÌÒÙÄËÏÖÜÂÊÎÔÛÑÇ"
_FOLDED = "aeiouaeiouaeiouaeiouncAEIOUAEIOUAEIOUAEIOUNC"


def profile(level: str) -> Profile:
    """The named profile; an unknown level means light."""
    return PROFILES.get(level, PROFILES["light"])


def scaled(n: int, scale: float) -> int:
    return max(1, int(round(n * scale)))


# --------------------------------------------------------------------------- random pool choice

def distinct_draws(seed: int, label: str, k: int, n: Column, *keys: Column) -> Column:
    """An array of ``k`` different draws from 0..n-1, every ordered choice being equally likely.

    Draw i picks one of the n - i values that are left: it counts up past those taken already.
    """

    def add(taken: Column, i: Column) -> Column:
        left = F.pmod(draw(seed, label, *keys, i), n - i)
        value = F.aggregate(F.array_sort(taken), left, lambda x, t: x + F.when(t <= x, 1).otherwise(0).cast("bigint"))
        return F.concat(taken, F.array(value))

    return F.aggregate(F.sequence(F.lit(0), F.lit(k - 1)), F.array().cast("array<bigint>"), add)


def number_pool(pool: DataFrame, index: str = "_pool_idx") -> tuple[DataFrame, int]:
    """Number pool rows 0..n-1 in a deterministic order; returns (numbered pool, n)."""
    numbered = number_rows(pool, sorted(pool.columns), name=index, start=0)
    n = numbered.count()
    return numbered, n


def assign_random(
    rows: DataFrame,
    key: str,
    pool: DataFrame,
    k: int = 1,
    seed: int = 0,
    replace: bool = True,
    label: str = "pick",
    numbered: tuple[DataFrame, int] | None = None,
) -> DataFrame:
    """Attach ``k`` randomly chosen pool rows to each row of ``rows`` (identified by ``key``).

    Adds ``draw_no`` (0..k-1) and the pool's columns. Without replacement the ``k`` choices of a
    row are distinct (``k`` may not exceed the pool size). Draws depend only on (seed, label, key,
    draw_no). The pool is numbered once and joined on the drawn index, an equi-join with no cross product.
    """
    pool_n, n = numbered if numbered is not None else number_pool(pool)
    if n == 0:
        raise ValueError("cannot draw from an empty pool")
    if not replace and k > n:
        raise ValueError(f"cannot draw {k} distinct rows from a pool of {n}")
    rk = F.col(key)
    if replace:
        places = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.pmod(draw(seed, label, rk, i), F.lit(n)))
    else:
        places = distinct_draws(seed, label, k, F.lit(n).cast("bigint"), rk)
    expanded = rows.select("*", F.posexplode(places).alias("draw_no", "_pool_idx"))
    return expanded.join(pool_n, "_pool_idx").drop("_pool_idx")


def pick_one(rows: DataFrame, key: str, pool: DataFrame, column: str, alias: str, seed: int, label: str) -> DataFrame:
    """Attach one random value of ``pool[column]`` to each row as ``alias``."""
    chosen = assign_random(rows, key, pool.select(F.col(column).alias(alias)), 1, seed, True, label)
    return chosen.drop("draw_no")


def pick_word(
    rows: DataFrame,
    key: str,
    pools: Pools,
    pool: str,
    alias: str,
    seed: int,
    label: str,
    k: int = 1,
    replace: bool = True,
    keep_draw: bool = False,
) -> DataFrame:
    """Attach ``k`` random values of a text pool (numbered once per pools object) as ``alias``.

    ``draw_no`` is kept when ``k`` exceeds 1 or ``keep_draw`` is set.
    """
    pool_n, n = pools.numbered(pool)
    chosen = assign_random(
        rows, key, None, k, seed, replace, label, numbered=(pool_n.withColumnRenamed("v", alias), n)
    )
    return chosen if (k > 1 or keep_draw) else chosen.drop("draw_no")


# --------------------------------------------------------------------------- pools

@dataclass
class Pools:
    """Text pools, each a one-column DataFrame ``v``; each is numbered once, when first drawn from."""

    first_names: DataFrame
    last_names: DataFrame
    countries: DataFrame
    words: DataFrame
    domains: DataFrame

    def __post_init__(self) -> None:
        self._numbered: dict[str, tuple[DataFrame, int]] = {}

    def numbered(self, name: str) -> tuple[DataFrame, int]:
        if name not in self._numbered:
            self._numbered[name] = number_pool(getattr(self, name))
        return self._numbered[name]


def pools_from_tables(users: DataFrame, products: DataFrame) -> Pools:
    """Text pools derived from stored tables: names and countries of users, words of product names."""
    parts = F.split(F.trim(F.col("name")), " +")
    first = users.select(F.element_at(parts, 1).alias("v"))
    last = users.select(F.explode(F.slice(parts, 2, 2)).alias("v"))
    clean = F.col("v").rlike(r"^[\p{L}]{2,30}$")
    words = products.select(F.explode(F.split(F.lower(F.col("name")), "[^\\p{L}]+")).alias("v"))
    domain = F.lower(F.substring_index(F.col("email"), "@", -1))
    domains = users.filter(F.col("email").contains("@")).select(domain.alias("v"))
    return Pools(
        first_names=first.filter(clean).distinct(),
        last_names=last.filter(clean).distinct(),
        countries=users.select(F.col("country").alias("v")).filter(F.col("v").isNotNull() & (F.length("v") <= 50)).distinct(),
        words=words.filter(F.col("v").rlike(r"^[\p{L}]{3,20}$")).distinct(),
        domains=domains.filter(F.col("v").rlike(r"^[a-z0-9-]+(\.[a-z0-9-]+)*\.[a-z]{2,}$")).distinct(),
    )


def _ascii_local(c: Column) -> Column:
    return F.regexp_replace(F.lower(F.translate(c, _ACCENTED, _FOLDED)), "[^a-z0-9]", "")


# --------------------------------------------------------------------------- tables

def generate_users(
    spark: SparkSession, pools: Pools, count: int, level: str = "bulk", seed: int = 0, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """``count`` users with a name, a unique email, a password hash and a country.

    Bulk users have the literal hash ``hash``, registered at midnight of ``as_of``'s day; the other
    profiles use a SHA-256 hex digest and ``as_of``.
    """
    base = spark.range(1, count + 1).withColumnRenamed("id", "user_id")
    named = pick_word(base, "user_id", pools, "first_names", "first", seed, "first_name")
    named = pick_word(named, "user_id", pools, "last_names", "last", seed, "last_name")
    named = pick_word(named, "user_id", pools, "countries", "country", seed, "country")
    named = pick_word(named, "user_id", pools, "domains", "domain", seed, "domain")
    email = F.concat(
        _ascii_local(F.col("first")), F.lit("."), _ascii_local(F.col("last")), F.col("user_id").cast("string"),
        F.lit("@"), F.col("domain"),
    )
    if level == "bulk":
        pwd = F.lit("hash")
        registered = ts_ntz(as_of[:10] + " 00:00:00")
    else:
        pwd = F.sha2(F.concat_ws("|", F.lit(str(seed)), F.lit("password"), F.col("user_id").cast("string")), 256)
        registered = ts_ntz(as_of)
    return named.select(
        "user_id",
        F.concat_ws(" ", "first", "last").alias("name"),
        email.alias("email"),
        pwd.alias("password_hash"),
        registered.alias("registered_at"),
        F.lit(True).alias("is_active"),
        "country",
    )


def generate_categories(
    spark: SparkSession, pools: Pools, level: str = "medium", seed: int = 0
) -> DataFrame:
    """As many categories as the profile has, each named by a random word and its number, described by three more."""
    base = spark.range(1, profile(level).categories + 1).withColumnRenamed("id", "category_id")
    described = pick_word(base, "category_id", pools, "words", "d", seed, "desc", k=3)
    descriptions = described.groupBy("category_id").agg(
        F.concat(F.initcap(F.concat_ws(" ", F.sort_array(F.collect_list(F.struct("draw_no", "d"))).getField("d"))), F.lit("."))
        .alias("description")
    )
    named = pick_word(base, "category_id", pools, "words", "w", seed, "catword").select(
        "category_id", F.concat_ws(" ", F.initcap("w"), F.col("category_id").cast("string")).alias("name")
    )
    return named.join(descriptions, "category_id").select("category_id", "name", "description", F.lit(True).alias("is_active"))


def _digits(number: Column, width: int) -> Column:
    """``number`` in at least ``width`` digits; longer ones are kept whole."""
    text = number.cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def ean13(prefix: str, number: Column) -> Column:
    """``prefix`` (3 digits), ``number`` in 9 digits, or more beyond a billion, and the EAN-13 check digit."""
    body = F.concat(F.lit(prefix), _digits(number, 9))
    digits = [F.substring(body, i, 1).cast("int") for i in range(1, 13)]
    weighted = digits[0]
    for i, d in enumerate(digits[1:], start=2):
        weighted = weighted + d * (3 if i % 2 == 0 else 1)
    check = F.pmod(F.lit(10) - F.pmod(weighted, F.lit(10)), F.lit(10))
    return F.concat(body, check.cast("string"))


def generate_products(
    categories: DataFrame, pools: Pools, count: int, level: str = "medium", seed: int = 0, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """``count`` products with a random existing category, a price, a stock and a unique SKU.

    light: two words, 10.00-1000.00, stock 0-100, EAN-13; medium: three words, 5.00-500.00,
    stock 10-500, ``AB-12345678``; bulk: one word, whole 10-100, stock 100, EAN-13.
    """
    spark = categories.sparkSession
    prof = profile(level)
    base = spark.range(1, count + 1).withColumnRenamed("id", "product_id")
    with_cat = pick_one(base, "product_id", categories.select("category_id"), "category_id", "category_id", seed, "category")
    n_words = {"light": 2, "medium": 3, "bulk": 1}[prof.name]
    words = pick_word(base, "product_id", pools, "words", "w", seed, "pname", k=n_words, keep_draw=True)
    names = words.groupBy("product_id").agg(
        F.concat_ws(" ", F.sort_array(F.collect_list(F.struct("draw_no", "w"))).getField("w")).alias("_words")
    )
    pid = F.col("product_id")
    if prof.name == "light":
        price = draw_between(seed, "price", 1000, 100000, pid).cast("decimal(12,2)") / 100
        stock = draw_between(seed, "stock", 0, 100, pid)
        sku = ean13("750", pid)
    elif prof.name == "medium":
        price = draw_between(seed, "price", 500, 50000, pid).cast("decimal(12,2)") / 100
        stock = draw_between(seed, "stock", 10, 500, pid)
        letters = [F.char(F.lit(65) + draw_between(seed, f"letter{i}", 0, 25, pid)) for i in range(2)]
        sku = F.concat(*letters, F.lit("-"), _digits(pid, 8))
    else:
        price = draw_between(seed, "price", 10, 100, pid)
        stock = F.lit(100)
        sku = ean13("780", pid)
    return with_cat.join(names, "product_id").select(
        "product_id",
        "category_id",
        F.initcap("_words").alias("name"),
        price.cast("decimal(10,2)").alias("price"),
        stock.cast("int").alias("stock"),
        sku.alias("sku"),
        ts_ntz(as_of).alias("created_at"),
    )


def generate_orders(
    users: DataFrame, count: int, level: str = "medium", seed: int = 0, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """``count`` order headers for random existing users.

    light: PAGADO, dated ``as_of``; medium: ENTREGADO, within the 100 days before ``as_of``; bulk:
    ENTREGADO at midnight of ``as_of``'s day with a flat total of 100. Totals of light and medium
    orders are 0 until their lines are summed.
    """
    spark = users.sparkSession
    prof = profile(level)
    base = spark.range(1, count + 1).withColumnRenamed("id", "order_id")
    with_user = pick_one(base, "order_id", users.select("user_id"), "user_id", "user_id", seed, "order_user")
    oid = F.col("order_id")
    if prof.name == "light":
        status, when, total = F.lit("PAGADO"), ts_ntz(as_of), F.lit(0)
    elif prof.name == "medium":
        secs = (draw_unit(seed, "age", oid) * F.lit(100 * 86400)).cast("decimal(18,6)")
        status = F.lit("ENTREGADO")
        when = ts_ntz(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)
        total = F.lit(0)
    else:
        status, when, total = F.lit("ENTREGADO"), ts_ntz(as_of[:10] + " 00:00:00"), F.lit(100)
    return with_user.select(
        "order_id", "user_id", when.alias("ordered_at"), status.alias("status"), total.cast("decimal(12,2)").alias("total")
    )


def generate_order_items(
    orders: DataFrame, products: DataFrame, level: str = "medium", seed: int = 0, count: int | None = None
) -> DataFrame:
    """Order lines with random products and quantities, priced at the product's price.

    light: 1-3 lines per order, products may repeat, quantity 1-3; medium: two distinct products
    per order, quantity 1-4 weighted 1:2:2:1; bulk: ``count`` lines with a random order and
    product, quantity 1 and unit price 50.
    """
    spark = orders.sparkSession
    prof = profile(level)
    priced = products.select("product_id", "price")
    if prof.name == "bulk":
        n = count if count is not None else 0
        base = spark.range(1, n + 1).withColumnRenamed("id", "item_id")
        lines = pick_one(base, "item_id", orders.select("order_id"), "order_id", "order_id", seed, "line_order")
        lines = pick_one(lines, "item_id", priced.select("product_id"), "product_id", "product_id", seed, "line_product")
        return lines.select(
            "item_id", "order_id", "product_id", F.lit(1).alias("quantity"),
            F.lit(50).cast("decimal(10,2)").alias("unit_price"),
            F.lit(50).cast("decimal(12,2)").alias("subtotal"),
        )
    oid = F.col("order_id")
    if prof.name == "light":
        per_order = orders.select("order_id").withColumn("_n", draw_between(seed, "n_lines", 1, 3, oid))
        expanded = per_order.select("order_id", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("line_no"))
        expanded = expanded.withColumn("_line_key", F.concat_ws(":", oid.cast("string"), F.col("line_no").cast("string")))
        chosen = assign_random(expanded, "_line_key", priced, 1, seed, True, "line_product").drop("draw_no")
        qty = draw_between(seed, "qty", 1, 3, F.col("_line_key"))
    else:
        chosen = assign_random(orders.select("order_id"), "order_id", priced, 2, seed, False, "line_products")
        chosen = chosen.withColumn("line_no", F.col("draw_no") + 1).drop("draw_no")
        qty = F.bround(draw_unit(seed, "qty", oid, F.col("line_no")) * 3 + 1, 0)
    lines = chosen.select(
        "order_id", "line_no", "product_id", qty.cast("int").alias("quantity"), F.col("price").alias("unit_price")
    )
    numbered = number_rows(lines, ["order_id", "line_no"], name="item_id")
    return numbered.select(
        "item_id", "order_id", "product_id", "quantity", "unit_price",
        (F.col("quantity") * F.col("unit_price")).cast("decimal(12,2)").alias("subtotal"),
    )


def generate_payments(orders: DataFrame, level: str = "bulk", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Payments of a profile.

    bulk: one TARJETA payment of 100.00 for each of the floor(n/2) orders with the smallest
    order_id, keys 1, 2, ... in order_id order; light: a TARJETA payment of the total for every
    order; medium: a PAYPAL payment of the total for every order with a positive total.
    """
    prof = profile(level)
    now = ts_ntz(as_of)
    if prof.name == "bulk":
        numbered = number_rows(orders.select("order_id"), ["order_id"], name="payment_id")
        half = numbered.count() // 2
        return numbered.filter(F.col("payment_id") <= half).select(
            "payment_id", "order_id", F.lit("TARJETA").alias("method"),
            F.lit(100).cast("decimal(12,2)").alias("amount"), now.alias("paid_at"),
            F.lit(None).cast("string").alias("external_txn_id"),
        )
    method = "TARJETA" if prof.name == "light" else "PAYPAL"
    chosen = orders if prof.name == "light" else orders.filter(F.col("total") > 0)
    numbered = number_rows(chosen.select("order_id", "total"), ["order_id"], name="payment_id")
    return numbered.select(
        "payment_id", "order_id", F.lit(method).alias("method"), F.col("total").alias("amount"),
        now.alias("paid_at"), F.lit(None).cast("string").alias("external_txn_id"),
    )


GENERATE_PAYMENTS_SQL = """
SELECT CAST(rn AS BIGINT) AS payment_id, order_id, 'TARJETA' AS method,
       CAST(100 AS DECIMAL(12,2)) AS amount, TIMESTAMP '2027-01-01 00:00:00' AS paid_at
FROM (SELECT order_id, ROW_NUMBER() OVER (ORDER BY order_id) AS rn, COUNT(*) OVER () AS n FROM order_headers) t
WHERE rn <= n // 2
"""


def generate_dataset(
    spark: SparkSession,
    pools: Pools,
    level: str = "light",
    scale: float = 1.0,
    seed: int = 0,
    as_of: str = DEFAULT_AS_OF,
    sink: Callable[[str, DataFrame], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """All six tables of a load profile, parents first; an unknown level means light.

    Light and medium orders carry the sum of their lines as total; bulk totals stay a flat 100
    (recompute them with the change operators if consistency is wanted). Each table is pinned
    before its children are drawn from it: by ``sink(name, table)``, which should write the table
    and return a scan of it, or else by a checkpoint.
    """
    from emporia.operators.changes import recompute_order_totals

    def pin(name: str, df: DataFrame) -> DataFrame:
        df = df.select(*SPECS[name].names)
        return sink(name, df) if sink is not None else df.checkpoint()

    prof = profile(level)
    users = pin("users", generate_users(spark, pools, scaled(prof.users, scale), prof.name, seed, as_of))
    categories = pin("categories", generate_categories(spark, pools, prof.name, seed))
    products = pin(
        "products", generate_products(categories, pools, scaled(prof.products, scale), prof.name, seed, as_of)
    )
    orders = generate_orders(users, scaled(prof.orders, scale), prof.name, seed, as_of)
    if prof.name == "bulk":
        orders = pin("order_headers", orders)
        items = pin("order_items", generate_order_items(orders, products, prof.name, seed, scaled(prof.lines, scale)))
    else:
        orders = orders.checkpoint()
        items = pin("order_items", generate_order_items(orders, products, prof.name, seed))
        orders = pin("order_headers", recompute_order_totals(orders, items))
    payments = pin("payments", generate_payments(orders, prof.name, as_of))
    return {
        "users": users, "categories": categories, "products": products,
        "order_headers": orders, "order_items": items, "payments": payments,
    }
