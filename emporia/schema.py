"""Declared shape and rules of the shop tables.

Each table is described once, as data: column types, required columns, string length limits, CHECK
rules, unique keys, foreign keys and defaults for omitted columns. Readers, loaders and the integrity
checks all work from these specs, so a rule is stated in exactly one place.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Order statuses and payment methods allowed by the schema, as stored (Spanish codes).
ORDER_STATUSES = ("PENDIENTE", "PAGADO", "ENVIADO", "ENTREGADO", "CANCELADO")
PAYMENT_METHODS = ("TARJETA", "PAYPAL", "TRANSFERENCIA")

# Email format the users table accepts; matched ignoring case and anchored at the very end (\z), so
# a trailing newline fails.
EMAIL_PATTERN = r"(?i)^[A-Za-z0-9._+%-]+@[A-Za-z0-9.-]+[.][A-Za-z]+\z"

# Amounts of money from here on do not fit the decimal(12,2) of subtotals, totals and payments.
AMOUNT_LIMIT = 10**10

SHOP_TABLES = ("users", "categories", "products", "order_headers", "order_items", "payments")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: str
    required: bool = False
    max_len: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    # rule name -> function from the column to a boolean Column that is true when the row passes.
    checks: dict[str, tuple[str, Callable[[Column], Column]]] = field(default_factory=dict)
    # column -> default used when a load or insert omits the column; as_of is the job clock.
    defaults: dict[str, Callable[[Column], Column]] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, spark_type(c.dtype), True) for c in self.columns])

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def limited(self) -> list[tuple[str, int]]:
        return [(c.name, c.max_len) for c in self.columns if c.max_len is not None]


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
}
ORDER_LINE_TYPE = T.StructType(
    [
        T.StructField("product_id", T.LongType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("unit_price", T.DecimalType(10, 2), True),
    ]
)


def spark_type(dtype: str) -> T.DataType:
    """The Spark type for a declared type name used in the specs."""
    if dtype in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[dtype]
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", dtype)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    if dtype == "array<order_line>":
        return T.ArrayType(ORDER_LINE_TYPE, True)
    raise ValueError(f"unknown declared type {dtype}")


def _as_of_default(as_of: Column) -> Column:
    return as_of


USERS = TableSpec(
    "users",
    (
        ColumnSpec("user_id", "bigint", True),
        ColumnSpec("name", "string", True, 100),
        ColumnSpec("email", "string", True, 100),
        ColumnSpec("password_hash", "string", True, 255),
        ColumnSpec("registered_at", "timestamp_ntz"),
        ColumnSpec("is_active", "boolean"),
        ColumnSpec("country", "string", False, 50),
    ),
    unique=("user_id", "email"),
    checks={"check:email": ("email", lambda c: c.rlike(EMAIL_PATTERN))},
    defaults={"registered_at": _as_of_default, "is_active": lambda _: F.lit(True)},
)

CATEGORIES = TableSpec(
    "categories",
    (
        ColumnSpec("category_id", "bigint", True),
        ColumnSpec("name", "string", True, 50),
        ColumnSpec("description", "string"),
        ColumnSpec("is_active", "boolean"),
    ),
    unique=("category_id", "name"),
    defaults={"is_active": lambda _: F.lit(True)},
)

PRODUCTS = TableSpec(
    "products",
    (
        ColumnSpec("product_id", "bigint", True),
        ColumnSpec("category_id", "bigint"),
        ColumnSpec("name", "string", True, 150),
        ColumnSpec("price", "decimal(10,2)", True),
        ColumnSpec("stock", "int", True),
        ColumnSpec("sku", "string", True, 20),
        ColumnSpec("created_at", "timestamp_ntz"),
    ),
    unique=("product_id", "sku"),
    foreign_keys=(ForeignKey("category_id", "categories", "category_id"),),
    checks={
        "check:price": ("price", lambda c: c > 0),
        "check:stock": ("stock", lambda c: c >= 0),
    },
    defaults={"stock": lambda _: F.lit(0), "created_at": _as_of_default},
)

ORDER_HEADERS = TableSpec(
    "order_headers",
    (
        ColumnSpec("order_id", "bigint", True),
        ColumnSpec("user_id", "bigint"),
        ColumnSpec("ordered_at", "timestamp_ntz"),
        ColumnSpec("status", "string", False, 20),
        ColumnSpec("total", "decimal(12,2)"),
    ),
    unique=("order_id",),
    foreign_keys=(ForeignKey("user_id", "users", "user_id"),),
    checks={"check:status": ("status", lambda c: c.isin(*ORDER_STATUSES))},
    defaults={
        "ordered_at": _as_of_default,
        "status": lambda _: F.lit("PENDIENTE"),
        "total": lambda _: F.lit(0).cast("decimal(12,2)"),
    },
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        ColumnSpec("item_id", "bigint", True),
        ColumnSpec("order_id", "bigint"),
        ColumnSpec("product_id", "bigint"),
        ColumnSpec("quantity", "int", True),
        ColumnSpec("unit_price", "decimal(10,2)", True),
        ColumnSpec("subtotal", "decimal(12,2)"),
    ),
    unique=("item_id",),
    foreign_keys=(
        ForeignKey("order_id", "order_headers", "order_id"),
        ForeignKey("product_id", "products", "product_id"),
    ),
    checks={"check:quantity": ("quantity", lambda c: c > 0)},
)

PAYMENTS = TableSpec(
    "payments",
    (
        ColumnSpec("payment_id", "bigint", True),
        ColumnSpec("order_id", "bigint"),
        ColumnSpec("paid_at", "timestamp_ntz"),
        ColumnSpec("method", "string", False, 50),
        ColumnSpec("amount", "decimal(12,2)", True),
        ColumnSpec("external_txn_id", "string", False, 100),
    ),
    unique=("payment_id", "order_id"),
    foreign_keys=(ForeignKey("order_id", "order_headers", "order_id"),),
    checks={"check:method": ("method", lambda c: c.isin(*PAYMENT_METHODS))},
    defaults={"paid_at": _as_of_default},
)

INACTIVE_USER_LOG = TableSpec(
    "inactive_user_log",
    (
        ColumnSpec("log_id", "bigint", True),
        ColumnSpec("user_id", "bigint"),
        ColumnSpec("reported_at", "timestamp_ntz"),
    ),
    unique=("log_id",),
    defaults={"reported_at": _as_of_default},
)

# Raw inputs the jobs receive besides the six tables.
PURCHASE_REQUESTS = TableSpec(
    "purchase_requests",
    (
        ColumnSpec("request_id", "bigint", True),
        ColumnSpec("user_id", "bigint"),
        ColumnSpec("product_id", "bigint"),
        ColumnSpec("total", "decimal(12,2)"),
        ColumnSpec("requested_at", "timestamp_ntz"),
    ),
)

PRODUCT_UPSERTS = TableSpec(
    "product_upserts",
    (
        ColumnSpec("upsert_id", "bigint", True),
        ColumnSpec("batch_id", "bigint"),
        ColumnSpec("sku", "string"),
        ColumnSpec("category_id", "bigint"),
        ColumnSpec("name", "string"),
        ColumnSpec("price", "decimal(10,2)"),
        ColumnSpec("stock", "int"),
        ColumnSpec("received_at", "timestamp_ntz"),
    ),
)

ORDER_SUBMISSIONS = TableSpec(
    "order_submissions",
    (
        ColumnSpec("submission_id", "bigint", True),
        ColumnSpec("user_id", "bigint"),
        ColumnSpec("submitted_at", "timestamp_ntz"),
        ColumnSpec("arrived_at", "timestamp_ntz"),
        ColumnSpec(
            "lines", "array<order_line>"
        ),
    ),
)

COPY_LINES = TableSpec(
    "copy_lines",
    (
        ColumnSpec("line_id", "bigint", True),
        ColumnSpec("target", "string"),
        ColumnSpec("block_no", "int"),
        ColumnSpec("line", "string"),
    ),
)

SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (
        USERS,
        CATEGORIES,
        PRODUCTS,
        ORDER_HEADERS,
        ORDER_ITEMS,
        PAYMENTS,
        INACTIVE_USER_LOG,
        PURCHASE_REQUESTS,
        PRODUCT_UPSERTS,
        ORDER_SUBMISSIONS,
        COPY_LINES,
    )
}

# Columns the tab-delimited bulk format carries per table, in file order; the rest take defaults
# (keys come from the loader).
LOAD_COLUMNS: dict[str, tuple[str, ...]] = {
    "users": ("name", "email", "password_hash", "registered_at", "is_active", "country"),
    "categories": ("name", "description"),
    "products": ("category_id", "name", "price", "stock", "sku"),
    "order_headers": ("user_id", "ordered_at", "status", "total"),
    "order_items": ("order_id", "product_id", "quantity", "unit_price"),
    "payments": ("order_id", "method", "amount"),
}
