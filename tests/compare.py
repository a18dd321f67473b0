"""Order-insensitive comparison of a Spark result with DuckDB reference SQL over the same files."""

from __future__ import annotations

import datetime
from collections import Counter
from decimal import Decimal

import duckdb

VIEW_TABLES = (
    "users",
    "categories",
    "products",
    "order_headers",
    "order_items",
    "payments",
    "purchase_requests",
    "product_upserts",
    "order_submissions",
    "copy_lines",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in VIEW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("dec", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, datetime.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, int) and not isinstance(v, bool):
        return ("dec", str(Decimal(v).normalize()))
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, tables_dir: str, sql: str, ignore_columns: tuple[str, ...] = ()):
    cols, expected = duckdb_rows(tables_dir, sql)
    assert [c for c in spark_df.columns] == cols, (spark_df.columns, cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore_columns]
    got = multiset(tuple(r[i] for i in keep) for r in spark_df.collect())
    want = multiset(tuple(r[i] for i in keep) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; extra {sum(extra.values())} e.g. {list(extra)[:3]}"
    )
