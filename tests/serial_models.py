"""Plain sequential models of order-dependent jobs, used as brute-force models in tests.

They process input one record or batch at a time, exactly as the jobs' documentation describes, on small
tables loaded into memory with DuckDB.
"""

from __future__ import annotations

from compare import duckdb_rows


def upsert_products_serial(tables_dir: str, outcomes: bool = False):
    """Final state of changed or inserted products, applying batches one by one.

    With ``outcomes``, returns (batch_id, landed, records) per batch instead.
    """
    rows, changed, batches, landed = applied_upserts(tables_dir)
    if outcomes:
        return [(b, landed[b], len(batches[b])) for b in sorted(batches)]
    return [tuple(rows[pid][i] for i in (0, 5, 1, 2, 3, 4, 6)) for pid in sorted(changed)]


def applied_upserts(tables_dir: str):
    """(all products by id, ids changed, records per batch, whether each batch landed)."""
    _, products = duckdb_rows(tables_dir, "SELECT product_id, category_id, name, price, stock, sku, created_at FROM products")
    _, cats = duckdb_rows(tables_dir, "SELECT DISTINCT category_id FROM categories WHERE category_id IS NOT NULL")
    _, recs = duckdb_rows(
        tables_dir,
        "SELECT upsert_id, batch_id, sku, category_id, name, price, stock FROM product_upserts ORDER BY batch_id, upsert_id",
    )
    known_cats = {c[0] for c in cats}
    rows = {p[0]: list(p) for p in products}
    by_sku: dict[str, list[int]] = {}
    for pid, r in rows.items():
        if r[5] is not None:
            by_sku.setdefault(r[5], []).append(pid)
    next_id = max([p for p in rows] or [0])
    changed: set[int] = set()
    import datetime

    as_of = datetime.datetime(2027, 1, 1)
    batches: dict[int, list] = {}
    for r in recs:
        batches.setdefault(r[1], []).append(r)
    landed: dict[int, bool] = {}
    for b in sorted(batches):
        recs_b = sorted(batches[b], key=lambda r: r[0])
        skus = [r[2] for r in recs_b]
        landed[b] = False
        if len(set(skus)) != len(skus):
            continue
        staged = {pid: list(v) for pid, v in rows.items()}
        staged_sku = {k: list(v) for k, v in by_sku.items()}
        ok = True
        new_ids = []
        nid = next_id
        for upsert_id, _, sku, cat, name, price, stock in recs_b:
            if sku in staged_sku:
                for pid in staged_sku[sku]:
                    row = staged[pid]
                    new_stock = None if row[4] is None or stock is None else row[4] + stock
                    row[4] = new_stock
                    row[6] = as_of
                    if row[2] is None or row[3] is None or new_stock is None or row[3] <= 0 or new_stock < 0:
                        ok = False
            else:
                if None in (name, price, stock, sku) or price <= 0 or stock < 0 or (cat is not None and cat not in known_cats):
                    ok = False
                nid += 1
                staged[nid] = [nid, cat, name, price, stock, sku, as_of]
                staged_sku[sku] = [nid]
                new_ids.append(nid)
        if ok:
            touched = {pid for s in skus for pid in staged_sku[s]}
            rows, by_sku, next_id = staged, staged_sku, nid
            changed |= touched
            landed[b] = True
    return rows, changed, batches, landed


_LOAD_COLUMNS = {
    "users": [("name", "s", True, 100), ("email", "s", True, 100), ("password_hash", "s", True, 255),
              ("registered_at", "ts", False, None), ("is_active", "b", False, None), ("country", "s", False, 50)],
    "categories": [("name", "s", True, 50), ("description", "s", False, None)],
    "products": [("category_id", "i", False, None), ("name", "s", True, 150), ("price", "d", True, None),
                 ("stock", "i", True, None), ("sku", "s", True, 20)],
    "order_headers": [("user_id", "i", False, None), ("ordered_at", "ts", False, None), ("status", "s", False, 20),
                      ("total", "d", False, None)],
    "order_items": [("order_id", "i", False, None), ("product_id", "i", False, None), ("quantity", "i", True, None),
                    ("unit_price", "d", True, None)],
    "payments": [("order_id", "i", False, None), ("method", "s", False, 50), ("amount", "d", True, None)],
}
_FK = {"products": {"category_id": "categories"}, "order_headers": {"user_id": "users"},
       "order_items": {"order_id": "order_headers", "product_id": "products"}, "payments": {"order_id": "order_headers"}}
_UNIQUE = {"users": "email", "categories": "name", "products": "sku", "payments": "order_id"}


def _parse_line(target: str, line: str):
    import re
    from decimal import Decimal, InvalidOperation

    cols = _LOAD_COLUMNS[target]
    parts = line.split("\t")
    if len(parts) != len(cols):
        return None
    out = {}
    for (name, kind, required, limit), raw in zip(cols, parts):
        v = None if raw == "\\N" else raw
        if v is not None:
            if kind == "i":
                if not re.fullmatch(r"\s*[+-]?\d+\s*", v):
                    return None
                v = int(v)
            elif kind == "d":
                try:
                    v = Decimal(v.strip())
                except InvalidOperation:
                    return None
            elif kind == "ts":
                if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
                    return None
            elif kind == "b":
                if v not in ("true", "false"):
                    return None
        if required and v is None:
            return None
        if limit is not None and v is not None and len(v) > limit:
            return None
        out[name] = v
    email = out.get("email")
    if target == "users" and email is not None and not re.fullmatch(
        r"[A-Za-z0-9._+%-]+@[A-Za-z0-9.-]+[.][A-Za-z]+", email, flags=re.I
    ):
        return None
    if target == "products" and (out["price"] <= 0 or out["stock"] < 0):
        return None
    if target == "order_headers" and out["status"] is not None and out["status"] not in (
        "PENDIENTE", "PAGADO", "ENVIADO", "ENTREGADO", "CANCELADO"):
        return None
    if target == "order_items" and out["quantity"] <= 0:
        return None
    if target == "payments" and out["method"] is not None and out["method"] not in ("TARJETA", "PAYPAL", "TRANSFERENCIA"):
        return None
    return out


def bulk_load_serial(tables_dir: str):
    """(target, block_no, lines, loaded_rows, loaded) per block, loading blocks one at a time."""
    _, lines = duckdb_rows(tables_dir, "SELECT line_id, target, block_no, line FROM copy_lines")
    loaded_lines: dict[str, set] = {t: set() for t in _LOAD_COLUMNS}
    seen_keys: dict[str, set] = {t: set() for t in _UNIQUE}
    report = []
    for target in ("users", "categories", "products", "order_headers", "order_items", "payments"):
        blocks: dict[int, list] = {}
        for line_id, t, block_no, line in lines:
            if t == target:
                blocks.setdefault(block_no, []).append((line_id, line))
        for b in sorted(blocks):
            rows = [(_id, _parse_line(target, ln)) for _id, ln in blocks[b]]
            ok = all(r is not None for _, r in rows)
            if ok:
                for _, r in rows:
                    for col, parent in _FK.get(target, {}).items():
                        if r[col] is not None and r[col] not in loaded_lines[parent]:
                            ok = False
            if ok and target in _UNIQUE:
                keys = [r[_UNIQUE[target]] for _, r in rows if r[_UNIQUE[target]] is not None]
                if len(set(keys)) != len(keys) or set(keys) & seen_keys[target]:
                    ok = False
            if ok:
                loaded_lines[target] |= {i for i, _ in rows}
                if target in _UNIQUE:
                    seen_keys[target] |= {r[_UNIQUE[target]] for _, r in rows if r[_UNIQUE[target]] is not None}
            n = len(rows)
            report.append((target, b, n, n if ok else 0, ok))
    return report


def intake_serial(tables_dir: str):
    """(outcomes, stock per product, new orders by source) of all raw inputs, taken one record at a time."""
    products, _, _, _ = applied_upserts(tables_dir)
    users = {r[0] for r in duckdb_rows(tables_dir, "SELECT user_id FROM users")[1]}
    requests = {r[0]: r for r in duckdb_rows(tables_dir, "SELECT request_id, user_id, product_id, total FROM purchase_requests")[1]}
    submissions = {r[0]: r for r in duckdb_rows(tables_dir, "SELECT submission_id, user_id, lines FROM order_submissions")[1]}
    outcomes, orders = [], []
    for request_id in sorted(requests):
        _, user, product, total = requests[request_id]
        reason = "unknown_user" if user not in users else "unknown_product" if product not in products else None
        if reason is None and (products[product][4] is None or products[product][4] < 1):
            reason = "out_of_stock"
        if reason is None:
            products[product][4] -= 1
            orders.append((user, total))
        outcomes.append(("purchase_requests", request_id, reason is None, reason))
    for submission_id in sorted(submissions):
        _, user, lines = submissions[submission_id]
        bad = any(
            line["product_id"] not in products or line["unit_price"] is None or line["quantity"] is None or line["quantity"] < 1 for line in lines
        )
        reason = "unknown_user" if user not in users else "no_lines" if not lines else "bad_line" if bad else None
        if reason is None:
            orders.append((user, sum(line["quantity"] * line["unit_price"] for line in lines)))
        outcomes.append(("order_submissions", submission_id, reason is None, reason))
    return outcomes, [(p, row[4]) for p, row in products.items()], orders
