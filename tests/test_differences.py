"""What the maintenance script would change, and payments booked to the orders they belong to."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest

from compare import multiset
from emporia.operators.differences import table_changes
from emporia.plans import maintenance_jobs, replay_jobs
from emporia.schema import SPECS
from emporia.sources.tables import load_table

STEPS = (
    maintenance_jobs.reprice_by_category,
    maintenance_jobs.restock,
    maintenance_jobs.cancel_stale_orders,
    maintenance_jobs.deactivate_users_without_orders,
    maintenance_jobs.drop_empty_categories,
    maintenance_jobs.purge_cancelled_items,
    maintenance_jobs.soft_delete_orders,
    maintenance_jobs.archive_products,
)


def as_text(value) -> str | None:
    return None if value is None else str(value).lower() if isinstance(value, bool) else str(value)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_changes_are_those_of_the_jobs_one_after_another(spark, data_root, dataset):
    given = folder = f"{data_root}/{dataset}"
    for step in STEPS:
        last, folder = folder, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tables"
        step(spark, last, folder)
    want = []
    for name in ("users", "categories", "products", "order_headers", "order_items"):
        old, new = ({r[0]: r for r in load_table(spark, d, name).collect()} for d in (given, folder))
        assert new.keys() <= old.keys()
        for key, row in old.items():
            if key not in new:
                want.append((name, key, "deleted", "*", None, None))
                continue
            for column in SPECS[name].names:
                if row[column] != new[key][column]:
                    want.append((name, key, "updated", column, as_text(row[column]), as_text(new[key][column])))
    assert {w[2] for w in want} == {"deleted", "updated"}
    assert multiset(replay_jobs.maintenance_changes(spark, given).collect()) == multiset(want)


def test_added_repeated_and_null_rows(spark):
    schema = SPECS["products"].struct
    row = lambda key, name, price="1.50": (key, 1, name, price and Decimal(price), 1, "s", None)
    before = spark.createDataFrame([row(1, "a"), row(1, "a"), row(2, None), row(3, "b", None), row(None, "x")], schema)
    after = spark.createDataFrame([row(1, "a"), row(1, "a"), row(2, ""), row(3, "b", "2.00"), row(4, "new"), row(None, "x")], schema)
    assert table_changes("products", before, before).count() == 0
    assert {tuple(r)[1:] for r in table_changes("products", before, after).collect()} == {
        (2, "updated", "name", None, ""),
        (3, "updated", "price", None, "2.00"),
        (4, "added", "*", None, None),
    }


def test_booked_payments_are_not_matched_again(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    given = f"{data_root}/sf0.1"
    first = maintenance_jobs.match_stray_payments(spark, given, f"{folder}/1").collect()
    booked = {r.payment_id: r.order_id for r in first if r.outcome == "matched"}
    assert booked and len(set(booked.values())) == len(booked)
    old, new = ({r.payment_id: r for r in load_table(spark, d, "payments").collect()} for d in (given, f"{folder}/1"))
    assert {k: new[k].order_id for k in old if new[k] != old[k]} == booked
    again = maintenance_jobs.match_stray_payments(spark, f"{folder}/1", f"{folder}/2")
    assert {r.payment_id: r.outcome for r in again.collect()} == {r.payment_id: r.outcome for r in first if r.outcome != "matched"}
