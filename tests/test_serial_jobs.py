"""Order-dependent jobs compared with plain sequential models of their semantics."""

from __future__ import annotations

import tempfile

import pytest

from compare import multiset
from emporia.plans import batch_jobs, load_jobs
from emporia.schema import SHOP_TABLES
from emporia.sources.tables import load_tables, path_exists, table_path
from serial_models import bulk_load_serial, intake_serial, upsert_products_serial


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_upsert_products_matches_serial_batches(spark, data_root, dataset):
    tables_dir = f"{data_root}/{dataset}"
    got = batch_jobs.upsert_products(spark, tables_dir).collect()
    assert multiset(got) == multiset(upsert_products_serial(tables_dir))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_bulk_load_matches_serial_blocks(spark, data_root, dataset):
    tables_dir = f"{data_root}/{dataset}"
    got = load_jobs.bulk_load_tables(spark, tables_dir).collect()
    assert multiset(got) == multiset(bulk_load_serial(tables_dir))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_upsert_batch_outcomes_match_serial_batches(spark, data_root, dataset):
    tables_dir = f"{data_root}/{dataset}"
    got = batch_jobs.upsert_batch_outcomes(spark, tables_dir).collect()
    assert multiset(got) == multiset(upsert_products_serial(tables_dir, outcomes=True))


def test_bulk_load_rejects_explain_every_failed_block(spark, data_root):
    from pyspark.sql import functions as F

    tables_dir = f"{data_root}/sf0.01"
    blocks = load_jobs.bulk_load_tables(spark, tables_dir)
    rejects = load_jobs.bulk_load_rejects(spark, tables_dir)
    per_block = rejects.groupBy("target", "block_no").agg(F.count("*").alias("n"))
    joined = {(r.target, r.block_no): (r.loaded, r.n) for r in blocks.join(per_block, ["target", "block_no"], "left").collect()}
    assert all((loaded and n is None) or (not loaded and n >= 1) for loaded, n in joined.values())
    reasons = {r.reason.split(":")[0] for r in rejects.collect()}
    assert {"foreign_key", "unique"} <= reasons


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_intake_matches_records_taken_one_by_one(spark, data_root, dataset):
    tables_dir, out = f"{data_root}/{dataset}", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = batch_jobs.apply_intake(spark, tables_dir, out)
    outcomes, stock, new_orders = intake_serial(tables_dir)
    assert multiset(got.collect()) == multiset(outcomes)
    assert all(path_exists(spark, table_path(out, name)) for name in SHOP_TABLES)
    before, after = load_tables(spark, tables_dir), load_tables(spark, out)
    assert multiset(after["products"].select("product_id", "stock").collect()) == multiset(stock)
    added = {name: after[name].join(before[name], before[name].columns[0], "left_anti").cache() for name in SHOP_TABLES}
    for name in SHOP_TABLES:  # rows are only added, under keys of their own
        key = before[name].columns[0]
        assert after[name].count() == before[name].count() + added[name].count()
        assert added[name].select(key).distinct().count() == added[name].count()
    assert multiset(added["order_headers"].select("user_id", "total").collect()) == multiset(new_orders)
    assert added["order_headers"].where("status <> 'PAGADO'").count() == 0
    landed = sum(ok for source, _, ok, _ in outcomes if source == "order_submissions")
    assert added["payments"].where("method = 'TARJETA'").join(added["order_headers"], "order_id").where("amount = total").count() == landed
    assert added["order_items"].select("order_id").distinct().count() == landed
    rejected = sum(not ok for _, _, ok, _ in outcomes)
    assert sum(spark.read.parquet(f"{out}/{name}.parquet").where("reason is not null").count() for name in ("rejected_requests", "rejected_submissions")) == rejected
    batch_jobs.apply_intake(spark, out, f"{out}/again").collect()  # the raw inputs are found in the first folder
