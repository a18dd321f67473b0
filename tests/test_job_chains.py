"""Jobs that go on from the result of another, and logs and archives that last."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from compare import multiset
from emporia.__main__ import main
from emporia.functions.columns import sanitize_text
from emporia.operators.quality import with_subtotal
from emporia.plans import load_jobs, maintenance_jobs, table_jobs
from emporia.schema import SHOP_TABLES
from emporia.sources.tables import follow, load_table, load_tables, path_exists
from emporia.sources.tsv import BadLoadLine


@pytest.fixture
def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_settling_twice_adds_nothing_more(spark, data_root, folder):
    first = maintenance_jobs.settle_orders(spark, f"{data_root}/sf0.001", f"{folder}/1")
    assert first.count() > 0
    assert maintenance_jobs.settle_orders(spark, f"{folder}/1", f"{folder}/2").count() == 0
    payments = load_table(spark, f"{folder}/2", "payments")
    assert payments.count() == load_table(spark, f"{data_root}/sf0.001", "payments").count() + first.count()


def test_a_log_goes_on_where_it_ended(spark, data_root, folder):
    log = f"{folder}/log.parquet"
    runs = [maintenance_jobs.log_inactive_users(spark, f"{data_root}/sf0.001", log_path=log).collect() for _ in range(2)]
    assert [r.user_id for r in runs[0]] == [r.user_id for r in runs[1]]
    assert sorted(r.log_id for r in spark.read.parquet(log).collect()) == list(range(1, 2 * len(runs[0]) + 1))


def test_archiving_adds_to_an_archive(spark, data_root, folder):
    archive, tables_dir = f"{folder}/archive.parquet", f"{data_root}/sf0.01"
    first = maintenance_jobs.archive_products(spark, tables_dir, f"{folder}/1", archive_path=archive).collect()
    again = maintenance_jobs.archive_products(spark, f"{folder}/1", f"{folder}/2", archive_path=archive).collect()
    assert first and not again
    assert multiset(spark.read.parquet(archive).collect()) == multiset(first)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_text_restores_all_tables(spark, data_root, folder, dataset):
    tables_dir = f"{data_root}/{dataset}"
    report = {(r.table_name, r.column_name): r for r in load_jobs.reload_tables_from_text(spark, tables_dir, folder).collect()}
    before, after = load_tables(spark, tables_dir), load_tables(spark, folder)
    for name, df in before.items():
        df = with_subtotal(df) if name == "order_items" else df
        clean = [sanitize_text(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes]
        assert multiset(after[name].collect()) == multiset(df.select(clean).collect())
        for c, t in df.dtypes:
            if c != "subtotal":
                r = report.pop((name, c))
                odd = df.where(F.col(c).rlike(r"[\t\n\\\\]")).count() if t == "string" else 0
                assert (r.loaded_rows, r.null_values, r.changed_values) == (df.count(), df.where(F.col(c).isNull()).count(), odd)
    assert not report


def test_a_malformed_line_replaces_no_table(spark, data_root, folder):
    load_jobs.reload_tables_from_text(spark, f"{data_root}/odd", f"{folder}/1")
    # A made-up line with text where the amount belongs.
    spark.createDataFrame([("1\t2\t\\N\tPAYPAL\tmucho\tx",)], "line string").write.mode("append").text(f"{folder}/1/text/payments_tsv")
    with pytest.raises(BadLoadLine, match="type:amount"):
        load_jobs.reload_tables_from_text(spark, f"{data_root}/odd", f"{folder}/2", text_dir=f"{folder}/1/text")
    assert not any(path_exists(spark, f"{folder}/2/{name}.parquet") for name in SHOP_TABLES)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_cleaned_tables_keep_the_schema(spark, data_root, folder, dataset):
    tables_dir = f"{data_root}/{dataset}"
    rejected = maintenance_jobs.clean_shop_tables(spark, tables_dir, f"{folder}/1")
    assert rejected.count() > 0
    before, after = load_tables(spark, tables_dir), load_tables(spark, f"{folder}/1")
    for name, df in before.items():
        quarantined = spark.read.parquet(f"{folder}/1/{name}_rejected.parquet").drop("reason")
        columns = [c for c in df.columns if c != "subtotal"]
        assert multiset(after[name].union(quarantined).select(columns).collect()) == multiset(df.select(columns).collect())
    assert table_jobs.integrity_audit(spark, f"{folder}/1").count() == 0
    assert maintenance_jobs.clean_shop_tables(spark, f"{folder}/1", f"{folder}/2").count() == 0


def test_merged_users_keep_all_orders(spark, data_root, folder):
    tables_dir = f"{data_root}/sf0.01"
    merged = maintenance_jobs.merge_duplicate_users(spark, tables_dir, f"{folder}/1")
    kept = {r.user_id: r.kept_user_id for r in merged.collect()}
    assert kept
    before, after = load_tables(spark, tables_dir), load_tables(spark, f"{folder}/1")
    moved = [tuple(kept.get(v, v) if c == "user_id" else v for c, v in r.asDict().items()) for r in before["order_headers"].collect()]
    assert multiset(after["order_headers"].collect()) == multiset(moved)
    assert {r.user_id for r in after["users"].collect()} == {r.user_id for r in before["users"].collect()} - set(kept)
    assert maintenance_jobs.merge_duplicate_users(spark, f"{folder}/1", f"{folder}/2").count() == 0


def test_a_job_refuses_to_write_where_it_reads(spark, data_root, folder):
    load_table(spark, f"{data_root}/odd", "products").write.parquet(f"{folder}/products.parquet")
    with pytest.raises(ValueError, match="folder that it reads"):
        maintenance_jobs.restock(spark, folder, f"{folder}/")
    follow(spark, f"{folder}/a", f"{folder}/b")
    follow(spark, f"{folder}/b", f"{folder}/a")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_table(spark, f"{folder}/a", "products")


def test_command_line_passes_parameters(spark, data_root, folder):
    tables_dir = f"{data_root}/sf0.001"
    main(["price_tiers", tables_dir, "--set", "low=0", "--set", "high=1000000", "--output", f"{folder}/tiers"])
    assert spark.read.parquet(f"{folder}/tiers").where("tier <> 'Estándar' and price is not null").count() == 0
    main(["cancel_stale_orders", tables_dir, "--set", "as_of=1990-01-01 00:00:00", "--output", f"{folder}/orders"])
    before = load_table(spark, tables_dir, "order_headers").select("order_id", "status")
    assert multiset(spark.read.parquet(f"{folder}/orders").collect()) == multiset(before.collect())
    with pytest.raises(SystemExit, match="unknown parameter"):
        main(["price_tiers", tables_dir, "--set", "middle=3"])
