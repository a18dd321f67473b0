"""Dense keys, reproducible random assignment and the tab-delimited round trip."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from emporia.functions.columns import draw
from emporia.operators.generate import assign_random, ean13
from emporia.operators.keys import assign_ids, number_rows
from emporia.schema import LOAD_COLUMNS
from emporia.sources.tables import SchemaMismatch, load_table
from emporia.sources.tsv import format_tsv_lines, parse_load_lines, read_tsv, write_tsv


def test_number_rows_is_dense_across_many_partitions(spark):
    rows = spark.range(0, 5000, 1, 13).select((F.col("id") * 7919 % 100003).alias("k"))
    numbered = number_rows(rows.repartition(17), ["k"], name="n", start=1)
    got = numbered.orderBy("k").select("n").collect()
    assert [r.n for r in got] == list(range(1, 5001))


def test_assign_ids_continue_after_target(spark):
    target = spark.createDataFrame([(5,), (42,)], "product_id long")
    rows = spark.createDataFrame([(3,), (1,), (2,)], "upsert_id long")
    got = {r.upsert_id: r.product_id for r in assign_ids(rows, target, "product_id", ["upsert_id"]).collect()}
    assert got == {1: 43, 2: 44, 3: 45}


def test_assign_random_is_reproducible_and_distinct(spark):
    rows = spark.range(1, 301).withColumnRenamed("id", "rid")
    pool = spark.range(0, 37).withColumnRenamed("id", "item")
    a = assign_random(rows.repartition(3), "rid", pool, k=5, seed=7, replace=False)
    b = assign_random(rows.repartition(11), "rid", pool.repartition(5), k=5, seed=7, replace=False)
    ra = sorted((r.rid, r.draw_no, r.item) for r in a.collect())
    rb = sorted((r.rid, r.draw_no, r.item) for r in b.collect())
    assert ra == rb and len(ra) == 1500
    per_row = a.groupBy("rid").agg(F.countDistinct("item").alias("n")).filter("n <> 5")
    assert per_row.count() == 0


def test_pairs_without_replacement_are_spread_over_the_pool(spark):
    rows = spark.range(1, 2001).withColumnRenamed("id", "rid")
    chosen = assign_random(rows, "rid", spark.range(170).withColumnRenamed("id", "item"), k=2, replace=False)
    pairs = chosen.groupBy("rid").pivot("draw_no", [0, 1]).agg(F.first("item"))
    assert pairs.select(F.pmod(F.col("1") - F.col("0"), F.lit(170))).distinct().count() > 150


def test_draws_and_skus_do_not_stop_at_a_width(spark):
    ids = spark.range(999_999_990, 1_000_000_200).union(spark.range(10_000_000_000, 10_000_000_200))
    assert ids.select(draw(0, "x", F.col("id")).alias("d")).where(F.col("d") > 1 << 32).count() > 400
    assert ids.select(ean13("780", F.col("id")).alias("sku")).distinct().count() == 410


def test_tsv_export_reads_back(spark, data_root):
    users = load_table(spark, f"{data_root}/odd", "users")
    cols = LOAD_COLUMNS["users"]
    lines = users.select("user_id", format_tsv_lines(users, cols).alias("line"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/users_tsv"
    write_tsv(lines.select("line"), folder, rows_per_file=700)
    back = read_tsv(spark, folder)
    assert back.count() == users.count()
    files = spark.read.text(folder).select(F.input_file_name().alias("f")).groupBy("f").count()
    assert files.agg(F.max("count")).first()[0] <= 700
    parsed = parse_load_lines(lines.withColumnRenamed("user_id", "line_id"), "users", times=True)
    sanitized = users.select(
        F.col("user_id").alias("line_id"),
        F.translate("name", "\t\n\\", "  ").alias("want_name"),
        F.col("registered_at").alias("want_registered_at"),
        F.col("is_active").alias("want_is_active"),
    )
    joined = parsed.join(sanitized, "line_id")
    differs = joined.filter(
        ~F.col("name").eqNullSafe(F.col("want_name"))
        | ~F.col("registered_at").eqNullSafe(F.col("want_registered_at"))
        | ~F.col("is_active").eqNullSafe(F.col("want_is_active"))
    )
    assert differs.count() == 0


def test_load_tsv_round_trip_and_refusal(spark, data_root):
    from emporia.sources.tsv import BadLoadLine, load_tsv

    products = load_table(spark, f"{data_root}/sf0.001", "products")
    good = products.filter("price > 0 AND stock >= 0 AND name IS NOT NULL AND sku IS NOT NULL AND price IS NOT NULL "
                           "AND stock IS NOT NULL AND char_length(name) <= 150 AND char_length(sku) <= 20")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cols = LOAD_COLUMNS["products"]
    write_tsv(good.select(format_tsv_lines(good, cols).alias("line")), f"{folder}/good")
    loaded = load_tsv(spark, f"{folder}/good", "products")
    from compare import multiset

    assert multiset(loaded.collect()) == multiset(good.select(*cols).collect())
    # A made-up bad line: text where the stock number belongs.
    spark.createDataFrame([("1\tMesa\t10.00\tmuchas\tSKU-X",)], "line string").write.text(f"{folder}/bad")
    with pytest.raises(BadLoadLine):
        load_tsv(spark, f"{folder}/bad", "products")


def test_load_report_counts_every_row(spark, data_root):
    from emporia.schema import SHOP_TABLES
    from emporia.sources.tables import load_report, load_tables

    tables = load_tables(spark, f"{data_root}/odd", SHOP_TABLES)
    report = {r.table_name: (r.rows, r.stored_mb) for r in load_report(tables).collect()}
    for name, df in tables.items():
        assert report[name][0] == df.count() and report[name][1] > 0
    assert report["total"][0] == sum(df.count() for df in tables.values())
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/users.parquet"
    tables["users"].limit(0).write.parquet(empty)
    assert load_report({"users": spark.read.parquet(empty)}).where("rows = 0 and stored_mb > 0").count() == 2


def test_every_stored_file_must_fit_the_schema(spark, data_root):
    products = load_table(spark, f"{data_root}/sf0.001", "products")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, odd in (("short", products.drop("sku")), ("narrow", products.withColumn("product_id", F.col("product_id").cast("int")))):
        path = f"{folder}/{name}/products.parquet"
        products.repartition(3).write.parquet(path)
        assert load_table(spark, f"{folder}/{name}", "products").count() == products.count()
        odd.coalesce(1).write.mode("append").parquet(path)
        with pytest.raises(SchemaMismatch, match="sku is missing" if name == "short" else "product_id is int"):
            load_table(spark, f"{folder}/{name}", "products")


def test_tables_of_several_files_on_any_file_system(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    products = load_table(spark, f"{data_root}/sf0.001", "products")
    products.repartition(3).write.parquet(f"{folder}/good dir/products.parquet")
    products.repartition(3).write.parquet(f"{folder}/bad/products.parquet")
    products.drop("price").coalesce(1).write.mode("append").parquet(f"{folder}/bad/products.parquet")
    # A scheme that only Hadoop knows.
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.shop.link./tables", f"file://{folder}")
    assert load_table(spark, "viewfs://shop/tables/good dir", "products").count() == products.count()
    with pytest.raises(SchemaMismatch, match="price is missing"):
        load_table(spark, "viewfs://shop/tables/bad", "products")
