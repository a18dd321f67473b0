"""Generated datasets obey the schema rules and do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from emporia.operators import generate as gen
from emporia.operators.quality import integrity_audit
from emporia.sources.tables import load_table


def _pools(spark, data_root):
    u = load_table(spark, f"{data_root}/sf0.001", "users")
    p = load_table(spark, f"{data_root}/sf0.001", "products")
    return gen.pools_from_tables(u, p)


def test_light_dataset_passes_every_rule(spark, data_root):
    tables = gen.generate_dataset(spark, _pools(spark, data_root), "light", seed=3)
    counts = {n: df.count() for n, df in tables.items()}
    assert counts["users"] == 50 and counts["categories"] == 10 and counts["products"] == 100
    assert counts["order_headers"] == 50 and counts["payments"] == 50
    assert 50 <= counts["order_items"] <= 150
    assert integrity_audit(tables).count() == 0
    totals = tables["order_headers"].join(
        tables["order_items"].groupBy("order_id").agg(F.sum("subtotal").alias("s")), "order_id"
    )
    assert totals.filter(F.col("total") != F.col("s")).count() == 0


def test_medium_lines_are_two_distinct_products(spark, data_root):
    tables = gen.generate_dataset(spark, _pools(spark, data_root), "medium", scale=0.05, seed=1)
    items = tables["order_items"]
    per_order = items.groupBy("order_id").agg(F.countDistinct("product_id").alias("d"), F.count("*").alias("n"))
    assert per_order.filter("d <> 2 OR n <> 2").count() == 0
    assert items.filter("quantity < 1 OR quantity > 4").count() == 0
    assert integrity_audit(tables).count() == 0


def test_bulk_profile_shapes(spark, data_root):
    tables = gen.generate_dataset(spark, _pools(spark, data_root), "bulk", scale=0.002, seed=0)
    assert tables["order_headers"].count() == 2000
    assert tables["payments"].count() == 1000
    assert tables["payments"].agg(F.max("order_id")).first()[0] == 1000
    assert tables["users"].filter(F.col("password_hash") != "hash").count() == 0


def test_generation_ignores_partitioning(spark, data_root):
    pools = _pools(spark, data_root)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = sorted(gen.generate_users(spark, pools, 200, "medium", seed=5).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    b = sorted(gen.generate_users(spark, pools, 200, "medium", seed=5).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
