"""Physical plan checks: filters and projections reach the scan, aggregation is partial before the
shuffle, per-group top-k is limited before the shuffle, and no Python runs in report plans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from emporia.functions.prefix import prefix_sums
from emporia.plans import report_jobs


def formatted(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


REPORTS = [
    "category_sales", "sales_detail", "above_category_average", "latest_order_per_user",
    "users_without_orders", "vip_customers", "price_tiers", "orders_by_weekday",
    "users_by_email_domain", "top_products_per_category", "order_count", "order_total_mismatches",
]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_without_python(spark, data_root, name):
    text = formatted(getattr(report_jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("name", ["top_products_per_category", "latest_order_per_user"])
def test_top_k_is_limited_before_the_shuffle(spark, data_root, name):
    text = formatted(getattr(report_jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_line_sales_aggregate_partially_per_product(spark, data_root):
    text = formatted(report_jobs.category_sales(spark, f"{data_root}/sf0.001"))
    assert "partial_sum" in text


def test_filters_and_columns_reach_the_scan(spark, data_root):
    text = formatted(report_jobs.sales_detail(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,ENTREGADO)" in text
    tiers = formatted(report_jobs.price_tiers(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<product_id:bigint,name:string,price:decimal(10,2)>" in tiers


def test_a_hot_group_is_split_before_its_running_sums(spark):
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        requests = spark.range(1000).selectExpr("id % 2 as product", "id as request")
        stocked = requests.join(spark.range(3).withColumnRenamed("id", "product"), "product")
        found = prefix_sums(stocked, "product", "request", {"earlier": F.lit(1)}, bucket_width=100)
        assert re.search(r"hashpartitioning\(product#\d+L, _bucket#\d+L, \d+\), REPARTITION", formatted(found))
        assert found.count() == 1000 and found.where("earlier <> request div 2").count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)
