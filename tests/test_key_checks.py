"""Key checks over tables of many rows: no task may hold more keys than its share, or sort the rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from emporia.functions import joins
from emporia.operators import quality


@pytest.fixture
def large(spark, monkeypatch):
    """Tables of a thousand rows count as large: they are dealt out by key and nothing is broadcast."""
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(quality, "BROADCAST_MAX_ROWS", 100)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)


def shop(spark):
    """Orders 0-999, and a payment for each but the last two: one names order 5 again, one an unknown order."""
    orders = spark.range(1000).selectExpr(
        "id as order_id", "cast(null as bigint) as user_id", "cast(null as timestamp_ntz) as ordered_at",
        "'PAGADO' as status", "cast(1 as decimal(12,2)) as total",
    )
    payments = spark.range(1000).selectExpr(
        "id as payment_id", "case id when 998 then 5 when 999 then 7000 else id end as order_id",
        "cast(null as timestamp_ntz) as paid_at", "'PAYPAL' as method", "cast(1 as decimal(12,2)) as amount",
        "cast(null as string) as external_txn_id",
    )
    return {"order_headers": orders, "payments": payments}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_values_of_large_tables(spark, large):
    found = quality.check_unique(shop(spark))
    assert "SortMergeJoin" not in plan(found)
    assert len(re.findall(r"hashpartitioning\(\w+#\d+L, 11\), REPARTITION_BY_NUM", plan(found))) == 3
    assert {tuple(r) for r in found.collect()} == {("payments", "unique:order_id", 5), ("payments", "unique:order_id", 998)}


def test_unknown_parents_in_large_tables(spark, large):
    found = quality.check_foreign_keys(shop(spark))
    assert "SortMergeJoin" not in plan(found)
    assert re.search(r"hashpartitioning\(order_id#\d+L, 11\), REPARTITION_BY_NUM", plan(found))
    assert [tuple(r) for r in found.collect()] == [("payments", "foreign_key:order_id", 999)]


def test_audit_of_large_tables(spark, large):
    found = quality.integrity_audit(shop(spark))
    assert "SortMergeJoin" not in plan(found)
    assert {tuple(r) for r in found.collect()} == {
        ("payments", "unique:order_id", 5), ("payments", "unique:order_id", 998), ("payments", "foreign_key:order_id", 999),
    }


def test_summary_of_large_tables(spark, large):
    found = quality.integrity_summary(shop(spark))
    assert "SortMergeJoin" not in plan(found)
    assert {tuple(r) for r in found.collect()} == {("payments", "unique:order_id", 2), ("payments", "foreign_key:order_id", 1)}


def broken(spark):
    """The same tables with every status and method in lower case, which no rule allows."""
    tables = shop(spark)
    return {
        "order_headers": tables["order_headers"].withColumn("status", F.lower("status")),
        "payments": tables["payments"].withColumn("method", F.lower("method")),
    }


@pytest.mark.parametrize("check, others", [(quality.check_rules, 0), (quality.integrity_audit, 3)])
def test_no_task_holds_all_violations(spark, large, check, others):
    tasks = check(broken(spark)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == 2000 + others
    assert max(t["count"] for t in tasks) < 300


def test_summary_when_every_row_breaks_a_rule(spark, large):
    found = quality.integrity_summary(broken(spark))
    assert re.search(r"hashpartitioning\(row_key#\d+L, 21\), REPARTITION_BY_NUM", plan(found))
    assert {tuple(r) for r in found.collect()} == {
        ("order_headers", "check:status", 1000), ("payments", "check:method", 1000),
        ("payments", "unique:order_id", 2), ("payments", "foreign_key:order_id", 1),
    }
