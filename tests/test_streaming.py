"""Streams fed in several files and restarted part-way give the same result as the batch jobs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import multiset
from emporia.operators import batches
from emporia.plans import stream_jobs
from emporia.schema import SPECS
from emporia.sources.tables import load_table, load_tables
from emporia.streaming import submissions
from emporia.streaming.common import latest_published, read_batches, read_stream, write_batch


def _split(df, column, cuts, folder):
    """Write ``df`` as one Parquet file per range of ``column``, in arrival order."""
    bounds = [None, *cuts, None]
    paths = []
    for i in range(len(bounds) - 1):
        part = df
        if bounds[i] is not None:
            part = part.filter(F.col(column) > bounds[i])
        if bounds[i + 1] is not None:
            part = part.filter(F.col(column) <= bounds[i + 1])
        path = f"{folder}/part{i}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, paths, landing):
    """Move the files of ``paths`` into the stream's landing folder, keeping arrival order."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for i, p in enumerate(paths):
        src = jvm.org.apache.hadoop.fs.Path(p)
        fs = src.getFileSystem(conf)
        for status in fs.listStatus(src):
            name = status.getPath().getName()
            if name.endswith(".parquet"):
                fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(f"{landing}/f{i:03d}-{name}"))


@pytest.mark.parametrize("arrival", [(0, 1, 2), (2, 0, 1), (1, 2, 0)])
def test_flash_sale_job_in_any_order_of_files(spark, data_root, arrival):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables_dir = f"{scratch}/shop"
    given = load_tables(spark, f"{data_root}/sf0.001", ("users", "order_headers", "purchase_requests", "products"))
    # Stocks that a sale must leave alone, for the test.
    odd = F.when(F.col("product_id") % 7 == 0, -3).when(F.col("product_id") % 7 != 1, F.col("stock"))
    given["products"] = given["products"].withColumn("stock", odd.cast("int"))
    requests = given.pop("purchase_requests")
    for name, df in given.items():
        df.write.parquet(f"{tables_dir}/{name}.parquet")
    landing = f"{tables_dir}/purchase_requests.parquet"
    spark.createDataFrame([], SPECS["purchase_requests"].struct).write.parquet(landing)
    paths = _split(requests, "request_id", [80, 160], f"{scratch}/parts")
    paths = [paths[i] for i in arrival]
    for version, step in enumerate((paths[:2], paths[2:]), 1):  # stopped in between
        _feed(spark, step, landing)
        got = stream_jobs.stream_flash_sale_purchases(spark, tables_dir, f"{scratch}/out")
    want, products, orders = batches.flash_sale_purchases(given["products"], given["order_headers"], given["users"], requests)
    assert multiset(got.collect()) == multiset(want.collect())
    after = load_tables(spark, f"{scratch}/out/tables-{version}", ("users", "products", "order_headers"))
    assert multiset(after["products"].collect()) == multiset(products.collect())
    all_orders = given["order_headers"].unionByName(orders.drop("request_id"))
    columns = [c for c in all_orders.columns if c != "order_id" or arrival == (0, 1, 2)]  # late files leave gaps between keys
    assert multiset(after["order_headers"].select(columns).collect()) == multiset(all_orders.select(columns).collect())
    assert after["order_headers"].select("order_id").distinct().count() == all_orders.count()


def test_submission_stream_lands_each_once(spark, data_root):
    tables_dir = f"{data_root}/odd"
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    subs = load_table(spark, tables_dir, "order_submissions")
    u, p, o, i, pay = (load_table(spark, tables_dir, n) for n in ("users", "products", "order_headers", "order_items", "payments"))
    paths = _split(subs.withColumn("_arr", F.unix_micros(F.col("arrived_at").cast("timestamp"))), "_arr", [], f"{scratch}/parts")
    landing = f"{scratch}/landing"
    spark.createDataFrame([], SPECS["order_submissions"].struct).write.parquet(landing)
    _feed(spark, paths, landing)
    out = f"{scratch}/out"
    stream = read_stream(spark, landing, SPECS["order_submissions"])
    got = submissions.run_submissions_stream(spark, stream, u, p, o, i, pay, out)
    want = batches.submission_outcomes(subs, u, p).select("submission_id", "accepted", "reason", "line_count", "total")
    assert multiset(got.collect()) == multiset(want.collect())
    landed = read_batches(spark, out, "orders_added", SPECS["order_headers"].struct)
    assert landed.count() == landed.select("order_id").distinct().count() == want.filter("accepted").count()


def test_replayed_batch_lands_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = spark.createDataFrame([(1,), (2,)], "x long")
    write_batch(first, root, "out", 0)
    write_batch(first, root, "out", 0)
    write_batch(spark.createDataFrame([(3,)], "x long"), root, "out", 1)
    assert sorted(r.x for r in read_batches(spark, root, "out", "x long").collect()) == [1, 2, 3]
    write_batch(first.limit(0), root, "out", 2)
    assert latest_published(spark, root, "out").count() == 0
    assert latest_published(spark, root, "out", before=2).count() == 1
