"""Whole-dataset rewrites and the command-line entry."""

from __future__ import annotations

import tempfile

from compare import multiset
from emporia.__main__ import main
from emporia.schema import SHOP_TABLES
from emporia.sources.tables import load_tables, reload_tables


def test_reload_tables_round_trips_every_table(spark, data_root):
    tables = load_tables(spark, f"{data_root}/odd", SHOP_TABLES)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/shop"
    written = reload_tables(tables, folder)
    for name, df in tables.items():
        assert written[name].schema == df.schema
        assert multiset(written[name].collect()) == multiset(df.collect())


def test_command_line_writes_a_job_result(spark, data_root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/result"
    main(["order_count", f"{data_root}/sf0.001", "--output", out])
    assert spark.read.parquet(out).first()["order_count"] == load_tables(
        spark, f"{data_root}/sf0.001", ("order_headers",)
    )["order_headers"].count()
