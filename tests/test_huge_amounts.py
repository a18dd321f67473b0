"""A line whose amount does not fit its column is set aside alone."""

from __future__ import annotations

from decimal import Decimal

from emporia.operators.batches import submission_outcomes
from emporia.operators.bulk_load import bulk_load_tables
from emporia.operators.cleaning import clean_shop_tables
from emporia.operators.quality import integrity_audit
from emporia.schema import SHOP_TABLES, SPECS

HUGE = (2_000_000_000, Decimal("99999999.99"))  # quantity and price, each valid by itself


def test_audit_and_cleaning(spark):
    rows = [(1, None, None, 2, Decimal("1.50"), Decimal("3.00")), (2, None, None, *HUGE, Decimal("3.00"))]
    tables = {name: spark.createDataFrame([], SPECS[name].struct) for name in SHOP_TABLES}
    tables["order_items"] = spark.createDataFrame(rows, SPECS["order_items"].struct)
    assert [tuple(r) for r in integrity_audit(tables).collect()] == [("order_items", "generated:subtotal", 2)]
    accepted, rejected = clean_shop_tables(tables)
    assert [r.item_id for r in accepted["order_items"].collect()] == [1]
    assert [(r.item_id, r.reason) for r in rejected["order_items"].collect()] == [(2, "check")]


def test_block_load(spark):
    lines = [(1, "order_items", 1, "\\N\t\\N\t2\t1.50"), (2, "order_items", 2, f"\\N\t\\N\t{HUGE[0]}\t{HUGE[1]}")]
    report, loaded, rejects = bulk_load_tables(spark.createDataFrame(lines, SPECS["copy_lines"].struct))
    assert {r.block_no: r.loaded for r in report.collect()} == {1: True, 2: False}
    assert [r.item_id for r in loaded["order_items"].collect()] == [1]
    assert [(r.line_id, r.reason) for r in rejects.collect()] == [(2, "type:subtotal")]


def test_submissions(spark):
    fits = (1, 1, Decimal("99999999.99"))
    rows = [(1, 1, None, None, [fits]), (2, 1, None, None, [fits, (1, *HUGE)]), (3, 1, None, None, [(1, 60, fits[2])] * 2)]
    submissions = spark.createDataFrame(rows, SPECS["order_submissions"].struct)
    one = spark.createDataFrame([(1, 1)], "user_id long, product_id long")
    found = {r.submission_id: (r.reason, r.total) for r in submission_outcomes(submissions, one, one).collect()}
    assert found == {1: (None, fits[2]), 2: ("bad_line", None), 3: ("bad_line", None)}
