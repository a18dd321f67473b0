"""The maintenance script replay, checked statement by statement against counts taken with DuckDB."""

from __future__ import annotations

from compare import duckdb_rows
from emporia.plans.replay_jobs import replay_maintenance_script


def scalar(tables_dir: str, sql: str) -> int:
    return duckdb_rows(tables_dir, sql)[1][0][0]


def test_replay_statement_counts(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    steps = {r.step: r for r in replay_maintenance_script(spark, tables_dir).collect()}
    assert len(steps) == 16
    assert steps[1].rows_affected == scalar(tables_dir, "SELECT COUNT(*) FROM users WHERE is_active = FALSE")
    known = scalar(tables_dir, "SELECT COUNT(*) FROM categories WHERE name IN ('Gaming', 'Oficina')")
    assert steps[2].rows_affected == 2 - known
    stale = scalar(
        tables_dir,
        "SELECT COUNT(*) FROM order_headers WHERE status = 'PENDIENTE' "
        "AND ordered_at < TIMESTAMP '2026-01-01 00:00:00'",
    )
    assert steps[7].rows_affected == stale
    assert steps[14].outcome.startswith("rolled back")
    assert steps[15].rows_affected == 2 - scalar(
        tables_dir, "SELECT COUNT(*) FROM categories WHERE name IN ('Categoria Temp', 'Categoria Final')"
    )
    orders = scalar(tables_dir, "SELECT COUNT(*) FROM order_headers")
    assert steps[16].rows_affected == orders + steps[13].rows_affected
