"""A copy without personal data shows the same faults as the original."""

from __future__ import annotations

import tempfile

from compare import multiset
from emporia.operators.anonymous import PERSONAL
from emporia.plans import maintenance_jobs, table_jobs
from emporia.schema import SHOP_TABLES
from emporia.sources.tables import load_table


def test_copy_keeps_faults_and_no_personal_value(spark, data_root):
    given, folder = f"{data_root}/sf0.01", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    copy = f"{folder}/copy"
    accounts = maintenance_jobs.anonymous_copy(spark, given, copy, secret="one").collect()
    again = maintenance_jobs.anonymous_copy(spark, given, f"{folder}/again", secret="one").collect()
    other = maintenance_jobs.anonymous_copy(spark, given, f"{folder}/other", secret="two").collect()
    assert multiset(accounts) == multiset(again)
    assert not {r.email for r in accounts if r.email} & {r.email for r in other}
    old_values, new_values = set(), set()
    for name in SHOP_TABLES:
        old, new = ({r[0]: r for r in load_table(spark, d, name).collect()} for d in (given, copy))
        assert old.keys() == new.keys()
        for key, row in old.items():
            for column, value in row.asDict().items():
                if column in PERSONAL.get(name, ()):
                    assert (new[key][column] is None) if value is None else (new[key][column] not in (None, value))
                else:
                    assert new[key][column] == value
                if column in ("email", "external_txn_id") and value:
                    old_values.add(value.strip().lower())
            new_values |= {v.strip().lower() for v in new[key] if isinstance(v, str)}
    assert old_values and not old_values & new_values
    for job in (table_jobs.integrity_audit, maintenance_jobs.merge_duplicate_users):
        found = job(spark, given).collect()
        assert found and multiset(job(spark, copy).collect()) == multiset(found)
