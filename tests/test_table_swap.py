"""A catalog table is replaced whole or stays as it was."""

from __future__ import annotations

import pytest

from ledgerflow.session import run_database
from ledgerflow.sinks import catalog


def test_a_failing_rename_keeps_the_old_table(spark, monkeypatch):
    db = run_database(spark)
    catalog.replace_table(spark, spark.range(3), "numbers", db)
    rename = catalog.rename_table

    def failing(session, name, new_name):
        if "__staging_" in name:
            raise RuntimeError("no rename")
        rename(session, name, new_name)
    monkeypatch.setattr(catalog, "rename_table", failing)
    with pytest.raises(RuntimeError):
        catalog.replace_table(spark, spark.range(9), "numbers", db)
    assert spark.table(f"{db}.numbers").count() == 3
    assert [t.name for t in spark.catalog.listTables(db)] == ["numbers"]


def test_the_old_table_returns_when_a_later_step_fails(spark):
    db = run_database(spark)
    catalog.replace_table(spark, spark.range(3), "numbers", db)
    staging = catalog.stage_table(spark, spark.range(9), "numbers", db)
    with pytest.raises(RuntimeError), catalog.table_swapped(spark, staging, f"{db}.numbers"):
        assert spark.table(f"{db}.numbers").count() == 9
        raise RuntimeError("a later step")
    assert spark.table(f"{db}.numbers").count() == 3
