"""Voucher jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest

from ledgerflow.plans import vouchers as plans
from tests.oracle import assert_same

CASES = [
    (plans.voucher_parse, plans.PARSE_VOUCHERS_SQL),
    (plans.voucher_quarantine, plans.VOUCHER_QUARANTINE_SQL),
    (plans.voucher_upsert, plans.VOUCHER_UPSERT_SQL),
    (plans.voucher_to_receipt_rollup, plans.VOUCHER_TO_RECEIPT_ROLLUP_SQL),
    (plans.voucher_totals_by_tax_item, plans.TOTALS_BY_TAX_ITEM_SQL),
    (plans.voucher_treasury_flows, plans.TREASURY_FLOWS_SQL),
    (plans.voucher_overdue, plans.OVERDUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_voucher_job_matches_duckdb(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)


CROSS_CASES = [
    (plans.receipt_voucher_reconcile, plans.RECONCILE_SQL),
    (plans.voucher_receipt_gaps, plans.VOUCHER_RECEIPT_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CROSS_CASES, ids=[c[0].__name__ for c in CROSS_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cross_table_job_matches_duckdb(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)
