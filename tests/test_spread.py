"""Joins with half the rows on one key, and reports that carry only what they need."""

from __future__ import annotations
from ledgerflow.plans import receipts, vouchers


def test_reports_carry_only_their_columns(spark, sf001):
    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    by_subject = receipts.receipt_totals_by_subject(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in by_subject
    assert "S_BRIEF" not in plan(vouchers.receipt_voucher_reconcile(spark, sf001))
