"""Receipt operators and reports against independent DuckDB statements."""

from __future__ import annotations

import pytest

from ledgerflow.operators import receipts as ops
from ledgerflow.plans import receipts as plans
from tests.oracle import assert_same

CASES = [
    (plans.receipt_split_fields, ops.SPLIT_FIELDS_SQL),
    (plans.receipt_parse, ops.PARSE_RECEIPTS_SQL),
    (plans.receipt_quarantine_lines, ops.RECEIPT_QUARANTINE_SQL),
    (plans.receipt_typed, ops.RECEIPT_TYPED_SQL),
    (plans.receipt_totals_by_subject, plans.TOTALS_BY_SUBJECT_SQL),
    (plans.receipt_totals_by_subject_prefix, plans.TOTALS_BY_SUBJECT_PREFIX_SQL),
    (plans.receipt_totals_by_treasury_level, plans.TOTALS_BY_TREASURY_LEVEL_SQL),
    (plans.receipt_daily_totals, plans.DAILY_TOTALS_SQL),
    (plans.receipt_cumulative_by_treasury, plans.CUMULATIVE_BY_TREASURY_SQL),
    (plans.receipt_month_over_month, plans.MONTH_OVER_MONTH_SQL),
    (plans.receipt_rank_taxorg, plans.RANK_TAXORG_SQL),
    (plans.receipt_top_enterprises, plans.TOP_ENTERPRISES_SQL),
    (plans.receipt_refunds, plans.REFUNDS_SQL),
    (plans.receipt_adjustment_totals, plans.ADJUSTMENT_TOTALS_SQL),
    (plans.receipt_month_mismatch, plans.MONTH_MISMATCH_SQL),
    (plans.receipt_rollup, plans.ROLLUP_SQL),
    (plans.receipt_amount_outliers, plans.AMOUNT_OUTLIERS_SQL),
    (plans.receipt_dedup, plans.RECEIPT_DEDUP_SQL),
    (plans.receipt_file_audit, plans.FILE_AUDIT_SQL),
    (plans.receipt_resend_diff, plans.RESEND_DIFF_SQL),
    (plans.receipt_late_files, plans.LATE_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_receipt_job_matches_duckdb(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)
