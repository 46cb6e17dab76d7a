"""Enterprise and account jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest

from ledgerflow.plans import enterprises as plans
from tests.oracle import assert_same

CASES = [
    (plans.enterprise_current, plans.ENTERPRISE_CURRENT_SQL),
    (plans.enterprise_account_summary, plans.ACCOUNT_SUMMARY_SQL),
    (plans.receipt_enterprise_enrich, plans.RECEIPT_ENTERPRISE_ENRICH_SQL),
    (plans.receipt_unknown_enterprise, plans.RECEIPT_UNKNOWN_ENTERPRISE_SQL),
    (plans.receipt_enterprise_type_totals, plans.RECEIPT_ENTERPRISE_TYPE_TOTALS_SQL),
    (plans.enterprise_tax_profile, plans.ENTERPRISE_TAX_PROFILE_SQL),
    (plans.enterprise_history, plans.ENTERPRISE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enterprise_job_matches_duckdb(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)
