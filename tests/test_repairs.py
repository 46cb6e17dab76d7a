"""Repaired receipt lines, miswritten codes and statements that merge all four extracts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.records import quoted_tokens
from ledgerflow.plans import repairs, statements
from ledgerflow.session import run_database
from ledgerflow.sinks import catalog
from tests.oracle import assert_same

CASES = [(repairs.receipt_quarantine_repair, repairs.RECEIPT_QUARANTINE_REPAIR_SQL),
         (statements.enterprise_statement, statements.ENTERPRISE_STATEMENT_SQL),
         (statements.enterprise_code_repair, statements.ENTERPRISE_CODE_REPAIR_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_duckdb(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)


def plain_tokens(line: str) -> list[str]:
    tokens, quotes = [""], 0
    for c in line[:-1] if line.endswith("\r") else line:
        if c == '"':
            quotes += 1
        elif c == "," and quotes % 2 == 0:
            tokens.append("")
        else:
            tokens[-1] += c
    return tokens


def test_quoted_tokens_match_plain_python(spark):
    texts = ["", ",", ",,", '"a,b",c', 'a"b,c"d,', '"open,rest,', '""",x",y', 'a,"b\r', '"a","b"\r', '",",","', "plain"]
    got = spark.createDataFrame([(t,) for t in texts], "v string").select(quoted_tokens(F.col("v"))).collect()
    assert [r[0] for r in got] == [plain_tokens(t) for t in texts]


@pytest.fixture
def tables(spark):
    """Made-up tables: one line with a comma inside quotes, twice, and one that stays bad."""
    db, value = run_database(spark), '"org, north","t","x","1","1","1",,,"b","e",,5.00,20240105,1,"0"'
    rows = [("a.txt", 1, value, "bad_date")] * 2 + [("a.txt", 2, "short", "too_few_fields")]
    catalog.replace_table(spark, spark.createDataFrame(rows, "file_name string, line_no int, value string, reason string"), "bad", db)
    catalog.replace_table(spark, spark.createDataFrame([], "line_no int, s_bookorgcode string, amount decimal(22,2), note string"),
                          "good", db)
    return db


def test_a_second_repair_changes_nothing(spark, tables):
    for _ in range(2):
        repairs.repair_quarantine(spark, "good", "bad", tables)
        assert [tuple(r)[:2] for r in spark.table(f"{tables}.good").collect()] == [(1, "org, north")] * 2
        assert [tuple(r) for r in spark.table(f"{tables}.bad").collect()] == [("a.txt", 2, "short", "too_few_fields")]


def test_a_failed_move_leaves_both_tables(spark, tables):
    catalog.drop_table(spark, f"{tables}.good")
    spark.sql(f"CREATE VIEW {tables}.good AS SELECT 1 AS line_no")  # nothing can be inserted into a view
    with pytest.raises(Exception):
        repairs.repair_quarantine(spark, "good", "bad", tables)
    assert spark.table(f"{tables}.bad").count() == 3
