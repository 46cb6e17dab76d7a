"""Jobs without a DuckDB statement, checked against brute-force versions and their error bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.graph import connected_components
from ledgerflow.operators.receipts import clean_receipts
from ledgerflow.operators.sketches import heavy_hitters
from ledgerflow.plans import enterprises, receipts, vouchers
from ledgerflow.session import run_database
from ledgerflow.sinks.catalog import preview, replace_table
from ledgerflow.sources.extracts import read_table


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return clean_receipts(read_table(spark, sf001, "receipt_lines")).toPandas()


def test_hot_entities_bounds(spark, sf001, clean):
    got = {r["s_bookorgcode"]: r["receipts"] for r in receipts.receipt_hot_entities_approx(spark, sf001).collect()}
    exact = Counter(clean["s_bookorgcode"])
    n = len(clean)
    for code, count in exact.items():
        if count >= 0.05 * n:
            assert code in got
        if count < 0.04 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.01 * n


def test_heavy_hitters_small_capacity(spark):
    # Made-up skewed column: one value in a third of the rows.
    rows = [("hot",)] * 3000 + [(f"v{i % 700}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string").repartition(7)
    got = {r["k"]: r["estimate"] for r in heavy_hitters(df, "k", 0.2, capacity=50).collect()}
    assert set(got) == {"hot"}
    assert 3000 - 9000 / 51 <= got["hot"] <= 3000


def test_distinct_enterprises_within_error(spark, sf001, clean):
    got = {r["s_payeetrecode"]: r["enterprises"]
           for r in receipts.receipt_distinct_enterprises_approx(spark, sf001).collect()}
    paying = clean[clean["s_entcode"] != ""]
    exact = paying.groupby("s_payeetrecode")["s_entcode"].nunique().to_dict()
    assert set(got) == set(exact)
    for k, e in exact.items():
        assert abs(got[k] - e) <= (3 if e < 20 else 0.15 * e)


def test_quantile_ranks(spark, sf001, clean):
    rows = receipts.receipt_amount_quantiles(spark, sf001).collect()
    for r in rows:
        values = sorted(clean.loc[clean["s_bdglevel"] == r["s_bdglevel"], "amount"])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_stratified_sample(spark, sf001, clean):
    a = receipts.receipt_stratified_sample(spark, sf001)
    kept = Counter(r["s_payeetrecode"] for r in a.collect())
    sizes = Counter(clean["s_payeetrecode"])
    for treasury, n in sizes.items():
        assert abs(kept.get(treasury, 0) - 0.01 * n) <= 3 * math.sqrt(0.0099 * n) + 1
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, receipts.receipt_stratified_sample(spark, sf001).collect()))


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_long_chain(spark):
    # A made-up path of 300 nodes converges to one component labelled by its smallest node.
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(299)], "src string, dst string")
    labels = connected_components(edges).collect()
    assert len(labels) == 300 and {r["component"] for r in labels} == {"n0000"}


def test_latest_vouchers_brute_force(spark, sf001):
    rows = vouchers.parse_voucher_rows(read_table(spark, sf001, "voucher_lines")).toPandas()
    rows = rows.sort_values(["I_CHGNUM", "TS_SYSUP", "file_time", "file_name", "line_no"])
    expected = rows.groupby(["I_VOUSRLNO", "I_GRPSEQNO"]).tail(1)
    exp = {(r.I_VOUSRLNO, r.I_GRPSEQNO): (r.I_CHGNUM, r.TS_SYSUP, r.F_AMT) for r in expected.itertuples()}
    got = {(r["I_VOUSRLNO"], r["I_GRPSEQNO"]): (r["I_CHGNUM"], r["TS_SYSUP"], r["F_AMT"])
           for r in vouchers.voucher_upsert(spark, sf001).collect()}
    assert got == exp


def test_voucher_merge_order_independent(spark, sf001):
    lines = read_table(spark, sf001, "voucher_lines")
    late = F.col("file_time") > F.lit("2024-01-01").cast("timestamp")
    db = run_database(spark, "vmerge")
    vouchers.merge_vouchers(spark, lines.where(late), database=db)
    two_batches = vouchers.merge_vouchers(spark, lines.where(~late), database=db)
    one_batch = vouchers.latest_versions(vouchers.parse_voucher_rows(lines))
    cols = vouchers.VOUCHER_NAMES
    assert sorted(map(tuple, two_batches.select(*cols).collect())) == sorted(map(tuple, one_batch.select(*cols).collect()))


def test_enterprise_current_and_history(spark, sf001):
    ents = enterprises.parse_enterprises(read_table(spark, sf001, "enterprise_lines")).toPandas()
    ents = ents.sort_values(["d_update", "file_time", "file_name", "line_no"])
    cur = {r["s_entcode"]: r for r in enterprises.enterprise_current(spark, sf001).collect()}
    hist = Counter()
    for code, grp in ents.groupby("s_entcode"):
        last = grp.iloc[-1]
        assert (cur[code]["s_entname"], cur[code]["d_update"], cur[code]["listings"]) == (
            last.s_entname, last.d_update, len(grp))
        prev = None
        for r in grp.itertuples():
            state = (r.s_entname, r.s_enttype, r.s_taxorgcode)
            if state != prev:
                hist[(code, r.d_update) + state] += 1
            prev = state
    got = Counter((r["s_entcode"], r["valid_from"], r["s_entname"], r["s_enttype"], r["s_taxorgcode"])
                  for r in enterprises.enterprise_history(spark, sf001).collect())
    assert got == hist


def test_replace_table_keeps_old_on_failure(spark):
    db = run_database(spark, "replace")
    replace_table(spark, spark.createDataFrame([(1, "a")], "k int, v string"), "t", db)
    failing = spark.range(3).select(F.raise_error(F.lit("boom")).cast("string").alias("x"))
    with pytest.raises(Exception):
        replace_table(spark, failing, "t", db)
    assert [tuple(r) for r in spark.table(f"{db}.t").collect()] == [(1, "a")]
    replace_table(spark, spark.range(2).withColumnRenamed("id", "z"), "t", db)
    assert spark.table(f"{db}.t").columns == ["z"]


def test_preview_cuts_long_cells(spark):
    df = spark.createDataFrame([("x" * 25, "short")], "a string, b string")
    assert tuple(preview(df).first()) == ("x" * 17 + "...", "short")


def test_history_merge_in_any_order_matches_batch(spark, sf001):
    lines = read_table(spark, sf001, "enterprise_lines")
    cut = F.col("file_time") < F.lit("2023-09-01").cast("timestamp")
    expected = Counter(tuple(r) for r in enterprises.enterprise_history(spark, sf001).collect())
    for batches in ([lines.where(cut), lines.where(~cut)], [lines.where(~cut), lines.where(cut)]):
        db = run_database(spark, "hist")
        for batch in batches:
            merged = enterprises.merge_history(spark, batch, db)
        cols = ["s_entcode", "s_entname", "s_enttype", "s_taxorgcode", "valid_from", "valid_to", "current"]
        assert Counter(tuple(r) for r in merged.select(*cols).collect()) == expected
