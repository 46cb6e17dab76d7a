"""What all four extracts say about each enterprise code.

Every source is first reduced to one row per code. The sources are then put under each
other and grouped once more, so none multiplies another's rows and none is joined.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.enterprises import ENTERPRISE_CTES_SQL, current_enterprises, parse_accounts, parse_enterprises
from ledgerflow.plans.ledger import LEDGER_CTES_SQL, corrected_receipts
from ledgerflow.plans.vouchers import CLASSIFIED_VOUCHERS_SQL, latest_fields
from ledgerflow.sources.extracts import read_table

FULL_WIDTH_DIGITS = "０１２３４５６７８９"


def per_code(*sources: DataFrame) -> DataFrame:
    """One row per non-empty ``s_entcode`` with the figures of all sources, each of which has a code once."""
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    figures = [F.max(c).alias(c) for c in merged.columns if c != "s_entcode"]  # one value at most, the others are null
    return merged.where("s_entcode != ''").groupBy("s_entcode").agg(*figures)


def receipt_figures(ledger: DataFrame) -> DataFrame:
    """Number and sum of the receipts per enterprise code."""
    return ledger.groupBy("s_entcode").agg(F.count("*").alias("receipts"), F.sum("amount").alias("receipt_total"))


def voucher_figures(latest: DataFrame) -> DataFrame:
    """Number of voucher groups per payer, and their tax due, deducted and paid, rounded to cents one by one."""
    sums = [F.sum(F.col(c).cast("decimal(28,2)")).alias(name)
            for c, name in (("F_PAYTAXAMT", "tax_due"), ("F_DEDUCTAMT", "deducted"), ("F_PAYEDTAXAMT", "paid"))]
    return latest.groupBy(F.col("S_PAYERORGDE").alias("s_entcode")).agg(F.count("*").alias("vouchers"), *sums)


def enterprise_statements(current: DataFrame, accounts: DataFrame, latest: DataFrame, ledger: DataFrame) -> DataFrame:
    """One statement per enterprise code that any of the four extracts names; 0 where one has nothing for it."""
    listed = current.select("s_entcode", F.col("s_entname").alias("ent_name"), F.col("s_enttype").alias("ent_type"))
    held = accounts.groupBy("s_entcode").agg(F.countDistinct("s_acct").alias("accounts"))
    merged = per_code(listed, held, voucher_figures(latest), receipt_figures(ledger))

    def figure(name: str, kind: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)
    money = "decimal(38,2)"
    filled = merged.select("s_entcode", "ent_name", "ent_type", figure("accounts", "long"), figure("vouchers", "long"),
                           figure("tax_due", money), figure("deducted", money), figure("paid", money),
                           figure("receipts", "long"), figure("receipt_total", "decimal(32,2)"))
    outstanding = (F.col("tax_due") - F.col("deducted") - F.col("paid")).cast(money)
    return filled.select(*filled.columns[:8], outstanding.alias("outstanding"), "receipts", "receipt_total")


def plain_code(code: Column) -> Column:
    """The code as it should have been written: full-width digits made plain, all but ASCII letters and digits removed."""
    return F.regexp_replace(F.translate(code, FULL_WIDTH_DIGITS, "0123456789"), "[^A-Za-z0-9]", "")


def repaired_codes(current: DataFrame, accounts: DataFrame, latest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every code on receipts, vouchers and accounts that isn't listed, and the listed one it stands for, if any."""
    lines = accounts.groupBy("s_entcode").agg(F.count("*").alias("account_lines"))
    vouchers = latest.groupBy(F.col("S_PAYERORGDE").alias("s_entcode")).agg(F.count("*").alias("vouchers"))
    listed = current.select("s_entcode").where("s_entcode != ''")
    written = per_code(receipt_figures(ledger), vouchers, lines).join(listed, "s_entcode", "left_anti")
    written = written.select(F.col("s_entcode").alias("written_code"), plain_code(F.col("s_entcode")).alias("plain"),
                             "receipts", "receipt_total", "vouchers", "account_lines")
    found = written.join(listed, F.col("plain") == F.col("s_entcode"), "left")
    return found.select("written_code", "s_entcode", F.coalesce("receipts", F.lit(0)).alias("receipts"),
                        F.coalesce("receipt_total", F.lit(0)).cast("decimal(32,2)").alias("receipt_total"),
                        F.coalesce("vouchers", F.lit(0)).alias("vouchers"),
                        F.coalesce("account_lines", F.lit(0)).alias("account_lines"))


def _sources(spark: SparkSession, base: str, *voucher_columns: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (current_enterprises(parse_enterprises(read_table(spark, base, "enterprise_lines"))),
            parse_accounts(read_table(spark, base, "account_lines")),
            latest_fields(read_table(spark, base, "voucher_lines"), ["S_PAYERORGDE", *voucher_columns]),
            corrected_receipts(read_table(spark, base, "receipt_lines"), ["s_entcode", "amount"]))


def enterprise_statement(spark: SparkSession, base: str) -> DataFrame:
    """Name, accounts, taxes and receipts of every enterprise."""
    return enterprise_statements(*_sources(spark, base, "F_PAYTAXAMT", "F_DEDUCTAMT", "F_PAYEDTAXAMT"))


def enterprise_code_repair(spark: SparkSession, base: str) -> DataFrame:
    """Miswritten enterprise codes and the enterprises they stand for."""
    return repaired_codes(*_sources(spark, base))


# DuckDB statements over the same tables; the voucher CTEs are renamed, as the receipt ones have the same names.
_ALL_CTES_SQL = (LEDGER_CTES_SQL.rstrip() + ",\n"
                 + re.sub(r"\b(lines|tokens|classified|good)\b", r"v_\1", CLASSIFIED_VOUCHERS_SQL.strip()[len("WITH"):])
                 + ",\n" + ENTERPRISE_CTES_SQL.strip()[len("WITH"):])

ENTERPRISE_STATEMENT_SQL = _ALL_CTES_SQL + """
, codes AS (
    SELECT s_entcode FROM current_ents UNION SELECT s_entcode FROM ledger UNION SELECT S_PAYERORGDE FROM latest
    UNION SELECT s_entcode FROM accts
)
SELECT k.s_entcode, c.s_entname AS ent_name, c.s_enttype AS ent_type,
       coalesce(a.accounts, 0) AS accounts, coalesce(v.vouchers, 0) AS vouchers, coalesce(v.due, 0) AS tax_due,
       coalesce(v.deducted, 0) AS deducted, coalesce(v.paid, 0) AS paid, coalesce(v.due - v.deducted - v.paid, 0) AS outstanding,
       coalesce(r.receipts, 0) AS receipts, coalesce(r.total, 0) AS receipt_total
FROM codes k LEFT JOIN current_ents c USING (s_entcode)
LEFT JOIN (SELECT s_entcode, count(DISTINCT s_acct) AS accounts FROM accts GROUP BY 1) a USING (s_entcode)
LEFT JOIN (SELECT S_PAYERORGDE AS s_entcode, count(*) AS vouchers,
                  sum(CAST(CAST(F_PAYTAXAMT AS VARCHAR) AS DECIMAL(28, 2))) AS due,
                  sum(CAST(CAST(F_DEDUCTAMT AS VARCHAR) AS DECIMAL(28, 2))) AS deducted,
                  sum(CAST(CAST(F_PAYEDTAXAMT AS VARCHAR) AS DECIMAL(28, 2))) AS paid FROM latest GROUP BY 1) v USING (s_entcode)
LEFT JOIN (SELECT s_entcode, count(*) AS receipts, sum(amount) AS total FROM ledger GROUP BY 1) r USING (s_entcode)
WHERE k.s_entcode != ''
"""

ENTERPRISE_CODE_REPAIR_SQL = _ALL_CTES_SQL + f"""
, written AS (
    SELECT s_entcode AS code, 1 AS receipts, amount, 0 AS vouchers, 0 AS account_lines FROM ledger
    UNION ALL SELECT S_PAYERORGDE, 0, 0, 1, 0 FROM latest
    UNION ALL SELECT s_entcode, 0, 0, 0, 1 FROM accts
)
SELECT code AS written_code,
       (SELECT max(c.s_entcode) FROM current_ents c WHERE c.s_entcode != '' AND c.s_entcode =
        regexp_replace(translate(code, '{FULL_WIDTH_DIGITS}', '0123456789'), '[^A-Za-z0-9]', '', 'g')) AS s_entcode,
       CAST(sum(receipts) AS BIGINT) AS receipts, sum(amount) AS receipt_total, CAST(sum(vouchers) AS BIGINT) AS vouchers,
       CAST(sum(account_lines) AS BIGINT) AS account_lines
FROM written WHERE code != '' AND code NOT IN (SELECT s_entcode FROM current_ents) GROUP BY code
"""
