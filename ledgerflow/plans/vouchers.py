"""Manual tax vouchers: latest versions and the reports built on them.

A voucher group (I_VOUSRLNO, I_GRPSEQNO) may be delivered again with a
higher change count; only its latest version counts. The stored voucher
table keeps all 42 columns plus the ordering keys of the kept version, so
merging later extracts in any order gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.checks import yyyymmdd_date
from ledgerflow.operators.receipts import clean_receipts
from ledgerflow.operators.records import classify_layout, parse_layout
from ledgerflow.operators.versions import latest_by_key
from ledgerflow.schemas import VOUCHER_FIELDS
from ledgerflow.session import run_database
from ledgerflow.sinks.buckets import merge_rows
from ledgerflow.sinks.catalog import replace_table
from ledgerflow.sources.extracts import read_table

VOUCHER_KEY = ["I_VOUSRLNO", "I_GRPSEQNO"]
VOUCHER_ORDER = ["I_CHGNUM", "TS_SYSUP", "file_time", "file_name", "line_no"]
VOUCHER_NAMES = [n for n, _ in VOUCHER_FIELDS]
LATEST_TABLE = "voucher_latest"


def parse_voucher_rows(lines: DataFrame) -> DataFrame:
    """Good voucher lines with their arrival time, file and line."""
    return parse_layout(lines, VOUCHER_FIELDS, keep=("file_name", "line_no", "file_time"))


def latest_versions(vouchers: DataFrame) -> DataFrame:
    """One row per voucher group: the version with the highest change count.

    Ties go to the later TS_SYSUP text, then file_time, file_name and line_no.
    Columns: the 42 voucher fields plus file_time, file_name, line_no.
    """
    return latest_by_key(vouchers, VOUCHER_KEY, VOUCHER_ORDER,
                         [*VOUCHER_NAMES, "file_time", "file_name", "line_no"])


def latest_fields(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The key and just ``columns`` of each voucher group's latest version, straight from extract lines."""
    rows = parse_layout(lines, VOUCHER_FIELDS, keep=("file_name", "line_no", "file_time"),
                        columns={*VOUCHER_KEY, *VOUCHER_ORDER, *columns})
    return latest_by_key(rows, VOUCHER_KEY, VOUCHER_ORDER, columns)


def merge_vouchers(spark: SparkSession, lines: DataFrame, table: str = LATEST_TABLE,
                   database: str | None = None) -> DataFrame:
    """Merge voucher lines into the stored latest-version table.

    New keys are inserted and older versions replaced. Only the parts of the table that hold
    the lines' keys are rewritten, and a failed merge keeps the previous rows.
    """
    incoming = parse_voucher_rows(lines).select(*VOUCHER_NAMES, "file_time", "file_name", "line_no")
    return merge_rows(spark, incoming, table, VOUCHER_KEY, latest_versions, database)


def to_receipt_rollup(latest: DataFrame) -> DataFrame:
    """Latest voucher amounts summed in the receipt collection layout."""
    keys = ["S_BOOKORGDE", "S_PAYEETREDE", "S_TAXORGDE", "S_BDGSBTDE", "C_BDGLEVEL", "C_BDGKIND",
            "S_BIZTYPE", "D_ACCT", "I_OFMONTH", "C_TRIMFLAG"]
    return latest.groupBy(*keys).agg(F.count("*").alias("groups"), F.sum("F_AMT").alias("amount"))


def reconcile_with_receipts(clean: DataFrame, latest: DataFrame) -> DataFrame:
    """Receipt and voucher totals per (entity, treasury, authority, date) and their difference."""
    r = clean.groupBy(F.col("s_bookorgcode").alias("bookorg"), F.col("s_payeetrecode").alias("treasury"),
                      F.col("s_taxorgcode").alias("taxorg"), "d_acct").agg(
        F.sum(F.col("amount").cast("double")).alias("receipt_total"))
    v = latest.groupBy(F.col("S_BOOKORGDE").alias("bookorg"), F.col("S_PAYEETREDE").alias("treasury"),
                       F.col("S_TAXORGDE").alias("taxorg"), F.col("D_ACCT").alias("d_acct")).agg(
        F.sum("F_AMT").alias("voucher_total"))
    both = r.join(v, ["bookorg", "treasury", "taxorg", "d_acct"], "full")
    diff = F.coalesce("receipt_total", F.lit(0.0)) - F.coalesce("voucher_total", F.lit(0.0))
    return both.withColumn("diff", diff)


def totals_by_tax_item(latest: DataFrame) -> DataFrame:
    """Tax due, deductions and tax paid per tax item and month."""
    return latest.groupBy("S_TAXITEMDE", "I_OFMONTH").agg(
        F.count("*").alias("groups"), F.sum("F_PAYTAXAMT").alias("tax_due"),
        F.sum("F_DEDUCTAMT").alias("deducted"), F.sum("F_PAYEDTAXAMT").alias("paid"))


def treasury_flows(latest: DataFrame) -> DataFrame:
    """Amounts of vouchers whose destination treasury differs from the receiving one."""
    moved = latest.where(F.col("S_PAYEETREDE") != F.col("S_AIMTREDE"))
    return moved.groupBy(F.col("S_PAYEETREDE").alias("from_treasury"), F.col("S_AIMTREDE").alias("to_treasury")).agg(
        F.count("*").alias("groups"), F.sum("F_AMT").alias("amount"))


def overdue(latest: DataFrame) -> DataFrame:
    """Voucher groups paid after their deadline, per collecting authority."""
    paid = yyyymmdd_date(F.col("D_VOUCHER"))
    limit = yyyymmdd_date(F.col("D_LIMIT"))
    late = latest.select("S_TAXORGDE", "F_AMT", F.datediff(paid, limit).alias("_days")).where(F.col("_days") > 0)
    return late.groupBy("S_TAXORGDE").agg(
        F.count("*").alias("overdue"), F.sum("F_AMT").alias("amount"), F.max("_days").alias("max_days_late"))


def voucher_payer_pairs(latest: DataFrame) -> DataFrame:
    """(enterprise code, account) pairs of the latest voucher payers."""
    return latest.select(F.col("S_PAYERORGDE").alias("s_entcode"), F.col("S_PAYERACCT").alias("s_acct"))


# Jobs over stored extracts --------------------------------------------------

PLACE = ["S_BOOKORGDE", "S_PAYEETREDE", "S_TAXORGDE", "D_ACCT"]


def _latest(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return latest_fields(read_table(spark, base, "voucher_lines"), columns)


PARSE_REPORT_COLUMNS = [
    "file_name", "line_no", "I_VOUSRLNO", "I_GRPSEQNO", "I_PARTNO", "I_TAXNUM", "F_TAXAMT", "F_TAXRATE",
    "F_PAYTAXAMT", "F_DEDUCTAMT", "F_PAYEDTAXAMT", "F_AMT", "I_OFMONTH", "S_BRIEF", "I_CHGNUM", "TS_SYSUP",
]
UPSERT_REPORT_COLUMNS = [
    "I_VOUSRLNO", "I_GRPSEQNO", "I_CHGNUM", "TS_SYSUP", "S_BOOKORGDE", "S_PAYERORGDE", "S_PAYERACCT",
    "S_TAXORGDE", "S_BDGSBTDE", "F_PAYEDTAXAMT", "F_AMT", "D_VOUCHER", "S_PAYEETREDE", "S_AIMTREDE",
]


def voucher_parse(spark: SparkSession, base: str) -> DataFrame:
    """Voucher lines bound to the typed fields: the numeric fields, summary and update time."""
    return parse_layout(read_table(spark, base, "voucher_lines"), VOUCHER_FIELDS).select(*PARSE_REPORT_COLUMNS)


def voucher_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Set voucher lines failing the typed layout aside in their own table, with the first failing field."""
    c = classify_layout(read_table(spark, base, "voucher_lines"), VOUCHER_FIELDS, ["file_name", "line_no", "value"], ())
    bad = c.where(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason")
    return replace_table(spark, bad, "voucher_quarantine", run_database(spark))


def voucher_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the voucher extract into a new latest-version table and return its key columns."""
    db = run_database(spark)
    lines = read_table(spark, base, "voucher_lines")
    merged = merge_vouchers(spark, lines, database=db)
    return merged.select(*UPSERT_REPORT_COLUMNS)


def voucher_to_receipt_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Latest voucher versions summarised in the receipt collection layout."""
    return to_receipt_rollup(_latest(
        spark, base, "S_BOOKORGDE", "S_PAYEETREDE", "S_TAXORGDE", "S_BDGSBTDE", "C_BDGLEVEL", "C_BDGKIND", "S_BIZTYPE",
        "D_ACCT", "I_OFMONTH", "C_TRIMFLAG", "F_AMT"))


def receipt_voucher_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Receipt totals against voucher totals per entity, treasury, authority and date."""
    clean = clean_receipts(read_table(spark, base, "receipt_lines"),
                           ["s_bookorgcode", "s_payeetrecode", "s_taxorgcode", "d_acct", "amount"])
    return reconcile_with_receipts(clean, _latest(spark, base, *PLACE, "F_AMT"))


def voucher_totals_by_tax_item(spark: SparkSession, base: str) -> DataFrame:
    """Tax due, deductions and tax paid per tax item and month of the latest vouchers."""
    return totals_by_tax_item(_latest(
        spark, base, "S_TAXITEMDE", "I_OFMONTH", "F_PAYTAXAMT", "F_DEDUCTAMT", "F_PAYEDTAXAMT",
        ))


def voucher_treasury_flows(spark: SparkSession, base: str) -> DataFrame:
    """Amounts flowing between different receiving and destination treasuries."""
    return treasury_flows(_latest(spark, base, "S_PAYEETREDE", "S_AIMTREDE", "F_AMT"))


def voucher_overdue(spark: SparkSession, base: str) -> DataFrame:
    """Vouchers paid after their deadline, per collecting authority."""
    return overdue(_latest(spark, base, "D_VOUCHER", "D_LIMIT", "S_TAXORGDE", "F_AMT"))


def _voucher_sql_fields() -> tuple[str, str]:
    """DuckDB select list binding token i to field i, and the first-failure reason expression."""
    patterns = {"bigint": "[+-]?[0-9]+", "int": "[+-]?[0-9]+", "double": "[+-]?[0-9]+(\\.[0-9]+)?"}
    sql_types = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE"}
    fields, failures = [], []
    for i, (name, type_name) in enumerate(VOUCHER_FIELDS):
        text = f"replace(tok[{i + 1}], '\"', '')"
        if type_name == "string":
            fields.append(f"{text} AS {name}")
            continue
        typed = (f"CASE WHEN regexp_full_match({text}, '{patterns[type_name]}') "
                 f"THEN TRY_CAST({text} AS {sql_types[type_name]}) END")
        fields.append(f"{typed} AS {name}")
        failures.append(f"WHEN {typed} IS NULL THEN 'bad_{name}'")
    reason = "CASE WHEN len(tok) < 42 THEN 'too_few_fields' " + " ".join(failures) + " END"
    return ",\n           ".join(fields), reason


_FIELDS_SQL, _REASON_SQL = _voucher_sql_fields()

# DuckDB statement over voucher_lines stating the voucher rules on its own: every line with
# its typed fields and reason (CTE ``classified``) and the latest version per group (CTE ``latest``).
CLASSIFIED_VOUCHERS_SQL = f"""
WITH lines AS (
    SELECT file_name, line_no, file_time, value, regexp_replace(value, '\\r$', '') AS v FROM voucher_lines
), tokens AS (
    SELECT *, CASE WHEN regexp_full_match(v, ',+') THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(v, ',+$', ''), ',') END AS tok
    FROM lines
), classified AS (
    SELECT file_name, line_no, file_time, value, {_REASON_SQL} AS reason,
           {_FIELDS_SQL}
    FROM tokens
), good AS (
    SELECT * FROM classified WHERE reason IS NULL
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY I_VOUSRLNO, I_GRPSEQNO
                                     ORDER BY I_CHGNUM DESC, TS_SYSUP DESC, file_time DESC,
                                              file_name DESC, line_no DESC) AS rn
        FROM good) WHERE rn = 1
)
"""

PARSE_VOUCHERS_SQL = CLASSIFIED_VOUCHERS_SQL + f"""
SELECT {", ".join(PARSE_REPORT_COLUMNS)} FROM good
"""

VOUCHER_QUARANTINE_SQL = CLASSIFIED_VOUCHERS_SQL + """
SELECT file_name, line_no, value, reason FROM classified WHERE reason IS NOT NULL
"""

VOUCHER_UPSERT_SQL = CLASSIFIED_VOUCHERS_SQL + f"""
SELECT {", ".join(UPSERT_REPORT_COLUMNS)} FROM latest
"""

VOUCHER_TO_RECEIPT_ROLLUP_SQL = CLASSIFIED_VOUCHERS_SQL + """
SELECT S_BOOKORGDE, S_PAYEETREDE, S_TAXORGDE, S_BDGSBTDE, C_BDGLEVEL, C_BDGKIND, S_BIZTYPE, D_ACCT, I_OFMONTH,
       C_TRIMFLAG, count(*) AS groups, sum(F_AMT) AS amount
FROM latest GROUP BY ALL
"""

TOTALS_BY_TAX_ITEM_SQL = CLASSIFIED_VOUCHERS_SQL + """
SELECT S_TAXITEMDE, I_OFMONTH, count(*) AS groups, sum(F_PAYTAXAMT) AS tax_due, sum(F_DEDUCTAMT) AS deducted,
       sum(F_PAYEDTAXAMT) AS paid
FROM latest GROUP BY ALL
"""

TREASURY_FLOWS_SQL = CLASSIFIED_VOUCHERS_SQL + """
SELECT S_PAYEETREDE AS from_treasury, S_AIMTREDE AS to_treasury, count(*) AS groups, sum(F_AMT) AS amount
FROM latest WHERE S_PAYEETREDE <> S_AIMTREDE GROUP BY ALL
"""

OVERDUE_SQL = CLASSIFIED_VOUCHERS_SQL + """
, dated AS (
    SELECT S_TAXORGDE, F_AMT,
           CASE WHEN regexp_full_match(D_VOUCHER, '[0-9]{8}') THEN CAST(try_strptime(D_VOUCHER, '%Y%m%d') AS DATE) END AS paid,
           CASE WHEN regexp_full_match(D_LIMIT, '[0-9]{8}') THEN CAST(try_strptime(D_LIMIT, '%Y%m%d') AS DATE) END AS due
    FROM latest
)
SELECT S_TAXORGDE, count(*) AS overdue, sum(F_AMT) AS amount, CAST(max(paid - due) AS INTEGER) AS max_days_late
FROM dated WHERE paid > due GROUP BY S_TAXORGDE
"""


def _receipts_and_vouchers_sql(select: str) -> str:
    """Clean-receipt CTEs, voucher CTEs (renamed apart) and ``select``."""
    import re
    from ledgerflow.operators.receipts import CLASSIFIED_RECEIPTS_SQL
    voucher_ctes = CLASSIFIED_VOUCHERS_SQL.strip()[len("WITH"):]
    voucher_ctes = re.sub(r"\b(lines|tokens|classified|good)\b", r"v_\1", voucher_ctes)
    return CLASSIFIED_RECEIPTS_SQL.rstrip() + ",\n" + voucher_ctes + "\n" + select


# DuckDB statement for the receipt-voucher reconciliation.
RECONCILE_SQL = _receipts_and_vouchers_sql("""
, r AS (
    SELECT s_bookorgcode AS bookorg, s_payeetrecode AS treasury, s_taxorgcode AS taxorg, d_acct,
           sum(CAST(amount AS DOUBLE)) AS receipt_total
    FROM clean GROUP BY ALL
), v AS (
    SELECT S_BOOKORGDE AS bookorg, S_PAYEETREDE AS treasury, S_TAXORGDE AS taxorg, D_ACCT AS d_acct,
           sum(F_AMT) AS voucher_total
    FROM latest GROUP BY ALL
)
SELECT bookorg, treasury, taxorg, d_acct, receipt_total, voucher_total,
       coalesce(receipt_total, 0) - coalesce(voucher_total, 0) AS diff
FROM r FULL OUTER JOIN v USING (bookorg, treasury, taxorg, d_acct)
""")


def receipt_gaps(clean: DataFrame, latest: DataFrame) -> DataFrame:
    """Latest voucher groups whose (entity, treasury, authority, date) has no clean receipt at all."""
    keys = clean.select(F.col("s_bookorgcode").alias("S_BOOKORGDE"), F.col("s_payeetrecode").alias("S_PAYEETREDE"),
                        F.col("s_taxorgcode").alias("S_TAXORGDE"), F.col("d_acct").alias("D_ACCT")).distinct()
    missing = latest.join(keys, PLACE, "left_anti")
    return missing.select("I_VOUSRLNO", "I_GRPSEQNO", "S_BOOKORGDE", "S_PAYEETREDE", "S_TAXORGDE", "D_ACCT", "F_AMT")


def voucher_receipt_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Voucher groups with no receipt under the same entity, treasury, authority and date."""
    clean = clean_receipts(read_table(spark, base, "receipt_lines"),
                           ["s_bookorgcode", "s_payeetrecode", "s_taxorgcode", "d_acct"])
    return receipt_gaps(clean, _latest(spark, base, *PLACE, "F_AMT"))


VOUCHER_RECEIPT_GAPS_SQL = _receipts_and_vouchers_sql("""
SELECT I_VOUSRLNO, I_GRPSEQNO, S_BOOKORGDE, S_PAYEETREDE, S_TAXORGDE, D_ACCT, F_AMT
FROM latest v
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.s_bookorgcode = v.S_BOOKORGDE AND c.s_payeetrecode = v.S_PAYEETREDE
                  AND c.s_taxorgcode = v.S_TAXORGDE AND c.d_acct = v.D_ACCT)
""")
