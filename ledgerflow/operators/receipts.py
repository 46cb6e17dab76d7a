"""Typed receipts and the receipt quarantine rule.

A receipt line is *clean* when it has at least 15 tokens and its amount,
accounting date and month all convert strictly. Clean and quarantined lines
partition the extract, so every report built on clean receipts can be
reconciled line by line with the quarantine table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.checks import amount_decimal, month_number, yyyymmdd_date
from ledgerflow.functions.plan import evaluate_once
from ledgerflow.operators.records import layout_columns, line_tokens, quoted_tokens, tokenize_lines
from ledgerflow.schemas import RECEIPT_FIELDS, string_layout

CODE_FIELDS = [f for f in RECEIPT_FIELDS if f not in ("f_amt", "d_acct", "i_ofmonth", "s_trimflag")]
TYPED_COLUMNS = [*CODE_FIELDS, "s_trimflag", "amount", "acct_date", "of_month"]


def line_columns(lines: DataFrame) -> list[str]:
    """The line-identity columns present: file_name, line_no, value, file_time (a text stream has two)."""
    return [c for c in ("file_name", "line_no", "value", "file_time") if c in lines.columns]


def classify_receipts(lines: DataFrame, columns: Sequence[str] | None = None,
                      tokens: Callable[[Column], Column] = line_tokens, keep: Sequence[str] = ()) -> DataFrame:
    """Every receipt line with its 15 fields, typed values and quarantine ``reason``.

    ``columns`` names those a report needs; the others are then neither read nor carried.
    ``tokens`` is the way to split a line, ``keep`` names other columns of ``lines`` to carry along.
    """
    tok = tokenize_lines(lines, tokens)
    fields = tok.select(*line_columns(lines), *keep, "n_tokens",
                        *layout_columns(string_layout(RECEIPT_FIELDS)))
    typed = fields.select(
        "*",
        amount_decimal(F.col("f_amt")).alias("amount"),
        yyyymmdd_date(F.col("d_acct")).alias("acct_date"),
        month_number(F.col("i_ofmonth")).alias("of_month"),
    )
    reason = (F.when(F.col("n_tokens") < len(RECEIPT_FIELDS), "too_few_fields")
              .when(F.col("amount").isNull(), "bad_amount")
              .when(F.col("acct_date").isNull(), "bad_date")
              .when(F.col("of_month").isNull(), "bad_month"))
    checked = typed.withColumn("reason", reason)
    return evaluate_once(checked if columns is None else checked.select(*columns, "reason"))


def typed_receipts(lines: DataFrame) -> DataFrame:
    """Good receipt lines (15+ tokens) with amount, acct_date and of_month typed, NULL on failure."""
    c = classify_receipts(lines, [*TYPED_COLUMNS, "n_tokens"]).where(F.col("n_tokens") >= len(RECEIPT_FIELDS))
    return c.select(*TYPED_COLUMNS)


def clean_receipts(lines: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Lines without a quarantine reason: line identity, the codes and typed values, or just ``columns``."""
    identity = [x for x in line_columns(lines) if x != "value"]
    wanted = columns or [*identity, *RECEIPT_FIELDS, "amount", "acct_date", "of_month"]
    return classify_receipts(lines, wanted).where(F.col("reason").isNull()).select(*wanted)


def receipt_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that cannot be typed receipts: file, line, the raw value and the first failing rule."""
    return classify_receipts(lines, ["file_name", "line_no", "value"]).where(F.col("reason").isNotNull())


def reread_quarantined(quarantined: DataFrame) -> DataFrame:
    """Quarantined lines (file_name, line_no, value, reason) read again as properly quoted text.

    Gives every line with its fields and typed values, the first reading's reason as
    ``first_reason`` and the second one's as ``reason`` (null for a line that is now good).
    """
    lines = quarantined.withColumnRenamed("reason", "first_reason")
    return classify_receipts(lines, tokens=quoted_tokens, keep=["first_reason"])


def _receipt_field_sql() -> str:
    return ",\n           ".join(f"replace(tok[{i + 1}], '\"', '') AS {name}" for i, name in enumerate(RECEIPT_FIELDS))


# DuckDB statement over the table receipt_lines that states the receipt rules
# independently of the Spark expressions above: every line with its fields,
# typed values and quarantine reason, as the CTE ``classified``.
CLASSIFIED_RECEIPTS_SQL = f"""
WITH lines AS (
    SELECT file_name, line_no, file_time, value, regexp_replace(value, '\\r$', '') AS v
    FROM receipt_lines
), tokens AS (
    SELECT *, CASE WHEN regexp_full_match(v, ',+') THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(v, ',+$', ''), ',') END AS tok
    FROM lines
), fields AS (
    SELECT file_name, line_no, file_time, value, len(tok) AS n_tokens,
           {_receipt_field_sql()}
    FROM tokens
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(f_amt, '[+-]?[0-9]+(\\.[0-9]{{1,2}})?')
                THEN TRY_CAST(f_amt AS DECIMAL(22, 2)) END AS amount,
           CASE WHEN regexp_full_match(d_acct, '[0-9]{{8}}')
                THEN CAST(try_strptime(d_acct, '%Y%m%d') AS DATE) END AS acct_date,
           CASE WHEN regexp_full_match(i_ofmonth, '[0-9]+') AND TRY_CAST(i_ofmonth AS INTEGER) BETWEEN 1 AND 12
                THEN TRY_CAST(i_ofmonth AS INTEGER) END AS of_month
    FROM fields
), classified AS (
    SELECT *, CASE WHEN n_tokens < 15 THEN 'too_few_fields'
                   WHEN amount IS NULL THEN 'bad_amount'
                   WHEN acct_date IS NULL THEN 'bad_date'
                   WHEN of_month IS NULL THEN 'bad_month' END AS reason
    FROM typed
), clean AS (
    SELECT * FROM classified WHERE reason IS NULL
)
"""

# DuckDB statements for the line-level receipt operators.
PARSE_RECEIPTS_SQL = CLASSIFIED_RECEIPTS_SQL + f"""
SELECT file_name, line_no, {", ".join(RECEIPT_FIELDS)} FROM classified WHERE n_tokens >= 15
"""

RECEIPT_QUARANTINE_SQL = CLASSIFIED_RECEIPTS_SQL + """
SELECT file_name, line_no, value, reason FROM classified WHERE reason IS NOT NULL
"""

RECEIPT_TYPED_SQL = CLASSIFIED_RECEIPTS_SQL + f"""
SELECT {", ".join(TYPED_COLUMNS)} FROM classified WHERE n_tokens >= 15
"""

SPLIT_FIELDS_SQL = CLASSIFIED_RECEIPTS_SQL + """
SELECT file_name, line_no, tok AS tokens FROM tokens
"""
