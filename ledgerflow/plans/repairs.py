"""Repairing what deliveries got wrong: lines with commas inside quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.receipts import CLASSIFIED_RECEIPTS_SQL, clean_receipts, receipt_quarantine, reread_quarantined
from ledgerflow.session import run_database, stored
from ledgerflow.sinks.catalog import qualified, replace_with_rejects, stage_table, table_swapped
from ledgerflow.sources.extracts import read_table

TYPED = ["s_bookorgcode", "s_entcode", "amount", "acct_date", "of_month"]


def repair_quarantine(spark: SparkSession, receipts: str, quarantine: str, database: str | None = None) -> DataFrame:
    """Read the quarantine table's lines again as quoted text and move those that are now good to the receipt table.

    Columns of the receipt table that the lines don't give are null. Without a good line
    neither table is touched, so a second run changes nothing; if the move fails, both
    tables are as before. Returns every line that was in quarantine with both reasons.
    """
    read = stored(reread_quarantined(spark.table(qualified(quarantine, database))))
    good = read.where("reason is null")
    if not good.isEmpty():
        rest = read.where("reason is not null").select("file_name", "line_no", "value", F.col("first_reason").alias("reason"))
        target = spark.table(qualified(receipts, database))
        rows = good.select(*[F.col(f.name) if f.name in good.columns else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in target.schema])
        with table_swapped(spark, stage_table(spark, rest, quarantine, database), qualified(quarantine, database)):
            rows.write.insertInto(qualified(receipts, database))
    return read


def receipt_quarantine_repair(spark: SparkSession, base: str) -> DataFrame:
    """Load the receipts, then repair their quarantine: every quarantined line and what became of it."""
    db, lines = run_database(spark), read_table(spark, base, "receipt_lines")
    replace_with_rejects(spark, clean_receipts(lines), "receipts_typed", receipt_quarantine(lines), "receipt_quarantine", db)
    read = repair_quarantine(spark, "receipts_typed", "receipt_quarantine", db)
    values = [F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in TYPED]
    return read.select("file_name", "line_no", "first_reason", "reason", *values)


# DuckDB statement for the second reading. Between quotes, every second piece lies outside (counted from 1);
# only its commas become the character that the line is then split at.
RECEIPT_QUARANTINE_REPAIR_SQL = CLASSIFIED_RECEIPTS_SQL + """
, bad AS (
    SELECT row_number() OVER () AS id, file_name, line_no, reason AS first_reason, regexp_replace(value, '\\r$', '') AS v
    FROM classified WHERE reason IS NOT NULL
), marked AS (
    SELECT id, file_name, line_no, first_reason,
           string_split(array_to_string(list_transform(string_split(v, '"'), lambda p, i:
               CASE WHEN i % 2 = 1 THEN replace(p, ',', chr(1)) ELSE p END), ''), chr(1)) AS tok
    FROM bad
), read AS (
    SELECT *, CASE WHEN regexp_full_match(tok[12], '[+-]?[0-9]+(\\.[0-9]{1,2})?') THEN TRY_CAST(tok[12] AS DECIMAL(22, 2)) END AS amount,
           CASE WHEN regexp_full_match(tok[13], '[0-9]{8}') THEN CAST(try_strptime(tok[13], '%Y%m%d') AS DATE) END AS acct_date,
           CASE WHEN regexp_full_match(tok[14], '[0-9]+') AND TRY_CAST(tok[14] AS INTEGER) BETWEEN 1 AND 12
                THEN TRY_CAST(tok[14] AS INTEGER) END AS of_month
    FROM marked
), judged AS (
    SELECT *, CASE WHEN len(tok) < 15 THEN 'too_few_fields' WHEN amount IS NULL THEN 'bad_amount'
                   WHEN acct_date IS NULL THEN 'bad_date' WHEN of_month IS NULL THEN 'bad_month' END AS reason
    FROM read
)
SELECT file_name, line_no, first_reason, reason, CASE WHEN reason IS NULL THEN tok[1] END AS s_bookorgcode,
       CASE WHEN reason IS NULL THEN tok[10] END AS s_entcode, CASE WHEN reason IS NULL THEN amount END AS amount,
       CASE WHEN reason IS NULL THEN acct_date END AS acct_date, CASE WHEN reason IS NULL THEN of_month END AS of_month
FROM judged
"""
