"""Enterprise listings, accounts and the receipts they pay.

Enterprise and account extracts use the receipt split rule with five string
fields. An enterprise may be listed again with a changed name or type; its
latest listing is its current state, and the full sequence of listings is
kept as a dated history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.checks import amount_decimal
from ledgerflow.operators.joins import join_lookup
from ledgerflow.operators.receipts import clean_receipts
from ledgerflow.operators.records import parse_layout
from ledgerflow.operators.versions import latest_by_key
from ledgerflow.schemas import ACCOUNT_FIELDS, ENTERPRISE_FIELDS, string_layout
from ledgerflow.session import run_database
from ledgerflow.sources.extracts import read_table

TOTAL = "decimal(32,2)"
STATE = ["s_entname", "s_enttype", "s_taxorgcode"]


def parse_enterprises(lines: DataFrame) -> DataFrame:
    """Good enterprise lines (5+ tokens) with their line identity and arrival time."""
    return parse_layout(lines, string_layout(ENTERPRISE_FIELDS), keep=("file_name", "line_no", "file_time"))


def parse_accounts(lines: DataFrame) -> DataFrame:
    """Good account lines (5+ tokens) as the five account strings."""
    return parse_layout(lines, string_layout(ACCOUNT_FIELDS), keep=("file_name", "line_no", "file_time"))


def current_enterprises(enterprises: DataFrame) -> DataFrame:
    """The latest listing per enterprise code and the number of listings."""
    return latest_by_key(
        enterprises, ["s_entcode"], ["d_update", "file_time", "file_name", "line_no"],
        ["s_entname", "s_enttype", "s_taxorgcode", "d_update"], count_as="listings")


def enterprise_versions(enterprises: DataFrame) -> DataFrame:
    """Dated history: one row per run of consecutive equal states of an enterprise.

    Lines are ordered per code by (d_update, file_time, file_name, line_no);
    a version starts where the state differs from the previous line's.
    """
    w = Window.partitionBy("s_entcode").orderBy("d_update", "file_time", "file_name", "line_no")
    cur = F.struct(*[F.col(c) for c in STATE])
    prev = F.lag(cur).over(w)
    starts = enterprises.withColumn("_changed", prev.isNull() | ~prev.eqNullSafe(cur))
    versions = starts.where("_changed").select("s_entcode", *STATE, F.col("d_update").alias("valid_from"),
                                                "d_update", "file_time", "file_name", "line_no")
    w2 = Window.partitionBy("s_entcode").orderBy("d_update", "file_time", "file_name", "line_no")
    nxt = F.lead("valid_from").over(w2)
    return versions.select("s_entcode", *STATE, "valid_from", nxt.alias("valid_to"),
                           nxt.isNull().alias("current"))


def merge_history(spark: SparkSession, lines: DataFrame, database: str | None = None,
                  listings_table: str = "enterprise_listings", history_table: str = "enterprise_history") -> DataFrame:
    """Merge enterprise extract lines into the stored listings and dated history tables.

    The good lines are appended to the listings table; the versions of every
    enterprise code they touch are rebuilt from all its listings (closing the
    previous open version when a changed listing arrives, splitting a version
    when a listing lands between two others) and swapped into the history
    table. Codes not in the batch keep their rows, so merging batches in any
    order gives the same history.
    """
    from ledgerflow.sinks.catalog import qualified, replace_table
    listings = qualified(listings_table, database)
    history = qualified(history_table, database)
    new = parse_enterprises(lines).select("s_entcode", *STATE, "d_update", "file_time", "file_name", "line_no")
    new.write.format("parquet").mode("append").saveAsTable(listings)
    touched = new.select("s_entcode").distinct()
    rebuilt = enterprise_versions(spark.table(listings).join(touched, "s_entcode", "left_semi"))
    if spark.catalog.tableExists(history):
        kept = spark.table(history).join(touched, "s_entcode", "left_anti")
        rebuilt = kept.unionByName(rebuilt)
    return replace_table(spark, rebuilt, history_table, database)


def account_summary(accounts: DataFrame, current: DataFrame) -> DataFrame:
    """Per enterprise: distinct accounts, their total balance and the current name."""
    rows = accounts.select(*ACCOUNT_FIELDS).distinct()
    rows = rows.withColumn("balance", amount_decimal(F.col("f_balance")))
    per_ent = rows.groupBy("s_entcode").agg(
        F.countDistinct("s_acct").alias("accounts"), F.sum("balance").cast(TOTAL).alias("total_balance"))
    names = current.select("s_entcode", F.col("s_entname").alias("ent_name"))
    return per_ent.join(names, "s_entcode", "left")


def enrich_receipts(clean: DataFrame, current: DataFrame) -> DataFrame:
    """Each clean receipt with its enterprise's current name and type (NULL when unmatched).

    ``current`` has one row per code, so the left join never multiplies receipts.
    Many receipts carry no code, so those of one code are dealt over several tasks.
    """
    ents = current.where(F.col("s_entcode") != "").select(
        "s_entcode", F.col("s_entname").alias("ent_name"), F.col("s_enttype").alias("ent_type"))
    joined = join_lookup(clean, ents, "s_entcode", "left")
    return joined.select("file_name", "line_no", "s_entcode", "amount", "ent_name", "ent_type")


def _totals_by_code(clean: DataFrame) -> DataFrame:
    return clean.groupBy("s_entcode").agg(F.count("*").alias("receipts"), F.sum("amount").cast(TOTAL).alias("total"))


def unknown_enterprises(clean: DataFrame, current: DataFrame) -> DataFrame:
    """Receipt enterprise codes with no enterprise listing, with their totals."""
    paying = clean.where(F.col("s_entcode") != "")
    return _totals_by_code(paying).join(current.select("s_entcode"), "s_entcode", "left_anti")


def enterprise_type_totals(clean: DataFrame, current: DataFrame) -> DataFrame:
    """Receipt totals per enterprise type of the matched current listing, totalled per code before the join."""
    matched = _totals_by_code(clean).join(current.select("s_entcode", "s_enttype"), "s_entcode")
    return matched.groupBy("s_enttype").agg(
        F.count("*").alias("enterprises"), F.sum("receipts").alias("receipts"),
        F.sum("total").cast(TOTAL).alias("total"))


def tax_profile(clean: DataFrame, levels: tuple[str, ...] = ("1", "2", "3", "4", "5"),
                more: tuple[Column, ...] = ()) -> DataFrame:
    """Receipt totals per enterprise pivoted over budget levels (0.00 where none), the total and ``more`` aggregates."""
    paying = clean.where(F.col("s_entcode") != "")
    pivots = [F.coalesce(F.sum(F.when(F.col("s_bdglevel") == lv, F.col("amount"))), F.lit(0))
              .cast(TOTAL).alias(f"level_{lv}") for lv in levels]
    return paying.groupBy("s_entcode").agg(*pivots, F.sum("amount").cast(TOTAL).alias("total"), *more)


# Jobs over stored extracts --------------------------------------------------

def _enterprises(spark: SparkSession, base: str) -> DataFrame:
    return parse_enterprises(read_table(spark, base, "enterprise_lines"))


def _current(spark: SparkSession, base: str) -> DataFrame:
    return current_enterprises(_enterprises(spark, base))


def _clean(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return clean_receipts(read_table(spark, base, "receipt_lines"), columns)


def enterprise_current(spark: SparkSession, base: str) -> DataFrame:
    """The latest listing of each enterprise."""
    return _current(spark, base)


def enterprise_history(spark: SparkSession, base: str) -> DataFrame:
    """Merge the enterprise extract into a stored dated history of each enterprise's state and return it."""
    merged = merge_history(spark, read_table(spark, base, "enterprise_lines"), run_database(spark))
    return merged.select("s_entcode", *STATE, "valid_from", "valid_to", "current")


def enterprise_account_summary(spark: SparkSession, base: str) -> DataFrame:
    """Accounts, total balance and current name per enterprise."""
    return account_summary(parse_accounts(read_table(spark, base, "account_lines")), _current(spark, base))


def receipt_enterprise_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Clean receipts with their enterprise's current name and type."""
    return enrich_receipts(_clean(spark, base, "file_name", "line_no", "s_entcode", "amount"), _current(spark, base))


def receipt_unknown_enterprise(spark: SparkSession, base: str) -> DataFrame:
    """Enterprise codes on receipts that no listing knows, with their totals."""
    return unknown_enterprises(_clean(spark, base, "s_entcode", "amount"), _current(spark, base))


def receipt_enterprise_type_totals(spark: SparkSession, base: str) -> DataFrame:
    """Receipt totals per enterprise type from the enterprise extract."""
    return enterprise_type_totals(_clean(spark, base, "s_entcode", "amount"), _current(spark, base))


def enterprise_tax_profile(spark: SparkSession, base: str) -> DataFrame:
    """Receipt totals per enterprise pivoted over budget levels 1 to 5."""
    return tax_profile(_clean(spark, base, "s_entcode", "s_bdglevel", "amount"))


# DuckDB statements over the extract tables stating the enterprise rules on their own.
def _five_field_cte(table: str, names: list[str], cte: str) -> str:
    fields = ", ".join(f"replace(tok[{i + 1}], '\"', '') AS {n}" for i, n in enumerate(names))
    return f"""{cte}_tok AS (
    SELECT file_name, line_no, file_time,
           CASE WHEN regexp_full_match(v, ',+') THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(v, ',+$', ''), ',') END AS tok
    FROM (SELECT *, regexp_replace(value, '\\r$', '') AS v FROM {table})
), {cte} AS (
    SELECT file_name, line_no, file_time, {fields} FROM {cte}_tok WHERE len(tok) >= 5
)"""


ENTERPRISE_CTES_SQL = f"""
WITH {_five_field_cte("enterprise_lines", ENTERPRISE_FIELDS, "ents")},
{_five_field_cte("account_lines", ACCOUNT_FIELDS, "accts")},
current_ents AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY s_entcode
                                     ORDER BY d_update DESC, file_time DESC, file_name DESC, line_no DESC) AS rn,
               count(*) OVER (PARTITION BY s_entcode) AS listings
        FROM ents) WHERE rn = 1
)
"""

ENTERPRISE_CURRENT_SQL = ENTERPRISE_CTES_SQL + """
SELECT s_entcode, s_entname, s_enttype, s_taxorgcode, d_update, listings FROM current_ents
"""

ACCOUNT_SUMMARY_SQL = ENTERPRISE_CTES_SQL + """
, rows AS (SELECT DISTINCT s_entcode, s_acct, s_bankno, f_balance, d_open FROM accts)
SELECT r.s_entcode, count(DISTINCT r.s_acct) AS accounts,
       CAST(sum(CASE WHEN regexp_full_match(r.f_balance, '[+-]?[0-9]+(\\.[0-9]{1,2})?')
                     THEN TRY_CAST(r.f_balance AS DECIMAL(22, 2)) END) AS DECIMAL(32, 2)) AS total_balance,
       any_value(c.s_entname) AS ent_name
FROM rows r LEFT JOIN current_ents c USING (s_entcode)
GROUP BY r.s_entcode
"""


def _with_receipts(select: str) -> str:
    """Enterprise CTEs, then the clean-receipt CTEs, then ``select``."""
    from ledgerflow.operators.receipts import CLASSIFIED_RECEIPTS_SQL
    receipts_ctes = CLASSIFIED_RECEIPTS_SQL.strip()[len("WITH"):]
    return ENTERPRISE_CTES_SQL.rstrip() + ",\n" + receipts_ctes + "\n" + select


RECEIPT_ENTERPRISE_ENRICH_SQL = _with_receipts("""
SELECT r.file_name, r.line_no, r.s_entcode, r.amount,
       CASE WHEN r.s_entcode <> '' THEN c.s_entname END AS ent_name,
       CASE WHEN r.s_entcode <> '' THEN c.s_enttype END AS ent_type
FROM clean r LEFT JOIN current_ents c ON c.s_entcode = r.s_entcode AND r.s_entcode <> ''
""")

RECEIPT_UNKNOWN_ENTERPRISE_SQL = _with_receipts("""
SELECT s_entcode, count(*) AS receipts, CAST(sum(amount) AS DECIMAL(32, 2)) AS total
FROM clean WHERE s_entcode <> '' AND s_entcode NOT IN (SELECT s_entcode FROM current_ents)
GROUP BY s_entcode
""")

RECEIPT_ENTERPRISE_TYPE_TOTALS_SQL = _with_receipts("""
SELECT c.s_enttype, count(DISTINCT r.s_entcode) AS enterprises, count(*) AS receipts,
       CAST(sum(r.amount) AS DECIMAL(32, 2)) AS total
FROM clean r JOIN current_ents c ON c.s_entcode = r.s_entcode
GROUP BY c.s_enttype
""")

ENTERPRISE_TAX_PROFILE_SQL = _with_receipts("""
SELECT s_entcode,
       CAST(coalesce(sum(amount) FILTER (WHERE s_bdglevel = '1'), 0) AS DECIMAL(32, 2)) AS level_1,
       CAST(coalesce(sum(amount) FILTER (WHERE s_bdglevel = '2'), 0) AS DECIMAL(32, 2)) AS level_2,
       CAST(coalesce(sum(amount) FILTER (WHERE s_bdglevel = '3'), 0) AS DECIMAL(32, 2)) AS level_3,
       CAST(coalesce(sum(amount) FILTER (WHERE s_bdglevel = '4'), 0) AS DECIMAL(32, 2)) AS level_4,
       CAST(coalesce(sum(amount) FILTER (WHERE s_bdglevel = '5'), 0) AS DECIMAL(32, 2)) AS level_5,
       CAST(sum(amount) AS DECIMAL(32, 2)) AS total
FROM clean WHERE s_entcode <> '' GROUP BY s_entcode
""")

ENTERPRISE_HISTORY_SQL = ENTERPRISE_CTES_SQL + """
, ordered AS (
    SELECT *, lag(struct_pack(s_entname, s_enttype, s_taxorgcode)) OVER (
                  PARTITION BY s_entcode ORDER BY d_update, file_time, file_name, line_no) AS prev
    FROM ents
), starts AS (
    SELECT * FROM ordered
    WHERE prev IS NULL OR prev <> struct_pack(s_entname, s_enttype, s_taxorgcode)
)
SELECT s_entcode, s_entname, s_enttype, s_taxorgcode, d_update AS valid_from,
       lead(d_update) OVER w AS valid_to, lead(d_update) OVER w IS NULL AS current
FROM starts
WINDOW w AS (PARTITION BY s_entcode ORDER BY d_update, file_time, file_name, line_no)
"""
