"""Receipt reports over clean receipts.

Every report starts from the clean receipts of an extract (lines with no
quarantine reason, typed amount, accounting date and month) and is plain
aggregation: partial aggregation before the shuffle keeps a hot accounting
entity from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.tokens import drop_final_cr
from ledgerflow.operators.receipts import (
    CLASSIFIED_RECEIPTS_SQL, classify_receipts, clean_receipts, receipt_quarantine, typed_receipts,
)
from ledgerflow.operators.joins import join_lookup
from ledgerflow.operators.records import parse_receipts, split_fields
from ledgerflow.operators.sketches import heavy_hitters
from ledgerflow.schemas import RECEIPT_FIELDS
from ledgerflow.session import run_database, stored
from ledgerflow.sinks.catalog import replace_with_rejects
from ledgerflow.sources.extracts import read_table

TOTAL = "decimal(32,2)"
BROADCAST_NAMES = 100_000  # file names: some 10 MB


def _clean(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return clean_receipts(read_table(spark, base, "receipt_lines"), columns)


def _sum_amount(alias: str = "total") -> F.Column:
    return F.sum("amount").cast(TOTAL).alias(alias)


# Reports as functions of clean receipts ------------------------------------

def totals_by_subject(clean: DataFrame) -> DataFrame:
    """Receipt count and total per budget subject code (compared as text)."""
    return clean.groupBy("s_bdgsbtcode").agg(F.count("*").alias("receipts"), _sum_amount())


def totals_by_subject_prefix(clean: DataFrame, lengths: tuple[int, ...] = (3, 5, 7)) -> DataFrame:
    """Totals per leading ``L`` characters of the subject code, for each ``L``; one scan."""
    levels = clean.select("s_bdgsbtcode", "amount",
                          F.explode(F.array(*[F.lit(n) for n in lengths])).alias("prefix_len"))
    levels = levels.where(F.length("s_bdgsbtcode") >= F.col("prefix_len"))
    keyed = levels.select(F.col("prefix_len").cast("int").alias("prefix_len"),
                          F.col("s_bdgsbtcode").substr(F.lit(1), F.col("prefix_len")).alias("prefix"),
                          "amount")
    return keyed.groupBy("prefix_len", "prefix").agg(F.count("*").alias("receipts"), _sum_amount())


def totals_by_treasury_level(clean: DataFrame) -> DataFrame:
    """Receipts, total and refund count per receiving treasury and budget level."""
    return clean.groupBy("s_payeetrecode", "s_bdglevel").agg(
        F.count("*").alias("receipts"), _sum_amount(),
        F.count_if(F.col("amount") < 0).alias("refunds"))


def daily_totals(clean: DataFrame) -> DataFrame:
    """Receipts, total and distinct accounting entities per accounting date."""
    return clean.groupBy("acct_date").agg(
        F.count("*").alias("receipts"), _sum_amount(),
        F.countDistinct("s_bookorgcode").alias("entities"))


def cumulative_by_treasury(clean: DataFrame) -> DataFrame:
    """Monthly totals per treasury and the running total since the start of the year."""
    monthly = clean.groupBy("s_payeetrecode", F.trunc("acct_date", "month").alias("month_start")).agg(
        _sum_amount("month_total"))
    ytd = (Window.partitionBy("s_payeetrecode", F.year("month_start")).orderBy("month_start")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("ytd_total", F.sum("month_total").over(ytd))


def month_over_month(clean: DataFrame) -> DataFrame:
    """Per authority and month: total, the previous calendar month's total and the change."""
    monthly = clean.groupBy("s_taxorgcode", F.trunc("acct_date", "month").alias("month_start")).agg(_sum_amount())
    w = Window.partitionBy("s_taxorgcode").orderBy("month_start")
    prev_month = F.lag("month_start").over(w)
    prev_total = F.when(prev_month == F.add_months("month_start", -1), F.lag("total").over(w))
    out = monthly.withColumn("prev_total", prev_total)
    return out.withColumn("change", F.col("total") - F.col("prev_total"))


def rank_taxorg(clean: DataFrame) -> DataFrame:
    """Dense rank of collecting authorities by total within each receiving treasury."""
    totals = clean.groupBy("s_payeetrecode", "s_taxorgcode").agg(_sum_amount())
    w = Window.partitionBy("s_payeetrecode").orderBy(F.col("total").desc())
    return totals.withColumn("rank", F.dense_rank().over(w))


def top_enterprises(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` enterprises with the largest totals, ties broken by code; a top-k report."""
    totals = (clean.where(F.col("s_entcode") != "")
              .groupBy("s_entcode").agg(F.count("*").alias("receipts"), _sum_amount()))
    top = totals.orderBy(F.col("total").desc(), F.col("s_entcode").asc()).limit(k)
    w = Window.orderBy(F.col("total").desc(), F.col("s_entcode").asc())
    return top.select(F.row_number().over(w).alias("pos"), "s_entcode", "receipts", "total")


def refunds(clean: DataFrame) -> DataFrame:
    """Per accounting entity with refunds: their count, sum and share of gross receipts."""
    neg = F.col("amount") < 0
    agg = clean.groupBy("s_bookorgcode").agg(
        F.count_if(neg).alias("refunds"),
        F.sum(F.when(neg, F.col("amount"))).cast(TOTAL).alias("refund_total"),
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0)).cast(TOTAL).alias("gross"))
    agg = agg.where(F.col("refunds") > 0)
    share = F.when(F.col("gross") != 0, (-F.col("refund_total")).cast("double") / F.col("gross").cast("double"))
    return agg.withColumn("refund_share", share)


def adjustment_totals(clean: DataFrame) -> DataFrame:
    """Receipts and total per year, month field and adjustment-period flag."""
    return clean.groupBy(F.year("acct_date").alias("acct_year"), "of_month", "s_trimflag").agg(
        F.count("*").alias("receipts"), _sum_amount())


def month_mismatch(clean: DataFrame) -> DataFrame:
    """Receipts whose month field is not the month of their accounting date."""
    acct_month = F.month("acct_date")
    previous = F.month(F.add_months("acct_date", -1))
    return clean.where(F.col("of_month") != acct_month).select(
        "file_name", "line_no", "s_bookorgcode", "acct_date", "of_month", "s_trimflag",
        ((F.col("s_trimflag") == "1") & (F.col("of_month") == previous)).alias("adjustment"))


def rollup(clean: DataFrame) -> DataFrame:
    """Totals over (entity, level, kind) with subtotals and a grand total; rolled = columns left out."""
    return clean.rollup("s_bookorgcode", "s_bdglevel", "s_bdgkind").agg(
        F.bit_count(F.grouping_id()).cast("int").alias("rolled"),
        F.count("*").alias("receipts"), _sum_amount())


def distinct_enterprises_approx(clean: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct paying enterprises per treasury."""
    return (clean.where(F.col("s_entcode") != "").groupBy("s_payeetrecode")
            .agg(F.approx_count_distinct("s_entcode", rsd).alias("enterprises")))


def amount_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of amounts per budget level (rank error about 1/accuracy)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    estimates = clean.groupBy("s_bdglevel").agg(F.count("*").alias("n"), q.cast("array<double>").alias("q"))
    # The estimate is kept as a double, which large amounts don't fit exactly: return the amount it stands for.
    amount = F.col("amount").cast("double")
    return join_lookup(clean, estimates, "s_bdglevel").groupBy("s_bdglevel").agg(
        F.first("n").alias("n"), *[F.min(F.when(amount >= F.col("q")[i], F.col("amount"))).cast("decimal(22,2)").alias(name)
                                   for i, name in enumerate(["p50", "p90", "p99"])])


def stratified_sample(clean: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each receipt kept independently with probability ``fraction`` (the same in every treasury).

    A hash of the seed and the line's file, number and copy decides, so a seed
    gives the same sample however the data is partitioned.
    """
    copy = F.row_number().over(Window.partitionBy("file_name", "line_no").orderBy("s_payeetrecode", "amount"))
    place = F.pmod(F.xxhash64(F.lit(seed), "file_name", "line_no", copy), F.lit(10 ** 9))
    narrow = clean.select("file_name", "line_no", "s_payeetrecode", "amount").withColumn("place", place)
    kept = narrow.where(F.col("place") < fraction * 10 ** 9)
    return kept.select("file_name", "line_no", "s_payeetrecode", "amount")


def amount_outliers(clean: DataFrame, min_receipts: int = 30, threshold: float = 4.0) -> DataFrame:
    """Receipts more than ``threshold`` standard deviations from their entity's mean amount."""
    amount = F.col("amount").cast("double")
    stats = (clean.groupBy("s_bookorgcode")
             .agg(F.count("*").alias("_n"), F.avg(amount).alias("_mean"), F.stddev_pop(amount).alias("_sd"))
             .where((F.col("_n") >= min_receipts) & (F.col("_sd") > 0)))
    joined = join_lookup(clean, stats, "s_bookorgcode")
    z = (amount - F.col("_mean")) / F.col("_sd")
    return (joined.where(F.abs(amount - F.col("_mean")) > threshold * F.col("_sd"))
            .select("file_name", "line_no", "s_bookorgcode", "amount", z.alias("z")))


def receipt_dedup_counts(lines: DataFrame) -> DataFrame:
    """Distinct 15-field receipt rows with the number of parsed lines equal to each."""
    return parse_receipts(lines).groupBy(*RECEIPT_FIELDS).agg(F.count("*").alias("copies"))


def file_audit(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, clean and quarantined lines, amount, date range and delay."""
    c = classify_receipts(lines, ["file_name", "file_time", "amount", "acct_date"])
    clean = F.col("reason").isNull()
    agg = c.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(clean).alias("clean_lines"),
        F.coalesce(F.sum(F.when(clean, F.col("amount"))), F.lit(0)).cast(TOTAL).alias("total_amount"),
        F.min(F.when(clean, F.col("acct_date"))).alias("first_date"),
        F.max(F.when(clean, F.col("acct_date"))).alias("last_date"),
        F.max("file_time").alias("file_time"))
    return agg.select(
        "file_name", "lines", "clean_lines", (F.col("lines") - F.col("clean_lines")).alias("quarantined"),
        "total_amount", "first_date", "last_date", "file_time",
        F.datediff(F.to_date("file_time"), F.col("last_date")).alias("days_late"))


def resend_diff(lines: DataFrame, resend_suffix: str = "_r1.txt") -> DataFrame:
    """Lines added and removed by each re-delivered file compared with its original.

    Physical lines (file_name, line_no) count once; values are compared as
    multisets after dropping a final carriage return. The names of re-sent
    files are found first. Up to ``BROADCAST_NAMES`` of them are sent to every
    task, so that only their lines are shuffled; more are joined by a shuffle.
    """
    is_resend = F.col("file_name").endswith(resend_suffix)
    original_name = F.when(is_resend, F.concat(
        F.expr(f"left(file_name, length(file_name) - {len(resend_suffix)})"), F.lit(".txt"))
    ).otherwise(F.col("file_name"))
    keyed = lines.select("file_name", "line_no", "value", original_name.alias("orig"), is_resend.alias("resent"))
    resent_names = stored(keyed.where("resent").select("orig").distinct())
    if resent_names.count() <= BROADCAST_NAMES:
        resent_names = F.broadcast(resent_names)
    relevant = keyed.join(resent_names, "orig", "left_semi")
    physical = relevant.dropDuplicates(["file_name", "line_no"]).select(
        "orig", "resent", drop_final_cr(F.col("value")).alias("value"))
    counts = physical.groupBy("orig", "value").agg(
        F.count_if("resent").alias("_new"), F.count_if(~F.col("resent")).alias("_old"))
    diff = counts.where(F.col("_new") != F.col("_old"))
    return diff.select(
        F.col("orig").alias("file_name"),
        F.when(F.col("_new") > F.col("_old"), "added").otherwise("removed").alias("side"),
        "value", F.abs(F.col("_new") - F.col("_old")).alias("copies"))


# Jobs over the stored receipt extract ---------------------------------------

def receipt_split_fields(spark: SparkSession, base: str) -> DataFrame:
    """Every receipt line split into its comma-separated tokens."""
    return split_fields(read_table(spark, base, "receipt_lines"))


def receipt_parse(spark: SparkSession, base: str) -> DataFrame:
    """Receipt lines bound to the 15 receipt columns, quotes removed."""
    return parse_receipts(read_table(spark, base, "receipt_lines"))


def receipt_typed(spark: SparkSession, base: str) -> DataFrame:
    """Loaded receipts with amount, accounting date and month typed."""
    return typed_receipts(read_table(spark, base, "receipt_lines"))


def receipt_quarantine_lines(spark: SparkSession, base: str) -> DataFrame:
    """Load the clean receipts into a typed table, set the other lines aside in their own and return those."""
    lines = read_table(spark, base, "receipt_lines")
    return replace_with_rejects(spark, clean_receipts(lines), "receipts_typed", receipt_quarantine(lines),
                                "receipt_quarantine", run_database(spark))


def receipt_totals_by_subject(spark: SparkSession, base: str) -> DataFrame:
    """Receipt totals and counts per budget subject code."""
    return totals_by_subject(_clean(spark, base, "s_bdgsbtcode", "amount"))


def receipt_totals_by_subject_prefix(spark: SparkSession, base: str) -> DataFrame:
    """Receipt totals up the subject hierarchy: class, section and item prefixes."""
    return totals_by_subject_prefix(_clean(spark, base, "s_bdgsbtcode", "amount"))


def receipt_totals_by_treasury_level(spark: SparkSession, base: str) -> DataFrame:
    """Receipt totals per receiving treasury and budget level."""
    return totals_by_treasury_level(_clean(spark, base, "s_payeetrecode", "s_bdglevel", "amount"))


def receipt_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Daily receipt totals with the number of distinct accounting entities."""
    return daily_totals(_clean(spark, base, "acct_date", "s_bookorgcode", "amount"))


def receipt_cumulative_by_treasury(spark: SparkSession, base: str) -> DataFrame:
    """Monthly totals per treasury with the running total since January."""
    return cumulative_by_treasury(_clean(spark, base, "s_payeetrecode", "acct_date", "amount"))


def receipt_month_over_month(spark: SparkSession, base: str) -> DataFrame:
    """Per authority and month, the total against the previous calendar month."""
    return month_over_month(_clean(spark, base, "s_taxorgcode", "acct_date", "amount"))


def receipt_rank_taxorg(spark: SparkSession, base: str) -> DataFrame:
    """Collecting authorities ranked by total within each receiving treasury."""
    return rank_taxorg(_clean(spark, base, "s_payeetrecode", "s_taxorgcode", "amount"))


def receipt_top_enterprises(spark: SparkSession, base: str) -> DataFrame:
    """The ten enterprises with the largest total receipts."""
    return top_enterprises(_clean(spark, base, "s_entcode", "amount"))


def receipt_refunds(spark: SparkSession, base: str) -> DataFrame:
    """Refunds per accounting entity and their share of gross receipts."""
    return refunds(_clean(spark, base, "s_bookorgcode", "amount"))


def receipt_adjustment_totals(spark: SparkSession, base: str) -> DataFrame:
    """Receipt totals per year, month field and adjustment-period flag."""
    return adjustment_totals(_clean(spark, base, "acct_date", "of_month", "s_trimflag", "amount"))


def receipt_month_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Clean receipts whose month field is not their accounting month."""
    return month_mismatch(_clean(spark, base, "file_name", "line_no", "s_bookorgcode", "acct_date", "of_month", "s_trimflag"))


def receipt_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Totals over entity, level and kind with subtotals and a grand total."""
    return rollup(_clean(spark, base, "s_bookorgcode", "s_bdglevel", "s_bdgkind", "amount"))


def receipt_distinct_enterprises_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct paying enterprises per receiving treasury."""
    return distinct_enterprises_approx(_clean(spark, base, "s_payeetrecode", "s_entcode"))


def receipt_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, p90 and p99 of amounts per budget level."""
    return amount_quantiles(_clean(spark, base, "s_bdglevel", "amount"))


def receipt_stratified_sample(spark: SparkSession, base: str) -> DataFrame:
    """About 1% of clean receipts from every receiving treasury, for auditing."""
    return stratified_sample(_clean(spark, base, "file_name", "line_no", "s_payeetrecode", "amount"))


def receipt_amount_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Receipts far from their accounting entity's usual amounts."""
    return amount_outliers(_clean(spark, base, "file_name", "line_no", "s_bookorgcode", "amount"))


def receipt_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Identical receipt rows collapsed, with how often each occurred."""
    return receipt_dedup_counts(read_table(spark, base, "receipt_lines"))


def receipt_file_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered file: lines, loaded lines, amount, date range and delay."""
    return file_audit(read_table(spark, base, "receipt_lines"))


def receipt_resend_diff(spark: SparkSession, base: str) -> DataFrame:
    """Lines added and removed by each re-delivered receipt file."""
    return resend_diff(read_table(spark, base, "receipt_lines"))


# DuckDB statements over receipt_lines, one per report above.
TOTALS_BY_SUBJECT_SQL = CLASSIFIED_RECEIPTS_SQL + """
SELECT s_bdgsbtcode, count(*) AS receipts, CAST(sum(amount) AS DECIMAL(32, 2)) AS total
FROM clean GROUP BY s_bdgsbtcode
"""

TOTALS_BY_SUBJECT_PREFIX_SQL = CLASSIFIED_RECEIPTS_SQL + """
SELECT L AS prefix_len, left(s_bdgsbtcode, L) AS prefix, count(*) AS receipts,
       CAST(sum(amount) AS DECIMAL(32, 2)) AS total
FROM clean, (VALUES (3), (5), (7)) AS lens(L)
WHERE length(s_bdgsbtcode) >= L
GROUP BY 1, 2
"""

TOTALS_BY_TREASURY_LEVEL_SQL = CLASSIFIED_RECEIPTS_SQL + """
SELECT s_payeetrecode, s_bdglevel, count(*) AS receipts, CAST(sum(amount) AS DECIMAL(32, 2)) AS total,
       count(*) FILTER (WHERE amount < 0) AS refunds
FROM clean GROUP BY 1, 2
"""

DAILY_TOTALS_SQL = CLASSIFIED_RECEIPTS_SQL + """
SELECT acct_date, count(*) AS receipts, CAST(sum(amount) AS DECIMAL(32, 2)) AS total,
       count(DISTINCT s_bookorgcode) AS entities
FROM clean GROUP BY acct_date
"""

CUMULATIVE_BY_TREASURY_SQL = CLASSIFIED_RECEIPTS_SQL + """
, monthly AS (
    SELECT s_payeetrecode, CAST(date_trunc('month', acct_date) AS DATE) AS month_start,
           CAST(sum(amount) AS DECIMAL(32, 2)) AS month_total
    FROM clean GROUP BY 1, 2
)
SELECT s_payeetrecode, month_start, month_total,
       CAST(sum(month_total) OVER (PARTITION BY s_payeetrecode, year(month_start) ORDER BY month_start)
            AS DECIMAL(38, 2)) AS ytd_total
FROM monthly
"""

MONTH_OVER_MONTH_SQL = CLASSIFIED_RECEIPTS_SQL + """
, monthly AS (
    SELECT s_taxorgcode, CAST(date_trunc('month', acct_date) AS DATE) AS month_start,
           CAST(sum(amount) AS DECIMAL(32, 2)) AS total
    FROM clean GROUP BY 1, 2
)
SELECT m.s_taxorgcode, m.month_start, m.total, p.total AS prev_total,
       CAST(m.total - p.total AS DECIMAL(33, 2)) AS change
FROM monthly m LEFT JOIN monthly p
  ON p.s_taxorgcode = m.s_taxorgcode AND p.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)
"""

RANK_TAXORG_SQL = CLASSIFIED_RECEIPTS_SQL + """
, totals AS (
    SELECT s_payeetrecode, s_taxorgcode, CAST(sum(amount) AS DECIMAL(32, 2)) AS total
    FROM clean GROUP BY 1, 2
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY s_payeetrecode ORDER BY total DESC) AS INTEGER) AS rank
FROM totals
"""

TOP_ENTERPRISES_SQL = CLASSIFIED_RECEIPTS_SQL + """
, totals AS (
    SELECT s_entcode, count(*) AS receipts, CAST(sum(amount) AS DECIMAL(32, 2)) AS total
    FROM clean WHERE s_entcode <> '' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, s_entcode) AS INTEGER) AS pos, s_entcode, receipts, total
FROM totals ORDER BY total DESC, s_entcode LIMIT 10
"""

REFUNDS_SQL = CLASSIFIED_RECEIPTS_SQL + """
, agg AS (
    SELECT s_bookorgcode, count(*) FILTER (WHERE amount < 0) AS refunds,
           CAST(sum(amount) FILTER (WHERE amount < 0) AS DECIMAL(32, 2)) AS refund_total,
           CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(32, 2)) AS gross
    FROM clean GROUP BY 1
)
SELECT *, CASE WHEN gross <> 0 THEN -CAST(refund_total AS DOUBLE) / CAST(gross AS DOUBLE) END AS refund_share
FROM agg WHERE refunds > 0
"""

ADJUSTMENT_TOTALS_SQL = CLASSIFIED_RECEIPTS_SQL + """
SELECT CAST(year(acct_date) AS INTEGER) AS acct_year, of_month, s_trimflag, count(*) AS receipts,
       CAST(sum(amount) AS DECIMAL(32, 2)) AS total
FROM clean GROUP BY 1, 2, 3
"""

MONTH_MISMATCH_SQL = CLASSIFIED_RECEIPTS_SQL + """
SELECT file_name, line_no, s_bookorgcode, acct_date, of_month, s_trimflag,
       (s_trimflag = '1' AND of_month = month(acct_date - INTERVAL 1 MONTH)) AS adjustment
FROM clean WHERE of_month <> month(acct_date)
"""

ROLLUP_SQL = CLASSIFIED_RECEIPTS_SQL + """
SELECT s_bookorgcode, s_bdglevel, s_bdgkind,
       CAST(grouping(s_bookorgcode) + grouping(s_bdglevel) + grouping(s_bdgkind) AS INTEGER) AS rolled,
       count(*) AS receipts, CAST(sum(amount) AS DECIMAL(32, 2)) AS total
FROM clean GROUP BY ROLLUP (s_bookorgcode, s_bdglevel, s_bdgkind)
"""

AMOUNT_OUTLIERS_SQL = CLASSIFIED_RECEIPTS_SQL + """
, stats AS (
    SELECT s_bookorgcode, count(*) AS n, avg(CAST(amount AS DOUBLE)) AS mean,
           stddev_pop(CAST(amount AS DOUBLE)) AS sd
    FROM clean GROUP BY 1 HAVING count(*) >= 30 AND stddev_pop(CAST(amount AS DOUBLE)) > 0
)
SELECT c.file_name, c.line_no, c.s_bookorgcode, c.amount, (CAST(c.amount AS DOUBLE) - s.mean) / s.sd AS z
FROM clean c JOIN stats s USING (s_bookorgcode)
WHERE abs(CAST(c.amount AS DOUBLE) - s.mean) > 4 * s.sd
"""

RECEIPT_DEDUP_SQL = CLASSIFIED_RECEIPTS_SQL + f"""
SELECT {", ".join(RECEIPT_FIELDS)}, count(*) AS copies
FROM classified WHERE n_tokens >= 15 GROUP BY ALL
"""

FILE_AUDIT_SQL = CLASSIFIED_RECEIPTS_SQL + """
, agg AS (
    SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS clean_lines,
           CAST(coalesce(sum(amount) FILTER (WHERE reason IS NULL), 0) AS DECIMAL(32, 2)) AS total_amount,
           min(acct_date) FILTER (WHERE reason IS NULL) AS first_date,
           max(acct_date) FILTER (WHERE reason IS NULL) AS last_date,
           max(file_time) AS file_time
    FROM classified GROUP BY 1
)
SELECT file_name, lines, clean_lines, lines - clean_lines AS quarantined, total_amount, first_date, last_date,
       file_time, CAST(CAST(file_time AS DATE) - last_date AS INTEGER) AS days_late
FROM agg
"""

RESEND_DIFF_SQL = """
WITH physical AS (
    SELECT DISTINCT ON (file_name, line_no) file_name, line_no, regexp_replace(value, '\\r$', '') AS value
    FROM receipt_lines
), keyed AS (
    SELECT CASE WHEN suffix(file_name, '_r1.txt') THEN left(file_name, length(file_name) - 7) || '.txt'
                ELSE file_name END AS orig,
           suffix(file_name, '_r1.txt') AS resent, value
    FROM physical
), counts AS (
    SELECT orig, value, count(*) FILTER (WHERE resent) AS new_n, count(*) FILTER (WHERE NOT resent) AS old_n
    FROM keyed WHERE orig IN (SELECT orig FROM keyed WHERE resent) GROUP BY 1, 2
)
SELECT orig AS file_name, CASE WHEN new_n > old_n THEN 'added' ELSE 'removed' END AS side, value,
       abs(new_n - old_n) AS copies
FROM counts WHERE new_n <> old_n
"""


def hot_entities(clean: DataFrame, min_share: float = 0.045, capacity: int = 1000) -> DataFrame:
    """Accounting entities holding about ``min_share`` or more of all receipts, with estimated counts."""
    hh = heavy_hitters(clean, "s_bookorgcode", min_share, capacity)
    return hh.select("s_bookorgcode", F.col("estimate").alias("receipts"))


def receipt_hot_entities_approx(spark: SparkSession, base: str) -> DataFrame:
    """Accounting entities holding a large share of receipts, in one bounded-memory pass."""
    return hot_entities(_clean(spark, base, "s_bookorgcode"))


def late_files(clean: DataFrame, min_days: int = 30) -> DataFrame:
    """Per receiving treasury, its receipts in files that arrived more than ``min_days`` after their last date.

    A file's lateness is measured from the last accounting date among all its
    clean receipts to the date it arrived; each treasury's share of a late file
    is reported with its receipt count and amount.
    """
    per_file = clean.groupBy("file_name").agg(F.max("acct_date").alias("last_date"),
                                              F.max("file_time").alias("file_time"))
    per_file = per_file.withColumn("days_late", F.datediff(F.to_date("file_time"), F.col("last_date")))
    late = per_file.where(F.col("days_late") > min_days)
    shares = clean.join(late.select("file_name"), "file_name", "left_semi").groupBy("s_payeetrecode", "file_name").agg(
        F.count("*").alias("receipts"), _sum_amount("amount"))
    return shares.join(late, "file_name").select("s_payeetrecode", "file_name", "receipts", "amount", "last_date",
                                                 "file_time", "days_late")


def receipt_late_files(spark: SparkSession, base: str) -> DataFrame:
    """Receipts per treasury carried by files delivered more than 30 days after their last accounting date."""
    return late_files(_clean(spark, base, "file_name", "file_time", "s_payeetrecode", "acct_date", "amount"))


LATE_FILES_SQL = CLASSIFIED_RECEIPTS_SQL + """
, per_file AS (
    SELECT file_name, max(acct_date) AS last_date, max(file_time) AS file_time,
           CAST(CAST(max(file_time) AS DATE) - max(acct_date) AS INTEGER) AS days_late
    FROM clean GROUP BY file_name
)
SELECT c.s_payeetrecode, c.file_name, count(*) AS receipts, CAST(sum(c.amount) AS DECIMAL(32, 2)) AS amount,
       f.last_date, f.file_time, f.days_late
FROM clean c JOIN per_file f USING (file_name)
WHERE f.days_late > 30
GROUP BY c.s_payeetrecode, c.file_name, f.last_date, f.file_time, f.days_late
"""
