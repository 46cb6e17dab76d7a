"""Models over receipt history: payer clusters, monthly forecasts and daily anomaly scores.

Features are computed with DataFrame aggregations; the models are Spark ML
estimators (clustering) or closed-form per-group statistics computed as
aggregates (trend and anomaly baselines), so they scale with the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.receipts import clean_receipts
from ledgerflow.plans.enterprises import current_enterprises, parse_enterprises, tax_profile
from ledgerflow.session import checkpoint_root, stored
from ledgerflow.sources.extracts import read_table

PROFILE_FEATURES = ["level_1", "level_2", "level_3", "level_4", "level_5", "refund_share", "receipts"]


def payer_profiles(clean: DataFrame) -> DataFrame:
    """Per enterprise: totals per budget level, refund share and receipt count, in one grouping."""
    amount = F.col("amount")
    profiles = tax_profile(clean, more=(
        F.count("*").alias("receipts"),
        F.coalesce(F.sum(F.when(amount < 0, -amount)), F.lit(0)).cast("double").alias("_refunded"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).cast("double").alias("_gross")))
    share = F.when(F.col("_gross") > 0, F.col("_refunded") / F.col("_gross")).otherwise(F.lit(0.0))
    return profiles.withColumn("refund_share", share)


def cluster_payers(profiles: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """K-means clusters of enterprise profiles (signed log amounts, standardised)."""
    feats = profiles.select(
        "s_entcode", "total", "receipts", "refund_share",
        *[(F.signum(F.col(c).cast("double")) * F.log1p(F.abs(F.col(c).cast("double")))).alias(f"_{c}")
          for c in PROFILE_FEATURES])
    assembler = VectorAssembler(inputCols=[f"_{c}" for c in PROFILE_FEATURES], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(feats)
    return model.transform(feats).select("s_entcode", F.col("cluster").cast("int").alias("cluster"),
                                         "receipts", "total", "refund_share")


def monthly_forecast(clean: DataFrame) -> DataFrame:
    """Total per treasury for the month after the data ends, from a least-squares trend over its months.

    A treasury's months run from its first receipt to the last month of all the
    data; those without receipts count as zero. Months are numbered back from
    the last one (0, -1, ...), so their sums follow from their number alone and
    only the totals are aggregated. With a single month the forecast is its total.
    """
    monthly = stored(clean.groupBy("s_payeetrecode", F.trunc("acct_date", "month").alias("month_start")).agg(
        F.sum("amount").cast("double").alias("y")))
    last = F.lit(monthly.agg(F.max("month_start")).first()[0]).cast("date")
    x = F.months_between("month_start", last)
    s = monthly.groupBy("s_payeetrecode").agg(
        (1 - F.min(x)).cast("bigint").alias("months"), F.sum("y").alias("sy"), F.sum(x * F.col("y")).alias("sxy"))
    n = F.col("months").cast("double")
    sx, sxx = -n * (n - 1) / 2, n * (n - 1) * (2 * n - 1) / 6
    slope = F.when(n > 1, (n * F.col("sxy") - sx * F.col("sy")) / (n * sxx - sx * sx)).otherwise(0.0)
    return s.select(
        "s_payeetrecode", "months", last.alias("last_month"), F.add_months(last, 1).alias("forecast_month"),
        ((F.col("sy") - slope * sx) / n + slope).alias("forecast"), slope.alias("monthly_trend"))


def daily_anomalies(clean: DataFrame, holdout_days: int = 60, min_days: int = 8) -> DataFrame:
    """Score each entity's recent daily totals against its weekday baseline.

    Days before the last ``holdout_days`` of the data train a per-entity,
    per-weekday mean and standard deviation of daily totals; later days get
    z = (total - mean) / sd and a flag when |z| > 3. An entity with fewer than
    ``min_days`` earlier days of that weekday can't be judged: its days are
    returned with ``has_history`` false and no score, as a new payer deserves a look.
    """
    daily = clean.groupBy("s_bookorgcode", "acct_date").agg(
        F.sum("amount").cast("double").alias("daily_total"), F.count("*").alias("receipts"))
    # Daily totals (entities x days, far fewer than receipts) are written to the checkpoint
    # folder once: the cut-off date and both halves are read from that copy.
    checkpoint_root(clean.sparkSession)
    daily = daily.withColumn("weekday", F.dayofweek("acct_date")).checkpoint()
    last = daily.agg(F.max("acct_date")).first()[0]
    cutoff = F.date_sub(F.lit(last).cast("date"), holdout_days)
    train = daily.where(F.col("acct_date") <= cutoff)
    score = daily.where(F.col("acct_date") > cutoff)
    base = train.groupBy("s_bookorgcode", "weekday").agg(
        F.count("*").alias("train_days"), F.avg("daily_total").alias("mean"),
        F.stddev_samp("daily_total").alias("sd"))
    scored = (score.join(base, ["s_bookorgcode", "weekday"], "left").fillna(0, ["train_days"])
              .withColumn("has_history", F.col("train_days") >= min_days))
    z = F.when(F.col("has_history") & (F.col("sd") > 0), (F.col("daily_total") - F.col("mean")) / F.col("sd"))
    return scored.select("s_bookorgcode", "acct_date", "weekday", "daily_total", "receipts", "train_days",
                         "mean", "sd", "has_history", z.alias("z"), (F.abs(z) > 3).alias("anomalous"))


def _clean(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return clean_receipts(read_table(spark, base, "receipt_lines"), columns)


def enterprise_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Clusters of enterprises by tax profile, with their current names."""
    clusters = cluster_payers(stored(payer_profiles(_clean(spark, base, "s_entcode", "s_bdglevel", "amount"))))
    names = current_enterprises(parse_enterprises(read_table(spark, base, "enterprise_lines")))
    return clusters.join(names.select("s_entcode", F.col("s_entname").alias("ent_name"),
                                      F.col("s_enttype").alias("ent_type")), "s_entcode", "left")


def receipt_month_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next month's receipt total per receiving treasury."""
    return monthly_forecast(_clean(spark, base, "s_payeetrecode", "acct_date", "amount"))


def receipt_amount_anomaly_model(spark: SparkSession, base: str) -> DataFrame:
    """Daily totals of recent days scored against each entity's weekday baseline."""
    return daily_anomalies(_clean(spark, base, "s_bookorgcode", "acct_date", "amount"))
