"""Models on small inputs built here, where the right answer is known."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.plans import models
from ledgerflow.streaming import students as streams

CLEAN = ("s_payeetrecode string, s_bookorgcode string, s_entcode string, s_bdglevel string, "
         "acct_date date, amount decimal(22,2)")


def test_forecast_extends_a_linear_trend(spark):
    # Made-up monthly history: 100, 200, ..., 600 in January to June.
    rows = [("T1", "B", "", "1", dt.date(2024, m, 10), Decimal(100 * m)) for m in range(1, 7)]
    out = models.monthly_forecast(spark.createDataFrame(rows, CLEAN)).first()
    assert out["forecast_month"] == dt.date(2024, 7, 1)
    assert abs(out["forecast"] - 700.0) < 1e-6
    assert out["months"] == 6


def test_forecast_is_for_the_month_after_all_data(spark):
    # Made-up history: T2's last receipt is three months before T1's, so its later months count as zero.
    rows = [("T1", "B", "", "1", dt.date(2024, m, 10), Decimal(50)) for m in range(1, 7)]
    rows += [("T2", "B", "", "1", dt.date(2024, m, 10), Decimal(90)) for m in (1, 2, 3)]
    out = {r["s_payeetrecode"]: r for r in models.monthly_forecast(spark.createDataFrame(rows, CLEAN)).collect()}
    assert {r["forecast_month"] for r in out.values()} == {dt.date(2024, 7, 1)}
    assert abs(out["T1"]["forecast"] - 50) < 1e-6
    assert out["T2"]["months"] == 6 and out["T2"]["forecast"] < 0


def test_anomaly_model_flags_an_injected_day(spark):
    # Made-up daily totals around 100 for 300 days, with one day of 5000 near the end.
    rnd = random.Random(3)
    start = dt.date(2024, 1, 1)
    rows = []
    for d in range(300):
        day = start + dt.timedelta(days=d)
        amount = Decimal(5000) if d == 290 else Decimal(100 + rnd.randint(-5, 5))
        rows.append(("T1", "B1", "", "1", day, amount))
    scored = models.daily_anomalies(spark.createDataFrame(rows, CLEAN), holdout_days=30)
    flagged = {r["acct_date"] for r in scored.where("anomalous").collect()}
    assert flagged == {start + dt.timedelta(days=290)}
    assert scored.count() == 30


def test_clusters_separate_two_kinds_of_payers(spark):
    # Made-up profiles: small level-1 payers and large level-3 payers with refunds.
    rows = []
    for i in range(20):
        rows.append((f"E{i:03d}", Decimal(100 + i), Decimal(0), Decimal(0), Decimal(0), Decimal(0),
                     Decimal(100 + i), 5, 0.0))
    for i in range(20, 40):
        rows.append((f"E{i:03d}", Decimal(0), Decimal(0), Decimal(10**6 + i), Decimal(0), Decimal(0),
                     Decimal(10**6 + i), 300, 0.3))
    schema = ("s_entcode string, level_1 decimal(32,2), level_2 decimal(32,2), level_3 decimal(32,2), "
              "level_4 decimal(32,2), level_5 decimal(32,2), total decimal(32,2), receipts long, refund_share double")
    out = models.cluster_payers(spark.createDataFrame(rows, schema), k=2, seed=1).collect()
    by_code = {r["s_entcode"]: r["cluster"] for r in out}
    assert len(by_code) == 40
    assert len({by_code[f"E{i:03d}"] for i in range(20)}) == 1
    assert len({by_code[f"E{i:03d}"] for i in range(20, 40)}) == 1
    assert by_code["E000"] != by_code["E039"]


def test_watermarked_windows_never_exceed_all_messages(spark, sf001):
    got = streams.student_stream_window_watermark(spark, sf001)
    assert got.where(F.minute("window_start") % 10 != 0).count() == 0
    every = streams.student_stream_window_counts(spark, sf001)
    joined = got.alias("w").join(every.alias("a"), "window_start")
    assert joined.where(F.col("w.messages") > F.col("a.messages")).count() == 0
    assert joined.count() == got.count()
