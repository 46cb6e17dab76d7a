"""Loads and reports on inputs where data was once lost or changed."""

from __future__ import annotations

import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import models, receipts
from ledgerflow.sinks import catalog
from ledgerflow.sources.extracts import read_table

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_sample_does_not_depend_on_partitions(spark, sf001):
    lines = read_table(spark, sf001, "receipt_lines")
    one, many = (receipts.stratified_sample(receipts.clean_receipts(lines.repartition(n))) for n in (1, 7))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_quantiles_are_amounts_of_the_group(spark):
    amount = Decimal("10000000000000979.06")  # more digits than a double holds
    clean = spark.createDataFrame([("1", amount)] * 3, "s_bdglevel string, amount decimal(22,2)")
    assert tuple(receipts.amount_quantiles(clean).first()) == ("1", 3, amount, amount, amount)


def test_new_payers_are_not_left_out(spark, sf001):
    clean = receipts.clean_receipts(read_table(spark, sf001, "receipt_lines"))
    scored = models.daily_anomalies(clean, holdout_days=30)
    last = clean.agg(F.max("acct_date")).first()[0]
    days = clean.where(F.col("acct_date") > F.date_sub(F.lit(last), 30)).select("s_bookorgcode", "acct_date").distinct()
    assert scored.count() == days.count()
    assert scored.where("not has_history").where("z is not null").count() == 0
