"""Streaming jobs: several micro-batches, restarts from checkpoints and agreement with batch results."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.records import parse_students, select_topics
from ledgerflow.schemas import STUDENT_TOPICS
from ledgerflow.session import run_database
from ledgerflow.sources.extracts import read_table
from ledgerflow.streaming import receipts as receipt_streams
from ledgerflow.streaming import students as streams


@pytest.fixture(scope="module")
def feed_folder(spark, sf001):
    """The message table split into one Parquet file per topic partition (several batches)."""
    folder = tempfile.mkdtemp(prefix="feed-")
    msgs = read_table(spark, sf001, "student_messages")
    msgs.repartition(12, "topic", "partition").write.mode("overwrite").parquet(folder + "/all")
    return folder + "/all"


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_distinct_sketch_within_error(spark, sf001):
    got = {r["msg_date"]: r for r in streams.student_stream_distinct_approx(spark, sf001).collect()}
    good = parse_students(select_topics(read_table(spark, sf001, "student_messages"), STUDENT_TOPICS),
                          keep=("timestamp",))
    exact = good.groupBy(F.to_date("timestamp").alias("d")).agg(F.count("*").alias("m"), F.countDistinct("id").alias("s"))
    for r in exact.collect():
        g = got[r["d"]]
        assert g["messages"] == r["m"]
        assert abs(g["students"] - r["s"]) <= (3 if r["s"] < 20 else 0.15 * r["s"])


def _write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for i, (name, lines) in enumerate(files):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines))
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))


RECEIPT = '"1","2","3","4","5","6",,,"7",,,{amt},{day},{month},"0"'


def test_receipt_file_stream_restart_adds_no_file_twice(spark):
    # Receipt lines and file names are made up for the test.
    work = tempfile.mkdtemp(prefix="rfiles-")
    incoming = work + "/in"
    first = [("a.txt", [RECEIPT.format(amt="+1.00", day="20230105", month=1), "short,line"]),
             ("b.txt", [RECEIPT.format(amt="-2.50", day="20230105", month=1)])]
    _write_files(incoming, first)
    args = (spark, incoming, work + "/table", work + "/quarantine", work + "/chk")
    receipt_streams.receipt_file_stream(*args, trigger=None, max_files_per_trigger=1)
    _write_files(incoming, first + [("c.txt", [RECEIPT.format(amt="+3.00", day="20230106", month=1)] * 2)])
    receipt_streams.receipt_file_stream(*args, trigger=None, max_files_per_trigger=1)
    receipt_streams.receipt_file_stream(*args, trigger=None, max_files_per_trigger=1)
    table = receipt_streams.read_receipt_table(spark, work + "/table")
    assert Counter(r["file_name"] for r in table.collect()) == {"a.txt": 1, "b.txt": 1, "c.txt": 2}
    assert spark.read.parquet(work + "/quarantine").count() == 1

    db = run_database(spark)
    receipt_streams.daily_totals_stream(spark, incoming, "daily", work + "/daily-chk", db, trigger=None, max_files_per_trigger=1)
    got = {str(r["acct_date"]): (r["receipts"], str(r["total"]))
           for r in streams.current_values(spark, "daily", db).collect()}
    assert got == {"2023-01-05": (2, "-1.50"), "2023-01-06": (2, "6.00")}


def test_small_daily_files_share_a_batch(spark):
    # Receipt lines and file names are made up for the test.
    work = tempfile.mkdtemp(prefix="rsmall-")
    _write_files(work + "/in", [(f"{i}.txt", [RECEIPT.format(amt="+1.00", day="20230105", month=1)]) for i in range(45)])
    db = run_database(spark)
    query = receipt_streams.daily_totals_stream(spark, work + "/in", "small_daily", work + "/chk", db, trigger=None,
                                                max_bytes_per_trigger=1 << 20)
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [45]
    assert [r["receipts"] for r in streams.current_values(spark, "small_daily", db).collect()] == [45]


def test_small_receipt_files_share_a_batch(spark):
    # Receipt lines and file names are made up for the test.
    work = tempfile.mkdtemp(prefix="rsmall-")
    _write_files(work + "/in", [(f"{i}.txt", [RECEIPT.format(amt="+1.00", day="20230105", month=1)]) for i in range(45)])
    receipt_streams.receipt_file_stream(spark, work + "/in", work + "/table", work + "/quarantine", work + "/chk",
                                        trigger=None, max_bytes_per_trigger=1 << 20)
    assert [name for name in os.listdir(work + "/table") if name.startswith("batch=")] == ["batch=0"]
    assert receipt_streams.read_receipt_table(spark, work + "/table").count() == 45


def test_receipt_batch_is_read_once_for_table_and_quarantine(spark):
    # Receipt lines and file names are made up for the test.
    work = tempfile.mkdtemp(prefix="ronce-")
    good = RECEIPT.format(amt="+1.00", day="20230105", month=1)
    lines = [("a.txt", good), ("a.txt", good), ("a.txt", "short,line"), ("b.txt", ""), ("b.txt", ",,,"), ("b.txt", None)]
    read, held = spark.sparkContext.accumulator(0), spark.sparkContext._jsc.getPersistentRDDs().size()

    @F.udf("string")
    def counted(value):
        read.add(1)
        return value

    batch = spark.createDataFrame(lines, "file_name string, value string").withColumn("value", counted("value"))
    receipt_streams.receipt_file_writer(work + "/table", work + "/quarantine")(batch, 0)
    assert read.value == len(lines)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == held
    table = receipt_streams.read_receipt_table(spark, work + "/table").collect()
    assert [(r["file_name"], r["f_amt"]) for r in table] == [("a.txt", "+1.00")] * 2
    rejected = {(r["file_name"], r["value"], r["reason"]) for r in spark.read.parquet(work + "/quarantine").collect()}
    assert rejected == {(name, value, "too_few_fields") for name, value in lines[2:5]}


def test_echo_lines_keep_tokens_uncast(spark, sf001):
    lines = [r["line"] for r in streams.stream_echo(spark, sf001).collect()]
    assert any(line.startswith("(9223372036854775808,") for line in lines)
    assert all(line.startswith("(") and line.endswith(")") for line in lines)
    msgs = select_topics(read_table(spark, sf001, "student_messages"), STUDENT_TOPICS).where("value IS NOT NULL")
    tokens = msgs.select(F.split(F.rtrim(F.col("value").cast("string"), F.lit(" ")), " ", -1).alias("t"))
    assert len(lines) == tokens.where(F.size("t") >= 4).count()
