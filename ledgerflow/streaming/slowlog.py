"""Streaming the slow query log into a table that holds each entry once.

The table is cut by the day on which an entry was logged. A producer that sends an
entry again sends the same text, so a batch has to look for its entries only in the
days it brings, however long the table gets. Each batch writes folders of its own,
which it replaces if it has to run again after a restart.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.slowlog import ENTRY_COLUMNS, POSITION, classify_entries, first_sent
from ledgerflow.session import run_folder
from ledgerflow.sources.extracts import exact_glob, table_path
from ledgerflow.sources.topics import message_files
from ledgerflow.streaming.students import final_values, run, start

ENTRY_SCHEMA = ("message_id bigint, logged_at bigint, db string, query_time double, lock_time double, rows_sent bigint, "
                "rows_examined bigint, statement string, query_seconds decimal(38,12), day bigint, batch string")


def read_entries(spark: SparkSession, table: str) -> DataFrame:
    """The stored entries, with the day and batch that wrote them."""
    return spark.read.schema(ENTRY_SCHEMA).parquet(table)


def entry_writer(table: str, quarantine: str, stream: str) -> Callable[[DataFrame, int], None]:
    """Per batch: new entries to the table, bad messages with their reason to the quarantine.

    ``stream`` tells apart the batches of streams that write to the same table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, tag = batch.sparkSession, f"{stream}-{batch_id}"
        classified = classify_entries(batch).persist()
        try:
            bad = classified.where("reason is not null").select("message_id", *POSITION, F.col("text").alias("value"), "reason")
            bad.write.mode("overwrite").parquet(f"{quarantine}/batch={tag}")
            good = first_sent(classified.where("reason is null").drop("text", "reason")).withColumn(
                "day", F.expr("logged_at div 86400"))
            days = [r["day"] for r in good.select("day").distinct().collect()]
            known = read_entries(spark, table).where(F.col("day").isin(days) & (F.col("batch") != tag))
            new = good.join(known.select("message_id"), "message_id", "left_anti").select(
                *ENTRY_COLUMNS, "query_seconds", "day", F.lit(tag).alias("batch"))
            (new.hint("rebalance", "day").write.partitionBy("day", "batch").mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").parquet(table))
        finally:
            classified.unpersist()
    return write


def load_slow_log(spark: SparkSession, messages: DataFrame, table: str, quarantine: str, checkpoint: str,
                  trigger: str | None = "5 seconds") -> StreamingQuery:
    """Store each entry of the message stream once; a restart continues from ``checkpoint``."""
    spark.createDataFrame([], ENTRY_SCHEMA).write.mode("append").partitionBy("day", "batch").parquet(table)
    stream = f"{zlib.crc32(checkpoint.encode()):08x}"
    writer = messages.writeStream.foreachBatch(entry_writer(table, quarantine, stream))
    return run(start(writer, trigger, checkpoint), trigger is None)


def slow_log_load(spark: SparkSession, base: str) -> DataFrame:
    """The slow query log streamed into a table: each entry once, bad messages set aside."""
    root = run_folder(spark, "slow-log")
    messages = message_files(spark, exact_glob(table_path(base, "slow_log_messages")))
    load_slow_log(spark, messages, f"{root}/entries", f"{root}/quarantine", f"{root}/checkpoint", trigger=None)
    return read_entries(spark, f"{root}/entries").select(*ENTRY_COLUMNS)


def host_hours(messages: DataFrame) -> DataFrame:
    """Entries, times and the slowest statement per web host and hour, for a stream in update mode.

    An entry sent again, which carries the same text, counts once, however much later it comes (state: the ids seen and one row
    per host and hour). Late entries still count in their own hour.
    """
    entries = classify_entries(messages, with_host=True).where("reason is null").dropDuplicates(["message_id"])
    slowest = F.max(F.struct("query_time", (-F.col("message_id")).alias("minus_id"), "statement"))
    hours = entries.groupBy("host", F.expr("logged_at div 3600 * 3600").alias("hour_start")).agg(
        F.count("*").alias("entries"), F.sum("query_seconds").cast("double").alias("total_time"),
        F.sum(F.col("rows_examined").cast("decimal(19,0)")).cast("decimal(38,0)").alias("rows_examined"), slowest.alias("slowest"))
    return hours.select("host", "hour_start", "entries", "total_time", "rows_examined", F.col("slowest.query_time").alias("slowest_time"),
                        (-F.col("slowest.minus_id")).alias("slowest_id"), F.col("slowest.statement").alias("slowest_statement"))


def slow_log_host_hours(spark: SparkSession, base: str) -> DataFrame:
    """The board of hourly figures per web host, kept while the slow query log streams in."""
    messages = message_files(spark, exact_glob(table_path(base, "slow_log_messages")))
    return final_values(spark, host_hours(messages), "host_hours", ["host", "hour_start"])
