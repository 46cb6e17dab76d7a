"""Receipt extract files arriving in a watched folder.

New files are picked up by the file stream source (processed files are
recorded in the checkpoint, so a restart skips them), parsed with the
batch rules and written per micro-batch. Each batch overwrites its own
folder, so a replayed batch never doubles rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.receipts import classify_receipts, clean_receipts
from ledgerflow.schemas import RECEIPT_FIELDS
from ledgerflow.sources.extracts import text_stream
from ledgerflow.streaming.students import aggregate_stream, current_writer, run, start


def receipt_file_writer(table_path: str, quarantine_path: str):
    """Good lines (15+ tokens) to the receipt table folder, short lines to the quarantine folder.

    A batch is read and parsed once. Its rows wait on the executors' disks until both folders are written.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        is_short = F.col("n_tokens") < len(RECEIPT_FIELDS)
        classified = classify_receipts(batch, ["file_name", "value", "n_tokens", *RECEIPT_FIELDS])
        parsed = classified.select("file_name", "n_tokens", *RECEIPT_FIELDS,
                                   F.when(is_short, F.col("value")).alias("value")).persist(StorageLevel.DISK_ONLY)
        try:
            good = parsed.where(~is_short).select("file_name", *RECEIPT_FIELDS)
            good.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")
            bad = parsed.where(is_short).select("file_name", "value", F.lit("too_few_fields").alias("reason"))
            bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        finally:
            parsed.unpersist()
    return write


def receipt_file_stream(spark: SparkSession, folder: str, table_path: str, quarantine_path: str,
                        checkpoint: str, trigger: str | None = "5 seconds",
                        max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Append the parsed lines of every new receipt file in ``folder`` to the receipt table."""
    lines = text_stream(spark, folder, max_files_per_trigger, max_bytes_per_trigger)
    writer = lines.writeStream.foreachBatch(receipt_file_writer(table_path, quarantine_path))
    return run(start(writer, trigger, checkpoint), trigger is None)


def daily_totals_stream(spark: SparkSession, folder: str, table: str, checkpoint: str, database: str | None = None,
                        trigger: str | None = "5 seconds", max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain receipts and total per accounting date in ``table`` as files arrive; late files update their days."""
    clean = clean_receipts(text_stream(spark, folder, max_files_per_trigger, max_bytes_per_trigger))
    daily = clean.groupBy("acct_date").agg(F.count("*").alias("receipts"),
                                           F.sum("amount").cast("decimal(32,2)").alias("total"))
    return aggregate_stream(daily, current_writer(table, ["acct_date"], database), checkpoint, trigger)


def read_receipt_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows appended by the receipt file stream."""
    return spark.read.parquet(table_path).select("file_name", *RECEIPT_FIELDS)
