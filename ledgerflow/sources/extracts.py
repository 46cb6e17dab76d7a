"""Reading delivered extracts.

Extracts arrive either as text files (one record per line, no header
handling) or as a line table with the columns of ``LINE_SCHEMA``
(file_name, line_no, value, file_time).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(base: str, name: str) -> str:
    """Path of the Parquet table ``name`` stored under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<base>/<name>.parquet``.

    Timestamps stored without a time zone are read as session-time-zone
    timestamps, the type every job here works with.
    """
    df = spark.read.parquet(table_path(base, name))
    naive = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    return df.withColumns({c: F.col(c).cast("timestamp") for c in naive}) if naive else df


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path`` (streaming file sources need a pattern for a single file)."""
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per line: the file's name (no folder) and the line text.

    Lines end at LF, CR or CRLF; the terminator is excluded, blank lines give ''
    and nothing is trimmed, decoded differently or treated as a header.
    """
    df = spark.read.format("text").load(path)
    return df.select(F.col("_metadata.file_name").alias("file_name"), F.col("value"))


def extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivered text files as a line table: file_name, line_no, value, file_time.

    Text splits carry no line numbers, so line_no is NULL here (failures name
    the file and the line's text instead); file_time is the file's modification time.
    """
    df = spark.read.format("text").load(path)
    return df.select(F.col("_metadata.file_name").alias("file_name"), F.lit(None).cast("int").alias("line_no"),
                     F.col("value"), F.col("_metadata.file_modification_time").alias("file_time"))


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                max_bytes_per_trigger: int | None = None) -> DataFrame:
    """New text files arriving in ``folder`` as a stream of (file_name, value) lines.

    A batch can be bounded by files or by bytes, not by both. Where many small files may wait,
    bytes keep the number of batches, each with its fixed cost, in line with the amount of text.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    df = reader.load(folder)
    return df.select(F.col("_metadata.file_name").alias("file_name"), F.col("value"))


def local_path(path: str) -> str | None:
    """The local file-system form of ``path``, or None for a remote file system."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else os.path.abspath(path)
