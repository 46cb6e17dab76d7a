"""Helpers shared by the text operators: the document table and joins on keys that may be hot."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A key is hot when it holds at least one row in HOT_SHARE, so there are never more hot keys than this.
HOT_SHARE = 1000

_held: list[tuple[tuple, Any]] = []


def _return_free_memory() -> None:
    """Hand what this process has freed back to the system; allocators keep much of it for later."""
    pyarrow.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def held(make: Callable[..., Any], *given: Hashable) -> Any:
    """What ``make`` builds of ``given``, kept for later batches until something else is asked for.

    A Python worker serves many jobs in turn. It keeps only the large table that it used last.
    """
    if not _held or _held[0][0] != (make, given):
        _held.clear()  # before the next one is built
        _return_free_memory()
        _held.append(((make, given), make(*given)))
    return _held[0][1]


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of 1,000 rows unless the session says otherwise; 10,000 long ones fill a worker."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, "1000")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def join_facts(rows: DataFrame, facts: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row per ``key`` and its number of rows in ``group_size``.

    Rows of hot keys stay where they are and meet their fact in a broadcast of at
    most ``HOT_SHARE`` rows; all others are joined by a shuffle on the key.
    """
    is_hot = F.col("group_size") * HOT_SHARE >= F.lit(n_rows)
    hot = F.broadcast(facts.filter(is_hot & (F.col("group_size") > 1)))
    cold = facts.filter(~is_hot | (F.col("group_size") <= 1))
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(cold, key))
