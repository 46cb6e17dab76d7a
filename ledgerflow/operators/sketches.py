"""Bounded-memory frequency sketches.

``heavy_hitters`` finds the values that hold a large share of a column in
one pass with mergeable Misra-Gries summaries (Agarwal et al., "Mergeable
Summaries", PODS 2012): each task keeps at most ``capacity`` counters, the
summaries are merged by a distributed sum, and every estimate undercounts
its value by at most n / (capacity + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root

TOTAL_MARKER = "__total__"


def _misra_gries(column: str, capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            for item, c in pdf[column].value_counts(dropna=True).items():
                counters[item] = counters.get(item, 0) + int(c)
            if len(counters) > capacity:
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {k: v - cut for k, v in counters.items() if v > cut}
        out = pd.DataFrame({"item": list(counters.keys()), "cnt": list(counters.values()), "total": False})
        yield pd.concat([out, pd.DataFrame({"item": [TOTAL_MARKER], "cnt": [rows], "total": [True]})],
                        ignore_index=True)
    return summarise


def heavy_hitters(df: DataFrame, column: str, min_share: float, capacity: int = 1000) -> DataFrame:
    """Values of ``column`` whose estimated share of rows is at least ``min_share``.

    Returns (value, estimate, n). The estimate is at most n / (capacity + 1)
    below the true count, so with capacity 1000 every value at or above the
    share plus 0.1% is reported and nothing below the share minus 0.1% is.
    """
    checkpoint_root(df.sparkSession)
    summaries = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _misra_gries(column, capacity), "item string, cnt long, total boolean")
    # The merged summaries hold at most (tasks x capacity) rows; they are written to the
    # checkpoint folder once so that the row total and the items come from the same pass.
    merged = summaries.groupBy("item", "total").agg(F.sum("cnt").alias("cnt")).checkpoint()
    n = merged.where("total").agg(F.sum("cnt")).first()[0] or 0
    items = merged.where(~F.col("total"))
    return (items.where(F.col("cnt") >= F.lit(n * min_share))
            .select(F.col("item").alias(column), F.col("cnt").alias("estimate"), F.lit(n).alias("n")))
