"""Choosing the current version of keyed records.

The latest version per key is a ``max_by`` aggregation over an ordering
struct. It aggregates partially before the shuffle, so a hot key costs one
buffer per task instead of sending all its rows to one task (a window with
``row_number`` would sort every row of the key in one partition). The result
does not depend on batch or row order, so merging extracts in any order gives
the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  columns: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One row per ``keys``: the ``columns`` of the row with the greatest ``order`` tuple.

    ``order`` is compared left to right (a struct comparison); identical
    copies tie harmlessly. ``count_as`` adds the number of rows of each key.
    """
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    payload = F.struct(*[F.col(c) for c in columns])
    aggs = [F.max_by(payload, order_struct).alias("_latest")]
    if count_as:
        aggs.append(F.count("*").alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    extra = [count_as] if count_as else []
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns if c not in keys], *extra)
