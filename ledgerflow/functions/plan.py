"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """Compute every column of ``df`` once per row, before any later filter.

    Catalyst pushes a filter below the projection that defines the columns it
    tests and substitutes their definitions, so a filter on a parse result
    would re-run the whole tokenisation inside the filter (about ten times
    slower for the 42-field voucher layout). Passing the row through a
    one-element ``inline`` generator keeps the values as they are: later
    filters and projections read them instead of recomputing them, and the
    generator stays inside whole-stage code generation.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
