"""The running student stream with its five-second trigger, and strict casts."""

from __future__ import annotations

import time
from datetime import datetime

import pytest

from ledgerflow.operators.records import cast_columns


def test_a_strict_cast_names_the_value(spark):
    rows = spark.createDataFrame([("1", "x"), ("1a", "y")], "n string, t string")
    with pytest.raises(Exception, match="cannot convert n to bigint: 1a"):
        cast_columns(rows, {"n": "bigint"}, strict=True).collect()
    good = spark.createDataFrame([("1", "x")], rows.schema)
    assert cast_columns(good, {"n": "bigint"}, strict=True).first()["n"] == 1
