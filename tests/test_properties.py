"""Properties of the parsers and reports, with generated inputs."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.operators.records import classify_layout, parse_students
from ledgerflow.operators.receipts import clean_receipts
from ledgerflow.plans.receipts import totals_by_subject
from ledgerflow.schemas import RECEIPT_FIELDS, string_layout
from ledgerflow.sources.extracts import read_table

# Field text without quotes, commas or line breaks; any other character, including spaces and CJK.
FIELD = st.text(alphabet=st.characters(blacklist_characters='",\r\n', blacklist_categories=("Cs",)), max_size=8)
ROW = st.lists(FIELD, min_size=15, max_size=15)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(ROW, min_size=1, max_size=20))
def test_render_then_parse_is_identity(spark, rows):
    lines = [",".join(f'"{v}"' for v in row) for row in rows]
    df = spark.createDataFrame([("g.txt", i, v) for i, v in enumerate(lines)], "file_name string, line_no int, value string")
    parsed = classify_layout(df, string_layout(RECEIPT_FIELDS)).orderBy("line_no").collect()
    assert [[r[f] for f in RECEIPT_FIELDS] for r in parsed] == rows
    assert all(r["reason"] is None for r in parsed)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.tuples(st.integers(-2**63, 2**63 - 1), st.text(alphabet="abc小明 ", max_size=5),
                          st.sampled_from(["F", "M", "女"]), st.integers(-5, 120)), min_size=1, max_size=20))
def test_student_messages_round_trip(spark, students):
    texts = [f"{i} {n.replace(' ', '_') or 'x'} {g} {a}" for i, n, g, a in students]
    rows = [(t.encode("utf-8"), "student-feed", 0, k, None) for k, t in enumerate(texts)]
    msgs = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp")
    got = [(r["id"], r["name"], r["gender"], r["age"]) for r in parse_students(msgs).orderBy("offset").collect()]
    assert got == [(i, n.replace(" ", "_") or "x", g, a) for i, n, g, a in students]


def test_partition_count_does_not_change_results(spark, sf001):
    lines = read_table(spark, sf001, "receipt_lines")
    one = totals_by_subject(clean_receipts(lines.coalesce(1)))
    many = totals_by_subject(clean_receipts(lines.repartition(13, F.col("line_no"))))
    assert Counter(map(tuple, one.collect())) == Counter(map(tuple, many.collect()))
