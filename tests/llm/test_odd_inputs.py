"""Chat records that fit no layout, benchmarks of several blocks, and how licence texts are looked up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import chat, leaks, licences

DOCS = "doc_id long, text string"

# Chat turns made up for the test.
TURNS = [{"role": "user", "content": "hi", "name": "ann"}, {"role": "assistant", "content": "hello"}]


@pytest.mark.parametrize("record", [
    {"messages": TURNS}, {"messages": TURNS, "source": {"file": "x"}}, {"prompt": "hi", "response": "hello", "turn": 3},
    {"instruction": "hi", "output": "hello", "score": 1.5}, {"input": None, "instruction": "hi", "output": "hello", "id": 7}])
def test_further_fields_do_not_matter(record):
    assert [turn[1:] for turn in chat.canonical_turns(json.dumps(record))] == [("user", "hi"), ("assistant", "hello")]


def test_unreadable_records_are_set_aside_with_their_reason(spark):
    good = json.dumps({"messages": TURNS})
    bad = [None, "", "not json", "[1]", '{"question": "a"}', '{"messages": [{"role": "user", "content": ["a"]}, 5]}',
           '{"messages": [{"role": "user", "content": ["a"]}]}', '{"role": "user", "text": "a", "turn": "first"}']
    records = spark.createDataFrame(list(enumerate([good, *bad, '{"messages": []}'])), "conv_id long, record string")
    assert [(r.conv_id, r.position) for r in chat.format_records(records).orderBy("position").collect()] == [(0, 0), (0, 1)]
    refused = {r.conv_id: r.reason for r in chat.refused_records(records).collect()}
    assert set(refused) == set(range(1, 9)) and "question" in refused[5]


def test_a_benchmark_of_several_blocks(spark, monkeypatch):
    items = [f"the answer to question number {word} is written right here" for word in ("one", "two", "three", "four", "five")]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"before {items[0]} after", "nothing", f"{items[3]} and {items[4]}", None, items[1].replace("written", "writen")]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    whole = sorted(map(tuple, leaks.benchmark_leaks(docs, benchmark).collect()))
    monkeypatch.setattr(leaks, "BLOCK_CHARS", 1)
    assert len(list(leaks.item_blocks(benchmark))) == len(items)
    assert sorted(map(tuple, leaks.benchmark_leaks(docs, benchmark).collect())) == whole
    assert {(0, 0, 0), (2, 3, 0), (2, 4, 0), (4, 1, 1)} <= set(whole)
    assert sorted(r.doc_id for r in leaks.drop_leaks(docs, benchmark).collect()) == [1, 3]


def test_long_licence_lists_are_joined_by_a_shuffle(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "some text\nReleased under the MIT License."), (2, None), (3, "MIT")], DOCS)
    known = licences.known_licences(spark).where(F.length("text") < 60)
    results = []
    for most, joined in ((licences.BROADCAST_TEXTS, "BroadcastHashJoin [digest"), (0, "SortMergeJoin [digest")):
        monkeypatch.setattr(licences, "BROADCAST_TEXTS", most)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            found = licences.find_licences(docs, known)
            assert joined in found._jdf.queryExecution().executedPlan().toString()
            results.append(sorted((r.doc_id, r.whole, tuple(r.licences)) for r in found.collect()))
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert results[0] == results[1] == [(1, None, ("MIT",)), (2, None, ()), (3, None, ())]
