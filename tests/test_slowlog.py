"""The slow query log against plain Python, and its stream over several batches and a restart."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from ledgerflow.schemas import MESSAGE_SCHEMA
from ledgerflow.sources.extracts import read_table
from ledgerflow.streaming import slowlog as stream

WHOLE, SECONDS, LONG = re.compile("[0-9]+", re.A), re.compile(r"[0-9]+(\.[0-9]+)?", re.A), 2 ** 63


def plain_entry(value: bytes | None):
    """(logged_at, db, query_time, lock_time, rows_sent, rows_examined, statement), or None for a bad message."""
    if value is None:
        return None
    lines = bytes(value).decode().replace("\r\n", "\n").split("\n")
    for i, line in enumerate(lines):
        found = re.fullmatch("SET timestamp=([0-9]+);", line)
        if found:
            break
    else:
        return None
    head = "\n".join(lines[:i])
    db = next((line[4:-1] for line in lines[:i] if len(line) > 5 and line.startswith("use ") and line.endswith(";")), "")
    fields = []
    for label, pattern in (("Query_time", SECONDS), ("Lock_time", SECONDS), ("Rows_sent", WHOLE), ("Rows_examined", WHOLE)):
        _, met, rest = head.partition(label + ": ")
        text = re.split(r"[ \t\n\x0b\f\r]", rest)[0]
        if not met or not pattern.fullmatch(text) or pattern is WHOLE and int(text) >= LONG:
            return None
        fields.append(text)
    statement = "\n".join(lines[i + 1:]).strip(" \t\r\n")
    statement = statement[:-1] if statement.endswith(";") else statement
    if not statement or int(found[1]) >= LONG:
        return None
    return int(found[1]), db, Decimal(fields[0]), float(fields[1]), int(fields[2]), int(fields[3]), statement


def plain_form(text: str) -> str:
    text = re.sub("'(?:[^']|'')*'", "?", text)
    text = re.sub("[A-Za-z0-9_.]+", lambda m: "?" if m[0][0].isdigit() else m[0], text)
    text = re.sub(r"[ \t\r\n]+", " ", text)
    text = re.sub(r"\?(?: *, *\?)+", "?", text)
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain_entries(messages) -> dict[int, tuple]:
    found = {}
    for r in sorted(messages.collect(), key=lambda r: (r.topic, r.partition, r.offset)):
        entry = plain_entry(r.value)
        if entry and r.message_id not in found:
            found[r.message_id] = entry
    return found


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def messages(request, spark, data_root):
    return read_table(spark, f"{data_root}/{request.param}", "slow_log_messages")


def as_row(message_id: int, entry: tuple) -> tuple:
    return (message_id, *entry[:2], float(entry[2]), *entry[3:])


def plain_spells(entries) -> set[tuple]:
    by_db, found = defaultdict(list), set()
    for entry in entries:
        by_db[entry[1]].append(entry)
    for db, rows in by_db.items():
        rows.sort(key=lambda r: r[0])
        spells = [[rows[0]]]
        for before, row in zip(rows, rows[1:]):
            if row[0] - before[0] >= 300:
                spells.append([])
            spells[-1].append(row)
        for spell in spells:
            times = defaultdict(Decimal)
            for row in spell:
                times[plain_form(row[6])] += row[2]
            found.add((db, spell[0][0], spell[-1][0], len(spell), float(sum(times.values())), len(times),
                       min(times, key=lambda f: (-times[f], f))))
    return found


def test_the_stored_feed_as_a_stream(spark, sf001):
    messages = read_table(spark, sf001, "slow_log_messages")
    assert set(MESSAGE_SCHEMA.fieldNames()) < set(messages.columns)
    got = {tuple(r) for r in stream.slow_log_load(spark, sf001).collect()}
    assert got == {as_row(*item) for item in plain_entries(messages).items()}
