"""SimHash near copies against every pair compared by plain Python."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerflow.llm import groups, simhash

DOCS = "doc_id long, text string"


def plain_fingerprint(text: str | None, words: int) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    parts = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints: dict[int, int]) -> dict[int, int]:
    label, changed = {i: i for i in prints}, True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[a] > label[b] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    label[a], changed = label[b], True
    return label


def edited_texts() -> list[str | None]:
    """Made-up texts: odd ones, and chains of long copies with one more word changed in each."""
    rng = random.Random(4)
    texts = [None, "", " \t", "one", "One", "one two", "a b c", "A B  c"]
    for _ in range(4):
        base = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(300)]
        for _ in range(15):
            base[rng.randrange(300)] = rng.choice("xyz") * 3
            texts.append(" ".join(base))
    return texts


def test_fingerprint_counts_repeated_shingles():
    for text in ("a b c a b c a b c d", "x", "", None, "ÄB äb Äb", " lead  and\ttail\n"):
        assert simhash.simhash(text, 3) == plain_fingerprint(text, 3)


@pytest.mark.parametrize("block", [2048, 3])
def test_components_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(groups.group_links, "__defaults__", (block, None))
    texts = edited_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumns({"node": F.lit(1), "group": F.lit("x")})
    got = {r.doc_id: r for r in simhash.simhash_copies(docs, words=3).collect()}
    prints = {i: plain_fingerprint(t, 3) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == plain_components(prints)


def test_every_pair_within_three_bits_shares_a_key(spark):
    rng = random.Random(5)
    pairs = []
    for _ in range(300):
        bits = rng.getrandbits(64)
        near = bits
        for bit in rng.sample(range(64), 3):
            near ^= 1 << bit
        pairs.append([(b ^ 1 << 63) - (1 << 63) for b in (bits, near)])
    keys = spark.createDataFrame(pairs, "a long, b long").select(
        F.arrays_overlap(simhash.block_keys(F.col("a")), simhash.block_keys(F.col("b"))).alias("met"))
    assert keys.filter("met").count() == 300


def test_empty_table_and_rows_without_id(spark):
    assert simhash.simhash_copies(spark.createDataFrame([], DOCS)).count() == 0
    docs = spark.createDataFrame([(None, "same text"), (7, "same text"), (7, "same text"), (None, "other words here")], DOCS)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.simhash_copies(docs).collect()) == [
        (0, 0), (0, 7), (7, 7), (7, 7)]
