"""Near copies by SimHash: fingerprints that differ in few bits, found through shared blocks of bits.

A bit of the fingerprint is what most word shingles of the text have there in their
hash, so similar texts get similar fingerprints. These are cut into six blocks. By
the pigeonhole principle, fingerprints that differ in at most three bits agree in at
least three blocks, so each meets all its partners under the twenty choices of three
blocks. Whoever meets is then compared bit by bit. Three blocks hold 31 to 33 bits,
so that even among billions of fingerprints few meet by chance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.groups import group_links
from ledgerflow.llm.rows import documents, join_facts, small_batches
from ledgerflow.operators.graph import connected_components
from ledgerflow.session import stored

WORDS, DISTANCE = 5, 3  # shingle length; most bits that linked fingerprints differ in
SEED = 42
BLOCK_BITS = (11, 11, 11, 11, 10, 10)
_PIECE = 65_536  # hashes whose bits are counted at once


def simhash(text: str | None, words: int) -> int:
    """The unsigned 64-bit fingerprint of a text: bits set in over half of its shingles' XXH64, repeats included.

    Words lie between white space, A-Z lower-cased. A text with fewer than ``words``
    words is one shingle; one without words has the fingerprint zero.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(parts))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[:len(parts) - width + 1].tolist(),
                                                                    ends[width - 1:].tolist())), "<u8")
    counts = sum(np.unpackbits(hashes[i:i + _PIECE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                 .sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), _PIECE))
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, words: int) -> Column:
    """The fingerprint of each text as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(value, words) for value in texts], np.uint64).view(np.int64))
    return of(text)


def block_keys(bits: Column) -> Column:
    """Keys under which a fingerprint meets all others at most three bits away: each choice of three of its blocks."""
    masks, low = [], 0
    for size in BLOCK_BITS:
        masks.append(((1 << size) - 1) << low)
        low += size
    keys = []
    for number, chosen in enumerate(combinations(masks, len(masks) - DISTANCE)):
        mask = np.uint64(sum(chosen)).astype(np.int64)
        keys.append(F.xxhash64(F.lit(number), bits.bitwiseAND(F.lit(int(mask)))))
    return F.array(*keys)


def _close(group: pd.DataFrame) -> np.ndarray:
    bits = group["node"].to_numpy()
    return (np.bitwise_count(bits[:, None] ^ bits[None]) <= DISTANCE) & (bits[:, None] != bits[None])


def simhash_copies(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """One row per document: its fingerprint in hex and its component of documents with near fingerprints.

    Fingerprints are linked when at most three bits differ. ``component_id`` is the
    smallest ``doc_id`` reachable over links. Null, empty and blank texts have the
    fingerprint zero and are linked like any other. Repeated rows give repeated
    results; rows without an id are linked, but never name a component. Reads
    ``doc_id`` and ``text``; an empty table gives none.
    """
    small_batches(docs.sparkSession)
    rows = stored(docs.select("doc_id", fingerprints(F.col("text"), words).alias("node")))
    nodes = stored(rows.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("group_size")))
    keyed = nodes.select("node", F.explode(block_keys(F.col("node"))).alias("group"))
    sizes = stored(keyed.groupBy("group").agg(F.count("*").alias("group_size")).filter("group_size > 1"))
    labels = connected_components(group_links(keyed, sizes, _close))
    merged = stored(nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")))
    first = merged.groupBy("component").agg(F.min("first_id").alias("component_id"))
    facts = stored(merged.join(first, "component").select("node", "group_size", "component_id"))
    return join_facts(rows, facts, "node", rows.count()).select(
        "doc_id", F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"), "component_id")


def simhash_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near fingerprints among all documents, over three-word shingles."""
    return simhash_copies(documents(spark, folder), words=3)
