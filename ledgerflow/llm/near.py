"""Near copies: documents linked by word-shingle similarity, through a multi-index Hamming join.

Each document gets a signature of ``CHUNKS * WIDTH`` min-hashes, cut to 16 bits
each. By the pigeonhole principle two signatures that differ in fewer than
``CHUNKS * (ERRORS + 1)`` places agree in some chunk up to ``ERRORS`` places; with one
error allowed, leaving out each place of a chunk in turn enumerates the keys under
which they must meet. All pairs within the accepted distance meet that way. Pairs that
meet and have close signatures are confirmed on their full shingle sets.

Large groups of near copies are never expanded into all pairs. Equal sets are
merged first. Documents that meet and have close signatures form loose groups; then
each document's full shingle set goes once to its loose group, where the exact
similarities decide. Tasks return only enough links to join what belongs together.
Groups with many documents are searched in blocks.
"""

from __future__ import annotations

import hashlib
import math
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.exact import MAY_REPEAT, mark_possible_copies, repeated_cells
from ledgerflow.llm.groups import group_links
from ledgerflow.llm.rows import documents, held, join_facts, small_batches
from ledgerflow.operators.graph import connected_components
from ledgerflow.session import stored

WORDS, SIMILARITY = 5, 80  # shingle length; least similarity in per cent
CHUNKS, WIDTH, ERRORS = 11, 4, 1
BLOCK = 1024  # documents of a group compared in one piece
BLOCK_SHINGLES = 1_000_000  # and shingles
_COLUMNS = 4096  # shingles compared at once

_MULTIPLIERS = np.random.default_rng(7).integers(0, 2 ** 31, CHUNKS * WIDTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 50_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles: ``words`` words between white space, A-Z lower-cased.

    A text with fewer words is one shingle; a text without words has none.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(held(_WordHashes).__getitem__, parts), np.uint64, len(parts))
    width = min(words, len(parts))
    total = np.full(len(parts) - width + 1, width, np.uint64)
    for k in range(width):
        total = (total ^ hashes[k:len(parts) - width + 1 + k]) * _MIX
        total ^= total >> np.uint64(29)
    return np.unique(total)


def signature(shingles: np.ndarray) -> bytes:
    """Sixteen bits of the smallest value of each hash function over the set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.array([(short * m).min() for m in _MULTIPLIERS])
    return ((least * np.uint32(2654435761)) >> np.uint32(16)).astype("<u2").tobytes()


def shingle_facts(text: Column, words: int) -> Column:
    """Struct of the set's size, a digest that only equal sets share, and the signature (null without words)."""
    @F.pandas_udf("n_shingles long, same_set binary, signature binary")
    def facts(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            found = shingle_set(value, words)
            rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), signature(found))
                        if len(found) else (0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "same_set", "signature"])
    return facts(text)


def _chunk_keys() -> Column:
    """Keys under which a signature can meet others: each chunk with one of its places left out."""
    keys = []
    for chunk in range(CHUNKS):
        for place in range(WIDTH):
            start = chunk * WIDTH * 2 + 1  # two bytes a place
            keys.append(F.xxhash64(F.lit(chunk * WIDTH + place), F.substring("signature", start, place * 2),
                                   F.substring("signature", start + place * 2 + 2, (WIDTH - place - 1) * 2)))
    return F.array(*keys)


def max_distance(similarity: int) -> int:
    """Signature distance that only one in 100,000 linked pairs exceeds: 4.5 standard deviations above the mean.

    Signatures up to ``CHUNKS * (ERRORS + 1) - 1`` apart always meet. A lower similarity than 80 would
    accept more than that, so it is refused.
    """
    places, differ = CHUNKS * WIDTH, 1 - similarity / 100
    distance = math.ceil(places * differ + 4.5 * math.sqrt(places * differ * (1 - differ)))
    if distance >= CHUNKS * (ERRORS + 1):
        raise ValueError(f"near copies are found from a similarity of 80 per cent, not {similarity}")
    return distance


def _close_signatures(group: pd.DataFrame, most: int) -> np.ndarray:
    codes = np.frombuffer(b"".join(group["signature"]), "<u2").reshape(len(group), -1)
    near = np.zeros((len(group),) * 2, bool)
    step = max(1, 4_000_000 // codes.size)
    for start in range(0, len(group), step):
        near[start:start + step] = (codes[start:start + step, None] != codes[None]).sum(axis=2, dtype=np.uint8) <= most
    np.fill_diagonal(near, False)
    return near


def _similar_sets(group: pd.DataFrame, similarity: int) -> np.ndarray:
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    sizes = np.array([len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), uses[column] > 1
    place = np.cumsum(uses > 1) - 1  # only shingles that two sets have can count
    row, column = row[shared], place[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets),) * 2, np.float32)
    for start in range(0, int(place[-1]) + 1, _COLUMNS):
        part = slice(*np.searchsorted(column, (start, start + _COLUMNS)))
        has = np.zeros((len(sets), min(_COLUMNS, int(place[-1]) + 1 - start)), np.float32)
        has[row[part], column[part] - start] = 1
        common += has @ has.T
    near = common * 100 >= (sizes[:, None] + sizes[None] - common) * similarity
    np.fill_diagonal(near, False)
    return near


def loose_groups(signatures: DataFrame, similarity: int) -> DataFrame:
    """(node, component) of the nodes that meet others with a close signature."""
    keyed = signatures.select("node", F.explode(_chunk_keys()).alias("group"))
    sizes = stored(keyed.groupBy("group").agg(F.count("*").alias("group_size")).filter("group_size > 1"))
    close = partial(_close_signatures, most=max_distance(similarity))
    return connected_components(group_links(keyed, sizes, close, BLOCK, signatures).distinct())


def near_copies(docs: DataFrame, words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """One row per document: its shingle count, its component of near copies and whether it stays.

    Documents are linked when their shingle sets share at least ``similarity`` per
    cent of their union, 80 at least. ``component_id`` is the smallest ``doc_id`` reachable over
    links, and that document stays. Texts without words are linked with nothing.
    Rows repeated with their id get equal results; a row without an id stays and
    has no component. Reads ``doc_id`` and ``text``; an empty table gives none.
    """
    small_batches(docs.sparkSession)

    @F.pandas_udf("binary")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(value, words).tobytes() for value in texts], dtype=object)

    facts = stored(docs.select("doc_id", shingle_facts(F.col("text"), words).alias("f")).select("doc_id", "f.*"))
    classes = stored(facts.filter("doc_id is not null and same_set is not null").groupBy("same_set").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("group_size"), F.first("signature").alias("signature"),
        F.first("n_shingles").alias("n_shingles")))
    loose = loose_groups(classes.select("node", "signature"), similarity)
    members = loose.withColumnRenamed("component", "group")
    sizes = stored(classes.join(members, "node").groupBy("group").agg(
        F.count("*").alias("group_size"),
        F.expr(f"greatest((count(*) - 1) div {BLOCK}, sum(n_shingles) div {BLOCK_SHINGLES}) + 1").alias("blocks")))
    # A bitmap of the wanted ids keeps most other texts out of the shuffle; the join leaves out the rest.
    texts = mark_possible_copies(docs.select(F.col("doc_id").alias("node"), "text"), "node",
                                 *repeated_cells(loose, "node", loose.count(), least=1)).filter(MAY_REPEAT)
    sets = (texts.join(loose.select("node"), "node", "left_semi")
            .dropDuplicates(["node"]).select("node", shingles("text").alias("shingles")))
    links = group_links(members, sizes, partial(_similar_sets, similarity=similarity), BLOCK, sets)
    labels = connected_components(links)
    merged = stored(classes.join(labels, "node", "left").select(
        "same_set", "group_size", F.coalesce("component", "node").alias("component_id")))
    linked = facts.filter("doc_id is not null and same_set is not null").select("doc_id", "n_shingles", "same_set")
    alone = facts.filter("doc_id is null or same_set is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    found = join_facts(linked, merged, "same_set", facts.count()).select("doc_id", "n_shingles", "component_id")
    return found.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each component of near copies, the one with the smallest ``doc_id``."""
    dropped = near_copies(docs, words, similarity).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents: three-word shingles, 85% of the union shared."""
    return near_copies(documents(spark, folder), words=3, similarity=85)
