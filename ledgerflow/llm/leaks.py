"""Benchmark decontamination: documents that hold a test item, up to a few edits.

An item may be changed in up to ``budget`` characters. Cut into ``budget + 1`` pieces,
at least one piece is then unchanged (pigeonhole), so an Aho-Corasick automaton of
all pieces finds every place worth a look. There, Myers' bit-parallel algorithm
computes the smallest edit distance between the item and any stretch of the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.rows import documents, small_batches
from ledgerflow.llm.words import plain_words
from ledgerflow.session import stored

ERROR_RATE = 0.05  # edits allowed per character of an item
BLOCK_CHARS = 4_000_000  # characters of test items searched for in one pass over a batch


def padded(text: str | None) -> str:
    """The plain words between single spaces, with a space at both ends."""
    return f" {' '.join(plain_words(text))} "


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``item`` cut into ``budget + 1`` pieces of nearly equal length, with their offsets."""
    bounds = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(bounds, bounds[1:])]


def best_distance(item: str, text: str, budget: int) -> int | None:
    """The smallest edit distance of ``item`` to any stretch of ``text``; none beyond ``budget``.

    Myers' algorithm: bit i of the vectors says how the distance changes from
    row i to row i + 1 of the edit matrix, so a column costs a few word operations.
    """
    masks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        masks[char] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = None
    for char in text:
        same = masks.get(char, 0)
        zero = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (~(zero | up) & full), up & zero
        if rise & top:
            distance += 1
        elif fall & top:
            distance -= 1
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (~(zero | rise) & full), rise & zero
        if distance <= budget and (best is None or distance < best):
            best = distance
    return best


@lru_cache(maxsize=4)
def _finder(items: tuple[tuple[int, str], ...]) -> tuple[ahocorasick.Automaton, list[int]]:
    places: dict[str, list[tuple[int, int]]] = defaultdict(list)
    budgets = []
    for number, (_, item) in enumerate(items):
        budgets.append(int(len(item) * ERROR_RATE))
        for offset, piece in pieces(item, budgets[-1]):
            places[piece].append((number, offset))
    finder = ahocorasick.Automaton()
    for piece, where in places.items():
        finder.add_word(piece, (len(piece), where))
    finder.make_automaton()
    return finder, budgets


def find_items(text: str | None, items: tuple[tuple[int, str], ...]) -> list[tuple[int, int]]:
    """(item_id, distance) of the items that ``text`` holds."""
    finder, budgets = _finder(items)
    plain = padded(text)
    starts: dict[int, set[int]] = defaultdict(set)
    for end, (length, where) in finder.iter(plain):
        for number, offset in where:
            starts[number].add(end + 1 - length - offset)
    found = []
    for number, begins in starts.items():
        (item_id, item), budget = items[number], budgets[number]
        if any(begin >= 0 and plain.startswith(item, begin) for begin in begins):
            found.append((item_id, 0))
            continue
        distances = [best_distance(item, plain[low:high], budget) for low, high in
                     _stretches(sorted(begins), budget, len(item) + budget)]
        if found_at := [d for d in distances if d is not None]:
            found.append((item_id, min(found_at)))
    return sorted(found)


def _stretches(begins: list[int], before: int, after: int) -> list[tuple[int, int]]:
    """The stretches from ``before`` characters before each begin to ``after`` behind it; overlapping ones are joined."""
    joined: list[tuple[int, int]] = []
    for begin in begins:
        low, high = max(0, begin - before), max(0, begin + after)
        if joined and low <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(high, joined[-1][1]))
        else:
            joined.append((low, high))
    return joined


def item_blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    """The test items (item_id, text) as plain words, in blocks of bounded size; items without a word are left out."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").filter("item_id is not null").distinct().orderBy("item_id", "text").toLocalIterator():
        item = padded(row["text"])
        if item.strip():
            block.append((row["item_id"], item))
            size += len(item)
        if size >= BLOCK_CHARS:
            yield tuple(block)
            block, size = [], 0
    if block:
        yield tuple(block)


def _search(items: tuple[tuple[int, str], ...]):
    @F.pandas_udf("array<struct<item_id:long,distance:int>>")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item_id": i, "distance": d} for i, d in find_items(text, items)] for text in texts])
    return search


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row (doc_id, item_id, distance) per document and test item it holds, up to 5% edits.

    Case, punctuation and spacing don't count. An item under 20 characters must
    occur as it is, as whole words. Null and empty texts hold nothing, repeated rows give
    repeated results, and an empty table of either kind gives none. Each block of items is searched for in a job of
    its own, which stores what it finds, so the benchmark may be of any size.
    """
    small_batches(docs.sparkSession)
    found = [stored(docs.select("doc_id", F.explode(_search(block)(F.col("text"))).alias("leak")).select("doc_id", "leak.*"))
             for block in item_blocks(benchmark)]
    nothing = docs.select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0).alias("distance")).limit(0)
    return reduce(DataFrame.unionByName, found) if found else nothing


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a test item; what one block of items leaves is searched for the next."""
    small_batches(docs.sparkSession)
    for number, block in enumerate(item_blocks(benchmark)):
        docs = (stored(docs) if number else docs).filter(F.size(_search(block)(F.col("text"))) == 0)
    return docs


def benchmark_leaks_report(spark: SparkSession, folder: str) -> DataFrame:
    """Test items found in all documents."""
    return benchmark_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
