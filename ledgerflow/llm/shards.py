"""Shards of nearly equal bytes by Karmarkar-Karp differencing; copies of a text stay together.

A partial partition is a list of shard sizes. Differencing takes the two with the
largest spread and adds them in opposite order, largest to smallest, until one is
left. Here groups of texts are first differenced in buckets of bounded size, each a
task's work; what is left of each bucket is again a partial partition, so the next
level goes on in the same way until a single one remains.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.rows import documents, join_facts
from ledgerflow.session import stored

SHARDS = 8
BUCKET = 4096  # partial partitions differenced in one task, on average


def difference(partitions: list[tuple[int, ...]]) -> tuple[list[int], list[list[int]]]:
    """Combine partial partitions (each ascending) into one: its sizes, ascending, and for each input the place each part went to."""
    count = len(partitions[0])
    heap = [(sizes[0] - sizes[-1], i, list(sizes)) for i, sizes in enumerate(partitions)]
    heapq.heapify(heap)
    merges: dict[int, tuple[int, int, list[int]]] = {}
    new = len(partitions)
    while len(heap) > 1:
        (_, a, first), (_, b, second) = heapq.heappop(heap), heapq.heappop(heap)
        total = [x + y for x, y in zip(first, reversed(second))]
        order = sorted(range(count), key=total.__getitem__)
        merges[new] = (a, b, order)
        sizes = [total[i] for i in order]
        heapq.heappush(heap, (sizes[0] - sizes[-1], new, sizes))
        new += 1
    places = {heap[0][1]: list(range(count))}
    for node in range(new - 1, len(partitions) - 1, -1):  # hand the final places back down
        a, b, order = merges[node]
        goal, final = [0] * count, places.pop(node)
        for place, part in enumerate(order):
            goal[part] = final[place]
        places[a], places[b] = goal, goal[::-1]
    return heap[0][2], [places[i] for i in range(len(partitions))]


def balanced_groups(groups: DataFrame, shards: int) -> DataFrame:
    """The shard of every group (key, bytes), as (key, shard), so that shards differ little in bytes."""
    def combine(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values("node")
        sizes, places = difference([tuple(s) for s in bucket["sizes"]])
        return pd.DataFrame({"node": bucket["node"], "parent": bucket["bucket"], "places": places, "sizes": [sizes] * len(bucket)})

    empty = [F.lit(0).cast("long")] * (shards - 1)
    level = groups.select(F.col("key").alias("node"), F.array(*empty, F.col("bytes").cast("long")).alias("sizes"))
    n_nodes, levels = groups.count(), []
    while n_nodes > 1 or not levels:
        n_buckets = n_nodes // BUCKET + 1
        kind = dict(level.dtypes)["node"]
        done = stored(level.withColumn("bucket", F.pmod(F.xxhash64("node", F.lit(len(levels))), F.lit(n_buckets)))
                      .groupBy("bucket").applyInPandas(
                          combine, f"node {kind}, parent long, places array<int>, sizes array<long>"))
        levels.append(done.select("node", "parent", "places"))
        level = stored(done.groupBy("parent").agg(F.first("sizes").alias("sizes")).withColumnRenamed("parent", "node"))
        n_nodes = level.count()
    found = levels[0].select(F.col("node").alias("key"), "parent", F.element_at("places", -1).alias("shard"))
    for upper in levels[1:]:
        upper = upper.select(F.col("node").alias("parent"), F.col("parent").alias("above"), "places")
        found = found.join(upper, "parent").select(
            "key", F.col("above").alias("parent"), F.get("places", F.col("shard")).alias("shard"))
    return found.select("key", "shard")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document; shards are nearly equal in bytes, and equal texts share one.

    ``size`` is the text's UTF-8 bytes plus one; null has none and belongs with
    empty texts. ``slot`` numbers the rows of each shard from 0 without gaps. One text that
    makes up more than a shard's share of the bytes keeps its shard larger. An
    empty table gives none. Reads ``doc_id`` and ``text``.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("key")))
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("bytes"), F.count("*").alias("group_size")))
    n_rows = rows.count()
    if not n_rows:
        placed = rows.withColumn("shard", F.lit(0))
    else:
        placed = join_facts(rows, groups.join(balanced_groups(groups, shards), "key"), "key", n_rows)
    # Rows are numbered within the parts of a stored table, then each part starts where the one before it ended.
    placed = stored(placed.select("doc_id", "size", "text_crc32", "shard")).withColumns(
        {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()})
    placed = stored(placed)
    sizes = stored(placed.groupBy("shard", "part").agg(F.count("*").alias("n")))
    start = sizes.withColumn("start", F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).drop("n")
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("place")) - 1
    return placed.withColumn("number", number).join(start, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("start") + F.col("number")).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def shard_documents_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards."""
    return shard_documents(documents(spark, folder))
