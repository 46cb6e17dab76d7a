"""Near pairs within groups of any size, as links that join what belongs together.

A group is first cut into blocks of bounded size, and each block is searched by
itself. In the groups that needed several blocks, most members of a set of near
copies are then already joined. What is left to compare are the members outside
the largest joined part of their group, against everyone else in it. So the work
follows the members that are still apart, not the square of the group, and no near
pair is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.graph import connected_components
from ledgerflow.session import stored

BLOCK = 2048  # members compared with each other in one piece


def sorted_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of two or more rows in batches that are sorted by ``keys``."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[keys].to_numpy()
        bounds = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1), len(batch)]
        if rest and (rest[-1][keys].iloc[-1].to_numpy() != values[0]).any():
            if sum(map(len, rest)) > 1:
                yield pd.concat(rest)
            rest = []
        for start, end in zip(bounds[:-2], bounds[1:-1]):
            if rest:
                yield pd.concat([*rest, batch.iloc[start:end]])
                rest = []
            elif end - start > 1:
                yield batch.iloc[start:end]
        rest.append(batch.iloc[bounds[-2]:])
    if sum(map(len, rest)) > 1:
        yield pd.concat(rest)


def spanning_links(nodes: np.ndarray, near: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links (first, other) that join the nodes which ``near``, a symmetric matrix of truth values, connects."""
    left = near.any(axis=1)
    for seed in np.flatnonzero(left):
        if left[seed]:
            left[seed], edge = False, np.array([seed])
            while len(edge):
                edge = np.flatnonzero(near[edge].any(axis=0) & left)
                left[edge] = False
                yield from ((int(nodes[seed]), int(nodes[i])) for i in edge)


def _search(rows: DataFrame, keys: list[str], compare: Callable[[pd.DataFrame], np.ndarray]) -> DataFrame:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[int, int]] = []
        for part in sorted_groups(batches, keys):
            near = compare(part)
            if "label" in part:
                label = part["label"].to_numpy()
                near &= label[:, None] != label[None]
            found += spanning_links(part["node"].to_numpy(), near)
            if len(found) > 50_000:
                yield pd.DataFrame(found, columns=["src", "dst"]).drop_duplicates()
                found = []
        yield pd.DataFrame(found, columns=["src", "dst"]).drop_duplicates()
    # Sorted by node too, so that the smallest node of a part is the first in all its links.
    return _fewer_links(rows.repartition(*keys).sortWithinPartitions(*keys, "node").mapInPandas(search, "src long, dst long"))


def _fewer_links(links: DataFrame) -> DataFrame:
    """Links that join the same nodes: one from each ``dst`` to its smallest ``src``, and from there to its others.

    Nodes that meet in many groups are linked in each. Their other links mostly become equal, so about one a node is left.
    """
    least = F.min("src").over(Window.partitionBy("dst"))
    return links.distinct().select("src", "dst", least.alias("least")).select(
        F.col("least").alias("src"), F.expr("if(src = least, dst, src)").alias("dst")).distinct()


def group_links(rows: DataFrame, sizes: DataFrame, compare: Callable[[pd.DataFrame], np.ndarray],
                block: int = BLOCK, facts: DataFrame | None = None) -> DataFrame:
    """Links (src, dst) that join all nodes which ``compare`` finds near in some group.

    ``rows`` has ``group`` and ``node``; ``facts`` has one row per node with what else
    ``compare`` reads. It turns some rows of one group into a symmetric matrix of truth
    values that is false on its diagonal. ``sizes`` is a stored table of (group, group_size)
    for the groups to search. It may have the number of ``blocks`` to cut each into, where
    not only the number of members counts.
    """
    if "blocks" not in sizes.columns:
        sizes = sizes.withColumn("blocks", F.expr(f"(group_size - 1) div {block} + 1"))
    cut = rows.join(sizes, "group").select("group", "node", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
    links = stored(_search(cut if facts is None else cut.join(facts, "node"), ["group", "block"], compare))
    large = sizes.filter("blocks > 1")
    if large.isEmpty():
        return links
    joined = connected_components(links)
    links = joined.filter("node != component").select(F.col("component").alias("src"), F.col("node").alias("dst"))
    members = rows.select("group", "node").join(large.select("group"), "group").join(joined, "node", "left")
    members = stored(members.select("group", "node", F.coalesce("component", "node").alias("label")))
    parts = members.groupBy("group", "label").count()
    largest = parts.groupBy("group").agg(F.max_by("label", F.struct("count", "label")).alias("largest"))
    apart = stored(members.join(largest, "group").filter("label != largest").select("group", "node", "label"))
    counts = stored(apart.groupBy("group").agg(F.count("*").alias("apart")))
    if counts.isEmpty():
        return links
    pieces = large.join(counts, "group").select(
        "group", "blocks", F.expr("(apart * blocks - 1) div group_size + 1").alias("apart_blocks"))  # as large as the others
    everyone = members.join(pieces, "group").select(
        "group", "node", "label", F.pmod(F.xxhash64("node"), "blocks").alias("block"),
        F.explode(F.expr("sequence(0L, apart_blocks - 1)")).alias("apart_block"))
    outside = apart.join(pieces, "group").select(
        "group", "node", "label", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"),
        F.pmod(F.xxhash64("node"), "apart_blocks").alias("apart_block"))
    pairs = everyone.unionByName(outside).distinct()
    return links.unionByName(stored(_search(pairs if facts is None else pairs.join(facts, "node"),
                                            ["group", "block", "apart_block"], compare)))
