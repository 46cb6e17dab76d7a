"""Connected components of a large graph with DataFrame joins.

Local contraction (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale
via Local Contractions"): in every round each node merges into the neighbour, or
itself, that comes first in a fresh random order. The number of nodes that still
have links at least halves on average, so a chain of any length ends after a
logarithmic number of rounds. Only the first round takes nodes by value: it ends
stars around their smallest node, the usual shape of links between copies. The
rounds go on until no link is left. Each is written to the shared folder, which
keeps lineage short and lets adaptive execution split the joins on a hot node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns src, dst) with the smallest node of its component.

    Returns (node, component). Node values must be orderable; links to null are
    ignored, and a node whose only link is to itself is its own component.
    """
    edges = edges.select("src", "dst").where("src is not null and dst is not null")
    nodes = stored(edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct())
    least = nodes.select("node", F.col("node").alias("component"))  # smallest original node in each merged node
    links = stored(edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                   .where("src != dst").distinct())
    rounds = []
    while not links.isEmpty():
        def first(node: str):
            place = F.xxhash64(F.col(node), F.lit(len(rounds))) if rounds else F.lit(0)
            return F.struct(place.alias("place"), F.col(node).alias("node"))
        merged = stored(links.groupBy("src").agg(F.min(first("dst")).alias("near")).select(
            F.col("src").alias("node"), F.least("near", first("src"))["node"].alias("into")))
        rounds.append((merged, least))
        least = stored(merged.join(least, "node").groupBy("into").agg(F.min("component").alias("component"))
                       .withColumnRenamed("into", "node"))
        source = merged.select(F.col("node").alias("src"), F.col("into").alias("a"))
        target = merged.select(F.col("node").alias("dst"), F.col("into").alias("b"))
        links = stored(links.join(source, "src").join(target, "dst").where("a != b")
                       .select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct())
    labels = least
    for merged, own in reversed(rounds):  # hand the final labels back to the nodes that were merged
        found = merged.join(labels.withColumnRenamed("node", "into"), "into").select("node", "component")
        labels = stored(own.withColumnRenamed("component", "_own").join(found, "node", "left")
                        .select("node", F.coalesce("component", "_own").alias("component")))
    return labels
