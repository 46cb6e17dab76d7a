"""URL filter: a blocked Bloom filter of listed addresses, then an exact join.

The list holds rules of host and path. A rule fits its host, every subdomain of it, and every
path that begins with its own. So an address is looked up under each of its parent
domains with each path length that the list has. The filter, one 64-bit word per
block, is broadcast and answers most lookups with no; possible hits go on to an
exact hash join with the list, which removes the false ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import stored

BLOCKS = 2 ** 20  # the most rows the broadcast filter can have
BITS = 4  # set per listed address, all in one block
DEFAULT_VERDICT = "allow"  # for addresses that no rule fits

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _filter_place(host: Column, path: Column) -> tuple[Column, Column]:
    """The block of the filter that an address belongs to, and its bits there."""
    def bit(i: int) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(host, path, F.lit(i)), F.lit(64)).cast("int"))
    return F.pmod(F.xxhash64(host, path), F.lit(BLOCKS)), reduce(Column.bitwiseOR, map(bit, range(BITS)))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages``, judged by its ``url``.

    ``rules`` has host, path and verdict. Of the rules that fit, the longest decides
    (host and path together, then the host); of equal rules with different verdicts,
    ``block``. Where none fits, the rule is null and the verdict ``allow``. Null
    and malformed addresses have an empty host and path. Repeated rows give
    repeated results, an empty table gives none.
    """
    listed = stored(rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    block, mask = _filter_place(F.col("host"), F.col("path"))
    bloom = F.broadcast(listed.select(block.alias("block"), mask.alias("mask")).groupBy("block").agg(F.bit_or("mask").alias("bits")))
    lengths = [row[0] for row in listed.select(F.char_length("path")).distinct().sort(F.col("char_length(path)")).collect()]

    rows = stored(pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")))
    urls = rows.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lookups = (urls.withColumn("parent", F.explode(parents))
               .withColumn("length", F.explode(F.lit(lengths).cast("array<int>"))).filter(F.char_length("path") >= F.col("length"))
               .withColumn("start", F.substring(F.col("path"), F.lit(1), F.col("length"))))
    block, mask = _filter_place(F.col("parent"), F.col("start"))
    possible = (lookups.withColumns({"block": block, "mask": mask}).join(bloom, "block")
                .filter(F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask")).select("host", "path", "parent", "start"))
    exact = listed.withColumnsRenamed({"host": "parent", "path": "start"})
    size = F.struct(F.char_length("parent") + F.char_length("start"), F.char_length("parent"))
    judged = stored(possible.join(exact, ["parent", "start"]).groupBy("host", "path").agg(
        F.max_by(F.struct(F.concat("parent", "start").alias("rule"), "verdict"), size).alias("found")))
    return rows.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))


def judge_urls_report(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address under ``RULES``."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"),
                      spark.createDataFrame(RULES, "host string, path string, verdict string"))
