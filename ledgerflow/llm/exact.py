"""Exact copies: a two-pass Bloom filter finds hashes that may repeat, and only their rows are shuffled.

Everything here is DataFrame functions. The first pass counts how often each cell
of a bitmap is hit; a text that occurs twice hits its cells twice. The second pass
looks every row up in the bitmap of cells hit more than once. Rows with a cell hit
only once are unique and pass straight through; the rest are grouped by the
SHA-256 of their text, so a false positive costs a shuffle of one small row and
never changes the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.rows import documents, join_facts
from ledgerflow.session import stored

CELLS_PER_ROW = 16
# The filter is broadcast: at most 2^30 bits, 128 MB. Beyond 2^26 rows it gets fuller, more rows
# are grouped, and the result stays the same.
MAX_CELLS = 2 ** 30
PROBES = 2
MAY_REPEAT = "_copy_may_repeat"
_BITMAP_BITS = 32768  # bits in one value of bitmap_construct_agg

# The duplicate report stated for a database with the tables as views.
EXACT_COPIES_SQL = r"""
WITH t AS (SELECT doc_id, length(coalesce(text, '')) AS chars,
                  sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
           FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, text_sha256
FROM t WINDOW w AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id)
"""


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text without white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


def _cell(digest: Column, probe: int, cells: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(probe)), F.lit(cells))


def repeated_cells(digests: DataFrame, digest: str, n_rows: int, least: int = 2) -> tuple[DataFrame, int]:
    """First pass: the bitmap of cells hit ``least`` times or more, as rows (bucket, bits), and its size in bits."""
    cells = 2 ** 15
    while cells < min(n_rows * CELLS_PER_ROW, MAX_CELLS):
        cells *= 2
    hits = (digests.select(F.explode(F.array(*[_cell(F.col(digest), p, cells) + p * cells for p in range(PROBES)]))
                           .alias("cell"))
            .groupBy("cell").count().filter(F.col("count") >= least))
    bitmaps = (hits.groupBy(F.expr(f"cell div {_BITMAP_BITS}").alias("bucket"))
               .agg(F.expr(f"bitmap_construct_agg(cell % {_BITMAP_BITS})").alias("bits")))
    return stored(bitmaps), cells


def mark_possible_copies(rows: DataFrame, digest: str, bitmaps: DataFrame, cells: int) -> DataFrame:
    """Second pass: adds ``MAY_REPEAT``, false only for rows whose digest is certainly unique."""
    found = []
    for p in range(PROBES):
        cell = _cell(F.col(digest), p, cells) + p * cells
        bits = F.broadcast(bitmaps.select(F.col("bucket").alias(f"_bucket{p}"), F.col("bits").alias(f"_bits{p}")))
        rows = rows.withColumn(f"_cell{p}", cell).join(
            bits, F.expr(f"_cell{p} div {_BITMAP_BITS}") == F.col(f"_bucket{p}"), "left")
        byte = F.conv(F.hex(F.expr(f"substring(_bits{p}, cast((_cell{p} % {_BITMAP_BITS}) div 8 as int) + 1, 1)")), 16, 10)
        bit = F.expr(f"cast(shiftleft(1, cast(_cell{p} % 8 as int)) as int)")
        found.append(F.coalesce(byte.cast("int").bitwiseAND(bit) != 0, F.lit(False)))
    rows = rows.withColumn(MAY_REPEAT, reduce(lambda a, b: a & b, found))
    return rows.drop(*[f"_{c}{p}" for c in ("cell", "bucket", "bits") for p in range(PROBES)])


def _first_of_group(chars: str, doc_id: str) -> Column:
    """Orders copies: most code points, then the smallest id; rows without an id come last."""
    return F.struct((-F.col(chars)).alias("shorter"), F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: which copy stays, and how many there are.

    Texts are equal when identical without white space; null is empty, and all
    empty texts are copies of each other. The copy with the most code points
    stays, then the one with the smallest ``doc_id``. Rows repeated with their
    id all count in ``group_size`` and get equal result rows. Reads ``doc_id``
    and ``text``; other columns may have any name. An empty table gives none.
    """
    rows = stored(docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("chars"),
                              text_digest(F.col("text")).alias("text_sha256")))
    n_rows = rows.count()
    marked = mark_possible_copies(rows, "text_sha256", *repeated_cells(rows, "text_sha256", n_rows))
    unique = marked.filter(~F.col(MAY_REPEAT)).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
        "text_sha256")
    copies = marked.filter(MAY_REPEAT).select("doc_id", "text_sha256")
    groups = stored(marked.filter(MAY_REPEAT).groupBy("text_sha256").agg(
        F.count("*").alias("group_size"), F.min(_first_of_group("chars", "doc_id"))["id"].alias("keep_id")))
    grouped = join_facts(copies, groups, "text_sha256", n_rows).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return unique.unionByName(grouped)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of copies, chosen as in ``exact_copies``; of repeated rows one stays.

    Unique documents never leave their partition. Possible copies are matched on
    text, length and id together, so a text with many copies is spread by id.
    """
    digest, chars, kept = "_copy_digest", "_copy_chars", "_copy_id"
    keyed = docs.withColumns({digest: text_digest(F.col("text")),
                              chars: F.char_length(F.coalesce("text", F.lit("")))})
    rows = stored(keyed.select(F.col("doc_id").alias(kept), chars, digest))
    bitmaps, cells = repeated_cells(rows, digest, rows.count())
    first = (mark_possible_copies(rows, digest, bitmaps, cells).filter(MAY_REPEAT)
             .groupBy(F.col(digest).alias("_d")).agg(F.min(_first_of_group(chars, kept)).alias("_first")))
    marked = mark_possible_copies(keyed, digest, bitmaps, cells)
    same = ((F.col(digest) == F.col("_d")) & (F.col(chars) == -F.col("_first.shorter"))
            & F.col("doc_id").eqNullSafe(F.col("_first.id")))
    copies = marked.filter(MAY_REPEAT).join(first, same, "left_semi").dropDuplicates([digest])
    return marked.filter(~F.col(MAY_REPEAT)).unionByName(copies).select(docs.columns)


def exact_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(documents(spark, folder))
