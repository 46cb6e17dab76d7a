"""Cross-tokenizer alignment: which tokens of two vocabularies cover the same bytes of a text.

Both vocabularies encode each text. Token starts are places in bytes, so for every
token an as-of merge, keyed by document, finds the token of the other side that
covers its start. Where the starts are equal, a new group begins: groups are the
shortest stretches in which both sides begin and end together. All tokens of a
group are linked with each other.

How telling a link is shows in how many documents hold its pair of ids. The pairs
are counted over all documents. The most frequent ones, a bounded number, are then
looked up in memory; the rest of each document's pairs meet their counts in a join.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.rows import documents, small_batches
from ledgerflow.llm.tokens import SPLIT_PATTERN
from ledgerflow.session import stored

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
KNOWN_PAIRS = 2 ** 20  # most pairs of ids whose counts every task holds: 17 MB
_PIECE_CHARS = 1_000_000  # characters aligned at once, or one text


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, for those from U+0100 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabularies:
    """Encoders of both sides, with the bytes of each id and the ids as they are written in a group's digest."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        byte_of, model = byte_alphabet(), json.loads(byte_level)
        special = {token["id"] for token in model["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in model["model"]["vocab"].items()
                 if rank not in special}
        self.byte_level = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_a[rank] = token
        self.bytes_b = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.length_a, self.length_b = (np.array(list(map(len, table))) for table in (self.bytes_a, self.bytes_b))
        self.written = [f"{i}{mark}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for mark in ",|;"]

    def _piece_bytes(self, piece: int) -> bytes:
        text = self.pieces.id_to_piece(piece)
        return bytes([int(text[3:5], 16)]) if self.pieces.is_byte(piece) else text.replace("▁", " ").encode()

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text on both sides; none where the text is empty or a side changes its bytes."""
        texts = [text or "" for text in texts]
        a = [self.byte_level.encode_ordinary(" " + text) if text else [] for text in texts]
        b = self.pieces.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            whole = (" " + text).encode()
            if (not text or b"".join(map(self.bytes_a.__getitem__, a[i])) != whole
                    or b"".join(map(self.bytes_b.__getitem__, b[i])) != whole):
                a[i], b[i] = [], []
        return a, b


@lru_cache(maxsize=1)
def vocabularies(byte_level: bytes, pieces: bytes) -> Vocabularies:
    return Vocabularies(byte_level, pieces)


def _tokens(ids: list[list[int]], lengths: np.ndarray) -> pd.DataFrame:
    """One row per token: its document, id, place among all tokens, and start; documents follow each other."""
    flat = np.fromiter((i for doc in ids for i in doc), np.int64, sum(map(len, ids)))
    return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), [len(doc) for doc in ids]), "id": flat,
                         "start": np.cumsum(lengths[flat]) - lengths[flat], "at": np.arange(len(flat))})


def _group_of(tokens: pd.DataFrame, other: pd.DataFrame) -> np.ndarray:
    """Each token's group, and so its covering token's: a new one begins where the covering token starts as well."""
    covering = pd.merge_asof(tokens[["start", "doc"]], other[["start", "doc", "at"]], on="start", by="doc")["at"]
    return np.cumsum(other["start"].to_numpy()[covering.to_numpy()] == tokens["start"].to_numpy()) - 1


def _links(a: pd.DataFrame, b: pd.DataFrame, group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, id of A, id of B) as 12, 26 and 26 bits, and how many links each has."""
    in_a, in_b = np.bincount(group_a), np.bincount(group_b)
    first_a, first_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
    doc, id_a, id_b = a["doc"].to_numpy(), a["id"].to_numpy(), b["id"].to_numpy()
    large = in_a * in_b > 4096
    repeats = np.where(large, 0, in_b)[group_a]
    left = np.repeat(np.arange(len(a)), repeats)
    right = first_b[group_a[left]] + np.arange(len(left)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    keys, times = [doc[left] << 52 | id_a[left] << 26 | id_b[right]], [np.ones(len(left), np.int64)]
    for group in np.flatnonzero(large):  # combine distinct ids, not all tokens of a long stretch
        ids_a, n_a = np.unique(id_a[first_a[group]:first_a[group] + in_a[group]], return_counts=True)
        ids_b, n_b = np.unique(id_b[first_b[group]:first_b[group] + in_b[group]], return_counts=True)
        keys.append((doc[first_a[group]] << 52 | ids_a[:, None] << 26 | ids_b[None]).ravel())
        times.append((n_a[:, None] * n_b[None]).ravel())
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate(times), len(distinct)).astype(np.int64)


def align_texts(texts: list[str | None], both: Vocabularies) -> list[tuple]:
    """Per text: n_a, n_b, n_groups, n_links, the groups in writing, and its distinct id pairs with their links.

    A pair is (id of A << 26 | id of B). The groups read ``a1,a2|b1;a3|b2,b3``.
    """
    ids_a, ids_b = both.encode(texts)
    rows: list[tuple] = []
    a, b = _tokens(ids_a, both.length_a), _tokens(ids_b, both.length_b)
    if not len(a):
        return [(0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64))] * len(texts)
    group_a, group_b = _group_of(a, b), _group_of(b, a)
    in_a, in_b = np.bincount(group_a), np.bincount(group_b)
    pairs, times = _links(a, b, group_a, group_b)
    # Each group's tokens of A, then of B, with the mark that follows each: comma, bar or semicolon.
    written = np.empty(len(a) + len(b), np.int64)
    last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
    written[a["at"].to_numpy() + (np.cumsum(in_b) - in_b)[group_a]] = a["id"].to_numpy() * 3 + last_a
    written[b["at"].to_numpy() + np.cumsum(in_a)[group_b]] = b["id"].to_numpy() * 3 + last_b * 2
    n_a, n_b = (np.array(list(map(len, ids))) for ids in (ids_a, ids_b))
    ends_a, ends, docs = np.cumsum(n_a), np.cumsum(n_a + n_b), np.arange(len(texts))
    bounds = np.searchsorted(pairs >> 52, np.append(docs, len(texts)))
    for i in docs:
        if not n_a[i]:
            rows.append((0, 0, 0, 0, "", pairs[:0], times[:0]))
            continue
        part = slice(bounds[i], bounds[i + 1])
        groups = group_a[ends_a[i] - 1] - group_a[ends_a[i] - n_a[i]] + 1
        text = "".join(map(both.written.__getitem__, written[ends[i] - n_a[i] - n_b[i]:ends[i]].tolist()))
        rows.append((int(n_a[i]), int(n_b[i]), int(groups), int(times[part].sum()), text[:-1],
                     pairs[part] & (1 << 52) - 1, times[part]))
    return rows


def _pieces(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Runs of texts with a bounded number of characters, or a single longer text."""
    part: list[str | None] = []
    size = 0
    for text in texts:
        if part and (size + len(text or "") > _PIECE_CHARS or len(part) == 2048):
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text or "")
    if part:
        yield part


def most_frequent(pairs: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows with the largest ``docs``: all from some power of two on."""
    size = F.expr("cast(floor(log2(docs)) as int)")
    least = 64
    for row in sorted(pairs.groupBy(size.alias("size")).count().collect(), reverse=True):  # 64 rows at most
        most -= row["count"]
        if most < 0:
            break
        least = row["size"]
    return pairs.filter(size >= least)


def align_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes, known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """One row per document: how its tokens in a byte-level (A) and a piece vocabulary (B) align.

    Both encode a space and the text, special tokens being plain text. Columns:
    doc_id; n_a and n_b, the tokens; n_groups; n_links, the pairs of tokens that share
    a group; n_best, the links whose id pair is in as many documents as any pair of its
    A id; count_sum, these numbers of documents summed over all links; groups_sha256.
    Null and empty texts, and those whose bytes a vocabulary changes, have no tokens:
    zeros and ''. Repeated rows give repeated results and count each; an empty table
    gives none. Reads ``doc_id`` and ``text``.
    """
    spark = docs.sparkSession
    small_batches(spark)
    files = spark.sparkContext.broadcast((byte_level, pieces))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = vocabularies(*files.value)
        for batch in batches:
            rows = []
            for part in _pieces(batch["text"].tolist()):
                for *numbers, text, pairs, times in align_texts(part, both):
                    digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
                    rows.append((*numbers, digest, pairs.tobytes(), times.tobytes()))
            found = pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
            found.insert(0, "row", batch["row"].to_numpy())
            yield found

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs, n = np.unique(np.frombuffer(b"".join(batch["pairs"]), np.int64), return_counts=True)
            yield pd.DataFrame({"pair": pairs, "docs": n})

    numbered = stored(docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()))
    rows = stored(numbered.select("row", "text").mapInPandas(
        align, "row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"))
    counted = stored(rows.select("pairs").mapInPandas(count, "pair long, docs long").groupBy("pair").agg(
        F.sum("docs").alias("docs")))
    of_a = F.shiftright("pair", 26)
    highest = counted.groupBy(of_a.alias("id_a")).agg(F.max("docs").alias("most"))  # one row per id of A
    facts = stored(counted.join(F.broadcast(highest), of_a == F.col("id_a")).select(
        "pair", "docs", (F.col("docs") == F.col("most")).alias("best")))
    frequent = most_frequent(facts, known_pairs).toPandas().sort_values("pair")
    known = spark.sparkContext.broadcast([frequent[c].to_numpy() for c in ("pair", "docs", "best")])

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair, n_docs, best = known.value
        for batch in batches:
            rows = []
            for row, pairs, times in zip(batch["row"], batch["pairs"], batch["times"]):
                pairs, times = np.frombuffer(pairs, np.int64), np.frombuffer(times, np.int64)
                place = np.searchsorted(pair, pairs)
                found = np.zeros(len(pairs), bool)
                found[place < len(pair)] = pair[place[place < len(pair)]] == pairs[place < len(pair)]
                place = place[found]
                rows.append((row, int(times[found][best[place]].sum()) if len(place) else 0,
                             int(times[found] @ n_docs[place]) if len(place) else 0, pairs[~found], times[~found]))
            yield pd.DataFrame(rows, columns=["row", "n_best", "count_sum", "pairs", "times"])

    sums = stored(rows.select("row", "pairs", "times").mapInPandas(
        look_up, "row long, n_best long, count_sum long, pairs array<long>, times array<long>"))
    rare = (sums.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("row", "p.*")
            .withColumnRenamed("pairs", "pair").join(facts, "pair")
            .select("row", F.expr("if(best, times, 0)").alias("n_best"), F.expr("times * docs").alias("count_sum")))
    totals = sums.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return numbered.select("row", "doc_id").join(rows.drop("pairs", "times"), "row").join(totals, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def read_vocabularies(folder: str | None = None) -> tuple[bytes, bytes]:
    """Both vocabulary files in ``folder``, by default the folder that TOKENIZER_DIR names. Tasks get their bytes from here."""
    found = []
    for name in (BYTE_LEVEL_FILE, PIECE_FILE):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            found.append(file.read())
    return found[0], found[1]


def align_tokens_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of all documents."""
    return align_tokens(documents(spark, folder), *read_vocabularies())
