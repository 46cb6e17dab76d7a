"""Byte-level BPE: text to token ids and back.

Long texts are cut into overlapping chunks that separate tasks split into
pre-tokens. A chunk that begins inside a pre-token soon falls in step with the one
before it; from the first boundary that both have, they agree. There the chunks
are stitched together. Decoding joins the raw bytes of the ids.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.rows import documents, held, small_batches

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 32_768, 1_024  # characters
_UNSURE = 3  # what comes after the end of a chunk could change boundaries in its last characters ('ll, 've)
_SPLIT = regex.compile(SPLIT_PATTERN)


class Codec(dict):
    """Token ids (little-endian unsigned 32-bit) of texts, and their bytes again.

    As a dictionary it keeps the ids of the pre-tokens of long texts, which are encoded one by one.
    """

    def __init__(self, ranks_file: bytes):
        super().__init__()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        if len(self) > 150_000:
            self.clear()
        ids = self.encode(piece)
        if len(piece) < 100:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        return self.encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())


def codec(ranks_file: bytes) -> Codec:
    return held(Codec, ranks_file)


def chunk_tokens(text: str, codes: Codec, last: bool) -> tuple[bytes, list[int], list[int]]:
    """A chunk's ids, with the position of each boundary in its overlaps and the number of ids before it."""
    ids, positions, before, at, n = [], [], [], 0, 0
    for piece in _SPLIT.findall(text):
        if (at <= OVERLAP or at >= CHUNK) and (last or at <= len(text) - _UNSURE):
            positions.append(at)
            before.append(n)
        ids.append(codes[piece])
        at += len(piece)
        n += len(ids[-1]) // 4
    return b"".join(ids), positions, before


def stitch(chunks: pd.DataFrame, codes: Codec) -> bytes:
    """The ids of a whole text from its chunks (``text``, ``ids``, ``positions``, ``before``), in order.

    Where two chunks share no boundary, as within a word longer than the overlap,
    the text is encoded as a whole.
    """
    joined, begin = [], 0
    for i in range(len(chunks)):
        ids, end = chunks["ids"].iat[i], None
        if i + 1 < len(chunks):
            here = dict(zip(chunks["positions"].iat[i], chunks["before"].iat[i]))
            there = dict(zip(chunks["positions"].iat[i + 1], chunks["before"].iat[i + 1]))
            meet = min((p for p in there if p <= OVERLAP and p + CHUNK in here), default=None)
            if meet is None:
                return codes.encode("".join(t[:CHUNK] for t in chunks["text"]))
            end = here[meet + CHUNK] * 4
        joined.append(ids[begin:end])
        begin = there[meet] * 4 if end is not None else 0
    return b"".join(joined)


def encode_texts(docs: DataFrame, ranks_file: bytes, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, columns to ``keep``, token_ids) of every row: the ids as little-endian unsigned 32-bit integers.

    Special tokens in a text are ordinary text. Null counts as empty and has no
    ids. Repeated rows give repeated results, an empty table gives none.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks_file)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([codec(shared.value).encode(text) for text in texts], dtype=object)

    @F.pandas_udf("ids binary, positions array<int>, before array<int>")
    def encode_chunk(texts: pd.Series, last: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([chunk_tokens(text, codec(shared.value), end) for text, end in zip(texts, last)],
                            columns=["ids", "positions", "before"])

    def join_chunks(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("chunk")
        return chunks[carried].iloc[:1].assign(token_ids=[stitch(chunks, codec(shared.value))])

    carried = ["doc_id", *keep]
    texts = docs.select(*carried, F.coalesce("text", F.lit("")).alias("text")).withColumn("chars", F.char_length("text"))
    whole = texts.filter(F.col("chars") <= CHUNK).select(*carried, encode("text").alias("token_ids"))
    last = F.expr(f"(chars - 1) div {CHUNK}")
    chunks = (texts.filter(F.col("chars") > CHUNK).withColumn("row", F.monotonically_increasing_id())
              .select("row", *carried, "text", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("chunk"))
              .select("row", *carried, "chunk", (F.col("chunk") == F.col("last")).alias("end"),
                      F.substring("text", (F.col("chunk") * CHUNK + 1).cast("int"), F.lit(CHUNK + OVERLAP)).alias("text"))
              .repartition("row", "chunk"))
    pieces = chunks.withColumn("t", encode_chunk("text", "end")).select("row", *carried, "chunk", "text", "t.*")
    types = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in carried)
    stitched = pieces.groupBy("row").applyInPandas(join_chunks, f"{types}, token_ids binary")
    return whole.unionByName(stitched)


def decode_ids(token_ids: Column, spark: SparkSession, ranks_file: bytes) -> Column:
    """The bytes that token ids stand for."""
    shared = spark.sparkContext.broadcast(ranks_file)

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([codec(shared.value).decode(i) for i in ids], dtype=object)
    return decode(token_ids)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, by default the folder that TOKENIZER_DIR names. Tasks get its bytes from here."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def token_digests(docs: DataFrame, ranks_file: bytes) -> DataFrame:
    """Per document: the number of ids, their SHA-256, and the SHA-256 of the bytes they decode to."""
    encoded = encode_texts(docs, ranks_file)
    decoded = decode_ids(F.col("token_ids"), docs.sparkSession, ranks_file)
    return encoded.select("doc_id", F.expr("cast(octet_length(token_ids) div 4 as long)").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(decoded, 256).alias("decoded_sha256"))


def token_digests_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return token_digests(documents(spark, folder), read_ranks())
