"""Token alignment against plain Python over the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import align

DOCS = "doc_id long, text string"
TEXTS = [None, "", " ", "the cat sat on the mat", "the cat sat on the mat", "Unverhältnismäßigkeit thntdernte ererntion",
         "<|endoftext|> and </s> are plain text", "U+2581 itself: ▁x", "日本語のテキスト 🎉🎉", "tabs\tand\r\nlines  two",
         "a" * 3000, " " * 2000 + "x", "x\x00y", "word " * 500, "ＦＵＬＬ ﬁ ½"]


def plain_rows(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    side_a = Tokenizer.from_file(os.path.join(folder, align.BYTE_LEVEL_FILE))
    side_a.encode_special_tokens = True
    side_b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, align.PIECE_FILE))
    byte_of = align.byte_alphabet()
    aligned = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = side_a.encode(" " + (text or ""), add_special_tokens=False).ids
        b = side_b.encode(text or "")
        bytes_a = [bytes(byte_of[c] for c in side_a.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if side_b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, side_b.id_to_piece(i)) for i in b)]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            aligned.append([])
            continue
        groups, i, j = [], 0, 0
        while i < len(a):
            k, m, end_a, end_b = i + 1, j + 1, len(bytes_a[i]), len(bytes_b[j])
            while end_a != end_b:
                if end_a < end_b:
                    end_a, k = end_a + len(bytes_a[k]), k + 1
                else:
                    end_b, m = end_b + len(bytes_b[m]), m + 1
            groups.append((a[i:k], b[j:m]))
            i, j = k, m
        aligned.append(groups)
    links = [[(x, y) for a, b in groups for x in a for y in b] for groups in aligned]
    docs = Counter(pair for found in links for pair in set(found))
    most = {}
    for (x, _), n in docs.items():
        most[x] = max(n, most.get(x, 0))
    rows = []
    for i, (groups, found) in enumerate(zip(aligned, links)):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows.append((i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(found),
                     sum(docs[p] == most[p[0]] for p in found), sum(docs[p] for p in found),
                     hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return rows


@pytest.mark.parametrize("known_pairs", [align.KNOWN_PAIRS, 20, 0])
def test_alignment_matches_plain_python(spark, known_pairs):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), DOCS).withColumns({"row": F.lit("x"), "pairs": F.lit(1)})
    got = align.align_tokens(docs, *align.read_vocabularies(), known_pairs=known_pairs).collect()
    assert sorted(map(tuple, got)) == plain_rows(TEXTS)


def test_empty_table_and_repeated_rows(spark):
    files = align.read_vocabularies()
    assert align.align_tokens(spark.createDataFrame([], DOCS), *files).count() == 0
    rows = align.align_tokens(spark.createDataFrame([(1, "same"), (1, "same"), (None, "same")], DOCS), *files).collect()
    assert len(rows) == 3 and {r.count_sum for r in rows} == {3 * rows[0].n_links}
