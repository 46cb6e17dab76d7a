"""Spelling variants against every pair of words compared by plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerflow.llm import spelling


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_forms(texts: list[str | None]) -> set[tuple]:
    counts = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts[re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_letter_apart(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


def made_up_texts() -> list[str | None]:
    """Words over few letters, so that many are near, with very different counts; chains of forms; odd texts."""
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " 123 ", "short word", "x" * 9000, "É" * 9000 + " " + "É" * 8999]
    for _ in range(900):
        word = "".join(rng.choice("aabé") for _ in range(rng.randint(5, 8)))
        texts.append(" ".join([word] * rng.choice((1, 5, 6, 25, 26, 130))))
    for word, n in (("abcdefgh", 700), ("abcdefg", 140), ("abcdef", 28), ("bcdefg", 28), ("Abcdeff", 5)):
        texts += [f"{word}, {word.upper()}"] * (n // 2) + [word] * (n % 2)
    return texts + [texts[4]] * 5 + [texts[5]] * 5


def test_forms_match_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t,) for t in texts], "text string").withColumns({"word": F.lit(1), "id": F.lit(None)})
    got = spelling.spelling_forms(docs).collect()
    assert len(got) == len({r.word for r in got})
    assert set(map(tuple, got)) == plain_forms(texts)
    assert any(r.form and r.root != r.form for r in got)


def test_empty_table(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "text string")).count() == 0
