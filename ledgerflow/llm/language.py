"""Language identification by cross-parsing: how few phrases of known text does a document need?

For each language a suffix automaton of labelled text answers whether a string
occurs in it. A document is read as a sequence of longest matches; the language
whose text needs the fewest phrases per character wins. Automata are tables of
integers, so a batch of documents is parsed in lockstep with numpy.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.rows import documents, held, small_batches

SAMPLE_DOCUMENTS = 60  # labelled documents per language the automata may be built from
SAMPLE_CHARS = 30_000  # and characters of their text per language
PIECE = 1024  # texts are parsed in pieces of this many characters, all of them
TEXTS = 1000  # texts parsed together; bounds a task's memory
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
_OTHER = 0  # code of every character that no sample has


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts exactly the substrings of ``codes``; state 0 is the start."""
    step, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        new = len(step)
        step.append({}), link.append(0), length.append(length[last] + 1)
        state = last
        while state != -1 and code not in step[state]:
            step[state][code] = new
            state = link[state]
        if state != -1:
            target = step[state][code]
            if length[state] + 1 == length[target]:
                link[new] = target
            else:
                copy = len(step)
                step.append(dict(step[target])), link.append(link[target]), length.append(length[state] + 1)
                while state != -1 and step[state].get(code) == target:
                    step[state][code] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    return step


def phrase_table(codes: list[int], n_codes: int) -> np.ndarray:
    """``table[state * n_codes + code]``: the next state times two, plus one where a new phrase begins."""
    step = suffix_automaton(codes)
    start = np.ones(n_codes, np.int32)  # an unknown character is a phrase of its own
    for code, target in step[0].items():
        start[code] = target * 2 + 1
    table = np.tile(start, (len(step), 1))
    for state, targets in enumerate(step):
        for code, target in targets.items():
            table[state, code] = target * 2 + (state == 0)
    return table.ravel()


def _tables(samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    alphabet = sorted({c for _, text in samples for c in text})
    code_of = np.zeros(0x110000, np.uint16)
    for code, char in enumerate(alphabet, 1):
        code_of[ord(char)] = code
    return code_of, [phrase_table([int(code_of[ord(c)]) for c in text], len(alphabet) + 1) for _, text in samples]


def _prepared(text: str) -> str:
    return " ".join(text.lower().split())


def count_phrases(texts: list[str], samples: tuple[tuple[str, str], ...]) -> np.ndarray:
    """Phrases each text needs in each language's sample, as an array (text, language)."""
    code_of, tables = held(_tables, samples)
    pieces, owner = [], []
    for i, text in enumerate(texts):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        for start in range(0, len(points), PIECE):
            pieces.append(code_of[points[start:start + PIECE]])
            owner.append(i)
    counts = np.zeros((len(texts), len(samples)), np.int64)
    if not pieces:
        return counts
    lengths = np.array([len(p) for p in pieces])
    order = np.argsort(-lengths, kind="stable")
    grid = np.zeros((lengths.max(), len(pieces)), np.uint16)
    for column, i in enumerate(order):
        grid[:lengths[i], column] = pieces[i]
    alive = np.searchsorted(-lengths[order], -np.arange(len(grid)), side="left")  # pieces longer than each position
    owner = np.array(owner)[order]
    for language, table in enumerate(tables):
        n_codes = np.int32(code_of.max() + 1)
        state, phrases = np.zeros(len(pieces), np.int32), np.zeros(len(pieces), np.int32)
        for row, n in zip(grid, alive):
            found = table[state[:n] * n_codes + row[:n]]
            phrases[:n] += found & 1
            state[:n] = found >> 1
        np.add.at(counts[:, language], owner, phrases)
    return counts


def language_samples(labelled: DataFrame) -> tuple[tuple[str, str], ...]:
    """Up to ``SAMPLE_CHARS`` characters of text per language, from up to ``SAMPLE_DOCUMENTS`` rows (text, lang) each.

    The label ``und`` names no language, so its texts are left out.
    Rows are taken in the order of a hash of their text. The result goes to the
    tasks, and its size doesn't depend on the number of rows.
    """
    small_batches(labelled.sparkSession)
    usable = labelled.filter((F.col("lang") != UNKNOWN) & F.col("text").isNotNull()).select("lang", "text", F.xxhash64("text").alias("place"))
    bounds = usable.groupBy("lang").agg(F.count_distinct("place").alias("n"))
    # Three times the wanted share of each language's distinct texts, then exactly the first ones.
    near = usable.join(F.broadcast(bounds), "lang").filter(
        F.pmod("place", F.lit(1_000_000)) <= F.lit(3_000_000 * SAMPLE_DOCUMENTS) / F.col("n"))
    rows = (near.groupBy("lang").agg(F.slice(F.array_sort(F.collect_set(F.struct("place", "text"))), 1, SAMPLE_DOCUMENTS)
                                     .alias("first")).orderBy("lang").collect())
    samples = []
    for row in rows:
        text = _prepared(" ".join(x["text"] for x in row["first"]))[:SAMPLE_CHARS]
        if _LETTER.search(text):
            samples.append((row["lang"], text))
    return tuple(samples)


def predict_language(text: Column, samples: tuple[tuple[str, str], ...]) -> Column:
    """Struct (lang_pred, score) of a text column.

    The score, 0 to 1, is the share by which the best language needs fewer phrases
    than the second. Ties go to the language first in the alphabet. Null, texts
    without letters and a missing sample give ``und`` and 0.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        values = [_prepared(t) if isinstance(t, str) and _LETTER.search(t) else "" for t in texts]
        if not samples:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(values), "score": [0.0] * len(values)})
        counts = np.concatenate([count_phrases(values[i:i + TEXTS], samples) for i in range(0, len(values), TEXTS)]
                                or [np.zeros((0, len(samples)), np.int64)])
        names = np.array([name for name, _ in samples], dtype=object)
        ranked = np.sort(counts, axis=1)
        second = ranked[:, 1] if len(samples) > 1 else ranked[:, 0] * 2
        known = np.array([bool(v) for v in values], bool)
        return pd.DataFrame({"lang_pred": np.where(known, names[counts.argmin(axis=1)], UNKNOWN),
                             "score": np.where(known, 1 - ranked[:, 0] / np.maximum(second, 1), 0.0)})
    return predict(text)


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    @F.pandas_udf("boolean")
    def check(texts: pd.Series) -> pd.Series:
        return pd.Series([isinstance(t, str) and bool(_LETTER.search(t)) for t in texts], dtype=bool)
    return check(text)


def held_out(doc_id: Column) -> Column:
    """Documents never learned from: those whose id, as text, has CRC-32 remainder 1 by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every row, learned from the labelled rows that aren't held out.

    Reads ``doc_id``, ``text`` and ``lang``; an empty table gives an empty result.
    """
    samples = language_samples(docs.filter(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       predict_language(F.col("text"), samples).alias("p")).select("doc_id", "held_out", "p.*")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that have no text in any language: null, or no letter at all.

    Where ``lang`` is null, the predicted language is filled in. Rows that have a label
    keep it and are not searched. Where no labelled text tells languages apart, nothing
    is filled in.
    """
    samples = language_samples(docs.filter(~held_out(F.col("doc_id"))))
    lettered = docs.filter(has_letter(F.col("text")))
    if not samples:
        return lettered
    found = F.nullif(predict_language(F.col("text"), samples)["lang_pred"], F.lit(UNKNOWN))
    return lettered.filter("lang is not null").unionByName(docs.filter("lang is null").withColumn("lang", found).filter("lang is not null"))


def document_languages_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return document_languages(documents(spark, folder))
