"""Spelling variants: words one letter apart, found exactly through pairs of trie nodes.

All words are put into two tries, one read forward and one backward, and the nodes
are numbered. A node of the first stands for how a word begins, one of the second for
how it ends. So a pair of numbers (beginning, end) stands for a word with a place
between them: either nothing stands there, or one letter is skipped. Two words that
skip a letter under the same pair differ in that letter, and a word that skips one
where another has nothing is longer by it. Equal pairs mean equal strings, so nothing
has to be verified, and a pair has no more words than there are letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.rows import small_batches
from ledgerflow.session import stored

LETTERS = "[A-Za-zÀ-ÿ]"  # one byte each in Latin-1
MIN_LETTERS, MIN_COUNT, RATIO = 6, 5, 5
_HEAD = 6  # nodes up to this depth are numbered by their letters
_WORDS_HELD = 200_000


def lower_ascii(text: str) -> str:
    """The text with A-Z as small letters and everything else as it is."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """(word, n) over whole texts: runs of at least ``min_letters`` letters, A-Z as small letters."""
    small_batches(docs.sparkSession)
    pattern = re.compile(LETTERS + "{%d,}" % min_letters)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(pattern.findall(lower_ascii(text or "")))
                if len(counts) > _WORDS_HELD:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["word", "n"])

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def trie_nodes(words: DataFrame, word: Column) -> DataFrame:
    """(id, nodes): the numbers of the trie nodes that ``word`` passes, from the root to its last letter.

    A node near the root gets its letters, read as one number. The words below such a
    node come to one task in order, where each further node is numbered when it is first met.
    The numbers hold only within one computation of the result, so it is stored.
    """
    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        following = (TaskContext.get().partitionId() + 1) << 48  # above every number made of six letters
        last, path = b"", [0]
        for batch in batches:
            found = []
            for text in batch["word"]:
                letters, shared = text.encode("latin-1"), 0
                for x, y in zip(last, letters):
                    if x != y:
                        break
                    shared += 1
                path = path[:shared + 1]
                for depth in range(shared + 1, len(letters) + 1):
                    if depth <= _HEAD:
                        path.append(int.from_bytes(letters[:depth], "big"))
                    else:
                        path.append(following)
                        following += 1
                found.append(path)
                last = letters
            yield pd.DataFrame({"id": batch["id"], "nodes": found})

    rows = words.select("id", word.alias("word")).withColumn("head", F.substring("word", 1, _HEAD))
    return stored(rows.repartition("head").sortWithinPartitions("word").select("id", "word")
                  .mapInPandas(number, "id long, nodes array<long>"))


def places(words: DataFrame) -> DataFrame:
    """(begins, ends, id, kind) of each place in each word.

    Kind 0: nothing stands between beginning and end. Kinds 1 and 2: one letter is skipped;
    1 marks the last of equal letters in a row, as skipping any of them leaves the same word.
    """
    nodes = trie_nodes(words, F.col("word")).join(
        trie_nodes(words, F.reverse("word")).withColumnRenamed("nodes", "reversed"), "id").join(
        words.select("id", "word"), "id")
    at = nodes.select("id", "word", "nodes", "reversed", F.posexplode("nodes").alias("at", "begins"))
    left = F.expr("size(nodes) - 1 - at")  # letters after the beginning
    split = at.select("begins", F.get("reversed", left).alias("ends"), "id", F.lit(0).alias("kind"))
    same_next = F.expr("substring(word, at + 1, 1) = substring(word, at + 2, 1)")
    skip = at.filter(left > 0).select("begins", F.get("reversed", left - 1).alias("ends"), "id",
                                      F.when(same_next, 2).otherwise(1).alias("kind"))
    return split.unionByName(skip)


def near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, first_near): how many words are one letter away from each word, and the smallest of their ids.

    ``words`` has (id, word). Words without such a neighbour are left out.
    """
    met = (places(words).groupBy("begins", "ends").agg(F.collect_list(F.struct("id", "kind")).alias("words"))
           .filter("size(words) > 1"))
    near = F.expr("""transform(words, w -> struct(w.id AS id, transform(filter(words, v ->
        v.id != w.id AND (w.kind > 0 AND v.kind > 0 OR w.kind + v.kind = 1)), v -> v.id) AS near))""")
    return (met.select(F.inline(near)).filter("size(near) > 0").groupBy("id")
            .agg(F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near")).alias("first_near")))


def last_forms(forms: DataFrame) -> DataFrame:
    """(id, root): where following ``form_id`` from each ``id`` ends. Each round doubles the steps taken."""
    steps = stored(forms.select("id", F.col("form_id").alias("root")))
    while True:
        further = steps.select(F.col("id").alias("root"), F.col("root").alias("next"))
        if steps.join(further, "root", "left_semi").isEmpty():
            return steps
        steps = stored(steps.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root")))


def spelling_forms(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                   ratio: int = RATIO) -> DataFrame:
    """One row per word: the much more frequent word that it seems to be a variant of.

    Words are runs of letters (ASCII and U+00C0 to U+00FF) with at least ``min_letters``
    letters and ``min_count`` occurrences (``n``) in all texts, A-Z as small letters. Words
    are near if one inserted, deleted or replaced letter is the whole difference;
    ``n_near`` counts these. ``form`` is the most frequent near word, of equals the first in
    code-point order, if it occurs at least ``ratio`` times as often; else null. ``form_n`` is
    its count, and ``root`` the word at the end of the chain of forms. Null and empty texts
    have no words, repeated rows count each, an empty table gives none. Reads ``text``.
    """
    counted = stored(count_words(docs, min_letters).filter(F.col("n") >= min_count))
    # Numbered by falling count, then by word: the best of several near words has the smallest id.
    words = stored(counted.orderBy(F.desc("n"), "word").withColumn("id", F.monotonically_increasing_id()))
    near = near_words(words).join(words.select(F.col("id").alias("first_near"), F.col("n").alias("near_n"),
                                               F.col("word").alias("near_word")), "first_near")
    found = stored(words.join(near, "id", "left").withColumn("is_form", F.expr(f"near_n >= {int(ratio)} * n")))
    roots = last_forms(found.filter("is_form").select("id", F.col("first_near").alias("form_id")))
    ends = roots.join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root")
    return found.join(ends.select("id", "root_word"), "id", "left").select(
        "word", F.expr("if(is_form, near_word, null)").alias("form"), F.coalesce("root_word", "word").alias("root"),
        "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.expr("if(is_form, near_n, null)").alias("form_n"))
