"""The near-copy search misses no pair of signatures that it would accept, and user columns stay as they are."""

from __future__ import annotations

import hashlib
import random
import re
import weakref

import numpy as np
import pytest
from pyspark.sql import functions as F
from ledgerflow.llm import exact, groups, language, near
from ledgerflow.llm.rows import held
from ledgerflow.operators.graph import connected_components


@pytest.mark.parametrize("similarity", [80, 85, 95])
def test_all_signatures_within_the_accepted_distance_meet(spark, similarity):
    rng, places = random.Random(similarity), near.CHUNKS * near.WIDTH
    pairs = []
    for _ in range(400):
        first = [rng.randrange(2 ** 16) for _ in range(places)]
        other = list(first)
        for place in rng.sample(range(places), near.max_distance(similarity)):
            other[place] ^= 1 + rng.randrange(2 ** 16 - 1)
        pairs.append([b"".join(v.to_bytes(2, "little") for v in s) for s in (first, other)])
    df = spark.createDataFrame(pairs, "a binary, b binary")
    first, other = (df.select("a", F.col(c).alias("signature")).select("a", near._chunk_keys().alias(k))
                    for c, k in (("a", "left"), ("b", "right")))
    assert first.join(other, "a").where(F.arrays_overlap("left", "right")).count() == 400


def test_a_similarity_without_guarantee_is_refused():
    with pytest.raises(ValueError):
        near.max_distance(70)


def test_a_column_named_may_repeat_keeps_its_values(spark):
    rows = [(1, "same text", "orig1"), (2, "same text", "orig2"), (3, "other", "orig3")]  # made-up notes
    kept = exact.drop_exact_copies(spark.createDataFrame(rows, "doc_id long, text string, may_repeat string")).collect()
    assert sorted(map(tuple, kept)) == [rows[0], rows[2]]


def test_missing_languages_are_filled_in(spark):
    english, french = "the cat and the dog sat on the mat with that hat ", "le chat et le chien sont dans la maison avec une dame "
    rows = [(i, (english, french)[i % 2] * 20, ("en", "fr")[i % 2]) for i in range(12)]
    rows += [(20, "the dog and that cat on the mat", None), (21, "une dame et le chat dans la maison", None), (22, "123", None),
             (23, "123", "en"), (24, None, None)]
    kept = language.keep_known_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id: r.lang for r in kept.collect()} == {i: lang for i, _, lang in rows[:12]} | {20: "en", 21: "fr"}


def test_copies_that_meet_in_many_groups_get_few_links(spark):
    rng = random.Random(3)
    rows = spark.createDataFrame([(group, node) for group in range(40) for node in range(300) if rng.random() < 0.8],
                                 "group long, node long")
    links = groups.group_links(rows, rows.groupBy("group").agg(F.count("*").alias("group_size")),
                               lambda part: ~np.eye(len(part), dtype=bool))
    assert links.count() < 400  # not one a node and group
    assert {tuple(r) for r in connected_components(links).collect()} == {(node, 0) for node in range(300)}


def test_a_worker_keeps_only_the_table_it_used_last():
    near.shingle_set("some words", 5)
    words = weakref.ref(held(near._WordHashes))
    assert words()
    language.count_phrases(["some words"], (("en", "some words"),))
    assert words() is None


def test_a_bitmap_of_ids_loses_none_and_keeps_most_others_out(spark):
    wanted = spark.range(0, 20_000, 100).toDF("node")
    found = exact.mark_possible_copies(spark.range(20_000).toDF("node"), "node",
                                       *exact.repeated_cells(wanted, "node", 200, least=1)).filter(exact.MAY_REPEAT)
    assert found.join(wanted, "node").count() == 200
    assert found.count() < 300
