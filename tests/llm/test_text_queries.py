"""The text operators against brute force, exact round trips and held-out labels, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import random
from importlib.resources import files

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import chat, exact, language, leaks, licences, near, shards, tokens, toxicity, urls
from tests.oracle import assert_same

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def table(spark, texts, ids=None):
    """Documents with the given texts; ids count up unless given."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in zip(ids, texts)], DOCS)


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank and very long texts, repeated rows, a null id, and columns named like the operators' own."""
    long = " ".join(words(1, 9000))
    texts = [None, "", " \t\n", "x", "the same text here", "the same  text here", "the same text here", long, long + " end", "!!! 123"]
    rows = table(spark, texts + ["the same text here", "no id"], [*range(len(texts)), 4, None])
    return rows.withColumns({"key": F.lit(1), "kept": F.lit("x"), "row": F.lit(2), "block": F.lit(None).cast("int")})


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, " ".join(words(5, 30))), (2, None), (3, ""), (4, "Zebra!")], "item_id long, text string")


def test_every_operator_takes_odd_and_empty_tables(spark, odd_docs, benchmark):
    labels = spark.createDataFrame([(4, 1), (None, 1), (7, None)], "doc_id long, toxic int")
    ranks = tokens.read_ranks()
    jobs = {
        "exact": exact.exact_copies, "near": near.near_copies, "shards": shards.shard_documents,
        "language": language.document_languages, "tokens": lambda d: tokens.token_digests(d, ranks),
        "toxicity": lambda d: toxicity.toxic_documents(d, labels),
        "licences": lambda d: licences.find_licences(d, licences.known_licences(spark)),
    }
    for name, job in jobs.items():
        assert job(odd_docs).count() == odd_docs.count(), name
        assert job(odd_docs.limit(0)).count() == 0, name
    for keep in (exact.drop_exact_copies, near.drop_near_copies, language.keep_known_languages,
                 lambda d: leaks.drop_leaks(d, benchmark)):
        assert keep(odd_docs).columns == odd_docs.columns
        assert keep(odd_docs.limit(0)).count() == 0
    assert leaks.benchmark_leaks(odd_docs, benchmark.limit(0)).count() == 0


def test_exact_copies_match_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    assert_same(exact.exact_copies_report(spark, folder), folder, exact.EXACT_COPIES_SQL)


def test_drop_exact_copies_keeps_the_longest_then_first(spark, odd_docs):
    kept = {r.doc_id for r in exact.drop_exact_copies(odd_docs).collect()}
    assert kept == {2, 3, 5, 7, 8, 9, None}  # 2 has most code points of the blank ones, 5 of the equal ones


def test_hot_copies_are_grouped_whole(spark):
    rows = exact.exact_copies(table(spark, ["hot"] * 700 + words(3, 900))).groupBy("keep_id").agg(F.max("group_size")).collect()
    assert dict(map(tuple, rows))[0] == 700


def components(sets: dict[int, frozenset], per_cent: int) -> dict[int, int]:
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= per_cent * len(sets[a] | sets[b]) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("block", [near.BLOCK, 16])
def test_near_copies_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    rng, texts = random.Random(2), [None, "", "one", "One", "two words"]
    for group in range(6):
        base = words(group, 60)
        for _ in range(12):  # made-up edits: a chain of copies, each changed a little more
            base = list(base)
            base[rng.randrange(60)] = rng.choice("xyz") * 3
            texts.append(" ".join(base))
    got = {r.doc_id: r for r in near.near_copies(table(spark, texts), words=3, similarity=85).collect()}
    sets = {}
    for i, text in enumerate(texts):
        parts = (text or "").lower().split()
        sets[i] = frozenset(tuple(parts[k:k + 3]) for k in range(max(1, len(parts) - 2))) if parts else frozenset()
    assert {i: r.component_id for i, r in got.items()} == components(sets, 85)
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


def test_edit_distance_matches_the_plain_matrix():
    rng = random.Random(4)
    for _ in range(300):
        a, b = ("".join(rng.choice("ab c") for _ in range(rng.randint(low, 15))) for low in (1, 0))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
            row = new
        found = leaks.best_distance(a, b, len(a))
        assert (len(a) if found is None else found) == min(row)


def test_leaks_survive_edits_and_case(spark, benchmark):
    item = benchmark.filter("item_id = 1").first()["text"]
    texts = [f"before {item.upper().replace(' ', ',  ')} after", f"before {item[:50]}zz{item[52:]} after", " ".join(words(6, 400)), item[:60], "a zebra here", "zebras"]
    found = {(r.doc_id, r.item_id) for r in leaks.benchmark_leaks(table(spark, texts), benchmark).collect()}
    assert found == {(0, 1), (1, 1), (4, 4)}


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(5)
    texts = ["x" * rng.randint(0, 500) + str(rng.randint(0, 300)) for _ in range(900)] + [None, ""]
    rows = shards.shard_documents(table(spark, texts)).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 8
    assert rows.groupby("text_crc32")["shard"].nunique().max() == 1
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_differencing_of_several_levels(spark, monkeypatch):
    monkeypatch.setattr(shards, "BUCKET", 20)
    sizes = shards.shard_documents(table(spark, words(8, 700))).groupBy("shard").sum("size").toPandas()["sum(size)"]
    assert sizes.max() - sizes.min() <= 8


def test_tokens_equal_the_library_and_decode_exactly(spark):
    ranks = tokens.read_ranks()
    encoding = tokens.codec(ranks).encoding
    long = " ".join(words(9, 12_000))
    texts = [None, "", "it's <|endoftext|> 12  \n\n x", long, "a" * 80_000, " " * 70_000 + "b", long[:32_766] + "'ll" + long, "é😀" * 30_000]
    got = {r.doc_id: r for r in tokens.token_digests(table(spark, texts), ranks).collect()}
    for i, text in enumerate(texts):
        ids = np.array(encoding.encode_ordinary(text or ""), "<u4")
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        assert (got[i].n_tokens, got[i].ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())


def test_whole_texts_are_encoded_without_keeping_their_words():
    codes = tokens.Codec(tokens.read_ranks())
    texts = ["", " ", "it's 12  \n\n x ", "a\u3000 \x85b\x1c", "<|endoftext|>", "é😀 न्‍ ٣²", " ".join(words(3, 2_000))]
    whole = [codes.encode(text) for text in texts]
    assert not codes
    assert whole == [tokens.chunk_tokens(text, codes, True)[0] for text in texts]
    assert [codes.decode(ids) for ids in whole] == [text.encode() for text in texts]


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = language.document_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows)


def test_samples_of_a_language_made_up_mostly_of_copies(spark):
    copies = spark.range(30_000).select(F.lit("a text repeated over and over").alias("text"), F.lit("en").alias("lang"))
    others = spark.createDataFrame([(" ".join(words(i, 5)), "en") for i in range(20)], "text string, lang string")
    [(_, sample)] = language.language_samples(copies.union(others))
    assert all(" ".join(words(i, 5)) in sample for i in range(20)) and sample.count("a text repeated") == 1


@pytest.mark.parametrize("label", [None, "und"])
def test_texts_without_any_known_language_stay(spark, label):
    docs = table(spark, ["plain words", "слова", "", "12 34!", None]).withColumn("lang", F.lit(label).cast("string"))
    assert {r.doc_id for r in language.keep_known_languages(docs).collect()} == {0, 1}


def test_automaton_accepts_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 2, 1, 3]
    step, accepted = language.suffix_automaton(text), set()
    stack = [(0, ())]
    while stack:
        state, path = stack.pop()
        accepted.add(path)
        stack += [(target, (*path, code)) for code, target in step[state].items()]
    assert accepted == {tuple(text[a:b]) for a in range(9) for b in range(a, 9)}


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.toxic_documents_report(spark, folder).join(labels, "doc_id").filter("held_out").collect()
    caught = sum(r.predicted for r in rows if r.toxic == 1)
    assert caught >= 0.85 * sum(r.toxic == 1 for r in rows)
    assert sum(r.predicted for r in rows if r.toxic == 0) <= 0.05 * len(rows)


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    size, places = toxicity.HIDDEN, toxicity.FEATURES
    weights = {name: rng.standard_normal(shape) * 0.3 for name, shape in {
        "in0": (places, 3 * size), "in1": (places, 3 * size), "back0": (size, 3 * size), "back1": (size, 3 * size),
        "focus": (2 * size,), "out": (2 * size,), "bias": (1,)}.items()}
    inputs, mask, labels = rng.standard_normal((6, 4, places)), np.ones((6, 4)), np.array([0, 1, 1, 0.0])
    mask[4:, 1] = 0

    def loss() -> float:
        score = toxicity._score(inputs @ weights["in0"], inputs[::-1] @ weights["in1"], mask, weights)
        return -(labels * np.log(score) + (1 - labels) * np.log(1 - score)).mean()
    slopes = toxicity._step(inputs, mask, labels, weights)
    for name, values in weights.items():
        place = tuple(rng.integers(n) for n in values.shape)
        values[place] += 0.01
        high = loss()
        values[place] -= 0.02
        assert abs((high - loss()) / 0.02 - slopes[name][place]) < 1e-4
        values[place] += 0.01


# The chat records below are made up for the tests.
@pytest.mark.parametrize("record, turns", [
    ('{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": null}]}', [("user", "a"), ("assistant", "")]),
    ('{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}', [("user", "a"), ("assistant", "b")]),
    ('{"instruction": "a", "input": "b", "output": "c"}', [("user", "a\n\nb"), ("assistant", "c")]),
    ('{"prompt": "a", "completion": "b"}', [("user", "a"), ("assistant", "b")]),
    ('{"messages": []}', []),
])
def test_layouts_become_the_same_turns(record, turns):
    assert [turn[1:] for turn in chat.canonical_turns(record)] == turns


def test_unknown_layouts_are_refused():
    with pytest.raises(ValueError, match="unknown record layout"):
        chat.canonical_turns('{"question": "a"}')


def test_control_strings_are_escaped_reversibly():
    rng = random.Random(6)
    for _ in range(2000):
        text = "".join(rng.choice(["\\", "<", "s", ">", "\n", "a", *chat.CONTROL_STRINGS]) for _ in range(rng.randint(0, 9)))
        formatted, start, end = chat.format_turn("assistant", text)
        assert chat.unescape(formatted[start:end]) == text
        assert not any(c in formatted[start:end] for c in chat.CONTROL_STRINGS)


def test_conversations_are_read_back(spark):
    rows = [(2, 1, "assistant", "b"), (2, 0, "user", "a"), (1, 0, "user", None), (None, 0, "user", "x"), (3, 0, "odd\nrole", "</s>"), (3, None, None, "n")]
    got = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert set(got) == {1, 2, 3}
    assert got[2].turns_sha256 == hashlib.sha256(b"user\na\nassistant\nb\n").hexdigest() and got[2].loss_chars == 1
    assert got[2].loss_sha256 == hashlib.sha256(b"b").hexdigest()
    assert got[1].turns_sha256 == hashlib.sha256(b"user\n\n").hexdigest()


def test_longest_url_rule_wins(spark):
    cases = {"http://a.example.com/en/1?x": ("example.com/en/", "block"), "HTTP://WWW.Example.com/en/": ("www.example.com/en/", "allow"),
             "http://example.com/enx": ("com/", "allow"), "http://notexample.com/en/": ("com/", "allow"), "ftp://net/es/#a": ("net/es/", "block"),
             "http://x.org/es/": (None, "allow"), "http://com": (None, "allow"), "no address": (None, "allow"), None: (None, "allow")}
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(cases.values()))
    assert urls.judge_urls(pages, rules.limit(0)).filter("verdict = 'allow'").count() == len(cases)


def test_licences_in_other_spellings(spark):
    mit = licences.LICENCE_TEXTS["MIT"]
    texts = [f"The MIT Licence\n\nCopyright (c) 2020 Someone\n\n{mit.lower()}", "text\nlicenced under the apache licence version 2.0!\nmore", "about the MIT license", None]
    got = {r.doc_id: (r.whole, r.licences) for r in licences.find_licences(table(spark, texts), licences.known_licences(spark)).collect()}
    assert got == {0: ("MIT", ["MIT"]), 1: (None, ["Apache-2.0"]), 2: (None, []), 3: (None, [])}


def test_licences_with_any_line_breaks_and_headings(spark):
    """Running text that wraps before "copyright" stays; lines that name a holder go, with a year or without."""
    isc, mit = licences.LICENCE_TEXTS["ISC"], licences.LICENCE_TEXTS["MIT"]
    for word in ("copyright notice", "COPYRIGHT HOLDERS"):
        isc, mit = (" ".join(t.split()).replace(f" {word}", f"\n{word}") for t in (isc, mit))
    texts = [f"ISC License\n\nCopyright (c) 2020, Someone\n\n{isc}", f"The MIT License (MIT)\n\nCopyright Someone\n\n{mit}"]
    got = licences.find_licences(table(spark, texts), licences.known_licences(spark)).orderBy("doc_id").collect()
    assert [r.whole for r in got] == ["ISC", "MIT"]


def test_full_licence_texts_of_any_holder(spark):
    """Copies of the published texts, without an appendix or with another holder in the clauses; a changed one is none."""
    full = dict(licences.licence_texts())
    stored = {name: (files(licences.__package__) / "licence_texts" / f"{name}.txt").read_text("utf-8")
              for name in ("Apache-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause")}
    assert set(stored) < set(full)
    bsd = (stored["BSD-3-Clause"].replace("the copyright holder nor the names of its", "Some Company nor the names of its")
           .replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "SOME COMPANY").replace("THE COPYRIGHT HOLDER OR CONTRIBUTORS", "SOME COMPANY"))
    assert bsd.lower().count("some company") == 3
    texts = [*stored.values(), f"Copyright (c) 2020, Some Company\nAll rights reserved.\n\n{bsd}",
             stored["Apache-2.0"].split("APPENDIX")[0], stored["MPL-2.0"].replace("non-exclusive", "exclusive")]
    got = licences.find_licences(table(spark, texts), licences.known_licences(spark)).orderBy("doc_id").collect()
    assert [r.whole for r in got] == [*stored, "BSD-3-Clause", "Apache-2.0", None]
