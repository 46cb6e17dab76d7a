"""Toxicity: a bidirectional gated recurrent network with attention pooling, read over overlapping windows.

The network sees each word as a few numbers: how strongly the word itself, and the
groups of five characters in it, speak for either label in the labelled sample.
The character groups let it judge misspelt words that the sample doesn't have. A
document is as toxic as its worst window, and a window starts at every word. Training
and scoring are numpy; in scoring, thousands of stretches advance together, one word at a time.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.near import WIDTH, shingle_set, signature
from ledgerflow.llm.rows import documents, small_batches
from ledgerflow.llm.words import plain_words

SAMPLE_DOCUMENTS = 3000  # labelled documents the network may be trained on
WINDOW, STRIDE = 24, 16  # words in a window; from one window to the next in training
HIDDEN, FEATURES = 6, 5
THRESHOLD = 0.3
PRIOR = 4  # added to the variance of a count: what a few texts say weighs little
DECAY = 0.02  # of the weights, for each unit of the learning rate
STEPS, BATCH, RATE = 500, 128, 0.01
_AT_ONCE = 4096  # stretches of two windows' length scored together
_TEXTS = 1000  # texts cut into windows together; bounds a task's memory


def _grams(word: str) -> list[str]:
    padded = f"<{word}>"
    return [padded[i:i + 5] for i in range(max(1, len(padded) - 4))]


@dataclass(eq=False)
class Network:
    """The weights, with the number of toxic texts and of all texts that hold each word and character group."""

    words: dict[str, tuple[int, int]]
    grams: dict[str, tuple[int, int]]
    share: float  # of toxic texts
    weights: dict[str, np.ndarray]

    def evidence(self, counts: dict[str, tuple[int, int]], key: str, own: int | None = None) -> float:
        """How far the number of toxic texts is from the expected one, in damped standard deviations.

        ``own`` is the label of a text to leave out: in training, a word that no other text has must say nothing.
        """
        toxic, n = counts.get(key, (0, 0))
        if own is not None:
            toxic, n = toxic - own, n - 1
        z = (toxic - n * self.share) / math.sqrt(n * self.share * (1 - self.share) + PRIOR)
        return math.copysign(math.log1p(abs(z)), z)

    def __post_init__(self) -> None:
        self.of_word = {key: self.evidence(self.words, key) for key in self.words}
        self.of_gram = {key: self.evidence(self.grams, key) for key in self.grams}

    def features(self, word: str, own: int | None = None) -> tuple[float, ...]:
        """The word's own evidence, how common it is, its character groups' strongest and mean evidence, and 1."""
        if own is None:
            grams = [self.of_gram.get(g, 0.0) for g in _grams(word)]
        else:
            grams = [self.evidence(self.grams, g, own) for g in _grams(word)]
        return (self.of_word.get(word, 0.0) if own is None else self.evidence(self.words, word, own), math.log1p(self.words.get(word, (0, 0))[1] - (own is not None)) / 4,
                max(grams), sum(grams) / len(grams), 1.0)


def windows(n_words: int) -> list[int]:
    """First words of the windows that cover a text; the last one ends with it."""
    return [*range(0, max(1, n_words - WINDOW), STRIDE), max(0, n_words - WINDOW)] if n_words > WINDOW else [0]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(inputs: np.ndarray, mask: np.ndarray, recurrent: np.ndarray, keep: list | None) -> np.ndarray:
    """States of one direction; inputs (word, window, 3 * HIDDEN) hold update, reset and candidate parts."""
    state = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    states = np.empty((*inputs.shape[:2], HIDDEN), np.float32)
    for t, x in enumerate(inputs):
        part = state @ recurrent
        gates = _sigmoid(x[:, :2 * HIDDEN] + part[:, :2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        candidate = np.tanh(x[:, 2 * HIDDEN:] + reset * part[:, 2 * HIDDEN:])
        share = (1 - update) * mask[t][:, None]
        if keep is not None:
            keep.append((state, part[:, 2 * HIDDEN:], update, reset, candidate))
        state = state + share * (candidate - state)
        states[t] = state
    return states


def _pool(states: np.ndarray, mask: np.ndarray, weights: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention over the words of each window: (probability, attention, pooled state)."""
    focus = np.where(mask > 0, states @ weights["focus"], -1e9)
    attention = np.exp(focus - focus.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention[:, :, None] * states).sum(axis=0)
    return _sigmoid(pooled @ weights["out"] + weights["bias"]), attention, pooled


def _score(ahead: np.ndarray, behind: np.ndarray, mask: np.ndarray, weights: dict[str, np.ndarray],
           keep: list | None = None) -> np.ndarray:
    """Probability of each window from the gate inputs of both directions; ``behind`` runs backwards.

    ``keep`` takes what the gradients need: the steps of either direction, states, attention and pooled state.
    """
    ways = (None, None) if keep is None else ([], [])
    states = np.concatenate([_read(ahead, mask, weights["back0"], ways[0]),
                             _read(behind, mask[::-1], weights["back1"], ways[1])[::-1]], axis=2)
    score, attention, pooled = _pool(states, mask, weights)
    if keep is not None:
        keep += [ways, states, attention, pooled]
    return score


def _worst(ahead: np.ndarray, behind: np.ndarray, mask: np.ndarray, weights: dict[str, np.ndarray]) -> np.ndarray:
    """Highest probability of all windows in each stretch, from the gate inputs of both directions.

    ``behind`` runs backwards. The network reads a stretch once. Attention over a window is a
    weighted mean, so running sums of the weights and the weighted states give every window's.
    """
    states = np.concatenate([_read(ahead, mask, weights["back0"], None),
                             _read(behind, mask[::-1], weights["back1"], None)[::-1]], axis=2)
    focus = states @ weights["focus"]
    share = np.exp((focus - focus.max(axis=0)).astype(np.float64)) * mask
    sums = np.concatenate([states * share[:, :, None], share[:, :, None]], axis=2).cumsum(axis=0)
    inside = sums[WINDOW - 1:].copy()
    inside[1:] -= sums[:-WINDOW]
    score = _sigmoid(inside[:, :, :-1] @ weights["out"] / np.maximum(inside[:, :, -1], 1e-12) + weights["bias"])
    whole = mask[WINDOW - 1:] > 0  # windows that end within the text, and the first one of a short text
    whole[0] = True
    return np.where(whole, score, 0).max(axis=0)


def _step(inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray, weights: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy over a batch of windows (word, window, FEATURES), by backpropagation."""
    kept: list = []
    score = _score(inputs @ weights["in0"], inputs[::-1] @ weights["in1"], mask, weights, kept)
    ways, states, attention, pooled = kept
    error = (score - labels) / len(labels)
    to_pooled = error[:, None] * weights["out"]
    to_attention = (to_pooled * states).sum(axis=2)
    to_focus = attention * (to_attention - (attention * to_attention).sum(axis=0))
    to_states = attention[:, :, None] * to_pooled + to_focus[:, :, None] * weights["focus"]
    slope = {"out": error @ pooled, "bias": error.sum(keepdims=True), "focus": (to_focus[:, :, None] * states).sum(axis=(0, 1))}
    for way in (0, 1):
        order = slice(None, None, -1) if way else slice(None)
        x, m = inputs[order], mask[order]
        grad_states = to_states[order][:, :, way * HIDDEN:(way + 1) * HIDDEN]
        recurrent = weights[f"back{way}"]
        slope[f"in{way}"], slope[f"back{way}"] = np.zeros_like(weights[f"in{way}"]), np.zeros_like(recurrent)
        carry = np.zeros_like(grad_states[0])
        for t in range(len(x) - 1, -1, -1):
            state, part, update, reset, candidate = ways[way][t]
            carry = carry + grad_states[t]
            moved = carry * m[t][:, None]
            to_candidate = moved * (1 - update) * (1 - candidate ** 2)
            to_update = -moved * (candidate - state) * update * (1 - update)
            to_reset = to_candidate * part * reset * (1 - reset)
            into = np.concatenate([to_update, to_reset, to_candidate], axis=1)
            onto = np.concatenate([to_update, to_reset, to_candidate * reset], axis=1)
            slope[f"in{way}"] += x[t].T @ into
            slope[f"back{way}"] += state.T @ onto
            carry = carry - moved * (1 - update) + onto @ recurrent.T
    return slope


def _distinct(texts: list[str]) -> list[int]:
    """Indexes of the texts, without those that are near copies of an earlier one."""
    seen, kept = set(), []
    for i, text in enumerate(texts):
        shingles = shingle_set(text, 3)
        if len(shingles):
            code = signature(shingles)
            chunk = 2 * WIDTH  # two bytes a place
            keys = {(start, code[start:start + chunk]) for start in range(0, len(code), chunk)}
            if not keys & seen:
                kept.append(i)
            seen |= keys
    return kept


def train(texts: list[str], labels: list[int]) -> Network | None:
    """Fit the network; none without examples of both labels.

    Of near copies only one teaches, or their rare words would seem to mark their label.
    A toxic text teaches by the window whose two most telling words say most, other
    texts by their two windows of that kind and one at random.
    """
    kept = [i for i in _distinct(texts) if plain_words(texts[i])]
    parts, labels = [plain_words(texts[i]) for i in kept], [labels[i] for i in kept]
    share = sum(labels) / max(1, len(labels))
    if not 0 < share < 1:
        return None
    words, grams = Counter(), Counter()
    for text, label in zip(parts, labels):
        distinct = set(text)
        words.update((key, kind) for key in distinct for kind in range(label + 1))
        grams.update((key, kind) for key in {g for word in distinct for g in _grams(word)} for kind in range(label + 1))
    rng = np.random.default_rng(3)
    shapes = {"in0": (FEATURES, 3 * HIDDEN), "in1": (FEATURES, 3 * HIDDEN), "back0": (HIDDEN, 3 * HIDDEN),
              "back1": (HIDDEN, 3 * HIDDEN), "focus": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
    weights = {name: (rng.standard_normal(shape) * 0.3).astype(np.float32) for name, shape in shapes.items()}
    network = Network(*({key: (found[key, 1], n) for (key, kind), n in found.items() if not kind}
                        for found in (words, grams)), share, weights)
    chosen: tuple[list, list] = ([], [])
    for text, label in zip(parts, labels):
        seen = {word: network.features(word, label) for word in set(text)}
        inputs, mask = _windowed([seen[word] for word in text])
        telling = np.sort(np.maximum(inputs[:, :, 0], inputs[:, :, 2]), axis=0)[-2:].sum(axis=0)
        ranked = np.argsort(-telling, kind="stable")
        for i in ranked[:1] if label else {*ranked[:2], rng.integers(len(ranked))}:
            chosen[label].append((inputs[:, i], mask[:, i]))
    moments = {name: (np.zeros(shape, np.float32), np.zeros(shape, np.float32)) for name, shape in shapes.items()}
    for step in range(STEPS):
        picked = [(*group[i], label) for label, (group, n) in enumerate(zip(chosen, (BATCH * 15 // 16, BATCH // 16)))
                  for i in rng.integers(len(group), size=n)]
        inputs, mask = (np.stack([x[k] for x in picked], axis=1) for k in (0, 1))
        for name, grad in _step(inputs, mask, np.array([x[2] for x in picked], np.float32), weights).items():
            mean, square = moments[name]
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad ** 2 - square)
            weights[name] -= RATE * DECAY * weights[name] + RATE * (mean / (1 - 0.9 ** (step + 1))) / (np.sqrt(square / (1 - 0.99 ** (step + 1))) + 1e-6)
    return network


def _windowed(features: list[tuple[float, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of one text as (word, window, FEATURES), and which places hold a word."""
    at = np.arange(WINDOW)[:, None] + np.array(windows(len(features)))
    mask = (at < len(features)).astype(np.float32)
    return np.array(features, np.float32)[np.minimum(at, len(features) - 1)] * mask[:, :, None], mask


class Scorer(dict):
    """Scores texts; holds the numbers of each word met so far, as a row of ``inputs``."""

    def __init__(self, network: Network):
        super().__init__()
        self.network, self.new = network, []
        self.inputs = np.zeros((1, FEATURES), np.float32)  # row 0 stands for no word

    def __missing__(self, word: str) -> int:
        self.new.append(self.network.features(word))
        row = self[word] = len(self.inputs) + len(self.new) - 1
        return row

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The worst window's probability for each text; a text without words scores 0."""
        if len(self) > 200_000:
            self.clear()
            self.inputs = self.inputs[:1]
        rows, owner = [], []
        for i, text in enumerate(texts):
            ids = np.fromiter(map(self.__getitem__, plain_words(text)), np.int32)
            if len(ids):
                starts = np.arange(0, max(1, len(ids) - WINDOW + 1), WINDOW)
                at = starts[:, None] + np.arange(2 * WINDOW)
                rows.append(np.where(at < len(ids), ids[np.minimum(at, len(ids) - 1)], 0))
                owner.append(np.full(len(starts), i))
        if self.new:
            self.inputs = np.concatenate([self.inputs, np.array(self.new, np.float32)])
            self.new = []
        worst = np.zeros(len(texts), np.float32)
        if rows:
            grid, owner, weights = np.concatenate(rows).T, np.concatenate(owner), self.network.weights
            ahead, behind = self.inputs @ weights["in0"], self.inputs @ weights["in1"]
            for start in range(0, grid.shape[1], _AT_ONCE):
                part = grid[:, start:start + _AT_ONCE]
                mask = (part > 0).astype(np.float32)
                np.maximum.at(worst, owner[start:start + _AT_ONCE],
                              _worst(ahead[part], behind[part[::-1]], mask, weights))
        return np.clip(worst, 0, 1)


@lru_cache(maxsize=1)
def _scorer(network: Network) -> Scorer:
    return Scorer(network)


def toxicity_score(text: Column, network: Network | None, spark: SparkSession) -> Column:
    """Score of a text column, 0 to 1; 0 for texts without words, and everywhere if there was nothing to learn from."""
    if network is None:
        return F.lit(0.0)
    small_batches(spark)
    shared = spark.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scorer = _scorer(shared.value)
        parts = [scorer.scores(list(texts[i:i + _TEXTS])) for i in range(0, len(texts), _TEXTS)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")
    return score(text)


def held_out(doc_id: Column) -> Column:
    """Documents never learned from: those whose id, as text, has CRC-32 remainder 2 by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> Network | None:
    """Train on up to ``SAMPLE_DOCUMENTS`` labelled documents that aren't held out, first in the order of a hash."""
    usable = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = (usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter("text is not null")
            .dropDuplicates(["doc_id"]).orderBy("doc_id").collect())
    return train([row["text"] for row in rows], [int(row["toxic"] == 1) for row in rows])


def toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``docs``.

    ``predicted`` is 1 from a score of 0.3. Null and empty texts score 0, repeated
    rows give repeated results, and an empty table gives none. ``labels`` needs
    ``doc_id`` and ``toxic``.
    """
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity_score(F.col("text"), fit(docs, labels), docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxic_documents_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents."""
    return toxic_documents(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
