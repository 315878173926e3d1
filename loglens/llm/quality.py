"""Text quality without hand-made labels.

Several simple labellers vote on every document (good, bad or no opinion). Expectation-maximisation
over the counts of their vote patterns estimates how accurate each labeller is and how probable
"good" is for each pattern. Those posterior labels then train a linear scorer on hashed features,
which judges every document, also those on which the labellers disagree or stay silent.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.words import IS_SPACE, trigram_counts

FEATURE_BITS = 11
STAT_STEPS = 16
TRAINING_DOCUMENTS = 4000
FALSE_ALARMS = 0.005

#: Code points of scripts that put no spaces between words: Thai and Lao, Myanmar, Khmer, kana, ideographs.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x3FFFF))

_UPPER = slice(65, 91)
_LOWER = slice(97, 123)
_PLAIN_MARKS = np.frombuffer(b".,;:'\"-()?", dtype=np.uint8)
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[48:58] = _IS_WORD[_UPPER] = _IS_WORD[_LOWER] = _IS_WORD[128:] = True


@dataclass(frozen=True)
class Labeller:
    """Votes on one measurement: good up to ``good``, bad from ``bad`` on, silent between them and below ``least`` bytes."""

    name: str
    good: float
    bad: float
    least: int = 40


LABELLERS = (
    Labeller("symbols", 0.02, 0.08),
    Labeller("capitals", 0.12, 0.40),
    Labeller("repetition", 0.62, 0.74, 300),
    Labeller("marked_word_ends", 0.35, 0.60),
    Labeller("wordless_tokens", 0.03, 0.20),
    Labeller("word_length", 0.50, 0.80),
)


_WORD_LENGTH = LABELLERS[-1]


def _in_characters(text: bytes) -> tuple[bytes, int, bool]:
    """One byte for each character, how many aren't white space, and whether most need no spaces between words."""
    codes = np.frombuffer(text.decode("utf-8", "ignore").encode("utf-32-le"), dtype=np.uint32)
    solid = codes[codes > 32]
    unspaced = sum(int(((solid >= low) & (solid <= high)).sum()) for low, high in UNSPACED)
    return (codes ^ (codes >> 8)).astype(np.uint8).tobytes(), len(solid), 2 * unspaced > len(solid)


def measure(text: bytes) -> np.ndarray:
    """One number from 0 to 1 for each labeller, higher for worse text.

    Texts that are mostly not ASCII are measured in characters, as their letters take several similar
    bytes. Word length says nothing about scripts without spaces between words.
    """
    codes = np.frombuffer(text, dtype=np.uint8)
    seen = np.bincount(codes, minlength=256)
    spaces = int(seen[IS_SPACE].sum())
    solid = max(len(codes) - spaces, 1)
    upper, lower = int(seen[_UPPER].sum()), int(seen[_LOWER].sum())
    marks = int(seen[33:127].sum() - seen[48:58].sum()) - upper - lower
    odd = marks - int(seen[_PLAIN_MARKS].sum())
    space = IS_SPACE[codes]
    word = _IS_WORD[codes]
    ends = np.flatnonzero(~space & np.append(space[1:], True))
    tokens = max(len(ends), 1)
    filled = np.cumsum(word, dtype=np.int32)[ends]
    plain, length, unspaced = _in_characters(text) if 2 * int(seen[128:].sum()) > solid else (text, solid, False)
    wordless = int((filled[1:] == filled[:-1]).sum()) + int(len(filled) > 0 and filled[0] == 0)
    return np.array([
        odd / solid,
        upper / max(upper + lower, 1),
        1 - min(len(zlib.compress(plain, 1)) / max(len(plain), 1), 1),
        int((~word[ends]).sum()) / tokens,
        wordless / tokens,
        (_WORD_LENGTH.good + _WORD_LENGTH.bad) / 2 if unspaced else min(abs(np.log(max(length, 1) / tokens / 6.0)) / 2, 1),
    ])


def votes(text: bytes, stats: np.ndarray) -> str:
    """One letter per labeller: g (good), b (bad) or - (no opinion)."""
    return "".join("-" if len(text) < x.least else "g" if v <= x.good else "b" if v >= x.bad else "-"
                   for x, v in zip(LABELLERS, stats, strict=True))


def features(text: bytes, stats: np.ndarray) -> np.ndarray:
    """Hashed features: byte trigrams scaled to length one, then one flag per step of every measurement."""
    grams = np.sqrt(trigram_counts(np.frombuffer(text, dtype=np.uint8), FEATURE_BITS)).astype(np.float32)
    grams /= max(float(np.sqrt((grams * grams).sum())), 1.0)
    flags = np.zeros((len(LABELLERS), STAT_STEPS), dtype=np.float32)
    if text:
        flags[np.arange(len(LABELLERS)), np.minimum((stats * STAT_STEPS).astype(int), STAT_STEPS - 1)] = 0.5
        flags[[len(text) < x.least for x in LABELLERS]] = 0
    return np.concatenate([grams, flags.ravel()])


def _texts(column: pa.Array) -> list[bytes]:
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def vote_patterns(text: Column) -> Column:
    """The labellers' votes on a text column, one letter each."""

    @F.arrow_udf("string")
    def vote(column: pa.Array) -> pa.Array:
        return pa.array([votes(x, measure(x)) for x in _texts(column)], pa.string())

    return vote(text)


def estimate_posteriors(patterns: dict[str, int], rounds: int = 200) -> tuple[dict[str, float], np.ndarray]:
    """Expectation-maximisation over vote pattern counts.

    Bad text comes in kinds, so the hidden classes are "good" and one kind of bad for each labeller,
    of which this labeller finds at least nine tenths; overlapping labellers end up sharing kinds.
    Labellers are built to blame hardly any good text, so no more than ``FALSE_ALARMS`` of it is
    explained that way. Silent labellers carry no evidence. Returns the probability of "good" for each pattern, and each
    labeller's estimated chance of a right vote on (good, bad) documents.
    """
    keys = sorted(patterns)
    count = np.array([patterns[k] for k in keys], dtype=float)
    good = np.array([[c == "g" for c in k] for k in keys], dtype=float).reshape(len(keys), -1)
    bad = np.array([[c == "b" for c in k] for k in keys], dtype=float).reshape(len(keys), -1)
    kinds = good.shape[1]
    blames = np.vstack([np.full(kinds, 0.005), np.full((kinds, kinds), 0.1) + 0.8 * np.eye(kinds)])
    share = np.append(0.8, np.full(kinds, 0.2 / kinds))
    for _ in range(rounds):
        fit = np.log(share) + bad @ np.log(blames).T + good @ np.log(1 - blames).T
        belief = np.exp(fit - fit.max(axis=1, keepdims=True))
        belief /= belief.sum(axis=1, keepdims=True)
        mass = belief.T * count
        blames = (mass @ bad + 0.01) / (mass @ (good + bad) + 1)
        own = np.arange(kinds)
        blames[0] = np.minimum(blames[0], FALSE_ALARMS)
        blames[own + 1, own] = np.maximum(blames[own + 1, own], 0.9)
        share = (mass.sum(axis=1) + 0.01) / (count.sum() + 0.01 * (kinds + 1))
    faulty = mass[1:].sum(axis=0)
    right = np.stack([1 - blames[0], (faulty @ bad + 0.01) / (faulty @ (good + bad) + 0.02)])
    return dict(zip(keys, belief[:, 0].tolist(), strict=True)), right


@dataclass(frozen=True)
class QualityModel:
    """Linear scorer on hashed features; ``score`` gives a column from 0 (bad) to 1 (good)."""

    weights: np.ndarray
    bias: float
    accuracies: np.ndarray

    def judge(self, text: Column) -> Column:
        """``struct<score, votes>`` of a text column; null and blank texts score 0."""
        weights, bias = self.weights, self.bias

        @F.arrow_udf("struct<score double, votes string>")
        def judged(column: pa.Array) -> pa.Array:
            scores, said = [], []
            for x in _texts(column):
                stats = measure(x)
                said.append(votes(x, stats))
                scores.append(float(1 / (1 + np.exp(-(features(x, stats) @ weights) - bias))) if x.strip() else 0.0)
            return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(said, pa.string())], ["score", "votes"])

        return judged(text)


def train(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learn labeller accuracies from all documents and the scorer from at most ``training_documents`` of them.

    The training documents are those with the smallest hashes of ``doc_id`` and text; without documents the
    model scores everything 0.5.
    """
    rows = docs.groupBy(vote_patterns(F.col("text")).alias("pattern")).count().collect()  # at most 3 ** 6 patterns
    patterns = {r["pattern"]: r["count"] for r in rows}
    size = len(LABELLERS) * STAT_STEPS + (1 << FEATURE_BITS)
    if not patterns:
        return QualityModel(np.zeros(size, dtype=np.float32), 0.0, np.full((2, len(LABELLERS)), 0.5))
    posterior, right = estimate_posteriors(patterns)

    @F.arrow_udf("struct<pattern string, features binary>")
    def examples(column: pa.Array) -> pa.Array:
        made = []
        for x in _texts(column):
            stats = measure(x)
            made.append({"pattern": votes(x, stats), "features": features(x, stats).astype(np.float16).tobytes()})
        return pa.array(made, pa.struct([("pattern", pa.string()), ("features", pa.binary())]))

    steps = 1 << 30
    share = min(steps, -(-steps * 5 * training_documents // (4 * sum(patterns.values()))))  # a quarter more than needed, as hashes vary
    rank = F.pmod(F.xxhash64("doc_id", "text"), F.lit(steps))
    picked = docs.where(rank < share).select(rank.alias("rank"), examples(F.col("text")).alias("x"))
    sample = picked.orderBy("rank").limit(training_documents).select("x.*").collect()
    if not sample:
        return QualityModel(np.zeros(size, dtype=np.float32), 0.0, right)
    x = np.stack([np.frombuffer(r["features"], dtype=np.float16) for r in sample]).astype(np.float32)
    y = np.array([posterior.get(r["pattern"], 0.5) for r in sample], dtype=np.float32)
    weights, bias = _fit(x, y)
    return QualityModel(weights, bias, right)


def _fit(x: np.ndarray, y: np.ndarray, rounds: int = 300, rate: float = 4.0, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by full gradient steps with momentum."""
    weights, bias = np.zeros(x.shape[1], dtype=np.float32), 0.0
    pace, lift = np.zeros_like(weights), 0.0
    for _ in range(rounds):
        gap = 1 / (1 + np.exp(-(x @ weights) - bias)) - y
        pace = 0.9 * pace - rate * 0.1 * (x.T @ gap / len(y) + decay * weights)
        lift = 0.9 * lift - rate * 0.1 * float(gap.mean())
        weights, bias = weights + pace, bias + lift
    return weights.astype(np.float32), bias


def score_quality(docs: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """Quality of every document: ``doc_id, score, keep, votes``.

    Null, empty and blank texts score 0 and are not kept. Repeated rows are scored each; other
    columns of ``docs`` play no part.
    """
    judged = docs.select("doc_id", train(docs).judge(F.col("text")).alias("x"))
    return judged.select("doc_id", "x.score", (F.col("x.score") >= keep_from).alias("keep"), "x.votes")


def good_documents(docs: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """The documents that score at least ``keep_from``, with all their columns."""
    return docs.where(train(docs).judge(F.col("text"))["score"] >= keep_from)
