"""Language identification with error-correcting codes.

Every language gets a codeword, and one classifier for each bit tells from hashed byte trigrams
whether the bit is set. The language whose codeword fits the classifiers' answers with the least loss
wins, with each classifier weighted by how often it was right on training documents. A few wrong bits
thus don't change the language; two codewords that fit about equally well make a text ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.words import trigram_counts

BUCKET_BITS = 13
#: Up to this many languages every possible split is a bit; beyond, random splits are.
ALL_SPLITS = 7
RANDOM_SPLITS = 63
#: Codewords of up to 200 languages differ in at least this many bits.
LEAST_DISTANCE = 12
#: About how many training documents weigh the classifiers.
WEIGHING_DOCUMENTS = 20_000
UNKNOWN = "und"

_LETTERS = np.full(256, 32, dtype=np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def letter_trigrams(text: bytes) -> np.ndarray:
    """Hashed trigram counts of a text's letters, with everything between words as one space."""
    codes = _LETTERS[np.frombuffer(b" " + text + b" ", dtype=np.uint8)]
    gap = codes == 32
    gap[1:] &= gap[:-1]
    gap[0] = False
    return trigram_counts(codes[~gap], BUCKET_BITS)


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 for each language; no column is constant, a repeat or the reverse of another."""
    if languages <= ALL_SPLITS:
        columns = [c for c in product((1, -1), repeat=languages) if c[0] == 1 and -1 in c]
        return np.array(columns, dtype=np.float64).reshape(-1, languages).T
    best, least = None, -1
    for seed in range(20):
        drawn = np.random.default_rng([languages, seed]).choice((-1.0, 1.0), size=(languages, 2 * RANDOM_SPLITS))
        drawn *= drawn[0]
        _, first = np.unique(drawn, axis=1, return_index=True)
        drawn = drawn[:, np.sort(first)]  # in the order drawn: sorted columns are alike in their first rows
        codes = drawn[:, np.abs(drawn.mean(axis=0)) < 1][:, :RANDOM_SPLITS]
        distance = (codes.shape[1] - (codes @ codes.T - 2 * codes.shape[1] * np.eye(languages)).max()) / 2
        if distance > least:
            best, least = codes, distance
        if least >= LEAST_DISTANCE:
            break
    return best


@dataclass(frozen=True)
class LanguageModel:
    """Codewords, one weight column for each bit and how much each bit counts."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def answers(self, text: bytes) -> np.ndarray:
        """The bit classifiers' answers: above 0 for a set bit, further out the surer they are."""
        counts = letter_trigrams(text)
        some = np.flatnonzero(counts)
        return np.clip(counts[some] @ self.weights[some], -30, 30)

    def decode(self, answers: np.ndarray) -> tuple[int, float, bool]:
        """Number of the nearest codeword's language, its share of the fit, and whether another is about as near."""
        loss = np.log1p(np.exp(-self.codes * answers)) @ self.trust
        fit = np.exp(loss.min() - loss)
        order = np.argsort(-fit, kind="stable")
        share = fit / fit.sum()
        return int(order[0]), float(share[order[0]]), len(order) > 1 and bool(share[order[1]] > share[order[0]] / 3)


def _texts(column: pa.Array) -> list[bytes]:
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from the ``text`` and non-null ``lang`` of all given rows."""

    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), _texts(batch["text"]), strict=True):
                seen = letter_trigrams(text)
                total[lang] = total[lang] + seen if lang in total else seen
        for lang, seen in total.items():
            some = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(some.astype(np.int32)), pa.array(seen[some])], ["lang", "bucket", "n"])

    rows = labelled.where("lang IS NOT NULL").select("lang", "text")
    counted = rows.mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    seen = counted.toPandas()  # languages times buckets
    languages = sorted(seen["lang"].unique())
    table = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    table[np.searchsorted(languages, seen["lang"]) if len(seen) else [], seen["bucket"].to_numpy(dtype=int)] += seen["n"].to_numpy(dtype=float)
    shares = table / table.sum(axis=1, keepdims=True)
    codes = codewords(len(languages)) if len(languages) > 1 else np.ones((len(languages), 0))
    weights = np.stack([np.log(shares[bit > 0].mean(axis=0) / shares[bit < 0].mean(axis=0)) for bit in codes.T], axis=1) if codes.size else np.zeros((1 << BUCKET_BITS, 0))
    model = LanguageModel(languages, codes, weights, np.ones(codes.shape[1]) / max(codes.shape[1], 1))
    return _weighed(model, rows, int(seen["n"].sum())) if codes.size else model


def _weighed(model: LanguageModel, rows: DataFrame, trigrams: int) -> LanguageModel:
    """The model with each bit trusted by how much better than chance it does on training documents."""
    number = {lang: i for i, lang in enumerate(model.languages)}

    def check(batches):
        for batch in batches:
            right = np.zeros(model.codes.shape[1], dtype=np.int64)
            for lang, text in zip(batch["lang"].to_pylist(), _texts(batch["text"]), strict=True):
                right += model.answers(text) * model.codes[number[lang]] > 0
            yield pa.RecordBatch.from_arrays([pa.array(range(len(right)), pa.int32()), pa.array(right), pa.array([batch.num_rows] * len(right))], ["bit", "hits", "n"])

    steps = 1 << 30
    share = min(steps, -(-steps * WEIGHING_DOCUMENTS // max(rows.count(), 1)))
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(steps)) < share)
    found = picked.mapInArrow(check, "bit int, hits bigint, n bigint").groupBy("bit").agg(F.sum("hits").alias("hits"), F.sum("n").alias("n")).collect()
    trust = np.full(model.codes.shape[1], 0.5)
    for r in found:
        trust[r["bit"]] = max(2 * (r["hits"] + 1) / (r["n"] + 2) - 1, 0.01)
    return LanguageModel(model.languages, model.codes, model.weights, trust / trust.sum())


def identify(text: Column, model: LanguageModel) -> Column:
    """``struct<lang, score, ambiguous>`` of a text column; ``und`` and 0 for null texts and those without a letter."""

    @F.arrow_udf("struct<lang string, score double, ambiguous boolean>")
    def identified(column: pa.Array) -> pa.Array:
        found = [model.decode(model.answers(x)) for x in _texts(column)]
        return pa.StructArray.from_arrays(
            [pa.array([model.languages[i] for i, _, _ in found], pa.string()), pa.array([s for _, s, _ in found], pa.float64()),
             pa.array([a for _, _, a in found], pa.bool_())], ["lang", "score", "ambiguous"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False)), identified(text)).otherwise(unknown)


def languages_of(docs: DataFrame, held_out_every: int = 5) -> DataFrame:
    """The language of every document: ``doc_id, held_out, lang_pred, score, ambiguous``.

    Documents whose id has a checksum divisible by ``held_out_every`` are held out of training, as are
    those without an id or a language. A prediction depends on the text alone.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % held_out_every == 0, F.lit(False))
    model = train(docs.where(F.col("doc_id").isNotNull() & ~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("x"))
    return found.select("doc_id", "held_out", F.col("x.lang").alias("lang_pred"), "x.score", "x.ambiguous")
