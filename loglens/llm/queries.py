"""The corpus operators over a folder of corpus tables, each a function of ``(spark, base)``."""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession

from loglens.llm import (benchmark_overlap, byte_bpe, class_lm, fingerprints, hard_negatives, language, licenses, near_copies,
                         personal_data, quality, secrets, vectors, whitening)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SURROGATE_KEY_SETTING = "spark.loglens.surrogateKey"


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def rank_path() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return "file://" + os.path.join(os.path.abspath(os.environ["TOKENIZER_DIR"]), RANK_FILE)


def secret_scan(spark: SparkSession, base: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    return secrets.secret_digest(_table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    return language.languages_of(_table(spark, base, "documents"))


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of every document's token ids and their decoded bytes."""
    return byte_bpe.token_digests(spark, _table(spark, base, "documents"), rank_path())


def linked_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate links of every embedding."""
    return vectors.linked_vectors(spark, _table(spark, base, "embeddings"))


def near_copy_classes(spark: SparkSession, base: str) -> DataFrame:
    """The near-copy class of every document."""
    return near_copies.near_copy_classes(spark, _table(spark, base, "documents"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in documents."""
    return benchmark_overlap.benchmark_leaks(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def documents_with_surrogates(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its personal data replaced, under the key in the session's settings.

    Without that setting the key is drawn at random, so surrogates differ from run to run.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, None) or token_hex(32)
    return personal_data.with_surrogates(spark, _table(spark, base, "documents"), key)


def license_scan(spark: SparkSession, base: str) -> DataFrame:
    """Licence phrases and statements in every document."""
    return licenses.scan_licenses(_table(spark, base, "documents"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document and whether to keep it."""
    return quality.score_quality(_table(spark, base, "documents"))


def text_scores(spark: SparkSession, base: str) -> DataFrame:
    """Language-model log-probabilities of every document, learned from six sevenths of them."""
    return class_lm.score_texts(spark, _table(spark, base, "documents"))


def mined_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives for a fiftieth of the embeddings, sought among all of them."""
    return hard_negatives.hard_negatives(spark, _table(spark, base, "embeddings"))


def whitened_components(spark: SparkSession, base: str) -> DataFrame:
    """The strongest whitened components of every embedding."""
    return whitening.whitened_vectors(spark, _table(spark, base, "embeddings"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document and an edited version, and their likeness."""
    return fingerprints.version_fingerprints(spark, _table(spark, base, "documents"))
