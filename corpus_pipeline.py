"""Clean and tokenise a document table: quality, near copies, benchmark passages, secrets, tokens.

Each stage reads what its predecessor kept as a written Parquet table, so a run can lose executors at
any time and a stage can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.llm import benchmark_overlap, byte_bpe, near_copies, quality, secrets
from loglens.llm.components import saved
from loglens.llm.queries import rank_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.without_near_copies(spark, docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return benchmark_overlap.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets within the texts; every document stays."""
    return secrets.without_secrets(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as token ids."""
    return byte_bpe.tokenised(spark, docs, rank_path())


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_copy),
    ("benchmark passages", drop_benchmark),
    ("secrets", mask_secrets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table of a folder; the result has one row per kept document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
