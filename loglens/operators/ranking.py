"""Ranking, top-k and share-of-total helpers.

Rankings are total orders: count descending, then key ascending, so ties
are broken the same way on every run and every engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.columns import pct


def count_by(df: DataFrame, key: str, count_name: str) -> DataFrame:
    """``key, <count_name>``: rows per key, repeats counted, ranked.

    Spark plans this as a partial (map-side) count followed by a final count
    after the shuffle, so a hot key costs one partial row per task.
    """
    return ranked(df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name)), count_name, key)


def ranked(df: DataFrame, by: str, key: str | list[str]) -> DataFrame:
    """Order by ``by`` descending, then the key column(s) ascending (NULLs last)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(F.col(by).desc(), *[F.col(k).asc_nulls_last() for k in keys])


def top_k(df: DataFrame, by: str, key: str | list[str], k: int) -> DataFrame:
    """The k first rows of :func:`ranked`; planned as a bounded top-k, not a full sort."""
    return ranked(df, by, key).limit(k)


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """A few rows for display; arbitrary unless ``order_by`` is given."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def share_of_total(counts: DataFrame, count_col: str = "count") -> DataFrame:
    """Adds ``pct`` (100 * count / sum of counts) and ``is_max`` (tied largest rows marked).

    The total and maximum are computed as one global aggregate whose single
    row is joined back by broadcast, so the counts themselves are never pulled
    into one partition.
    """
    totals = counts.agg(F.sum(count_col).alias("__total"), F.max(count_col).alias("__max"))
    return (
        counts.crossJoin(F.broadcast(totals))
        .withColumn("pct", pct(F.col(count_col), F.col("__total")))
        .withColumn("is_max", F.coalesce(F.col(count_col) == F.col("__max"), F.lit(False)))
        .drop("__total", "__max")
    )


def first_key(counts: DataFrame, by: str, key: str) -> DataFrame:
    """One row holding the top key (largest ``by``, ties to the smallest key); NULL when empty."""
    return counts.agg(F.min_by(F.col(key), F.struct((-F.col(by)).alias("n"), F.col(key).alias("k"))).alias(key))


def rank_within(df: DataFrame, group: str, by: str, key: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Top k rows per group with a 1-based rank, ties by key ascending."""
    w = Window.partitionBy(group).orderBy(F.col(by).desc(), F.col(key).asc_nulls_last())
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)
