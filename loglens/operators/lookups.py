"""Small fixed lookups (service ports, HTTP status meanings) as DataFrames.

Lookups are joined after the big side has been aggregated, and Spark chooses
the join by the size that it measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.patterns import SERVICE_PORTS, STATUS_MEANINGS


def service_ports(spark: SparkSession) -> DataFrame:
    """``port int, service string`` from the built-in well-known port list."""
    return spark.createDataFrame(sorted(SERVICE_PORTS.items()), "port int, service string")


def status_meanings_table(spark: SparkSession) -> DataFrame:
    """``status_code int, meaning string`` for the five named HTTP codes."""
    return spark.createDataFrame(sorted(STATUS_MEANINGS.items()), "status_code int, meaning string")


def label_with(
    df: DataFrame, key_col: str, lookup: DataFrame, lookup_key: str, label_col: str, label_name: str, default: str
) -> DataFrame:
    """Left-join a label onto ``df`` by key, with ``default`` for unknown or NULL keys."""
    lk = lookup.select(F.col(lookup_key).alias("__lk"), F.col(label_col).alias("__label"))
    joined = df.join(lk, df[key_col] == F.col("__lk"), "left")
    return joined.withColumn(label_name, F.coalesce(F.col("__label"), F.lit(default))).drop("__lk", "__label")
