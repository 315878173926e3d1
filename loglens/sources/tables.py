"""Readers for the collected log tables.

A data set is a folder of Parquet tables, one per source:

* ``auth_lines``, ``firewall_lines``, ``web_lines``: ``line_id bigint,
  source_file string, value string``, one row per collected text line;
* ``log_messages``: ``topic, partition_id, msg_offset, arrived_at, value``,
  one row per message read from the live event topics;
* ``port_services``: ``port int, service string``, a small lookup.

Readers apply fixed schemas, so nothing is inferred, and return lazy
DataFrames: column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "line_id bigint, source_file string, value string"
MESSAGE_SCHEMA = "topic string, partition_id int, msg_offset bigint, arrived_at timestamp, value string"
PORT_SCHEMA = "port int, service string"

LINE_TABLES = {"auth": "auth_lines", "firewall": "firewall_lines", "web": "web_lines"}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in data set folder ``base`` (``<base>/<name>.parquet`` or ``<base>/<name>``)."""
    candidate = os.path.join(base, f"{name}.parquet")
    if "://" in base or os.path.exists(candidate):
        return candidate
    return os.path.join(base, name)


def read_lines(spark: SparkSession, base: str, family: str) -> DataFrame:
    """Raw line table of a family (``auth``, ``firewall`` or ``web``)."""
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(base, LINE_TABLES[family]))


def read_lines_with_position(spark: SparkSession, base: str, family: str) -> DataFrame:
    """Raw lines plus ``row_file, row_index``: the row's file and position in it.

    Repeated rows share their text and line number but not their position, so
    the pair tells copies apart without any shuffle.
    """
    df = spark.read.schema(LINE_SCHEMA).parquet(table_path(base, LINE_TABLES[family]))
    return df.select(
        "line_id", "source_file", "value",
        F.col("_metadata.file_path").alias("row_file"),
        F.col("_metadata.row_index").alias("row_index"),
    )


def read_messages(spark: SparkSession, base: str) -> DataFrame:
    """The event-topic message table."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(base, "log_messages"))


def read_port_services(spark: SparkSession, base: str) -> DataFrame:
    """The well-known port lookup."""
    return spark.read.schema(PORT_SCHEMA).parquet(table_path(base, "port_services"))
