"""Streaming sources for event messages and raw log lines.

Messages have the columns ``topic, partition_id, msg_offset, arrived_at,
value``, whether they come from Kafka or from replayed files; everything
downstream depends only on those columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.tables import LINE_SCHEMA, MESSAGE_SCHEMA

DEFAULT_TOPICS = ("secmon.auth", "secmon.firewall", "secmon.web")


def file_stream_path(path: str) -> str:
    """A path the file stream source accepts: a single local file becomes a one-file glob."""
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, f"[{name[0]}]{name[1:]}")
    return path


def read_message_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay message files (Parquet, message schema) as a stream, oldest files first."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(file_stream_path(path))


def read_kafka_messages(spark: SparkSession, bootstrap_servers: str, topics=DEFAULT_TOPICS,
                        starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the event topics; a new checkpoint starts from ``starting_offsets``.

    The stream fails if messages that it hasn't read yet are already gone from the broker.

    Needs the Spark Kafka connector on the class path.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        "topic",
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("value"),
    )


def read_line_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay raw line files (Parquet, line schema) as a stream."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(file_stream_path(path))
