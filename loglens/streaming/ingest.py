"""Continuous ingestion of raw SSH lines into a typed login table and a quarantine.

One exactly-once file-sink query parses every line once and writes both
outcomes into one sink, partitioned by ``kind`` (``logins`` or
``quarantine``) and then by ``event_date`` (lines without a valid date land
in the default partition).  The sink's commit log makes the output
exactly-once: a stop and restart neither loses nor repeats rows, and the
table and the quarantine together account for every input row once.
Readers go through the sink folder so that only committed files are seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.parse import AUTH_COLUMNS, parse_auth

QUARANTINE_COLUMNS = ("line_id", "source_file", "value")
SINK_SCHEMA = (
    "line_id bigint, timestamp timestamp_ntz, status string, username string, ip_address string, port int, "
    "source_file string, value string, kind string, event_date date"
)


def ingest_rows(lines: DataFrame) -> DataFrame:
    """Every line once, as a typed login (``kind = 'logins'``) or a rejected line (``'quarantine'``)."""
    rows = parse_auth(lines, keep_rejected=True, carry=("source_file", "value"))
    rejected = ~F.col("parsed")
    return rows.select(
        F.when(F.col("parsed"), "logins").otherwise("quarantine").alias("kind"),
        *AUTH_COLUMNS,
        F.when(rejected, F.col("source_file")).alias("source_file"),
        F.when(rejected, F.col("value")).alias("value"),
        F.to_date("timestamp").alias("event_date"),
    )


def start_ingest(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Start the ingestion query writing to ``sink``; returns the running query."""
    writer = (
        ingest_rows(lines).writeStream.format("parquet").partitionBy("kind", "event_date")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


def _committed(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(SINK_SCHEMA).parquet(sink)


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    """The typed login table (committed files only)."""
    return _committed(spark, sink).filter(F.col("kind") == "logins").select(*AUTH_COLUMNS)


def read_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    """The rejected lines (committed files only): ``line_id, source_file, value``."""
    return _committed(spark, sink).filter(F.col("kind") == "quarantine").select(*QUARANTINE_COLUMNS)
