"""Records of how far a stream's batch handler has got.

A stream keeps its id for as long as it has its checkpoint, so the id names a run: a restart continues
the run, a new checkpoint begins another one. Handlers keep outputs and records under that id, which
lets a replay write into a folder that an earlier run has used. Of each run only the records of the
last two batches are kept: the newer one, and the one before it for a batch that is tried again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def run_id(spark: SparkSession) -> str:
    """The id of the stream whose batch is being handled."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet files under ``path``, or None if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def record(spark: SparkSession, root: str, run: str, batch_id: int, values: dict, schema: str) -> None:
    """Note ``values`` as the state after a batch; comes last, when the batch's outputs are complete."""
    row = {**values, "batch_id": batch_id, "written_at": time.time_ns() // 1000}
    rows = spark.createDataFrame([row], schema + ", batch_id bigint, written_at bigint")
    rows.coalesce(1).write.mode("overwrite").parquet(f"{root}/_ledger/run={run}/slot={batch_id % 2}")


def before(spark: SparkSession, root: str, run: str, batch_id: int, schema: str) -> Row | None:
    """The state after the batch before this one; None for the first batch of a run.

    Fails if an earlier batch left no record, rather than start again from nothing.
    """
    if batch_id == 0:
        return None
    kept = read_written(spark, f"{root}/_ledger/run={run}", schema + ", batch_id bigint")
    row = None if kept is None else kept.where(F.col("batch_id") == batch_id - 1).first()
    if row is None:
        raise ValueError(f"{root} has no record of batch {batch_id - 1}: use the output folder that belongs to the checkpoint")
    return row


def latest(spark: SparkSession, root: str, schema: str) -> Row | None:
    """The last state of the run that wrote last, with its ``run`` and ``batch_id``; None before any batch."""
    kept = read_written(spark, f"{root}/_ledger", schema + ", batch_id bigint, written_at bigint, run string")
    return None if kept is None else kept.orderBy(F.desc("written_at"), F.desc("batch_id")).first()
