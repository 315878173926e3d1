"""Live keyed counts over the event stream: brute-force sources, port scanners, SQL attackers.

Each is a streaming ``groupBy().count()`` whose state lives in Spark's
checkpointed state store.  In update mode every micro-batch emits only the
keys it changed; :class:`UpdatedRows` writes them to a folder of the run and
batch (overwritten on retry) and compacts periodically, and the current live
list is the latest row per key of the latest run.  State size is the number of distinct keys (addresses, or address and
port pairs), never the number of messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.streaming import ledger
from loglens.streaming.decode import decode_messages, sql_injection_alerts


def failed_login_counts(messages: DataFrame) -> DataFrame:
    """Streaming ``ip, failed_attempts``: auth messages with status ``failed`` per address."""
    ev = decode_messages(messages)
    return (
        ev.filter((F.col("family") == "auth") & ~F.col("is_corrupt") & (F.col("status") == "failed")
                  & F.col("ip").isNotNull())
        .groupBy("ip").agg(F.count(F.lit(1)).alias("failed_attempts"))
    )


def port_pair_counts(messages: DataFrame) -> DataFrame:
    """Streaming ``src_ip, dst_port, n``: firewall messages per source and port."""
    ev = decode_messages(messages)
    return (
        ev.filter((F.col("family") == "firewall") & ~F.col("is_corrupt") & F.col("src_ip").isNotNull())
        .groupBy("src_ip", "dst_port").agg(F.count(F.lit(1)).alias("n"))
    )


def sql_attacker_counts(messages: DataFrame) -> DataFrame:
    """Streaming ``ip, injection_attempts``: producer-labelled injection messages per address."""
    alerts = sql_injection_alerts(decode_messages(messages))
    return alerts.filter(F.col("ip").isNotNull()).groupBy("ip").agg(
        F.count(F.lit(1)).alias("injection_attempts"))


MARK_SCHEMA = "compacted bigint"


class UpdatedRows:
    """``foreachBatch`` handler saving a batch's updated keys to ``<root>/run=<stream>/updates/batch_id=<b>``.

    Every ``compact_every`` batches the newest row per key is also written to
    ``compacted/upto=<b>`` beside them.  The record of each batch names the last
    compacted state, so reading the live list touches that state and at most
    ``compact_every`` batches of updates, however long the stream has run.  All
    writes overwrite their own folder, so a retried batch rewrites the same files.
    """

    def __init__(self, root: str, keys: list[str], schema: str, compact_every: int = 20):
        self.root = root
        self.keys = list(keys)
        self.schema = schema
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run = ledger.run_id(spark)
        last = ledger.before(spark, self.root, run, batch_id, MARK_SCHEMA)
        mark = last["compacted"] if last else -1
        folder = f"{self.root}/run={run}"
        batch.write.mode("overwrite").parquet(f"{folder}/updates/batch_id={batch_id}")
        if batch_id - mark >= self.compact_every:
            state = _newest(spark, folder, self.schema, self.keys, mark, batch_id)
            state.write.mode("overwrite").parquet(f"{folder}/compacted/upto={batch_id}")
            mark = batch_id
        ledger.record(spark, self.root, run, batch_id, {"compacted": mark}, MARK_SCHEMA)


def run_updates(counts: DataFrame, root: str, checkpoint: str, keys: list[str], schema: str,
                available_now: bool = True, compact_every: int = 20):
    """Start a streaming count in update mode, saving changed keys per batch."""
    writer = (
        counts.writeStream.outputMode("update").foreachBatch(UpdatedRows(root, keys, schema, compact_every))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _newest(spark: SparkSession, folder: str, schema: str, keys: list[str], mark: int, upto: int) -> DataFrame:
    """The newest row of every key: the state compacted at batch ``mark`` with the updates since, up to ``upto``."""
    parts = []
    if mark >= 0:
        parts.append(spark.read.schema(schema).parquet(f"{folder}/compacted/upto={mark}").withColumn("batch_id", F.lit(mark).cast("bigint")))
    if upto > mark:
        paths = [f"{folder}/updates/batch_id={b}" for b in range(mark + 1, upto + 1)]
        parts.append(spark.read.schema(schema + ", batch_id bigint").option("basePath", f"{folder}/updates").parquet(*paths))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("newest"))
    return newest.select(*keys, *[f"newest.{c}" for c in values])


def latest_rows(spark: SparkSession, root: str, schema: str, keys: list[str]) -> DataFrame:
    """The live state after the last finished batch of the latest run (empty before any batch)."""
    last = ledger.latest(spark, root, MARK_SCHEMA)
    if last is None:
        return spark.createDataFrame([], schema)
    return _newest(spark, f"{root}/run={last['run']}", schema, keys, last["compacted"], last["batch_id"])


BRUTE_FORCE_SCHEMA = "ip string, failed_attempts bigint"
PORT_PAIR_SCHEMA = "src_ip string, dst_port int, n bigint"
SQL_ATTACKER_SCHEMA = "ip string, injection_attempts bigint"
KEYS = {BRUTE_FORCE_SCHEMA: ["ip"], PORT_PAIR_SCHEMA: ["src_ip", "dst_port"], SQL_ATTACKER_SCHEMA: ["ip"]}


def brute_force_view(spark: SparkSession, root: str, threshold: int = 50) -> DataFrame:
    """``ip, failed_attempts`` for addresses above ``threshold``."""
    latest = latest_rows(spark, root, BRUTE_FORCE_SCHEMA, KEYS[BRUTE_FORCE_SCHEMA])
    return latest.filter(F.col("failed_attempts") > threshold)


def port_scanner_view(spark: SparkSession, root: str, threshold: int = 50) -> DataFrame:
    """``src_ip, unique_ports, total_attempts`` for sources above ``threshold`` distinct ports."""
    latest = latest_rows(spark, root, PORT_PAIR_SCHEMA, KEYS[PORT_PAIR_SCHEMA])
    per_src = latest.groupBy("src_ip").agg(
        F.count("dst_port").alias("unique_ports"), F.sum("n").cast("bigint").alias("total_attempts"))
    return per_src.filter(F.col("unique_ports") > threshold)


def sql_attacker_view(spark: SparkSession, root: str) -> DataFrame:
    """``ip, injection_attempts`` for every address seen."""
    return latest_rows(spark, root, SQL_ATTACKER_SCHEMA, KEYS[SQL_ATTACKER_SCHEMA])
