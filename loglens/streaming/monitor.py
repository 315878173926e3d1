"""The live security monitor: alerts, running counters, milestones and snapshots.

Counting is by arrival: event time plays no part, no message is dropped as
late, and every message (repeats, unknown topics and corrupt ones included)
counts once in ``total``.

The monitor runs as one Structured Streaming query whose micro-batches are
handled by :class:`MonitorBatch` through ``foreachBatch``.  Every output of
batch ``b`` is written to the folder ``run=<stream>/batch_id=<b>`` with
overwrite, and the running totals after ``b`` are recorded last (see
:mod:`loglens.streaming.ledger`).  A retried batch therefore rewrites exactly
the same files, a restart from the checkpoint continues from the totals of the
last finished batch, and a new checkpoint counts from zero beside the old run.

Snapshots follow the order of arrival, and a later batch may hold earlier
arrivals.  So arrivals stay open until the newest message is ``settle_seconds``
ahead of them.  Each batch then emits the snapshots that no longer change, adds
the settled messages to the totals and drops their rows.
:func:`monitor_snapshots` adds those of the open rows when it is asked.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.streaming import ledger
from loglens.streaming.decode import counter_flags, decode_messages, failed_login_alerts, sql_injection_alerts

COUNTER_COLUMNS = ("auth", "firewall", "web", "failed_logins", "sql_injections")
_FLAG_OF = {"auth": "is_auth", "firewall": "is_firewall", "web": "is_web",
            "failed_logins": "is_failed", "sql_injections": "is_sqli"}
ORDER = ("arrived_at", "topic", "partition_id", "msg_offset")

TOTALS_SCHEMA = (
    "total bigint, auth bigint, firewall bigint, web bigint, failed_logins bigint, sql_injections bigint, "
    "first_arrival bigint, last_arrival bigint, processing_sec double, "
    "settled map<string, bigint>, snapshot_every bigint"
)
ARRIVAL_SCHEMA = (
    "arrived_at timestamp, topic string, partition_id int, msg_offset bigint, "
    "is_auth int, is_firewall int, is_web int, is_failed int, is_sqli int"
)
SUMMARY_SCHEMA = (
    "total bigint, auth bigint, firewall bigint, web bigint, failed_logins bigint, sql_injections bigint, "
    "duration_sec double, events_per_sec double, processing_sec double, processed_per_sec double"
)
ZERO = {"total": 0, **{c: 0 for c in COUNTER_COLUMNS}, "first_arrival": None, "last_arrival": None, "processing_sec": 0.0, "settled": None, "snapshot_every": None}
SNAPSHOT_SCHEMA = (
    "message_count bigint, auth bigint, firewall bigint, web bigint, failed_logins bigint, sql_injections bigint, events_per_sec double"
)


def combine(prev: dict, cur: dict) -> dict:
    """Totals after a batch from the totals before it and the batch's own."""
    out = {k: (prev[k] or 0) + (cur[k] or 0) for k in ("total", *COUNTER_COLUMNS)}
    firsts = [x for x in (prev["first_arrival"], cur["first_arrival"]) if x is not None]
    lasts = [x for x in (prev["last_arrival"], cur["last_arrival"]) if x is not None]
    out["first_arrival"] = min(firsts) if firsts else None
    out["last_arrival"] = max(lasts) if lasts else None
    return out


def milestones(spark: SparkSession, before: int, after: int, every: int = 50) -> DataFrame:
    """``blocked_count`` for each multiple of ``every`` in ``(before, after]``, generated on the executors."""
    first, last = before // every + 1, after // every
    return spark.range(first, last + 1).select((F.col("id") * every).cast("bigint").alias("blocked_count"))


def snapshots(flagged: DataFrame, every: int = 100, buckets: int | None = None, settled: dict | None = None) -> DataFrame:
    """Counters as of every ``every``-th message (global order: arrival time, topic, partition, offset).

    ``settled`` holds the counters of the messages before these, as :func:`running_counters` gives them.

    Message positions are numbered without a global window.  Approximate
    quantiles of the arrival time cut the rows into ordered buckets (equal
    times share a bucket, so the order is kept across buckets); each bucket
    numbers its rows with a running window, and a tiny per-bucket table (one
    row per bucket) supplies each bucket's starting offset.  Buckets come
    from the data, not from physical partition ids, so adaptive re-planning
    cannot change them.
    """
    spark = flagged.sparkSession
    parts = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    flags = [_FLAG_OF[c] for c in COUNTER_COLUMNS]
    us = F.unix_micros("arrived_at")
    bounds = []
    if parts > 1:
        bounds = [int(b) for b in flagged.select(us.alias("us")).approxQuantile(
            "us", [i / parts for i in range(1, parts)], 0.001)]
    cuts = sorted(set(bounds))
    # An instant that spans two or more quantile steps holds many messages; its
    # rows are split further by topic and partition, which is exactly their
    # order among equal arrival times.  Each such instant opens its own bucket.
    heavy = sorted({b for b in bounds if bounds.count(b) >= 2})
    cut_array = F.array(*[F.lit(b) for b in cuts]) if cuts else F.array().cast("array<bigint>")
    at_heavy = us.isin(heavy) if heavy else F.lit(False)
    keyed = flagged.select(*ORDER, *flags).select(
        "*",
        F.size(F.filter(cut_array, lambda b: b <= F.unix_micros("arrived_at"))).alias("bucket"),
        F.when(at_heavy, 0).otherwise(1).alias("sub"),
        F.when(at_heavy, F.col("topic")).alias("sub_topic"),
        F.when(at_heavy, F.col("partition_id")).alias("sub_partition"),
    )
    group = ["bucket", "sub", "sub_topic", "sub_partition"]
    w = Window.partitionBy(*group).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = keyed.select(
        *group, "arrived_at", F.count(F.lit(1)).over(w).alias("n"), *[F.sum(f).over(w).alias(f) for f in flags]
    )
    per_group = keyed.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f) for f in flags],
        F.min(F.unix_micros("arrived_at")).alias("first"),
    )
    order = [F.col("bucket"), F.col("sub"), F.col("sub_topic").asc_nulls_last(),
             F.col("sub_partition").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_group.select(
        *group,
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"o_{c}") for c in ("n", *flags)],
        F.min("first").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                Window.unboundedFollowing)).alias("first_of_all"),
    )
    joined = running.join(offsets, [running[c].eqNullSafe(offsets[c]) for c in group]).select(
        running["arrived_at"], running["n"], *[running[f] for f in flags],
        *[offsets[f"o_{c}"] for c in ("n", *flags)], offsets["first_of_all"])
    done = settled or ZERO
    m = F.col("o_n") + F.col("n") + done["total"]
    first = F.least(F.col("first_of_all"), F.lit(done["first_arrival"]).cast("bigint"))
    seconds = (F.unix_micros("arrived_at") - first) / F.lit(1e6)
    out = joined.select(
        m.cast("bigint").alias("message_count"),
        *[(F.col(f"o_{_FLAG_OF[c]}") + F.col(_FLAG_OF[c]) + done[c]).cast("bigint").alias(c) for c in COUNTER_COLUMNS],
        F.when(seconds > 0, m / seconds).alias("events_per_sec"),
    )
    return out.filter(F.col("message_count") % every == 0)


def running_counters(events: DataFrame) -> DataFrame:
    """One row ``total, auth, firewall, web, failed_logins, sql_injections, first_arrival, last_arrival``.

    A global aggregate over decoded events with counter flags (see
    :func:`loglens.streaming.decode.counter_flags`); on a stream it runs in
    complete mode with its one-row state in the checkpoint.  Arrival bounds
    are microseconds since the epoch.
    """
    return events.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.coalesce(F.sum(_FLAG_OF[c]), F.lit(0)).cast("bigint").alias(c) for c in COUNTER_COLUMNS],
        F.min(F.unix_micros("arrived_at")).alias("first_arrival"),
        F.max(F.unix_micros("arrived_at")).alias("last_arrival"),
    )


def batch_totals(flagged: DataFrame) -> dict:
    """Counts and arrival range of one micro-batch."""
    return running_counters(flagged).first().asDict()


OUTPUTS = ("failed_login_alerts", "sql_injection_alerts", "firewall_milestones", "stats_snapshots")


class MonitorBatch:
    """``foreachBatch`` handler writing alerts, milestones, snapshots and running totals under ``root``.

    A message that arrived more than ``settle_seconds`` before the newest one, and is read only after a
    batch has settled that time, counts in the snapshots from then on.
    """

    def __init__(self, root: str, milestone_every: int = 50, outputs=OUTPUTS, snapshot_every: int = 100, settle_seconds: float = 3600):
        self.root = root
        self.milestone_every = milestone_every
        self.outputs = tuple(outputs)
        self.snapshot_every = snapshot_every
        self.settle_seconds = settle_seconds
        self.start()

    def start(self) -> None:
        """Begin to measure the running time; that of the run before a restart is added to it."""
        self.started = time.monotonic()
        self.earlier = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run = ledger.run_id(spark)
        events = counter_flags(decode_messages(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            last = ledger.before(spark, self.root, run, batch_id, TOTALS_SCHEMA)
            prev = last.asDict() if last else ZERO
            if self.earlier is None:
                self.earlier = prev["processing_sec"]
            cur = batch_totals(events)
            after = combine(prev, cur)
            made = {
                "failed_login_alerts": lambda: failed_login_alerts(events),
                "sql_injection_alerts": lambda: sql_injection_alerts(events),
                "firewall_milestones": lambda: milestones(spark, prev["firewall"], after["firewall"], self.milestone_every),
            }
            after |= {"settled": prev["settled"], "snapshot_every": self.snapshot_every}
            if "stats_snapshots" in self.outputs:
                emitted, after["settled"] = self._settle(events, run, batch_id, prev["settled"], after["last_arrival"])
                made["stats_snapshots"] = lambda: emitted
            for name in self.outputs:
                made[name]().write.mode("overwrite").parquet(f"{self.root}/{name}/run={run}/batch_id={batch_id}")
            now = self.earlier + time.monotonic() - self.started
            after["processing_sec"] = now if cur["total"] else prev["processing_sec"]
            ledger.record(spark, self.root, run, batch_id, after, TOTALS_SCHEMA)
        finally:
            events.unpersist()


    def _settle(self, events: DataFrame, run: str, batch_id: int, settled: dict | None, newest: int | None) -> tuple[DataFrame, dict | None]:
        """Snapshots that became final with this batch, and the counters after them; newer rows stay open.

        Open rows lie in two folders in turn, so those of the batch before are there for a retry.
        """
        spark = events.sparkSession
        rows = events.select(*ORDER, *_FLAG_OF.values())
        earlier = _open_arrivals(spark, self.root, run, batch_id - 1)
        rows = rows if earlier is None else rows.union(earlier)
        final = F.unix_micros("arrived_at") < F.lit((newest or 0) - int(self.settle_seconds * 1e6))
        rows.where(~final).write.mode("overwrite").parquet(_open_folder(self.root, run, batch_id))
        old = rows.where(final)
        counted = running_counters(old).first().asDict()
        if not counted["total"]:
            return spark.createDataFrame([], SNAPSHOT_SCHEMA), settled
        return snapshots(old, self.snapshot_every, settled=settled), combine(settled or ZERO, counted)


def _open_folder(root: str, run: str, batch_id: int) -> str:
    return f"{root}/open_arrivals/run={run}/slot={batch_id % 2}"


def _open_arrivals(spark: SparkSession, root: str, run: str, batch_id: int) -> DataFrame | None:
    """Arrivals that were still open after a batch; None before the first one."""
    return None if batch_id < 0 else ledger.read_written(spark, _open_folder(root, run, batch_id), ARRIVAL_SCHEMA)


def read_output(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """One monitor output over all finished batches of the latest run (empty when nothing was written)."""
    last = ledger.latest(spark, root, TOTALS_SCHEMA)
    rows = None if last is None else ledger.read_written(spark, f"{root}/{name}/run={last['run']}", schema + ", batch_id bigint")
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.where(F.col("batch_id") <= last["batch_id"]).drop("batch_id")


def monitor_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Counters and mean rate as of every so many messages of the latest run: those emitted and those of open arrivals."""
    emitted = read_output(spark, root, "stats_snapshots", SNAPSHOT_SCHEMA)
    last = ledger.latest(spark, root, TOTALS_SCHEMA)
    rows = None if last is None else _open_arrivals(spark, root, last["run"], last["batch_id"])
    return emitted if rows is None else emitted.union(snapshots(rows, last["snapshot_every"], settled=last["settled"]))


def monitor_rates(spark: SparkSession, root: str) -> DataFrame:
    """One row: final counters with the arrival rate and the processing rate of the latest run.

    ``duration_sec`` lies between the first and the last arrival. ``processing_sec`` is the time from the
    monitor's start to its last counted message, with the running times before restarts added. Without
    messages the counts are 0, and the duration and both rates are NULL.
    """
    last = ledger.latest(spark, root, TOTALS_SCHEMA)
    totals = last.asDict() if last else ZERO
    first, end, spent = totals["first_arrival"], totals["last_arrival"], totals["processing_sec"]
    duration = (end - first) / 1e6 if first is not None else None
    return spark.createDataFrame([(
        totals["total"], *[totals[c] for c in COUNTER_COLUMNS], duration, totals["total"] / duration if duration else None,
        spent, totals["total"] / spent if spent else None)], SUMMARY_SCHEMA)


def monitor_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: final counters, duration from first to last arrival, and mean arrival rate."""
    return monitor_rates(spark, root).drop("processing_sec", "processed_per_sec")


ALERT_SCHEMAS = {
    "failed_login_alerts": "topic string, partition_id int, msg_offset bigint, timestamp string, user string, ip string",
    "sql_injection_alerts": "topic string, partition_id int, msg_offset bigint, timestamp string, ip string, path string",
    "firewall_milestones": "blocked_count bigint",
}


def run_monitor(messages: DataFrame, root: str, checkpoint: str, handler: MonitorBatch | None = None,
                available_now: bool = True, processing_time: str | None = None):
    """Start the monitor over a message stream; with ``available_now`` it stops when caught up."""
    handler = handler or MonitorBatch(root)
    handler.start()
    writer = messages.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
