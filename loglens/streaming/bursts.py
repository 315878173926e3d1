"""Live alerts for login bursts: many failed logins from one address within a short span.

The spans are those of the batch detector: closed intervals of event time that start at a failure. For each
stretch of event time the addresses are dealt into a few groups, each with its own state. That holds one
count for each address and second of at most two spans, so an address under constant use never gathers
more. Handing over a state costs far more than a count in it, and the number of states doesn't grow with
that of addresses. Arrival times decide when state is forgotten; an event with a wrong clock can't make the
stream drop the events after it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loglens.functions.columns import epoch_seconds
from loglens.streaming.decode import decode_messages

ALERT_SCHEMA = "ip string, span_start timestamp_ntz, attempts bigint"
#: Groups of addresses for each stretch of time, which can be counted at the same time.
GROUPS = 4


def _count(seconds: int, min_attempts: int, keep_ms: int) -> Callable:
    """The step that adds failures to the counts of a stretch and gives each address's busiest span if that has grown.

    A place stands for an address and a second: the address's number times two spans, plus the second's
    distance from the start of the stretch.
    """
    width = 2 * seconds

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        ips, reported, places, counts, newest = state.get if state.exists else ([], [], [], [], 0)
        number = {ip: i for i, ip in enumerate(ips)}
        first = key[1] * seconds
        found, times = [np.array(places, dtype=np.int64)], [np.array(counts, dtype=np.int64)]
        for batch in batches:
            owner = np.array([number.setdefault(ip, len(number)) for ip in batch["ip"]], dtype=np.int64)
            found.append(owner * width + batch["sec"].to_numpy() - first)
            times.append(np.ones(len(batch), dtype=np.int64))
            newest = max(newest, int(batch["arrived_ms"].max()))
        place, at = np.unique(np.concatenate(found), return_inverse=True)
        total = np.zeros(len(place), dtype=np.int64)
        np.add.at(total, at, np.concatenate(times))
        sums = np.concatenate([[0], np.cumsum(total)])
        starts = np.flatnonzero(place % width < seconds)
        owner = place[starts] // width
        spans = sums[np.searchsorted(place, place[starts] + seconds, side="right")] - sums[starts]
        before = np.array([*reported, *[0] * (len(number) - len(ips))], dtype=np.int64)
        best = before.copy()
        np.maximum.at(best, owner, np.where(spans >= min_attempts, spans, 0))
        state.update((list(number), best.tolist(), place.tolist(), total.tolist(), newest))
        state.setTimeoutTimestamp(newest + keep_ms)
        busiest = np.flatnonzero((spans == best[owner]) & (best > before)[owner])
        if len(busiest):
            grown, earliest = np.unique(owner[busiest], return_index=True)
            names = list(number)
            yield pd.DataFrame({"ip": [names[i] for i in grown], "sec": first + place[starts[busiest[earliest]]] % width, "attempts": best[grown]})

    return step


def login_burst_alerts(messages: DataFrame, seconds: int = 1800, min_attempts: int = 100, lateness_hours: int = 24) -> DataFrame:
    """``ip, span_start, attempts`` whenever an address has ``min_attempts`` failed logins or more in a closed
    span of ``seconds``, and again when a span in the same stretch of time turns out to hold more.

    A repeated message counts once. Corrupt messages and those without an address or an event time are left
    out. The largest ``attempts`` of an address is the same for every order of arrival, split into batches
    and restart, as long as no message is read more than ``lateness_hours`` of arrival time after later ones.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    failed = decode_messages(messages.withWatermark("arrived_at", f"{lateness_hours} hours")).filter(
        (F.col("family") == "auth") & ~F.col("is_corrupt") & (F.col("status") == "failed") & F.col("ip").isNotNull() & F.col("event_time").isNotNull())
    once = failed.dropDuplicatesWithinWatermark(["topic", "partition_id", "msg_offset"])
    stretch = F.floor(F.col("sec") / seconds)
    placed = once.withColumn("sec", epoch_seconds(F.col("event_time"))).select(
        F.pmod(F.xxhash64("ip"), F.lit(GROUPS)).alias("part"), F.explode(F.array(stretch, stretch - 1)).alias("stretch"),
        "ip", "sec", "arrived_at", F.unix_millis("arrived_at").alias("arrived_ms"))
    step = _count(seconds, min_attempts, lateness_hours * 3_600_000)
    found = placed.groupBy("part", "stretch").applyInPandasWithState(
        step, "ip string, sec bigint, attempts bigint",
        "ips array<string>, reported array<bigint>, places array<bigint>, counts array<bigint>, newest bigint",
        "append", GroupStateTimeout.EventTimeTimeout)
    return found.select("ip", (epoch + F.make_dt_interval(secs=F.col("sec"))).alias("span_start"), "attempts")


def start_login_burst_alerts(messages: DataFrame, sink: str, checkpoint: str, available_now: bool = True, **limits: int):
    """Append the alerts to Parquet files in ``sink``; a restart from ``checkpoint`` writes none twice."""
    writer = login_burst_alerts(messages, **limits).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start(sink)


def burst_sources(alerts: DataFrame) -> DataFrame:
    """``ip_address, peak_attempts`` of all alerts so far, as the batch detector gives them."""
    return alerts.groupBy(F.col("ip").alias("ip_address")).agg(F.max("attempts").alias("peak_attempts"))
