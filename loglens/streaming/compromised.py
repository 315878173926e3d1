"""Live alerts for logins to accounts that were under attack just before.

Only event times decide, so a failed login that arrives after the successful one still counts, however
late. For each day of event time the users are dealt into a few groups, each with its own state, as handing
over a state costs far more than a login in it. A state holds the successful logins and, of each user's
failures, only those that can decide. With three failures needed, these are the three earliest and the three
latest of each half-hour, since a span that ends at a login holds the end of one half-hour and the start of
the next. So state grows with the successful logins, not with the failures of an attack on one account.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loglens.streaming.decode import decode_messages

ALERT_SCHEMA = "topic string, partition_id int, msg_offset bigint, user string, ip string, event_time timestamp_ntz"
_FOUND = "topic string, partition_id int, msg_offset bigint, user string, ip string, at bigint"
_MESSAGES = "array<struct<user: string, at: bigint, topic: string, partition_id: int, msg_offset: bigint>>"
_STATE = f"failed {_MESSAGES}, raised {_MESSAGES}, waiting {_MESSAGES}, addresses array<string>"
_DAY = 86_400_000_000
#: Groups of users for each day, which can be judged at the same time.
GROUPS = 16


def _judge(span: int, failures: int) -> Callable:
    """The step that adds new messages to a day of some users and gives the logins that have become suspicious."""

    def deciding(failed: set[tuple]) -> list[tuple]:
        parts = [list(part) for _, part in groupby(sorted(failed), lambda m: (m[0], m[1] // span))]
        return [m for part in parts for m in (part if len(part) <= 2 * failures else part[:failures] + part[-failures:])]

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = state.get if state.exists else ([], [], [], [])
        failed, raised, waiting = ({tuple(m) for m in messages} for messages in kept[:3])
        address = dict(zip(map(tuple, kept[2]), kept[3]))
        for batch in batches:
            for _, _, success, ip, *message in batch.itertuples(index=False, name=None):
                (waiting if success else failed).add(tuple(message))
                if success:
                    address[tuple(message)] = ip
        failed = deciding(failed)
        waiting -= raised
        times = sorted(m[:2] for m in failed)
        found = [m for m in waiting if bisect_right(times, m[:2]) - bisect_left(times, (m[0], m[1] - span)) >= failures]
        still = list(waiting.difference(found))
        state.update((failed, list(raised.union(found)), still, [address[m] for m in still]))
        if found:
            yield pd.DataFrame([(*m[2:], m[0], address[m], m[1]) for m in found], columns=["topic", "partition_id", "msg_offset", "user", "ip", "at"])

    return step


def compromised_account_alerts(messages: DataFrame, seconds: int = 1800, failures: int = 3) -> DataFrame:
    """An alert for each successful login with at least ``failures`` failed ones for the same user, from any
    address, in the closed span of ``seconds`` (a day at most) before it:
    ``topic, partition_id, msg_offset, user, ip, event_time``.

    A repeated message counts once. Corrupt messages and those without a user or an event time are left out.
    The result is the same for every order of arrival, split into batches and restart.
    """
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    span = seconds * 1_000_000
    day, reaches = F.floor(F.col("at") / _DAY), F.floor((F.col("at") + span) / _DAY)
    days = F.when(F.col("success"), F.array(day)).otherwise(F.array_distinct(F.array(day, reaches)))
    logins = decode_messages(messages).filter(
        (F.col("family") == "auth") & ~F.col("is_corrupt") & F.col("status").isin("failed", "success") & F.col("user").isNotNull() & F.col("event_time").isNotNull()
    ).withColumns({"at": F.timestamp_diff("MICROSECOND", start, F.col("event_time")), "success": F.col("status") == "success"})
    part = F.pmod(F.xxhash64("user"), F.lit(GROUPS)).alias("part")
    placed = logins.select(part, F.explode(days).alias("day"), "success", "ip", "user", "at", "topic", "partition_id", "msg_offset")
    found = placed.groupBy("part", "day").applyInPandasWithState(_judge(span, failures), _FOUND, _STATE, "append", GroupStateTimeout.NoTimeout)
    moment = start + F.make_dt_interval(secs=F.col("at").cast("decimal(20, 0)") / 1_000_000)
    return found.select("topic", "partition_id", "msg_offset", "user", "ip", moment.alias("event_time"))


def start_compromised_account_alerts(messages: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append the alerts to Parquet files in ``sink``; a restart from ``checkpoint`` writes none twice."""
    writer = compromised_account_alerts(messages).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start(sink)
