"""Replay of an automatic ban rule over SSH logins."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.columns import epoch_seconds


def ban_simulation(auth: DataFrame, failures: int = 100, seconds: int = 1800, ban_seconds: int = 86_400) -> DataFrame:
    """``ip_address, banned_at, stopped_failures, refused_logins``: one row per ban of an address.

    A ban starts as soon as an address has ``failures`` failed logins within the closed span of the last
    ``seconds`` and covers the ``ban_seconds`` after that. What happens up to its end never counts towards
    a later ban. Logins without a time are left out.

    Logins are first counted per address and second. Each address is then followed in order of time by
    one task, which reads at most one row per second of the log and remembers one span.
    """
    per_second = (
        auth.filter(F.col("timestamp").isNotNull())
        .groupBy("ip_address", epoch_seconds(F.col("timestamp")).alias("sec"))
        .agg(F.count_if(F.col("status") == "Failed").alias("failed"), F.count_if(F.col("status") == "Accepted").alias("accepted"))
    )

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        address, ban, recent, count = None, None, deque(), 0
        for batch in batches:
            bans = []
            for ip, sec, failed, accepted in batch.itertuples(index=False, name=None):
                if ip != address or ban and sec > ban[1] + ban_seconds:
                    if ban:
                        bans.append(ban)
                    address, ban, count = ip, None, 0
                    recent.clear()
                if ban:
                    ban[2] += failed
                    ban[3] += accepted
                    continue
                recent.append((sec, failed))
                count += failed
                while recent[0][0] < sec - seconds:
                    count -= recent.popleft()[1]
                if count >= failures:
                    ban = [ip, sec, 0, 0]
            yield pd.DataFrame(bans, columns=names)
        yield pd.DataFrame([ban] if ban else [], columns=names)

    names = ["ip_address", "banned_sec", "stopped_failures", "refused_logins"]
    ordered = per_second.repartition("ip_address").sortWithinPartitions("ip_address", "sec")
    bans = ordered.mapInPandas(follow, "ip_address string, banned_sec bigint, stopped_failures bigint, refused_logins bigint")
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("banned_sec"))
    return bans.select("ip_address", start.alias("banned_at"), "stopped_failures", "refused_logins")
