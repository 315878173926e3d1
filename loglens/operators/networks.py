"""Where attacks come from and when they rise: networks worth blocking, and surges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.auth import failed_logins
from loglens.operators.web import flag_sql_injection

#: Four decimal numbers from 0 to 255 without leading zeros.
IPV4 = r"^((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.(?!$)|$)){4}$"


def attack_events(auth: DataFrame, fw: DataFrame, web: DataFrame) -> DataFrame:
    """``family, ip_address, timestamp`` of every failed login, firewall event and SQL-injection request."""
    return (
        failed_logins(auth).select(F.lit("auth").alias("family"), "ip_address", "timestamp")
        .union(fw.select(F.lit("firewall"), "src_ip", "timestamp"))
        .union(flag_sql_injection(web).filter("is_sql_injection").select(F.lit("web"), "ip_address", "timestamp"))
    )


def attacking_networks(events: DataFrame, percent: int = 1) -> DataFrame:
    """``network, events, unexplained_events, sources`` of the networks that attacks come from.

    From single addresses up to /24, /16 and /8, a network is reported if the events that no smaller
    reported network explains are at least ``percent`` of all. ``sources`` counts its distinct addresses.
    Only IPv4 addresses count. Each size is added up from the one below, so the log is counted once.
    """
    counted = events.where(F.col("ip_address").rlike(IPV4)).groupBy(F.col("ip_address").alias("prefix")).agg(F.count(F.lit(1)).alias("events"))
    total = counted.agg(F.sum("events").alias("total"))
    level = counted.crossJoin(F.broadcast(total)).select("prefix", "events", F.col("events").alias("unexplained_events"), F.lit(1).alias("sources"), "total")
    reported = F.col("unexplained_events") * 100 >= F.col("total") * percent
    levels = []
    for parts in (4, 3, 2, 1):
        if parts < 4:
            left = F.when(reported, 0).otherwise(F.col("unexplained_events"))
            level = level.groupBy(F.substring_index("prefix", ".", parts).alias("prefix")).agg(
                F.sum("events").alias("events"), F.sum(left).alias("unexplained_events"), F.sum("sources").alias("sources"), F.max("total").alias("total"))
        name = F.concat("prefix", F.lit(".0" * (4 - parts) + f"/{8 * parts}"))
        levels.append(level.where(reported).select(name.alias("network"), "events", "unexplained_events", F.col("sources").cast("bigint").alias("sources")))
    return reduce(DataFrame.union, levels)


def attack_surges(events: DataFrame, min_events: int = 100, times_usual: int = 5) -> DataFrame:
    """``family, started_at, ended_at, events, usual_events``: when attacks rose far above the usual level.

    The usual level of an hour is the median over all hours with events of the same log, weekday and
    time of day. An hour surges with at least ``min_events`` events and more than ``times_usual`` times
    that level; surging hours in a row are one surge. Hours are few, however many events they hold.
    """
    hours = events.where("timestamp IS NOT NULL").groupBy("family", F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour")).agg(F.count(F.lit(1)).alias("events"))
    place = ("family", F.dayofweek("hour").alias("weekday"), F.hour("hour").alias("clock"))
    usual = hours.groupBy(*place).agg(F.median("events").alias("usual"))
    high = hours.select("*", *place[1:]).join(usual, ["family", "weekday", "clock"]).where((F.col("events") >= min_events) & (F.col("events") > times_usual * F.col("usual")))
    in_time = Window.partitionBy("family").orderBy("hour")
    one_hour = F.expr("INTERVAL 1 HOUR")
    begins = F.when(F.lag("hour").over(in_time) + one_hour == F.col("hour"), F.lit(None)).otherwise(F.col("hour"))
    return (
        high.withColumn("begins", begins).withColumn("started_at", F.last("begins", ignorenulls=True).over(in_time))
        .groupBy("family", "started_at").agg((F.max("hour") + one_hour).alias("ended_at"), F.sum("events").alias("events"), F.sum("usual").alias("usual_events"))
    )
