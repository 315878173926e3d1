"""Attacks seen across all three logs: incidents, recommended actions and dashboard figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.columns import epoch_seconds
from loglens.operators.auth import failed_logins
from loglens.operators.web import flag_sql_injection, with_base_path

EPOCH = "1970-01-01 00:00:00"


def activity_by_slot(auth: DataFrame, fw: DataFrame, web: DataFrame, slot: int) -> DataFrame:
    """Attack events per address, time slot of ``slot`` seconds and port, with first and last second.

    ``ip_address, slot, dst_port, first, last, failed_logins, firewall_events, injection_attempts``; events
    without a time are left out.
    """
    zero, one = F.lit(0), F.lit(1)
    port = F.lit(None).cast("int").alias("dst_port")
    events = (
        failed_logins(auth).select("ip_address", "timestamp", port, one.alias("f"), zero.alias("w"), zero.alias("i"))
        .union(fw.select("src_ip", "timestamp", "dst_port", zero, one, zero))
        .union(flag_sql_injection(web).filter("is_sql_injection").select("ip_address", "timestamp", port, zero, zero, one))
        .filter(F.col("timestamp").isNotNull()).withColumn("sec", epoch_seconds(F.col("timestamp")))
    )
    return events.groupBy("ip_address", F.floor(F.col("sec") / slot).alias("slot"), "dst_port").agg(
        F.min("sec").alias("first"), F.max("sec").alias("last"), F.sum("f").alias("failed_logins"),
        F.sum("w").alias("firewall_events"), F.sum("i").alias("injection_attempts"))


def attack_incidents(activity: DataFrame, quiet: int = 1800, min_events: int = 100) -> DataFrame:
    """Incidents of at least ``min_events`` attack events of one address, without a longer pause than ``quiet`` seconds.

    ``activity`` is that of :func:`activity_by_slot` with slots of ``quiet``
    seconds: events within a slot always belong together, so incidents are
    found from one row per address and slot, however many events it has.
    """
    counts = ("failed_logins", "firewall_events", "injection_attempts")
    slots = activity.groupBy("ip_address", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), *[F.sum(c).alias(c) for c in counts])
    in_time = Window.partitionBy("ip_address").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(in_time)
    placed = slots.withColumn("begins", F.when(pause <= quiet, F.lit(None)).otherwise(F.col("first"))).withColumn(
        "incident", F.last("begins", ignorenulls=True).over(in_time))
    incidents = placed.groupBy("ip_address", "incident").agg(
        F.max("last").alias("last"), *[F.sum(c).cast("bigint").alias(c) for c in counts]
    ).filter(sum(F.col(c) for c in counts) >= min_events)
    ports = (
        activity.filter(F.col("dst_port").isNotNull()).select("ip_address", "slot", "dst_port")
        .join(placed.select("ip_address", "slot", "incident"), ["ip_address", "slot"])
        .groupBy("ip_address", "incident").agg(F.count_distinct("dst_port").alias("distinct_ports"))
    )
    at = lambda sec: F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col(sec))
    return incidents.join(ports, ["ip_address", "incident"], "left").select(
        "ip_address", at("incident").alias("started_at"), at("last").alias("ended_at"), *counts,
        F.coalesce("distinct_ports", F.lit(0)).cast("bigint").alias("distinct_ports"))


def activity_by_subject(auth: DataFrame, fw: DataFrame, web: DataFrame) -> DataFrame:
    """What each address did to which account, port or page: ``ip_address, kind, subject, open, n``.

    ``kind`` is ``failed``, ``accepted``, ``firewall`` or ``injection``; ``open`` marks events that got
    through: allowed connections and injection requests that weren't refused with a status from 400 to 499.
    """
    failed = F.col("status") == "Failed"
    logins = auth.select("ip_address", F.when(failed, "failed").otherwise("accepted").alias("kind"),
                         F.when(~failed, F.col("username")).alias("subject"), F.lit(False).alias("open"))
    ports = fw.select("src_ip", F.lit("firewall"), F.col("dst_port").cast("string"), F.col("action") == "ALLOW")
    pages = with_base_path(flag_sql_injection(web).filter("is_sql_injection")).select(
        "ip_address", F.lit("injection"), "base_path", F.coalesce(~F.col("status_code").between(400, 499), F.lit(False)))
    return logins.union(ports).union(pages).groupBy("ip_address", "kind", "subject", "open").agg(F.count(F.lit(1)).alias("n"))


def security_recommendations(activity: DataFrame, threshold: int = 50) -> DataFrame:
    """``category, subject, evidence``: addresses to block, accounts to protect, ports to close and pages to fix.

    Attackers have more than ``threshold`` failed logins, distinct ports or
    injection requests. Accounts are those that attackers logged in to, ports
    those on which they were allowed, and pages those that answered any
    injection request. ``activity`` is that of :func:`activity_by_subject`.
    """
    n = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0))
    attackers = activity.groupBy("ip_address").agg(
        n("failed").alias("f"), n("firewall").alias("w"), n("injection").alias("i"),
        F.count_distinct(F.when(F.col("kind") == "firewall", F.col("subject"))).alias("ports"),
    ).filter(F.greatest("f", "ports", "i") > threshold)
    by_attackers = activity.join(attackers.select("ip_address"), "ip_address", "left_semi")

    def advice(category: str, rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("subject").isNotNull()).groupBy(F.lit(category).alias("category"), "subject").agg(
            F.sum("n").cast("bigint").alias("evidence"))

    blocked = attackers.select(F.lit("block_ip").alias("category"), F.col("ip_address").alias("subject"),
                               (F.col("f") + F.col("w") + F.col("i")).cast("bigint").alias("evidence"))
    return (
        blocked.union(advice("strengthen_authentication", by_attackers.filter("kind = 'accepted'")))
        .union(advice("improve_firewall", by_attackers.filter("kind = 'firewall' AND open")))
        .union(advice("fix_vulnerability", activity.filter("kind = 'injection' AND open")))
    )


def dashboard_rollup(auth: DataFrame, fw: DataFrame, web: DataFrame) -> DataFrame:
    """``family, period, period_start, events, attack_events, attack_sources`` per day, per month and overall.

    Family ``all`` takes the three logs together. Attack events are failed
    logins, firewall events and injection requests; their sources are counted
    exactly. Events without a time count only overall.

    The logs are first counted per family, day and attacking address; only
    these counts are dealt to the periods and families that they belong to.
    """
    source = lambda attack, ip: F.when(attack, F.col(ip)).alias("source")
    rows = (
        auth.select(F.lit("auth").alias("family"), "timestamp", (F.col("status") == "Failed").alias("attack"),
                    source(F.col("status") == "Failed", "ip_address"))
        .union(fw.select(F.lit("firewall"), "timestamp", F.lit(True), "src_ip"))
        .union(flag_sql_injection(web).select(F.lit("web"), "timestamp", "is_sql_injection", source(F.col("is_sql_injection"), "ip_address")))
    )
    daily = rows.groupBy("family", F.to_date("timestamp").alias("day"), "source").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("attack").alias("attacks"))
    period = lambda name, start: F.struct(F.lit(name).alias("period"), start.cast("date").alias("period_start"))
    overall = period("all", F.lit(None))
    periods = F.when(F.col("day").isNull(), F.array(overall)).otherwise(
        F.array(overall, period("day", F.col("day")), period("month", F.trunc("day", "month"))))
    dealt = daily.select(F.explode(F.array("family", F.lit("all"))).alias("family"), periods.alias("periods"), "source", "n", "attacks")
    return dealt.select("family", F.inline("periods"), "source", "n", "attacks").groupBy("family", "period", "period_start").agg(
        F.sum("n").cast("bigint").alias("events"), F.sum("attacks").cast("bigint").alias("attack_events"),
        F.count_distinct("source").alias("attack_sources"))
