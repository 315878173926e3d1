"""Analyses that combine the three log families."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.patterns import SQL_INJECTION_SIGNATURES
from loglens.operators.auth import failed_logins
from loglens.operators.web import flag_sql_injection


def cross_family_attackers(
    auth: DataFrame, fw: DataFrame, web: DataFrame, signatures: Sequence[str] = SQL_INJECTION_SIGNATURES,
    min_families: int = 2,
) -> DataFrame:
    """``ip_address, failed_logins, firewall_events, injection_attempts, families``.

    Addresses (exact text) that show up in at least ``min_families`` of: failed
    SSH logins, firewall events (any action) and SQL-injection requests.

    Instead of joining three per-family counts, the contributing rows of all
    families are unioned into one narrow stream and counted in a single
    aggregation, so there is one shuffle and partial counts are combined
    map-side (a hot address costs one partial row per task).
    """
    one, zero = F.lit(1), F.lit(0)
    a = failed_logins(auth).select(F.col("ip_address"), one.alias("f"), zero.alias("w"), zero.alias("i"))
    b = fw.select(F.col("src_ip").alias("ip_address"), zero.alias("f"), one.alias("w"), zero.alias("i"))
    c = (
        flag_sql_injection(web, signatures)
        .filter("is_sql_injection")
        .select("ip_address", zero.alias("f"), zero.alias("w"), one.alias("i"))
    )
    per_ip = a.unionByName(b).unionByName(c).groupBy("ip_address").agg(
        F.sum("f").cast("bigint").alias("failed_logins"),
        F.sum("w").cast("bigint").alias("firewall_events"),
        F.sum("i").cast("bigint").alias("injection_attempts"),
    )
    families = sum(
        (F.col(c) > 0).cast("int") for c in ("failed_logins", "firewall_events", "injection_attempts")
    )
    return (
        per_ip.withColumn("families", families.cast("int"))
        .filter(F.col("families") >= min_families)
        .orderBy(
            F.col("families").desc(),
            (F.col("failed_logins") + F.col("firewall_events") + F.col("injection_attempts")).desc(),
            F.col("ip_address").asc_nulls_last(),
        )
    )


def attacker_timeline(auth: DataFrame, fw: DataFrame, web: DataFrame,
                      signatures: Sequence[str] = SQL_INJECTION_SIGNATURES) -> DataFrame:
    """``ip_address, family, first_seen, last_seen, events`` for every attacking address and family.

    Attack events are failed logins, firewall events and SQL-injection
    requests; rows without a valid time still count in ``events``.  One
    union and one aggregation; ordered by first sighting, then address and
    family.
    """
    a = failed_logins(auth).select("ip_address", F.lit("auth").alias("family"), "timestamp")
    b = fw.select(F.col("src_ip").alias("ip_address"), F.lit("firewall").alias("family"), "timestamp")
    c = flag_sql_injection(web, signatures).filter("is_sql_injection").select(
        "ip_address", F.lit("web").alias("family"), "timestamp")
    return (
        a.unionByName(b).unionByName(c)
        .groupBy("ip_address", "family")
        .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
             F.count(F.lit(1)).alias("events"))
        .orderBy(F.col("first_seen").asc_nulls_last(), F.col("ip_address").asc_nulls_last(), "family")
    )
