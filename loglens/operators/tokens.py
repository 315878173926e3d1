"""Token scans over raw authentication lines, whatever the line's status.

Every match of a token pattern counts once per occurrence, on parsed and
unparsed lines alike, so these counts include successful logins and other
messages (a cron line ``session opened for user root`` yields ``user``).
All presets are extracted in one pass over the lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.patterns import TOKEN_PATTERNS
from loglens.operators.firewall import label_ports
from loglens.operators.ranking import count_by

# Names under which the token counts are saved, by preset.
COUNTER_NAMES = {"status": "status", "ipv4": "ip", "username": "username", "port": "port"}


def extract_tokens(lines: DataFrame, patterns: Mapping[str, str] | None = None) -> DataFrame:
    """``preset, line_id, token``: one row per match of each pattern (group 1), left to right.

    ``patterns`` maps a preset name to a regular expression with one capture
    group; the default is all four presets (status, ipv4, username, port).
    """
    patterns = dict(TOKEN_PATTERNS if patterns is None else patterns)
    per_preset = F.array(*[
        F.struct(F.lit(name).alias("preset"), F.regexp_extract_all(F.col("value"), F.lit(rx), 1).alias("tokens"))
        for name, rx in patterns.items()
    ])
    return (
        lines.filter(F.col("value").isNotNull())
        .select("line_id", F.inline(per_preset))
        .select("preset", "line_id", F.explode("tokens").alias("token"))
    )


def _tokens(lines: DataFrame, preset: str) -> DataFrame:
    return extract_tokens(lines, {preset: TOKEN_PATTERNS[preset]})


def auth_ip_activity(lines: DataFrame) -> DataFrame:
    """``ip_address, attempts``: occurrences of each IPv4-shaped token, ranked."""
    return count_by(_tokens(lines, "ipv4").select(F.col("token").alias("ip_address")), "ip_address", "attempts")


def auth_unique_ips(lines: DataFrame) -> DataFrame:
    """One row ``ip_mentions, unique_ips``: token occurrences and exact distinct addresses."""
    return _tokens(lines, "ipv4").agg(
        F.count(F.lit(1)).alias("ip_mentions"), F.count_distinct("token").alias("unique_ips")
    )


def auth_user_activity(lines: DataFrame) -> DataFrame:
    """``username, attempts``: user names after ``for`` (optional ``invalid user``), any status, ranked."""
    return count_by(_tokens(lines, "username").select(F.col("token").alias("username")), "username", "attempts")


def _port_tokens(lines: DataFrame) -> DataFrame:
    """Port tokens within int range, as ``token`` text and ``port`` int."""
    return (
        _tokens(lines, "port")
        .withColumn("port", F.col("token").try_cast("int"))
        .filter(F.col("port").isNotNull())
    )


def auth_port_activity(lines: DataFrame, ports: DataFrame) -> DataFrame:
    """``port, service, attempts``: mentions of each port, any status, ranked and labelled (``Other`` if unknown)."""
    counts = _port_tokens(lines).groupBy("port").agg(F.count(F.lit(1)).alias("attempts"))
    labelled = label_ports(counts, ports, port_col="port")
    return labelled.select("port", "service", "attempts").orderBy(F.col("attempts").desc(), "port")


def token_counts(lines: DataFrame) -> DataFrame:
    """``counter, token, count`` for status words, IPs, user names and ports; ranked per counter.

    Port tokens out of int range are skipped; the others are kept as written.
    """
    toks = extract_tokens(lines)
    toks = toks.filter((F.col("preset") != "port") | F.col("token").try_cast("int").isNotNull())
    names = F.create_map(*[x for k, v in COUNTER_NAMES.items() for x in (F.lit(k), F.lit(v))])
    counts = toks.groupBy(names[F.col("preset")].alias("counter"), "token").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy("counter", F.col("count").desc(), "token")
