"""Data behind the report charts: severity tiers, the hourly series, leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.auth import attacks_by_hour, brute_force_ips, targeted_users
from loglens.operators.firewall import label_ports, targeted_ports, top_attackers
from loglens.operators.ranking import rank_within, top_k
from loglens.operators.web import sql_attackers


def brute_force_severity(auth: DataFrame, k: int = 20, high: int = 1000, threshold: int = 50) -> DataFrame:
    """Top ``k`` brute-force sources with ``severity`` 'high' (more than ``high`` failures) or 'elevated'."""
    top = top_k(brute_force_ips(auth, threshold), "failed_attempts", "ip_address", k)
    return top.withColumn(
        "severity", F.when(F.col("failed_attempts") > high, "high").otherwise("elevated")
    ).orderBy(F.col("failed_attempts").desc(), "ip_address")


def hourly_series(by_hour: DataFrame, night_from: int = 0, night_to: int = 6) -> DataFrame:
    """Adds ``is_night`` (hours ``night_from``..``night_to`` inclusive) to hourly counts, hour order."""
    return by_hour.withColumn(
        "is_night", F.col("hour_of_day").between(night_from, night_to)
    ).orderBy(F.col("hour_of_day").asc_nulls_last())


def hourly_attack_series(auth: DataFrame) -> DataFrame:
    """``hour_of_day, attack_count, is_night`` for the hourly chart."""
    return hourly_series(attacks_by_hour(auth))


# Leaderboards drawn as bar charts: saved result, its key and count columns, size.
BOARDS = (
    ("brute_force_ips", "ip_address", "failed_attempts", 20),
    ("targeted_users", "username", "attack_count", 15),
    ("top_attackers", "src_ip", "blocked_attempts", 20),
    ("targeted_ports", "dst_port", "attack_count", 15),
    ("sql_attackers", "ip_address", "injection_attempts", 20),
)


def leaderboard(result: DataFrame, board: str, key: str, count: str, k: int) -> DataFrame:
    """``board, rank, label, count`` for the top ``k`` rows of one result (ties by key ascending).

    The result is reduced to its top ``k`` by a bounded top-k before ranking,
    so no full result is ever sorted in one partition.
    """
    top = top_k(result.select(F.col(key).alias("key"), F.col(count).alias("count")), "count", "key", k)
    ranked = rank_within(top.withColumn("board", F.lit(board)), "board", "count", "key", k)
    return ranked.select("board", F.col("rank").cast("int"), F.col("key").cast("string").alias("label"),
                         F.col("count").cast("bigint"))


def port_leaderboard(targeted: DataFrame, ports: DataFrame, k: int = 15) -> DataFrame:
    """``targeted_ports`` board with labels like ``22 (SSH)``, ``<port> (Other)`` when unknown."""
    top = top_k(targeted, "attack_count", "dst_port", k)
    labelled = label_ports(top, ports).withColumn(
        "dst_port_label", F.format_string("%s (%s)", F.col("dst_port").cast("string"), F.col("service"))
    )
    ranked = rank_within(labelled.withColumn("board", F.lit("targeted_ports")), "board", "attack_count", "dst_port", k)
    return ranked.select("board", F.col("rank").cast("int"), F.col("dst_port_label").alias("label"),
                         F.col("attack_count").cast("bigint").alias("count"))


def report_leaderboards(auth: DataFrame, fw: DataFrame, web: DataFrame, ports: DataFrame) -> DataFrame:
    """``board, rank, label, count`` for the five bar charts, computed from parsed logs.

    Same boards as read from saved results: top 20 brute-force sources, 15
    targeted users, 20 firewall sources, 15 ports labelled ``<port> (<service>)``
    and 20 SQL-injecting clients.
    """
    results = {
        "brute_force_ips": brute_force_ips(auth), "targeted_users": targeted_users(auth),
        "top_attackers": top_attackers(fw), "sql_attackers": sql_attackers(web),
    }
    boards = [port_leaderboard(targeted_ports(fw), ports, 15)]
    for board, key, count, k in BOARDS:
        if board in results:
            boards.append(leaderboard(results[board], board, key, count, k))
    out = boards[0]
    for b in boards[1:]:
        out = out.unionByName(b)
    return out.orderBy("board", "rank")
