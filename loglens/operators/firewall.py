"""Firewall analyses over parsed connection events (see ``parse_firewall``).

Counts ignore the action: ALLOW and DROP events count as attempts too, as
the reports have always done.  Distinct counts are exact, because the
thresholds depend on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.lookups import label_with
from loglens.operators.ranking import count_by, ranked


def top_attackers(fw: DataFrame) -> DataFrame:
    """``src_ip, blocked_attempts``: events per source address (any action), ranked."""
    return count_by(fw, "src_ip", "blocked_attempts")


def top_targets(fw: DataFrame) -> DataFrame:
    """``dst_ip, times_targeted``: events per destination address, ranked."""
    return count_by(fw, "dst_ip", "times_targeted")


def _distinct_per(fw: DataFrame, key: str, value: str, distinct_name: str, total_name: str) -> DataFrame:
    """Exact distinct ``value`` count and row count per ``key``.

    Rows are first collapsed to one row per (key, value) with its row count,
    which Spark does with a map-side partial aggregate; the distinct count is
    then a plain count over the collapsed pairs.  A hot key therefore costs
    one row per distinct value, never one row per event.
    """
    pairs = fw.groupBy(key, value).agg(F.count(F.lit(1)).alias("__n"))
    return pairs.groupBy(key).agg(
        F.count(F.col(value)).alias(distinct_name),
        F.sum("__n").cast("bigint").alias(total_name),
    )


def port_scanners(fw: DataFrame, threshold: int = 50) -> DataFrame:
    """``src_ip, unique_ports_scanned, total_attempts`` for sources hitting more than ``threshold`` distinct ports."""
    per_src = _distinct_per(fw, "src_ip", "dst_port", "unique_ports_scanned", "total_attempts")
    return ranked(per_src.filter(F.col("unique_ports_scanned") > threshold), "unique_ports_scanned", "src_ip")


def targeted_ports(fw: DataFrame) -> DataFrame:
    """``dst_port, attack_count``: events per destination port (NULL port is one group), ranked."""
    return count_by(fw, "dst_port", "attack_count")


def protocol_distribution(fw: DataFrame) -> DataFrame:
    """``protocol, count``: events per protocol word exactly as written."""
    return fw.groupBy("protocol").agg(F.count(F.lit(1)).alias("count"))


def coordinated_attacks(fw: DataFrame, threshold: int = 10) -> DataFrame:
    """``dst_ip, unique_attackers, total_attacks`` for targets hit by more than ``threshold`` distinct sources."""
    per_dst = _distinct_per(fw, "dst_ip", "src_ip", "unique_attackers", "total_attacks")
    return ranked(per_dst.filter(F.col("unique_attackers") > threshold), "unique_attackers", "dst_ip")


def service_port_hits(fw: DataFrame, ports: DataFrame) -> DataFrame:
    """``dst_port, service, attack_count`` for the lookup's ports that were hit, ranked.

    The events are aggregated per port first; only the small per-port result
    meets the broadcast lookup.
    """
    counts = fw.groupBy("dst_port").agg(F.count(F.lit(1)).alias("attack_count"))
    lk = ports.select(F.col("port").alias("dst_port"), "service")
    return ranked(counts.join(lk, "dst_port", "inner").select("dst_port", "service", "attack_count"),
                  "attack_count", "dst_port")


def label_ports(counts: DataFrame, ports: DataFrame, port_col: str = "dst_port", default: str = "Other") -> DataFrame:
    """Adds ``service`` to each row by port, ``default`` for unknown or NULL ports; no row dropped or added.

    A join does not keep row order, so callers rank the labelled rows again.
    """
    return label_with(counts, port_col, ports, "port", "service", "service", default)


def labelled_port_counts(fw: DataFrame, ports: DataFrame, default: str = "Other") -> DataFrame:
    """``dst_port, attack_count, service``: :func:`targeted_ports` labelled, in the same ranking."""
    return ranked(label_ports(targeted_ports(fw), ports, default=default), "attack_count", "dst_port")


def scan_targets(fw: DataFrame, threshold: int = 50) -> DataFrame:
    """``src_ip, dst_ip, ports_on_target, events_on_target`` for every target of each port scanner.

    Port scanners are the sources of :func:`port_scanners`; their per-target
    distinct ports come from the same collapsed (source, target, port) rows,
    joined to the scanner list (a shuffle join: the list is not assumed small).
    Ranked by source, then ports on the target descending, then target.
    """
    triples = fw.groupBy("src_ip", "dst_ip", "dst_port").agg(F.count(F.lit(1)).alias("__n"))
    per_target = triples.groupBy("src_ip", "dst_ip").agg(
        F.count("dst_port").alias("ports_on_target"), F.sum("__n").cast("bigint").alias("events_on_target"))
    scanners = port_scanners(fw, threshold).select("src_ip")
    return per_target.join(scanners, "src_ip", "left_semi").orderBy(
        F.col("src_ip").asc_nulls_last(), F.col("ports_on_target").desc(), F.col("dst_ip").asc_nulls_last())
