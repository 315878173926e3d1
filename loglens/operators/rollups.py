"""One-pass rollups of a raw log, and every job result derived from them.

A job needs several results from the same log (per address, per user, per
hour, per port ...).  Instead of keeping the whole parsed table and scanning
it once per result, each job reads and parses the raw log exactly once and
counts it by several groupings at a time (``GROUPING SETS``), one for each
result.  Counts are combined map-side, so what is shuffled and kept grows with
the distinct addresses, users, ports or paths, not with the lines.  The column
``level`` tells the groupings apart.  One of them covers the whole log, so raw
and parsed line counts come from the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.columns import contains_any, count_where, pct
from loglens.functions.patterns import SQL_INJECTION_SIGNATURES
from loglens.operators.parse import parse_auth, parse_firewall, parse_web
from loglens.operators.ranking import ranked

AUTH_KEYS = ("ip_address", "username", "hour_of_day")
FIREWALL_KEYS = ("src_ip", "dst_port", "dst_ip")
WEB_KEYS = ("ip_address", "timestamp", "path", "status_code", "base_path")
FLAGGED_REQUEST = WEB_KEYS[:4]
#: Repeats of one request that are written out by one row of the expansion.
REPEATS = 10_000


def _level(keys: Sequence[str], kept: Sequence[str]) -> int:
    """The grouping id of the rows grouped by ``kept``: a bit for each other key, the last key's the lowest."""
    return sum(1 << i for i, key in enumerate(reversed(keys)) if key not in kept)


def _at(keys: Sequence[str], *kept: str) -> Column:
    return F.col("level") == _level(keys, kept)


def _grouped(rows: DataFrame, keys: Sequence[str], sets: Sequence[Sequence[str]], *counts: Column) -> DataFrame:
    return rows.groupingSets([list(s) for s in sets], *keys).agg(F.grouping_id().alias("level"), *counts)


def _sum_where(cond: Column, value: str) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0)).cast("bigint").alias(value)


def _top_key(cond: Column, key: str, count: str) -> Column:
    """The key with the largest count among rows where ``cond``, ties to the smallest key."""
    return F.min_by(F.col(key), F.when(cond, F.struct((-F.col(count)).alias("n"), F.col(key).alias("k"))))


# ---- authentication --------------------------------------------------------

def auth_rollup(lines: DataFrame) -> DataFrame:
    """``level, ip_address, username, hour_of_day, total_lines, parsed_lines, failed, accepted`` of an auth log.

    Keys are those of failed logins; everything else counts under NULL keys.
    """
    auth = parse_auth(lines, keep_rejected=True)
    failed = F.coalesce(F.col("parsed") & (F.col("status") == "Failed"), F.lit(False))
    staged = auth.select(
        "parsed", failed.alias("is_failed"), (F.col("parsed") & (F.col("status") == "Accepted")).alias("is_accepted"),
        F.when(failed, F.col("ip_address")).alias("ip_address"), F.when(failed, F.col("username")).alias("username"),
        F.when(failed, F.hour("timestamp")).cast("int").alias("hour_of_day"))
    return _grouped(staged, AUTH_KEYS, [[k] for k in AUTH_KEYS] + [[]], F.count(F.lit(1)).alias("total_lines"),
                    count_where(F.col("parsed")).alias("parsed_lines"), count_where(F.col("is_failed")).alias("failed"),
                    count_where(F.col("is_accepted")).alias("accepted"))


def _failures(r: DataFrame, key: str, name: str) -> DataFrame:
    return r.filter(_at(AUTH_KEYS, key) & (F.col("failed") > 0)).select(key, F.col("failed").alias(name))


def rollup_brute_force_ips(r: DataFrame, threshold: int = 50) -> DataFrame:
    """Brute-force sources (as ``brute_force_ips``) from an auth rollup."""
    return ranked(_failures(r, "ip_address", "failed_attempts").filter(F.col("failed_attempts") > threshold), "failed_attempts", "ip_address")


def rollup_targeted_users(r: DataFrame) -> DataFrame:
    """Failures per user name (as ``targeted_users``) from an auth rollup."""
    return ranked(_failures(r, "username", "attack_count"), "attack_count", "username")


def rollup_attacks_by_hour(r: DataFrame) -> DataFrame:
    """Failures per hour (as ``attacks_by_hour``) from an auth rollup."""
    return _failures(r, "hour_of_day", "attack_count").orderBy(F.col("hour_of_day").asc_nulls_last())


def rollup_auth_findings(r: DataFrame, threshold: int = 50) -> DataFrame:
    """``total_lines, parsed_lines, brute_force_sources, failed, top_username, accepted_pct`` (one row)."""
    whole = _at(AUTH_KEYS)
    return r.agg(
        _sum_where(whole, "total_lines"), _sum_where(whole, "parsed_lines"),
        count_where(_at(AUTH_KEYS, "ip_address") & (F.col("failed") > threshold)).alias("brute_force_sources"),
        _sum_where(whole, "failed"), _top_key(_at(AUTH_KEYS, "username") & (F.col("failed") > 0), "username", "failed").alias("top_username"),
        _sum_where(whole, "accepted"),
    ).select("total_lines", "parsed_lines", "brute_force_sources", "failed", "top_username",
             pct(F.col("accepted"), F.col("parsed_lines")).alias("accepted_pct"))


# ---- firewall ----------------------------------------------------------------

def firewall_rollup(lines: DataFrame) -> DataFrame:
    """``level, src_ip, dst_port, dst_ip, total_lines, events`` of a firewall log.

    Distinct counts need the pairs of source and port and of source and target; all other counts are sums over them.
    """
    fw = parse_firewall(lines, keep_rejected=True)
    return _grouped(fw, FIREWALL_KEYS, [["src_ip", "dst_port"], ["src_ip", "dst_ip"], []],
                    F.count(F.lit(1)).alias("total_lines"), count_where(F.col("parsed")).alias("events"))


def _pairs(r: DataFrame, *kept: str) -> DataFrame:
    return r.filter(_at(FIREWALL_KEYS, *kept) & (F.col("events") > 0))


def _events_by(r: DataFrame, key: str, name: str) -> DataFrame:
    return ranked(_pairs(r, "src_ip", "dst_port").groupBy(key).agg(F.sum("events").cast("bigint").alias(name)), name, key)


def rollup_top_attackers(r: DataFrame) -> DataFrame:
    """Events per source (as ``top_attackers``) from a firewall rollup."""
    return _events_by(r, "src_ip", "blocked_attempts")


def rollup_targeted_ports(r: DataFrame) -> DataFrame:
    """Events per port (as ``targeted_ports``) from a firewall rollup."""
    return _events_by(r, "dst_port", "attack_count")


def _distinct_from(r: DataFrame, key: str, value: str, distinct_name: str, total_name: str) -> DataFrame:
    return _pairs(r, key, value).groupBy(key).agg(F.count(value).alias(distinct_name), F.sum("events").cast("bigint").alias(total_name))


def rollup_port_scanners(r: DataFrame, threshold: int = 50) -> DataFrame:
    """Sources above ``threshold`` distinct ports (as ``port_scanners``) from a firewall rollup."""
    per = _distinct_from(r, "src_ip", "dst_port", "unique_ports_scanned", "total_attempts")
    return ranked(per.filter(F.col("unique_ports_scanned") > threshold), "unique_ports_scanned", "src_ip")


def rollup_firewall_findings(r: DataFrame, scan_threshold: int = 50, coordinated_threshold: int = 10) -> DataFrame:
    """``total_lines, parsed_lines, attacking_ips, port_scanners, top_port, coordinated_targets`` (one row).

    The pairs are counted once more, per source, per port and per target, and these counts are summed up.
    """
    ports, targets = _at(FIREWALL_KEYS, "src_ip", "dst_port"), _at(FIREWALL_KEYS, "src_ip", "dst_ip")

    def keyed(kind: str, key: str | None, value: Column) -> Column:
        keys = [(F.col(k) if k == key else F.lit(None).cast(r.schema[k].dataType)).alias(k) for k in FIREWALL_KEYS]
        return F.struct(F.lit(kind).alias("kind"), *keys, value.cast("string").alias("value"))

    kinds = (F.when(ports, F.array(keyed("source", "src_ip", F.col("dst_port")), keyed("port", "dst_port", F.lit(None))))
             .when(targets, F.array(keyed("target", "dst_ip", F.col("src_ip")))).otherwise(F.array(keyed("log", None, F.lit(None)))))
    per_key = r.filter((F.col("events") > 0) | _at(FIREWALL_KEYS)).select("total_lines", "events", F.inline(kinds)).groupBy(
        "kind", *FIREWALL_KEYS).agg(F.sum("total_lines").alias("total_lines"), F.sum("events").alias("parsed_lines"), F.count("value").alias("values"))
    kind, many = F.col("kind"), F.col("values")
    return per_key.agg(
        _sum_where(kind == "log", "total_lines"), _sum_where(kind == "log", "parsed_lines"),
        count_where(kind == "source").alias("attacking_ips"),
        count_where((kind == "source") & (many > scan_threshold)).alias("port_scanners"),
        _top_key(kind == "port", "dst_port", "parsed_lines").alias("top_port"),
        count_where((kind == "target") & (many > coordinated_threshold)).alias("coordinated_targets"))


# ---- web -------------------------------------------------------------------------

def web_rollup(lines: DataFrame, signatures: Sequence[str] = SQL_INJECTION_SIGNATURES) -> DataFrame:
    """``level, ip_address, timestamp, path, status_code, base_path, total_lines, requests, injections, failed_requests``.

    Requests count by base path and by status.  Flagged requests also count by
    address, time, path and status, so that the row-level injection export can
    be rebuilt; all others have NULL for the first three.
    """
    web = parse_web(lines, keep_rejected=True)
    flag = F.coalesce(F.col("parsed") & contains_any(F.lower(F.col("path")), signatures), F.lit(False))
    staged = web.select(
        "parsed", flag.alias("flagged"), *[F.when(flag, F.col(c)).alias(c) for c in ("ip_address", "timestamp", "path")],
        "status_code", F.substring_index("path", "?", 1).alias("base_path"),
        (F.col("parsed") & F.col("status_code").between(400, 599)).alias("is_failed"))
    return _grouped(staged, WEB_KEYS, [FLAGGED_REQUEST, ["base_path"], ["status_code"], []], F.count(F.lit(1)).alias("total_lines"),
                    count_where(F.col("parsed")).alias("requests"), count_where(F.col("flagged")).alias("injections"),
                    count_where(F.col("is_failed")).alias("failed_requests"))


def _flagged(r: DataFrame) -> DataFrame:
    return r.filter(_at(WEB_KEYS, *FLAGGED_REQUEST) & (F.col("injections") > 0))


def rollup_sql_injection_attempts(r: DataFrame) -> DataFrame:
    """Every flagged request (as ``sql_injection_attempts``), repeats expanded, from a web rollup.

    Counts are first dealt into parts of at most ``REPEATS``, so no row grows with how often a request was repeated.
    """
    columns = ("ip_address", "timestamp", "path", "status_code")
    part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(injections - 1) DIV {REPEATS}"))).alias("part")
    parts = _flagged(r).select(*columns, "injections", part)
    left = F.least(F.col("injections") - F.col("part") * REPEATS, F.lit(REPEATS))
    return parts.select(*columns, F.explode(F.sequence(F.lit(1).cast("bigint"), left)).alias("_i")).drop("_i")


def rollup_sql_attackers(r: DataFrame) -> DataFrame:
    """Flagged requests per client (as ``sql_attackers``) from a web rollup."""
    per = _flagged(r).groupBy("ip_address").agg(F.sum("injections").cast("bigint").alias("injection_attempts"))
    return ranked(per, "injection_attempts", "ip_address")


def _requests_by(r: DataFrame, key: str, name: str) -> DataFrame:
    return ranked(r.filter(_at(WEB_KEYS, key) & (F.col("requests") > 0)).select(key, F.col("requests").alias(name)), name, key)


def rollup_top_paths(r: DataFrame) -> DataFrame:
    """Requests per base path (as ``top_paths``) from a web rollup."""
    return _requests_by(r, "base_path", "request_count")


def rollup_status_distribution(r: DataFrame) -> DataFrame:
    """Requests per status (as ``status_distribution``) from a web rollup."""
    return _requests_by(r, "status_code", "count")


def rollup_web_findings(r: DataFrame) -> DataFrame:
    """``total_lines, parsed_lines, injection_attempts, attacking_ips, failed_requests, top_path`` (one row)."""
    whole = _at(WEB_KEYS)
    return r.agg(
        _sum_where(whole, "total_lines"), _sum_where(whole, "requests").alias("parsed_lines"),
        _sum_where(whole, "injections").alias("injection_attempts"),
        F.count_distinct(F.when(_at(WEB_KEYS, *FLAGGED_REQUEST) & (F.col("injections") > 0), F.col("ip_address"))).alias("attacking_ips"),
        _sum_where(whole, "failed_requests"),
        _top_key(_at(WEB_KEYS, "base_path") & (F.col("requests") > 0), "base_path", "requests").alias("top_path"))
