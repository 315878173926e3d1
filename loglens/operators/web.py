"""Web access-log analyses over parsed requests (see ``parse_web``).

SQL-injection detection is a plain, case-insensitive substring test on the
request path with no URL decoding: ``%27`` does not match and a benign path
such as ``/dropdown`` does.  The signature and tool lists are parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.columns import contains_any, count_where, pct
from loglens.functions.patterns import ATTACK_TOOLS, SQL_INJECTION_LINE_SIGNATURES, SQL_INJECTION_SIGNATURES
from loglens.operators.lookups import label_with
from loglens.operators.ranking import count_by, ranked, share_of_total


def flag_sql_injection(web: DataFrame, signatures: Sequence[str] = SQL_INJECTION_SIGNATURES) -> DataFrame:
    """Adds ``is_sql_injection``: the lower-cased path contains a signature; never NULL."""
    return web.withColumn("is_sql_injection", contains_any(F.lower(F.col("path")), signatures))


def sql_injection_attempts(web: DataFrame, signatures: Sequence[str] = SQL_INJECTION_SIGNATURES) -> DataFrame:
    """``ip_address, timestamp, path, status_code`` of every flagged request (row-level export)."""
    return (
        flag_sql_injection(web, signatures)
        .filter("is_sql_injection")
        .select("ip_address", "timestamp", "path", "status_code")
    )


def flag_sql_injection_lines(
    lines: DataFrame, signatures: Sequence[str] = SQL_INJECTION_LINE_SIGNATURES
) -> DataFrame:
    """``line_id, value, is_sql_injection`` over raw lines, testing the whole lower-cased text."""
    return lines.select(
        "line_id", "value", contains_any(F.lower(F.col("value")), signatures).alias("is_sql_injection")
    )


def attack_tool_requests(web: DataFrame, tools: Sequence[str] = ATTACK_TOOLS) -> DataFrame:
    """Requests whose lower-cased user agent names an attack tool."""
    return web.filter(contains_any(F.lower(F.col("user_agent")), tools))


def failed_requests(web: DataFrame) -> DataFrame:
    """Requests that ended in a client or server error (status 400-599)."""
    return web.filter(F.col("status_code").between(400, 599))


def with_base_path(web: DataFrame) -> DataFrame:
    """Adds ``base_path``: the path before its first ``?`` (empty when it starts with one)."""
    return web.withColumn("base_path", F.substring_index(F.col("path"), "?", 1))


def sql_injection_rate(web: DataFrame, signatures: Sequence[str] = SQL_INJECTION_SIGNATURES) -> DataFrame:
    """One row ``total_requests, injection_attempts, pct``."""
    flagged = flag_sql_injection(web, signatures)
    return flagged.agg(
        F.count(F.lit(1)).alias("total_requests"),
        count_where(F.col("is_sql_injection")).alias("injection_attempts"),
    ).withColumn("pct", pct(F.col("injection_attempts"), F.col("total_requests")))


def sql_attackers(web: DataFrame, signatures: Sequence[str] = SQL_INJECTION_SIGNATURES) -> DataFrame:
    """``ip_address, injection_attempts``: flagged requests per client, ranked."""
    return count_by(sql_injection_attempts(web, signatures), "ip_address", "injection_attempts")


def status_distribution(web: DataFrame) -> DataFrame:
    """``status_code, count``: requests per status, ranked."""
    return count_by(web, "status_code", "count")


def top_full_paths(web: DataFrame) -> DataFrame:
    """``path, request_count``: requests per full path (query string included), ranked."""
    return count_by(web, "path", "request_count")


def top_paths(web: DataFrame) -> DataFrame:
    """``base_path, request_count``: requests per base path, ranked."""
    return count_by(with_base_path(web), "base_path", "request_count")


def attack_tool_agents(web: DataFrame, tools: Sequence[str] = ATTACK_TOOLS) -> DataFrame:
    """``user_agent, count``: attack-tool requests per agent string as written, ranked."""
    return count_by(attack_tool_requests(web, tools), "user_agent", "count")


def method_distribution(web: DataFrame) -> DataFrame:
    """``method, count``: requests per method, ranked."""
    return count_by(web, "method", "count")


def top_clients(web: DataFrame) -> DataFrame:
    """``ip_address, request_count``: requests per client address, ranked."""
    return count_by(web, "ip_address", "request_count")


def failed_request_rate(web: DataFrame) -> DataFrame:
    """One row ``total_requests, failed_requests, pct`` for 4xx and 5xx responses."""
    return web.agg(
        F.count(F.lit(1)).alias("total_requests"),
        count_where(F.col("status_code").between(400, 599)).alias("failed_requests"),
    ).withColumn("pct", pct(F.col("failed_requests"), F.col("total_requests")))


def status_shares(web: DataFrame) -> DataFrame:
    """``status_code, count, pct, is_max`` behind the status pie chart."""
    return ranked(share_of_total(status_distribution(web), "count"), "count", "status_code")


def status_meanings(web: DataFrame, meanings: DataFrame) -> DataFrame:
    """``status_code, meaning, count, pct`` for the named codes that occur; pct is over all requests.

    One aggregate gives every code's count; the share uses the grand total
    from the same aggregate, then the tiny meanings table is inner-joined.
    """
    shares = share_of_total(web.groupBy("status_code").agg(F.count(F.lit(1)).alias("count")), "count")
    lk = meanings.select("status_code", "meaning")
    joined = shares.join(lk, "status_code", "inner")
    return joined.select("status_code", "meaning", "count", "pct").orderBy("status_code")


def label_status_codes(counts: DataFrame, meanings: DataFrame, default: str = "Unknown") -> DataFrame:
    """Adds ``meaning`` by status code (``default`` when unknown), ordered by code."""
    return (
        label_with(counts, "status_code", meanings, "status_code", "meaning", "meaning", default)
        .orderBy(F.col("status_code").asc_nulls_last())
    )
