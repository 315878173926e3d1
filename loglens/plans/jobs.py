"""Batch jobs: read a log once, save the result tables, report findings.

Each job takes input and output locations as arguments.  It reads and
parses its log in a single pass into a compact rollup, which is persisted
(memory, spilling to disk) while the results are derived and saved, then
released; blocks lost with an executor are recomputed from the source, so a
job survives executor loss.  Results are saved in full as headed CSV
folders, overwriting earlier runs.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import rollups as RU
from loglens.operators.inspection import sampled_auth_profile, sampled_firewall_profile, sampled_web_profile
from loglens.operators.lookups import service_ports, status_meanings_table
from loglens.operators.report import BOARDS, hourly_series, leaderboard, port_leaderboard
from loglens.operators.ranking import share_of_total
from loglens.operators.tokens import token_counts
from loglens.sources.inventory import log_file_inventory
from loglens.sources.text import read_log_lines
from loglens.sources.results import read_result_csv, write_count_text, write_result_csv
from loglens.sources.tables import LINE_SCHEMA

AUTH_FINDINGS_SCHEMA = (
    "total_lines bigint, parsed_lines bigint, brute_force_sources bigint, failed bigint, "
    "top_username string, accepted_pct double"
)
FIREWALL_FINDINGS_SCHEMA = (
    "total_lines bigint, parsed_lines bigint, attacking_ips bigint, port_scanners bigint, "
    "top_port int, coordinated_targets bigint"
)
WEB_FINDINGS_SCHEMA = (
    "total_lines bigint, parsed_lines bigint, injection_attempts bigint, attacking_ips bigint, "
    "failed_requests bigint, top_path string"
)
COVERAGE_SCHEMA = "family string, total_lines bigint, parsed_lines bigint, rejected_lines bigint"


def read_line_source(spark: SparkSession, path: str | DataFrame, fmt: str | None = None) -> DataFrame:
    """A raw log as ``line_id, source_file, value``.

    ``path`` may be a Parquet line table (``fmt="parquet"``; guessed for a
    ``*.parquet`` path or a local folder of Parquet files) read with the
    fixed line schema, text logs (``fmt="text"``: ``line_id`` is then NULL
    and ``source_file`` the file), or an existing DataFrame.
    """
    if isinstance(path, DataFrame):
        return path
    if fmt is None:
        local_parquet = os.path.isdir(path) and any(f.endswith(".parquet") for f in os.listdir(path))
        fmt = "parquet" if path.endswith(".parquet") or local_parquet else "text"
    if fmt == "parquet":
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    text = read_log_lines(spark, path)
    return text.select(F.lit(None).cast("bigint").alias("line_id"),
                       F.col("_metadata.file_path").alias("source_file"), "value")


def _persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _save(results: dict[str, DataFrame], out_dir: str) -> None:
    for name, df in results.items():
        write_result_csv(df, os.path.join(out_dir, name))


def _findings_frame(spark: SparkSession, findings: DataFrame, schema: str) -> DataFrame:
    """The one-row findings as a small local DataFrame, so it outlives the released rollup."""
    return spark.createDataFrame([tuple(findings.first())], schema)


def ssh_bruteforce_job(spark: SparkSession, source, out_dir: str, threshold: int = 50) -> DataFrame:
    """Authentication job: saves ``brute_force_ips``, ``targeted_users``, ``attacks_by_hour``; returns findings.

    The log is read and parsed once into a compact rollup (see
    :mod:`loglens.operators.rollups`); all results and the raw and parsed
    line counts come from that rollup.
    """
    rollup = _persisted(RU.auth_rollup(read_line_source(spark, source)))
    try:
        _save({
            "brute_force_ips": RU.rollup_brute_force_ips(rollup, threshold),
            "targeted_users": RU.rollup_targeted_users(rollup),
            "attacks_by_hour": RU.rollup_attacks_by_hour(rollup),
        }, out_dir)
        return _findings_frame(spark, RU.rollup_auth_findings(rollup, threshold), AUTH_FINDINGS_SCHEMA)
    finally:
        rollup.unpersist()


def firewall_threat_job(spark: SparkSession, source, out_dir: str, scan_threshold: int = 50,
                        coordinated_threshold: int = 10) -> DataFrame:
    """Firewall job: saves ``top_attackers``, ``port_scanners``, ``targeted_ports``; returns findings."""
    rollup = _persisted(RU.firewall_rollup(read_line_source(spark, source)))
    try:
        _save({
            "top_attackers": RU.rollup_top_attackers(rollup),
            "port_scanners": RU.rollup_port_scanners(rollup, scan_threshold),
            "targeted_ports": RU.rollup_targeted_ports(rollup),
        }, out_dir)
        findings = RU.rollup_firewall_findings(rollup, scan_threshold, coordinated_threshold)
        return _findings_frame(spark, findings, FIREWALL_FINDINGS_SCHEMA)
    finally:
        rollup.unpersist()


def web_attack_job(spark: SparkSession, source, out_dir: str) -> DataFrame:
    """Web job: saves ``sql_injection_attempts`` (row by row), ``sql_attackers``, ``top_paths``,
    ``status_distribution``; returns findings."""
    rollup = _persisted(RU.web_rollup(read_line_source(spark, source)))
    try:
        _save({
            "sql_injection_attempts": RU.rollup_sql_injection_attempts(rollup),
            "sql_attackers": RU.rollup_sql_attackers(rollup),
            "top_paths": RU.rollup_top_paths(rollup),
            "status_distribution": RU.rollup_status_distribution(rollup),
        }, out_dir)
        return _findings_frame(spark, RU.rollup_web_findings(rollup), WEB_FINDINGS_SCHEMA)
    finally:
        rollup.unpersist()


def full_log_analysis_job(spark: SparkSession, auth_source, firewall_source, web_source, out_dir: str,
                          parallel: bool = True) -> DataFrame:
    """All three jobs in one application; returns ``family, total_lines, parsed_lines, rejected_lines``.

    With ``parallel`` the three jobs are submitted from separate threads, so
    their Spark jobs share the executors instead of waiting for each other;
    each job still reads and parses its own log once.
    """
    plan = (
        ("auth", ssh_bruteforce_job, auth_source),
        ("firewall", firewall_threat_job, firewall_source),
        ("web", web_attack_job, web_source),
    )
    if parallel:
        with ThreadPoolExecutor(max_workers=len(plan)) as pool:
            futures = [pool.submit(job, spark, source, out_dir) for _, job, source in plan]
            findings = [f.result().first() for f in futures]
    else:
        findings = [job(spark, source, out_dir).first() for _, job, source in plan]
    rows = [(family, f["total_lines"], f["parsed_lines"], f["total_lines"] - f["parsed_lines"])
            for (family, _, _), f in zip(plan, findings)]
    return spark.createDataFrame(rows, COVERAGE_SCHEMA)


COUNTERS = ("status", "ip", "username", "port")


def token_count_job(spark: SparkSession, source, out_dir: str) -> DataFrame:
    """Counts status words, IPs, user names and ports in the raw auth log.

    Each counter is saved as text lines ``<count> <token>`` in
    ``<out_dir>/<counter>``, overwriting; the saved files are read back as
    ``counter, token, count``.
    """
    counts = _persisted(token_counts(read_line_source(spark, source)))
    try:
        for counter in COUNTERS:
            ranked = counts.filter(F.col("counter") == counter).orderBy(F.col("count").desc(), "token")
            write_count_text(ranked, os.path.join(out_dir, counter))
    finally:
        counts.unpersist()
    return read_count_texts(spark, out_dir)


def read_count_texts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Saved count files read back as ``counter, token, count``, ranked per counter."""
    out = None
    for counter in COUNTERS:
        text = spark.read.text(os.path.join(out_dir, counter))
        part = text.select(
            F.lit(counter).alias("counter"),
            F.expr("substr(value, instr(value, ' ') + 1)").alias("token"),
            F.substring_index("value", " ", 1).cast("bigint").alias("count"),
        )
        out = part if out is None else out.unionByName(part)
    return out.orderBy("counter", F.col("count").desc(), "token")


def report_charts_job(spark: SparkSession, results_dir: str, ports: DataFrame | None = None) -> DataFrame:
    """``board, rank, label, count`` leaderboards from saved results (missing results give no rows).

    The other two charts' data, the hourly series and the status shares, is
    saved next to the results as ``hourly_attack_series`` and ``status_shares``.
    """
    for name, series in (("hourly_attack_series", hourly_chart), ("status_shares", status_chart)):
        chart = series(spark, results_dir)
        if chart is not None:
            write_result_csv(chart, os.path.join(results_dir, name), single_file=True)
    ports = ports if ports is not None else service_ports(spark)
    boards = []
    for board, key, count, k in BOARDS:
        result = read_result_csv(spark, results_dir, board)
        if result is None:
            continue
        if board == "targeted_ports":
            boards.append(port_leaderboard(result, ports, k))
        else:
            boards.append(leaderboard(result, board, key, count, k))
    if not boards:
        return spark.createDataFrame([], "board string, rank int, label string, count bigint")
    out = boards[0]
    for b in boards[1:]:
        out = out.unionByName(b)
    return out.orderBy("board", "rank")


def hourly_chart(spark: SparkSession, results_dir: str) -> DataFrame | None:
    """The hourly series with its night band, from the saved ``attacks_by_hour``."""
    by_hour = read_result_csv(spark, results_dir, "attacks_by_hour")
    return None if by_hour is None else hourly_series(by_hour)


def status_chart(spark: SparkSession, results_dir: str) -> DataFrame | None:
    """Status codes with share and largest marked, from the saved ``status_distribution``."""
    dist = read_result_csv(spark, results_dir, "status_distribution")
    return None if dist is None else share_of_total(dist, "count").orderBy(F.col("count").desc(), "status_code")


def sampled_log_inspection_job(spark: SparkSession, auth_lines: DataFrame, firewall_lines: DataFrame,
                               web_lines: DataFrame, ports: DataFrame, n: int = 100_000, seed: int = 0) -> DataFrame:
    """File sizes plus sampled profiles of all three logs, as ``family`` + profile rows.

    The inventory rows use dimension ``file``: key is the file, sample_count
    its line count and estimated_count its size in bytes.
    """
    inventory = log_file_inventory(auth_lines, firewall_lines, web_lines).filter(F.col("file_name").isNotNull())
    files = inventory.select(
        F.lit("files").alias("family"), F.lit("file").alias("dimension"), F.col("file_name").alias("key"),
        F.lit(None).cast("string").alias("label"), F.col("line_count").alias("sample_count"),
        F.col("size_bytes").alias("estimated_count"), F.col("size_mb").alias("pct"), F.lit(False).alias("flagged"),
    )
    # The three draws run their count actions from parallel threads.
    with ThreadPoolExecutor(max_workers=3) as pool:
        profiles = [f.result() for f in [
            pool.submit(lambda: sampled_auth_profile(auth_lines, n, seed).withColumn("family", F.lit("auth"))),
            pool.submit(lambda: sampled_firewall_profile(firewall_lines, ports, n, seed)
                        .withColumn("family", F.lit("firewall"))),
            pool.submit(lambda: sampled_web_profile(web_lines, status_meanings_table(spark), n, seed)
                        .withColumn("family", F.lit("web"))),
        ]]
    out = files
    for p in profiles:
        out = out.unionByName(p)
    return out.select("family", "dimension", "key", "label", "sample_count", "estimated_count", "pct", "flagged")
