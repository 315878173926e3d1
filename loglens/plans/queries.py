"""Named analyses over a data set folder, each a function ``(spark, base) -> DataFrame``.

``base`` is a folder holding the log tables described in
:mod:`loglens.sources.tables`.  Each function reads only the tables it
needs and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import auth as A
from loglens.operators import parse as P
from loglens.operators import bursts as B
from loglens.operators import campaigns as CA
from loglens.operators import correlate as C
from loglens.operators import firewall as FW
from loglens.operators import networks as N
from loglens.operators import report as R
from loglens.operators import rollups as RU
from loglens.operators import tokens as T
from loglens.operators import web as W
from loglens.operators.sessions import session_durations as _session_durations
from loglens.operators.templates import rejected_line_templates as _rejected_line_templates
from loglens.plans import jobs as J
from loglens.plans import security_jobs as SJ
from loglens.sources import inventory as I
from loglens.sources import render as RL
from loglens.sources import text as TX
from loglens.operators.lookups import status_meanings_table
from loglens.operators.parse import parse_auth as _parse_auth
from loglens.operators.parse import parse_firewall as _parse_firewall
from loglens.operators.parse import parse_web as _parse_web
from loglens.sources.tables import (
    LINE_SCHEMA, LINE_TABLES, read_lines, read_lines_with_position, read_messages, read_port_services, table_path,
)
from loglens.sources.workspace import new_work_dir
from loglens.streaming import aggregates as AGG
from loglens.streaming import bursts as LB
from loglens.streaming import compromised as CO
from loglens.streaming import ingest as ING
from loglens.streaming import monitor as MON
from loglens.streaming import publish as PUB
from loglens.streaming.sources import read_line_files, read_message_files


def _auth(spark: SparkSession, base: str) -> DataFrame:
    return _parse_auth(read_lines(spark, base, "auth"))


def _fw(spark: SparkSession, base: str) -> DataFrame:
    return _parse_firewall(read_lines(spark, base, "firewall"))


def _web(spark: SparkSession, base: str) -> DataFrame:
    return _parse_web(read_lines(spark, base, "web"))


# ---- parsing -------------------------------------------------------------

def parse_auth(spark: SparkSession, base: str) -> DataFrame:
    """Typed SSH login rows of the authentication log."""
    return _auth(spark, base)


def parse_firewall(spark: SparkSession, base: str) -> DataFrame:
    """Typed connection events of the firewall log."""
    return _fw(spark, base)


def parse_web(spark: SparkSession, base: str) -> DataFrame:
    """Typed requests of the web access log."""
    return _web(spark, base)


# ---- authentication ------------------------------------------------------

def failed_logins(spark: SparkSession, base: str) -> DataFrame:
    """Failed SSH login rows."""
    return A.failed_logins(_auth(spark, base))


def failed_logins_by_ip(spark: SparkSession, base: str) -> DataFrame:
    """Failed logins per source address, ranked."""
    return A.failed_logins_by_ip(_auth(spark, base))


def brute_force_ips(spark: SparkSession, base: str) -> DataFrame:
    """Sources with more than 50 failed logins."""
    return A.brute_force_ips(_auth(spark, base))


def targeted_users(spark: SparkSession, base: str) -> DataFrame:
    """Failed logins per user name, ranked."""
    return A.targeted_users(_auth(spark, base))


def attacks_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Failed logins per hour of day."""
    return A.attacks_by_hour(_auth(spark, base))


def attacks_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Failed logins per weekday (1 = Sunday)."""
    return A.attacks_by_weekday(_auth(spark, base))


def login_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Parsed logins per status."""
    return A.login_status_counts(_auth(spark, base))


def login_rates(spark: SparkSession, base: str) -> DataFrame:
    """Login totals with failed and accepted shares."""
    return A.login_rates(_auth(spark, base))


def dotted_usernames(spark: SparkSession, base: str) -> DataFrame:
    """Five distinct dotted failed-login user names."""
    return A.dotted_usernames(_auth(spark, base))


# ---- firewall ------------------------------------------------------------

def top_attackers(spark: SparkSession, base: str) -> DataFrame:
    """Firewall events per source, ranked."""
    return FW.top_attackers(_fw(spark, base))


def top_targets(spark: SparkSession, base: str) -> DataFrame:
    """Firewall events per destination, ranked."""
    return FW.top_targets(_fw(spark, base))


def port_scanners(spark: SparkSession, base: str) -> DataFrame:
    """Sources hitting more than 50 distinct ports."""
    return FW.port_scanners(_fw(spark, base))


def targeted_ports(spark: SparkSession, base: str) -> DataFrame:
    """Firewall events per destination port, ranked."""
    return FW.targeted_ports(_fw(spark, base))


def protocol_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Firewall events per protocol word."""
    return FW.protocol_distribution(_fw(spark, base))


def coordinated_attacks(spark: SparkSession, base: str) -> DataFrame:
    """Destinations hit by more than 10 distinct sources."""
    return FW.coordinated_attacks(_fw(spark, base))


def service_port_hits(spark: SparkSession, base: str) -> DataFrame:
    """Firewall events on each known service port."""
    return FW.service_port_hits(_fw(spark, base), read_port_services(spark, base))


def label_ports(spark: SparkSession, base: str) -> DataFrame:
    """Port counts labelled with their service, unknown ports as Other."""
    return FW.labelled_port_counts(_fw(spark, base), read_port_services(spark, base))


# ---- web -----------------------------------------------------------------

def flag_sql_injection(spark: SparkSession, base: str) -> DataFrame:
    """Parsed requests with their SQL-injection flag."""
    return W.flag_sql_injection(_web(spark, base))


def sql_injection_attempts(spark: SparkSession, base: str) -> DataFrame:
    """Row-level export of flagged requests."""
    return W.sql_injection_attempts(_web(spark, base))


def flag_sql_injection_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw web lines with a whole-line SQL-injection flag."""
    return W.flag_sql_injection_lines(read_lines(spark, base, "web"))


def attack_tool_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests sent by known attack tools."""
    return W.attack_tool_requests(_web(spark, base))


def failed_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests with status 400-599."""
    return W.failed_requests(_web(spark, base))


def with_base_path(spark: SparkSession, base: str) -> DataFrame:
    """Paths with their base path."""
    return W.with_base_path(_web(spark, base)).select("line_id", "path", "base_path")


def sql_injection_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of requests flagged as SQL injection."""
    return W.sql_injection_rate(_web(spark, base))


def sql_attackers(spark: SparkSession, base: str) -> DataFrame:
    """Flagged requests per client, ranked."""
    return W.sql_attackers(_web(spark, base))


def status_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Requests per status code, ranked."""
    return W.status_distribution(_web(spark, base))


def top_full_paths(spark: SparkSession, base: str) -> DataFrame:
    """Requests per full path, ranked."""
    return W.top_full_paths(_web(spark, base))


def top_paths(spark: SparkSession, base: str) -> DataFrame:
    """Requests per base path, ranked."""
    return W.top_paths(_web(spark, base))


def attack_tool_agents(spark: SparkSession, base: str) -> DataFrame:
    """Attack-tool requests per agent string, ranked."""
    return W.attack_tool_agents(_web(spark, base))


def method_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Requests per method, ranked."""
    return W.method_distribution(_web(spark, base))


def top_clients(spark: SparkSession, base: str) -> DataFrame:
    """Requests per client, ranked."""
    return W.top_clients(_web(spark, base))


def failed_request_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of requests with status 4xx or 5xx."""
    return W.failed_request_rate(_web(spark, base))


def status_shares(spark: SparkSession, base: str) -> DataFrame:
    """Status codes with their share and the largest marked."""
    return W.status_shares(_web(spark, base))


def status_meanings(spark: SparkSession, base: str) -> DataFrame:
    """Counts and shares of the five named status codes."""
    return W.status_meanings(_web(spark, base), status_meanings_table(spark))


def label_status_codes(spark: SparkSession, base: str) -> DataFrame:
    """Status counts labelled with their meaning, unknown codes as Unknown."""
    return W.label_status_codes(W.status_distribution(_web(spark, base)), status_meanings_table(spark))


# ---- token scans ---------------------------------------------------------

def extract_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every status, IPv4, user-name and port token in the raw auth log."""
    return T.extract_tokens(read_lines(spark, base, "auth"))


def auth_ip_activity(spark: SparkSession, base: str) -> DataFrame:
    """IPv4 token occurrences per address in the raw auth log."""
    return T.auth_ip_activity(read_lines(spark, base, "auth"))


def auth_unique_ips(spark: SparkSession, base: str) -> DataFrame:
    """IPv4 token mentions and distinct addresses in the raw auth log."""
    return T.auth_unique_ips(read_lines(spark, base, "auth"))


def auth_user_activity(spark: SparkSession, base: str) -> DataFrame:
    """Login attempts per user name in the raw auth log, any status."""
    return T.auth_user_activity(read_lines(spark, base, "auth"))


def auth_port_activity(spark: SparkSession, base: str) -> DataFrame:
    """Port mentions in the raw auth log, labelled with their service."""
    return T.auth_port_activity(read_lines(spark, base, "auth"), read_port_services(spark, base))


# ---- time-bounded and cross-family detectors ----------------------------

def login_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Sources with at least 100 failed logins inside some 30-minute span."""
    return B.login_bursts(_auth(spark, base))


def fast_port_scans(spark: SparkSession, base: str) -> DataFrame:
    """Source-target pairs with at least 100 distinct ports inside some 2-minute span."""
    return B.fast_port_scans(_fw(spark, base))


def cross_family_attackers(spark: SparkSession, base: str) -> DataFrame:
    """Addresses attacking in at least two log families."""
    return C.cross_family_attackers(_auth(spark, base), _fw(spark, base), _web(spark, base))


# ---- report data ---------------------------------------------------------

def brute_force_severity(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 brute-force sources in two severity tiers."""
    return R.brute_force_severity(_auth(spark, base))


def hourly_attack_series(spark: SparkSession, base: str) -> DataFrame:
    """Hourly failed-login series with the night band marked."""
    return R.hourly_attack_series(_auth(spark, base))


# ---- data set description and line rendering ------------------------------

def log_file_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Line count and size of every collected file, plus a total row."""
    return I.log_file_inventory(*(read_lines(spark, base, f) for f in ("auth", "firewall", "web")))


def dataset_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Event time range and parsed counts per family, saved as JSON and read back."""
    manifest = I.dataset_manifest(_auth(spark, base), _fw(spark, base), _web(spark, base))
    path = new_work_dir(spark, "dataset_manifest")
    I.write_manifest_json(manifest, path)
    return I.read_manifest_json(spark, path)


def render_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """Parsed rows rendered back to log lines, appended to a log folder and read back."""
    rendered = RL.render_log_lines(_auth(spark, base), _fw(spark, base), _web(spark, base))
    folder = new_work_dir(spark, "rendered_logs")
    RL.append_log_lines(rendered, folder)
    return TX.read_log_lines(spark, folder, "family string").select("family", "value")


# ---- sampling and estimates ----------------------------------------------


# ---- whole jobs ------------------------------------------------------------

def _lines_path(base: str, family: str) -> str:
    return table_path(base, LINE_TABLES[family])


def ssh_bruteforce_job(spark: SparkSession, base: str) -> DataFrame:
    """The authentication job, saving into a fresh work folder."""
    return J.ssh_bruteforce_job(spark, _lines_path(base, "auth"), new_work_dir(spark, "ssh_bruteforce_job"))


def firewall_threat_job(spark: SparkSession, base: str) -> DataFrame:
    """The firewall job, saving into a fresh work folder."""
    return J.firewall_threat_job(spark, _lines_path(base, "firewall"), new_work_dir(spark, "firewall_threat_job"))


def web_attack_job(spark: SparkSession, base: str) -> DataFrame:
    """The web job, saving into a fresh work folder."""
    return J.web_attack_job(spark, _lines_path(base, "web"), new_work_dir(spark, "web_attack_job"))


def full_log_analysis_job(spark: SparkSession, base: str) -> DataFrame:
    """All three jobs; parsed and rejected line counts per family."""
    return J.full_log_analysis_job(spark, _lines_path(base, "auth"), _lines_path(base, "firewall"),
                                   _lines_path(base, "web"), new_work_dir(spark, "full_log_analysis_job"))


def token_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of the raw auth log, saved as text and read back."""
    return J.token_count_job(spark, _lines_path(base, "auth"), new_work_dir(spark, "token_count_job"))


def report_charts_job(spark: SparkSession, base: str) -> DataFrame:
    """Leaderboards read from the saved results of a full analysis."""
    out = new_work_dir(spark, "report_charts_job")
    J.full_log_analysis_job(spark, _lines_path(base, "auth"), _lines_path(base, "firewall"),
                            _lines_path(base, "web"), out)
    return J.report_charts_job(spark, out, read_port_services(spark, base))


def sampled_log_inspection_job(spark: SparkSession, base: str, n: int = 100_000, seed: int = 0) -> DataFrame:
    """File sizes and sampled profiles of all three logs."""
    return J.sampled_log_inspection_job(
        spark, read_lines_with_position(spark, base, "auth"), read_lines_with_position(spark, base, "firewall"),
        read_lines_with_position(spark, base, "web"), read_port_services(spark, base), n, seed,
    )


# ---- live events -------------------------------------------------------------

def _message_stream(spark: SparkSession, base: str) -> DataFrame:
    return read_message_files(spark, table_path(base, "log_messages"))


def _wait(*streams) -> None:
    for s in streams:
        s.awaitTermination()


def _monitor(spark: SparkSession, base: str, outputs) -> str:
    work = new_work_dir(spark, "live_monitor")
    root = os.path.join(work, "out")
    _wait(MON.run_monitor(_message_stream(spark, base), root, os.path.join(work, "checkpoint"),
                          MON.MonitorBatch(root, outputs=outputs)))
    return root


def firewall_milestones(spark: SparkSession, base: str) -> DataFrame:
    """Each multiple of 50 firewall messages reached by a replay of the event topics."""
    root = _monitor(spark, base, ("firewall_milestones",))
    return MON.read_output(spark, root, "firewall_milestones", MON.ALERT_SCHEMAS["firewall_milestones"])


def stats_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Running counters as of every 100th message of a replay of the event topics."""
    root = _monitor(spark, base, ("stats_snapshots",))
    return MON.monitor_snapshots(spark, root).orderBy("message_count")


def live_security_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Final counters, duration and rate of the live monitor over a replay of the event topics."""
    return MON.monitor_summary(spark, _monitor(spark, base, MON.OUTPUTS))


def stream_summary_rates(spark: SparkSession, base: str) -> DataFrame:
    """Totals of the live monitor over a replay of the event topics, with arrival and processing rate."""
    return MON.monitor_rates(spark, _monitor(spark, base, MON.OUTPUTS))


def _live_counts(spark: SparkSession, base: str, name: str, make, schema: str) -> str:
    work = new_work_dir(spark, name)
    root = os.path.join(work, "live")
    _wait(AGG.run_updates(make(_message_stream(spark, base)), root, os.path.join(work, "checkpoint"),
                          AGG.KEYS[schema], schema))
    return root


def stream_brute_force_ips(spark: SparkSession, base: str) -> DataFrame:
    """Live list of addresses with more than 50 failed logins in the event stream."""
    return AGG.brute_force_view(spark, _live_counts(spark, base, "stream_brute_force_ips", AGG.failed_login_counts,
                                                   AGG.BRUTE_FORCE_SCHEMA))


def stream_port_scanners(spark: SparkSession, base: str) -> DataFrame:
    """Live list of sources with more than 50 distinct ports in the event stream."""
    return AGG.port_scanner_view(spark, _live_counts(spark, base, "stream_port_scanners", AGG.port_pair_counts,
                                                   AGG.PORT_PAIR_SCHEMA))


def stream_sql_attackers(spark: SparkSession, base: str) -> DataFrame:
    """Live count of labelled SQL-injection messages per address."""
    return AGG.sql_attacker_view(spark, _live_counts(spark, base, "stream_sql_attackers", AGG.sql_attacker_counts,
                                                  AGG.SQL_ATTACKER_SCHEMA))


def auth_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The typed login table built by streaming the auth lines."""
    work = new_work_dir(spark, "auth_stream_ingest")
    lines = read_line_files(spark, table_path(base, LINE_TABLES["auth"]))
    sink = os.path.join(work, "ingested")
    _wait(ING.start_ingest(lines, sink, os.path.join(work, "checkpoint")))
    return ING.read_ingested(spark, sink)


def event_publish_job(spark: SparkSession, base: str) -> DataFrame:
    """Parsed rows published as JSON events to an offline topic sink and read back."""
    events = PUB.publish_events(_auth(spark, base), _fw(spark, base), _web(spark, base))
    folder = new_work_dir(spark, "event_publish_job")
    PUB.write_event_files(events, folder)
    return spark.read.schema("value string, topic string").parquet(folder).select("topic", "value")


# ---- summaries -------------------------------------------------------------

def auth_findings(spark: SparkSession, base: str) -> DataFrame:
    """One-row summary of the authentication log: brute-force sources, failures, top user, accepted share."""
    return RU.rollup_auth_findings(RU.auth_rollup(read_lines(spark, base, "auth"))).drop("total_lines", "parsed_lines")


def firewall_findings(spark: SparkSession, base: str) -> DataFrame:
    """One-row summary of the firewall log: sources, port scanners, top port, coordinated targets."""
    return RU.rollup_firewall_findings(RU.firewall_rollup(read_lines(spark, base, "firewall"))).drop("total_lines", "parsed_lines")


def web_findings(spark: SparkSession, base: str) -> DataFrame:
    """One-row summary of the web log: injections, injecting clients, failed requests, top base path."""
    return RU.rollup_web_findings(RU.web_rollup(read_lines(spark, base, "web"))).drop("total_lines", "parsed_lines")


def parse_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Raw, parsed and rejected line counts of each log family, without running the jobs."""
    parts = [
        P.parse_coverage(read_lines(spark, base, fam), fam).select(F.lit(fam).alias("family"), "*")
        for fam in ("auth", "firewall", "web")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def login_burst_spans(spark: SparkSession, base: str) -> DataFrame:
    """Each login-burst source with the start and end of its busiest 30-minute span."""
    return B.login_burst_spans(_auth(spark, base))


def scan_targets(spark: SparkSession, base: str) -> DataFrame:
    """Targets swept by each port-scanning source, with ports and events per target."""
    return FW.scan_targets(_fw(spark, base))


def password_spray_sources(spark: SparkSession, base: str) -> DataFrame:
    """Sources failing logins on at least 10 distinct user names inside some 10-minute span."""
    return B.password_spray_sources(_auth(spark, base))


def attacker_timeline(spark: SparkSession, base: str) -> DataFrame:
    """First and last sighting and event count of each attacking address per log family."""
    return C.attacker_timeline(_auth(spark, base), _fw(spark, base), _web(spark, base))


def brute_force_successes(spark: SparkSession, base: str) -> DataFrame:
    """Successful logins preceded by at least 20 failures for the same user and source within 30 minutes."""
    return B.brute_force_successes(_auth(spark, base))


def session_durations(spark: SparkSession, base: str) -> DataFrame:
    """When the session of each accepted SSH login was closed, and how long it stayed open."""
    sessions = spark.read.schema(LINE_SCHEMA).parquet(table_path(base, "session_lines"))
    return _session_durations(read_lines(spark, base, "auth"), sessions)


# ---- jobs over all three logs -------------------------------------------------------------

def _logs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _auth(spark, base), _fw(spark, base), _web(spark, base)


def attack_incidents_job(spark: SparkSession, base: str) -> DataFrame:
    """Attack events of each source grouped into incidents that end after 30 quiet minutes."""
    return SJ.attack_incidents_job(spark, *_logs(spark, base), os.path.join(new_work_dir(spark, "attack_incidents"), "incidents"))


def security_recommendations_job(spark: SparkSession, base: str) -> DataFrame:
    """Addresses to block, accounts to protect, ports to close and pages to fix."""
    return SJ.security_recommendations_job(spark, *_logs(spark, base), os.path.join(new_work_dir(spark, "recommendations"), "actions"))


def dashboard_rollup_job(spark: SparkSession, base: str) -> DataFrame:
    """Events, attacks and attacking sources per day, per month and overall."""
    return SJ.dashboard_rollup_job(spark, *_logs(spark, base), os.path.join(new_work_dir(spark, "dashboard"), "figures"))


def event_archive_job(spark: SparkSession, base: str) -> DataFrame:
    """All three logs as one typed event table without re-shipped lines."""
    return SJ.archive_events(spark, *_logs(spark, base), os.path.join(new_work_dir(spark, "event_archive"), "events"))


def known_attacker_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Every live event from an address that the batch jobs list as an attacker."""
    work = new_work_dir(spark, "known_attacker_alerts")
    results, sink = os.path.join(work, "results"), os.path.join(work, "alerts")
    J.full_log_analysis_job(spark, *[read_lines(spark, base, family) for family in LINE_TABLES], results)
    _wait(SJ.start_known_attacker_alerts(spark, _message_stream(spark, base), results, sink, os.path.join(work, "checkpoint")))
    return spark.read.schema(SJ.KNOWN_ATTACKER_SCHEMA).parquet(sink)


def source_anomaly_job(spark: SparkSession, base: str) -> DataFrame:
    """How unusual each source address behaves in the three logs, by a model learned from all of them."""
    return SJ.source_anomaly_job(spark, *_logs(spark, base), new_work_dir(spark, "source_anomaly"))


def login_ban_simulation_job(spark: SparkSession, base: str) -> DataFrame:
    """Bans of an automatic rule, with the attacks they would have stopped and the logins refused."""
    return SJ.login_ban_simulation_job(spark, _auth(spark, base), os.path.join(new_work_dir(spark, "login_bans"), "bans"))


def web_attack_patterns_job(spark: SparkSession, base: str) -> DataFrame:
    """Clients behind each kind of web attack, also where URL encoding hides it."""
    return SJ.web_attack_patterns_job(spark, _web(spark, base), os.path.join(new_work_dir(spark, "web_attack_patterns"), "clients"))


def stream_compromised_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Every alert for a login to an account under attack, raised by a replay of the event topics."""
    work = new_work_dir(spark, "compromised_accounts")
    sink = os.path.join(work, "alerts")
    _wait(CO.start_compromised_account_alerts(_message_stream(spark, base), sink, os.path.join(work, "checkpoint")))
    return spark.read.schema(CO.ALERT_SCHEMA).parquet(sink)


def stream_login_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Addresses with at least 3 failed logins within some 30 minutes, found live in a replay of the event topics.

    The limit is lower than for the log files, as the topics carry far fewer logins.
    """
    work = new_work_dir(spark, "live_login_bursts")
    sink = os.path.join(work, "alerts")
    _wait(LB.start_login_burst_alerts(_message_stream(spark, base), sink, os.path.join(work, "checkpoint"), min_attempts=3))
    return LB.burst_sources(spark.read.schema(LB.ALERT_SCHEMA).parquet(sink))


# ---- attackers over time and together -------------------------------------------------------------

def attack_campaigns(spark: SparkSession, base: str) -> DataFrame:
    """Port-scanning sources grouped by shared targets."""
    return CA.attack_campaigns(spark, _fw(spark, base))


def attack_sequences(spark: SparkSession, base: str) -> DataFrame:
    """What the source of each fast port scan did next: failed logins, SQL injection, an accepted login."""
    return CA.attack_sequences(*_logs(spark, base))


def attacking_networks(spark: SparkSession, base: str) -> DataFrame:
    """Networks that explain at least 1 % of all attack events beyond their smaller reported parts."""
    return N.attacking_networks(N.attack_events(*_logs(spark, base)))


def attack_surges(spark: SparkSession, base: str) -> DataFrame:
    """Runs of hours with far more attacks than usual for their weekday and time of day."""
    return N.attack_surges(N.attack_events(*_logs(spark, base)))


def rejected_line_templates(spark: SparkSession, base: str) -> DataFrame:
    """Message templates of the lines that the parsers reject."""
    return _rejected_line_templates({family: read_lines(spark, base, family) for family in LINE_TABLES})
