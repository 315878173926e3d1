"""Thresholds, ties, empty input and time-bounded detectors on rows built here.

All addresses are made up for the tests.
"""

import datetime as dt

from loglens.operators import auth as A
from loglens.operators import firewall as FW
from loglens.operators import web as W
from loglens.operators.bursts import fast_port_scans, login_bursts
from loglens.operators.report import brute_force_severity
from loglens.operators.ranking import share_of_total
from loglens.operators.rollups import auth_rollup, rollup_auth_findings
from loglens.sources.tables import LINE_SCHEMA

T0 = dt.datetime(2025, 9, 1, 12, 0, 0)
AUTH_SCHEMA = "line_id bigint, timestamp timestamp_ntz, status string, username string, ip_address string, port int"
FW_SCHEMA = ("line_id bigint, timestamp timestamp_ntz, action string, protocol string, src_ip string, "
             "dst_ip string, dst_port int")
WEB_SCHEMA = ("line_id bigint, ip_address string, timestamp timestamp_ntz, method string, path string, "
              "status_code int, response_size bigint, user_agent string")


def auth_rows(spark, rows):
    return spark.createDataFrame(
        [(i, ts, st, u, ip, 22) for i, (ts, st, u, ip) in enumerate(rows)], AUTH_SCHEMA)


def fw_rows(spark, rows):
    return spark.createDataFrame(
        [(i, ts, "BLOCK", "TCP", s, d, p) for i, (ts, s, d, p) in enumerate(rows)], FW_SCHEMA)


def test_brute_force_threshold_is_strict(spark):
    rows = [(T0, "Failed", "root", "192.0.2.50")] * 50 + [(T0, "Accepted", "root", "192.0.2.50")] * 9
    rows += [(T0, "Failed", "root", "192.0.2.51")] * 51
    got = A.brute_force_ips(auth_rows(spark, rows)).collect()
    assert [(r.ip_address, r.failed_attempts) for r in got] == [("192.0.2.51", 51)]


def test_ranking_ties_by_key(spark):
    rows = [(T0, "Failed", "u", ip) for ip in ("192.0.2.9", "192.0.2.1", "192.0.2.5") for _ in range(3)]
    got = A.failed_logins_by_ip(auth_rows(spark, rows)).collect()
    assert [r.ip_address for r in got] == ["192.0.2.1", "192.0.2.5", "192.0.2.9"]


def test_empty_input(spark):
    empty = spark.createDataFrame([], AUTH_SCHEMA)
    rates = A.login_rates(empty).first()
    assert (rates.total, rates.failed, rates.accepted, rates.failed_pct, rates.accepted_pct) == (0, 0, 0, None, None)
    no_lines = spark.createDataFrame([], LINE_SCHEMA)
    f = rollup_auth_findings(auth_rollup(no_lines)).first()
    assert (f.brute_force_sources, f.failed, f.top_username, f.accepted_pct) == (0, 0, None, None)
    web = spark.createDataFrame([], WEB_SCHEMA)
    assert W.sql_injection_rate(web).first().pct is None
    assert W.failed_request_rate(web).first().total_requests == 0


def test_port_scanner_threshold(spark):
    rows = [(T0, "192.0.2.1", "10.0.0.1", p) for p in range(1, 51) for _ in range(3)]
    rows += [(T0, "192.0.2.2", f"10.0.0.{p % 3}", p) for p in range(1, 52)]
    got = FW.port_scanners(fw_rows(spark, rows)).collect()
    assert [(r.src_ip, r.unique_ports_scanned, r.total_attempts) for r in got] == [("192.0.2.2", 51, 51)]


def test_coordinated_threshold(spark):
    rows = [(T0, f"192.0.2.{i}", "10.0.0.1", 22) for i in range(10)]
    rows += [(T0, f"192.0.2.{i}", "10.0.0.2", 22) for i in range(11)] * 2
    got = FW.coordinated_attacks(fw_rows(spark, rows)).collect()
    assert [(r.dst_ip, r.unique_attackers, r.total_attacks) for r in got] == [("10.0.0.2", 11, 22)]


def test_severity_split(spark):
    rows = [(T0, "Failed", "root", "192.0.2.1")] * 1000 + [(T0, "Failed", "root", "192.0.2.2")] * 1001
    got = brute_force_severity(auth_rows(spark, rows)).collect()
    assert [(r.ip_address, r.severity) for r in got] == [("192.0.2.2", "high"), ("192.0.2.1", "elevated")]


def test_failed_request_bounds(spark):
    rows = [(i, "192.0.2.1", T0, "GET", "/", code, 1, "a") for i, code in enumerate((399, 400, 599, 600))]
    got = W.failed_requests(spark.createDataFrame(rows, WEB_SCHEMA)).collect()
    assert sorted(r.status_code for r in got) == [400, 599]


def test_share_of_total_marks_all_ties(spark):
    df = spark.createDataFrame([(200, 5), (404, 5), (500, 2)], "status_code int, count bigint")
    got = {r.status_code: (r.pct, r.is_max) for r in share_of_total(df).collect()}
    assert got == {200: (100 * 5 / 12, True), 404: (100 * 5 / 12, True), 500: (100 * 2 / 12, False)}


def test_login_bursts_span_is_closed(spark):
    inside = [(T0 + dt.timedelta(seconds=1800 * i // 99), "Failed", "root", "192.0.2.1") for i in range(100)]
    outside = [(T0 + dt.timedelta(seconds=1801 * i // 99), "Failed", "root", "192.0.2.2") for i in range(100)]
    got = {r.ip_address: r.peak_attempts for r in login_bursts(auth_rows(spark, inside + outside)).collect()}
    assert got == {"192.0.2.1": 100}


def test_login_bursts_across_clock_boundary(spark):
    start = dt.datetime(2025, 9, 1, 12, 20, 0)
    rows = [(start + dt.timedelta(seconds=12 * i), "Failed", "root", "192.0.2.3") for i in range(120)]
    got = login_bursts(auth_rows(spark, rows)).collect()
    assert [(r.ip_address, r.peak_attempts) for r in got] == [("192.0.2.3", 120)]


def test_fast_port_scans(spark):
    two_targets = [(T0 + dt.timedelta(seconds=i), "192.0.2.1", f"10.0.0.{i % 2}", i + 1) for i in range(100)]
    one_target = [(T0 + dt.timedelta(seconds=120 * i // 99), "192.0.2.2", "10.0.0.5", i + 1) for i in range(100)]
    slow = [(T0 + dt.timedelta(seconds=2 * i), "192.0.2.3", "10.0.0.5", i + 1) for i in range(100)]
    got = fast_port_scans(fw_rows(spark, two_targets + one_target + slow)).collect()
    assert [(r.src_ip, r.dst_ip, r.peak_ports) for r in got] == [("192.0.2.2", "10.0.0.5", 100)]


def _brute_peaks(pdf, key, seconds, distinct=None):
    out = {}
    for k, g in pdf.groupby(key):
        s = g.sort_values("sec")
        secs = s["sec"].to_numpy()
        vals = s[distinct].to_numpy() if distinct else None
        best = 0
        for i, t in enumerate(secs):
            j = secs.searchsorted(t + seconds, side="right")
            best = max(best, len(set(vals[i:j])) if distinct else j - i)
        out[k] = best
    return out


def test_bursts_match_brute_force_on_tables(spark, sf001):
    from loglens.plans import queries as Q

    auth = Q.parse_auth(spark, sf001).filter("status = 'Failed' AND timestamp IS NOT NULL")
    pdf = auth.selectExpr("ip_address", "unix_seconds(CAST(timestamp AS TIMESTAMP)) AS sec").toPandas()
    want = {k: v for k, v in _brute_peaks(pdf, "ip_address", 1800).items() if v >= 100}
    got = {r.ip_address: r.peak_attempts for r in Q.login_bursts(spark, sf001).collect()}
    assert got == want

    fw = Q.parse_firewall(spark, sf001).filter("timestamp IS NOT NULL AND dst_port IS NOT NULL")
    pdf = fw.selectExpr("concat(src_ip, '>', dst_ip) AS pair", "unix_seconds(CAST(timestamp AS TIMESTAMP)) AS sec",
                        "dst_port").toPandas()
    want = {k: v for k, v in _brute_peaks(pdf, "pair", 120, "dst_port").items() if v >= 100}
    got = {f"{r.src_ip}>{r.dst_ip}": r.peak_ports for r in Q.fast_port_scans(spark, sf001).collect()}
    assert got == want


def test_password_spray_matches_brute_force(spark, sf001):
    from loglens.plans import queries as Q

    auth = Q.parse_auth(spark, sf001).filter("status = 'Failed' AND timestamp IS NOT NULL")
    pdf = auth.selectExpr("ip_address", "unix_seconds(CAST(timestamp AS TIMESTAMP)) AS sec", "username").toPandas()
    want = {k: v for k, v in _brute_peaks(pdf, "ip_address", 600, "username").items() if v >= 10}
    got = {r.ip_address: r.peak_users for r in Q.password_spray_sources(spark, sf001).collect()}
    assert got == want and got


def test_password_spray_span_edges(spark):
    from loglens.operators.bursts import password_spray_sources

    spread_users = [(T0 + dt.timedelta(seconds=60 * i), "Failed", f"user{i}", "192.0.2.7") for i in range(11)]
    one_user = [(T0 + dt.timedelta(seconds=i), "Failed", "root", "192.0.2.8") for i in range(500)]
    got = {r.ip_address: r.peak_users for r in password_spray_sources(auth_rows(spark, spread_users + one_user))
           .collect()}
    assert got == {"192.0.2.7": 11}


def test_brute_force_successes_window(spark):
    from loglens.operators.bursts import brute_force_successes

    start = dt.datetime(2025, 9, 1, 12, 20, 0)
    ok = [(start + dt.timedelta(seconds=60 * i), "Failed", "ann", "192.0.2.20") for i in range(20)]
    ok.append((start + dt.timedelta(seconds=1800), "Accepted", "ann", "192.0.2.20"))
    short = [(start + dt.timedelta(seconds=i), "Failed", "bob", "192.0.2.21") for i in range(19)]
    short.append((start + dt.timedelta(seconds=30), "Accepted", "bob", "192.0.2.21"))
    stale = [(start, "Failed", "cy", "192.0.2.22")] * 20 + [(start + dt.timedelta(seconds=1801), "Accepted", "cy",
                                                              "192.0.2.22")]
    other_user = [(start, "Failed", "dee", "192.0.2.23")] * 20 + [(start, "Accepted", "eve", "192.0.2.23")]
    got = [(r.ip_address, r.username, r.failures_before)
           for r in brute_force_successes(auth_rows(spark, ok + short + stale + other_user)).collect()]
    assert got == [("192.0.2.20", "ann", 20)]
