"""Campaigns, sequences, networks, surges, templates and unusual sources, on lines made up for the tests."""

from loglens.operators import anomaly
from loglens.operators.bursts import possible_scans
from loglens.operators.campaigns import attack_campaigns, attack_sequences, smallest_reachable
from loglens.operators.networks import attack_surges, attacking_networks
from loglens.operators.parse import parse_auth, parse_firewall, parse_web
from loglens.operators.templates import rejected_line_templates
from loglens.plans import queries, security_jobs
from tests.conftest import lines_df



def _scan(spark, pairs, ports=100, start="2025-09-01 10:00:00"):
    """Firewall events in which each source hits ``ports`` ports of its target, one a second."""
    hits = spark.createDataFrame(pairs, "src_ip string, dst_ip string").crossJoin(spark.range(ports))
    return hits.selectExpr("src_ip", "dst_ip", "int(id) AS dst_port", f"TIMESTAMP_NTZ'{start}' + make_dt_interval(0, 0, 0, id) AS timestamp")


def _login(time, ip, status="Failed"):
    return f"2025-09-{time} sshd[7]: {status} password for ana from {ip} port 22 ssh2"


def _request(time, ip, path="/?q=' OR 1=1"):
    return f'{ip} - - [2025-09-{time}] "GET {path} HTTP/1.1" 200 5 "-" "curl"'


def test_campaigns_join_sources_over_shared_but_not_popular_targets(spark):
    pairs = [("10.0.0.9", "t1"), ("10.0.0.12", "t1"), ("10.0.0.12", "t2"), ("10.0.0.3", "t2"), ("10.0.0.3", "t3"), ("10.0.0.5", "t4"),
             *((ip, "popular") for ip in ("10.0.0.9", "10.0.0.5", "10.0.0.6", "10.0.0.7"))]
    got = attack_campaigns(spark, _scan(spark, pairs), popular=3).orderBy("ip_address").collect()
    assert [tuple(r) for r in got] == [(ip, "10.0.0.12", 3, 4) for ip in ("10.0.0.12", "10.0.0.3", "10.0.0.9")]
    assert {r.campaign_sources for r in attack_campaigns(spark, _scan(spark, pairs), popular=4).collect()} == {6}
    assert attack_campaigns(spark, _scan(spark, pairs, ports=99)).count() == 0


def test_smallest_reachable_follows_long_chains_in_any_order(spark):
    chain = [(i * 37 % 101, (i + 1) * 37 % 101) for i in range(100) if i != 50]
    got = {r.node: r.root for r in smallest_reachable(spark, spark.createDataFrame(chain, "a long, b long")).collect()}
    ends = [[i * 37 % 101 for i in range(51)], [i * 37 % 101 for i in range(51, 101)]]
    assert got == {node: min(part) for part in ends for node in part}


def test_sequence_steps_follow_in_later_seconds_within_a_week(spark):
    # Each scan is complete 99 seconds after it began, at 10:01:39.
    fw = _scan(spark, [("192.0.2.1", "t"), ("192.0.2.2", "t"), ("192.0.2.3", "t")])
    auth = [_login("01 10:01:39", "192.0.2.1"), _login("01 10:01:40", "192.0.2.1"), _login("01 10:01:40", "192.0.2.1", "Accepted"),
            _login("08 10:01:40", "192.0.2.1", "Accepted"), _login("08 10:01:40", "192.0.2.2"), _login("08 10:01:39", "192.0.2.3")]
    web = [_request("01 10:01:39", "192.0.2.1"), _request("08 10:01:39", "192.0.2.1"), _request("02 10:00:00", "192.0.2.2", "/plain")]
    got = attack_sequences(parse_auth(lines_df(spark, auth)), fw, parse_web(lines_df(spark, web))).orderBy("src_ip").collect()
    assert [[str(t)[8:] if t else None for t in tuple(r)[2:]] for r in got] == [
        ["01 10:01:39", "01 10:01:40", "08 10:01:39", "08 10:01:40"],
        ["01 10:01:39", None, None, None],
        ["01 10:01:39", "08 10:01:39", None, None]]


def test_sequences_search_the_firewall_log_once_and_keep_scans_without_a_source(spark):
    fw = _scan(spark, [("192.0.2.1", "t"), (None, "t")])
    auth = parse_auth(lines_df(spark, [_login("01 10:05:00", "192.0.2.1")] * 2 + [_login("01 10:04:00", "192.0.2.9")]))
    found = attack_sequences(auth, fw, parse_web(lines_df(spark, [])))
    assert "dst_port" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.src_ip, str(r.failed_login_at), r.logged_in_at) for r in found.collect()} == {("192.0.2.1", "2025-09-01 10:05:00", None), (None, "None", None)}
    assert found.count() == 2


def test_possible_scans_need_enough_events_and_ports(spark):
    few, enough = _scan(spark, [("192.0.2.1", "t")], ports=99), _scan(spark, [("192.0.2.2", "t"), (None, "t"), ("192.0.2.3", None)])
    same_port = _scan(spark, [("192.0.2.4", "t")], ports=500).selectExpr("src_ip", "dst_ip", "22 AS dst_port", "timestamp")
    got = {tuple(r) for r in possible_scans(few.union(enough).union(same_port)).collect()}
    assert got == {("192.0.2.2", "t"), (None, "t"), ("192.0.2.3", None)}


def test_networks_count_only_what_smaller_ones_leave(spark):
    counts = {"198.18.4.1": 700, "198.18.4.2": 6, "198.18.4.3": 1, "198.18.9.1": 6, "198.19.0.1": 1, "198.20.0.1": 0, "7.7.7.7": 280, "8.1.1.1": 6, "01.2.3.4": 50, "300.1.1.1": 9, "x": 9}
    events = spark.createDataFrame([(ip, n) for ip, n in counts.items() if n], "ip_address string, n int").selectExpr("ip_address", "explode(sequence(1, n))")
    got = {tuple(r) for r in attacking_networks(events, 1).collect()}
    assert got == {("198.18.4.1/32", 700, 700, 1), ("7.7.7.7/32", 280, 280, 1), ("198.18.0.0/16", 713, 13, 4)}
    exact = spark.createDataFrame([("7.0.0.1", 7), ("9.0.0.1", 693)], "ip_address string, n int").selectExpr("ip_address", "explode(sequence(1, n))")
    assert attacking_networks(exact, 1).count() == 2


def test_surges_join_hours_in_a_row(spark):
    hours = [(f"2025-09-{day:02d} {hour:02d}:30:00", 20) for day in (1, 8, 15, 22) for hour in (5, 6, 7)]
    hours += [("2025-09-29 05:10:00", 101), ("2025-09-29 06:10:00", 150), ("2025-09-29 07:10:00", 100), (None, 500)]
    events = spark.createDataFrame(hours, "t string, n int").selectExpr("'auth' AS family", "'x' AS ip_address", "CAST(t AS timestamp_ntz) AS timestamp", "explode(sequence(1, n))")
    got = attack_surges(events).collect()
    assert [(str(r.started_at), str(r.ended_at), r.events, r.usual_events) for r in got] == [("2025-09-29 05:00:00", "2025-09-29 07:00:00", 251, 40.0)]


def test_templates_keep_words_that_one_percent_share(spark):
    lines = ["", " \t\r\n", None, _login("01 10:00:00", "192.0.2.1")] + ["proxy  error 17 on port 9"] * 2 + [f"proxy error {i} on {chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(196)]
    none = lines_df(spark, [])
    got = {r.template: (r.family, r.line_count) for r in rejected_line_templates({"auth": lines_df(spark, lines), "web": none}).collect()}
    assert got == {"": ("auth", 2), "proxy error # on port #": ("auth", 2), "proxy error # on *": ("auth", 196)}


def test_unusual_sources_rank_first_and_a_saved_model_repeats_its_scores(spark, scratch):
    auth = parse_auth(lines_df(spark, [_login(f"01 10:{i % 60:02d}:00", f"192.0.2.{i % 100}") for i in range(300)] + [_login("01 12:00:00", "198.18.0.1")] * 200))
    fw, web = parse_firewall(lines_df(spark, [])), parse_web(lines_df(spark, [_request("01 10:00:00", "192.0.2.200", "/")]))
    first = {r.ip_address: r.anomaly_score for r in security_jobs.source_anomaly_job(spark, auth, fw, web, scratch).collect()}
    assert max(first, key=first.get) == "198.18.0.1" and min(first.values()) >= 0 and len(first) == 102
    again = security_jobs.score_sources(spark, anomaly.source_behaviour(auth, fw, web), scratch)
    assert {r.ip_address: r.anomaly_score for r in again.collect()} == first
    assert security_jobs.source_anomaly_job(spark, auth.limit(0), fw, web.limit(0), scratch).count() == 0


def test_attackers_score_above_other_sources(spark, sf001):
    scores = {r.ip_address: r.anomaly_score for r in queries.source_anomaly_job(spark, sf001).collect()}
    attackers = {r[0] for r in queries.login_bursts(spark, sf001).collect()} | {r[0] for r in queries.fast_port_scans(spark, sf001).collect()}
    others = [s for ip, s in scores.items() if ip not in attackers]
    right = sum((scores[a] > s) + (scores[a] == s) / 2 for a in attackers for s in others)
    assert attackers and right >= 0.95 * len(attackers) * len(others)
