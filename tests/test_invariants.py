"""Invariants over the sample tables: counts add up, and partitioning does not change results."""

from pyspark.sql import functions as F

from loglens.operators import auth as A
from loglens.operators import firewall as FW
from loglens.operators import web as W
from loglens.operators.parse import parse_auth, parse_coverage, parse_firewall, parse_web
from loglens.plans import queries as Q
from loglens.sources.tables import read_lines


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_group_counts_add_up(spark, odd):
    auth = parse_auth(read_lines(spark, odd, "auth"))
    fw = parse_firewall(read_lines(spark, odd, "firewall"))
    web = parse_web(read_lines(spark, odd, "web"))
    n_auth, n_fw, n_web = auth.count(), fw.count(), web.count()
    assert _sum(A.login_status_counts(auth), "count") == n_auth
    failed = A.failed_logins(auth).count()
    assert failed + A.failed_logins(auth, "Accepted").count() == n_auth
    assert _sum(A.failed_logins_by_ip(auth), "failed_attempts") == failed
    assert _sum(A.targeted_users(auth), "attack_count") == failed
    assert _sum(A.attacks_by_hour(auth), "attack_count") == failed
    assert _sum(A.attacks_by_weekday(auth), "attack_count") == failed
    for df, col in ((FW.top_attackers(fw), "blocked_attempts"), (FW.top_targets(fw), "times_targeted"),
                    (FW.targeted_ports(fw), "attack_count"), (FW.protocol_distribution(fw), "count")):
        assert _sum(df, col) == n_fw
    for df, col in ((W.status_distribution(web), "count"), (W.method_distribution(web), "count"),
                    (W.top_paths(web), "request_count"), (W.top_clients(web), "request_count"),
                    (W.top_full_paths(web), "request_count")):
        assert _sum(df, col) == n_web
    assert abs(_sum(W.status_shares(web), "pct") - 100.0) < 1e-9
    for fam in ("auth", "firewall", "web"):
        cov = parse_coverage(read_lines(spark, odd, fam), fam).first()
        assert cov.parsed_lines + cov.rejected_lines == cov.total_lines


def test_results_survive_repartitioning(spark, sf001):
    lines = read_lines(spark, sf001, "auth")
    fw_lines = read_lines(spark, sf001, "firewall")
    for parts in (1, 3, 17):
        auth = parse_auth(lines.repartition(parts))
        fw = parse_firewall(fw_lines.repartition(parts))
        assert [tuple(r) for r in A.brute_force_ips(auth).collect()] == \
            [tuple(r) for r in Q.brute_force_ips(spark, sf001).collect()]
        assert [tuple(r) for r in FW.port_scanners(fw).collect()] == \
            [tuple(r) for r in Q.port_scanners(spark, sf001).collect()]
