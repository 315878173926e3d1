"""Token scans checked against a plain Python scan of the same lines.

The odd lines below are made up for the tests.
"""

import re
from collections import Counter

import duckdb

from loglens.functions.patterns import TOKEN_PATTERNS
from loglens.plans import queries as Q
from loglens.operators.tokens import auth_ip_activity, extract_tokens, token_counts
from tests.conftest import lines_df

IPV4 = re.compile(r"(?<![0-9A-Za-z_])([0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![0-9A-Za-z_])")


def _values(base):
    return [r[0] for r in duckdb.sql(f"SELECT value FROM '{base}/auth_lines.parquet'").fetchall()]


def test_ip_tokens_match_python_scan(spark, sf001):
    values = _values(sf001)
    want = Counter(t for v in values if v is not None for t in IPV4.findall(v))
    got = {r.ip_address: r.attempts for r in Q.auth_ip_activity(spark, sf001).collect()}
    assert got == dict(want)
    u = Q.auth_unique_ips(spark, sf001).first()
    assert (u.ip_mentions, u.unique_ips) == (sum(want.values()), len(want))


def test_ip_token_edges(spark):
    lines = ["a 1.2.3.4 5.6.7.8 b", "x1.2.3.4", "1.2.3.4.5.6.7.8", "1234.1.1.1", "host_10.0.0.1", "(10.0.0.2)", None]
    got = Counter(r.ip_address for r in auth_ip_activity(lines_df(spark, lines)).collect()
                  for _ in range(r.attempts))
    want = Counter(t for v in lines if v for t in IPV4.findall(v))
    assert got == want
    assert got["1.2.3.4"] == 2 and got["5.6.7.8"] == 2 and got["10.0.0.2"] == 1 and "10.0.0.1" not in got


def test_extract_tokens_all_presets(spark, sf001):
    values = _values(sf001)
    got = Counter((r.preset, r.token) for r in Q.extract_tokens(spark, sf001).collect())
    want = Counter()
    for name, rx in TOKEN_PATTERNS.items():
        for v in values:
            if v is not None:
                want.update((name, m) for m in re.findall(rx, v))
    assert got == want


def test_token_counts_skip_ports_beyond_int(spark):
    lines = ["Failed port 22 port 99999999999 for invalid user ann", "Accepted for bob port 0022"]
    got = {(r.counter, r.token): r["count"] for r in token_counts(lines_df(spark, lines)).collect()}
    assert got == {("status", "Failed"): 1, ("status", "Accepted"): 1, ("port", "22"): 1, ("port", "0022"): 1,
                   ("username", "ann"): 1, ("username", "bob"): 1}
    got_lines = extract_tokens(lines_df(spark, lines), {"port": TOKEN_PATTERNS["port"]}).count()
    assert got_lines == 3


def test_token_count_job_matches_python_scan(spark, sf001):
    values = [v for v in _values(sf001) if v is not None]
    want = Counter()
    names = {"status": "status", "ipv4": "ip", "username": "username", "port": "port"}
    for preset, rx in TOKEN_PATTERNS.items():
        for v in values:
            for tok in re.findall(rx, v):
                if preset == "port" and int(tok) > 2 ** 31 - 1:
                    continue
                want[(names[preset], tok)] += 1
    got = {(r.counter, r.token): r["count"] for r in Q.token_count_job(spark, sf001).collect()}
    assert got == dict(want)
