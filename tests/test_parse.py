"""Parsers on hand-written lines, including dirty ones.

All addresses, hosts and user names below are made up for the tests.
"""

import datetime as dt

from loglens.operators.parse import parse_auth, parse_coverage, parse_firewall, parse_web
from tests.conftest import lines_df

AUTH = [
    "2024-07-07 02:15:00 sshd[4101]: Failed password for root from 198.51.100.1 port 22 ssh2",
    "2024-07-08 09:00:00 sshd[4102]: Accepted password for jo.smith-ray from 10.0.0.5 port 3389 ssh2",
    "2024-07-08 09:00:01 sshd[4103]: Failed password for invalid user bob from 198.51.100.2 port 22 ssh2",
    "2024-13-45 09:00:02 sshd[4104]: Failed password for ftp from 198.51.100.2 port 22 ssh2",
    "2024-07-08 09:00:03 systemd[1]: Failed to start unit",
    "2024-07-08 09:00:04 sshd[4105]: Accepted publickey for zoë_ünï from 10.0.0.6 port 99999999999 ssh2\r",
    "",
    None,
    "2024-07-08 09:00:05 sshd[4106]: failed password for root from 1.2.3.4 port 22 ssh2",
    "2024-07-08 09:00:06 cron[7]: session opened for user root",
    "2026-02-30 00:00:00 sshd[9]: Failed password for invalid from 203.0.113.9 port 2222 ssh2",
]


def test_parse_auth(spark):
    rows = {r.line_id: r for r in parse_auth(lines_df(spark, AUTH)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 6, 11]
    assert rows[1].status == "Failed" and rows[1].username == "root" and rows[1].port == 22
    assert rows[1].timestamp == dt.datetime(2024, 7, 7, 2, 15)
    assert rows[2].username == "jo.smith-ray" and rows[2].port == 3389
    assert rows[3].username == "bob"
    assert rows[4].timestamp is None and rows[4].username == "ftp"
    assert rows[6].username == "zoë_ünï" and rows[6].port is None
    assert rows[11].timestamp is None and rows[11].username == "invalid"


FIREWALL = [
    "2024-07-07 03:01:00 FIREWALL BLOCK TCP 198.51.100.1:40000 -> 10.0.0.9:22",
    "2024-07-07 03:01:01 FIREWALL BLOCK ICMP 203.0.113.4:0 -> 10.0.0.9:5432",
    "2024-07-07 03:01:02 FIREWALL ALLOW udp 203.0.113.4:1026 -> 10.0.0.9:53  ",
    "2024-07-07 03:01:03 FIREWALL restarted",
    "2024-07-07 03:01:04 FIREWALL Block TCP [2001:db8::1]:5000 -> 10.0.0.9:443\r",
    "2024-07-07 03:01:05 FIREWALL BLOCK TCP 198.51.100.1:40000 -> 10.0.0.9",
    "2024-07-07 03:01:06 kernel: link up",
    "2024-07-07 03:01:07 FIREWALL DROP TCP 198.51.100.1:1 -> 10.0.0.9:22 extra",
]


def test_parse_firewall(spark):
    rows = {r.line_id: r for r in parse_firewall(lines_df(spark, FIREWALL)).collect()}
    assert sorted(rows) == [1, 2, 3, 5]
    assert (rows[1].action, rows[1].protocol, rows[1].src_ip, rows[1].dst_ip, rows[1].dst_port) == (
        "BLOCK", "TCP", "198.51.100.1", "10.0.0.9", 22)
    assert rows[2].protocol == "ICMP" and rows[2].dst_port == 5432
    assert rows[3].protocol == "udp" and rows[3].action == "ALLOW"
    assert rows[5].src_ip == "[2001:db8::1]" and rows[5].action == "Block"


WEB = [
    '203.0.113.4 - - [2024-07-07 10:00:00] "GET /shop?page=2 HTTP/1.1" 200 512 "-" "Mozilla/5.0 (X11)"',
    '198.51.100.1 - - [2024-07-07 10:00:01] "GET /login?id=7\' OR \'x\'=\'x HTTP/1.1" 403 120 "-" "sqlmap/1.8"',
    '198.51.100.1 - - [2024-07-07 10:00:02] "GET /item?id=7 OR 1=1 HTTP/1.1" 400 90 "-" "python-requests/2.32"',
    '203.0.113.4 - - [2024-07-07 10:00:03] "GET /dropdown HTTP/1.1" 304 - "-" "Mozilla/5.0 (X11)"',
    '203.0.113.4 - - [2024-07-07 10:00:04] "HEAD / HTTP/1.1" 200 0 "-" "Nikto/2.5"',
    '198.51.100.2 - - [2024-07-07 10:00:05] "GET /item?id=7%27 HTTP/1.1" 500 64 "-" "o\'bot"',
    '203.0.113.4 - - [2024-07-07 10:00:06] "get /x HTTP/1.1" 200 1 "-" "a"',
    '203.0.113.4 - - [2024-07-07 10:00:07] "GET /cut HTTP/1.1" 200',
    'upstream timed out',
    '203.0.113.4 - - [2024-02-30 10:00:08] "OPTIONS ?q=1 HTTP/1.1" 204 - "-" ""',
]


def test_parse_web(spark):
    rows = {r.line_id: r for r in parse_web(lines_df(spark, WEB)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 10]
    assert rows[1].path == "/shop?page=2" and rows[1].status_code == 200 and rows[1].response_size == 512
    assert rows[2].path == "/login?id=7' OR 'x'='x" and rows[2].user_agent == "sqlmap/1.8"
    assert rows[3].path == "/item?id=7 OR 1=1"
    assert rows[4].response_size is None
    assert rows[5].method == "HEAD"
    assert rows[10].timestamp is None and rows[10].path == "?q=1" and rows[10].user_agent == ""


def test_coverage_law(spark):
    cov = parse_coverage(lines_df(spark, AUTH), "auth").first()
    assert (cov.total_lines, cov.parsed_lines, cov.rejected_lines) == (11, 6, 5)
    empty = parse_coverage(lines_df(spark, []), "web").first()
    assert (empty.total_lines, empty.parsed_lines, empty.rejected_lines) == (0, 0, 0)
