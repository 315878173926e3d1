"""Ban rule, kinds of web attack and live account alerts, on lines and messages made up for the tests."""

import datetime as dt
import json
import random
from urllib.parse import unquote_to_bytes

from loglens.functions.patterns import WEB_ATTACK_SIGNATURES
from loglens.operators.bans import ban_simulation
from loglens.operators.parse import parse_web
from loglens.operators.web_patterns import decode_fully, web_attack_patterns
from loglens.plans import queries
from loglens.sources.tables import MESSAGE_SCHEMA
from loglens.streaming import compromised
from loglens.streaming.sources import read_message_files
from tests.conftest import lines_df


def _logins(spark, rows):
    return spark.createDataFrame(rows, "ip_address string, sec long, status string").selectExpr(
        "ip_address", "status", "TIMESTAMP_NTZ'2025-09-01 00:00:00' + make_dt_interval(0, 0, 0, sec) AS timestamp")


def test_ban_ends_and_begins_anew(spark):
    day = 86_400
    rows = [("a", s, "Failed") for s in (0, 10, 10, 20, day + 10, day + 11, day + 12, day + 2000)]
    rows += [("a", s, "Accepted") for s in (5, 10, 11, day + 10, day + 11)] + [("b", s, "Failed") for s in (0, 50, 101)] + [("a", None, "Failed")] * 9
    random.Random(3).shuffle(rows)
    got = sorted(tuple(r) for r in ban_simulation(_logins(spark, rows), failures=3, seconds=100).collect())
    assert got == [("a", dt.datetime(2025, 9, 1, 0, 0, 10), 2, 2)]
    got = sorted(tuple(r) for r in ban_simulation(_logins(spark, rows), failures=2, seconds=100, ban_seconds=10).collect())
    at = lambda s: dt.datetime(2025, 9, 1) + dt.timedelta(seconds=s)
    assert got == [("a", at(10), 1, 1), ("a", at(day + 11), 1, 0), ("b", at(50), 0, 0)]
    assert ban_simulation(_logins(spark, rows).limit(0)).count() == 0


def _unquoted(path: bytes) -> bytes:
    while True:
        after = unquote_to_bytes(path.replace(b"+", b" "))
        if after == path:
            return path
        path = after


def test_decoding_repeats_until_nothing_changes():
    assert decode_fully(b"%2527%zz%4+%252B%") == b"'%zz%4  %"
    assert decode_fully(b"%3" * 100_000 + b"%35") == b"5"
    draw = random.Random(5)
    for _ in range(3000):
        path = bytes(draw.choice(b"%%%2345+bBz") for _ in range(draw.randrange(14)))
        assert decode_fully(path) == _unquoted(path), path


def test_hidden_attacks_count_by_pattern(spark):
    paths = ["/?q=%2527", "/?q='", "/a/..%5Cb", "/a/%2e%2e/%2E./'", "/?x=%3CScRipt%3e", "/?x=JAVASCRIPT:1", "/100%", "/é%c3", "/a+b"]
    lines = [f'192.0.2.1 - - [2025-09-01 10:00:00] "GET {p} HTTP/1.1" 200 5 "-" "curl"' for p in paths]
    got = {tuple(r) for r in web_attack_patterns(parse_web(lines_df(spark, lines))).collect()}
    assert got == {("sql_injection", "192.0.2.1", 3, 1), ("path_traversal", "192.0.2.1", 2, 2), ("cross_site_scripting", "192.0.2.1", 2, 1)}
    assert web_attack_patterns(parse_web(lines_df(spark, []))).count() == 0


def test_web_attacks_of_all_lines_match_a_plain_count(spark, sf001):
    want = {}
    for ip, path in queries.parse_web(spark, sf001).select("ip_address", "path").collect():
        plain = path.encode().lower()
        for name, signatures in WEB_ATTACK_SIGNATURES.items():
            written, decoded = (any(s.encode() in text for s in signatures) for text in (plain, _unquoted(path.encode()).lower()))
            if written or decoded:
                count = want.setdefault((name, ip), [0, 0])
                count[0] += 1
                count[1] += not written
    got = {(r.pattern, r.ip_address): [r.attempts, r.hidden_attempts] for r in queries.web_attack_patterns_job(spark, sf001).collect()}
    assert got == want
    plain = {r.ip_address: r.injection_attempts for r in queries.sql_attackers(spark, sf001).collect()}
    assert plain == {ip: n - hidden for (name, ip), (n, hidden) in got.items() if name == "sql_injection" and n > hidden}


def _message(offset, seconds, status, user="ana", ip="192.0.2.1"):
    time = dt.datetime(2025, 9, 1, 10) + dt.timedelta(seconds=seconds)
    return ("secmon.auth", 0, offset, dt.datetime(2025, 9, 2), json.dumps({"timestamp": time.isoformat(), "status": status, "user": user, "ip": ip}))


def test_account_alerts_do_not_depend_on_arrival_or_restarts(spark, scratch):
    messages = [_message(1, 1800, "success"), _message(2, 0, "failed"), _message(3, 900.5, "failed", ip=None), _message(4, 1800, "failed"),
                _message(5, 1800.5, "success"), _message(6, 1799, "success"), _message(7, 1801, "failed", user="Ana"),
                _message(8, 9000, "failed"), _message(9, 9001, "success"), _message(10, 2000, "success", ip=None), _message(11, 1900, "failed")]
    for seed in range(3):
        order = messages + messages[:4]  # some are delivered twice
        random.Random(seed).shuffle(order)
        folder, sink, checkpoint = (f"{scratch}/{seed}/{part}" for part in ("in", "out", "checkpoint"))
        for part in (order[:5], order[5:9], order[9:]):
            spark.createDataFrame(part, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
            compromised.start_compromised_account_alerts(read_message_files(spark, folder, 1), sink, checkpoint).awaitTermination()
        got = sorted((r.msg_offset, r.user, r.ip, str(r.event_time)) for r in spark.read.schema(compromised.ALERT_SCHEMA).parquet(sink).collect())
        assert got == [(1, "ana", "192.0.2.1", "2025-09-01 10:30:00"), (10, "ana", None, "2025-09-01 10:33:20")], seed


def test_account_alerts_reach_over_midnight_and_through_many_failures(spark, scratch):
    midnight = 14 * 3600  # messages count seconds from 10:00
    messages = [_message(i, midnight - 1700 + i * 17, "failed") for i in range(98)]
    messages += [_message(100, midnight + 50, "success"), _message(101, midnight + 1764, "success"), _message(102, midnight - 1666, "success"),
                 _message(103, midnight - 1667, "success"), _message(104, midnight + 1715, "success"), _message(105, midnight + 1716, "success")]
    times = [midnight - 1700 + i * 17 for i in range(98)]
    want = {offset for offset, at in ((100, 50), (101, 1764), (102, -1666), (103, -1667), (104, 1715), (105, 1716))
            if sum(midnight + at - 1800 <= t <= midnight + at for t in times) >= 3}
    random.Random(1).shuffle(messages)
    folder, sink = f"{scratch}/in", f"{scratch}/out"
    for part in (messages[::2], messages[1::2]):
        spark.createDataFrame(part, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    compromised.start_compromised_account_alerts(read_message_files(spark, folder, 1), sink, f"{scratch}/checkpoint").awaitTermination()
    got = {r.msg_offset for r in spark.read.schema(compromised.ALERT_SCHEMA).parquet(sink).collect()}
    assert got == want and 0 < len(want) < 6


def test_accounts_of_a_day_share_a_few_states(spark, scratch):
    # Made-up users, each with three failures before a login; every second one's first failure is too old.
    messages = [_message(4 * u + k, at, "success" if k == 3 else "failed", user=f"user{u}")
                for u in range(100) for k, at in enumerate((0 if u % 2 else -1, 10, 10, 1800))]
    spark.createDataFrame(messages, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in")
    query = compromised.start_compromised_account_alerts(read_message_files(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/checkpoint")
    query.awaitTermination()
    got = spark.read.schema(compromised.ALERT_SCHEMA).parquet(f"{scratch}/out").collect()
    assert sorted((r.user, r.msg_offset) for r in got) == sorted((f"user{u}", 4 * u + 3) for u in range(1, 100, 2))
    states = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress)
    assert 0 < states <= compromised.GROUPS
