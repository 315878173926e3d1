"""Live login bursts against the batch detector, over made-up messages."""

import datetime as dt
import json
import random

from loglens.operators.bursts import login_bursts
from loglens.sources.tables import MESSAGE_SCHEMA
from loglens.streaming import bursts
from loglens.streaming.sources import read_message_files

START = dt.datetime(2025, 9, 1, 23)


def test_live_bursts_equal_the_batch_detector(spark, scratch):
    draw = random.Random(8)
    logins = [(ip, draw.choice((0, 90, 250)) + draw.random() * spread, draw.choice(("failed", "failed", "success")))
              for ip, spread, n in (("a", 100, 60), ("b", 2000, 60), ("c", 300, 60), ("d", 5, 9)) for _ in range(n)]
    logins += [("edge", 1000.0, "failed")] * 9 + [("edge", 1100.9, "failed")] + [("apart", 1000.0, "failed")] * 9 + [("apart", 1101.0, "failed")]
    typed = spark.createDataFrame([(ip, START + dt.timedelta(seconds=s), {"failed": "Failed", "success": "Accepted"}[status]) for ip, s, status in logins],
                                  "ip_address string, timestamp timestamp_ntz, status string")
    want = sorted(map(tuple, login_bursts(typed, seconds=100, min_attempts=10).collect()))
    assert ("edge", 10) in want and "apart" not in dict(want) and len(want) > 2
    messages = [("secmon.auth", 0, i, START + dt.timedelta(seconds=s + draw.random() * 60),
                 json.dumps({"timestamp": (START + dt.timedelta(seconds=s)).isoformat(), "status": status, "ip": ip, "user": "u"}))
                for i, (ip, s, status) in enumerate(logins)]
    # Wrong clocks, missing fields and broken text don't disturb the others.
    messages += [("secmon.auth", 0, 10_000 + i, START, value) for i, value in enumerate(
        (None, "{", json.dumps({"timestamp": "9000-01-01T00:00:00", "status": "failed", "ip": "a"}), json.dumps({"status": "failed", "ip": "a"}),
         json.dumps({"timestamp": "2025-09-01T23:00:00", "status": "failed"})))]
    messages += messages[:50]  # some are delivered twice
    draw.shuffle(messages)
    folder, sink, checkpoint = (f"{scratch}/{part}" for part in ("in", "out", "checkpoint"))
    for part in range(3):
        spark.createDataFrame(messages[part::3], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        stream = read_message_files(spark, folder, 1)
        bursts.start_login_burst_alerts(stream, sink, checkpoint, seconds=100, min_attempts=10).awaitTermination()
    alerts = spark.read.schema(bursts.ALERT_SCHEMA).parquet(sink)
    assert sorted(map(tuple, bursts.burst_sources(alerts).collect())) == want


def test_state_is_forgotten_after_the_lateness(spark, scratch):
    folder, sink, checkpoint = (f"{scratch}/{part}" for part in ("in", "out", "checkpoint"))
    for day in (0, 9):
        time = START + dt.timedelta(days=day)
        value = json.dumps({"timestamp": time.isoformat(), "status": "failed", "ip": "a"})
        rows = [("secmon.auth", 0, 10 * day + i, time, value) for i in range(3)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        query = bursts.start_login_burst_alerts(read_message_files(spark, folder, 1), sink, checkpoint, min_attempts=3)
        query.awaitTermination()
    alerts = spark.read.schema(bursts.ALERT_SCHEMA).parquet(sink)
    assert [r.attempts for r in alerts.collect()] == [3, 3]
    # Left are the second day's three messages and its two stretches.
    assert sum(operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]) == 5


def test_states_do_not_grow_with_the_addresses(spark, scratch):
    value = lambda ip, s: json.dumps({"timestamp": (START + dt.timedelta(seconds=s)).isoformat(), "status": "failed", "ip": f"a{ip}"})
    rows = [("secmon.auth", 0, 3 * ip + s, START, value(ip, s)) for ip in range(200) for s in range(2 + ip % 2)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in")
    query = bursts.start_login_burst_alerts(read_message_files(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/checkpoint", min_attempts=3)
    query.awaitTermination()
    alerts = spark.read.schema(bursts.ALERT_SCHEMA).parquet(f"{scratch}/out")
    assert sorted(map(tuple, alerts.collect())) == sorted((f"a{ip}", START, 3) for ip in range(1, 200, 2))
    states = sum(operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"])
    assert states <= len(rows) + 2 * bursts.GROUPS
