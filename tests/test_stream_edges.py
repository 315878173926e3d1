"""Edge cases of the live monitor and event decoding on messages built here.

All messages, addresses and user names below are made up for the tests.
"""

import datetime as dt
import json
import os

import pandas as pd

from loglens.sources.tables import MESSAGE_SCHEMA
from loglens.streaming import aggregates as AGG
from loglens.streaming import monitor as MON
from loglens.streaming.sources import read_message_files

T0 = dt.datetime(2025, 9, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _messages(topic, count, start_offset=0, start_second=0, value=None):
    rows = []
    for i in range(count):
        body = value if value is not None else json.dumps(
            {"timestamp": "2025-09-01T00:00:00.000001", "action": "block", "protocol": "TCP",
             "src_ip": "192.0.2.1", "dst_ip": "10.0.0.1", "dst_port": 22})
        rows.append({"topic": topic, "partition_id": 0, "msg_offset": start_offset + i,
                     "arrived_at": T0 + dt.timedelta(seconds=start_second + i), "value": body})
    return rows


def _write(folder, name, rows, order):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pdf = pd.DataFrame(rows)
    pdf["partition_id"] = pdf["partition_id"].astype("int32")
    pdf.to_parquet(path, index=False, coerce_timestamps="us")
    os.utime(path, (1_700_000_000 + order, 1_700_000_000 + order))


def _run(spark, src, root, ck):
    MON.run_monitor(read_message_files(spark, src, max_files_per_trigger=1), root, ck).awaitTermination()


def test_milestone_waits_for_the_fiftieth_message(spark, scratch):
    src, root, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    _write(src, "a.parquet", _messages("secmon.firewall", 49), 0)
    _run(spark, src, root, ck)
    miles = MON.read_output(spark, root, "firewall_milestones", "blocked_count bigint")
    assert miles.count() == 0
    _write(src, "b.parquet", _messages("secmon.firewall", 1, start_offset=49, start_second=49), 1)
    _run(spark, src, root, ck)
    miles = MON.read_output(spark, root, "firewall_milestones", "blocked_count bigint")
    assert [r.blocked_count for r in miles.collect()] == [50]


def test_snapshots_follow_message_count_not_batches(spark, scratch):
    src, root, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    _write(src, "a.parquet", _messages("secmon.firewall", 99), 0)
    _run(spark, src, root, ck)
    assert MON.monitor_snapshots(spark, root).count() == 0
    _write(src, "b.parquet", _messages("secmon.auth", 250, start_offset=0, start_second=99,
                                       value='{"timestamp":"2025-09-01T00:00:00","status":"failed","ip":"192.0.2.9"}'), 1)
    _run(spark, src, root, ck)
    snaps = MON.monitor_snapshots(spark, root).orderBy("message_count").collect()
    assert [(r.message_count, r.firewall, r.auth, r.failed_logins) for r in snaps] == [
        (100, 99, 1, 1), (200, 99, 101, 101), (300, 99, 201, 201)]
    assert snaps[0].events_per_sec == 100 / 99


def test_snapshots_and_rates_when_earlier_arrivals_come_in_a_later_file(spark, scratch):
    src, root, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    _write(src, "a.parquet", _messages("secmon.firewall", 60, start_offset=60, start_second=60), 0)
    _write(src, "b.parquet", _messages("secmon.web", 60), 1)
    _run(spark, src, root, ck)
    [snap] = MON.monitor_snapshots(spark, root).collect()
    assert (snap.message_count, snap.web, snap.firewall, snap.events_per_sec) == (100, 60, 40, 100 / 99)
    rates = MON.monitor_rates(spark, root).first()
    assert (rates.total, rates.duration_sec, rates.events_per_sec) == (120, 119.0, 120 / 119)
    assert rates.processing_sec > 0 and rates.processed_per_sec == 120 / rates.processing_sec


def test_new_checkpoint_counts_anew_in_a_used_folder(spark, scratch):
    src, root = (os.path.join(scratch, x) for x in ("src", "out"))
    live = os.path.join(scratch, "live")
    failed = '{"status":"failed","ip":"192.0.2.9"}'

    def count(ck):
        stream = AGG.failed_login_counts(read_message_files(spark, src, max_files_per_trigger=1))
        AGG.run_updates(stream, live, ck, ["ip"], AGG.BRUTE_FORCE_SCHEMA).awaitTermination()
        return [tuple(r) for r in AGG.brute_force_view(spark, live).collect()]

    _write(src, "a.parquet", _messages("secmon.firewall", 110), 0)
    _write(src, "b.parquet", _messages("secmon.auth", 60, start_second=110, value=failed), 1)
    _run(spark, src, root, os.path.join(scratch, "ck1"))
    assert count(os.path.join(scratch, "ck2")) == [("192.0.2.9", 60)]
    _write(src, "c.parquet", _messages("secmon.auth", 100, start_offset=60, start_second=170, value=failed), 2)
    _run(spark, src, root, os.path.join(scratch, "ck3"))
    assert count(os.path.join(scratch, "ck4")) == [("192.0.2.9", 160)]
    miles = MON.read_output(spark, root, "firewall_milestones", "blocked_count bigint")
    assert sorted(r.blocked_count for r in miles.collect()) == [50, 100]
    assert sorted(r.message_count for r in MON.monitor_snapshots(spark, root).collect()) == [100, 200]
    assert MON.monitor_summary(spark, root).first().total == 270


def test_monitor_without_messages_reports_zeros(spark, scratch):
    rates = MON.monitor_rates(spark, os.path.join(scratch, "out")).first()
    assert (rates.total, rates.auth, rates.duration_sec, rates.events_per_sec, rates.processed_per_sec) == (0, 0, None, None, None)
    assert MON.monitor_snapshots(spark, os.path.join(scratch, "out")).count() == 0


def test_settled_snapshots_are_emitted_once_and_their_arrivals_dropped(spark, scratch):
    src, root, checkpoint = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    counts = []
    for part in range(3):
        rows = [("secmon.auth", 0, part * 70 + i, dt.datetime(2025, 9, 1, 10 + part, 0, i % 60), '{"status":"failed"}') for i in range(70)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        handler = MON.MonitorBatch(root, snapshot_every=50, settle_seconds=600)
        MON.run_monitor(read_message_files(spark, src), root, checkpoint, handler).awaitTermination()
        emitted = MON.read_output(spark, root, "stats_snapshots", MON.SNAPSHOT_SCHEMA)
        counts.append(sorted(r.message_count for r in emitted.collect()))
        everything = sorted((r.message_count, r.failed_logins) for r in MON.monitor_snapshots(spark, root).collect())
        assert everything == [(m, m) for m in range(50, 70 * (part + 1) + 1, 50)]
    assert counts == [[], [50], [50, 100]]
    [run] = os.listdir(os.path.join(root, "open_arrivals"))
    last = spark.read.parquet(os.path.join(root, "open_arrivals", run, "slot=0"))
    assert last.count() == 70
