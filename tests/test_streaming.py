"""Stream replays in several micro-batches, restarts, and agreement with batch results."""

import glob
import json
import os
import time

import duckdb
from loglens.streaming import monitor as MON
from loglens.streaming.ingest import read_ingested, read_quarantine, start_ingest
from loglens.streaming.publish import publish_events
from loglens.streaming.sources import read_line_files, read_message_files
from loglens.operators.parse import is_parsed, parse_auth, parse_firewall, parse_web
from loglens.sources.tables import read_lines

ORDER = ["arrived_at", "topic", "partition_id", "msg_offset"]


def split_messages(base, folder, parts):
    """Writes the message table as ``parts`` files in arrival order, oldest first."""
    os.makedirs(folder, exist_ok=True)
    pdf = duckdb.sql(f"SELECT * FROM '{base}/log_messages.parquet' ORDER BY arrived_at, topic, partition_id, "
                     "msg_offset").df()
    size = -(-len(pdf) // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pdf.iloc[i * size:(i + 1) * size].to_parquet(path, index=False)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return pdf, paths


def run_monitor(spark, src, root, checkpoint, outputs=None):
    stream = read_message_files(spark, src, max_files_per_trigger=1)
    handler = MON.MonitorBatch(root, outputs=outputs) if outputs else MON.MonitorBatch(root)
    query = MON.run_monitor(stream, root, checkpoint, handler)
    query.awaitTermination()
    return query


def expected_snapshots(pdf, every=100):
    p = pdf.copy()
    fam = p["topic"].map(lambda t: "auth" if "auth" in t else "firewall" if "firewall" in t else
                         "web" if "web" in t else "other")
    dec = p["value"].map(_load)
    p["auth"] = (fam == "auth").astype(int)
    p["firewall"] = (fam == "firewall").astype(int)
    p["web"] = (fam == "web").astype(int)
    p["failed_logins"] = [int(f == "auth" and d is not None and d.get("status") == "failed") for f, d in zip(fam, dec)]
    p["sql_injections"] = [int(f == "web" and d is not None and d.get("attack_type") == "sql_injection")
                           for f, d in zip(fam, dec)]
    cols = ["auth", "firewall", "web", "failed_logins", "sql_injections"]
    cum = p[cols].cumsum()
    first = p["arrived_at"].iloc[0]
    out = []
    for m in range(every, len(p) + 1, every):
        secs = (p["arrived_at"].iloc[m - 1] - first).total_seconds()
        out.append((m, *[int(cum[c].iloc[m - 1]) for c in cols], m / secs if secs > 0 else None))
    return out


def _load(v):
    if v is None:
        return None
    try:
        d = json.loads(v)
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def test_monitor_restart_counts_nothing_twice(spark, sf001, scratch):
    src = os.path.join(scratch, "messages")
    all_src = os.path.join(scratch, "all")
    pdf, paths = split_messages(sf001, all_src, 6)
    os.makedirs(src)
    root, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for p in paths[:3]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    run_monitor(spark, src, root, ck)
    first = MON.monitor_summary(spark, root).first().total
    time.sleep(1)
    for p in paths[3:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    run_monitor(spark, src, root, ck)
    summary = MON.monitor_summary(spark, root).first()
    assert first < summary.total == len(pdf)
    miles = [r.blocked_count for r in MON.read_output(spark, root, "firewall_milestones",
                                                      "blocked_count bigint").collect()]
    assert len(miles) == len(set(miles))
    snaps = [r.message_count for r in MON.monitor_snapshots(spark, root).collect()]
    assert sorted(snaps) == list(range(100, len(pdf) + 1, 100))


def test_auth_ingest_restart_and_quarantine(spark, sf001, scratch):
    src = os.path.join(scratch, "lines")
    os.makedirs(src)
    pdf = duckdb.sql(f"SELECT * FROM '{sf001}/auth_lines.parquet'").df()
    half = len(pdf) // 2
    pdf.iloc[:half].to_parquet(os.path.join(src, "a.parquet"), index=False)
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    start_ingest(read_line_files(spark, src), sink, ck).awaitTermination()
    assert read_ingested(spark, sink).count() < parse_auth(read_lines(spark, sf001, "auth")).count()
    pdf.iloc[half:].to_parquet(os.path.join(src, "b.parquet"), index=False)
    start_ingest(read_line_files(spark, src), sink, ck).awaitTermination()
    lines = read_lines(spark, sf001, "auth")
    got = read_ingested(spark, sink)
    want = parse_auth(lines)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    rejected = read_quarantine(spark, sink)
    want_rejected = lines.filter(~is_parsed("auth")).select("line_id", "source_file", "value")
    assert rejected.exceptAll(want_rejected).count() == 0 and want_rejected.exceptAll(rejected).count() == 0
    assert rejected.count() + got.count() == lines.count()
    dates = os.listdir(os.path.join(sink, "kind=logins"))
    assert "event_date=__HIVE_DEFAULT_PARTITION__" in dates


def test_published_events_round_trip(spark, sf001):
    auth, fw, web = (parse_auth(read_lines(spark, sf001, "auth")), parse_firewall(read_lines(spark, sf001, "firewall")),
                     parse_web(read_lines(spark, sf001, "web")))
    events = publish_events(auth, fw, web)
    assert events.count() == auth.count() + fw.count() + web.count()
    sample = [(r.topic, json.loads(r.value)) for r in events.filter("topic = 'secmon.auth'").limit(200).collect()]
    assert all(d["status"] in ("failed", "success") and "T" in d.get("timestamp", "T") for _, d in sample)
    web_msgs = [json.loads(r.value) for r in events.filter("topic = 'secmon.web'").limit(200).collect()]
    assert all(isinstance(d.get("status", 0), int) and d["attack_type"] in ("normal", "sql_injection")
               for d in web_msgs)
