"""Jobs over all three logs, on lines made up for the tests."""

import os

from loglens.operators.incidents import activity_by_slot, attack_incidents
from loglens.operators.parse import parse_auth, parse_firewall, parse_web
from loglens.operators.sessions import session_durations
from loglens.plans import security_jobs as SJ
from loglens.plans.jobs import full_log_analysis_job
from loglens.sources.tables import MESSAGE_SCHEMA
from loglens.streaming.sources import read_message_files
from tests.conftest import lines_df


def _login(time, status="Failed", user="ana", ip="192.0.2.1", process=7):
    return f"2025-09-01 {time} sshd[{process}]: {status} password for {user} from {ip} port 22 ssh2"


def _hit(time, port, ip="192.0.2.1", action="BLOCK"):
    return f"2025-09-01 {time} FIREWALL {action} TCP {ip}:5000 -> 10.0.0.1:{port}"


def _parsed(spark, auth=(), fw=(), web=()):
    return parse_auth(lines_df(spark, list(auth))), parse_firewall(lines_df(spark, list(fw))), parse_web(lines_df(spark, list(web)))


def test_incident_ends_after_more_than_the_quiet_time(spark):
    auth = [_login("10:00:00"), _login("10:30:00"), _login("11:00:01")]
    fw = [_hit("10:15:00", 22), _hit("10:15:00", 22), _hit("10:20:00", 80), _hit("11:10:00", 22)]
    activity = activity_by_slot(*_parsed(spark, auth, fw), 1800)
    got = attack_incidents(activity, 1800, 2).orderBy("started_at").collect()
    assert [(str(r.started_at)[11:], str(r.ended_at)[11:], r.failed_logins, r.firewall_events, r.distinct_ports) for r in got] == [
        ("10:00:00", "10:30:00", 2, 3, 2), ("11:00:01", "11:10:00", 1, 1, 1)]
    assert attack_incidents(activity, 1800, 5).count() == 1


def test_session_close_belongs_to_the_last_login_of_its_process(spark):
    auth = lines_df(spark, [_login("10:00:00", "Accepted"), _login("11:00:00", "Accepted"), _login("12:00:00", "Accepted", process=8)])
    close = "sshd[7]: pam_unix(sshd:session): session closed for user"
    sessions = lines_df(spark, [f"2025-09-01 11:00:00 {close} anabel", f"2025-09-01 11:00:05 {close} ana", f"2025-13-01 11:00:00 {close} ana"])
    got = session_durations(auth.union(auth), sessions).orderBy("line_id").collect()
    assert [(r.line_id, r.duration_sec) for r in got] == [(1, None), (2, 5), (3, None)]


def test_archive_holds_each_line_once_whatever_the_deliveries(spark, scratch):
    logs = [_login("10:00:00"), _login("10:00:00"), "2025-02-30 10:00:00 sshd[7]: Failed password for ana from 192.0.2.1 port 22 ssh2"]
    archive = os.path.join(scratch, "archive")
    assert SJ.archive_events(spark, *_parsed(spark, logs[:2], [_hit("10:00:00", 22)]), archive).count() == 3
    rows = SJ.archive_events(spark, *_parsed(spark, logs, [_hit("10:00:00", 22)]), archive).orderBy("family", "line_id").collect()
    assert [(r.family, r.line_id, str(r.event_date), r.port) for r in rows] == [
        ("auth", 1, "2025-09-01", 22), ("auth", 2, "2025-09-01", 22), ("auth", 3, "None", 22), ("firewall", 1, "2025-09-01", 22)]


def test_known_attacker_alerts_are_raised_once_over_a_restart(spark, scratch):
    results, source, sink, checkpoint = (os.path.join(scratch, x) for x in ("results", "source", "sink", "checkpoint"))
    auth = lines_df(spark, [_login("10:00:00")] * 51 + [_login("10:00:00", ip="192.0.2.2")] * 50)
    full_log_analysis_job(spark, auth, lines_df(spark, []), lines_df(spark, []), results)
    for part in range(2):
        messages = [("secmon.auth", 0, part * 2 + i, None, f'{{"status":"success","ip":"192.0.2.{i + 1}"}}') for i in range(2)]
        spark.createDataFrame(messages, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        SJ.start_known_attacker_alerts(spark, read_message_files(spark, source), results, sink, checkpoint).awaitTermination()
    alerts = spark.read.schema(SJ.KNOWN_ATTACKER_SCHEMA).parquet(sink).orderBy("msg_offset").collect()
    assert [tuple(r)[2:] for r in alerts] == [(m, "auth", "192.0.2.1", True, False, False) for m in (0, 2)]
