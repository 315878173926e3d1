"""Batch jobs and sinks: saved results round-trip, rendered lines re-parse, manifests and counts."""

import json
import os

from pyspark.sql import functions as F

from loglens.operators import auth as A
from loglens.operators import firewall as FW
from loglens.operators import web as W
from loglens.operators.parse import parse_auth, parse_firewall, parse_web
from loglens.operators.report import report_leaderboards
from loglens.plans import jobs as J
from loglens.plans import queries as Q
from loglens.sources.inventory import dataset_manifest, read_manifest_json, write_manifest_json
from loglens.sources.render import append_log_lines, render_log_lines
from loglens.sources.text import read_log_lines, text_file_inventory
from loglens.sources.results import read_result_csv, write_result_csv
from loglens.sources.tables import read_lines, read_port_services, table_path
from tests.conftest import lines_df


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_full_job_saves_ten_results(spark, sf001, scratch):
    cov = J.full_log_analysis_job(spark, table_path(sf001, "auth_lines"), table_path(sf001, "firewall_lines"),
                                  table_path(sf001, "web_lines"), scratch).collect()
    assert all(r.parsed_lines + r.rejected_lines == r.total_lines for r in cov)
    auth = parse_auth(read_lines(spark, sf001, "auth"))
    fw = parse_firewall(read_lines(spark, sf001, "firewall"))
    web = parse_web(read_lines(spark, sf001, "web"))
    expected = {
        "brute_force_ips": A.brute_force_ips(auth), "targeted_users": A.targeted_users(auth),
        "attacks_by_hour": A.attacks_by_hour(auth), "top_attackers": FW.top_attackers(fw),
        "port_scanners": FW.port_scanners(fw), "targeted_ports": FW.targeted_ports(fw),
        "sql_injection_attempts": W.sql_injection_attempts(web), "sql_attackers": W.sql_attackers(web),
        "top_paths": W.top_paths(web), "status_distribution": W.status_distribution(web),
    }
    for name, want in expected.items():
        assert same(read_result_csv(spark, scratch, name), want), name
    assert read_result_csv(spark, os.path.join(scratch, "nothing"), "brute_force_ips") is None


def test_csv_round_trip_of_awkward_text(spark, scratch):
    # Made-up values with commas, quotes, empty text and NULL.
    rows = [("/a,b", 1), ('/say "hi"', 2), ("", 3), (None, 4), ("/ünï'x", 5)]
    df = spark.createDataFrame(rows, "base_path string, request_count bigint")
    path = os.path.join(scratch, "top_paths")
    write_result_csv(df, path)
    assert same(read_result_csv(spark, scratch, "top_paths"), df)


def test_rendered_lines_parse_back(spark, sf001, scratch):
    auth = parse_auth(read_lines(spark, sf001, "auth")).filter("timestamp IS NOT NULL AND port IS NOT NULL")
    fw = parse_firewall(read_lines(spark, sf001, "firewall")).filter(
        "timestamp IS NOT NULL AND dst_port IS NOT NULL")
    web = parse_web(read_lines(spark, sf001, "web")).filter("timestamp IS NOT NULL")
    rendered = render_log_lines(auth, fw, web)
    folder = os.path.join(scratch, "logs")
    append_log_lines(rendered, folder)
    append_log_lines(rendered.filter("family = 'auth'"), folder)
    back = read_log_lines(spark, folder)
    assert back.filter("family = 'auth'").count() == 2 * auth.count()
    lines = back.select(F.lit(None).cast("bigint").alias("line_id"), "family", "value")
    drop = ["line_id"]
    assert same(parse_firewall(lines.filter("family = 'firewall'")).drop(*drop), fw.drop(*drop))
    assert same(parse_web(lines.filter("family = 'web'")).drop(*drop), web.drop(*drop))
    once = parse_auth(lines.filter("family = 'auth'")).drop(*drop)
    assert same(once, auth.drop(*drop).unionByName(auth.drop(*drop)))


def test_manifest_json(spark, sf001, scratch):
    auth = parse_auth(read_lines(spark, sf001, "auth"))
    fw = parse_firewall(read_lines(spark, sf001, "firewall"))
    web = parse_web(read_lines(spark, sf001, "web"))
    manifest = dataset_manifest(auth, fw, web)
    path = os.path.join(scratch, "manifest")
    write_manifest_json(manifest, path)
    write_manifest_json(manifest, path)
    parts = [f for f in os.listdir(path) if f.endswith(".json")]
    assert len(parts) == 1
    doc = json.loads(open(os.path.join(path, parts[0])).read())
    assert doc["total"] == auth.count() + fw.count() + web.count()
    assert same(read_manifest_json(spark, path), manifest)


def test_token_count_job_writes_text(spark, sf001, scratch):
    got = J.token_count_job(spark, table_path(sf001, "auth_lines"), scratch)
    first = open([os.path.join(scratch, "status", f) for f in sorted(os.listdir(os.path.join(scratch, "status")))
                  if f.startswith("part-")][0]).readline().split()
    assert first[1] in ("Failed", "Accepted") and int(first[0]) > 0
    assert same(got, Q.token_count_job(spark, sf001))


def test_report_boards(spark, sf001, scratch):
    J.full_log_analysis_job(spark, table_path(sf001, "auth_lines"), table_path(sf001, "firewall_lines"),
                            table_path(sf001, "web_lines"), scratch)
    boards = J.report_charts_job(spark, scratch, read_port_services(spark, sf001)).collect()
    sizes = {}
    for r in boards:
        sizes[r.board] = sizes.get(r.board, 0) + 1
    assert sizes["brute_force_ips"] <= 20 and sizes["targeted_users"] <= 15 and sizes["targeted_ports"] <= 15
    ports = [r for r in boards if r.board == "targeted_ports"]
    assert all(r.label.endswith(")") and " (" in r.label for r in ports)
    assert [r.rank for r in ports] == list(range(1, len(ports) + 1))
    top = J.hourly_chart(spark, scratch).collect()
    assert all(r.is_night == (r.hour_of_day is not None and r.hour_of_day <= 6) for r in top
               if r.hour_of_day is not None)


def test_jobs_read_text_logs(spark, scratch):
    # Made-up log lines written as a plain text file.
    path = os.path.join(scratch, "auth.log")
    with open(path, "w") as f:
        f.write("2024-07-07 02:15:00 sshd[1]: Failed password for root from 192.0.2.1 port 22 ssh2\n"
                "garbage\n")
    out = J.ssh_bruteforce_job(spark, path, os.path.join(scratch, "out")).first()
    assert (out.total_lines, out.parsed_lines, out.failed, out.top_username) == (2, 1, 1, "root")
    assert lines_df(spark, ["x"]).count() == 1


def test_text_file_inventory_counts_empty_files(spark, scratch):
    # Made-up log files, one of them empty.
    folder = os.path.join(scratch, "logs")
    os.makedirs(os.path.join(folder, "host-a"))
    with open(os.path.join(folder, "host-a", "auth.log"), "w") as f:
        f.write("line one\nline two ü\n")
    open(os.path.join(folder, "host-a", "auth.log.1"), "w").close()
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("ignored\n")
    rows = text_file_inventory(spark, folder).collect()
    by_name = {(r.file_name or "").rsplit("/", 1)[-1]: r for r in rows}
    assert by_name["auth.log"].line_count == 2 and by_name["auth.log"].size_bytes == len("line one\nline two ü\n".encode())
    assert by_name["auth.log.1"].line_count == 0 and by_name["auth.log.1"].size_bytes == 0
    assert rows[-1].file_name is None and rows[-1].line_count == 2 and "notes.txt" not in by_name


def test_leaderboards_from_logs_match_saved_results(spark, sf001, scratch):
    J.full_log_analysis_job(spark, table_path(sf001, "auth_lines"), table_path(sf001, "firewall_lines"),
                            table_path(sf001, "web_lines"), scratch)
    ports = read_port_services(spark, sf001)
    saved = J.report_charts_job(spark, scratch, ports)
    direct = report_leaderboards(parse_auth(read_lines(spark, sf001, "auth")),
                                 parse_firewall(read_lines(spark, sf001, "firewall")),
                                 parse_web(read_lines(spark, sf001, "web")), ports)
    assert [tuple(r) for r in saved.collect()] == [tuple(r) for r in direct.collect()]


def test_text_reader_replaces_invalid_utf8(spark, scratch):
    # A made-up log line with a deliberately invalid UTF-8 byte.
    path = os.path.join(scratch, "bad.log")
    with open(path, "wb") as f:
        f.write(b"2024-07-07 02:15:00 sshd[1]: Failed password for r\xffoot from 192.0.2.1 port 22 ssh2\n")
    rows = read_log_lines(spark, path).collect()
    assert rows[0].value == "2024-07-07 02:15:00 sshd[1]: Failed password for r�oot from 192.0.2.1 port 22 ssh2"
    parsed = parse_auth(lines_df(spark, [rows[0].value])).first()
    assert parsed.username == "r�oot"


def test_text_logs_with_spaces_in_names_and_carriage_returns_in_lines(spark, scratch):
    with open(os.path.join(scratch, "a b.log"), "w", newline="") as file:
        file.write("one\r\ntwo\rhalves\nthree\n")
    assert [r.value for r in read_log_lines(spark, scratch).collect()] == ["one", "two\rhalves", "three"]
    [named, total] = sorted(text_file_inventory(spark, scratch).collect(), key=lambda r: r.file_name is None)
    assert named.file_name.endswith("a b.log") and named.line_count == total.line_count == 3
