"""Saved results, rendered times and decoded messages keep exactly what they were given."""

import os

from loglens.plans.jobs import report_charts_job
from loglens.sources.inventory import log_file_inventory
from loglens.sources.render import render_auth
from loglens.sources.results import read_result_csv, write_result_csv
from tests.conftest import lines_df

MESSAGE = "topic string, partition_id int, msg_offset bigint, arrived_at timestamp, value string"


def test_saved_text_survives(spark, scratch):
    texts = ["/x", "/x ", " /x", "a\nb", 'say "hi", ok', "", None, "tab\there"]
    rows = [(t, i) for i, t in enumerate(texts)]
    write_result_csv(spark.createDataFrame(rows, "base_path string, request_count bigint"), os.path.join(scratch, "top_paths"))
    back = {r.request_count: r.base_path for r in read_result_csv(spark, scratch, "top_paths").collect()}
    assert back == dict(enumerate(texts))


def test_rendered_time_ignores_summer_time(spark):
    row = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00' timestamp, 'Failed' status, 'root' username, '192.0.2.1' ip_address, 22 port")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert render_auth(row).head().value.startswith("2024-03-10 02:30:00 sshd")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_inventory_total_without_lines(spark):
    rows = log_file_inventory(lines_df(spark, []), lines_df(spark, [])).collect()
    assert [(r.file_name, r.line_count, r.size_bytes) for r in rows] == [(None, 0, 0)]


def test_report_saves_both_series(spark, scratch):
    write_result_csv(spark.createDataFrame([(3, 7), (14, 2)], "hour_of_day int, attack_count bigint"), os.path.join(scratch, "attacks_by_hour"))
    write_result_csv(spark.createDataFrame([(200, 3), (404, 1)], "status_code int, count bigint"), os.path.join(scratch, "status_distribution"))
    ports = spark.createDataFrame([(22, "SSH")], "port int, service string")
    assert report_charts_job(spark, scratch, ports).count() == 0
    hours = spark.read.option("header", True).csv(os.path.join(scratch, "hourly_attack_series")).collect()
    shares = spark.read.option("header", True).csv(os.path.join(scratch, "status_shares")).collect()
    assert {r.hour_of_day: r.attack_count for r in hours}["3"] == "7"
    assert [r.status_code for r in shares] == ["200", "404"]
