"""Command line: ``python -m loglens <job> ...`` or ``spark-submit loglens/__main__.py <job> ...``.

Every job takes its input and output locations as arguments and uses the
session configured by the launcher (``spark-submit`` options or
``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from loglens.operators.parse import PARSERS
from loglens.operators.ranking import preview
from loglens.plans import jobs
from loglens.sources.inventory import dataset_manifest, write_manifest_json
from loglens.sources.tables import LINE_SCHEMA, PORT_SCHEMA
from loglens.sources.text import text_file_inventory


def _session(app: str) -> SparkSession:
    return SparkSession.builder.appName(f"loglens-{app}").getOrCreate()


def _show(df, limit: int = 50) -> None:
    """Print the first ``limit`` rows, and say so if there are more."""
    rows = df.limit(limit + 1).collect()
    for row in rows[:limit]:
        print(json.dumps(row.asDict(), default=str))
    if len(rows) > limit:
        print(f"preview: only the first {limit} rows are shown", file=sys.stderr)


def _ports(spark: SparkSession, path: str | None):
    from loglens.operators.lookups import service_ports

    return spark.read.schema(PORT_SCHEMA).parquet(path) if path else service_ports(spark)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="loglens", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    for name in ("auth", "firewall", "web"):
        s = sub.add_parser(name, help=f"{name} batch job: parse once, save results as CSV, print findings")
        s.add_argument("input", help="Parquet line table or text log file/folder")
        s.add_argument("output", help="folder for the saved result tables")
        s.add_argument("--format", choices=("parquet", "text"), default=None)
        s.add_argument("--preview", type=int, default=0, metavar="N", help="also print N parsed rows first")

    s = sub.add_parser("full", help="all three batch jobs; prints parsed and rejected line counts")
    s.add_argument("auth")
    s.add_argument("firewall")
    s.add_argument("web")
    s.add_argument("output")

    s = sub.add_parser("tokens", help="token counts of a raw auth log, saved as text per counter")
    s.add_argument("input")
    s.add_argument("output")

    s = sub.add_parser("report", help="leaderboards, hourly series and status shares from saved results")
    s.add_argument("results")
    s.add_argument("--ports", help="Parquet port lookup (port, service); built-in list when omitted")

    s = sub.add_parser("inspect", help="file sizes and sampled profiles of the three logs")
    s.add_argument("auth")
    s.add_argument("firewall")
    s.add_argument("web")
    s.add_argument("--ports")
    s.add_argument("-n", type=int, default=100_000)
    s.add_argument("--seed", type=int, default=0)

    s = sub.add_parser("inventory", help="line counts and sizes of the log files in a folder")
    s.add_argument("folder")
    s.add_argument("--glob", default="*.log*")

    s = sub.add_parser("manifest", help="event time range and parsed counts of the three logs, saved as JSON")
    s.add_argument("auth")
    s.add_argument("firewall")
    s.add_argument("web")
    s.add_argument("output")

    s = sub.add_parser("monitor", help="live monitor over Kafka topics or replayed message files")
    src = s.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka", help="bootstrap servers")
    src.add_argument("--files", help="Parquet message file, or folder holding only message files")
    s.add_argument("--topics", default="secmon.auth,secmon.firewall,secmon.web")
    s.add_argument("output")
    s.add_argument("checkpoint")
    s.add_argument("--trigger", default=None, help="processing-time trigger such as '10 seconds'; "
                                                     "runs until caught up when omitted")

    s = sub.add_parser("ingest", help="stream raw SSH lines into a typed login table and a quarantine")
    s.add_argument("input", help="folder of Parquet line files")
    s.add_argument("sink", help="output folder: kind=logins/... and kind=quarantine/...")
    s.add_argument("checkpoint")

    s = sub.add_parser("publish", help="publish parsed rows as JSON events to Kafka or to files")
    s.add_argument("auth")
    s.add_argument("firewall")
    s.add_argument("web")
    dst = s.add_mutually_exclusive_group(required=True)
    dst.add_argument("--kafka", help="bootstrap servers")
    dst.add_argument("--files", help="output folder")

    a = p.parse_args(argv)
    spark = _session(a.job)
    if a.job in ("auth", "firewall", "web"):
        run = {"auth": jobs.ssh_bruteforce_job, "firewall": jobs.firewall_threat_job, "web": jobs.web_attack_job}
        lines = jobs.read_line_source(spark, a.input, a.format)
        if a.preview:
            _show(preview(PARSERS[a.job](lines), a.preview), a.preview)
        _show(run[a.job](spark, lines, a.output))
    elif a.job == "full":
        _show(jobs.full_log_analysis_job(spark, a.auth, a.firewall, a.web, a.output))
    elif a.job == "tokens":
        jobs.token_count_job(spark, a.input, a.output)
    elif a.job == "report":
        _show(jobs.report_charts_job(spark, a.results, _ports(spark, a.ports)), 200)
        for chart in (jobs.hourly_chart(spark, a.results), jobs.status_chart(spark, a.results)):
            if chart is not None:
                _show(chart, 200)
    elif a.job == "inspect":
        lines = [_positioned(spark, x) for x in (a.auth, a.firewall, a.web)]
        _show(jobs.sampled_log_inspection_job(spark, *lines, _ports(spark, a.ports), a.n, a.seed), 1000)
    elif a.job == "inventory":
        _show(text_file_inventory(spark, a.folder, a.glob), 10_000)
    elif a.job == "manifest":
        from loglens.operators.parse import parse_auth, parse_firewall, parse_web

        m = dataset_manifest(parse_auth(jobs.read_line_source(spark, a.auth)),
                             parse_firewall(jobs.read_line_source(spark, a.firewall)),
                             parse_web(jobs.read_line_source(spark, a.web)))
        write_manifest_json(m, a.output)
        _show(m)
    elif a.job == "monitor":
        from loglens.streaming.monitor import MonitorBatch, monitor_summary, run_monitor
        from loglens.streaming.sources import read_kafka_messages, read_message_files

        msgs = (read_kafka_messages(spark, a.kafka, a.topics.split(",")) if a.kafka
                else read_message_files(spark, a.files, max_files_per_trigger=1))
        q = run_monitor(msgs, a.output, a.checkpoint, MonitorBatch(a.output),
                        available_now=a.trigger is None, processing_time=a.trigger)
        q.awaitTermination()
        _show(monitor_summary(spark, a.output))
    elif a.job == "ingest":
        from loglens.streaming.ingest import start_ingest
        from loglens.streaming.sources import read_line_files

        start_ingest(read_line_files(spark, a.input), a.sink, a.checkpoint).awaitTermination()
    elif a.job == "publish":
        from loglens.operators.parse import parse_auth, parse_firewall, parse_web
        from loglens.streaming.publish import publish_events, send_to_kafka, write_event_files

        events = publish_events(parse_auth(jobs.read_line_source(spark, a.auth)),
                                parse_firewall(jobs.read_line_source(spark, a.firewall)),
                                parse_web(jobs.read_line_source(spark, a.web)))
        if a.kafka:
            send_to_kafka(events, a.kafka)
        else:
            write_event_files(events, a.files)
    return 0


def _positioned(spark: SparkSession, path: str):
    """A Parquet line table with the file position columns used by the sampler."""
    from pyspark.sql import functions as F

    df = spark.read.schema(LINE_SCHEMA).parquet(path)
    return df.select("line_id", "source_file", "value", F.col("_metadata.file_path").alias("row_file"),
                     F.col("_metadata.row_index").alias("row_index"))


if __name__ == "__main__":
    sys.exit(main())
