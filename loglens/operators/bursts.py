"""Time-bounded detectors: login bursts and fast port scans.

A span is any closed interval ``[t, t + seconds]``, not aligned to clock
boundaries.  The busiest span of a key always starts at one of its events,
so it is enough to evaluate the spans that start at each event second.

Scale design: rows are first collapsed to one row per key and second.  The
time axis is cut into buckets of ``seconds``; a span starting in bucket ``g``
ends in bucket ``g`` or ``g + 1``, so each second is copied into its own
bucket's group (as a span start) and the previous bucket's group (as a span
end).  Every window partition therefore holds at most ``2 * seconds`` rows,
however hot an address is, and the work spreads over (key, bucket) groups
instead of one task per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.columns import epoch_seconds
from loglens.operators.auth import failed_logins


def _bucketed(per_second: DataFrame, seconds: int) -> DataFrame:
    """Copies each (key, second) row into its own bucket group and the previous one."""
    b = F.floor(F.col("sec") / F.lit(seconds))
    return (
        per_second.withColumn("bucket", b)
        .withColumn("grp", F.explode(F.array(F.col("bucket"), F.col("bucket") - 1)))
    )


def _login_span_counts(auth: DataFrame, seconds: int) -> DataFrame:
    """``ip_address, sec, in_span``: failures in the span starting at each failure second."""
    per_second = (
        failed_logins(auth)
        .filter(F.col("timestamp").isNotNull())
        .groupBy("ip_address", epoch_seconds(F.col("timestamp")).alias("sec"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("ip_address", "grp").orderBy("sec").rangeBetween(0, seconds)
    return (
        _bucketed(per_second, seconds)
        .withColumn("in_span", F.sum("n").over(w))
        .filter(F.col("bucket") == F.col("grp"))
        .select("ip_address", "sec", "in_span")
    )


def login_bursts(auth: DataFrame, seconds: int = 1800, min_attempts: int = 100) -> DataFrame:
    """``ip_address, peak_attempts`` for sources with at least ``min_attempts`` failures in some span.

    ``peak_attempts`` is the largest number of failed logins (repeats counted)
    inside any closed ``seconds``-long span.
    """
    return (
        _login_span_counts(auth, seconds).groupBy("ip_address")
        .agg(F.max("in_span").cast("bigint").alias("peak_attempts"))
        .filter(F.col("peak_attempts") >= min_attempts)
    )


def login_burst_spans(auth: DataFrame, seconds: int = 1800, min_attempts: int = 100) -> DataFrame:
    """``ip_address, peak_attempts, span_start, span_end``: each burst source with its busiest span.

    The span is the earliest closed ``seconds``-long interval that holds the
    peak count, starting at a failure; ``span_end`` is ``span_start + seconds``.
    """
    best = _login_span_counts(auth, seconds).groupBy("ip_address").agg(
        F.max("in_span").cast("bigint").alias("peak_attempts"),
        F.min_by("sec", F.struct((-F.col("in_span")).alias("n"), F.col("sec").alias("s"))).alias("start_sec"),
    ).filter(F.col("peak_attempts") >= min_attempts)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return best.select(
        "ip_address", "peak_attempts",
        (epoch + F.make_dt_interval(secs=F.col("start_sec"))).alias("span_start"),
        (epoch + F.make_dt_interval(secs=F.col("start_sec") + seconds)).alias("span_end"),
    )


def _distinct_in_spans(rows: DataFrame, keys: list[str], value: str, seconds: int) -> DataFrame:
    """``keys..., at, in_span``: distinct ``value``s of a key inside the closed ``seconds``-long span from ``at``.

    Only the starts at which the number changes are listed.

    A sighting at ``s`` lies in the spans that start from ``s - seconds`` to
    ``s``.  Within a bucket of span starts, a value's sightings in the bucket
    itself therefore cover the starts up to the last of them, and those in the
    next bucket the starts from the first of them less ``seconds``.  So each
    value needs two numbers per bucket, however often it was seen; a running
    sum over the seconds at which values begin or end gives the distinct count.
    """
    sec = epoch_seconds(F.col("timestamp"))
    bucket = F.floor(sec / F.lit(seconds))
    none = F.lit(None).cast("bigint")
    covered = F.inline(F.array(
        F.struct(bucket.alias("grp"), sec.alias("until"), none.alias("since")),
        F.struct((bucket - 1).alias("grp"), none.alias("until"), (sec - seconds).alias("since")),
    ))
    per_value = (
        rows.filter(F.col("timestamp").isNotNull() & F.col(value).isNotNull())
        .select(*keys, value, covered)
        .groupBy(*keys, "grp", value).agg(F.max("until").alias("until"), F.min("since").alias("since"))
    )

    def change(at, by: int):
        return F.struct(at.cast("bigint").alias("at"), F.lit(by).alias("by"))

    until, since, start = F.col("until"), F.col("since"), F.col("grp") * seconds
    changes = (
        F.when(until.isNull(), F.array(change(since, 1)))
        .when(since <= until + 1, F.array(change(start, 1)))
        .when(since.isNull(), F.array(change(start, 1), change(until + 1, -1)))
        .otherwise(F.array(change(start, 1), change(until + 1, -1), change(since, 1)))
    )
    steps = per_value.select(*keys, "grp", F.inline(changes)).groupBy(*keys, "grp", "at").agg(F.sum("by").alias("by"))
    running = Window.partitionBy(*keys, "grp").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select(*keys, "at", F.sum("by").over(running).alias("in_span"))


def _peak_distinct(rows: DataFrame, keys: list[str], value: str, seconds: int) -> DataFrame:
    """``keys..., peak``: the most distinct ``value``s of a key inside any closed ``seconds``-long span."""
    return _distinct_in_spans(rows, keys, value, seconds).groupBy(*keys).agg(F.max("in_span").cast("bigint").alias("peak"))


def fast_port_scans(fw: DataFrame, seconds: int = 120, min_ports: int = 100) -> DataFrame:
    """``src_ip, dst_ip, peak_ports`` for pairs hitting at least ``min_ports`` distinct ports in some span."""
    peaks = _peak_distinct(fw, ["src_ip", "dst_ip"], "dst_port", seconds)
    return peaks.select("src_ip", "dst_ip", F.col("peak").alias("peak_ports")).filter(
        F.col("peak_ports") >= min_ports)


def possible_scans(fw: DataFrame, min_ports: int = 100) -> DataFrame:
    """``src_ip, dst_ip`` with enough events over a wide enough range of ports to hold ``min_ports`` distinct ones."""
    port = F.col("dst_port").cast("bigint")
    pairs = fw.filter("timestamp IS NOT NULL AND dst_port IS NOT NULL").groupBy("src_ip", "dst_ip").agg(
        F.count(F.lit(1)).alias("events"), (F.max(port) - F.min(port) + 1).alias("range"))
    return pairs.filter(F.least("events", "range") >= min_ports).select("src_ip", "dst_ip")


def scan_times(fw: DataFrame, seconds: int = 120, min_ports: int = 100) -> DataFrame:
    """``src_ip, dst_ip, scanned_sec``: when each fast port scan first had hit ``min_ports`` distinct ports within ``seconds``."""
    spans = _distinct_in_spans(fw, ["src_ip", "dst_ip"], "dst_port", seconds).filter(F.col("in_span") >= min_ports)
    return spans.groupBy("src_ip", "dst_ip").agg((F.min("at") + seconds).alias("scanned_sec"))


def password_spray_sources(auth: DataFrame, seconds: int = 600, min_users: int = 10) -> DataFrame:
    """``ip_address, peak_users`` for sources whose failed logins hit at least ``min_users`` distinct
    user names inside some closed ``seconds``-long span (password spraying, as opposed to hammering
    one account)."""
    peaks = _peak_distinct(failed_logins(auth), ["ip_address"], "username", seconds)
    return peaks.select("ip_address", F.col("peak").alias("peak_users")).filter(F.col("peak_users") >= min_users)


def brute_force_successes(auth: DataFrame, seconds: int = 1800, min_failures: int = 20) -> DataFrame:
    """``ip_address, username, success_time, failures_before`` for likely compromised accounts.

    One row per second in which a source logged in successfully as a user
    after at least ``min_failures`` failed logins for the same user from the
    same source within the preceding closed ``seconds``-long span (failures
    in that same second included).  Rows are collapsed per (source, user,
    second) and the look-back uses span-sized buckets, so every window
    partition holds at most two spans of one source and user.
    """
    per_second = (
        auth.filter(F.col("timestamp").isNotNull())
        .groupBy("ip_address", "username", epoch_seconds(F.col("timestamp")).alias("sec"))
        .agg(F.count_if(F.col("status") == "Failed").alias("failed"),
             F.count_if(F.col("status") == "Accepted").alias("accepted"))
    )
    b = F.floor(F.col("sec") / F.lit(seconds))
    copies = per_second.withColumn("bucket", b).withColumn(
        "grp", F.explode(F.array(F.col("bucket"), F.col("bucket") + 1)))
    w = Window.partitionBy("ip_address", "username", "grp").orderBy("sec").rangeBetween(-seconds, 0)
    looked_back = (
        copies.withColumn("failures_before", F.sum("failed").over(w))
        .filter((F.col("bucket") == F.col("grp")) & (F.col("accepted") > 0))
    )
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return looked_back.filter(F.col("failures_before") >= min_failures).select(
        "ip_address", "username",
        (epoch + F.make_dt_interval(secs=F.col("sec"))).alias("success_time"),
        F.col("failures_before").cast("bigint"),
    )
