"""Rendering typed rows back into raw log lines, and appending them to text logs.

Rendering is the inverse of parsing: parsing a rendered line with its
family's parser returns the typed values it came from.  Fields the parsers
discard (the sshd process id, the firewall source port, the referrer) take
fixed defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def render_auth(auth: DataFrame, pid: int = 1000) -> DataFrame:
    """``<ts> sshd[<pid>]: <status> password for <user> from <ip> port <port> ssh2``."""
    ok = auth.filter(F.col("timestamp").isNotNull() & F.col("port").isNotNull())
    return ok.select(F.format_string(
        "%s sshd[%d]: %s password for %s from %s port %d ssh2",
        F.col("timestamp").cast("string"), F.lit(pid), "status", "username", "ip_address", "port",
    ).alias("value"))


def render_firewall(fw: DataFrame, src_port: int = 40000) -> DataFrame:
    """``<ts> FIREWALL <action> <protocol> <src>:<src_port> -> <dst>:<dst_port>``."""
    ok = fw.filter(F.col("timestamp").isNotNull() & F.col("dst_port").isNotNull())
    return ok.select(F.format_string(
        "%s FIREWALL %s %s %s:%d -> %s:%d",
        F.col("timestamp").cast("string"), "action", "protocol", "src_ip", F.lit(src_port), "dst_ip", "dst_port",
    ).alias("value"))


def render_web(web: DataFrame) -> DataFrame:
    """``<ip> - - [<ts>] "<method> <path> HTTP/1.1" <status> <size|-> "-" "<agent>"``."""
    ok = web.filter(F.col("timestamp").isNotNull() & F.col("status_code").isNotNull())
    size = F.coalesce(F.col("response_size").cast("string"), F.lit("-"))
    return ok.select(F.format_string(
        '%s - - [%s] "%s %s HTTP/1.1" %03d %s "-" "%s"',
        "ip_address", F.col("timestamp").cast("string"), "method", "path", "status_code", size, "user_agent",
    ).alias("value"))


def render_log_lines(auth: DataFrame, fw: DataFrame, web: DataFrame) -> DataFrame:
    """``family, value`` for all three families together."""
    return (
        render_auth(auth).select(F.lit("auth").alias("family"), "value")
        .unionByName(render_firewall(fw).select(F.lit("firewall").alias("family"), "value"))
        .unionByName(render_web(web).select(F.lit("web").alias("family"), "value"))
    )


def append_log_lines(rendered: DataFrame, folder: str) -> None:
    """Append rendered lines to ``<folder>/family=<family>/`` text files; existing files are kept."""
    rendered.write.mode("append").partitionBy("family").text(folder)
