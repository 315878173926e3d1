"""Publishing parsed log rows as live JSON events, one topic per family.

Messages are unkeyed JSON objects in the live-stream shapes: file words are
translated to stream words (``Failed`` to ``failed``, ``Accepted`` to
``success``, actions lower-cased), web requests carry an ``attack_type``
from the injection flag, and keys whose value is NULL are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.web import flag_sql_injection

DEFAULT_TOPICS = {"auth": "secmon.auth", "firewall": "secmon.firewall", "web": "secmon.web"}


def _ts(col: str = "timestamp"):
    return F.replace(F.col(col).cast("string"), F.lit(" "), F.lit("T"))


def auth_events(auth: DataFrame, topic: str = DEFAULT_TOPICS["auth"]) -> DataFrame:
    """``topic, value`` for parsed logins."""
    status = F.when(F.col("status") == "Failed", "failed").when(F.col("status") == "Accepted", "success") \
        .otherwise(F.lower("status"))
    body = F.struct(_ts().alias("timestamp"), status.alias("status"), F.col("username").alias("user"),
                    F.col("ip_address").alias("ip"), F.col("port").alias("port"))
    return auth.select(F.lit(topic).alias("topic"), F.to_json(body).alias("value"))


def firewall_events(fw: DataFrame, topic: str = DEFAULT_TOPICS["firewall"]) -> DataFrame:
    """``topic, value`` for parsed firewall events."""
    body = F.struct(_ts().alias("timestamp"), F.lower("action").alias("action"), "protocol", "src_ip", "dst_ip",
                    "dst_port")
    return fw.select(F.lit(topic).alias("topic"), F.to_json(body).alias("value"))


def web_events(web: DataFrame, topic: str = DEFAULT_TOPICS["web"]) -> DataFrame:
    """``topic, value`` for parsed web requests."""
    flagged = flag_sql_injection(web)
    body = F.struct(
        _ts().alias("timestamp"),
        F.when(F.col("is_sql_injection"), "sql_injection").otherwise("normal").alias("attack_type"),
        F.col("ip_address").alias("ip"), "path", F.col("status_code").alias("status"),
    )
    return flagged.select(F.lit(topic).alias("topic"), F.to_json(body).alias("value"))


def publish_events(auth: DataFrame, fw: DataFrame, web: DataFrame, topics: dict | None = None) -> DataFrame:
    """All three families as ``topic, value`` messages."""
    t = {**DEFAULT_TOPICS, **(topics or {})}
    return auth_events(auth, t["auth"]).unionByName(firewall_events(fw, t["firewall"])).unionByName(
        web_events(web, t["web"]))


def send_to_kafka(events: DataFrame, bootstrap_servers: str) -> None:
    """Send ``topic, value`` rows, unkeyed and gzip-compressed (needs the Spark Kafka connector)."""
    (events.select("topic", F.col("value").cast("binary").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("kafka.compression.type", "gzip")
     .save())


def write_event_files(events: DataFrame, folder: str) -> None:
    """Offline sink with the same columns: Parquet files per ``topic=<name>`` folder, appended."""
    events.write.mode("append").partitionBy("topic").parquet(folder)
