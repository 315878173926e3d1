"""Jobs over all three logs: incidents, recommendations, dashboard figures, the event archive and live alerts."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import anomaly
from loglens.operators import incidents as INC
from loglens.operators.bans import ban_simulation
from loglens.operators.web_patterns import web_attack_patterns
from loglens.sources.results import read_result_csv
from loglens.streaming.decode import decode_messages
from loglens.streaming.ledger import read_written

ARCHIVE_SCHEMA = (
    "family string, line_id bigint, event_date date, event_time timestamp_ntz, source_ip string, "
    "outcome string, target string, port int"
)
KNOWN_ATTACKER_SCHEMA = (
    "topic string, partition_id int, msg_offset bigint, family string, ip string, "
    "brute_force boolean, port_scan boolean, sql_injection boolean"
)
# Flag of each saved result that lists attackers, with its address column.
ATTACKER_RESULTS = {
    "brute_force": ("brute_force_ips", "ip_address"),
    "port_scan": ("port_scanners", "src_ip"),
    "sql_injection": ("sql_attackers", "ip_address"),
}


def _stored(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def attack_incidents_job(spark: SparkSession, auth: DataFrame, fw: DataFrame, web: DataFrame, out: str,
                         quiet: int = 1800, min_events: int = 100) -> DataFrame:
    """Save all incidents of parsed logs to ``out``, overwriting; each log is read once."""
    activity = INC.activity_by_slot(auth, fw, web, quiet).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _stored(spark, INC.attack_incidents(activity, quiet, min_events), out)
    finally:
        activity.unpersist()


def security_recommendations_job(spark: SparkSession, auth: DataFrame, fw: DataFrame, web: DataFrame, out: str,
                                 threshold: int = 50) -> DataFrame:
    """Save the recommended actions to ``out``, overwriting; each log is read once."""
    activity = INC.activity_by_subject(auth, fw, web).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _stored(spark, INC.security_recommendations(activity, threshold), out)
    finally:
        activity.unpersist()


def source_anomaly_job(spark: SparkSession, auth: DataFrame, fw: DataFrame, web: DataFrame, out: str) -> DataFrame:
    """Learn how sources behave and score each of them: ``ip_address, anomaly_score``.

    The behaviour of every source and the model are saved in ``out`` as ``behaviour`` and ``model``,
    overwriting, so each log is read once. Scores come from the saved model.
    """
    behaviour = _stored(spark, anomaly.source_behaviour(auth, fw, web), f"{out}/behaviour")
    _stored(spark, anomaly.learn_behaviour(behaviour), f"{out}/model")
    return score_sources(spark, behaviour, out)


def score_sources(spark: SparkSession, behaviour: DataFrame, out: str) -> DataFrame:
    """Score sources, from these logs or later ones, by the model saved in ``out``; nothing is learned."""
    return anomaly.score_behaviour(behaviour, spark.read.schema(anomaly.MODEL_SCHEMA).parquet(f"{out}/model"))


def login_ban_simulation_job(spark: SparkSession, auth: DataFrame, out: str) -> DataFrame:
    """Save every ban that the rule would have imposed to ``out``, overwriting."""
    return _stored(spark, ban_simulation(auth), out)


def web_attack_patterns_job(spark: SparkSession, web: DataFrame, out: str) -> DataFrame:
    """Save the clients behind each kind of web attack to ``out``, overwriting."""
    return _stored(spark, web_attack_patterns(web), out)


def dashboard_rollup_job(spark: SparkSession, auth: DataFrame, fw: DataFrame, web: DataFrame, out: str) -> DataFrame:
    """Save the dashboard figures to ``out``, overwriting."""
    return _stored(spark, INC.dashboard_rollup(auth, fw, web), out)


def archive_events(spark: SparkSession, auth: DataFrame, fw: DataFrame, web: DataFrame, archive: str) -> DataFrame:
    """Add a delivery of parsed logs to the event table in ``archive`` and return the whole table.

    The table has one row per family and line number, in folders by family
    and event date. Lines that it holds already aren't added again. Deliveries
    are loaded one after another: two at once could both add a line.
    """
    none = F.lit(None).cast("int")
    rows = (
        auth.select(F.lit("auth").alias("family"), "line_id", F.col("timestamp").alias("event_time"), F.col("ip_address").alias("source_ip"),
                    F.col("status").alias("outcome"), F.col("username").alias("target"), "port")
        .union(fw.select(F.lit("firewall"), "line_id", "timestamp", "src_ip", "action", "dst_ip", "dst_port"))
        .union(web.select(F.lit("web"), "line_id", "timestamp", "ip_address", F.col("status_code").cast("string"), "path", none))
    )
    values = [c for c in rows.columns if c not in ("family", "line_id")]
    new = rows.groupBy("family", "line_id").agg(F.min(F.struct(*values)).alias("x")).select(
        "family", "line_id", "x.*", F.to_date("x.event_time").alias("event_date"))
    held = read_written(spark, archive, ARCHIVE_SCHEMA)
    if held is not None:
        held = held.select(F.col("family").alias("f"), F.col("line_id").alias("l"))
        new = new.join(held, (F.col("family") == F.col("f")) & F.col("line_id").eqNullSafe(F.col("l")), "left_anti")
    new.hint("rebalance", "family", "event_date").write.mode("append").partitionBy("family", "event_date").parquet(archive)
    columns = [c.split()[0] for c in ARCHIVE_SCHEMA.split(", ")]
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive).select(*columns)


def known_attackers(spark: SparkSession, results: str) -> DataFrame:
    """``address`` and a flag for each saved result in folder ``results`` that lists it."""
    listed = []
    for flag, (name, column) in ATTACKER_RESULTS.items():
        saved = read_result_csv(spark, results, name)
        if saved is None:
            raise ValueError(f"{results} holds no {name}: run the batch jobs first")
        listed.append(saved.select(F.col(column).alias("address"), *[F.lit(f == flag).alias(f) for f in ATTACKER_RESULTS]))
    return reduce(DataFrame.union, listed).groupBy("address").agg(*[F.bool_or(f).alias(f) for f in ATTACKER_RESULTS])


def start_known_attacker_alerts(spark: SparkSession, messages: DataFrame, results: str, sink: str, checkpoint: str):
    """Append an alert to ``sink`` for each live event whose source the saved results list; stops when caught up."""
    events = decode_messages(messages).filter(~F.col("is_corrupt")).select(
        "topic", "partition_id", "msg_offset", "family", F.when(F.col("family") == "firewall", F.col("src_ip")).otherwise(F.col("ip")).alias("ip"))
    alerts = events.join(known_attackers(spark, results), F.col("ip") == F.col("address")).drop("address")
    return alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink)
