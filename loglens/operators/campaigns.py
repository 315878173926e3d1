"""Port scanners over time and together: campaigns of sources, and what a scan led to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.columns import epoch_seconds
from loglens.operators.auth import failed_logins
from loglens.operators.bursts import fast_port_scans, possible_scans, scan_times
from loglens.operators.web import flag_sql_injection
from loglens.sources.workspace import new_work_dir

EPOCH = "1970-01-01 00:00:00"
WEEK = 7 * 86400


def _saved(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(spark, name) + "/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def smallest_reachable(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node that each node of ``links`` (columns ``a, b``) can reach.

    Every round gives each node the smallest root among its neighbours' and its own, then that root's own
    root. Roots thus jump over ever longer distances, so rounds grow with the logarithm of the longest
    chain. A node with many neighbours is combined map-side.
    """
    both = links.where("a <> b").select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).distinct()
    both = _saved(spark, both, "links")
    roots = _saved(spark, both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("root")), "roots")
    while True:
        offered = both.join(roots, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "root").union(roots)
        # A root also learns of the smaller roots that its followers met.
        nearest = offered.groupBy("node").agg(F.min("root").alias("new"))
        told = nearest.join(roots, "node").groupBy(F.col("root").alias("node")).agg(F.min("new").alias("new"))
        better = nearest.union(told).groupBy("node").agg(F.min("new").alias("root"))
        jumped = better.alias("x").join(better.alias("y"), F.col("x.root") == F.col("y.node")).select("x.node", F.least("x.root", "y.root").alias("root"))
        after = _saved(spark, jumped, "roots")
        if after.join(roots.withColumnRenamed("root", "old"), "node").where("root <> old").isEmpty():
            return after
        roots = after


def attack_campaigns(spark: SparkSession, fw: DataFrame, popular: int = 50) -> DataFrame:
    """``ip_address, campaign_id, campaign_sources, campaign_targets`` for port scanners that share targets.

    Sources are linked if they scanned the same target (see :func:`~loglens.operators.bursts.fast_port_scans`),
    unless more than ``popular`` sources scanned it. A campaign holds all sources that links connect; its
    id is the address that comes first as text, and all targets of its members count.
    """
    scans = _saved(spark, fast_port_scans(fw).select("src_ip", "dst_ip"), "scans")
    # Linking each source of a target to the first one connects them as well as all pairs would.
    shared = scans.groupBy("dst_ip").agg(F.count(F.lit(1)).alias("n"), F.min("src_ip").alias("b")).where(F.col("n").between(2, popular))
    members = smallest_reachable(spark, scans.join(shared, "dst_ip").select(F.col("src_ip").alias("a"), "b"))
    targets = scans.join(members, F.col("src_ip") == F.col("node")).groupBy("root").agg(
        F.count_distinct("src_ip").alias("campaign_sources"), F.count_distinct("dst_ip").alias("campaign_targets"))
    return members.join(targets, "root").select(F.col("node").alias("ip_address"), F.col("root").alias("campaign_id"), "campaign_sources", "campaign_targets")


def _with_next(rows: DataFrame, events: DataFrame, since: str, name: str, within: int) -> DataFrame:
    """``rows`` with the second of the same ``src_ip``'s next event after ``since``, at most ``within`` seconds later.

    Time is cut into pieces of ``within`` seconds and events are copied to the piece before, so that the
    next event of a row lies in its own piece and no task sorts more than two pieces of one address.
    """
    piece = lambda sec: F.floor(F.col(sec) / within)
    found = events.select("src_ip", "sec").distinct().select("src_ip", F.col("sec").alias("at"), F.col("sec").alias("event"), F.explode(F.array(piece("sec"), piece("sec") - 1)).alias("piece"))
    asked = rows.withColumn("at", F.col(since)).withColumn("piece", piece(since))
    back = Window.partitionBy("src_ip", "piece").orderBy(F.desc("at"), F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = asked.unionByName(found, allowMissingColumns=True).withColumn("next", F.last("event", ignorenulls=True).over(back))
    answered = near.where("event IS NULL").withColumn(name, F.when(F.col("next") - F.col(since) <= within, F.col("next")))
    return answered.select(*rows.columns, name)


def attack_sequences(auth: DataFrame, fw: DataFrame, web: DataFrame, within: int = WEEK) -> DataFrame:
    """``src_ip, dst_ip, scanned_at, failed_login_at, injection_at, logged_in_at``: what each fast port scan led to.

    ``scanned_at`` is when the scan was complete. The next steps are the same source's, whatever their
    target: its first failed login and first SQL injection after the scan, and its first accepted login
    after that failed one. Each follows in a later second, at most ``within`` seconds on, else it is NULL.
    """
    spark = fw.sparkSession
    # Most pairs never meet enough ports; their events are left out before times are compared.
    pairs = _saved(spark, possible_scans(fw), "pairs").toDF("source", "target")
    events = fw.join(pairs, F.col("src_ip").eqNullSafe(F.col("source")) & F.col("dst_ip").eqNullSafe(F.col("target")), "left_semi")
    # Saved, as each step asks for the scans again and finding them takes the whole firewall log.
    scans = _saved(spark, scan_times(events), "scans")
    sources = scans.select("src_ip").distinct()

    def seen(rows: DataFrame) -> DataFrame:
        times = rows.where("timestamp IS NOT NULL").select(F.col("ip_address").alias("src_ip"), epoch_seconds(F.col("timestamp")).alias("sec"))
        return times.join(sources, "src_ip", "left_semi")

    steps = _with_next(scans, seen(failed_logins(auth)), "scanned_sec", "failed_sec", within)
    steps = _with_next(steps, seen(flag_sql_injection(web).filter("is_sql_injection")), "scanned_sec", "injected_sec", within)
    steps = _with_next(steps, seen(auth.filter(F.col("status") == "Accepted")), "failed_sec", "accepted_sec", within)

    def at(sec: str) -> Column:
        return F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col(sec))

    return steps.select("src_ip", "dst_ip", at("scanned_sec").alias("scanned_at"), at("failed_sec").alias("failed_login_at"),
                        at("injected_sec").alias("injection_at"), at("accepted_sec").alias("logged_in_at"))
