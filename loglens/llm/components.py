"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.workspace import new_work_dir


def saved(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the session's shared checkpoint folder and read back.

    The written table cuts the lineage and survives lost executors.
    """
    path = new_work_dir(spark, name) + "/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: ``node, component``.

    ``links`` has columns ``a, b`` of one orderable type; order, repeats and self-links don't matter.
    Each round hangs every node's larger neighbours, then all its neighbours, on the smallest one.
    That needs a number of rounds that grows with the logarithm of the longest chain, and keeps the
    table no longer than the links. Rounds end when a round changes nothing.
    """
    rows = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    rows = saved(spark, rows, "links")
    while True:
        both = rows.union(rows.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
        outer = (both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("m").alias("b")))
        outer = outer.distinct()
        least = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = (outer.join(least.withColumnRenamed("a", "node"), F.col("a") == F.col("node"))
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
                 .select("x.*").where("a <> b").distinct())
        after = saved(spark, inner, "links")
        changed = after.exceptAll(rows).limit(1).count() + rows.exceptAll(after).limit(1).count()
        rows = after
        if not changed:
            break
    roots = rows.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return rows.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def crowded_blocks(entries: DataFrame, nodes: DataFrame, block: int) -> DataFrame:
    """Nodes that meet under a key, in groups of bounded size: ``key, lo, hi, members``.

    ``entries`` has ``node, key``; ``nodes`` has ``node`` and what ``members`` shall hold of it. The
    nodes of a key are dealt into blocks of about ``block`` nodes, and a group holds two blocks, or one
    where ``lo = hi``; so every two nodes of a key meet in some group. Members tell their ``own``
    block. Keys with a single node are left out.
    """
    crowded = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    met = (entries.join(crowded, "key").join(nodes, "node").withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    groups = met.groupBy("key", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"))
    return groups.agg(F.collect_list(F.struct("own", *nodes.columns)).alias("members")).where(F.size("members") > 1)
