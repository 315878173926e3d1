"""Descriptions of a collected data set: file inventory and manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def log_file_inventory(*line_tables: DataFrame) -> DataFrame:
    """``file_name, line_count, size_bytes, size_mb, size_gb`` per collected file, plus a total row.

    Sizes count the UTF-8 bytes of each line plus one line end (a NULL line
    is an empty line).  The total row sums the per-file rows, has a NULL
    ``file_name`` and sorts last; without any line it holds zeros.
    """
    rows = None
    for t in line_tables:
        part = t.select(F.col("source_file").alias("file_name"), F.col("value"))
        rows = part if rows is None else rows.unionByName(part)
    sized = rows.select("file_name", (F.coalesce(F.octet_length("value"), F.lit(0)) + 1).alias("bytes"))
    files = sized.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("bytes").cast("bigint").alias("size_bytes")
    )
    total = files.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("line_count", "size_bytes")))
    return files.unionByName(total.withColumn("file_name", F.lit(None).cast("string"))).select(
        "file_name", "line_count", "size_bytes",
        (F.col("size_bytes") / F.lit(1024.0 ** 2)).alias("size_mb"),
        (F.col("size_bytes") / F.lit(1024.0 ** 3)).alias("size_gb"),
    ).orderBy(F.col("file_name").asc_nulls_last())


def dataset_manifest(auth: DataFrame, fw: DataFrame, web: DataFrame) -> DataFrame:
    """One row ``start, end, authentication, firewall, web_server, total`` from the parsed families."""
    stamped = (
        auth.select("timestamp", F.lit("auth").alias("family"))
        .unionByName(fw.select("timestamp", F.lit("firewall").alias("family")))
        .unionByName(web.select("timestamp", F.lit("web").alias("family")))
    )
    counts = stamped.agg(
        F.min("timestamp").alias("start"), F.max("timestamp").alias("end"),
        F.count_if(F.col("family") == "auth").cast("bigint").alias("authentication"),
        F.count_if(F.col("family") == "firewall").cast("bigint").alias("firewall"),
        F.count_if(F.col("family") == "web").cast("bigint").alias("web_server"),
    )
    fill = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("authentication", "firewall", "web_server")]
    return counts.select("start", "end", *fill).withColumn(
        "total", F.col("authentication") + F.col("firewall") + F.col("web_server")
    )


def write_manifest_json(manifest: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the manifest row as one JSON document."""
    manifest.coalesce(1).write.mode("overwrite").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss").json(path)


MANIFEST_SCHEMA = (
    "start timestamp_ntz, end timestamp_ntz, authentication bigint, firewall bigint, web_server bigint, total bigint"
)


def read_manifest_json(spark: SparkSession, path: str) -> DataFrame:
    """The saved manifest document read back with its fixed schema."""
    return spark.read.schema(MANIFEST_SCHEMA).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss").json(path)
