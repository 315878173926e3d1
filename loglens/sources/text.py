"""Plain text logs: line reader and file inventory of a log folder."""

from __future__ import annotations

import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_lines(spark: SparkSession, paths: str | list[str], partitions: str = "") -> DataFrame:
    """Raw text logs as ``value`` rows, one per line (line ends removed).

    Lines end with a line feed, which a carriage return may precede; a carriage return within a line is text.
    Undecodable bytes are replaced by U+FFFD, so one bad byte never rejects
    or crashes a whole file.  Partition folders such as ``family=auth``
    become columns; naming them in ``partitions`` (such as ``family string``)
    keeps them when there is no file.
    """
    reader = spark.read.schema(f"value string, {partitions}") if partitions else spark.read
    value = F.make_valid_utf8(F.col("value"))
    return reader.option("lineSep", "\n").text(paths).withColumn("value", F.when(value.endswith("\r"), F.expr("left(value, length(value) - 1)")).otherwise(value))


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """``file_name, encoded_path, size_bytes`` of the files under ``folder`` whose name matches ``glob``.

    Only file metadata is listed (through the Hadoop file system of the
    path), as Spark's own file index does; empty files are included.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(root, True)
    rows = []
    while files.hasNext():
        status = files.next()
        if fnmatch.fnmatch(status.getPath().getName(), glob):
            rows.append((status.getPath().toString(), status.getPath().toUri().getRawPath(), int(status.getLen())))
    return spark.createDataFrame(rows, "file_name string, encoded_path string, size_bytes bigint")


def text_file_inventory(spark: SparkSession, folder: str, glob: str = "*.log*") -> DataFrame:
    """``file_name, line_count, size_bytes, size_mb, size_gb`` for the log files in ``folder``, plus a total row.

    Sizes are the files' byte sizes from the listing, so empty files appear
    with zero lines; line counts come from one text scan grouped by file.
    """
    listing = list_files(spark, folder, glob)
    counts = (
        spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
        .groupBy(F.regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?", "").alias("encoded_path")).agg(F.count(F.lit(1)).alias("line_count"))
    )
    per_file = listing.join(counts, "encoded_path", "left").select(
        "file_name", F.coalesce("line_count", F.lit(0)).alias("line_count"), "size_bytes")
    agg = per_file.rollup("file_name").agg(
        F.sum("line_count").cast("bigint").alias("line_count"), F.sum("size_bytes").cast("bigint").alias("size_bytes"))
    return agg.select(
        "file_name", "line_count", "size_bytes",
        (F.col("size_bytes") / F.lit(1024.0 ** 2)).alias("size_mb"),
        (F.col("size_bytes") / F.lit(1024.0 ** 3)).alias("size_gb"),
    ).orderBy(F.col("file_name").asc_nulls_last())
