"""Saved result tables: headed CSV folders with fixed schemas, and count text files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Schemas of the ten saved results, by folder name.
RESULT_SCHEMAS = {
    "brute_force_ips": "ip_address string, failed_attempts bigint",
    "targeted_users": "username string, attack_count bigint",
    "attacks_by_hour": "hour_of_day int, attack_count bigint",
    "top_attackers": "src_ip string, blocked_attempts bigint",
    "port_scanners": "src_ip string, unique_ports_scanned bigint, total_attempts bigint",
    "targeted_ports": "dst_port int, attack_count bigint",
    "sql_injection_attempts": "ip_address string, timestamp timestamp_ntz, path string, status_code int",
    "sql_attackers": "ip_address string, injection_attempts bigint",
    "top_paths": "base_path string, request_count bigint",
    "status_distribution": "status_code int, count bigint",
}

_CSV_OPTIONS = {
    "header": "true", "escape": '"', "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_result_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as a headed CSV folder.

    Written in parallel by default; ``single_file`` coalesces to one part for
    small results that a person will open.  Text is quoted as needed, so
    commas, quotes, line breaks and outer spaces in fields round-trip.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_CSV_OPTIONS).option("emptyValue", '""').csv(path)


def read_result_csv(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """Load saved result ``name`` from folder ``base`` with its fixed schema; None when it is missing."""
    path = os.path.join(base, name)
    try:
        # Unquoted empty fields are NULL and quoted ones ("") are empty text; the
        # NUL marker only keeps the reader from turning "" into NULL as well.
        return spark.read.schema(RESULT_SCHEMAS[name]).options(**_CSV_OPTIONS).option("nullValue", "\u0000") \
            .option("multiLine", "true").csv(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_count_text(counts: DataFrame, path: str, count_col: str = "count", key_col: str = "token") -> None:
    """Overwrite ``path`` with text lines ``<count> <key>``."""
    counts.select(F.concat_ws(" ", F.col(count_col).cast("string"), F.col(key_col)).alias("value")) \
        .write.mode("overwrite").text(path)
