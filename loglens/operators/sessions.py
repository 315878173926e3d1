"""How long sessions stayed open after accepted SSH logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.columns import epoch_seconds, ntz_timestamp
from loglens.operators.parse import parse_auth

LOGIN_PROCESS = r"^\S+ \S+ \S*\[(\d+)\]: (?:Failed|Accepted) "
# Groups: 1 timestamp, 2 process, 3 username.
SESSION_CLOSE = r"^([^ ]+ [^ ]+) sshd\[(\d+)\]: pam_unix\(sshd:session\): session closed for user (\S+)"


def session_durations(auth_lines: DataFrame, session_lines: DataFrame) -> DataFrame:
    """``line_id, username, ip_address, opened_at, closed_at, duration_sec`` of every accepted login.

    A session closes with the first close message of the same host, process
    and user at or after the login.  If the process number served another
    accepted login in between, the close belongs to that one, and
    ``closed_at`` is NULL, as it is without any close.  The host is the folder
    of the log file.  Repeated lines count once.

    Logins and closes are put in one table and looked through backwards in
    time per host and process, so both lookups share one shuffle.  A host uses
    a process number again only after all others, so these groups stay small.
    """
    host = F.regexp_replace("source_file", "/[^/]*$", "").alias("host")
    numbered = auth_lines.withColumn("process", F.regexp_extract("value", LOGIN_PROCESS, 1))
    logins = (
        parse_auth(numbered, carry=("source_file", "process")).filter(F.col("status") == "Accepted")
        .groupBy("line_id").agg(F.min(F.struct("timestamp", "username", "ip_address", host, "process")).alias("x")).select("line_id", "x.*")
        .select("host", "process", "username", epoch_seconds(F.col("timestamp")).alias("sec"), F.lit(True).alias("is_login"),
                "line_id", "ip_address", F.col("timestamp").alias("opened_at"))
    )
    part = lambda i: F.regexp_extract("value", SESSION_CLOSE, i)
    closes = (
        session_lines.filter(F.col("value").rlike(SESSION_CLOSE))
        .select(host, part(2).alias("process"), part(3).alias("username"), epoch_seconds(ntz_timestamp(part(1))).alias("sec"),
                F.lit(False).alias("is_login"))
        .filter(F.col("sec").isNotNull())
    )
    process = Window.partitionBy("host", "process").orderBy(F.col("sec").desc_nulls_last())
    later = process.rangeBetween(Window.unboundedPreceding, -1)
    user = Window.partitionBy("host", "process", "username").orderBy(F.col("sec").desc_nulls_last())
    from_now = user.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    looked_up = (
        logins.unionByName(closes, allowMissingColumns=True)
        .withColumn("next_login", F.min(F.when(F.col("is_login"), F.col("sec"))).over(later))
        .withColumn("close", F.min(F.when(~F.col("is_login"), F.col("sec"))).over(from_now))
        .filter("is_login")
    )
    own = F.col("sec").isNotNull() & F.col("host").isNotNull() & (F.col("next_login").isNull() | (F.col("next_login") >= F.col("close")))
    duration = F.when(own, F.col("close") - F.col("sec"))
    return looked_up.select(
        "line_id", "username", "ip_address", "opened_at", (F.col("opened_at") + F.make_dt_interval(secs=duration)).alias("closed_at"),
        duration.cast("bigint").alias("duration_sec"))
