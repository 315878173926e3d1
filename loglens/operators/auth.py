"""SSH authentication analyses over parsed login rows (see ``parse_auth``).

Detectors count over the whole input with no time bound; thresholds are
strict (``>``) and are parameters.  Repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.columns import count_where, pct
from loglens.operators.ranking import count_by


def failed_logins(auth: DataFrame, status: str = "Failed") -> DataFrame:
    """Parsed rows whose status equals ``status`` exactly (case-sensitive)."""
    return auth.filter(F.col("status") == F.lit(status))


def failed_logins_by_ip(auth: DataFrame) -> DataFrame:
    """``ip_address, failed_attempts``: failures per source address, ranked."""
    return count_by(failed_logins(auth), "ip_address", "failed_attempts")


def brute_force_ips(auth: DataFrame, threshold: int = 50) -> DataFrame:
    """Sources with more than ``threshold`` failed logins over the whole input, ranked.

    The HAVING filter runs after the final aggregate, so only the per-address
    counts (not the rows) ever cross the shuffle.
    """
    return failed_logins_by_ip(auth).filter(F.col("failed_attempts") > threshold)


def targeted_users(auth: DataFrame) -> DataFrame:
    """``username, attack_count``: failures per whole user name, ranked."""
    return count_by(failed_logins(auth), "username", "attack_count")


def attacks_by_hour(auth: DataFrame) -> DataFrame:
    """``hour_of_day, attack_count``: failures per hour 0-23 (NULL hour for NULL time), ascending."""
    return (
        failed_logins(auth)
        .groupBy(F.hour("timestamp").cast("int").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("attack_count"))
        .orderBy(F.col("hour_of_day").asc_nulls_last())
    )


def attacks_by_weekday(auth: DataFrame) -> DataFrame:
    """``day_of_week, attack_count``: failures per weekday, 1 = Sunday ... 7 = Saturday."""
    return (
        failed_logins(auth)
        .groupBy(F.dayofweek("timestamp").cast("int").alias("day_of_week"))
        .agg(F.count(F.lit(1)).alias("attack_count"))
        .orderBy(F.col("day_of_week").asc_nulls_last())
    )


def login_status_counts(auth: DataFrame) -> DataFrame:
    """``status, count``: parsed rows per status."""
    return count_by(auth, "status", "count")


def login_rates(auth: DataFrame) -> DataFrame:
    """One row ``total, failed, accepted, failed_pct, accepted_pct`` (percentages NULL on empty input)."""
    return auth.agg(
        F.count(F.lit(1)).alias("total"),
        count_where(F.col("status") == "Failed").alias("failed"),
        count_where(F.col("status") == "Accepted").alias("accepted"),
    ).select(
        "total", "failed", "accepted",
        pct(F.col("failed"), F.col("total")).alias("failed_pct"),
        pct(F.col("accepted"), F.col("total")).alias("accepted_pct"),
    )


def dotted_usernames(auth: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` distinct failed-login user names containing a dot, in code-point order."""
    return (
        failed_logins(auth)
        .filter(F.col("username").contains("."))
        .select("username")
        .distinct()
        .orderBy("username")
        .limit(n)
    )
