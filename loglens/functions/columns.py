"""Small Column builders shared by the operators.

Everything here compiles to Spark built-in expressions, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.patterns import TIMESTAMP_SHAPE


def ntz_timestamp(text: Column) -> Column:
    """Zone-less timestamp from 'yyyy-MM-dd HH:mm:ss' text; NULL unless a real date and time."""
    return F.when(text.rlike(TIMESTAMP_SHAPE), text.try_cast("timestamp_ntz"))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-less timestamp, independent of the session zone."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def safe_int(text: Column) -> Column:
    """Digits as int; NULL when empty or out of int range."""
    return text.try_cast("int")


def safe_long(text: Column) -> Column:
    """Digits as bigint; NULL when empty, '-' or out of range."""
    return text.try_cast("bigint")


def contains_any(text: Column, needles: Iterable[str]) -> Column:
    """True when ``text`` contains any needle; NULL text gives false."""
    cond = F.lit(False)
    for needle in needles:
        cond = cond | text.contains(needle)
    return F.coalesce(cond, F.lit(False))


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as an unrounded double; NULL when whole is 0."""
    return F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double"))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as bigint (0 for no rows)."""
    return F.coalesce(F.count_if(cond), F.lit(0)).cast("bigint")
