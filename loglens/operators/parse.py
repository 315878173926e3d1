"""Parsers from raw log lines to typed rows.

A raw log table has one row per text line in a string column ``value`` (and
usually ``line_id``).  Each parser keeps only the lines whose whole shape
matches its family, and extracts typed fields from them.  Repeated rows stay:
every parsed row counts.  A field that cannot be typed (an impossible date, a
port beyond int range) becomes NULL and its row is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.columns import ntz_timestamp, safe_int, safe_long
from loglens.functions.patterns import AUTH_LINE, FIREWALL_LINE, WEB_LINE

AUTH_COLUMNS = ("line_id", "timestamp", "status", "username", "ip_address", "port")
FIREWALL_COLUMNS = ("line_id", "timestamp", "action", "protocol", "src_ip", "dst_ip", "dst_port")
WEB_COLUMNS = (
    "line_id", "ip_address", "timestamp", "method", "path", "status_code", "response_size", "user_agent",
)

FAMILY_PATTERNS = {"auth": AUTH_LINE, "firewall": FIREWALL_LINE, "web": WEB_LINE}


def _line_id(lines: DataFrame):
    if "line_id" in lines.columns:
        return F.col("line_id").cast("bigint")
    return F.lit(None).cast("bigint")


# Each parser rewrites a matching line, with a single regular-expression
# pass, into its fields joined by separators that the fields cannot contain
# (tab for the space-free fields, then ']' and '"' for the web time and
# agent), and splits that text.  A matching line always changes under the
# rewrite (the first separator replaces a space), and a line that does not
# match comes back unchanged, so "changed" is exactly "matched": one regex
# evaluation per line instead of one per field.
_AUTH_REWRITE = (AUTH_LINE + "(?s:.*)", "$1\t$2\t$3\t$4\t$5")
_FIREWALL_REWRITE = (FIREWALL_LINE, "$1\t$2\t$3\t$4\t$5\t$6")
_WEB_REWRITE = (WEB_LINE, "$1\t$3\t$5\t$6\t$2]$7\"$4")


def _rewritten(lines: DataFrame, rewrite: tuple[str, str], n_fields: int, keep_rejected: bool = False,
               carry: tuple[str, ...] = ()) -> DataFrame:
    """``line_id, <carry...>, parsed, f``: matching lines with their fields as array ``f``.

    With ``keep_rejected`` every line is returned, ``parsed`` telling whether
    it matched (``f`` is NULL when it did not).

    The rewrite is produced by a one-row generator (``inline``) so that it
    is evaluated exactly once per line: the optimizer never pushes filters
    or copies field expressions below a generator, which it otherwise does
    with projected expressions (re-running the regex per use).
    """
    pattern, replacement = rewrite
    v = F.col("value")
    once = F.inline(F.array(F.struct(
        _line_id(lines).alias("line_id"), *[F.col(c).alias(c) for c in carry],
        v.alias("__v"), F.regexp_replace(v, pattern, replacement).alias("__r"),
    )))
    staged = lines.select(once)
    matched = F.coalesce(F.col("__r") != F.col("__v"), F.lit(False))
    fields = F.split(F.col("__r"), "\t", n_fields)
    if keep_rejected:
        return staged.select("line_id", *carry, matched.alias("parsed"), F.when(matched, fields).alias("f"))
    return staged.filter(matched).select("line_id", *carry, F.lit(True).alias("parsed"), fields.alias("f"))


def _fields_once(df: DataFrame, *fields) -> DataFrame:
    """Projects ``fields`` through a one-row generator, so each is computed once per row.

    Later filters and projections then refer to plain columns instead of
    copies of the field expressions.
    """
    return df.select(F.inline(F.array(F.struct(*fields))))


def parse_auth(lines: DataFrame, keep_rejected: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """SSH login attempts: ``line_id, timestamp, status, username, ip_address, port``.

    A line is a login attempt when it starts with a date and time, a
    ``prog[pid]:`` word, ``Failed`` or ``Accepted``, a method word, ``for``, an
    optional ``invalid user `` prefix, the user name, ``from`` an address and
    ``port`` digits.  Other sshd, cron or systemd messages are dropped, even
    when they contain the word ``Failed``.  User names are kept whole (dots,
    hyphens, underscores, any Unicode).

    With ``keep_rejected`` every line is kept and a ``parsed`` column marks
    the login attempts (other fields are NULL on the rest); ``carry`` names
    input columns passed through unchanged.
    """
    f = F.col("f")
    return _fields_once(
        _rewritten(lines, _AUTH_REWRITE, 5, keep_rejected, carry),
        F.col("line_id"),
        *[F.col(c) for c in carry],
        *([F.col("parsed")] if keep_rejected else []),
        ntz_timestamp(f[0]).alias("timestamp"),
        f[1].alias("status"),
        f[2].alias("username"),
        f[3].alias("ip_address"),
        safe_int(f[4]).alias("port"),
    )


def parse_firewall(lines: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """Firewall connection events: ``line_id, timestamp, action, protocol, src_ip, dst_ip, dst_port``.

    The whole line must be ``<date> <time> FIREWALL <action> <protocol>
    <src>:<port> -> <dst>:<port>`` with only trailing white space.  Action and
    protocol keep their case; addresses run up to the last colon before their
    port, so bracketed IPv6 sources are kept as written.  The source port is
    discarded.
    """
    f = F.col("f")
    return _fields_once(
        _rewritten(lines, _FIREWALL_REWRITE, 6, keep_rejected),
        F.col("line_id"),
        *([F.col("parsed")] if keep_rejected else []),
        ntz_timestamp(f[0]).alias("timestamp"),
        f[1].alias("action"),
        f[2].alias("protocol"),
        f[3].alias("src_ip"),
        f[4].alias("dst_ip"),
        safe_int(f[5]).alias("dst_port"),
    )


def parse_web(lines: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """Web requests: ``line_id, ip_address, timestamp, method, path, status_code, response_size, user_agent``.

    Any upper-case method is accepted (HEAD, PATCH, OPTIONS ...).  The path is
    read up to `` HTTP/``, so spaces, quotes and the query string stay in it.
    A size of ``-`` is NULL.  Lines cut after the status, proxy errors and
    lower-case methods are dropped.
    """
    f = F.col("f")
    rest = f[4]
    after_time = F.expr("substr(f[4], instr(f[4], ']') + 1)")
    agent = F.substring_index(after_time, '"', 1)
    path = F.expr("substr(substr(f[4], instr(f[4], ']') + 1), instr(substr(f[4], instr(f[4], ']') + 1), '\"') + 1)")
    return _fields_once(
        _rewritten(lines, _WEB_REWRITE, 5, keep_rejected),
        F.col("line_id"),
        *([F.col("parsed")] if keep_rejected else []),
        f[0].alias("ip_address"),
        ntz_timestamp(F.substring_index(rest, "]", 1)).alias("timestamp"),
        f[1].alias("method"),
        path.alias("path"),
        safe_int(f[2]).alias("status_code"),
        safe_long(f[3]).alias("response_size"),
        agent.alias("user_agent"),
    )


PARSERS = {"auth": parse_auth, "firewall": parse_firewall, "web": parse_web}


def is_parsed(family: str):
    """Predicate on ``value`` that is true exactly for the lines the family's parser keeps."""
    return F.coalesce(F.col("value").rlike(FAMILY_PATTERNS[family]), F.lit(False))


def parse_coverage(lines: DataFrame, family: str) -> DataFrame:
    """One row ``total_lines, parsed_lines, rejected_lines`` for a raw log table.

    Computed in a single pass with one aggregate (no separate count actions).
    """
    return lines.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(is_parsed(family)).cast("bigint").alias("parsed_lines"),
    ).select(
        "total_lines",
        F.coalesce("parsed_lines", F.lit(0)).cast("bigint").alias("parsed_lines"),
        (F.col("total_lines") - F.coalesce("parsed_lines", F.lit(0))).cast("bigint").alias("rejected_lines"),
    )
