"""Kinds of web attack, found in request paths also behind URL encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from loglens.functions.columns import contains_any
from loglens.functions.patterns import WEB_ATTACK_SIGNATURES

_HEX = b"0123456789abcdefABCDEF"
_PERCENT, _PLUS, _SPACE = b"%+ "


def decode_fully(path: bytes) -> bytes:
    """The path with '+' as a space and '%' with two hexadecimal digits as its byte, until nothing changes.

    Works from the end, so all that follows a '%' is decoded before it: one pass does, however often
    the path was encoded. Other '%' stay.
    """
    pieces = path.replace(b"+", b" ").split(b"%")
    backwards = bytearray(pieces.pop()[::-1])
    while pieces:
        byte = _PERCENT
        while byte == _PERCENT and len(backwards) > 1 and backwards[-1] in _HEX and backwards[-2] in _HEX:
            byte = int(backwards[:-3:-1], 16)
            del backwards[-2:]
        backwards.append(_SPACE if byte == _PLUS else byte)
        backwards += pieces.pop()[::-1]
    return bytes(backwards[::-1])


@F.pandas_udf(BinaryType())
def _decoded(paths: pd.Series) -> pd.Series:
    return paths.map(lambda path: decode_fully(path).lower(), na_action="ignore")


def web_attack_patterns(web: DataFrame, patterns: Mapping[str, Sequence[str]] = WEB_ATTACK_SIGNATURES) -> DataFrame:
    """``pattern, ip_address, attempts, hidden_attempts`` for each client with requests that match a pattern.

    A request matches if its path, as written or fully decoded, contains a signature in any case of A to
    Z; it may match several patterns. ``hidden_attempts`` match only when decoded. Only paths with '%' or
    '+' are sent to Python.
    """
    path = F.col("path")
    encoded = F.when(path.contains("%") | path.contains("+"), path.cast("binary"))
    found = []
    for name, signatures in patterns.items():
        signatures = [s.lower() for s in signatures]
        written = contains_any(F.lower(path), signatures)
        hidden = contains_any(F.col("decoded"), [s.encode() for s in signatures]) & ~written
        found.append(F.when(written | hidden, F.struct(F.lit(name).alias("pattern"), hidden.alias("hidden"))))
    matches = web.select("ip_address", "path", _decoded(encoded).alias("decoded")).select("ip_address", F.inline(F.array_compact(F.array(*found))))
    return matches.groupBy("pattern", "ip_address").agg(
        F.count("*").alias("attempts"), F.count_if("hidden").alias("hidden_attempts"))
