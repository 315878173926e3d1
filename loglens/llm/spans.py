"""Positions of pattern matches in texts, from built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_spans(text: Column, pattern: str | Column, kind: str | Column, group: int = 0, least: int = 0) -> Column:
    """Non-overlapping matches from the left as ``struct<start, end, kind, found>``, in code points.

    The pieces between matches give the positions. Matches whose ``group`` is shorter than ``least``
    are dropped after matching.
    """
    regex = F.lit(pattern)  # a column stays as it is
    found, tested = F.regexp_extract_all(text, regex, F.lit(0)), F.regexp_extract_all(text, regex, F.lit(group))
    gaps = F.transform(F.split(text, regex, -1), F.length)
    steps = F.zip_with(found, gaps, lambda m, g: F.struct(g.alias("gap"), m.alias("found")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,kind:string,found:string>>").alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(F.length(x["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), x["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    located = F.aggregate(F.slice(steps, 1, F.size(found)), start, step, lambda s: s["spans"])
    passed = F.filter(F.zip_with(located, tested, lambda s, t: F.struct(s.alias("s"), t.alias("t"))), lambda x: F.length(x["t"]) >= least)
    none = F.array().cast("array<struct<start:int,end:int,kind:string,found:string>>")
    return F.when(F.regexp_like(text, regex), F.transform(passed, lambda x: x["s"])).otherwise(none)
