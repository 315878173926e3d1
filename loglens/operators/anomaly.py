"""How unusual each source address behaves across all logs, learned without labels.

A source is described by a few counts: totals and busiest ten minutes of its failed logins, of the user
names it tried, of its firewall events, ports and targets, and of its web requests, errors and paths.
The model holds, for every measure, how many sources reach at least a value. A source's score adds up
how rare its values are; being quiet is never unusual.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.columns import epoch_seconds

SLOT_SECONDS = 600
#: Values are compared in steps of this many to a doubling, so a model has at most 64 times as many per measure.
STEPS_PER_DOUBLING = 8
#: What is seen of a source in each log: the events that count, and what they were aimed at.
SEEN = {
    "logins": ("failures", "users"),
    "connections": ("events", "ports", "targets"),
    "requests": ("errors", "paths"),
}
MEASURES = tuple(f"{when}_{log}_{what}" for log, seen in SEEN.items() for what in seen for when in ("all", "peak"))
MODEL_SCHEMA = "measure string, step int, sources bigint"


def source_behaviour(auth: DataFrame, fw: DataFrame, web: DataFrame) -> DataFrame:
    """``ip_address`` and its :data:`MEASURES`, one row per distinct address of the parsed logs.

    Rows without a time count as one ten-minute slot of their own. Equal aims within a slot are combined
    before anything is counted, so a busy address sends each of them once.
    """
    def events(rows: DataFrame, address: str, log: str, counts: Column, *aims: str) -> DataFrame:
        things = [F.struct(F.lit(0).alias("what"), F.lit(None).cast("string").alias("aim"), counts.cast("long").alias("n"))]
        things += [F.struct(F.lit(i).alias("what"), F.col(a).cast("string").alias("aim"), F.lit(0).cast("long").alias("n")) for i, a in enumerate(aims, 1)]
        slot = F.floor(epoch_seconds(F.col("timestamp")) / SLOT_SECONDS)
        return rows.select(F.col(address).alias("ip_address"), F.lit(log).alias("log"), slot.alias("slot"), F.inline(F.array(*things)))

    seen = reduce(DataFrame.union, [
        events(auth, "ip_address", "logins", F.col("status") == "Failed", "username"),
        events(fw, "src_ip", "connections", F.lit(1), "dst_port", "dst_ip"),
        events(web, "ip_address", "requests", F.coalesce(F.col("status_code") >= 400, F.lit(False)), "path"),
    ]).where("ip_address IS NOT NULL")
    aims = seen.groupBy("ip_address", "log", "what", "slot", "aim").agg(F.sum("n").alias("n"))
    slots = aims.groupBy("ip_address", "log", "what", "slot").agg((F.sum("n") + F.count("aim")).alias("n"))
    peaks = slots.groupBy("ip_address", "log", "what").agg(F.sum("n").alias("all"), F.max("n").alias("peak"))
    value = lambda log, what, when: F.coalesce(F.max(F.when((F.col("log") == log) & (F.col("what") == what), F.col(when))), F.lit(0))
    return peaks.groupBy("ip_address").agg(*(value(log, i, when).alias(f"{when}_{log}_{what}")
                                             for log, seen in SEEN.items() for i, what in enumerate(seen) for when in ("all", "peak")))


def _step(measure: str) -> Column:
    return F.floor(F.log2(F.col(measure) + 1.0) * STEPS_PER_DOUBLING).cast("int")


def learn_behaviour(sources: DataFrame) -> DataFrame:
    """The model: how many sources lie in each step of each measure (:data:`MODEL_SCHEMA`)."""
    steps = sources.select(F.inline(F.array(*(F.struct(F.lit(m).alias("measure"), _step(m).alias("step")) for m in MEASURES))))
    return steps.groupBy("measure", "step").agg(F.count(F.lit(1)).alias("sources"))


def score_behaviour(sources: DataFrame, model: DataFrame) -> DataFrame:
    """``ip_address, anomaly_score``: the sum over all measures of ``-log10`` of the share of sources that reach the value.

    The score is 0 or more. Values above all learned ones count as rarer than those of any source.
    The model is small whatever the number of sources.
    """
    learned: dict[str, dict[int, int]] = {m: {} for m in MEASURES}
    for row in model.collect():
        learned[row["measure"]][row["step"]] = row["sources"]
    score = F.lit(0.0)
    for measure, steps in learned.items():
        total, reached, rarity = sum(steps.values()), 0, []
        for step in range(max(steps, default=0) + 1, -1, -1):
            reached += steps.get(step, 0)
            rarity.append(math.log10((total + 1) / (reached + 1)))
        score += F.lit(rarity[::-1])[F.least(_step(measure), F.lit(len(rarity) - 1))]
    return sources.select("ip_address", score.alias("anomaly_score"))
