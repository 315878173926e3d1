"""Templates of the lines that the parsers reject, to see which formats they miss."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.parse import is_parsed

WORD = r"[^ \t\r\n]+"


def rejected_line_templates(logs: dict[str, DataFrame], percent: int = 1) -> DataFrame:
    """``family, template, line_count, example`` of the lines of each log that its parser drops.

    ``logs`` has the raw lines by family. Runs of digits count as ``#``. A word stays in the template if at
    least ``percent`` of the family's rejected lines have it at the same place; other words become ``*``.
    NULL lines are left out. Lines that differ in digits or spacing only are combined first. Words that
    stay are at most ``100 / percent`` at each place.
    """
    rejected = reduce(DataFrame.union, [lines.where(F.col("value").isNotNull() & ~is_parsed(family)).select(F.lit(family).alias("family"), "value")
                                        for family, lines in logs.items()])
    words = F.regexp_extract_all(F.regexp_replace("value", "[0-9]+", "#"), F.lit(WORD), F.lit(0))
    shapes = rejected.groupBy("family", words.alias("words")).agg(F.count(F.lit(1)).alias("lines"), F.min("value").alias("example"))
    total = shapes.groupBy("family").agg(F.sum("lines").alias("total"))
    placed = shapes.select("family", "lines", F.posexplode("words").alias("place", "word"))
    common = placed.groupBy("family", "place", "word").agg(F.sum("lines").alias("lines")).join(total, "family").where(F.col("lines") * 100 >= F.col("total") * percent)
    by_place = common.groupBy("family", "place").agg(F.collect_set("word").alias("kept"))
    kept = by_place.groupBy("family").agg(F.map_from_entries(F.collect_list(F.struct("place", "kept"))).alias("kept"))
    stays = lambda word, place: F.coalesce(F.array_contains(F.try_element_at("kept", place), word), F.lit(False))
    template = F.array_join(F.transform("words", lambda w, i: F.when(stays(w, i), w).otherwise("*")), " ")
    return shapes.join(kept, "family", "left").groupBy("family", template.alias("template")).agg(
        F.sum("lines").alias("line_count"), F.min("example").alias("example"))
