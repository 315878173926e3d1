"""Fingerprints of documents that tell how much two versions share.

A text's sentences (cut at line breaks too) are hashed into the cells of an invertible Bloom lookup
table: each cell keeps a count, the combined digests and combined check values of what fell into it.
Subtracting two tables cancels what both texts hold. Cells left with a single digest give it away;
taking it out of its other cells frees further ones, until all differing digests are known. Only filled
cells are kept, so a large table costs no more than its digests. Texts are therefore compared by tables with
ample room, which rarely get stuck; where one does, a larger one is tried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.components import saved

#: A sentence with the marks that end it; longer ones are cut after so many characters.
PIECE = r"[^\n.!?。！？]{1,160}+[\n.!?。！？]*+|[\n.!?。！？]++"
#: Each digest falls into one cell of each of so many equal parts of a table.
PARTS = 3
#: Cells of a part in the fingerprint.
STORED_CELLS = 8
#: Parts of a table by which two texts are compared, and cells of a part for each of their digests. With so much room,
#: one search of two parts finds nearly all differences.
COMPARED_PARTS = 2
ROOM = 64
#: By how much a table grows that doesn't give all differences away.
GROWTH = 8
#: About how many digests one task compares; they bound its memory.
TASK_DIGESTS = 400_000
CHECK_SEED = 77
#: Pseudo-cell that counts the digests recovered.
FOUND = -1


def digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's sentences; none for a null or empty text."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))
    return F.array_distinct(F.transform(found, lambda s: F.xxhash64(s)))


def _entry(part: int, cells: Column, count: Column, key: Column) -> Column:
    """What a digest adds to its cell in one part of a table."""
    cell = F.pmod(F.xxhash64(key, F.lit(part)), cells) * PARTS + part
    return F.struct(cell.alias("cell"), count.cast("long").alias("count"), key.alias("key"), F.xxhash64(key, F.lit(CHECK_SEED)).alias("check"))


def _summed(entries: DataFrame, *table: str) -> DataFrame:
    """Entries of the same cell of a table combined; empty cells are left out."""
    cells = entries.groupBy(*table, "cell").agg(F.sum("count").alias("count"), F.bit_xor("key").alias("key"), F.bit_xor("check").alias("check"))
    return cells.where(f"count <> 0 OR key <> 0 OR cell = {FOUND}")


def written_tables(texts: DataFrame) -> DataFrame:
    """The stored table of each text as a string: ``row, version, fingerprint``.

    ``texts`` has ``row, version, keys``. A fingerprint lists ``cell:count:digests:checks`` of each
    filled cell, the last two in hexadecimal; that of a text without digests is empty.
    """
    keys = texts.select("row", "version", F.explode("keys").alias("key"))
    entries = keys.select("row", "version", F.inline(F.array(*(_entry(p, F.lit(STORED_CELLS), F.lit(1), F.col("key")) for p in range(PARTS)))))
    cell = F.struct("cell", F.concat_ws(":", "cell", "count", F.lower(F.hex("key")), F.lower(F.hex("check"))).alias("text"))
    tables = _summed(entries, "row", "version").groupBy("row", "version").agg(F.sort_array(F.collect_list(cell)).alias("cells"))
    return tables.select("row", "version", F.array_join("cells.text", ",").alias("fingerprint"))


def _differences(pairs: DataFrame) -> DataFrame:
    """Digests that only one text of a pair has: ``row, version, different``, null where the table is too small.

    ``pairs`` has ``row, version, keys, other_keys, cells`` and lies in partitions by ``row``.
    """
    table = ("row", "version", "cells")
    signed = F.concat(F.transform("keys", lambda k: F.struct(k.alias("key"), F.lit(1).alias("count"))),
                      F.transform("other_keys", lambda k: F.struct(k.alias("key"), F.lit(-1).alias("count"))), F.array(F.struct(F.lit(None).cast("long").alias("key"), F.lit(0).alias("count"))))
    found = lambda number: F.struct(F.lit(FOUND).cast("long").alias("cell"), F.lit(number).cast("long").alias("count"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check"))
    entry = lambda part, count: _entry(part, F.col("cells"), count, F.col("key"))
    keys = pairs.select(*table, F.inline(signed))
    cells = _summed(keys.select(*table, F.inline(F.when(F.col("key").isNull(), F.array(found(0))).otherwise(F.array(*(entry(p, F.col("count")) for p in range(COMPARED_PARTS)))))), *table)
    for part in range(COMPARED_PARTS):
        # A part holds each digest in one cell only, so none is taken out twice.
        single = (F.col("cell") % PARTS == part) & (F.abs("count") == 1) & (F.col("check") == F.xxhash64("key", F.lit(CHECK_SEED)))
        others = F.array(found(1), *(entry(p, -F.col("count")) for p in range(COMPARED_PARTS) if p != part))
        cells = _summed(cells.select(*table, F.inline(F.when(single, others).otherwise(F.array(F.struct("cell", "count", "key", "check"))))), *table)
    done = cells.groupBy("row", "version").agg(F.max("cell").alias("last"), F.max(F.when(F.col("cell") == FOUND, F.col("count"))).alias("found"))
    return done.select("row", "version", F.when(F.col("last") == FOUND, F.col("found")).alias("different"))


def count_differences(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    """How many digests only one text of each pair has: ``row, version, different``.

    ``pairs`` has ``row, version, keys, other_keys``. Pairs whose table doesn't give all differences
    away are tried again with larger tables until none is left.
    """
    held = (F.size("keys") + F.size("other_keys")).cast("long")
    tasks = (pairs.agg(F.sum(held)).first()[0] or 0) // TASK_DIGESTS + 1
    room = ROOM * held
    left, solved = pairs.withColumn("cells", F.greatest(F.lit(STORED_CELLS).cast("long"), room)), None
    while True:
        tried = saved(spark, _differences(left.repartition(tasks, "row")), "differences")
        known = tried.where("different IS NOT NULL")
        solved = known if solved is None else solved.union(known)
        # Saved on their own, they show the planner how few they are.
        stuck = saved(spark, tried.where("different IS NULL").select("row", "version"), "stuck")
        if not (again := stuck.count()):
            return solved
        tasks = min(tasks, again)
        left = left.join(stuck, ["row", "version"], "left_semi").withColumn("cells", F.col("cells") * GROWTH)


#: About how many documents are put in order within one task.
ORDER_BLOCK = 2000
#: Most tasks for that; beyond, each takes more documents.
ORDER_TASKS = 10_000
_FAN = 100


def _with_next_text(docs: DataFrame) -> DataFrame:
    """``row, doc_id, text, next_text``, the latter from the next higher ``doc_id``, or the lowest after the highest.

    ``row`` tells rows apart, also those that repeat a ``doc_id``. The ids are cut into ranges that tasks sort on their own. The first document of a range is copied
    to the end of the range before, where the last document finds it.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    count = rows.agg(F.count("doc_id")).first()[0]
    nameless = rows.where("doc_id IS NULL").select((-1 - F.monotonically_increasing_id()).alias("row"), "doc_id", "text", F.col("text").alias("next_text"))
    if not count:
        return nameless
    tasks = min(count // ORDER_BLOCK + 1, ORDER_TASKS)
    cuts = sorted(set(rows.agg(F.percentile_approx("doc_id", [i / tasks for i in range(1, tasks)] or [0.5], 10 * tasks + 100)).first()[0]))
    fans = F.array(*(F.array(*map(F.lit, cuts[i : i + _FAN])) for i in range(0, len(cuts), _FAN)))
    fan = F.size(F.filter(F.array(*map(F.lit, cuts[::_FAN])), lambda c: c <= F.col("doc_id")))
    within = F.size(F.filter(F.get(fans, fan - 1), lambda c: c <= F.col("doc_id")))
    placed = rows.where("doc_id IS NOT NULL").withColumn("range", F.when(fan == 0, 0).otherwise((fan - 1) * _FAN + within))
    firsts = placed.groupBy("range").agg(F.min("doc_id").alias("first")).orderBy("range").collect()
    before = {r["range"]: firsts[i - 1]["range"] for i, r in enumerate(firsts)}
    starts = {r["range"]: r["first"] for r in firsts}
    by_range = lambda values: F.array(*(F.lit(values.get(i)) for i in range(len(cuts) + 1)))[F.col("range")]
    place = lambda number, copied: F.struct(number.alias("range"), F.lit(copied).alias("copied"))
    places = F.when(F.col("doc_id") == by_range(starts), F.array(place(F.col("range"), False), place(by_range(before), True))).otherwise(F.array(place(F.col("range"), False)))
    dealt = placed.select("doc_id", "text", F.explode(places).alias("at"))
    order = Window.partitionBy("at.range").orderBy("at.copied", "doc_id", F.xxhash64("text"))
    row = F.shiftleft(F.col("at.range").cast("long"), 40) + F.row_number().over(order)
    ordered = dealt.select("at", row.alias("row"), "doc_id", "text", F.lead("text").over(order).alias("next_text"))
    return ordered.where("NOT at.copied").drop("at").union(nameless)


def version_fingerprints(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are.

    The edited version has the last quarter of the text (rounded down to whole characters) replaced by
    as many characters from the start of the document with the next higher ``doc_id``, or by all of a
    shorter one; the last document is followed by the first. Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``. The last two are the shares of sentences
    that both texts hold.

    Null texts count as empty. Rows that repeat a ``doc_id`` follow each other in a fixed order; a row
    without one counts as its own next document. Sentences that a text repeats count once, and two
    texts without any are alike.
    """
    n = F.length("text")
    part = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - part), F.substring(F.col("next_text"), F.lit(1), part))
    texts = _with_next_text(docs).withColumn("edited", edited)
    rows = saved(spark, texts.select("row", "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                                     *(digests(F.col(c)).alias(f"{c}_keys") for c in ("text", "edited", "next_text"))), "digests")
    version = lambda number, *keys: F.struct(F.lit(number).alias("version"), *(F.col(k).alias(n) for k, n in zip(keys, ("keys", "other_keys"), strict=False)))
    pairs = rows.select("row", F.inline(F.array(version(0, "text_keys", "edited_keys"), version(1, "text_keys", "next_text_keys"))))
    tables = written_tables(rows.repartition("row").select("row", F.inline(F.array(version(0, "text_keys"), version(1, "edited_keys")))))
    each = lambda column, number: F.max(F.when(F.col("version") == number, F.col(column)))
    prints = tables.groupBy("row").agg(each("fingerprint", 0).alias("own"), each("fingerprint", 1).alias("changed"))
    away = count_differences(spark, pairs).groupBy("row").agg(each("different", 0).alias("edited"), each("different", 1).alias("next"))

    def near(other: str, different: str) -> Column:
        held = F.col("text_size") + F.col(other)
        return F.when(held == 0, 1.0).otherwise((held - F.col(different)) / (held + F.col(different)))

    sizes = rows.select("row", "doc_id", "n_chars", "edited_sha256", *(F.size(f"{c}_keys").alias(f"{c}_size") for c in ("text", "edited", "next_text")))
    return sizes.join(away, "row").join(prints, "row", "left").select(
        "doc_id", "n_chars", "edited_sha256", F.coalesce("own", F.lit("")).alias("fingerprint"), F.coalesce("changed", F.lit("")).alias("edited_fingerprint"),
        near("edited_size", "edited").alias("near_edited"), near("next_text_size", "next").alias("near_next"))
