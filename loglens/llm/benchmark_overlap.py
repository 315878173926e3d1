"""Benchmark passages in training documents, found also if single words were changed.

Fixed masks over eight consecutive words leave some places out, so a changed word spoils only those
windows in which it stands at a place that counts. Hashes of the masked windows of documents and
benchmark items are joined. Each hit aligns a document with an item; along that alignment the words
are compared, and the best stretch must score high enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places that count, in windows of eight words.
MASKS = ((0, 1, 3, 6, 7), (0, 2, 3, 4, 7))
WINDOW = 8
#: A stretch scores one for each equal word and loses this much for each other word.
CHANGED_WORD = -2
LEAST_SCORE = 8
#: Benchmark windows that are sent to every executor; larger benchmarks are joined by shuffling.
BROADCAST_WINDOWS = 1_000_000


def word_codes(text: Column) -> Column:
    """Hashes of a text's words in order: runs of letters and digits, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, key: str, place: str) -> DataFrame:
    """``key, place, seed``: the hash of every window of every text under every mask."""
    coded = rows.select(key, word_codes(F.col("text")).alias("codes")).where(F.size("codes") >= WINDOW)
    starts = coded.select(key, "codes", F.explode(F.sequence(F.lit(0), F.size("codes") - WINDOW)).alias(place))
    masked = [F.xxhash64(F.lit(number), *(F.get("codes", F.col(place) + p) for p in places)) for number, places in enumerate(MASKS)]
    return starts.select(key, place, F.explode(F.array(*masked)).alias("seed"))


def _best_stretch(doc: Column, item: Column, shift: Column) -> Column:
    """Score and length in words of the best stretch of an item laid over a document from word ``shift`` on."""
    equal = F.transform(item, lambda code, i: F.coalesce(F.get(doc, i + shift) == code, F.lit(False)))
    start = F.struct(*(F.lit(0).alias(n) for n in ("run", "length", "score", "words")))

    def step(s: Column, same: Column) -> Column:
        run = F.greatest(s["run"] + F.when(same, 1).otherwise(CHANGED_WORD), F.lit(0))
        length = F.when(run > 0, s["length"] + 1).otherwise(0)
        better = run > s["score"]
        return F.struct(run.alias("run"), length.alias("length"), F.when(better, run).otherwise(s["score"]).alias("score"),
                        F.when(better, length).otherwise(s["words"]).alias("words"))

    return F.aggregate(equal, start, step, lambda s: F.struct(s["score"].alias("score"), s["words"].alias("words")))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents contain: ``doc_id, item_id, score, n_words``, one row for each such pair.

    ``n_words`` is the length of the best matching stretch, ``score`` its equal words less two for each
    changed one, at least 8. Items and documents of fewer than eight words can't be told from chance
    and match nothing, nor do null texts and rows without an id. Repeated rows count once.
    """
    items = benchmark.where("item_id IS NOT NULL").select("item_id", "text")
    index = _seeds(items, "item_id", "item_at").distinct()
    if index.count() <= BROADCAST_WINDOWS:
        index = F.broadcast(index)
    known = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    hits = _seeds(known, "doc_id", "doc_at").join(index, "seed")
    laid = hits.select("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct()
    coded = items.select("item_id", word_codes(F.col("text")).alias("item"))
    pairs = known.join(laid, "doc_id").join(coded, "item_id")
    bound = F.transform(F.array(word_codes(F.col("text"))), lambda doc: _best_stretch(doc, F.col("item"), F.col("shift")))
    by_pair = pairs.select("doc_id", "item_id", bound[0].alias("best"))
    leaks = by_pair.groupBy("doc_id", "item_id").agg(F.max("best").alias("best")).where(F.col("best.score") >= LEAST_SCORE)
    return leaks.select("doc_id", "item_id", "best.score", F.col("best.words").alias("n_words"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    leaked = benchmark_leaks(docs, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["leaked_id"], "left_anti")
