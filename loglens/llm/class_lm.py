"""Class-based bigram language model that scores texts.

The probability of a word is that of its class after the class before it, times that of the word
within its class. Exchange clustering sorts the most frequent words into classes: each word moves to
the class that raises the likelihood of the corpus most, until few words move. Then every other word of
the training texts, however rare, moves to the class that does so, given the classes of its neighbours.
Unseen words form a class of their own.

Counts cover all training texts. Words are counted by hash and joined with the texts; only the
frequent words, a fixed number, are sent to the executors, which spares most tokens the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.components import saved
from loglens.llm.words import word_hashes

FREQUENT_WORDS = 1 << 17
CLUSTERED_WORDS = 1024
CLASSES = 64
BANDS = 12
#: Classes of unseen words and of the ends of texts, and the mark of a word whose class is still to be joined.
UNSEEN, END, OPEN = CLASSES, CLASSES + 1, 255
#: Tokens whose transitions are counted in one go.
TOGETHER = 1_000_000
#: Neighbours of words that are weighed in one go.
WEIGHED = 50_000


def _texts(column: pa.Array) -> list[bytes]:
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [word_hashes(x) for x in _texts(batch["text"])]
        words, counts = np.unique(np.concatenate(found) if found else np.zeros(0, dtype=np.uint64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts.astype(np.int64))], ["word", "n"])


@dataclass(frozen=True)
class Vocabulary:
    """The frequent words, sorted by hash, with their counts and units.

    A unit is a clustered word, a band of frequency, the rest (``rest``) or the end of a text (``end``).
    """

    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray

    rest = CLUSTERED_WORDS + BANDS
    end = CLUSTERED_WORDS + BANDS + 1
    size = CLUSTERED_WORDS + BANDS + 2

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts and units of words; 0 and ``rest`` for those that aren't frequent."""
        if not len(self.words):
            return np.zeros(len(hashes), dtype=np.int64), np.full(len(hashes), self.rest)
        wanted = hashes.view(np.int64)
        at = np.minimum(np.searchsorted(self.words, wanted), len(self.words) - 1)
        known = self.words[at] == wanted
        return np.where(known, self.counts[at], 0), np.where(known, self.units[at], self.rest)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The most frequent words of a ``word, n`` table, as many as fit without splitting words of equal count.

    How many words have each count gives the least count that a frequent word needs, so no more than
    ``FREQUENT_WORDS`` words leave the executors.
    """
    above = F.sum("words").over(Window.orderBy(F.desc("n")))
    least = counts.groupBy("n").agg(F.count("*").alias("words")).select("n", above.alias("above")).where(F.col("above") <= FREQUENT_WORDS).agg(F.min("n")).head()[0]
    top = counts.where(F.col("n") >= F.lit(least)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    words, n = top["word"].to_numpy(dtype=np.int64), top["n"].to_numpy(dtype=np.int64)
    place = np.arange(len(words))
    bands = np.minimum(np.log2(np.maximum(place, 1) / CLUSTERED_WORDS + 1).astype(int), BANDS - 1)
    units = np.where(place < CLUSTERED_WORDS, place, CLUSTERED_WORDS + bands)
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], units[order])


def transitions(training: DataFrame, known: Vocabulary) -> np.ndarray:
    """How often each unit follows each other unit in all training texts; texts start after an end."""
    size = Vocabulary.size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, dtype=np.int64)
        waiting: list[np.ndarray] = [np.array([known.end])]
        tokens = 0
        for batch in batches:
            for text in _texts(batch["text"]):
                waiting += [known.look_up(word_hashes(text))[1], np.array([known.end])]
                tokens += len(waiting[-2]) + 1
                if tokens >= TOGETHER:
                    line = np.concatenate(waiting)
                    total += np.bincount(line[:-1] * size + line[1:], minlength=size * size)
                    waiting, tokens = [np.array([known.end])], 0
        line = np.concatenate(waiting)
        total += np.bincount(line[:-1] * size + line[1:], minlength=size * size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["pair", "n"])

    found = training.select("text").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(size * size)
    table[found["pair"].to_numpy(dtype=int)] = found["n"]
    return table.reshape(size, size)


def _gain(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def exchange_classes(pairs: np.ndarray, sweeps: int = 8) -> np.ndarray:
    """The class of each unit: clustered words share ``CLASSES`` classes, every other unit has its own.

    The other units only tell the neighbours of clustered words apart; ``place_words`` sorts the words in them.

    Starts with words dealt out by rank and moves one word at a time to the class with the highest
    likelihood, the present one in a tie, until a sweep moves none.
    """
    units = len(pairs)
    group = np.where(np.arange(units) < CLUSTERED_WORDS, np.arange(units) % CLASSES, np.arange(units) - CLUSTERED_WORDS + CLASSES)
    size = int(group.max()) + 1
    member = np.eye(size)[group]
    between = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for w in range(CLUSTERED_WORDS):
            own = pairs[w, w]
            after, before = pairs[w] @ member, pairs[:, w] @ member
            if not after.sum() + before.sum():
                continue
            old = group[w]
            after[old] -= own
            before[old] -= own
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= own
            rows, columns = between.sum(axis=1), between.sum(axis=0)
            c = np.arange(CLASSES)
            worth = (_gain(between[:CLASSES] + after) - _gain(between[:CLASSES])).sum(axis=1)
            worth += (_gain(between[:, :CLASSES].T + before) - _gain(between[:, :CLASSES].T)).sum(axis=1)
            corner = between[c, c]
            worth += _gain(corner + after[c] + before[c] + own) + _gain(corner) - _gain(corner + after[c]) - _gain(corner + before[c])
            worth -= _gain(rows[:CLASSES] + after.sum() + own) - _gain(rows[:CLASSES])
            worth -= _gain(columns[:CLASSES] + before.sum() + own) - _gain(columns[:CLASSES])
            new = int(worth.argmax()) if worth.max() > worth[old] + 1e-9 else old
            between[new] += after
            between[:, new] += before
            between[new, new] += own
            member[w, old] = 0
            member[w, new] = 1
            group[w] = new
            moved += new != old
        if not moved:
            break
    return group


def _neighbours(training: DataFrame, known: Vocabulary, group: np.ndarray) -> DataFrame:
    """``word, side, n``: how often each word that isn't clustered stands after (``side`` below the number of groups) or before each group."""
    size = int(group.max()) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [word_hashes(x) for x in _texts(batch["text"])]
            words = np.concatenate([np.zeros(0, dtype=np.uint64), *texts])
            units = known.look_up(words)[1]
            at = np.arange(len(words)) + np.repeat(np.arange(len(texts)), [len(x) for x in texts]) + 1
            line = np.full(len(words) + len(texts) + 1, group[known.end])
            line[at] = group[units]
            free = units >= CLUSTERED_WORDS
            found, number = np.unique(words[free], return_inverse=True)
            sides = np.concatenate([line[at[free] - 1], line[at[free] + 1] + size])
            pairs, n = np.unique(np.tile(number, 2) * (2 * size) + sides, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[pairs // (2 * size)].view(np.int64)), pa.array(pairs % (2 * size)), pa.array(n)], ["word", "side", "n"])

    return training.select("text").mapInArrow(count, "word bigint, side bigint, n bigint")


def place_words(spark: SparkSession, training: DataFrame, known: Vocabulary, pairs: np.ndarray) -> DataFrame:
    """``word, n, class`` of every word in the training texts.

    The clustered words have the classes of ``exchange_classes``. Each other word gets the class to which
    it adds the most likelihood, the first in a tie.
    """
    group = exchange_classes(pairs)
    member = np.eye(int(group.max()) + 1)[group]
    between = member.T @ pairs @ member
    beside = np.concatenate([between[:, :CLASSES], between[:CLASSES].T])
    rows, columns = between.sum(axis=1)[:CLASSES], between.sum(axis=0)[:CLASSES]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["sides"]).to_numpy(zero_copy_only=False).astype(np.int64)
            sides, n = (batch[x].flatten().to_numpy(zero_copy_only=False) for x in ("sides", "times"))
            starts = np.cumsum(sizes) - sizes
            total, best = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int32)
            cuts = [*np.unique(np.searchsorted(starts, np.arange(0, len(sides), WEIGHED))), len(sizes)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                part = slice(starts[a], starts[b - 1] + sizes[b - 1])
                total[a:b] = np.add.reduceat(n[part], starts[a:b] - starts[a]) // 2  # each occurrence has two neighbours
                # Most neighbours and words are rare, so few different logarithms are needed.
                step = int(n[part].max()) + 1
                kinds, kind = np.unique(sides[part] * step + n[part], return_inverse=True)
                old = beside[kinds // step]
                worth = np.add.reduceat((_gain(old + (kinds % step)[:, None]) - _gain(old))[kind], starts[a:b] - starts[a])
                counts, count = np.unique(total[a:b], return_inverse=True)
                more = counts[:, None]
                worth -= (_gain(rows + more) - _gain(rows) + _gain(columns + more) - _gain(columns))[count]
                best[a:b] = worth.argmax(axis=1)
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(total), pa.array(best)], ["word", "n", "class"])

    sides = _neighbours(training, known, group).repartition("word").groupBy("word", "side").agg(F.sum("n").alias("n"))
    lists = sides.groupBy("word").agg(F.collect_list("side").alias("sides"), F.collect_list("n").alias("times"))
    chosen = known.units < CLUSTERED_WORDS
    clustered = zip(known.words[chosen].tolist(), known.counts[chosen].tolist(), group[known.units[chosen]].tolist())
    schema = "word bigint, n bigint, class int"
    return saved(spark, lists.mapInArrow(place, schema).union(spark.createDataFrame(list(clustered), schema)), "classes")


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill the classes of joined words into the lines; words that weren't found are unseen."""
    for batch in batches:
        lines = []
        for line, places, classes in zip(*(batch[x].to_pylist() for x in ("line", "places", "classes"))):
            line = np.frombuffer(line, dtype=np.uint8).copy()
            at = np.flatnonzero(line == OPEN)
            line[at] = UNSEEN
            if places:
                line[at[places]] = classes
            lines.append(line.tobytes())
        kept = [x for x in batch.schema.names if x not in ("line", "places", "classes")]
        yield pa.RecordBatch.from_arrays([*(batch[x] for x in kept), pa.array(lines, pa.binary())], [*kept, "line"])


def _joined(batch: pa.RecordBatch) -> np.ndarray:
    """The lines of a batch in one, after an end."""
    return np.frombuffer(bytes([END]) + b"".join(batch["line"].to_pylist()), dtype=np.uint8).astype(np.int64)


def _class_pairs(lines: DataFrame) -> np.ndarray:
    """How often each class follows each other class."""
    size = END + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            line = _joined(batch)
            total += np.bincount(line[:-1] * size + line[1:], minlength=size * size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["pair", "n"])

    found = lines.select("line").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(size * size)
    table[found["pair"].to_numpy(dtype=int)] = found["n"]
    return table.reshape(size, size)


def score_texts(spark: SparkSession, docs: DataFrame, held_out_every: int = 7, held_out_rest: int = 2) -> DataFrame:
    """Log-probabilities of every document, one row per input row.

    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, perplexity``. Tokens are runs
    of characters other than ASCII white space, with A to Z in lower case, and one end for each text; a
    null text has only its end. ``n_known`` tokens occur in training texts, which hold ``train_tokens``.
    ``base_score`` is the log10 probability under single-word counts with one added, ``score`` that of
    the class model. Documents are held out of training if the checksum of their id leaves
    ``held_out_rest`` when divided by ``held_out_every``; those without an id don't train either.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % held_out_every == held_out_rest, F.lit(False))
    training = docs.where(F.col("doc_id").isNotNull() & ~held_out).select("text")
    counts = saved(spark, training.mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "words")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).head()
    known = vocabulary(counts)
    classes = place_words(spark, training, known, transitions(training, known))
    frequent = classes.where(F.col("n") >= F.lit(int(known.counts.min(initial=np.iinfo(np.int64).max)))).toPandas().sort_values("word")
    texts = training.count()
    train_tokens = totals["tokens"] + texts
    base = float(np.log10(train_tokens + totals["words"] + (texts > 0) + 1))
    placed = Vocabulary(*(frequent[x].to_numpy(dtype=np.int64) for x in ("word", "n", "class")))
    shared = spark.sparkContext.broadcast(placed)  # at most FREQUENT_WORDS words

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = shared.value
        for batch in batches:
            tokens, found, singles, inside, lines, others = [], [], [], [], [], []
            for text in _texts(batch["text"]):
                words = word_hashes(text)
                n, units = vocab.look_up(words)
                frequent = units != vocab.rest
                tokens.append(len(words) + 1)
                found.append(int(frequent.sum()) + (texts > 0))
                singles.append(float(np.log10(n[frequent] + 1).sum() + np.log10(texts + 1)) - (len(words) + 1) * base)
                inside.append(float(np.log10(n[frequent]).sum()))
                lines.append(np.append(np.where(frequent, units, OPEN), END).astype(np.uint8).tobytes())
                others.append(words[~frequent].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(tokens, pa.int64()), pa.array(found, pa.int64()), pa.array(singles, pa.float64()),
                 pa.array(inside, pa.float64()), pa.array(lines, pa.binary()), pa.array(others, pa.list_(pa.int64()))], names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "inside", "line", "others"]
    kept = f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, inside double"
    lines = docs.select("doc_id", held_out.alias("held_out"), "text").mapInArrow(read, kept + ", line binary, others array<bigint>")
    lines = saved(spark, lines.withColumn("row", F.monotonically_increasing_id()), "lines")
    rest = lines.select("row", F.posexplode("others").alias("place", "word")).join(classes, "word")
    added = rest.groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("single"), F.sum(F.log10("n")).alias("within"),
        F.collect_list(F.struct("place", "class")).alias("joined"))
    whole = lines.join(added, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("single", F.lit(0.0))).alias("base_score"), (F.col("inside") + F.coalesce("within", F.lit(0.0))).alias("inside"),
        "line", F.col("joined.place").alias("places"), F.col("joined.class").alias("classes"))
    whole = saved(spark, whole.mapInArrow(_close, kept + ", line binary"), "lines")
    between = _class_pairs(whole.where(F.col("doc_id").isNotNull() & ~F.col("held_out")))
    chances = np.log10((between + 0.1) / (between.sum(axis=1, keepdims=True) + 0.1 * len(between)))
    chances[:, :CLASSES] -= np.log10(np.maximum(between.sum(axis=0)[:CLASSES], 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line, tokens = _joined(batch), batch["n_tokens"].to_numpy()
            scores = np.add.reduceat(chances[line[:-1], line[1:]], np.cumsum(tokens) - tokens) + batch["inside"].to_numpy()
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in names[:5]), pa.array(scores)], [*names[:5], "score"])

    result = whole.mapInArrow(score, kept.replace("inside", "score")).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
    return result.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
