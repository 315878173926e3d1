"""Near-copies of texts by weighted min-wise signatures.

Every distinct text becomes a set of five-word shingles, weighted by how often each occurs. In each
text a shingle "arrives" at random times, the sooner the heavier it is; the first arrival in each of
a fixed number of slots makes up the signature (ProbMinHash). Two texts agree in a slot with a
probability equal to the probability Jaccard similarity of their weighted shingles. A second signature
gives all shingles of a text the same weight, which makes that the similarity of the plain sets; it
differs from the first only in texts that repeat shingles, and estimates rest on it. Texts that agree
in a whole band of slots meet in one bucket. Within a bucket, the strongest estimated links that hold
its texts together become candidates, and only those whose shingle sets really have a Jaccard
similarity of at least the threshold count. Where a candidate fails and its ends stay apart, all texts
of the two parts are compared, so that a class holds together by any true link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.components import connected_components, crowded_blocks, saved
from loglens.llm.words import mix, numbered, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SLOTS = 32, 8
SLOTS = BANDS * BAND_SLOTS
BUCKET_BLOCK = 1024
#: Links whose estimate lies this far below the threshold, over five standard errors, are not worth comparing exactly.
ESTIMATE_SLACK = 0.15
#: Texts whose shingle sets are compared together are twice as many at most.
PART_BLOCK = 512

_BAND_KEYS = numbered(SLOTS, 5) | np.uint64(1)
_BAND_NUMBERS = numbered(BANDS, 6)
_NIBBLE = np.uint64(0x1111111111111111)


_arrivals = numbered(4096, 7)


def _arrival_keys(count: int) -> np.ndarray:
    global _arrivals
    if count > len(_arrivals):
        _arrivals = numbered(2 * count, 7)
    return _arrivals[:count]


def signature(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The shingle that arrives first in each slot.

    Arrivals of a shingle are a Poisson process with its weight as rate, drawn from the shingle's own
    hash and therefore alike in every text. A shingle stops arriving once all slots hold earlier ones.
    """
    first = np.full(SLOTS, np.inf)
    winner = np.zeros(SLOTS, dtype=np.uint64)
    step = max(2, -(-7 * SLOTS // len(shingles)))
    clock, done = np.zeros((len(shingles), 1)), 0
    while len(shingles):
        draws = mix(shingles[:, None] + _arrival_keys(done + step)[done:])
        waits = np.log(((draws >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / -weights[:, None]
        times = clock + np.cumsum(waits, axis=1)
        slot, flat = (draws & np.uint64(SLOTS - 1)).astype(np.int64).ravel(), times.ravel()
        np.minimum.at(first, slot, flat)
        won = np.flatnonzero(flat == first[slot])
        winner[slot[won]] = shingles[won // step]
        more = times[:, -1] < first.max()
        shingles, weights, clock, done = shingles[more], weights[more], times[more, -1:], done + step
    return winner


def _band_keys(winner: np.ndarray) -> np.ndarray:
    return mix((winner * _BAND_KEYS).reshape(BANDS, BAND_SLOTS).sum(axis=1, dtype=np.uint64) + _BAND_NUMBERS)


def _described(column: pa.Array) -> pa.Array:
    """Digest, band keys and 4-bit equal-weight signature of each text; texts without words get no bands."""
    digests, bands, marks = [], [], []
    for text in column.cast(pa.binary()).to_pylist():
        text = text or b""
        digests.append(hashlib.blake2b(text, digest_size=16).digest())
        found = shingle_hashes(word_hashes(text), SHINGLE_WORDS)
        if not len(found):
            bands.append(None)
            marks.append(None)
            continue
        shingles, counts = np.unique(found, return_counts=True)
        winner = signature(shingles, np.ones(len(shingles)))
        keys = _band_keys(winner)
        if counts.max() > 1:
            keys = np.union1d(keys, _band_keys(signature(shingles, 1 + np.log(counts))))
        bands.append(keys.view(np.int64))
        low = (mix(winner) & np.uint64(15)).astype(np.uint8)
        marks.append((low[::2] | low[1::2] << 4).tobytes())
    return pa.StructArray.from_arrays(
        [pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
        ["node", "bands", "marks"])


def spanning_links(marks: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """A maximum spanning forest over the estimated similarities of signatures, without links below ``least``.

    Whatever threshold is applied later, the strongest link between two parts of the bucket is in it.
    """
    words = marks.view(np.uint64)
    outside = np.arange(1, len(words))
    best, near, new = np.full(len(outside), -1.0), np.zeros(len(outside), dtype=np.int64), 0
    while len(outside):
        differ = words[outside] ^ words[new]
        differ |= differ >> np.uint64(2)
        differ |= differ >> np.uint64(1)
        unequal = np.bitwise_count(differ & _NIBBLE).sum(axis=1)
        alike = 1 - unequal * (16 / 15 / SLOTS)
        closer = alike > best
        best[closer], near[closer] = alike[closer], new
        k = int(best.argmax())
        new = int(outside[k])
        if best[k] >= least:
            yield int(near[k]), new
        outside, best, near = np.delete(outside, k), np.delete(best, k), np.delete(near, k)


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = [], []
        for bucket in batch.column("members"):
            nodes = [x.as_py() for x in bucket.values.field("node")]
            marks = np.frombuffer(b"".join(x.as_py() for x in bucket.values.field("marks")), dtype=np.uint8)
            for i, j in spanning_links(marks.reshape(len(nodes), -1), SIMILARITY - ESTIMATE_SLACK):
                a.append(min(nodes[i], nodes[j]))
                b.append(max(nodes[i], nodes[j]))
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])


def links_between_parts(shingles: np.ndarray, starts: np.ndarray, parts: np.ndarray) -> Iterator[tuple[int, int]]:
    """True links that join parts, no more than it takes.

    Text ``i`` has the distinct ``shingles`` from ``starts[i]`` on. Every two parts have a text outside
    the largest part, so only those texts are compared with all others.
    """
    names, parts = np.unique(parts, return_inverse=True)
    known, places = np.unique(shingles, return_inverse=True)
    sizes = np.diff(starts, append=len(shingles))
    own = np.zeros(len(known), dtype=np.int32)
    for i in np.flatnonzero(parts != np.bincount(parts, minlength=len(names)).argmax()):
        mine = places[starts[i] : starts[i] + sizes[i]]
        own[mine] = 1
        shared = np.add.reduceat(own[places], starts)
        own[mine] = 0
        linked = np.flatnonzero((parts != parts[i]) & (shared >= SIMILARITY * (sizes + sizes[i] - shared)))
        joined, firsts = np.unique(parts[linked], return_index=True)
        for j in linked[firsts]:
            yield int(i), int(j)
        parts[np.isin(parts, joined)] = parts[i]


def _part_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in batch.column("members"):
            nodes, sets = group.values.field("node"), group.values.field("s")
            starts = np.cumsum([0, *sets.value_lengths().to_pylist()[:-1]])
            parts = group.values.field("part").dictionary_encode().indices.to_numpy()
            links = list(links_between_parts(sets.flatten().to_numpy(), starts, parts))
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array([x[k] for x in links], pa.int64())) for k in (0, 1)], ["a", "b"])


def _shingle_sets(text: Column) -> Column:
    @F.arrow_udf("array<int>")
    def sets(column: pa.Array) -> pa.Array:
        return pa.array([np.unique(shingle_hashes(word_hashes(x or b""), SHINGLE_WORDS).view(np.int64).astype(np.int32))
                         for x in column.cast(pa.binary()).to_pylist()], pa.list_(pa.int32()))

    return sets(text)


def candidate_links(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of texts that share a band, thinned to what keeps each bucket connected.

    Crowded buckets are split into blocks, and every two blocks are compared, so that no task holds
    more than two blocks.
    """
    entries = nodes.where("bands IS NOT NULL").select("node", F.explode("bands").alias("key"))
    buckets = crowded_blocks(entries, nodes.select("node", "marks"), BUCKET_BLOCK)
    return buckets.select("members").mapInArrow(_bucket_links, "a binary, b binary").distinct()


def linked_groups(spark: SparkSession, candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """What true links connect: ``node, component``.

    Candidates hold each bucket together. So a link can be missing only between parts that failed
    candidates connect; all texts of such parts are compared by their shingle sets.
    """
    pairs = (candidates.join(sets.select(F.col("node").alias("a"), F.col("s").alias("s")), "a")
             .join(sets.select(F.col("node").alias("b"), F.col("s").alias("t")), "b"))
    shared = F.size(F.array_intersect("s", "t"))
    links = saved(spark, pairs.where(shared >= SIMILARITY * (F.size("s") + F.size("t") - shared)).select("a", "b"), "true-links")
    groups = saved(spark, connected_components(spark, links), "groups")
    part = F.coalesce("component", "node").alias("part")
    placed = sets.select("node").join(groups, "node", "left").select("node", part)
    apart = (candidates.join(placed.toDF("a", "part_a"), "a").join(placed.toDF("b", "part_b"), "b")
             .where("part_a <> part_b").select(F.col("part_a").alias("a"), F.col("part_b").alias("b")))
    apart = saved(spark, apart.distinct(), "apart")
    if apart.isEmpty():
        return groups
    regions = connected_components(spark, apart).toDF("part", "key")
    open_nodes = saved(spark, placed.join(regions, "part").select("node", "part", "key"), "open-texts")
    blocks = crowded_blocks(open_nodes.select("node", "key"), open_nodes.select("node", "part").join(sets, "node"), PART_BLOCK)
    more = saved(spark, blocks.select("members").mapInArrow(_part_links, "a binary, b binary"), "true-links")
    return groups if more.isEmpty() else connected_components(spark, links.union(more))


def _row_classes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, digest, class_id, kept`` of every row, where ``digest`` tells texts with the same ``doc_id`` apart."""
    describe = F.arrow_udf(_described, "struct<node binary, bands array<bigint>, marks binary>")
    described = docs.select("doc_id", F.xxhash64("text").alias("digest"), describe(F.col("text")).alias("x")).select("doc_id", "digest", "x.*")
    described = saved(spark, described, "signatures")
    nodes = described.where("bands IS NOT NULL").groupBy("node").agg(F.first("bands").alias("bands"), F.first("marks").alias("marks"))
    candidates = saved(spark, candidate_links(spark, saved(spark, nodes, "texts")), "candidates")
    involved = candidates.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    owners = described.join(involved, "node").groupBy("node").agg(F.min(F.struct("doc_id", "digest")).alias("owner")).select("node", "owner.*")
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text").join(owners, ["doc_id", "digest"])
    sets = saved(spark, texts.select("node", _shingle_sets(F.col("text")).alias("s")).dropDuplicates(["node"]), "shingles")
    groups = linked_groups(spark, candidates, sets)
    placed = described.select("doc_id", "digest", F.when(F.col("bands").isNotNull(), F.col("node")).alias("node"))
    worded = placed.where("node IS NOT NULL").join(groups, "node", "left").select("doc_id", "digest", F.coalesce("component", "node").alias("component"))
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "digest"))
    least = worded.groupBy("component").agg(F.min(named).alias("least"))
    first = (F.col("doc_id") == F.col("least.doc_id")) & (F.col("digest") == F.col("least.digest"))
    result = worded.join(least, "component").select("doc_id", "digest", F.col("least.doc_id").alias("class_id"), F.coalesce(first, F.lit(True)).alias("kept"))
    alone = placed.where("node IS NULL").select("doc_id", "digest", F.col("doc_id").alias("class_id"), F.lit(True).alias("kept"))
    return result.union(alone)


def near_copy_classes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The near-copy class of every document: ``doc_id, class_id, kept``.

    Two texts are linked if at least 0.8 of their distinct five-word shingles are shared (Jaccard;
    words are split at white space, A to Z count as lower case, and a text of fewer words is one
    shingle). A class holds everything that links connect, exact copies included; ``class_id`` is its
    smallest ``doc_id`` and ``kept`` marks that document. Null, empty and blank texts are in classes
    of their own. Rows without a ``doc_id`` are always kept, as no decision could be traced to them; rows
    that repeat a ``doc_id`` get one result each, and one text of theirs is marked.
    """
    return _row_classes(spark, docs).drop("digest")


def without_near_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with one left of each near-copy class, with all their columns.

    Rows that repeat a ``doc_id`` are judged by their own texts. Of rows equal in both, one stays.
    """
    rows = saved(spark, _row_classes(spark, docs), "classes")
    key = [docs["doc_id"] == F.col("id"), F.xxhash64(docs["text"]) == F.col("digest")]
    dropped = rows.where("NOT kept").select(F.col("doc_id").alias("id"), "digest").distinct()
    left = docs.join(dropped, key, "left_anti")
    equal = rows.where("kept AND doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("id"), "digest").count().where("count > 1").drop("count")
    if equal.isEmpty():
        return left
    return left.join(equal, key, "left_anti").union(left.join(equal, key, "left_semi").dropDuplicates(["doc_id", "text"]))
