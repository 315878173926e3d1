"""Hard negatives for training embeddings: rows of another label that score almost as high as a like one.

All rows are filed in a multiway hyperplane tree: each inner node has several split points, and a row
goes to the child of its nearest one. Every split point stores the range of its distances to the rows
of each child. A search knows between which distances from its anchor the wanted rows lie, and so
between which distances from a split point; children with other ranges are left out. The leaves that
stay are searched exactly, so the tree changes the work and never the result.

Scores are inner products. One more coordinate gives all rows the same length, which turns a higher
score into a smaller distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.components import saved
from loglens.llm.embeddings import complete_vectors, matrix, scaled_down

SCALE, LABELS = 256, 10
ANCHOR_STEP, RELABELLED_STEP = 50, 7
POSITIVES, NEGATIVES = 5, 3
#: Vectors with values from here on are left out, as their scores may not fit a long.
LIMIT = 2.0**18
#: The tree is fitted on at most this many rows; all rows are filed in it.
SAMPLE_ROWS = 8192
SPLIT_POINTS = 8
#: A node with fewer sample rows is a leaf.
SPLIT_FROM = 256
#: About how many rows and anchors meet in one task.
ROW_BLOCK, ANCHOR_BLOCK = 16_384, 16_384
#: Scores held at once within a task.
SCORE_BLOCK = 1 << 22
HIGHEST = 2**62


class HyperplaneTree:
    """A multiway hyperplane tree over integer vectors whose squared length is at most ``length``."""

    def __init__(self, sample: np.ndarray, length: int):
        self.length = float(length)
        self.points: list[np.ndarray] = []
        #: For each leaf the (node, child) steps that lead to it.
        self.paths: list[list[tuple[int, int]]] = []
        self.ranges = np.zeros((0, 0, 0, 2))
        self._split(sample, [])

    def _split(self, sample: np.ndarray, path: list[tuple[int, int]]) -> None:
        distinct = np.unique(sample, axis=0) if len(sample) >= SPLIT_FROM else sample[:1]
        if len(distinct) < 2:
            self.paths.append(path)
            return
        chosen, away = [0], self.distances(distinct, distinct[:1])[:, 0]
        while len(chosen) < min(SPLIT_POINTS, len(distinct)):  # next comes the row farthest from all points so far
            chosen.append(int(away.argmax()))
            away = np.minimum(away, self.distances(distinct, distinct[chosen[-1:]])[:, 0])
        node = len(self.points)
        self.points.append(distinct[chosen])
        nearest = self.distances(sample, self.points[node]).argmin(axis=1)
        for child in range(len(chosen)):
            self._split(sample[nearest == child], [*path, (node, child)])

    def distances(self, rows: np.ndarray, points: np.ndarray, lifted: bool = True) -> np.ndarray:
        """Distances from rows to lifted points; anchors aren't lifted, all other rows are."""
        a, b = rows.astype(np.float64), points.astype(np.float64)
        size_a, size_b = (a * a).sum(axis=1)[:, None], (b * b).sum(axis=1)
        if not lifted:
            return np.sqrt(np.maximum(size_a + self.length - 2 * (a @ b.T), 0))
        up = np.sqrt(np.maximum(self.length - size_a, 0)) * np.sqrt(np.maximum(self.length - size_b, 0))
        return np.sqrt(np.maximum(2 * self.length - 2 * (a @ b.T + up), 0))

    def file(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf of every row, and the rows' distance ranges by node, child, split point and end."""
        far = [self.distances(rows, points) for points in self.points]
        nearest = [f.argmin(axis=1) for f in far]
        leaves = np.zeros(len(rows), dtype=np.int32)
        ranges = np.tile([np.inf, -np.inf], (len(far), SPLIT_POINTS, SPLIT_POINTS, 1))
        for leaf, path in enumerate(self.paths):
            here = np.ones(len(rows), dtype=bool)
            for node, child in path:
                here &= nearest[node] == child
            leaves[here] = leaf
            if here.any():
                for node, child in path:
                    ends = ranges[node, child, : len(self.points[node])]
                    ends[:, 0] = np.minimum(ends[:, 0], far[node][here].min(axis=0))
                    ends[:, 1] = np.maximum(ends[:, 1], far[node][here].max(axis=0))
        return leaves, ranges

    def reached(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """For each anchor and leaf, whether rows there may score within any of the anchor's windows.

        Window limits are included and have the shape (anchor, window); a window with ``least > most``
        is empty.
        """
        size = (anchors.astype(np.float64) ** 2).sum(axis=1)[:, None] + self.length
        slack = 1e-6 * np.sqrt(size)  # far above rounding errors
        near = np.sqrt(np.maximum(size - 2.0 * most, 0)) - slack
        far = np.sqrt(np.maximum(size - 2.0 * least, 0)) + slack
        stays = {}
        for node, points in enumerate(self.points):
            to = self.distances(anchors, points, lifted=False)[:, None, :]
            low, high = np.maximum(to - far[:, :, None], near[:, :, None] - to), to + far[:, :, None]
            for child in range(len(points)):
                ends = self.ranges[node, child, : len(points)]
                stays[node, child] = ((low <= ends[:, 1]) & (high >= ends[:, 0])).all(axis=2)
        found = np.zeros((len(anchors), len(self.paths)), dtype=bool)
        for leaf, path in enumerate(self.paths):
            window = least <= most
            for step in path:
                window = window & stays[step]
            found[:, leaf] = window.any(axis=1)
        return found


def _exact(x: np.ndarray, length: int) -> np.ndarray:
    """``x`` in the fastest type that keeps all scores of vectors of this squared length exact."""
    return x.astype(np.float32 if length < 2**24 else np.float64 if length < 2**53 else np.int64)


def _best(anchors: pa.Table, rows: pa.Table, length: int, like: bool, count: int) -> pa.Table:
    """The best ``count`` rows within each window of each anchor: ``anchor_id, window, vec_id, score``.

    ``like`` asks for rows of the anchor's label, else for rows of all other labels.
    """
    ids, labels, x = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _exact(matrix(rows["x"]), length)
    own, own_label, own_x = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _exact(matrix(anchors["x"]), length)
    least, most = matrix(anchors["least"]), matrix(anchors["most"])
    parts: list[tuple[np.ndarray, ...]] = []
    for label in np.unique(own_label) if len(rows) else ():
        right = np.flatnonzero((labels == label) == like)
        asked = np.flatnonzero(own_label == label)
        step = max(SCORE_BLOCK // max(len(right), 1), 1)
        for part in (asked[i : i + step] for i in range(0, len(asked), step)):
            scores = own_x[part] @ x[right].T
            a, r = np.nonzero(scores >= least[part].min(axis=1).astype(scores.dtype)[:, None])
            found, a, r = scores[a, r].astype(np.int64), part[a], right[r]
            for window in range(least.shape[1]):
                inside = (found >= least[a, window]) & (found <= most[a, window]) & (own[a] != ids[r])
                wa, wr, ws = a[inside], r[inside], found[inside]
                order = np.lexsort((ids[wr], -ws, wa))
                wa, wr, ws = wa[order], wr[order], ws[order]
                place = np.arange(len(wa)) - np.searchsorted(wa, wa)
                first = place < count
                parts.append((own[wa[first]], np.full(first.sum(), window), ids[wr[first]], ws[first]))
    columns = [np.concatenate(c) if parts else np.zeros(0, dtype=np.int64) for c in (zip(*parts, strict=True) if parts else [()] * 4)]
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "window", "vec_id", "score"])


def _in_batches(rows: DataFrame, change: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from change(pa.Table.from_batches([batch])).to_batches()

    return rows.mapInArrow(each, schema)


class NegativeSearch:
    """Rows filed in a hyperplane tree, and exact searches for the best scores within windows."""

    def __init__(self, spark: SparkSession, rows: DataFrame):
        """``rows`` has ``vec_id, label, x`` with integer vectors of one length."""
        # Of equal rows only those with the smallest ids can be among the best; one more stands in for the anchor.
        equal = Window.partitionBy("label", "x").orderBy("vec_id")
        few = rows.withColumn("place", F.row_number().over(equal)).where(F.col("place") <= max(POSITIVES, NEGATIVES) + 1).drop("place")
        square = F.aggregate("x", F.lit(0).cast("long"), lambda total, v: total + v * v)
        self.length = int(rows.agg(F.max(square).alias("most")).first()["most"])
        self.sample = few.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
        self.tree = tree = HyperplaneTree(matrix(self.sample["x"]), self.length)
        filed = _in_batches(few, lambda t: t.append_column("leaf", pa.array(tree.file(matrix(t["x"]))[0])), "vec_id bigint, label int, x array<bigint>, leaf int")
        self.rows = saved(spark, filed, "filed-vectors")
        self._measure_ranges()
        sizes = {r["leaf"]: r["count"] for r in self.rows.groupBy("leaf").count().collect()}
        #: First block of each leaf and its number of blocks; small leaves share a block.
        self.blocks: list[tuple[int, int]] = []
        block = held = 0
        for leaf in range(len(tree.paths)):
            size = sizes.get(leaf, 0)
            if held and held + size > ROW_BLOCK:
                block, held = block + 1, 0
            count = max(-(-size // ROW_BLOCK), 1)
            self.blocks.append((block, count))
            block, held = (block + count, 0) if count > 1 else (block, held + size)

    def _measure_ranges(self) -> None:
        tree = self.tree
        shape = (len(tree.points), SPLIT_POINTS, SPLIT_POINTS, 2)

        def ends(t: pa.Table) -> pa.Table:
            ranges = tree.file(matrix(t["x"]))[1].reshape(-1, 2)
            return pa.table({"at": np.arange(len(ranges)), "low": ranges[:, 0], "high": ranges[:, 1]}).filter(pa.array(ranges[:, 0] <= ranges[:, 1]))

        ranges = np.tile([np.inf, -np.inf], (int(np.prod(shape[:-1])), 1))
        for r in _in_batches(self.rows, ends, "at bigint, low double, high double").groupBy("at").agg(F.min("low"), F.max("high")).collect():
            ranges[r[0]] = r[1], r[2]
        tree.ranges = ranges.reshape(shape)

    def best(self, anchors: DataFrame, like: bool, count: int) -> DataFrame:
        """The best ``count`` rows per anchor and window: ``anchor_id, window, vec_id, score, place``.

        ``anchors`` has ``vec_id, label, x`` and the window limits ``least, most`` as arrays. Ties go to
        the smaller ``vec_id``; an anchor never finds itself.
        """
        tree, sample, length, blocks = self.tree, self.sample, self.length, self.blocks

        def route(t: pa.Table) -> pa.Table:
            """Raise each window's lower limit to what the sample already offers, and name the blocks to search."""
            least, most = matrix(t["least"]).copy(), matrix(t["most"])
            known = _best(t, sample, length, like, count).to_pandas()
            last = known.groupby(["anchor_id", "window"])["score"].agg(["size", "min"]).query("size == @count").reset_index()
            at = dict(zip(t["vec_id"].to_pylist(), range(len(t)), strict=True))
            least[last["anchor_id"].map(at), last["window"]] = last["min"]
            reached = tree.reached(matrix(t["x"]), least, most)
            found = [sorted({b for leaf in np.flatnonzero(row) for b in range(blocks[leaf][0], sum(blocks[leaf]))}) for row in reached]
            t = t.set_column(t.schema.get_field_index("least"), "least", pa.array(list(least), pa.list_(pa.int64())))
            return t.append_column("blocks", pa.array(found, pa.list_(pa.int32())))

        def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
            return _best(asked, rows, length, like, count)

        groups = max(-(-anchors.count() // ANCHOR_BLOCK), 1)
        columns = "vec_id bigint, label int, x array<bigint>, least array<bigint>, most array<bigint>"
        routed = _in_batches(anchors.select("vec_id", "label", "x", "least", "most"), route, columns + ", blocks array<int>")
        routed = routed.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn("block", F.explode("blocks")).drop("blocks")
        first, share = (F.array(*(F.lit(b[i]) for b in blocks)) for i in (0, 1))
        rows = self.rows.withColumn("block", first[F.col("leaf")] + F.pmod(F.xxhash64("vec_id"), share[F.col("leaf")]).cast("int")).drop("leaf")
        rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        met = routed.groupBy("block", "part").cogroup(rows.groupBy("block", "part"))
        found = met.applyInArrow(search, "anchor_id bigint, window bigint, vec_id bigint, score bigint")
        order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def hard_negatives(spark: SparkSession, embeddings: DataFrame) -> DataFrame:
    """Up to 3 hard negatives for each of the 5 best positives of every anchor.

    Anchors are the rows whose ``vec_id`` is divisible by 50; where it is divisible by 7, the label
    counts as the next one of ten. Values count as ``floor(256 value)``, and a row's score is its inner
    product with the anchor. A negative has another label and scores from 50 % to 95 % of the positive.
    Ties go to the smaller ``vec_id``. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    Rows without a ``vec_id``, a label or a complete vector take no part (see ``complete_vectors``).
    Rows that repeat a ``vec_id`` count as one, the smallest of them. Anchors without a positive or
    a negative have no rows in the result.
    """
    named = embeddings.where("vec_id IS NOT NULL AND label IS NOT NULL")
    whole = complete_vectors(named.select("vec_id", "label", "embedding"), LIMIT)
    label = F.when(F.col("vec_id") % RELABELLED_STEP == 0, (F.col("label") + 1) % LABELS).otherwise(F.col("label"))
    rows = whole.select("vec_id", label.cast("int").alias("label"), scaled_down("embedding", SCALE).alias("x"))
    rows = saved(spark, rows.groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row")).select("vec_id", "row.*"), "vectors")
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    if rows.isEmpty():
        return spark.createDataFrame([], schema)
    search = NegativeSearch(spark, rows)
    anchors = rows.where(F.col("vec_id") % ANCHOR_STEP == 0)
    anything = anchors.withColumn("least", F.array(F.lit(-HIGHEST))).withColumn("most", F.array(F.lit(HIGHEST)))
    positives = saved(spark, search.best(anything, like=True, count=POSITIVES), "positives")
    half, below = F.expr("(score + 1) div 2"), F.expr("score - (score + 19) div 20")  # none lies between them if the score is negative
    limits = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("place", half.alias("least"), below.alias("most")))).alias("w"))
    # Every anchor gets the same number of windows; those beyond its positives are empty.
    filled = lambda name, empty: F.transform(F.sequence(F.lit(0), F.lit(POSITIVES - 1)), lambda i: F.coalesce(F.get(F.col("w")[name], i), F.lit(empty)))
    asked = anchors.join(limits, "vec_id").withColumn("least", filled("least", HIGHEST)).withColumn("most", filled("most", -HIGHEST))
    negatives = search.best(asked, like=False, count=NEGATIVES)
    pairs = negatives.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score", "place": "rank"}).withColumn("place", F.col("window") + 1)
    return pairs.join(positives.drop("window"), ["anchor_id", "place"]).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), "rank", "negative_id", F.col("score").alias("positive_score"), "negative_score")
