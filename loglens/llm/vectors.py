"""Near-duplicate embeddings by the order of their nearest reference points.

Fixed reference directions (pivots) describe each vector by the few that are nearest to it. Vectors
with a cosine close to one have nearly the same nearest pivots. Each pair of a vector's nearest pivots
is an inverted list, so that vectors which share at least two pivots meet in a list; there their
cosines are computed, and each link is counted in one list only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.components import connected_components, crowded_blocks, saved

COSINE = 0.95
PIVOTS = 256
NEAREST = 6
LIST_BLOCK = 1024


@lru_cache(maxsize=4)
def _pivots(dimension: int) -> np.ndarray:
    points = np.random.default_rng(dimension).normal(size=(PIVOTS, dimension))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def nearest_pivots(vectors: np.ndarray) -> np.ndarray:
    """Numbers of the nearest pivots of each vector, in rising order."""
    near = vectors @ _pivots(vectors.shape[1]).T
    return np.sort(np.argpartition(-near, NEAREST - 1, axis=1)[:, :NEAREST], axis=1)


def _pivot_lists(column: pa.Array) -> pa.Array:
    """Nearest pivots and list keys of each vector; none for vectors that can't be compared."""
    near: list[list[int] | None] = []
    keys: list[list[int]] = []
    for row in column.to_pylist():
        x = np.array(row or [], dtype=np.float64)
        size = np.sqrt((x * x).sum()) if len(x) else 0.0
        if not (np.isfinite(size) and size > 0):
            near.append(None)
            keys.append([])
            continue
        found = nearest_pivots((x / size)[None, :])[0].tolist()
        near.append(found)
        keys.append([(len(x) * PIVOTS + a) * PIVOTS + b for a, b in combinations(found, 2)])
    return pa.StructArray.from_arrays([pa.array(near, pa.list_(pa.int32())), pa.array(keys, pa.list_(pa.int64()))], ["near", "keys"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each linked member of a list: copies linked to it under this list's key, and its group's first member."""
    for batch in batches:
        nodes: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        firsts: list[np.ndarray] = []
        for key, lo, hi, members in zip(batch["key"].to_pylist(), batch["lo"].to_pylist(), batch["hi"].to_pylist(), batch["members"], strict=True):
            rows = members.values
            node, own, copies = (rows.field(n).to_numpy(zero_copy_only=False) for n in ("node", "own", "copies"))
            x = np.stack(rows.field("embedding").to_numpy(zero_copy_only=False)).astype(np.float64)
            x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
            linked = x @ x.T >= COSINE
            if lo != hi:
                linked &= own[:, None] != own[None, :]
            np.fill_diagonal(linked, False)
            a, b = np.nonzero(linked)
            if not len(a):
                continue
            near = np.stack(rows.field("near").to_numpy(zero_copy_only=False))
            group = node.copy()
            while True:
                least = group.copy()
                np.minimum.at(least, a, group[b])
                if (least == group).all():
                    break
                group = least
            total = np.zeros(len(node), dtype=np.int64)
            for i in range(0, len(a), 100_000):
                p, q = a[i : i + 100_000], b[i : i + 100_000]
                shared = (near[p][:, :, None] == near[q][:, None, :]).any(axis=2)
                one = shared.argmax(axis=1)
                shared[np.arange(len(p)), one] = False
                two = shared.argmax(axis=1)
                at = np.arange(len(p))
                here = (x.shape[1] * PIVOTS + near[p][at, one].astype(np.int64)) * PIVOTS + near[p][at, two] == key
                np.add.at(total, p[here], copies[q[here]])
            some = np.unique(a)
            nodes.append(node[some])
            counts.append(total[some])
            firsts.append(group[some])
        joined = [np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (nodes, counts, firsts)]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in joined], ["node", "links", "first"])


def linked_vectors(spark: SparkSession, embeddings: DataFrame) -> DataFrame:
    """Links of every vector: ``vec_id, n_links, component_id, kept``.

    Two vectors are linked if their cosine, in double precision, is at least 0.95. ``n_links`` counts
    the other vectors linked directly, ``component_id`` is the smallest ``vec_id`` reachable by links
    and ``kept`` marks that vector. Null and zero vectors and those with null or non-finite components
    link with nothing, nor do vectors of different length or rows without a ``vec_id``. Rows that
    repeat a ``vec_id`` count as one vector, the smallest of them. Equal vectors are compared once.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    vectors = saved(spark, rows.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    sound = vectors.where(F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v)) & F.exists("embedding", lambda v: v != 0))
    distinct = sound.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    lists = F.arrow_udf(_pivot_lists, "struct<near array<int>, keys array<bigint>>")
    nodes = distinct.withColumn("x", lists("embedding")).where("x.near IS NOT NULL")
    nodes = saved(spark, nodes.select("node", "copies", "embedding", "x.near", "x.keys"), "pivots")
    groups = crowded_blocks(nodes.select("node", F.explode("keys").alias("key")), nodes.drop("keys"), LIST_BLOCK)
    found = saved(spark, groups.mapInArrow(_links, "node bigint, links bigint, first bigint"), "links")
    near = found.groupBy("node").agg(F.sum("links").alias("links"))
    members = sound.join(nodes.select("embedding", "node", "copies"), "embedding").select("vec_id", "node", "copies")
    components = connected_components(spark, found.select(F.col("node").alias("a"), F.col("first").alias("b")))
    placed = members.join(near, "node", "left").join(components, "node", "left")
    linked = placed.select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    result = vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    nameless = rows.where("vec_id IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return result.union(nameless).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
