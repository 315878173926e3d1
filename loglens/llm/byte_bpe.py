"""Byte-level BPE encoding and decoding with a given rank file.

A text is cut into pieces by a split pattern. Each piece starts as single bytes; the neighbouring
pair with the lowest merge rank, leftmost first, is merged until no pair has a rank. A segment tree
over the byte positions keeps that pair at its root, so a merge costs a few updates of logarithmic
length. Many pieces of similar length are merged side by side in arrays, few of them one by one.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces that a Python worker remembers before it starts afresh; bounds its memory, not what is encoded.
REMEMBERED_PIECES = 300_000
#: Characters of text whose new pieces are encoded together.
TOGETHER = 1_000_000
_NONE = np.int64(1) << np.int64(62)
#: Array cells that one side-by-side merge may hold.
_CELLS = 1 << 20
#: Up to so many pieces merge faster one by one than side by side.
_FEW = 12


class ByteBpe:
    """Encoder and decoder for one table of token bytes by rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {(ranks[t[:i]] << 32) | ranks[t[i:]]: r for t, r in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks}
        self.pair_ranks = pairs
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()], dtype=np.int64)
        self.known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, ``_NONE`` for pairs that don't merge."""
        if not len(self.pairs):
            return np.full(left.shape, _NONE)
        wanted = (left << np.int64(32)) | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], _NONE)

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of pieces of two bytes or more, whose lengths round up to the same power of two."""
        width = 1 << max(len(p) for p in pieces).bit_length()
        levels = width.bit_length() - 1
        lengths = np.array([len(p) for p in pieces])
        flat = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8)
        ids = self.single[flat].reshape(-1, width)
        place = np.arange(width)
        inside = place < lengths[:, None]
        after = np.minimum(np.broadcast_to(place + 1, ids.shape), width - 1).copy()
        before = np.maximum(np.broadcast_to(place - 1, ids.shape), 0).copy()
        tree = np.full((len(pieces), 2 * width), _NONE)
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        tree[:, width:-1] = np.where((ranks < _NONE) & inside[:, 1:], ranks * width + place[:-1], _NONE)
        for level in range(levels - 1, -1, -1):
            lo = 1 << level
            tree[:, lo : 2 * lo] = np.minimum(tree[:, 2 * lo : 4 * lo : 2], tree[:, 2 * lo + 1 : 4 * lo : 2])
        alive = inside.copy()

        def put(rows: np.ndarray, at: np.ndarray, value: np.ndarray | np.int64) -> None:
            node = at + width
            tree[rows, node] = value
            for _ in range(levels):
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        def weigh(rows: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
            rank = self._rank(ids[rows, left], ids[rows, right])
            fits = (rank < _NONE) & (left < right) & alive[rows, left] & alive[rows, right]
            return np.where(fits, rank * width + left, _NONE)

        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while len(rows):
            top = tree[rows, 1]
            left = top % width
            gone = after[rows, left]
            right = after[rows, gone]
            ids[rows, left] = top // width
            alive[rows, gone] = False
            after[rows, left] = right
            before[rows, right] = left
            put(rows, gone, _NONE)
            put(rows, left, weigh(rows, left, right))
            back = before[rows, left]
            led = back < left
            put(rows[led], back[led], weigh(rows[led], back[led], left[led]))
            rows = rows[tree[rows, 1] < _NONE]
        return [row[keep] for row, keep in zip(ids, alive, strict=True)]

    def merge_one(self, piece: bytes) -> np.ndarray:
        """Token ids of one piece of two bytes or more."""
        count = len(piece)
        width = 1 << (count - 1).bit_length()
        none = int(_NONE)
        start = self.single[np.frombuffer(piece, dtype=np.uint8)]
        ranks = self._rank(start[:-1], start[1:])
        level = np.full(width, _NONE)
        level[: count - 1] = np.where(ranks < _NONE, ranks * width + np.arange(count - 1), _NONE)
        levels = [level]
        while len(level) > 1:
            level = np.minimum(level[::2], level[1::2])
            levels.append(level)
        tree = [none] + np.concatenate(levels[::-1]).tolist()
        ids, after, before = start.tolist(), list(range(1, count + 1)), list(range(-1, count))

        def put(at: int, value: int) -> None:
            node = at + width
            tree[node] = value
            while node > 1:
                value = min(tree[node], tree[node ^ 1])
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value

        def weigh(left: int, right: int) -> int:
            rank = self.pair_ranks.get((ids[left] << 32) | ids[right]) if right < count else None
            return none if rank is None else rank * width + left

        while tree[1] < none:
            rank, left = divmod(tree[1], width)
            gone = after[left]
            right = after[gone]
            ids[left] = rank
            after[left], before[right] = right, left
            put(gone, none)
            put(left, weigh(left, right))
            if left:
                put(before[left], weigh(before[left], left))
        found, at = [], 0
        while at < count:
            found.append(ids[at])
            at = after[at]
        return np.array(found)

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces that aren't remembered yet."""
        groups: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            whole = self.ranks.get(raw)
            if whole is not None:
                self.known[piece] = whole.to_bytes(4, "little")
            else:
                groups.setdefault(len(raw).bit_length(), []).append((piece, raw))
        for size, group in groups.items():
            step = max(1, _CELLS >> (size + 1))
            for i in range(0, len(group), step):
                part = group[i : i + step]
                raws = [raw for _, raw in part]
                merged = map(self.merge_one, raws) if len(raws) <= _FEW else self.merge(raws)
                for (piece, _), found in zip(part, merged, strict=True):
                    self.known[piece] = found.astype("<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        start = size = 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= TOGETHER or end == len(texts):
                split = [self.split(x) for x in texts[start:end]]
                if len(self.known) > REMEMBERED_PIECES:
                    self.known.clear()
                self.learn(set().union(*split).difference(self.known))
                out += [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
                start, size = end, 0
        return out

    def decode(self, ids: bytes) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def read_ranks(lines: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: a base64 token, a space and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines.splitlines()) if token}


@lru_cache(maxsize=2)
def _coder(lines: str, pattern: str) -> ByteBpe:
    return ByteBpe(read_ranks(lines), pattern)


def rank_file(spark: SparkSession, path: str) -> str:
    """The content of a rank file, which every Spark file system can hold."""
    return spark.read.text(path, wholetext=True).head()[0]


def encoded(spark: SparkSession, text: Column, path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """``struct<ids binary, decoded binary>`` of a text column; a null text counts as empty.

    ``ids`` are little-endian unsigned 32-bit integers, ``decoded`` the bytes they stand for. No
    special tokens are recognised or added.
    """
    table = spark.sparkContext.broadcast(rank_file(spark, path))  # one vocabulary, under a megabyte

    @F.arrow_udf("struct<ids binary, decoded binary>")
    def coded(column: pa.Array) -> pa.Array:
        coder = _coder(table.value, pattern)
        ids = coder.encode([x or "" for x in column.to_pylist()])
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.binary())], ["ids", "decoded"])

    return coded(text)


def token_digests(spark: SparkSession, docs: DataFrame, path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document, one row per input row."""
    x = docs.select("doc_id", encoded(spark, F.col("text"), path, pattern).alias("x"))
    return x.select("doc_id", (F.length("x.ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("x.ids", 256).alias("ids_sha256"), F.sha2("x.decoded", 256).alias("decoded_sha256"))


def tokenised(spark: SparkSession, docs: DataFrame, path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The documents' ids with their tokens: ``doc_id, n_tokens, token_ids`` (binary, little-endian unsigned 32-bit)."""
    x = docs.select("doc_id", encoded(spark, F.col("text"), path, pattern).alias("x"))
    return x.select("doc_id", (F.length("x.ids") / 4).cast("long").alias("n_tokens"), F.col("x.ids").alias("token_ids"))
