"""Vectorised word splitting and hashing of UTF-8 text inside Python tasks."""

from __future__ import annotations

import numpy as np

_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= _MIX_A
    x ^= x >> np.uint64(27)
    x *= _MIX_B
    x ^= x >> np.uint64(31)
    return x


def numbered(count: int, seed: int) -> np.ndarray:
    """``count`` fixed pseudo-random unsigned 64-bit integers of a seed."""
    return mix((np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)) * _GOLDEN)


_BYTE_KEYS = numbered(256, 1)
_SHINGLE_KEYS = numbered(16, 3) | np.uint64(1)
_place_keys = numbered(4096, 2) | np.uint64(1)


def _places(longest: int) -> np.ndarray:
    global _place_keys
    if longest > len(_place_keys):
        _place_keys = numbered(2 * longest, 2) | np.uint64(1)
    return _place_keys


def trigram_counts(codes: np.ndarray, bits: int) -> np.ndarray:
    """How often each of ``2 ** bits`` hash buckets is hit by the byte trigrams of a text."""
    if len(codes) < 3:
        return np.zeros(1 << bits, dtype=np.int64)
    grams = codes[:-2].astype(np.uint32)
    grams |= codes[1:-1].astype(np.uint32) << np.uint32(8)
    grams |= codes[2:].astype(np.uint32) << np.uint32(16)
    return np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits), minlength=1 << bits)


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word, in order.

    Words are runs of bytes other than space, tab and line ends; the letters A to Z count as lower
    case. Equal words have equal hashes wherever they stand.
    """
    codes = np.frombuffer(text, dtype=np.uint8)
    inside = np.empty(len(codes) + 2, dtype=np.int8)
    inside[0] = inside[-1] = 0
    np.logical_not(IS_SPACE[codes], out=inside[1:-1].view(bool))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    kept = codes[inside[1:-1].view(bool)]
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(kept)) - np.repeat(firsts, lengths)
    terms = _BYTE_KEYS[LOWER[kept]] * _places(int(lengths.max()))[place]
    return mix(np.add.reduceat(terms, firsts) + lengths.astype(np.uint64))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; a shorter non-empty text is one shingle of all its words."""
    if not len(words):
        return words
    size = min(size, len(words))
    keys = _SHINGLE_KEYS[:size] if size <= len(_SHINGLE_KEYS) else numbered(size, 3) | np.uint64(1)
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        total += words[i : len(words) - size + 1 + i] * keys[i]
    return mix(total + np.uint64(size))
