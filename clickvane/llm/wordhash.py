"""Vectorised hashes of words and of windows of consecutive words.

A word is a maximal run of bytes other than the six ASCII white-space characters (space and
0x09-0x0D). Texts are hashed in chunks of many documents at once with numpy, so that hashing every
window of a corpus costs a few nanoseconds per byte.

Window hashes are Rabin-Karp hashes modulo 2**64: a word contributes its well mixed 64-bit value
times a power of an odd base, running sums give all windows of a width, and one multiplication
by a power of the base's inverse moves each window to the origin. Equal windows always have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_BYTE_BACK, _WORD_BACK = (pow(base, -1, 1 << 64) for base in (_BYTE_BASE, _WORD_BASE))
_CHUNK_BYTES = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[ord("A"):ord("Z") + 1] += np.uint64(32)
_EXACT = np.arange(256, dtype=np.uint64) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base ** 0 ... base ** (n-1)`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 2 * _CHUNK_BYTES), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if len(known) <= 8 * _CHUNK_BYTES:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _running_sums(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=out[1:])
    return out


class Words(NamedTuple):
    """The words of some consecutive texts: those of text ``first + i`` have the hashes
    ``hashes[bounds[i]:bounds[i + 1]]``."""
    first: int
    hashes: np.ndarray
    bounds: np.ndarray


def hashed_words(texts: list[str | None], lower: bool = False) -> Iterator[Words]:
    """The hashes of all words of all texts, in chunks of whole texts; null counts as empty.
    ``lower`` folds A-Z to a-z first."""
    start = size = 0
    encoded: list[bytes] = []
    for i, text in enumerate(texts):
        encoded.append(text.encode("utf-8", "surrogatepass") if text else b"")
        size += len(encoded[-1])
        if size >= _CHUNK_BYTES or i + 1 == len(texts):
            yield _hash_chunk(start, encoded, lower)
            start, size, encoded = i + 1, 0, []


def _hash_chunk(first: int, encoded: list[bytes], lower: bool) -> Words:
    data = np.frombuffer(b"\n".join(encoded), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    sums = _running_sums((_LOWER if lower else _EXACT)[data] * _powers_of(_BYTE_BASE, len(data)))
    origin = _powers_of(_BYTE_BACK, len(data) + 1)[start]
    hashes = mix((sums[end] - sums[start]) * origin + (end - start).astype(np.uint64))
    texts_at = np.cumsum([0, *(len(x) + 1 for x in encoded)])
    return Words(first, hashes, np.searchsorted(start, texts_at))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every window of ``width`` consecutive words, by first word; windows may span
    texts if ``words`` does."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = _running_sums(words * _powers_of(_WORD_BASE, len(words)))
    return mix((sums[width:] - sums[:n]) * _powers_of(_WORD_BACK, n))


def span_hashes(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of the words from each ``start`` to before its ``end``."""
    sums = _running_sums(words * _powers_of(_WORD_BASE, len(words)))
    return mix((sums[end] - sums[start]) * _powers_of(_WORD_BACK, len(words))[start])


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.flatnonzero(np.diff(values, prepend=values[:1] - np.uint64(1)))]


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its lower-cased ``width``-word shingles. A
    text of fewer words has its whole sequence as its one shingle; one without words has none."""
    for chunk in hashed_words(texts, lower=True):
        windows = window_hashes(chunk.hashes, width)
        for a, b in zip(chunk.bounds[:-1], chunk.bounds[1:]):
            if b - a >= width:
                yield distinct(windows[a:b - width + 1])
            else:
                yield window_hashes(chunk.hashes[a:b], int(b - a)) if b > a else windows[:0]


def sliding(values: np.ndarray, width: int, best=np.minimum) -> np.ndarray:
    """The minimum (or maximum) of every ``width`` consecutive values, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return best(values[:-rest], values[rest:]) if rest else values
