"""Byte or character n-grams of many texts at once, and choosing labelled rows to learn from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

_CHUNK_BYTES = 1 << 18
_PLAIN = np.arange(256, dtype=np.uint8)
_FOLDED = _PLAIN.copy()
_FOLDED[ord("A"):ord("Z") + 1] += 32
_FOLDED[0x09:0x0E] = 0x20


def joined(texts: list[str | None], reach: int, fold: bool = True, characters: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Chunks of whole texts as ``first, data, edges``: text ``first + i`` is
    ``data[edges[2 * i]:edges[2 * i + 1]]``, with ``reach`` zero bytes before it, so that no n-gram
    ending in it sees another text. ``fold`` turns A-Z to a-z and white space to spaces. The data are
    bytes of UTF-8, or code points if ``characters`` is set."""
    encoding, kind = ("utf-32-le", np.dtype("<u4")) if characters else ("utf-8", np.dtype(np.uint8))
    table = _FOLDED if fold else _PLAIN
    parts: list[bytes] = []
    edges: list[int] = []
    first = at = 0
    for i, text in enumerate(texts):
        raw = text.encode(encoding) if text else b""
        parts += [bytes(reach * kind.itemsize), raw]
        edges += [at + reach, at + reach + len(raw) // kind.itemsize]
        at = edges[-1]
        if at >= _CHUNK_BYTES or i + 1 == len(texts):
            data = np.frombuffer(b"".join(parts) + bytes(kind.itemsize), kind)
            yield first, np.where(data < 128, table[data & 127], data) if characters else table[data], np.array(edges)
            parts, edges, first, at = [], [], i + 1, 0


def grams(data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` bytes (8 at most) or code points (3 at most) that end at each position, as one
    integer; zeros before."""
    bits = 8 if data.dtype == np.uint8 else 21
    out = data.astype(np.uint64)
    for back in range(1, n):
        out[back:] |= data[:-back].astype(np.uint64) << np.uint64(bits * back)
    return out


def slots(codes: np.ndarray, bits: int, salt: int = 0) -> np.ndarray:
    """n-grams hashed to ``2 ** bits`` slots."""
    mixed = (codes + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - bits)).astype(np.int64)


class GramTable:
    """Values of exact n-grams, for many lookups at once; as large as its n-grams need."""

    def __init__(self, codes: np.ndarray, values: np.ndarray):
        self._bits = len(codes).bit_length() + 1
        place = slots(codes, self._bits)
        order = np.argsort(place)
        self._codes, self._values = codes[order], values[order]
        self._first = np.searchsorted(place[order], np.arange((1 << self._bits) + 1)).astype(np.int32)

    def get(self, codes: np.ndarray, missing: float | np.ndarray = 0.0) -> np.ndarray:
        """The value of each n-gram, or ``missing`` where the table does not hold it."""
        place = slots(codes, self._bits)
        at, end = self._first[place], self._first[place + 1]
        out = np.array(np.broadcast_to(missing, len(codes)), float)
        left = np.flatnonzero(at < end)
        while len(left):
            found = self._codes[at[left]] == codes[left]
            out[left[found]] = self._values[at[left[found]]]
            left = left[~found]
            at[left] += 1
            left = left[at[left] < end[left]]
        return out


def text_sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each text of a chunk (0 for an empty one)."""
    sums = np.add.reduceat(values, edges, axis=0)[::2]
    sums[edges[::2] == edges[1::2]] = 0
    return sums


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows that no label is learnt from: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def label_sample(labels: DataFrame, most: int, *columns: str) -> DataFrame:
    """At most ``most`` rows to learn from, held-out rows never among them, chosen by hash."""
    return (labels.where("doc_id IS NOT NULL").where(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(most).select("doc_id", *columns))
