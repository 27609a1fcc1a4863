"""Helpers shared by the text operators: fixed-size filters, Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from clickvane.session import ship_package

# One word: a maximal run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """The number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def map_arrow(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
              schema: str, rows: int = 1 << 30) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df``, ``rows`` rows at a time; null results are left out."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                if (out := function(batch.slice(start, rows))) is not None:
                    yield out

    return df.mapInArrow(run, schema)


def lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A list column with one numpy array per row."""
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))


FILTER_BITS = 24


def bit_filter(keys: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A set of 64-bit keys as a bitmap of fixed size (2 MB by default), for ``in_filter``.

    It never misses a key and lets some others pass, so it may only thin out rows before an
    exact join. Its size does not depend on the number of keys: with very many of them it lets
    more pass, and results stay the same.
    """
    slot = F.shiftrightunsigned(F.col(keys.columns[0]), 64 - bits).alias("slot")
    words = keys.select(slot).selectExpr("cast(shiftright(slot, 6) as int) AS at",
                                         "shiftleft(1L, cast(slot & 63 as int)) AS bit")
    found = words.groupBy("at").agg(F.bit_or("bit").alias("bit")).toArrow()
    out = np.zeros(1 << (bits - 6), np.int64)
    out[found["at"].to_numpy()] = found["bit"].to_numpy()
    return out.view(np.uint64)


def in_filter(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the bitmap may hold."""
    slot = keys.view(np.uint64) >> np.uint64(64 - (len(bitmap).bit_length() + 5))
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
