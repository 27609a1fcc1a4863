"""Table-level operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def union_many(frames: Sequence[DataFrame]) -> DataFrame:
    """Append any number of same-schema tables, matching columns by name.

    The unions are built as a balanced tree, so hundreds of inputs give a shallow plan that
    Catalyst flattens into one union, instead of a deep left-nested chain.
    """
    if not frames:
        raise ValueError("union_many needs at least one table")
    level = list(frames)
    while len(level) > 1:
        nxt = [level[i].unionByName(level[i + 1]) for i in range(0, len(level) - 1, 2)]
        if len(level) % 2:
            nxt.append(level[-1])
        level = nxt
    return level[0]
