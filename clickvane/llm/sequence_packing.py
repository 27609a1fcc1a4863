"""Packing documents into training sequences of several permitted lengths.

Best fit with variable capacities: pieces go, longest first, into the open sequence with the least
room that still takes them. If none does, a new one opens at the length with the least cost.
Finally every sequence shrinks to the shortest permitted length that holds its contents. As the
best length to open depends on all pieces together, each permitted length is tried as the usual one
and the cheapest outcome stays.

Pieces are dealt at random into groups of bounded size that are packed independently. A group
leaves a handful of sequences partly filled, which is nothing against its thousands.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickvane.session import ship_package, stored

LENGTHS = (1024, 2048, 4096, 8192)
GROUP_PIECES = 16384
SEQUENCE_COST = 32  # what a sequence costs beside its length, in positions


def best_fit(sizes: list[int], usual: int, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack ``sizes`` (descending), opening sequences of length ``usual`` where possible. Returns
    each piece's sequence and offset, and the shrunk length of each sequence."""
    rooms: dict[int, list[int]] = {}
    open_rooms = 0  # bit r is set if a sequence with room r is open
    used: list[int] = []
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i, size in enumerate(sizes):
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            where = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room = usual if size <= usual else next(n for n in lengths if n >= size)
            where = len(used)
            used.append(0)
        sequence[i], offset[i] = where, used[where]
        used[where] += size
        if room > size:
            rooms.setdefault(room - size, []).append(where)
            open_rooms |= 1 << (room - size)
    ends = np.array(lengths)
    return sequence, offset, ends[np.searchsorted(ends, np.array(used, np.int64))]


def pack_documents(docs: DataFrame, size: str, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Where each piece of each document goes: ``doc_id, piece, start, size, sequence, length,
    position``.

    ``size`` is an SQL expression for a document's length in positions, with its end mark. Longer
    documents than the longest permitted length are cut into pieces of that length, ``start``
    being a piece's first position in its document. Documents of size 0 or null are left out, as
    they take no position. Rows that repeat are packed as often as they occur. An empty table gives
    no rows. Other columns are ignored.
    """
    lengths = tuple(sorted(lengths))
    longest = lengths[-1]
    sizes = docs.select("doc_id", F.expr(size).cast("bigint").alias("_size")).where("_size > 0")
    pieces = sizes.select("doc_id", "_size", F.explode(F.expr(f"sequence(0, (_size - 1) div {longest})")).alias("piece"))
    pieces = pieces.select("doc_id", "piece", (F.col("piece") * longest).alias("start"),
                           F.least(F.lit(longest), F.col("_size") - F.col("piece") * longest).alias("size"))
    pieces = stored(pieces.withColumn("deal", F.rand(29)), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    pieces = pieces.withColumn("group", F.floor(F.col("deal") * groups))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        tried = [best_fit(table["size"].to_pylist(), usual, lengths) for usual in lengths]
        sequence, offset, length = min(tried, key=lambda t: (t[2] + SEQUENCE_COST).sum())
        group = table["group"][0].as_py()
        return pa.table({"doc_id": table["doc_id"], "piece": table["piece"], "start": table["start"],
                         "size": table["size"], "sequence": pa.array(sequence + (group << 32)),
                         "length": pa.array(length[sequence]), "position": pa.array(offset)})

    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return pieces.drop("deal").groupBy("group").applyInArrow(
        pack, f"doc_id {kind}, piece bigint, start bigint, size bigint, sequence bigint, length bigint, position bigint")
