"""Exact de-duplication through content-defined chunks.

Each text is cut where its own content says so, which gives copies of a long passage the same
chunks wherever they stand. A chunk is known by its SHA-256 digest, and a text by its recipe: the
ordered list of its chunk digests. The chunks' contents move through one shuffle, in which Spark
compares whole contents: it verifies that no digest stands for two contents, and should one ever
do, its chunks get different identifiers. Everything after that compares recipes and never moves
a document again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickvane.llm.common import map_arrow
from clickvane.session import stored

# A chunk ends where the rolling hash of its last 32 bytes has all mask bits zero: every 4 KB on
# average, but never before 1 KB or after 64 KB.
_MASK = np.uint64((1 << 12) - 1 << 40)
_LEAST, _MOST, _REACH = 1 << 10, 1 << 16, 32
_GEAR = np.frombuffer(b"".join(hashlib.sha256(bytes([i])).digest()[:8] for i in range(256)), np.uint64)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end; an empty text is one empty chunk."""
    if len(data) <= _LEAST:
        return [len(data)]
    rolling = _GEAR[np.frombuffer(data, np.uint8)]
    reach = 1
    while reach < _REACH:  # doubling: each value takes in as many bytes again
        rolling[reach:] = rolling[reach:] + (rolling[:-reach] << np.uint64(reach))
        reach *= 2
    ends, last = [], 0
    for end in [*(np.flatnonzero((rolling & _MASK) == 0) + 1).tolist(), len(data)]:
        while end - last > _MOST:
            last += _MOST
            ends.append(last)
        if end - last >= _LEAST or end == len(data) > last:
            ends.append(end)
            last = end
    return ends


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when identical byte for byte; null counts as empty. The largest doc_id of
    equal texts stays. A repeated row counts in ``group_size``, and both its copies carry the same
    ``kept``; of a group whose doc_ids are all null nothing is kept. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    collisions = stored(_contents(docs).groupBy("digest", "content").count().groupBy("digest")
                        .agg(F.count("*").alias("contents")).where("contents > 1").select("digest"),
                        "digest-collisions")
    split = {bytes(r["digest"]) for r in collisions.toLocalIterator()}  # empty unless SHA-256 breaks
    recipes = stored(_recipes(docs, split), "recipes")
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"),
                                           F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256")


def _contents(docs: DataFrame) -> DataFrame:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        chunks = [c for text in batch["text"].to_pylist() for c in _chunks(text)]
        return pa.record_batch([pa.array([hashlib.sha256(c).digest() for c in chunks], pa.binary()),
                                pa.array(chunks, pa.binary())], ["digest", "content"])

    return map_arrow(docs.select("text"), run, "digest binary, content binary")


def _chunks(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8")
    ends = chunk_ends(data)
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def _recipes(docs: DataFrame, split: set[bytes]) -> DataFrame:
    """Each text's recipe: its chunk identifiers, joined in order. An identifier is the digest; for a
    digest in ``split``, which stands for several contents, length and content follow it."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        recipes, whole = [], []
        for text in batch["text"].to_pylist():
            parts = _chunks(text)
            digests = [hashlib.sha256(c).digest() for c in parts]
            recipes.append(b"".join(d + len(c).to_bytes(4) + c if d in split else d
                                    for c, d in zip(parts, digests)))
            whole.append(digests[0].hex() if len(parts) == 1 else hashlib.sha256(b"".join(parts)).hexdigest())
        return pa.record_batch([batch["doc_id"], pa.array(recipes, pa.binary()), pa.array(whole)],
                               ["doc_id", "recipe", "text_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs, run, f"doc_id {kind}, recipe binary, text_sha256 string")
