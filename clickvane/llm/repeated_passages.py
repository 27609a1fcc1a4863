"""Removal of passages that occur more than once in a corpus.

A window is ``width`` consecutive words. Its anchor is the smallest hash of the short word groups
inside it, the first one of equals. Neighbouring windows mostly share their anchor; such a run of about
fourteen windows is one row, with one hash for all the words that they cover.

Equal windows have the same anchor, each in a run of its own. So a run whose anchor occurs once in
the corpus has no repeated window, and in a run whose words all occur again, every window is repeated.
What remains are the runs at the ends of repeated passages: only their windows are counted one by one.
The rows therefore grow with the runs, not with the words, however much of a corpus is repeated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from clickvane.llm.common import bit_filter, in_filter, map_arrow
from clickvane.llm.wordhash import hashed_words, mix, sliding, span_hashes, window_hashes
from clickvane.session import stored

ANCHOR_WORDS = 8
TEXTS_AT_ONCE = 2000  # keeps a Python worker small


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``docs`` (``doc_id``, ``text``).

    A word goes when a window that covers it also starts anywhere else, in the same document or
    another one; all copies of a passage go. Windows are judged on the input, not on what is left.
    Kept words are joined by one space. Null and empty texts, and texts of fewer than ``width``
    words, lose nothing. A repeated row is one more place where its windows start. Other columns
    are ignored.
    """
    docs = docs.select("doc_id", "text", F.crc32("text").alias("text_key"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text_key"))
    starts = stored(_repeated_runs(docs, width).groupBy("key")
                    .agg(F.collect_list(F.struct("at", "n")).alias("runs")), "repeated-windows")
    # Texts without a repeated window need no join: they are finished where they are read.
    touched = bit_filter(starts.select("key"))
    some = _held(docs, touched).join(starts, "key", "left").select("doc_id", "text", "runs")
    rest = _held(docs, touched, False).select("doc_id", "text", F.lit(None).cast(starts.schema["runs"].dataType).alias("runs"))
    return _cut(some, width).unionByName(_cut(rest, width))


def _held(rows: DataFrame, keys: np.ndarray, held: bool = True, column: str = "key") -> DataFrame:
    """The rows whose key the bitmap may hold, or the others."""
    return map_arrow(rows, lambda b: b.filter(pa.array(in_filter(keys, b[column].to_numpy()) == held)),
                     rows.schema.simpleString()[len("struct<"):-1])


def _repeated_runs(docs: DataFrame, width: int) -> DataFrame:
    """``key, at, n``: ``n`` windows from word ``at`` on that also start somewhere else."""
    runs = stored(_runs(docs, width), "runs")
    anchors = runs.groupBy("anchor").count().where("count > 1").select("anchor")
    runs = stored(_held(runs, bit_filter(anchors), column="anchor"), "anchored-runs")
    same = ["anchor", "words", "n"]
    distinct = stored(runs.groupBy(*same).agg(F.count("*").alias("times"), F.min(F.struct("key", "at")).alias("first")),
                      "distinct-runs")
    whole = runs.join(distinct.where("times > 1").select(*same), same).select("key", "at", "n")

    # Runs with the same anchor but other words may still share some windows. One of each is enough.
    mixed = distinct.groupBy("anchor").count().where("count > 1").select("anchor")
    mixed = stored(distinct.join(mixed, "anchor").groupBy("first.key").agg(
        F.collect_list(F.struct("first.at", "n", (F.col("times") == 1).alias("once"))).alias("runs")), "mixed-runs")
    texts = _held(docs.select("key", "text"), bit_filter(mixed.select("key")))
    windows = stored(_windows(texts.join(mixed, "key"), width), "windows")
    repeated = windows.groupBy("hash", "check").count().where("count > 1").select("hash", "check")
    parts = windows.where("once").join(repeated, ["hash", "check"]).select("key", "at", F.lit(1).alias("n"))
    return whole.unionByName(parts)


def _runs(docs: DataFrame, width: int) -> DataFrame:
    """``key, at, n, anchor, words`` for every run of windows with one anchor; ``at`` is its first word
    and ``words`` the hash of all words in it."""
    span = min(ANCHOR_WORDS, width)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        keys, out = batch["key"].to_numpy(), []
        for chunk in hashed_words(batch["text"].to_pylist()):
            if len(chunk.hashes) < width:
                continue
            text_of = np.repeat(np.arange(len(chunk.bounds) - 1), np.diff(chunk.bounds))
            groups = window_hashes(chunk.hashes, span)
            anchors = sliding(groups, width - span + 1)
            last = len(anchors) - 1
            # A run ends with its text, with the anchor's value, or when the anchor is the window's first group.
            ends = (anchors[1:] != anchors[:-1]) | (groups[:last] == anchors[:-1]) | (text_of[1:last + 1] != text_of[:last])
            # Windows that reach into the next text are in no run.
            whole = text_of[width - 1:] == text_of[:last + 1]
            ends |= whole[1:] != whole[:-1]
            start = np.flatnonzero(np.concatenate([[True], ends]))
            n = np.diff(start, append=last + 1)
            start, n = start[whole[start]], n[whole[start]]
            text = text_of[start]
            out.append((keys[chunk.first + text], (start - chunk.bounds[text]).astype(np.int32), n.astype(np.int32),
                        anchors[start].view(np.int64),
                        span_hashes(chunk.hashes, start, start + n + width - 1).view(np.int64)))
        if not out:
            return None
        return pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out)], ["key", "at", "n", "anchor", "words"])

    return map_arrow(docs.select("key", "text"), run, "key bigint, at int, n int, anchor bigint, words bigint",
                     TEXTS_AT_ONCE)


def _windows(docs: DataFrame, width: int) -> DataFrame:
    """``key, at, once, hash, check`` of each window in the ``runs`` of texts (``key, text, runs``)."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        keys, out = batch["key"].to_numpy(), []
        text_of, runs = pc.list_parent_indices(batch["runs"]).to_numpy(), pc.list_flatten(batch["runs"])
        at, n, once = (runs.field(i).to_numpy(zero_copy_only=False) for i in range(3))
        for chunk in hashed_words(batch["text"].to_pylist()):
            a, b = np.searchsorted(text_of, [chunk.first, chunk.first + len(chunk.bounds) - 1])
            if a == b:
                continue
            each = np.repeat(np.arange(a, b), n[a:b])
            first = np.cumsum(n[a:b]) - n[a:b]
            start = at[each] + np.arange(len(each)) - first[each - a]
            place = chunk.bounds[text_of[each] - chunk.first] + start
            out.append((keys[text_of[each]], start.astype(np.int32), once[each],
                        window_hashes(chunk.hashes, width)[place].view(np.int64),
                        window_hashes(mix(chunk.hashes), width)[place].view(np.int64)))
        if not out:
            return None
        return pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out)], ["key", "at", "once", "hash", "check"])

    return map_arrow(docs.select("key", "text", "runs"), run,
                     "key bigint, at int, once boolean, hash bigint, check bigint", TEXTS_AT_ONCE)


def _cut(docs: DataFrame, width: int) -> DataFrame:
    """Texts (``doc_id, text, runs``) without the words that the windows of their ``runs`` cover."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        total, removed, kept = [], [], []
        for text, runs in zip(batch["text"].to_pylist(), batch["runs"]):
            words = text.encode("utf-8").split() if text else []
            total.append(len(words))
            if runs.is_valid:
                edges = np.zeros(len(words) + 1, np.int64)
                at, n = (runs.values.field(i).to_numpy() for i in range(2))
                np.add.at(edges, at, 1)
                np.subtract.at(edges, at + n + width - 1, 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode("utf-8"))
        return pa.record_batch([batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs, run, f"doc_id {kind}, n_words bigint, n_removed bigint, kept_text string",
                     TEXTS_AT_ONCE)
