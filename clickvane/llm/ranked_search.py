"""Ranked lexical search with per-term geometric blocking.

A batch of queries is ranked against every document, exactly:

1. One pass counts the queries' terms in each document. From these counts each document gets one
   integer impact per term, which does not depend on the query.
2. Documents are indexed in shards of bounded size. Within a shard, the posting list of a term is
   cut into blocks of documents that resemble each other, and each block keeps a summary: per term
   the largest impact of its documents.
3. A query opens its posting lists, the strongest first. What a block's summary allows its documents
   to score is an upper bound: a block is skipped only if that is below the score that the query's best
   documents have reached so far. All other documents of the list are scored in full.

Shards keep only each query's best documents, so what meets at the end does not grow with the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from clickvane.llm.common import lists, map_arrow
from clickvane.session import ship_package, stored

MOST_TERMS = 20_000  # queries are taken in batches of about this many distinct terms
SHARD_CELLS = 1 << 23  # documents times terms that are in memory at once
BLOCK = 16  # documents in a block, on average
# Terms are runs of letters, digits and characters beyond ASCII; only A-Z are folded.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """All terms of a text, repeats included."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best of ``docs`` (``doc_id`` integer, ``text``)
    for each row of ``queries`` (``item_id``, ``text``).

    A document scores for each distinct term of the query by the term's rarity, its frequency in the
    document and the document's length. Only scores above 0 count; equal scores rank by ascending
    doc_id. Null and empty texts match nothing, nor do queries without terms. Each row of ``docs`` is a
    document, also where ids or texts repeat. Rows of ``queries`` that are equal count once;
    different texts under one item_id are ranked apart. Other columns are ignored.
    """
    out = None
    for batch in _batches(queries):
        found = _search(docs, batch, k)
        names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(batch)],
                                                  f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        found = found.join(names, "query").select("item_id", "rank", "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    if out is None:
        return queries.where("false").selectExpr("item_id", "0 AS rank", "0L AS doc_id", "0L AS score")
    return out


def _batches(queries: DataFrame) -> Iterator[list[tuple[object, set[bytes]]]]:
    """The queries as sets of terms, in batches of bounded size."""
    batch, known = [], set()
    for row in queries.select("item_id", "text").distinct().toLocalIterator():
        if asked := set(terms(row["text"])):
            batch.append((row["item_id"], asked))
            known |= asked
        if len(known) >= MOST_TERMS:
            yield batch
            batch, known = [], set()
    if batch:
        yield batch


def _search(docs: DataFrame, batch: list[tuple[object, set[bytes]]], k: int) -> DataFrame:
    place = {term: i for i, term in enumerate(sorted(set().union(*(asked for _, asked in batch))))}
    asked = [np.array(sorted(map(place.__getitem__, words)), np.int32) for _, words in batch]
    counts = stored(_counted(docs, place), "term-counts")
    sums = counts.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    holding = np.zeros(len(place), np.int64)
    rows = counts.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # one per term asked for
    holding[rows["term"].to_numpy()] = rows["count"].to_numpy()
    n = sums["documents"]
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    size = max(1, SHARD_CELLS // len(place))
    total = sums["terms"] or 1

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        related = _related(asked, len(place))
        for ids, impacts in _shards(rows, size, weights, n, total):
            shard = Shard(ids, impacts, related)
            best = [shard.search(query, *found, k) for query, found in zip(asked, best)]
        sizes = [len(ids) for ids, _ in best]
        yield pa.record_batch([np.repeat(np.arange(len(best), dtype=np.int32), sizes), *map(np.concatenate, zip(*best))],
                              ["query", "doc_id", "score"])

    ship_package(docs.sparkSession)
    found = counts.mapInArrow(run, "query int, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _counted(docs: DataFrame, place: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, times`` of every document with a term: how many it has, and how often it has
    those that queries ask for."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, held = [], []
        for text in batch["text"].to_pylist():
            words = terms(text)
            sizes.append(len(words))
            held.append(np.unique(np.array([place[w] for w in words if w in place], np.int32), return_counts=True))
        out = pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), lists([t for t, _ in held], pa.int32()),
                               lists([c for _, c in held], pa.int64())], ["doc_id", "n", "terms", "times"])
        return out.filter(pa.array(np.array(sizes) > 0))

    return map_arrow(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), run,
                     "doc_id bigint, n bigint, terms array<int>, times array<bigint>")


def _related(asked: list[np.ndarray], size: int) -> list[np.ndarray]:
    """For each term, those that any query asks for together with it, in order."""
    together: list[list[np.ndarray]] = [[] for _ in range(size)]
    for query in asked:
        for term in query:
            together[term].append(query)
    return [np.unique(np.concatenate(queries)) for queries in together]


def _shards(rows: Iterator[pa.RecordBatch], size: int, weights: np.ndarray, n: int,
            total: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and impacts (documents by terms) of at most ``size`` documents at a time."""
    for batch in rows:
        for start in range(0, batch.num_rows, size):
            part = batch.slice(start, size)
            held = part["terms"].value_lengths().to_numpy()
            term, times = part["terms"].flatten().to_numpy(), part["times"].flatten().to_numpy()
            length = np.repeat(10 + 90 * part["n"].to_numpy() * n // total, held)
            impacts = np.zeros((part.num_rows, len(weights)), np.int64)
            impacts[np.repeat(np.arange(part.num_rows), held), term] = (
                weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length)))
            yield part["doc_id"].to_numpy(zero_copy_only=False), impacts


class Shard:
    """Some documents with their posting lists, which are cut into blocks when first opened."""

    def __init__(self, ids: np.ndarray, impacts: np.ndarray, related: list[np.ndarray]):
        self.ids, self.impacts, self.related = ids, impacts, related
        self.highest = impacts.max(axis=0)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents of a posting list, the block of each, and the blocks' summaries over the
        terms related to this one."""
        if term not in self.lists:
            docs = np.flatnonzero(self.impacts[:, term])
            rows = self.impacts[np.ix_(docs, self.related[term])]
            unit = rows.astype(np.float32)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            block = (unit @ unit[::BLOCK].T).argmax(axis=1)
            order = np.argsort(block, kind="stable")
            first = np.flatnonzero(np.diff(block[order], prepend=-1))
            number = np.repeat(np.arange(len(first)), np.diff(first, append=len(docs)))
            self.lists[term] = docs[order], number, np.maximum.reduceat(rows[order], first)
        return self.lists[term]

    def search(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` of the documents found before (``ids``, ``scores``) and those of this shard."""
        query = query[np.argsort(-self.highest[query], kind="stable")]
        reach = np.cumsum(self.highest[query][::-1])[::-1]
        needed = scores[-1] if len(scores) == k else 1
        done = np.zeros(len(self.ids), bool)
        for i, term in enumerate(query):
            # Documents of the lists before are scored or ruled out: only terms from here on can count.
            if reach[i] < needed:
                break
            docs, block, summaries = self.blocks(term)
            bounds = summaries[:, np.searchsorted(self.related[term], query[i:])].sum(axis=1)
            docs = docs[(bounds >= needed)[block]]
            docs = docs[~done[docs]]
            if not len(docs):
                continue
            done[docs] = True
            found = self.impacts[np.ix_(docs, query)].sum(axis=1)
            docs, found = docs[found >= needed], found[found >= needed]
            ids, scores = np.concatenate([ids, self.ids[docs]]), np.concatenate([scores, found])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            needed = scores[-1] if len(scores) == k else 1
        return ids, scores
