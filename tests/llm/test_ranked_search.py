"""Ranked search against scoring every document, on texts made up here."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from clickvane.llm import ranked_search as module
from clickvane.llm.ranked_search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, queries, k):
    held = [(i, Counter(_terms(text))) for i, text in docs]
    held = [(i, c) for i, c in held if c]
    n, total = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in dict.fromkeys(queries):
        scores = []
        for i, c in held:
            m = 10 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(_terms(text)) if c[t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("cells,most_terms", [(1 << 23, 20_000), (4_000, 60)])
def test_same_ranks_as_scoring_everything(spark, monkeypatch, cells, most_terms):
    """The second case forces many shards and several batches of queries."""
    monkeypatch.setattr(module, "SHARD_CELLS", cells)
    monkeypatch.setattr(module, "MOST_TERMS", most_terms)
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(120)] + ["Éa", "STRASSE", "x-y", "中文"]
    odds = 1 / np.arange(1, len(words) + 1)
    text = lambda size: " ".join(rng.choice(words, size, p=odds / odds.sum()))
    docs = [(i, text(rng.integers(1, 60))) for i in range(400)]
    docs += [(400 + i, docs[7][1]) for i in range(30)] + [(500, None), (501, ""), (502, "?! \x0b"), (503, "w1 " * 30_000)]
    queries = [(i, text(12)) for i in range(12)] + [(12, None), (13, " . "), (14, "unknown"), (15, docs[7][1]), (15, docs[7][1])]
    found = ranked_search(spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, score int").repartition(3),
                          spark.createDataFrame([(*q, 1) for q in queries], "item_id bigint, text string, doc_id int"))
    assert sorted(map(tuple, found.collect()), key=str) == _expected(docs, queries, 10)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, item_id bigint, text string")
    some = spark.createDataFrame([(1, 1, "a b")], none.schema)
    for docs, queries in ((none, some), (some, none), (none, none)):
        assert ranked_search(docs, queries).collect() == []
