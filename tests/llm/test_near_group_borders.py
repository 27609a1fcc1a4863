"""Near-duplicate groups with many documents just outside them, against comparing all pairs."""

import numpy as np

from clickvane.llm import ngram_jaccard
from clickvane.llm.ngram_jaccard import near_duplicates


def _group(rng, name: str) -> list[str]:
    """Made-up variants of one text: few to many changed words, from a small stock of changes that
    variants share, cut ends, and a phrase that other groups hold too."""
    base = [f"{name}{i}" for i in range(70)]
    changes = [(int(rng.integers(70)), f"{name}new{i}") for i in range(12)]
    out = []
    for _ in range(60):
        words = list(base)
        for i in rng.choice(len(changes), rng.integers(0, 5), replace=False):
            words[changes[i][0]] = changes[i][1]
        words = words[:70 - int(rng.integers(0, 12))]
        if rng.random() < 0.3:
            words += ["all", "groups", "know", "this", "phrase", "by", "heart"]
        out.append(" ".join(words))
    return out


def test_links_at_the_border_of_large_groups(spark):
    rng = np.random.default_rng(11)
    texts = [t for g in range(12) for t in _group(rng, f"g{g}x")]
    texts = [texts[i] for i in rng.permutation(len(texts))]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    component = list(range(len(texts)))
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) if 100 * len(x & y) >= 75 * len(x | y)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()} == dict(enumerate(component))
    assert 12 < len(set(component)) < len(texts) / 2


def test_shingles_are_counted_by_short_codes(spark):
    docs = spark.createDataFrame([(1, " ".join(f"word{i}" for i in range(100)))], "doc_id bigint, text string")
    codes = [r["shingle"] for r in ngram_jaccard._sampled_shingles(docs, 5).collect()]
    assert len(codes) > 10 and all(0 <= c < 2 ** 40 for c in codes)


def test_few_pairs_are_compared_in_a_large_group(spark, monkeypatch):
    """Made-up copies of one text, some with so many changed words that they only link with copies that have
    few. The first ones, which name the group, are among the most changed."""
    rng = np.random.default_rng(5)
    texts = []
    for changes in sorted(rng.integers(0, 5, 500), reverse=True):
        words = [f"word{i}" for i in range(150)]
        for i in rng.choice(150, changes, replace=False):
            words[i] = f"new{rng.integers(10 ** 9)}"
        texts.append(" ".join(words))
    compared = []
    overlaps = ngram_jaccard._overlaps

    def counted(pairs, parts):
        compared.append(pairs.count())
        return overlaps(pairs, parts)

    monkeypatch.setattr(ngram_jaccard, "_overlaps", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r["component_id"] for r in near_duplicates(docs).collect()} == {0}
    assert sum(compared) < 10 * len(texts)
