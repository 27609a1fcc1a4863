"""Quality scores by co-training.

Two classifiers see a document differently: one its text, as frequencies of hashed bytes and
byte pairs, the other its metadata: source, language and length. Each starts from the labelled documents.
In every round, each labels those of all unlabelled documents that it is most sure of, for the other
to learn from. Only sums of fixed size over these documents are brought together: a histogram of
log-odds, to find the surest, and the slopes of their loss. In the end both are calibrated on labelled documents that neither has learnt from, and
their combined log-odds score all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickvane.llm.byte_grams import grams, held_out, joined, label_sample, slots, text_sums
from clickvane.llm.common import map_arrow
from clickvane.llm.toxicity import fit_curve

TEXT_BITS = 10
META_BITS = 8
MOST_LABELS = 6_000  # labelled documents to learn from, one in five of them for calibration
ROUNDS = 3
STEPS = 2  # of the weights in each round
NEW_WEIGHT = 1 / 8  # of what one round labels, against all labelled documents together
THRESHOLD = 0.5


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, text_score, meta_score, score, kept`` for every row of ``docs``
    (``doc_id, text, source, lang``).

    ``labels`` (``doc_id``, ``quality`` 0 or 1) is learnt from only where ``held_out`` is false; null
    labels are ignored. Scores are probabilities of quality 1, and ``kept`` means 0.5 or more. Null
    texts count as empty, and null metadata are values of their own. Where too
    few documents of both classes are labelled every score is 1. Repeated rows get equal scores. Other columns are ignored.
    """
    meta = [F.pmod(F.xxhash64(F.lit(c), c, F.col(c).isNull()), F.lit(1 << META_BITS)).cast("int")
            for c in ("source", "lang")]
    size = F.floor(F.log2(F.length(F.coalesce("text", F.lit(""))) + 1)).cast("int")
    docs = docs.select("doc_id", "text", F.array(*meta, F.lit(1 << META_BITS) + size).alias("meta"),
                       held_out().alias("held_out"))
    known = label_sample(labels.where("quality IN (0, 1)"), MOST_LABELS, "quality").toArrow()
    truth = dict(zip(known["doc_id"].to_pylist(), known["quality"].to_pylist()))
    ids = np.array(sorted(truth))
    sample = _features(docs, ids).toArrow()
    known = np.array([truth[i] for i in sample["doc_id"].to_pylist()])
    if len(set(known[::5])) < 2 or len(set(np.delete(known, np.s_[::5]))) < 2:
        one = [F.lit(1.0).alias(c) for c in ("text_score", "meta_score", "score")]
        return docs.select("doc_id", "held_out", *one, F.lit(True).alias("kept"))
    views = [_rows(sample["text"]), _one_hot(sample["meta"].to_pylist())]
    return _scored(docs, *co_train(views, known, docs.where("NOT held_out"), ids))


def _one_hot(slots_of: list[list[int]]) -> np.ndarray:
    out = np.zeros((len(slots_of), (1 << META_BITS) + 64), np.float32)
    if slots_of:
        np.put_along_axis(out, np.array(slots_of), 1, 1)
    return out


def _rows(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def co_train(views: list[np.ndarray], known: np.ndarray, docs: DataFrame, ids: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Weights of both views, and how the curve combines their log-odds. ``views`` and ``known`` are
    the features and labels of the documents in ``ids``; all others of ``docs`` are unlabelled."""
    tuning = np.arange(len(known)) % 5 == 0
    rows, labels = [v[~tuning] for v in views], known[~tuning]
    weights = [fit(v, labels) for v in rows]
    rounds: list[tuple] = []
    for turn in range(1, ROUNDS + 1):
        counts = _sums(docs, ids, rounds, weights, _histogram)
        rounds.append((weights, [_cuts(c, labels.mean()) for c in counts]))
        for _ in range(STEPS):
            sums = _sums(docs, ids, rounds, weights, _slopes)
            scales = [min(1.0, turn * NEW_WEIGHT * len(labels) / max(1.0, s[-1])) for s in sums]
            weights = [fit(v, labels, start=w, slope=k * s[:-1], mass=k * s[-1])
                       for v, w, s, k in zip(rows, weights, sums, scales)]
    odds = np.stack([v[tuning] @ w[:-1] + w[-1] for v, w in zip(views, weights)], 1)
    curves = np.array([fit_curve(o, known[tuning]) for o in odds.T])
    both = fit(odds * curves[:, 0] + curves[:, 1], known[tuning], 0.01)
    return weights, np.concatenate([curves.ravel(), both])


def fit(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 15, start: np.ndarray | None = None,
        slope: np.ndarray | float = 0.0, mass: float = 0.0) -> np.ndarray:
    """Logistic regression by Newton's method; the intercept comes last.

    Further documents that weigh ``mass`` together take part by the ``slope`` of their loss at
    ``start``, and are taken to bend it as ``rows`` do on average.
    """
    x = np.concatenate([rows, np.ones((len(rows), 1), rows.dtype)], 1).astype(np.float64)
    start = np.zeros(x.shape[1]) if start is None else start
    w, pull = start, np.full(x.shape[1], ridge)

    def chances(w):
        return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))

    def bend(p):
        return (x * (p * (1 - p))[:, None]).T @ x

    more = mass / len(x) * bend(chances(start))
    for _ in range(steps):
        p = chances(w)
        step = np.linalg.solve(bend(p) + more + np.diag(pull), x.T @ (p - labels) + pull * w + slope + more @ (w - start))
        w = w - step
        if np.abs(step).max() < 1e-4:
            break
    return w


_BINS = 6_001  # of log-odds from -30 to 30


def _odds(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return rows @ weights[:-1] + weights[-1]


def _bins(odds: np.ndarray) -> np.ndarray:
    return np.rint((np.clip(odds, -30, 30) + 30) * 100).astype(np.int64)


def _cuts(counts: np.ndarray, share: float) -> tuple[int, int]:
    """The bins up to and from which documents are labelled 0 and 1: the surest tenth, in the
    proportion of the labels, if the odds are clear."""
    n = counts.sum() / 10
    low = np.searchsorted(np.cumsum(counts), n * (1 - share))
    high = _BINS - 1 - np.searchsorted(np.cumsum(counts[::-1]), n * share)
    return min(int(low), int(_bins(-1.0)) - 1), max(int(high), int(_bins(1.0)) + 1)


def _given(views: list[np.ndarray], rounds: list[tuple]) -> np.ndarray:
    """The labels that each view has got from the other in all ``rounds``; -1 for none."""
    given = np.full((2, len(views[0])), -1)
    for weights, cuts in rounds:
        for me, other in ((0, 1), (1, 0)):
            at, free = _bins(_odds(views[me], weights[me])), given[other] < 0
            given[other][free & (at <= cuts[me][0])] = 0
            given[other][free & (at >= cuts[me][1])] = 1
    return given


def _histogram(rows: np.ndarray, weights: np.ndarray, own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many documents without a label for the other view have which log-odds."""
    return np.bincount(_bins(_odds(rows, weights)[others < 0]), minlength=_BINS)


def _slopes(rows: np.ndarray, weights: np.ndarray, own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The slope of the loss over the documents labelled for this view, and their number."""
    rows, own = rows[own >= 0], own[own >= 0]
    off = 1 / (1 + np.exp(-np.clip(_odds(rows, weights), -30, 30))) - own
    return np.concatenate([off @ rows, [off.sum(), len(own)]])


def _sums(docs: DataFrame, ids: np.ndarray, rounds: list[tuple], weights: list[np.ndarray], measure) -> list[np.ndarray]:
    """For each view, the sum of ``measure`` over all of ``docs`` but those in ``ids``."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch = batch.filter(pa.array(~np.isin(batch["doc_id"].to_numpy(zero_copy_only=False), ids)))
        meta, sums, first = _one_hot(batch["meta"].to_pylist()), [0, 0], 0
        for text in _text_rows(batch["text"].to_pylist()):
            views = [text, meta[first:first + len(text)]]
            given = _given(views, rounds)
            sums = [s + measure(views[v], weights[v], given[v], given[1 - v]) for v, s in enumerate(sums)]
            first += len(text)
        slot = [np.flatnonzero(s) for s in map(np.atleast_1d, sums)]
        values = np.concatenate([np.atleast_1d(s)[at] for s, at in zip(sums, slot)]).astype(float)
        return pa.record_batch([pa.array(np.repeat([0, 1], [len(at) for at in slot])), pa.array(np.concatenate(slot)),
                                pa.array(values)], ["view", "slot", "value"])

    found = map_arrow(docs.select("doc_id", "text", "meta"), run, "view bigint, slot bigint, value double")
    found = found.groupBy("view", "slot").agg(F.sum("value").alias("value")).toArrow()
    view, slot, value = (found[c].to_numpy() for c in ("view", "slot", "value"))
    sizes = [_BINS if measure is _histogram else len(w) + 1 for w in weights]
    return [np.bincount(slot[view == v], value[view == v], n) for v, n in enumerate(sizes)]


def _text_values(texts: list[str | None]):
    """Per chunk: where its texts lie, and the slots of the bytes and pairs that end at each byte."""
    for _, data, edges in joined(texts, 2, fold=False):
        yield edges, [slots(grams(data, n), TEXT_BITS, n) for n in (1, 2)]


def _text_rows(texts: list[str | None]):
    """Per chunk: the text frequencies, a row for each text."""
    for edges, codes in _text_values(texts):
        sizes = edges[1::2] - edges[::2]
        of = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(of)) + np.repeat(edges[::2] - np.cumsum(sizes) + sizes, sizes)
        counts = sum(np.bincount((of << TEXT_BITS) + c[at], minlength=len(sizes) << TEXT_BITS) for c in codes)
        yield _SCALE * counts.reshape(-1, 1 << TEXT_BITS) / np.maximum(1, sizes)[:, None]


def _features(docs: DataFrame, ids: np.ndarray) -> DataFrame:
    """The text frequencies and metadata slots of the documents in ``ids``."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        batch = batch.filter(pa.array(np.isin(batch["doc_id"].to_numpy(zero_copy_only=False), ids)))
        found = [rows.ravel() for rows in _text_rows(batch["text"].to_pylist())]
        text = pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(found) if found else np.zeros(0)), 1 << TEXT_BITS)
        return pa.record_batch([batch["doc_id"], text.cast(pa.list_(pa.float64())), batch["meta"]],
                               ["doc_id", "text", "meta"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs.select("doc_id", "text", "meta"), run, f"doc_id {kind}, text array<double>, meta array<int>")


_SCALE = 10.0  # brings frequencies near 1, so that the ridge penalty fits them


def _scored(docs: DataFrame, weights: list[np.ndarray], curve: np.ndarray) -> DataFrame:
    text_weights, meta_weights = weights

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        odds = []
        for edges, codes in _text_values(batch["text"].to_pylist()):
            values = sum(text_weights[c] for c in codes)
            odds.append(_SCALE * text_sums(values, edges) / np.maximum(1, edges[1::2] - edges[::2]))
        text = (np.concatenate(odds) + text_weights[-1]) * curve[0] + curve[1]
        meta = _one_hot(batch["meta"].to_pylist()) @ meta_weights[:-1] + meta_weights[-1]
        meta = meta * curve[2] + curve[3]
        scores = [1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in (text, meta, text * curve[4] + meta * curve[5] + curve[6])]
        return pa.record_batch([batch["doc_id"], batch["held_out"], *map(pa.array, scores), pa.array(scores[2] >= THRESHOLD)],
                               ["doc_id", "held_out", "text_score", "meta_score", "score", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs, run, f"doc_id {kind}, held_out boolean, text_score double, meta_score double, "
                                "score double, kept boolean")
