"""Language identification with sparse multinomial logistic regression.

The features are TF-IDF weights of character n-grams, hashed to a fixed number of slots; document
frequencies come from all documents. Follow-the-regularised-leader with an elastic-net penalty
trains one weight per slot and language and leaves most of them at zero. A temperature, fitted on
labelled texts that training has not seen, makes the winning probability an honest score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from clickvane.llm.byte_grams import grams, held_out, joined, label_sample, slots, text_sums
from clickvane.llm.common import lists, map_arrow

ORDERS = (1, 2, 3)
SLOT_BITS = 15
MOST_LABELS = 6_000  # texts to learn from, one in five of them for the temperature
LEAST_LABELS = 100  # of each language, where there are so many, even if that makes more in all
UNKNOWN = "und"


def identify_language(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs`` (``doc_id``, ``text``,
    ``lang``).

    Labels are the non-null ``lang`` of rows that are not held out; a prediction uses the text
    alone. Null texts and those without a letter are ``und`` with score 0, and so is every text if
    there is nothing to learn from. Repeated rows get equal predictions. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", "lang")
    sample = _sample(docs.where("lang IS NOT NULL AND text IS NOT NULL"))
    # Only the chosen texts' n-gram counts come to the driver, at most 2 ** SLOT_BITS each.
    learnt = _counts(sample).toArrow()
    letters = F.col("text").isNotNull() & F.col("text").rlike(r"\p{L}")
    rows = docs.select("doc_id", "text", letters.alias("letters"), held_out().alias("held_out"))
    names = sorted(set(learnt["lang"].to_pylist()))
    if not names:
        return rows.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rarity = _rarity(docs)
    features = [(s, rarity[s] * c / c.sum()) for s, c in
                ((np.array(r["slots"]), np.array(r["counts"], float)) for r in learnt.select(["slots", "counts"]).to_pylist())]
    classes = np.searchsorted(names, learnt["lang"].to_pylist())
    tuning = np.arange(len(features)) % 5 == 0
    weights = train(features, classes, np.flatnonzero(~tuning), len(names))
    scores = np.array([x @ weights[s] for s, x in features])
    weights = weights / temperature(scores[tuning], classes[tuning])
    return _predict(rows, rarity[:, None] * weights, names)


def _sample(labelled: DataFrame) -> DataFrame:
    """Texts to learn from: a sample of all, and more of the languages that are rare in it."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = labelled.where("doc_id IS NOT NULL").where(~held_out()).select("doc_id", "lang")
    few = ids.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= LEAST_LABELS).drop("rank")
    few = labelled.join(F.broadcast(few), ["doc_id", "lang"], "left_semi").select("doc_id", "text", "lang")
    return label_sample(labelled, MOST_LABELS, "text", "lang").union(few).distinct()


def _slots(data: np.ndarray):
    """For each n-gram order, the slot of the n-gram that ends at each byte."""
    return [slots(grams(data, n), SLOT_BITS, n) for n in ORDERS]


def _counts(texts: DataFrame) -> DataFrame:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for _, data, edges in joined(batch["text"].to_pylist(), max(ORDERS) - 1, characters=True):
            codes = np.stack(_slots(data), 1)
            found += [np.unique(codes[a:b], return_counts=True) for a, b in zip(edges[::2], edges[1::2])]
        return pa.record_batch([batch["lang"], lists([f[0] for f in found], pa.int64()),
                                lists([f[1] for f in found], pa.int64())], ["lang", "slots", "counts"])

    return map_arrow(texts.select("text", "lang").where("text <> ''"), run,
                     "lang string, slots array<bigint>, counts array<bigint>")


def _rarity(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of every slot over all documents."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        within = np.zeros(1 << SLOT_BITS, np.int64)
        for _, data, edges in joined(batch["text"].to_pylist(), max(ORDERS) - 1, characters=True):
            codes = np.stack(_slots(data), 1)
            for a, b in zip(edges[::2], edges[1::2]):
                seen = np.zeros(1 << SLOT_BITS, bool)
                seen[codes[a:b]] = True
                within += seen
        slot = np.flatnonzero(within)
        return pa.record_batch([pa.array(slot), pa.array(within[slot])], ["slot", "docs"])

    found = map_arrow(docs.select("text"), run, "slot bigint, docs bigint").groupBy("slot").agg(F.sum("docs").alias("docs"))
    found, out = found.toArrow(), np.zeros(1 << SLOT_BITS)
    out[found["slot"].to_numpy()] = found["docs"].to_numpy()
    return np.log((1 + docs.count()) / (1 + out)) + 1


def train(features: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, rows: np.ndarray, n: int,
          rate: float = 2.0, lasso: float = 1e-3, ridge: float = 1e-3, passes: int = 3) -> np.ndarray:
    """Follow-the-regularised-leader: per-coordinate steps, weights in closed form with both
    penalties. Returns ``(slots, classes)`` weights."""
    pull, squares = np.zeros((1 << SLOT_BITS, n)), np.zeros((1 << SLOT_BITS, n))

    def current(slot):
        z = pull[slot]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - lasso, 0)
        return -shrunk / ((1 + np.sqrt(squares[slot])) / rate + ridge)

    rng = np.random.default_rng(7)
    for _ in range(passes):
        for i in rng.permutation(rows):
            slot, x = features[i]
            w = current(slot)
            p = _softmax(x @ w)
            p[classes[i]] -= 1
            slope = x[:, None] * p
            grown = squares[slot] + slope ** 2
            pull[slot] += slope - (np.sqrt(grown) - np.sqrt(squares[slot])) / rate * w
            squares[slot] = grown
    return current(slice(None))


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def temperature(scores: np.ndarray, classes: np.ndarray) -> float:
    """The divisor of the scores under which the true classes are likeliest; 1 without any."""
    if not len(scores):
        return 1.0
    def loss(t):
        return -np.log(np.maximum(_softmax(scores / t)[np.arange(len(classes)), classes], 1e-12)).mean()
    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def _predict(rows: DataFrame, weights: np.ndarray, names: list[str]) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(weights)  # slots x languages

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        best, score = [], []
        letters = batch["letters"].to_numpy(zero_copy_only=False)
        for first, data, edges in joined(batch["text"].to_pylist(), max(ORDERS) - 1, characters=True):
            values = sum(shared.value[s] for s in _slots(data))
            sizes = np.maximum(1, edges[1::2] - edges[::2]) * len(ORDERS)
            p = _softmax(text_sums(values, edges) / sizes[:, None])
            known = letters[first:first + len(p)]
            best += [names[i] if k else UNKNOWN for i, k in zip(p.argmax(1), known)]
            score.append(np.where(known, p.max(1), 0))
        return pa.record_batch([batch["doc_id"], batch["held_out"], pa.array(best), pa.array(np.concatenate(score))],
                               ["doc_id", "held_out", "lang_pred", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_arrow(rows, run, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
