"""Toxicity scores from two class-conditional Kneser-Ney language models.

One model is learnt from texts marked toxic, the other from ordinary ones. Both predict each byte
from the four before it. Where a class has not seen an expression often enough, both back off to
the same Kneser-Ney continuation counts, which come from all documents; rare expressions therefore
say little about either class.

A text's evidence is twofold. Its worst passage has the largest difference between toxic and
ordinary log-likelihoods per byte over any few bytes, so that a long text cannot hide an insult.
Its whole content counts as the sum of clearly toxic log-ratios of longer n-grams, divided by its
length, so that expressions which each say little add up when they recur. These ratios compare how
many texts of either class hold an n-gram: a text that repeats itself counts once. A logistic
curve, fitted on labelled texts that the models have not seen, turns both into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from clickvane.llm.byte_grams import GramTable, grams, held_out, joined, label_sample, text_sums
from clickvane.llm.common import map_arrow
from clickvane.session import ship_package, stored

ORDER = 5
DISCOUNT = 0.75
PASSAGE_BYTES = 10
EXPRESSION_BYTES = 8
CLEAR = 2.0  # the least log-ratio of an expression that counts
MOST_LABELS = 20_000  # of each class; the models' only bound
THRESHOLD = 0.7


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) is learnt from only where ``held_out`` is false; null
    labels are ignored. Null and empty texts have no evidence and get the lowest score. Without
    labels of both classes every score is 0. Repeated rows get equal scores. Other columns are
    ignored.
    """
    docs = docs.select("doc_id", "text")
    known = [label_sample(labels.where(F.col("toxic") == c), MOST_LABELS).toArrow()["doc_id"].to_numpy()
             for c in (0, 1)]
    # Every fifth labelled text is kept from the models, to fit the curve on.
    learnt, tuning = [k[np.arange(len(k)) % 5 > 0] for k in known], [k[::5] for k in known]
    if not all(map(len, learnt)) or not all(map(len, tuning)):
        return docs.select("doc_id", held_out().alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    models = _ratios(_gram_counts(docs, learnt))
    evidence = stored(_evidence(docs, models, _expressions(docs, learnt)), "toxic-evidence")
    sample = evidence.where(F.col("doc_id").isin([int(i) for k in tuning for i in k[:2000]])).toArrow()
    found = np.stack([sample["passage"].to_numpy(), sample["whole"].to_numpy()], 1)
    a, b, c = fit_curve(found, np.isin(sample["doc_id"].to_numpy(), tuning[1]))
    score = 1 / (1 + F.exp(-(F.col("passage") * a + F.col("whole") * b + c)))
    return evidence.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """The slope (one for each column of ``x``) and intercept of a logistic curve, by Newton steps
    with a slight pull to 0."""
    inputs = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(inputs.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ w, -30, 30)))
        slope = inputs.T @ (p - y) + 0.01 * w
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.01 * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w = w - step * min(1, 2 / max(1e-9, np.abs(step).max()))
    return tuple(map(float, w))


def _gram_counts(docs: DataFrame, learnt: list[np.ndarray]) -> DataFrame:
    """``gram, ordinary, toxic``: every n-gram of any text, with its counts in the two classes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            group = np.where(np.isin(ids, learnt[1]), 2, np.where(np.isin(ids, learnt[0]), 1, 0))
            found: list[list[np.ndarray]] = [[], [], []]
            for first, data, edges in joined(batch["text"].to_pylist(), ORDER - 1):
                codes = grams(data, ORDER)
                of = np.zeros(len(codes) + 1, np.int8)  # 0 between texts
                np.add.at(of, edges[::2], group[first:first + len(edges) // 2] + 1)
                np.subtract.at(of, edges[1::2], group[first:first + len(edges) // 2] + 1)
                of = np.cumsum(of[:-1], dtype=np.int8)
                for g in range(3):
                    kept = codes[of == g + 1]
                    found[g].append(np.unique(kept) if g == 0 else kept)
            counted = [np.unique(np.concatenate(f), return_counts=True) for f in found]
            every = np.unique(np.concatenate([c[0] for c in counted]))
            counts = np.zeros((2, len(every)), np.int64)
            for g in (1, 2):
                counts[g - 1, np.searchsorted(every, counted[g][0])] = counted[g][1]
            yield pa.record_batch([pa.array(every.view(np.int64)), pa.array(counts[0]), pa.array(counts[1])],
                                  ["gram", "ordinary", "toxic"])

    ship_package(docs.sparkSession)
    each = docs.mapInArrow(run, "gram bigint, ordinary bigint, toxic bigint")
    return stored(each.groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")), "grams")


def _ratios(counts: DataFrame) -> tuple[GramTable, GramTable]:
    """The toxic less the ordinary log-probability of the last byte of each n-gram in the labelled
    texts, and of any other byte after each of their contexts.

    Both classes give an n-gram that neither holds the same continuation probability, each times a
    weight of its context. So the second table has exact ratios too, and a context that is in
    neither table tells nothing.
    """
    shared = _continuation(counts.select("gram"), ORDER - 1)
    seen = counts.where("ordinary + toxic > 0").withColumn("context", F.shiftright("gram", 8))
    contexts = seen.groupBy("context").agg(*[
        f.alias(f"{c}_{name}") for c in ("ordinary", "toxic")
        for name, f in (("all", F.sum(c)), ("kinds", F.count_if(F.col(c) > 0)))])

    def weight(c: str):
        return F.when(F.col(f"{c}_all") > 0, DISCOUNT * F.col(f"{c}_kinds") / F.col(f"{c}_all")).otherwise(1.0)

    def probability(c: str):
        own = F.when(F.col(f"{c}_all") > 0, F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.col(f"{c}_all")).otherwise(0.0)
        return own + weight(c) * F.col("shared")

    tail = F.col("gram").bitwiseAND((1 << 8 * (ORDER - 1)) - 1)
    rows = seen.withColumn("tail", tail).join(contexts, "context").join(shared.withColumnRenamed("gram", "tail"), "tail")
    return (_table(rows.select("gram", F.log(probability("toxic") / probability("ordinary")).alias("ratio"))),
            _table(contexts.select("context", F.log(weight("toxic") / weight("ordinary")).alias("ratio"))))


def _table(ratios: DataFrame) -> GramTable:
    """A table of two columns, n-gram and ratio."""
    codes, values = ratios.toArrow().columns
    return GramTable(codes.to_numpy().view(np.uint64), values.to_numpy())


def _continuation(longer: DataFrame, n: int) -> DataFrame:
    """``gram, shared``: the Kneser-Ney probability of the last byte of each ``n``-gram, from how
    many different bytes precede it, interpolated with the shorter n-grams'."""
    kinds = longer.groupBy(F.col("gram").bitwiseAND((1 << 8 * n) - 1).alias("gram")).agg(F.count("*").alias("kinds"))
    context = Window.partitionBy(F.shiftright("gram", 8))
    kinds = kinds.select("*", F.sum("kinds").over(context).alias("all"), F.count("*").over(context).alias("next"))
    if n == 1:
        kinds = kinds.withColumn("shorter", F.lit(1 / 256))
    else:
        shorter = _continuation(kinds.select("gram"), n - 1).select(F.col("gram").alias("tail"), F.col("shared").alias("shorter"))
        kinds = kinds.withColumn("tail", F.col("gram").bitwiseAND((1 << 8 * (n - 1)) - 1)).join(shorter, "tail")
    return kinds.select("gram", ((F.col("kinds") - DISCOUNT + DISCOUNT * F.col("next") * F.col("shorter"))
                                 / F.col("all")).alias("shared"))


def _expressions(docs: DataFrame, learnt: list[np.ndarray]) -> GramTable:
    """The log-ratios of all n-grams that clearly more toxic than ordinary texts hold."""
    def ratio(toxic, ordinary):
        return np.log((toxic + 0.5) / (ordinary * len(learnt[1]) / len(learnt[0]) + 0.5))

    least = int(np.ceil(0.5 * np.exp(CLEAR) - 0.5))  # fewer toxic texts are never clear
    toxic = _texts_with(docs, learnt[1]).where(F.col("texts") >= least).toArrow()
    codes, counts = toxic["gram"].to_numpy().view(np.uint64), toxic["texts"].to_numpy()
    rivals = _texts_with(docs, learnt[0], GramTable(codes, np.ones(len(codes)))).toArrow()
    rivals = GramTable(rivals["gram"].to_numpy().view(np.uint64), rivals["texts"].to_numpy())
    ratios = ratio(counts, rivals.get(codes))
    return GramTable(codes[ratios > CLEAR], ratios[ratios > CLEAR])


def _texts_with(docs: DataFrame, ids: np.ndarray, among: GramTable | None = None) -> DataFrame:
    """``gram, texts``: how many of the documents in ``ids`` hold each n-gram (of ``among``, if given)."""
    shared = docs.sparkSession.sparkContext.broadcast((ids, among))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, among = shared.value
        batch = batch.filter(pa.array(np.isin(batch["doc_id"].to_numpy(zero_copy_only=False), ids)))
        found = [np.zeros(0, np.uint64)]
        for _, data, edges in joined(batch["text"].to_pylist(), EXPRESSION_BYTES - 1):
            codes = grams(data, EXPRESSION_BYTES)
            wanted = None if among is None else among.get(codes) > 0
            for a, b in zip(edges[::2], edges[1::2]):
                found.append(np.unique(codes[a:b] if wanted is None else codes[a:b][wanted[a:b]]))
        codes, texts = np.unique(np.concatenate(found), return_counts=True)
        return pa.record_batch([pa.array(codes.view(np.int64)), pa.array(texts)], ["gram", "texts"])

    return map_arrow(docs, run, "gram bigint, texts bigint").groupBy("gram").agg(F.sum("texts").alias("texts"))


def _evidence(docs: DataFrame, models: tuple[GramTable, GramTable], expressions: GramTable) -> DataFrame:
    """``doc_id, passage, whole``: the largest mean ratio of any passage of a text, 0 at least, and
    the sum of its expressions' ratios per hundred bytes."""
    shared = docs.sparkSession.sparkContext.broadcast((*models, expressions))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        seen, unseen, expressions = shared.value
        passages, wholes = [], []
        for _, data, edges in joined(batch["text"].to_pylist(), PASSAGE_BYTES):
            codes = grams(data, ORDER)
            ratio = seen.get(codes, unseen.get(codes >> np.uint64(8)))
            inside = np.zeros(len(ratio) + 1, np.int8)
            inside[edges[::2]] += 1
            np.subtract.at(inside, edges[1::2], 1)
            ratio[np.cumsum(inside[:-1]) == 0] = 0
            passage = np.convolve(ratio, np.full(PASSAGE_BYTES, 1 / PASSAGE_BYTES))[:len(ratio)]
            best = np.maximum.reduceat(passage, edges)[::2]
            best[edges[::2] == edges[1::2]] = 0
            passages.append(np.maximum(best, 0))
            clear = expressions.get(grams(data, EXPRESSION_BYTES))
            wholes.append(100 * text_sums(clear, edges) / np.maximum(1, edges[1::2] - edges[::2]))
        return pa.record_batch([batch["doc_id"], pa.array(np.concatenate(passages)), pa.array(np.concatenate(wholes))],
                               ["doc_id", "passage", "whole"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs, run, f"doc_id {kind}, passage double, whole double")
