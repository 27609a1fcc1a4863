"""Mixing sources to target weights.

Each source gets a target number of words by weight. A document appears in the mix once for every
whole time that its source's target exceeds the source's size, and once more if it belongs to the
part that fills the rest: whole blocks of documents in a random order, then single documents of
one more block that fit what is still open.

A splitting tree shares these blocks out among the output shards. It halves the shards again and
again and draws from a multivariate hypergeometric distribution how many blocks of each source go
to either half, so that the quotas of the shards add up exactly and each shard resembles the mix.
Shards then take disjoint runs of each source's permuted blocks and order their rows at random.

Only sums per source, and per block of about a thousand documents, are ever brought together.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from clickvane.session import ship_package, stored

BLOCK_DOCS = 1024


def source_targets(sizes: np.ndarray, weights: np.ndarray, share: float, most: float) -> np.ndarray:
    """Targets by weight that sum to ``share`` of all sizes; none exceeds ``most`` times its size,
    and what that leaves over is shared again among the others."""
    ceiling = most * sizes
    targets, free = ceiling.copy(), sizes > 0
    while free.any():
        left = share * sizes.sum() - ceiling[~free].sum()
        wanted = max(0.0, left) * weights / weights[free].sum()
        over = free & (wanted > ceiling)
        if not over.any():
            targets[free] = wanted[free]
            break
        free &= ~over
    return targets


def splitting_tree(units: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """``(shards, sources)`` quotas that sum to ``units`` per source, with shards of equal size."""
    if shards == 1:
        return units[None, :]
    half = shards // 2
    drawn = rng.multivariate_hypergeometric(units, int(units.sum()) * half // shards, method="marginals")
    return np.concatenate([splitting_tree(drawn, half, rng), splitting_tree(units - drawn, shards - half, rng)])


def plan_mix(docs: DataFrame, size: str, weights: tuple[float, ...], share: float = 1.0, most: float = 2.0,
             shards: int = 16, seed: int = 17) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``source``) with ``source_size``, ``target``, and
    ``shards``: the output shard of each copy that the mix takes, empty for none.

    ``size`` is an SQL expression for a row's size. ``weights`` go to the sources in code point
    order, null last, and repeat. A null source is a source of its own. Sources whose rows are all
    empty have the target 0. Rows that agree in doc_id and size are taken equally often. The same
    input and ``seed`` give the same mix. Clashing column names are replaced.
    """
    columns = [c for c in docs.columns if c not in ("source_size", "target", "shards")]
    number = F.xxhash64("doc_id", "_size", F.lit(seed))
    rows = docs.select(*columns, F.expr(size).cast("bigint").alias("_size")).withColumn("_number", number)
    narrow = stored(rows.select("source", "_size", "_number"), "mix-sizes")
    sources = narrow.groupBy("source").agg(F.count("*").alias("docs"), F.sum("_size").alias("source_size"))
    sources = stored(_with_targets(sources, weights, share, most), "mix-targets")

    placed = _on_source(narrow, sources).select(*sources.columns, "_size", "_number", _block().alias("_block"))
    blocks = placed.groupBy("source", "_block", "rest").agg(F.sum("_size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("_block"))
    cut = (blocks.withColumn("upto", upto).where("upto > rest")
           .groupBy("source").agg(F.min(F.struct("_block", F.expr("rest - upto + words").alias("open"))).alias("cut")))
    cut = stored(cut.select("source", "cut.*"), "mix-cuts")
    edge = _on_source(placed.drop("source_size", "target"), cut.withColumnRenamed("_block", "last"))
    picks = edge.where("_block = last").groupBy("source", "last").applyInArrow(
        _fill, f"source {cut.schema['source'].dataType.simpleString()}, last bigint, picks array<bigint>")
    sources = _on_source(sources, picks, "left").select(
        *sources.columns, F.coalesce("last", "blocks").alias("last"),
        F.coalesce("picks", F.array().cast("array<bigint>")).alias("picks"))
    plan = stored(_with_quotas(sources, shards, seed), "mix-plan")

    joined = _on_source(rows, plan).withColumn("_block", _block())
    more = (F.col("_block") < F.col("last")) | F.array_contains("picks", F.col("_number"))
    copies = F.col("copies") + F.when((F.col("rest") > 0) & more, 1).otherwise(0)
    # A unit is one copy of one block; an affine map permutes the units of a source.
    unit = lambda copy: F.pmod(F.col("stride") * (copy * F.col("blocks") + F.col("_block")), F.col("units"))
    shard = lambda copy: F.size(F.filter("ends", lambda end: end <= unit(copy)))
    taken = F.when(copies > 0, F.transform(F.sequence(F.lit(0).cast("bigint"), copies - 1), shard))
    return joined.select(*columns, "source_size", "target",
                         F.coalesce(taken, F.array().cast("array<int>")).alias("shards"))


def mix_documents(docs: DataFrame, size: str, weights: tuple[float, ...], **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row per copy taken, partitioned by shard and in
    random order within it. See ``plan_mix``."""
    taken = plan_mix(docs, size, weights, **options).withColumn("_shard", F.explode("shards"))
    order = F.xxhash64("doc_id", "_shard", F.lit(options.get("seed", 17) + 1))
    return (taken.withColumn("_order", order).repartition("_shard").sortWithinPartitions("_shard", "_order")
            .select(*docs.columns))


def _block():
    return F.pmod(F.shiftright("_number", 8), F.col("blocks"))


def _on_source(rows: DataFrame, facts: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the facts about their source; null sources match each other."""
    facts = facts.withColumnRenamed("source", "_source")
    return rows.join(facts, rows["source"].eqNullSafe(facts["_source"]), how).drop("_source")


def _per_source(df: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function`` to the table of all sources, one row each, in code point order."""
    ship_package(df.sparkSession)
    ordered = df.groupBy(F.lit(0).alias("_all"))
    return ordered.applyInArrow(lambda t: function(t.drop_columns(["_all"]) if "_all" in t.column_names else t), schema)


def _by_code_point(table: pa.Table) -> pa.Table:
    keys = [(s is None, str(s).encode("utf-8")) for s in table["source"].to_pylist()]
    return table.take(pa.array(sorted(range(len(keys)), key=keys.__getitem__), pa.int64()))


def _with_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds ``target``, whole ``copies`` of everything, the words to add as a ``rest``, and
    ``blocks``."""
    def run(table: pa.Table) -> pa.Table:
        table = _by_code_point(table)
        sizes = table["source_size"].to_numpy().astype(float)
        targets = source_targets(sizes, np.resize(np.array(weights, float), len(sizes)), share, most)
        copies = np.floor(targets / np.maximum(sizes, 1)).astype(np.int64)
        rest = np.rint(targets - copies * sizes).astype(np.int64)
        blocks = -(-table["docs"].to_numpy() // BLOCK_DOCS)
        for name, column in (("target", targets), ("copies", copies), ("rest", rest), ("blocks", blocks)):
            table = table.append_column(name, pa.array(column))
        return table.drop_columns(["docs"])

    kind = sources.schema["source"].dataType.simpleString()
    return _per_source(sources, run, f"source {kind}, source_size bigint, target double, copies bigint, "
                                     "rest bigint, blocks bigint")


def _fill(table: pa.Table) -> pa.Table:
    """Of one block's documents, in random order, those that still fit the open words; then the one
    exchange of a document taken for one left that comes nearest to filling what remains."""
    left, sizes = table["open"][0].as_py(), {}
    for number, size in zip(table["_number"].to_pylist(), table["_size"].to_pylist()):
        sizes[number] = sizes.get(number, 0) + size
    picks, others = {None: 0}, {None: 0}  # None stands for no document on either side
    for number, size in sorted(sizes.items()):
        fits = size <= left
        (picks if fits else others)[number] = size
        left -= size * fits
    gain = np.array(list(others.values())) - np.array(list(picks.values()))[:, None]
    out, into = np.unravel_index(np.abs(left - gain).argmin(), gain.shape)
    picks = {*picks, list(others)[into]} - ({list(picks)[out]} if out else set()) - {None}
    picks = sorted(picks)
    return pa.table({"source": table["source"][:1], "last": table["last"][:1].cast(pa.int64()),
                     "picks": pa.array([picks], pa.list_(pa.int64()))})


def _with_quotas(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """Adds how many ``units`` (block copies) the mix takes, the ``stride`` that permutes them, and
    the ``ends`` of the shards' runs."""
    def run(table: pa.Table) -> pa.Table:
        table = _by_code_point(table)
        blocks, last = table["blocks"].to_numpy(), table["last"].to_numpy()
        units = table["copies"].to_numpy() * blocks + np.minimum(blocks, last + 1)
        quotas = splitting_tree(units, shards, np.random.default_rng(seed))
        table = table.append_column("units", pa.array(units))
        table = table.append_column("stride", pa.array([_stride(int(n)) for n in units], pa.int64()))
        return table.append_column("ends", pa.array(list(np.cumsum(quotas, axis=0).T), pa.list_(pa.int64())))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sources.schema)
    return _per_source(sources, run, schema + ", units bigint, stride bigint, ends array<bigint>")


def _stride(n: int) -> int:
    """A step coprime to ``n`` near its golden section, so that steps visit all of ``n``."""
    step = max(1, round(n * 0.6180339887))
    while math.gcd(step, n) > 1:
        step += 1
    return step
