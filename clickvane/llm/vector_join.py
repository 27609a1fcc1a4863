"""Near-duplicate vectors: an exact metric range join.

On unit vectors, a cosine of at least ``c`` is a distance of at most ``sqrt(2 - 2c)``. Pivots
partition the vectors into cells by nearest pivot. The triangle inequality bounds which other
cells can hold a neighbour of a vector, and it is copied to those alone, so that every cell finds
all neighbours of its own vectors without looking elsewhere.

Cells of any size are joined in blocks of bounded size, a few rows at a time. A block returns counts
and spanning forests of its links, never the pairs themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickvane.llm.common import lists, map_arrow
from clickvane.operators.components import connected_components
from clickvane.session import ship_package, stored

BLOCK_CELLS = 1 << 20  # vectors times their length in a block
STRIP_CELLS = 1 << 22  # cosines in memory at once
MOST_PIVOTS = 512
_SLACK = 1e-9  # rounding of distances must not lose a boundary pair; cosines decide exactly


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id`` integer,
    ``embedding`` array).

    Vectors link when their cosine in double precision is at least ``cosine``. Null, empty and
    zero vectors, and those with null or non-finite components, link with nothing; nor do vectors
    of different lengths. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest vec_id reachable by links, itself included, and ``kept``
    marks the vector that names its component. Rows that share a vec_id are one node of the
    grouping, and their links add up. Other columns are ignored.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("v"))
    usable = vectors.where(
        "vec_id IS NOT NULL AND size(v) > 0 AND exists(v, x -> x <> 0)"
        " AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    # Copies of a vector are joined once, by their smallest vec_id.
    classes = stored(usable.groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
                     "vectors")
    members = usable.join(classes, "v").select("id", "vec_id")
    found = stored(_joined(classes, cosine), "vector-links")
    counts = found.groupBy("id").agg((F.sum("near") - 1).alias("n_links"))
    counts = (members.join(counts, "id").groupBy("vec_id").agg(F.sum("n_links").alias("n_links")))
    links = found.select(F.col("id").alias("a"), F.col("root").alias("b"))
    groups = connected_components(links.unionByName(
        members.select(F.col("id").alias("a"), F.col("vec_id").alias("b"))))
    component = F.coalesce("component", "vec_id")
    return (vectors.select("vec_id").join(counts, "vec_id", "left")
            .join(groups, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept")))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of huge values would overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def _joined(classes: DataFrame, cosine: float) -> DataFrame:
    """``id, near, root``: per vector and block, how many rows it links with there, itself included,
    and vectors that it is connected with, which together connect what the links do."""
    reach = float(np.sqrt(2 - 2 * cosine)) + _SLACK
    lengths = [r[0] for r in classes.select(F.size("v")).distinct().collect()]
    parts = [_joined_one(classes.where(F.size("v") == n), cosine, reach, max(64, BLOCK_CELLS // n)) for n in lengths]
    out = classes.select("id", F.lit(0).cast("bigint").alias("near"), F.col("id").alias("root"))
    out = out.where("false")
    for part in parts:
        out = out.unionByName(part)
    return out


def _joined_one(classes: DataFrame, cosine: float, reach: float, size: int) -> DataFrame:
    """``_joined`` for vectors of one length, in blocks of about ``size`` vectors."""
    wanted = max(1, min(MOST_PIVOTS, classes.count() // size))
    pivots = classes.orderBy(F.xxhash64("id"), "id").limit(wanted).select("v").toArrow()
    pivots = _unit(_matrix(pivots["v"]))

    def home(batch: pa.RecordBatch) -> pa.RecordBatch:
        unit = _unit(_matrix(batch["v"]))
        away = _distances(unit, pivots)
        cell = away.argmin(axis=1)
        return pa.record_batch([batch["id"], batch["copies"], lists(list(unit), pa.float64()),
                                pa.array(cell, pa.int32()), pa.array(away.min(axis=1))],
                               ["id", "copies", "v", "cell", "away"])

    homes = stored(map_arrow(classes.select("id", "copies", "v"), home,
                             "id bigint, copies bigint, v array<double>, cell int, away double"), "cells")
    radius = np.full(len(pivots), -np.inf)
    for row in homes.groupBy("cell").agg(F.max("away").alias("away")).collect():  # one per pivot
        radius[row["cell"]] = row["away"]
    between = _distances(pivots, pivots)

    def spread(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Each vector in its own cell, and in those that may own a neighbour of it."""
        away, cell = _distances(_matrix(batch["v"]), pivots), batch["cell"].to_numpy()
        own = batch["away"].to_numpy()[:, None]
        near = (away <= radius + reach) & (away <= own + 2 * reach)
        near &= away ** 2 - own ** 2 <= 2 * reach * between[cell] + _SLACK  # beyond the bisecting plane
        near[np.arange(len(cell)), cell] = True
        row, to = np.nonzero(near)
        out = batch.select(["id", "copies", "v"]).take(pa.array(row))
        return pa.record_batch([*out.columns, pa.array(to, pa.int32()), pa.array(cell[row] == to)],
                               ["id", "copies", "v", "cell", "own"])

    placed = stored(map_arrow(homes, spread, "id bigint, copies bigint, v array<double>, cell int, own boolean"),
                    "placed-vectors")
    # A cell's own vectors and all that are placed in it are cut up apart: each meets every block of the other.
    blocks = lambda n: F.greatest(F.lit(1), F.ceil(n / size)).cast("int")
    counts = placed.groupBy("cell").agg(blocks(F.count_if("own")).alias("of_own"), blocks(F.count("*")).alias("of_all"))
    placed = placed.join(counts, "cell")
    block = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    base = ["cell", "id", "copies", "v"]
    left = placed.where("own").select(*base, F.lit(True).alias("own"), block("of_own").alias("i"), every("of_all").alias("j"))
    right = placed.select(*base, F.lit(False).alias("own"), block("of_all").alias("j"), every("of_own").alias("i"))

    def join(table: pa.Table) -> pa.Table:
        own = table["own"].to_numpy()
        mine, theirs = table.filter(pa.array(own)), table.filter(pa.array(~own))
        out = [np.zeros((3, 0), np.int64)]
        if len(mine) and len(theirs):
            a, b = _matrix(mine["v"]), _matrix(theirs["v"]).T
            ids, others, copies = mine["id"].to_numpy(), theirs["id"].to_numpy(), theirs["copies"].to_numpy()
            strip = max(1, STRIP_CELLS // len(theirs))
            out += [_linked(a[i:i + strip] @ b >= cosine, ids[i:i + strip], others, copies) for i in range(0, len(a), strip)]
        return pa.table(dict(zip(("id", "near", "root"), np.concatenate(out, axis=1))))

    ship_package(classes.sparkSession)
    return left.unionByName(right).groupBy("cell", "i", "j").applyInArrow(join, "id bigint, near bigint, root bigint")


def _linked(linked: np.ndarray, ids: np.ndarray, others: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """``id, near, root`` columns for a matrix of links between some vectors and others."""
    linked |= ids[:, None] == others
    a, b = _components(linked, ids, others)
    known = b < others  # the others are counted elsewhere
    return np.stack([np.concatenate([ids, others[known]]),
                     np.concatenate([linked @ copies, np.zeros(known.sum(), np.int64)]), np.concatenate([a, b[known]])])


def _components(linked: np.ndarray, ids: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows and columns of a link matrix, the smallest id reachable through it."""
    row, column = np.nonzero(linked)
    a, b = ids.copy(), others.copy()
    while True:
        before = a.sum() + b.sum()
        np.minimum.at(b, column, a[row])
        np.minimum.at(a, row, b[column])
        if a.sum() + b.sum() == before:
            return a, b
