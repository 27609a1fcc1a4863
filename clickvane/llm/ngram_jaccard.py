"""Near-duplicate documents: an exact Jaccard join of word n-gram sets with vertical partitioning.

Two documents link when ``100 * |A & B| >= percent * |A | B|`` for their sets of ``width``-word
shingles. The plan finds every link that matters for grouping without ever listing all pairs of a
group:

1. A pair this similar must share one of the first ``n - ceil(percent * n / 100) + 1`` shingles in
   any common order. Two fifths of all shingles, chosen by hash, are counted. A document with that many
   among them that occur nowhere else links with nothing: put these first, and its partners would
   have to share one.
2. The others are collapsed to distinct sets, and the order becomes rarest first, which keeps
   frequent shingles out of the prefixes that bring pairs together.
3. The shingle order is cut into fragments. Each fragment counts its own partial overlaps for the
   candidate pairs, and the sums per pair decide.
4. Pairs are first taken between documents and a few centres of each shingle's group, then between
   what is left and the most typical document of each group found. Whatever these links already
   connect is not compared again. Groups that are still apart are then checked for links between
   any of their members, so none is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from clickvane.llm.common import bit_filter, in_filter, lists, map_arrow
from clickvane.llm.wordhash import mix, shingle_sets
from clickvane.operators.components import connected_components
from clickvane.session import stored

FRAGMENT_BITS = 3
CENTRES = 4
COUNTED = np.uint64(int(0.4 * 2 ** 64))  # shingles with lower hashes are counted
# They are counted by the first 40 bits of their hashes, which take less disk. Where two fall together, they
# only seem less rare than they are, so that their documents are looked at more closely.
CUT_BITS = np.uint64(24)
_NONE = np.zeros(0, np.int64)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id`` integer, ``text``).

    ``component_id`` is the smallest doc_id reachable by links, the document itself included.
    Null texts and texts without words have no shingles and link with nothing, not even with each
    other; texts of fewer than ``width`` words have their whole sequence as one shingle. Rows
    that share a doc_id are one document in the grouping, and each gets a row back. A null doc_id
    links with nothing. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    once = _sampled_shingles(docs, width).groupBy("shingle").agg(
        F.count("*").alias("times"), F.min("doc_id").alias("doc_id"), F.min("n").alias("n")).where("times = 1")
    alone = once.groupBy("doc_id", "n").count().where(F.col("count") >= _prefix_length(F.col("n"), percent))
    suspects = docs.select("doc_id").join(alone, "doc_id", "left_anti")
    sets = stored(_sets(docs, width, bit_filter(suspects.select(F.xxhash64("doc_id")))), "shingle-sets")
    full = sets.where("shingles IS NOT NULL AND n_shingles > 0 AND doc_id IS NOT NULL")

    same = ["n_shingles", "check_a", "check_b"]
    classes = stored(full.groupBy(*same).agg(F.min("doc_id").alias("id"),
                                             F.any_value("shingles").alias("shingles")), "classes")
    copies = (full.select("doc_id", *same).join(classes.select("id", *same), same)
              .select(F.col("id").alias("a"), F.col("doc_id").alias("b")))
    links = _similar(classes.select("id", F.col("n_shingles").alias("n"), "shingles"), percent)
    groups = connected_components(links.unionByName(copies))
    return (sets.select("doc_id", "n_shingles")
            .join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _prefix_length(n: Column, percent: int) -> Column:
    """How many shingles, first in any common order, a similar set must share one of."""
    return n - F.ceil(n * percent / 100) + 1


def _sampled_shingles(docs: DataFrame, width: int) -> DataFrame:
    """``shingle, doc_id, n`` for the shingles of each document with the lowest hashes."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = list(shingle_sets(batch["text"].to_pylist(), width))
        low = [s[:np.searchsorted(s, COUNTED)] for s in sets]
        row = np.repeat(np.arange(len(sets)), [len(s) for s in low])
        sizes = np.array([len(s) for s in sets], np.int64)
        codes = np.concatenate(low) >> CUT_BITS
        return pa.record_batch([pa.array(codes.view(np.int64)), batch["doc_id"].take(pa.array(row)),
                                pa.array(sizes[row])], ["shingle", "doc_id", "n"])

    return map_arrow(docs.where("doc_id IS NOT NULL"), run, "shingle bigint, doc_id bigint, n bigint")


def _sets(docs: DataFrame, width: int, suspects: np.ndarray) -> DataFrame:
    """The size of every document's shingle set; for the suspects also the set, and two check sums
    that identify it."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = list(shingle_sets(batch["text"].to_pylist(), width))
        wanted = in_filter(suspects, batch["key"].to_numpy())
        sums = np.array([(s.sum(), mix(s).sum()) if w else (0, 0) for s, w in zip(sets, wanted)], np.uint64)
        sums = sums.reshape(-1, 2).view(np.int64)
        kept = lists([s.view(np.int64) if w else _NONE for s, w in zip(sets, wanted)], pa.int64())
        return pa.record_batch(
            [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]),
             pa.array(sums[:, 1]), pc.if_else(pa.array(wanted), kept, None)],
            ["doc_id", "n_shingles", "check_a", "check_b", "shingles"])

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
    return map_arrow(keyed, run, "doc_id bigint, n_shingles bigint, check_a bigint, check_b bigint, "
                                 "shingles array<bigint>")


def _similar(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between distinct sets (``id, n, shingles``) that connect exactly what all
    links would connect."""
    rows = sets.select("id", "n", F.explode("shingles").alias("shingle"))
    often = rows.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    shared = rows.join(often, "shingle")
    # A set's unshared shingles are its rarest: they come first in its prefix and match nothing.
    one = Window.partitionBy("id")
    place = F.row_number().over(one.orderBy("sets", "shingle")) + F.col("n") - F.count("*").over(one)
    rest = F.col("n") - place + 1
    leads = F.when(place <= _prefix_length(F.col("n"), percent), F.struct("shingle", rest.alias("rest")))
    ranked = shared.select("id", "n", "shingle", leads.alias("lead"),
                           (F.count("*").over(one) * 100 >= F.col("n") * percent).alias("may"))
    # The sets and their prefixes are stored once, together.
    parts = stored(ranked.where("may").groupBy("id", "n", F.shiftrightunsigned("shingle", 64 - FRAGMENT_BITS)
                                               .alias("fragment"))
                   .agg(F.collect_list("shingle").alias("part"), F.collect_list("lead").alias("leads")), "fragments")
    leads = parts.select("id", "n", F.inline("leads")).select("shingle", "id", "n", "rest")

    centres = [F.min_by(F.struct("id", "n", "rest"), F.xxhash64("id", F.lit(i))) for i in range(CENTRES)]
    centres = leads.groupBy("shingle").agg(F.array_distinct(F.array(*centres)).alias("centres"))
    centres = centres.select("shingle", F.explode("centres").alias("c"))
    near = leads.join(centres, "shingle").where(
        (F.col("id") != F.col("c.id")) & _may_link("n", "rest", "c.n", "c.rest", percent))
    near = near.select(F.least("id", "c.id").alias("a"), F.greatest("id", "c.id").alias("b")).distinct()
    links = stored(_verified(near, parts, percent), "similar")
    near = _near_groups(_grouped(leads, parts, links), percent, least_size=2)
    links = stored(links.unionByName(_verified(near, parts, percent)), "similar")
    return links.unionByName(_between_groups(leads, parts, links, percent))


def _between_groups(leads: DataFrame, parts: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links between sets that ``links`` leave in different groups.

    A set is compared with the centre of each larger group that it may belong to. If it misses the
    centre, it can still link with a member, but only with one that makes up for what the centre
    lacks: by shingles that the centre does not have, or by being smaller. Only these are compared,
    so a set just outside a large group does not meet all of it.
    """
    rows = _grouped(leads, parts, links)
    near = _near_groups(rows, percent)
    met = stored(near.join(_overlaps(near, parts), ["a", "b"], "left"), "centres-met")
    found = met.where(_similar_enough("n_a", "n_b", "both", percent)).select("a", "b")
    missed = met.join(found, ["a", "b"], "left_anti").select(
        F.col("a").alias("id"), F.col("b").alias("unit"), F.coalesce("both", F.lit(0)).alias("met"))

    members = rows.where("id <> unit").select("id", "unit").distinct().join(missed, "unit", "left_semi")
    own = _overlaps(members.select(F.col("id").alias("a"), F.col("unit").alias("b")), parts)
    members = members.join(own.select(F.col("a").alias("id"), "both"), "id", "left")
    of_centre = parts.join(members, parts["id"] == members["unit"], "left_semi").select(
        F.col("id").alias("unit"), F.explode("part").alias("shingle"), F.lit(1).alias("central"))
    before = Window.partitionBy("id").orderBy(F.desc("rest")).rowsBetween(Window.unboundedPreceding, -1)
    members = leads.join(members, "id").join(of_centre, ["unit", "shingle"], "left").select(
        "shingle", "unit", F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("rest").alias("rest_b"),
        (F.coalesce("both", F.lit(0)) - F.coalesce(F.sum("central").over(before), F.lit(0))).alias("within"))
    # If a shingle is the first that two sets share, they share none of those before it. From there on
    # the member has ``within`` shingles of its centre.
    most = (F.least("met", "within") + F.least(F.col("rest_b") - F.col("within"), F.col("n") - F.col("met")))
    others = rows.select("shingle", "id", "n", "rest").join(missed, "id").join(members, ["shingle", "unit"]).where(
        _may_link("n", "rest", "n_b", "rest_b", percent) & _similar_enough("n", "n_b", most, percent))
    others = others.select(F.col("id").alias("a"), "b").distinct()
    return found.unionByName(_verified(others, parts, percent))


def _near_groups(rows: DataFrame, percent: int, least_size: int = 1) -> DataFrame:
    """``a, b`` for each set and the centre of each larger group that it may link with."""
    groups = rows.where(F.col("size") >= least_size).groupBy(
        "shingle", F.col("unit").alias("b"), F.col("size").alias("size_b")).agg(
        F.min("n").alias("least"), F.max("rest").alias("most"))
    near = rows.join(groups, "shingle").where((F.struct("size", "unit") < F.struct("size_b", "b"))
                                              & _may_link("n", "rest", "least", "most", percent))
    return near.select(F.col("id").alias("a"), "b").distinct()


def _grouped(leads: DataFrame, parts: DataFrame, links: DataFrame) -> DataFrame:
    """``leads`` with the group that each set belongs to so far: its centre (``unit``) and ``size``.
    Shingles whose sets are all in one group have nothing left to compare and go."""
    groups = connected_components(links)
    named = (leads.join(groups, F.col("id") == F.col("node"), "left")
             .select("shingle", "id", "n", "rest", F.coalesce("component", "id").alias("component")))
    named = stored(named, "grouped")
    mixed = named.groupBy("shingle").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    rows = named.join(mixed.where("lo < hi").select("shingle"), "shingle")
    # Stored, so that joining them back does not gather all of a large group in one task.
    centres = stored(_centres(groups.join(rows, "component", "left_semi"), parts), "group-centres")
    return stored(rows.join(centres, "component", "left").select(
        "shingle", "id", "n", "rest", F.coalesce("unit", "component").alias("unit"),
        F.coalesce("size", F.lit(1)).alias("size")), "apart")


def _centres(groups: DataFrame, parts: DataFrame) -> DataFrame:
    """``component, unit, size`` for groups given as ``node, component``: the centre ``unit`` is the
    set that differs least from all others of its group, summed.

    A set of ``n`` shingles differs from all sets together by ``n`` times their number, less twice
    how often its shingles occur among them, plus what is the same for each. So no pairs are needed.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    held = parts.join(groups, F.col("id") == F.col("node")).select("component", "id", "n", F.explode("part").alias("shingle"))
    times = stored(held.groupBy("component", "shingle").agg(F.count("*").alias("times")), "group-shingles")
    common = held.join(times, ["component", "shingle"]).groupBy("component", "id", "n").agg(F.sum("times").alias("common"))
    differs = F.struct(F.col("n") * F.col("size") - 2 * F.col("common"), "id")
    return common.join(sizes, "component").groupBy("component", "size").agg(F.min_by("id", differs).alias("unit"))


def _may_link(n: str, rest: str, m: str, rest_m: str, percent: int) -> Column:
    """Whether two sets of ``n`` and ``m`` shingles may be similar if a shared shingle is their first,
    with ``rest`` and ``rest_m`` shingles from there on. True for the first one of every link."""
    return _similar_enough(n, m, F.least(rest, rest_m), percent)


def _similar_enough(n: str, m: str, both: str | Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` shingles that share ``both`` link."""
    both = F.col(both) if isinstance(both, str) else both
    return both * 100 >= (F.col(n) + F.col(m) - both) * percent


def _overlaps(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """``a, b, n_a, n_b, both`` for the pairs ``a, b``: overlaps counted per fragment, summed per pair.
    Pairs without a common fragment have no row."""
    one = parts.select(F.col("id").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("part").alias("of_a"))
    two = parts.select(F.col("id").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("part").alias("of_b"))
    return pairs.join(one, "a").join(two, ["b", "fragment"]).groupBy("a", "b", "n_a", "n_b").agg(
        F.sum(F.size(F.array_intersect("of_a", "of_b"))).alias("both"))


def _verified(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that are similar enough."""
    return _overlaps(pairs, parts).where(_similar_enough("n_a", "n_b", "both", percent)).select("a", "b")
