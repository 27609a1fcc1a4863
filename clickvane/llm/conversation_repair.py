"""Repairing the structure of conversations at least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. The cheapest repair is a shortest path through a lattice: a node is a place between two turns
together with the role that the repaired conversation last had there, and an arc is an edit.

The path is found by an auction. Every node has a price, a lower bound on the cost from there on. The
path is extended along the cheapest arc while its end is priced right, and contracted, raising the
price, where it isn't. When it arrives, the prices on it are exact, and an arc that costs just the
difference of its prices is tight. Every cheapest repair runs along tight arcs, so following the first
of them in order of the edits' initials gives one repair however many cost the same.

Spark orders and checks the turns. Only two letters a turn are gathered per conversation, never texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickvane.llm.common import map_arrow
from clickvane.session import ship_package, stored

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
STEP = 32  # turns per stretch of the lattice; prices where a stretch begins are settled for all roles
# What the repaired conversation last had: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_SOUND = {"su", "ua", "au"}
_BLANK = r"[^\x20\x09-\x0D]"
_ENDED = r"[.!?][\x20\x09-\x0D]*\z"


class Lattice:
    """The edits of one conversation, given as two letters a turn: the role's initial and the first
    fault (``b``lank, ``d``uplicate, ``t``runcated or ``.``). Node ``4 * i + state`` lies before turn ``i``."""

    def __init__(self, turns: str):
        self.turns, self.size = turns, len(turns) // 2
        self.end = 4 * self.size + 4
        self.price = [0] * (self.end + 1)
        self.onward: dict[int, bool] = {}

    def arcs(self, node: int) -> Iterator[tuple[str, int, int]]:
        """``initial, cost, next node`` of the edits possible at a node, by initial."""
        i, state = divmod(node, 4)
        due = ASSISTANT if state == USER else USER
        initial, fault = self.turns[2 * i:2 * i + 2] or "  "
        if i < self.size:
            yield "D", DELETE, node + 4
        elif state in (START, ASSISTANT):
            yield "", 0, self.end
        yield "I", INSERT, 4 * i + due
        if i < self.size and fault not in "bd":
            more = CUT_OFF if fault == "t" else 0
            if (state, initial) in _KEPT:
                yield "K", KEEP + more, 4 * i + 4 + _KEPT[state, initial]
            yield "R", REROLE + more, 4 * i + 4 + due

    def auction(self, origin: int, settled: int) -> None:
        """Make the price of ``origin`` exact, those from node ``settled`` on being so already."""
        price, path = self.price, [origin]
        while path[-1] < settled:
            node = path[-1]
            best, following = min((cost + price[to], to) for _, cost, to in self.arcs(node))
            if price[node] < best:
                price[node] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(following)

    def leads(self, node: int) -> bool:
        """Whether tight arcs lead on from a node to settled ones."""
        if node == self.end or node < self.end - 4 and node // 4 % STEP == 0:
            return True
        if node not in self.onward:
            self.onward[node] = any(self.price[node] == cost + self.price[to] and self.leads(to)
                                    for _, cost, to in self.arcs(node))
        return self.onward[node]

    def repair(self) -> tuple[int, str, str]:
        """The least cost, the initials of the edits, and those of the roles that they set."""
        settled = self.end
        for first in range((self.size - 1) // STEP * STEP, -1, -STEP):
            least = min(self.price[settled:settled + 4])  # holds for all nodes before, as no edit pays
            self.price[4 * first:settled] = [least] * (settled - 4 * first)
            for state in range(4):
                self.auction(4 * first + state, settled)
            settled = 4 * first
        node, edits, roles = START, "", ""
        while node != self.end and self.size:
            initial, node = next((initial, to) for initial, cost, to in self.arcs(node)
                                 if self.price[node] == cost + self.price[to] and self.leads(to))
            edits += initial
            roles += ("a" if node % 4 == ASSISTANT else "u") if initial in ("I", "R") else "-" * len(initial)
        return self.price[START], edits, roles


@lru_cache(maxsize=100_000)
def repair(turns: str) -> tuple[int, str, str]:
    """``Lattice.repair``, remembered: most conversations are short and alike."""
    return Lattice(turns).repair()


def checked_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, at, fault`` for every row of ``turns`` (``conv_id``, ``turn``
    integer, ``role``, ``text``).

    ``at`` numbers the rows by conversation and turn, null turns first; rows of one turn follow by
    role and text. ``fault`` is the first that applies: ``b`` for a text without any character but
    white space, ``d`` for a role and text that the conversation had before, ``t`` for a text that
    does not end in ``.``, ``!`` or ``?``, else ``.``. Null roles and texts count as one space.
    Other columns are ignored. A long conversation is dealt to many tasks.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("at", F.monotonically_increasing_id()), "ordered-turns")
    first = (rows.groupBy("conv_id", "role", F.sha2("text", 256).alias("same")).agg(F.min("at").alias("at"))
             .select("at", F.lit(True).alias("first")))
    fault = (F.when(~F.col("text").rlike(_BLANK), "b").when(F.col("first").isNull(), "d")
             .when(~F.col("text").rlike(_ENDED), "t").otherwise("."))
    return rows.join(first, "at", "left").select(*order, "at", fault.alias("fault"))


def repair_plans(checked: DataFrame) -> DataFrame:
    """A row per conversation of ``checked_turns``: ``gaps`` (turn numbers missing between the least and
    the greatest), how many turns are ``blank``, ``duplicate`` and ``truncated``, ``illegal`` (pairs of neighbours
    whose roles may not follow each other), the ``cost`` of the cheapest repair, its edits' initials as
    ``audit``, the roles that they set (``roles``), and the places ``ats`` of the turns that they go through.
    Of edits that cost the same, those whose initials come first are taken."""
    initial = F.when(F.length("role") > 0, F.left("role", F.lit(1))).otherwise(" ")
    gaps = F.expr("coalesce(try_add(try_subtract(max(turn), min(turn)), 1 - count(DISTINCT turn)), 0)")
    whole = checked.groupBy("conv_id").agg(
        gaps.alias("gaps"), F.array_sort(F.collect_list(F.struct("at", F.concat(initial, "fault").alias("told")))).alias("turns"))
    whole = whole.select("conv_id", "gaps", F.col("turns.at").alias("ats"), F.array_join("turns.told", "").alias("turns"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        turns = batch["turns"].to_pylist()
        plans = [repair(t) for t in turns]
        counts = [[t[1::2].count(fault) for t in turns] for fault in "bdt"]
        illegal = [sum(a + b not in _SOUND for a, b in zip(t[::2], t[2::2])) for t in turns]
        return pa.record_batch(
            [batch["conv_id"], batch["gaps"], *(pa.array(c, pa.int64()) for c in (*counts, illegal, [p[0] for p in plans])),
             *(pa.array([p[i] for p in plans], pa.string()) for i in (1, 2)), batch["ats"]],
            ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "roles", "ats"])

    kind = checked.schema["conv_id"].dataType.simpleString()
    return stored(map_arrow(whole, run, f"conv_id {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                                        "illegal bigint, cost bigint, audit string, roles string, ats array<bigint>"), "repair-plans")


def repaired_turns(checked: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, position, role, text, edit`` of every turn that the repaired conversations have."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, place, edit, role, source = [], [], [], [], []
        for i, (audit, roles, ats) in enumerate(zip(*(batch[c].to_pylist() for c in ("audit", "roles", "ats")))):
            turns = iter(ats)
            for position, initial in enumerate(audit):
                at = None if initial == "I" else next(turns)
                if initial != "D":
                    row.append(i)
                    place.append(position)
                    edit.append(initial)
                    role.append({"u": "user", "a": "assistant"}.get(roles[position]))
                    source.append(at)
        return pa.record_batch([batch["conv_id"].take(pa.array(row, pa.int64())), pa.array(place, pa.int64()), pa.array(edit, pa.string()),
                                pa.array(role, pa.string()), pa.array(source, pa.int64())],
                               ["conv_id", "position", "edit", "set_role", "at"])

    kind = plans.schema["conv_id"].dataType.simpleString()
    edits = map_arrow(plans.select("conv_id", "audit", "roles", "ats"), run,
                      f"conv_id {kind}, position bigint, edit string, set_role string, at bigint")
    kept = edits.where("at IS NOT NULL").join(checked.select("at", "role", "text"), "at")
    new = edits.where("at IS NULL").select("conv_id", "position", F.col("set_role").alias("role"), F.lit("").alias("text"), "edit")
    return kept.select("conv_id", "position", F.coalesce("set_role", "role").alias("role"), "text", "edit").unionByName(new)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines by ``position``, with a newline between
    them. A conversation's texts stream through one task, which never holds them together."""
    ship_package(turns.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if state is not None and conv_id == current:
                    state.update(b"\n")
                else:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256()
                state.update(line.encode())
            if done:
                yield _digests(done, batch.schema.field("conv_id").type)
            kind = batch.schema.field("conv_id").type
        if state is not None:
            yield _digests([(current, state.hexdigest())], kind)

    lines = turns.select("conv_id", "position", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return lines.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def _digests(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows])], ["conv_id", "sha256"])
