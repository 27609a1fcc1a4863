"""Conversation repair against trying all edits, on conversations made up for the test."""

import hashlib
from functools import lru_cache

import pytest
from hypothesis import given, settings, strategies as st

from clickvane.llm import conversation_repair as module
from clickvane.llm.conversation_repair import Lattice, checked_turns, conversation_digests, repair_plans, repaired_turns

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def _cheapest(turns):
    """The least ``(cost, edits, roles kept or set)`` over all edits, by plain recursion."""
    @lru_cache(None)
    def best(i, last, inserted):
        options = [(0, "", "")] if i == len(turns) and last in ("", "a") else []

        def add(cost, initial, role, *where):
            rest = best(*where)
            if rest:
                options.append((cost + rest[0], initial + rest[1], role + rest[2]))
        if inserted < 2:  # more in a row never pay
            role = NEXT[last][-1]
            add(3, "I", role, i, role, inserted + 1)
        if i < len(turns):
            role, fault = turns[i]
            add(4, "D", "", i + 1, last, 0)
            if fault not in "bd":
                more = 3 * (fault == "t")
                if role in NEXT[last]:
                    add(more, "K", role, i + 1, role, 0)
                for new in set(NEXT[last]) & {"u", "a"}:
                    add(3 + more, "R", new, i + 1, new, 0)
        return min(options, default=None)
    return best(0, "", 0)


@pytest.mark.parametrize("step", [3, 32])
@settings(deadline=None, max_examples=400)
@given(turns=st.lists(st.tuples(st.sampled_from("suax"), st.sampled_from("....tbd")), max_size=14))
def test_cheapest_edits(step, turns):
    before, module.STEP = module.STEP, step
    try:
        cost, edits, roles = Lattice("".join(a + b for a, b in turns)).repair()
    finally:
        module.STEP = before
    assert (cost, edits) == _cheapest(tuple(turns))[:2] and len(roles) == len(edits)


def test_long_conversation():
    cost, edits, _ = Lattice("u.a." * 20_000 + "utst").repair()
    assert (cost, edits) == (8, "K" * 40_000 + "DD")


def test_tables(spark):
    schema = "conv_id bigint, turn bigint, role string, text string, at string"
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So"), (1, 2, "assistant", "So"),
            (1, 7, "user", " \t"), (2, None, "assistant", "Hi."), (2, 3, None, None), (3, 5, "user", "Ok! \n"), (3, 5, "user", "Ok! \n"),
            (4, -2 ** 63, "user", "a."), (4, 2 ** 63 - 1, "assistant", "b.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], schema).repartition(3)
    checked = checked_turns(turns)
    plans = repair_plans(checked)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in plans.collect()}
    assert found == {1: (4, 1, 1, 1, 1, 11, "KKKDD"), 2: (0, 1, 0, 0, 1, 7, "IKD"), 3: (0, 0, 1, 0, 1, 7, "KDI"),
                     4: (0, 0, 0, 0, 0, 0, "KK")}
    repaired = repaired_turns(checked, plans)
    texts = {}
    for r in sorted(repaired.collect()):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts[2] == ["user:", "assistant:Hi."] and texts[3] == ["user:Ok! \n", "assistant:"]
    assert {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()} == {
        i: hashlib.sha256("\n".join(t).encode()).hexdigest() for i, t in texts.items()}
    none = checked_turns(spark.createDataFrame([], schema))
    plans = repair_plans(none)
    assert plans.count() == repaired_turns(none, plans).count() == 0
