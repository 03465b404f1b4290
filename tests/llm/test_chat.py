"""Role repair against all possible repairs; the chat turns are made up."""

from __future__ import annotations

from itertools import product

import pytest

from sitelens.llm.chat_turns import INSERT, MERGE, NEXT, RELABEL, ROLES, format_chats, repair


@pytest.mark.parametrize("roles", [r for n in range(5) for r in product((*ROLES, "tool"), repeat=n)])
def test_repairs_are_legal_and_complete(roles):
    cost, steps = repair(list(roles))
    assert [t for _, t, _ in steps if t is not None] == list(range(len(roles)))
    last = None
    for role, _, merged in steps:
        assert role == last if merged else role in NEXT[last]
        last = role
    assert last in (None, "assistant")
    unchanged = [r for r, _, _ in steps] == list(roles) and not any(m for _, _, m in steps)
    assert (cost == 0) == unchanged


@pytest.mark.parametrize("roles", [r for n in range(6) for r in product(ROLES, repeat=n)])
def test_no_repair_costs_less(roles):
    """Least cost over all role sequences that the turns can be kept, merged or filled into."""
    states = {None: 0}
    for role in roles:
        ahead = {}
        for last, cost in states.items():
            options = [(new, (new != role) * RELABEL) for new in NEXT[last]]
            options += [(last, MERGE + (last != role) * RELABEL)] if last else []
            options += [(role, INSERT) for empty in NEXT[last] if role in NEXT[empty]]
            for new, more in options:
                ahead[new] = min(ahead.get(new, 99), cost + more)
        states = ahead
    missing = {None: 0, "assistant": 0, "user": INSERT, "system": 2 * INSERT}
    assert repair(list(roles))[0] == min(cost + missing[s] for s, cost in states.items())


def test_rendering(spark):
    rows = [(1, 2, "assistant", "hello"), (1, 1, "User", "hi"), (1, 1, "User", "hi"),
            (2, 1, "user", "a"), (2, 2, "user", "b <|end|>"), (3, 1, None, None)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    out = {r.conv_id: r for r in format_chats(df).collect()}
    assert out[1].rendered == "<|user|>\nhi\n<|end|>\n<|assistant|>\nhello\n<|end|>\n"
    assert out[1].cost == 0 and "b < |end|>" in out[2].rendered and out[3].n_turns == 2
    assert format_chats(df.limit(0)).count() == 0


def test_long_conversations_are_repaired_in_parts(spark):
    cycle = ["assistant", "user", "user", "tool", "system", "assistant", None, "user"]
    rows = [(1, t, cycle[t * 5 % 8], f"t{t}") for t in range(23)] + [
        (2, None, "user", "no number"), (2, 0, "user", "a"), (2, 1, "assistant", "b"),
        (None, 1, "user", "x"), (None, 1, "user", "y"), (3, 1, "user", "c"), (3, 1, "user", "c")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    whole, parts = {}, {}
    for tasks, out in ((1, whole), (9, parts)):
        for r in format_chats(df, tasks).collect():
            if r.conv_id is not None:
                assert r.conv_id not in out  # one row, however many parts
                out[r.conv_id] = (r.cost, r.n_turns, r.rendered)
    assert {k: v[0] for k, v in whole.items()} == {k: v[0] for k, v in parts.items()}
    assert whole[1][0] == repair([r or "" for _, _, r, _ in rows[:23]])[0]
    for cost, n, text in [*whole.values(), *parts.values()]:
        turns = text.split("\n<|end|>\n")
        assert turns.pop() == "" and len(turns) == n
        roles = [t.split("|>\n")[0].removeprefix("<|") for t in turns]
        assert all(b in NEXT[a] for a, b in zip([None, *roles], roles)) and roles[-1] == "assistant"
    assert [w for w in parts[1][2].split() if w[0] == "t"] == [f"t{t}" for t in range(23)]
    same = spark.createDataFrame([(1, None, "user", f"t{t}") for t in range(50)], df.schema)
    one, many = (format_chats(same, tasks).collect() for tasks in (1, 7))
    assert len(one) == len(many) == 1 and one[0].cost == many[0].cost
    assert [w for w in many[0].rendered.split() if w[0] == "t"] == sorted(f"t{t}" for t in range(50))
    lone = [r.rendered for r in format_chats(df).collect() if r.conv_id is None]
    assert len(lone) == 2
