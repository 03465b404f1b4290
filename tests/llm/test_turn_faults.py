"""Faults and repairs of conversations against every possible repair; the chat
turns are made up for the test."""

from __future__ import annotations

import random
import re
from functools import cache

from sitelens.llm.turn_faults import repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FIELDS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def expected(rows: list[tuple]) -> tuple:
    """Faults and the best of all repairs with up to two empty turns in a row."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    rows = [(t, role or "", text or "") for t, role, text in rows]
    faults, seen = [], set()
    for _, role, text in rows:
        shown = re.sub(r"[\x20\x09-\x0d]+\Z", "", text)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen
                      else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def repairs(at: int, roles: str, inserted: int) -> tuple | None:
        """Least (cost, audit, turns) from turn ``at`` on, after turns with these initials."""
        if not re.fullmatch(r"s?(ua)*u?", roles):
            return None
        found = [(0, "", ())] if at == len(rows) and re.fullmatch(r"(s?(ua)+)?", roles) else []

        def step(cost, initial, turn, *after):
            rest = repairs(*after)
            if rest:
                found.append((cost + rest[0], initial + rest[1], turn + rest[2]))

        if at < len(rows):
            _, role, text = rows[at]
            step(4, "D", (), at + 1, roles, 0)
            if faults[at] not in ("blank", "duplicate"):
                cut = 3 * (faults[at] == "truncated")
                step(cut, "K", ((role, text),), at + 1, roles + (role[:1] or "?"), 0)
                for new in ("user", "assistant"):
                    step(cut + 3, "R", ((new, text),), at + 1, roles + new[0], 0)
        if inserted < 2:
            for new in ("user", "assistant"):
                step(3, "I", ((new, ""),), at, roles + new[0], inserted + 1)
        return min(found, default=None)

    cost, audit, turns = repairs(0, "", 0)
    numbers = [t for t, *_ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit), turns


def check(spark, rows: list[tuple]):
    summary, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: tuple(r[f] for f in FIELDS) for r in summary.collect()}
    turns: dict = {conv: [] for conv in found}
    for r in sorted(repaired.collect(), key=lambda r: (r.at, r.step)):
        turns[r.conv_id].append((r.role, r.text))
    groups: dict = {}
    for conv, *row in rows:
        groups.setdefault(conv, []).append(tuple(row))
    assert set(found) == set(groups)
    for conv, group in groups.items():
        want, want_turns = expected(group)
        assert (found[conv], tuple(turns[conv])) == (want, want_turns), group


def test_against_every_repair(spark):
    pick = random.Random(5)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None, ""]
    texts = ["Yes.", "No!", "cut off", "  \t", "", None, "Why? \n", "é"]
    rows = [(conv, pick.choice([None, *range(6)]), pick.choice(roles), pick.choice(texts))
            for conv in [None, *range(150)] for _ in range(pick.randint(1, 6))]
    check(spark, rows)


def test_a_sound_conversation_stays_as_it_is(spark):
    rows = [(7, 0, "system", "Be kind."), (7, 1, "user", "Hello."), (7, 2, "assistant", "Hi!")]
    summary, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(r) for r in summary.collect()] == [(7, 0, 0, 0, 0, 0, 0, "KKK")]
    assert repaired.count() == 3


def test_one_long_conversation_is_spread_over_tasks(spark):
    n = 20_000
    turns = spark.range(n).selectExpr(
        "1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role",
        "concat('turn ', id, '.') text", "'x' at", "'y' symbols")
    more = spark.range(3000).selectExpr("1L conv_id", "cast(null as bigint) turn", "'user' role",
                                        "'same.' text", "'x' at", "'y' symbols")
    summary, repaired = repair_conversations(turns.unionByName(more))
    row = summary.first()
    assert (row.gaps, row.duplicate, row.truncated, row.illegal) == (0, 2999, 0, 3000)
    assert row.audit == "K" + "D" * 2999 + "I" + "K" * n and row.cost == 4 * 2999 + 3
    assert repaired.count() == n + 2
    order = [r.text for r in repaired.orderBy("at", "step").select("text").collect()]
    assert order == ["same.", ""] + [f"turn {i}." for i in range(n)]


def test_an_empty_table(spark):
    summary, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert summary.count() == repaired.count() == 0
