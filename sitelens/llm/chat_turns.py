"""Repairing the roles of chat turns at the least cost, then rendering them.

A legal conversation may open with a system turn, then user and assistant take
turns, and the assistant has the last word. A dynamic program over these
states decides for each turn whether to keep it, merge it into the one before,
give it another role, or put an empty turn of the missing role before it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.batches import map_batches
from sitelens.llm.storage import stored
from sitelens.sources.tables import read_table

ROLES = ("system", "user", "assistant")
NEXT = {None: ("system", "user"), "system": ("user",), "user": ("assistant",),
        "assistant": ("user",)}
MERGE, INSERT, RELABEL = 2, 3, 4  # costs; a turn without a known role is relabelled for 1


def forward(roles: list[str | None], first: str | None) -> tuple[dict, list[dict]]:
    """Least cost to each state after these turns, and the moves that lead there."""
    best = {first: 0}
    back: list[dict] = []
    for role in roles:
        ahead: dict[str, tuple] = {}
        for last, cost in best.items():
            moves = []
            for new in NEXT[last]:
                change = 0 if new == role else RELABEL if role in ROLES else 1
                moves.append((cost + change, new, "keep"))
            if last is not None:
                change = 0 if last == role else RELABEL if role in ROLES else 1
                moves.append((cost + MERGE + change, last, "merge"))
            for empty in NEXT[last]:
                if role in NEXT[empty]:
                    moves.append((cost + INSERT, role, empty))
            for total, new, how in moves:
                if new not in ahead or total < ahead[new][0]:
                    ahead[new] = (total, last, how)
        best = {state: move[0] for state, move in ahead.items()}
        back.append(ahead)
    return best, back


def closed(best: dict) -> dict:
    """Costs with the empty turns that let the assistant have the last word."""
    return {s: c + (0 if s in (None, "assistant") else INSERT if s == "user" else 2 * INSERT)
            for s, c in best.items()}


def repair(roles: list[str | None], first: str | None = None,
           last: str | None = None) -> tuple[int, list[tuple[str, int | None, bool]]]:
    """Least cost and the steps: (role, number of the turn or None, merged).

    For a part of a conversation, ``first`` is the role before it and ``last``
    the role it must end in; without ``last`` the conversation ends here.
    """
    best, back = forward(roles, first)
    steps = []
    if last is None:
        best = closed(best)
        state = min(best, key=lambda s: (best[s], str(s)))
        steps = {"user": [("assistant", None, False)],
                 "system": [("assistant", None, False), ("user", None, False)]}.get(state, [])
    else:
        state = last
    cost = best[state]
    for turn in range(len(roles) - 1, -1, -1):
        _, before, how = back[turn][state]
        steps.append((state, turn, how == "merge"))
        if how in ROLES:
            steps.append((how, None, False))
        state = before
    return cost, steps[::-1]


def known(role: str | None) -> str:
    return (role or "").strip().lower()


def render(roles: list[str | None], texts: list[str | None], first: str | None = None,
           last: str | None = None) -> tuple[int, int, str]:
    """Repair cost, turns opened and rendered text of a conversation or a part.

    A turn is closed by what follows it, so that the parts of a conversation
    put together read like one that was rendered whole.
    """
    cost, steps = repair([known(r) for r in roles], first, last)
    out = []
    for role, turn, merged in steps:
        if merged:
            out.append("\n")
        else:
            out.append(f"\n<|end|>\n<|{role}|>\n" if out or first else f"<|{role}|>\n")
        # a text cannot open a turn of its own: its marks are broken up
        out.append("" if turn is None else (texts[turn] or "").replace("<|", "< |"))
    if last is None and (out or first):
        out.append("\n<|end|>\n")
    return cost, sum(not merged for _, _, merged in steps), "".join(out)


def runs(batches, columns: tuple[str, ...]):
    """Consecutive rows of one (``conv_id``, ``part``) as lists of the columns;
    every row without ``conv_id`` is a run of its own."""
    held, rows = None, []
    for batch in batches:
        for conv, part, *row in zip(*(batch.column(c).to_pylist()
                                      for c in ("conv_id", "part", *columns))):
            if rows and (conv is None or (conv, part) != held):
                yield *held, rows
                rows = []
            held = (conv, part)
            rows.append(row)
    if rows:
        yield *held, rows


def part_ends(rows: DataFrame) -> DataFrame:
    """The roles before and at the end of each part of conversations in parts.

    Every part is reduced to the least cost from each role before it to each
    role at its end; a conversation is then solved over one such row per part.
    """
    def costs(batches):
        for conv, part, turns in runs(batches, ("role",)):
            roles = [known(role) for role, in turns]
            table = [forward(roles, first)[0] for first in (None, *ROLES)]
            yield [[conv], [part], [[best.get(last) for best in table for last in ROLES]]]

    def solve(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part")
        best, back = {None: 0}, []
        for costs in parts["costs"]:
            ahead = {}
            for at, first in enumerate((None, *ROLES)):
                for to, last in enumerate(ROLES):
                    step = costs[at * len(ROLES) + to]
                    if first in best and step is not None and step == step:
                        ahead[last] = min(ahead.get(last, (float("inf"), "")),
                                          (best[first] + step, first or ""))
            best = {state: cost for state, (cost, _) in ahead.items()}
            back.append(ahead)
        ends = closed(best)
        state, firsts, lasts = min(ends, key=lambda s: (ends[s], s)), [], []
        for ahead in reversed(back):
            lasts.append(state if lasts else None)  # the last part closes the conversation
            state = ahead[state][1]
            firsts.append(state or None)
        return pd.DataFrame({"conv_id": parts["conv_id"], "part": parts["part"],
                             "first": firsts[::-1], "last": lasts[::-1]})

    split = (rows.where("conv_id IS NOT NULL").groupBy("conv_id")
             .agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high"))
    turns = (rows.join(split, "conv_id", "left_semi").repartition("conv_id", "part")
             .sortWithinPartitions("conv_id", "part", "turn")
             .select("conv_id", "part", "role"))
    return (map_batches(turns, costs, "conv_id bigint, part bigint, costs array<bigint>")
            .groupBy("conv_id").applyInPandas(
                solve, "conv_id bigint, part bigint, first string, last string"))


def format_chats(turns: DataFrame, tasks: int | None = None) -> DataFrame:
    """Repaired and rendered conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per conversation: ``conv_id``, ``cost`` of the repair,
    ``n_turns`` and ``rendered``. Turns are dealt to tasks (as many as the
    session shuffles to, unless ``tasks`` says) by their order, so a long
    conversation is worked on in parts, also when its turns share a number. The
    parts are repaired as one conversation and put together at the end.

    Turns are taken in order, those without a number first, ties by role and
    text; exact repeats of a turn count once. NULL texts count as empty, unknown
    roles are relabelled, a row without ``conv_id`` is a conversation of its
    own, other columns are ignored, and an empty table gives no rows.
    """
    def make(batches):
        for conv, part, rows in runs(batches, ("mark", "role", "text")):
            first = last = None
            if not rows[0][0]:
                _, first, last = rows.pop(0)
            done = render([role for _, role, _ in rows], [text for *_, text in rows], first, last)
            yield [[conv], [part], *([x] for x in done)]

    lone = F.xxhash64("turn", "role", "text")  # only spreads rows without conv_id
    order = ["conv_id", "turn", "role", F.left("text", F.lit(32)), F.xxhash64("text")]
    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role",
                        "text").distinct()
    rows = (rows.repartitionByRange(*([tasks] if tasks else []), *order)
            .sortWithinPartitions(*order).withColumn("turn", F.monotonically_increasing_id()))
    # the number's upper bits name the task that gave it
    rows = stored(rows.withColumn("part", F.shiftrightunsigned("turn", 33)), "turns")
    ends = part_ends(rows).select("conv_id", "part", F.lit(None).cast("bigint").alias("turn"),
                                  F.col("first").alias("role"), F.col("last").alias("text"),
                                  F.lit(False).alias("mark"))
    marked = rows.withColumn("mark", F.lit(True)).unionByName(ends)
    marked = (marked.repartition("conv_id", "part", F.when(F.col("conv_id").isNull(), lone))
              .sortWithinPartitions("conv_id", "part", "mark", "turn"))
    parts = map_batches(marked, make, "conv_id bigint, part bigint, cost bigint, n_turns bigint, "
                                      "rendered string")
    texts = F.array_sort(F.collect_list(F.struct("part", "rendered")))
    whole = (parts.where("conv_id is not null").groupBy("conv_id")
             .agg(F.sum("cost").alias("cost"), F.sum("n_turns").alias("n_turns"),
                  F.array_join(F.transform(texts, lambda x: x["rendered"]), "").alias("rendered")))
    return whole.unionByName(parts.where("conv_id is null").drop("part"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation of ``conversations``, repaired and rendered."""
    return format_chats(read_table(spark, data_dir, "conversations"))
