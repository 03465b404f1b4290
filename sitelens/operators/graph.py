"""Navigation graph and channel-path models.

* :func:`page_rank` runs PageRank by power iteration over the page transition
  graph, entirely as DataFrame joins and aggregates. Each step is one join of
  the ranks with the edges (both keyed by page) and one aggregate by target.
  The only values brought to the driver are two sums per step: the rank mass
  of pages without outgoing edges and the change since the last step.
* :func:`markov_attribution` builds each visitor's ordered source path, counts
  the transitions between sources, and solves the removals of the resulting
  absorbing chain in blocks that are spread over the executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.operators import hits as H
from sitelens.operators.sequences import hour_bucket, with_previous
from sitelens.session import shared_dir

DAMPING = 0.85


def _weighted_graph(transitions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges without self-loops, and every node with its in and out weight."""
    c = F.col
    edges = (transitions.filter(c("from_page") != c("to_page"))
             .select(c("from_page").alias("src"), c("to_page").alias("dst"),
                     c("transitions").alias("w")))
    out_w = edges.groupBy(c("src").alias("node")).agg(F.sum("w").alias("out_weight"))
    in_w = edges.groupBy(c("dst").alias("node")).agg(F.sum("w").alias("in_weight"))
    nodes = (out_w.join(in_w, "node", "full")
             .select("node", F.coalesce("in_weight", F.lit(0)).cast("long").alias("in_weight"),
                     F.coalesce("out_weight", F.lit(0)).cast("long").alias("out_weight")))
    return edges, nodes


def page_rank(transitions: DataFrame, damping: float = DAMPING,
              tol: float = 1e-9) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread evenly.

    r(p) = (1 - d)/N + d * (sum over q->p of r(q) w(q,p)/W(q) + D/N), where D is
    the rank of pages with no outgoing edge. Iterates until the L1 change is
    below ``tol``; it shrinks by ``damping`` at least in every step. Each step reads the previous ranks twice (through the edges
    and directly), so the ranks are checkpointed at every step: the plan stays
    one step deep instead of doubling, and a lost executor costs one step. The
    checkpoint folder is the cluster's shared one; ranks have one row per page.
    """
    spark = transitions.sparkSession
    shared_dir(spark)
    c = F.col
    edges, nodes = _weighted_graph(transitions)
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(c("node").alias("pagePath"), F.lit(0.0).alias("pagerank"),
                            "in_weight", "out_weight")
    probs = (edges.join(nodes.select(c("node").alias("src"), "out_weight"), "src")
             .select("src", "dst", (c("w") / c("out_weight")).alias("p"))
             .checkpoint())
    dangling = c("out_weight") == 0
    ranks = nodes.select("node", dangling.alias("dangling"), F.lit(1.0 / n).alias("r"))
    d_mass = ranks.agg(F.sum(F.when(c("dangling"), c("r")))).collect()[0][0] or 0.0
    while True:
        flow = (probs.join(ranks.select(c("node").alias("src"), "r"), "src")
                .groupBy(c("dst").alias("node")).agg(F.sum(c("r") * c("p")).alias("inflow")))
        new = (ranks.join(flow, "node", "left")
               .select("node", "dangling",
                       (F.lit((1 - damping) / n) + damping * (
                           F.coalesce(c("inflow"), F.lit(0.0)) + F.lit(d_mass / n))).alias("r"),
                       c("r").alias("_old")))
        new = new.checkpoint()
        stats = new.agg(F.sum(F.abs(c("r") - c("_old"))),
                        F.sum(F.when(c("dangling"), c("r")))).collect()[0]
        ranks = new.drop("_old")
        d_mass = stats[1] or 0.0
        if stats[0] < tol:
            break
    return (ranks.join(nodes, "node")
            .select(c("node").alias("pagePath"), c("r").alias("pagerank"),
                    "in_weight", "out_weight"))


# ------------------------------------------------------------ Markov attribution

# Path states that are not traffic sources.
START, CONVERSION, NULL = "<start>", "<conversion>", "<null>"
CELLS = 4_000_000  # numbers that one step of a solve holds


def _previous_by_user(sessions: DataFrame) -> DataFrame:
    """Each session with the source of the same user's previous session, in
    (start, session_id) order; found per (user, hour) and stitched, so a user
    with a huge history never sits in one task."""
    c = F.col
    out = with_previous(sessions, "user_id", ["start", "session_id"], ["sessionSource"],
                        hour_bucket("start"))
    return (out.withColumnRenamed("prev_sessionSource", "prev_source")
            .withColumn("is_first", ~c("has_prev")).drop("has_prev"))


def channel_transitions(hits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """State transition counts of all visitor paths, and the converting users.

    A path lists a user's session sources in order up to and including the
    first converting session, starts at (start) and ends at (conversion) or
    (null).
    """
    c = F.col
    sessions = H.session_touches(hits)
    first_conv = (sessions.filter(c("converted")).groupBy("user_id")
                  .agg(F.min(F.struct("start", "session_id")).alias("_conv")))
    path = (sessions.join(first_conv, "user_id", "left")
            .filter(c("_conv").isNull() | (F.struct("start", "session_id") <= c("_conv"))))
    path = _previous_by_user(path)
    steps = path.select(F.when(c("is_first"), F.lit(START)).otherwise(c("prev_source"))
                        .alias("src"), c("sessionSource").alias("dst"))
    ends = (path.groupBy("user_id")
            .agg(F.max_by("sessionSource", F.struct("start", "session_id")).alias("src"),
                 F.max(c("_conv").isNotNull()).alias("converted"))
            .select("src", F.when(c("converted"), F.lit(CONVERSION)).otherwise(F.lit(NULL))
                    .alias("dst")))
    counts = steps.unionByName(ends).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    converters = first_conv.select("user_id")
    return counts, converters


def _eliminate(edges: pd.DataFrame) -> list[tuple[str, dict, float, list]]:
    """Take the states out of the chain one by one, the start last.

    Each state's transitions are passed on to those that lead to it. Per state:
    its transitions at that time, their sum, and the share each predecessor
    passes on. Only sums of counts occur, so nothing cancels out however
    often visitors go back and forth.
    """
    onward: dict[str, dict[str, float]] = {}
    leading: dict[str, set[str]] = {}
    for src, dst, n in zip(edges["src"], edges["dst"], edges["n"].astype(float)):
        if src != dst:
            onward.setdefault(src, {})[dst] = n
            leading.setdefault(dst, set()).add(src)
    order = sorted(onward, key=lambda s: (s == START,
                                          len(onward[s]) * len(leading.get(s, ())), s))
    steps = []
    for state in order:
        row = onward.pop(state)
        total = sum(row.values())
        for dst in row:
            leading[dst].discard(state)
        passed = []
        for src in leading.pop(state, ()):
            share = onward[src].pop(state) / total
            passed.append((src, share))
            for dst, n in row.items():
                if dst != src:
                    onward[src][dst] = onward[src].get(dst, 0.0) + share * n
                    leading[dst].add(src)
        steps.append((state, row, total, passed))
    return steps


def removal_effects(removed: list, edges: pd.DataFrame) -> list[float]:
    """Removal effect of each given source in the absorbing chain whose
    transition counts ``edges`` lists. Removing a source sends every transition
    into it to (null), so its own chance of a conversion counts as zero.

    The conversions lost are those of paths that reach the source: the chance
    to reach it from the start times its own chance of a conversion. Both
    follow from one elimination of the chain, whatever the length of paths.
    """
    steps = _eliminate(edges)
    place = {name: i for i, name in enumerate([s[0] for s in steps] + [CONVERSION])}
    effects = []
    width = max(1, CELLS // len(place))  # removals solved side by side
    for at in range(0, len(removed), width):
        part = [place[s] for s in removed[at:at + width]]
        # column 0: chance of a conversion; others: visits to a source, in some unit
        x = np.zeros((len(place), 1 + len(part)))
        x[part, np.arange(1, 1 + len(part))] = 1.0
        for state, _, _, passed in steps:
            for src, share in passed:
                x[place[src]] += share * x[place[state]]
        x[place[CONVERSION], 0] = 1.0
        for state, row, total, _ in reversed(steps):
            for dst, n in row.items():
                if dst != NULL:
                    x[place[state]] += n * x[place[dst]]
            x[place[state]] /= total
        start = x[place[START]]
        reached = start[1:] / x[part, np.arange(1, 1 + len(part))]
        effects.extend(reached * x[part, 0] / start[0] if start[0] > 0 else np.zeros(len(part)))
    return [float(e) for e in effects]


def markov_attribution(hits: DataFrame, removals_per_task: int = 256) -> DataFrame:
    """Conversions credited to sources by their removal effect.

    Removals are dealt out in blocks. Each block gets the transition table,
    which has one row per pair of sources that follow each other, however many
    visits there are, and solves its removals from it.
    """
    c = F.col
    shared_dir(hits.sparkSession)
    counts, converters = channel_transitions(hits)
    no_source = F.lit("\u0000")
    counts = counts.select(F.coalesce("src", no_source).alias("src"),
                           F.coalesce("dst", no_source).alias("dst"), "n").checkpoint()
    sources = (counts.where(~c("dst").isin(CONVERSION, NULL))
               .select(c("dst").alias("source")).distinct())
    blocks = -(-sources.count() // removals_per_task)
    if not blocks:
        return sources.select(c("source").alias("sessionSource"), F.lit(0.0).alias("removal_effect"),
                              F.lit(0.0).alias("attributed"))

    def solve(removed: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
        names = removed["source"].tolist()
        return pd.DataFrame({"source": names, "effect": removal_effects(names, edges)})

    dealt = sources.withColumn("block", F.pmod(F.xxhash64("source"), F.lit(blocks)))
    used = F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))
    copies = (counts.withColumn("block", F.explode(used))
              .join(dealt.select("block").distinct(), "block", "left_semi"))
    effects = (dealt.groupBy("block").cogroup(copies.groupBy("block"))
               .applyInPandas(solve, "source string, effect double").checkpoint())
    total = effects.agg(F.sum("effect")).first()[0]
    share = c("effect") * (converters.count() / total) if total else F.lit(0.0)
    return effects.select(F.nullif("source", no_source).alias("sessionSource"),
                          c("effect").alias("removal_effect"), share.alias("attributed"))
