"""Hard negatives for contrastive training: close rows of another label.

For each anchor and each of its closest rows of the same label, the positives,
the closest rows of other labels are wanted whose score lies in a range below
the positive's. Those ranges overlap, so they are not searched one by one: the
positives' upper limits split the scores into disjoint slots, every task keeps
the best few rows per slot, and the rows of a range are the best of its slot
and all slots below.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm.batches import map_batches
from sitelens.llm.storage import stored

POSITIVES, NEGATIVES = 5, 3
LOW, HIGH = 50, 95      # per cent of a positive's score that its negatives lie between
ANCHORS = 32_768        # anchors that a task holds
VECTORS = 2_048         # vectors of a block while there are few of them ...
MOST_BLOCKS = 1_024     # ... and blocks of vectors when there are many
CELLS = 1 << 21         # scores computed at once


class BestRows:
    """The ``k`` highest scores of each group so far, ties to the least id."""

    def __init__(self, groups: int, k: int):
        self.k = k
        self.floor = np.full(groups, -np.inf)  # a lower score cannot enter the group any more
        self.rows = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, group: np.ndarray, score: np.ndarray, vec: np.ndarray) -> None:
        new = score >= self.floor[group]
        if not new.any():
            return
        group, score, vec = (np.concatenate([old, x[new]])
                             for old, x in zip(self.rows, (group, score, vec)))
        order = np.lexsort((vec, -score, group))
        group, score, vec = group[order], score[order], vec[order]
        starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        rank = np.arange(len(group)) - np.repeat(starts, np.diff(np.append(starts, len(group))))
        full = rank == self.k - 1
        self.floor[group[full]] = score[full]
        kept = rank < self.k
        self.rows = group[kept], score[kept], vec[kept]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, padded with zeros to the widest."""
    sizes = np.diff(np.asarray(column.offsets).astype(np.int64))
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _best_rows(pairs: DataFrame, width: int, groups: int, k: int, choose: Callable) -> DataFrame:
    """The best rows (``anchor_id``, ``slot``, ``score``, ``vec_id``) of each pair of blocks.

    ``choose(anchors, scores, vectors, best)`` names the cells that count as
    anchor numbers, vector numbers and slots.
    """
    def finish(anchors, best):
        group, score, vec = best.rows
        return [pa.array(anchors["vec_id"][group // groups]), pa.array((group % groups).astype("i4")),
                pa.array(score.astype(np.int64)), pa.array(vec)]

    def run(batches):
        held, parts, anchors, best = None, [], None, None
        for batch in batches:
            keys = batch.column("pair").to_numpy() * 2 + batch.column("kind").to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
            for a, b in zip(starts, np.append(starts[1:], len(keys))):
                pair, kind = divmod(int(keys[a]), 2)
                if pair != held:
                    if best is not None:
                        yield finish(anchors, best)
                    held, parts, anchors, best = pair, [], None, None
                rows = {c: batch.column(c).slice(a, b - a).to_numpy()
                        for c in ("vec_id", "label")}
                for c in ("v", "limits"):
                    rows[c] = _matrix(batch.column(c).slice(a, b - a),
                                      width if c == "v" else groups + 1)
                if kind == 0:
                    parts.append(rows)
                    continue
                if not parts:
                    continue
                if best is None:
                    anchors = {c: np.concatenate([p[c] for p in parts]) for c in rows}
                    best = BestRows(len(anchors["vec_id"]) * groups, k)
                step = max(1, CELLS // len(anchors["vec_id"]))
                for at in range(0, b - a, step):
                    part = {c: x[at:at + step] for c, x in rows.items()}
                    scores = anchors["v"] @ part["v"].T
                    anchor, vec, slot = choose(anchors, scores, part, best)
                    best.add(anchor * groups + slot, scores[anchor, vec], part["vec_id"][vec])
        if best is not None:
            yield finish(anchors, best)

    found = map_batches(pairs.repartition("pair").sortWithinPartitions("pair", "kind"), run,
                        "anchor_id bigint, slot int, score bigint, vec_id bigint")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _positives(anchors, scores, part, best):
    near = scores >= best.floor[:, None]
    near &= anchors["label"][:, None] == part["label"]
    near &= anchors["vec_id"][:, None] != part["vec_id"]
    anchor, vec = np.nonzero(near)
    return anchor, vec, np.zeros(len(anchor), np.int64)


def _negatives(anchors, scores, part, best):
    limits = anchors["limits"]  # upper limits from high to low, then the least lower limit
    near = scores <= limits[:, :1]
    near &= scores >= limits[:, -1:]
    near &= anchors["label"][:, None] != part["label"]
    anchor, vec = np.nonzero(near)
    slot = (limits[anchor, :-1] >= scores[anchor, vec][:, None]).sum(1) - 1
    return anchor, vec, slot


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES,
                        negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH) -> DataFrame:
    """Hard negatives of ``vectors`` (``vec_id``, ``label``, ``embedding`` of whole numbers).

    Anchors are the rows for which ``is_anchor`` holds; all rows are searched.
    Scores are inner products, higher ones come first, ties by the smaller id.
    For each anchor and each of its first ``positives`` other rows of the same
    label, returns the first ``negatives`` rows of other labels that score from
    ``low`` to ``high`` per cent of the positive: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows without id, label or vector, or with a component that is NULL or not
    finite, take no part. Of rows that share an id, the one with the least label
    and vector does. Shorter vectors count as padded with zeros, other columns
    are ignored, and an empty table gives an empty result. Scores are exact
    while they stay below 2**53.
    """
    c = F.col
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(c("vec_id").cast("bigint"), c("label").cast("bigint"),
                           c("embedding").cast("array<double>").alias("v"),
                           is_anchor.alias("anchor"))
            .where("vec_id is not null and label is not null and v is not null").where(sound)
            .groupBy("vec_id").agg(F.min(F.struct("label", "v", "anchor")).alias("row"))
            .select("vec_id", "row.*"))
    rows = stored(rows, "vectors")
    count, chosen, width = rows.agg(F.count("*"), F.count_if("anchor"),
                                    F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    blocks = min(MOST_BLOCKS, -(-count // VECTORS) or 1)
    anchor_blocks = -(-chosen // ANCHORS) or 1
    spread = F.xxhash64("vec_id")
    none = F.array().cast("array<double>")
    found = rows.select("vec_id", "label", "v", none.alias("limits"), F.lit(1).alias("kind"),
                        F.pmod(spread, F.lit(blocks)).alias("block"),
                        F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))).alias("mine"))

    def paired(anchors: DataFrame) -> DataFrame:
        """Every block of anchors with every block of vectors, the anchors first."""
        dealt = anchors.select(
            "vec_id", "label", "v", "limits", F.lit(0).alias("kind"),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
            .alias("block"), F.pmod(spread, F.lit(anchor_blocks)).cast("int").alias("mine"))
        return dealt.unionByName(found).select(
            (c("mine") * F.lit(blocks) + c("block")).cast("bigint").alias("pair"), "kind",
            "vec_id", "label", "v", "limits")

    anchors = rows.where("anchor")
    close = stored(_best_rows(paired(anchors.withColumn("limits", none)), width, 1, positives,
                              _positives), "positives")
    # whole scores s with low * p <= 100 * s <= high * p
    upper = F.expr(f"(score * {high} - pmod(score * {high}, 100)) div 100")
    lower = F.expr(f"-((-score * {low} - pmod(-score * {low}, 100)) div 100)")
    close = close.select("anchor_id", c("rank").alias("place"), c("vec_id").alias("positive_id"),
                         c("score").alias("positive_score"), upper.alias("upper"),
                         lower.alias("lower"))
    tops = F.transform(F.array_sort(F.collect_list(F.struct("place", "upper"))), lambda x: x["upper"])
    limits = close.groupBy(c("anchor_id").alias("vec_id")).agg(F.concat(
        tops, F.array_repeat(F.lit(None).cast("bigint"), F.lit(positives) - F.count("*").cast("int")),
        F.array(F.min("lower"))).alias("limits"))
    limits = limits.withColumn("limits", F.transform(
        "limits", lambda x: F.coalesce(x.cast("double"), F.lit(float("-inf")))))
    slots = _best_rows(paired(anchors.join(limits, "vec_id")), width, positives, negatives,
                       _negatives)
    # higher slots hold higher scores, so a range's rows are the first from its own slot down
    slots = slots.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct(
        (-c("score")).alias("order"), "vec_id", "slot"))).alias("rows"))
    first = F.slice(F.filter("rows", lambda x: x["slot"] >= c("place") - 1), 1, negatives)
    return (close.join(slots, "anchor_id")
            .select("anchor_id", "positive_id", "positive_score", "lower",
                    F.posexplode(first).alias("before", "row"))
            .select("anchor_id", "positive_id", (c("before") + 1).alias("rank"),
                    c("row.vec_id").alias("negative_id"), "positive_score",
                    (-c("row.order")).alias("negative_score"), "lower")
            .where("negative_score >= lower").drop("lower"))
