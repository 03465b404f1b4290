"""Hard negatives against a search of every row for every anchor."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sitelens.llm import hard_negatives as N

SCHEMA = "vec_id bigint, label int, embedding array<double>, score string, slot string"


def expected(rows: list[tuple]) -> set[tuple]:
    out = set()
    for anchor, label, vector in rows:
        if anchor % 5:
            continue
        scored = sorted((-int(sum(a * b for a, b in zip(vector, v))), vec, mark)
                        for vec, mark, v in rows if vec != anchor)
        for score, positive, _ in [x for x in scored if x[2] == label][:5]:
            found = [(-s, vec) for s, vec, mark in scored
                     if mark != label and 50 * -score <= 100 * -s <= 95 * -score]
            out |= {(anchor, positive, rank, vec, -score, s)
                    for rank, (s, vec) in enumerate(found[:3], 1)}
    return out


def mined(spark, rows: list[tuple]) -> list[tuple]:
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    return [tuple(r) for r in N.mine_hard_negatives(df, F.col("vec_id") % 5 == 0).collect()]


def made_up(n: int, seed: int) -> list[tuple]:
    pick = random.Random(seed)
    return [(i - 20, pick.randrange(3), [float(pick.randint(-6, 9)) for _ in range(5)])
            for i in range(n)]


def test_against_every_row(spark, monkeypatch):
    rows = made_up(300, 1)
    want = expected(rows)
    for vectors, anchors, cells in ((2048, 32_768, 1 << 21), (50, 20, 64)):
        monkeypatch.setattr(N, "VECTORS", vectors)
        monkeypatch.setattr(N, "ANCHORS", anchors)
        monkeypatch.setattr(N, "CELLS", cells)
        got = mined(spark, rows)
        assert len(got) == len(set(got)) and set(got) == want
    assert any(r[4] == 0 for r in want) or len(want) > 500


def test_odd_rows(spark):
    rows = made_up(60, 2)
    odd = [(1000, None, [1.0] * 5), (1005, 1, None), (1010, 1, [1.0, None, 1.0, 1.0, 1.0]),
           (1015, 1, [float("nan")] * 5), (1020, 1, [float("inf")] * 5), (None, 1, [9.0] * 5)]
    assert set(mined(spark, rows + odd + rows[:30])) == expected(rows)
    short = [(0, 1, [2.0]), (1, 1, [4.0, 4.0]), (2, 2, [3.0]), (3, 2, [])]
    assert mined(spark, short) == [(0, 1, 1, 2, 8, 6)]


def test_few_rows(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(0, 1, [1.0])]) == []
    assert mined(spark, [(1, 1, [1.0]), (2, 2, [1.0])]) == []
