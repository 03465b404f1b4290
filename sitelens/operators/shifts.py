"""When traffic changed course: the best cut of a daily series into periods.

Every period is described by its own straight line. The cut with the least
squared error plus a price per period is found by dynamic programming over all
cuts, so no date has to be suspected beforehand.
"""

from __future__ import annotations

import math
from datetime import date, timedelta
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens import config as C
from sitelens.operators.audience import typed_views

MIN_DAYS = 14
PRICE = 5.0  # of a period, in noise variances times the logarithm of the days


def best_periods(values: list[int], min_days: int = MIN_DAYS, price: float = PRICE) -> list[int]:
    """First days of the periods of the cheapest cut.

    The noise is half the mean squared difference of neighbouring days. Sums
    are exact, so a series without noise is never cut by rounding errors; ties
    go to fewer periods, then to earlier first days.
    """
    n = len(values)
    jumps = sum((b - a) ** 2 for a, b in zip(values, values[1:]))
    cost = Fraction(price * math.log(n)) * Fraction(jumps, 2 * (n - 1)) if n > 1 else Fraction(0)
    sums = [(0, 0, 0)]
    for t, y in enumerate(values):
        sums.append(tuple(a + b for a, b in zip(sums[-1], (y, y * y, t * y))))

    def error(a: int, b: int) -> Fraction:
        m = b - a
        sy, syy, sty = (y - x for x, y in zip(sums[a], sums[b]))
        spread = m * m * (m * m - 1) // 12  # m times the squared deviations of the days
        tilt = m * sty - (m * (a + b - 1) // 2) * sy
        return Fraction(m * syy - sy * sy, m) - (Fraction(tilt * tilt, m * spread) if spread else 0)

    best: list[tuple | None] = [(Fraction(0), 0, ())] + [None] * n
    for end in range(1, n + 1):
        cuts = [(best[a][0] + error(a, end) + cost, best[a][1] + 1, (*best[a][2], a))
                for a in range(end - min_days + 1) if best[a] is not None]
        best[end] = min(cuts, default=None)
    return list(best[n][2]) if best[n] else [0]


def level_shifts(daily: DataFrame, start: str, end: str, min_days: int = MIN_DAYS,
                 price: float = PRICE) -> DataFrame:
    """Periods of each series (``pagetype``, ``day``, ``views``) from ``start`` to ``end``.

    Days without a row count as 0. Returns ``start_date``, ``end_date``, the
    ``slope`` of the period's line per day and ``level_change``, how far the line
    lies above the previous period's on its first day. A task holds one number
    per day of a series.
    """
    first = date.fromisoformat(start)
    days = (date.fromisoformat(end) - first).days + 1

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        values = [0] * days
        for day, views in zip(series["day"], series["views"]):
            values[(day - first).days] = int(views)
        starts, rows, line = best_periods(values, min_days, price), [], None
        for a, b in zip(starts, [*starts[1:], days]):
            middle, mean = (a + b - 1) / 2, sum(values[a:b]) / (b - a)
            spread = sum((t - middle) ** 2 for t in range(a, b))
            slope = sum((t - middle) * (values[t] - mean) for t in range(a, b)) / spread if spread else 0.0
            level = mean + slope * (a - middle)
            change = None if line is None else level - (line[0] + line[1] * (a - line[2]))
            rows.append((series["pagetype"].iloc[0], first + timedelta(a),
                         first + timedelta(b - 1), slope, change))
            line = level, slope, a
        return pd.DataFrame(rows, columns=["pagetype", "start_date", "end_date", "slope",
                                           "level_change"]).astype({"level_change": object})

    return daily.groupBy("pagetype").applyInPandas(
        cut, "pagetype string, start_date date, end_date date, slope double, level_change double")


def traffic_level_shifts(hits: DataFrame, start: str = C.HITS_START,
                         end: str = C.HITS_END) -> DataFrame:
    """Periods of steady course in the daily page views of each page type."""
    views = typed_views(hits, start, end)
    daily = views.groupBy("pagetype", "day").agg(F.count(F.lit(1)).alias("views"))
    total = hits.sparkSession.createDataFrame([(C.DASHBOARD_ALL_TYPES, start)], "t string, d string")
    some = total.select(F.col("t").alias("pagetype"), F.col("d").cast("date").alias("day"),
                        F.lit(0).cast("bigint").alias("views"))  # there even without any view
    daily = daily.unionByName(some).groupBy("pagetype", "day").agg(F.sum("views").alias("views"))
    return level_shifts(daily, start, end)
