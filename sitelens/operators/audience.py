"""Different visitors per page type between any two days.

Distinct visitors of several days cannot be added up. Each visit day of a
person is therefore kept with the visit day before it: within a range, a person
is counted on the day whose predecessor lies before the range, which is exactly
one day. Counts per pair of such days add up to the exact number for any range,
and there are only as many of them as there are pairs of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens import config as C
from sitelens.functions import classify as K
from sitelens.operators import hits as H


def typed_views(hits: DataFrame, start: str, end: str) -> DataFrame:
    """Page views in [start, end], each once under its page type and once under
    all page types together: ``pagetype``, ``day``, ``user_id``."""
    views = (H.unique_hits(H.in_range(hits, start, end),
                           ["ts", "user_id", "eventName", "pagePath", "pageTitle"])
             .filter(H.is_page_view(F.col("eventName"))))
    types = F.array(K.pagetype(F.col("pagePath"), F.col("pageTitle")), F.lit(C.DASHBOARD_ALL_TYPES))
    return views.select(F.explode(types).alias("pagetype"), F.to_date("ts").alias("day"), "user_id")


def first_days(views: DataFrame, start: str) -> DataFrame:
    """Users per page type, visit ``day`` and the first day of ranges, ``since``,
    from which on that day is their first: the day after their visit before."""
    days = views.select("pagetype", "user_id", "day").distinct()
    before = F.lag("day").over(Window.partitionBy("pagetype", "user_id").orderBy("day"))
    return (days.select("pagetype", "day", F.coalesce(F.date_add(before, 1), F.lit(start).cast("date"))
                        .alias("since"))
            .groupBy("pagetype", "day", "since").agg(F.count(F.lit(1)).alias("users")))


def unique_visitors_any_range(hits: DataFrame, start: str = C.HITS_START,
                              end: str = C.HITS_END) -> DataFrame:
    """Exact distinct visitors per page type for every pair of days in [start, end].

    After the counts per pair of days, all work is on one row per page type and
    pair of days, however much traffic there is.
    """
    c = F.col
    counts = first_days(typed_views(hits, start, end), start)
    every_day = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    every_type = counts.select("pagetype").union(
        hits.sparkSession.createDataFrame([(C.DASHBOARD_ALL_TYPES,)], "pagetype string")).distinct()
    grid = (every_type.withColumn("day", F.explode(every_day))
            .withColumn("since", F.explode(F.sequence(F.lit(start).cast("date"), "day"))))
    # users whose first visit in a range starting at ``since`` is on ``day`` ...
    first = F.sum("users").over(Window.partitionBy("pagetype", "day").orderBy("since"))
    # ... add up over the days of the range
    total = F.sum("first").over(Window.partitionBy("pagetype", "since").orderBy("day"))
    return (grid.join(counts, ["pagetype", "day", "since"], "left")
            .withColumn("first", F.coalesce(first, F.lit(0)))
            .select("pagetype", c("since").alias("start_date"), c("day").alias("end_date"),
                    total.alias("users")))
