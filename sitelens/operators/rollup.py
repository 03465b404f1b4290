"""Daily page rollup and the page engagement fact.

The rollup pairs every page-report row of a page-day with every event row of
the same page-day and sums over the pairs, so page views are multiplied by the
day's event rows and engaged sessions by the page rows. The literal
many-to-many join is quadratic in the rows of a busy page-day. Here each side
is reduced first and the join is many-to-one:

1. event side, per (date, path): row count ``n``, engaged-session sum ``E``,
   the two means and the two most common labels;
2. page side, per output group: row count ``m`` and page-view sum ``V``;
3. left join on (date, path);
4. inflated totals ``V * max(n, 1)`` and ``m * E``.

Means and modes carry over unchanged, because the join repeats every event row
``m`` times within a group. ``inflated=False`` returns the plain ``V`` and
``E`` instead, the corrected reading of the same data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLLUP_KEYS = ["pageview_date", "pagepath", "pagetitle", "pagereferrer",
               "referrer_platform", "pagetype"]

ROLLUP_COLUMNS = ROLLUP_KEYS + [
    "total_pageviews", "total_engaged_sessions", "avg_engagement_duration", "bounce_rate",
    "most_common_time_bucket", "most_common_source", "most_common_pagetype",
]
FACT_COLUMNS = ROLLUP_COLUMNS + ["engagement_score"]


def engagement_by_page_day(stg_engagement: DataFrame) -> DataFrame:
    """One row per (event_date, pagepath): counts, sums, means and modes.

    ``mode`` keeps a count per distinct label inside the aggregation buffer, and
    there are only a handful of labels, so a hot page-day stays cheap and the
    partial aggregate runs before the shuffle.
    """
    c = F.col
    return (
        stg_engagement
        .groupBy(c("event_date").alias("pageview_date"), c("pagepath"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("engagedsessions").alias("_e"),
            F.avg("averagesessionduration").alias("avg_engagement_duration"),
            F.avg("bouncerate").alias("bounce_rate"),
            F.mode("eventtimebucket", deterministic=True).alias("most_common_time_bucket"),
            F.mode("session_channel", deterministic=True).alias("most_common_source"),
        )
    )


def page_daily_rollup(stg_pageviews: DataFrame, stg_engagement: DataFrame,
                      inflated: bool = True) -> DataFrame:
    """The daily page rollup, with the join's inflated totals by default."""
    c = F.col
    pages = stg_pageviews.groupBy(*ROLLUP_KEYS).agg(
        F.count(F.lit(1)).alias("_m"),
        F.sum("screenpageviews").alias("_v"),
    )
    events = engagement_by_page_day(stg_engagement)
    joined = pages.join(events, ["pageview_date", "pagepath"], "left")
    if inflated:
        total_pageviews = c("_v") * F.coalesce(c("_n"), F.lit(1))
        total_engaged = c("_m") * c("_e")
    else:
        total_pageviews = c("_v")
        total_engaged = c("_e")
    return joined.select(
        *ROLLUP_KEYS,
        total_pageviews.cast("long").alias("total_pageviews"),
        total_engaged.cast("long").alias("total_engaged_sessions"),
        "avg_engagement_duration",
        "bounce_rate",
        "most_common_time_bucket",
        "most_common_source",
        c("pagetype").alias("most_common_pagetype"),
    )


def with_engagement_score(rollup: DataFrame) -> DataFrame:
    return rollup.withColumn(
        "engagement_score", (F.col("total_pageviews") * F.col("total_engaged_sessions")).cast("long"))


def fact_blog_engagement(rollup: DataFrame, cap: int | None = 100) -> DataFrame:
    """The rollup with an engagement score, keeping rows whose inflated page
    views stay under ``cap`` (a NULL total is dropped). ``cap=None`` keeps all."""
    kept = rollup if cap is None else rollup.filter(F.col("total_pageviews") < cap)
    return with_engagement_score(kept).select(*FACT_COLUMNS)
