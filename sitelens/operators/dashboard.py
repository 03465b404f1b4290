"""Dashboard queries over the fact tables.

Every function takes typed arguments (never SQL text) and returns a lazy
DataFrame. Date filters are plain column predicates, so on a fact table
partitioned by its date column they prune partitions at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens import config as C


def all_page_types(pagetype: str | None) -> bool:
    return pagetype is None or pagetype == "" or pagetype == C.DASHBOARD_ALL_TYPES


def filter_date_range(df: DataFrame, column: str, start: str, end: str) -> DataFrame:
    """Inclusive date range."""
    return df.filter(F.col(column).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def filter_page_type(df: DataFrame, pagetype: str | None, column: str = "pagetype") -> DataFrame:
    """Exact page type, or no filter for none, '' and 'All Page Types'."""
    return df if all_page_types(pagetype) else df.filter(F.col(column) == F.lit(pagetype))


def _zero(col: Column, zero) -> Column:
    return F.coalesce(col, F.lit(zero))


def page_types(fact_blog: DataFrame) -> DataFrame:
    return fact_blog.select("pagetype").filter(F.col("pagetype").isNotNull()).distinct()


def kpis(fact_blog: DataFrame, start: str = C.DEFAULT_START, end: str = C.DEFAULT_END,
         pagetype: str | None = None) -> DataFrame:
    """One row of headline numbers; unweighted means of the rows' values."""
    rows = filter_page_type(filter_date_range(fact_blog, "pageview_date", start, end), pagetype)
    return rows.agg(*_headline())


def _headline() -> list[Column]:
    return [
        _zero(F.sum("total_pageviews"), 0).cast("long").alias("total_pageviews"),
        _zero(F.sum("total_engaged_sessions"), 0).cast("long").alias("total_engaged_sessions"),
        _zero(F.avg("avg_engagement_duration"), 0.0).alias("avg_engagement_duration"),
        F.avg("bounce_rate").alias("avg_bounce_rate"),
    ]


def kpis_by_type(fact_blog: DataFrame, start: str = C.DEFAULT_START,
                 end: str = C.DEFAULT_END) -> DataFrame:
    """The headline numbers of every page type in one pass."""
    rows = filter_date_range(fact_blog, "pageview_date", start, end)
    return rows.filter(F.col("pagetype").isNotNull()).groupBy("pagetype").agg(*_headline())


def pageviews_timeline(fact_blog: DataFrame, start: str = C.DEFAULT_START,
                       end: str = C.DEFAULT_END, pagetype: str | None = None) -> DataFrame:
    """Page views per day and page type, in date order; days without rows are absent."""
    rows = filter_page_type(filter_date_range(fact_blog, "pageview_date", start, end), pagetype)
    return (rows.groupBy("pageview_date", "pagetype")
            .agg(F.sum("total_pageviews").cast("long").alias("total_pageviews"))
            .orderBy("pageview_date", "pagetype"))


def rolling_avg(timeline: DataFrame, rows: int = 7) -> DataFrame:
    """Mean of the current row and up to ``rows - 1`` before it, per page type.

    Rows, not calendar days: a day without traffic has no row. The window is
    partitioned by page type over a daily series, so each partition holds one
    row per day of the range.
    """
    w = (Window.partitionBy("pagetype").orderBy("pageview_date")
         .rowsBetween(-(rows - 1), Window.currentRow))
    return (timeline.withColumn("rolling_avg", F.avg("total_pageviews").over(w))
            .orderBy("pageview_date", "pagetype"))


def visits_by_time_bucket(fact_event: DataFrame, fact_blog: DataFrame,
                          start: str = C.DEFAULT_START, end: str = C.DEFAULT_END,
                          pagetype: str | None = None) -> DataFrame:
    """Distinct (channel, date, path) visit keys per time bucket, largest first.

    An event row counts when its path has a page-fact row of the chosen type on
    any day. Duplicates cannot change a distinct count, so a semi join against
    the distinct paths stands in for the inner join: an event row is never
    paired with a page's whole history, and only one row per path moves.
    """
    events = filter_date_range(fact_event, "event_date", start, end)
    pages = filter_page_type(fact_blog, pagetype).select("pagepath").distinct()
    kept = events.join(pages, "pagepath", "left_semi")
    return (kept.groupBy("eventtimebucket")
            .agg(F.count_distinct("session_channel", "event_date", "pagepath")
                 .alias("unique_first_visits"))
            .orderBy(F.desc("unique_first_visits"), "eventtimebucket"))


def pageviews_by_referrer(fact_blog: DataFrame, start: str = C.DEFAULT_START,
                          end: str = C.DEFAULT_END, pagetype: str | None = None) -> DataFrame:
    rows = filter_page_type(filter_date_range(fact_blog, "pageview_date", start, end), pagetype)
    return (rows.groupBy("referrer_platform")
            .agg(F.sum("total_pageviews").cast("long").alias("total_pageviews"))
            .orderBy(F.desc("total_pageviews"), "referrer_platform"))


def visits_by_location(fact_users: DataFrame, start: str = C.DEFAULT_START,
                       end: str = C.DEFAULT_END) -> DataFrame:
    """Distinct active days per (city, region); 0 when either part is NULL."""
    rows = filter_date_range(fact_users, "session_date", start, end)
    return (rows.groupBy("city", "region")
            .agg(F.count_distinct("city", "region", "session_date").alias("total_visits"))
            .orderBy(F.desc("total_visits"), "city", "region"))


def campaign_before_after(timeline: DataFrame, campaign_date: str = C.CAMPAIGN_DATE) -> DataFrame:
    """Days with traffic, their page views and the daily mean per page type,
    before the campaign date and from it on."""
    period = F.when(F.col("pageview_date") < F.lit(campaign_date).cast("date"),
                    F.lit("before")).otherwise(F.lit("after"))
    return (timeline.groupBy("pagetype", period.alias("period"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.sum("total_pageviews").cast("long").alias("total_pageviews"))
            .withColumn("daily_mean", F.col("total_pageviews") / F.col("days")))


def top_pages_by_engagement_score(fact_blog: DataFrame, top: int = 10) -> DataFrame:
    """Per day, pages whose summed score ranks in the top ``top``, ties included.

    The window is partitioned by day over per-page sums, so each partition holds
    one row per page active that day.
    """
    scores = (fact_blog.filter(F.col("engagement_score").isNotNull())
              .groupBy("pageview_date", "pagepath")
              .agg(F.sum("engagement_score").cast("long").alias("score")))
    w = Window.partitionBy("pageview_date").orderBy(F.desc("score"))
    return (scores.withColumn("rank", F.rank().over(w).cast("int"))
            .filter(F.col("rank") <= top))
