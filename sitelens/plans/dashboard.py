"""Dashboard jobs: the facts are built as one lazy plan from the raw tables of
a data folder and each result set is computed from them with the dashboard's
default range (2025-01-01 to 2025-03-31) unless other arguments are given.

Because the page fact is a plan rather than a stored table here, a date range
on it is pushed by Catalyst through the aggregate and the join to both raw
scans, which then read only the days in range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens import config as C
from sitelens.operators import dashboard as Q
from sitelens.plans.models import blog_fact, event_fact, user_fact


def page_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.page_types(blog_fact(spark, data_dir))


def kpis(spark: SparkSession, data_dir: str, start: str = C.DEFAULT_START,
         end: str = C.DEFAULT_END, pagetype: str | None = None) -> DataFrame:
    return Q.kpis(blog_fact(spark, data_dir), start, end, pagetype)


def pageviews_timeline(spark: SparkSession, data_dir: str, start: str = C.DEFAULT_START,
                       end: str = C.DEFAULT_END, pagetype: str | None = None) -> DataFrame:
    return Q.pageviews_timeline(blog_fact(spark, data_dir), start, end, pagetype)


def pageviews_rolling_avg(spark: SparkSession, data_dir: str, start: str = C.DEFAULT_START,
                          end: str = C.DEFAULT_END, pagetype: str | None = None) -> DataFrame:
    return Q.rolling_avg(Q.pageviews_timeline(blog_fact(spark, data_dir), start, end, pagetype))


def visits_by_time_bucket(spark: SparkSession, data_dir: str, start: str = C.DEFAULT_START,
                          end: str = C.DEFAULT_END, pagetype: str | None = None) -> DataFrame:
    return Q.visits_by_time_bucket(event_fact(spark, data_dir), blog_fact(spark, data_dir),
                                   start, end, pagetype)


def pageviews_by_referrer(spark: SparkSession, data_dir: str, start: str = C.DEFAULT_START,
                          end: str = C.DEFAULT_END, pagetype: str | None = None) -> DataFrame:
    return Q.pageviews_by_referrer(blog_fact(spark, data_dir), start, end, pagetype)


def visits_by_location(spark: SparkSession, data_dir: str, start: str = C.DEFAULT_START,
                       end: str = C.DEFAULT_END) -> DataFrame:
    return Q.visits_by_location(user_fact(spark, data_dir), start, end)


def campaign_before_after(spark: SparkSession, data_dir: str,
                          campaign_date: str = C.CAMPAIGN_DATE, start: str = C.DEFAULT_START,
                          end: str = C.DEFAULT_END) -> DataFrame:
    timeline = Q.pageviews_timeline(blog_fact(spark, data_dir), start, end, None)
    return Q.campaign_before_after(timeline, campaign_date)


def top_pages_by_engagement_score(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    return Q.top_pages_by_engagement_score(blog_fact(spark, data_dir), top)
