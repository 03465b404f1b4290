"""Hit-level jobs over the ``hits`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens import config as C
from sitelens.operators import dashboard as Q
from sitelens.operators import hits as H
from sitelens.operators import journeys, outcomes, related, rollup, staging
from sitelens.sources.tables import read_table


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hits")


def dedup_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.dedup_hits(_hits(spark, data_dir))


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.daily_traffic(_hits(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.sessions(_hits(spark, data_dir))


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.landing_page_performance(H.sessions(_hits(spark, data_dir)))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.page_transitions(_hits(spark, data_dir))


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.funnel_conversion(_hits(spark, data_dir))


def hourly_traffic_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.hourly_traffic_heatmap(_hits(spark, data_dir))


def first_last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.first_last_touch_attribution(_hits(spark, data_dir))


def late_arrivals_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.late_arrivals_by_hour(_hits(spark, data_dir))


def page_report(spark: SparkSession, data_dir: str, start: str = C.HITS_START,
                end: str = C.HITS_END) -> DataFrame:
    return H.page_report(_hits(spark, data_dir), start, end)


def engagement_report(spark: SparkSession, data_dir: str, start: str = C.HITS_START,
                      end: str = C.HITS_END) -> DataFrame:
    return H.engagement_report(_hits(spark, data_dir), start, end)


def user_report(spark: SparkSession, data_dir: str, start: str = C.HITS_START,
                end: str = C.HITS_END) -> DataFrame:
    return H.user_report(_hits(spark, data_dir), start, end)


def as_raw_table(report: DataFrame, campaign: bool = False) -> DataFrame:
    """A report as a raw table: loaded on its own day by the API."""
    out = report.withColumns({"loaded_date": F.col("date"), "source_system": F.lit("api")})
    if campaign:
        out = out.withColumn("sessionCampaignId", F.lit(None).cast("string"))
    return out


def referrer_pageviews_from_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end from hits: page and event reports, staging, the inflated
    rollup and its capped fact, then page views per referrer platform."""
    hits = _hits(spark, data_dir)
    raw_pages = as_raw_table(H.page_report(hits, None, None))
    raw_events = as_raw_table(H.engagement_report(hits, None, None), campaign=True)
    fact = rollup.fact_blog_engagement(
        rollup.page_daily_rollup(staging.stage_pageviews(raw_pages),
                                 staging.stage_engagement(raw_events)), 100)
    return Q.pageviews_by_referrer(fact, C.HITS_START, C.HITS_END, None)


def weekly_returning_visitors(spark: SparkSession, data_dir: str, weeks: int = 8) -> DataFrame:
    return H.weekly_returning_visitors(_hits(spark, data_dir), weeks)


def search_term_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.search_term_pages(_hits(spark, data_dir))


def page_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.page_scorecard(_hits(spark, data_dir))


def lead_value_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.lead_value_by_source(_hits(spark, data_dir),
                                         read_table(spark, data_dir, "lead_values"))


def search_content_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.search_content_gaps(_hits(spark, data_dir))


def frequent_page_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.frequent_journeys(_hits(spark, data_dir))


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return related.related_pages(_hits(spark, data_dir))
