"""Analytical jobs beyond the dashboard: sketches, the navigation graph,
channel attribution, trends, forecasts and learned models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens import config as C
from sitelens.operators import dashboard as Q
from sitelens.operators import (audience, drift, graph, learning, shifts, sketches, spam_sources,
                                trends)
from sitelens.operators import hits as H
from sitelens.plans.models import blog_fact, event_fact, fact_blog_engagement_corrected
from sitelens.schemas import RAW_SCHEMAS
from sitelens.sources.tables import read_table


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hits")


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_daily_users(_hits(spark, data_dir))


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_session_duration_quantiles(_hits(spark, data_dir))


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_pages(_hits(spark, data_dir))


def approx_visits_by_time_bucket(spark: SparkSession, data_dir: str,
                                 start: str = C.DEFAULT_START, end: str = C.DEFAULT_END,
                                 pagetype: str | None = None) -> DataFrame:
    return sketches.approx_visits_by_time_bucket(event_fact(spark, data_dir),
                                                 blog_fact(spark, data_dir), start, end, pagetype)


def page_rank_navigation(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.page_rank(H.page_transitions(_hits(spark, data_dir)))


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.markov_attribution(_hits(spark, data_dir))


def daily_pageview_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.pageview_anomalies(H.daily_traffic(_hits(spark, data_dir)))


def campaign_interrupted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.interrupted_trend(H.daily_traffic(_hits(spark, data_dir)))


def traffic_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 28) -> DataFrame:
    """Four weeks of daily page views per page type, from true page views: the
    corrected fact has neither the join's inflation nor its cap."""
    fact = fact_blog_engagement_corrected(spark, data_dir)
    timeline = Q.pageviews_timeline(fact, "0001-01-01", "9999-12-31")
    return trends.forecast_by_page_type(timeline, horizon_days)


def engaged_session_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.engaged_session_classifier(_hits(spark, data_dir))


def page_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.page_topic_clusters(_hits(spark, data_dir))


def campaign_source_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmented-trend level and slope change at the campaign date, per source,
    over each source's daily page views from de-duplicated hits."""
    c = F.col
    h = H.unique_hits(_hits(spark, data_dir), ["ts", "eventName", "sessionSource"])
    daily = (h.filter(H.is_page_view(c("eventName")))
             .groupBy(F.to_date("ts").alias("date"), "sessionSource")
             .agg(F.count(F.lit(1)).alias("pageviews")))
    return trends.campaign_lift_by_source(daily)


def unique_visitors_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.unique_visitors_any_range(_hits(spark, data_dir))


def traffic_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return shifts.traffic_level_shifts(_hits(spark, data_dir))


def metric_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a metric of a raw table drifted from the weeks before."""
    return reduce(DataFrame.unionByName, [
        drift.metric_drift(read_table(spark, data_dir, name), name) for name in RAW_SCHEMAS])


def spam_source_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return spam_sources.spam_sources(read_table(spark, data_dir, "ga_pageviews"))
