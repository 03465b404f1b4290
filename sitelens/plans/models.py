"""Model jobs: read the raw report tables of a data folder and build the
staging models, the daily page rollup and the three fact tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. The fact jobs
also write their table, overwritten in full and partitioned by its date, into
a fresh folder below the shared folder, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.config import DEFAULT_SITE
from sitelens.operators import cube, facts, rollup, site_rules, staging
from sitelens.session import new_run_dir
from sitelens.sources import sinks
from sitelens.sources.tables import read_table


def staged_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_pageviews(read_table(spark, data_dir, "ga_pageviews"), DEFAULT_SITE)


def staged_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_engagement(read_table(spark, data_dir, "ga_engagement"), DEFAULT_SITE)


def staged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_users(read_table(spark, data_dir, "ga_users"))


def page_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.page_daily_rollup(staged_pageviews(spark, data_dir),
                                    staged_engagement(spark, data_dir))


def blog_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page engagement fact as a lazy plan, for queries that read it."""
    return rollup.fact_blog_engagement(page_daily_rollup(spark, data_dir), DEFAULT_SITE.pageview_cap)


def event_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.fact_event_engagement(staged_engagement(spark, data_dir))


def user_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.fact_user_sessions(staged_users(spark, data_dir), staged_pageviews(spark, data_dir))


def _write_and_read(spark: SparkSession, df: DataFrame, job: str, partition_col: str) -> DataFrame:
    path = new_run_dir(spark, job)
    schema = df.schema
    sinks.overwrite_partitioned(df, path, partition_col)
    return sinks.read_partitioned(spark, path, schema, df.columns)


def fact_blog_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write (partitioned by pageview_date) and return the page engagement fact."""
    return _write_and_read(spark, blog_fact(spark, data_dir), "fact_blog_engagement",
                           "pageview_date")


def fact_blog_engagement_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page fact without join inflation and without the page-view cap."""
    corrected = rollup.page_daily_rollup(staged_pageviews(spark, data_dir),
                                         staged_engagement(spark, data_dir), inflated=False)
    return rollup.fact_blog_engagement(corrected, cap=None)


def fact_event_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_and_read(spark, event_fact(spark, data_dir), "fact_event_engagement",
                           "event_date")


def fact_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_and_read(spark, user_fact(spark, data_dir), "fact_user_sessions",
                           "session_date")


def referrer_platform_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.referrer_platform_map(read_table(spark, data_dir, "ga_pageviews"), DEFAULT_SITE)


def page_type_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.page_type_map(read_table(spark, data_dir, "ga_pageviews"))


def spam_filter_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.spam_filter_drops(read_table(spark, data_dir, "ga_pageviews"), DEFAULT_SITE)


def users_by_recency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.users_by_recency_daily(staged_users(spark, data_dir))


def device_platform_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.device_platform_mix(staged_users(spark, data_dir))


def reconcile_rollup_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: staged page views against the rollup's inflated total, with the
    rollup rows the cap removes.

    The rollup is reduced to one row per day before the join, so both sides are
    day-grained and the join is one-to-one.
    """
    c = F.col
    staged = staged_pageviews(spark, data_dir).groupBy("pageview_date").agg(
        F.coalesce(F.sum("screenpageviews"), F.lit(0)).cast("long").alias("staged_pageviews"))
    rolled = page_daily_rollup(spark, data_dir).groupBy("pageview_date").agg(
        F.coalesce(F.sum("total_pageviews"), F.lit(0)).cast("long").alias("rollup_pageviews"),
        F.count(F.lit(1)).alias("rollup_rows"),
        F.count_if(~F.coalesce(c("total_pageviews") < DEFAULT_SITE.pageview_cap, F.lit(False)))
        .alias("capped_rows"),
    )
    joined = staged.join(rolled, "pageview_date", "left")
    return joined.select(
        "pageview_date", "staged_pageviews",
        F.coalesce(c("rollup_pageviews"), F.lit(0)).cast("long").alias("rollup_pageviews"),
        F.when(c("staged_pageviews") != 0,
               F.coalesce(c("rollup_pageviews"), F.lit(0)) / c("staged_pageviews"))
        .cast("double").alias("inflation"),
        F.coalesce(c("rollup_rows"), F.lit(0)).alias("rollup_rows"),
        F.coalesce(c("capped_rows"), F.lit(0)).alias("capped_rows"),
    )


def page_path_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.page_path_variants(staged_pageviews(spark, data_dir))


def page_type_rules_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages of many sites, typed by each site's own rule table."""
    return site_rules.page_types_by_site(read_table(spark, data_dir, "site_pageviews"),
                                         read_table(spark, data_dir, "page_type_rules"))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.traffic_cube(staged_pageviews(spark, data_dir))
