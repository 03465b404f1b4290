"""Staging models: one projection per raw report table, no shuffle.

* :func:`stage_pageviews` drops spam rows and adds referrer platform, page type
  and session quality.
* :func:`stage_engagement` keeps every row and adds time of day, event type,
  channel, engagement flags and a duration tier.
* :func:`stage_users` keeps every row and adds recency, device, platform and
  engagement labels.

All three are narrow transformations, so Catalyst fuses them with the scan and
pushes any later filter on the date column down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.config import DEFAULT_SITE, SiteConfig
from sitelens.functions import classify as K


def spam_keep(source: Column, duration: Column, spam_source: str, min_seconds: float) -> Column:
    """True for a row the spam filter keeps.

    A row stays when its source is known and is not the spam host, or when its
    engagement time is known and below ``min_seconds``. A NULL test counts as a
    failed test, so a spam row with unknown duration is dropped.
    """
    return (F.coalesce(source != F.lit(spam_source), F.lit(False))
            | F.coalesce(duration < F.lit(min_seconds), F.lit(False)))


def stage_pageviews(raw: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    c = F.col
    return (
        raw.filter(spam_keep(c("sessionSource"), c("userEngagementDuration"),
                             site.spam_source, site.spam_min_seconds))
        .select(
            c("date").alias("pageview_date"),
            c("landingPage").alias("landingpage"),
            c("landingPagePlusQueryString").alias("landingpageplusquerystring"),
            c("newUsers").alias("newusers"),
            c("pagePath").alias("pagepath"),
            c("pageReferrer").alias("pagereferrer"),
            K.referrer_platform(c("pageReferrer"), site.site_domain,
                                site.referrer_rules).alias("referrer_platform"),
            c("pageTitle").alias("pagetitle"),
            K.pagetype(c("pagePath"), c("pageTitle")).alias("pagetype"),
            c("screenPageViews").alias("screenpageviews"),
            K.session_quality(c("screenPageViews")).alias("session_quality"),
            c("sessionMedium").alias("sessionmedium"),
            c("sessions"),
            c("sessionSource").alias("sessionsource"),
            c("totalUsers").alias("totalusers"),
            c("userEngagementDuration").cast("double").alias("userengagementduration"),
            c("loaded_date"),
            c("source_system"),
        )
    )


def stage_engagement(raw: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    c = F.col
    campaign = (c("sessionCampaignId").cast("string")
                if "sessionCampaignId".lower() in {n.lower() for n in raw.columns}
                else F.lit(None).cast("string"))
    bounce = c("bounceRate").cast("double")
    return raw.select(
        c("date").alias("event_date"),
        K.event_time(c("dateHourMinute")).alias("eventtime"),
        K.event_time_bucket(c("dateHourMinute")).alias("eventtimebucket"),
        c("pagePath").alias("pagepath"),
        c("pageTitle").alias("pagetitle"),
        campaign.alias("sessioncampaignid"),
        c("eventName").alias("eventname"),
        K.event_type(c("eventName")).alias("eventtype"),
        c("sessionMedium").alias("sessionmedium"),
        c("sessionSource").alias("sessionsource"),
        K.session_channel(c("sessionMedium")).alias("session_channel"),
        c("eventCount").alias("eventcount"),
        c("engagedSessions").alias("engagedsessions"),
        K.is_engaged_session(c("engagedSessions")).alias("is_engaged_session"),
        bounce.alias("bouncerate"),
        K.is_bounce(bounce, site.bounce_full).alias("is_bounce"),
        c("averageSessionDuration").cast("double").alias("averagesessionduration"),
        c("userEngagementDuration").cast("double").alias("userengagementduration"),
        K.engagement_duration_tier(c("userEngagementDuration").cast("double"))
        .alias("engagementdurationtier"),
        c("loaded_date"),
        c("source_system"),
    )


def stage_users(raw: DataFrame) -> DataFrame:
    c = F.col
    days = K.user_days_active(c("firstSessionDate"), c("date"))
    rate = c("engagementRate").cast("double")
    return raw.select(
        c("date").alias("eventdate"),
        c("firstSessionDate").alias("firstsessiondate"),
        days.alias("user_days_active"),
        K.user_recency_segment(days).alias("user_recency_segment"),
        c("city"),
        c("region"),
        c("browser"),
        c("deviceCategory").alias("devicecategory"),
        K.device_type(c("deviceCategory")).alias("device_type"),
        c("operatingSystem").alias("operatingsystem"),
        c("platform"),
        K.platform_group(c("platform")).alias("platform_group"),
        c("searchTerm").alias("searchterm"),
        c("sessionsPerUser").cast("double").alias("sessionsperuser"),
        rate.alias("engagementrate"),
        K.engagement_tier(rate).alias("engagement_tier"),
        c("totalUsers").alias("totalusers"),
        c("activeUsers").alias("activeusers"),
        c("loaded_date"),
        c("source_system"),
    )


def referrer_platform_map(raw_pageviews: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Every distinct referrer with its platform; classifies after de-duplicating."""
    refs = raw_pageviews.select(F.col("pageReferrer").alias("pagereferrer")).distinct()
    return refs.select("pagereferrer",
                       K.referrer_platform(F.col("pagereferrer"), site.site_domain,
                                           site.referrer_rules).alias("referrer_platform"))


def page_type_map(raw_pageviews: DataFrame) -> DataFrame:
    """Every distinct (path, title) with its page type."""
    pairs = raw_pageviews.select(F.col("pagePath").alias("pagepath"),
                                 F.col("pageTitle").alias("pagetitle")).distinct()
    return pairs.select("pagepath", "pagetitle",
                        K.pagetype(F.col("pagepath"), F.col("pagetitle")).alias("pagetype"))


def spam_filter_drops(raw_pageviews: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Per report day: all rows, and the rows, page views and sources the spam filter drops."""
    c = F.col
    dropped = ~spam_keep(c("sessionSource"), c("userEngagementDuration"),
                         site.spam_source, site.spam_min_seconds)
    return raw_pageviews.groupBy("date").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(dropped).alias("dropped_rows"),
        F.coalesce(F.sum(F.when(dropped, c("screenPageViews"))), F.lit(0)).cast("long")
        .alias("dropped_pageviews"),
        F.count_distinct(F.when(dropped, c("sessionSource"))).alias("dropped_sources"),
    )


def page_path_variants(stg_pageviews: DataFrame) -> DataFrame:
    """Per normalised path (lower case, no trailing slash): the exact path
    variants seen, their page views, the page views the exact page-type rules
    leave as 'other', and how many of those the same rules would type on the
    normalised path."""
    c = F.col
    rows = stg_pageviews.select(
        K.normalized_path(c("pagepath")).alias("normalized_path"), "pagepath",
        "screenpageviews", c("pagetype"),
        K.pagetype(c("pagepath"), c("pagetitle"), normalize=True).alias("_normalized_type"))
    other = c("pagetype") == "other"
    return rows.groupBy("normalized_path").agg(
        F.count_distinct("pagepath").alias("variants"),
        F.coalesce(F.sum("screenpageviews"), F.lit(0)).cast("long").alias("page_views"),
        F.coalesce(F.sum(F.when(other, c("screenpageviews"))), F.lit(0)).cast("long")
        .alias("other_views"),
        F.coalesce(F.sum(F.when(other & (c("_normalized_type") != "other"),
                                c("screenpageviews"))), F.lit(0)).cast("long")
        .alias("recoverable_views"),
    )
