"""The hourly event fact and the audience fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions import classify as K

EVENT_FACT_KEYS = ["event_date", "event_hour", "pagepath", "pagetitle", "eventtype",
                   "session_channel", "eventtimebucket"]
EVENT_FACT_COLUMNS = EVENT_FACT_KEYS + [
    "total_events", "total_engaged_sessions", "avg_engagement_duration", "bounce_rate",
    "top_source_channel",
]

USER_FACT_KEYS = ["session_date", "city", "region", "devicecategory", "device_type",
                  "operatingsystem", "platform", "sessionsperuser", "engagementrate",
                  "engagement_tier", "totalusers", "activeusers", "user_recency_segment"]
USER_FACT_COLUMNS = USER_FACT_KEYS + ["top_session_quality"]


def fact_event_engagement(stg_engagement: DataFrame) -> DataFrame:
    """Event rows summed per day, hour, page, title, event type, channel and bucket.

    One hash aggregate with a partial step before the shuffle. The channel is a
    grouping key, so the "top" channel of a group is the key itself.
    """
    c = F.col
    return (
        stg_engagement
        .withColumn("event_hour", K.event_hour(c("eventtime")))
        .groupBy(*EVENT_FACT_KEYS)
        .agg(
            F.sum("eventcount").alias("total_events"),
            F.sum("engagedsessions").alias("total_engaged_sessions"),
            F.avg("userengagementduration").alias("avg_engagement_duration"),
            F.avg("bouncerate").alias("bounce_rate"),
        )
        .withColumn("top_source_channel", c("session_channel"))
        .select(*EVENT_FACT_COLUMNS)
    )


def session_quality_by_day(stg_pageviews: DataFrame) -> DataFrame:
    """One row per day: the session quality found in the most distinct
    (medium, source, quality) combinations that day; ties go to the lowest label.

    The distinct combinations are few per day, so after the first aggregation
    the table is one short row per day with a label per day.
    """
    c = F.col
    combos = stg_pageviews.select(c("pageview_date").alias("session_date"), "sessionmedium",
                                  "sessionsource", "session_quality").distinct()
    counts = combos.groupBy("session_date", "session_quality").agg(F.count(F.lit(1)).alias("_k"))
    return counts.groupBy("session_date").agg(
        F.min_by("session_quality",
                 F.struct((-c("_k")).alias("k"), c("session_quality").alias("q")))
        .alias("top_session_quality"))


def fact_user_sessions(stg_users: DataFrame, stg_pageviews: DataFrame) -> DataFrame:
    """Distinct audience rows per day with one session quality seen that day.

    The quality side has one row per day, so the join is many-to-one. It is a
    plain join: adaptive execution sees the real size of the per-day table
    after its shuffle and broadcasts it when it is under the broadcast
    threshold, otherwise it stays a sort-merge join.
    """
    users = stg_users.select(F.col("eventdate").alias("session_date"),
                             *USER_FACT_KEYS[1:]).distinct()
    quality = session_quality_by_day(stg_pageviews)
    return users.join(quality, "session_date", "left").select(*USER_FACT_COLUMNS)


def users_by_recency_daily(stg_users: DataFrame) -> DataFrame:
    return stg_users.groupBy("eventdate", "user_recency_segment").agg(
        F.coalesce(F.sum("totalusers"), F.lit(0)).cast("long").alias("total_users"),
        F.coalesce(F.sum("activeusers"), F.lit(0)).cast("long").alias("active_users"),
        F.count(F.lit(1)).alias("report_rows"),
    )


def device_platform_mix(stg_users: DataFrame) -> DataFrame:
    """Users per month, device type and platform group, with each group's share
    of the month. The month total is a window over the already aggregated rows
    (a few dozen per month), partitioned by month."""
    c = F.col
    grouped = stg_users.groupBy(F.trunc("eventdate", "month").alias("month"), "device_type",
                                "platform_group").agg(
        F.coalesce(F.sum("totalusers"), F.lit(0)).cast("long").alias("total_users"),
        F.coalesce(F.sum("activeusers"), F.lit(0)).cast("long").alias("active_users"),
    )
    month_total = F.sum("total_users").over(Window.partitionBy("month"))
    return grouped.withColumn(
        "share", F.when(month_total != 0, c("total_users") / month_total).cast("double"))
