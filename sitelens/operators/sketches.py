"""Approximate answers with small, mergeable summaries.

* distinct visitors and sessions: HyperLogLog sketches (``hll_sketch_agg``),
  whose partial sketches merge across tasks and can be stored and re-merged;
* duration quantiles: ``percentile_approx``, a bounded-size quantile summary
  per group instead of a sort of every session;
* most viewed pages: a frequent-items sketch with a fixed number of counters;
* first-visit proxies: HyperLogLog sketches over a hash of the visit key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens import config as C
from sitelens.operators import dashboard as Q
from sitelens.operators import hits as H

HLL_LG_K = 14  # 2^14 buckets: about 0.8% relative standard error


def approx_daily_users(hits: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users and sessions per day and source.

    The sketches are built per task and merged in the shuffle, so the state per
    group never exceeds one sketch whatever the traffic.
    """
    h = H.unique_hits(hits, ["ts", "user_id", "session_id", "sessionSource"])
    grouped = h.groupBy(F.to_date("ts").alias("date"), "sessionSource").agg(
        F.hll_sketch_agg("user_id", lg_k).alias("users_sketch"),
        F.hll_sketch_agg("session_id", lg_k).alias("sessions_sketch"),
    )
    return grouped.select(
        "date", "sessionSource",
        F.hll_sketch_estimate("users_sketch").cast("double").alias("approx_users"),
        F.hll_sketch_estimate("sessions_sketch").cast("double").alias("approx_sessions"),
    )


def approx_session_duration_quantiles(hits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sessions per landing page with estimated median and 90th percentile of
    session duration; the rank error is at most 1/accuracy."""
    sessions = (H.unique_hits(hits, ["session_id", "landingPage", "session_seconds"])
                .groupBy("session_id")
                .agg(F.min("landingPage").alias("landingPage"),
                     F.min("session_seconds").alias("seconds")))
    q = F.percentile_approx("seconds", [0.5, 0.9], accuracy)
    return (sessions.groupBy("landingPage")
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
            .select("landingPage", "sessions", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90")))


def approx_top_pages(hits: DataFrame, top: int = 20, tracked: int = 10_000) -> DataFrame:
    """The ``top`` most viewed pages from a frequent-items sketch.

    Each task keeps at most ``tracked`` counters, which merge in the shuffle,
    whatever the number of pages; counts are exact while no more pages than
    that are viewed. Views without a path count as one page.
    """
    views = (H.unique_hits(hits, ["eventName", "pagePath"])
             .filter(H.is_page_view(F.col("eventName"))))
    return (views.agg(F.expr(f"approx_top_k(pagePath, {top}, {tracked})").alias("pages"))
            .select(F.inline("pages"))
            .select(F.col("item").alias("pagePath"),
                    F.col("count").cast("double").alias("approx_views"))
            .orderBy(F.desc("approx_views"), "pagePath"))


def approx_visits_by_time_bucket(fact_event: DataFrame, fact_blog: DataFrame,
                                 start: str = C.DEFAULT_START, end: str = C.DEFAULT_END,
                                 pagetype: str | None = None, lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of the distinct (channel, date, path) visit keys per
    time bucket, over the same rows as the exact dashboard query.

    A key with a NULL part is not counted. Keys enter the sketch as a 64-bit
    hash of the three parts; at 2^16 buckets the relative standard error is
    about 0.4%, and each group's state is one compact sketch.
    """
    c = F.col
    events = Q.filter_date_range(fact_event, "event_date", start, end)
    pages = Q.filter_page_type(fact_blog, pagetype).select("pagepath").distinct()
    kept = events.join(pages, "pagepath", "left_semi")
    key = F.when(c("session_channel").isNotNull() & c("event_date").isNotNull()
                 & c("pagepath").isNotNull(),
                 F.xxhash64("session_channel", "event_date", "pagepath"))
    return (kept.groupBy("eventtimebucket")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).cast("double")
                 .alias("approx_first_visits"))
            .orderBy(F.desc("approx_first_visits"), "eventtimebucket"))
