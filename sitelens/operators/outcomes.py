"""What visits lead to: page scorecards, lead values per source, search gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.operators import hits as H
from sitelens.operators.sequences import hour_bucket, with_previous
from sitelens.operators.sessions import micros


def page_scorecard(hits: DataFrame) -> DataFrame:
    """Per viewed page: views, sessions, visits that start and end there, mean
    seconds until the next view, and sessions with a conversion at or after
    their first view of the page.

    Each figure is an aggregate of its own; they meet in one last sum per page.
    """
    c = F.col
    h = H.unique_hits(hits, ["ts", "session_id", "eventName", "pagePath"])
    views = h.filter(H.is_page_view(c("eventName")) & c("pagePath").isNotNull())
    lead = (h.filter(H.is_conversion(c("eventName"))).groupBy("session_id")
            .agg(F.max("ts").alias("lead_ts")))
    seen = (views.groupBy("session_id", "pagePath")
            .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"))
            .join(lead, "session_id", "left").groupBy("pagePath")
            .agg(F.sum("n").alias("page_views"), F.count(F.lit(1)).alias("sessions"),
                 F.count_if(c("lead_ts") >= c("first_ts")).alias("lead_sessions")))
    order = F.struct("ts", "hit_id")
    ends = views.groupBy("session_id").agg(F.min_by("pagePath", order).alias("entrance"),
                                           F.max_by("pagePath", order).alias("exit"))
    ends = ends.select(F.inline(F.array(
        F.struct(c("entrance").alias("pagePath"), F.lit(1).alias("in"), F.lit(0).alias("out")),
        F.struct(c("exit").alias("pagePath"), F.lit(0).alias("in"), F.lit(1).alias("out")))))
    ends = ends.groupBy("pagePath").agg(F.sum("in").alias("entrances"), F.sum("out").alias("exits"))
    timed = with_previous(views, "session_id", ["ts", "hit_id"], ["ts", "pagePath"],
                          hour_bucket("ts")).filter("has_prev")
    timed = timed.groupBy(c("prev_pagePath").alias("pagePath")).agg(
        F.avg((micros(c("ts")) - micros(c("prev_ts"))) / 1e6).alias("avg_seconds"))
    return (seen.join(ends, "pagePath", "left").join(timed, "pagePath", "left")
            .select("pagePath", "page_views", "sessions",
                    F.coalesce("entrances", F.lit(0)).alias("entrances"),
                    F.coalesce("exits", F.lit(0)).alias("exits"), "avg_seconds", "lead_sessions"))


def lead_values(entries: DataFrame) -> DataFrame:
    """The latest agreed value of each conversion hit with entries in the booking book."""
    return (entries.filter(F.col("hit_id").isNotNull()).groupBy("hit_id")
            .agg(F.max(F.struct("recorded_at", "lead_id", "value_cents"))["value_cents"]
                 .alias("cents"))
            .fillna(0, ["cents"]))


def lead_value_by_source(hits: DataFrame, entries: DataFrame) -> DataFrame:
    """Lead values credited to the sources of the visits that led to them: to
    the first, to the last, and spread evenly over all.

    A lead's visits are its own session and the user's earlier ones. Instead of
    pairing leads with visits, every session sums what later leads pass back to
    it: running sums within a user's day, joined with sums over the days, so
    that a user with endless visits is spread over tasks.
    """
    c = F.col
    values = lead_values(entries)
    sold = H.unique_hits(hits.join(values, "hit_id", "left_semi"),
                         ["ts", "user_id", "session_id", "eventName", "sessionSource"])
    leads = (sold.select("hit_id", "session_id").join(values, "hit_id")
             .groupBy("session_id")
             .agg(F.sum("cents").alias("cents"), F.count(F.lit(1)).alias("leads")))
    visits = (H.session_touches(hits).join(leads, "session_id", "left")
              .fillna(0, ["cents", "leads"]).withColumn("day", F.to_date("start")))
    buyers = visits.filter("leads > 0").select("user_id").distinct()
    visits = visits.join(buyers, "user_id", "left_semi")

    by_day = Window.partitionBy("user_id", "day")
    forth, back = by_day.orderBy("start", "session_id"), by_day.orderBy(F.desc("start"),
                                                                        F.desc("session_id"))
    days = Window.partitionBy("user_id")
    earlier = (visits.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n"))
               .select("user_id", "day", F.coalesce(F.sum("n").over(
                   days.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                   .alias("before")))
    placed = (visits.withColumn("place", F.row_number().over(forth))
              .join(earlier, ["user_id", "day"])
              .withColumn("place", c("place") + c("before"))
              .withColumn("share", c("cents") / c("place")))
    sums = ("share", "cents", "leads")
    later = (placed.groupBy("user_id", "day").agg(*[F.sum(s).alias(s) for s in sums])
             .select("user_id", "day", *[F.coalesce(F.sum(s).over(
                 days.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                 .alias(f"later_{s}") for s in sums]))
    rows = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    passed = (placed.withColumns({f"day_{s}": F.sum(s).over(rows) for s in sums})
              .join(later, ["user_id", "day"])
              .withColumns({f"all_{s}": c(f"day_{s}") + c(f"later_{s}") for s in sums})
              .filter("all_leads > 0"))
    return passed.groupBy("sessionSource").agg(
        F.sum("leads").alias("leads"),
        F.sum(F.when(c("place") == 1, c("all_cents")).otherwise(0)).alias("first_touch_cents"),
        F.sum("cents").alias("last_touch_cents"),
        F.sum("all_share").cast("double").alias("linear_cents"))


def search_content_gaps(hits: DataFrame, min_sessions: int = 10, min_page_sessions: int = 5,
                        answered: float = 0.5) -> DataFrame:
    """Search terms that no page answers well, most missed visits first.

    Terms are compared in lower case without outer spaces. A page answers a
    term when at least ``answered`` of the visits it gets for the term engage;
    pages with under ``min_page_sessions`` such visits are too few to tell.
    ``missed_sessions`` are the term's visits that did not engage.
    """
    c = F.col
    pairs = H.search_term_pages(hits).groupBy(
        F.lower(F.trim("searchTerm")).alias("search_term"), "landingPage").agg(
        F.sum("sessions").alias("n"),
        F.sum(F.round(c("sessions") * c("engaged_share"))).cast("long").alias("engaged"))
    share = F.when(c("n") >= min_page_sessions, c("engaged") / c("n"))
    terms = pairs.groupBy("search_term").agg(
        F.sum("n").alias("sessions"), (F.sum("n") - F.sum("engaged")).alias("missed_sessions"),
        F.max(F.struct(share.alias("share"), F.when(share.isNotNull(), c("landingPage"))
                       .alias("page"))).alias("best"))
    return (terms.filter((c("sessions") >= min_sessions)
                         & (F.coalesce(c("best.share"), F.lit(0.0)) < answered))
            .select("search_term", "sessions", "missed_sessions", c("best.page").alias("best_page"),
                    c("best.share").alias("best_engaged_share"))
            .orderBy(F.desc("missed_sessions"), "search_term"))
