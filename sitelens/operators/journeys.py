"""Journeys that many visitors take through the site, of any number of pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.operators import hits as H
from sitelens.session import shared_dir

LEAST_SESSIONS, LEAST_SHARE = 5, 0.002


def frequent_journeys(hits: DataFrame, least_sessions: int = LEAST_SESSIONS,
                      least_share: float = LEAST_SHARE) -> DataFrame:
    """Ordered lists of two or more pages that enough sessions view in this order.

    Journeys grow by one page at a time. Each session keeps, per journey it has
    taken, only the earliest moment at which the journey is complete, as that
    leaves the most views to go on with; a longer journey can only be frequent
    if the shorter one is, so all others are given up at once. A session's
    views are never gathered: growing is a join on the session.

    Returns ``journey``, ``sessions`` that take it and ``lead_sessions``, those
    among them with a conversion.
    """
    c = F.col
    spark = hits.sparkSession
    shared_dir(spark)
    once = H.unique_hits(hits, ["ts", "session_id", "eventName", "pagePath"])
    leads = (once.groupBy("session_id")
             .agg(F.max(F.coalesce(H.is_conversion(c("eventName")), F.lit(False))).alias("lead")))
    views = (once.where(H.is_page_view(c("eventName")) & c("pagePath").isNotNull())
             .select("session_id", F.struct("ts", "hit_id").alias("at"), c("pagePath").alias("page"))
             .checkpoint())
    sessions = views.agg(F.count_distinct("session_id")).first()[0]

    def frequent(taken: DataFrame) -> DataFrame:
        found = taken.groupBy("journey").agg(F.count(F.lit(1)).alias("sessions"),
                                             F.count_if("lead").alias("lead_sessions"))
        return found.where((c("sessions") >= least_sessions)
                           & (c("sessions") >= F.lit(least_share) * sessions)).checkpoint()

    taken = (views.groupBy("session_id", F.array("page").alias("journey"))
             .agg(F.min("at").alias("reached")).join(leads, "session_id").checkpoint())
    pages = frequent(taken)
    views = (views.join(pages.select(c("journey")[0].alias("page")), "page", "left_semi")
             .select("session_id", "at", "page").checkpoint())
    found, longer = None, pages
    while True:
        taken = (taken.join(longer.select("journey"), "journey", "left_semi")
                 .join(views, "session_id").where(c("at") > c("reached"))
                 .groupBy("session_id", "lead", F.concat("journey", F.array("page")).alias("journey"))
                 .agg(F.min("at").alias("reached")).checkpoint())
        longer = frequent(taken)
        found = longer if found is None else found.unionByName(longer)
        if longer.isEmpty():
            return found
