"""Hit-level jobs: de-duplication, sessions, traffic, paths and attribution.

Repeated deliveries of a hit share its ``hit_id`` and differ at most in
``received_at``. Every job here first keeps one copy per ``hit_id`` of just the
columns it needs, so the de-duplicating shuffle is keyed on a uniformly spread
id and carries few columns. Later steps aggregate in levels (hit, session,
user, day) with partial aggregation before each shuffle, so a hot page or the
crawler's user id never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens import config as C
from sitelens.functions.timeparts import hour_start, minute_stamp, minute_start, week_start
from sitelens.operators.sequences import hour_bucket, with_previous

PAGE_VIEW = "page_view"
HIT_COLUMNS = ["hit_id", "ts", "received_at", "user_id", "session_id", "eventName", "pagePath",
               "pageTitle", "pageReferrer", "landingPage", "landingPagePlusQueryString",
               "sessionSource", "sessionMedium", "sessionCampaignId", "city", "region",
               "deviceCategory", "operatingSystem", "browser", "platform", "firstSessionDate",
               "searchTerm", "session_engaged", "session_seconds", "engagement_seconds"]


def first_arrival(columns: Iterable[str]) -> Column:
    """Aggregate: the first-arrived copy of a hit, as a struct of ``received_at``
    and the given columns, which also settle ties in table order."""
    wanted = set(columns) - {"hit_id", "received_at"}
    return F.min(F.struct("received_at", *[c for c in HIT_COLUMNS if c in wanted]))


def unique_hits(hits: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One row per hit_id with the given columns, taken from its first arrival.

    The copy kept has the earliest ``received_at``; copies tied on it are
    ordered by the requested columns in table order, so the choice never
    depends on partitioning. The minimum of a struct is a plain aggregate,
    computed partially before the shuffle on ``hit_id``, and only the requested
    columns travel through it.
    """
    wanted = set(columns)
    cols = [c for c in HIT_COLUMNS if c in wanted and c not in ("hit_id", "received_at")]
    best = hits.groupBy("hit_id").agg(first_arrival(cols).alias("_h"))
    out = ["hit_id"] + (["received_at"] if "received_at" in wanted else []) + cols
    return best.select("hit_id", *[F.col("_h")[c].alias(c) for c in out[1:]])


def dedup_hits(hits: DataFrame) -> DataFrame:
    """Each hit once, as its first-arrived copy (earliest ``received_at``)."""
    return unique_hits(hits, HIT_COLUMNS).select(*HIT_COLUMNS)


def is_page_view(event: Column) -> Column:
    return event == F.lit(PAGE_VIEW)


def is_conversion(event: Column) -> Column:
    return F.lower(event).contains(C.CONVERSION_MARK)


def in_range(df: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Hits whose date of ts lies in [start, end], both inclusive.

    Copies of a hit share its time, so the range can be applied before
    de-duplication, where it reaches the Parquet scan as a pushed filter.
    """
    day = F.to_date("ts")
    if start:
        df = df.filter(day >= F.lit(start).cast("date"))
    if end:
        df = df.filter(day <= F.lit(end).cast("date"))
    return df


def _not_set(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit("(not set)")).alias(col)


def session_days(hits: DataFrame) -> DataFrame:
    """Hits reduced to one row per (day, session, user), from which
    :func:`day_totals` counts. ``hits`` must hold each hit once."""
    c = F.col
    return hits.withColumn("day", F.to_date("ts")).groupBy("day", "session_id", "user_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(is_page_view(c("eventName"))).alias("pageviews"),
        F.max(F.coalesce(c("session_engaged"), F.lit(False))).alias("engaged"),
        F.max(F.coalesce(c("firstSessionDate") == c("day"), F.lit(False))).alias("new"),
    )


def day_totals(session_rows: DataFrame) -> DataFrame:
    """Daily totals of :func:`session_days` rows; a session may have several."""
    c = F.col
    per_day = session_rows.groupBy(c("day").alias("date")).agg(
        F.sum("hits").cast("long").alias("hits"),
        F.sum("pageviews").cast("long").alias("pageviews"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(c("new"), c("user_id"))).alias("new_users"),
        F.count_distinct(F.when(c("engaged"), c("session_id"))).alias("engaged_sessions"),
    )
    return per_day.withColumn("engagement_rate", c("engaged_sessions") / c("sessions"))


def daily_traffic(hits: DataFrame) -> DataFrame:
    """Hits, page views, sessions, users, new users and engaged sessions per day.

    Hits are first reduced to one row per (day, session, user), so the distinct
    counts that follow run over far fewer rows than the hits; a session
    crossing midnight counts on both days.
    """
    return day_totals(session_days(unique_hits(hits, [
        "ts", "user_id", "session_id", "eventName", "firstSessionDate", "session_engaged"])))


def sessions(hits: DataFrame) -> DataFrame:
    """One summary row per session: user, start and end, hits, page views,
    distinct pages, landing and exit page, source, medium and engagement."""
    c = F.col
    h = unique_hits(hits, ["ts", "user_id", "session_id", "eventName", "pagePath",
                           "landingPage", "sessionSource", "sessionMedium", "session_engaged"])
    return h.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("hits"),
        F.count_if(is_page_view(c("eventName"))).alias("pageviews"),
        F.count_distinct("pagePath").alias("distinct_pages"),
        F.min("landingPage").alias("landing_page"),
        F.max_by("pagePath", F.struct("ts", "hit_id")).alias("exit_page"),
        F.min("sessionSource").alias("sessionSource"),
        F.min("sessionMedium").alias("sessionMedium"),
        F.max("session_engaged").alias("session_engaged"),
    )


def landing_page_performance(session_rows: DataFrame) -> DataFrame:
    c = F.col
    return session_rows.groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(c("session_engaged")).alias("engaged_sessions"),
        F.count_if(c("pageviews") <= 1).alias("single_page_sessions"),
        F.avg("pageviews").alias("avg_pageviews"),
    ).select("landing_page", "sessions", "engaged_sessions",
             (1 - c("engaged_sessions") / c("sessions")).alias("bounce_rate"),
             "single_page_sessions", "avg_pageviews")


def page_transitions(hits: DataFrame) -> DataFrame:
    """Consecutive page views within a session, counted per (from, to) pair.

    The previous view of each view is found per (session, hour) and stitched
    across hours (see :mod:`sitelens.operators.sequences`), so even a session
    holding a large share of all hits is spread over many tasks; the pair
    counts are aggregated with a partial step.
    """
    c = F.col
    views = (unique_hits(hits, ["ts", "session_id", "eventName", "pagePath"])
             .filter(is_page_view(c("eventName")) & c("pagePath").isNotNull())
             .select("session_id", "ts", "hit_id", "pagePath"))
    pairs = (with_previous(views, "session_id", ["ts", "hit_id"], ["pagePath"], hour_bucket("ts"))
             .filter(c("has_prev"))
             .select("session_id", c("prev_pagePath").alias("from_page"),
                     c("pagePath").alias("to_page")))
    return pairs.groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("session_id").alias("sessions"),
    )


FUNNEL_STEPS = ((1, "page_view"), (2, "form_start"), (3, "form_submit"), (4, "conversion"))


def funnel_conversion(hits: DataFrame) -> DataFrame:
    """Sessions per source reaching each funnel step in order.

    A session reaches step k when it has hits of steps 1..k at non-decreasing
    times. Taking at each step the earliest qualifying hit at or after the
    previous step's time is optimal, so each step is a per-session minimum over
    that step's hits, joined to the previous step's one row per session. No
    session's hits are ever gathered in one place, and each join reads only one
    step's hits.
    """
    c = F.col
    name = F.lower(c("eventName"))
    h = (unique_hits(hits, ["ts", "session_id", "sessionSource", "eventName"])
         .withColumn("step", F.when(name == "page_view", 1).when(name == "form_start", 2)
                     .when(name == "form_submit", 3).when(name.contains(C.CONVERSION_MARK), 4)))
    source = h.groupBy("session_id").agg(F.min("sessionSource").alias("sessionSource"))
    reached = [h.filter(c("step") == 1).groupBy("session_id").agg(F.min("ts").alias("t"))]
    for k in (2, 3, 4):
        prev = reached[-1].withColumnRenamed("t", "t_prev")
        reached.append(h.filter(c("step") == k).join(prev, "session_id")
                       .filter(c("ts") >= c("t_prev"))
                       .groupBy("session_id").agg(F.min("ts").alias("t")))
    table = source.join(reached[0].select("session_id", F.lit(True).alias("r1")), "session_id")
    for k in (2, 3, 4):
        table = table.join(reached[k - 1].select("session_id", F.lit(True).alias(f"r{k}")),
                           "session_id", "left")
    per_source = table.groupBy("sessionSource").agg(
        *[F.count(c(f"r{k}")).alias(f"s{k}") for k in (1, 2, 3, 4)])
    stack = ", ".join(f"{k}, '{n}', s{k}" for k, n in FUNNEL_STEPS)
    return per_source.select(
        "sessionSource",
        F.expr(f"stack(4, {stack}) AS (step, step_name, sessions)"),
    ).select("sessionSource", c("step").cast("int"), "step_name", c("sessions").cast("long"))


def hourly_traffic_heatmap(hits: DataFrame) -> DataFrame:
    """Hits, page views and sessions started per weekday (1 = Monday) and hour."""
    c = F.col
    h = unique_hits(hits, ["ts", "session_id", "eventName"])
    slot = [(F.weekday("ts") + 1).alias("weekday"), F.hour("ts").alias("hour")]
    traffic = h.groupBy(*slot).agg(F.count(F.lit(1)).alias("hits"),
                                   F.count_if(is_page_view(c("eventName"))).alias("page_views"))
    starts = (h.groupBy("session_id").agg(F.min("ts").alias("ts"))
              .groupBy(*slot).agg(F.count(F.lit(1)).alias("sessions_started")))
    return (traffic.join(starts, ["weekday", "hour"], "left")
            .select("weekday", "hour", "hits", "page_views",
                    F.coalesce(c("sessions_started"), F.lit(0)).alias("sessions_started")))


def session_touches(hits: DataFrame) -> DataFrame:
    """Per session: user, start time, source and whether it converted."""
    c = F.col
    h = unique_hits(hits, ["ts", "user_id", "session_id", "sessionSource", "eventName"])
    return h.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("ts").alias("start"),
        F.min("sessionSource").alias("sessionSource"),
        F.max(F.coalesce(is_conversion(c("eventName")), F.lit(False))).alias("converted"),
    )


def first_last_touch_attribution(hits: DataFrame) -> DataFrame:
    """Converting sessions credited to their own source (last touch) and to the
    source of the user's earliest session (first touch)."""
    c = F.col
    touches = session_touches(hits)
    first_source = touches.groupBy("user_id").agg(
        F.min_by("sessionSource", F.struct("start", "session_id")).alias("first_source"))
    converting = touches.filter(c("converted"))
    last = converting.groupBy("sessionSource").agg(F.count(F.lit(1)).alias("last_touch"))
    first = (converting.join(first_source, "user_id")
             .groupBy(c("first_source").alias("sessionSource"))
             .agg(F.count(F.lit(1)).alias("first_touch")))
    return (first.join(last, "sessionSource", "full")
            .select("sessionSource",
                    F.coalesce(c("first_touch"), F.lit(0)).alias("first_touch"),
                    F.coalesce(c("last_touch"), F.lit(0)).alias("last_touch")))


def late_arrivals_by_hour(hits: DataFrame) -> DataFrame:
    """Per arrival hour: rows delivered, rows over an hour late, rows that
    arrived before they happened, and the largest delay in whole seconds."""
    c = F.col
    delay_us = F.expr("timestampdiff(MICROSECOND, ts, received_at)")
    return (hits.select(hour_start("received_at").alias("arrival_hour"), "ts", "received_at")
            .groupBy("arrival_hour").agg(
                F.count(F.lit(1)).alias("delivered"),
                F.count_if(c("received_at") > c("ts") + F.expr("INTERVAL 1 HOUR")).alias("late"),
                F.count_if(c("received_at") < c("ts")).alias("early"),
                F.max(F.floor(delay_us / F.lit(1_000_000))).cast("long").alias("max_delay_seconds"),
            ))


# ---------------------------------------------------------------- reports

PAGE_DIMS = ["pagePath", "landingPage", "landingPagePlusQueryString", "pageTitle",
             "sessionSource", "sessionMedium", "pageReferrer"]
EVENT_DIMS = ["pagePath", "pageTitle", "dateHourMinute", "eventName", "sessionSource",
              "sessionMedium"]
USER_DIMS = ["city", "region", "deviceCategory", "operatingSystem", "browser",
             "firstSessionDate", "searchTerm", "platform"]


def page_report(hits: DataFrame, start: str | None = C.HITS_START,
                end: str | None = C.HITS_END) -> DataFrame:
    """The daily page report built from hits, one row per date and 7 dimensions.

    The dimensions are long texts and most report rows hold a hit or two, so hits
    are brought together by report row once, and every count follows from there.
    """
    c = F.col
    h = unique_hits(in_range(hits, start, end),
                    ["ts", "user_id", "session_id", "eventName", "firstSessionDate",
                     "engagement_seconds", *PAGE_DIMS])
    keys = ["date", *PAGE_DIMS]
    date = F.to_date("ts")
    h = h.select(date.alias("date"), *[_not_set(d) for d in PAGE_DIMS], "user_id", "session_id",
                 is_page_view(c("eventName")).alias("view"),
                 F.coalesce(c("firstSessionDate") == date, F.lit(False)).alias("new"),
                 "engagement_seconds").repartition(*keys)
    # A session counts once in a report row, even if several users share its id.
    nth = F.row_number().over(Window.partitionBy(*keys, "session_id").orderBy("user_id"))
    users = h.withColumn("nth", nth).groupBy(*keys, "user_id").agg(
        F.count_if("view").alias("views"),
        F.count_if(c("session_id").isNotNull() & (c("nth") == 1)).alias("sessions"),
        F.max("new").alias("new"),
        F.sum("engagement_seconds").alias("seconds"))
    return users.groupBy(*keys).agg(
        F.sum("views").cast("int").alias("screenPageViews"),
        F.sum("sessions").cast("int").alias("sessions"),
        F.count("user_id").cast("int").alias("totalUsers"),
        F.count_if(c("new") & c("user_id").isNotNull()).cast("int").alias("newUsers"),
        F.coalesce(F.sum("seconds"), F.lit(0.0)).cast("float").alias("userEngagementDuration"),
    )


def engagement_report(hits: DataFrame, start: str | None = C.HITS_START,
                      end: str | None = C.HITS_END) -> DataFrame:
    """The minute-level event report built from hits.

    Aggregated in two levels, (row, session) then row, so each session's
    duration and engagement count once per report row. Hits carry their minute
    as one time, from which the rows then get date and minute text.
    """
    c = F.col
    h = unique_hits(in_range(hits, start, end),
                    ["ts", "session_id", "eventName", "pagePath", "pageTitle", "sessionSource",
                     "sessionMedium", "session_engaged", "session_seconds", "engagement_seconds"])
    h = h.select(minute_start("ts").alias("minute"),
                 *[_not_set(d) for d in EVENT_DIMS if d != "dateHourMinute"],
                 "session_id", "session_engaged", "session_seconds", "engagement_seconds")
    keys = ["minute", "pagePath", "pageTitle", "eventName", "sessionSource", "sessionMedium"]
    per_session = h.groupBy(*keys, "session_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum("engagement_seconds").alias("eng"),
        F.max(F.coalesce(c("session_engaged"), F.lit(False))).alias("engaged"),
        F.min("session_seconds").alias("seconds"),
    )
    rows = per_session.groupBy(*keys).agg(
        F.sum("hits").alias("eventCount"),
        F.count(F.lit(1)).alias("_s"),
        F.count_if(c("engaged")).alias("engagedSessions"),
        F.avg("seconds").alias("averageSessionDuration"),
        F.coalesce(F.sum("eng"), F.lit(0.0)).alias("userEngagementDuration"),
    )
    return rows.select(
        F.to_date("minute").alias("date"), "pagePath", "pageTitle",
        minute_stamp("minute").alias("dateHourMinute"), "eventName", "sessionSource", "sessionMedium",
        c("eventCount").cast("int"), c("engagedSessions").cast("int"),
        (1 - c("engagedSessions") / c("_s")).cast("float").alias("bounceRate"),
        c("averageSessionDuration").cast("float"), c("userEngagementDuration").cast("float"),
    )


def user_report(hits: DataFrame, start: str | None = C.HITS_START,
                end: str | None = C.HITS_END) -> DataFrame:
    """The daily audience report built from hits, reduced per (row, session,
    user) before the distinct counts."""
    c = F.col
    h = unique_hits(in_range(hits, start, end),
                    ["ts", "user_id", "session_id", "session_engaged", *USER_DIMS])
    date = F.to_date("ts")
    h = h.select(date.alias("date"),
                 *[_not_set(d) for d in USER_DIMS if d != "firstSessionDate"],
                 F.coalesce(c("firstSessionDate"), date).alias("firstSessionDate"),
                 "user_id", "session_id", "session_engaged")
    keys = ["date", *USER_DIMS]
    per_session = h.groupBy(*keys, "session_id", "user_id").agg(
        F.max(F.coalesce(c("session_engaged"), F.lit(False))).alias("engaged"))
    rows = per_session.groupBy(*keys).agg(
        F.count_distinct("session_id").alias("_s"),
        F.count_distinct(F.when(c("engaged"), c("session_id"))).alias("_e"),
        F.count_distinct("user_id").alias("totalUsers"),
        F.count_distinct(F.when(c("engaged"), c("user_id"))).alias("activeUsers"),
    )
    return rows.select(
        *keys, c("totalUsers").cast("int"), c("activeUsers").cast("int"),
        (c("_e") / c("_s")).cast("float").alias("engagementRate"),
        (c("_s") / c("totalUsers")).cast("float").alias("sessionsPerUser"),
    )


def weekly_returning_visitors(hits: DataFrame, weeks: int = 8) -> DataFrame:
    """Retention by first-visit week: of the users whose first visit fell in a
    week (weeks start on Monday), how many are active in it and in each of the
    next ``weeks`` weeks.

    The first visit is the earlier of the reported first session and the first
    hit. Weeks with hits but without returns have a row with 0; weeks without
    any hit have none, as nothing is known of them. Hits are reduced to one row
    per (user, active week) before anything else.
    """
    c = F.col
    h = unique_hits(hits, ["ts", "user_id", "firstSessionDate"])
    active = h.groupBy("user_id", week_start("ts").alias("week")).agg(
        F.least(F.min(F.to_date("ts")), F.min("firstSessionDate")).alias("first"))
    first = active.groupBy("user_id").agg(week_start(F.min("first")).alias("cohort_week"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    grid = sizes.withColumn("weeks_after", F.explode(F.sequence(F.lit(0), F.lit(weeks))))
    grid = grid.withColumn("week", F.date_add("cohort_week", c("weeks_after") * 7))
    counts = active.join(first, "user_id").groupBy("cohort_week", "week").agg(
        F.count(F.lit(1)).alias("active_users"))
    return (grid.join(active.select("week").distinct(), "week", "left_semi")
            .join(counts, ["cohort_week", "week"], "left")
            .withColumn("active_users", F.coalesce("active_users", F.lit(0)).cast("long"))
            .select("cohort_week", "weeks_after", "cohort_users", "active_users",
                    (c("active_users") / c("cohort_users")).alias("retention")))


def search_term_pages(hits: DataFrame) -> DataFrame:
    """Which search terms bring which content: per (search term, landing page),
    the sessions and users arriving, and the share of those sessions engaged.

    A session's search term is its least real one; ``(not set)`` and empty text
    are none, and sessions without a term are left out. Sessions are reduced first, so the pairs are aggregated over
    one row per session.
    """
    c = F.col
    h = unique_hits(hits, ["session_id", "user_id", "searchTerm", "landingPage",
                           "session_engaged"])
    per_session = (h.groupBy("session_id")
                   .agg(F.min(F.when(~c("searchTerm").isin("", "(not set)"), c("searchTerm")))
                        .alias("searchTerm"),
                        F.min("landingPage").alias("landingPage"),
                        F.min("user_id").alias("user_id"),
                        F.max(F.coalesce(c("session_engaged"), F.lit(False))).alias("engaged"))
                   .filter(c("searchTerm").isNotNull()))
    return per_session.groupBy("searchTerm", "landingPage").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        (F.count_if(c("engaged")) / F.count(F.lit(1))).alias("engaged_share"),
    )
