"""Reference SQL, for DuckDB over the same tables registered as views under
their names. Each constant states what one job returns in plain SQL; the tests
run it next to the Spark job and compare rows.

The rollup is written here as the literal many-to-many join, so comparing it
with the Spark plan (which aggregates before joining) checks that rewrite.
Ties of "most common" labels go to the lowest label, as in the Spark jobs.
"""

from sitelens.operators.hits import HIT_COLUMNS

STG_PAGEVIEWS_SQL = """
SELECT "date" AS pageview_date, landingPage AS landingpage,
  landingPagePlusQueryString AS landingpageplusquerystring, newUsers AS newusers,
  pagePath AS pagepath, pageReferrer AS pagereferrer,
  CASE
    WHEN contains(pageReferrer, 'google.com') THEN 'google_search'
    WHEN contains(lower(pageReferrer), 'gclid=') THEN 'paid_google_search'
    WHEN contains(pageReferrer, 'instagram.com') THEN 'instagram'
    WHEN contains(lower(pageReferrer), 'featured-links') THEN 'instagram'
    WHEN contains(lower(pageReferrer), 'quick-links') THEN 'instagram'
    WHEN contains(pageReferrer, 'facebook.com') THEN 'facebook'
    WHEN contains(lower(pageReferrer), 'fbclid=') THEN 'facebook'
    WHEN contains(pageReferrer, 'pinterest.com') THEN 'pinterest'
    WHEN contains(pageReferrer, 'linkedin.com') THEN 'linkedin'
    WHEN contains(pageReferrer, 'yelp.com') THEN 'yelp'
    WHEN contains(pageReferrer, 'stan.store') THEN 'product_sales'
    WHEN contains(pageReferrer, 'semrush.com') THEN 'site_development'
    WHEN contains(pageReferrer, 'showit') THEN 'site_development'
    WHEN contains(pageReferrer, 'pic-time') THEN 'site_development'
    WHEN contains(lower(pageReferrer), 'shutterfield.example/') THEN 'own_site'
    ELSE 'other' END AS referrer_platform,
  pageTitle AS pagetitle,
  CASE
    WHEN pagePath = '/' THEN 'home_page'
    WHEN contains(lower(pageTitle), 'blog') THEN 'blog'
    WHEN pagePath = '/home' THEN 'home_page'
    WHEN pagePath IN ('/about', '/all-about-me/') THEN 'about_page'
    WHEN pagePath = '/contact' THEN 'contact_page'
    WHEN pagePath IN ('/family-photography', '/family-and-children-portraits/') THEN 'family_page'
    WHEN pagePath = '/headshot-and-branding-photography' THEN 'branding_page'
    WHEN pagePath IN ('/maternity-and-newborn-photography', '/maternity/') THEN 'maternity_page'
    WHEN pagePath = '/mini-sessions' THEN 'minis_page'
    WHEN pagePath IN ('/senior-pictures', '/seinor-pictures', '/senior-rep-team',
                      '/senior-testimonials') THEN 'seniors_page'
    WHEN pagePath = '/for-photographers' THEN 'photograhers_page'
    WHEN pagePath = '/frequently-asked-questions/' THEN 'faq_page'
    ELSE 'other' END AS pagetype,
  screenPageViews AS screenpageviews,
  CASE WHEN screenPageViews >= 3 THEN 'engaged' WHEN screenPageViews = 1 THEN 'bounce'
       ELSE 'light' END AS session_quality,
  sessionMedium AS sessionmedium, sessions, sessionSource AS sessionsource,
  totalUsers AS totalusers, CAST(userEngagementDuration AS DOUBLE) AS userengagementduration,
  loaded_date, source_system
FROM ga_pageviews
WHERE coalesce(sessionSource <> 'leadsgo.example', false)
   OR coalesce(userEngagementDuration < 3600, false)
"""

STG_ENGAGEMENT_SQL = """
SELECT "date" AS event_date,
  substr(dateHourMinute, 9, 2) || ':' || substr(dateHourMinute, 11, 2) AS eventtime,
  CASE
    WHEN TRY_CAST(substr(dateHourMinute, 9, 2) AS INTEGER) BETWEEN 0 AND 5 THEN 'early_morning'
    WHEN TRY_CAST(substr(dateHourMinute, 9, 2) AS INTEGER) BETWEEN 6 AND 11 THEN 'morning'
    WHEN TRY_CAST(substr(dateHourMinute, 9, 2) AS INTEGER) BETWEEN 12 AND 17 THEN 'afternoon'
    WHEN TRY_CAST(substr(dateHourMinute, 9, 2) AS INTEGER) BETWEEN 18 AND 21 THEN 'evening'
    WHEN TRY_CAST(substr(dateHourMinute, 9, 2) AS INTEGER) BETWEEN 22 AND 23 THEN 'late_night'
    ELSE 'unknown' END AS eventtimebucket,
  pagePath AS pagepath, pageTitle AS pagetitle, sessionCampaignId AS sessioncampaignid,
  eventName AS eventname,
  CASE
    WHEN lower(eventName) IN ('page_view', 'scroll', 'view_item') THEN 'passive'
    WHEN lower(eventName) IN ('click', 'form_submit', 'sign_up') THEN 'active'
    WHEN contains(lower(eventName), 'conversion') THEN 'conversion'
    ELSE 'other' END AS eventtype,
  sessionMedium AS sessionmedium, sessionSource AS sessionsource,
  CASE
    WHEN lower(sessionMedium) = 'organic' THEN 'organic_search'
    WHEN lower(sessionMedium) IN ('cpc', 'ppc', 'paid') THEN 'paid_search'
    WHEN lower(sessionMedium) IN ('email', 'referral', 'social') THEN lower(sessionMedium)
    ELSE 'other' END AS session_channel,
  eventCount AS eventcount, engagedSessions AS engagedsessions,
  coalesce(engagedSessions > 0, false) AS is_engaged_session,
  CAST(bounceRate AS DOUBLE) AS bouncerate,
  coalesce(CAST(bounceRate AS DOUBLE) = 100, false) AS is_bounce,
  CAST(averageSessionDuration AS DOUBLE) AS averagesessionduration,
  CAST(userEngagementDuration AS DOUBLE) AS userengagementduration,
  CASE WHEN CAST(userEngagementDuration AS DOUBLE) >= 60 THEN 'high'
       WHEN CAST(userEngagementDuration AS DOUBLE) >= 30 THEN 'medium'
       ELSE 'low' END AS engagementdurationtier,
  loaded_date, source_system
FROM ga_engagement
"""

STG_USERS_SQL = """
SELECT "date" AS eventdate, firstSessionDate AS firstsessiondate,
  CAST(datediff('day', firstSessionDate, "date") AS INTEGER) AS user_days_active,
  CASE
    WHEN datediff('day', firstSessionDate, "date") = 0 THEN 'new'
    WHEN datediff('day', firstSessionDate, "date") <= 7 THEN 'returning_week'
    WHEN datediff('day', firstSessionDate, "date") <= 28 THEN 'returning_month'
    ELSE 'repeat_long_term' END AS user_recency_segment,
  city, region, browser, deviceCategory AS devicecategory,
  CASE WHEN lower(deviceCategory) IN ('mobile', 'tablet') THEN 'mobile'
       WHEN lower(deviceCategory) = 'desktop' THEN 'desktop'
       ELSE 'other' END AS device_type,
  operatingSystem AS operatingsystem, platform,
  CASE WHEN contains(lower(platform), 'web') THEN 'web'
       WHEN contains(lower(platform), 'amp') THEN 'amp'
       WHEN contains(lower(platform), 'app') THEN 'app'
       ELSE 'other' END AS platform_group,
  searchTerm AS searchterm, CAST(sessionsPerUser AS DOUBLE) AS sessionsperuser,
  CAST(engagementRate AS DOUBLE) AS engagementrate,
  CASE WHEN CAST(engagementRate AS DOUBLE) >= 0.8 THEN 'high'
       WHEN CAST(engagementRate AS DOUBLE) >= 0.4 THEN 'medium'
       ELSE 'low' END AS engagement_tier,
  totalUsers AS totalusers, activeUsers AS activeusers, loaded_date, source_system
FROM ga_users
"""

_STAGED = f"""
stg_pageviews AS ({STG_PAGEVIEWS_SQL}),
stg_engagement AS ({STG_ENGAGEMENT_SQL}),
stg_users AS ({STG_USERS_SQL})"""

_DAY_LABELS = """
bucket_mode AS (
  SELECT event_date, pagepath, eventtimebucket AS label FROM (
    SELECT event_date, pagepath, eventtimebucket,
      row_number() OVER (PARTITION BY event_date, pagepath
                         ORDER BY count(*) DESC, eventtimebucket) AS rn
    FROM stg_engagement WHERE eventtimebucket IS NOT NULL GROUP BY 1, 2, 3) WHERE rn = 1),
channel_mode AS (
  SELECT event_date, pagepath, session_channel AS label FROM (
    SELECT event_date, pagepath, session_channel,
      row_number() OVER (PARTITION BY event_date, pagepath
                         ORDER BY count(*) DESC, session_channel) AS rn
    FROM stg_engagement WHERE session_channel IS NOT NULL GROUP BY 1, 2, 3) WHERE rn = 1)"""

_EVENT_FACT = """
fact_event_engagement AS (
  SELECT event_date, TRY_CAST(substr(eventtime, 1, 2) AS INTEGER) AS event_hour, pagepath,
    pagetitle, eventtype, session_channel, eventtimebucket,
    SUM(eventcount) AS total_events, SUM(engagedsessions) AS total_engaged_sessions,
    AVG(userengagementduration) AS avg_engagement_duration, AVG(bouncerate) AS bounce_rate,
    session_channel AS top_source_channel
  FROM stg_engagement GROUP BY ALL)"""

_USER_FACT = """
day_quality AS (
  SELECT session_date, session_quality AS top_session_quality FROM (
    SELECT session_date, session_quality,
      row_number() OVER (PARTITION BY session_date ORDER BY count(*) DESC, session_quality) AS rn
    FROM (SELECT DISTINCT pageview_date AS session_date, sessionmedium, sessionsource,
                 session_quality FROM stg_pageviews)
    GROUP BY 1, 2) WHERE rn = 1),
user_rows AS (
  SELECT DISTINCT eventdate AS session_date, city, region, devicecategory, device_type,
    operatingsystem, platform, sessionsperuser, engagementrate, engagement_tier, totalusers,
    activeusers, user_recency_segment FROM stg_users),
fact_user_sessions AS (
  SELECT u.*, q.top_session_quality FROM user_rows u
  LEFT JOIN day_quality q ON q.session_date = u.session_date)"""

_MODELS = f"WITH {_STAGED},{_DAY_LABELS},{_EVENT_FACT},{_USER_FACT}\n"

STG_PAGEVIEWS_QUERY_SQL = STG_PAGEVIEWS_SQL
STG_ENGAGEMENT_QUERY_SQL = STG_ENGAGEMENT_SQL
STG_USERS_QUERY_SQL = STG_USERS_SQL

FACT_EVENT_ENGAGEMENT_SQL = _MODELS + "SELECT * FROM fact_event_engagement"
FACT_USER_SESSIONS_SQL = _MODELS + "SELECT * FROM fact_user_sessions"

FACT_BLOG_ENGAGEMENT_CORRECTED_SQL = _MODELS + """
, pages AS (
  SELECT pageview_date, pagepath, pagetitle, pagereferrer, referrer_platform, pagetype,
    SUM(screenpageviews) AS total_pageviews
  FROM stg_pageviews GROUP BY ALL),
events AS (
  SELECT event_date, pagepath, SUM(engagedsessions) AS total_engaged_sessions,
    AVG(averagesessionduration) AS avg_engagement_duration, AVG(bouncerate) AS bounce_rate
  FROM stg_engagement GROUP BY ALL)
SELECT p.*, e.total_engaged_sessions, e.avg_engagement_duration, e.bounce_rate,
  b.label AS most_common_time_bucket, c.label AS most_common_source,
  p.pagetype AS most_common_pagetype,
  p.total_pageviews * e.total_engaged_sessions AS engagement_score
FROM pages p
LEFT JOIN events e ON e.event_date = p.pageview_date AND e.pagepath = p.pagepath
LEFT JOIN bucket_mode b ON b.event_date = p.pageview_date AND b.pagepath = p.pagepath
LEFT JOIN channel_mode c ON c.event_date = p.pageview_date AND c.pagepath = p.pagepath
"""

_RANGE = "BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'"


VISITS_BY_LOCATION_SQL = _MODELS + f"""
SELECT city, region,
  COUNT(DISTINCT CASE WHEN city IS NOT NULL AND region IS NOT NULL THEN session_date END)
    AS total_visits
FROM fact_user_sessions WHERE session_date {_RANGE}
GROUP BY 1, 2 ORDER BY total_visits DESC"""


USERS_BY_RECENCY_DAILY_SQL = _MODELS + """
SELECT eventdate, user_recency_segment, coalesce(SUM(totalusers), 0) AS total_users,
  coalesce(SUM(activeusers), 0) AS active_users, COUNT(*) AS report_rows
FROM stg_users GROUP BY 1, 2"""


DEVICE_PLATFORM_MIX_SQL = _MODELS + """
, g AS (
  SELECT date_trunc('month', eventdate)::DATE AS month, device_type, platform_group,
    coalesce(SUM(totalusers), 0) AS total_users, coalesce(SUM(activeusers), 0) AS active_users
  FROM stg_users GROUP BY 1, 2, 3)
SELECT *, CASE WHEN SUM(total_users) OVER (PARTITION BY month) <> 0
               THEN total_users / SUM(total_users) OVER (PARTITION BY month) END AS share
FROM g"""

REFERRER_PLATFORM_MAP_SQL = """
SELECT DISTINCT pageReferrer AS pagereferrer,
  CASE
    WHEN contains(pageReferrer, 'google.com') THEN 'google_search'
    WHEN contains(lower(pageReferrer), 'gclid=') THEN 'paid_google_search'
    WHEN contains(pageReferrer, 'instagram.com') THEN 'instagram'
    WHEN contains(lower(pageReferrer), 'featured-links') THEN 'instagram'
    WHEN contains(lower(pageReferrer), 'quick-links') THEN 'instagram'
    WHEN contains(pageReferrer, 'facebook.com') THEN 'facebook'
    WHEN contains(lower(pageReferrer), 'fbclid=') THEN 'facebook'
    WHEN contains(pageReferrer, 'pinterest.com') THEN 'pinterest'
    WHEN contains(pageReferrer, 'linkedin.com') THEN 'linkedin'
    WHEN contains(pageReferrer, 'yelp.com') THEN 'yelp'
    WHEN contains(pageReferrer, 'stan.store') THEN 'product_sales'
    WHEN contains(pageReferrer, 'semrush.com') THEN 'site_development'
    WHEN contains(pageReferrer, 'showit') THEN 'site_development'
    WHEN contains(pageReferrer, 'pic-time') THEN 'site_development'
    WHEN contains(lower(pageReferrer), 'shutterfield.example/') THEN 'own_site'
    ELSE 'other' END AS referrer_platform
FROM ga_pageviews"""

PAGE_TYPE_MAP_SQL = """
SELECT DISTINCT pagePath AS pagepath, pageTitle AS pagetitle,
  CASE
    WHEN pagePath = '/' THEN 'home_page'
    WHEN contains(lower(pageTitle), 'blog') THEN 'blog'
    WHEN pagePath = '/home' THEN 'home_page'
    WHEN pagePath IN ('/about', '/all-about-me/') THEN 'about_page'
    WHEN pagePath = '/contact' THEN 'contact_page'
    WHEN pagePath IN ('/family-photography', '/family-and-children-portraits/') THEN 'family_page'
    WHEN pagePath = '/headshot-and-branding-photography' THEN 'branding_page'
    WHEN pagePath IN ('/maternity-and-newborn-photography', '/maternity/') THEN 'maternity_page'
    WHEN pagePath = '/mini-sessions' THEN 'minis_page'
    WHEN pagePath IN ('/senior-pictures', '/seinor-pictures', '/senior-rep-team',
                      '/senior-testimonials') THEN 'seniors_page'
    WHEN pagePath = '/for-photographers' THEN 'photograhers_page'
    WHEN pagePath = '/frequently-asked-questions/' THEN 'faq_page'
    ELSE 'other' END AS pagetype
FROM ga_pageviews"""

SPAM_FILTER_DROPS_SQL = """
WITH r AS (
  SELECT *, NOT (coalesce(sessionSource <> 'leadsgo.example', false)
                 OR coalesce(userEngagementDuration < 3600, false)) AS dropped
  FROM ga_pageviews)
SELECT "date", COUNT(*) AS raw_rows, COUNT(*) FILTER (WHERE dropped) AS dropped_rows,
  coalesce(SUM(screenPageViews) FILTER (WHERE dropped), 0) AS dropped_pageviews,
  COUNT(DISTINCT sessionSource) FILTER (WHERE dropped) AS dropped_sources
FROM r GROUP BY 1"""


# ------------------------------------------------------------ hit-level jobs

def unique_hits_sql(columns) -> str:
    """CTE ``u``: one row per hit_id, its first arrival, ties by the columns used."""
    order = ", ".join(f"{c} NULLS FIRST" for c in ["received_at"] + [
        c for c in HIT_COLUMNS if c in set(columns) and c not in ("hit_id", "received_at")])
    return f"""
WITH u AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hit_id ORDER BY {order}) AS rn FROM hits)
  WHERE rn = 1)"""


_UNIQUE_HITS = unique_hits_sql(HIT_COLUMNS)

DEDUP_HITS_SQL = _UNIQUE_HITS + "\nSELECT * FROM u"

DAILY_TRAFFIC_SQL = unique_hits_sql(["ts", "user_id", "session_id", "eventName", "firstSessionDate", "session_engaged"]) + """
SELECT CAST(ts AS DATE) AS "date", COUNT(*) AS hits,
  COUNT(*) FILTER (WHERE eventName = 'page_view') AS pageviews,
  COUNT(DISTINCT session_id) AS sessions, COUNT(DISTINCT user_id) AS users,
  COUNT(DISTINCT user_id) FILTER (WHERE firstSessionDate = CAST(ts AS DATE)) AS new_users,
  COUNT(DISTINCT session_id) FILTER (WHERE session_engaged) AS engaged_sessions,
  (COUNT(DISTINCT session_id) FILTER (WHERE session_engaged)) / COUNT(DISTINCT session_id)
    AS engagement_rate
FROM u GROUP BY 1"""

_SESSION_HITS = unique_hits_sql(["ts", "user_id", "session_id", "eventName", "pagePath",
                                 "landingPage", "sessionSource", "sessionMedium",
                                 "session_engaged"])

_SESSIONS = """,
sessions AS (
  SELECT session_id, MIN(user_id) AS user_id, MIN(ts) AS session_start,
    MAX(ts) AS session_end, COUNT(*) AS hits,
    COUNT(*) FILTER (WHERE eventName = 'page_view') AS pageviews,
    COUNT(DISTINCT pagePath) AS distinct_pages, MIN(landingPage) AS landing_page,
    arg_max_null(pagePath, (ts, hit_id)) AS exit_page, MIN(sessionSource) AS sessionSource,
    MIN(sessionMedium) AS sessionMedium, MAX(session_engaged) AS session_engaged
  FROM u GROUP BY session_id)"""

SESSION_SUMMARY_SQL = _SESSION_HITS + _SESSIONS + "\nSELECT * FROM sessions"

LANDING_PAGE_PERFORMANCE_SQL = _SESSION_HITS + _SESSIONS + """
SELECT landing_page, COUNT(*) AS sessions,
  COUNT(*) FILTER (WHERE session_engaged) AS engaged_sessions,
  1 - (COUNT(*) FILTER (WHERE session_engaged)) / COUNT(*) AS bounce_rate,
  COUNT(*) FILTER (WHERE pageviews <= 1) AS single_page_sessions,
  AVG(pageviews) AS avg_pageviews
FROM sessions GROUP BY 1"""

PAGE_TRANSITIONS_SQL = unique_hits_sql(["ts", "session_id", "eventName", "pagePath"]) + """,
v AS (
  SELECT session_id, pagePath,
    lag(pagePath) OVER (PARTITION BY session_id ORDER BY ts, hit_id) AS prev
  FROM u WHERE eventName = 'page_view' AND pagePath IS NOT NULL)
SELECT prev AS from_page, pagePath AS to_page, COUNT(*) AS transitions,
  COUNT(DISTINCT session_id) AS sessions
FROM v WHERE prev IS NOT NULL GROUP BY 1, 2"""

FUNNEL_CONVERSION_SQL = unique_hits_sql(["ts", "session_id", "sessionSource", "eventName"]) + """,
s1 AS (
  SELECT session_id, MIN(sessionSource) AS src,
    MIN(ts) FILTER (WHERE lower(eventName) = 'page_view') AS t1
  FROM u GROUP BY 1),
s2 AS (
  SELECT s1.*, (SELECT MIN(x.ts) FROM u x WHERE x.session_id = s1.session_id
                AND lower(x.eventName) = 'form_start' AND x.ts >= s1.t1) AS t2 FROM s1),
s3 AS (
  SELECT s2.*, (SELECT MIN(x.ts) FROM u x WHERE x.session_id = s2.session_id
                AND lower(x.eventName) = 'form_submit' AND x.ts >= s2.t2) AS t3 FROM s2),
s4 AS (
  SELECT s3.*, (SELECT MIN(x.ts) FROM u x WHERE x.session_id = s3.session_id
                AND contains(lower(x.eventName), 'conversion')
                AND lower(x.eventName) NOT IN ('page_view', 'form_start', 'form_submit')
                AND x.ts >= s3.t3) AS t4 FROM s3),
per_source AS (
  SELECT src, COUNT(t1) AS c1, COUNT(t2) AS c2, COUNT(t3) AS c3, COUNT(t4) AS c4
  FROM s4 GROUP BY 1 HAVING COUNT(t1) > 0)
SELECT src AS sessionSource, 1 AS step, 'page_view' AS step_name, c1 AS sessions FROM per_source
UNION ALL SELECT src, 2, 'form_start', c2 FROM per_source
UNION ALL SELECT src, 3, 'form_submit', c3 FROM per_source
UNION ALL SELECT src, 4, 'conversion', c4 FROM per_source"""

HOURLY_TRAFFIC_HEATMAP_SQL = unique_hits_sql(["ts", "session_id", "eventName"]) + """,
st AS (SELECT session_id, MIN(ts) AS t FROM u GROUP BY 1),
a AS (SELECT isodow(ts) AS weekday, hour(ts) AS hour, COUNT(*) AS hits,
        COUNT(*) FILTER (WHERE eventName = 'page_view') AS page_views FROM u GROUP BY 1, 2),
b AS (SELECT isodow(t) AS weekday, hour(t) AS hour, COUNT(*) AS n FROM st GROUP BY 1, 2)
SELECT a.weekday, a.hour, a.hits, a.page_views, coalesce(b.n, 0) AS sessions_started
FROM a LEFT JOIN b ON a.weekday = b.weekday AND a.hour = b.hour"""

FIRST_LAST_TOUCH_ATTRIBUTION_SQL = unique_hits_sql(["ts", "user_id", "session_id", "sessionSource", "eventName"]) + """,
s AS (
  SELECT session_id, MIN(user_id) AS user_id, MIN(ts) AS start,
    MIN(sessionSource) AS src,
    bool_or(coalesce(contains(lower(eventName), 'conversion'), false)) AS conv
  FROM u GROUP BY 1),
f AS (SELECT user_id, arg_min(src, (start, session_id)) AS first_src FROM s GROUP BY 1),
c AS (SELECT s.src, f.first_src FROM s JOIN f ON s.user_id = f.user_id WHERE conv),
credits AS (SELECT src, 0 AS ft, 1 AS lt FROM c UNION ALL SELECT first_src, 1, 0 FROM c)
SELECT src AS sessionSource, SUM(ft) AS first_touch, SUM(lt) AS last_touch
FROM credits GROUP BY 1"""

LATE_ARRIVALS_BY_HOUR_SQL = """
SELECT date_trunc('hour', received_at) AS arrival_hour, COUNT(*) AS delivered,
  COUNT(*) FILTER (WHERE received_at > ts + INTERVAL 1 HOUR) AS late,
  COUNT(*) FILTER (WHERE received_at < ts) AS early,
  CAST(MAX(floor((epoch_us(received_at) - epoch_us(ts)) / 1000000.0)) AS BIGINT)
    AS max_delay_seconds
FROM hits GROUP BY 1"""

_IN_RANGE = "CAST(ts AS DATE) BETWEEN DATE '2024-10-01' AND DATE '2025-03-31'"

PAGE_REPORT_SQL = unique_hits_sql(["ts", "user_id", "session_id", "eventName", "firstSessionDate", "engagement_seconds", "pagePath", "landingPage", "landingPagePlusQueryString", "pageTitle", "sessionSource", "sessionMedium", "pageReferrer"]) + f""",
h AS (
  SELECT CAST(ts AS DATE) AS "date", coalesce(pagePath, '(not set)') AS pagePath,
    coalesce(landingPage, '(not set)') AS landingPage,
    coalesce(landingPagePlusQueryString, '(not set)') AS landingPagePlusQueryString,
    coalesce(pageTitle, '(not set)') AS pageTitle,
    coalesce(sessionSource, '(not set)') AS sessionSource,
    coalesce(sessionMedium, '(not set)') AS sessionMedium,
    coalesce(pageReferrer, '(not set)') AS pageReferrer,
    user_id, session_id, eventName, firstSessionDate, engagement_seconds
  FROM u WHERE {_IN_RANGE})
SELECT "date", pagePath, landingPage, landingPagePlusQueryString, pageTitle, sessionSource,
  sessionMedium, pageReferrer,
  CAST(COUNT(*) FILTER (WHERE eventName = 'page_view') AS INTEGER) AS screenPageViews,
  CAST(COUNT(DISTINCT session_id) AS INTEGER) AS sessions,
  CAST(COUNT(DISTINCT user_id) AS INTEGER) AS totalUsers,
  CAST(COUNT(DISTINCT user_id) FILTER (WHERE firstSessionDate = "date") AS INTEGER) AS newUsers,
  CAST(coalesce(SUM(engagement_seconds), 0) AS FLOAT) AS userEngagementDuration
FROM h GROUP BY ALL"""

ENGAGEMENT_REPORT_SQL = unique_hits_sql(["ts", "session_id", "eventName", "pagePath", "pageTitle", "sessionSource", "sessionMedium", "session_engaged", "session_seconds", "engagement_seconds"]) + f""",
h AS (
  SELECT CAST(ts AS DATE) AS "date", coalesce(pagePath, '(not set)') AS pagePath,
    coalesce(pageTitle, '(not set)') AS pageTitle,
    strftime(ts, '%Y%m%d%H%M') AS dateHourMinute,
    coalesce(eventName, '(not set)') AS eventName,
    coalesce(sessionSource, '(not set)') AS sessionSource,
    coalesce(sessionMedium, '(not set)') AS sessionMedium,
    session_id, session_engaged, session_seconds, engagement_seconds
  FROM u WHERE {_IN_RANGE}),
r AS (
  SELECT "date", pagePath, pageTitle, dateHourMinute, eventName, sessionSource, sessionMedium,
    COUNT(*) AS ec, coalesce(SUM(engagement_seconds), 0) AS ued
  FROM h GROUP BY ALL),
per_session AS (
  SELECT "date", pagePath, pageTitle, dateHourMinute, eventName, sessionSource, sessionMedium,
    session_id, bool_or(coalesce(session_engaged, false)) AS eng,
    MIN(session_seconds) AS secs
  FROM h GROUP BY ALL),
ss AS (
  SELECT "date", pagePath, pageTitle, dateHourMinute, eventName, sessionSource, sessionMedium,
    COUNT(*) AS n, COUNT(*) FILTER (WHERE eng) AS e, AVG(secs) AS asd
  FROM per_session GROUP BY ALL)
SELECT r."date", r.pagePath, r.pageTitle, r.dateHourMinute, r.eventName, r.sessionSource,
  r.sessionMedium, CAST(r.ec AS INTEGER) AS eventCount, CAST(ss.e AS INTEGER) AS engagedSessions,
  CAST(1 - ss.e / ss.n AS FLOAT) AS bounceRate, CAST(ss.asd AS FLOAT) AS averageSessionDuration,
  CAST(r.ued AS FLOAT) AS userEngagementDuration
FROM r JOIN ss ON r."date" = ss."date" AND r.pagePath = ss.pagePath
  AND r.pageTitle = ss.pageTitle AND r.dateHourMinute = ss.dateHourMinute
  AND r.eventName = ss.eventName AND r.sessionSource = ss.sessionSource
  AND r.sessionMedium = ss.sessionMedium"""

USER_REPORT_SQL = unique_hits_sql(["ts", "user_id", "session_id", "session_engaged", "city", "region", "deviceCategory", "operatingSystem", "browser", "firstSessionDate", "searchTerm", "platform"]) + f""",
h AS (
  SELECT CAST(ts AS DATE) AS "date", coalesce(city, '(not set)') AS city,
    coalesce(region, '(not set)') AS region,
    coalesce(deviceCategory, '(not set)') AS deviceCategory,
    coalesce(operatingSystem, '(not set)') AS operatingSystem,
    coalesce(browser, '(not set)') AS browser,
    coalesce(firstSessionDate, CAST(ts AS DATE)) AS firstSessionDate,
    coalesce(searchTerm, '(not set)') AS searchTerm,
    coalesce(platform, '(not set)') AS platform,
    user_id, session_id, coalesce(session_engaged, false) AS eng
  FROM u WHERE {_IN_RANGE})
SELECT "date", city, region, deviceCategory, operatingSystem, browser, firstSessionDate,
  searchTerm, platform,
  CAST(COUNT(DISTINCT user_id) AS INTEGER) AS totalUsers,
  CAST(COUNT(DISTINCT user_id) FILTER (WHERE eng) AS INTEGER) AS activeUsers,
  CAST((COUNT(DISTINCT session_id) FILTER (WHERE eng)) / COUNT(DISTINCT session_id) AS FLOAT)
    AS engagementRate,
  CAST(COUNT(DISTINCT session_id) / COUNT(DISTINCT user_id) AS FLOAT) AS sessionsPerUser
FROM h GROUP BY ALL"""

# ------------------------------------------------------------ loading health


def _freshness(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, a."date", a.row_count, a.loads, a.first_loaded, a.last_loaded,
  CAST(datediff('day', a."date", a.last_loaded) AS INTEGER) AS max_lag_days,
  a.row_count - d.n AS repeated_rows
FROM (SELECT "date", COUNT(*) AS row_count, COUNT(DISTINCT loaded_date) AS loads,
        MIN(loaded_date) AS first_loaded, MAX(loaded_date) AS last_loaded
      FROM {table} GROUP BY 1) a
JOIN (SELECT "date", COUNT(*) AS n FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1) d
  ON a."date" IS NOT DISTINCT FROM d."date\""""


RAW_LOAD_FRESHNESS_SQL = "\nUNION ALL".join(
    _freshness(t) for t in ("ga_pageviews", "ga_engagement", "ga_users"))


def _nulls(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, column_name, CAST(null_rows AS BIGINT) AS null_rows,
  null_rows = 0 AS passed
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) FROM {table}) ON COLUMNS(*)
      INTO NAME column_name VALUE null_rows)"""


RAW_NULL_VIOLATIONS_SQL = "\nUNION ALL".join(
    _nulls(t) for t in ("ga_pageviews", "ga_engagement", "ga_users"))

CHECK_REPORT_HAS_DATA_SQL = """
SELECT payload_id, feed, CAST(coalesce(len(rows), 0) AS INTEGER) AS row_count,
  coalesce(len(rows), 0) > 0 AS passed
FROM report_payloads"""


# ------------------------------------------------------------ streamed tables

STREAM_DEDUP_HITS_SQL = DEDUP_HITS_SQL
STREAM_DAILY_TRAFFIC_UPSERT_SQL = DAILY_TRAFFIC_SQL

STREAM_HOURLY_PAGE_VIEWS_SQL = _UNIQUE_HITS + """
SELECT date_trunc('hour', ts) AS window_start,
  date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, pagePath,
  COUNT(*) AS page_views, COUNT(DISTINCT session_id) AS sessions
FROM u WHERE eventName = 'page_view' GROUP BY 1, 2, 3"""

STREAM_ACTIVE_USERS_SLIDING_SQL = _UNIQUE_HITS + """,
w AS (
  SELECT user_id, time_bucket(INTERVAL 5 MINUTES, ts) - to_minutes(CAST(5 * k AS INTEGER))
    AS window_start
  FROM u, range(3) t(k))
SELECT window_start, window_start + INTERVAL 15 MINUTES AS window_end,
  COUNT(DISTINCT user_id) AS active_users, COUNT(*) AS hits
FROM w GROUP BY 1"""

STREAM_SESSION_WINDOWS_SQL = _UNIQUE_HITS + """,
g AS (
  SELECT user_id, ts, eventName, session_id,
    CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts, hit_id) IS NULL
          OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, hit_id) > INTERVAL 30 MINUTES
         THEN 1 ELSE 0 END AS st, hit_id
  FROM u),
n AS (
  SELECT *, SUM(st) OVER (PARTITION BY user_id ORDER BY ts, hit_id
                          ROWS UNBOUNDED PRECEDING) AS wid
  FROM g)
SELECT user_id, MIN(ts) AS window_start, MAX(ts) AS last_hit, COUNT(*) AS hits,
  COUNT(*) FILTER (WHERE eventName = 'page_view') AS page_views,
  COUNT(DISTINCT session_id) AS session_ids
FROM n GROUP BY user_id, wid"""

# ------------------------------------------------------------ trends

DAILY_PAGEVIEW_ANOMALIES_SQL = f"""
WITH d AS ({DAILY_TRAFFIC_SQL}),
b AS (
  SELECT x."date", COUNT(y.pageviews) AS n, AVG(y.pageviews) AS m,
    STDDEV_SAMP(y.pageviews) AS s
  FROM d x LEFT JOIN d y ON y."date" BETWEEN x."date" - 28 AND x."date" - 1
  GROUP BY x."date"),
j AS (
  SELECT d."date", d.pageviews, CAST(b.n AS INTEGER) AS baseline_days,
    CASE WHEN b.n >= 14 THEN b.m END AS baseline_mean,
    CASE WHEN b.n >= 14 THEN b.s END AS baseline_std
  FROM d JOIN b ON b."date" = d."date")
SELECT *, CASE WHEN baseline_std IS NOT NULL AND baseline_std <> 0
               THEN (pageviews - baseline_mean) / baseline_std END AS z,
  coalesce(abs(CASE WHEN baseline_std IS NOT NULL AND baseline_std <> 0
                    THEN (pageviews - baseline_mean) / baseline_std END) > 3, false) AS is_anomaly
FROM j"""

# ------------------------------------------------------------ added reports

WEEKLY_RETURNING_VISITORS_SQL = unique_hits_sql(["ts", "user_id", "firstSessionDate"]) + """,
active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM u),
first AS (
  SELECT user_id, CAST(date_trunc('week', least(MIN(CAST(ts AS DATE)), MIN(firstSessionDate)))
    AS DATE) AS cohort_week FROM u GROUP BY 1),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_users FROM first GROUP BY 1),
grid AS (
  SELECT s.*, CAST(k AS INTEGER) AS weeks_after, s.cohort_week + CAST(7 * k AS INTEGER) AS week
  FROM sizes s, range(9) t(k))
SELECT g.cohort_week, g.weeks_after, g.cohort_users, COUNT(a.user_id) AS active_users,
  COUNT(a.user_id) / g.cohort_users AS retention
FROM grid g LEFT JOIN (SELECT * FROM active JOIN first USING (user_id)) a
  ON a.cohort_week = g.cohort_week AND a.week = g.week
WHERE g.week IN (SELECT week FROM active) GROUP BY 1, 2, 3"""

SEARCH_TERM_PAGES_SQL = unique_hits_sql(["session_id", "user_id", "searchTerm", "landingPage",
                                         "session_engaged"]) + """,
s AS (
  SELECT session_id, MIN(searchTerm) FILTER (WHERE searchTerm NOT IN ('', '(not set)'))
      AS searchTerm, MIN(landingPage) AS landingPage,
    MIN(user_id) AS user_id, bool_or(coalesce(session_engaged, false)) AS engaged
  FROM u GROUP BY 1)
SELECT searchTerm, landingPage, COUNT(*) AS sessions, COUNT(DISTINCT user_id) AS users,
  (COUNT(*) FILTER (WHERE engaged)) / COUNT(*) AS engaged_share
FROM s WHERE searchTerm IS NOT NULL GROUP BY 1, 2"""

_ALL_HITS = "TRUE"  # every hit, whatever its day


PAGE_PATH_VARIANTS_SQL = _MODELS + """
, r AS (
  SELECT CASE WHEN lower(pagepath) = '/' THEN '/' ELSE regexp_replace(lower(pagepath), '/+$', '')
         END AS np, pagepath, pagetitle, screenpageviews, pagetype FROM stg_pageviews),
t AS (
  SELECT *, CASE
    WHEN np = '/' THEN 'home_page'
    WHEN contains(lower(pagetitle), 'blog') THEN 'blog'
    WHEN np = '/home' THEN 'home_page'
    WHEN np IN ('/about', '/all-about-me') THEN 'about_page'
    WHEN np = '/contact' THEN 'contact_page'
    WHEN np IN ('/family-photography', '/family-and-children-portraits') THEN 'family_page'
    WHEN np = '/headshot-and-branding-photography' THEN 'branding_page'
    WHEN np IN ('/maternity-and-newborn-photography', '/maternity') THEN 'maternity_page'
    WHEN np = '/mini-sessions' THEN 'minis_page'
    WHEN np IN ('/senior-pictures', '/seinor-pictures', '/senior-rep-team',
                '/senior-testimonials') THEN 'seniors_page'
    WHEN np = '/for-photographers' THEN 'photograhers_page'
    WHEN np = '/frequently-asked-questions' THEN 'faq_page'
    ELSE 'other' END AS nt FROM r)
SELECT np AS normalized_path, COUNT(DISTINCT pagepath) AS variants,
  coalesce(SUM(screenpageviews), 0) AS page_views,
  coalesce(SUM(screenpageviews) FILTER (WHERE pagetype = 'other'), 0) AS other_views,
  coalesce(SUM(screenpageviews) FILTER (WHERE pagetype = 'other' AND nt <> 'other'), 0)
    AS recoverable_views
FROM t GROUP BY 1"""


PAGE_SCORECARD_SQL = unique_hits_sql(["ts", "session_id", "eventName", "pagePath"]) + """,
v AS (
  SELECT *, row_number() OVER w AS first_no, lead(ts) OVER w AS next_ts,
    row_number() OVER (PARTITION BY session_id ORDER BY ts DESC, hit_id DESC) AS last_no,
    min(ts) OVER (PARTITION BY session_id, pagePath) AS seen
  FROM u WHERE eventName = 'page_view' AND pagePath IS NOT NULL
  WINDOW w AS (PARTITION BY session_id ORDER BY ts, hit_id))
SELECT pagePath, COUNT(*), COUNT(DISTINCT session_id), COUNT(*) FILTER (WHERE first_no = 1),
  COUNT(*) FILTER (WHERE last_no = 1), AVG(epoch_us(next_ts) - epoch_us(ts)) / 1e6,
  COUNT(DISTINCT session_id) FILTER (WHERE EXISTS (
    SELECT 1 FROM u WHERE u.session_id = v.session_id AND u.ts >= v.seen
      AND lower(u.eventName) LIKE '%conversion%'))
FROM v GROUP BY pagePath"""

LEAD_VALUE_BY_SOURCE_SQL = unique_hits_sql(["ts", "user_id", "session_id", "eventName",
                                            "sessionSource"]) + """,
s AS (SELECT session_id, MIN(user_id) AS user_id, MIN(ts) AS start, MIN(sessionSource) AS source
      FROM u GROUP BY 1),
l AS (
  SELECT hit_id, session_id, coalesce(value_cents, 0) AS cents
  FROM (SELECT *, row_number() OVER (PARTITION BY hit_id ORDER BY recorded_at DESC, lead_id DESC)
          AS k FROM lead_values) JOIN u USING (hit_id) WHERE k = 1),
touch AS (
  SELECT l.hit_id, l.cents, t.source, row_number() OVER (w ORDER BY t.start, t.session_id) AS k,
    COUNT(*) OVER w AS n
  FROM l JOIN s own ON own.session_id = l.session_id
  JOIN s t ON t.user_id = own.user_id AND (t.start, t.session_id) <= (own.start, own.session_id)
  WINDOW w AS (PARTITION BY l.hit_id))
SELECT source, COUNT(*) FILTER (WHERE k = n), coalesce(SUM(cents) FILTER (WHERE k = 1), 0),
  coalesce(SUM(cents) FILTER (WHERE k = n), 0), SUM(cents / n)
FROM touch GROUP BY source"""

PAGE_TYPE_RULES_BY_SITE_SQL = """
WITH p AS (SELECT site, pagePath, pageTitle, coalesce(SUM(screenPageViews), 0) AS views
           FROM site_pageviews GROUP BY 1, 2, 3),
m AS (
  SELECT p.*, r.pagetype, r.rule_id, row_number() OVER (
    PARTITION BY p.site, p.pagePath, p.pageTitle ORDER BY r.position NULLS LAST, r.rule_id) AS k
  FROM p LEFT JOIN page_type_rules r ON r.site = p.site AND (
    (r.field = 'path' AND r.pattern = p.pagePath)
    OR (r.field = 'title' AND contains(lower(p.pageTitle), lower(r.pattern)))))
SELECT site, pagePath, pageTitle, coalesce(pagetype, 'other'), rule_id, views FROM m WHERE k = 1"""

RELATED_PAGES_SQL = """
WITH v AS (SELECT DISTINCT pagePath AS page, user_id FROM hits
           WHERE eventName = 'page_view' AND pagePath IS NOT NULL AND user_id IS NOT NULL),
n AS (SELECT page, COUNT(*) AS visitors FROM v GROUP BY 1),
s AS (SELECT a.page, b.page AS other, COUNT(*) AS shared
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.page <> b.page
      GROUP BY 1, 2 HAVING COUNT(*) >= 3),
l AS (SELECT s.*, shared / (x.visitors + y.visitors - shared) AS likeness
      FROM s JOIN n x ON x.page = s.page JOIN n y ON y.page = s.other)
SELECT page, row_number() OVER (PARTITION BY page ORDER BY likeness DESC, other) AS k,
  other, shared, likeness
FROM l QUALIFY k <= 5"""
