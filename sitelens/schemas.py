"""Schemas of the raw report tables, the report payloads and the hit table."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, F, D = T.StringType(), T.IntegerType(), T.FloatType(), T.DateType()
L, DBL, B, TS = T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


GA_PAGEVIEWS = _struct(
    ("date", D), ("pagePath", S), ("landingPage", S), ("landingPagePlusQueryString", S),
    ("pageTitle", S), ("sessionSource", S), ("sessionMedium", S), ("pageReferrer", S),
    ("screenPageViews", I), ("sessions", I), ("totalUsers", I), ("newUsers", I),
    ("userEngagementDuration", F), ("loaded_date", D), ("source_system", S),
)

GA_ENGAGEMENT = _struct(
    ("date", D), ("pagePath", S), ("pageTitle", S), ("dateHourMinute", S), ("eventName", S),
    ("sessionSource", S), ("sessionMedium", S), ("eventCount", I), ("engagedSessions", I),
    ("bounceRate", F), ("averageSessionDuration", F), ("userEngagementDuration", F),
    ("loaded_date", D), ("source_system", S),
)

GA_USERS = _struct(
    ("date", D), ("city", S), ("region", S), ("deviceCategory", S), ("operatingSystem", S),
    ("browser", S), ("firstSessionDate", D), ("searchTerm", S), ("platform", S),
    ("totalUsers", I), ("activeUsers", I), ("engagementRate", F), ("sessionsPerUser", F),
    ("loaded_date", D), ("source_system", S),
)

RAW_SCHEMAS = {"ga_pageviews": GA_PAGEVIEWS, "ga_engagement": GA_ENGAGEMENT, "ga_users": GA_USERS}

# Some event tables carry the session campaign as a last column. Reading with
# it declared gives NULLs where a file lacks it.
GA_ENGAGEMENT_READ = T.StructType(GA_ENGAGEMENT.fields + [T.StructField("sessionCampaignId", S, True)])

_VALUE = T.ArrayType(T.StructType([T.StructField("value", S, True)]), True)
REPORT_PAYLOADS = _struct(
    ("payload_id", L), ("feed", S), ("start_date", S), ("end_date", S), ("received_at", TS),
    ("dimension_headers", T.ArrayType(S, True)), ("metric_headers", T.ArrayType(S, True)),
    ("rows", T.ArrayType(T.StructType([
        T.StructField("dimension_values", _VALUE, True),
        T.StructField("metric_values", _VALUE, True),
    ]), True)),
)

HITS = _struct(
    ("hit_id", L), ("ts", TS), ("received_at", TS), ("user_id", L), ("session_id", L),
    ("eventName", S), ("pagePath", S), ("pageTitle", S), ("pageReferrer", S),
    ("landingPage", S), ("landingPagePlusQueryString", S), ("sessionSource", S),
    ("sessionMedium", S), ("sessionCampaignId", S), ("city", S), ("region", S),
    ("deviceCategory", S), ("operatingSystem", S), ("browser", S), ("platform", S),
    ("firstSessionDate", D), ("searchTerm", S), ("session_engaged", B),
    ("session_seconds", DBL), ("engagement_seconds", DBL),
)

# The report feeds: which raw table each loads, the schema of that table and
# the keys every record must carry before it is loaded.
FEED_TABLES = {"pages": "ga_pageviews", "engagement": "ga_engagement", "users": "ga_users"}
FEED_SCHEMAS = {"pages": GA_PAGEVIEWS, "engagement": GA_ENGAGEMENT, "users": GA_USERS}
_LOAD_COLUMNS = ("loaded_date", "source_system")
FEED_REQUIRED_KEYS = {
    feed: tuple(f.name for f in schema.fields if f.name not in _LOAD_COLUMNS)
    for feed, schema in FEED_SCHEMAS.items()
}
