"""Staging models, rollup, facts and dashboard queries against their reference SQL,
on the small tables and on the copy with NULLs and repeats."""

from __future__ import annotations

import pytest

from sitelens.plans import dashboard, models
from sitelens.plans import reference_sql as R
from tests.conftest import compare_with_sql

CASES = [
    ("stg_pageviews", models.staged_pageviews, R.STG_PAGEVIEWS_SQL),
    ("stg_engagement", models.staged_engagement, R.STG_ENGAGEMENT_SQL),
    ("stg_users", models.staged_users, R.STG_USERS_SQL),
    ("fact_blog_engagement_corrected", models.fact_blog_engagement_corrected,
     R.FACT_BLOG_ENGAGEMENT_CORRECTED_SQL),
    ("fact_event_engagement", models.fact_event_engagement, R.FACT_EVENT_ENGAGEMENT_SQL),
    ("fact_user_sessions", models.fact_user_sessions, R.FACT_USER_SESSIONS_SQL),
    ("referrer_platform_map", models.referrer_platform_map, R.REFERRER_PLATFORM_MAP_SQL),
    ("page_type_map", models.page_type_map, R.PAGE_TYPE_MAP_SQL),
    ("spam_filter_drops", models.spam_filter_drops, R.SPAM_FILTER_DROPS_SQL),
    ("users_by_recency_daily", models.users_by_recency_daily, R.USERS_BY_RECENCY_DAILY_SQL),
    ("device_platform_mix", models.device_platform_mix, R.DEVICE_PLATFORM_MIX_SQL),
    ("visits_by_location", dashboard.visits_by_location, R.VISITS_BY_LOCATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    compare_with_sql(job(spark, data_dir), sql, data_dir)
