"""Hit-level jobs against their reference SQL, on the small tables and on the
copy with NULLs, repeated deliveries and repeated keys."""

from __future__ import annotations

import pytest

from sitelens.plans import reference_sql as R
from sitelens.plans import traffic
from tests.conftest import compare_with_sql

CASES = [
    ("dedup_hits", traffic.dedup_hits, R.DEDUP_HITS_SQL),
    ("daily_traffic", traffic.daily_traffic, R.DAILY_TRAFFIC_SQL),
    ("session_summary", traffic.session_summary, R.SESSION_SUMMARY_SQL),
    ("landing_page_performance", traffic.landing_page_performance,
     R.LANDING_PAGE_PERFORMANCE_SQL),
    ("page_transitions", traffic.page_transitions, R.PAGE_TRANSITIONS_SQL),
    ("funnel_conversion", traffic.funnel_conversion, R.FUNNEL_CONVERSION_SQL),
    ("hourly_traffic_heatmap", traffic.hourly_traffic_heatmap, R.HOURLY_TRAFFIC_HEATMAP_SQL),
    ("first_last_touch_attribution", traffic.first_last_touch_attribution,
     R.FIRST_LAST_TOUCH_ATTRIBUTION_SQL),
    ("late_arrivals_by_hour", traffic.late_arrivals_by_hour, R.LATE_ARRIVALS_BY_HOUR_SQL),
    ("page_report", traffic.page_report, R.PAGE_REPORT_SQL),
    ("engagement_report", traffic.engagement_report, R.ENGAGEMENT_REPORT_SQL),
    ("user_report", traffic.user_report, R.USER_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    compare_with_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_referrer_pageviews_from_hits(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = traffic.referrer_pageviews_from_hits(spark, data_dir).collect()
    views = [r[1] for r in rows]
    assert len({r[0] for r in rows}) == len(rows) > 1
    assert all(v >= 0 for v in views)  # a referrer may bring events without page views


def test_referrer_pageviews_worked_out_by_hand(spark, tmp_path):
    """Made-up hits: a page row counts its views once per event row of its page and day."""
    from datetime import datetime

    from sitelens.schemas import HITS
    rows = [
        (1, datetime(2025, 1, 1, 9, 0), "page_view", "/a", "https://www.google.com/"),
        (2, datetime(2025, 1, 2, 9, 0), "page_view", "/a", "https://www.google.com/"),
        (3, datetime(2025, 1, 2, 9, 5), "page_view", "/a", "https://www.google.com/"),
        (4, datetime(2025, 1, 2, 9, 9), "scroll", "/b", "https://m.facebook.com/"),
    ]
    hits = [{"hit_id": i, "ts": ts, "received_at": ts, "user_id": 1, "session_id": 1,
             "eventName": event, "pagePath": path, "pageReferrer": referrer,
             "sessionSource": "google", "sessionMedium": "organic"}
            for i, ts, event, path, referrer in rows]
    full = [tuple(h.get(name) for name in HITS.fieldNames()) for h in hits]
    spark.createDataFrame(full, HITS).write.parquet(str(tmp_path / "hits.parquet"))
    got = [tuple(r) for r in traffic.referrer_pageviews_from_hits(spark, str(tmp_path)).collect()]
    assert got == [("google_search", 1 + 2 * 2), ("facebook", 0)]


def test_event_rows_without_time_or_texts(spark):
    """Made-up hits: unknown times are a minute of their own, seconds don't part a minute."""
    from datetime import date, datetime

    from sitelens.operators.hits import engagement_report
    from sitelens.schemas import HITS
    times = [None, None, datetime(2025, 1, 2, 9, 5, 1), datetime(2025, 1, 2, 9, 5, 59),
             datetime(2025, 1, 2, 9, 6)]
    full = [tuple({"hit_id": i, "ts": ts, "session_id": i}.get(name) for name in HITS.fieldNames())
            for i, ts in enumerate([*times, times[-1]])]
    report = engagement_report(spark.createDataFrame(full + full[:3], HITS), None, None)
    assert {(r.date, r.pagePath, r.dateHourMinute, r.eventCount) for r in report.collect()} == {
        (None, "(not set)", None, 2), (date(2025, 1, 2), "(not set)", "202501020905", 2),
        (date(2025, 1, 2), "(not set)", "202501020906", 2)}
