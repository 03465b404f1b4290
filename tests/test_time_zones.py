"""Hit times are wall-clock times: results must not move with the session's
time zone, even across daylight-saving changes."""

from __future__ import annotations

import pytest

from sitelens.plans import reference_sql as R
from sitelens.plans import streams, traffic
from tests.conftest import compare_with_sql

CASES = [
    ("late_arrivals_by_hour", traffic.late_arrivals_by_hour, R.LATE_ARRIVALS_BY_HOUR_SQL),
    ("engagement_report", traffic.engagement_report, R.ENGAGEMENT_REPORT_SQL),
    ("hourly_traffic_heatmap", traffic.hourly_traffic_heatmap, R.HOURLY_TRAFFIC_HEATMAP_SQL),
    ("page_transitions", traffic.page_transitions, R.PAGE_TRANSITIONS_SQL),
    ("weekly_returning_visitors", traffic.weekly_returning_visitors,
     R.WEEKLY_RETURNING_VISITORS_SQL),
    ("stream_hourly_page_views", streams.stream_hourly_page_views,
     R.STREAM_HOURLY_PAGE_VIEWS_SQL),
    ("stream_session_windows", streams.stream_session_windows, R.STREAM_SESSION_WINDOWS_SQL),
]


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_same_results_under_a_daylight_saving_zone(new_york, odd_dir, name, job, sql):
    compare_with_sql(job(new_york, odd_dir), sql, odd_dir)


def test_hour_inside_the_spring_forward_gap(new_york):
    from datetime import datetime

    from sitelens.functions.timeparts import hour_start, minute_stamp, week_start
    from sitelens.operators import hits as H
    # made-up hit times: 02:30 does not exist in New York on 2025-03-09
    rows = [(1, datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 2, 31)),
            (2, datetime(2024, 11, 3, 1, 30), datetime(2024, 11, 3, 4, 0))]
    df = new_york.createDataFrame(rows, "hit_id long, ts timestamp_ntz, received_at timestamp_ntz")
    parts = df.select(hour_start("ts").alias("h"), minute_stamp("ts").alias("m"),
                      week_start("ts").alias("w")).collect()
    assert [(r.h, r.m, str(r.w)) for r in parts] == [
        (datetime(2025, 3, 9, 2, 0), "202503090230", "2025-03-03"),
        (datetime(2024, 11, 3, 1, 0), "202411030130", "2024-10-28")]
    late = {r.arrival_hour: (r.delivered, r.late, r.max_delay_seconds)
            for r in H.late_arrivals_by_hour(df).collect()}
    assert late == {datetime(2025, 3, 9, 2, 0): (1, 0, 60),
                    datetime(2024, 11, 3, 4, 0): (1, 1, 9000)}
