"""Physical plan checks: no Python UDFs or cartesian products in the core jobs,
and date ranges reach the Parquet scans."""

from __future__ import annotations

import pytest

from sitelens.plans import dashboard, models, traffic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE = [
    ("page_daily_rollup", models.page_daily_rollup),
    ("fact_user_sessions", models.user_fact),
    ("kpis", dashboard.kpis),
    ("visits_by_time_bucket", dashboard.visits_by_time_bucket),
    ("daily_traffic", traffic.daily_traffic),
    ("page_transitions", traffic.page_transitions),
    ("funnel_conversion", traffic.funnel_conversion),
    ("first_last_touch_attribution", traffic.first_last_touch_attribution),
]


@pytest.mark.parametrize("name,job", CORE, ids=[c[0] for c in CORE])
def test_no_python_and_no_cartesian(spark, small_dir, name, job):
    plan = _plan(job(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "PythonUDF"):
        assert bad not in plan, f"{name}: {bad}"


def test_date_range_reaches_both_raw_scans(spark, small_dir):
    plan = _plan(dashboard.kpis(spark, small_dir, "2025-02-01", "2025-02-28"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 2
    for line in scans:
        assert "GreaterThanOrEqual(date,2025-02-01)" in line
        assert "LessThanOrEqual(date,2025-02-28)" in line


def test_hit_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(traffic.daily_traffic(spark, small_dir))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    for unused in ("pageTitle", "pageReferrer", "city", "searchTerm"):
        assert unused not in scan


def test_page_report_moves_its_long_rows_twice(spark, small_dir):
    """Once to keep each hit once, once to bring the hits of a report row together."""
    plan = _plan(traffic.page_report(spark, small_dir))
    assert "Expand" not in plan  # would copy every row for each distinct count
    assert plan.count("Exchange ") == 2


def test_reports_move_no_text_they_can_do_without(spark, small_dir):
    events = _plan(traffic.engagement_report(spark, small_dir)).splitlines()
    assert not any("dateHourMinute" in line for line in events if "Exchange " in line)
    pages = _plan(traffic.page_report(spark, small_dir)).splitlines()
    moved = next(i for i, line in enumerate(pages) if "REPARTITION_BY_COL" in line) + 1
    assert "AS pagePath" in pages[moved] and "AS eventName" not in pages[moved]
