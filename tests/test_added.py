"""Added reports: retention against reference SQL; arrival lag against a
plain-Python reading of the payloads."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

import pytest

from sitelens.plans import ingest, traffic
from sitelens.plans import reference_sql as R
from sitelens.sources import payloads as PL
from tests.conftest import compare_with_sql
from sitelens.schemas import REPORT_PAYLOADS
from tests.test_ingest import _stored_payloads, made_up_payloads, python_ingest


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_weekly_returning_visitors(spark, request, which):
    data_dir = request.getfixturevalue(which)
    compare_with_sql(traffic.weekly_returning_visitors(spark, data_dir),
                     R.WEEKLY_RETURNING_VISITORS_SQL, data_dir)


def _python_lag(payloads):
    accepted = [p for p in payloads if python_ingest([p], p["feed"])]
    first = {}
    for p in sorted(accepted, key=lambda p: (p["received_at"], p["payload_id"])):
        key = (p["feed"], repr(p["dimension_headers"]), repr(p["metric_headers"]), repr(p["rows"]))
        first.setdefault(key, p["payload_id"])
    out = defaultdict(list)
    for p in accepted:
        key = (p["feed"], repr(p["dimension_headers"]), repr(p["metric_headers"]), repr(p["rows"]))
        for day in {row[0] for row in python_ingest([p], p["feed"])}:
            out[(p["feed"], day)].append((p, first[key] != p["payload_id"]))
    return {k: (len(v), min(p["received_at"] for p, _ in v), max(p["received_at"] for p, _ in v),
                max((p["received_at"].date() - k[1]).days for p, _ in v), sum(r for _, r in v))
            for k, v in out.items()}


def test_report_arrival_lag_made_up(spark):
    rows = made_up_payloads()
    # a made-up re-delivery: payload 1's content again under a new id, later
    again = (13,) + rows[0][1:4] + (rows[0][4] + timedelta(days=2),) + rows[0][5:]
    rows = rows + [again]
    df = spark.createDataFrame(rows, REPORT_PAYLOADS)
    raw = [dict(zip(REPORT_PAYLOADS.fieldNames(), r)) for r in rows]
    got = {(r.feed, r.date): (r.payloads, r.first_arrival, r.last_arrival, r.max_lag_days,
                              r.redelivered) for r in PL.report_arrival_lag(df).collect()}
    assert got == _python_lag(raw)
    assert got[("pages", date(2025, 3, 1))][4] == 1


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_arrival_lag_stored(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r.feed, r.date): (r.payloads, r.first_arrival, r.last_arrival, r.max_lag_days,
                              r.redelivered)
           for r in ingest.report_arrival_lag(spark, data_dir).collect()}
    assert got == _python_lag(_stored_payloads(data_dir))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_search_term_pages(spark, request, which):
    data_dir = request.getfixturevalue(which)
    compare_with_sql(traffic.search_term_pages(spark, data_dir), R.SEARCH_TERM_PAGES_SQL, data_dir)


def test_campaign_source_lift_is_least_squares_per_source(spark, odd_dir):
    import numpy as np
    from sitelens.plans import analytics
    from tests.conftest import duck
    daily = duck(odd_dir).execute(R.unique_hits_sql(["ts", "eventName", "sessionSource"]) + """
        SELECT sessionSource, CAST(ts AS DATE), COUNT(*) FROM u
        WHERE eventName = 'page_view' GROUP BY 1, 2""").fetchall()
    by_source = {}
    for src, day, n in daily:
        by_source.setdefault(src, []).append((day, n))
    got = {r.sessionSource: r for r in analytics.campaign_source_lift(spark, odd_dir).collect()}
    assert got.keys() == by_source.keys()
    for src, rows in by_source.items():
        t = np.array([(d - date(2024, 10, 1)).days for d, _ in rows], dtype=float)
        after = np.array([d >= date(2025, 2, 1) for d, _ in rows], dtype=float)
        x = np.column_stack([np.ones_like(t), t, after, after * (t - 123)])
        y = np.array([n for _, n in rows], dtype=float)
        fitted = x @ np.linalg.lstsq(x, y, rcond=None)[0]
        r = got[src]
        if min(after.sum(), (1 - after).sum()) < 2:  # one side is too short for a line
            assert r.slope_change is None
            continue
        mine = x @ np.array([r.intercept, r.slope, r.level_change, r.slope_change])
        assert r.days == len(rows)
        assert np.allclose(mine, fitted, rtol=1e-6, atol=1e-6)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_page_path_variants(spark, request, which):
    from sitelens.plans import models
    data_dir = request.getfixturevalue(which)
    compare_with_sql(models.page_path_variants(spark, data_dir), R.PAGE_PATH_VARIANTS_SQL, data_dir)
