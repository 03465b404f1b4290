"""Sketches, graph and path models, trends and learned models: checked against
exact answers computed independently (DuckDB and NumPy) on the same tables."""

from __future__ import annotations

import math
import time
from datetime import date, timedelta
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from sitelens.operators import graph, trends
from sitelens.plans import analytics, dashboard
from sitelens.plans import reference_sql as R
from tests.conftest import compare_with_sql, duck


def _exact(data_dir, sql):
    return duck(data_dir).execute(sql).fetchall()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_daily_users_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = {(d, s): (u, n) for d, s, u, n in _exact(data_dir, R.unique_hits_sql(
        ["ts", "user_id", "session_id", "sessionSource"]) + """
        SELECT CAST(ts AS DATE), sessionSource, COUNT(DISTINCT user_id), COUNT(DISTINCT session_id)
        FROM u GROUP BY 1, 2""")}
    got = {(r.date, r.sessionSource): (r.approx_users, r.approx_sessions)
           for r in analytics.approx_daily_users(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for k, (u, n) in exact.items():
        assert abs(got[k][0] - u) <= 0.05 * u and abs(got[k][1] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, small_dir):
    sessions = _exact(small_dir, R.unique_hits_sql(["session_id", "landingPage",
                                                    "session_seconds"]) + """
        SELECT MIN(landingPage), MIN(session_seconds) FROM u GROUP BY session_id""")
    per_page = defaultdict(list)
    for page, secs in sessions:
        per_page[page].append(secs)
    for r in analytics.approx_session_duration_quantiles(spark, small_dir).collect():
        values = sorted(v for v in per_page[r.landingPage] if v is not None)
        assert r.sessions == len(per_page[r.landingPage])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            at_most = sum(x <= v for x in values) / n
            below = sum(x < v for x in values) / n
            assert below - 0.01 <= q <= at_most + 0.01


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_top_pages_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    counts = dict(_exact(data_dir, R.unique_hits_sql(["eventName", "pagePath"]) + """
        SELECT pagePath, COUNT(*) FROM u WHERE eventName = 'page_view' GROUP BY 1"""))
    n = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[19]
    got = {r.pagePath: r.approx_views for r in analytics.approx_top_pages(spark, data_dir).collect()}
    assert len(got) == 20
    for p, v in got.items():
        assert abs(v - counts[p]) <= 0.001 * n
        assert counts[p] >= c20 - 0.002 * n
    for p, c in counts.items():
        if c > c20 + 0.002 * n:
            assert p in got


def test_approx_visits_by_time_bucket(spark, odd_dir):
    exact = {r.eventtimebucket: r.unique_first_visits
             for r in dashboard.visits_by_time_bucket(spark, odd_dir).collect()}
    got = {r.eventtimebucket: r.approx_first_visits
           for r in analytics.approx_visits_by_time_bucket(spark, odd_dir).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.03 * v


def _solve_pagerank(edges):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for a, b, w in edges:
        out[idx[a]] += w
    for a, b, w in edges:
        m[idx[b], idx[a]] += w / out[idx[a]]
    for j in range(n):
        if out[j] == 0:
            m[:, j] = 1.0 / n
    r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    return {p: r[idx[p]] for p in nodes}


def test_page_rank_is_the_solution(spark, small_dir):
    edges = [(a, b, w) for a, b, w, _ in _exact(small_dir, R.PAGE_TRANSITIONS_SQL) if a != b]
    want = _solve_pagerank(edges)
    got = analytics.page_rank_navigation(spark, small_dir).collect()
    assert {r.pagePath for r in got} == set(want)
    assert math.isclose(sum(r.pagerank for r in got), 1.0, abs_tol=1e-8)
    for r in got:
        assert math.isclose(r.pagerank, want[r.pagePath], rel_tol=1e-6, abs_tol=1e-9)


def _markov_brute_force(data_dir):
    rows = _exact(data_dir, R.unique_hits_sql(["ts", "user_id", "session_id", "sessionSource",
                                               "eventName"]) + """
        SELECT session_id, MIN(user_id), MIN(ts), MIN(sessionSource),
          bool_or(coalesce(contains(lower(eventName), 'conversion'), false))
        FROM u GROUP BY 1""")
    by_user = defaultdict(list)
    for sid, uid, start, src, conv in rows:
        by_user[uid].append((start, sid, src, conv))
    counts = defaultdict(int)
    converters = 0
    for sessions in by_user.values():
        sessions.sort()
        path = ["S"]
        end = "N"
        for start, sid, src, conv in sessions:
            path.append(src)
            if conv:
                end = "C"
                converters += 1
                break
        path.append(end)
        for a, b in zip(path, path[1:]):
            counts[(a, b)] += 1
    states = sorted({a for a, _ in counts} | {b for _, b in counts} - {"C", "N"},
                    key=lambda s: (s is None, str(s)))

    def p_convert(removed):
        idx = {s: i for i, s in enumerate(states)}
        tot = defaultdict(int)
        for (a, b), n in counts.items():
            tot[a] += n
        q = np.zeros((len(states), len(states)))
        rhs = np.zeros(len(states))
        for (a, b), n in counts.items():
            if b == "C":
                rhs[idx[a]] += n / tot[a]
            elif b != "N" and b != removed:
                q[idx[a], idx[b]] += n / tot[a]
        return np.linalg.solve(np.eye(len(states)) - q, rhs)[idx["S"]]

    base = p_convert(None)
    effects = {s: 1 - p_convert(s) / base for s in states if s != "S"}
    total = sum(effects.values())
    return {s: (e, converters * e / total) for s, e in effects.items()}


def test_removal_effects_of_a_visitor_who_goes_back_and_forth():
    """Made-up counts: one path alternates 100,000 times between two sources, then converts."""
    times = 100_000
    edges = pd.DataFrame(
        [(graph.START, "a", 1), ("a", "b", times), ("b", "a", times - 1), ("b", graph.CONVERSION, 1),
         (graph.START, "c", 3), ("c", "c", 5), ("c", graph.CONVERSION, 1), ("c", graph.NULL, 2)],
        columns=["src", "dst", "n"])
    began = time.perf_counter()
    effects = graph.removal_effects(["a", "b", "c"], edges)
    assert time.perf_counter() - began < 1
    assert effects == pytest.approx([0.5, 0.5, 0.5], rel=1e-9)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_markov_attribution_matches_explicit_removals(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = _markov_brute_force(data_dir)
    got = {r.sessionSource: (r.removal_effect, r.attributed)
           for r in analytics.markov_channel_attribution(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for k, (e, a) in want.items():
        assert math.isclose(got[k][0], e, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got[k][1], a, rel_tol=1e-6, abs_tol=1e-9)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_anomalies_match_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    compare_with_sql(analytics.daily_pageview_anomalies(spark, data_dir),
                     R.DAILY_PAGEVIEW_ANOMALIES_SQL, data_dir)


def test_interrupted_trend_is_least_squares(spark, odd_dir):
    from datetime import date
    daily = _exact(odd_dir, f"SELECT \"date\", pageviews FROM ({R.DAILY_TRAFFIC_SQL})")
    t = np.array([(d - date(2024, 10, 1)).days for d, _ in daily], dtype=float)
    after = np.array([d >= date(2025, 2, 1) for d, _ in daily], dtype=float)
    x = np.column_stack([np.ones_like(t), t, after, after * (t - 123)])
    y = np.array([v for _, v in daily], dtype=float)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    row = analytics.campaign_interrupted_trend(spark, odd_dir).collect()[0]
    assert row.days == len(daily)
    for got, want in zip([row.intercept, row.slope, row.level_change, row.slope_change], beta):
        assert math.isclose(got, want, rel_tol=1e-6, abs_tol=1e-6)


def test_classifier_beats_the_bar_on_held_out_sessions(spark):
    from tests.conftest import data_root
    scored = analytics.engaged_session_classifier(spark, f"{data_root()}/sf0.01").toPandas()
    assert scored.probability.between(0, 1).all()
    p = scored.probability.to_numpy()
    y = scored.engaged.to_numpy().astype(int)
    order = np.argsort(p)
    ranks = np.empty(len(p))
    ranks[order] = np.arange(1, len(p) + 1)
    pos, neg = y.sum(), len(y) - y.sum()
    auc = (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
    assert auc >= 0.62


def test_forecast_of_a_known_series(spark):
    """A type that grows by one view a day, and one that was seen on two days only."""
    rows = [("blog", date(2025, 1, 1) + timedelta(days=i), 10 + i) for i in range(56)]
    rows += [("rare", date(2025, 1, 3), 56), ("rare", date(2025, 1, 10), 56)]
    timeline = spark.createDataFrame(rows, "pagetype string, pageview_date date, "
                                           "total_pageviews long")
    out = {(r.pagetype, r.forecast_date): r.forecast_pageviews
           for r in trends.forecast_by_page_type(timeline, 7).collect()}
    first = date(2025, 2, 26)  # the day after the last one, for both types
    assert {d for _, d in out} == {first + timedelta(days=i) for i in range(7)}
    for i in range(7):
        assert abs(out["blog", first + timedelta(days=i)] - (66 + i)) < 1e-6
    assert all(v < 20 for (kind, _), v in out.items() if kind == "rare")


def test_forecast_and_themes_cover_everything(spark, small_dir):
    forecast = analytics.traffic_forecast(spark, small_dir).collect()
    types = {r.pagetype for r in forecast}
    assert all(sum(1 for r in forecast if r.pagetype == t) == 28 for t in types)
    assert all(r.lower <= r.forecast_pageviews <= r.upper for r in forecast)
    themes = analytics.page_topic_clusters(spark, small_dir).collect()
    viewed = {p for (p,) in _exact(small_dir, "SELECT DISTINCT pagePath FROM hits "
                                              "WHERE eventName = 'page_view' AND pagePath IS NOT NULL")}
    assert {r.pagePath for r in themes} == viewed
    assert all(0 <= r.theme < 8 for r in themes)
