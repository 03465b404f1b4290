"""Visitors of any range, course changes, drift, totals, spam sources, moved
pages and silent feeds against plain-Python recomputations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitelens.functions import classify as K
from sitelens.operators import drift, page_moves, shifts
from sitelens.plans import analytics, models, traffic
from sitelens.schemas import GA_PAGEVIEWS, REPORT_PAYLOADS
from sitelens.sources.tables import read_table
from sitelens.streaming import feed_silence
from tests.conftest import assert_same_rows

ALL, START, DAYS = "All Page Types", date(2024, 10, 1), 182


def views_of(spark, folder):
    """(page type, day number, user) of each page view, once per hit."""
    columns = ["received_at", "ts", "user_id", "eventName", "pagePath", "pageTitle"]
    hits = (read_table(spark, folder, "hits").select("hit_id", *columns)
            .withColumn("kind", K.pagetype(F.col("pagePath"), F.col("pageTitle"))).collect())
    hits.sort(key=lambda r: [(r[c] is not None, r[c]) for c in columns], reverse=True)
    first = {r.hit_id: r for r in hits}.values()  # the copy that arrived first
    views = [(r.kind, (r.ts.date() - START).days, r.user_id) for r in first
             if r.eventName == "page_view"]
    return [v for v in views if 0 <= v[1] < DAYS]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_visitors_of_any_range(spark, request, which):
    folder = request.getfixturevalue(which)
    days = defaultdict(set)
    for kind, day, user in views_of(spark, folder):
        days[kind, day].add(user)
        days[ALL, day].add(user)
    got = {(r.pagetype, (r.start_date - START).days, (r.end_date - START).days): r.users
           for r in analytics.unique_visitors_any_range(spark, folder).collect()}
    kinds = {kind for kind, _ in days} | {ALL}
    assert len(got) == len(kinds) * DAYS * (DAYS + 1) // 2
    for kind in kinds:
        for start in range(0, DAYS, 13):
            seen = set()
            for end in range(start, DAYS):
                seen |= days.get((kind, end), set())
                assert got[kind, start, end] == len(seen)


def slow_periods(values, min_days, price):
    """Every cut, with errors from a least-squares fit."""
    n = len(values)
    noise = np.mean(np.diff(values) ** 2.0) / 2

    def error(a, b):
        t, y = np.arange(a, b), np.array(values[a:b], float)
        return ((y - np.polyval(np.polyfit(t, y, 1), t)) ** 2).sum()

    cuts = [(0, *cut) for k in range(n // min_days) for cut in combinations(range(1, n), k)
            if all(b - a >= min_days for a, b in zip((0, *cut), (*cut, n)))]
    costs = {cut: sum(error(a, b) for a, b in zip(cut, (*cut[1:], n)))
             + price * math.log(n) * noise * len(cut) for cut in cuts}
    return list(min(costs, key=costs.get))


def test_best_cut_against_every_cut():
    pick = random.Random(1)
    for n in (9, 14, 18):
        for _ in range(5):
            values = [pick.randint(0, 5) + 12 * (t >= n // 2) for t in range(n)]
            assert shifts.best_periods(values, 4, 0.7) == slow_periods(values, 4, 0.7)
    assert shifts.best_periods([5] * 60) == shifts.best_periods(list(range(60))) == [0]
    noise = [pick.randint(-3, 3) for _ in range(DAYS)]
    jumps = [50 + 40 * (t >= 70) - 25 * (t >= 130) + noise[t] for t in range(DAYS)]
    found = shifts.best_periods(jumps)
    assert len(found) == 3 and abs(found[1] - 70) <= 2 and abs(found[2] - 130) <= 2


def test_course_of_each_page_type(spark, small_dir):
    counts = Counter(v[:2] for v in views_of(spark, small_dir))
    for (_, day), n in list(counts.items()):
        counts[ALL, day] += n
    periods = defaultdict(list)
    for r in analytics.traffic_level_shifts(spark, small_dir).collect():
        periods[r.pagetype].append(r)
    assert set(periods) == {kind for kind, _ in counts}
    for kind, rows in periods.items():
        rows.sort(key=lambda r: r.start_date)
        values = [counts[kind, t] for t in range(DAYS)]
        cuts = [(r.start_date - START).days for r in rows]
        assert cuts == shifts.best_periods(values) and rows[-1].end_date == date(2025, 3, 31)
        assert rows[0].level_change is None
        for r, a, b in zip(rows, cuts, [*cuts[1:], DAYS]):
            line = np.polyfit(range(a, b), values[a:b], 1)
            assert r.slope == pytest.approx(line[0], abs=1e-9)
            if a:
                assert r.level_change == pytest.approx(np.polyval(line, a) - np.polyval(before, a))
            before = line


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_drift(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.table_name, r.column_name, r.week): r[3:]
           for r in analytics.metric_drift_audit(spark, folder).collect()}
    want = {}
    for name, columns in (("ga_pageviews", ["screenPageViews", "userEngagementDuration"]),
                          ("ga_users", ["activeUsers", "engagementRate"])):
        rows = read_table(spark, folder, name).select("date", *columns).collect()
        for column in columns:
            weeks = defaultdict(list)
            for r in rows:
                value = r[column]
                weeks[r.date - timedelta(r.date.weekday())].append(
                    (-1, 0) if value is None else (1, 0) if value != value else (0, value))
            for week, now in weeks.items():
                old = [v for k in range(1, 5) for v in weeks.get(week - timedelta(7 * k), [])]
                apart = max(abs(sum(v <= x for v in now) / len(now) - sum(v <= x for v in old) / len(old))
                            for x in {*now, *old}) if old else None
                far = bool(old) and apart > max(0.1, 1.95 * math.sqrt(1 / len(now) + 1 / len(old)))
                want[name, column, week] = (len(now), len(old), apart, far)
    for key, row in want.items():
        assert got[key][:2] == row[:2] and got[key][3] == row[3]
        assert got[key][2] == (None if row[2] is None else pytest.approx(row[2], abs=1e-12))
    assert len({k[:2] for k in got}) == 5 + 5 + 4


def test_a_surge_of_missing_values_is_drift(spark):
    rows = [(date(2025, 1, 6) + timedelta(7 * w), None if w == 5 and i % 2 else i, float(i))
            for w in range(6) for i in range(200)]
    table = spark.createDataFrame(rows, "date date, counted int, measured float")
    found = {(r.column_name, r.week) for r in drift.metric_drift(table, "t").where("drifted").collect()}
    assert found == {("counted", date(2025, 2, 10))}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_totals_of_every_breakdown(spark, request, which):
    folder = request.getfixturevalue(which)
    names = ["month", "pagetype", "referrer_platform", "sessionsource", "sessionmedium"]
    want = defaultdict(lambda: [0, 0, 0.0])
    for r in models.staged_pageviews(spark, folder).collect():
        values = [r.pageview_date.replace(day=1), *(r[n] for n in names[1:])]
        for mask in range(32):
            kept = [mask >> i & 1 for i in range(5)]
            key = (",".join(n for n, k in zip(names, kept) if k),
                   *(v if k else None for v, k in zip(values, kept)))
            for i, n in enumerate(("screenpageviews", "sessions", "userengagementduration")):
                want[key][i] += r[n] or 0
    got = models.traffic_cube(spark, folder).collect()
    assert_same_rows([tuple(r) for r in got], [(*k, *v) for k, v in want.items()])
    empty = models.cube.traffic_cube(models.staged_pageviews(spark, folder).limit(0))
    assert [tuple(r) for r in empty.collect()] == [("", *[None] * 5, 0, 0, 0.0)]


def slow_moves(rows):
    pages = defaultdict(list)
    for path, title, day, views in rows:
        pages[path].append((title, day, views))
    info = {}
    for path, seen in pages.items():
        counts = Counter(title for title, _, _ in seen)
        title = min(counts, key=lambda t: (-counts[t], t))
        words = "".join(ch if ch.isalnum() else " " for ch in title).split()
        info[path] = ({w.lower() for w in words}, min(d for _, d, _ in seen),
                      max(d for _, d, _ in seen), sum(v or 0 for *_, v in seen))
    like = {(a, b): len(x[0] & y[0]) / len(x[0] | y[0]) for a, x in info.items()
            for b, y in info.items() if x[0] | y[0] and x[2] < y[1]}
    like = {pair: value for pair, value in like.items() if value >= 0.5}
    out = []
    for (a, b), value in like.items():
        if b == min((p[1] for p in like if p[0] == a), key=lambda n: (-like[a, n], n)) and \
                a == min((p[0] for p in like if p[1] == b), key=lambda o: (-like[o, b], o)):
            out.append((a, b, info[a][2], info[b][1], value, info[a][3], info[b][3]))
    return out


def test_moved_pages(spark):
    pick = random.Random(2)
    words = ["golden", "hour", "family", "session", "in", "the", "park", "Autumn", "İz", "2025"]
    rows = []
    for n in range(120):
        title = "-".join(pick.sample(words, pick.randint(0, 5)))
        first = pick.randint(0, 40)
        for _ in range(pick.randint(1, 4)):
            rows.append((f"/{n}", pick.choice([title, title, title + " hour!"]),
                         date(2025, 1, 1) + timedelta(first + pick.randint(0, 10)),
                         pick.choice([None, 1, 7])))
    df = spark.createDataFrame([tuple({"pagePath": p, "pageTitle": t, "date": d, "screenPageViews": v}
                                      .get(f) for f in GA_PAGEVIEWS.fieldNames())
                                for p, t, d, v in rows], GA_PAGEVIEWS)
    want = slow_moves(rows)
    assert len(want) > 5
    assert_same_rows([tuple(r) for r in page_moves.moved_pages(df).collect()], want)


def test_silences_in_any_order_and_batches(spark, tmp_path):
    pick = random.Random(3)
    base = datetime(2025, 1, 1)
    reports = [(feed, base + timedelta(hours=pick.choice([0, 300, 600, 648]) + pick.randint(0, 90)),
                pick.random() < 0.7) for feed in ("pages", "users", "other") for _ in range(9)]
    reports += [("pages", base + timedelta(hours=900), False), ("empty", base, False)]
    latest, want = max(r[1] for r in reports), []
    for feed in ("pages", "users", "other"):
        times = sorted(t for f, t, full in reports if f == feed and full)
        for a, b in zip(times, [*times[1:], None]):
            if (b or latest) - a > timedelta(hours=48):
                want.append((feed, a, a + timedelta(hours=48), b))
    report = [([("x",)], [("1",)])]
    found = []
    for n, size in enumerate((29, 5)):
        pick.shuffle(reports)
        landing, root = tmp_path / f"in{n}", str(tmp_path / f"out{n}")
        for at in range(0, len(reports), size):
            part = [(i, f, None, None, t, [], [], report if full else [])
                    for i, (f, t, full) in enumerate(reports[at:at + size])]
            batch = spark.createDataFrame(part, REPORT_PAYLOADS)
            batch.coalesce(1).write.parquet(f"{landing}/{at}")
            if at % 2 == 0:  # a run ends here and the next one goes on
                found = feed_silence.watch_feeds(spark, f"{landing}/*", root, 1).collect()
        feed_silence.add_batch(batch, root)  # a batch that comes twice
        found = feed_silence.watch_feeds(spark, f"{landing}/*", root, 1).collect()
        assert sorted(tuple(r)[:3] for r in found) == sorted(w[:3] for w in want)
        assert {tuple(r) for r in found} == set(want)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_journeys_against_every_subsequence(spark, request, which):
    folder = request.getfixturevalue(which)
    views, leads = defaultdict(list), set()
    for r in traffic.dedup_hits(spark, folder).collect():
        if r.eventName == "page_view" and r.pagePath is not None:
            views[r.session_id].append((r.ts, r.hit_id, r.pagePath))
        if "conversion" in (r.eventName or "").lower():
            leads.add(r.session_id)
    least = max(5, 0.002 * len(views))
    pages = Counter(page for seen in views.values() for page in {v[2] for v in seen})
    counts, with_lead = Counter(), Counter()
    for session, seen in views.items():
        paths = [v[2] for v in sorted(seen) if pages[v[2]] >= least]
        taken = {()}
        for path in paths:
            taken |= {(*t, path) for t in taken if len(t) < 5}
        counts.update(taken)
        if session in leads:
            with_lead.update(taken)
    want = {j: (n, with_lead[j]) for j, n in counts.items() if n >= least and len(j) > 1}
    got = {tuple(r.journey): (r.sessions, r.lead_sessions)
           for r in traffic.frequent_page_journeys(spark, folder).collect()}
    assert {j: n for j, n in got.items() if len(j) <= 5} == want and want
