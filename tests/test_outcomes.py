"""Scorecards, lead values, site rules, repairs and the nightly chain."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from sitelens.operators import hits as H
from sitelens.operators import dashboard as Q
from sitelens.operators import learning, rollup, staging
from sitelens.plans import ingest, marts, models, traffic
from sitelens.plans import reference_sql as R
from sitelens.schemas import HITS
from sitelens.session import new_run_dir
from sitelens.sources import loads
from sitelens.sources.tables import read_table
from sitelens.streaming import hit_ledger as HL
from tests.conftest import compare_with_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (traffic.page_scorecard, R.PAGE_SCORECARD_SQL),
    (traffic.lead_value_by_source, R.LEAD_VALUE_BY_SOURCE_SQL),
    (models.page_type_rules_by_site, R.PAGE_TYPE_RULES_BY_SITE_SQL)])
def test_against_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    compare_with_sql(job(spark, data_dir), sql, data_dir)


def test_repair_keeps_each_report_row_once(spark, odd_dir):
    target = new_run_dir(spark, "test_repair")
    report = ingest.repair_tables(spark, odd_dir, target).collect()
    for name in ingest.RAW_TABLES:
        raw = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        loose = [f.name for f in raw.schema if f.dataType.typeName() in ("integer", "float")]
        loose += ["loaded_date", "source_system", "sessionCampaignId"]
        groups = defaultdict(list)
        for r in raw.collect():
            groups[tuple(r[c] for c in raw.columns if c not in loose)].append(r)
        kept = Counter()
        for rows in groups.values():
            last = max(r.loaded_date for r in rows)
            kept.update({tuple(r) for r in rows if r.loaded_date == last})
        repaired = spark.read.schema(raw.schema).parquet(f"{target}/{name}.parquet")
        assert Counter(tuple(r) for r in repaired.select(*raw.columns).collect()) == kept
        mine = [r for r in report if r.table_name == name]
        assert sum(r.kept_rows for r in mine) == sum(kept.values())
        assert sum(r.raw_rows for r in mine) == raw.count()
    assert all(r.raw_rows == r.superseded_rows + r.repeated_rows + r.kept_rows for r in report)
    again = ingest.repair_tables(spark, target, new_run_dir(spark, "test_repair")).collect()
    assert all(r.raw_rows == r.kept_rows for r in again)


def test_report_rows_are_brought_together_once_to_mark_them(spark):
    early, late = date(2025, 1, 2), date(2025, 1, 3)
    rows = [("/a", 1, early), ("/a", 2, late), ("/a", 2, late), ("/a", 3, late),
            (None, 4, early), (None, 4, early), ("/b", None, early), ("/b", 5, None), ("/c", 6, None)]
    table = spark.createDataFrame(rows, "pagePath string, sessions int, loaded_date date")
    marked = ingest.mark_reloaded(table)
    assert marked._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert {tuple(r) for r in marked.collect()} == {
        ("/a", 1, early, 1, False), ("/a", 2, late, 2, True), ("/a", 3, late, 1, True),
        (None, 4, early, 2, True), ("/b", None, early, 1, True), ("/b", 5, None, 1, None),
        ("/c", 6, None, 1, None)}
    assert marked.count() == 7 and ingest.mark_reloaded(table.limit(0)).isEmpty()


def test_backfill_ranges_and_loaded_days_cover_the_range(spark, small_dir):
    missing = {(r.feed, r.start_date + timedelta(days=i))
               for r in ingest.backfill_ranges(spark, small_dir).collect() for i in range(r.days)}
    loaded = set()
    for feed in ("pages", "engagement", "users"):
        rows = ingest.PL.ingest_feed(read_table(spark, small_dir, "report_payloads"), feed)
        loaded |= {(feed, r.date) for r in rows.select("date").distinct().collect()}
    days = [date(2024, 10, 1) + timedelta(days=i) for i in range(182)]
    assert missing == {(f, d) for f in ("pages", "engagement", "users") for d in days} - loaded


def test_nightly_chain_answers_from_the_published_fact(spark, small_dir):
    payloads = read_table(spark, small_dir, "report_payloads")
    tables, root = new_run_dir(spark, "test_raw"), new_run_dir(spark, "test_marts")
    for _ in range(2):  # the second night brings nothing new
        out = {r.pagetype: r for r in marts.site_refresh(spark, payloads, tables, root).collect()}
        pages, events, users = (loads.read_raw(spark, tables, f)
                                for f in ("pages", "engagement", "users"))
        fact = rollup.fact_blog_engagement(rollup.page_daily_rollup(
            staging.stage_pageviews(pages), staging.stage_engagement(events)))
        want = Q.kpis(fact, "2024-10-01", "2025-03-31").first()
        assert out["All Page Types"][1:3] == want[:2]
        assert sum(r.total_pageviews for k, r in out.items() if k != "All Page Types") == want[0]
        assert users.count() == ingest.PL.ingest_feed(payloads, "users").count()


def _hits(spark, rows):
    """Made-up hits; columns that are not given are NULL."""
    return spark.createDataFrame([tuple(r.get(f) for f in HITS.fieldNames()) for r in rows], HITS)


def test_late_hit_joins_windows_across_midnight(spark, tmp_path):
    def hit(n, ts):
        return dict(hit_id=n, ts=ts, received_at=ts, user_id=1, session_id=n, eventName="page_view")

    tables = HL.HitStreamTables(str(tmp_path / "out"))
    late = _hits(spark, [hit(2, datetime(2025, 1, 1, 23, 50))])
    HL.process_hit_batch(_hits(spark, [hit(1, datetime(2025, 1, 2, 0, 10))]), 0, tables, ("windows",))
    for _ in range(2):  # the second time is a replay
        HL.process_hit_batch(late, 1, tables, ("windows",))
        assert [tuple(r) for r in HL.read_windows(spark, tables).collect()] == [
            (1, datetime(2025, 1, 1, 23, 50), datetime(2025, 1, 2, 0, 10), 2, 2, 2)]


def test_returning_visitors_start_with_their_first_session(spark):
    day = datetime(2025, 1, 13)
    rows = [dict(hit_id=i, ts=day + timedelta(days=d), received_at=day, user_id=u, session_id=i,
                 firstSessionDate=f) for i, (u, d, f) in enumerate([
                     (1, 0, date(2025, 1, 7)), (2, 0, None), (2, 14, None), (3, 7, None)])]
    out = {(str(r[0]), r[1]): r[2:4] for r in H.weekly_returning_visitors(_hits(spark, rows)).collect()}
    assert out == {("2025-01-06", 1): (1, 1), ("2025-01-06", 2): (1, 0), ("2025-01-06", 3): (1, 0),
                   ("2025-01-13", 0): (1, 1), ("2025-01-13", 1): (1, 0), ("2025-01-13", 2): (1, 1),
                   ("2025-01-20", 0): (1, 1), ("2025-01-20", 1): (1, 0)}


def test_titles_decide_the_theme(spark):
    words = {"wedding": "Wedding bride ceremony", "newborn": "Newborn baby cradle",
             "senior": "Senior graduation portrait"}
    rows, day = [], datetime(2025, 1, 1)
    for name, title in words.items():
        for page in range(8):
            for view in range(1 + 20 * (page % 2)):  # busy and quiet pages in every theme
                n = len(rows)
                rows.append(dict(hit_id=n, ts=day, received_at=day, session_id=n, user_id=n,
                                 eventName="page_view", pagePath=f"/{name}/{page}",
                                 pageTitle=title))
    themes = defaultdict(set)
    for r in learning.page_topic_clusters(_hits(spark, rows), themes=3).collect():
        themes[r.theme].add(r.pagePath.split("/")[1])
    assert sorted(map(tuple, themes.values())) == [("newborn",), ("senior",), ("wedding",)]
