"""Properties on generated tables: the rollup's aggregate-then-join equals the
literal many-to-many join, results do not depend on input partitioning, and
the hour-bucketed ordered steps equal a plain per-key window and a direct
sessionization scan."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sitelens.operators import rollup, staging
from sitelens.schemas import GA_ENGAGEMENT_READ, GA_PAGEVIEWS
from tests.conftest import assert_same_rows

DAYS = [date(2025, 1, 1), date(2025, 1, 2)]
PATHS = ["/", "/about", "/blog/a", None]
TITLES = ["Home", "My blog", None]
REFS = ["https://www.google.com.example/", "", None]

page_rows = st.lists(st.tuples(
    st.sampled_from(DAYS), st.sampled_from(PATHS), st.sampled_from(TITLES),
    st.sampled_from(REFS), st.one_of(st.none(), st.integers(0, 5)),
    st.one_of(st.none(), st.sampled_from(["google", "leadsgo.example"])),
    st.one_of(st.none(), st.sampled_from([10.0, 4000.0]))), max_size=12)
event_rows = st.lists(st.tuples(
    st.sampled_from(DAYS), st.sampled_from(PATHS), st.sampled_from(["0930", "1400", "2300"]),
    st.sampled_from(["organic", "cpc", "email", None]), st.one_of(st.none(), st.integers(0, 3)),
    st.one_of(st.none(), st.sampled_from([0.25, 1.0])),
    st.one_of(st.none(), st.sampled_from([12.0, 80.0]))), max_size=12)


def _pages(spark, rows):
    full = [(d, p, "/", "/", t, src, "organic", r, v, 1, 1, 0, dur, d, "api")
            for d, p, t, r, v, src, dur in rows]
    return spark.createDataFrame(full, GA_PAGEVIEWS)


def _events(spark, rows):
    full = [(d, p, "T", d.strftime("%Y%m%d") + hm, "click", "google", med, 1, e, b, s, 5.0, d,
             "api", None) for d, p, hm, med, e, b, s in rows]
    return spark.createDataFrame(full, GA_ENGAGEMENT_READ)


def _literal(stg_p, stg_e):
    """The rollup as the literal left join of every page row with every event
    row of its page-day, summed per group."""
    events = defaultdict(list)
    for e in stg_e:
        if e["pagepath"] is not None:
            events[(e["event_date"], e["pagepath"])].append(e)
    groups = defaultdict(list)
    for p in stg_p:
        key = (p["pageview_date"], p["pagepath"], p["pagetitle"], p["pagereferrer"],
               p["referrer_platform"], p["pagetype"])
        matches = events.get((p["pageview_date"], p["pagepath"]), []) if p["pagepath"] else []
        groups[key] += [(p, e) for e in matches] or [(p, None)]
    out = []
    for key, pairs in groups.items():
        views = [p["screenpageviews"] for p, _ in pairs if p["screenpageviews"] is not None]
        es = [e for _, e in pairs if e is not None]

        def total(vals):
            vals = [v for v in vals if v is not None]
            return sum(vals) if vals else None

        def mean(vals):
            vals = [v for v in vals if v is not None]
            return sum(vals) / len(vals) if vals else None

        def mode(vals):
            counts = Counter(v for v in vals if v is not None)
            if not counts:
                return None
            top = max(counts.values())
            return min(v for v, n in counts.items() if n == top)

        out.append(key + (sum(views) if views else None,
                          total([e["engagedsessions"] for e in es]),
                          mean([e["averagesessionduration"] for e in es]),
                          mean([e["bouncerate"] for e in es]),
                          mode([e["eventtimebucket"] for e in es]),
                          mode([e["session_channel"] for e in es]), key[5]))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(pages=page_rows, events=event_rows, parts=st.integers(1, 5))
def test_rollup_equals_literal_join(spark, pages, events, parts):
    stg_p = staging.stage_pageviews(_pages(spark, pages).repartition(parts))
    stg_e = staging.stage_engagement(_events(spark, events).repartition(parts))
    got = [tuple(r) for r in rollup.page_daily_rollup(stg_p, stg_e).collect()]
    want = _literal([r.asDict() for r in stg_p.collect()], [r.asDict() for r in stg_e.collect()])
    assert_same_rows(got, want)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(parts=st.integers(1, 9))
def test_results_do_not_depend_on_partitioning(spark, odd_dir, parts):
    from sitelens.operators import hits as H
    from sitelens.sources.tables import read_table
    hits = read_table(spark, odd_dir, "hits")
    base = sorted(tuple(r) for r in H.daily_traffic(hits).collect())
    shuffled = sorted(tuple(r) for r in H.daily_traffic(hits.repartition(parts)).collect())
    assert base == shuffled


times = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 6 * 3600)), min_size=1, max_size=30)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=times)
def test_stitched_previous_equals_a_plain_window(spark, rows):
    from datetime import datetime, timedelta

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from sitelens.operators.sequences import hour_bucket, with_previous
    base = datetime(2025, 1, 1, 23, 0)
    data = [(k, base + timedelta(seconds=s), i, f"p{i % 4}") for i, (k, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "key int, ts timestamp_ntz, id int, page string")
    got = {r.id: (r.prev_page, r.has_prev) for r in
           with_previous(df, "key", ["ts", "id"], ["page"], hour_bucket("ts")).collect()}
    w = Window.partitionBy("key").orderBy("ts", "id")
    want = {r.id: (r.p, r.p is not None) for r in
            df.select("id", F.lag("page").over(w).alias("p")).collect()}
    assert got == want


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=times)
def test_inactivity_windows_match_a_direct_scan(spark, rows):
    from datetime import datetime, timedelta

    from sitelens.operators.sessions import session_windows
    base = datetime(2025, 1, 1, 23, 0)
    data = [(k, base + timedelta(seconds=s), "page_view", i % 3) for i, (k, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "user_id long, ts timestamp_ntz, eventName string, "
                                     "session_id long")
    got = sorted((r.user_id, r.window_start, r.last_hit, r.hits, r.session_ids)
                 for r in session_windows(df).collect())
    want = []
    for user in sorted({u for u, *_ in data}):
        hits = sorted((t, s) for u, t, _, s in data if u == user)
        windows = []
        for t, s in hits:
            if windows and t - windows[-1][-1][0] <= timedelta(minutes=30):
                windows[-1].append((t, s))
            else:
                windows.append([(t, s)])
        want += [(user, w[0][0], w[-1][0], len(w), len({s for _, s in w})) for w in windows]
    assert got == sorted(want)
