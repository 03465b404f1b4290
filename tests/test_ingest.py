"""Report payload decoding, checks and loading, against a plain-Python reading
of the same rules, on the stored payloads and on hand-made damaged ones."""

from __future__ import annotations

import math
import re
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from sitelens.plans import ingest
from sitelens.schemas import FEED_REQUIRED_KEYS, REPORT_PAYLOADS
from sitelens.sources import payloads as PL
from tests.conftest import assert_same_rows

PAGE_DIMS = ["date", "pagePath", "landingPage", "landingPagePlusQueryString", "pageTitle",
             "sessionSource", "sessionMedium", "pageReferrer"]
PAGE_METRICS = ["screenPageViews", "sessions", "totalUsers", "newUsers", "userEngagementDuration"]
EVENT_DIMS = ["date", "pagePath", "pageTitle", "dateHourMinute", "eventName", "sessionSource",
              "sessionMedium"]
EVENT_METRICS = ["eventCount", "engagedSessions", "bounceRate", "averageSessionDuration",
                 "userEngagementDuration"]
USER_DIMS = ["date", "city", "region", "deviceCategory", "operatingSystem", "browser",
             "firstSessionDate", "searchTerm", "platform"]
USER_METRICS = ["totalUsers", "activeUsers", "engagementRate", "sessionsPerUser"]


def _row(dims, metrics):
    return {"dimension_values": [{"value": v} for v in dims],
            "metric_values": [{"value": v} for v in metrics]}


def made_up_payloads():
    """Made-up payloads for the test, damaged in the ways real responses are."""
    t = datetime(2025, 3, 2, 3, 0, 0)
    page = ["20250301", "/", "/", "/?x=1", "Home", "google", "organic", ""]
    event = ["20250301", "/", "Home", "202503011205", "click", "google", "organic"]
    user = ["20250301", "Town", "Region", "mobile", "iOS", "Safari", "20250215", "(not set)", "web"]
    return [
        # clean page payload, with lenient values
        (1, "pages", "2025-03-01", "2025-03-01", t, PAGE_DIMS, PAGE_METRICS,
         [_row(page, ["3", "1", "1", "0", "12.5"]), _row(page, ["3.0", "", "(not set)", "1.2e+01", "7"]),
          _row(page, ["2.5", "x", "4", "1", ""]), _row(page, ["NaN", "Infinity", " -2 ", "1_000", "1e2"])]),
        # empty payload
        (2, "pages", "2025-03-01", "2025-03-01", t, PAGE_DIMS, PAGE_METRICS, []),
        # a required header missing, so rows are one value shorter
        (3, "pages", "2025-03-01", "2025-03-01", t, PAGE_DIMS[:-1], PAGE_METRICS,
         [_row(page[:-1], ["1", "1", "1", "0", "1"])]),
        # one row lacks its last metric
        (4, "pages", "2025-03-01", "2025-03-01", t, PAGE_DIMS, PAGE_METRICS,
         [_row(page, ["1", "1", "1", "0", "1"]), _row(page, ["1", "1", "1", "0"])]),
        # an impossible report date rejects a page payload whole
        (5, "pages", "2025-02-28", "2025-03-01", t, PAGE_DIMS, PAGE_METRICS,
         [_row(page, ["1", "1", "1", "0", "1"]), _row(["20250230"] + page[1:], ["1", "1", "1", "0", "1"])]),
        # re-delivered copy of payload 1 under a new id, arriving later
        (6, "pages", "2025-03-01", "2025-03-01", t + timedelta(days=9), PAGE_DIMS, PAGE_METRICS,
         [_row(page, ["4", "1", "1", "0", "12.5"])]),
        # strict event payloads: clean, then one with a bad metric
        (7, "engagement", "2025-03-01", "2025-03-01", t, EVENT_DIMS, EVENT_METRICS,
         [_row(event, ["5", "2", "0.4", "30.0", "1.5e+01"]), _row(event, ["1", "3.0", "1", "2", "0"])]),
        (8, "engagement", "2025-03-01", "2025-03-01", t, EVENT_DIMS, EVENT_METRICS,
         [_row(event, ["5", "2", "0.4", "30.0", "1"]), _row(event, ["1", "", "1", "2", "0"])]),
        (9, "engagement", "2025-03-01", "2025-03-01", t, EVENT_DIMS, EVENT_METRICS,
         [_row(event, ["2.5", "2", "0.4", "30.0", "1"])]),
        # audience payloads: first-visit dates repaired; a bad metric rejects
        (10, "users", "2025-03-01", "2025-03-01", t, USER_DIMS, USER_METRICS,
         [_row(user, ["3", "2", "0.8", "1.5"]),
          _row(user[:6] + ["(not set)"] + user[7:], ["1", "1", "1", "1"]),
          _row(user[:6] + ["20250230"] + user[7:], ["1", "0", "0.0", "1"]),
          _row(user[:6] + [""] + user[7:], ["1", "0", "0.0", "1"])]),
        (11, "users", "2025-03-01", "2025-03-01", t, USER_DIMS, USER_METRICS,
         [_row(user, ["3", "2", "abc", "1.5"])]),
        # extra values beyond the headers are dropped
        (12, "users", "2025-03-01", "2025-03-01", t, USER_DIMS, USER_METRICS,
         [_row(user + ["extra"], ["3", "2", "0.5", "1.5", "9"])]),
    ]


# ----------------------------------------------------------- Python reading

def _records(p):
    out = []
    for r in p["rows"] or []:
        rec = {}
        for headers, values in ((p["dimension_headers"], r["dimension_values"] or []),
                                (p["metric_headers"], r["metric_values"] or [])):
            for h, v in zip(headers, values):
                rec.setdefault(h, None if v is None else v["value"])
        out.append(rec)
    return out


def _date(text):
    if text is None or not re.fullmatch(r"[0-9]{8}", text):
        return None
    try:
        return datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None


NUMBER = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _lenient(text):
    if text is None:
        return None
    if re.fullmatch(r"[0-9]+", text):
        return float(int(text))
    return float(text) if re.fullmatch(NUMBER, text) else None


def _strict(text):
    if text is None:
        raise ValueError
    if "." in text:
        if not re.fullmatch(NUMBER, text):
            raise ValueError
        return float(text)
    if not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
        raise ValueError
    return float(int(text))


def _as_int(v):
    return int(v) if v is not None and v == math.floor(v) else None


SPECS = PL.FEED_SPECS


def python_ingest(payloads, feed):
    out = []
    for p in payloads:
        if p["feed"] != feed:
            continue
        recs = _records(p)
        if not recs or any(set(FEED_REQUIRED_KEYS[feed]) - set(r) for r in recs):
            continue
        rows, ok = [], True
        for rec in recs:
            d = _date(rec["date"])
            if d is None:
                ok = False
                break
            row = []
            for name, kind in SPECS[feed]:
                text = rec[name]
                if kind == "date":
                    row.append(d)
                elif kind == "text":
                    row.append(text)
                elif kind == "first_session_date":
                    row.append(_date(text) or d)
                elif kind.startswith("lenient"):
                    v = _lenient(text)
                    row.append(_as_int(v) if kind.endswith("int") else v)
                else:
                    try:
                        v = _strict(text)
                    except ValueError:
                        ok = False
                        break
                    if kind.endswith("int"):
                        if v != math.floor(v):
                            ok = False
                            break
                        v = int(v)
                    row.append(v)
            if not ok:
                break
            row += [p["received_at"].date() - timedelta(days=1), "api"]
            rows.append(tuple(row))
        if ok:
            out += rows
    return out


def _stored_payloads(data_dir):
    return pq.read_table(f"{data_dir}/report_payloads.parquet").to_pylist()


def _as_dicts(rows):
    names = REPORT_PAYLOADS.fieldNames()
    return [dict(zip(names, r)) for r in rows]


@pytest.fixture(scope="module")
def made_up(spark):
    rows = made_up_payloads()
    return spark.createDataFrame(rows, REPORT_PAYLOADS), _as_dicts(rows)


@pytest.mark.parametrize("feed", ["pages", "engagement", "users"])
def test_ingest_made_up_payloads(spark, made_up, feed):
    df, raw = made_up
    got = [tuple(r) for r in PL.ingest_feed(df, feed).collect()]
    assert_same_rows(got, python_ingest(raw, feed), rel=1e-6)


def test_made_up_acceptance(spark, made_up):
    df, _ = made_up
    accepted = {r.payload_id for r in PL.assess_payloads(df).filter("accepted").collect()}
    assert accepted == {1, 6, 7, 10, 12}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,feed", [(ingest.ingest_pageviews, "pages"),
                                      (ingest.ingest_engagement, "engagement"),
                                      (ingest.ingest_users, "users")])
def test_ingest_stored_payloads(spark, request, which, job, feed):
    data_dir = request.getfixturevalue(which)
    got = [tuple(r) for r in job(spark, data_dir).collect()]
    assert_same_rows(got, python_ingest(_stored_payloads(data_dir), feed), rel=1e-6)


def test_decode_and_checks(spark, made_up):
    df, raw = made_up
    got = {(r.payload_id, r.row_index): dict(r.record) for r in PL.decode_report(df).collect()}
    want = {(p["payload_id"], i): rec for p in raw for i, rec in enumerate(_records(p))}
    assert got == want
    has = {r.payload_id: (r.row_count, r.passed) for r in PL.check_has_data(df).collect()}
    assert has == {p["payload_id"]: (len(p["rows"]), len(p["rows"]) > 0) for p in raw}
    keys = {r.payload_id: (list(r.missing_headers), r.bad_rows, r.passed)
            for r in PL.check_required_keys(df).collect()}
    for p in raw:
        req = set(FEED_REQUIRED_KEYS[p["feed"]])
        missing = sorted(req - set(p["dimension_headers"]) - set(p["metric_headers"]))
        bad = sum(1 for rec in _records(p) if req - set(rec))
        assert keys[p["payload_id"]] == (missing, bad, bool(p["rows"]) and bad == 0)


def test_upsert_keeps_newest_payload_per_day(spark, made_up, tmp_path):
    df, raw = made_up
    target = str(tmp_path / "pages")
    # a day the load does not touch must survive
    other = [r for r in python_ingest(raw, "pages")][:1]
    spark.createDataFrame([(date(2025, 1, 1),) + other[0][1:]],
                          ingest.FEED_SCHEMAS["pages"]).write.partitionBy("date").parquet(target)
    ingest.replace_page_days(spark, df, target)
    ingest.replace_page_days(spark, df, target)
    got = [tuple(r) for r in spark.read.schema(ingest.FEED_SCHEMAS["pages"]).parquet(target)
           .select(*ingest.FEED_SCHEMAS["pages"].fieldNames()).collect()]
    newest = [r for r in python_ingest([p for p in raw if p["payload_id"] == 6], "pages")]
    assert_same_rows(got, newest + [(date(2025, 1, 1),) + other[0][1:]])


def test_load_window_and_report(spark, made_up, tmp_path):
    df, raw = made_up
    target = str(tmp_path / "pages")
    # a daily run on 2025-03-02 loads the report day 2025-03-01
    report = {r.payload_id: r.rows_appended
              for r in ingest.load_feed(spark, df, "pages", target, run_date="2025-03-02").collect()}
    assert report == {1: 4, 6: 1}
    assert spark.read.parquet(target).count() == 5
    # a backfill range that holds no report day loads nothing
    other = str(tmp_path / "backfill")
    assert ingest.load_feed(spark, df, "pages", other, start="2024-01-01",
                            end="2024-01-31").count() == 0
