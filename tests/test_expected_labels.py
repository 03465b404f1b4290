"""Classifier labels and dashboard figures worked out by hand.

All rows are made up for these tests.
"""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from sitelens.functions import classify as L
from sitelens.operators import dashboard as D

CASES = {
    "referrer": (L.referrer_platform, "string", [
        ("https://www.google.com/", "google_search"),
        ("https://www.google.com/?gclid=1", "google_search"),
        ("https://GOOGLE.COM/", "other"),
        ("https://ads.example/?GCLID=1", "paid_google_search"),
        ("https://x.example/Quick-Links", "instagram"),
        ("https://m.facebook.com/", "facebook"),
        ("https://x.example/?fbclid=2", "facebook"),
        ("https://stan.store/me", "product_sales"),
        ("https://my.showit.example", "site_development"),
        ("https://ShutterField.example/about", "own_site"),
        ("https://shutterfield.example", "other"),
        ("", "other"), (None, "other")]),
    "session quality": (L.session_quality, "int", [
        (0, "light"), (1, "bounce"), (2, "light"), (3, "engaged"), (None, "light")]),
    "time of day": (L.event_time_bucket, "string", [
        ("202501010000", "early_morning"), ("202501010559", "early_morning"),
        ("202501010600", "morning"), ("202501011159", "morning"), ("202501011200", "afternoon"),
        ("202501011800", "evening"), ("202501012159", "evening"), ("202501012200", "late_night"),
        ("202501012400", "unknown"), ("20250101xx00", "unknown"), ("", "unknown"),
        (None, "unknown")]),
    "event": (L.event_type, "string", [
        ("Page_View", "passive"), ("scroll", "passive"), ("click", "active"),
        ("form_submit", "active"), ("ads_Conversion_1", "conversion"), ("clicks", "other"),
        (None, "other")]),
    "channel": (L.session_channel, "string", [
        ("Organic", "organic_search"), ("cpc", "paid_search"), ("paid", "paid_search"),
        ("Email", "email"), ("social", "social"), ("(none)", "other"), (None, "other")]),
    "engaged session": (L.is_engaged_session, "int", [(1, True), (0, False), (None, False)]),
    "bounce": (L.is_bounce, "double", [(100.0, True), (1.0, False), (99.9, False),
                                       (None, False)]),
    "duration": (L.engagement_duration_tier, "double", [
        (60.0, "high"), (59.9, "medium"), (30.0, "medium"), (29.9, "low"), (None, "low")]),
    "recency": (L.user_recency_segment, "int", [
        (0, "new"), (-3, "returning_week"), (1, "returning_week"), (7, "returning_week"),
        (8, "returning_month"), (28, "returning_month"), (29, "repeat_long_term"),
        (None, "repeat_long_term")]),
    "device": (L.device_type, "string", [
        ("Mobile", "mobile"), ("tablet", "mobile"), ("DESKTOP", "desktop"), ("smart tv", "other"),
        (None, "other")]),
    "platform": (L.platform_group, "string", [
        ("webapp", "web"), ("AMP", "amp"), ("iOS app", "app"), ("kiosk", "other"),
        (None, "other")]),
    "engagement rate": (L.engagement_tier, "float", [
        (0.8, "high"), (0.79, "medium"), (0.4, "medium"), (0.39, "low"), (None, "low")]),
}


@pytest.mark.parametrize("name", CASES)
def test_labels(spark, name):
    label, kind, cases = CASES[name]
    rows = spark.createDataFrame([(i, value) for i, (value, _) in enumerate(cases)],
                                 f"i int, value {kind}")
    got = {r.i: r.label for r in rows.select("i", label(F.col("value")).alias("label")).collect()}
    assert [(value, got[i]) for i, (value, _) in enumerate(cases)] == cases


def test_page_types(spark):
    cases = [
        ("/", "My Blog", "home_page"), ("/home", "My Blog", "blog"), ("/home", None, "home_page"),
        ("/about", "", "about_page"), ("/About", "", "other"), ("/about/", "", "other"),
        ("/all-about-me/", "", "about_page"), ("/maternity/", "", "maternity_page"),
        ("/maternity", "", "other"), ("/seinor-pictures", "", "seniors_page"),
        ("/for-photographers", "", "photograhers_page"), (None, "BLOG post", "blog"),
        (None, None, "other")]
    rows = spark.createDataFrame([(i, p, t) for i, (p, t, _) in enumerate(cases)],
                                 "i int, path string, title string")
    got = {r.i: r.label for r in rows.select(
        "i", L.pagetype(F.col("path"), F.col("title")).alias("label")).collect()}
    assert [(p, t, got[i]) for i, (p, t, _) in enumerate(cases)] == cases


@pytest.fixture(scope="module")
def pages(spark):
    jan, feb, april = date(2025, 1, 31), date(2025, 2, 1), date(2025, 4, 1)
    return spark.createDataFrame([
        (jan, "/a", "blog", "google_search", 10, 2, 30.0, 0.5, 7),
        (jan, "/b", "blog", "facebook", 5, 1, None, None, 7),
        (feb, "/a", "blog", "google_search", 1, 0, 10.0, 0.0, None),
        (feb, "/", "home_page", "other", 4, 4, 20.0, 1.0, 3),
        (april, "/", "home_page", "other", 100, 9, 99.0, 1.0, 9),
    ], "pageview_date date, pagepath string, pagetype string, referrer_platform string, "
       "total_pageviews long, total_engaged_sessions long, avg_engagement_duration double, "
       "bounce_rate double, engagement_score int")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_headline_numbers(pages):
    assert _rows(D.kpis(pages)) == [(20, 7, 20.0, 0.5)]
    assert _rows(D.kpis(pages, pagetype="blog")) == [(16, 3, 20.0, 0.25)]
    assert _rows(D.kpis(pages, pagetype="faq_page")) == [(0, 0, 0.0, None)]


def test_page_views_over_time_and_by_referrer(pages):
    jan, feb = date(2025, 1, 31), date(2025, 2, 1)
    timeline = D.pageviews_timeline(pages)
    assert _rows(timeline) == [(jan, "blog", 15), (feb, "blog", 1), (feb, "home_page", 4)]
    assert _rows(D.rolling_avg(timeline)) == [
        (jan, "blog", 15, 15.0), (feb, "blog", 1, 8.0), (feb, "home_page", 4, 4.0)]
    assert sorted(_rows(D.campaign_before_after(timeline))) == [
        ("blog", "after", 1, 1, 1.0), ("blog", "before", 1, 15, 15.0),
        ("home_page", "after", 1, 4, 4.0)]
    assert _rows(D.pageviews_by_referrer(pages)) == [
        ("google_search", 11), ("facebook", 5), ("other", 4)]


def test_top_pages_keep_ties(pages):
    got = sorted(_rows(D.top_pages_by_engagement_score(pages, top=1)))
    assert got == [(date(2025, 1, 31), "/a", 7, 1), (date(2025, 1, 31), "/b", 7, 1),
                   (date(2025, 2, 1), "/", 3, 1), (date(2025, 4, 1), "/", 9, 1)]


def test_visits_by_time_and_place(spark, pages):
    day = date(2025, 1, 5)
    events = spark.createDataFrame([
        (day, "/a", "morning", "email"), (day, "/a", "morning", "email"),
        (day, "/a", "morning", "social"), (day, "/", "evening", "email"),
        (day, "/unknown", "evening", "email"), (date(2025, 4, 5), "/a", "evening", "email"),
    ], "event_date date, pagepath string, eventtimebucket string, session_channel string")
    assert _rows(D.visits_by_time_bucket(events, pages)) == [("morning", 2), ("evening", 1)]
    assert _rows(D.visits_by_time_bucket(events, pages, pagetype="home_page")) == [("evening", 1)]
    users = spark.createDataFrame([
        (day, "Reno", "Nevada"), (day, "Reno", "Nevada"), (date(2025, 1, 6), "Reno", "Nevada"),
        (day, "Elko", "Nevada"), (day, None, "Nevada")],
        "session_date date, city string, region string")
    assert _rows(D.visits_by_location(users)) == [
        ("Reno", "Nevada", 2), ("Elko", "Nevada", 1), (None, "Nevada", 0)]
