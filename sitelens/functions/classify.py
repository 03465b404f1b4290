"""Column classifiers of the staging models.

Each function maps input Columns to a label Column with built-in expressions
only, so the whole chain stays inside whole-stage code generation. Rules come
from :mod:`sitelens.config`; the first matching rule wins, and a NULL input
matches no rule and gets the default label.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitelens import config as C


def _first_match(cases: Iterable[tuple[Column, str]], default: str) -> Column:
    """CASE WHEN chain; a NULL condition counts as no match."""
    expr = None
    for cond, label in cases:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def referrer_platform(referrer: Column, site_domain: str = C.DEFAULT_SITE_DOMAIN,
                      rules=C.REFERRER_RULES) -> Column:
    """Platform a referrer URL belongs to, by ordered substring rules."""
    lowered = F.lower(referrer)
    cases = [
        (lowered.contains(pat.lower()) if ignore_case else referrer.contains(pat), label)
        for pat, ignore_case, label in rules
    ]
    cases.append((lowered.contains(site_domain.lower() + "/"), C.OWN_SITE_LABEL))
    return _first_match(cases, "other")


def normalized_path(pagepath: Column) -> Column:
    """Lower-cased path without a trailing slash ('/' stays '/')."""
    lowered = F.lower(pagepath)
    return F.when(lowered == F.lit("/"), lowered).otherwise(F.regexp_replace(lowered, "/+$", ""))


def _normalize_text(path: str) -> str:
    lowered = path.lower()
    return lowered if lowered == "/" else lowered.rstrip("/")


def pagetype(pagepath: Column, pagetitle: Column, normalize: bool = False) -> Column:
    """Page type of a path and title: exact path rules, plus 'blog' in the title.

    With ``normalize`` both the path and the rule paths are compared lower-cased
    and without a trailing slash, to size what the exact rules miss.
    """
    path = normalized_path(pagepath) if normalize else pagepath
    rule = _normalize_text if normalize else (lambda p: p)
    cases = [
        (path == F.lit(rule(C.HOME_PATH)), "home_page"),
        (F.lower(pagetitle).contains(C.BLOG_TITLE_WORD), "blog"),
    ]
    cases += [(path.isin(*[rule(p) for p in paths]), label) for paths, label in C.PAGE_PATH_RULES]
    return _first_match(cases, "other")


def session_quality(screenpageviews: Column) -> Column:
    """'engaged' for 3 or more page views, 'bounce' for exactly 1, else 'light'."""
    return _first_match([(screenpageviews >= 3, "engaged"), (screenpageviews == 1, "bounce")],
                        "light")


def event_time(datehourminute: Column) -> Column:
    """HH:mm out of a yyyyMMddHHmm stamp."""
    return F.concat(F.substring(datehourminute, 9, 2), F.lit(":"),
                    F.substring(datehourminute, 11, 2))


def event_time_bucket(datehourminute: Column) -> Column:
    """Time-of-day bucket of the hour in a yyyyMMddHHmm stamp; 'unknown' when the
    hour is missing, out of range or not a number."""
    hour = F.substring(datehourminute, 9, 2).try_cast("int")
    return _first_match([(hour.between(lo, hi), name) for lo, hi, name in C.TIME_BUCKETS],
                        "unknown")


def event_type(eventname: Column) -> Column:
    name = F.lower(eventname)
    return _first_match([
        (name.isin(*C.PASSIVE_EVENTS), "passive"),
        (name.isin(*C.ACTIVE_EVENTS), "active"),
        (name.contains(C.CONVERSION_MARK), "conversion"),
    ], "other")


def session_channel(sessionmedium: Column) -> Column:
    medium = F.lower(sessionmedium)
    return (F.when(medium.isin(*C.ORGANIC_MEDIUMS), F.lit("organic_search"))
            .when(medium.isin(*C.PAID_MEDIUMS), F.lit("paid_search"))
            .when(medium.isin(*C.NAMED_MEDIUMS), medium)
            .otherwise(F.lit("other")))


def is_engaged_session(engagedsessions: Column) -> Column:
    return F.coalesce(engagedsessions > 0, F.lit(False))


def is_bounce(bouncerate: Column, full: float = 100.0) -> Column:
    return F.coalesce(bouncerate == F.lit(full), F.lit(False))


def engagement_duration_tier(duration: Column) -> Column:
    return _first_match([(duration >= 60, "high"), (duration >= 30, "medium")], "low")


def user_days_active(firstsessiondate: Column, eventdate: Column) -> Column:
    """Days from the first session to the report day; negative if the first is later."""
    return F.datediff(eventdate, firstsessiondate)


def user_recency_segment(days: Column) -> Column:
    return _first_match([
        (days == 0, "new"),
        (days <= 7, "returning_week"),
        (days <= 28, "returning_month"),
    ], "repeat_long_term")


def device_type(devicecategory: Column) -> Column:
    device = F.lower(devicecategory)
    return _first_match([(device.isin("mobile", "tablet"), "mobile"),
                         (device == "desktop", "desktop")], "other")


def platform_group(platform: Column) -> Column:
    lowered = F.lower(platform)
    return _first_match([(lowered.contains(m), m) for m in C.PLATFORM_MARKS], "other")


def engagement_tier(rate: Column) -> Column:
    """Tier of an engagement rate. A stored 32-bit 0.4 or 0.8 widens to a double
    just above the threshold, so it meets it."""
    return _first_match([(rate >= 0.8, "high"), (rate >= 0.4, "medium")], "low")


def event_hour(eventtime: Column) -> Column:
    """Hour of an HH:mm time, NULL when it is not a number."""
    return F.substring(eventtime, 1, 2).try_cast("int")
