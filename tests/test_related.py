"""Related pages against reference SQL and a plain count over made-up visits."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from sitelens.operators.related import related_pages
from sitelens.plans import reference_sql as R
from sitelens.plans import traffic
from tests.conftest import assert_same_rows, compare_with_sql

COLUMNS = "eventName string, pagePath string, user_id bigint"


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stored_hits(spark, request, which):
    data_dir = request.getfixturevalue(which)
    compare_with_sql(traffic.related_pages(spark, data_dir), R.RELATED_PAGES_SQL, data_dir)


def slow_related(rows, related, least):
    seen = defaultdict(set)
    for event, page, user in rows:
        if event == "page_view" and page is not None and user is not None:
            seen[page].add(user)
    out = []
    for page, users in seen.items():
        alike = [(-len(users & u) / len(users | u), other, len(users & u))
                 for other, u in seen.items() if other != page and len(users & u) >= least]
        out += [(page, k, other, n, -score)
                for k, (score, other, n) in enumerate(sorted(alike)[:related], 1)]
    return out


@pytest.mark.parametrize("least, crawlers", [(1, 0), (2, 1), (3, 1), (3, 2), (3, 4)])
def test_crawlers_that_see_every_page(spark, least, crawlers):
    pick = random.Random(least * 10 + crawlers)  # made-up visits
    pages = [f"/p{i}" for i in range(14)]
    rows = [("page_view", page, user) for page in pages for user in range(crawlers)]
    rows += [("page_view", pick.choice(pages[:10]), 100 + pick.randrange(9)) for _ in range(45)]
    rows += rows[:5] + [("click", "/p1", 500), (None, "/p1", 500), ("page_view", None, 100),
                        ("page_view", "/p1", None)]
    want = slow_related(rows, 3, least)
    got = related_pages(spark.createDataFrame(rows, COLUMNS), 3, least).collect()
    assert want
    assert_same_rows([tuple(r) for r in got], want)


def test_no_hits(spark):
    assert related_pages(spark.createDataFrame([], COLUMNS)).collect() == []
