"""Loads that run again, break off or come late: nothing doubles, nothing is lost."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sitelens.operators import rollup, staging
from sitelens.plans import ingest
from sitelens.sources import loads, sinks
from sitelens.sources import payloads as PL
from sitelens.sources.tables import read_table
from tests.conftest import assert_same_rows
from tests.test_ingest import _stored_payloads, python_ingest

FEEDS = ("pages", "engagement", "users")


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def check_tables(spark, root, payloads):
    """Raw tables and rollup equal those built from all payloads at once."""
    raw = {feed: loads.read_raw(spark, root, feed) for feed in FEEDS}
    for feed in FEEDS:
        assert_same_rows(rows_of(raw[feed]), rows_of(PL.ingest_feed(payloads, feed)))
    full = rollup.page_daily_rollup(staging.stage_pageviews(raw["pages"]),
                                    staging.stage_engagement(raw["engagement"]))
    assert_same_rows(rows_of(loads.read_rollup(spark, root)), rows_of(full))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_three_runs(spark, request, which):
    folder = request.getfixturevalue(which)
    stored = _stored_payloads(folder)
    found = ingest.resumable_site_load(spark, folder).collect()
    want: dict = {}
    for at, feed in enumerate(FEEDS):
        for payload in stored:
            run = 1 if str(payload["received_at"]) < "2025-03-01" else 2
            for row in python_ingest([payload], feed):
                want.setdefault((run, row[0]), [0, 0, 0])[at] += 1
    assert {(r.run, r.date): [r.page_rows, r.event_rows, r.user_rows] for r in found} == want
    assert all(r.total_pageviews >= 0 for r in found) and any(r.total_pageviews for r in found)


def test_late_and_broken_loads(spark, small_dir, tmp_path, monkeypatch):
    payloads = read_table(spark, small_dir, "report_payloads")
    root = str(tmp_path / "site")
    part = F.pmod("payload_id", F.lit(4))
    ingest.load_site(spark, payloads.where(part == 0), root)
    write = sinks.write_text

    def breaks(after):
        def run(spark, path, text):
            if path.endswith(after):
                raise RuntimeError("made up for the test")
            write(spark, path, text)
        return run

    for n, after in enumerate((loads.LOADS, loads.ROLLED), 1):
        monkeypatch.setattr(sinks, "write_text", breaks(after))
        with pytest.raises(RuntimeError):
            ingest.load_site(spark, payloads.where(part <= n), root)
        monkeypatch.setattr(sinks, "write_text", write)
        again = ingest.load_site(spark, payloads.where(part <= n), root)
        assert (again.count() > 0) == (after == loads.LOADS)
        check_tables(spark, root, payloads.where(part <= n))
    ingest.load_site(spark, payloads, root)
    loads.merge_loads(spark, root, 2)
    assert len(sinks.read_text(spark, f"{root}/{loads.LOADS}").split()) == 1
    check_tables(spark, root, payloads)
    assert ingest.load_site(spark, payloads, root).count() == 0


def test_the_same_content_under_a_new_id_loads_again(spark, small_dir, tmp_path):
    payloads = read_table(spark, small_dir, "report_payloads")
    root = str(tmp_path / "site")
    ingest.load_site(spark, payloads, root)
    before = loads.read_raw(spark, root, "users").count()
    ingest.load_site(spark, payloads.withColumn("payload_id", F.col("payload_id") + 10**9), root)
    assert loads.read_raw(spark, root, "users").count() == 2 * before > 0
