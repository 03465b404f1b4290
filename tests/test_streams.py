"""Streaming jobs: final tables equal their batch definitions, whether the
hits arrive in one batch, in several, across a restart or with a replay."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sitelens.plans import reference_sql as R
from sitelens.plans import streams
from sitelens.schemas import HITS, REPORT_PAYLOADS
from sitelens.sources import loads
from sitelens.sources.tables import read_table
from sitelens.streaming import hit_ledger as HL
from sitelens.streaming import report_stream as RS
from tests.conftest import assert_same_rows, compare_with_sql
from tests.test_ingest import python_ingest, _stored_payloads

READERS = {
    "STREAM_DEDUP_HITS_SQL": HL.read_ledger,
    "STREAM_DAILY_TRAFFIC_UPSERT_SQL": HL.read_daily,
    "STREAM_HOURLY_PAGE_VIEWS_SQL": HL.read_hourly,
    "STREAM_ACTIVE_USERS_SLIDING_SQL": HL.read_sliding,
    "STREAM_SESSION_WINDOWS_SQL": HL.read_windows,
}


def _arrival_files(spark, data_dir, folder, parts):
    """Write the hits as ``parts`` files in arrival order, oldest first."""
    hits = read_table(spark, data_dir, "hits")
    ordered = hits.withColumn("_k", F.ntile(parts).over(Window.orderBy("received_at", "hit_id")))
    paths = []
    for k in range(1, parts + 1):
        path = f"{folder}/part-{k:03d}"
        ordered.filter(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _check_all(spark, tables, data_dir):
    for name, reader in READERS.items():
        compare_with_sql(reader(spark, tables), getattr(R, name), data_dir)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stream_jobs_match_batch_definitions(spark, request, which):
    data_dir = request.getfixturevalue(which)
    compare_with_sql(streams.stream_dedup_hits(spark, data_dir), R.DEDUP_HITS_SQL, data_dir)
    compare_with_sql(streams.stream_session_windows(spark, data_dir),
                     R.STREAM_SESSION_WINDOWS_SQL, data_dir)


def test_batches_restart_and_replay(spark, odd_dir, tmp_path):
    import shutil
    parts = _arrival_files(spark, odd_dir, str(tmp_path / "arrivals"), 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    tables = HL.HitStreamTables(str(tmp_path / "out"))
    # first run sees two arrival files, one per batch
    for p in parts[:2]:
        shutil.copytree(p, landing / p.split("/")[-1])
    HL.run_hit_stream(spark, f"{landing}/*/*.parquet", tables, max_files_per_trigger=1)
    # the stream stops; two more files arrive; it restarts from its checkpoint
    for p in parts[2:]:
        shutil.copytree(p, landing / p.split("/")[-1])
    HL.run_hit_stream(spark, f"{landing}/*/*.parquet", tables, max_files_per_trigger=1)
    _check_all(spark, tables, odd_dir)
    # replaying the last batch changes nothing
    last = spark.read.schema(HITS).parquet(parts[-1])
    HL.process_hit_batch(last, 3, tables)
    _check_all(spark, tables, odd_dir)


def test_report_stream_loads_each_payload_once(spark, small_dir, tmp_path):
    stored = _stored_payloads(small_dir)
    payloads = spark.createDataFrame(
        [tuple(p[f] for f in REPORT_PAYLOADS.fieldNames()) for p in stored], REPORT_PAYLOADS)
    landing = tmp_path / "landing"
    ids = sorted(p["payload_id"] for p in stored)
    half = ids[: len(ids) // 2]
    payloads.filter(F.col("payload_id").isin(half)).write.parquet(str(landing / "a"))
    root = str(tmp_path / "out")
    RS.run_report_stream(spark, f"{landing}/*/*.parquet", root)
    payloads.filter(~F.col("payload_id").isin(half)).write.parquet(str(landing / "b"))
    RS.run_report_stream(spark, f"{landing}/*/*.parquet", root)
    # a replayed batch finds its payloads already loaded
    RS.load_batch(payloads.filter(~F.col("payload_id").isin(half)), root)
    for feed in ("pages", "engagement", "users"):
        got = [tuple(r) for r in loads.read_raw(spark, root, feed).collect()]
        assert_same_rows(got, python_ingest(stored, feed))
    summary = {(r.feed, r.date): (r.rows_loaded, r.payloads)
               for r in RS.loaded_summary(spark, root).collect()}
    want = {}
    for feed in ("pages", "engagement", "users"):
        for p in stored:
            rows = python_ingest([p], feed)
            per_day = {}
            for row in rows:
                per_day[row[0]] = per_day.get(row[0], 0) + 1
            for day, n in per_day.items():
                total, count = want.get((feed, day), (0, 0))
                want[(feed, day)] = (total + n, count + 1)
    assert summary == want


def test_empty_batch_changes_nothing(spark, small_dir, tmp_path):
    tables = HL.HitStreamTables(str(tmp_path / "out"))
    hits = read_table(spark, small_dir, "hits")
    HL.process_hit_batch(hits, 0, tables)
    before = {name: sorted(tuple(r) for r in reader(spark, tables).collect())
              for name, reader in READERS.items()}
    HL.process_hit_batch(hits.limit(0), 1, tables)
    after = {name: sorted(tuple(r) for r in reader(spark, tables).collect())
             for name, reader in READERS.items()}
    assert before == after


def _made_up_hits(spark, rows):
    """Made-up hits of (hit_id, ts, received_at, user_id, session_id)."""
    hits = [{"hit_id": i, "ts": ts, "received_at": at, "user_id": user, "session_id": session,
             "eventName": "page_view", "pagePath": "/a"} for i, ts, at, user, session in rows]
    return spark.createDataFrame([tuple(h.get(f) for f in HITS.fieldNames()) for h in hits], HITS)


def test_whole_hits_are_shuffled_and_written_once(spark, small_dir, tmp_path, monkeypatch):
    tables = HL.HitStreamTables(str(tmp_path / "out"))
    plans = []
    write = HL.sinks.replace_partitions

    def noted(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *args, **kwargs)

    monkeypatch.setattr(HL.sinks, "replace_partitions", noted)
    fresh, _ = HL.new_hits(spark, read_table(spark, small_dir, "hits"), 0, tables)
    assert len(plans) == 1 and plans[0].count("Exchange ") == 1
    assert all(tables.ledger in path for path in fresh.inputFiles())  # no second copy aside
    days = fresh.select("day").distinct().count()
    assert len(fresh.inputFiles()) < days + 4  # each task holds few days


def test_copies_of_several_days_are_one_hit(spark, tmp_path):
    tables = HL.HitStreamTables(str(tmp_path / "out"))
    noon, late, next_day = (datetime(2025, 1, 1, 12), datetime(2025, 1, 1, 13),
                            datetime(2025, 1, 2, 12))
    HL.process_hit_batch(_made_up_hits(spark, [
        (1, next_day, late, 7, 70), (1, noon, noon, 7, 70),
        (2, None, late, 8, 80), (2, noon, noon, 8, 80), (3, noon, noon, 9, 90)]), 0, tables)
    HL.process_hit_batch(_made_up_hits(spark, [
        (3, noon, next_day, 9, 90), (4, noon, next_day, 9, 90)]), 1, tables)
    got = sorted((r.hit_id, r.ts, r.received_at) for r in HL.read_ledger(spark, tables).collect())
    assert got == [(1, noon, noon), (2, noon, noon), (3, noon, noon), (4, noon, next_day)]


@pytest.mark.parametrize("output", ["windows", "hourly", "daily", "sliding"])
def test_counts_come_from_the_ledger(spark, tmp_path, monkeypatch, output):
    """New hits are counted from the ledger's own files, not from a copy beside them."""
    tables = HL.HitStreamTables(str(tmp_path / "out"))
    files, count = [], HL.PARTIALS[output]

    def noted(hits):
        files.extend(hits.inputFiles())
        return count(hits)

    monkeypatch.setitem(HL.PARTIALS, output, noted)
    noon = datetime(2025, 1, 1, 12)
    HL.process_hit_batch(_made_up_hits(spark, [(1, noon, noon, 7, 70)]), 0, tables, (output,))
    assert files and all(tables.ledger in path for path in files)
