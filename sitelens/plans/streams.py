"""Streaming jobs over a data folder: each consumes the table's files as a
stream until none are left, into a fresh folder below the shared folder, and
returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens.session import new_run_dir
from sitelens.sources.tables import stream_glob
from sitelens.streaming import feed_silence
from sitelens.streaming import hit_ledger as HL
from sitelens.streaming import report_stream as RS


def _hits_stream(spark: SparkSession, data_dir: str, job: str, outputs) -> HL.HitStreamTables:
    tables = HL.HitStreamTables(new_run_dir(spark, job))
    HL.run_hit_stream(spark, stream_glob(data_dir, "hits"), tables, outputs)
    return tables


def stream_dedup_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return HL.read_ledger(spark, _hits_stream(spark, data_dir, "stream_dedup_hits", ()))


def stream_daily_traffic_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return HL.read_daily(spark, _hits_stream(spark, data_dir, "stream_daily", ("daily",)))


def stream_hourly_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return HL.read_hourly(spark, _hits_stream(spark, data_dir, "stream_hourly", ("hourly",)))


def stream_active_users_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    return HL.read_sliding(spark, _hits_stream(spark, data_dir, "stream_sliding", ("sliding",)))


def stream_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return HL.read_windows(spark, _hits_stream(spark, data_dir, "stream_windows", ("windows",)))


def ingest_reports_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "ingest_reports_stream")
    RS.run_report_stream(spark, stream_glob(data_dir, "report_payloads"), root)
    return RS.loaded_summary(spark, root)


def silent_feed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_silence.watch_feeds(spark, stream_glob(data_dir, "report_payloads"),
                                    new_run_dir(spark, "feed_silence"))
