"""Loading jobs: check report payloads, type them and append or replace days
of the raw tables; plus load-health reports over the raw tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens import config as C
from sitelens.schemas import FEED_SCHEMAS
from sitelens.session import new_run_dir, shared_dir
from sitelens.sources import loads, sinks
from sitelens.sources import payloads as PL
from sitelens.sources.tables import read_table, table_path

RAW_TABLES = ("ga_pageviews", "ga_engagement", "ga_users")


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_payloads")


def decode_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.decode_report(_payloads(spark, data_dir))


def check_report_has_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.check_has_data(_payloads(spark, data_dir))


def check_report_required_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.check_required_keys(_payloads(spark, data_dir))


def report_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.report_arrival_lag(_payloads(spark, data_dir))


def load_feed(spark: SparkSession, payloads: DataFrame, feed: str, target: str,
              run_date: str | None = None, start: str | None = None,
              end: str | None = None) -> DataFrame:
    """Check, type and append one feed's payloads to the raw table at ``target``
    (partitioned by date). Returns the rows appended per accepted payload, as
    written to the load log beside the table (:func:`load_log`).

    Payloads are parsed once, into staged rows that both the table and the log
    are written from.

    With ``run_date`` (and optionally a backfill range) only the rows of that
    load window are appended, as a scheduled daily load does; without it every
    accepted row loads.
    """
    rows = PL.ingest_feed(payloads, feed, keep=["payload_id"])
    if run_date or start or end:
        rows = PL.load_window(rows, run_date, start, end)
    columns = [f.name for f in FEED_SCHEMAS[feed].fields]
    stage = new_run_dir(spark, f"staged_{feed}")
    rows.write.parquet(stage)
    staged = spark.read.schema(rows.schema).parquet(stage)
    sinks.append_partitioned(staged.select(*columns), target, "date")
    run = uuid.uuid4().hex
    (staged.groupBy("payload_id").agg(F.count(F.lit(1)).alias("rows_appended"))
     .select("payload_id", F.lit(feed).alias("feed"), "rows_appended", F.lit(run).alias("run"))
     .write.mode("append").parquet(_log_path(target)))
    sinks.remove_own_folder(spark, stage)
    return load_log(spark, target).filter(F.col("run") == run).drop("run")


def _log_path(target: str) -> str:
    return f"{target.rstrip('/')}_load_log"


def load_log(spark: SparkSession, target: str) -> DataFrame:
    """Rows appended to the raw table at ``target`` per load run and payload."""
    return spark.read.schema("payload_id bigint, feed string, rows_appended bigint, run string") \
        .parquet(_log_path(target))


def _ingest(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    target = new_run_dir(spark, f"raw_{feed}")
    load_feed(spark, _payloads(spark, data_dir), feed, target)
    schema = FEED_SCHEMAS[feed]
    return sinks.read_partitioned(spark, target, schema, [f.name for f in schema.fields])


def ingest_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "pages")


def ingest_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "engagement")


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "users")


def newest_payload_per_day(rows: DataFrame) -> DataFrame:
    """Rows of the newest payload for each report date (latest arrival, ties to
    the larger payload id). The winner table has one row per date, so the
    semi join that applies it is many-to-one."""
    winners = rows.groupBy("date").agg(
        F.max(F.struct("received_at", "payload_id"))["payload_id"].alias("payload_id"))
    return rows.join(winners, ["date", "payload_id"], "left_semi")


def replace_page_days(spark: SparkSession, payloads: DataFrame, target: str) -> None:
    """Replace each report date present in the load with the rows of its newest
    accepted payload; dates not in the load stay untouched. Rerunning gives the
    same table."""
    rows = PL.ingest_feed(payloads, "pages", keep=["payload_id", "received_at"])
    newest = newest_payload_per_day(rows)
    columns = [f.name for f in FEED_SCHEMAS["pages"].fields]
    sinks.replace_partitions(newest.select(*columns), target, ["date"])


def upsert_pageview_days(spark: SparkSession, data_dir: str) -> DataFrame:
    target = new_run_dir(spark, "raw_pages_upsert")
    replace_page_days(spark, _payloads(spark, data_dir), target)
    schema = FEED_SCHEMAS["pages"]
    return sinks.read_partitioned(spark, target, schema, [f.name for f in schema.fields])


def _as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table with exactly the columns its files hold."""
    return spark.read.parquet(table_path(data_dir, name))


def load_freshness(table: DataFrame, table_name: str) -> DataFrame:
    """Per report day: rows, loads, first and last load day, lag and repeats.

    Identical rows are first counted per distinct row (with partial
    aggregation, so repeats collapse before the shuffle); the per-day figures
    then come from those counts.
    """
    c = F.col
    per_row = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_day = per_row.groupBy("date").agg(
        F.sum("_n").alias("row_count"),
        F.count_distinct("loaded_date").alias("loads"),
        F.min("loaded_date").alias("first_loaded"),
        F.max("loaded_date").alias("last_loaded"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
    )
    return per_day.select(F.lit(table_name).alias("table_name"), "date", "row_count", "loads",
                          "first_loaded", "last_loaded",
                          F.datediff(c("last_loaded"), c("date")).alias("max_lag_days"),
                          "repeated_rows")


def raw_load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [load_freshness(_as_stored(spark, data_dir, n), n) for n in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def null_counts(table: DataFrame, table_name: str) -> DataFrame:
    """NULL rows per column in one pass: one partial count per task, then one
    row, unpivoted to a row per column."""
    counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in table.columns])
    long = counts.unpivot([], table.columns, "column_name", "null_rows")
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col("null_rows").cast("long"),
                       (F.col("null_rows") == 0).alias("passed"))


def raw_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [null_counts(_as_stored(spark, data_dir, n), n) for n in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def load_site(spark: SparkSession, payloads: DataFrame, root: str) -> DataFrame:
    """Load waiting payloads once and bring the daily page rollup up to date.

    Returns what this run appended, per report date: the rows of each feed and
    the page views that the stored rollup then shows for the date.
    """
    load = loads.load_payloads(spark, payloads, root)
    loads.refresh_rollup(spark, root)
    log = loads.payload_log(spark, root, load or "").where("rows > 0")
    rows = [F.coalesce(F.sum(F.when(F.col("feed") == feed, F.col("rows"))), F.lit(0)).alias(name)
            for feed, name in (("pages", "page_rows"), ("engagement", "event_rows"),
                               ("users", "user_rows"))]
    views = (loads.read_rollup(spark, root).groupBy(F.col("pageview_date").alias("date"))
             .agg(F.sum("total_pageviews").alias("views")))
    report = (log.groupBy("date").agg(*rows).join(views, "date", "left")
              .select("date", "page_rows", "event_rows", "user_rows",
                      F.coalesce("views", F.lit(0)).alias("total_pageviews")))
    shared_dir(spark)
    report = report.checkpoint()  # later runs change the rollup
    loads.merge_loads(spark, root)
    return report


def resumable_site_load(spark: SparkSession, data_dir: str,
                        first_until: str = "2025-03-01") -> DataFrame:
    """Three runs of the site's load: the payloads received before ``first_until``,
    all payloads, and all of them again, as after a crash."""
    payloads = _payloads(spark, data_dir)
    early = payloads.filter(F.col("received_at") < F.lit(first_until).cast("timestamp_ntz"))
    root = new_run_dir(spark, "site_load")
    runs = [load_site(spark, waiting, root).select(F.lit(n).alias("run"), "*")
            for n, waiting in enumerate((early, payloads, payloads), 1)]
    return reduce(DataFrame.unionByName, runs)


def backfill_ranges(spark: SparkSession, data_dir: str, start: str = C.HITS_START,
                    end: str = C.HITS_END) -> DataFrame:
    """The date ranges that each feed still has to backfill: unbroken runs of
    days in [start, end] of which no accepted payload holds a row."""
    c = F.col
    loaded = PL.payload_days(_payloads(spark, data_dir)).select("feed", "date").distinct()
    feeds = spark.createDataFrame([(f,) for f in FEED_SCHEMAS], "feed string")
    days = feeds.withColumn("date", F.explode(F.sequence(F.lit(start).cast("date"),
                                                         F.lit(end).cast("date"))))
    missing = days.join(loaded, ["feed", "date"], "left_anti")
    # days of one run are as far apart as their numbers, so the difference names the run
    number = F.row_number().over(Window.partitionBy("feed").orderBy("date"))
    runs = missing.withColumn("run", F.date_sub("date", number))
    return (runs.groupBy("feed", "run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("days"))
            .select("feed", "start_date", "end_date", "days"))


REPAIR_TOTALS = {"ga_pageviews": "screenPageViews", "ga_engagement": "eventCount",
                 "ga_users": "totalUsers"}


def mark_reloaded(table: DataFrame) -> DataFrame:
    """Distinct rows with how often each occurs (``_copies``) and whether it is
    of its report row's latest load (``_newest``).

    Rows report the same thing when they agree in everything but the metrics,
    the load metadata and the campaign id. There are as many of them as the day
    was loaded. They are brought together once, by report row, which serves both
    the search for equal rows and the choice of the latest load.
    """
    loose = {"loaded_date", "source_system", "sessionCampaignId"}
    keys = [f.name for f in table.schema.fields
            if f.dataType.typeName() not in ("integer", "float") and f.name not in loose]
    rest = [name for name in table.columns if name not in keys]
    equal = Window.partitionBy(*keys, *rest).orderBy("loaded_date")
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (table.repartition(*keys)
            .withColumns({"_copies": F.count(F.lit(1)).over(whole),
                          "_nth": F.row_number().over(equal)})
            .where("_nth = 1").drop("_nth"))
    latest = F.max("loaded_date").over(Window.partitionBy(*keys))
    return rows.withColumn("_newest", F.col("loaded_date") == latest)


def repair_tables(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Write the raw tables below ``target`` with every report row once, as last
    loaded, and report per day what was dropped. The tables read stay as they are."""
    c = F.col
    parts = []
    for name in RAW_TABLES:
        table = _as_stored(spark, data_dir, name)
        marked = mark_reloaded(table)
        stage = new_run_dir(spark, f"marked_{name}")
        marked.write.parquet(stage)
        marked = spark.read.schema(marked.schema).parquet(stage)
        sinks.overwrite_partitioned(marked.filter("_newest").select(*table.columns),
                                    table_path(target, name), "date")
        newest = c("_newest")
        parts.append(marked.groupBy(F.lit(name).alias("table_name"), "date").agg(
            F.sum("_copies").alias("raw_rows"),
            F.sum(F.when(newest, 0).otherwise(c("_copies"))).alias("superseded_rows"),
            F.sum(F.when(newest, c("_copies") - 1).otherwise(0)).alias("repeated_rows"),
            F.count_if(newest).alias("kept_rows"),
            F.coalesce(F.sum(F.when(newest, c(REPAIR_TOTALS[name]))), F.lit(0)).cast("long")
            .alias("kept_total")))
    return reduce(DataFrame.unionByName, parts)


def repair_reloaded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_tables(spark, data_dir, new_run_dir(spark, "repaired"))
