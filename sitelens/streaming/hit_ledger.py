"""Streaming hits: a de-duplicated hit ledger and tables kept current from it.

Hits arrive as files, in arrival order, and are read with Structured Streaming.
Each micro-batch goes through :func:`process_hit_batch` (``foreachBatch``):

1. hits are sorted into ranges of day and ``hit_id``, together with the ids that
   the ledger holds for those days. Copies of a hit share its time, so they meet
   in one range, where the first arrival is kept and known hits are dropped;
2. as each range holds few days, it is written as it lies to the ledger
   partitions ``(day, batch_id)``: whole hits are shuffled and written once.
   Dynamic partition overwrite makes a replayed batch rewrite exactly what it
   wrote before;
3. for each derived table the new hits are read back from the ledger, reduced to
   partial counts and written to partitions ``(day, batch_id)`` of their own;
4. daily, hourly and sliding tables are brought up to date for the touched days
   by adding up partial counts, so no earlier hit is read again. Inactivity
   windows can reach over any number of days and are put together from the
   partial counts when they are read.

Late hits count however late they are: nothing is dropped by a watermark, and
the stream's checkpoint plus idempotent writes make stops, restarts and
replays neither lose nor repeat a hit.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.functions.timeparts import hour_start
from sitelens.operators import hits as H
from sitelens.operators.sessions import activity_slots, slot_start, stitched_windows
from sitelens.schemas import HITS
from sitelens.session import path_exists
from sitelens.sources import sinks

LEDGER_SCHEMA = T.StructType(HITS.fields + [T.StructField("day", T.DateType()),
                                            T.StructField("batch_id", T.LongType())])
OUTPUTS = ("daily", "hourly", "sliding", "windows")
BATCH_BYTES = 64 * 1024 ** 3  # most hit files, by size, that one batch takes in


class HitStreamTables:
    """Where one hit stream keeps its ledger, derived tables and progress."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.ledger = f"{self.root}/hits"
        self.daily = f"{self.root}/daily_traffic"
        self.hourly = f"{self.root}/hourly_page_views"
        self.sliding = f"{self.root}/active_users_sliding"
        self.partials = f"{self.root}/partial_counts"
        self.checkpoint = f"{self.root}/_checkpoint"


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def _days(df: DataFrame, column: str) -> list[date]:
    """The distinct days of a batch: a short list, used as a literal partition
    filter so only those ledger partitions are read."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def _copies_differ_in_day(batch: DataFrame) -> bool:
    """Whether any hit of the batch has copies of different days, or some without one."""
    day = F.coalesce(F.unix_date(F.to_date("ts")), F.lit(-2 ** 31))
    spans = batch.groupBy("hit_id").agg(F.min(day).alias("first"), F.max(day).alias("last"))
    return not spans.filter(F.col("first") != F.col("last")).isEmpty()


def new_hits(spark: SparkSession, batch: DataFrame, batch_id: int,
             tables: HitStreamTables) -> tuple[DataFrame, list[date]]:
    """Append the batch's unseen hits to the ledger; return them and their days."""
    c = F.col
    if _copies_differ_in_day(batch):
        batch = H.unique_hits(batch, H.HIT_COLUMNS)
    rows = batch.select(*H.HIT_COLUMNS, F.to_date("ts").alias("day"), F.lit(False).alias("seen"))
    if path_exists(spark, tables.ledger):
        seen = (_ledger(spark, tables.ledger)
                .filter(c("day").isin(_days(rows, "day")) & (c("batch_id") != batch_id))
                .select("day", "hit_id", F.lit(True).alias("seen")))
        rows = rows.unionByName(seen, allowMissingColumns=True)
    fresh = (rows.repartitionByRange("day", "hit_id").groupBy("day", "hit_id")
             .agg(H.first_arrival(H.HIT_COLUMNS).alias("_h"), F.bool_or("seen").alias("seen"))
             .filter(~c("seen"))
             .select("hit_id", *[c("_h")[name].alias(name) for name in H.HIT_COLUMNS[1:]],
                     "day", F.lit(batch_id).cast("long").alias("batch_id")))
    sinks.replace_partitions(fresh, tables.ledger, ["day", "batch_id"], clustered=True)
    written = _ledger(spark, tables.ledger).filter(c("batch_id") == batch_id)
    return written, _days(written, "day")


def page_hours(hits: DataFrame) -> DataFrame:
    """Page views per event-time hour, page and session."""
    return (hits.filter(H.is_page_view(F.col("eventName")))
            .groupBy(F.to_date("ts").alias("day"), hour_start("ts").alias("window_start"),
                     "pagePath", "session_id")
            .agg(F.count(F.lit(1)).alias("page_views")))


def hourly_page_views(rows: DataFrame) -> DataFrame:
    """Page views and distinct sessions per hour and page, from :func:`page_hours`."""
    return (rows.groupBy("day", "window_start", "pagePath")
            .agg(F.sum("page_views").alias("page_views"),
                 F.count_distinct("session_id").alias("sessions"))
            .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR")))


SLIDE_MINUTES = 5
WINDOW_MINUTES = 15


def user_slides(hits: DataFrame) -> DataFrame:
    """Hits per user and stretch of ``SLIDE_MINUTES``."""
    return (hits.groupBy(F.to_date("ts").alias("day"), "user_id",
                         slot_start(F.col("ts"), SLIDE_MINUTES * 60).alias("slide"))
            .agg(F.count(F.lit(1)).alias("hits")))


def sliding_active_users(rows: DataFrame) -> DataFrame:
    """Distinct users and hits per sliding window, from :func:`user_slides`.

    A window [start, start + ``WINDOW_MINUTES``) begins at every multiple of
    ``SLIDE_MINUTES`` after midnight and adds up the stretches it covers.
    """
    c = F.col
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    starts = F.array(*[F.timestamp_add("MINUTE", F.lit(-minutes),
                                       F.timestamp_add("MICROSECOND", c("slide"), epoch))
                       for minutes in range(0, WINDOW_MINUTES, SLIDE_MINUTES)])
    return (rows.select("user_id", "hits", F.explode(starts).alias("window_start"))
            .groupBy("window_start")
            .agg(F.count_distinct("user_id").alias("active_users"), F.sum("hits").alias("hits"))
            .withColumn("window_end",
                        c("window_start") + F.expr(f"INTERVAL {WINDOW_MINUTES} MINUTES"))
            .withColumn("day", F.to_date("window_start")))


PARTIALS = {"daily": H.session_days, "hourly": page_hours, "sliding": user_slides,
            "windows": activity_slots}


def _add_partials(fresh: DataFrame, batch_id: int, output: str,
                  tables: HitStreamTables) -> DataFrame:
    """Write the partial counts of a batch's new hits; return those of all batches."""
    rows = PARTIALS[output](fresh).withColumn("batch_id", F.lit(batch_id).cast("long"))
    path = f"{tables.partials}/{output}"
    sinks.replace_partitions(rows, path, ["day", "batch_id"])
    return fresh.sparkSession.read.schema(rows.schema).parquet(path)


def _update(output: str, rows: DataFrame, days: list[date], tables: HitStreamTables) -> None:
    """Replace the touched days of a derived table by the sums of their partial counts."""
    day = F.col("day")
    if output == "daily":
        sinks.replace_partitions(H.day_totals(rows.filter(day.isin(days))), tables.daily, ["date"])
    elif output == "hourly":
        sinks.replace_partitions(hourly_page_views(rows.filter(day.isin(days))), tables.hourly,
                                 ["day"])
    elif output == "sliding":
        # A hit just after midnight also lies in windows that start the day before.
        starts = {d - timedelta(days=back) for d in days for back in (0, 1)}
        needed = starts | {d + timedelta(days=1) for d in starts}
        windows = sliding_active_users(rows.filter(day.isin(sorted(needed))))
        sinks.replace_partitions(windows.filter(day.isin(sorted(starts))), tables.sliding, ["day"])


def process_hit_batch(batch: DataFrame, batch_id: int, tables: HitStreamTables,
                      outputs=OUTPUTS) -> None:
    spark = batch.sparkSession
    fresh, days = new_hits(spark, batch, batch_id, tables)
    if days:
        for output in outputs:
            _update(output, _add_partials(fresh, batch_id, output, tables), days, tables)


def run_hit_stream(spark: SparkSession, source: str, tables: HitStreamTables,
                   outputs=OUTPUTS, max_files_per_trigger: int | None = None) -> None:
    """Consume every hit file available at ``source`` and stop.

    Progress is kept in the checkpoint folder, so a later run picks up only
    files that arrived since. A backlog is taken in batches of
    ``max_files_per_trigger`` files or, without it, of ``BATCH_BYTES``.
    """
    reader = spark.readStream.schema(HITS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    query = (reader.parquet(source).writeStream
             .queryName(f"hits_{uuid.uuid4().hex[:8]}")
             .foreachBatch(lambda df, bid: process_hit_batch(df, bid, tables, outputs))
             .option("checkpointLocation", tables.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_ledger(spark: SparkSession, tables: HitStreamTables) -> DataFrame:
    return _ledger(spark, tables.ledger).select(*H.HIT_COLUMNS)


def read_daily(spark: SparkSession, tables: HitStreamTables) -> DataFrame:
    return spark.read.parquet(tables.daily).select(
        "date", "hits", "pageviews", "sessions", "users", "new_users", "engaged_sessions",
        "engagement_rate")


def read_hourly(spark: SparkSession, tables: HitStreamTables) -> DataFrame:
    return spark.read.parquet(tables.hourly).select(
        "window_start", "window_end", "pagePath", "page_views", "sessions")


def read_sliding(spark: SparkSession, tables: HitStreamTables) -> DataFrame:
    return spark.read.parquet(tables.sliding).select(
        "window_start", "window_end", "active_users", "hits")


def read_windows(spark: SparkSession, tables: HitStreamTables) -> DataFrame:
    return stitched_windows(spark.read.parquet(f"{tables.partials}/windows")).select(
        "user_id", "window_start", "last_hit", "hits", "page_views", "session_ids")
