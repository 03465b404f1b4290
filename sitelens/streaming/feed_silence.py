"""Report feeds that fall silent, watched while reports arrive.

A feed's history is kept as the spans in which its reports came without a
longer break. A batch adds its own spans and those that now touch become one,
so reports may come in any order and a batch may come twice. The silences are
the gaps between spans. Each batch writes the spans anew and then names them in
one small file, so a batch that breaks off changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.functions.timeparts import hour_start
from sitelens.schemas import REPORT_PAYLOADS
from sitelens.sources import sinks

QUIET_HOURS = 48
SPANS = "feed string, first timestamp_ntz, last timestamp_ntz"  # without a feed: any payload
CURRENT = "_CURRENT"


def _joined(spans: DataFrame, hours: int) -> DataFrame:
    """Spans of a feed that are no further apart than ``hours`` become one."""
    order = Window.partitionBy("feed").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first") <= reached + F.expr(f"INTERVAL {hours} HOURS"), 0).otherwise(1)
    return (spans.withColumn("opens", opens).withColumn("span", F.sum("opens").over(order))
            .groupBy("feed", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .drop("span"))


def read_spans(spark: SparkSession, root: str) -> DataFrame:
    current = sinks.read_text(spark, f"{root}/{CURRENT}")
    if not current:
        return spark.createDataFrame([], SPANS)
    return spark.read.schema(SPANS).parquet(f"{root}/{current.strip()}")


def add_batch(payloads: DataFrame, root: str, hours: int = QUIET_HOURS) -> None:
    """Bring the spans up to date with a batch of payloads."""
    spark, when = payloads.sparkSession, F.col("received_at")
    reports = payloads.where(F.size("rows") > 0)
    spans = (reports.groupBy("feed", hour_start("received_at"))  # few rows before any ordering
             .agg(F.min(when).alias("first"), F.max(when).alias("last")).select("feed", "first", "last"))
    clock = (payloads.agg(F.lit(None).cast("string").alias("feed"), F.max(when).alias("first"),
                          F.max(when).alias("last")).where("last is not null"))
    old = read_spans(spark, root)
    feeds = _joined(old.where("feed is not null").unionByName(spans), hours)
    latest = (old.where("feed is null").unionByName(clock)
              .agg(F.lit(None).cast("string").alias("feed"), F.max("last").alias("first"),
                   F.max("last").alias("last")))
    version = f"v{uuid.uuid4().hex}"
    feeds.unionByName(latest).coalesce(1).write.parquet(f"{root}/{version}")
    sinks.write_text(spark, f"{root}/{CURRENT}", version)


def silences(spans: DataFrame, hours: int = QUIET_HOURS) -> DataFrame:
    """One row per feed and silence of more than ``hours``: when the last report
    before it came, when the alert was due, and what ended it, if anything."""
    quiet = F.expr(f"INTERVAL {hours} HOURS")
    latest = spans.where("feed is null").select(F.col("last").alias("latest"))
    after = F.lead("first").over(Window.partitionBy("feed").orderBy("first"))
    gaps = spans.where("feed is not null").withColumn("resumed_at", after)
    return (gaps.join(F.broadcast(latest))  # one row
            .where(F.col("resumed_at").isNotNull() | (F.col("latest") > F.col("last") + quiet))
            .select("feed", F.col("last").alias("silent_since"),
                    (F.col("last") + quiet).alias("alerted_at"), "resumed_at"))


def watch_feeds(spark: SparkSession, source: str, root: str, max_files: int | None = None,
                hours: int = QUIET_HOURS) -> DataFrame:
    """Take in the payload files that no earlier run has seen; return all silences."""
    reader = spark.readStream.schema(REPORT_PAYLOADS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (reader.parquet(source).select("feed", "received_at", "rows").writeStream
             .foreachBatch(lambda batch, _: add_batch(batch, root, hours))
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return silences(read_spans(spark, root), hours)
