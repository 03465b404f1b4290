"""Streaming load of report payloads into the three raw tables.

Payload files are read with Structured Streaming; each batch is one load of
:mod:`sitelens.sources.loads`, checked and typed exactly as the batch loads do
(no load window, so late payloads load too). The checkpoint makes a restart
resume after the last finished batch, and a replayed batch finds its payloads
already loaded, so none loads twice and none is skipped. Batches are merged as
they gather, so the number of folders stays small.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.schemas import REPORT_PAYLOADS
from sitelens.sources import loads

BATCH_BYTES = 16 * 1024 ** 3  # most payload files, by size, that one batch takes in


def load_batch(batch: DataFrame, root: str) -> None:
    loads.load_payloads(batch.sparkSession, batch, root)
    loads.merge_loads(batch.sparkSession, root)


def run_report_stream(spark: SparkSession, source: str, root: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Load every payload file below ``source`` that no earlier run has taken in."""
    reader = spark.readStream.schema(REPORT_PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    query = (reader.parquet(source).writeStream
             .queryName(f"reports_{uuid.uuid4().hex[:8]}")
             .foreachBatch(lambda batch, _: load_batch(batch, root))
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def loaded_summary(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows written and distinct accepted payloads per feed and report date."""
    return (loads.payload_log(spark, root).where("rows > 0").groupBy("feed", "date")
            .agg(F.sum("rows").alias("rows_loaded"),
                 F.count_distinct("payload_id").alias("payloads")))
