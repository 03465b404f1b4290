"""Totals of the page report for every combination of the dashboard's filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ["month", "pagetype", "referrer_platform", "sessionsource", "sessionmedium"]
MEASURES = {"pageviews": "bigint", "sessions": "bigint", "engagement_seconds": "double"}


def traffic_cube(stg_pageviews: DataFrame) -> DataFrame:
    """One row per subset of the dimensions and combination of their values.

    ``dimensions`` names the subset; the others are NULL. Rows are added up to
    the finest combinations first, so only those are copied once per subset.
    """
    c = F.col
    finest = (stg_pageviews.withColumn("month", F.trunc("pageview_date", "month"))
              .groupBy(*DIMENSIONS)
              .agg(F.sum("screenpageviews").alias("pageviews"), F.sum("sessions").alias("sessions"),
                   F.sum("userengagementduration").alias("engagement_seconds")))
    totals = [F.coalesce(F.sum(m), F.lit(0)).cast(kind).alias(m) for m, kind in MEASURES.items()]
    named = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS])
    parts = finest.cube(*DIMENSIONS).agg(named.alias("dimensions"), *totals)
    none = [F.lit(None).cast("date" if d == "month" else "string").alias(d) for d in DIMENSIONS]
    total = finest.agg(*totals).select(F.lit("").alias("dimensions"), *none, *MEASURES)
    return (parts.where(c("dimensions") != "").select("dimensions", *DIMENSIONS, *MEASURES)
            .unionByName(total))  # there even without any row
