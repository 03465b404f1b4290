"""Ordered steps within a key (a session, a user) without one task per key.

A window ordered by time over a whole key puts all of that key's rows in one
task, and one crawler can own a large share of all hits. Here the ordered work
runs per (key, time bucket), and each bucket's first row gets its predecessor
from a one-row-per-bucket summary whose own window over the key holds one row
per active bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.timeparts import hour_start


def hour_bucket(ts: str) -> Column:
    return hour_start(ts)


def with_previous(df: DataFrame, key: str, order: list[str], values: list[str],
                  bucket: Column) -> DataFrame:
    """Add ``prev_<v>`` for each value column: the value on the previous row of
    the same ``key`` in ``order`` (NULL on the key's first row), and
    ``has_prev``. ``bucket`` must not decrease along ``order``."""
    c = F.col
    b = df.withColumn("_b", bucket)
    in_bucket = Window.partitionBy(key, "_b").orderBy(*order)
    row = F.struct(*[c(v).alias(v) for v in values], F.lit(True).alias("_any"))
    b = b.withColumn("_row", row).withColumn("_lag", F.lag("_row").over(in_bucket))
    last = (b.groupBy(key, "_b").agg(F.max_by("_row", F.struct(*order)).alias("_last"))
            .withColumn("_before", F.lag("_last").over(Window.partitionBy(key).orderBy("_b"))))
    b = b.join(last.select(key, "_b", "_before"), [key, "_b"])
    prev = F.coalesce(c("_lag"), c("_before"))
    b = b.withColumn("_prev", prev)
    out = b.select(*df.columns, *[c("_prev")[v].alias(f"prev_{v}") for v in values],
                   c("_prev")["_any"].isNotNull().alias("has_prev"))
    return out
