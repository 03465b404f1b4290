"""Visits rebuilt by inactivity: a user's hits belong together until more than
``gap`` passes without one.

Time is cut into slots as long as the gap, so all hits of a user in one slot
belong to the same window whatever their order. Hits are first reduced to one
row per user, slot and session; only slots are then put in order, at most 48 a
day for each user with the usual half hour. A crawler with a large share of all
hits therefore never lands in one task. The reduced rows also add up: rows made
from different batches of hits give the windows of all of them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 30 * 60


def micros(ts):
    """Microseconds since the epoch of a wall-clock (time-zone-free) timestamp."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts)


def slot_start(ts, seconds: int):
    """Microseconds since the epoch at which the timestamp's slot begins."""
    return micros(ts) - F.pmod(micros(ts), F.lit(seconds * 1_000_000))


def activity_slots(hits: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Hits reduced to one row per user, slot and session, with its day.

    ``hits`` must hold each hit once.
    """
    c = F.col
    return (hits.groupBy(F.to_date("ts").alias("day"), "user_id",
                         slot_start(c("ts"), gap_seconds).alias("slot"), "session_id")
            .agg(F.min("ts").alias("first_hit"), F.max("ts").alias("last_hit"),
                 F.count(F.lit(1)).alias("hits"),
                 F.count_if(c("eventName") == "page_view").alias("page_views")))


def stitched_windows(slots: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per inactivity window, from the rows of :func:`activity_slots`:
    user, first and last hit, hits, page views and distinct session ids.

    A slot may have any number of rows for the same session.
    """
    c = F.col
    in_order = Window.partitionBy("user_id").orderBy("slot")
    previous = F.lag("last_hit").over(in_order)
    pause = micros(c("first_hit")) - micros(c("previous"))
    starts = (slots.groupBy("user_id", "slot")
              .agg(F.min("first_hit").alias("first_hit"), F.max("last_hit").alias("last_hit"))
              .withColumn("previous", previous)
              .withColumn("opens", F.when(c("previous").isNull() | (pause > gap_seconds * 1_000_000),
                                          c("first_hit")))
              .select(c("user_id").alias("_user"), c("slot").alias("_slot"),
                      F.max("opens").over(in_order).alias("window_start")))
    return (slots.join(starts, c("user_id").eqNullSafe(c("_user")) & (c("slot") == c("_slot")))
            .groupBy("user_id", "window_start").agg(
                F.max("last_hit").alias("last_hit"),
                F.sum("hits").alias("hits"),
                F.sum("page_views").alias("page_views"),
                F.count_distinct("session_id").alias("session_ids")))


def session_windows(hits: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per inactivity window of ``hits``, which must hold each hit once."""
    return stitched_windows(activity_slots(hits, gap_seconds), gap_seconds)
