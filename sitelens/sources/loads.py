"""Raw tables into which every report payload loads exactly once.

All tables of a site lie below one root. A load writes its rows to folders of
its own, ``<table>/load=<id>/date=<day>``, together with the payloads it saw,
and then names itself in the small file ``_LOADS``. Readers follow that file,
so a load counts as a whole or not at all: one that breaks off leaves nothing
behind that anyone reads, and when it is repeated it finds its payloads still
waiting. Payloads seen by an earlier load are passed over.

The daily page rollup is kept as a table beside them. ``_ROLLED`` names the
loads it covers, so a run that broke off before the rollup is made up for by
the next. Loads of similar size are merged, so their number stays small.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.operators import rollup, staging
from sitelens.schemas import FEED_SCHEMAS, FEED_TABLES
from sitelens.sources import payloads as PL
from sitelens.sources import sinks

LOADS, ROLLED = "_LOADS", "_ROLLED"
LOG = "payload_log"
LOG_SCHEMA = "payload_id bigint, feed string, date date, rows bigint, load string"
MERGE = 8  # loads of one level that are merged into one of the next


def _named(spark: SparkSession, root: str, mark: str) -> list[str]:
    return (sinks.read_text(spark, f"{root}/{mark}") or "").split()


def _read(spark: SparkSession, root: str, table: str, schema, loads: list[str]) -> DataFrame:
    if not loads:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", f"{root}/{table}")
            .parquet(*[f"{root}/{table}/load={load}" for load in loads]))


def read_raw(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """The raw table of a feed: the rows of all finished loads."""
    schema = FEED_SCHEMAS[feed]
    return _read(spark, root, FEED_TABLES[feed], schema, _named(spark, root, LOADS)) \
        .select(*schema.fieldNames())


def payload_log(spark: SparkSession, root: str, load: str | None = None) -> DataFrame:
    """Rows per payload and report date of all loads, or of one. A payload that
    was not accepted has one entry without a date and with 0 rows."""
    loads = [name for name in _named(spark, root, LOADS) if load in (None, name)]
    return _read(spark, root, LOG, LOG_SCHEMA, loads)


def load_payloads(spark: SparkSession, payloads: DataFrame, root: str) -> str | None:
    """Check, type and append the payloads that no earlier load has seen.

    Returns the load's name, or None when nothing was waiting. Payloads of all
    feeds are parsed in one pass; the three raw tables are written from that.
    """
    seen = payload_log(spark, root).select("payload_id").distinct()
    waiting = payloads.join(seen, "payload_id", "left_anti")
    load = f"0-{uuid.uuid4().hex}"
    stage = f"{root}/_staged/{load}"
    typed = PL.typed_payloads(waiting)
    typed.write.partitionBy("feed").parquet(stage)
    typed = spark.read.schema(typed.schema).parquet(stage)
    if typed.isEmpty():
        sinks.remove_own_folder(spark, stage)
        return None
    day = F.coalesce(*[F.col(feed)["date"] for feed in FEED_TABLES])
    log = typed.groupBy("payload_id", "feed", day.alias("date")).agg(F.count(day).alias("rows"))
    log.write.parquet(f"{root}/{LOG}/load={load}")
    for feed, table in FEED_TABLES.items():
        rows = typed.where(F.col("feed") == feed).where(F.col(feed).isNotNull())
        sinks.overwrite_partitioned(rows.select(f"{feed}.*"), f"{root}/{table}/load={load}", "date")
    sinks.write_text(spark, f"{root}/{LOADS}", "\n".join([*_named(spark, root, LOADS), load]))
    sinks.remove_own_folder(spark, stage)
    return load


def read_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily page rollup."""
    empty = rollup.page_daily_rollup(staging.stage_pageviews(read_raw(spark, root, "pages").limit(0)),
                                     staging.stage_engagement(spark.createDataFrame(
                                         [], FEED_SCHEMAS["engagement"])))
    if not _named(spark, root, ROLLED):
        return empty.limit(0)
    return sinks.read_partitioned(spark, f"{root}/page_daily_rollup", empty.schema, empty.columns)


def refresh_rollup(spark: SparkSession, root: str) -> None:
    """Recompute the rollup for the report dates of loads that it does not cover yet.

    Only the raw rows of those dates are read and only their partitions are
    replaced, so repeating it changes nothing.
    """
    loads = _named(spark, root, LOADS)
    new = set(loads) - set(_named(spark, root, ROLLED))
    if not new:
        return
    dates = (_read(spark, root, LOG, LOG_SCHEMA, sorted(new))
             .where(F.col("feed") != "users").where("date is not null").select("date").distinct())

    def touched(feed: str) -> DataFrame:
        return read_raw(spark, root, feed).join(dates, "date", "left_semi")

    sinks.replace_partitions(
        rollup.page_daily_rollup(staging.stage_pageviews(touched("pages")),
                                 staging.stage_engagement(touched("engagement"))),
        f"{root}/page_daily_rollup", ["pageview_date"])
    sinks.write_text(spark, f"{root}/{ROLLED}", "\n".join(loads))


def merge_loads(spark: SparkSession, root: str, fan: int = MERGE) -> None:
    """Merge loads once ``fan`` of one level have gathered.

    A merged load is of the next level, so each row is rewritten only as often
    as there are levels. The folders merged stay, though nothing reads them.
    """
    loads, rolled = _named(spark, root, LOADS), set(_named(spark, root, ROLLED))
    groups: dict[tuple[int, bool], list[str]] = {}
    for load in loads:
        groups.setdefault((int(load.split("-")[0]), load in rolled), []).append(load)
    for (level, done), group in sorted(groups.items()):
        if len(group) < fan:
            continue
        merged = f"{level + 1}-{uuid.uuid4().hex}"
        log = _read(spark, root, LOG, LOG_SCHEMA, group).drop("load")
        log.write.parquet(f"{root}/{LOG}/load={merged}")
        for feed, table in FEED_TABLES.items():
            rows = _read(spark, root, table, FEED_SCHEMAS[feed], group)
            sinks.overwrite_partitioned(rows.select(*FEED_SCHEMAS[feed].fieldNames()),
                                        f"{root}/{table}/load={merged}", "date")
        if done:  # first, so that the merged load is never taken for a new one
            sinks.write_text(spark, f"{root}/{ROLLED}", "\n".join([*sorted(rolled), merged]))
        left = [load for load in loads if load not in group]
        sinks.write_text(spark, f"{root}/{LOADS}", "\n".join([*left, merged]))
        return merge_loads(spark, root, fan)
