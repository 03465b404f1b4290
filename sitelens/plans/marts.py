"""Nightly build jobs: audit and publish the facts, refresh them incrementally,
precompute the dashboard extracts, and make newly appended raw days visible.

Tables are written below the shared folder (``spark.checkpoint.dir``):
``<shared>/sitelens/marts`` holds published fact versions and a ``_CURRENT``
pointer naming the live one, so one small atomic write swaps all three facts.
"""

from __future__ import annotations

import uuid
import zlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, types as T
from pyspark.sql import functions as F

from sitelens import config as C
from sitelens.operators import dashboard as Q
from sitelens.operators import facts, quality, rollup, staging
from sitelens.plans.ingest import RAW_TABLES
from sitelens.plans.models import blog_fact, event_fact, user_fact
from sitelens.schemas import RAW_SCHEMAS
from sitelens.session import new_run_dir, path_exists, shared_dir
from sitelens.sources import loads, sinks
from sitelens.sources.tables import read_table, table_path

FACT_DATES = {"fact_blog_engagement": "pageview_date", "fact_event_engagement": "event_date",
              "fact_user_sessions": "session_date"}


def _facts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"fact_blog_engagement": blog_fact(spark, data_dir),
            "fact_event_engagement": event_fact(spark, data_dir),
            "fact_user_sessions": user_fact(spark, data_dir)}


def audit_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine assertions on the three facts, built from the raw tables."""
    return quality.audit(_facts(spark, data_dir)).drop("row_count")


def mart_root(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/sitelens/marts"


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The live version of a published fact, or None before the first publish."""
    current = sinks.read_text(spark, f"{root}/_CURRENT")
    if not current:
        return None
    return spark.read.parquet(f"{root}/{current.strip()}/{table}")


def publish_marts(spark: SparkSession, built: dict[str, DataFrame], root: str) -> DataFrame:
    """Write-audit-publish.

    The facts are written to a new version folder that no reader looks at, the
    assertions run on what was written, and only if all pass does the
    ``_CURRENT`` pointer move to the new version. Otherwise the previous version
    stays live. Returns one row per fact: rows built, failed checks, published.
    """
    version = f"v{uuid.uuid4().hex}"
    staged = {}
    for name, df in built.items():
        path = f"{root}/{version}/{name}"
        sinks.overwrite_partitioned(df, path, FACT_DATES[name])
        staged[name] = sinks.read_partitioned(spark, path, df.schema, df.columns)
    results = quality.audit(staged).collect()
    ok = all(r.passed for r in results)
    if ok:
        sinks.write_text(spark, f"{root}/_CURRENT", version)
    summary = {}
    for r in results:
        rows, failed = summary.get(r.table_name, (r.row_count, 0))
        summary[r.table_name] = (rows, failed + (0 if r.passed else 1))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("row_count", T.LongType()),
                           T.StructField("checks_failed", T.IntegerType()),
                           T.StructField("published", T.BooleanType())])
    return spark.createDataFrame(
        [(name, rows, failed, ok) for name, (rows, failed) in summary.items()], schema)


def build_marts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the three facts from all raw rows, audit them and publish them
    together only when every assertion passes."""
    return publish_marts(spark, _facts(spark, data_dir), root or mart_root(spark))


def site_refresh(spark: SparkSession, payloads: DataFrame, tables: str, root: str,
                 start: str = C.HITS_START, end: str = C.HITS_END) -> DataFrame:
    """The whole night's chain: load the payloads that are new into the raw tables
    below ``tables``, build the facts from all loaded rows, audit, publish below
    ``root``, and read the headline numbers per page type from the published fact.

    A payload seen on an earlier night loads no second time. Returns no row when
    this build was not published.
    """
    loads.load_payloads(spark, payloads, tables)
    loads.merge_loads(spark, tables)
    pages = staging.stage_pageviews(loads.read_raw(spark, tables, "pages"))
    events = staging.stage_engagement(loads.read_raw(spark, tables, "engagement"))
    users = staging.stage_users(loads.read_raw(spark, tables, "users"))
    built = {"fact_blog_engagement": rollup.fact_blog_engagement(
                 rollup.page_daily_rollup(pages, events), C.DEFAULT_SITE.pageview_cap),
             "fact_event_engagement": facts.fact_event_engagement(events),
             "fact_user_sessions": facts.fact_user_sessions(users, pages)}
    published = publish_marts(spark, built, root).filter("published").count() > 0
    fact = read_published(spark, root, "fact_blog_engagement") if published else None
    if fact is None:
        fact = built["fact_blog_engagement"]
    total = Q.kpis(fact, start, end).select(F.lit(ALL).alias("pagetype"), "*")
    per_type = Q.kpis_by_type(fact, start, end)
    return total.unionByName(per_type).filter(F.lit(published))


def nightly_site_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_refresh(spark, read_table(spark, data_dir, "report_payloads"),
                        new_run_dir(spark, "night_raw"), new_run_dir(spark, "night_marts"))


def refresh_event_dates(spark: SparkSession, raw_engagement: DataFrame, new_rows: DataFrame,
                        fact_path: str) -> None:
    """Recompute the hourly event fact for the event dates that new raw rows
    touch, from all raw rows of those dates, and replace only those date
    partitions. Rerunning with the same input leaves the table unchanged.

    The touched dates are a short list; the semi join lets adaptive execution
    broadcast it and prune the raw scan to those days.
    """
    touched = new_rows.select("date").distinct()
    affected = raw_engagement.join(touched, "date", "left_semi")
    fresh = facts.fact_event_engagement(staging.stage_engagement(affected))
    sinks.replace_partitions(fresh, fact_path, ["event_date"])


def incremental_event_fact_refresh(spark: SparkSession, data_dir: str,
                                   cutoff: str = "2025-03-01") -> DataFrame:
    """Build the event fact from rows loaded before ``cutoff``, then merge in
    the dates touched by rows loaded from ``cutoff`` on."""
    raw = read_table(spark, data_dir, "ga_engagement")
    loaded_before = F.col("loaded_date") < F.lit(cutoff).cast("date")
    path = new_run_dir(spark, "fact_event_engagement_incremental")
    initial = facts.fact_event_engagement(staging.stage_engagement(raw.filter(loaded_before)))
    schema, columns = initial.schema, initial.columns
    sinks.overwrite_partitioned(initial, path, "event_date")
    refresh_event_dates(spark, raw, raw.filter(~loaded_before), path)
    return sinks.read_partitioned(spark, path, schema, columns)


# ------------------------------------------------------------ dashboard extracts

ALL = C.DASHBOARD_ALL_TYPES


def dashboard_result_sets(fact_blog: DataFrame, fact_event: DataFrame,
                          start: str = C.DEFAULT_START,
                          end: str = C.DEFAULT_END) -> dict[str, DataFrame]:
    """Every dashboard result set for every page-type choice at once.

    Instead of one query per page type, the page type is a grouping key and a
    rollup adds the 'All Page Types' rows, so each result set is one job
    whatever the number of page types.
    """
    c = F.col
    in_range = Q.filter_date_range(fact_blog, "pageview_date", start, end)
    label = F.when(F.grouping("pagetype") == 1, F.lit(ALL)).otherwise(c("pagetype"))

    kpis = in_range.rollup("pagetype").agg(
        F.coalesce(F.sum("total_pageviews"), F.lit(0)).cast("long").alias("total_pageviews"),
        F.coalesce(F.sum("total_engaged_sessions"), F.lit(0)).cast("long")
        .alias("total_engaged_sessions"),
        F.coalesce(F.avg("avg_engagement_duration"), F.lit(0.0)).alias("avg_engagement_duration"),
        F.avg("bounce_rate").alias("avg_bounce_rate"),
        label.alias("page_type_choice"),
    ).drop("pagetype")

    timeline = Q.rolling_avg(Q.pageviews_timeline(fact_blog, start, end, None))

    referrers = (in_range.rollup("referrer_platform", "pagetype")
                 .agg(F.sum("total_pageviews").cast("long").alias("total_pageviews"),
                      F.grouping("referrer_platform").alias("_gr"), label.alias("page_type_choice"))
                 .filter(c("_gr") == 0).drop("_gr", "pagetype"))

    events = Q.filter_date_range(fact_event, "event_date", start, end)
    typed_paths = fact_blog.select("pagepath", "pagetype").distinct()
    visit = F.count_distinct("session_channel", "event_date", "pagepath").alias("unique_first_visits")
    by_type = (events.join(typed_paths, "pagepath")
               .groupBy(c("pagetype").alias("page_type_choice"), "eventtimebucket").agg(visit))
    all_types = (events.join(fact_blog.select("pagepath").distinct(), "pagepath", "left_semi")
                 .groupBy("eventtimebucket").agg(visit)
                 .withColumn("page_type_choice", F.lit(ALL)))
    buckets = by_type.unionByName(all_types)

    return {"page_types": Q.page_types(fact_blog), "kpis": kpis, "pageviews_timeline": timeline,
            "pageviews_by_referrer": referrers, "visits_by_time_bucket": buckets}


def dashboard_extracts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       start: str = C.DEFAULT_START, end: str = C.DEFAULT_END) -> DataFrame:
    """Write every dashboard result set where the dashboard reads them, and
    return how many rows each extract holds per page-type choice.

    The two facts are written once first, so the five extracts read stored
    tables instead of recomputing the rollup five times.
    """
    out = out_dir or new_run_dir(spark, "dashboard_extracts")
    stored = {}
    for name, df in (("fact_blog_engagement", blog_fact(spark, data_dir)),
                     ("fact_event_engagement", event_fact(spark, data_dir))):
        sinks.overwrite_partitioned(df, f"{out}/_facts/{name}", FACT_DATES[name])
        stored[name] = sinks.read_partitioned(spark, f"{out}/_facts/{name}", df.schema, df.columns)
    sets = dashboard_result_sets(stored["fact_blog_engagement"],
                                 stored["fact_event_engagement"], start, end)
    counts = []
    for name, df in sets.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        back = spark.read.parquet(f"{out}/{name}")
        choice = (F.col("page_type_choice") if "page_type_choice" in back.columns
                  else F.lit(None).cast("string"))
        counts.append(back.groupBy(choice.alias("page_type_choice"))
                      .agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("extract"), "page_type_choice", "rows"))
    return reduce(DataFrame.unionByName, counts)


# ------------------------------------------------------------ raw table refresh

def register_raw_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                       partition_col: str = "date") -> None:
    """Register a raw table's own folder as an external catalog table.

    The folder may hold plain files or one folder per day. A table that is
    there already stays as it is; one of that name over another folder belongs
    to someone else, so it is an error.
    """
    if spark.catalog.tableExists(name):
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'")
        location = rows.first()["data_type"]
        if location.split(":", 1)[-1].lstrip("/") != path.split(":", 1)[-1].lstrip("/"):
            raise ValueError(f"table {name} exists and lies in {location}, not in {path}")
        return
    by_day = path_exists(spark, f"{path}/{partition_col}=*")
    fields = [f for f in schema.fields if not by_day or f.name != partition_col]
    fields += [schema[partition_col]] if by_day else []
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    layout = f"PARTITIONED BY (`{partition_col}`)" if by_day else ""
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet {layout} LOCATION '{path}'")


def refresh_tables(spark: SparkSession, names: list[str]) -> None:
    """Make what another job appended visible: register new day folders in the
    catalog, then drop cached file listings. A refresh alone would miss folders
    the catalog has never seen."""
    for name in names:
        if any(column.isPartition for column in spark.catalog.listColumns(name)):
            spark.catalog.recoverPartitions(name)
        spark.catalog.refreshTable(name)


def visible_days(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """Days and rows that readers of each table see; ``names`` maps labels to tables."""
    parts = [spark.table(n).agg(F.lit(label).alias("table_name"),
                                F.count_distinct("date").alias("days"),
                                F.count(F.lit(1)).alias("rows"),
                                F.min("date").alias("first_day"), F.max("date").alias("last_day"))
             for label, n in names.items()]
    return reduce(DataFrame.unionByName, parts)


def raw_table_name(data_dir: str, table: str, prefix: str = "raw_") -> str:
    """Catalog name of a folder's raw table; every data folder has its own."""
    return f"{prefix}{table}_{zlib.crc32(data_dir.rstrip('/').encode()):08x}"


def refresh_raw_tables(spark: SparkSession, data_dir: str, prefix: str = "raw_") -> DataFrame:
    """Make every day of the raw tables visible and report what readers see.

    The catalog tables lie over the folders that the loading jobs write to, so
    nothing is copied and days that were appended since the last run count.
    """
    names = {}
    for table in RAW_TABLES:
        name = raw_table_name(data_dir, table, prefix)
        register_raw_table(spark, name, table_path(data_dir, table), RAW_SCHEMAS[table])
        names[f"{prefix}{table}"] = name
    refresh_tables(spark, list(names.values()))
    return visible_days(spark, names)
