"""Audit, publish, incremental refresh, dashboard extracts and raw refresh."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sitelens.operators import dashboard as Q
from sitelens.plans import marts, models
from sitelens.plans import reference_sql as R
from tests.conftest import assert_same_rows, compare_with_sql


def test_audit_runs_all_nine_checks(spark, small_dir):
    rows = marts.audit_marts(spark, small_dir).collect()
    assert len(rows) == 9 and all(r.passed == (r.failures == 0) for r in rows)


def test_publish_only_when_all_checks_pass(spark, small_dir, tmp_path):
    root = str(tmp_path / "marts")
    first = {r.table_name: r for r in marts.build_marts(spark, small_dir, root).collect()}
    assert all(r.published for r in first.values())
    assert first["fact_blog_engagement"].row_count == models.blog_fact(spark, small_dir).count()
    live = marts.read_published(spark, root, "fact_event_engagement").count()
    # a build whose blog fact has a NULL page path must not replace anything
    built = {"fact_blog_engagement": models.blog_fact(spark, small_dir)
             .withColumn("pagepath", F.lit(None).cast("string")),
             "fact_event_engagement": models.event_fact(spark, small_dir).limit(3),
             "fact_user_sessions": models.user_fact(spark, small_dir)}
    second = {r.table_name: r for r in marts.publish_marts(spark, built, root).collect()}
    assert not any(r.published for r in second.values())
    assert second["fact_blog_engagement"].checks_failed == 1
    assert marts.read_published(spark, root, "fact_event_engagement").count() == live


def test_incremental_refresh_equals_full_build(spark, odd_dir):
    compare_with_sql(marts.incremental_event_fact_refresh(spark, odd_dir),
                     R.FACT_EVENT_ENGAGEMENT_SQL, odd_dir)


def test_incremental_refresh_rerun_changes_nothing(spark, small_dir, tmp_path):
    raw = marts.read_table(spark, small_dir, "ga_engagement")
    path = str(tmp_path / "fact")
    fact = models.event_fact(spark, small_dir)
    fact.write.partitionBy("event_date").parquet(path)
    new = raw.filter(F.col("loaded_date") >= "2025-03-01")
    marts.refresh_event_dates(spark, raw, new, path)
    marts.refresh_event_dates(spark, raw, new, path)
    back = spark.read.schema(fact.schema).parquet(path).select(*fact.columns)
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in fact.collect()])


def test_dashboard_extracts_agree_with_queries(spark, small_dir, tmp_path):
    out = str(tmp_path / "extracts")
    counts = marts.dashboard_extracts(spark, small_dir, out).collect()
    assert {r.extract for r in counts} == {"page_types", "kpis", "pageviews_timeline",
                                           "pageviews_by_referrer", "visits_by_time_bucket"}
    fact = models.blog_fact(spark, small_dir)
    kpis = spark.read.parquet(f"{out}/kpis")
    for choice in [None, "blog", "home_page"]:
        label = choice or marts.ALL
        got = kpis.filter(F.col("page_type_choice") == label).drop("page_type_choice").collect()
        want = Q.kpis(fact, pagetype=choice).collect()
        if got:
            assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want])
    buckets = spark.read.parquet(f"{out}/visits_by_time_bucket")
    for choice in [None, "blog"]:
        label = choice or marts.ALL
        got = buckets.filter(F.col("page_type_choice") == label).drop("page_type_choice")
        want = Q.visits_by_time_bucket(models.event_fact(spark, small_dir), fact, pagetype=choice)
        assert_same_rows([tuple(r) for r in got.select("eventtimebucket", "unique_first_visits")
                          .collect()], [tuple(r) for r in want.collect()])


@pytest.mark.parametrize("by_day", [True, False])
def test_refresh_makes_appended_days_visible(spark, small_dir, tmp_path, by_day):
    def write(df, table):  # as a loading job does, straight to the raw table
        writer = df.select(*marts.RAW_SCHEMAS[table].fieldNames()).write.mode("append")
        (writer.partitionBy("date") if by_day else writer).parquet(f"{tmp_path}/{table}.parquet")

    for table in marts.RAW_TABLES:
        write(marts.read_table(spark, small_dir, table), table)
    folder = str(tmp_path)
    before = {r.table_name: r for r in marts.refresh_raw_tables(spark, folder).collect()}
    users = before["raw_ga_users"]
    day = marts.read_table(spark, small_dir, "ga_users").filter(F.col("date") == users.last_day)
    write(day.withColumn("date", F.date_add("date", 400)), "ga_users")
    after = {r.table_name: r for r in marts.refresh_raw_tables(spark, folder).collect()}
    assert after["raw_ga_users"].days == users.days + 1
    assert after["raw_ga_users"].rows == users.rows + day.count()
    assert after["raw_ga_pageviews"] == before["raw_ga_pageviews"]


def test_refresh_leaves_tables_of_others_alone(spark, odd_dir):
    name = marts.raw_table_name(odd_dir, "ga_pageviews", "mine_")
    spark.range(3).write.saveAsTable(name)
    with pytest.raises(ValueError, match="exists"):
        marts.refresh_raw_tables(spark, odd_dir, "mine_")
    assert spark.table(name).count() == 3
