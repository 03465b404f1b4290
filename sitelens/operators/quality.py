"""Data-quality assertions on the fact tables.

Each table's assertions run as one aggregation (a partial count per task, then
one row), turned into one output row per assertion. Failures of
``not_null`` are NULL rows; failures of ``accepted_values`` are non-NULL rows
outside the list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens import config as C

# The assertions declared on the three facts: (column, check, accepted values).
MART_CHECKS: dict[str, list[tuple[str, str, tuple[str, ...] | None]]] = {
    "fact_blog_engagement": [
        ("pageview_date", "not_null", None),
        ("pagepath", "not_null", None),
        ("total_pageviews", "not_null", None),
        ("pagetype", "accepted_values", C.PAGE_TYPES),
    ],
    "fact_event_engagement": [
        ("event_date", "not_null", None),
        ("event_hour", "not_null", None),
        ("eventtype", "accepted_values", C.EVENT_TYPES),
    ],
    "fact_user_sessions": [
        ("session_date", "not_null", None),
        ("user_recency_segment", "accepted_values", C.RECENCY_SEGMENTS),
    ],
}


def failing(column: str, check: str, values: tuple[str, ...] | None) -> Column:
    col = F.col(column)
    if check == "not_null":
        return col.isNull()
    if check == "accepted_values":
        return col.isNotNull() & ~col.isin(*values)
    raise ValueError(check)


def audit_table(df: DataFrame, table_name: str,
                checks: list[tuple[str, str, tuple[str, ...] | None]]) -> DataFrame:
    """One row per assertion: table, column, check, failures, passed, and the
    table's row count."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(failing(c, k, v)).alias(f"_f{i}")
                      for i, (c, k, v) in enumerate(checks)])
    rows = F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.lit(k).alias("check_name"), F.col(f"_f{i}").alias("failures"),
                 F.col("_rows").alias("row_count"))
        for i, (c, k, _) in enumerate(checks)])
    return counts.select(F.inline(rows)).withColumn("passed", F.col("failures") == 0)


def audit(facts: dict[str, DataFrame], checks=MART_CHECKS) -> DataFrame:
    """All assertions over the given fact tables."""
    parts = [audit_table(facts[name], name, checks[name]) for name in checks if name in facts]
    return reduce(DataFrame.unionByName, parts)
