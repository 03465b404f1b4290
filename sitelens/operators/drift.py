"""Drift of loaded metrics: weeks whose values do not look like those before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEKS = 4            # calendar weeks of the baseline
LEAST = 0.1          # no smaller distance is drift, however many rows there are
CONFIDENCE = 1.95    # times the spread that chance alone gives two samples


def metric_drift(table: DataFrame, table_name: str, weeks: int = WEEKS) -> DataFrame:
    """Per INT or FLOAT column and week, the greatest difference between the
    distribution of the week's values and that of the ``weeks`` before.

    NULL counts as a value below all numbers and NaN as one above them. Equal
    values are counted together first. The running totals over ordered values
    are taken in ranges of values and then within them, so that no task has to
    put all values of a week in order.
    """
    c = F.col
    columns = [f.name for f in table.schema.fields if f.dataType.typeName() in ("integer", "float")]
    week = F.date_sub("date", F.weekday("date")).alias("week")
    long = (table.select(week, *[c(name).cast("double").alias(name) for name in columns])
            .unpivot(["week"], columns, "column_name", "value"))
    kind = F.when(c("value").isNull(), -1).when(F.isnan("value"), 1).otherwise(0)
    counts = (long.groupBy("column_name", "week", kind.alias("kind"), "value")
              .agg(F.count(F.lit(1)).alias("n")))
    after = F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("after")
    spread = counts.select("*", after).withColumn("week", F.date_add("week", c("after") * 7))
    series, value = ["column_name", "week"], ["kind", "value"]
    # roots are rounded correctly, so greater values never fall into a lower range
    span = F.when(c("kind") == 0, F.signum("value") * F.floor(F.sqrt(F.sqrt(F.abs("value"))) * 64))
    both = (spread.groupBy(*series, *value)
            .agg(F.sum(F.when(c("after") == 0, c("n")).otherwise(0)).alias("now"),
                 F.sum(F.when(c("after") > 0, c("n")).otherwise(0)).alias("before"))
            .withColumn("span", F.coalesce(span, F.lit(0.0))))
    ranges = both.groupBy(*series, "kind", "span").agg(F.sum("now").alias("_now"),
                                                       F.sum("before").alias("_before"))
    whole = Window.partitionBy(*series)
    below = whole.orderBy("kind", "span").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        *series, "kind", "span", F.sum("_now").over(whole).alias("week_rows"),
        F.sum("_before").over(whole).alias("baseline_rows"),
        F.coalesce(F.sum("_now").over(below), F.lit(0)).alias("now_below"),
        F.coalesce(F.sum("_before").over(below), F.lit(0)).alias("before_below"))
    within = Window.partitionBy(*series, "kind", "span").orderBy("value")
    share = ((c("now_below") + F.sum("now").over(within)) / c("week_rows")
             - (c("before_below") + F.sum("before").over(within))
             / F.nullif("baseline_rows", F.lit(0)))
    distances = (both.join(ranges.where("week_rows > 0"), [*series, "kind", "span"])
                 .withColumn("apart", F.abs(share))
                 .groupBy(*series, "week_rows", "baseline_rows")
                 .agg(F.max("apart").alias("distance")))
    chance = CONFIDENCE * F.sqrt(1 / c("week_rows") + 1 / F.nullif("baseline_rows", F.lit(0)))
    return distances.select(
        F.lit(table_name).alias("table_name"), *series, "week_rows", "baseline_rows", "distance",
        F.coalesce((c("distance") > LEAST) & (c("distance") > chance), F.lit(False))
        .alias("drifted"))
