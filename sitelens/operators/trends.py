"""Trend jobs over daily series: anomaly flags, the campaign's segmented trend
and a four-week forecast per page type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens import config as C


def pageview_anomalies(daily: DataFrame, window_days: int = 28, min_days: int = 14,
                       threshold: float = 3.0) -> DataFrame:
    """Flag days whose page views sit more than ``threshold`` sample standard
    deviations from the mean of the trailing ``window_days`` days.

    Each day's value is copied forward to the days it is a baseline for, then
    grouped by target day: a bounded fan-out (``window_days`` copies) spread
    over all tasks, rather than a window over one unpartitioned series.
    """
    c = F.col
    days = F.sequence(F.date_add("date", 1), F.date_add("date", window_days))
    spread = daily.select(F.explode(days).alias("date"), c("pageviews").alias("v"))
    base = spread.groupBy("date").agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"),
                                      F.stddev_samp("v").alias("std"))
    joined = daily.select("date", "pageviews").join(base, "date", "left")
    enough = F.coalesce(c("n"), F.lit(0)) >= min_days
    mean = F.when(enough, c("mean"))
    std = F.when(enough, c("std"))
    z = F.when(std.isNotNull() & (std != 0), (c("pageviews") - mean) / std)
    return joined.select(
        "date", c("pageviews").cast("long"),
        F.coalesce(c("n"), F.lit(0)).cast("int").alias("baseline_days"),
        mean.alias("baseline_mean"), std.alias("baseline_std"), z.alias("z"),
        F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("is_anomaly"))


def _segmented_fit(daily: DataFrame, keys: list[str], origin: str, campaign: str) -> DataFrame:
    """Level and slope change at the campaign date, from one line on either side.

    Both lines together are the least-squares fit of the segmented trend.
    What a side with fewer than two days cannot tell is NULL.
    """
    c = F.col
    start = F.lit(campaign).cast("date")
    t = F.datediff("date", F.lit(origin).cast("date")).cast("double")
    since = F.datediff("date", start).cast("double")
    y = c("pageviews").cast("double")
    before, after = F.when(c("date") < start, y), F.when(c("date") >= start, y)
    fits = daily.groupBy(*keys).agg(
        F.regr_intercept(before, t).alias("intercept"), F.regr_slope(before, t).alias("slope"),
        F.regr_intercept(before, since).alias("_expected"),
        F.regr_intercept(after, since).alias("_level"), F.regr_slope(after, since).alias("_slope"),
        F.count(F.lit(1)).alias("days"), F.count(before).alias("days_before"),
        F.count(after).alias("days_after"))
    return fits.select(*keys, "intercept", "slope",
                       (c("_level") - c("_expected")).alias("level_change"),
                       (c("_slope") - c("slope")).alias("slope_change"),
                       "days", "days_before", "days_after")


def interrupted_trend(daily: DataFrame, origin: str = C.HITS_START,
                      campaign: str = C.CAMPAIGN_DATE) -> DataFrame:
    """Ordinary least squares of page views on a segmented trend:
    intercept + slope t + level_change after + slope_change after (t - t0)."""
    return _segmented_fit(daily, [], origin, campaign).drop("days_before", "days_after")


def forecast_by_page_type(timeline: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Daily page views per page type for the ``horizon_days`` after the last
    day of the whole timeline: a linear trend plus a weekday effect, with a
    band of two residual standard deviations. A day on which a type has no
    row counts as one without page views.

    The trend comes from per-type sums (closed-form least squares), the
    weekday effect from mean residuals per type and weekday; the series are
    day-grained, so every step runs over at most days x types rows.
    """
    c = F.col
    origin = F.lit("2000-01-01").cast("date")
    span = timeline.agg(F.min("pageview_date").alias("low"), F.max("pageview_date").alias("high"))
    days = (timeline.select("pagetype").distinct().join(F.broadcast(span))  # one row
            .select("pagetype", F.explode(F.sequence("low", "high")).alias("date")))
    seen = timeline.select(c("pagetype").alias("_type"), c("pageview_date").alias("_day"),
                           "total_pageviews")
    s = (days.join(seen, c("pagetype").eqNullSafe(c("_type")) & (c("date") == c("_day")), "left")
         .select("pagetype", "date",
                 F.coalesce("total_pageviews", F.lit(0)).cast("double").alias("y"),
                 F.datediff("date", origin).cast("double").alias("t")))
    fit = s.groupBy("pagetype").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(c("t") * c("t")).alias("stt"), F.sum(c("t") * c("y")).alias("sty"),
        F.max("date").alias("last"))
    denom = c("n") * c("stt") - c("st") * c("st")
    fit = fit.select("pagetype", "last",
                     F.when(denom != 0, (c("n") * c("sty") - c("st") * c("sy")) / denom)
                     .otherwise(F.lit(0.0)).alias("slope"), "n", "st", "sy")
    fit = fit.withColumn("intercept", (c("sy") - c("slope") * c("st")) / c("n"))
    resid = (s.join(fit.select("pagetype", "slope", "intercept"), "pagetype")
             .withColumn("r", c("y") - (c("intercept") + c("slope") * c("t")))
             .withColumn("weekday", F.weekday("date")))
    effects = resid.groupBy("pagetype", "weekday").agg(F.avg("r").alias("effect"))
    spread = (resid.join(effects, ["pagetype", "weekday"])
              .groupBy("pagetype").agg(F.stddev_samp(c("r") - c("effect")).alias("sd")))
    future = fit.select("pagetype", "slope", "intercept", F.explode(
        F.sequence(F.date_add("last", 1), F.date_add("last", horizon_days))).alias("forecast_date"))
    future = future.withColumn("weekday", F.weekday("forecast_date"))
    out = (future.join(effects, ["pagetype", "weekday"], "left")
           .join(spread, "pagetype", "left"))
    t = F.datediff("forecast_date", origin).cast("double")
    point = c("intercept") + c("slope") * t + F.coalesce(c("effect"), F.lit(0.0))
    band = 2 * F.coalesce(c("sd"), F.lit(0.0))
    return out.select("pagetype", "forecast_date",
                      F.greatest(point, F.lit(0.0)).alias("forecast_pageviews"),
                      F.greatest(point - band, F.lit(0.0)).alias("lower"),
                      F.greatest(point + band, F.lit(0.0)).alias("upper"))


def campaign_lift_by_source(daily_source: DataFrame, origin: str = C.HITS_START,
                            campaign: str = C.CAMPAIGN_DATE) -> DataFrame:
    """The segmented trend of :func:`interrupted_trend`, fitted per traffic
    source over that source's days with page views."""
    return _segmented_fit(daily_source, ["sessionSource"], origin, campaign)
