"""Page types by rules that each site keeps in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def page_types_by_site(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Every distinct (site, path, title) with the page type its site's rules give.

    A path rule matches the whole path, a title rule a part of the title in any
    case; the matching rule tried first decides. Of rules that match the same
    text only the first can decide, so repeats are dropped before the join, and
    a site's title rules travel as one short list instead of a row per match.
    """
    c = F.col
    seen = pages.groupBy("site", "pagePath", "pageTitle").agg(
        F.coalesce(F.sum("screenPageViews"), F.lit(0)).cast("long").alias("total_pageviews"))
    rank = F.struct("position", "rule_id", "pagetype")
    by_path = (rules.filter("field = 'path'").groupBy("site", c("pattern").alias("pagePath"))
               .agg(F.min(rank).alias("path_rule")))
    by_title = (rules.filter("field = 'title'").groupBy("site", F.lower("pattern").alias("part"))
                .agg(F.min(rank).alias("rule"))
                .groupBy("site").agg(F.collect_list(F.struct("rule", "part")).alias("titles")))
    title = F.lower("pageTitle")
    matching = F.filter("titles", lambda r: F.contains(title, r["part"]))
    best = F.least(c("path_rule"), F.array_min(matching)["rule"])
    return (seen.join(by_path, ["site", "pagePath"], "left").join(by_title, "site", "left")
            .withColumn("rule", best)
            .select("site", c("pagePath").alias("pagepath"), c("pageTitle").alias("pagetitle"),
                    F.coalesce(c("rule.pagetype"), F.lit("other")).alias("pagetype"),
                    c("rule.rule_id").alias("rule_id"), "total_pageviews"))
