"""Pages that are read by the same people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens.operators import hits as H
from sitelens.session import shared_dir

RELATED, LEAST_SHARED = 5, 3


def related_pages(hits: DataFrame, related: int = RELATED,
                  least_shared: int = LEAST_SHARED) -> DataFrame:
    """For every page, the ``related`` pages that share most of its visitors.

    Two pages are related when at least ``least_shared`` visitors saw both;
    ``likeness`` is their number divided by those who saw either.

    A crawler sees nearly every page, and pairing all it saw would grow with
    the square of the site. So each page sets aside its ``least_shared`` - 1
    visitors with the most pages: two related pages must still have another
    visitor in common. Pairs are made from those others alone, and the ones set
    aside are then looked up for the pairs found, which keeps all counts exact.
    """
    c = F.col
    shared_dir(hits.sparkSession)
    seen = (hits.where(H.is_page_view(c("eventName")) & c("pagePath").isNotNull()
                       & c("user_id").isNotNull())
            .select(c("pagePath").alias("page"), "user_id").distinct().checkpoint())
    pages = (seen.groupBy("page").agg(F.count(F.lit(1)).alias("visitors"))
             .where(c("visitors") >= least_shared).checkpoint())
    seen = seen.join(pages.select("page"), "page", "left_semi")
    reach = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("reach"))
    widest = Window.partitionBy("page").orderBy(F.desc("reach"), F.desc("user_id"))
    aside = (seen.join(reach, "user_id").withColumn("place", F.row_number().over(widest))
             .where(c("place") < least_shared)
             .groupBy("page").agg(F.collect_set("user_id").alias("aside")))
    nobody = F.array().cast("array<bigint>")
    pages = (pages.join(aside, "page", "left")
             .withColumn("aside", F.coalesce("aside", nobody)).checkpoint())
    others = (seen.join(pages, "page").where(~F.array_contains("aside", c("user_id")))
              .select("page", "user_id").checkpoint())

    pairs = (others.select("user_id", c("page").alias("a"))
             .join(others.select("user_id", c("page").alias("b")), "user_id")
             .where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")))
    for side in "ab":
        pairs = pairs.join(pages.select(c("page").alias(side), c("visitors").alias(f"{side}_visitors"),
                                        c("aside").alias(f"{side}_aside")), side)
    pairs = (pairs.where(c("shared") + F.size(F.array_union("a_aside", "b_aside")) >= least_shared)
             .withColumn("shared", c("shared") + F.size(F.array_intersect("a_aside", "b_aside")))
             .checkpoint())

    def asked(side: str, other: str) -> DataFrame:
        """Visitors set aside by one page only, to be looked up at the other."""
        return pairs.select("a", "b", c(other).alias("page"), F.explode(
            F.array_except(f"{side}_aside", f"{other}_aside")).alias("user_id"))

    found = (asked("a", "b").unionByName(asked("b", "a"))
             .join(others, ["page", "user_id"], "left_semi")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("more")))
    shared = c("shared") + F.coalesce("more", F.lit(0))
    alike = (pairs.join(found, ["a", "b"], "left").withColumn("shared", shared)
             .where(c("shared") >= least_shared)
             .withColumn("likeness", c("shared") / (c("a_visitors") + c("b_visitors") - c("shared"))))
    both = F.array(F.struct(c("a").alias("page"), c("b").alias("related_page")),
                   F.struct(c("b").alias("page"), c("a").alias("related_page")))
    closest = Window.partitionBy("page").orderBy(F.desc("likeness"), "related_page")
    return (alike.select(F.inline(both), "shared", "likeness")
            .withColumn("rank", F.row_number().over(closest)).where(c("rank") <= related)
            .select(c("page").alias("pagePath"), "rank", "related_page",
                    c("shared").alias("shared_visitors"), "likeness"))
