"""Pages that moved to a new address, found by their titles.

A path that was last seen before another was first seen may have been replaced
by it. Paths are paired when their titles share most of their words and each is
the other's best match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LIKENESS = 0.5


def page_profiles(pageviews: DataFrame) -> DataFrame:
    """Per ``pagePath``: first and last date, page views, and the words of the
    title on most of its rows (ties to the least title)."""
    titles = pageviews.groupBy("pagePath", "pageTitle").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first"), F.max("date").alias("last"),
        F.sum("screenPageViews").alias("views"))
    titled = F.col("pageTitle").isNotNull()
    title = F.min_by("pageTitle", F.when(titled, F.struct(-F.col("rows"), "pageTitle")))
    words = F.array_remove(F.split("title", r"[^\p{L}\p{N}]+"), "")
    words = F.array_distinct(F.transform(words, F.lower))
    return (titles.groupBy("pagePath").agg(
                title.alias("title"), F.min("first").alias("first"), F.max("last").alias("last"),
                F.coalesce(F.sum("views"), F.lit(0)).alias("views"))
            .select("pagePath", "first", "last", "views",
                    F.sort_array(F.coalesce(words, F.array())).alias("words")))


def _alike(sets: DataFrame, likeness: float) -> DataFrame:
    """Pairs of word sets (``a``, ``b``) with at least this likeness, in both
    directions and each with itself.

    Words are put in order from rare to common. Two sets this alike share a word
    among the first few of each, so common words hardly ever bring sets together.
    """
    c = F.col
    words = sets.select("words", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("sets"))
    ranked = (words.join(counts, "word").groupBy("words")
              .agg(F.array_sort(F.collect_list(F.struct("sets", "word"))).alias("ranked")))
    reach = F.size("words") - F.ceil(F.size("words") * F.lit(likeness) - 1e-9).cast("int") + 1
    firsts = ranked.select("words", F.explode(F.slice("ranked", 1, reach)["word"]).alias("word"))
    pairs = (firsts.select("word", c("words").alias("a")).join(
        firsts.select("word", c("words").alias("b")), "word").select("a", "b").distinct())
    shared = F.size(F.array_intersect("a", "b"))
    return (pairs.withColumn("likeness", shared / (F.size("a") + F.size("b") - shared))
            .where(c("likeness") >= likeness))


def moved_pages(pageviews: DataFrame, likeness: float = LIKENESS) -> DataFrame:
    """Old paths and the new ones that took their place.

    Paths with the same title words that ended, or began, on the same day differ
    only by name, and the least name wins every tie. So one of them stands for
    all, and a title that thousands of pages share makes no more pairs than it
    has days.
    """
    c = F.col
    pages = page_profiles(pageviews).where(F.size("words") > 0)
    old, new = (pages.groupBy("words", day).agg(F.min_by(F.struct("pagePath", "views"), "pagePath")
                                                .alias("page"))
                for day in ("last", "first"))
    pairs = (_alike(pages.select("words").distinct(), likeness)
             .join(old.select(c("words").alias("a"), c("last").alias("last_date"),
                              c("page.pagePath").alias("old_path"),
                              c("page.views").alias("views_before")), "a")
             .join(new.select(c("words").alias("b"), c("first").alias("first_date"),
                              c("page.pagePath").alias("new_path"),
                              c("page.views").alias("views_after")), "b")
             .where("last_date < first_date"))

    def best(mine: str, other: str):
        return F.row_number().over(Window.partitionBy(mine).orderBy(F.desc("likeness"), other))

    return (pairs.withColumns({"_new": best("old_path", "new_path"),
                               "_old": best("new_path", "old_path")})
            .where("_new = 1 and _old = 1")
            .select("old_path", "new_path", "last_date", "first_date", "likeness", "views_before",
                    "views_after"))
