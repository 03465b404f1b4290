"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.storage import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of each node at the least node next to it.

    ``larger`` moves the neighbours above the node, otherwise those below it
    and the node itself. Both keep components as they are; in turns they
    leave one star around the least node of each.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    if larger:
        moved = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
    else:
        moved = (both.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(least.select("a", F.col("low").alias("b"))))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (``node``, ``component``) for every linked node.

    ``links`` has two bigint columns ``a`` and ``b``; the component is the
    least node that can be reached. Repeated links, links in both directions
    and links of a node with itself are allowed.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    seen = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(mark) == seen:
            break
        seen = tuple(mark)
        links = stored(_star(_star(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
